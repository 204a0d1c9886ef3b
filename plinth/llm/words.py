"""Words of a text as SQL expressions: maximal runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_count(text: Column) -> Column:
    """Number of words; null and blank texts have none."""
    at_edge = F.lit(" \t\n\x0b\x0c\r")

    def blank(char: Column) -> Column:
        return (F.instr(at_edge, char) > 0).cast("int")

    pieces = F.size(F.split(text, SPACES))
    count = pieces - blank(F.substring(text, 1, 1)) - blank(F.substring(text, -1, 1))
    return F.when(text.isNull() | (text == ""), 0).otherwise(count).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))
