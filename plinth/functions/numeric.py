"""Null-safe numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def clip(c: Column, lo=None, hi=None) -> Column:
    """Bound a column; either bound is optional and null stays null (unlike ``greatest``)."""
    out = c
    if lo is not None:
        lo_c = lo if isinstance(lo, Column) else F.lit(lo)
        out = F.when(out < lo_c, lo_c).otherwise(out)
    if hi is not None:
        hi_c = hi if isinstance(hi, Column) else F.lit(hi)
        out = F.when(out > hi_c, hi_c).otherwise(out)
    return out


def plain_number(c: Column) -> Column:
    """Text of digits with an optional sign, point and exponent to double; all else, 'NaN' and '12d' too, gives null."""
    return F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), c.try_cast("double"))


def number_from_text(c: Column) -> Column:
    """Text with thousands commas to double; '-', blanks and junk give null."""
    return plain_number(F.regexp_replace(F.trim(c), ",", ""))


def log1p_floor0(c: Column) -> Column:
    """``ln(1 + max(x, 0))``; null stays null."""
    return F.log1p(F.when(c < 0, F.lit(0.0)).otherwise(c))


def signed_log1p(c: Column) -> Column:
    """``sign(x) * ln(1 + |x|)``."""
    return F.signum(c) * F.log1p(F.abs(c))


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))
