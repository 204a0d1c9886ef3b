"""Cleaning rules against values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from plinth.functions.numeric import number_from_text


def test_numbers_in_text(spark):
    texts = {"12": 12.0, "-3.5": -3.5, "1,234": 1234.0, ".5": 0.5, "2e3": 2000.0, "12d": None, "NaN": None, "Infinity": None, "-": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", number_from_text(F.col("t")).alias("n")).collect()
    assert dict(map(tuple, rows)) == texts
