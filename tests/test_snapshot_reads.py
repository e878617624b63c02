"""Snapshot reads: versions, corrupt records; and whole-text number tests."""

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.text import fullmatch


def test_a_final_newline_is_no_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("\n12",)], "t string")
    assert [r[0] for r in df.select(fullmatch(F.col("t"), "[0-9]+")).collect()] == [True, False, False]
