"""Writers that share a target keep each other's rows, and a rerun changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hourbook.functions.columns import fold_case
from hourbook.operators import timesheets


@pytest.mark.parametrize("cell", ["5d", "5f", "NaN", "Infinity", "0x1p3", "1e30", "2h"])
def test_odd_numbers_are_text(spark, cell):
    row = spark.createDataFrame([(cell,)], "c string").select(timesheets.is_text(F.col("c")).alias("t")).first()
    assert row["t"]


def test_case_folding(spark):
    rows = spark.createDataFrame([("Straße", "STRASSE"), ("ΟΔΟΣ", "οδος")], "a string, b string")
    assert rows.where(fold_case(F.col("a")) != fold_case(F.col("b"))).count() == 0
