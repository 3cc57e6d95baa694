"""Rows that Python tasks take at a time."""

from __future__ import annotations

import pandas as pd

from hourbook.llm import batches

SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_jobs_on_texts_take_few_rows_at_a_time(spark):
    @batches.small_batches
    def sizes(spark, n):
        return spark.range(0, n, 1, 1).mapInPandas(lambda rows: (pd.DataFrame({"n": [len(x)]}) for x in rows), "n long")

    before = spark.conf.get(SETTING)
    try:
        spark.conf.set(SETTING, "10000")
        found = [row["n"] for row in sizes(spark, 3500).collect()]
        assert sum(found) == 3500 and max(found) <= batches.ROWS
        spark.conf.set(SETTING, "300")
        assert max(row["n"] for row in sizes(spark, 3500).collect()) == 300
    finally:
        spark.conf.set(SETTING, before)
