"""Batches of rows as tasks receive them."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

#: Rows that a Python task takes at a time in jobs on texts. Spark's own default, 10,000, can be all texts of a task at once.
ROWS = 1000
_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have a job's session send at most ``ROWS`` rows to a Python task at a time, which bounds the memory for them on both sides.

    The setting stays after the call, since the job's result is computed later. A lower one is left as it is.
    """

    @functools.wraps(job)
    def run(spark: SparkSession, *args, **named) -> DataFrame:
        if not 0 < int(spark.conf.get(_ROWS_SETTING)) <= ROWS:
            spark.conf.set(_ROWS_SETTING, str(ROWS))
        return job(spark, *args, **named)

    return run


def filled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches that have rows. New columns of an empty batch would have no type that Spark can convert."""
    return (batch for batch in batches if len(batch))
