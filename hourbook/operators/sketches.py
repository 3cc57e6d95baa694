"""Approximate aggregates for long histories: distinct counts, percentiles, heavy hitters.

All three are mergeable partial aggregates: each task summarizes its rows in a
fixed-size sketch, sketches merge after the shuffle, and a hot key costs one
sketch rather than a third of the rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.columns import BILLABLE

# HLL sketch size 2^14 registers: about 0.8 % standard error, exact for small sets.
HLL_LG_K = 14
# Rank accuracy of the quantile summary: exact while a group has fewer values than this.
PERCENTILE_ACCURACY = 1_000_000


def distinct_clients_by_staff_month(entries: DataFrame) -> DataFrame:
    """Estimated distinct clients per person and month, plus the mergeable sketch.

    The sketch column can be stored and merged (``hll_union_agg``) to roll months
    up to quarters or years without rereading the entries.
    """
    return (
        entries.where(F.col("client_id").isNotNull())
        .groupBy("staff_id", F.year("work_date").alias("year"), F.month("work_date").alias("month"))
        .agg(F.hll_sketch_agg("client_id", HLL_LG_K).alias("clients_sketch"))
        .select(
            "staff_id",
            "year",
            "month",
            F.hll_sketch_estimate("clients_sketch").cast("double").alias("clients_estimate"),
            "clients_sketch",
        )
    )


def person_day_hours_percentiles(entries: DataFrame, staff: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of hours per person-day, by department."""
    person_days = entries.groupBy("staff_id", "work_date").agg(F.sum("hours").cast("double").alias("day_hours"))
    quantiles = F.percentile_approx("day_hours", [0.5, 0.9, 0.99], accuracy)
    return (
        person_days.join(staff.select("staff_id", "department"), "staff_id")
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("days"), quantiles.alias("q"))
        .select(
            "department",
            "days",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def heavy_hitter_clients(entries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Clients with at least ``min_share`` of all billable hours, in one pass over the entries.

    Per-client totals are combined map-side (the number of groups is bounded by
    the number of clients, not by the entries), and the grand total is one row
    summed from them, so no task ever holds all clients.
    """
    per_client = (
        entries.where((F.col("entry_type") == BILLABLE) & F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.sum("hours").cast("double").alias("hours_estimate"))
    )
    total = per_client.agg(F.sum("hours_estimate").alias("total"))
    return (
        per_client.join(total, how="cross")
        .withColumn("share_estimate", F.col("hours_estimate") / F.col("total"))
        .where(F.col("share_estimate") >= min_share)
        .select("client_id", "hours_estimate", "share_estimate")
    )
