"""Dimension lookups and join helpers.

A lookup that may find several rows (namesake clients, a task code listed
twice) is first reduced to one row per key by an aggregate. Aggregates combine
map-side, so a key carried by a third of all rows costs no more than any other,
and the reduced side is unique on the join key, so the join cannot multiply rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_present(keys: list[str]) -> Column:
    """True when none of the key columns is null."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def lowest_per_key(df: DataFrame, keys: list[str], id_col: str, alias: str | None = None) -> DataFrame:
    """One row per non-null key with the lowest id: ``(keys..., alias)``."""
    return df.where(all_present(keys)).groupBy(*keys).agg(F.min(id_col).alias(alias or id_col))


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per key carrying ``value_cols`` of the row with the greatest ``order_cols``.

    ``max_by`` over a struct of the ordering columns is an ordinary aggregate:
    it combines map-side and needs no window over a possibly huge key.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    payload = F.struct(*[F.col(c) for c in order_cols + value_cols])
    picked = df.groupBy(*keys).agg(F.max_by(payload, order).alias("_pick"))
    return picked.select(*keys, *[F.col("_pick")[c].alias(c) for c in order_cols + value_cols])
