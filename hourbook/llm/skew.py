"""Joins to a table of groups in which one group may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to ``groups``, which holds one row per ``keys`` and in ``size`` how many of the rows it has.

    Groups with more than a thousandth of the ``total`` rows can't be more than ``HOT_GROUPS``, whatever the data, so
    they are broadcast and their rows stay where they are. Only rows of the other groups shuffle. Null keys match nothing.
    """
    hot = F.col(size) > F.lit(max(total, HOT_GROUPS) // HOT_GROUPS)
    few, many = F.broadcast(groups.where(hot)), groups.where(~hot)
    rest = rows.join(few.select(*keys), keys, "left_anti")
    return rows.join(few, keys).unionByName(rest.join(many, keys))
