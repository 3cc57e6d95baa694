"""Repair of stored records: hours that lost their engagement, clients and engagements entered twice, rejected sheet rows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.columns import BILLABLE, BILLABLE_SINGULAR, fold_case, strip_outer_space
from hourbook.functions.lookups import lowest_per_key
from hourbook.operators import timesheets

LINKS = {
    "client_files": ["client_id"],
    "engagements": ["client_id"],
    "time_entries": ["client_id", "engagement_id"],
    "mileage": ["engagement_id"],
    "expenses": ["client_id", "engagement_id"],
}


def same_name(name: Column) -> Column:
    """A name as it is compared: without outer white space and case."""
    return fold_case(strip_outer_space(name))


# ---------------------------------------------------------------- lost hours


def relink_lost_hours(entries: DataFrame, engagements: DataFrame, clients: DataFrame) -> DataFrame:
    """The engagement of every billable entry whose client and engagement don't belong together.

    A known engagement is believed. Else the client's engagement of the work month is taken, if all of that month have one code; the
    client is the entry's own if known, else the only one of its name. The lookups have one row per key, so entries never multiply.
    """
    pairs = engagements.select("engagement_id", "client_id").distinct()
    lost = entries.where(F.col("entry_type").isin(BILLABLE, BILLABLE_SINGULAR)).join(
        pairs, ["engagement_id", "client_id"], "left_anti"
    )
    owners = engagements.groupBy("engagement_id").agg(F.min("client_id").alias("owner"))
    known = clients.select("client_id", F.lit(True).alias("known")).distinct()
    only_named = (
        clients.where(F.col("client_name").isNotNull())
        .groupBy(same_name(F.col("client_name")).alias("folded"))
        .agg(F.min("client_id").alias("named"), F.countDistinct("client_id").alias("n"))
        .where("n = 1")
        .drop("n")
    )
    months = engagements.groupBy(
        F.col("client_id").alias("found"), F.substring("engagement_code", 2, 7).alias("work_month")
    ).agg(F.countDistinct("engagement_code").alias("codes"), F.min("engagement_id").alias("candidate"))
    found = (
        lost.withColumns({"folded": same_name(F.col("client_name")), "work_month": F.date_format("work_date", "yyyy-MM")})
        .join(owners, "engagement_id", "left")
        .join(known, "client_id", "left")
        .join(only_named, "folded", "left")
        .withColumn("found", F.coalesce("owner", F.when(F.col("known"), F.col("client_id")), "named"))
        .join(months, ["found", "work_month"], "left")
    )
    believed = F.col("owner").isNotNull()
    engagement = F.when(believed, F.col("engagement_id")).when(F.col("codes") == 1, F.col("candidate"))
    return found.select(
        "entry_id",
        F.col("found").alias("client_id"),
        engagement.alias("engagement_id"),
        "hours",
        F.when(engagement.isNotNull(), F.lit("relinked")).when(F.col("codes") > 1, F.lit("ambiguous")).otherwise(
            F.lit("not_found")
        ).alias("outcome"),
    )


def with_found_links(entries: DataFrame, found: DataFrame) -> DataFrame:
    """The time entries with the links of ``relink_lost_hours`` where it found an engagement."""
    links = found.where(F.col("outcome") == "relinked").select(
        "entry_id", F.col("client_id").alias("new_client"), F.col("engagement_id").alias("new_engagement")
    )
    return (
        entries.join(links, "entry_id", "left")
        .withColumns({
            "client_id": F.coalesce("new_client", "client_id"), "engagement_id": F.coalesce("new_engagement", "engagement_id"),
        })
        .select(*entries.columns)
    )


# ---------------------------------------------------------------- duplicates


@dataclass
class Merge:
    """What a merge of duplicates does: each id that goes with its survivor, groups left apart, and the next tables."""

    clients: DataFrame
    engagements: DataFrame
    left_apart: DataFrame
    tables: dict[str, DataFrame]
    changes: DataFrame


def _point_to(df: DataFrame, column: str, survivors: DataFrame) -> DataFrame:
    """``df`` with ``column`` naming the survivor where it named a record that goes."""
    other = survivors.withColumnsRenamed({"old_id": column, "new_id": "_new"})
    return df.join(other, column, "left").withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def merge_duplicates(tables: dict[str, DataFrame]) -> Merge:
    """Merge clients of one name, then engagements of one client and code, into the lowest id.

    Clients whose company numbers differ are different companies and stay apart. Files, hours, trips and expenses are all kept and
    point at the survivors. A surviving client without company number takes that of its group.
    """
    clients = tables["firm_clients"].withColumn("folded", same_name(F.col("client_name")))
    groups = clients.where(F.col("folded").isNotNull()).groupBy("folded").agg(
        F.min("client_id").alias("new_id"), F.count(F.lit(1)).alias("copies"), F.countDistinct("siren").alias("sirens"),
        F.min("siren").alias("group_siren"),
    ).where("copies > 1")
    merging = groups.where("sirens < 2")
    gone_clients = clients.join(merging, "folded").where("client_id != new_id").select(F.col("client_id").alias("old_id"), "new_id")
    left_apart = clients.join(groups.where("sirens > 1").select("folded", "sirens"), "folded").select(
        "client_id", "client_name", "siren", "sirens"
    )

    moved = _point_to(tables["engagements"], "client_id", gone_clients)
    key = ["client_id", "engagement_code"]
    first = moved.where(F.col("engagement_code").isNotNull()).groupBy(*key).agg(F.min("engagement_id").alias("new_id"))
    gone_engagements = moved.join(first, key).where("engagement_id != new_id").select(F.col("engagement_id").alias("old_id"), "new_id")

    survivors = {"client_id": gone_clients, "engagement_id": gone_engagements}
    kept = dict(tables)
    kept["engagements"] = tables["engagements"].join(
        gone_engagements.select(F.col("old_id").alias("engagement_id")), "engagement_id", "left_anti"
    ).select(*tables["engagements"].columns)
    after = {name: reduce(lambda df, c: _point_to(df, c, survivors[c]), columns, kept[name]) for name, columns in LINKS.items()}
    after["firm_clients"] = (
        tables["firm_clients"]
        .join(gone_clients.select(F.col("old_id").alias("client_id")), "client_id", "left_anti")
        .join(merging.select(F.col("new_id").alias("client_id"), "group_siren"), "client_id", "left")
        .withColumn("siren", F.coalesce("siren", "group_siren"))
        .select(*tables["firm_clients"].columns)
    )
    changes = [
        kept[name].join(survivors[column].withColumnRenamed("old_id", column), column).select(
            F.lit(name).alias("table_name"), F.col(kept[name].columns[0]).alias("row_id"), F.lit(column).alias("column_name"),
            F.col(column).alias("old_id"), "new_id",
        )
        for name, columns in LINKS.items()
        for column in columns
    ]
    return Merge(gone_clients, gone_engagements, left_apart, after, reduce(DataFrame.unionByName, changes))


# ------------------------------------------------------------- rejected rows


def recover_rejected_rows(rows: DataFrame, clients: DataFrame, engagements: DataFrame, activities: DataFrame) -> DataFrame:
    """Billable sheet rows that were refused for their client name or engagement, looked up by client code instead.

    Columns are those of rejected rows, with the ``client_id`` and ``engagement_id`` that the code on the sheet leads to, or null.
    """
    current = timesheets.latest_uploads(rows)
    failed = timesheets.failed_sheets(current).select("workbook", "sheet")
    usable = current.join(failed, ["workbook", "sheet"], "left_anti").withColumn("client_code", F.get("cells", F.lit(0)))
    judged = timesheets.resolve_day_rows(
        timesheets.day_rows(usable, ["client_code"]), clients, engagements, activities, ["client_code"]
    )
    refused = judged.where(F.col("reject_reason").isin("unknown_client", "unknown_engagement")).drop("client_id", "engagement_id")
    by_code = lowest_per_key(clients, ["client_code"], "client_id")
    pairs = lowest_per_key(engagements, ["client_id", "engagement_code"], "engagement_id")
    return refused.join(by_code, "client_code", "left").join(pairs, ["client_id", "engagement_code"], "left")
