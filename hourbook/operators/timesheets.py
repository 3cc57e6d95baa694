"""Weekly timesheet workbooks -> validated time entries.

A decoded workbook arrives as one row per sheet row: ``header`` (column titles)
and ``cells`` (cell texts) are arrays, so every week's different date headers
fit one schema and one plan, however many sheets there are.

Layout of a sheet (0-based, after the header row): columns 0-5 are client code,
client name, engagement code, task, detail and total; columns 6-12 are the seven
days, each headed by its date. Rows 1-39 are the billable block, rows 41-53 the
non-billable block; other rows are totals and notes.

Everything here is narrow (per-row) except three small aggregates: the latest
upload per workbook, the failed sheets, and the dimension lookups, each reduced
to one row per key before it is joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.columns import BILLABLE, NON_BILLABLE, blank
from hourbook.functions.lookups import lowest_per_key

FIXED_COLUMNS = 6
DAYS = 7
BILLABLE_ROWS = (1, 39)
NON_BILLABLE_ROWS = (41, 53)
HOURS = "decimal(12,4)"

INGEST_COLUMNS = [
    "workbook", "sheet", "row_idx", "day", "staff_id", "work_date", "entry_type", "client_name",
    "client_id", "engagement_id", "task_code", "activity", "comment", "hours",
]


def latest_uploads(rows: DataFrame) -> DataFrame:
    """Rows of each workbook's most recent upload, once each; earlier uploads are superseded."""
    latest = rows.groupBy("workbook").agg(F.max("uploaded_at").alias("uploaded_at"))
    return distinct_sheet_rows(rows).join(latest, ["workbook", "uploaded_at"], "left_semi")


def distinct_sheet_rows(rows: DataFrame) -> DataFrame:
    """One row per (workbook, upload, sheet, row): a row stored twice must not count its hours twice."""
    keys = ["workbook", "uploaded_at", "sheet", "row_idx"]
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("r")).select(*keys, "r.*").select(*rows.columns)


def parse_day_header(text: Column) -> Column:
    """A day header as a date: 'yyyy-MM-dd' (optionally followed by a time) or 'M/d/yyyy'; else null."""
    trimmed = F.trim(text)
    iso = F.regexp_extract(trimmed, r"^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$", 1)
    us = F.regexp_extract(trimmed, r"^(\d{1,2}/\d{1,2}/\d{4})$", 1)
    return F.coalesce(
        F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd")),
        F.when(us != "", F.try_to_date(us, "M/d/yyyy")),
    )


def cell_number(text: Column) -> Column:
    """The cell as a number, or null when blank, not a number, or too large to be hours.

    A decimal, because a cast to double also takes ``5d``, ``NaN`` and ``Infinity`` for numbers.
    """
    number = F.trim(text)
    return F.when(~blank(text) & number.try_cast(HOURS).isNotNull(), number.try_cast("decimal(38,18)"))


def is_text(text: Column) -> Column:
    """Non-blank content that is not a number (``abs``, ``1,5``, ``2h``)."""
    return ~blank(text) & cell_number(text).isNull()


def _cell(k: int | Column) -> Column:
    return F.get(F.col("cells"), k)


def _in_block(block: tuple[int, int]) -> Column:
    return F.col("row_idx").between(*block)


def _day_cells() -> Column:
    """The seven (day, header, cell) triples of a row."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(DAYS - 1)),
        lambda k: F.struct(
            k.alias("day"),
            F.get(F.col("header"), k + FIXED_COLUMNS).alias("day_header"),
            F.get(F.col("cells"), k + FIXED_COLUMNS).alias("cell"),
        ),
    )


def failed_sheets(rows: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Sheets with non-numeric text in a day cell of either block: ``workbook, sheet, reason, example``.

    ``extra`` columns, such as the upload, tell sheets of one name apart.
    """
    in_blocks = _in_block(BILLABLE_ROWS) | _in_block(NON_BILLABLE_ROWS)
    texts = F.filter(_day_cells(), lambda c: is_text(c["cell"]))
    return (
        rows.where(in_blocks)
        .select("workbook", "sheet", *extra, F.get(texts, 0)["cell"].alias("example"))
        .where(F.col("example").isNotNull())
        .groupBy("workbook", "sheet", *extra)
        .agg(F.min("example").alias("example"))
        .withColumn("reason", F.lit("text_in_day_cell"))
        .select("workbook", "sheet", *extra, "reason", "example")
    )


def day_rows(rows: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Unpivot both blocks: one row per numeric, non-zero day cell, before lookups.

    Billable rows need a client code; non-billable rows are kept unless their
    total is numerically 0 (a blank or text total keeps the row). Negative
    hours are kept.
    """
    billable = _in_block(BILLABLE_ROWS) & ~blank(_cell(0))
    total = cell_number(_cell(5))
    non_billable = _in_block(NON_BILLABLE_ROWS) & ~(total.isNotNull() & (total == 0))
    picked = rows.where(billable | non_billable).select(
        "workbook",
        "sheet",
        "row_idx",
        "staff_id",
        F.when(_in_block(BILLABLE_ROWS), F.lit(BILLABLE)).otherwise(F.lit(NON_BILLABLE)).alias("entry_type"),
        _cell(1).alias("client_name"),
        _cell(2).alias("engagement_code"),
        _cell(3).alias("task_code"),
        F.when(blank(_cell(4)), F.lit("")).otherwise(_cell(4)).alias("comment"),
        F.explode(_day_cells()).alias("d"),
        *extra,
    )
    number = cell_number(F.col("d.cell"))
    return picked.where(number.isNotNull() & (number != 0)).select(
        "workbook",
        "sheet",
        "row_idx",
        F.col("d.day").alias("day"),
        "staff_id",
        parse_day_header(F.col("d.day_header")).alias("work_date"),
        "entry_type",
        "client_name",
        "engagement_code",
        "task_code",
        "comment",
        F.trim(F.col("d.cell")).try_cast(HOURS).alias("hours"),
        *extra,
    )


def resolve_day_rows(
    days: DataFrame, clients: DataFrame, engagements: DataFrame, activities: DataFrame, extra: list[str] = ()
) -> DataFrame:
    """Lookups and reject reasons for unpivoted rows (``reject_reason`` null when accepted)."""
    client_ids = lowest_per_key(clients, ["client_name"], "client_id", "found_client_id")
    engagement_ids = lowest_per_key(
        engagements, ["client_id", "engagement_code"], "engagement_id", "found_engagement_id"
    ).withColumnRenamed("client_id", "found_client_id")
    activity_of = (
        activities.where(F.col("task_code").isNotNull())
        .groupBy("task_code")
        .agg(F.min_by("activity", "activity_id").alias("found_activity"))
    )
    is_billable = F.col("entry_type") == BILLABLE
    looked_up = (
        days.join(client_ids, "client_name", "left")
        .join(engagement_ids, ["found_client_id", "engagement_code"], "left")
        .join(activity_of, "task_code", "left")
    )
    reason = (
        F.when(F.col("work_date").isNull(), F.lit("null_date"))
        .when(is_billable & F.col("found_client_id").isNull(), F.lit("unknown_client"))
        .when(is_billable & F.col("found_engagement_id").isNull(), F.lit("unknown_engagement"))
        .when(~is_billable & F.col("found_activity").isNull(), F.lit("unknown_task"))
    )
    return looked_up.select(
        "workbook",
        "sheet",
        "row_idx",
        "day",
        "staff_id",
        "work_date",
        "entry_type",
        F.when(is_billable, F.col("client_name")).alias("client_name"),
        F.when(is_billable, F.col("found_client_id")).alias("client_id"),
        F.when(is_billable, F.col("found_engagement_id")).alias("engagement_id"),
        "task_code",
        F.when(~is_billable, F.col("found_activity")).alias("activity"),
        "comment",
        "hours",
        "engagement_code",
        reason.alias("reject_reason"),
        *extra,
    )


@dataclass
class IngestResult:
    accepted: DataFrame
    rejected: DataFrame
    failed: DataFrame


def ingest_weekly_timesheets(
    rows: DataFrame, clients: DataFrame, engagements: DataFrame, activities: DataFrame
) -> IngestResult:
    """Latest upload of each workbook -> accepted entries, rejected rows and failed sheets."""
    current = latest_uploads(rows)
    failed = failed_sheets(current)
    usable = current.join(failed.select("workbook", "sheet"), ["workbook", "sheet"], "left_anti")
    resolved = resolve_day_rows(day_rows(usable), clients, engagements, activities)
    accepted = resolved.where(F.col("reject_reason").isNull()).select(*INGEST_COLUMNS)
    rejected = resolved.where(F.col("reject_reason").isNotNull())
    return IngestResult(accepted, rejected, failed)


def as_time_entries(accepted: DataFrame, saved_at: Column | None = None) -> DataFrame:
    """Accepted sheet rows, with their ``entry_id``, in the shape of ``time_entries``."""
    return accepted.select(
        "entry_id",
        "staff_id",
        "work_date",
        "hours",
        "entry_type",
        "client_name",
        "client_id",
        "engagement_id",
        "activity",
        "comment",
        "task_code",
        (saved_at if saved_at is not None else F.current_timestamp()).cast("timestamp_ntz").alias("created_at"),
    )


# ------------------------------------------------------------- upload review


def upload_pairs(rows: DataFrame) -> DataFrame:
    """Each workbook's latest and previous distinct upload times (workbooks uploaded twice or more)."""
    uploads = rows.select("workbook", "uploaded_at").distinct()
    latest = uploads.groupBy("workbook").agg(F.max("uploaded_at").alias("latest_at"))
    return (
        uploads.join(latest, "workbook")
        .where(F.col("uploaded_at") < F.col("latest_at"))
        .groupBy("workbook", "latest_at")
        .agg(F.max("uploaded_at").alias("previous_at"))
    )


def timesheet_reupload_diff(rows: DataFrame) -> DataFrame:
    """Cells that differ between a workbook's latest upload and the one before it.

    Null and missing cells count as ''; a row present in only one upload
    reports each of its cells that is not blank.
    """
    pairs = upload_pairs(rows)
    cells = distinct_sheet_rows(rows.select("workbook", "sheet", "row_idx", "uploaded_at", "cells"))
    new = cells.join(
        pairs.select("workbook", F.col("latest_at").alias("uploaded_at")), ["workbook", "uploaded_at"]
    ).select("workbook", "sheet", "row_idx", F.col("cells").alias("new_cells"))
    old = cells.join(
        pairs.select("workbook", F.col("previous_at").alias("uploaded_at")), ["workbook", "uploaded_at"]
    ).select("workbook", "sheet", "row_idx", F.col("cells").alias("old_cells"))
    both = new.join(old, ["workbook", "sheet", "row_idx"], "full")
    width = F.greatest(F.coalesce(F.size("new_cells"), F.lit(0)), F.coalesce(F.size("old_cells"), F.lit(0)))
    positions = both.select(
        "workbook", "sheet", "row_idx", "old_cells", "new_cells",
        F.explode(F.sequence(F.lit(0), width - 1)).alias("col"),
    ).where(width > 0)
    old_value = F.get(F.col("old_cells"), F.col("col"))
    new_value = F.get(F.col("new_cells"), F.col("col"))
    one_sided = F.col("old_cells").isNull() | F.col("new_cells").isNull()
    spaces_only = one_sided & blank(old_value) & blank(new_value)
    return positions.where((F.coalesce(old_value, F.lit("")) != F.coalesce(new_value, F.lit(""))) & ~spaces_only).select(
        "workbook", "sheet", "row_idx", "col", old_value.alias("old_value"), new_value.alias("new_value")
    )


def timesheet_vs_stored_reconciliation(accepted: DataFrame, entries: DataFrame) -> DataFrame:
    """Hours on accepted timesheet rows against hours stored, per person and day."""
    sheet = accepted.groupBy("staff_id", "work_date").agg(F.sum("hours").cast("decimal(22,4)").alias("sheet_hours"))
    booked = entries.join(sheet.select("staff_id", "work_date"), ["staff_id", "work_date"], "left_semi")
    stored = booked.groupBy("staff_id", "work_date").agg(F.sum("hours").cast("decimal(22,4)").alias("stored_hours"))
    return (
        sheet.join(stored, ["staff_id", "work_date"], "left")
        .select(
            "staff_id",
            "work_date",
            "sheet_hours",
            F.coalesce("stored_hours", F.lit(0).cast("decimal(22,4)")).alias("stored_hours"),
        )
        .withColumn("difference", (F.col("sheet_hours") - F.col("stored_hours")).cast("decimal(23,4)"))
    )
