"""Structured Streaming versions of the incremental jobs.

All three follow one pattern that survives restarts and lost executors:

* the source is a folder of Parquet files read as a stream with the table's
  declared schema; each micro-batch is processed with the same DataFrame code
  as the batch jobs (``foreachBatch``);
* results are appended under ``<output>/<log>/batch_id=<n>``, overwriting that
  one folder, so a micro-batch replayed after a failure rewrites the same files
  instead of adding them twice; the checkpoint records which batches committed;
* every ``MERGE_EVERY`` micro-batches, what is still current is merged into one table. Views read that table and the micro-batches after
  it, so their cost follows the current rows and not the age of the stream;
* readers use a view that picks the current row per key from the log, so a
  late or out-of-order arrival can never replace newer data, and a re-uploaded
  workbook retracts its earlier upload without rewriting the table.

No watermark is set: bookings saved months late must still count, and the only
state kept (one total per department and month) is small.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourbook.functions.columns import HOURS_SUM
from hourbook.functions.lookups import latest_per_key
from hourbook.operators import registry, timesheets
from hourbook.sources.schemas import schema_of
from hourbook.sources.sinks import read_existing
from hourbook.sources.tables import VERSION, table_path, version_path, versions

MERGE_EVERY = 20


def read_stream(spark: SparkSession, name: str, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A domain table as a stream: every new Parquet file under ``<location>/<name>.parquet``.

    A table stored as a single file is streamed through its folder with a file
    name filter; a landing folder is searched recursively, so producers may
    drop files into dated subfolders.
    """
    path = table_path(location, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.option("recursiveFileLookup", "true").parquet(path)


def _append_batch(df: DataFrame, output: str, log: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(output, log, f"batch_id={batch_id}"))


def _merged(spark: SparkSession, output: str, log: str) -> tuple[str | None, int]:
    """The newest merged table of a log and the last micro-batch in it, -1 without one. Version n + 1 holds micro-batches up to n."""
    path, following = versions(spark, os.path.join(output, f"{log}_merged"))
    return path, int(path.rsplit(VERSION, 1)[1]) - 1 if path else -1


def _read_log(spark: SparkSession, output: str, log: str, schema: str) -> DataFrame:
    """What the log holds: the merged table and the ``batch_id=`` folders after it, or no rows before the first batch."""
    path, last = _merged(spark, output, log)
    rows = spark.createDataFrame([], schema) if path is None else spark.read.schema(schema).parquet(path)
    logged = read_existing(spark, os.path.join(output, log))
    if logged is None:
        return rows
    return rows.unionByName(logged.where(F.col("batch_id") > last).drop("batch_id"))


def _merge_log(spark: SparkSession, current: DataFrame, output: str, log: str, batch_id: int) -> None:
    """Write ``current``, the rows of the log that still count, as its merged table up to this micro-batch."""
    if _merged(spark, output, log)[1] < batch_id:
        current.write.mode("overwrite").parquet(version_path(os.path.join(output, f"{log}_merged"), batch_id + 1))


def _merge_is_due(batch_id: int) -> bool:
    return batch_id % MERGE_EVERY == MERGE_EVERY - 1


# ------------------------------------------------- hours per department and month


def start_hours_by_department_month(
    spark: SparkSession,
    location: str,
    output: str,
    checkpoint: str,
    staff: DataFrame,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running hours per (department, year, month of work date) from arriving time entries.

    The aggregate keeps one total per group in the state store; each trigger
    writes the complete (small) result table over the previous one.
    """
    entries = read_stream(spark, "time_entries", location, max_files_per_trigger)
    totals = (
        entries.select("staff_id", "work_date", "hours")
        .join(staff.select("staff_id", "department"), "staff_id")
        .groupBy("department", F.year("work_date").alias("year"), F.month("work_date").alias("month"))
        .agg(F.sum("hours").cast(HOURS_SUM).alias("total_hours"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output, "totals"))

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hours_by_department_month_view(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output, "totals"))


# ------------------------------------------------------- latest SIRENE profiles

PROFILE_LOG_SCHEMA = (
    "siren string, doc_id bigint, fetched_at timestamp_ntz, has_period boolean, denomination string, "
    "code_ape string, activite_principale string, date_creation string, status string, date_debut string, "
    "date_fin string, categorie_juridique string, nic_siege string, economie_sociale_solidaire string"
)


def start_registry_profiles(
    spark: SparkSession,
    location: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse arriving SIRENE replies; append each batch's newest profile per company and its malformed replies."""
    docs = read_stream(spark, "registry_docs", location, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        valid, malformed = registry.parse_replies(batch, "sirene", registry.SIRENE_ROOT)
        profiles = registry.latest_per_company(registry.sirene_profiles(valid)).select(*registry.PROFILE_COLUMNS)
        _append_batch(profiles, output, "profiles", batch_id)
        _append_batch(malformed, output, "malformed", batch_id)
        if _merge_is_due(batch_id):
            _merge_log(spark, registry_profiles_view(spark, output), output, "profiles", batch_id)

    writer = docs.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def registry_profiles_view(spark: SparkSession, output: str) -> DataFrame:
    """Current profile per company: the logged profile with the greatest (fetched_at, doc_id)."""
    log = _read_log(spark, output, "profiles", PROFILE_LOG_SCHEMA)
    values = [c for c in registry.PROFILE_COLUMNS if c not in ("siren", "fetched_at", "doc_id")]
    return latest_per_key(log, ["siren"], ["fetched_at", "doc_id"], values).select(*registry.PROFILE_COLUMNS)


# ------------------------------------------------------------ timesheet ingest

DAY_LOG_SCHEMA = (
    "workbook string, uploaded_at timestamp_ntz, sheet string, row_idx int, day int, staff_id bigint, "
    "work_date date, entry_type string, client_name string, client_id bigint, engagement_id bigint, "
    "task_code string, activity string, comment string, hours decimal(12,4), engagement_code string, "
    "reject_reason string"
)
SHEET_LOG_SCHEMA = "workbook string, uploaded_at timestamp_ntz, sheet string, has_text boolean, example string"


def sheet_flags(rows: DataFrame) -> DataFrame:
    """Per (workbook, upload, sheet): whether a day cell of either block holds text."""
    in_blocks = F.col("row_idx").between(*timesheets.BILLABLE_ROWS) | F.col("row_idx").between(
        *timesheets.NON_BILLABLE_ROWS
    )
    texts = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(timesheets.DAYS - 1)),
            lambda k: F.get(F.col("cells"), k + timesheets.FIXED_COLUMNS),
        ),
        lambda c: timesheets.is_text(c),
    )
    example = F.when(in_blocks, F.get(texts, 0))
    return rows.groupBy("workbook", "uploaded_at", "sheet").agg(
        F.min(example).alias("example")
    ).select("workbook", "uploaded_at", "sheet", F.col("example").isNotNull().alias("has_text"), "example")


def start_timesheet_ingest(
    spark: SparkSession,
    location: str,
    output: str,
    checkpoint: str,
    clients: DataFrame,
    engagements: DataFrame,
    activities: DataFrame,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Unpivot and resolve arriving sheet rows; log day rows and sheet flags per micro-batch."""
    rows = read_stream(spark, "sheet_rows", location, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        days = timesheets.resolve_day_rows(
            timesheets.day_rows(batch, extra=["uploaded_at"]), clients, engagements, activities, extra=["uploaded_at"]
        )
        _append_batch(days, output, "days", batch_id)
        _append_batch(sheet_flags(batch), output, "sheets", batch_id)
        if _merge_is_due(batch_id):
            sheets, days = _current_uploads(spark, output)
            _merge_log(spark, days, output, "days", batch_id)
            _merge_log(spark, sheets, output, "sheets", batch_id)

    writer = rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _current_uploads(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """Sheet flags and day rows of each workbook's latest upload."""
    sheets = _read_log(spark, output, "sheets", SHEET_LOG_SCHEMA)
    # A sheet row that was stored twice is logged twice, perhaps by two micro-batches; its hours count once.
    days = _read_log(spark, output, "days", DAY_LOG_SCHEMA).dropDuplicates(
        ["workbook", "uploaded_at", "sheet", "row_idx", "day"]
    )
    latest = sheets.groupBy("workbook").agg(F.max("uploaded_at").alias("uploaded_at"))
    upload = ["workbook", "uploaded_at"]
    return tuple(log.join(latest, upload, "left_semi").select(*log.columns) for log in (sheets, days))


def upload_times_view(spark: SparkSession, output: str) -> DataFrame:
    """``workbook, saved_at``: when each workbook was last uploaded."""
    sheets, _ = _current_uploads(spark, output)
    return sheets.groupBy("workbook").agg(F.max("uploaded_at").alias("saved_at"))


def timesheet_ingest_view(spark: SparkSession, output: str) -> timesheets.IngestResult:
    """Accepted, rejected and failed rows of each workbook's latest upload, from the logs."""
    current_sheets, days = _current_uploads(spark, output)
    failed = (
        current_sheets.groupBy("workbook", "sheet")
        .agg(F.max(F.col("has_text").cast("int")).alias("has_text"), F.min("example").alias("example"))
        .where("has_text = 1")
        .select("workbook", "sheet", F.lit("text_in_day_cell").alias("reason"), "example")
    )
    current = days.join(failed.select("workbook", "sheet"), ["workbook", "sheet"], "left_anti")
    accepted = current.where(F.col("reject_reason").isNull()).select(*timesheets.INGEST_COLUMNS)
    rejected = current.where(F.col("reject_reason").isNotNull())
    return timesheets.IngestResult(accepted, rejected, failed)
