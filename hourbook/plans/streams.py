"""Named streaming jobs, run to completion over the tables present now.

Each job starts its stream with an ``availableNow`` trigger (process what has
arrived, then stop), writes below a fresh folder of ``spark.checkpoint.dir``,
and returns the current-state view. Run the same ``start_*`` function with a
processing-time trigger to keep the tables current as files arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hourbook.session import scratch_path
from hourbook.sources.tables import Tables
from hourbook.streaming import incremental


def stream_hours_by_department_month(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    output = output or scratch_path(spark, "hours-by-department-month")
    t = Tables(spark, location)
    query = incremental.start_hours_by_department_month(
        spark, location, output, os.path.join(output, "_checkpoint"), t.staff
    )
    query.awaitTermination()
    return incremental.hours_by_department_month_view(spark, output)


STREAM_HOURS_BY_DEPARTMENT_MONTH_SQL = """
SELECT s.department, CAST(year(e.work_date) AS INTEGER) AS year,
  CAST(month(e.work_date) AS INTEGER) AS month, CAST(SUM(e.hours) AS DECIMAL(22,4)) AS total_hours
FROM time_entries e JOIN staff s USING (staff_id)
GROUP BY 1, 2, 3
"""


def stream_registry_latest_profiles(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    output = output or scratch_path(spark, "registry-profiles")
    query = incremental.start_registry_profiles(spark, location, output, os.path.join(output, "_checkpoint"))
    query.awaitTermination()
    return incremental.registry_profiles_view(spark, output)


def stream_timesheet_ingest(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    output = output or scratch_path(spark, "timesheet-ingest")
    t = Tables(spark, location)
    query = incremental.start_timesheet_ingest(
        spark, location, output, os.path.join(output, "_checkpoint"), t.firm_clients, t.engagements, t.activities
    )
    query.awaitTermination()
    return incremental.timesheet_ingest_view(spark, output).accepted
