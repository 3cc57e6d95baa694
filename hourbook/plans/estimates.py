"""Named jobs that estimate with sketches; each has exact SQL that the estimate must stay close to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.operators import sketches
from hourbook.sources.tables import Tables


def approx_distinct_clients_by_staff_month(spark: SparkSession, location: str) -> DataFrame:
    entries = Tables(spark, location).time_entries
    return sketches.distinct_clients_by_staff_month(entries).drop("clients_sketch")


EXACT_DISTINCT_CLIENTS_BY_STAFF_MONTH_SQL = """
SELECT staff_id, CAST(year(work_date) AS INTEGER) AS year, CAST(month(work_date) AS INTEGER) AS month,
  CAST(COUNT(DISTINCT client_id) AS DOUBLE) AS clients_estimate
FROM time_entries WHERE client_id IS NOT NULL GROUP BY 1, 2, 3
"""


def approx_person_day_hours_percentiles(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return sketches.person_day_hours_percentiles(t.time_entries, t.staff)


EXACT_PERSON_DAY_HOURS_PERCENTILES_SQL = """
WITH d AS (
  SELECT s.department, CAST(SUM(e.hours) AS DOUBLE) AS v
  FROM time_entries e JOIN staff s USING (staff_id) GROUP BY e.staff_id, e.work_date, s.department)
SELECT department, COUNT(*) AS days,
  quantile_disc(v, 0.5) AS p50, quantile_disc(v, 0.9) AS p90, quantile_disc(v, 0.99) AS p99
FROM d GROUP BY department
"""


def approx_heavy_hitter_clients(spark: SparkSession, location: str) -> DataFrame:
    return sketches.heavy_hitter_clients(Tables(spark, location).time_entries)


EXACT_HEAVY_HITTER_CLIENTS_SQL = """
WITH c AS (
  SELECT client_id, CAST(SUM(hours) AS DOUBLE) AS h FROM time_entries
  WHERE entry_type = 'Facturables' AND client_id IS NOT NULL GROUP BY 1)
SELECT client_id, h AS hours_estimate, h / SUM(h) OVER () AS share_estimate
FROM c QUALIFY h / SUM(h) OVER () >= 0.01
"""
