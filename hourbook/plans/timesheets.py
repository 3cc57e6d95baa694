"""Named timesheet jobs: ingest of uploaded weekly sheets, re-upload review, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.operators import timesheets
from hourbook.sources.tables import Tables


def ingest(t: Tables) -> timesheets.IngestResult:
    return timesheets.ingest_weekly_timesheets(t.sheet_rows, t.firm_clients, t.engagements, t.activities)


def ingest_weekly_timesheets(spark: SparkSession, location: str) -> DataFrame:
    """Accepted time entries from the latest upload of every workbook."""
    return ingest(Tables(spark, location)).accepted


SHEET_DAYS_SQL = r"""
latest AS (
  SELECT DISTINCT * FROM sheet_rows s
  WHERE uploaded_at = (SELECT MAX(uploaded_at) FROM sheet_rows t WHERE t.workbook = s.workbook)),
days AS (
  SELECT l.workbook, l.sheet, l.row_idx, l.staff_id, l.cells, d.k AS day,
    trim(l.header[7 + d.k]) AS h, l.cells[7 + d.k] AS c
  FROM latest l CROSS JOIN range(0, 7) d(k)),
cells AS (
  SELECT *,
    c IS NULL OR trim(c) = '' AS c_blank,
    CASE WHEN NOT (c IS NULL OR trim(c) = '') THEN TRY_CAST(trim(c) AS DECIMAL(12,4)) END AS c_num,
    CASE WHEN regexp_matches(h, '^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$')
           THEN CAST(try_strptime(substr(h, 1, 10), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(h, '^\d{1,2}/\d{1,2}/\d{4}$')
           THEN CAST(try_strptime(h, '%m/%d/%Y') AS DATE) END AS work_date
  FROM days),
failed AS (
  SELECT DISTINCT workbook, sheet FROM cells
  WHERE (row_idx BETWEEN 1 AND 39 OR row_idx BETWEEN 41 AND 53) AND NOT c_blank AND c_num IS NULL),
picked AS (
  SELECT x.*,
    CASE WHEN row_idx BETWEEN 1 AND 39 THEN 'Facturables' ELSE 'Non facturables' END AS entry_type
  FROM cells x
  WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.workbook = x.workbook AND f.sheet = x.sheet)
    AND c_num IS NOT NULL AND c_num <> 0
    AND ((row_idx BETWEEN 1 AND 39 AND NOT (cells[1] IS NULL OR trim(cells[1]) = ''))
      OR (row_idx BETWEEN 41 AND 53 AND NOT COALESCE(
            CASE WHEN NOT (cells[6] IS NULL OR trim(cells[6]) = '')
                 THEN TRY_CAST(trim(cells[6]) AS DOUBLE) END = 0, FALSE)))),
resolved AS (
  SELECT p.*,
    (SELECT MIN(client_id) FROM firm_clients c WHERE c.client_name = p.cells[2]) AS cid,
    (SELECT activity FROM activities a WHERE a.task_code = p.cells[4]
       ORDER BY activity_id LIMIT 1) AS act
  FROM picked p),
resolved2 AS (
  SELECT r.*, (SELECT MIN(engagement_id) FROM engagements g
               WHERE g.client_id = r.cid AND g.engagement_code = r.cells[3]) AS eid
  FROM resolved r),
judged AS (
  SELECT workbook, sheet, row_idx, day, staff_id, work_date, entry_type,
    CASE WHEN entry_type = 'Facturables' THEN cells[2] END AS client_name,
    CASE WHEN entry_type = 'Facturables' THEN cid END AS client_id,
    CASE WHEN entry_type = 'Facturables' THEN eid END AS engagement_id,
    cells[4] AS task_code,
    CASE WHEN entry_type <> 'Facturables' THEN act END AS activity,
    CASE WHEN cells[5] IS NULL OR trim(cells[5]) = '' THEN '' ELSE cells[5] END AS comment,
    CAST(TRY_CAST(trim(c) AS DECIMAL(12,4)) AS DECIMAL(12,4)) AS hours,
    CASE WHEN work_date IS NULL THEN 'null_date'
         WHEN entry_type = 'Facturables' AND cid IS NULL THEN 'unknown_client'
         WHEN entry_type = 'Facturables' AND eid IS NULL THEN 'unknown_engagement'
         WHEN entry_type <> 'Facturables' AND act IS NULL THEN 'unknown_task' END AS reject_reason
  FROM resolved2)
"""

INGEST_WEEKLY_TIMESHEETS_SQL = "WITH " + SHEET_DAYS_SQL + """
SELECT workbook, sheet, row_idx, day, staff_id, work_date, entry_type, client_name, client_id,
  engagement_id, task_code, activity, comment, hours
FROM judged WHERE reject_reason IS NULL
"""


def timesheet_reupload_diff(spark: SparkSession, location: str) -> DataFrame:
    return timesheets.timesheet_reupload_diff(Tables(spark, location).sheet_rows)


TIMESHEET_REUPLOAD_DIFF_SQL = """
WITH uploads AS (SELECT DISTINCT workbook, uploaded_at FROM sheet_rows),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY workbook ORDER BY uploaded_at DESC) AS k FROM uploads),
new AS (
  SELECT DISTINCT s.workbook, s.sheet, s.row_idx, s.cells FROM sheet_rows s
  JOIN ranked r ON r.workbook = s.workbook AND r.uploaded_at = s.uploaded_at AND r.k = 1
  WHERE s.workbook IN (SELECT workbook FROM ranked WHERE k = 2)),
old AS (
  SELECT DISTINCT s.workbook, s.sheet, s.row_idx, s.cells FROM sheet_rows s
  JOIN ranked r ON r.workbook = s.workbook AND r.uploaded_at = s.uploaded_at AND r.k = 2),
both_ AS (
  SELECT COALESCE(n.workbook, o.workbook) AS workbook, COALESCE(n.sheet, o.sheet) AS sheet,
    COALESCE(n.row_idx, o.row_idx) AS row_idx, o.cells AS old_cells, n.cells AS new_cells
  FROM new n FULL OUTER JOIN old o
    ON n.workbook = o.workbook AND n.sheet = o.sheet AND n.row_idx = o.row_idx),
pos AS (
  SELECT b.*, p.col FROM both_ b,
    range(0, greatest(COALESCE(len(b.old_cells), 0), COALESCE(len(b.new_cells), 0))) p(col))
SELECT workbook, sheet, row_idx, CAST(col AS INTEGER) AS col, old_cells[col + 1] AS old_value,
  new_cells[col + 1] AS new_value
FROM pos
WHERE COALESCE(old_cells[col + 1], '') <> COALESCE(new_cells[col + 1], '')
  AND NOT ((old_cells IS NULL OR new_cells IS NULL)
           AND trim(COALESCE(old_cells[col + 1], new_cells[col + 1], '')) = '')
"""


def timesheet_vs_stored_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return timesheets.timesheet_vs_stored_reconciliation(ingest(t).accepted, t.time_entries)


TIMESHEET_VS_STORED_RECONCILIATION_SQL = "WITH " + SHEET_DAYS_SQL + """,
sheet AS (
  SELECT staff_id, work_date, SUM(hours) AS h FROM judged WHERE reject_reason IS NULL GROUP BY 1, 2),
stored AS (SELECT staff_id, work_date, SUM(hours) AS h FROM time_entries GROUP BY 1, 2)
SELECT s.staff_id, s.work_date, CAST(s.h AS DECIMAL(22,4)) AS sheet_hours,
  CAST(COALESCE(t.h, 0) AS DECIMAL(22,4)) AS stored_hours,
  CAST(s.h - COALESCE(t.h, 0) AS DECIMAL(23,4)) AS difference
FROM sheet s LEFT JOIN stored t ON t.staff_id = s.staff_id AND t.work_date = s.work_date
"""
