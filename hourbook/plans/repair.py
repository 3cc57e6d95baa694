"""Named jobs that repair stored records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.operators import repair
from hourbook.plans.timesheets import SHEET_DAYS_SQL
from hourbook.sources.tables import Tables

MERGED_TABLES = ["firm_clients", *repair.LINKS]
FOLDED_NAME_SQL = "lower(upper(regexp_replace({}, '^\\s+|\\s+$', '', 'g')))"


def relink_lost_hours(spark: SparkSession, location: str) -> DataFrame:
    """Where stored billable hours belong that no bill can include."""
    t = Tables(spark, location)
    return repair.relink_lost_hours(t.time_entries, t.engagements, t.firm_clients)


RELINK_LOST_HOURS_SQL = f"""
WITH lost AS (
  SELECT * FROM time_entries e
  WHERE entry_type IN ('Facturables', 'Facturable') AND NOT EXISTS (
    SELECT 1 FROM engagements g WHERE g.engagement_id = e.engagement_id AND g.client_id = e.client_id)),
named AS (
  SELECT {FOLDED_NAME_SQL.format('client_name')} AS folded, MIN(client_id) AS client_id
  FROM firm_clients GROUP BY 1 HAVING COUNT(*) = 1),
found AS (
  SELECT l.entry_id, l.hours, l.work_date, g.engagement_id AS own,
    COALESCE(g.client_id, c.client_id, n.client_id) AS client_id
  FROM lost l
  LEFT JOIN engagements g ON g.engagement_id = l.engagement_id
  LEFT JOIN firm_clients c ON c.client_id = l.client_id
  LEFT JOIN named n ON n.folded = {FOLDED_NAME_SQL.format('l.client_name')}),
judged AS (
  SELECT f.*,
    (SELECT COUNT(DISTINCT engagement_code) FROM engagements g
     WHERE g.client_id = f.client_id AND substr(engagement_code, 2, 7) = strftime(f.work_date, '%Y-%m')) AS codes,
    (SELECT MIN(engagement_id) FROM engagements g
     WHERE g.client_id = f.client_id AND substr(engagement_code, 2, 7) = strftime(f.work_date, '%Y-%m')) AS candidate
  FROM found f)
SELECT entry_id, client_id, CASE WHEN own IS NOT NULL THEN own WHEN codes = 1 THEN candidate END AS engagement_id, hours,
  CASE WHEN own IS NOT NULL OR codes = 1 THEN 'relinked' WHEN codes > 1 THEN 'ambiguous' ELSE 'not_found' END AS outcome
FROM judged
"""


def merge(t: Tables) -> repair.Merge:
    return repair.merge_duplicates({name: t[name] for name in MERGED_TABLES})


def merge_duplicate_records(spark: SparkSession, location: str) -> DataFrame:
    """Every link that a merge of duplicate clients and engagements points at the surviving record."""
    return merge(Tables(spark, location)).changes


MERGE_DUPLICATE_RECORDS_SQL = f"""
WITH named AS (SELECT *, {FOLDED_NAME_SQL.format('client_name')} AS folded FROM firm_clients),
survivors AS (SELECT folded, MIN(client_id) AS new_id FROM named GROUP BY 1 HAVING COUNT(DISTINCT siren) < 2),
clients AS (SELECT client_id AS old_id, new_id FROM named JOIN survivors USING (folded) WHERE client_id <> new_id),
moved AS (
  SELECT engagement_id, engagement_code, COALESCE(new_id, client_id) AS client_id
  FROM engagements LEFT JOIN clients ON old_id = client_id),
missions AS (
  SELECT engagement_id AS old_id, MIN(engagement_id) OVER (PARTITION BY client_id, engagement_code) AS new_id
  FROM moved QUALIFY old_id <> new_id)
SELECT 'client_files' AS table_name, file_id AS row_id, 'client_id' AS column_name, old_id, new_id
FROM client_files JOIN clients ON old_id = client_id
UNION ALL SELECT 'engagements', engagement_id, 'client_id', c.old_id, c.new_id
FROM engagements JOIN clients c ON c.old_id = client_id WHERE engagement_id NOT IN (SELECT old_id FROM missions)
UNION ALL SELECT 'time_entries', entry_id, 'client_id', old_id, new_id FROM time_entries JOIN clients ON old_id = client_id
UNION ALL SELECT 'time_entries', entry_id, 'engagement_id', old_id, new_id FROM time_entries JOIN missions ON old_id = engagement_id
UNION ALL SELECT 'mileage', mileage_id, 'engagement_id', old_id, new_id FROM mileage JOIN missions ON old_id = engagement_id
UNION ALL SELECT 'expenses', expense_id, 'client_id', old_id, new_id FROM expenses JOIN clients ON old_id = client_id
UNION ALL SELECT 'expenses', expense_id, 'engagement_id', old_id, new_id FROM expenses JOIN missions ON old_id = engagement_id
"""


def recover_rejected_timesheet_rows(spark: SparkSession, location: str) -> DataFrame:
    """Sheet hours refused for their client name or engagement, with what the client code on the sheet leads to."""
    t = Tables(spark, location)
    return repair.recover_rejected_rows(t.sheet_rows, t.firm_clients, t.engagements, t.activities).select(
        "workbook", "sheet", "row_idx", "day", "staff_id", "work_date", "client_code", "client_name", "engagement_code",
        "client_id", "engagement_id", "hours",
    )


RECOVER_REJECTED_TIMESHEET_ROWS_SQL = "WITH " + SHEET_DAYS_SQL + """,
refused AS (
  SELECT *, (SELECT MIN(client_id) FROM firm_clients c WHERE c.client_code = r.cells[1]) AS coded
  FROM resolved2 r
  WHERE entry_type = 'Facturables' AND work_date IS NOT NULL AND (cid IS NULL OR eid IS NULL))
SELECT workbook, sheet, row_idx, CAST(day AS INTEGER) AS day, staff_id, work_date, cells[1] AS client_code,
  cells[2] AS client_name, cells[3] AS engagement_code, coded AS client_id,
  (SELECT MIN(engagement_id) FROM engagements g WHERE g.client_id = r.coded AND g.engagement_code = r.cells[3]) AS engagement_id,
  CAST(c_num AS DECIMAL(12,4)) AS hours
FROM refused r
"""
