"""Named reporting jobs: read a folder of tables, return the report.

Each job takes ``(spark, location)`` plus its report parameters, and each has a
plain SQL statement beside it that states the same result over the same tables
(registered as views under their names). The test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.operators import reports
from hourbook.operators import listings
from hourbook.sources.tables import Tables

REPORT_YEAR = 2025
REPORT_MONTH = 11
REPORT_AS_OF = "2025-11-15"
FIRST_WEEK = "2023-01-02"
LAST_WEEK = "2025-12-29"


def hours_by_department(spark: SparkSession, location: str, year: int = REPORT_YEAR,
                        month: int = REPORT_MONTH) -> DataFrame:
    t = Tables(spark, location)
    return reports.hours_by_department(t.time_entries, t.staff, year, month)


HOURS_BY_DEPARTMENT_SQL = """
SELECT s.department, CAST(SUM(e.hours) AS DECIMAL(22,4)) AS total_hours
FROM time_entries e JOIN staff s ON s.staff_id = e.staff_id
WHERE e.work_date >= DATE '2025-11-01' AND e.work_date < DATE '2025-12-01'
GROUP BY s.department
"""


def department_month_over_month(spark: SparkSession, location: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return reports.department_month_over_month(t.time_entries, t.staff, as_of)


DEPARTMENT_MONTH_OVER_MONTH_SQL = """
WITH cur AS (
  SELECT s.department, SUM(e.hours) AS h FROM time_entries e JOIN staff s USING (staff_id)
  WHERE e.work_date >= DATE '2025-11-01' AND e.work_date < DATE '2025-12-01' GROUP BY 1),
prev AS (
  SELECT s.department, SUM(e.hours) AS h FROM time_entries e JOIN staff s USING (staff_id)
  WHERE e.work_date >= DATE '2025-10-01' AND e.work_date < DATE '2025-11-01' GROUP BY 1),
m AS (
  SELECT COALESCE(cur.department, prev.department) AS department,
         CAST(COALESCE(cur.h, 0) AS DECIMAL(22,4)) AS current_hours,
         CAST(COALESCE(prev.h, 0) AS DECIMAL(22,4)) AS previous_hours
  FROM cur FULL OUTER JOIN prev ON cur.department = prev.department)
SELECT department, current_hours, previous_hours,
  (CAST(current_hours AS DOUBLE) - CAST(previous_hours AS DOUBLE)) * 100.0
  / CASE WHEN previous_hours = 0 THEN 10000000000000.0 ELSE CAST(previous_hours AS DOUBLE) END
  AS change_pct
FROM m
"""


def department_scorecard(spark: SparkSession, location: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return reports.department_scorecard(t.time_entries, t.staff, as_of)


DEPARTMENT_SCORECARD_SQL = """
WITH cards(department, label) AS (VALUES
  ('Audit', 'Audit'), ('Surveillance', 'Surveillance'), ('Tenue', 'Tenue'),
  ('Social / Paie', 'Social / Paie'), ('Secrétariat', 'Secrétariat'),
  ('Expert comptable associé', 'Expertise Comptable')),
mom AS (""" + DEPARTMENT_MONTH_OVER_MONTH_SQL + """)
SELECT c.department, c.label,
  COALESCE(m.current_hours, CAST(0 AS DECIMAL(22,4))) AS current_hours,
  COALESCE(m.previous_hours, CAST(0 AS DECIMAL(22,4))) AS previous_hours,
  COALESCE(ROUND(m.change_pct, 2), 0.0) AS change_pct
FROM cards c LEFT JOIN mom m ON m.department = c.department
"""


def non_billable_by_department(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reports.non_billable_by_department(t.time_entries, t.staff)


NON_BILLABLE_BY_DEPARTMENT_SQL = """
SELECT s.department, CAST(SUM(e.hours) AS DECIMAL(22,4)) AS total_hours
FROM time_entries e JOIN staff s USING (staff_id)
WHERE e.entry_type = 'Non facturables'
GROUP BY s.department
"""


def monthly_total_hours(spark: SparkSession, location: str) -> DataFrame:
    return reports.monthly_total_hours(Tables(spark, location).time_entries)


MONTHLY_TOTAL_HOURS_SQL = """
SELECT CAST(date_trunc('month', work_date) AS DATE) AS month,
       CAST(SUM(hours) AS DECIMAL(22,4)) AS total_hours
FROM time_entries GROUP BY 1
"""


def hours_by_engagement_type(spark: SparkSession, location: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return reports.hours_by_engagement_type(t.time_entries, t.engagements, as_of)


HOURS_BY_ENGAGEMENT_TYPE_SQL = """
SELECT COALESCE(g.engagement_type, 'Non facturable') AS engagement_type,
       CAST(SUM(e.hours) AS DECIMAL(22,4)) AS total_hours
FROM time_entries e LEFT JOIN engagements g ON g.engagement_id = e.engagement_id
WHERE e.work_date >= DATE '2025-11-01' AND e.work_date < DATE '2025-12-01'
GROUP BY 1
"""


def daily_billable_hours(spark: SparkSession, location: str) -> DataFrame:
    return reports.daily_billable_hours(Tables(spark, location).time_entries)


DAILY_BILLABLE_HOURS_SQL = """
SELECT work_date, CAST(SUM(hours) AS DECIMAL(22,4)) AS total_hours
FROM time_entries WHERE entry_type = 'Facturables' GROUP BY work_date
"""


def monthly_billable_trend(spark: SparkSession, location: str) -> DataFrame:
    return reports.monthly_billable_trend(Tables(spark, location).time_entries)


MONTHLY_BILLABLE_TREND_SQL = """
SELECT CAST(year(work_date) AS INTEGER) AS year, CAST(month(work_date) AS INTEGER) AS month,
  (['Janvier','Février','Mars','Avril','Mai','Juin','Juillet','Août','Septembre',
    'Octobre','Novembre','Décembre'])[month(work_date)] AS month_name,
  CAST(SUM(hours) AS DECIMAL(22,4)) AS total_hours
FROM time_entries WHERE entry_type = 'Facturables' GROUP BY 1, 2, 3
"""


def partner_hours_share(spark: SparkSession, location: str, year: int = REPORT_YEAR,
                        month: int = REPORT_MONTH) -> DataFrame:
    t = Tables(spark, location)
    return reports.partner_hours_share(t.time_entries, t.engagements, t.client_files, t.staff, year, month)


PARTNER_HOURS_SHARE_SQL = """
WITH p AS (
  SELECT f.partner_id, s.last_name || ' ' || s.first_name AS partner, SUM(e.hours) AS h
  FROM time_entries e
  JOIN engagements g ON g.engagement_id = e.engagement_id
  JOIN client_files f ON f.file_id = g.file_id
  JOIN staff s ON s.staff_id = f.partner_id
  WHERE e.entry_type = 'Facturables'
    AND e.work_date >= DATE '2025-11-01' AND e.work_date < DATE '2025-12-01'
  GROUP BY 1, 2)
SELECT partner_id, partner, CAST(h AS DECIMAL(22,4)) AS partner_hours,
  CAST(SUM(h) OVER () AS DECIMAL(22,4)) AS total_hours,
  CAST(h AS DOUBLE) * 100.0 / CAST(SUM(h) OVER () AS DOUBLE) AS share_pct
FROM p
"""


def export_partner_reports(spark: SparkSession, location: str) -> DataFrame:
    """Billable hours per partner and month: the rows that the monthly export files hold."""
    t = Tables(spark, location)
    return reports.partner_hours_by_month(t.time_entries, t.engagements, t.client_files, t.staff)


EXPORT_PARTNER_REPORTS_SQL = """
SELECT CAST(year(e.work_date) AS INTEGER) AS year, CAST(month(e.work_date) AS INTEGER) AS month,
  f.partner_id, s.last_name || ' ' || s.first_name AS partner,
  CAST(SUM(e.hours) AS DECIMAL(22,4)) AS partner_hours
FROM time_entries e
JOIN engagements g ON g.engagement_id = e.engagement_id
JOIN client_files f ON f.file_id = g.file_id
JOIN staff s ON s.staff_id = f.partner_id
WHERE e.entry_type = 'Facturables'
GROUP BY 1, 2, 3, 4
"""


def staff_hours_by_type(spark: SparkSession, location: str, year: int = REPORT_YEAR,
                        month: int = REPORT_MONTH) -> DataFrame:
    t = Tables(spark, location)
    return reports.staff_hours_by_type(t.time_entries, t.staff, year, month)


STAFF_HOURS_BY_TYPE_SQL = """
SELECT e.staff_id, s.last_name || ' ' || s.first_name AS person, e.entry_type,
       CAST(SUM(e.hours) AS DECIMAL(22,4)) AS total_hours
FROM time_entries e JOIN staff s USING (staff_id)
WHERE e.work_date >= DATE '2025-11-01' AND e.work_date < DATE '2025-12-01'
GROUP BY 1, 2, 3
"""


def staff_month_over_month(spark: SparkSession, location: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    t = Tables(spark, location)
    return reports.staff_month_over_month(t.time_entries, t.staff, as_of)


STAFF_MONTH_OVER_MONTH_SQL = """
WITH grid AS (
  SELECT staff_id, t.entry_type FROM staff,
  (VALUES ('Facturables'), ('Non facturables')) t(entry_type)),
sums AS (
  SELECT staff_id, entry_type,
    SUM(CASE WHEN work_date >= DATE '2025-11-01' THEN hours ELSE 0 END) AS cur,
    SUM(CASE WHEN work_date < DATE '2025-11-01' THEN hours ELSE 0 END) AS prev
  FROM time_entries
  WHERE work_date >= DATE '2025-10-01' AND work_date < DATE '2025-12-01'
  GROUP BY 1, 2),
m AS (
  SELECT g.staff_id, g.entry_type,
    CAST(COALESCE(s.cur, 0) AS DECIMAL(22,4)) AS current_hours,
    CAST(COALESCE(s.prev, 0) AS DECIMAL(22,4)) AS previous_hours
  FROM grid g LEFT JOIN sums s ON s.staff_id = g.staff_id AND s.entry_type = g.entry_type)
SELECT *, (CAST(current_hours AS DOUBLE) - CAST(previous_hours AS DOUBLE)) * 100.0
  / CASE WHEN previous_hours = 0 THEN 10000000000000.0 ELSE CAST(previous_hours AS DOUBLE) END
  AS change_pct
FROM m
"""


def staff_hours_by_client(spark: SparkSession, location: str, year: int = REPORT_YEAR,
                          month: int = REPORT_MONTH) -> DataFrame:
    t = Tables(spark, location)
    return reports.staff_hours_by_client(t.time_entries, t.staff, year, month)


STAFF_HOURS_BY_CLIENT_SQL = """
SELECT e.staff_id, e.client_name, CAST(SUM(e.hours) AS DECIMAL(22,4)) AS total_hours
FROM time_entries e JOIN staff s USING (staff_id)
WHERE e.work_date >= DATE '2025-11-01' AND e.work_date < DATE '2025-12-01'
GROUP BY 1, 2
"""


def staff_monthly_hour_balance(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reports.staff_monthly_hour_balance(t.time_entries, t.staff)


STAFF_MONTHLY_HOUR_BALANCE_SQL = """
SELECT e.staff_id, CAST(year(e.work_date) AS INTEGER) AS year,
  CAST(month(e.work_date) AS INTEGER) AS month,
  CAST(SUM(e.hours) AS DECIMAL(22,4)) AS real_hours,
  CAST(SUM(CASE WHEN e.entry_type = 'Facturables' THEN e.hours ELSE 0 END) AS DECIMAL(22,4))
    AS billable_hours,
  CAST(SUM(CASE WHEN e.entry_type = 'Non facturables' THEN e.hours ELSE 0 END) AS DECIMAL(22,4))
    AS non_billable_hours,
  s.weekly_hours
FROM time_entries e JOIN staff s USING (staff_id)
GROUP BY e.staff_id, 2, 3, s.weekly_hours
"""


def staff_billable_utilization(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reports.staff_billable_utilization(t.time_entries, t.staff)


STAFF_BILLABLE_UTILIZATION_SQL = """
WITH b AS (""" + STAFF_MONTHLY_HOUR_BALANCE_SQL + """)
SELECT staff_id, year, month, real_hours, billable_hours,
  CASE WHEN real_hours <> 0
       THEN CAST(billable_hours AS DOUBLE) * 100.0 / CAST(real_hours AS DOUBLE) END
    AS utilization_pct
FROM b
"""


def weekly_timesheet_completeness(spark: SparkSession, location: str, first_week: str = FIRST_WEEK,
                                  last_week: str = LAST_WEEK) -> DataFrame:
    t = Tables(spark, location)
    return reports.weekly_timesheet_completeness(t.time_entries, t.staff, first_week, last_week)


WEEKLY_TIMESHEET_COMPLETENESS_SQL = """
WITH weeks AS (
  SELECT CAST(w AS DATE) AS week_start
  FROM range(TIMESTAMP '2023-01-02', TIMESTAMP '2026-01-05', INTERVAL 7 DAY) t(w)),
booked AS (
  SELECT staff_id, CAST(date_trunc('week', work_date) AS DATE) AS week_start, SUM(hours) AS h
  FROM time_entries GROUP BY 1, 2)
SELECT s.staff_id, w.week_start, s.weekly_hours,
  CAST(COALESCE(b.h, 0) AS DECIMAL(22,4)) AS booked_hours,
  CAST(s.weekly_hours - COALESCE(b.h, 0) AS DECIMAL(23,4)) AS shortfall
FROM staff s CROSS JOIN weeks w
LEFT JOIN booked b ON b.staff_id = s.staff_id AND b.week_start = w.week_start
"""


def late_bookings(spark: SparkSession, location: str) -> DataFrame:
    return reports.late_bookings(Tables(spark, location).time_entries)


LATE_BOOKINGS_SQL = """
SELECT CAST(year(work_date) AS INTEGER) AS year, CAST(month(work_date) AS INTEGER) AS month,
  COUNT(*) AS entries,
  COUNT(*) FILTER (WHERE created_at >= CAST(work_date + INTERVAL 31 DAY AS TIMESTAMP))
    AS late_entries,
  CAST(COALESCE(SUM(hours) FILTER (
    WHERE created_at >= CAST(work_date + INTERVAL 31 DAY AS TIMESTAMP)), 0) AS DECIMAL(22,4))
    AS late_hours
FROM time_entries GROUP BY 1, 2
"""


def duplicate_bookings(spark: SparkSession, location: str) -> DataFrame:
    return reports.duplicate_bookings(Tables(spark, location).time_entries)


DUPLICATE_BOOKINGS_SQL = """
SELECT MIN(entry_id) AS first_entry_id, staff_id, work_date, COUNT(*) AS copies,
  CAST(hours * (COUNT(*) - 1) AS DECIMAL(22,4)) AS extra_hours
FROM time_entries
GROUP BY staff_id, work_date, hours, entry_type, client_name, client_id, engagement_id,
  activity, comment, task_code
HAVING COUNT(*) >= 2
"""


def hours_by_client_month(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reports.hours_by_client_month(t.time_entries, t.firm_clients)


HOURS_BY_CLIENT_MONTH_SQL = """
SELECT e.client_id, c.client_name, CAST(year(e.work_date) AS INTEGER) AS year,
  CAST(month(e.work_date) AS INTEGER) AS month, COUNT(*) AS entries,
  CAST(SUM(e.hours) AS DECIMAL(22,4)) AS total_hours,
  CAST(SUM(CASE WHEN e.entry_type = 'Facturables' THEN e.hours ELSE 0 END) AS DECIMAL(22,4))
    AS billable_hours
FROM time_entries e LEFT JOIN firm_clients c ON c.client_id = e.client_id
WHERE e.client_id IS NOT NULL
GROUP BY e.client_id, c.client_name, 3, 4
"""


def non_billable_by_activity_month(spark: SparkSession, location: str) -> DataFrame:
    return reports.non_billable_by_activity_month(Tables(spark, location).time_entries)


NON_BILLABLE_BY_ACTIVITY_MONTH_SQL = """
SELECT task_code, CAST(year(work_date) AS INTEGER) AS year,
  CAST(month(work_date) AS INTEGER) AS month, COUNT(*) AS entries,
  CAST(SUM(hours) AS DECIMAL(22,4)) AS total_hours
FROM time_entries WHERE entry_type = 'Non facturables' GROUP BY 1, 2, 3
"""


def travel_and_expenses_by_staff_month(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return reports.travel_and_expenses_by_staff_month(t.mileage, t.expenses)


TRAVEL_AND_EXPENSES_BY_STAFF_MONTH_SQL = """
WITH m AS (
  SELECT staff_id, year(trip_date) AS y, month(trip_date) AS mo, COUNT(*) AS trips,
    SUM(distance_km) AS km
  FROM mileage GROUP BY 1, 2, 3),
x AS (
  SELECT staff_id, year(expense_date) AS y, month(expense_date) AS mo, COUNT(*) AS claims,
    SUM(amount) AS amount, SUM(vat) AS vat
  FROM expenses GROUP BY 1, 2, 3)
SELECT COALESCE(m.staff_id, x.staff_id) AS staff_id,
  CAST(COALESCE(m.y, x.y) AS INTEGER) AS year, CAST(COALESCE(m.mo, x.mo) AS INTEGER) AS month,
  COALESCE(m.trips, 0) AS trips, CAST(COALESCE(m.km, 0) AS DECIMAL(22,4)) AS km,
  COALESCE(x.claims, 0) AS claims, CAST(COALESCE(x.amount, 0) AS DECIMAL(28,2)) AS amount,
  CAST(COALESCE(x.vat, 0) AS DECIMAL(28,2)) AS vat
FROM m FULL OUTER JOIN x ON m.staff_id = x.staff_id AND m.y = x.y AND m.mo = x.mo
"""


def available_periods(spark: SparkSession, location: str) -> DataFrame:
    return reports.available_periods(Tables(spark, location).time_entries)


AVAILABLE_PERIODS_SQL = """
SELECT DISTINCT strftime(work_date, '%Y') AS year, strftime(work_date, '%m') AS month
FROM time_entries
"""


def list_partners(spark: SparkSession, location: str) -> DataFrame:
    return listings.list_partners(Tables(spark, location).staff)


LIST_PARTNERS_SQL = """
SELECT staff_id, last_name || ' ' || first_name AS display_name
FROM staff WHERE department = 'Expert comptable associé'
"""


def list_staff(spark: SparkSession, location: str) -> DataFrame:
    return listings.list_staff(Tables(spark, location).staff)


LIST_STAFF_SQL = """
SELECT staff_id, last_name || ' ' || first_name AS display_name FROM staff
"""


def list_clients(spark: SparkSession, location: str) -> DataFrame:
    return listings.list_clients(Tables(spark, location).firm_clients)


LIST_CLIENTS_SQL = """
SELECT DISTINCT client_name FROM firm_clients
"""


def closed_engagements(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return listings.closed_engagements(t.engagements, t.client_files, t.firm_clients)


CLOSED_ENGAGEMENTS_SQL = """
SELECT g.engagement_id, g.engagement_code, f.client_id, c.client_name
FROM engagements g
JOIN client_files f ON f.file_id = g.file_id
JOIN firm_clients c ON c.client_id = f.client_id
WHERE g.status = 'Clôturé'
"""


SEARCH_STATUSES = ("En cours", "En cours de clôture")
SEARCH_LETTERS = ("C", "P")
SEARCH_YEARS = ("2025",)


def search_engagements(spark: SparkSession, location: str, clients=(), statuses=SEARCH_STATUSES,
                       letters=SEARCH_LETTERS, years=SEARCH_YEARS, months=()) -> DataFrame:
    t = Tables(spark, location)
    return listings.search_engagements(
        t.engagements, t.firm_clients, clients, statuses, letters, years, months
    )


SEARCH_ENGAGEMENTS_SQL = """
SELECT g.engagement_id, g.engagement_code, g.engagement_type, g.status, g.client_id,
  c.client_name, g.file_id
FROM engagements g LEFT JOIN firm_clients c ON c.client_id = g.client_id
WHERE g.status IN ('En cours', 'En cours de clôture')
  AND substr(g.engagement_code, 1, 1) IN ('C', 'P')
  AND substr(g.engagement_code, 2, 4) IN ('2025')
"""


def partner_portfolio_summary(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return listings.partner_portfolio_summary(t.firm_clients, t.client_files, t.engagements)


PARTNER_PORTFOLIO_SUMMARY_SQL = """
WITH ids AS (
  SELECT partner_id FROM firm_clients WHERE partner_id IS NOT NULL
  UNION SELECT partner_id FROM client_files WHERE partner_id IS NOT NULL),
c AS (SELECT partner_id, COUNT(*) AS n FROM firm_clients GROUP BY 1),
f AS (SELECT partner_id, COUNT(*) AS n FROM client_files GROUP BY 1),
o AS (
  SELECT f.partner_id, COUNT(*) AS n
  FROM engagements g JOIN client_files f ON f.file_id = g.file_id
  WHERE g.status IN ('En cours', 'En cours de clôture') GROUP BY 1)
SELECT ids.partner_id, COALESCE(c.n, 0) AS clients, COALESCE(f.n, 0) AS files,
  COALESCE(o.n, 0) AS open_engagements
FROM ids LEFT JOIN c USING (partner_id) LEFT JOIN f USING (partner_id)
LEFT JOIN o USING (partner_id)
"""


def open_engagements_without_hours(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return listings.open_engagements_without_hours(t.engagements, t.time_entries)


OPEN_ENGAGEMENTS_WITHOUT_HOURS_SQL = """
SELECT engagement_id, engagement_code, client_id, status FROM engagements g
WHERE status IN ('En cours', 'En cours de clôture')
  AND NOT EXISTS (SELECT 1 FROM time_entries e WHERE e.engagement_id = g.engagement_id)
"""
