"""Named billing jobs: rates, pricing, status posts, batches, settlements.

The status replay is stated in SQL with a recursive common table expression
(post ``n`` sees the status left by post ``n - 1``), which is independent of the
grouped replay that the Spark job runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hourbook.operators import billing
from hourbook.session import materialize
from hourbook.sources.tables import Tables


class BillingCycle:
    """Everything one replay of the status and invoice posts produces, built on first use.

    The replayed history is written once to the checkpoint folder; each later
    step (next statuses, batches, lines, batch summaries, settlements) is built
    only when a job asks for it, so a job pays only for what it reads.
    """

    def __init__(self, t: Tables):
        self.t = t

    @cached_property
    def history(self) -> DataFrame:
        return materialize(billing.replay_status_posts(self.t.submissions, self.t.engagements), "status-history")

    @cached_property
    def engagements(self) -> DataFrame:
        return billing.engagements_after_posts(self.t.engagements, self.history)

    @cached_property
    def batches(self) -> DataFrame:
        return billing.billing_batches(self.history, self.t.engagements)

    @cached_property
    def lines(self) -> DataFrame:
        t = self.t
        return billing.billing_lines(
            self.batches, t.time_entries, t.rates, t.staff, t.firm_clients, t.client_files, t.mileage, t.expenses
        )

    @cached_property
    def summaries(self) -> DataFrame:
        return billing.batch_summaries(self.batches, self.lines)

    @cached_property
    def settlements(self) -> DataFrame:
        return billing.settle_invoices(self.t.submissions, self.summaries)


def billing_cycle(t: Tables) -> BillingCycle:
    return BillingCycle(t)


def price_time_entries(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return billing.price_time_entries(t.time_entries, t.rates)


LATEST_RATE_SQL = """
latest_rate AS (
  SELECT staff_id, rate FROM (
    SELECT staff_id, rate, row_number() OVER (
      PARTITION BY staff_id ORDER BY rate_date DESC, rate_id DESC) AS rn
    FROM rates) WHERE rn = 1)
"""

PRICE_TIME_ENTRIES_SQL = "WITH " + LATEST_RATE_SQL + """
SELECT e.entry_id, e.staff_id, e.hours, r.rate,
  COALESCE(CAST(ROUND(e.hours * r.rate, 2) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS amount
FROM time_entries e LEFT JOIN latest_rate r USING (staff_id)
"""


def rate_change_impact(spark: SparkSession, location: str) -> DataFrame:
    """How much of each engagement's value comes from pricing old hours at the newest rate."""
    t = Tables(spark, location)
    return billing.rate_change_impact(t.engagements, t.time_entries, t.rates)


RATE_CHANGE_IMPACT_SQL = "WITH " + LATEST_RATE_SQL + """,
rated AS (
  SELECT g.engagement_id, g.client_id, g.engagement_code, e.hours,
    COALESCE(round(e.hours * l.rate, 2), 0) AS newest,
    (SELECT {'rate': rate} FROM rates r WHERE r.staff_id = e.staff_id AND r.rate_date <= e.work_date
     ORDER BY rate_date DESC, rate_id DESC LIMIT 1) AS then_rate
  FROM time_entries e JOIN engagements g USING (engagement_id, client_id) LEFT JOIN latest_rate l USING (staff_id))
SELECT engagement_id, client_id, engagement_code, CAST(SUM(hours) AS DECIMAL(22,4)) AS hours,
  CAST(SUM(newest) AS DECIMAL(28,2)) AS newest_amount,
  CAST(SUM(COALESCE(round(hours * then_rate.rate, 2), 0)) AS DECIMAL(28,2)) AS in_force_amount,
  CAST(SUM(newest) - SUM(COALESCE(round(hours * then_rate.rate, 2), 0)) AS DECIMAL(28,2)) AS difference,
  CAST(COALESCE(SUM(hours) FILTER (then_rate IS NULL), 0) AS DECIMAL(22,4)) AS unrated_hours
FROM rated GROUP BY ALL
"""


def rate_history_matrix(spark: SparkSession, location: str) -> DataFrame:
    """The cells of the person-by-date rate grid, in long form."""
    t = Tables(spark, location)
    return billing.rate_history(t.rates, t.staff)


RATE_HISTORY_MATRIX_SQL = """
SELECT s.staff_id, s.staff_code, s.last_name, s.first_name, s.department, r.rate_date, r.rate
FROM (SELECT staff_id, rate_date, rate, row_number() OVER (
        PARTITION BY staff_id, rate_date ORDER BY rate_id DESC) AS rn FROM rates) r
JOIN staff s USING (staff_id)
WHERE r.rn = 1
"""


def staff_rate_coverage(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return billing.staff_rate_coverage(t.staff, t.rates, t.time_entries)


STAFF_RATE_COVERAGE_SQL = "WITH " + LATEST_RATE_SQL + """,
n AS (SELECT staff_id, COUNT(*) AS c FROM rates GROUP BY 1),
h AS (SELECT staff_id, SUM(hours) AS h FROM time_entries GROUP BY 1)
SELECT s.staff_id, COALESCE(n.c, 0) AS rate_rows, r.rate AS latest_rate,
  CAST(CASE WHEN r.rate IS NULL OR r.rate = 0 THEN COALESCE(h.h, 0) ELSE 0 END AS DECIMAL(22,4))
    AS unpriced_hours
FROM staff s LEFT JOIN latest_rate r USING (staff_id) LEFT JOIN n USING (staff_id)
LEFT JOIN h USING (staff_id)
"""


def unbilled_work_in_progress(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return billing.unbilled_work_in_progress(t.engagements, t.time_entries, t.rates)


UNBILLED_WORK_IN_PROGRESS_SQL = "WITH " + LATEST_RATE_SQL + """,
priced AS (
  SELECT e.*, COALESCE(CAST(ROUND(e.hours * r.rate, 2) AS DECIMAL(18,2)), 0) AS amount
  FROM time_entries e LEFT JOIN latest_rate r USING (staff_id))
SELECT g.engagement_id, g.client_id, g.engagement_code, g.status, COUNT(*) AS entries,
  CAST(SUM(p.hours) AS DECIMAL(22,4)) AS hours, CAST(SUM(p.amount) AS DECIMAL(28,2)) AS amount
FROM engagements g
JOIN priced p ON p.engagement_id = g.engagement_id AND p.client_id = g.client_id
WHERE g.status IS NULL OR g.status <> 'Clôturé'
GROUP BY 1, 2, 3, 4
"""


def engagement_cost_summary(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return billing.engagement_cost_summary(t.engagements, t.time_entries, t.rates, t.mileage, t.expenses)


ENGAGEMENT_COST_SUMMARY_SQL = "WITH " + LATEST_RATE_SQL + """,
b AS (
  SELECT e.engagement_id, SUM(e.hours) AS hours,
    SUM(COALESCE(CAST(ROUND(e.hours * r.rate, 2) AS DECIMAL(18,2)), 0)) AS amount
  FROM time_entries e LEFT JOIN latest_rate r USING (staff_id) GROUP BY 1),
m AS (SELECT engagement_id, SUM(distance_km) AS km FROM mileage GROUP BY 1),
x AS (SELECT engagement_id, SUM(amount) AS amount FROM expenses GROUP BY 1)
SELECT g.engagement_id, g.client_id, g.engagement_code,
  CAST(COALESCE(b.hours, 0) AS DECIMAL(22,4)) AS hours,
  CAST(COALESCE(b.amount, 0) AS DECIMAL(28,2)) AS amount,
  CAST(COALESCE(m.km, 0) AS DECIMAL(22,4)) AS trip_km,
  CAST(COALESCE(x.amount, 0) AS DECIMAL(28,2)) AS expense_amount
FROM engagements g LEFT JOIN b USING (engagement_id) LEFT JOIN m USING (engagement_id)
LEFT JOIN x USING (engagement_id)
"""


def engagement_status_history(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return billing.engagement_status_history(t.submissions, t.engagements)


STATUS_REPLAY_SQL = """
RECURSIVE posts AS (
  SELECT s.submission_id, s.status.engagement_id AS engagement_id,
    s.status.seen_status AS seen_status, s.status.new_status AS new_status,
    s.submitted_at, s.actor_id,
    row_number() OVER (PARTITION BY s.status.engagement_id
                       ORDER BY s.submitted_at, s.submission_id) AS n
  FROM submissions s
  WHERE s.form = 'status'
    AND s.status.engagement_id IN (SELECT engagement_id FROM engagements)),
replay(engagement_id, n, submission_id, applied, old_status, status_after) AS (
  SELECT engagement_id, 0, CAST(NULL AS BIGINT), FALSE, CAST(NULL AS VARCHAR), status
  FROM engagements WHERE engagement_id IN (SELECT engagement_id FROM posts)
  UNION ALL
  SELECT p.engagement_id, p.n, p.submission_id,
    p.seen_status IS NOT DISTINCT FROM r.status_after,
    r.status_after,
    CASE WHEN p.seen_status IS NOT DISTINCT FROM r.status_after AND p.new_status IS NOT NULL
         THEN p.new_status ELSE r.status_after END
  FROM replay r JOIN posts p ON p.engagement_id = r.engagement_id AND p.n = r.n + 1),
history AS (
  SELECT r.submission_id, r.engagement_id, r.old_status, r.status_after AS new_status,
    p.submitted_at AS changed_at, p.actor_id
  FROM replay r JOIN posts p USING (submission_id)
  WHERE r.applied),
final_status AS (
  SELECT engagement_id, status_after AS status FROM (
    SELECT engagement_id, status_after, row_number() OVER (
      PARTITION BY engagement_id ORDER BY n DESC) AS k FROM replay) WHERE k = 1),
batches AS (
  SELECT DISTINCT
    g.engagement_code || '_' || strftime(h.changed_at, '%Y-%m-%dT%H:%M:%S') || '_'
      || CAST(g.client_id AS VARCHAR) AS batch_id,
    g.engagement_id, g.client_id, g.file_id, g.engagement_code, h.changed_at AS closed_at
  FROM history h JOIN engagements g USING (engagement_id)
  WHERE h.new_status = 'Clôturé'),
""" + LATEST_RATE_SQL + """,
first_trip AS (SELECT staff_id, engagement_id, MIN(mileage_id) AS mileage_id FROM mileage GROUP BY 1, 2),
first_expense AS (
  SELECT staff_id, engagement_id, MIN(expense_id) AS expense_id FROM expenses GROUP BY 1, 2),
lines AS (
  SELECT b.batch_id, e.entry_id, e.staff_id, b.client_id, b.file_id, b.engagement_id,
    t.mileage_id, x.expense_id, e.work_date, c.client_name, f.file_code, b.engagement_code,
    s.staff_code, s.last_name, e.task_code, e.comment, e.hours,
    COALESCE(CAST(ROUND(e.hours * r.rate, 2) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS amount,
    b.closed_at
  FROM batches b
  JOIN time_entries e ON e.engagement_id = b.engagement_id AND e.client_id = b.client_id
    AND e.created_at <= b.closed_at
  LEFT JOIN latest_rate r ON r.staff_id = e.staff_id
  LEFT JOIN first_trip t ON t.staff_id = e.staff_id AND t.engagement_id = b.engagement_id
  LEFT JOIN first_expense x ON x.staff_id = e.staff_id AND x.engagement_id = b.engagement_id
  LEFT JOIN firm_clients c ON c.client_id = b.client_id
  LEFT JOIN client_files f ON f.file_id = b.file_id
  LEFT JOIN staff s ON s.staff_id = e.staff_id),
summaries AS (
  SELECT b.batch_id, b.engagement_id, b.client_id, b.closed_at,
    COUNT(l.entry_id) AS line_count,
    CAST(COALESCE(SUM(l.amount), 0) AS DECIMAL(18,2)) AS computed,
    CAST(COALESCE(SUM(l.hours), 0) AS DECIMAL(22,4)) AS hours
  FROM batches b LEFT JOIN lines l USING (batch_id, engagement_id)
  GROUP BY 1, 2, 3, 4),
invoices AS (
  SELECT submission_id, invoice.engagement_id AS engagement_id, invoice.billed AS billed,
    submitted_at
  FROM submissions WHERE form = 'invoice'),
invoice_batch AS (
  SELECT i.submission_id, s.batch_id, s.computed, s.hours, row_number() OVER (
    PARTITION BY i.submission_id ORDER BY s.closed_at DESC, s.batch_id DESC) AS k
  FROM invoices i JOIN summaries s
    ON s.engagement_id = i.engagement_id AND s.closed_at <= i.submitted_at),
settlements AS (
  SELECT i.submission_id, i.engagement_id,
    CASE WHEN i.billed < 0 THEN NULL ELSE ib.batch_id END AS batch_id,
    i.billed,
    CASE WHEN i.billed < 0 THEN NULL ELSE ib.computed END AS computed,
    CASE WHEN i.billed < 0 THEN NULL ELSE ib.hours END AS hours,
    CASE WHEN i.billed < 0 OR ib.batch_id IS NULL THEN NULL
         ELSE CAST(i.billed - ib.computed AS DECIMAL(18,2)) END AS margin,
    CASE WHEN i.billed < 0 OR ib.batch_id IS NULL THEN NULL ELSE i.submitted_at END AS settled_at,
    CASE WHEN i.billed < 0 THEN 'negative_billed'
         WHEN ib.batch_id IS NULL THEN 'no_batch' END AS reject_reason
  FROM invoices i LEFT JOIN invoice_batch ib ON ib.submission_id = i.submission_id AND ib.k = 1)
"""

ENGAGEMENT_STATUS_HISTORY_SQL = "WITH " + STATUS_REPLAY_SQL + """
SELECT submission_id, engagement_id, old_status, new_status, changed_at, actor_id FROM history
"""


def close_and_bill_engagements(spark: SparkSession, location: str) -> DataFrame:
    """Billing lines of every batch that the status posts produce."""
    return billing_cycle(Tables(spark, location)).lines


CLOSE_AND_BILL_ENGAGEMENTS_SQL = "WITH " + STATUS_REPLAY_SQL + """
SELECT * FROM lines
"""


def list_billing_batches(spark: SparkSession, location: str) -> DataFrame:
    return billing.list_billing_batches(billing_cycle(Tables(spark, location)).summaries)


LIST_BILLING_BATCHES_SQL = "WITH " + STATUS_REPLAY_SQL + """
SELECT batch_id, engagement_id, client_id, closed_at, line_count FROM summaries
"""


def rebilled_entries(spark: SparkSession, location: str) -> DataFrame:
    return billing.rebilled_entries(billing_cycle(Tables(spark, location)).lines)


REBILLED_ENTRIES_SQL = "WITH " + STATUS_REPLAY_SQL + """
SELECT entry_id, MIN(engagement_id) AS engagement_id, COUNT(DISTINCT batch_id) AS batch_count,
  CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount, MIN(closed_at) AS first_closed_at,
  MAX(closed_at) AS last_closed_at
FROM lines GROUP BY entry_id HAVING COUNT(DISTINCT batch_id) >= 2
"""


def hours_saved_after_close(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return billing.hours_saved_after_close(billing_cycle(t).batches, t.time_entries)


HOURS_SAVED_AFTER_CLOSE_SQL = "WITH " + STATUS_REPLAY_SQL + """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (
    PARTITION BY engagement_id ORDER BY closed_at DESC, batch_id DESC) AS k FROM batches)
  WHERE k = 1)
SELECT e.entry_id, e.engagement_id, l.batch_id, e.created_at, e.hours
FROM time_entries e JOIN latest l ON l.engagement_id = e.engagement_id AND l.client_id = e.client_id
WHERE e.created_at > l.closed_at
"""


def settle_invoices(spark: SparkSession, location: str) -> DataFrame:
    return billing_cycle(Tables(spark, location)).settlements


SETTLE_INVOICES_SQL = "WITH " + STATUS_REPLAY_SQL + """
SELECT * FROM settlements
"""


def engagement_profitability(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    cycle = billing_cycle(t)
    return billing.engagement_profitability(cycle.engagements, cycle.summaries, cycle.settlements, t.firm_clients)


ENGAGEMENT_PROFITABILITY_SQL = "WITH " + STATUS_REPLAY_SQL + """,
now_status AS (
  SELECT g.engagement_id, g.client_id, g.engagement_code, COALESCE(f.status, g.status) AS status
  FROM engagements g LEFT JOIN final_status f USING (engagement_id)),
pick AS (
  SELECT * FROM (
    SELECT st.*, b.closed_at, row_number() OVER (
      PARTITION BY st.engagement_id
      ORDER BY b.closed_at DESC, st.batch_id DESC, st.settled_at DESC, st.submission_id DESC) AS k
    FROM settlements st JOIN summaries b USING (batch_id, engagement_id)
    WHERE st.reject_reason IS NULL) WHERE k = 1)
SELECT n.client_id, n.engagement_id, n.engagement_code, c.client_name, p.batch_id, p.computed,
  p.billed, p.margin, CASE WHEN p.margin >= 0 THEN 'Positif' ELSE 'Négatif' END AS sign
FROM now_status n JOIN pick p ON p.engagement_id = n.engagement_id
LEFT JOIN firm_clients c ON c.client_id = n.client_id
WHERE n.status = 'Clôturé'
"""


def prebilling_statements(spark: SparkSession, location: str) -> DataFrame:
    return billing.prebilling_statements(billing_cycle(Tables(spark, location)).lines)


PREBILLING_STATEMENTS_SQL = "WITH " + STATUS_REPLAY_SQL + """
SELECT batch_id, entry_id, work_date, staff_code, last_name, task_code, comment, hours, amount
FROM lines
"""


def partner_work_in_progress(spark: SparkSession, location: str) -> DataFrame:
    """Unbilled hours and value per partner, through the engagement's file."""
    t = Tables(spark, location)
    return billing.partner_work_in_progress(t.engagements, t.time_entries, t.rates, t.client_files, t.staff)


PARTNER_WORK_IN_PROGRESS_SQL = "WITH wip AS (" + UNBILLED_WORK_IN_PROGRESS_SQL + """)
SELECT f.partner_id, s.last_name || ' ' || s.first_name AS partner, COUNT(*) AS engagements,
  SUM(w.entries) AS entries, CAST(SUM(w.hours) AS DECIMAL(22,4)) AS hours,
  CAST(SUM(w.amount) AS DECIMAL(28,2)) AS amount
FROM wip w
JOIN engagements g ON g.engagement_id = w.engagement_id
JOIN client_files f ON f.file_id = g.file_id
JOIN staff s ON s.staff_id = f.partner_id
GROUP BY 1, 2
"""


def client_profitability(spark: SparkSession, location: str) -> DataFrame:
    """Computed, billed and margin per client over its closed engagements' newest settlements."""
    t = Tables(spark, location)
    cycle = billing_cycle(t)
    return billing.client_profitability(
        billing.engagement_profitability(cycle.engagements, cycle.summaries, cycle.settlements, t.firm_clients)
    )


CLIENT_PROFITABILITY_SQL = """
SELECT client_id, client_name, COUNT(*) AS engagements,
  CAST(SUM(computed) AS DECIMAL(28,2)) AS computed, CAST(SUM(billed) AS DECIMAL(28,2)) AS billed,
  CAST(SUM(margin) AS DECIMAL(28,2)) AS margin,
  CASE WHEN SUM(margin) >= 0 THEN 'Positif' ELSE 'Négatif' END AS sign
FROM (""" + ENGAGEMENT_PROFITABILITY_SQL + """) p
GROUP BY client_id, client_name
"""
