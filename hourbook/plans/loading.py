"""Named jobs that load and apply submitted forms, each with SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourbook.operators import changes, loading
from hourbook.sources.tables import Tables


def load_expense_claims(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loading.load_expense_claims(t.submissions, t.engagements, t.firm_clients, t.staff)


LOAD_EXPENSE_CLAIMS_SQL = """
WITH posts AS (
  SELECT submission_id, 'trip' AS kind, trip.staff_id AS staff_id, trip.trip_date AS claim_date,
    trip.engagement_code AS code, trip.client_name AS client_name, trip.distance_km AS distance_km,
    CAST(NULL AS VARCHAR) AS expense_type, CAST(NULL AS DECIMAL(18,2)) AS amount,
    CAST(NULL AS DECIMAL(18,2)) AS vat
  FROM submissions WHERE form = 'trip'
  UNION ALL
  SELECT submission_id, 'expense', expense.staff_id, expense.expense_date, expense.engagement_code,
    expense.client_name, CAST(NULL AS DECIMAL(12,4)), expense.expense_type, expense.amount,
    expense.vat
  FROM submissions WHERE form = 'expense'),
named AS (SELECT client_name, MIN(client_id) AS cid FROM firm_clients GROUP BY 1),
r AS (
  SELECT p.*, n.cid,
    (SELECT MIN(g.engagement_id) FROM engagements g
      WHERE g.engagement_code = p.code AND g.client_id = n.cid) AS eng_named,
    (SELECT MIN(g.engagement_id) FROM engagements g WHERE g.engagement_code = p.code) AS eng_code,
    (SELECT COUNT(DISTINCT g.client_id) FROM engagements g WHERE g.engagement_code = p.code)
      AS n_clients,
    (SELECT MIN(g.client_id) FROM engagements g WHERE g.engagement_code = p.code) AS code_client,
    EXISTS (SELECT 1 FROM staff s WHERE s.staff_id = p.staff_id) AS known
  FROM posts p LEFT JOIN named n ON n.client_name = p.client_name)
SELECT submission_id, kind, staff_id, claim_date,
  CASE WHEN client_name IS NOT NULL THEN eng_named WHEN n_clients = 1 THEN eng_code END
    AS engagement_id,
  CASE WHEN kind = 'expense' THEN
    CASE WHEN client_name IS NOT NULL THEN cid WHEN n_clients = 1 THEN code_client END END
    AS client_id,
  distance_km, expense_type, amount, vat,
  CASE WHEN NOT known THEN 'unknown_staff'
       WHEN client_name IS NOT NULL AND cid IS NULL THEN 'unknown_client'
       WHEN client_name IS NOT NULL AND eng_named IS NULL THEN 'unknown_engagement'
       WHEN client_name IS NULL AND eng_code IS NULL THEN 'unknown_engagement'
       WHEN client_name IS NULL AND n_clients >= 2 THEN 'ambiguous_engagement' END
    AS reject_reason
FROM r
"""


def onboard_staff_from_sign_ins(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loading.onboard_staff_from_sign_ins(t.submissions, t.staff)


ONBOARD_STAFF_FROM_SIGN_INS_SQL = """
WITH s AS (
  SELECT submission_id, submitted_at,
    regexp_replace(sign_in.display_name, '^\\s+|\\s+$', '', 'g') AS name,
    lower(regexp_replace(sign_in.email, '^\\s+|\\s+$', '', 'g')) AS email
  FROM submissions WHERE form = 'sign_in'),
new AS (
  SELECT * FROM s
  WHERE email IS NOT NULL AND email NOT IN (
    SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) FROM staff WHERE email IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY submission_id) = 1)
SELECT email,
  CASE WHEN strpos(name, ' ') > 0 THEN substr(name, 1, strpos(name, ' ') - 1) ELSE name END
    AS first_name,
  CASE WHEN strpos(name, ' ') > 0 THEN substr(name, strpos(name, ' ') + 1) ELSE '' END
    AS last_name,
  CAST(0 AS DECIMAL(12,4)) AS opening_rate, CAST(submitted_at AS DATE) AS rate_date,
  (SELECT MAX(staff_id) FROM staff) + 1 + submission_id
    - (SELECT MIN(submission_id) FROM submissions) AS staff_id
FROM new
"""


def load_meal_vouchers(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return loading.load_meal_vouchers(t.submissions, t.staff)


LOAD_MEAL_VOUCHERS_SQL = """
SELECT submission_id, voucher.staff_id AS staff_id, voucher.month AS month,
  voucher.year AS year, voucher.vouchers AS vouchers,
  CASE WHEN voucher.staff_id IS NULL
         OR voucher.staff_id NOT IN (SELECT staff_id FROM staff) THEN 'unknown_staff'
       WHEN voucher.vouchers < 0 OR voucher.vouchers > 20 THEN 'out_of_range' END AS reject_reason
FROM submissions WHERE form = 'voucher'
"""


def apply_hour_corrections(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return changes.apply_hour_corrections(
        t.time_entries, t.submissions, t.firm_clients, t.engagements, t.activities
    )


APPLY_HOUR_CORRECTIONS_SQL = """
WITH f AS (
  SELECT hours_fix.* FROM submissions WHERE form = 'hours_fix' AND hours_fix.entry_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hours_fix.entry_id
                             ORDER BY submitted_at DESC, submission_id DESC) = 1),
r AS (
  SELECT f.*,
    (SELECT MIN(client_id) FROM firm_clients c WHERE c.client_name = f.client_name) AS cid,
    (SELECT activity FROM activities a WHERE a.task_code = f.task_code
       ORDER BY activity_id LIMIT 1) AS act
  FROM f),
r2 AS (
  SELECT r.*, (SELECT MIN(engagement_id) FROM engagements g
                WHERE g.client_id = r.cid AND g.engagement_code = r.engagement_code) AS eid
  FROM r)
SELECT e.entry_id, e.staff_id,
  CASE WHEN ap THEN x.work_date ELSE e.work_date END AS work_date,
  CASE WHEN ap THEN x.hours ELSE e.hours END AS hours,
  CASE WHEN ap THEN x.entry_type ELSE e.entry_type END AS entry_type,
  CASE WHEN ap AND bill THEN x.client_name ELSE e.client_name END AS client_name,
  CASE WHEN ap AND bill THEN x.cid ELSE e.client_id END AS client_id,
  CASE WHEN ap AND bill THEN x.eid ELSE e.engagement_id END AS engagement_id,
  CASE WHEN ap AND NOT bill THEN x.act ELSE e.activity END AS activity,
  CASE WHEN ap THEN x.comment ELSE e.comment END AS comment,
  CASE WHEN ap THEN x.task_code ELSE e.task_code END AS task_code,
  e.created_at
FROM (
  SELECT e.*, r2.staff_id = e.staff_id AND r2.staff_id IS NOT NULL AS ap0,
    COALESCE(r2.entry_type IN ('Facturables', 'Facturable'), FALSE) AS bill
  FROM time_entries e LEFT JOIN r2 ON r2.entry_id = e.entry_id) e
LEFT JOIN r2 x ON x.entry_id = e.entry_id
CROSS JOIN LATERAL (SELECT COALESCE(e.ap0, FALSE) AS ap)
"""


def upsert_submitted_rates(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return changes.upsert_submitted_rates(t.rates, t.submissions, t.staff)


UPSERT_SUBMITTED_RATES_SQL = """
WITH codes AS (SELECT staff_code, MIN(staff_id) AS staff_id FROM staff GROUP BY 1),
w AS (
  SELECT c.staff_id, CAST(s.submitted_at AS DATE) AS rate_date, s.rate.rate AS rate, s.submission_id
  FROM submissions s JOIN codes c ON c.staff_code = s.rate.staff_code
  WHERE s.form = 'rate' AND s.rate.rate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.staff_id, CAST(s.submitted_at AS DATE)
                             ORDER BY s.submitted_at DESC, s.submission_id DESC) = 1)
SELECT r.rate_id, r.staff_id, r.rate, r.rate_date FROM rates r
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.staff_id = r.staff_id AND w.rate_date = r.rate_date)
UNION ALL
SELECT MIN(r.rate_id), w.staff_id, w.rate, w.rate_date
FROM w JOIN rates r ON r.staff_id = w.staff_id AND r.rate_date = w.rate_date
GROUP BY w.staff_id, w.rate, w.rate_date
UNION ALL
SELECT (SELECT MAX(rate_id) FROM rates) + 1 + w.submission_id
    - (SELECT MIN(submission_id) FROM submissions),
  w.staff_id, w.rate, w.rate_date
FROM w WHERE NOT EXISTS (
  SELECT 1 FROM rates r WHERE r.staff_id = w.staff_id AND r.rate_date = w.rate_date)
"""


def roll_forward_engagements(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return changes.roll_forward_engagements(t.submissions, t.engagements).select(
        "submission_id", "source_engagement_id", "engagement_code", "engagement_type", "status",
        "file_id", "client_id", "reject_reason", "new_engagement_id",
    )


ROLL_FORWARD_ENGAGEMENTS_SQL = """
WITH p AS (
  SELECT s.submission_id, s.submitted_at, s.duplicate.engagement_id AS source_engagement_id,
    g.engagement_id IS NOT NULL AS found,
    COALESCE(s.duplicate.letter, substr(g.engagement_code, 1, 1))
      || COALESCE(s.duplicate.year, substr(g.engagement_code, 2, 4)) || '-'
      || COALESCE(s.duplicate.month, substr(g.engagement_code, 7, 2)) AS engagement_code,
    g.engagement_type, g.status, g.file_id, g.client_id
  FROM submissions s LEFT JOIN engagements g ON g.engagement_id = s.duplicate.engagement_id
  WHERE s.form = 'duplicate'),
q AS (
  SELECT p.*, found AND NOT EXISTS (
      SELECT 1 FROM engagements g
      WHERE g.client_id = p.client_id AND g.engagement_code = p.engagement_code) AS eligible
  FROM p),
k AS (
  SELECT q.*, CASE WHEN eligible THEN row_number() OVER (
      PARTITION BY eligible, client_id, engagement_code ORDER BY submitted_at, submission_id) END AS rk
  FROM q),
j AS (
  SELECT k.*, CASE WHEN NOT found THEN 'unknown_engagement'
                   WHEN NOT eligible OR rk > 1 THEN 'code_exists' END AS reject_reason
  FROM k)
SELECT submission_id, source_engagement_id, engagement_code, engagement_type, status, file_id,
  client_id, reject_reason,
  CASE WHEN reject_reason IS NULL THEN (SELECT MAX(engagement_id) FROM engagements) + 1
    + submission_id - (SELECT MIN(submission_id) FROM submissions) END AS new_engagement_id
FROM j
"""


def delete_engagements(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return changes.delete_engagements(t.submissions, t.engagements, t.time_entries, t.mileage, t.expenses)


DELETE_ENGAGEMENTS_SQL = """
SELECT DISTINCT removal.engagement_id AS engagement_id,
  CASE WHEN removal.engagement_id NOT IN (SELECT engagement_id FROM engagements) THEN 'unknown'
       WHEN removal.engagement_id IN (
         SELECT engagement_id FROM time_entries WHERE engagement_id IS NOT NULL
         UNION SELECT engagement_id FROM mileage WHERE engagement_id IS NOT NULL
         UNION SELECT engagement_id FROM expenses WHERE engagement_id IS NOT NULL) THEN 'blocked'
       ELSE 'deleted' END AS outcome
FROM submissions WHERE form = 'removal' AND removal.engagement_id IS NOT NULL
"""


def maintain_client_master(spark: SparkSession, location: str) -> DataFrame:
    t = Tables(spark, location)
    return changes.maintain_client_master(t.submissions, t.staff, t.firm_clients, t.client_files, t.engagements)
