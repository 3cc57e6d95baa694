"""Properties: every post yields one outcome, and results do not depend on input partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from hourbook.operators import billing, loading, reports
from hourbook.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir


def test_every_claim_post_has_one_outcome(spark):
    t = Tables(spark, data_dir("odd"))
    claims = loading.load_expense_claims(t.submissions, t.engagements, t.firm_clients, t.staff)
    posts = t.submissions.where(F.col("form").isin("trip", "expense"))
    assert claims.count() == posts.count() == claims.select("submission_id").distinct().count()


def test_results_survive_repartitioning(spark):
    t = Tables(spark, data_dir("odd"))
    shuffled = t.time_entries.repartition(37, "entry_id")
    for build in (
        lambda e: reports.staff_monthly_hour_balance(e, t.staff),
        lambda e: reports.duplicate_bookings(e),
        lambda e: billing.price_time_entries(e, t.rates),
    ):
        assert_same_rows(build(shuffled), build(t.time_entries).toPandas())
