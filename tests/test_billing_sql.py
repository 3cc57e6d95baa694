"""Every billing job against the SQL statement beside it, on the small and the odd tables."""

from __future__ import annotations

import pytest

from hourbook.plans import billing
from tests.conftest import assert_matches_sql, data_dir

JOBS = [
    "price_time_entries",
    "rate_history_matrix",
    "staff_rate_coverage",
    "unbilled_work_in_progress",
    "engagement_cost_summary",
    "engagement_status_history",
    "close_and_bill_engagements",
    "list_billing_batches",
    "rebilled_entries",
    "hours_saved_after_close",
    "settle_invoices",
    "engagement_profitability",
    "prebilling_statements",
    "partner_work_in_progress",
    "client_profitability",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, scale):
    location = data_dir(scale)
    job = getattr(billing, name)
    sql = getattr(billing, name.upper() + "_SQL")
    assert_matches_sql(job(spark, location), location, sql)


@pytest.mark.parametrize("name", ["engagement_profitability", "client_profitability", "settle_invoices"])
def test_settled_jobs_on_the_larger_tables(spark, name):
    """Settlements exist only in the larger tables; check the jobs that read them there too."""
    location = data_dir("sf0.1")
    job = getattr(billing, name)
    result = job(spark, location)
    assert result.count() > 0
    assert_matches_sql(result, location, getattr(billing, name.upper() + "_SQL"))
