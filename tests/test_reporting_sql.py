"""Every reporting job against the SQL statement beside it, on the small and the odd tables."""

from __future__ import annotations

import pytest

from hourbook.plans import reporting
from tests.conftest import assert_matches_sql, data_dir

JOBS = [
    "hours_by_department",
    "department_month_over_month",
    "department_scorecard",
    "non_billable_by_department",
    "monthly_total_hours",
    "hours_by_engagement_type",
    "daily_billable_hours",
    "monthly_billable_trend",
    "partner_hours_share",
    "export_partner_reports",
    "staff_hours_by_type",
    "staff_month_over_month",
    "staff_hours_by_client",
    "staff_monthly_hour_balance",
    "staff_billable_utilization",
    "weekly_timesheet_completeness",
    "late_bookings",
    "duplicate_bookings",
    "hours_by_client_month",
    "non_billable_by_activity_month",
    "travel_and_expenses_by_staff_month",
    "available_periods",
    "list_partners",
    "list_staff",
    "list_clients",
    "closed_engagements",
    "search_engagements",
    "partner_portfolio_summary",
    "open_engagements_without_hours",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, scale):
    location = data_dir(scale)
    job = getattr(reporting, name)
    sql = getattr(reporting, name.upper() + "_SQL")
    assert_matches_sql(job(spark, location), location, sql)
