"""Timesheet jobs against the SQL statement beside each."""

from __future__ import annotations

import pytest

from hourbook.plans import timesheets
from tests.conftest import assert_matches_sql, data_dir

JOBS = [
    "ingest_weekly_timesheets",
    "timesheet_reupload_diff",
    "timesheet_vs_stored_reconciliation",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, scale):
    location = data_dir(scale)
    job = getattr(timesheets, name)
    sql = getattr(timesheets, name.upper() + "_SQL")
    assert_matches_sql(job(spark, location), location, sql)
