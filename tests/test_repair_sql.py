"""Repair jobs and the effect of rate changes against their SQL statements."""

from __future__ import annotations

import pytest

from hourbook.plans import billing, repair
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (repair.relink_lost_hours, repair.RELINK_LOST_HOURS_SQL),
    (repair.merge_duplicate_records, repair.MERGE_DUPLICATE_RECORDS_SQL),
    (repair.recover_rejected_timesheet_rows, repair.RECOVER_REJECTED_TIMESHEET_ROWS_SQL),
    (billing.rate_change_impact, billing.RATE_CHANGE_IMPACT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    location = data_dir(scale)
    found = job(spark, location)
    assert_matches_sql(found, location, sql)
    assert not found.isEmpty()
