"""Form loaders and bulk changes against the SQL statement beside each."""

from __future__ import annotations

import pytest

from hourbook.plans import loading
from tests.conftest import assert_matches_sql, data_dir

JOBS = [
    "load_expense_claims",
    "onboard_staff_from_sign_ins",
    "load_meal_vouchers",
    "apply_hour_corrections",
    "upsert_submitted_rates",
    "roll_forward_engagements",
    "delete_engagements",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, scale):
    location = data_dir(scale)
    job = getattr(loading, name)
    sql = getattr(loading, name.upper() + "_SQL")
    assert_matches_sql(job(spark, location), location, sql)
