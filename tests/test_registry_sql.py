"""Registry jobs against the SQL statement beside each."""

from __future__ import annotations

import pytest

from hourbook.plans import registry
from tests.conftest import assert_matches_sql, data_dir

JOBS = [
    "sirene_company_profiles",
    "rne_company_facts",
    "enrich_clients_from_registry",
    "client_registry_mismatch",
    "extract_json_paths",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, scale):
    location = data_dir(scale)
    job = getattr(registry, name)
    sql = getattr(registry, name.upper() + "_SQL")
    assert_matches_sql(job(spark, location), location, sql)
