"""Sketch-based estimates against exact SQL, within the error each promises."""

from __future__ import annotations

import math

import pytest

from hourbook.plans import estimates
from tests.conftest import data_dir, duckdb_frame


def _by_key(frame, keys):
    return {tuple(row[k] for k in keys): row for row in frame.to_dict("records")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_distinct_clients_within_five_percent(spark, scale):
    location = data_dir(scale)
    got = _by_key(estimates.approx_distinct_clients_by_staff_month(spark, location).toPandas(),
                  ["staff_id", "year", "month"])
    want = _by_key(duckdb_frame(location, estimates.EXACT_DISTINCT_CLIENTS_BY_STAFF_MONTH_SQL),
                   ["staff_id", "year", "month"])
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert math.isclose(got[key]["clients_estimate"], row["clients_estimate"], rel_tol=0.05)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_percentiles_within_one_percent(spark, scale):
    location = data_dir(scale)
    got = _by_key(estimates.approx_person_day_hours_percentiles(spark, location).toPandas(), ["department"])
    want = _by_key(duckdb_frame(location, estimates.EXACT_PERSON_DAY_HOURS_PERCENTILES_SQL), ["department"])
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key]["days"] == row["days"]
        for p in ("p50", "p90", "p99"):
            assert math.isclose(got[key][p], row[p], rel_tol=0.01, abs_tol=1e-9), (key, p)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_heavy_hitters_cover_every_large_client(spark, scale):
    location = data_dir(scale)
    got = _by_key(estimates.approx_heavy_hitter_clients(spark, location).toPandas(), ["client_id"])
    exact = duckdb_frame(location, estimates.EXACT_HEAVY_HITTER_CLIENTS_SQL.replace(">= 0.01", ">= 0.009"))
    exact = _by_key(exact, ["client_id"])
    must = {k for k, row in exact.items() if row["share_estimate"] >= 0.01}
    assert must <= got.keys() <= exact.keys()
    for key in got:
        assert math.isclose(got[key]["hours_estimate"], exact[key]["hours_estimate"], rel_tol=0.01)
        assert math.isclose(got[key]["share_estimate"], exact[key]["share_estimate"], rel_tol=0.01)
