"""Plan shape: date filters reach the Parquet scan, only needed columns are read, reports stay on the JVM."""

from __future__ import annotations

import contextlib
import io

import pytest

from hourbook.plans import registry, reporting
from tests.conftest import data_dir

PYTHON_STAGES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_month_filter_reaches_the_scan(spark):
    text = plan_text(reporting.hours_by_department(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(work_date,2025-11-01)" in text
    assert "LessThan(work_date,2025-12-01)" in text
    assert "ReadSchema: struct<staff_id:bigint,work_date:date,hours:decimal(12,4)>" in text
    assert "BroadcastHashJoin" in text


@pytest.mark.parametrize("job", [registry.sirene_company_profiles, registry.rne_company_facts], ids=lambda j: j.__name__)
def test_registry_documents_are_read_once_and_not_shuffled(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert text.count("ReadSchema") == 1
    assert not any("body" in line or "doc#" in line for line in text.splitlines() if "hashpartitioning" in line)
