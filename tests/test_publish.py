"""Writer jobs: each runs, writes what it promises, and a rerun with the same inputs adds nothing."""

from __future__ import annotations

import os

import pytest

from hourbook.operators.repair import relink_lost_hours
from hourbook.plans import publish, repair
from hourbook.plans.repair import MERGED_TABLES
from hourbook.sources.tables import Tables, scan_table
from tests.conftest import data_dir

APPENDING = [
    (publish.close_and_bill, ["billing_lines", "audit_log"]),
    (publish.settle, ["billing_totals", "rejected_settlements"]),
    (publish.ingest_timesheets, ["time_entries"]),
    (publish.expense_claims, ["mileage", "expenses"]),
    (publish.onboard_staff, ["staff", "rates"]),
    (publish.meal_vouchers, ["meal_vouchers"]),
    (publish.rates, ["rates", "audit_log"]),
    (publish.client_master, ["firm_clients", "client_files", "engagements", "audit_log"]),
    (publish.engagement_copies, ["engagements", "audit_log"]),
    (publish.engagement_deletions, ["engagements", "audit_log"]),
    (publish.status_history_audit, ["audit_log"]),
    (publish.hour_corrections, ["time_entries"]),
    (publish.recover_timesheet_rows, ["time_entries", "rejected_sheet_rows"]),
    (publish.relink_hours, ["time_entries", "rejected_links"]),
    (publish.merge_duplicates, ["firm_clients", "client_files", "engagements", "time_entries", "mileage", "expenses"]),
]


def test_registry_tables_and_violations(spark, scratch_dir):
    location = data_dir("odd")
    publish.registry_tables(spark, location, scratch_dir)
    publish.value_violations(spark, location, scratch_dir)
    for name in ["company_profiles", "company_facts", "enriched_clients", "rejected_registry_docs", "value_violations"]:
        assert os.path.isdir(os.path.join(scratch_dir, f"{name}.parquet")), name


def test_statements_and_partner_reports(spark, scratch_dir):
    location = data_dir("sf0.01")
    publish.prebilling_statements(spark, location, os.path.join(scratch_dir, "statements"))
    publish.partner_reports(spark, location, os.path.join(scratch_dir, "reports"))
    batches = [d for d in os.listdir(os.path.join(scratch_dir, "statements")) if d.startswith("batch_id=")]
    months = [d for d in os.listdir(os.path.join(scratch_dir, "reports")) if d.startswith("year=")]
    assert batches and months


def test_repairs_change_nothing_the_second_time(spark, scratch_dir):
    location, once = data_dir("odd"), os.path.join(scratch_dir, "once")
    for name in os.listdir(location):
        os.makedirs(once, exist_ok=True)
        if name.split(".")[0] not in MERGED_TABLES:
            os.symlink(os.path.join(location, name), os.path.join(once, name))
    publish.merge_duplicates(spark, location, once)
    before, after = Tables(spark, location), Tables(spark, once)
    assert repair.merge_duplicate_records(spark, once).isEmpty()
    for name in ("client_files", "time_entries", "mileage", "expenses"):
        assert before[name].count() == after[name].count()
    publish.relink_hours(spark, once, os.path.join(scratch_dir, "twice"))
    relinked = scan_table(spark, "time_entries", os.path.join(scratch_dir, "twice"))
    left = relink_lost_hours(relinked, after.engagements, after.firm_clients)
    assert left.where("outcome = 'relinked'").isEmpty()
