"""Jobs that write their results: each reads tables from ``location`` and writes under ``target``.

Every writer is safe to rerun with the same inputs:

* facts and logs are appended with ``append_new`` (anti join on the table key);
* changed tables are written under ``target``, never over ``location``, and only changed rows are carried over,
  so jobs that share a target keep each other's work;
* rejected rows go to ``rejected_<what>`` tables with their reason, and are replaced on rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.operators import billing, changes, loading, quality, registry, repair, reports, timesheets
from hourbook.plans.billing import billing_cycle
from hourbook.plans.repair import merge
from hourbook.session import materialize, scratch_path
from hourbook.sources import sinks
from hourbook.sources.tables import Tables
from hourbook.streaming import incremental

AUDIT_KEY = ["logged_at", "staff_id", "page", "action", "details"]


def _quarantine(df: DataFrame, target: str, name: str) -> None:
    sinks.write_table(df, target, f"rejected_{name}", mode="overwrite")


def close_and_bill(spark: SparkSession, location: str, target: str) -> None:
    """Apply status posts: next engagements, one audit event per applied post, new billing lines."""
    t = Tables(spark, location)
    cycle = billing_cycle(t)
    sinks.publish_changes(t.engagements, cycle.engagements, location, target, "engagements", "engagement_id")
    sinks.append_new(changes.status_audit_events(cycle.history.where("applied")), target, "audit_log", AUDIT_KEY)
    sinks.append_new(cycle.lines, target, "billing_lines", ["batch_id", "entry_id"])


def settle(spark: SparkSession, location: str, target: str) -> None:
    """Append accepted settlements to billing_totals; keep the refused ones with their reason."""
    settlements = billing_cycle(Tables(spark, location)).settlements
    accepted = settlements.where(F.col("reject_reason").isNull()).drop("reject_reason")
    sinks.append_new(accepted, target, "billing_totals", ["submission_id"])
    _quarantine(settlements.where(F.col("reject_reason").isNotNull()), target, "settlements")


def prebilling_statements(spark: SparkSession, location: str, target: str) -> None:
    """One HTML pre-billing statement per batch."""
    cycle = billing_cycle(Tables(spark, location))
    sinks.write_statements(cycle.lines, cycle.batches, target)


def partner_reports(spark: SparkSession, location: str, target: str) -> None:
    """Billable hours per partner, one export per (year, month)."""
    t = Tables(spark, location)
    sinks.export_by_month(
        reports.partner_hours_by_month(t.time_entries, t.engagements, t.client_files, t.staff), target
    )


def partner_report_files(
    spark: SparkSession, location: str, target: str, months: list[tuple[int, int]] | None = None
) -> None:
    """Billable hours per partner as one named CSV file per month; ``months`` rewrites only those (year, month) pairs."""
    t = Tables(spark, location)
    hours = reports.partner_hours_by_month(t.time_entries, t.engagements, t.client_files, t.staff)
    sinks.write_partner_files(hours, target, months)


def export_partner_report_files(spark: SparkSession, location: str) -> DataFrame:
    """Write the monthly partner files to a fresh folder and return them as read back."""
    target = scratch_path(spark, "partner-reports")
    partner_report_files(spark, location, target)
    return sinks.read_partner_files(spark, target)


def prebilling_statement_files(spark: SparkSession, location: str) -> DataFrame:
    """Write the pre-billing statement of every batch to a fresh folder and return them as read back."""
    target = scratch_path(spark, "statements")
    prebilling_statements(spark, location, target)
    return sinks.read_statements(spark, target)


def _replace_sheet_entries(t: Tables, accepted: DataFrame, uploads: DataFrame, location: str, target: str) -> None:
    """Make the stored entries of the uploaded workbooks those of ``accepted``; entries from elsewhere stay.

    ``sheet_entries`` keeps which entry each sheet cell has become. It is written first and forgets nothing, so a job that broke off
    can simply run again: known cells keep their entry id, and cells that are no longer in the workbook lose their entry.
    """
    spark = accepted.sparkSession
    cell = ["workbook", "sheet", "row_idx", "day"]
    known = sinks.read_stored(spark, target, "sheet_entries")
    current = sinks.read_stored(spark, target, "time_entries", t.time_entries.schema)
    current = t.time_entries if current is None else current
    if known is None:
        known = accepted.select(*cell, F.lit(0).cast("bigint").alias("entry_id")).limit(0)
    used = current.select("entry_id").unionByName(known.select("entry_id"))
    above = F.coalesce(used.select(F.max("entry_id")).scalar(), F.lit(0)) + 1 + F.monotonically_increasing_id()
    numbered = materialize(
        accepted.join(known, cell, "left").withColumn("entry_id", F.coalesce("entry_id", above)), "sheet-entries"
    )
    known = known.unionByName(numbered.select(*known.columns)).distinct()
    sinks.write_table(known, target, "sheet_entries", mode="overwrite")
    replaced = known.join(uploads, "workbook", "left_semi").select("entry_id")
    entries = timesheets.as_time_entries(numbered, F.col("saved_at"))
    merged = current.join(replaced, "entry_id", "left_anti").select(*entries.columns).unionByName(entries)
    sinks.write_table(merged, target, "time_entries", mode="overwrite")


def ingest_timesheets(spark: SparkSession, location: str, target: str) -> None:
    """Store accepted sheet rows as time entries, in place of earlier uploads; quarantine rejected rows and failed sheets."""
    t = Tables(spark, location)
    result = timesheets.ingest_weekly_timesheets(t.sheet_rows, t.firm_clients, t.engagements, t.activities)
    uploads = timesheets.latest_uploads(t.sheet_rows).groupBy("workbook").agg(
        F.max("uploaded_at").alias("saved_at")
    )
    _replace_sheet_entries(t, result.accepted.join(uploads, "workbook"), uploads, location, target)
    _quarantine(result.rejected, target, "sheet_rows")
    _quarantine(result.failed, target, "sheets")


def streamed_timesheets(spark: SparkSession, stream_output: str, location: str, target: str) -> None:
    """Store what the timesheet stream has accepted so far as time entries, and quarantine the rest.

    Run it after the stream has caught up, as often as bills need the hours. It may run while the stream goes on.
    """
    result = incremental.timesheet_ingest_view(spark, stream_output)
    uploads = materialize(incremental.upload_times_view(spark, stream_output), "upload-times")
    _replace_sheet_entries(Tables(spark, location), result.accepted.join(uploads, "workbook"), uploads, location, target)
    _quarantine(result.rejected, target, "sheet_rows")
    _quarantine(result.failed, target, "sheets")


def recover_timesheet_rows(spark: SparkSession, location: str, target: str) -> None:
    """Ingest the timesheets, and with them the refused rows that their client code places; the others stay in quarantine."""
    t = Tables(spark, location)
    result = timesheets.ingest_weekly_timesheets(t.sheet_rows, t.firm_clients, t.engagements, t.activities)
    judged = materialize(
        repair.recover_rejected_rows(t.sheet_rows, t.firm_clients, t.engagements, t.activities), "recovered-sheet-rows"
    )
    placed = F.col("engagement_id").isNotNull()
    uploads = timesheets.latest_uploads(t.sheet_rows).groupBy("workbook").agg(F.max("uploaded_at").alias("saved_at"))
    accepted = result.accepted.unionByName(judged.where(placed).select(*result.accepted.columns))
    _replace_sheet_entries(t, accepted.join(uploads, "workbook"), uploads, location, target)
    others = result.rejected.where(~F.col("reject_reason").isin("unknown_client", "unknown_engagement"))
    _quarantine(others.unionByName(judged.where(~placed).select(*others.columns)), target, "sheet_rows")
    _quarantine(result.failed, target, "sheets")


def relink_hours(spark: SparkSession, location: str, target: str) -> None:
    """A new version of the time entries with the links that were found, and the entries that stay without one."""
    t = Tables(spark, location)
    found = materialize(repair.relink_lost_hours(t.time_entries, t.engagements, t.firm_clients), "relinked-hours")
    sinks.publish_changes(
        t.time_entries, repair.with_found_links(t.time_entries, found), location, target, "time_entries", "entry_id"
    )
    _quarantine(found.where(F.col("outcome") != "relinked"), target, "links")


def merge_duplicates(spark: SparkSession, location: str, target: str) -> None:
    """The six tables after merging clients and engagements that were entered twice, and the groups left apart."""
    merged = merge(Tables(spark, location))
    for name, table in merged.tables.items():
        sinks.publish_version(table, location, target, name)
    _quarantine(merged.left_apart, target, "merges")


def expense_claims(spark: SparkSession, location: str, target: str) -> None:
    """Append accepted trips and expense claims; quarantine the rest with their reason."""
    t = Tables(spark, location)
    claims = loading.load_expense_claims(t.submissions, t.engagements, t.firm_clients, t.staff)
    sinks.append_stored(
        loading.accepted_trips(claims, t.mileage, t.submissions), location, target, "mileage", ["mileage_id"]
    )
    sinks.append_stored(
        loading.accepted_expenses(claims, t.expenses, t.submissions), location, target, "expenses", ["expense_id"]
    )
    _quarantine(claims.where(F.col("reject_reason").isNotNull()), target, "claims")


def onboard_staff(spark: SparkSession, location: str, target: str) -> None:
    """Append people who signed in and are unknown, with their zero opening rate.

    A rerun finds them by e-mail in the written staff table and adds nobody twice.
    """
    t = Tables(spark, location)
    known = t.staff
    written = sinks.read_table_or_empty(spark, target, "staff")
    people = loading.onboard_staff_from_sign_ins(t.submissions, known.unionByName(written))
    written_rates = sinks.read_table_or_empty(spark, target, "rates")
    # New people and new rates both count on from the greatest id by their post, so no two posts share a rate id.
    top_rate = F.coalesce(t.rates.unionByName(written_rates).select(F.max("rate_id")).scalar(), F.lit(0))
    top_person = F.coalesce(known.unionByName(written).select(F.max("staff_id")).scalar(), F.lit(0))
    rate_rows = people.select(
        (top_rate + F.col("staff_id") - top_person).cast("bigint").alias("rate_id"),
        "staff_id",
        F.col("opening_rate").alias("rate"),
        "rate_date",
    )
    # Rates first: a job that breaks off in between finds the people still missing, and adds them with the same ids.
    sinks.append_stored(rate_rows, location, target, "rates", ["staff_id", "rate_date"])
    sinks.append_stored(loading.new_staff_rows(people), location, target, "staff", ["email"])


def meal_vouchers(spark: SparkSession, location: str, target: str) -> None:
    """Append accepted voucher requests; quarantine the refused ones."""
    t = Tables(spark, location)
    judged = loading.load_meal_vouchers(t.submissions, t.staff)
    accepted = judged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    sinks.append_new(accepted, target, "meal_vouchers", ["submission_id"])
    _quarantine(judged.where(F.col("reject_reason").isNotNull()), target, "vouchers")


def hour_corrections(spark: SparkSession, location: str, target: str) -> None:
    """Write the corrected time entries as a new version of the table."""
    t = Tables(spark, location)
    corrected = changes.apply_hour_corrections(
        t.time_entries, t.submissions, t.firm_clients, t.engagements, t.activities
    )
    sinks.publish_changes(t.time_entries, corrected, location, target, "time_entries", "entry_id")


def rates(spark: SparkSession, location: str, target: str) -> None:
    """Write the upserted rates as a new version; one audit event per post that changed a rate."""
    t = Tables(spark, location)
    next_rates = changes.upsert_submitted_rates(t.rates, t.submissions, t.staff)
    sinks.publish_changes(t.rates, next_rates, location, target, "rates", "rate_id")
    sinks.append_new(changes.rate_audit_events(t.rates, t.submissions, t.staff), target, "audit_log", AUDIT_KEY)


def client_master(spark: SparkSession, location: str, target: str) -> None:
    """New versions of clients, files and engagements; one audit event per accepted post."""
    t = Tables(spark, location)
    master = changes.apply_client_master(t.submissions, t.staff, t.firm_clients, t.client_files, t.engagements)
    sinks.publish_changes(t.firm_clients, master.clients, location, target, "firm_clients", "client_id")
    sinks.publish_changes(t.client_files, master.files, location, target, "client_files", "file_id")
    sinks.publish_changes(t.engagements, master.engagements, location, target, "engagements", "engagement_id")
    outcomes = master.outcomes
    sinks.append_new(changes.master_audit_events(outcomes, t.submissions), target, "audit_log", AUDIT_KEY)
    _quarantine(outcomes.where(F.col("reject_reason").isNotNull()), target, "client_master")


def engagement_copies(spark: SparkSession, location: str, target: str) -> None:
    """Engagements with the accepted copies appended; one audit event per accepted copy."""
    t = Tables(spark, location)
    copies = changes.roll_forward_engagements(t.submissions, t.engagements)
    accepted = copies.where(F.col("reject_reason").isNull()).select(
        F.col("new_engagement_id").alias("engagement_id"),
        "engagement_code", "engagement_type", "file_id", "client_id", "status",
    )
    sinks.publish_changes(
        t.engagements, t.engagements.unionByName(accepted), location, target, "engagements", "engagement_id"
    )
    sinks.append_new(changes.copy_audit_events(copies), target, "audit_log", AUDIT_KEY)
    _quarantine(copies.where(F.col("reject_reason").isNotNull()), target, "copies")


def engagement_deletions(spark: SparkSession, location: str, target: str) -> None:
    """Engagements without the deletable ones; one audit event per deleted engagement."""
    t = Tables(spark, location)
    lines = sinks.read_table_or_empty(spark, location, "billing_lines")
    outcomes = changes.delete_engagements(t.submissions, t.engagements, t.time_entries, t.mileage, t.expenses, lines)
    left = changes.engagements_without_deleted(t.engagements, outcomes)
    sinks.publish_changes(t.engagements, left, location, target, "engagements", "engagement_id")
    sinks.append_new(changes.deletion_audit_events(outcomes, t.submissions), target, "audit_log", AUDIT_KEY)


def value_violations(spark: SparkSession, location: str, target: str) -> None:
    """Write the table of value-rule violations."""
    t = Tables(spark, location)
    names = {r.table for r in quality.value_rules()}
    sinks.write_table(quality.check_values({n: t[n] for n in names}), target, "value_violations", mode="overwrite")


def registry_tables(spark: SparkSession, location: str, target: str) -> None:
    """Write SIRENE profiles, RNE facts, the enriched client table, and the malformed replies."""
    t = Tables(spark, location)
    profiles, bad_sirene = registry.sirene_company_profiles(t.registry_docs)
    facts, bad_rne = registry.rne_company_facts(t.registry_docs)
    sinks.write_table(profiles, target, "company_profiles", mode="overwrite")
    sinks.write_table(facts, target, "company_facts", mode="overwrite")
    sinks.write_table(
        registry.enrich_clients_from_registry(t.firm_clients, profiles, facts), target, "enriched_clients",
        mode="overwrite",
    )
    _quarantine(bad_sirene.unionByName(bad_rne), target, "registry_docs")


def status_history_audit(spark: SparkSession, location: str, target: str) -> None:
    """Append one audit event per applied status post."""
    t = Tables(spark, location)
    history = billing.replay_status_posts(t.submissions, t.engagements).where("applied")
    sinks.append_new(changes.status_audit_events(history), target, "audit_log", AUDIT_KEY)
