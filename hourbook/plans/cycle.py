"""Replay of form posts and timesheet uploads: the next state of every table, the billing lines and the audit log.

Everything applies in the order of (submitted_at, submission_id), uploads before posts of the same time; how this runs as
joins is told in ``hourbook.operators.replay``. Each accepted change leaves one audit event, each refused post a row with its reason.

A run starts from the stored tables, which may be the result of an earlier run. ``bill_new`` continues one: it reads the stored state
and the posts that are not in it yet, so the cost follows the new posts and not the length of the log.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions.columns import CLOSED, HOURS_SUM, MONEY
from hourbook.functions.moments import moment
from hourbook.operators import billing, changes, loading, replay
from hourbook.session import materialize, scratch_path
from hourbook.sources import sinks
from hourbook.sources.schemas import schema_of
from hourbook.sources.tables import Tables


@dataclass
class NextState:
    """Tables as they stand after a run; ``new`` holds what the run itself added to the logs."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    new: dict[str, DataFrame] = field(default_factory=dict)
    audit_log: DataFrame | None = None
    rejects: dict[str, DataFrame] = field(default_factory=dict)


def _accepted(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reject_reason").isNull()).drop("reject_reason")


def _refused(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reject_reason").isNotNull())


def _stored(t: Tables, name: str) -> DataFrame:
    """A table that earlier runs have written, or an empty one."""
    return sinks.read_table_or_empty(t.spark, t.location, name)


def replay_submissions(t: Tables, posts: DataFrame | None = None, sheet_rows: DataFrame | None = None) -> NextState:
    """Apply ``posts`` (by default the stored ``submissions``) and the uploads in ``sheet_rows``, if any, to the tables."""
    posts = t.submissions if posts is None else posts
    old_batches, old_lines = _stored(t, "billing_batches"), _stored(t, "billing_lines")

    people = loading.onboard_staff_from_sign_ins(posts, t.staff)
    staff = t.staff.unionByName(loading.new_staff_rows(people))
    opening_rates = people.select(
        loading.ids_after(t.rates, "rate_id", people, "staff_id").alias("rate_id"), "staff_id",
        F.col("opening_rate").alias("rate"), "rate_date",
    )
    rates = t.rates.unionByName(opening_rates)
    rates = changes.upsert_submitted_rates(rates, posts, t.staff)

    new_clients = materialize(changes.judge_new_clients(posts, t.staff, t.firm_clients), "new-clients")
    clients = changes.grown(t.firm_clients, changes.new_client_rows(new_clients, ["since"]))
    new_files = materialize(changes.judge_new_files(posts, t.staff, clients, t.client_files), "new-files")
    files = changes.grown(t.client_files, changes.new_file_rows(new_files, ["since"]))
    names = materialize(changes.named_clients(clients), "client-names")

    history = materialize(billing.replay_status_posts(posts, t.engagements), "status-history")
    batches = billing.billing_batches(history, t.engagements).join(old_batches, ["batch_id", "engagement_id"], "left_anti")
    batches = materialize(batches, "batches")
    wanted = materialize(replay.wanted_engagements(posts, names, files, t.engagements, history), "wanted-engagements")
    fixes = materialize(replay.corrections(posts, t.time_entries, names, t.activities), "corrections")
    hours = failed = None
    if sheet_rows is not None:
        first_id = loading.next_id(t.time_entries, "entry_id")
        hours, failed = replay.uploaded_hours(sheet_rows, names, t.activities, first_id)

    def claims_at(known: replay.Engagements) -> DataFrame:
        return replay.claims_at(posts, t.staff, names, known)

    removed = replay.find_removals(
        posts, t.engagements, wanted, t.time_entries, fixes, hours, batches, claims_at, [t.mileage, t.expenses, old_lines]
    )
    judged = materialize(replay.judge_wanted(wanted, t.engagements, removed), "judged-engagements")
    known = replay.Engagements(t.engagements, removed, judged)
    claims = materialize(claims_at(known), "claims")
    versions = replay.corrected_versions(fixes, known)
    uploads = None
    if hours is not None:
        uploads = materialize(replay.uploaded_versions(hours, known), "uploads")
        versions = versions.unionByName(_accepted(uploads).select(*versions.columns))
    versions = materialize(versions, "entry-versions")

    # What was posted about an engagement after it was removed did not happen.
    history = history.join(removed, "engagement_id", "left").where(
        F.col("removed").isNull() | (moment("changed_at") < F.col("removed"))
    ).drop("removed")
    batches = batches.join(removed, "engagement_id", "left").where(
        F.col("removed").isNull() | (F.col("moment") < F.col("removed"))
    ).drop("removed")
    created = _accepted(judged).select(
        F.col("new_engagement_id").alias("engagement_id"), "engagement_code", "engagement_type", "file_id", "client_id", "status"
    )
    engagements = billing.engagements_after_posts(t.engagements, history).join(removed, "engagement_id", "left_anti")
    engagements = engagements.unionByName(created)

    billed = materialize(replay.billed_entries(batches, t.time_entries, versions), "billed-entries")
    lines = replay.billing_lines(
        billed,
        replay.rates_at(posts, t.rates, t.staff, billed),
        replay.first_added(t.mileage, claims, "trip", "mileage_id", loading.ids_after(t.mileage, "mileage_id", posts)),
        replay.first_added(t.expenses, claims, "expense", "expense_id", loading.ids_after(t.expenses, "expense_id", posts)),
        t.firm_clients, t.client_files, t.staff,
    )
    lines = materialize(lines, "billing-lines")
    new_lines, new_batches = lines.drop("uploaded"), batches.select(*schema_of("billing_batches").names)
    all_lines, all_batches = old_lines.unionByName(new_lines), old_batches.unionByName(new_batches)
    settlements = billing.settle_invoices(posts, billing.batch_summaries(all_batches, all_lines))
    vouchers = loading.load_meal_vouchers(posts, t.staff)

    copies = judged.where(F.col("form") == "duplicate")
    new_engagements = judged.where(F.col("form") == "new_engagement").withColumnRenamed("new_engagement_id", "engagement_id")
    master = changes.client_master_outcomes(new_clients, new_files, new_engagements)
    audit = (
        changes.master_audit_events(master, posts)
        .unionByName(changes.copy_audit_events(copies))
        .unionByName(changes.status_audit_events(history.where("applied")))
        .unionByName(changes.removal_audit_events(removed, posts))
        .unionByName(changes.rate_audit_events(t.rates, posts, t.staff))
    )
    return NextState(
        tables={
            "staff": staff,
            "rates": rates,
            "firm_clients": clients.drop("since"),
            "client_files": files.drop("since"),
            "engagements": engagements,
            "activities": t.activities,
            "time_entries": replay.entries_now(t.time_entries, versions),
            "mileage": t.mileage.unionByName(loading.accepted_trips(claims, t.mileage, posts)),
            "expenses": t.expenses.unionByName(loading.accepted_expenses(claims, t.expenses, posts)),
            "meal_vouchers": _stored(t, "meal_vouchers").unionByName(_accepted(vouchers)),
            "billing_lines": all_lines,
            "billing_batches": all_batches,
            "billing_totals": _stored(t, "billing_totals").unionByName(_accepted(settlements)),
            "applied_posts": _stored(t, "applied_posts").unionByName(posts.select("submission_id")),
        },
        new={"billing_lines": lines, "billing_batches": new_batches, "billing_totals": _accepted(settlements)},
        audit_log=audit,
        rejects={
            "claims": _refused(claims).drop("moment"),
            "vouchers": _refused(vouchers),
            "client_master": _refused(master),
            "copies": _refused(copies).drop("moment"),
            "settlements": _refused(settlements),
        }
        | ({} if uploads is None else {"sheet_rows": _refused(uploads).drop("since", "until"), "sheets": failed}),
    )


def apply_all_submissions(spark: SparkSession, location: str) -> DataFrame:
    """The audit log of replaying every submission: one event per accepted change, in time order."""
    return replay_submissions(Tables(spark, location)).audit_log.orderBy("logged_at", "action", "details")


def write_state(state: NextState, source: str, target: str) -> None:
    """Write every table, the audit log and the refused posts under ``target``, which must be new to the tables' own folder."""
    for name, df in state.tables.items():
        sinks.publish_version(df, source, target, name)
    sinks.publish_version(state.audit_log, source, target, "audit_log")
    for name, df in state.rejects.items():
        sinks.publish_version(df, source, target, f"rejected_{name}")


def write_next_state(spark: SparkSession, location: str, target: str) -> None:
    """Replay the log over the tables in ``location`` and write every next state under ``target``."""
    write_state(replay_submissions(Tables(spark, location)), location, target)


def new_posts(t: Tables, posts: DataFrame) -> DataFrame:
    """The posts that no run has applied to the stored tables yet."""
    return posts.join(_stored(t, "applied_posts"), "submission_id", "left_anti")


def bill_new(spark: SparkSession, state: str, posts: DataFrame, target: str) -> DataFrame:
    """Apply the posts that the state in folder ``state`` doesn't know yet, write the next state to ``target``, and return the new lines."""
    t = Tables(spark, state)
    found = replay_submissions(t, materialize(new_posts(t, posts), "new-posts"))
    write_state(found, state, target)
    return found.new["billing_lines"].drop("uploaded")


def bill_new_submissions(spark: SparkSession, location: str) -> DataFrame:
    """The lines that follow-up posts bill, from the state that the first log left and without replaying it."""
    state = scratch_path(spark, "state")
    write_next_state(spark, location, state)
    followups = Tables(spark, location).followup_submissions
    lines = bill_new(spark, state, followups, scratch_path(spark, "next-state"))
    return lines.select("batch_id", "entry_id", "engagement_id", "staff_id", "work_date", "hours", "amount", "closed_at")


def all_posts(t: Tables) -> DataFrame:
    """Both logs of form posts as one."""
    return t.submissions.unionByName(t.followup_submissions)


def batch_margins(state: NextState) -> DataFrame:
    """Every batch of a run with its lines, how many of them come from uploads, and the margin of its latest invoice."""
    batch = ["batch_id", "engagement_id"]
    sums = state.new["billing_lines"].groupBy(*batch).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("uploaded").alias("uploaded_lines"),
        F.sum("hours").cast(HOURS_SUM).alias("hours"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    )
    invoices = state.new["billing_totals"].groupBy(*batch).agg(
        F.max_by("billed", F.struct("settled_at", "submission_id")).alias("billed")
    )
    joined = state.new["billing_batches"].join(sums, batch, "left").join(invoices, batch, "left")
    joined = joined.fillna(0, ["lines", "uploaded_lines"]).withColumns({
        "hours": F.coalesce("hours", F.lit(0).cast(HOURS_SUM)),
        "amount": F.coalesce("amount", F.lit(0).cast("decimal(28,2)")),
    })
    joined = joined.withColumn("margin", (F.col("billed") - F.col("amount")).cast("decimal(28,2)"))
    sign = F.when(F.col("margin") >= 0, F.lit("Positif")).when(F.col("margin") < 0, F.lit("Négatif"))
    return joined.select(
        *batch, "closed_at", "lines", "uploaded_lines", "hours", "amount", F.col("billed").cast(MONEY).alias("billed"), "margin",
        sign.alias("sign"),
    )


def bill_uploaded_timesheets(spark: SparkSession, location: str) -> DataFrame:
    """From uploaded workbooks and form posts to billed batches with their margin, in the order in which things happened."""
    t = Tables(spark, location)
    return batch_margins(replay_submissions(t, all_posts(t), t.sheet_rows))


def write_uploaded_timesheets(spark: SparkSession, location: str, target: str) -> None:
    """Write what ``bill_uploaded_timesheets`` bills: time entries, lines, totals, failed sheets and rejected rows. A rerun gives the same."""
    t = Tables(spark, location)
    write_state(replay_submissions(t, all_posts(t), t.sheet_rows), location, target)


def work_in_progress(given: DataFrame, state: NextState) -> DataFrame:
    """Per client and month: the value of work done but not yet billed, with what was added and what was billed.

    ``given`` are the engagements before the run. Those that were closed already are left out, as their bills aren't in the tables.
    """
    closed = given.where(F.col("status") == CLOSED).select("engagement_id")
    entries, engagements = state.tables["time_entries"], state.tables["engagements"]
    counted = entries.join(engagements.select("engagement_id", "client_id"), ["engagement_id", "client_id"]).join(
        closed, "engagement_id", "left_anti"
    )
    value = billing.price_time_entries(counted, state.tables["rates"]).select("entry_id", "amount")
    bills = state.tables["billing_lines"].groupBy("entry_id").agg(F.min("closed_at").alias("billed_at"))
    valued = counted.select("entry_id", "client_id", "created_at").join(value, "entry_id").join(bills, "entry_id", "left")
    month = lambda column: F.trunc(column, "month").alias("month")
    moves = valued.select("client_id", month("created_at"), F.col("amount").alias("added"), F.lit(0).cast(MONEY).alias("billed"))
    moves = moves.unionByName(
        valued.where(F.col("billed_at").isNotNull()).select(
            "client_id", month("billed_at"), F.lit(0).cast(MONEY).alias("added"), F.col("amount").alias("billed")
        )
    )
    months = materialize(
        moves.groupBy("client_id", "month").agg(
            F.sum("added").cast("decimal(28,2)").alias("added"), F.sum("billed").cast("decimal(28,2)").alias("billed")
        ),
        "monthly-moves",
    )
    last = months.select(F.max("month")).scalar()
    starts = valued.groupBy("client_id").agg(F.min(F.trunc("created_at", "month")).alias("first"))
    grid = starts.select("client_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("client_id").orderBy("month")
    zero = F.lit(0).cast("decimal(28,2)")
    return (
        grid.join(months, ["client_id", "month"], "left")
        .select("client_id", "month", F.coalesce("added", zero).alias("added"), F.coalesce("billed", zero).alias("billed"))
        .withColumn("closing", F.sum(F.col("added") - F.col("billed")).over(so_far).cast("decimal(28,2)"))
        .select(
            "client_id", F.year("month").alias("year"), F.month("month").alias("month"),
            (F.col("closing") - F.col("added") + F.col("billed")).cast("decimal(28,2)").alias("opening"), "added", "billed", "closing",
        )
    )


def month_end_work_in_progress(spark: SparkSession, location: str) -> DataFrame:
    """Month-end balance of work done but not yet billed per client, after both logs of form posts."""
    t = Tables(spark, location)
    return work_in_progress(t.engagements, replay_submissions(t, all_posts(t)))
