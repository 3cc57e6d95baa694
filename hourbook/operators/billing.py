"""Rates, pricing and the close -> bill -> settle cycle of engagements.

* The price of an hour is the person's most recent rate, whatever the work date
  (a rate change re-prices older hours); no usable rate prices at 0.
* Status posts are compare-and-set: a post applies only when the engagement's
  current status equals the status its author saw. Each applied post that sets
  ``Clôturé`` bills every entry of the engagement saved up to that moment as one
  batch of priced lines; closing again bills everything again in a new batch.
* An invoice settles against the engagement's latest batch closed before it.

Dimension lookups (latest rate, lowest trip and expense per person and
engagement) are reduced to one row per key by aggregates before they are joined,
so the line table never multiplies and hot keys combine map-side.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.columns import CLOSED, HOURS_SUM, MONEY, person_name, price, zero
from hourbook.functions.lookups import latest_per_key
from hourbook.functions.moments import moment
from hourbook.functions.ordered import running_last

# ---------------------------------------------------------------- rates


def latest_rates(rates: DataFrame) -> DataFrame:
    """Each person's rate row with the greatest (rate_date, rate_id): ``staff_id, rate``.

    The chosen row's rate may be null; that person then prices at 0.
    """
    return latest_rate_rows(rates).select("staff_id", "rate")


def latest_rate_rows(rates: DataFrame) -> DataFrame:
    """The same rows with their ``rate_date`` and ``rate_id``."""
    return latest_per_key(rates, ["staff_id"], ["rate_date", "rate_id"], ["rate"])


def price_time_entries(entries: DataFrame, rates: DataFrame) -> DataFrame:
    """Every entry valued at its person's most recent rate (0.00 without one)."""
    return _priced(entries, rates).select("entry_id", "staff_id", "hours", "rate", "amount")


def _priced(entries: DataFrame, rates: DataFrame) -> DataFrame:
    """Entries with all their columns, their person's latest rate and their amount."""
    return entries.join(latest_rates(rates), "staff_id", "left").withColumn("amount", price(F.col("hours"), F.col("rate")))


def rate_change_impact(engagements: DataFrame, entries: DataFrame, rates: DataFrame) -> DataFrame:
    """Per engagement: the value of its hours at the newest rate and at the rate that was in force on the day worked.

    Each person's rates are one sorted array with a rate per day at most, in which an entry looks up its work date. So entries
    are neither sorted nor multiplied.
    """
    per_day = latest_per_key(rates, ["staff_id", "rate_date"], ["rate_id"], ["rate"])
    histories = per_day.groupBy("staff_id").agg(
        F.sort_array(F.collect_list(F.struct("rate_date", "rate")), asc=False).alias("history")
    )
    in_force = F.get(F.filter("history", lambda r: r["rate_date"] <= F.col("work_date")), F.lit(0))
    own = entries.join(engagements.select("engagement_id", "client_id", "engagement_code"), ["engagement_id", "client_id"])
    valued = _priced(own, rates).join(histories, "staff_id", "left").withColumn("in_force", in_force)
    totals = valued.groupBy("engagement_id", "client_id", "engagement_code").agg(
        F.sum("hours").cast(HOURS_SUM).alias("hours"),
        F.sum("amount").cast("decimal(28,2)").alias("newest_amount"),
        F.sum(price(F.col("hours"), F.col("in_force.rate"))).cast("decimal(28,2)").alias("in_force_amount"),
        F.sum(F.when(F.col("in_force").isNull(), F.col("hours")).otherwise(zero())).cast(HOURS_SUM).alias("unrated_hours"),
    )
    difference = (F.col("newest_amount") - F.col("in_force_amount")).cast("decimal(28,2)")
    return totals.select(
        "engagement_id", "client_id", "engagement_code", "hours", "newest_amount", "in_force_amount",
        difference.alias("difference"), "unrated_hours",
    )


def rate_history(rates: DataFrame, staff: DataFrame) -> DataFrame:
    """Long form of the rate grid: one row per (person, rate date) with that day's last rate."""
    per_day = latest_per_key(rates, ["staff_id", "rate_date"], ["rate_id"], ["rate"])
    return per_day.join(
        staff.select("staff_id", "staff_code", "last_name", "first_name", "department"), "staff_id"
    ).select("staff_id", "staff_code", "last_name", "first_name", "department", "rate_date", "rate")


def rate_history_matrix(rates: DataFrame, staff: DataFrame, dates: list | None = None) -> DataFrame:
    """Wide rate grid: one row per person, one column per rate date, rows by last name.

    Pass ``dates`` for a long history, so that Spark does not first collect the
    distinct dates to learn the columns.
    """
    long = rate_history(rates, staff)
    return (
        long.groupBy("staff_code", "last_name", "first_name", "department", "staff_id")
        .pivot("rate_date", dates)
        .agg(F.first("rate"))
        .orderBy("last_name", "staff_id")
    )


def staff_rate_coverage(staff: DataFrame, rates: DataFrame, entries: DataFrame) -> DataFrame:
    """Per person: number of rate rows, latest rate, and hours that would bill at zero."""
    rate_summary = rates.groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("rate_rows"),
        F.max_by("rate", F.struct("rate_date", "rate_id")).alias("latest_rate"),
    )
    hours = entries.groupBy("staff_id").agg(F.sum("hours").cast(HOURS_SUM).alias("booked"))
    unpriced = F.col("latest_rate").isNull() | (F.col("latest_rate") == 0)
    return (
        staff.select("staff_id")
        .join(rate_summary, "staff_id", "left")
        .join(hours, "staff_id", "left")
        .select(
            "staff_id",
            F.coalesce("rate_rows", F.lit(0).cast("bigint")).alias("rate_rows"),
            "latest_rate",
            F.when(unpriced, F.coalesce("booked", zero())).otherwise(zero()).alias("unpriced_hours"),
        )
    )


# ------------------------------------------------------- engagement value


def unbilled_work_in_progress(engagements: DataFrame, entries: DataFrame, rates: DataFrame) -> DataFrame:
    """Hours, value and count of entries on engagements that are not closed."""
    sums = _priced(entries, rates).groupBy("engagement_id", "client_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("hours").cast(HOURS_SUM).alias("hours"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    )
    not_closed = F.col("status").isNull() | (F.col("status") != CLOSED)
    return (
        engagements.where(not_closed)
        .select("engagement_id", "client_id", "engagement_code", "status")
        .join(sums, ["engagement_id", "client_id"])
        .select("engagement_id", "client_id", "engagement_code", "status", "entries", "hours", "amount")
    )


def engagement_cost_summary(
    engagements: DataFrame, entries: DataFrame, rates: DataFrame, mileage: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Per engagement: hours and their value, trip km and expense amounts (0 when none)."""
    booked = _priced(entries, rates).groupBy("engagement_id").agg(
        F.sum("hours").cast(HOURS_SUM).alias("hours"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    )
    trips = mileage.groupBy("engagement_id").agg(F.sum("distance_km").cast(HOURS_SUM).alias("trip_km"))
    spent = expenses.groupBy("engagement_id").agg(
        F.sum("amount").cast("decimal(28,2)").alias("expense_amount")
    )
    return (
        engagements.select("engagement_id", "client_id", "engagement_code")
        .join(booked, "engagement_id", "left")
        .join(trips, "engagement_id", "left")
        .join(spent, "engagement_id", "left")
        .select(
            "engagement_id",
            "client_id",
            "engagement_code",
            F.coalesce("hours", zero()).alias("hours"),
            F.coalesce("amount", zero("decimal(28,2)")).alias("amount"),
            F.coalesce("trip_km", zero()).alias("trip_km"),
            F.coalesce("expense_amount", zero("decimal(28,2)")).alias("expense_amount"),
        )
    )


# ------------------------------------------------------------ status posts

STATUS_HISTORY_SCHEMA = (
    "submission_id bigint, engagement_id bigint, old_status string, new_status string, "
    "changed_at timestamp_ntz, actor_id bigint, applied boolean"
)


def status_posts(submissions: DataFrame) -> DataFrame:
    """Status change posts: ``submission_id, engagement_id, seen_status, new_status, submitted_at, actor_id``."""
    return submissions.where(F.col("form") == "status").select(
        "submission_id",
        F.col("status.engagement_id").alias("engagement_id"),
        F.col("status.seen_status").alias("seen_status"),
        F.col("status.new_status").alias("new_status"),
        "submitted_at",
        "actor_id",
    )


def _none(value):
    return None if pd.isna(value) else value


def _piece_transitions(batches):
    """For each piece (engagement, part) of time-ordered posts: the end status of every start status.

    Only a status that some post of the piece saw can lead anywhere else, so
    the transitions are tracked lazily: a start status joins the table when a
    post first sees it, and until then no post could have applied from it.
    Memory is one small table per piece, whatever its length.
    """
    key, ends = None, {}
    out = {"engagement_id": [], "part": [], "start_status": [], "end_status": []}

    def flush():
        for start, end in ends.items():
            out["engagement_id"].append(key[0])
            out["part"].append(key[1])
            out["start_status"].append(start)
            out["end_status"].append(end)

    for batch in batches:
        for eid, part, seen, wanted in zip(
            batch["engagement_id"].tolist(),
            batch["part"].tolist(),
            batch["seen_status"].tolist(),
            batch["new_status"].tolist(),
        ):
            if (eid, part) != key:
                if key is not None:
                    flush()
                key, ends = (eid, part), {}
            seen, wanted = _none(seen), _none(wanted)
            if seen not in ends:
                ends[seen] = seen
            if wanted is not None:
                for start, current in ends.items():
                    if current == seen:
                        ends[start] = wanted
        if len(out["part"]) >= 10_000:
            yield pd.DataFrame(out)
            out = {k: [] for k in out}
    if key is not None:
        flush()
    yield pd.DataFrame(out)


def _chain_pieces(batches):
    """Chain piece transitions, sorted by (engagement, part): the status each piece starts from.

    Rows of one piece are consecutive; when the next piece begins, the status
    reached so far is looked up in the finished piece's table.
    """
    engagement, part, current, table = None, None, None, {}
    for batch in batches:
        out = []
        for eid, prt, initial, start, end in zip(
            batch["engagement_id"].tolist(),
            batch["part"].tolist(),
            batch["initial_status"].tolist(),
            batch["start_status"].tolist(),
            batch["end_status"].tolist(),
        ):
            if eid != engagement:
                current, table = _none(initial), {}
                out.append((eid, prt, current))
            elif prt != part:
                current, table = table.get(current, current), {}
                out.append((eid, prt, current))
            engagement, part = eid, prt
            table[_none(start)] = _none(end)
        if out:
            yield pd.DataFrame(out, columns=["engagement_id", "part", "piece_start"]).astype({"part": "int32", "piece_start": object})


def _replay_pieces(batches):
    """Compare-and-set replay of each piece from its known start status, in time order."""
    key, current = None, None
    for batch in batches:
        old, new, applied = [], [], []
        for eid, part, start, seen, wanted in zip(
            batch["engagement_id"].tolist(),
            batch["part"].tolist(),
            batch["piece_start"].tolist(),
            batch["seen_status"].tolist(),
            batch["new_status"].tolist(),
        ):
            if (eid, part) != key:
                key, current = (eid, part), _none(start)
            seen, wanted = _none(seen), _none(wanted)
            if seen == current:
                old.append(current)
                if wanted is not None:
                    current = wanted
                new.append(current)
                applied.append(True)
            else:
                old.append(None)
                new.append(None)
                applied.append(False)
        yield pd.DataFrame(
            {
                "submission_id": batch["submission_id"],
                "engagement_id": batch["engagement_id"],
                "old_status": pd.Series(old, dtype=object),
                "new_status": pd.Series(new, dtype=object),
                "changed_at": batch["submitted_at"],
                "actor_id": batch["actor_id"],
                "applied": pd.Series(applied, dtype=bool),
            }
        )


def replay_status_posts(submissions: DataFrame, engagements: DataFrame, parts: int | None = None) -> DataFrame:
    """Every status post with the outcome of its compare-and-set.

    Each post sees the status left by the previous post of its engagement,
    so the replay is a scan in time order. It runs as a parallel scan that
    splits an engagement of any size:

    1. posts are range-partitioned on (engagement, submitted_at, submission_id),
       so a busy engagement is cut into time-contiguous pieces on several tasks,
       and the pieces are written once to the checkpoint folder;
    2. each piece computes, in parallel, the end status of every start status
       it can change (a handful: the statuses its posts saw);
    3. per engagement, the small piece tables are chained in order to find the
       status each piece starts from;
    4. each piece is replayed from that status, in parallel.

    Posts for unknown engagements never apply.
    """
    from hourbook.session import materialize

    spark = submissions.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["engagement_id", "submitted_at", "submission_id"]
    posts = materialize(
        status_posts(submissions)
        .join(engagements.select("engagement_id"), "engagement_id", "left_semi")
        .repartitionByRange(parts, *order)
        .withColumn("part", F.spark_partition_id()),
        "status-posts",
    )
    transitions = (
        posts.select("engagement_id", "part", "submitted_at", "submission_id", "seen_status", "new_status")
        .repartition("engagement_id", "part")
        .sortWithinPartitions("engagement_id", "part", "submitted_at", "submission_id")
        .mapInPandas(
            _piece_transitions,
            "engagement_id bigint, part int, start_status string, end_status string",
        )
    )
    starts = (
        transitions.join(
            engagements.select("engagement_id", F.col("status").alias("initial_status")), "engagement_id"
        )
        .repartition("engagement_id")
        .sortWithinPartitions("engagement_id", "part")
        .mapInPandas(_chain_pieces, "engagement_id bigint, part int, piece_start string")
    )
    return (
        posts.join(starts, ["engagement_id", "part"])
        .repartition("engagement_id", "part")
        .sortWithinPartitions("engagement_id", "part", "submitted_at", "submission_id")
        .mapInPandas(_replay_pieces, STATUS_HISTORY_SCHEMA)
    )


def engagement_status_history(submissions: DataFrame, engagements: DataFrame) -> DataFrame:
    """Applied status posts with the status before and after each."""
    return replay_status_posts(submissions, engagements).where("applied").drop("applied")


def engagements_after_posts(engagements: DataFrame, history: DataFrame) -> DataFrame:
    """Next state of ``engagements``: each takes the status left by its last applied post."""
    final = (
        history.where("applied")
        .groupBy("engagement_id")
        .agg(F.max_by("new_status", F.struct("changed_at", "submission_id")).alias("final_status"))
    )
    return (
        engagements.join(final, "engagement_id", "left")
        .withColumn(
            "status",
            F.when(F.col("final_status").isNotNull(), F.col("final_status")).otherwise(F.col("status")),
        )
        .drop("final_status")
    )


# ------------------------------------------------------------------ batches


def batch_id(code, closed_at, client_id):
    """``<engagement code>_<yyyy-MM-ddTHH:mm:ss>_<client id>``."""
    return F.concat_ws(
        "_",
        code,
        F.date_format(closed_at, "yyyy-MM-dd'T'HH:mm:ss"),
        client_id.cast("string"),
    )


def billing_batches(history: DataFrame, engagements: DataFrame) -> DataFrame:
    """One batch per applied post that set 'Clôturé' (even on a closed engagement).

    Posts of one second give the same batch id; the earliest makes the batch. ``moment`` is when it closed in the order of posts.
    """
    closes = history.where(F.col("applied") & (F.col("new_status") == CLOSED)).select(
        "engagement_id", moment("changed_at").alias("moment")
    )
    named = closes.join(
        engagements.select("engagement_id", "engagement_code", "client_id", "file_id"), "engagement_id"
    ).withColumn("batch_id", batch_id(F.col("engagement_code"), F.col("moment.at"), F.col("client_id")))
    return named.groupBy("batch_id", "engagement_id", "engagement_code", "client_id", "file_id").agg(
        F.min("moment").alias("moment")
    ).withColumn("closed_at", F.col("moment.at"))


def billing_lines(
    batches: DataFrame,
    entries: DataFrame,
    rates: DataFrame,
    staff: DataFrame,
    clients: DataFrame,
    files: DataFrame,
    mileage: DataFrame,
    expenses: DataFrame,
) -> DataFrame:
    """Priced lines of every batch: each entry of the engagement and its client saved by closing time."""
    first_trip = mileage.groupBy("staff_id", "engagement_id").agg(F.min("mileage_id").alias("mileage_id"))
    first_expense = expenses.groupBy("staff_id", "engagement_id").agg(F.min("expense_id").alias("expense_id"))
    lines = (
        batches.select("batch_id", "engagement_id", "client_id", "file_id", "engagement_code", "closed_at")
        .join(
            entries.select(
                "entry_id", "staff_id", "engagement_id", "client_id", "work_date", "task_code",
                "comment", "hours", "created_at",
            ),
            ["engagement_id", "client_id"],
        )
        .where(F.col("created_at") <= F.col("closed_at"))
        .join(latest_rates(rates), "staff_id", "left")
        .join(first_trip, ["staff_id", "engagement_id"], "left")
        .join(first_expense, ["staff_id", "engagement_id"], "left")
        .join(clients.select("client_id", "client_name"), "client_id", "left")
        .join(files.select("file_id", "file_code"), "file_id", "left")
        .join(staff.select("staff_id", "staff_code", "last_name"), "staff_id", "left")
    )
    return lines.select(
        "batch_id",
        "entry_id",
        "staff_id",
        "client_id",
        "file_id",
        "engagement_id",
        "mileage_id",
        "expense_id",
        "work_date",
        "client_name",
        "file_code",
        "engagement_code",
        "staff_code",
        "last_name",
        "task_code",
        "comment",
        "hours",
        price(F.col("hours"), F.col("rate")).alias("amount"),
        "closed_at",
    )


def batch_summaries(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Per batch: engagement, client, closing time, line count, amount and hours (0 when empty)."""
    batch = ["batch_id", "engagement_id"]
    sums = lines.groupBy(*batch).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("amount").cast(MONEY).alias("computed"),
        F.sum("hours").cast(HOURS_SUM).alias("hours"),
    )
    return batches.select("batch_id", "engagement_id", "client_id", "closed_at").join(
        sums, batch, "left"
    ).select(
        "batch_id",
        "engagement_id",
        "client_id",
        "closed_at",
        F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
        F.coalesce("computed", zero(MONEY)).alias("computed"),
        F.coalesce("hours", zero()).alias("hours"),
    )


def list_billing_batches(summaries: DataFrame) -> DataFrame:
    return summaries.select("batch_id", "engagement_id", "client_id", "closed_at", "line_count").orderBy(
        "batch_id", "engagement_id"
    )


def rebilled_entries(lines: DataFrame) -> DataFrame:
    """Entries billed in two or more distinct batches."""
    return (
        lines.groupBy("entry_id")
        .agg(
            F.min("engagement_id").alias("engagement_id"),
            F.countDistinct("batch_id").alias("batch_count"),
            F.sum("amount").cast(MONEY).alias("total_amount"),
            F.min("closed_at").alias("first_closed_at"),
            F.max("closed_at").alias("last_closed_at"),
        )
        .where(F.col("batch_count") >= 2)
    )


def latest_batch_per_engagement(batches: DataFrame) -> DataFrame:
    return latest_per_key(batches, ["engagement_id"], ["closed_at", "batch_id"], ["client_id"])


def hours_saved_after_close(batches: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries saved after their engagement's latest batch closed, so on no bill."""
    latest = latest_batch_per_engagement(batches)
    return (
        entries.select("entry_id", "engagement_id", "client_id", "created_at", "hours")
        .join(latest, ["engagement_id", "client_id"])
        .where(F.col("created_at") > F.col("closed_at"))
        .select("entry_id", "engagement_id", "batch_id", "created_at", "hours")
    )


# ----------------------------------------------------------- settlements


def invoice_posts(submissions: DataFrame) -> DataFrame:
    return submissions.where(F.col("form") == "invoice").select(
        "submission_id",
        F.col("invoice.engagement_id").alias("engagement_id"),
        F.col("invoice.billed").alias("billed"),
        "submitted_at",
    )


def settle_invoices(submissions: DataFrame, summaries: DataFrame) -> DataFrame:
    """Settle each invoice against the engagement's latest batch closed by its submission.

    The as-of match is a running ``last`` over batches and invoices of one
    engagement in time order (batches first on equal times), so no invoice is
    paired with every batch, and a busy engagement is split into pieces.
    """
    invoices = invoice_posts(submissions)
    events = invoices.select(
        "engagement_id",
        F.col("submitted_at").alias("at"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("string").alias("batch_key"),
        "submission_id",
    ).unionByName(
        summaries.select(
            "engagement_id",
            F.col("closed_at").alias("at"),
            F.lit(0).alias("kind"),
            F.col("batch_id").alias("batch_key"),
            F.lit(None).cast("bigint").alias("submission_id"),
        )
    )
    matched = (
        running_last(events, "engagement_id", ["at", "kind", "batch_key"], "batch_key", "matched_batch")
        .where(F.col("kind") == 1)
        .select("submission_id", "matched_batch")
    )
    settled = (
        invoices.join(matched, "submission_id", "left")
        .join(
            summaries.select(
                F.col("batch_id").alias("matched_batch"), "engagement_id", "computed", F.col("hours").alias("batch_hours")
            ),
            ["matched_batch", "engagement_id"],
            "left",
        )
        .withColumn(
            "reject_reason",
            F.when(F.col("billed") < 0, F.lit("negative_billed")).when(
                F.col("matched_batch").isNull(), F.lit("no_batch")
            ),
        )
    )
    ok = F.col("reject_reason").isNull()
    return settled.select(
        "submission_id",
        "engagement_id",
        F.when(ok, F.col("matched_batch")).alias("batch_id"),
        "billed",
        F.when(ok, F.col("computed")).alias("computed"),
        F.when(ok, F.col("batch_hours")).cast(HOURS_SUM).alias("hours"),
        F.when(ok, (F.col("billed") - F.col("computed")).cast(MONEY)).alias("margin"),
        F.when(ok, F.col("submitted_at")).alias("settled_at"),
        "reject_reason",
    )


def engagement_profitability(
    engagements_now: DataFrame, summaries: DataFrame, settlements: DataFrame, clients: DataFrame
) -> DataFrame:
    """Computed, billed and margin of each closed engagement from its newest settled batch."""
    accepted = settlements.where(F.col("reject_reason").isNull()).join(
        summaries.select("batch_id", "engagement_id", "closed_at"), ["batch_id", "engagement_id"]
    )
    newest = accepted.groupBy("engagement_id").agg(
        F.max_by(
            F.struct("batch_id", "computed", "billed", "margin"),
            F.struct("closed_at", "batch_id", "settled_at", "submission_id"),
        ).alias("pick")
    )
    return (
        engagements_now.where(F.col("status") == CLOSED)
        .select("engagement_id", "client_id", "engagement_code")
        .join(newest, "engagement_id")
        .join(clients.select("client_id", "client_name"), "client_id", "left")
        .select(
            "client_id",
            "engagement_id",
            "engagement_code",
            "client_name",
            F.col("pick.batch_id").alias("batch_id"),
            F.col("pick.computed").alias("computed"),
            F.col("pick.billed").alias("billed"),
            F.col("pick.margin").alias("margin"),
            F.when(F.col("pick.margin") >= 0, F.lit("Positif")).otherwise(F.lit("Négatif")).alias("sign"),
        )
    )


def partner_work_in_progress(
    engagements: DataFrame, entries: DataFrame, rates: DataFrame, files: DataFrame, staff: DataFrame
) -> DataFrame:
    """Unbilled work per partner: engagements not closed, credited to the partner of the engagement's file.

    The per-engagement sums are computed first (one aggregate over entries),
    so the joins to files and staff see one row per engagement.
    """
    wip = unbilled_work_in_progress(engagements, entries, rates)
    return (
        wip.join(engagements.select("engagement_id", "file_id"), "engagement_id")
        .join(files.select("file_id", "partner_id"), "file_id")
        .join(staff.select(F.col("staff_id").alias("partner_id"), person_name().alias("partner")), "partner_id")
        .groupBy("partner_id", "partner")
        .agg(
            F.count(F.lit(1)).alias("engagements"),
            F.sum("entries").alias("entries"),
            F.sum("hours").cast(HOURS_SUM).alias("hours"),
            F.sum("amount").cast("decimal(28,2)").alias("amount"),
        )
    )


def client_profitability(profitability: DataFrame) -> DataFrame:
    """Per client: computed, billed and margin summed over its closed, settled engagements."""
    return (
        profitability.groupBy("client_id", "client_name")
        .agg(
            F.count(F.lit(1)).alias("engagements"),
            F.sum("computed").cast("decimal(28,2)").alias("computed"),
            F.sum("billed").cast("decimal(28,2)").alias("billed"),
            F.sum("margin").cast("decimal(28,2)").alias("margin"),
        )
        .withColumn("sign", F.when(F.col("margin") >= 0, F.lit("Positif")).otherwise(F.lit("Négatif")))
    )


def prebilling_statements(lines: DataFrame) -> DataFrame:
    """Statement lines of every batch, by date then entry within a batch."""
    return lines.select(
        "batch_id", "entry_id", "work_date", "staff_code", "last_name", "task_code", "comment", "hours", "amount"
    ).orderBy("batch_id", "work_date", "entry_id")
