"""Form posts and timesheet uploads applied in the order in which they happened.

Nothing is replayed one by one. Clients, files, engagements, rates and time entries become versions that hold from one moment to
another, and each post is joined to the versions of its own moment.

Only removals of engagements need more than one look: an engagement may go when nothing refers to it, and what refers to
it depends on which engagements existed at that time. ``find_removals`` judges all requests by the removals found so far
until nothing changes. Every outcome depends on earlier posts only, so each look settles at least one more
link of the longest chain of requests that depend on each other, and the end result is that of judging them one by one.

Ids that a run gives to new records are unknown to the posts of the same run; these name new records by code and name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.functions.columns import BILLABLE, BILLABLE_SINGULAR, OPEN, price
from hourbook.functions.lookups import lowest_per_key
from hourbook.functions.moments import UPLOAD, always, in_force, moment
from hourbook.functions.ordered import running_last
from hourbook.operators import billing, loading, timesheets
from hourbook.operators.changes import engagement_type_of, named_clients
from hourbook.operators.loading import ids_after
from hourbook.session import materialize

PAIR = ["client_id", "engagement_code"]
LINK = ["client_name", "client_id", "engagement_id"]
VERSION = [
    "entry_id", "staff_id", "work_date", "hours", "entry_type", *LINK, "activity", "comment", "task_code", "created_at",
    "since", "until",
]


def _activities(activities: DataFrame) -> DataFrame:
    return activities.where(F.col("task_code").isNotNull()).groupBy("task_code").agg(
        F.min_by("activity", "activity_id").alias("task_activity")
    )


def at_client(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Add the ``client_id`` that ``client_name`` stood for at the post's ``moment``."""
    known = in_force(F.col("moment"), F.col("client_since"))
    return posts.join(names.withColumnRenamed("client_id", "named_client"), "client_name", "left").withColumn(
        "client_id", F.when(known, F.col("named_client"))
    ).drop("named_client", "client_since")


# ---------------------------------------------------------------- engagements


def statuses_at(history: DataFrame, asked: DataFrame) -> DataFrame:
    """``submission_id, status`` per row of ``asked`` (engagement_id, at, number): null if no post had changed it by then."""
    changes = history.where("applied").select(
        "engagement_id", F.col("changed_at").alias("at"), F.col("submission_id").alias("number"),
        F.struct(F.col("new_status").alias("status")).alias("change"), F.lit(None).cast("bigint").alias("submission_id"),
    )
    events = changes.unionByName(
        asked.select("engagement_id", "at", "number", F.col("number").alias("submission_id")), allowMissingColumns=True
    )
    found = running_last(events, "engagement_id", ["at", "number"], "change", "latest")
    return found.where(F.col("submission_id").isNotNull()).select("submission_id", "latest")


def wanted_engagements(
    posts: DataFrame, names: DataFrame, files: DataFrame, engagements: DataFrame, history: DataFrame
) -> DataFrame:
    """Posts that would create an engagement, new or as a copy, judged by all but whether its code is still free."""
    first_file = files.groupBy("client_id").agg(
        F.min_by(F.struct("file_id", "since"), F.struct("since", "file_id")).alias("first_file")
    )
    new = at_client(
        posts.where(F.col("form") == "new_engagement").select(
            "submission_id", "submitted_at", "actor_id", "form", moment().alias("moment"),
            F.col("new_engagement.client_name").alias("client_name"),
            F.concat("new_engagement.letter", "new_engagement.year", F.lit("-"), "new_engagement.month").alias("engagement_code"),
        ),
        names,
    ).join(first_file, "client_id", "left")
    has_file = F.col("first_file").isNotNull() & in_force(F.col("moment"), F.col("first_file.since"))
    new = new.select(
        "submission_id", "submitted_at", "actor_id", "form", "moment", *PAIR, "client_name",
        F.col("first_file.file_id").alias("file_id"),
        engagement_type_of(F.substring("engagement_code", 1, 1)).alias("engagement_type"),
        F.lit(OPEN).alias("status"),
        F.lit(None).cast("bigint").alias("source_engagement_id"),
        F.when(F.col("client_id").isNull(), F.lit("unknown_client"))
        .when(F.col("engagement_code").isNull(), F.lit("missing_code"))
        .when(~has_file, F.lit("client_without_file")).alias("reject_reason"),
    )
    copied = posts.where(F.col("form") == "duplicate").select(
        "submission_id", "submitted_at", "actor_id", "form", moment().alias("moment"),
        F.col("duplicate.engagement_id").alias("engagement_id"), "duplicate.letter", "duplicate.year", "duplicate.month",
    )
    asked = copied.select("engagement_id", "moment.at", "moment.number").where(F.col("engagement_id").isNotNull())
    code = F.col("engagement_code")
    copies = (
        copied.join(engagements, "engagement_id", "left")
        .join(statuses_at(history, asked), "submission_id", "left")
        .select(
            "submission_id", "submitted_at", "actor_id", "form", "moment", "client_id",
            F.concat(
                F.coalesce("letter", F.substring(code, 1, 1)), F.coalesce("year", F.substring(code, 2, 4)), F.lit("-"),
                F.coalesce("month", F.substring(code, 7, 2)),
            ).alias("engagement_code"),
            F.lit(None).cast("string").alias("client_name"), "file_id", "engagement_type",
            F.when(F.col("latest").isNotNull(), F.col("latest.status")).otherwise(F.col("status")).alias("status"),
            F.col("engagement_id").alias("source_engagement_id"),
            F.when(F.col("client_id").isNull(), F.lit("unknown_engagement")).alias("reject_reason"),
        )
    )
    return new.unionByName(copies).withColumn("new_engagement_id", ids_after(engagements, "engagement_id", posts))


def judge_wanted(wanted: DataFrame, engagements: DataFrame, removed: DataFrame) -> DataFrame:
    """The posts of ``wanted_engagements`` with their final ``reject_reason``, given which engagements went and when.

    A code is free for a client once all stored engagements with it are gone, and until a post has taken it.
    """
    pairs = engagements.join(removed, "engagement_id", "left").groupBy(*PAIR).agg(
        (F.count(F.lit(1)) > F.count("removed")).alias("kept"), F.max("removed").alias("free_from")
    )
    sources = removed.select(F.col("engagement_id").alias("source_engagement_id"), F.col("removed").alias("source_removed"))
    taken = F.col("kept") | (F.col("free_from") > F.col("moment"))
    judged = (
        wanted.join(sources, "source_engagement_id", "left")
        .join(pairs, PAIR, "left")
        .withColumn(
            "reject_reason",
            F.coalesce(
                "reject_reason",
                F.when(F.col("source_removed") < F.col("moment"), F.lit("unknown_engagement")).when(taken, F.lit("code_exists")),
            ),
        )
        .drop("source_removed", "kept", "free_from")
    )
    first = judged.where(F.col("reject_reason").isNull()).groupBy(*PAIR).agg(F.min("moment").alias("holder"))
    return judged.join(first, PAIR, "left").withColumn(
        "reject_reason", F.coalesce("reject_reason", F.when(F.col("holder") < F.col("moment"), F.lit("code_exists")))
    ).drop("holder")


class Engagements:
    """Which engagement a client's code stood for at any moment."""

    def __init__(self, engagements: DataFrame, removed: DataFrame, judged: DataFrame):
        created = judged.where(F.col("reject_reason").isNull()).select(
            *PAIR, F.col("new_engagement_id").alias("made_id"), F.col("moment").alias("made")
        )
        gone = F.when(F.col("removed").isNotNull(), F.struct("removed", "engagement_id"))
        stored = engagements.join(removed, "engagement_id", "left").groupBy(*PAIR).agg(
            F.min(F.when(F.col("removed").isNull(), F.col("engagement_id"))).alias("kept_id"),
            F.collect_list(gone).alias("gone"),
        )
        self.pairs = materialize(stored.join(created, PAIR, "full"), "engagement-codes")

    def find(self, posts: DataFrame) -> DataFrame:
        """Add ``engagement_id`` to posts with ``client_id, engagement_code, moment``: the lowest id that existed then."""
        still = F.filter("gone", lambda g: g["removed"] > F.col("moment"))
        stored = F.least("kept_id", F.array_min(F.transform(still, lambda g: g["engagement_id"])))
        made = F.when(F.col("made") < F.col("moment"), F.col("made_id"))
        return (
            posts.join(self.pairs, PAIR, "left")
            .withColumn("engagement_id", F.coalesce(stored, made))
            .drop("kept_id", "gone", "made_id", "made")
        )

    def only_client(self, posts: DataFrame) -> DataFrame:
        """Add ``code_client`` and ``code_clients``: who had an engagement with the post's code then, and how many (2 for more).

        Clients that have a code for good are counted. Of those that lost it the last two, and of those that got it the first
        two decide whether there were none, one or more.
        """
        lost = F.array_max(F.transform("gone", lambda g: g["removed"]))
        clients = self.pairs.select(
            *PAIR, "made", F.col("kept_id").isNotNull().alias("kept"), F.when(F.col("kept_id").isNull(), lost).alias("lost")
        )

        def two(column: str, order: Column) -> DataFrame:
            ranked = clients.where(F.col(column).isNotNull()).withColumn(
                "rank", F.row_number().over(Window.partitionBy("engagement_code").orderBy(order))
            )
            return ranked.where(F.col("rank") <= 2).groupBy("engagement_code").agg(
                F.collect_list(F.struct(F.col(column).alias("when"), "client_id")).alias(f"{column}_by")
            )

        codes = clients.groupBy("engagement_code").agg(
            F.count_if("kept").alias("n_kept"), F.min(F.when(F.col("kept"), F.col("client_id"))).alias("keeper")
        )
        joined = (
            posts.join(codes, "engagement_code", "left")
            .join(two("lost", F.col("lost").desc()), "engagement_code", "left")
            .join(two("made", F.col("made")), "engagement_code", "left")
        )
        none = F.array().cast("array<bigint>")
        had = F.coalesce(F.transform(F.filter("lost_by", lambda c: c["when"] > F.col("moment")), lambda c: c["client_id"]), none)
        got = F.coalesce(F.transform(F.filter("made_by", lambda c: c["when"] < F.col("moment")), lambda c: c["client_id"]), none)
        others = F.concat(had, got)
        return joined.withColumns({
            "code_clients": F.least(F.coalesce("n_kept", F.lit(0)) + F.size(others), F.lit(2)),
            "code_client": F.coalesce("keeper", F.get(others, F.lit(0))),
        }).drop("n_kept", "keeper", "lost_by", "made_by")


# --------------------------------------------------- trips, claims and hours


def claims_at(posts: DataFrame, staff: DataFrame, names: DataFrame, known: Engagements) -> DataFrame:
    """Trips and expense claims with the engagement that they meant at their moment, or the reason why there is none."""
    claims = loading.claim_posts(posts).join(
        posts.select("submission_id", moment().alias("moment")), "submission_id"
    )
    claims = known.only_client(at_client(claims, names))
    named = F.col("client_name").isNotNull()
    claims = claims.withColumn("named", named).withColumn(
        "client_id", F.when(named, F.col("client_id")).when(F.col("code_clients") == 1, F.col("code_client"))
    )
    people = staff.select("staff_id", F.lit(True).alias("known_staff")).distinct()
    found = known.find(claims).join(people, "staff_id", "left")
    reason = (
        F.when(F.col("known_staff").isNull(), F.lit("unknown_staff"))
        .when(F.col("named") & F.col("client_id").isNull(), F.lit("unknown_client"))
        .when(~F.col("named") & (F.col("code_clients") == 2), F.lit("ambiguous_engagement"))
        .when(F.col("engagement_id").isNull(), F.lit("unknown_engagement"))
    )
    return found.select(
        "submission_id", "moment", "kind", "staff_id", "claim_date", "engagement_code", "engagement_id",
        F.when(F.col("kind") == "expense", F.col("client_id")).alias("client_id"),
        "distance_km", "expense_type", "amount", "vat", reason.alias("reject_reason"),
    )


def corrections(posts: DataFrame, entries: DataFrame, names: DataFrame, activities: DataFrame) -> DataFrame:
    """Corrections that meet their entry and its owner, each with what the entry was before all of them.

    ``until`` is the entry's next correction and ``relinked`` its next billable one, which names a client and engagement anew.
    """
    fixes = posts.where((F.col("form") == "hours_fix") & F.col("hours_fix.entry_id").isNotNull()).select(
        moment().alias("moment"), "hours_fix.*"
    )
    before = entries.select("entry_id", "staff_id", "created_at", F.struct(*LINK, "activity").alias("before"))
    later = Window.partitionBy("entry_id").orderBy("moment").rowsBetween(1, Window.unboundedFollowing)
    billable = F.coalesce(F.col("entry_type").isin(BILLABLE, BILLABLE_SINGULAR), F.lit(False))
    return (
        at_client(fixes.join(before, ["entry_id", "staff_id"]), names)
        .join(_activities(activities), "task_code", "left")
        .withColumn("billable", billable)
        .withColumns({
            "until": F.min("moment").over(later),
            "relinked": F.min(F.when(F.col("billable"), F.col("moment"))).over(later),
        })
    )


def corrected_versions(fixes: DataFrame, known: Engagements) -> DataFrame:
    """Each corrected state of an entry. A correction of one kind keeps what only the other kind sets."""
    so_far = Window.partitionBy("entry_id").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    link = F.last(F.when(F.col("billable"), F.struct(*LINK)), ignorenulls=True).over(so_far)
    task = F.last(F.when(~F.col("billable"), F.struct("task_activity")), ignorenulls=True).over(so_far)
    resolved = known.find(fixes).withColumns({"link": link, "task": task})
    linked = F.col("link").isNotNull()
    return resolved.select(
        "entry_id", "staff_id", "work_date", "hours", "entry_type",
        *[F.when(linked, F.col("link")[c]).otherwise(F.col("before")[c]).alias(c) for c in LINK],
        F.when(F.col("task").isNotNull(), F.col("task.task_activity")).otherwise(F.col("before.activity")).alias("activity"),
        "comment", "task_code", "created_at", F.col("moment").alias("since"), "until",
    )


def uploaded_hours(sheet_rows: DataFrame, names: DataFrame, activities: DataFrame, first_id: Column) -> tuple[DataFrame, DataFrame]:
    """Day rows of every upload, each valid until its workbook's next upload, and the sheets that failed.

    Clients and activities are looked up; engagements follow with ``uploaded_versions``.
    """
    rows = timesheets.distinct_sheet_rows(sheet_rows)
    upload = ["workbook", "uploaded_at"]
    following = Window.partitionBy("workbook").orderBy("uploaded_at")
    uploads = rows.select(*upload).distinct().withColumn("replaced_at", F.lead("uploaded_at").over(following))
    failed = timesheets.failed_sheets(rows, ["uploaded_at"])
    usable = rows.join(failed.select(*upload, "sheet"), [*upload, "sheet"], "left_anti").join(uploads, upload)
    days = timesheets.day_rows(usable, ["uploaded_at", "replaced_at"]).withColumn("moment", moment("uploaded_at", UPLOAD))
    hours = at_client(days, names).join(_activities(activities), "task_code", "left")
    return materialize(hours.withColumn("entry_id", first_id + F.monotonically_increasing_id()), "uploaded-hours"), failed


def uploaded_versions(hours: DataFrame, known: Engagements) -> DataFrame:
    """Uploaded hours with their engagement and ``reject_reason``, as versions of time entries."""
    billable = F.col("entry_type") == BILLABLE
    reason = (
        F.when(F.col("work_date").isNull(), F.lit("null_date"))
        .when(billable & F.col("client_id").isNull(), F.lit("unknown_client"))
        .when(billable & F.col("engagement_id").isNull(), F.lit("unknown_engagement"))
        .when(~billable & F.col("task_activity").isNull(), F.lit("unknown_task"))
    )
    replaced = F.when(F.col("replaced_at").isNotNull(), moment("replaced_at", UPLOAD))
    return known.find(hours).withColumn("reject_reason", reason).select(
        "workbook", "sheet", "row_idx", "day", "reject_reason", "engagement_code",
        *[c for c in VERSION if c not in (*LINK, "activity", "created_at", "since", "until")],
        *[F.when(billable, F.col(c)).alias(c) for c in LINK],
        F.when(~billable, F.col("task_activity")).alias("activity"),
        F.col("uploaded_at").alias("created_at"), F.col("moment").alias("since"), replaced.alias("until"),
    )


def entries_now(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """The time entries that are left in the end: stored ones, as last corrected, and those of current uploads."""
    last = versions.where(F.col("until").isNull()).select(*entries.columns)
    return entries.join(versions.select("entry_id").distinct(), "entry_id", "left_anti").select(*entries.columns).unionByName(last)


# ------------------------------------------------------------------- billing


def billed_entries(batches: DataFrame, entries: DataFrame, versions: DataFrame) -> DataFrame:
    """What each batch bills: the entries of its engagement and client at the moment of closing.

    ``versions`` holds the corrected states of stored entries, which replace these from their first correction on, and uploaded
    hours. Columns: those of the entries, the batch's, and ``uploaded``.
    """
    keys = ["engagement_id", "client_id"]
    saved = F.col("created_at") <= F.col("closed_at")
    columns = [c for c in VERSION if c not in ("since", "until")]
    corrected = versions.groupBy("entry_id").agg(F.min("since").alias("corrected"))
    plain = (
        batches.join(entries.select(*columns).drop("client_name"), keys).where(saved)
        .join(corrected, "entry_id", "left")
        .where(in_force(F.col("moment"), until=F.col("corrected")))
        .drop("corrected")
    )
    changed = (
        batches.join(versions.select(*columns, "since", "until").drop("client_name"), keys)
        .where(saved & in_force(F.col("moment"), F.col("since"), F.col("until")))
        .withColumn("uploaded", F.col("since.number") == UPLOAD)
        .drop("since", "until")
    )
    return plain.withColumn("uploaded", F.lit(False)).unionByName(changed)


def find_removals(
    posts: DataFrame,
    engagements: DataFrame,
    wanted: DataFrame,
    entries: DataFrame,
    fixes: DataFrame,
    uploads: DataFrame | None,
    batches: DataFrame,
    claims,
    fixed_references: list[DataFrame],
) -> DataFrame:
    """Which engagements go, and when: ``engagement_id, removed``. See the top of the module.

    ``claims`` gives the trips and claims for given ``Engagements``. ``fixed_references`` are tables whose rows never let go of their engagement.
    """
    asked = posts.where(F.col("form") == "removal").select(
        F.col("removal.engagement_id").alias("engagement_id"), moment().alias("moment")
    ).join(engagements.select("engagement_id", "engagement_code"), "engagement_id")
    own = entries.join(asked.select("engagement_id").distinct(), "engagement_id", "left_semi").join(
        fixes.where("billable").groupBy("entry_id").agg(F.min("moment").alias("until")), "entry_id", "left"
    )
    held = reduce(
        DataFrame.unionByName, [t.select("engagement_id") for t in [*fixed_references, own.where(F.col("until").isNull())]]
    )
    asked = materialize(asked.join(held, "engagement_id", "left_anti"), "removal-requests")
    removed = asked.select("engagement_id", F.col("moment").alias("removed")).limit(0)
    if asked.isEmpty():
        return removed
    # Only posts about the codes in question can matter.
    codes = asked.select("engagement_code").distinct()
    own = materialize(own.join(asked, "engagement_id", "left_semi").select(*entries.columns, "until"), "own-entries")
    batches = batches.join(asked, "engagement_id", "left_semi")
    wanted, fixes, stored = (t.join(codes, "engagement_code", "left_semi") for t in (wanted, fixes, engagements))
    uploads = uploads.join(codes, "engagement_code", "left_semi") if uploads is not None else None
    while True:
        known = Engagements(stored, removed, judge_wanted(wanted, stored, removed))
        versions = known.find(fixes.where("billable")).select(
            "entry_id", *LINK, "created_at", F.col("moment").alias("since"), F.col("relinked").alias("until")
        )
        if uploads is not None:
            arrived = uploaded_versions(uploads, known).where(F.col("reject_reason").isNull())
            versions = versions.unionByName(arrived.select(*versions.columns))
        pieces = [
            own.select("engagement_id", always().alias("since"), "until"),
            versions.select("engagement_id", "since", "until"),
            claims(known).where(F.col("reject_reason").isNull()).select(
                "engagement_id", F.col("moment").alias("since"), always().alias("until")
            ),
            _first_bills(batches, own, versions),
        ]
        references = reduce(DataFrame.unionByName, pieces)
        stopped = asked.join(references, "engagement_id").where(in_force(F.col("moment"), F.col("since"), F.col("until")))
        free = asked.join(stopped.select("engagement_id", "moment").distinct(), ["engagement_id", "moment"], "left_anti")
        found = materialize(free.groupBy("engagement_id").agg(F.min("moment").alias("removed")), "removals")
        if found.exceptAll(removed).isEmpty() and removed.exceptAll(found).isEmpty():
            return found
        removed = found


def _first_bills(batches: DataFrame, own: DataFrame, versions: DataFrame) -> DataFrame:
    """From when on billing lines refer to an engagement, in the shape of references."""
    keys = ["engagement_id", "client_id"]
    entries = own.select(*keys, "created_at", always().alias("since"), "until").unionByName(
        versions.select(*keys, "created_at", "since", "until")
    )
    billed = batches.join(entries, keys).where(
        (F.col("created_at") <= F.col("closed_at")) & in_force(F.col("moment"), F.col("since"), F.col("until"))
    )
    return billed.groupBy("engagement_id").agg(F.min("moment").alias("since")).withColumn("until", always())


def rates_at(posts: DataFrame, rates: DataFrame, staff: DataFrame, asked: DataFrame) -> DataFrame:
    """``staff_id, moment, rate``: each person's newest rate at the asked moments, by rate date.

    A rate post counts for its own day, so it is the newest unless a stored rate is dated later.
    """
    stored = billing.latest_rate_rows(rates)
    codes = lowest_per_key(staff, ["staff_code"], "staff_id")
    saved = (
        posts.where((F.col("form") == "rate") & F.col("rate.rate").isNotNull())
        .select(F.col("rate.staff_code").alias("staff_code"), F.col("rate.rate").alias("new_rate"), moment().alias("moment"))
        .join(codes, "staff_code")
        .join(stored.select("staff_id", "rate_date"), "staff_id", "left")
        .where(F.col("rate_date").isNull() | (F.to_date("moment.at") >= F.col("rate_date")))
    )
    events = saved.select("staff_id", "moment.at", "moment.number", F.struct("new_rate").alias("saved"), F.lit(False).alias("asks"))
    asks = asked.select("staff_id", "moment").distinct().select("staff_id", "moment.at", "moment.number", F.lit(True).alias("asks"))
    found = running_last(
        events.unionByName(asks, allowMissingColumns=True), "staff_id", ["at", "number"], "saved", "newest"
    ).where("asks")
    return found.join(stored.select("staff_id", "rate"), "staff_id", "left").select(
        "staff_id", F.struct("at", "number").alias("moment"),
        F.when(F.col("newest").isNotNull(), F.col("newest.new_rate")).otherwise(F.col("rate")).alias("rate"),
    )


def first_added(stored: DataFrame, claims: DataFrame, kind: str, id_column: str, new_id: Column) -> DataFrame:
    """Per person and engagement the first trip or claim, with the moment since when it is there."""
    keys = ["staff_id", "engagement_id"]
    old = stored.where(F.col("engagement_id").isNotNull()).select(*keys, F.col(id_column), always().alias("added"))
    new = claims.where(F.col("reject_reason").isNull() & (F.col("kind") == kind)).select(
        *keys, new_id.alias(id_column), F.col("moment").alias("added")
    )
    first = F.min(F.struct("added", id_column))
    return old.unionByName(new).groupBy(*keys).agg(first.alias("first")).select(*keys, F.col("first").alias(f"{id_column}_first"))


def billing_lines(
    billed: DataFrame, newest_rates: DataFrame, trips: DataFrame, expenses: DataFrame, clients: DataFrame, files: DataFrame, staff: DataFrame
) -> DataFrame:
    """Priced lines in the shape of the billing-line table, and ``uploaded``."""

    def by_then(column: str) -> Column:
        first = F.col(f"{column}_first")
        return F.when(first["added"].isNull() | (first["added"] < F.col("moment")), first[column]).alias(column)

    joined = (
        billed.join(newest_rates, ["staff_id", "moment"], "left")
        .join(trips, ["staff_id", "engagement_id"], "left")
        .join(expenses, ["staff_id", "engagement_id"], "left")
        .join(clients.select("client_id", "client_name"), "client_id", "left")
        .join(files.select("file_id", "file_code"), "file_id", "left")
        .join(staff.select("staff_id", "staff_code", "last_name"), "staff_id", "left")
    )
    return joined.select(
        "batch_id", "entry_id", "staff_id", "client_id", "file_id", "engagement_id", by_then("mileage_id"), by_then("expense_id"),
        "work_date", "client_name", "file_code", "engagement_code", "staff_code", "last_name", "task_code", "comment", "hours",
        price(F.col("hours"), F.col("rate")).alias("amount"), "closed_at", "uploaded",
    )
