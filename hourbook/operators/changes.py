"""Bulk changes from submitted forms: corrections, rate upserts, engagement copies and deletions,
new clients, files and engagements, and the audit events they leave.

A change set is first reduced to one row per target key (the latest post wins),
then joined once to the table it changes, and the next state of the table is
returned as a new DataFrame. Nothing is written over its own input: callers
publish the next state to a new location (see ``hourbook.sources.sinks``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.functions.columns import (
    BILLABLE,
    BILLABLE_SINGULAR,
    OPEN,
    PARTNERS,
    person_name,
)
from hourbook.functions.lookups import latest_per_key, lowest_per_key
from hourbook.functions.moments import always, in_force, moment
from hourbook.operators.loading import ids_after
from hourbook.session import materialize

# Engagement type of each code letter; any other letter is advisory work.
ENGAGEMENT_TYPES = {"C": "Comptabilité", "A": "Audit", "J": "Juridique", "P": "Paie"}
OTHER_ENGAGEMENT_TYPE = "Conseil"


def audit_events(changes: DataFrame, at: Column, actor: Column, page: str, action: str, details: Column) -> DataFrame:
    """Audit-log rows ``(logged_at, staff_id, page, action, details)`` for accepted changes."""
    return changes.select(
        at.cast("timestamp_ntz").alias("logged_at"),
        actor.cast("bigint").alias("staff_id"),
        F.lit(page).alias("page"),
        F.lit(action).alias("action"),
        details.alias("details"),
    )


# ---------------------------------------------------------- hour corrections

FIX_FIELDS = ["staff_id", "entry_type", "work_date", "hours", "client_name", "engagement_code", "task_code", "comment"]


def hour_corrections(submissions: DataFrame) -> DataFrame:
    """The latest correction post per entry id."""
    posts = submissions.where(F.col("form") == "hours_fix").select(
        "submission_id",
        "submitted_at",
        F.col("hours_fix.entry_id").alias("entry_id"),
        *[F.col(f"hours_fix.{f}").alias(f"fix_{f}") for f in FIX_FIELDS],
    ).where(F.col("entry_id").isNotNull())
    return latest_per_key(posts, ["entry_id"], ["submitted_at", "submission_id"], [f"fix_{f}" for f in FIX_FIELDS])


def apply_hour_corrections(
    entries: DataFrame,
    submissions: DataFrame,
    clients: DataFrame,
    engagements: DataFrame,
    activities: DataFrame,
) -> DataFrame:
    """Next state of ``time_entries`` after the corrections whose entry id and owner match.

    A billable correction resolves client (lowest id of the exact name) and
    engagement (lowest id of client and code) and keeps the activity; a
    non-billable one resolves the activity of its task code and keeps client and
    engagement, so an entry corrected to non-billable stays attached to its
    engagement and is still billed when that engagement closes. A null comment
    overwrites. The lookups run on the (small) correction set before the one
    join with the entries.
    """
    fixes = (
        hour_corrections(submissions)
        .join(lowest_per_key(clients, ["client_name"], "client_id", "fix_client_id")
              .withColumnRenamed("client_name", "fix_client_name"), "fix_client_name", "left")
        .join(
            lowest_per_key(engagements, ["client_id", "engagement_code"], "engagement_id", "fix_engagement_id")
            .withColumnRenamed("client_id", "fix_client_id")
            .withColumnRenamed("engagement_code", "fix_engagement_code"),
            ["fix_client_id", "fix_engagement_code"],
            "left",
        )
        .join(
            activities.where(F.col("task_code").isNotNull())
            .groupBy("task_code")
            .agg(F.min_by("activity", "activity_id").alias("fix_activity"))
            .withColumnRenamed("task_code", "fix_task_code"),
            "fix_task_code",
            "left",
        )
    )
    joined = entries.join(fixes, "entry_id", "left")
    applies = F.col("fix_staff_id").isNotNull() & (F.col("fix_staff_id") == F.col("staff_id"))
    billable = F.col("fix_entry_type").isin(BILLABLE, BILLABLE_SINGULAR)

    def pick(new: Column, old: str, when: Column = applies) -> Column:
        return F.when(when, new).otherwise(F.col(old)).alias(old)

    return joined.select(
        "entry_id",
        "staff_id",
        pick(F.col("fix_work_date"), "work_date"),
        pick(F.col("fix_hours"), "hours"),
        pick(F.col("fix_entry_type"), "entry_type"),
        pick(F.col("fix_client_name"), "client_name", applies & billable),
        pick(F.col("fix_client_id"), "client_id", applies & billable),
        pick(F.col("fix_engagement_id"), "engagement_id", applies & billable),
        pick(F.col("fix_activity"), "activity", applies & ~billable),
        pick(F.col("fix_comment"), "comment"),
        pick(F.col("fix_task_code"), "task_code"),
        "created_at",
    )


# ------------------------------------------------------------------ rates


def rate_posts(submissions: DataFrame, staff: DataFrame) -> DataFrame:
    """Rate posts with their person and day: null rates and unknown codes skipped."""
    codes = lowest_per_key(staff, ["staff_code"], "staff_id")
    return (
        submissions.where((F.col("form") == "rate") & F.col("rate.rate").isNotNull())
        .select(
            "submission_id",
            "submitted_at",
            "actor_id",
            F.col("rate.staff_code").alias("staff_code"),
            F.col("rate.rate").alias("new_rate"),
        )
        .join(codes, "staff_code")
        .withColumn("rate_date", F.to_date("submitted_at"))
    )


def upsert_submitted_rates(rates: DataFrame, submissions: DataFrame, staff: DataFrame) -> DataFrame:
    """Next state of ``rates``: the winning post of each (person, day) inserts or replaces.

    All existing rows of a replaced pair collapse into one row that keeps their
    lowest rate_id; new pairs get ids after the greatest existing one.
    """
    keys = ["staff_id", "rate_date"]
    winners = latest_per_key(rate_posts(submissions, staff), keys, ["submitted_at", "submission_id"], ["new_rate"])
    unchanged = rates.join(winners.select(*keys), keys, "left_anti")
    replaced = (
        rates.join(winners.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.min("rate_id").alias("rate_id"))
        .join(winners, keys)
        .select("rate_id", "staff_id", F.col("new_rate").alias("rate"), "rate_date")
    )
    inserted = winners.join(rates.select(*keys), keys, "left_anti").select(
        ids_after(rates, "rate_id", submissions).alias("rate_id"),
        "staff_id",
        F.col("new_rate").alias("rate"),
        "rate_date",
    )
    return unchanged.select("rate_id", "staff_id", "rate", "rate_date").unionByName(replaced).unionByName(inserted)


def rate_audit_events(rates: DataFrame, submissions: DataFrame, staff: DataFrame) -> DataFrame:
    """One 'Ajout_taux_de_facturation' event per post that changed a rate, compared with the day's post before it.

    The day's first post is compared with ``rates``, which must be as they were before all of these posts.
    """
    keys = ["staff_id", "rate_date"]
    stored = latest_per_key(rates, keys, ["rate_id"], ["rate"]).select(*keys, F.struct("rate").alias("stored"))
    earlier = Window.partitionBy(*keys).orderBy("submitted_at", "submission_id")
    posts = rate_posts(submissions, staff).withColumn("earlier", F.lag(F.struct(F.col("new_rate").alias("rate"))).over(earlier))
    before = F.coalesce("earlier", "stored")
    changed = posts.join(stored, keys, "left").where(before.isNull() | ~before["rate"].eqNullSafe(F.col("new_rate")))
    return audit_events(
        changed,
        F.col("submitted_at"),
        F.col("actor_id"),
        "Taux facturation",
        "Ajout_taux_de_facturation",
        F.format_string("%s: %s au %s", F.col("staff_code"), F.col("new_rate").cast("string"),
                        F.col("rate_date").cast("string")),
    )


# --------------------------------------------------------------- engagements


def engagement_type_of(letter: Column) -> Column:
    out = None
    for code, label in ENGAGEMENT_TYPES.items():
        out = (F.when(letter == code, F.lit(label)) if out is None else out.when(letter == code, F.lit(label)))
    return out.otherwise(F.lit(OTHER_ENGAGEMENT_TYPE))


def roll_forward_engagements(submissions: DataFrame, engagements: DataFrame) -> DataFrame:
    """Copies of selected engagements under a new code period, one row per post.

    Letter, year and month each override the source code's part when given. A
    copy is refused when (client, new code) exists already or was created by an
    earlier post: among posts that would create the same pair, only the first
    (by submitted_at, submission_id) is accepted. Label, status, file and client
    are copied as they are, even when the letter changes.
    """
    posts = submissions.where(F.col("form") == "duplicate").select(
        "submission_id",
        "submitted_at",
        "actor_id",
        F.col("duplicate.engagement_id").alias("source_engagement_id"),
        F.col("duplicate.letter").alias("letter"),
        F.col("duplicate.year").alias("year"),
        F.col("duplicate.month").alias("month"),
    )
    source = engagements.select(
        F.col("engagement_id").alias("source_engagement_id"),
        F.col("engagement_code").alias("source_code"),
        "engagement_type",
        "status",
        "file_id",
        "client_id",
        F.lit(True).alias("source_found"),
    )
    code = F.col("source_code")
    with_code = posts.join(source, "source_engagement_id", "left").withColumn(
        "engagement_code",
        F.concat(
            F.coalesce("letter", F.substring(code, 1, 1)),
            F.coalesce("year", F.substring(code, 2, 4)),
            F.lit("-"),
            F.coalesce("month", F.substring(code, 7, 2)),
        ),
    )
    existing = engagements.select("client_id", "engagement_code").distinct().withColumn("exists", F.lit(True))
    candidates = with_code.join(existing, ["client_id", "engagement_code"], "left")
    eligible = F.col("source_found").isNotNull() & F.col("exists").isNull()
    first_per_pair = (
        candidates.where(eligible)
        .groupBy("client_id", "engagement_code")
        .agg(F.min_by("submission_id", F.struct("submitted_at", "submission_id")).alias("winner"))
    )
    judged = candidates.join(first_per_pair, ["client_id", "engagement_code"], "left").withColumn(
        "reject_reason",
        F.when(F.col("source_found").isNull(), F.lit("unknown_engagement")).when(
            ~eligible | (F.col("winner") != F.col("submission_id")), F.lit("code_exists")
        ),
    )
    return judged.withColumn(
        "new_engagement_id",
        F.when(F.col("reject_reason").isNull(), ids_after(engagements, "engagement_id", submissions)),
    ).select(
        "submission_id",
        "source_engagement_id",
        "engagement_code",
        "engagement_type",
        "status",
        "file_id",
        "client_id",
        "reject_reason",
        "new_engagement_id",
        "submitted_at",
        "actor_id",
    )


def delete_engagements(
    submissions: DataFrame,
    engagements: DataFrame,
    entries: DataFrame,
    mileage: DataFrame,
    expenses: DataFrame,
    billing_lines: DataFrame | None = None,
) -> DataFrame:
    """Outcome of each requested deletion: 'unknown', 'blocked' (something refers to it) or 'deleted'."""
    requests = (
        submissions.where(F.col("form") == "removal")
        .select(F.col("removal.engagement_id").alias("engagement_id"))
        .where(F.col("engagement_id").isNotNull())
        .distinct()
    )
    children = [entries, mileage, expenses] + ([billing_lines] if billing_lines is not None else [])
    referenced = reduce(
        lambda a, b: a.unionByName(b),
        [c.select("engagement_id").where(F.col("engagement_id").isNotNull()) for c in children],
    ).distinct().withColumn("blocked", F.lit(True))
    known = engagements.select("engagement_id").distinct().withColumn("known", F.lit(True))
    return (
        requests.join(known, "engagement_id", "left")
        .join(referenced, "engagement_id", "left")
        .select(
            "engagement_id",
            F.when(F.col("known").isNull(), F.lit("unknown"))
            .when(F.col("blocked").isNotNull(), F.lit("blocked"))
            .otherwise(F.lit("deleted"))
            .alias("outcome"),
        )
    )


def engagements_without_deleted(engagements: DataFrame, outcomes: DataFrame) -> DataFrame:
    deleted = outcomes.where(F.col("outcome") == "deleted").select("engagement_id")
    return engagements.join(deleted, "engagement_id", "left_anti")


# -------------------------------------------------------- client master data

MASTER_COLUMNS = [
    ("submission_id", "bigint"), ("form", "string"), ("client_id", "bigint"), ("client_code", "string"),
    ("client_name", "string"), ("file_id", "bigint"), ("file_code", "string"), ("engagement_id", "bigint"),
    ("engagement_code", "string"), ("partner_id", "bigint"), ("reject_reason", "string"),
]


def _partners(staff: DataFrame) -> DataFrame:
    """Partners by display name ``last first``; namesakes resolve to the lowest id."""
    return lowest_per_key(
        staff.where(F.col("department") == PARTNERS).select("staff_id", person_name().alias("partner_name")),
        ["partner_name"],
        "staff_id",
        "partner_id",
    )


def _blank(col: Column) -> Column:
    return col.isNull() | (F.trim(col) == "")


def _unknown_partner() -> Column:
    """True when a partner is named but is not among the partners."""
    return ~_blank(F.col("partner_name")) & F.col("partner_id").isNull()


def _accepted_in_turn(posts: DataFrame, keys: list[str]) -> DataFrame:
    """The posts that pass when they are judged one by one: no earlier accepted post holds any of their ``keys``.

    Each round accepts the posts that come first for all their keys and drops those that share a key with them. A
    dropped post never stands in the way of later ones.
    """
    spark = posts.sparkSession
    order = F.struct("submitted_at", "submission_id")
    open_posts = materialize(posts.select("submission_id", "submitted_at", *keys).distinct(), "open-posts")
    accepted = spark.createDataFrame([], open_posts.schema)
    while not open_posts.isEmpty():
        first = open_posts
        for key in keys:
            earliest = open_posts.groupBy(key).agg(F.min(order).alias("earliest"))
            first = first.join(earliest, key).where(F.col("earliest") == order).drop("earliest")
        first = materialize(first.select(*open_posts.columns), "accepted-posts")
        accepted = accepted.unionByName(first)
        for key in keys:
            open_posts = open_posts.join(first.select(key), key, "left_anti")
        open_posts = materialize(open_posts, "open-posts")
    return accepted


def named_clients(clients: DataFrame) -> DataFrame:
    """``client_name, client_id, client_since``: the lowest id of each name, and when it was added.

    ``since`` is a moment in tables that grow with the log, null or missing for clients that were there before.
    """
    since = F.col("since") if "since" in clients.columns else always()
    return clients.where(F.col("client_name").isNotNull()).groupBy("client_name").agg(
        F.min(F.struct("client_id", since.alias("client_since"))).alias("c")
    ).select("client_name", "c.*")


def _client_by_then(posts: DataFrame, clients: DataFrame) -> DataFrame:
    """Add the ``client_id`` of ``client_name``, null when that client was added after the post."""
    known = in_force(moment(), F.col("client_since"))
    return (
        posts.join(named_clients(clients), "client_name", "left")
        .withColumn("client_id", F.when(known, F.col("client_id")))
        .drop("client_since")
    )


def judge_new_clients(submissions: DataFrame, staff: DataFrame, clients: DataFrame) -> DataFrame:
    """New-client posts: a name, a code and a non-zero distance are required; code and name must be new,
    also among the clients that earlier posts of the same log added.

    The partner is resolved by display name among the partners. A post may name none, but not an unknown one.
    """
    posts = submissions.where(F.col("form") == "new_client").select(
        "submission_id", "submitted_at", "form",
        F.col("new_client.client_code").alias("client_code"),
        F.col("new_client.client_name").alias("client_name"),
        F.col("new_client.partner_name").alias("partner_name"),
        F.col("new_client.distance_km").alias("distance_km"),
        F.col("new_client.siren").alias("siren"),
    )
    taken_codes = clients.select("client_code").distinct().withColumn("code_taken", F.lit(True))
    taken_names = clients.select("client_name").distinct().withColumn("name_taken", F.lit(True))
    judged = (
        posts.join(_partners(staff), "partner_name", "left")
        .join(taken_codes, "client_code", "left")
        .join(taken_names, "client_name", "left")
        .withColumn(
            "reject_reason",
            F.when(_blank(F.col("client_name")), F.lit("missing_name"))
            .when(_blank(F.col("client_code")), F.lit("missing_code"))
            .when(F.col("distance_km").isNull() | (F.col("distance_km") == 0), F.lit("missing_distance"))
            .when(_unknown_partner(), F.lit("unknown_partner"))
            .when(F.col("code_taken").isNotNull(), F.lit("code_exists"))
            .when(F.col("name_taken").isNotNull(), F.lit("name_exists")),
        )
    )
    accepted = _accepted_in_turn(judged.where(F.col("reject_reason").isNull()), ["client_code", "client_name"])
    order = F.struct("submitted_at", "submission_id")
    by_code = accepted.select("client_code", order.alias("code_holder"))
    by_name = accepted.select("client_name", order.alias("name_holder"))
    return (
        judged.join(by_code, "client_code", "left")
        .join(by_name, "client_name", "left")
        .withColumn(
            "reject_reason",
            F.coalesce(
                "reject_reason",
                F.when(F.col("code_holder") < order, F.lit("code_exists")).when(F.col("name_holder") < order, F.lit("name_exists")),
            ),
        )
        .drop("code_holder", "name_holder")
        .withColumn("client_id", F.when(F.col("reject_reason").isNull(), ids_after(clients, "client_id", submissions)))
    )


def new_client_rows(judged: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Accepted new clients in the shape of the client table, and since when they are there if ``extra`` asks for it."""
    return judged.where(F.col("reject_reason").isNull()).withColumn("since", moment()).select(
        "client_id", "client_code", "client_name", "partner_id", "distance_km", "siren", *extra
    )


def judge_new_files(
    submissions: DataFrame, staff: DataFrame, clients: DataFrame, files: DataFrame, max_file_code: int = 8
) -> DataFrame:
    """New-file posts: a known client, a new code of at most ``max_file_code`` characters and a name.

    A post may name no partner, but not an unknown one. Of posts with one code the first valid one is accepted.
    """
    posts = submissions.where(F.col("form") == "new_file").select(
        "submission_id", "submitted_at", "form",
        F.col("new_file.client_name").alias("client_name"),
        F.col("new_file.file_code").alias("file_code"),
        F.col("new_file.file_name").alias("file_name"),
        F.col("new_file.partner_name").alias("partner_name"),
    )
    taken_codes = files.select("file_code").distinct().withColumn("code_taken", F.lit(True))
    judged = (
        _client_by_then(posts, clients)
        .join(_partners(staff), "partner_name", "left")
        .join(taken_codes, "file_code", "left")
        .withColumn(
            "reject_reason",
            F.when(F.col("client_id").isNull(), F.lit("unknown_client"))
            .when(_blank(F.col("file_code")), F.lit("missing_code"))
            .when(F.length("file_code") > max_file_code, F.lit("code_too_long"))
            .when(_blank(F.col("file_name")), F.lit("missing_name"))
            .when(_unknown_partner(), F.lit("unknown_partner"))
            .when(F.col("code_taken").isNotNull(), F.lit("code_exists")),
        )
    )
    order = F.struct("submitted_at", "submission_id")
    first = judged.where(F.col("reject_reason").isNull()).groupBy("file_code").agg(F.min(order).alias("code_holder"))
    judged = judged.join(first, "file_code", "left").withColumn(
        "reject_reason", F.coalesce("reject_reason", F.when(F.col("code_holder") < order, F.lit("code_exists")))
    )
    return judged.withColumn(
        "file_id", F.when(F.col("reject_reason").isNull(), ids_after(files, "file_id", submissions))
    )


def new_file_rows(judged: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Accepted new files in the shape of the client-file table, and since when they are there if ``extra`` asks for it."""
    return judged.where(F.col("reject_reason").isNull()).withColumn("since", moment()).select(
        "file_id", "file_code", "file_name", "client_id", "partner_id", *extra
    )


def judge_new_engagements(
    submissions: DataFrame, clients: DataFrame, files: DataFrame, engagements: DataFrame
) -> DataFrame:
    """New-engagement posts: a known client that has a file; (client, code) must be new.

    The engagement gets the client's first file, the type of its letter and status 'En cours'.
    """
    posts = submissions.where(F.col("form") == "new_engagement").select(
        "submission_id", "submitted_at", "form",
        F.col("new_engagement.client_name").alias("client_name"),
        F.concat(
            F.col("new_engagement.letter"), F.col("new_engagement.year"), F.lit("-"), F.col("new_engagement.month")
        ).alias("engagement_code"),
    )
    since = F.col("since") if "since" in files.columns else always()
    first_file = files.groupBy("client_id").agg(F.min(F.struct(since.alias("since"), "file_id")).alias("first"))
    existing_pairs = engagements.select("client_id", "engagement_code").distinct().withColumn("pair_taken", F.lit(True))
    judged = (
        _client_by_then(posts, clients)
        .join(first_file, "client_id", "left")
        .withColumn("file_id", F.when(in_force(moment(), F.col("first.since")), F.col("first.file_id")))
        .drop("first")
        .join(existing_pairs, ["client_id", "engagement_code"], "left")
        .withColumn(
            "reject_reason",
            F.when(F.col("client_id").isNull(), F.lit("unknown_client"))
            .when(F.col("engagement_code").isNull(), F.lit("missing_code"))
            .when(F.col("file_id").isNull(), F.lit("client_without_file"))
            .when(F.col("pair_taken").isNotNull(), F.lit("code_exists")),
        )
    )
    first_per_pair = (
        judged.where(F.col("reject_reason").isNull())
        .groupBy("client_id", "engagement_code")
        .agg(F.min_by("submission_id", F.struct("submitted_at", "submission_id")).alias("winner"))
    )
    judged = judged.join(first_per_pair, ["client_id", "engagement_code"], "left").withColumn(
        "reject_reason",
        F.when(F.col("reject_reason").isNull() & (F.col("winner") != F.col("submission_id")), F.lit("code_exists"))
        .otherwise(F.col("reject_reason")),
    ).drop("winner")
    return judged.withColumn(
        "engagement_id",
        F.when(F.col("reject_reason").isNull(), ids_after(engagements, "engagement_id", submissions)),
    )


def grown(stored: DataFrame, new: DataFrame) -> DataFrame:
    """A table with the rows that posts added; ``since`` says when, and is null for stored rows."""
    return stored.withColumn("since", always()).unionByName(new)


@dataclass
class ClientMaster:
    """Judged posts of each kind and the next state of the three master tables."""

    clients_judged: DataFrame
    files_judged: DataFrame
    engagements_judged: DataFrame
    clients: DataFrame
    files: DataFrame
    engagements: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        return client_master_outcomes(self.clients_judged, self.files_judged, self.engagements_judged)


def apply_client_master(
    submissions: DataFrame, staff: DataFrame, clients: DataFrame, files: DataFrame, engagements: DataFrame
) -> ClientMaster:
    """Clients first, then files, then engagements. Each may name what an earlier post of the log added, not a later one.

    The judged posts of each stage are written once to the checkpoint folder, so
    later stages read them instead of recomputing the earlier ones.
    """
    judged_clients = materialize(judge_new_clients(submissions, staff, clients), "new-clients")
    clients_next = grown(clients, new_client_rows(judged_clients, ["since"]))
    judged_files = materialize(judge_new_files(submissions, staff, clients_next, files), "new-files")
    files_next = grown(files, new_file_rows(judged_files, ["since"]))
    judged_engagements = materialize(
        judge_new_engagements(submissions, clients_next, files_next, engagements), "new-engagements"
    )
    engagements_next = engagements.unionByName(new_engagement_rows(judged_engagements))
    return ClientMaster(
        judged_clients, judged_files, judged_engagements, clients_next.drop("since"), files_next.drop("since"), engagements_next
    )


def maintain_client_master(
    submissions: DataFrame, staff: DataFrame, clients: DataFrame, files: DataFrame, engagements: DataFrame
) -> DataFrame:
    """One row per new-client, new-file or new-engagement post: the id it got, or why it was refused."""
    return apply_client_master(submissions, staff, clients, files, engagements).outcomes


def client_master_outcomes(clients_judged: DataFrame, files_judged: DataFrame, engagements_judged: DataFrame) -> DataFrame:
    """The judged posts of the three kinds in one shape."""

    def shape(df: DataFrame) -> DataFrame:
        present = set(df.columns)
        return df.select(*[
            F.col(c) if c in present else F.lit(None).cast(t).alias(c)
            for c, t in MASTER_COLUMNS
        ])

    return (
        shape(clients_judged)
        .unionByName(shape(files_judged))
        .unionByName(shape(engagements_judged))
    )


def master_audit_events(judged: DataFrame, submissions: DataFrame) -> DataFrame:
    """One audit event per accepted new client, file or engagement."""
    accepted = judged.where(F.col("reject_reason").isNull()).join(
        submissions.select("submission_id", "submitted_at", "actor_id"), "submission_id"
    )
    action = (
        F.when(F.col("form") == "new_client", F.lit("Ajout_nouveau_client"))
        .when(F.col("form") == "new_file", F.lit("Ajout_nouvelle_dossier"))
        .otherwise(F.lit("Ajout_nouvelle_mission"))
    )
    details = F.concat_ws(" ", F.coalesce("client_code", "file_code", "engagement_code"), F.col("client_name"))
    return accepted.select(
        F.col("submitted_at").cast("timestamp_ntz").alias("logged_at"),
        F.col("actor_id").cast("bigint").alias("staff_id"),
        F.lit("Ajout").alias("page"),
        action.alias("action"),
        details.alias("details"),
    )


def new_engagement_rows(judged: DataFrame) -> DataFrame:
    """Accepted new engagements in the shape of the engagements table."""
    letter = F.substring("engagement_code", 1, 1)
    return judged.where((F.col("form") == "new_engagement") & F.col("reject_reason").isNull()).select(
        "engagement_id",
        "engagement_code",
        engagement_type_of(letter).alias("engagement_type"),
        "file_id",
        "client_id",
        F.lit(OPEN).alias("status"),
    )


def status_audit_events(history: DataFrame) -> DataFrame:
    """One 'Modification_cloture_mission' event per applied status post, with the real new status."""
    return audit_events(
        history,
        F.col("changed_at"),
        F.col("actor_id"),
        "Ajout",
        "Modification_cloture_mission",
        F.format_string("mission %s: %s -> %s", F.col("engagement_id").cast("string"),
                        F.coalesce("old_status", F.lit("")), F.coalesce("new_status", F.lit(""))),
    )


def copy_audit_events(copies: DataFrame) -> DataFrame:
    accepted = copies.where(F.col("reject_reason").isNull())
    return audit_events(
        accepted, F.col("submitted_at"), F.col("actor_id"), "Ajout", "Duplication_mission",
        F.format_string("mission %s -> %s (%s)", F.col("source_engagement_id").cast("string"),
                        F.col("new_engagement_id").cast("string"), F.col("engagement_code")),
    )


def removal_audit_events(removed: DataFrame, submissions: DataFrame) -> DataFrame:
    """One 'Suppression_mission' event per engagement of ``removed``, from the post that removed it."""
    actors = submissions.select(F.col("submission_id").alias("number"), "actor_id")
    gone = removed.select("engagement_id", "removed.at", "removed.number").join(actors, "number")
    return audit_events(
        gone, F.col("at"), F.col("actor_id"), "Ajout", "Suppression_mission", F.format_string("mission %s", F.col("engagement_id").cast("string"))
    )


def deletion_audit_events(outcomes: DataFrame, submissions: DataFrame) -> DataFrame:
    """One 'Suppression_mission' event per deleted engagement, from its first request."""
    first_request = (
        submissions.where(F.col("form") == "removal")
        .select(F.col("removal.engagement_id").alias("engagement_id"), "submitted_at", "actor_id", "submission_id")
        .groupBy("engagement_id")
        .agg(F.min_by(F.struct("submitted_at", "actor_id"), F.struct("submitted_at", "submission_id")).alias("r"))
    )
    deleted = outcomes.where(F.col("outcome") == "deleted").join(first_request, "engagement_id")
    return audit_events(
        deleted, F.col("r.submitted_at"), F.col("r.actor_id"), "Ajout", "Suppression_mission",
        F.format_string("mission %s", F.col("engagement_id").cast("string")),
    )

