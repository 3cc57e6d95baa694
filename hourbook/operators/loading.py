"""Bulk loading of submitted forms: trips and expense claims, sign-ins, meal vouchers.

Each loader turns a table of form posts into rows for a fact or master table
plus a ``reject_reason`` (null when accepted). Lookups are left joins to
dimensions first reduced to one row per key, so every post yields exactly one
output row and a rejected post keeps its reason instead of disappearing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.columns import strip_outer_space
from hourbook.functions.lookups import lowest_per_key
from hourbook.operators.quality import normalized_email

def claim_posts(submissions: DataFrame) -> DataFrame:
    """Trip and expense posts in one shape."""
    trips = submissions.where(F.col("form") == "trip").select(
        "submission_id",
        F.lit("trip").alias("kind"),
        F.col("trip.staff_id").alias("staff_id"),
        F.col("trip.trip_date").alias("claim_date"),
        F.col("trip.engagement_code").alias("engagement_code"),
        F.col("trip.client_name").alias("client_name"),
        F.col("trip.distance_km").alias("distance_km"),
        F.lit(None).cast("string").alias("expense_type"),
        F.lit(None).cast("decimal(18,2)").alias("amount"),
        F.lit(None).cast("decimal(18,2)").alias("vat"),
    )
    claims = submissions.where(F.col("form") == "expense").select(
        "submission_id",
        F.lit("expense").alias("kind"),
        F.col("expense.staff_id").alias("staff_id"),
        F.col("expense.expense_date").alias("claim_date"),
        F.col("expense.engagement_code").alias("engagement_code"),
        F.col("expense.client_name").alias("client_name"),
        F.lit(None).cast("decimal(12,4)").alias("distance_km"),
        F.col("expense.expense_type").alias("expense_type"),
        F.col("expense.amount").alias("amount"),
        F.col("expense.vat").alias("vat"),
    )
    return trips.unionByName(claims)


def _flag_known(df: DataFrame, keys: DataFrame, on: str, flag: str) -> DataFrame:
    marks = keys.select(on).where(F.col(on).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(marks, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def resolve_engagement_by_code(
    posts: DataFrame, clients: DataFrame, engagements: DataFrame
) -> DataFrame:
    """Resolve ``(engagement_code, client_name)`` of each post to an engagement.

    With a client name, the client is the lowest id of that exact name and the
    engagement must belong to it. Without one, a code used by two or more
    clients is ambiguous. Adds ``named_client_id``, ``resolved_engagement_id``,
    ``engagement_client_id`` and ``lookup_reason``.
    """
    named = lowest_per_key(clients, ["client_name"], "client_id", "named_client_id")
    by_client = lowest_per_key(
        engagements, ["client_id", "engagement_code"], "engagement_id", "client_engagement_id"
    ).withColumnRenamed("client_id", "named_client_id")
    by_code = (
        engagements.where(F.col("engagement_code").isNotNull())
        .groupBy("engagement_code")
        .agg(
            F.min("engagement_id").alias("code_engagement_id"),
            F.min_by("client_id", "engagement_id").alias("code_client_id"),
            F.countDistinct("client_id").alias("code_clients"),
        )
    )
    joined = (
        posts.join(named, "client_name", "left")
        .join(by_client, ["named_client_id", "engagement_code"], "left")
        .join(by_code, "engagement_code", "left")
    )
    given = F.col("client_name").isNotNull()
    reason = (
        F.when(given & F.col("named_client_id").isNull(), F.lit("unknown_client"))
        .when(given & F.col("client_engagement_id").isNull(), F.lit("unknown_engagement"))
        .when(~given & F.col("code_engagement_id").isNull(), F.lit("unknown_engagement"))
        .when(~given & (F.col("code_clients") >= 2), F.lit("ambiguous_engagement"))
    )
    return joined.select(
        *posts.columns,
        "named_client_id",
        F.when(given, F.col("client_engagement_id"))
        .when(F.col("code_clients") == 1, F.col("code_engagement_id"))
        .alias("resolved_engagement_id"),
        F.when(given, F.col("named_client_id"))
        .when(F.col("code_clients") == 1, F.col("code_client_id"))
        .alias("engagement_client_id"),
        reason.alias("lookup_reason"),
    )


def load_expense_claims(
    submissions: DataFrame, engagements: DataFrame, clients: DataFrame, staff: DataFrame
) -> DataFrame:
    """One row per trip or expense post, attached to its engagement, or rejected with a reason."""
    posts = _flag_known(claim_posts(submissions), staff, "staff_id", "known_staff")
    resolved = resolve_engagement_by_code(posts, clients, engagements)
    reason = F.when(~F.col("known_staff"), F.lit("unknown_staff")).otherwise(F.col("lookup_reason"))
    return resolved.select(
        "submission_id",
        "kind",
        "staff_id",
        "claim_date",
        F.col("resolved_engagement_id").alias("engagement_id"),
        F.when(F.col("kind") == "expense", F.col("engagement_client_id")).cast("bigint").alias("client_id"),
        "distance_km",
        "expense_type",
        "amount",
        "vat",
        reason.alias("reject_reason"),
    )


def accepted_trips(claims: DataFrame, mileage: DataFrame, submissions: DataFrame) -> DataFrame:
    """Accepted trips in the shape of the mileage table, with ids above those of its rows."""
    return claims.where(F.col("reject_reason").isNull() & (F.col("kind") == "trip")).select(
        ids_after(mileage, "mileage_id", submissions).alias("mileage_id"),
        "staff_id",
        F.col("claim_date").alias("trip_date"),
        "distance_km",
        "engagement_id",
    )


def accepted_expenses(claims: DataFrame, expenses: DataFrame, submissions: DataFrame) -> DataFrame:
    """Accepted claims in the shape of the expenses table, with ids above those of its rows."""
    return claims.where(F.col("reject_reason").isNull() & (F.col("kind") == "expense")).select(
        ids_after(expenses, "expense_id", submissions).alias("expense_id"),
        "staff_id",
        F.col("claim_date").alias("expense_date"),
        "engagement_id",
        "client_id",
        "expense_type",
        "amount",
        "vat",
        F.lit(None).cast("string").alias("comment"),
    )


def split_display_name(name: Column) -> tuple[Column, Column]:
    """Trimmed name split at its first space: (before it, the rest or '' without a space)."""
    trimmed = strip_outer_space(name)
    space = F.instr(trimmed, " ")
    first = F.when(space > 0, F.substring_index(trimmed, " ", 1)).otherwise(trimmed)
    last = F.when(space > 0, F.substring(trimmed, space + 1, 1 << 30)).otherwise(F.lit(""))
    return first, last


def next_id(existing: DataFrame, id_col: str) -> Column:
    """The id after the greatest one that is taken."""
    return F.lit((existing.select(F.max(id_col)).first()[0] or 0) + 1).cast("bigint")


def ids_after(existing: DataFrame, id_col: str, source: DataFrame, source_col: str = "submission_id") -> Column:
    """New ids for rows that each come from one distinct source row (a form post, a new person).

    id = greatest existing id + 1 + (source id - smallest source id): unique,
    above every existing id, the same on every rerun, and computed row by row
    from two scalar aggregates, with no ordering of the new rows.
    """
    top = existing.select(F.max(id_col)).scalar()
    base = source.select(F.min(source_col)).scalar()
    return (F.coalesce(top, F.lit(0)) + F.lit(1) + F.col(source_col) - base).cast("bigint")


def onboard_staff_from_sign_ins(submissions: DataFrame, staff: DataFrame) -> DataFrame:
    """New people from sign-ins whose normalized e-mail matches no staff e-mail.

    One row per new e-mail, from its earliest post, with a zero opening rate
    dated on that post's day. New ids lie above the greatest staff id and
    derive from the post's id, so reruns give the same ids.
    """
    sign_ins = submissions.where(F.col("form") == "sign_in").select(
        "submission_id",
        "submitted_at",
        F.col("sign_in.display_name").alias("display_name"),
        normalized_email(F.col("sign_in.email")).alias("email"),
    ).where(F.col("email").isNotNull())
    known = staff.select(normalized_email(F.col("email")).alias("email")).where(F.col("email").isNotNull())
    earliest = (
        sign_ins.join(known, "email", "left_anti")
        .groupBy("email")
        .agg(F.min_by(F.struct("submission_id", "submitted_at", "display_name"), "submission_id").alias("p"))
        .select("email", "p.*")
    )
    first, last = split_display_name(F.col("display_name"))
    return earliest.select(
        "email",
        first.alias("first_name"),
        last.alias("last_name"),
        F.lit(0).cast("decimal(12,4)").alias("opening_rate"),
        F.to_date("submitted_at").alias("rate_date"),
        ids_after(staff, "staff_id", submissions).alias("staff_id"),
    )


def new_staff_rows(people: DataFrame) -> DataFrame:
    """New people in the shape of the staff table."""
    return people.select(
        "staff_id",
        F.concat(F.lit("M"), F.lpad(F.col("staff_id").cast("string"), 7, "0")).alias("staff_code"),
        "last_name",
        "first_name",
        F.lit(None).cast("string").alias("department"),
        F.lit(None).cast("decimal(12,4)").alias("weekly_hours"),
        "email",
    )


def load_meal_vouchers(submissions: DataFrame, staff: DataFrame, max_vouchers: int = 20) -> DataFrame:
    """Monthly voucher requests; counts must be 0..max_vouchers or null. Repeats are kept."""
    posts = submissions.where(F.col("form") == "voucher").select(
        "submission_id",
        F.col("voucher.staff_id").alias("staff_id"),
        F.col("voucher.month").alias("month"),
        F.col("voucher.year").alias("year"),
        F.col("voucher.vouchers").alias("vouchers"),
    )
    flagged = _flag_known(posts, staff, "staff_id", "known_staff")
    reason = F.when(~F.col("known_staff"), F.lit("unknown_staff")).when(
        ~F.col("vouchers").between(0, max_vouchers), F.lit("out_of_range")
    )
    return flagged.select("submission_id", "staff_id", "month", "year", "vouchers", reason.alias("reject_reason"))
