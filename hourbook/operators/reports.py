"""Hour reports: totals by department, partner, person, client, engagement type and month.

Every report is one scan of ``time_entries`` with the date range pushed into the
Parquet reader, a join to a small dimension (Spark broadcasts it when its size
is under the broadcast threshold and falls back to a shuffled join otherwise),
and an aggregate that combines map-side before the shuffle. Two-period reports
use conditional sums over one scan instead of two scans and a full outer join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbook.functions.columns import (
    BILLABLE,
    HOURS_SUM,
    NON_BILLABLE,
    NON_BILLABLE_SINGULAR,
    PARTNERS,
    as_date,
    change_pct,
    in_month,
    in_range,
    month_name_fr,
    month_start,
    next_month,
    person_name,
    previous_month,
    sum_where,
)

FIXED_DEPARTMENTS = [
    "Audit",
    "Surveillance",
    "Tenue",
    "Social / Paie",
    "Secrétariat",
    PARTNERS,
]
# Card label of each fixed department; only the partners' department is renamed.
DEPARTMENT_LABELS = {PARTNERS: "Expertise Comptable"}


def _departments(staff: DataFrame) -> DataFrame:
    return staff.select("staff_id", "department")


def hours_by_department(entries: DataFrame, staff: DataFrame, year: int, month: int) -> DataFrame:
    """Hours of all entry types per department (text as stored) in one month, largest first."""
    return (
        entries.where(in_month("work_date", year, month))
        .join(_departments(staff), "staff_id")
        .groupBy("department")
        .agg(F.sum("hours").cast(HOURS_SUM).alias("total_hours"))
        .orderBy(F.desc("total_hours"), "department")
    )


def department_month_over_month(entries: DataFrame, staff: DataFrame, as_of) -> DataFrame:
    """This month's and last month's hours per department with the percentage change.

    One scan covers both months; a department with hours in only one of them
    gets 0 for the other. A previous total of 0 uses the stand-in denominator.
    """
    cur_start = month_start(as_date(as_of).year, as_date(as_of).month)
    prev_start = previous_month(cur_start)
    cur_end = next_month(cur_start)
    is_current = F.col("work_date") >= F.lit(cur_start)
    return (
        entries.where(in_range("work_date", prev_start, cur_end))
        .join(_departments(staff), "staff_id")
        .groupBy("department")
        .agg(
            sum_where(is_current, F.col("hours")).alias("current_hours"),
            sum_where(~is_current, F.col("hours")).alias("previous_hours"),
        )
        .withColumn("change_pct", change_pct(F.col("current_hours"), F.col("previous_hours")))
    )


def department_scorecard(entries: DataFrame, staff: DataFrame, as_of) -> DataFrame:
    """The six fixed departments' month-over-month cards; absent ones show zeros."""
    spark = entries.sparkSession
    cards = spark.createDataFrame(
        [(d, DEPARTMENT_LABELS.get(d, d)) for d in FIXED_DEPARTMENTS],
        "department string, label string",
    )
    mom = department_month_over_month(entries, staff, as_of).where(
        F.col("department").isin(FIXED_DEPARTMENTS)
    )
    return cards.join(F.broadcast(mom), "department", "left").select(
        "department",
        "label",
        F.coalesce("current_hours", F.lit(0).cast(HOURS_SUM)).alias("current_hours"),
        F.coalesce("previous_hours", F.lit(0).cast(HOURS_SUM)).alias("previous_hours"),
        F.coalesce(F.round("change_pct", 2), F.lit(0.0)).alias("change_pct"),
    )


def non_billable_by_department(entries: DataFrame, staff: DataFrame) -> DataFrame:
    """All-time hours of type exactly 'Non facturables' per department."""
    return (
        entries.where(F.col("entry_type") == NON_BILLABLE)
        .join(_departments(staff), "staff_id")
        .groupBy("department")
        .agg(F.sum("hours").cast(HOURS_SUM).alias("total_hours"))
        .orderBy(F.desc("total_hours"), "department")
    )


def monthly_total_hours(entries: DataFrame) -> DataFrame:
    """Hours of every type and person per calendar month (first day), newest first."""
    return (
        entries.groupBy(F.trunc("work_date", "month").alias("month"))
        .agg(F.sum("hours").cast(HOURS_SUM).alias("total_hours"))
        .orderBy(F.desc("month"))
    )


def hours_by_engagement_type(entries: DataFrame, engagements: DataFrame, as_of) -> DataFrame:
    """This month's hours per engagement type; hours outside any engagement count as 'Non facturable'."""
    day = as_date(as_of)
    types = engagements.select("engagement_id", "engagement_type")
    return (
        entries.where(in_month("work_date", day.year, day.month))
        .select("engagement_id", "hours")
        .join(types, "engagement_id", "left")
        .groupBy(F.coalesce("engagement_type", F.lit(NON_BILLABLE_SINGULAR)).alias("engagement_type"))
        .agg(F.sum("hours").cast(HOURS_SUM).alias("total_hours"))
        .orderBy(F.desc("total_hours"), "engagement_type")
    )


def daily_billable_hours(entries: DataFrame) -> DataFrame:
    """Billable hours per work date, largest first."""
    return (
        entries.where(F.col("entry_type") == BILLABLE)
        .groupBy("work_date")
        .agg(F.sum("hours").cast(HOURS_SUM).alias("total_hours"))
        .orderBy(F.desc("total_hours"), "work_date")
    )


def monthly_billable_trend(entries: DataFrame) -> DataFrame:
    """Billable hours per calendar month with its French name, in calendar order."""
    return (
        entries.where(F.col("entry_type") == BILLABLE)
        .groupBy(F.year("work_date").alias("year"), F.month("work_date").alias("month"))
        .agg(F.sum("hours").cast(HOURS_SUM).alias("total_hours"))
        .select("year", "month", month_name_fr(F.col("month")).alias("month_name"), "total_hours")
        .orderBy("year", "month")
    )


def _billable_hours_by_file_partner(
    entries: DataFrame, engagements: DataFrame, files: DataFrame, staff: DataFrame
) -> DataFrame:
    """Billable entries credited to the partner of the engagement's file (not the client's)."""
    return (
        entries.where(F.col("entry_type") == BILLABLE)
        .select("engagement_id", "work_date", "hours")
        .join(engagements.select("engagement_id", "file_id"), "engagement_id")
        .join(files.select("file_id", "partner_id"), "file_id")
        .join(
            staff.select(
                F.col("staff_id").alias("partner_id"),
                person_name().alias("partner"),
            ),
            "partner_id",
        )
    )


def partner_hours_share(
    entries: DataFrame, engagements: DataFrame, files: DataFrame, staff: DataFrame, year: int, month: int
) -> DataFrame:
    """Each partner's billable hours in one month and share of the month's total.

    The window runs over the aggregated rows (one per partner), never over entries.
    """
    per_partner = (
        _billable_hours_by_file_partner(
            entries.where(in_month("work_date", year, month)), engagements, files, staff
        )
        .groupBy("partner_id", "partner")
        .agg(F.sum("hours").cast(HOURS_SUM).alias("partner_hours"))
    )
    total = F.sum("partner_hours").over(Window.partitionBy()).cast(HOURS_SUM)
    return (
        per_partner.withColumn("total_hours", total)
        .withColumn(
            "share_pct",
            F.col("partner_hours").cast("double") * 100.0 / F.col("total_hours").cast("double"),
        )
        .orderBy(F.desc("partner_hours"), "partner_id")
    )


def partner_hours_by_month(
    entries: DataFrame, engagements: DataFrame, files: DataFrame, staff: DataFrame
) -> DataFrame:
    """Billable hours per (year, month, partner) over the whole history."""
    return (
        _billable_hours_by_file_partner(entries, engagements, files, staff)
        .groupBy(
            F.year("work_date").alias("year"),
            F.month("work_date").alias("month"),
            "partner_id",
            "partner",
        )
        .agg(F.sum("hours").cast(HOURS_SUM).alias("partner_hours"))
    )


def staff_hours_by_type(entries: DataFrame, staff: DataFrame, year: int, month: int) -> DataFrame:
    """Hours per person (by id, so namesakes stay apart) and entry type in one month."""
    return (
        entries.where(in_month("work_date", year, month))
        .join(staff.select("staff_id", person_name().alias("person")), "staff_id")
        .groupBy("staff_id", "person", "entry_type")
        .agg(F.sum("hours").cast(HOURS_SUM).alias("total_hours"))
        .orderBy(F.desc("total_hours"), "staff_id", "entry_type")
    )


def staff_month_over_month(entries: DataFrame, staff: DataFrame, as_of) -> DataFrame:
    """Two rows per person (billable, non-billable): this month, last month and the change."""
    cur_start = month_start(as_date(as_of).year, as_date(as_of).month)
    prev_start = previous_month(cur_start)
    cur_end = next_month(cur_start)
    is_current = F.col("work_date") >= F.lit(cur_start)
    sums = (
        entries.where(in_range("work_date", prev_start, cur_end))
        .where(F.col("entry_type").isin(BILLABLE, NON_BILLABLE))
        .groupBy("staff_id", "entry_type")
        .agg(
            sum_where(is_current, F.col("hours")).alias("current_hours"),
            sum_where(~is_current, F.col("hours")).alias("previous_hours"),
        )
    )
    grid = staff.select(
        "staff_id", F.explode(F.array(F.lit(BILLABLE), F.lit(NON_BILLABLE))).alias("entry_type")
    )
    zero = F.lit(0).cast(HOURS_SUM)
    return (
        grid.join(sums, ["staff_id", "entry_type"], "left")
        .select(
            "staff_id",
            "entry_type",
            F.coalesce("current_hours", zero).alias("current_hours"),
            F.coalesce("previous_hours", zero).alias("previous_hours"),
        )
        .withColumn("change_pct", change_pct(F.col("current_hours"), F.col("previous_hours")))
    )


def staff_hours_by_client(entries: DataFrame, staff: DataFrame, year: int, month: int) -> DataFrame:
    """Hours per person and client name as typed on the entry (null name is its own group)."""
    return (
        entries.where(in_month("work_date", year, month))
        .join(staff.select("staff_id"), "staff_id", "left_semi")
        .groupBy("staff_id", "client_name")
        .agg(F.sum("hours").cast(HOURS_SUM).alias("total_hours"))
        .orderBy(F.desc("total_hours"), "staff_id", "client_name")
    )


def staff_monthly_hour_balance(entries: DataFrame, staff: DataFrame) -> DataFrame:
    """Per person and month: real, billable and non-billable hours, with contract hours."""
    sums = (
        entries.join(staff.select("staff_id"), "staff_id", "left_semi")
        .groupBy("staff_id", F.year("work_date").alias("year"), F.month("work_date").alias("month"))
        .agg(
            F.sum("hours").cast(HOURS_SUM).alias("real_hours"),
            sum_where(F.col("entry_type") == BILLABLE, F.col("hours")).alias("billable_hours"),
            sum_where(F.col("entry_type") == NON_BILLABLE, F.col("hours")).alias("non_billable_hours"),
        )
    )
    return sums.join(staff.select("staff_id", "weekly_hours"), "staff_id")


def staff_billable_utilization(entries: DataFrame, staff: DataFrame) -> DataFrame:
    """Billable share of each person's monthly hours; null when the month totals 0."""
    balance = staff_monthly_hour_balance(entries, staff)
    return balance.select(
        "staff_id",
        "year",
        "month",
        "real_hours",
        "billable_hours",
        F.when(
            F.col("real_hours") != 0,
            F.col("billable_hours").cast("double") * 100.0 / F.col("real_hours").cast("double"),
        ).alias("utilization_pct"),
    )


def weekly_timesheet_completeness(
    entries: DataFrame, staff: DataFrame, first_week, last_week
) -> DataFrame:
    """Hours booked per person and Monday-based week against contract hours, zero-filled.

    The week grid is generated per staff row with ``sequence`` (no cross join);
    entries are pre-aggregated per (person, week) before the join.
    """
    first = as_date(first_week)
    last = as_date(last_week)
    booked = (
        entries.where(in_range("work_date", first, last + dt.timedelta(days=7)))
        .groupBy("staff_id", F.trunc("work_date", "week").alias("week_start"))
        .agg(F.sum("hours").cast(HOURS_SUM).alias("booked_hours"))
    )
    grid = staff.select(
        "staff_id",
        "weekly_hours",
        F.explode(
            F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))
        ).alias("week_start"),
    )
    return (
        grid.join(booked, ["staff_id", "week_start"], "left")
        .select(
            "staff_id",
            "week_start",
            "weekly_hours",
            F.coalesce("booked_hours", F.lit(0).cast(HOURS_SUM)).alias("booked_hours"),
        )
        .withColumn(
            "shortfall",
            (F.col("weekly_hours") - F.col("booked_hours")).cast("decimal(23,4)"),
        )
    )


def late_bookings(entries: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per work month: entries, and entries/hours saved more than ``late_after_days`` days late."""
    cutoff = F.date_add("work_date", late_after_days + 1).cast("timestamp_ntz")
    is_late = F.col("created_at") >= cutoff
    return (
        entries.groupBy(F.year("work_date").alias("year"), F.month("work_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count(F.when(is_late, F.lit(1))).alias("late_entries"),
            sum_where(is_late, F.col("hours")).alias("late_hours"),
        )
        .orderBy("year", "month")
    )


DUPLICATE_KEY = [
    "staff_id",
    "work_date",
    "hours",
    "entry_type",
    "client_name",
    "client_id",
    "engagement_id",
    "activity",
    "comment",
    "task_code",
]


def duplicate_bookings(entries: DataFrame) -> DataFrame:
    """Bookings saved more than once: equal business columns, different id and save time.

    Grouping treats null as equal to null. The aggregate combines map-side, so a
    group of many copies is counted without moving its rows to one task.
    """
    return (
        entries.groupBy(*DUPLICATE_KEY)
        .agg(F.min("entry_id").alias("first_entry_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(
            "first_entry_id",
            "staff_id",
            "work_date",
            "copies",
            (F.col("hours") * (F.col("copies") - 1)).cast(HOURS_SUM).alias("extra_hours"),
        )
    )


def hours_by_client_month(entries: DataFrame, clients: DataFrame) -> DataFrame:
    """Billable and total hours per client and month; the name comes from the client table."""
    sums = (
        entries.where(F.col("client_id").isNotNull())
        .groupBy("client_id", F.year("work_date").alias("year"), F.month("work_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum("hours").cast(HOURS_SUM).alias("total_hours"),
            sum_where(F.col("entry_type") == BILLABLE, F.col("hours")).alias("billable_hours"),
        )
    )
    return sums.join(clients.select("client_id", "client_name"), "client_id", "left").select(
        "client_id", "client_name", "year", "month", "entries", "total_hours", "billable_hours"
    )


def non_billable_by_activity_month(entries: DataFrame) -> DataFrame:
    """Non-billable hours per task code (null included) and month."""
    return (
        entries.where(F.col("entry_type") == NON_BILLABLE)
        .groupBy("task_code", F.year("work_date").alias("year"), F.month("work_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum("hours").cast(HOURS_SUM).alias("total_hours"),
        )
    )


def travel_and_expenses_by_staff_month(mileage: DataFrame, expenses: DataFrame) -> DataFrame:
    """Per person and month: trips and km, expense claims, amounts and VAT (0 when none)."""
    trips = mileage.groupBy(
        "staff_id", F.year("trip_date").alias("year"), F.month("trip_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distance_km").cast(HOURS_SUM).alias("km"),
    )
    claims = expenses.groupBy(
        "staff_id", F.year("expense_date").alias("year"), F.month("expense_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.sum("vat").cast("decimal(28,2)").alias("vat"),
    )
    keys = ["staff_id", "year", "month"]
    return trips.join(claims, keys, "full").select(
        *keys,
        F.coalesce("trips", F.lit(0).cast("bigint")).alias("trips"),
        F.coalesce("km", F.lit(0).cast(HOURS_SUM)).alias("km"),
        F.coalesce("claims", F.lit(0).cast("bigint")).alias("claims"),
        F.coalesce("amount", F.lit(0).cast("decimal(28,2)")).alias("amount"),
        F.coalesce("vat", F.lit(0).cast("decimal(28,2)")).alias("vat"),
    )


def available_periods(entries: DataFrame) -> DataFrame:
    """Distinct ('yyyy', 'MM') pairs that have hours, newest first."""
    return (
        entries.select(
            F.date_format("work_date", "yyyy").alias("year"),
            F.date_format("work_date", "MM").alias("month"),
        )
        .distinct()
        .orderBy(F.desc("year"), F.desc("month"))
    )
