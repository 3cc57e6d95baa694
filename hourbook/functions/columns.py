"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_SUM = "decimal(22,4)"
MONEY = "decimal(18,2)"

# Entry types as stored by the timesheet pages (plural forms are canonical).
BILLABLE = "Facturables"
NON_BILLABLE = "Non facturables"
# Singular spellings written by older clients of the database.
BILLABLE_SINGULAR = "Facturable"
NON_BILLABLE_SINGULAR = "Non facturable"

# Engagement statuses.
OPEN = "En cours"
CLOSING = "En cours de clôture"
CLOSED = "Clôturé"

# The partners' department.
PARTNERS = "Expert comptable associé"

# French month names, January to December.
FRENCH_MONTHS = [
    "Janvier", "Février", "Mars", "Avril", "Mai", "Juin",
    "Juillet", "Août", "Septembre", "Octobre", "Novembre", "Décembre",
]

# Stand-in for a previous-period total of zero in month-over-month changes,
# so that growth from nothing shows as (almost) 0 %.
ZERO_PREVIOUS_STANDIN = 10_000_000_000_000.0


def month_start(year: int, month: int) -> dt.date:
    return dt.date(year, month, 1)


def next_month(day: dt.date) -> dt.date:
    return dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)


def previous_month(day: dt.date) -> dt.date:
    first = day.replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1)


def in_month(col: Column | str, year: int, month: int) -> Column:
    """Half-open date range for one calendar month.

    Written as a range on the raw column (not ``year(col) == ...``) so that the
    predicate reaches the Parquet scan and prunes row groups and partitions.
    """
    c = F.col(col) if isinstance(col, str) else col
    start = month_start(year, month)
    return (c >= F.lit(start)) & (c < F.lit(next_month(start)))


def in_range(col: Column | str, start: dt.date, end: dt.date) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(start)) & (c < F.lit(end))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def zero(dtype: str = HOURS_SUM) -> Column:
    return F.lit(0).cast(dtype)


def sum_where(cond: Column, value: Column, dtype: str = HOURS_SUM) -> Column:
    """Conditional sum (one scan serves several filters); 0 when nothing matches."""
    return F.coalesce(F.sum(F.when(cond, value)), zero(dtype)).cast(dtype)


def change_pct(current: Column, previous: Column) -> Column:
    """(current - previous) * 100 / previous, with a zero previous replaced by a stand-in."""
    cur = current.cast("double")
    prev = previous.cast("double")
    denominator = F.when(prev == 0, F.lit(ZERO_PREVIOUS_STANDIN)).otherwise(prev)
    return (cur - prev) * F.lit(100.0) / denominator


def person_name(last: Column | str = "last_name", first: Column | str = "first_name") -> Column:
    """``last first``; null when either part is null (SQL ``||`` semantics)."""
    last_c = F.col(last) if isinstance(last, str) else last
    first_c = F.col(first) if isinstance(first, str) else first
    return F.concat(last_c, F.lit(" "), first_c)


def round_cents(value: Column) -> Column:
    """Round half-up to cents; Spark rounds decimals half-up."""
    return F.round(value, 2).cast(MONEY)


def price(hours: Column, rate: Column) -> Column:
    """Amount of ``hours`` at ``rate``: half-up to cents, 0.00 without a rate."""
    return F.coalesce(round_cents(hours * rate), zero(MONEY))


def blank(col: Column) -> Column:
    """True for null, empty or spaces-only text."""
    return col.isNull() | (F.trim(col) == "")


def strip_outer_space(col: Column) -> Column:
    """Trim outer white space of every Unicode kind, like ``str.strip``."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def fold_case(col: Column) -> Column:
    """Unicode case folding as upper-then-lower (``ß`` -> ``ss``, final sigma -> sigma)."""
    # The optimizer reads lower(upper(x)) as lower(x), which folds neither; the concatenation keeps both steps.
    return F.translate(F.lower(F.concat(F.upper(col), F.lit(""))), "ς", "σ")


def month_name_fr(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in FRENCH_MONTHS]), month)
