"""Pick lists and searches over the master tables (staff, clients, files, engagements)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.columns import CLOSED, CLOSING, OPEN, PARTNERS, person_name

OPEN_STATUSES = (OPEN, CLOSING)


def list_partners(staff: DataFrame) -> DataFrame:
    """``last first`` of every partner (department exactly the partners'), by last name."""
    return (
        staff.where(F.col("department") == PARTNERS)
        .select("staff_id", person_name().alias("display_name"), "last_name")
        .orderBy("last_name", "staff_id")
        .drop("last_name")
    )


def list_staff(staff: DataFrame) -> DataFrame:
    """``last first`` of every staff row, by last name."""
    return (
        staff.select("staff_id", person_name().alias("display_name"), "last_name")
        .orderBy("last_name", "staff_id")
        .drop("last_name")
    )


def list_clients(clients: DataFrame) -> DataFrame:
    """Distinct client names exactly as stored, sorted by their bytes."""
    return clients.select("client_name").distinct().orderBy("client_name")


def closed_engagements(engagements: DataFrame, files: DataFrame, clients: DataFrame) -> DataFrame:
    """Closed engagements with the client reached through the engagement's file."""
    return (
        engagements.where(F.col("status") == CLOSED)
        .select("engagement_id", "engagement_code", "file_id")
        .join(files.select("file_id", "client_id"), "file_id")
        .join(clients.select("client_id", "client_name"), "client_id")
        .select("engagement_id", "engagement_code", "client_id", "client_name")
        .orderBy("engagement_code", "engagement_id")
    )


def _in_list(col, values: Sequence) -> F.Column:
    values = list(values or [])
    return col.isin(values) if values else F.lit(True)


def search_engagements(
    engagements: DataFrame,
    clients: DataFrame,
    client_names: Sequence[str] = (),
    statuses: Sequence[str] = (),
    letters: Sequence[str] = (),
    years: Sequence[str] = (),
    months: Sequence[str] = (),
) -> DataFrame:
    """Engagements filtered by five optional IN-lists (empty = no filter), by code.

    Letter, year and month are cut from the code ``<letter><yyyy>-<mm>`` and
    compared as text, so every engagement type can be searched by its letter.
    """
    code = F.col("engagement_code")
    return (
        engagements.join(clients.select("client_id", "client_name"), "client_id", "left")
        .where(
            _in_list(F.col("client_name"), client_names)
            & _in_list(F.col("status"), statuses)
            & _in_list(F.substring(code, 1, 1), letters)
            & _in_list(F.substring(code, 2, 4), years)
            & _in_list(F.substring(code, 7, 2), months)
        )
        .select(
            "engagement_id",
            "engagement_code",
            "engagement_type",
            "status",
            "client_id",
            "client_name",
            "file_id",
        )
        .orderBy("engagement_code", "engagement_id")
    )


def partner_portfolio_summary(clients: DataFrame, files: DataFrame, engagements: DataFrame) -> DataFrame:
    """Per partner: clients owned, files owned and open engagements on those files."""
    owned_clients = (
        clients.where(F.col("partner_id").isNotNull())
        .groupBy("partner_id")
        .agg(F.count(F.lit(1)).alias("clients"))
    )
    owned_files = (
        files.where(F.col("partner_id").isNotNull())
        .groupBy("partner_id")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    open_on_files = (
        engagements.where(F.col("status").isin(*OPEN_STATUSES))
        .select("file_id")
        .join(files.select("file_id", "partner_id"), "file_id")
        .where(F.col("partner_id").isNotNull())
        .groupBy("partner_id")
        .agg(F.count(F.lit(1)).alias("open_engagements"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        owned_clients.join(owned_files, "partner_id", "full")
        .join(open_on_files, "partner_id", "left")
        .select(
            "partner_id",
            F.coalesce("clients", zero).alias("clients"),
            F.coalesce("files", zero).alias("files"),
            F.coalesce("open_engagements", zero).alias("open_engagements"),
        )
    )


def open_engagements_without_hours(engagements: DataFrame, entries: DataFrame) -> DataFrame:
    """Open or closing engagements on which no time entry has been booked."""
    booked = entries.where(F.col("engagement_id").isNotNull()).select("engagement_id").distinct()
    return (
        engagements.where(F.col("status").isin(*OPEN_STATUSES))
        .join(booked, "engagement_id", "left_anti")
        .select("engagement_id", "engagement_code", "client_id", "status")
    )
