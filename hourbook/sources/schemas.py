"""Declared schemas of the domain tables.

Ids are ``bigint``; hours, rates and distances ``decimal(12,4)`` so that sums do
not depend on partition order; money ``decimal(18,2)``; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_QTY = "decimal(12,4)"
_MONEY = "decimal(18,2)"

DDL = {
    "staff": (
        f"staff_id bigint, staff_code string, last_name string, first_name string, "
        f"department string, weekly_hours {_QTY}, email string"
    ),
    "rates": f"rate_id bigint, staff_id bigint, rate {_QTY}, rate_date date",
    "firm_clients": (
        f"client_id bigint, client_code string, client_name string, partner_id bigint, "
        f"distance_km {_QTY}, siren string"
    ),
    "client_files": (
        "file_id bigint, file_code string, file_name string, client_id bigint, partner_id bigint"
    ),
    "engagements": (
        "engagement_id bigint, engagement_code string, engagement_type string, "
        "file_id bigint, client_id bigint, status string"
    ),
    "activities": "activity_id bigint, task_code string, activity string",
    "time_entries": (
        f"entry_id bigint, staff_id bigint, work_date date, hours {_QTY}, entry_type string, "
        f"client_name string, client_id bigint, engagement_id bigint, activity string, "
        f"comment string, task_code string, created_at timestamp_ntz"
    ),
    "mileage": (
        f"mileage_id bigint, staff_id bigint, trip_date date, distance_km {_QTY}, "
        f"engagement_id bigint"
    ),
    "expenses": (
        f"expense_id bigint, staff_id bigint, expense_date date, engagement_id bigint, "
        f"client_id bigint, expense_type string, amount {_MONEY}, vat {_MONEY}, comment string"
    ),
    "sheet_rows": (
        "workbook string, sheet string, staff_id bigint, uploaded_at timestamp_ntz, "
        "row_idx int, header array<string>, cells array<string>"
    ),
    "registry_docs": (
        "doc_id bigint, kind string, siren string, fetched_at timestamp_ntz, body string"
    ),
    "submissions": (
        "submission_id bigint, form string, actor_id bigint, submitted_at timestamp_ntz, "
        f"hours_fix struct<entry_id: bigint, staff_id: bigint, entry_type: string, "
        f"work_date: date, hours: {_QTY}, client_name: string, engagement_code: string, "
        f"task_code: string, comment: string>, "
        f"rate struct<staff_code: string, rate: {_QTY}>, "
        "status struct<engagement_id: bigint, seen_status: string, new_status: string>, "
        "duplicate struct<engagement_id: bigint, letter: string, year: string, month: string>, "
        "removal struct<engagement_id: bigint>, "
        f"invoice struct<engagement_id: bigint, billed: {_MONEY}>, "
        "voucher struct<staff_id: bigint, month: string, year: int, vouchers: int>, "
        f"new_client struct<client_code: string, client_name: string, partner_name: string, "
        f"distance_km: {_QTY}, siren: string>, "
        "new_file struct<client_name: string, file_code: string, file_name: string, "
        "partner_name: string>, "
        "new_engagement struct<client_name: string, letter: string, year: string, month: string>, "
        "sign_in struct<display_name: string, email: string>, "
        f"trip struct<staff_id: bigint, trip_date: date, engagement_code: string, "
        f"client_name: string, distance_km: {_QTY}>, "
        f"expense struct<staff_id: bigint, expense_date: date, engagement_code: string, "
        f"client_name: string, expense_type: string, amount: {_MONEY}, vat: {_MONEY}>"
    ),
    # Tables produced by the jobs themselves.
    "billing_lines": (
        f"batch_id string, entry_id bigint, staff_id bigint, client_id bigint, file_id bigint, "
        f"engagement_id bigint, mileage_id bigint, expense_id bigint, work_date date, "
        f"client_name string, file_code string, engagement_code string, staff_code string, "
        f"last_name string, task_code string, comment string, hours {_QTY}, "
        f"amount {_MONEY}, closed_at timestamp_ntz"
    ),
    "billing_batches": "batch_id string, engagement_id bigint, client_id bigint, closed_at timestamp_ntz",
    "applied_posts": "submission_id bigint",
    "billing_totals": (
        f"submission_id bigint, engagement_id bigint, batch_id string, billed {_MONEY}, "
        f"computed {_MONEY}, hours decimal(22,4), margin {_MONEY}, settled_at timestamp_ntz"
    ),
    "audit_log": (
        "logged_at timestamp_ntz, staff_id bigint, page string, action string, details string"
    ),
    "meal_vouchers": (
        "submission_id bigint, staff_id bigint, month string, year int, vouchers int"
    ),
}


DDL["followup_submissions"] = DDL["submissions"]


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of a domain table."""
    return StructType.fromDDL(DDL[name])
