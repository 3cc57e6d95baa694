"""New clients and files against a replay of the log, one post at a time."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

from pyspark.sql import functions as F

from hourbook.operators import changes
from hourbook.sources.tables import Tables
from tests.conftest import data_dir


def _posts(spark, base, kind: str, rows: list[dict]):
    """Form posts of one kind; ``rows`` are made up by the tests."""
    kept = {"submission_id", "submitted_at"}
    schema = base.select("submission_id", "submitted_at", f"{kind}.*").schema
    for row in rows:
        assert kept < set(row)
    flat = spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)
    posts = flat.select(
        "submission_id", "submitted_at", F.lit(kind).alias("form"), F.struct(*[c for c in schema.names if c not in kept]).alias(kind)
    )
    return base.limit(0).unionByName(posts, allowMissingColumns=True)


def _time(minute: int):
    return datetime.datetime(2025, 3, 1, 9, minute)


def test_new_clients_are_judged_as_if_one_by_one(spark):
    t = Tables(spark, data_dir("sf0.001"))
    rng = random.Random(5)
    rows = [
        {
            "submission_id": 910000 + i, "submitted_at": _time(rng.randrange(20)), "client_code": f"CZ{rng.randrange(15)}",
            "client_name": f"Made-up client {rng.randrange(15)}", "distance_km": Decimal(3),
            "partner_name": "Nobody Known" if rng.random() < 0.1 else None,
        }
        for i in range(60)
    ]
    codes, names, expected = set(), set(), {}
    for row in sorted(rows, key=lambda r: (r["submitted_at"], r["submission_id"])):
        reason = (
            "unknown_partner" if row["partner_name"] else "code_exists" if row["client_code"] in codes
            else "name_exists" if row["client_name"] in names else None
        )
        expected[row["submission_id"]] = reason
        if reason is None:
            codes.add(row["client_code"])
            names.add(row["client_name"])
    judged = changes.judge_new_clients(_posts(spark, t.submissions, "new_client", rows), t.staff, t.firm_clients).collect()
    assert {r.submission_id: r.reject_reason for r in judged} == expected
    assert len(judged) == len(rows)


def test_new_files_need_a_free_code_and_a_known_partner(spark):
    t = Tables(spark, data_dir("sf0.001"))
    client = t.firm_clients.first().client_name
    taken = t.client_files.where(F.length("file_code") <= 8).first().file_code
    cases = [(taken, None), ("DZ1", "Nobody Known"), ("DZ1", None), ("DZ1", None), ("DZ2", " ")]
    rows = [
        {
            "submission_id": 920000 + i, "submitted_at": _time(i), "client_name": client, "file_code": code,
            "file_name": "Made-up file", "partner_name": partner,
        }
        for i, (code, partner) in enumerate(cases)
    ]
    subs = _posts(spark, t.submissions, "new_file", rows)
    judged = changes.judge_new_files(subs, t.staff, t.firm_clients, t.client_files).orderBy("submission_id").collect()
    assert [r.reject_reason for r in judged] == ["code_exists", "unknown_partner", None, "code_exists", None]
