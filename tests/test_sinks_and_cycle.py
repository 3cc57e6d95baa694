"""Writers (round trips, idempotent appends, month exports, statements) and the full replay."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hourbook.operators import billing, changes
from hourbook.plans import cycle
from hourbook.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_of_all_submissions(spark, scale):
    location = data_dir(scale)
    t = Tables(spark, location)
    state = cycle.replay_submissions(t)
    audit = state.audit_log.cache()
    history = billing.engagement_status_history(t.submissions, t.engagements)
    status_events = audit.where(F.col("action") == "Modification_cloture_mission").count()
    assert status_events >= history.count() > 0
    keys = {"staff": "staff_id", "rates": "rate_id", "engagements": "engagement_id", "time_entries": "entry_id"}
    for name, key in keys.items():
        df = state.tables[name]
        assert df.count() == df.select(key).distinct().count(), name
    assert state.tables["time_entries"].count() == t.time_entries.count()
    assert state.tables["mileage"].count() >= t.mileage.count()
    assert audit.where(F.col("logged_at").isNull() | F.col("action").isNull()).count() == 0


def test_write_next_state(spark, scratch_dir):
    location = data_dir("sf0.001")
    cycle.write_next_state(spark, location, scratch_dir)
    out = Tables(spark, scratch_dir)
    assert out.engagements.count() >= Tables(spark, location).engagements.count() - 50
    assert out.audit_log.count() > 0


def test_client_master_chain_resolves_new_client_in_same_log(spark):
    """A made-up log: a new client, then a file and an engagement for it."""
    location = data_dir("sf0.001")
    t = Tables(spark, location)
    base = t.submissions.limit(0)
    posts = spark.createDataFrame(
        [
            (900001, "new_client", 1, "2025-01-01 10:00:00", ("CZZ1", "Zeta Conseil", None, 12.0, None)),
            (900002, "new_file", 1, "2025-01-01 10:05:00", None),
            (900003, "new_engagement", 1, "2025-01-01 10:10:00", None),
        ],
        "submission_id bigint, form string, actor_id bigint, submitted_at string, "
        "new_client struct<client_code: string, client_name: string, partner_name: string, "
        "distance_km: double, siren: string>",
    )
    posts = posts.select(
        "submission_id", "form", "actor_id", F.to_timestamp_ntz("submitted_at").alias("submitted_at"),
        F.col("new_client").cast(base.schema["new_client"].dataType).alias("new_client"),
        F.when(F.col("form") == "new_file", F.struct(
            F.lit("Zeta Conseil").alias("client_name"), F.lit("DZ1").alias("file_code"),
            F.lit("Zeta file").alias("file_name"), F.lit(None).cast("string").alias("partner_name"),
        )).alias("new_file"),
        F.when(F.col("form") == "new_engagement", F.struct(
            F.lit("Zeta Conseil").alias("client_name"), F.lit("C").alias("letter"),
            F.lit("2025").alias("year"), F.lit("01").alias("month"),
        )).alias("new_engagement"),
    )
    subs = base.unionByName(posts, allowMissingColumns=True)
    judged = changes.maintain_client_master(subs, t.staff, t.firm_clients, t.client_files, t.engagements)
    got = {r.form: r for r in judged.collect()}
    assert got["new_client"].reject_reason is None
    assert got["new_file"].reject_reason is None and got["new_file"].client_id == got["new_client"].client_id
    assert got["new_engagement"].reject_reason is None and got["new_engagement"].engagement_code == "C2025-01"


def test_second_post_of_the_same_client_is_refused(spark):
    """Two made-up new-client posts with one code: only the earlier is accepted."""
    location = data_dir("sf0.001")
    t = Tables(spark, location)
    base = t.submissions.limit(0)
    posts = spark.createDataFrame(
        [
            (900011, "new_client", 1, "2025-02-01 09:00:00", "CZZ9", "Omega Audit"),
            (900012, "new_client", 1, "2025-02-01 09:30:00", "CZZ9", "Omega Audit bis"),
        ],
        "submission_id bigint, form string, actor_id bigint, submitted_at string, code string, name string",
    ).select(
        "submission_id", "form", "actor_id", F.to_timestamp_ntz("submitted_at").alias("submitted_at"),
        F.struct(
            F.col("code").alias("client_code"), F.col("name").alias("client_name"),
            F.lit(None).cast("string").alias("partner_name"), F.lit(3).cast("decimal(12,4)").alias("distance_km"),
            F.lit(None).cast("string").alias("siren"),
        ).alias("new_client"),
    )
    subs = base.unionByName(posts, allowMissingColumns=True)
    judged = {r.submission_id: r for r in changes.judge_new_clients(subs, t.staff, t.firm_clients).collect()}
    assert judged[900011].reject_reason is None
    assert judged[900012].reject_reason == "code_exists"
