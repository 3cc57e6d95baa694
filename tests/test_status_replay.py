"""The parallel status replay against a plain sequential replay, with one engagement split into many pieces."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hourbook.operators import billing

STATUSES = ["En cours", "En cours de clôture", "Clôturé", None, "Suspendu"]


def sequential(initial: dict, posts: list[tuple]) -> dict:
    """Replay posts one by one: {submission_id: (applied, old, new)}."""
    state = dict(initial)
    out = {}
    for sid, eid, at, seen, new in sorted(posts, key=lambda p: (p[1], p[2], p[0])):
        if eid not in state:
            out[sid] = None
            continue
        if seen == state[eid]:
            old = state[eid]
            if new is not None:
                state[eid] = new
            out[sid] = (True, old, state[eid])
        else:
            out[sid] = (False, None, None)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_parallel_replay_equals_sequential(spark, seed):
    # Made-up posts: engagement 1 holds most of them, so its posts span many pieces.
    rnd = random.Random(seed)
    initial = {1: "En cours", 2: None, 3: "Clôturé", 4: "En cours"}
    start = dt.datetime(2025, 1, 1)
    posts = []
    for sid in range(1, 1501):
        eid = 1 if rnd.random() < 0.8 else rnd.choice([2, 3, 4, 99])
        at = start + dt.timedelta(minutes=rnd.randint(0, 20000))
        posts.append((sid, eid, at, rnd.choice(STATUSES), rnd.choice(STATUSES)))
    engagements = spark.createDataFrame(
        [(e, s) for e, s in initial.items()], "engagement_id bigint, status string"
    )
    submissions = spark.createDataFrame(
        [(sid, "status", 7, at, (eid, seen, new)) for sid, eid, at, seen, new in posts],
        "submission_id bigint, form string, actor_id bigint, submitted_at timestamp_ntz, "
        "status struct<engagement_id: bigint, seen_status: string, new_status: string>",
    )
    got = {
        r.submission_id: (r.applied, r.old_status, r.new_status) if r.applied else (False, None, None)
        for r in billing.replay_status_posts(submissions, engagements, parts=16).collect()
    }
    want = {k: v for k, v in sequential(initial, posts).items() if v is not None}
    assert got == want
    pieces = (
        submissions.select(F.col("status.engagement_id").alias("e"), "submitted_at", "submission_id")
        .repartitionByRange(16, "e", "submitted_at", "submission_id")
        .where("e = 1")
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert pieces > 4
