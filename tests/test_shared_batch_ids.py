"""Two engagements of one client with the same code, closed in the same second, are two batches with one id."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hourbook.operators import billing
from hourbook.sources.schemas import schema_of


def test_batches_of_one_id_keep_their_own_sums(spark):
    # Made-up closings, lines and invoices.
    closed = dt.datetime(2025, 3, 1, 9)
    history = spark.createDataFrame(
        [(i, e, "En cours", "Clôturé", closed, 1, True) for i, e in ((1, 7), (2, 8), (3, 8))], billing.STATUS_HISTORY_SCHEMA
    )
    engagements = spark.createDataFrame([(e, "C2025-01", "Audit", 1, 4, "Clôturé") for e in (7, 8)], schema_of("engagements"))
    batches = billing.billing_batches(history, engagements)
    lines = spark.createDataFrame(
        [("C2025-01_2025-03-01T09:00:00_4", e, Decimal(h), Decimal(10 * h)) for e, h in ((7, 1), (7, 2), (8, 5))],
        "batch_id string, engagement_id long, hours decimal(12,4), amount decimal(18,2)",
    )
    summaries = billing.batch_summaries(batches, lines)
    assert sorted((r.engagement_id, r.line_count, r.computed) for r in summaries.collect()) == [(7, 2, 30), (8, 1, 50)]
    posts = spark.createDataFrame(
        [(i, "invoice", closed + dt.timedelta(1), (e, Decimal(40))) for i, e in ((11, 7), (12, 8))],
        "submission_id long, form string, submitted_at timestamp_ntz, invoice struct<engagement_id: long, billed: decimal(18,2)>",
    )
    settled = billing.settle_invoices(posts, summaries)
    assert sorted((r.submission_id, r.computed, r.margin) for r in settled.collect()) == [(11, 30, 10), (12, 50, -10)]
    clients = spark.createDataFrame([(4, "K", "Client", None, None, None)], schema_of("firm_clients"))
    profit = billing.engagement_profitability(engagements, summaries, settled, clients)
    assert sorted((r.engagement_id, r.margin) for r in profit.collect()) == [(7, 10), (8, -10)]
