"""Streaming jobs: the final state after all files arrive equals the batch job on the whole table,
also when the rows arrive in several files, out of order, and across a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hourbook.operators import registry, timesheets
from hourbook.plans import publish, streams
from hourbook.sources.tables import Tables
from hourbook.streaming import incremental
from tests.conftest import assert_matches_sql, assert_same_rows, data_dir


def _stage(spark, df, order_col, parts, keep, folder):
    """Write the ``keep`` pieces (1-based) of ``df`` cut into ``parts`` in ``order_col`` order."""
    pieces = df.select(F.ntile(parts).over(Window.orderBy(order_col)).alias("part"), "*")
    for k in keep:
        pieces.where(F.col("part") == k).drop("part").coalesce(1).write.parquet(os.path.join(folder, f"p{k:03d}"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hours_by_department_month_matches_sql(spark, scale):
    location = data_dir(scale)
    assert_matches_sql(
        streams.stream_hours_by_department_month(spark, location),
        location,
        streams.STREAM_HOURS_BY_DEPARTMENT_MONTH_SQL,
    )


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_registry_stream_equals_batch(spark, scale):
    location = data_dir(scale)
    batch, _ = registry.sirene_company_profiles(Tables(spark, location).registry_docs)
    assert_same_rows(streams.stream_registry_latest_profiles(spark, location), batch.toPandas())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_timesheet_stream_equals_batch(spark, scale):
    location = data_dir(scale)
    t = Tables(spark, location)
    batch = timesheets.ingest_weekly_timesheets(t.sheet_rows, t.firm_clients, t.engagements, t.activities)
    assert_same_rows(streams.stream_timesheet_ingest(spark, location), batch.accepted.toPandas())


@pytest.mark.parametrize("merge_every", [2, 3, 20])
def test_timesheet_stream_in_pieces_with_restart(spark, scratch_dir, monkeypatch, merge_every):
    """Rows arrive in upload order over several files; the stream stops and restarts midway, and merges its log or not."""
    monkeypatch.setattr(incremental, "MERGE_EVERY", merge_every)
    location = data_dir("sf0.001")
    t = Tables(spark, location)
    staged = os.path.join(scratch_dir, "landing")
    folder = os.path.join(staged, "sheet_rows.parquet")
    output = os.path.join(scratch_dir, "out")
    checkpoint = os.path.join(output, "_checkpoint")
    for pieces in ([1, 2], [3, 4]):
        _stage(spark, t.sheet_rows, "uploaded_at", 4, pieces, folder)
        query = incremental.start_timesheet_ingest(
            spark, staged, output, checkpoint, t.firm_clients, t.engagements, t.activities,
            max_files_per_trigger=1,
        )
        query.awaitTermination()
    batch = timesheets.ingest_weekly_timesheets(t.sheet_rows, t.firm_clients, t.engagements, t.activities)
    assert_same_rows(incremental.timesheet_ingest_view(spark, output).accepted, batch.accepted.toPandas())
    assert os.path.isdir(os.path.join(output, "days_merged")) == (merge_every < 20)
    streamed, at_once = os.path.join(scratch_dir, "streamed"), os.path.join(scratch_dir, "at-once")
    for _ in range(2):
        publish.streamed_timesheets(spark, output, location, streamed)
    publish.ingest_timesheets(spark, location, at_once)
    columns = [c for c in Tables(spark, at_once).time_entries.columns if c != "entry_id"]
    assert_same_rows(
        Tables(spark, streamed).time_entries.select(*columns), Tables(spark, at_once).time_entries.select(*columns).toPandas()
    )


@pytest.mark.parametrize("merge_every", [2, 20])
def test_registry_stream_late_reply_does_not_replace_newer(spark, scratch_dir, monkeypatch, merge_every):
    """Replies arrive newest first; the view still keeps each company's newest valid reply."""
    monkeypatch.setattr(incremental, "MERGE_EVERY", merge_every)
    location = data_dir("sf0.001")
    docs = Tables(spark, location).registry_docs
    staged = os.path.join(scratch_dir, "landing")
    _stage(spark, docs, F.desc("fetched_at"), 3, [1, 2, 3], os.path.join(staged, "registry_docs.parquet"))
    output = os.path.join(scratch_dir, "out")
    query = incremental.start_registry_profiles(
        spark, staged, output, os.path.join(output, "_checkpoint"), max_files_per_trigger=1
    )
    query.awaitTermination()
    batch, _ = registry.sirene_company_profiles(docs)
    assert_same_rows(incremental.registry_profiles_view(spark, output), batch.toPandas())


def test_views_before_the_first_batch_are_empty(spark, scratch_dir):
    output = os.path.join(scratch_dir, "nothing-yet")
    assert incremental.timesheet_ingest_view(spark, output).accepted.count() == 0
    assert incremental.registry_profiles_view(spark, output).count() == 0
