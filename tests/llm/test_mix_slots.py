"""How the slots of a mix meet the documents. All texts are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from hourbook.llm import mixing


def test_slots_of_a_large_mix_are_not_gathered(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "repeat('some words ', 20) as text", "'web' as source")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "64k")
    try:
        mix, _, _ = mixing.mix_sources(docs, ["doc_id"], block_words=4)
        rows = mix.collect()
        plan = mix._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert len({(r["shard"], r["slot"]) for r in rows}) == 30_000
    assert "SortMergeJoin [source_no" in plan
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "block" in line]


def test_slots_of_a_large_mix_are_drawn_by_several_tasks(spark):
    slots = mixing._slots(spark, [{"quota": 1_000_000, "blocks": 600_000}], seed=0)
    rows = slots.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n")).collect()
    assert sum(r["n"] for r in rows) == 1_000_000
    assert len(rows) > 1
