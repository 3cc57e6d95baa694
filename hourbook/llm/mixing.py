"""Mix text sources to target weights.

The words of each source are packed, document after document, into blocks of fixed length. The mix is a
series of output shards with a slot per block. Every shard draws from a multinomial how many slots each source gets,
with the sources' remaining quotas as odds, so that the whole mix meets its targets. A source's slots then run
through a pseudorandom permutation of its block numbers, once per pass over the source, and blocks and
slots are joined by number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hourbook.llm.batches import filled
from hourbook.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 128
#: Least slots of a shard, and most shards. Larger mixes have larger shards.
SHARD_SLOTS = 1 << 14
MAX_SHARDS = 1 << 12
#: Stretches of slots that one task draws.
PARTS_PER_TASK = 64
#: Documents packed by one task at a time.
PIECE_ROWS = 2_000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_RESERVED = ("shard", "slot", "source_no", "block", "first_word", "size", "part_words", "piece", "order")


def word_count(text: str) -> Column:
    """Words separated by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MAX_REPEATS) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``most`` times its size, and the excess is shared out again."""
    targets = [0.0] * len(sizes)
    left = {i for i, size in enumerate(sizes) if size > 0}
    while left:
        scale = total / sum(weights[i] for i in left)
        full = {i for i in left if weights[i] * scale > most * sizes[i]}
        for i in full or left:
            targets[i] = most * sizes[i] if full else weights[i] * scale
        total -= sum(targets[i] for i in full)
        left = left - full if full else set()
    return targets


def draw_counts(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Slots of each source in each shard: multinomial draws whose sums over the shards are the quotas."""
    rng = np.random.default_rng(seed)
    left = np.array(quotas, np.int64)
    rows = []
    for shard in range(shards):
        slots = -(-int(left.sum()) // (shards - shard))
        drawn = np.minimum(rng.multinomial(slots, left / max(1, left.sum())), left)
        while (short := slots - int(drawn.sum())) > 0:
            rest = left - drawn
            drawn = np.minimum(drawn + rng.multinomial(short, rest / rest.sum()), left)
        rows.append(drawn)
        left = left - drawn
    return np.array(rows).reshape(shards, len(left))


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``0 .. size - 1``, chosen by ``key``, puts each index."""
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> half[todo], out[todo] & low[todo]
        for turn in range(4):
            mixed = (right + key[todo].astype(np.uint64) * np.uint64(4) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & low[todo])
        out[todo] = (left << half[todo]) | right
        todo[todo] = out[todo] >= size[todo].astype(np.uint64)
    return out.astype(np.int64)


def plan_sources(
    docs: DataFrame, source: str, share: float, weights: Sequence[float], block_words: int, order: Column
) -> list[dict]:
    """One entry per source, by name with null last: its size, target, blocks and quota of slots.

    Sources are few, like the weights that a person gives them, so this plan is made on the driver.
    """
    sizes = docs.groupBy(source).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy(order).collect()
    targets = share_out(
        [r["size"] for r in sizes], [weights[i % len(weights)] for i in range(len(sizes))], share * sum(r["size"] for r in sizes)
    )
    plan = []
    for number, (row, target) in enumerate(zip(sizes, targets, strict=True)):
        blocks = -(-row["size"] // block_words)
        quota = min(MAX_REPEATS * blocks, round(target * blocks / row["size"])) if row["size"] else 0
        plan.append(
            {
                "source": row[source], "source_no": number, "source_size": row["size"], "target": float(target),
                "blocks": blocks, "quota": quota, "pieces": -(-row["rows"] // PIECE_ROWS),
            }
        )
    return plan


def _place(docs: DataFrame, plan: list[dict], source: str) -> DataFrame:
    """Add each document's source number and where its words begin in the source's stream of words.

    Documents are dealt into pieces by a hash, so that a source of any size is packed by many tasks.
    """
    spark = docs.sparkSession
    kind = docs.schema[source].dataType
    known = spark.createDataFrame(
        [(p["source"], p["source_no"], p["pieces"]) for p in plan],
        StructType([StructField("_source", kind), StructField("source_no", LongType()), StructField("pieces", LongType())]),
    )
    dealt = (
        docs.join(known, docs[source].eqNullSafe(known["_source"]))
        .withColumn("piece", F.pmod(F.col("order"), F.col("pieces")))
        .drop("_source", "pieces")
    )
    sums = dealt.groupBy("source_no", "piece").agg(F.sum("size").alias("piece_size"))
    earlier = Window.partitionBy("source_no").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source_no", "piece", F.coalesce(F.sum("piece_size").over(earlier), F.lit(0)).alias("piece_start"))
    before = Window.partitionBy("source_no", "piece").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("first_word", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(starts, ["source_no", "piece"])
        .withColumn("first_word", F.col("first_word") + F.col("piece_start"))
        .drop("piece", "piece_start", "order")
    )


def _blocks(placed: DataFrame, block_words: int, text: str | None) -> DataFrame:
    """One row per document and block that it reaches into, with its words in that block."""
    schema = StructType([*placed.schema.fields, StructField("block", LongType()), StructField("part_words", LongType())])

    def cut(content: str, sizes: np.ndarray) -> list[str]:
        if len(sizes) == 1:
            return [content.strip(" \t\n\v\f\r")]
        places = [m.span() for m in _WORD.finditer(content)]
        ends = np.cumsum(sizes).tolist()
        return [content[places[e - n][0] : places[e - 1][1]] for e, n in zip(ends, sizes.tolist(), strict=True)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filled(batches):
            batch = batch[batch["size"] > 0]
            first, last = batch["first_word"].to_numpy(), (batch["first_word"] + batch["size"]).to_numpy()
            reached = (last - 1) // block_words - first // block_words + 1
            row = np.repeat(np.arange(len(batch)), reached)
            block = np.arange(len(row)) - np.repeat(np.cumsum(reached) - reached, reached) + (first // block_words)[row]
            words = np.minimum((block + 1) * block_words, last[row]) - np.maximum(block * block_words, first[row])
            kept = batch.drop(columns=[text] if text else []).iloc[row].assign(block=block, part_words=words)
            if text:
                ends = np.cumsum(reached)
                kept[text] = [p for t, e, n in zip(batch[text], ends, reached, strict=True) for p in cut(t, words[e - n : e])]
            yield kept[schema.names]

    return placed.mapInPandas(run, schema)


def _slots(spark, plan: list[dict], seed: int) -> DataFrame:
    """``(shard, slot, source_no, block)`` for the whole mix."""
    quotas = [p["quota"] for p in plan]
    shards = min(MAX_SHARDS, -(-sum(quotas) // SHARD_SLOTS))
    counts = draw_counts(quotas, shards, seed)
    drawn_before = np.cumsum(counts, axis=0) - counts
    slots_before = np.cumsum(counts, axis=1) - counts
    rows = [
        (shard, number, plan[number]["blocks"], int(counts[shard, number]), int(drawn_before[shard, number]), int(slots_before[shard, number]))
        for shard, number in zip(*(x.tolist() for x in np.nonzero(counts)), strict=True)
    ]
    runs = spark.createDataFrame(rows, "shard long, source_no long, blocks long, n long, draw long, slot long")
    step = 4096
    tasks = -(-sum(-(-row[3] // step) for row in rows) // PARTS_PER_TASK)
    each = (
        runs.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(n - 1) div {step}"))).alias("part"))
        .repartition(max(1, tasks), "shard", "source_no", "part")
        .select("*", F.explode(F.expr(f"sequence(part * {step}, least(n, (part + 1) * {step}) - 1)")).alias("i"))
        .select("shard", "source_no", "blocks", (F.col("draw") + F.col("i")).alias("draw"), (F.col("slot") + F.col("i")).alias("slot"))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filled(batches):
            blocks, draw = batch["blocks"].to_numpy(), batch["draw"].to_numpy()
            key = batch["source_no"].to_numpy() * 1_000_003 + seed
            yield batch[["shard", "slot", "source_no"]].assign(block=permute(draw % blocks, blocks, key))

    return each.mapInPandas(run, "shard long, slot long, source_no long, block long")


def mix_sources(
    docs: DataFrame,
    keep: Sequence[str],
    text: str = "text",
    source: str = "source",
    with_text: bool = True,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame, list[dict]]:
    """Mix documents; return the mix, the placed documents and the plan of the sources.

    The mix has a row for every document part in every slot: ``keep``, the part's text (if
    ``with_text``), ``shard``, ``slot``, ``source_no``, ``block`` and ``part_words``. It holds ``share`` times the words of
    ``docs``. Sources in code-point order, null last, take the ``weights`` in turn; none is taken more than twice.
    Documents without words have no part in the mix. Repeated rows are mixed as separate documents. Columns not in ``keep``
    are left out, so they cannot clash. An empty table gives an empty mix. The same documents and seed give the same mix.
    """
    if clash := {*keep, source} & {*_RESERVED, text}:
        raise ValueError(f"columns {sorted(clash)} cannot be kept: the mix has columns of these names")
    kept = list(dict.fromkeys([*keep, source]))
    sized = docs.select(*kept, *([text] if with_text else []), word_count(text).alias("size"), F.xxhash64(*kept, text).alias("order"))
    if not with_text:
        sized = materialize(sized, "mix-sizes")
    plan = plan_sources(sized, source, share, weights, block_words, F.asc_nulls_last(source))
    placed = _place(sized, plan, source)
    if not with_text:
        placed = materialize(placed, "mix-places")
    parts = _blocks(placed, block_words, text if with_text else None)
    # Slots unfold from a few rows, so Spark takes them for a small table and would gather them on the driver to broadcast them.
    slots = _slots(docs.sparkSession, plan, seed).hint("merge")
    return parts.join(slots, ["source_no", "block"]), placed, plan


def mixed_documents(spark, location: str) -> DataFrame:
    """How often the mix of all documents takes each of them, in words, with the size and target of its source."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "source", "text")
    mix, placed, plan = mix_sources(docs, ["doc_id"], with_text=False)
    taken = mix.groupBy("source_no", "first_word").agg(F.sum("part_words").alias("taken"))
    sources = spark.createDataFrame(
        [(p["source_no"], p["source_size"], p["target"]) for p in plan], "source_no long, source_size long, target double"
    )
    # Only documents with words have a place of their own in the stream.
    place = F.when(F.col("size") > 0, F.col("first_word"))
    return (
        placed.withColumn("first_word", place)
        .join(taken, ["source_no", "first_word"], "left")
        .join(sources, "source_no")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")
    )
