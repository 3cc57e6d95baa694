"""The trie of conversation prefixes: which openings conversations share, and what storing each once would save.

A conversation is laid out in blocks of ``BLOCK`` positional columns with one turn key each. One SQL ``ROLLUP`` over these columns
aggregates all prefixes that end in a block at once. A long conversation has a row per block, keyed by the node in which
its prior block ended, so any length takes the same number of jobs. That node is named by two 64-bit digests of
the whole prefix.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.llm.skew import join_groups
from hourbook.session import materialize

BLOCK = 8
CHUNK = 4096
TURNS = [f"turn_{i}" for i in range(1, BLOCK + 1)]
NODE = ["depth", "path_a", "path_b"]
WORD = r"[^\x20\x09-\x0D]+"

PREFIXES_SQL = f"""
SELECT block, prior_a, prior_b, {', '.join(TURNS)}, {BLOCK} - bit_count(grouping_id()) AS level, {{measures}}
FROM {{paths}}
GROUP BY block, prior_a, prior_b, ROLLUP({', '.join(TURNS)})
"""


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, position, turn_key`` per row of ``conv_id, turn, role, text``; positions count from 1 in turn order.

    A null turn comes first; equal turns go by role, then text. Null role and text are empty. Rows without conv_id
    belong to no conversation and are left out. The key is a digest of role and text, followed by the text's number of words.
    The rows are cut by conversation and turn, so a conversation of any length is numbered by many tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    cut = (
        turns.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .repartitionByRange("conv_id", "turn")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select(
            "conv_id",
            F.spark_partition_id().alias("piece"),
            F.monotonically_increasing_id().alias("place"),
            F.concat_ws(
                "-", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")), F.regexp_count("text", F.lit(WORD))
            ).alias("turn_key"),
        )
    )
    cut = materialize(cut, "turns")
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        cut.groupBy("conv_id", "piece")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    position = (F.col("place") - F.col("first") + F.col("before") + 1).alias("position")
    return materialize(cut.join(pieces, ["conv_id", "piece"]).select("conv_id", position, "turn_key"), "numbered-turns")


def _digests(turn: Column, depth: Column) -> tuple[Column, Column]:
    """Two digests of a turn at its depth. Those of all turns of a prefix, combined by XOR, name its node."""
    return F.xxhash64(turn, depth), F.xxhash64(depth, F.lit("b"), turn)


def _before(rows: DataFrame, key: str, order: str, values: dict[str, callable]) -> DataFrame:
    """Add per column of ``values`` its aggregate over the earlier rows of the same key, 0 for the first.

    ``order`` is a whole number from 0, dense within a key. Each window holds at most ``CHUNK`` rows of a key, or one row per chunk.
    """
    rows = rows.withColumn("chunk", F.floor(F.col(order) / CHUNK))
    within = Window.partitionBy(key, "chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(key, "chunk").agg(*[combine(name).alias(name) for name, combine in values.items()])
    carried = chunks.select(
        key, "chunk", *[combine(name).over(across).alias(f"carried_{name}") for name, combine in values.items()]
    ).where(F.col("chunk") > 0)
    out = rows.select("*", *[combine(name).over(within).alias(f"near_{name}") for name, combine in values.items()]).join(
        carried, [key, "chunk"], "left"
    )
    for name, combine in values.items():
        near, far = F.coalesce(f"near_{name}", F.lit(0)), F.coalesce(f"carried_{name}", F.lit(0))
        out = out.withColumn(f"before_{name}", near.bitwiseXOR(far) if combine is F.bit_xor else near + far)
    return out.drop("chunk", *[f"{where}_{name}" for where in ("near", "carried") for name in values])


def _paths(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and block: its turn keys, and the node in which the prior block ended."""
    place = (F.col("position") - 1) % BLOCK
    a, b = _digests(F.col("turn_key"), F.col("position"))
    blocks = (
        numbered.groupBy("conv_id", F.floor((F.col("position") - 1) / BLOCK).alias("block"))
        .agg(
            *[F.max(F.when(place == i, F.col("turn_key"))).alias(name) for i, name in enumerate(TURNS)],
            F.bit_xor(a).alias("a"),
            F.bit_xor(b).alias("b"),
            F.max("position").alias("last"),
        )
    )
    silent = conversations.select("conv_id").distinct().join(blocks.where("block = 0").select("conv_id"), "conv_id", "left_anti")
    blocks = blocks.unionByName(
        silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("block", "a", "b", "last")]), allowMissingColumns=True
    )
    return _before(blocks, "conv_id", "block", {"a": F.bit_xor, "b": F.bit_xor}).withColumnsRenamed(
        {"before_a": "prior_a", "before_b": "prior_b"}
    )


def _prefixes(paths: DataFrame, measures: str) -> DataFrame:
    """One row per node with its ``last`` turn key and the ``measures`` over its member conversations."""
    view = f"paths_{uuid.uuid4().hex}"
    paths.createOrReplaceTempView(view)
    rolled = paths.sparkSession.sql(PREFIXES_SQL.format(paths=view, measures=measures))
    paths.sparkSession.catalog.dropTempView(view)
    steps = [_digests(F.col(name), F.col("block") * BLOCK + i) for i, name in enumerate(TURNS, 1)]

    def path(which: int) -> Column:
        parts = [F.when(F.col(name).isNotNull(), step[which]).otherwise(F.lit(0)) for name, step in zip(TURNS, steps)]
        return reduce(Column.bitwiseXOR, parts, F.col(("prior_a", "prior_b")[which]))

    last = F.when(F.col("level") > 0, F.get(F.array(*TURNS), (F.col("level") - 1).cast("int")))
    # No turn of this block: the root, or a node of the prior block. A missing last turn: conversations that ended before it.
    is_node = F.col("last").isNotNull() | ((F.col("level") == 0) & (F.col("block") == 0))
    return rolled.withColumn("last", last).where(is_node).select(
        (F.col("block") * BLOCK + F.col("level")).alias("depth"),
        path(0).alias("path_a"),
        path(1).alias("path_b"),
        *[c for c in rolled.columns if c not in ("block", "prior_a", "prior_b", "level", *TURNS)],
        "last",
    )


def _endings(ends: DataFrame) -> DataFrame:
    """Per node in which conversations end: the digest of their ids in numeric order, joined by commas.

    Ids are joined in ranges first, so that only the text to digest itself meets in one place.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    ranges = ends.groupBy(*NODE, F.floor(F.col("conv_id") / CHUNK).alias("range")).agg(F.array_join(ids, ",").alias("ids"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("range", "ids"))), lambda r: r["ids"])
    return ranges.groupBy(*NODE).agg(F.sha2(F.array_join(in_order, ","), 256).alias("ends_sha256"))


def prefix_trie(numbered: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over conversations whose turns are numbered from 1 (see ``number_turns``).

    A node is a distinct sequence of turn keys; the root is the empty one. Its members are the conversations that begin with
    it. Returned per node: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (the parent's, null for the root),
    ``n_convs`` and ``n_children``; over the node and all below it ``n_leaves`` and ``saved_tokens``, the words that need not
    be stored again for every member; and ``ends_sha256`` of the ids of the members that end here.

    ``conversations`` may list in ``conv_id`` more conversations than have turns; those end at the root. Repeated turns are
    turns like any other. Without conversations there are no nodes.
    """
    paths = materialize(_paths(numbered, numbered if conversations is None else conversations), "conversation-blocks")
    a, b = _digests(F.col("last"), F.col("depth"))
    below_root = F.col("depth") > 0
    nodes = materialize(
        _prefixes(paths, "count(*) AS n_convs, min(conv_id) AS conv_id").select(
            *NODE,
            "conv_id",
            "n_convs",
            F.when(below_root, F.col("depth") - 1).alias("parent_depth"),
            F.when(below_root, F.col("path_a").bitwiseXOR(a)).alias("parent_a"),
            F.when(below_root, F.col("path_b").bitwiseXOR(b)).alias("parent_b"),
            ((F.col("n_convs") - 1) * F.coalesce(F.substring_index("last", "-", -1).cast("long"), F.lit(0))).alias("saved"),
        ),
        "prefixes",
    )
    parent = ["parent_depth", "parent_a", "parent_b"]
    children = nodes.where(below_root).groupBy(*parent).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children.withColumnsRenamed(dict(zip(parent, NODE))), NODE, "left").fillna(0, ["n_children"])
    nodes = materialize(nodes, "prefixes-with-children")

    # What nodes add up to is booked on their smallest member. It is a member of all nodes above too, so summing over a node's
    # members gives the sum over its subtree, plus what its own smallest member carries from the nodes above.
    booked = nodes.groupBy("conv_id").agg(
        F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"), F.sum("saved").alias("saved")
    )
    ends = paths.groupBy("conv_id").agg(
        F.max("last").alias("depth"), F.bit_xor("a").alias("path_a"), F.bit_xor("b").alias("path_b"),
        F.count(F.lit(1)).alias("n_blocks"),
    )
    booked = booked.join(ends.select("conv_id", "n_blocks"), "conv_id")
    below = _prefixes(
        join_groups(paths, booked, ["conv_id"], "n_blocks", paths.count()), "sum(leaves) AS n_leaves, sum(saved) AS saved_below"
    ).drop("last")

    parents = nodes.select(*[F.col(c).alias(p) for c, p in zip(NODE, parent)], F.col("conv_id").alias("parent_conv_id"), "n_children")
    linked = join_groups(nodes.where(below_root).drop("n_children"), parents, parent, "n_children", nodes.count())
    linked = linked.select(*NODE, "parent_conv_id")
    return (
        _before(nodes, "conv_id", "depth", {"saved": F.sum})
        .join(below, NODE)
        .join(linked, NODE, "left")
        .join(_endings(ends), NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("saved_below") - F.col("before_saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
