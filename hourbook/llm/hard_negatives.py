"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Vectors are whole numbers, so scores are exact and the same on every run. Tasks hold a block of anchors and multiply it with
tiles of candidates by Strassen's method. Each keeps a bounded heap of the best candidates per anchor and merges it tile by
tile; Spark merges the heaps of all tasks. Anchors beyond one block are further blocks, each with its own pass over the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbook.session import materialize

ANCHORS_PER_BLOCK = 4096
TILE_ANCHORS = 512
TILE_ROWS = 4096
LEAF = 32
LARGEST = 1 << 30
EXACT = 1 << 53
NOTHING = np.iinfo(np.int64).min

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def _even(m: np.ndarray) -> np.ndarray:
    """The matrix with zeros added, so that both sides halve."""
    return np.pad(m, [(0, side % 2) for side in m.shape])


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of int64 matrices by Strassen's seven products of halves.

    Sums of halves may exceed 64 bits and wrap around; additions undo that, so the product is right wherever it fits itself.
    """
    if min(*a.shape, b.shape[1]) <= LEAF:
        most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
        if most < EXACT:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a, b = _even(a), _even(b)
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * k), np.int64)
    out[:i, :k] = m1 + m4 - m5 + m7
    out[:i, k:] = m3 + m5
    out[i:, :k] = m2 + m4
    out[i:, k:] = m1 - m2 + m3 + m6
    return out[:rows, :columns]


def merge_heaps(scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best of both along the last axis: higher scores first, equal ones by smaller id; as many as ``scores`` holds."""
    size = scores.shape[-1]
    scores, ids = np.concatenate([scores, new_scores], -1), np.concatenate([ids, new_ids], -1)
    best = np.lexsort((ids, ~scores), -1)[..., :size]  # ~x falls as x rises, without overflow at the least integer
    return np.take_along_axis(scores, best, -1), np.take_along_axis(ids, best, -1)


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``ids, labels, vectors`` of at most ``TILE_ROWS`` candidates, by id."""
    for batch in batches:
        for start in range(0, batch.num_rows, TILE_ROWS):
            ids, labels, vectors = batch.slice(start, TILE_ROWS).columns
            ids = ids.to_numpy()
            order = np.argsort(ids, kind="stable")
            yield ids[order], labels.to_numpy()[order], vectors.flatten().to_numpy().reshape(len(ids), -1)[order]


def _top(scores: np.ndarray, ids: np.ndarray, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``size`` entries of each sorted row from its ``start``; ``NOTHING`` beyond the end."""
    at = start[..., None] + np.arange(size)
    inside = at < scores.shape[-1]
    at = np.minimum(at, scores.shape[-1] - 1).reshape(len(scores), -1)
    found = np.take_along_axis(scores, at, -1).reshape(inside.shape)
    return np.where(inside, found, NOTHING), np.take_along_axis(ids, at, -1).reshape(inside.shape)


def _ranked(anchors: np.ndarray, vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of all allowed pairs and the candidates' ids, best first."""
    scores = np.where(allowed, multiply(anchors, vectors.T), NOTHING)
    order = np.argsort(~scores, -1, kind="stable")
    return np.take_along_axis(scores, order, -1), ids[order]


class _Block:
    """Anchors of one block, as every task holds them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors

    def parts(self) -> Iterator[slice]:
        return (slice(start, start + TILE_ANCHORS) for start in range(0, len(self.ids), TILE_ANCHORS))


def _find_positives(block: _Block, count: int):
    """The best ``count`` other candidates of each anchor's own label."""

    def run(batches):
        scores = np.full((len(block.ids), count), NOTHING)
        ids = np.zeros_like(scores)
        for tile_ids, labels, vectors in _tiles(batches):
            for label in np.intersect1d(labels, block.labels):
                own, theirs = np.flatnonzero(block.labels == label), labels == label
                for start in range(0, len(own), TILE_ANCHORS):
                    part = own[start : start + TILE_ANCHORS]
                    other = block.ids[part][:, None] != tile_ids[theirs]
                    ranked, ranked_ids = _ranked(block.vectors[part], vectors[theirs], tile_ids[theirs], other)
                    scores[part], ids[part] = merge_heaps(scores[part], ids[part], ranked[:, :count], ranked_ids[:, :count])
        anchor, place = np.nonzero(scores != NOTHING)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (block.ids[anchor], ids[anchor, place], scores[anchor, place])],
            ["anchor_id", "positive_id", "positive_score"],
        )

    return run


def _find_negatives(block: _Block, positive_ids: np.ndarray, positive_scores: np.ndarray, count: int, window: tuple[int, int]):
    """Per anchor and positive: the best ``count`` candidates of another label whose score lies in the positive's window."""
    low, high = window

    def run(batches):
        scores = np.full((*positive_ids.shape, count), NOTHING)
        ids = np.zeros_like(scores)
        for tile_ids, labels, vectors in _tiles(batches):
            for part in block.parts():
                other = block.labels[part][:, None] != labels
                ranked, ranked_ids = _ranked(block.vectors[part], vectors, tile_ids, other)
                wanted = positive_scores[part]
                # Whole-number bounds of the window; scores are sorted, so it begins after all that are too high.
                most, least = wanted * high // 100, -(-wanted * low // 100)
                above = np.stack([(ranked > most[:, [i]]).sum(-1) for i in range(most.shape[1])], -1)
                found, found_ids = _top(ranked, ranked_ids, above, count)
                found = np.where((found >= least[..., None]) & (wanted != NOTHING)[..., None], found, NOTHING)
                scores[part], ids[part] = merge_heaps(scores[part], ids[part], found, found_ids)
        anchor, positive, place = np.nonzero(scores != NOTHING)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(x)
                for x in (
                    block.ids[anchor], positive_ids[anchor, positive], positive_scores[anchor, positive],
                    ids[anchor, positive, place], scores[anchor, positive, place],
                )
            ],
            ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
        )

    return run


def _best(rows: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
    """The merged heaps: the first ``count`` rows per key with their ``rank``. Spark cuts each task's rows before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def whole_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """``vec_id, label, vector`` with components floor(scale * x), all of one length.

    Left out are rows with a null id or label, a null vector, a null or non-finite component, or a component beyond
    2**30 after scaling, whose scores could leave 64 bits. Shorter vectors are filled up with zeros.
    """
    x = F.transform("embedding", lambda c: c.cast("double") * scale)
    usable = F.forall(x, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))
    whole = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform(x, lambda c: F.floor(c).cast("long")).alias("vector"),
    )
    longest = whole.select(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("vector"))
    return whole.select("vec_id", "label", F.concat("vector", zeros).alias("vector"))


def mine(
    rows: DataFrame,
    is_anchor,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: float = 256.0,
) -> DataFrame:
    """For every anchor and each of its positives, the hardest negatives in the positive's score window.

    ``rows`` has ``vec_id, label, embedding``; see ``whole_vectors`` for the rows that take part. Anchors are rows where ``is_anchor``
    holds. Scores are inner products; higher ones come first, ties by smaller vec_id. An anchor's positives are its first
    ``positives`` other rows of the same label. Negatives have another label and a score between ``window`` per cent of the
    positive's, which is an empty range where that is negative. Rows that repeat a vec_id count as separate candidates, but
    never as positives of the anchor with that id. Without rows or anchors there is no result.

    A block of anchors goes through the driver to all tasks. Its size is fixed, so that does not grow with the data.
    """
    spark = rows.sparkSession
    candidates = materialize(whole_vectors(rows, scale), "whole-vectors")
    anchors = candidates.where(is_anchor)
    blocks = -(-anchors.count() // ANCHORS_PER_BLOCK)
    numbered = materialize(anchors.repartitionByRange(max(blocks, 1), "vec_id").withColumn("block", F.spark_partition_id()), "anchors")
    out = spark.createDataFrame([], f"{NEGATIVES}, rank int")
    for number in range(numbered.select(F.max("block")).first()[0] + 1 if blocks else 0):
        found = numbered.where(F.col("block") == number).toArrow()
        if not found.num_rows:
            continue
        vectors = found["vector"].combine_chunks()
        block = _Block(
            found["vec_id"].to_numpy(), found["label"].to_numpy(), vectors.flatten().to_numpy().reshape(found.num_rows, -1)
        )
        near = _best(
            candidates.mapInArrow(_find_positives(block, positives), POSITIVES), ["anchor_id"], "positive_score", "positive_id", positives
        ).toArrow()
        at = {anchor: i for i, anchor in enumerate(block.ids.tolist())}
        ids = np.zeros((len(block.ids), positives), np.int64)
        scores = np.full(ids.shape, NOTHING)
        place = np.array([at[a] for a in near["anchor_id"].to_pylist()], np.int64), near["rank"].to_numpy() - 1
        ids[place], scores[place] = near["positive_id"].to_numpy(), near["positive_score"].to_numpy()
        found = candidates.mapInArrow(_find_negatives(block, ids, scores, negatives, window), NEGATIVES)
        best = _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
        out = out.unionByName(best)
    return out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
