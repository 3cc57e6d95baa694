"""Hard negatives and the matrix product behind them against plain Python. The vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourbook.llm import hard_negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 65, 131), (129, 64, 40), (0, 64, 5), (90, 33, 200)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(3)
    for size in (256, 1 << 28):
        a, b = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
        assert np.array_equal(hard_negatives.multiply(a, b), (a.astype(object) @ b.astype(object)).astype(np.int64))


def expected_negatives(rows, every: int) -> list[tuple]:
    ready = [
        (i, label, [math.floor(256 * x) for x in vector])
        for i, label, vector in rows
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    out = []
    for anchor, own, a in ready:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, label) for i, label, b in ready)
        for p, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:5]:
            near = [(i, n) for n, i, label in scored if label != own and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (i, n) in enumerate(near[:10], 1)]
    return sorted(out)


def test_negatives_match_plain_python(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 30)
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), [float(np.float32(rng.gauss(0.1, 0.3))) for _ in range(9)]) for i in range(500)]
    rows += [(i, 1, rows[40][2]) for i in range(500, 530)]
    rows += [(600, None, [1.0]), (605, 1, None), (610, 1, [1.0, None]), (615, 1, [math.nan] * 9), (620, 2, [math.inf]), (625, 2, [0.5] * 4)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, vector string")
    got = hard_negatives.mine(table.repartition(5), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == expected_negatives(rows, 5)
    assert hard_negatives.mine(table.limit(0), F.lit(True)).collect() == []
