"""Families of edited copies in the similarity join, against all pairs. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np

from hourbook.llm import similarity


def test_linked_sets_share_a_key_where_their_sizes_allow_it():
    rng = np.random.default_rng(1)
    linked = 0
    for _ in range(2000):
        base = rng.integers(1, 2**63, rng.integers(3, 160)).astype(np.uint64)
        frequent = np.sort(base[rng.random(len(base)) < rng.choice([0, 0.5, 0.9, 1])])

        def edited(tokens: np.ndarray) -> np.ndarray:
            kept = tokens[rng.random(len(tokens)) > rng.uniform(0, 0.2)]
            return np.unique(np.concatenate([kept, rng.integers(1, 2**63, rng.integers(0, 1 + len(tokens) // 5)).astype(np.uint64)]))

        a, b = edited(base), edited(base)
        shared = len(np.intersect1d(a, b))
        if not shared or 100 * shared < 75 * (len(a) + len(b) - shared):
            continue
        linked += 1
        (keys_a, lacking_a), (keys_b, lacking_b) = similarity.index_keys(a, frequent), similarity.index_keys(b, frequent)
        _, i, j = np.intersect1d(keys_a, keys_b, return_indices=True)
        total = 75 * (len(a) + len(b))
        assert ((175 * (len(a) - lacking_a[i]) >= total) & (175 * (len(b) - lacking_b[j]) >= total)).any()
    assert linked > 300


def test_family_of_edited_copies_matches_all_pairs(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(100)]
    texts = []
    for i in range(150):
        words = list(base)
        for place in rng.sample(range(100), i % 9):
            words[place] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words[: 100 - i % 4 * 5]))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    above = list(range(len(texts)))

    def top(i: int) -> int:
        while above[i] != i:
            i = above[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            above[max(top(i), top(j))] = min(top(i), top(j))
    rows = similarity.similarity_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    first: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        first.setdefault(row["class_id"], row["doc_id"])
    assert {r["doc_id"]: first[r["class_id"]] for r in rows} == {i: top(i) for i in range(len(texts))}
    assert len(set(first.values())) > 5
