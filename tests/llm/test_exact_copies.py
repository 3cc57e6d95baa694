"""Exact copies against plain Python and against SQL."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from hourbook.llm import exact_copies
from tests.conftest import assert_same_rows, data_dir
from tests.llm.conftest import text_tables

FOLD = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(FOLD)].append(doc_id)
    return sorted(
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )


def test_copies_match_plain_python(spark):
    texts = ["Same Text", "same text", "SAME TEXT", "same  text", None, "", " ", "É", "é", "ÉA", "Éa", "x" * 300_000]
    texts += ["the common text"] * 3000 + [f"text {i}" for i in range(3000)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, digest string, bucket string")
    assert sorted(map(tuple, exact_copies.find_copies(docs.repartition(7)).collect())) == _expected(rows)


def test_a_full_filter_loses_no_copy(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "BUCKET_BITS", 8)
    monkeypatch.setattr(exact_copies, "MOST_BUCKETS", 1)
    rows = [(i, f"text {i % 40}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, exact_copies.find_copies(docs).collect())) == _expected(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], schema)
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies.find_copies(docs).collect())
    assert got == {(1, 1, 3, True): 2, (None, 1, 3, False): 1, (None, None, 1, True): 1}
    assert exact_copies.find_copies(docs.limit(0)).collect() == []


def test_documents_match_sql(spark):
    for scale in ("sf0.01", "odd"):
        location = data_dir(scale)
        expected = text_tables(location).sql(exact_copies.DOCUMENT_COPIES_SQL).df()
        assert_same_rows(exact_copies.document_copies(spark, location), expected)
