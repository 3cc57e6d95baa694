"""Training-text operators on small rows, against brute force, exact round trips and known results.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import itertools
import random
import re
from urllib.parse import quote

import numpy as np
import pytest

from hourbook.llm import archives, decontamination, mixing, personal_data, secrets, similarity, url_filter
from hourbook.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def _text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(n))


def _changed(text: str, *places: int) -> str:
    words = text.split()
    for place in places:
        words[place] = "CHANGED"
    return "\n".join([" ".join(words[:7]), " ".join(words[7:])])


@pytest.fixture(scope="module")
def docs(spark):
    base, shared = _text(1, 120), _text(2, 60)
    texts = [base, base, _changed(base, 5), _changed(base, 5, 60), _changed(base, 5, 60, 90), None, "", " \n ", "one two", "One\ttwo"]
    texts += [_text(3, 80) + " " + shared, _text(4, 90) + " " + shared, "é" * 50_000, _text(5, 4000)]
    rows = [(i, t, None if i % 4 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, base, None, None, None, None), (None, None, None, None, None, None)], DOCS)


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similarity_classes_match_all_pairs(docs):
    got = similarity.similarity_classes(docs.select("doc_id", "text", "kept", docs.text.alias("copy"))).collect()
    assert len(got) == docs.count()
    for a, b in itertools.combinations(got, 2):
        x, y = _shingles(a["copy"]), _shingles(b["copy"])
        if x and y and 100 * len(x & y) >= 75 * len(x | y):
            assert a["class_id"] == b["class_id"]
    assert len({r["class_id"] for r in got if r["class_id"]}) == 6
    assert all(r["n_shingles"] == len(_shingles(r["copy"])) for r in got)


def test_one_document_of_each_class_stays(docs):
    kept = similarity.one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in kept.collect()) == [-1, 0, 5, 6, 7, 8, 10, 11, 12, 13]


def test_index_keys_are_shared_by_all_linked_sets():
    rng = np.random.default_rng(0)
    for size in [*range(1, 40), 100, 333]:
        tokens = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        missing = len(tokens) - -(-75 * len(tokens) // 100)
        for share in (0, 0.5, 1):
            frequent = np.sort(rng.permutation(tokens)[: int(share * len(tokens))])
            part = np.sort(rng.permutation(tokens)[: len(tokens) - missing])
            assert np.intersect1d(similarity.index_keys(tokens, frequent)[0], similarity.index_keys(part, frequent)[0]).size


def test_benchmark_passages(spark):
    item = "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"
    items = spark.createDataFrame([(1, item), (1, item), (2, "Short, item!"), (3, None), (4, ""), (None, item)], "item_id long, text string")
    texts = [f"x {item.upper()} y", "w1 w2 w3 w4 w5 w6 w7 w8 w9 w11", "a short-ITEM b short item", None, "", item]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for part in (8_000_000, 20):
        found = decontamination.find_passages(rows, items, part_chars=part)
        found = found.select("doc_id", "passages.n_words", decontamination.hit_words("passages").alias("hit"), "passages.items")
        assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [
            (0, 13, 11, ["1"]), (1, 10, 0, []), (2, 6, 4, ["2"]), (3, 0, 0, []), (4, 0, 0, []), (5, 11, 11, ["1"]),
        ]


def test_archives_give_back_what_was_written(spark):
    long = "<p>é " * 60
    rows = [(3, "http://a/ü\r\nX: y", long), (1, None, long), (2, "http://b", "short"), (4, "", None), (5, "http://c", "short"), (None, "x", long)]
    folder = scratch_path(spark, "test-archives")
    listed = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r["record_id"]: r for r in archives.read_archives(listed, folder, with_payload=True).collect()}
    for key, url, page in rows:
        record = got[None if key is None else str(key)]
        assert record["target_uri"] == url and record["payload_bytes"] == len((page or "").encode())
        if page == long and key != 1:
            assert (record["record_type"], record["refers_to"], bytes(record["payload"])) == ("revisit", "1", b"")
        else:
            assert (record["record_type"], record["refers_to"], bytes(record["payload"])) == ("response", None, (page or "").encode())
    with pytest.raises(ValueError):
        archives.decode_record(b"WARC/1.1\r\nWARC-Record-ID: x\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")


def test_mix_meets_targets_and_limits(spark, docs):
    mix, placed, plan = mixing.mix_sources(docs, ["doc_id"])
    size = sum(p["source_size"] for p in plan)
    assert sum(p["target"] for p in plan) == pytest.approx(1.5 * size)
    assert [p["source"] for p in plan] == ["s0", "s1", "s2", None]
    rows = mix.collect()
    assert all(len(r["text"].split()) == r["part_words"] for r in rows)
    taken = {}
    for r in rows:
        taken[r["source_no"], r["first_word"]] = taken.get((r["source_no"], r["first_word"]), 0) + r["part_words"]
    assert all(taken.get((r["source_no"], r["first_word"]), 0) <= 2 * r["size"] for r in placed.where("size > 0").collect())
    assert mixing.mix_sources(docs.limit(0), ["doc_id"])[0].count() == 0
    for n in (1, 2, 5, 64, 1000):
        assert sorted(mixing.permute(np.arange(n), np.full(n, n), np.full(n, 7))) == list(range(n))


def test_secrets_are_found_in_nested_layers():
    plain = "password = made-up-123"
    layers = [quote(plain), quote(quote(plain)), base64.b64encode(gzip.compress(plain.encode())).decode(), "pass\\u0077ord=made-up-123"]
    for layer in layers:
        assert secrets.find_all_secrets(f"é {layer} b") == [("decoded-assign", 2, 2 + len(layer))]
    assert secrets.find_all_secrets(f"x {plain}") == [("assign", 2, 2 + len(plain))]
    assert secrets.find_all_secrets("") == [] == secrets.find_all_secrets("%41" * 3 + " token=abc")


def test_urls_take_the_longest_rule(spark):
    rules = [("net/", "block", True), ("example.net/en/", "allow", True), ("bad.org/", "block", False), (None, "block", True)]
    folder = scratch_path(spark, "test-digests")
    digests = url_filter.build_digests(spark.createDataFrame(rules, "entry string, verdict string, is_rule boolean"), folder)
    urls = ["http://WWW.Example.net/en/x?y", "http://example.net/de/", "https://a.bad.org/#", "http://notbad.org/", "http://x.net", None, "none"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, digests, folder).orderBy("page_id").select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in got] == [
        ("www.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"), ("a.bad.org", "/", None, "block"),
        ("notbad.org", "/", None, "allow"), ("x.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_personal_data_and_what_reveals_it(spark):
    rows = [f"{_text(i, 30)} Zorblatt +1 (555) 010-9999 {_text(i + 50, 30)}" for i in range(4)] + [_text(i, 60) for i in range(100, 130)]
    rows += [None, "", "mail a.b@made-up.example now", "4111 1111 1111 1111 and 300.1.1.1 and 10.0.0.1"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, text_id_0 string")
    got = {r["doc_id"]: r["text"] for r in personal_data.sanitize(table).collect()}
    assert all("[NAME] [PHONE]" in got[i] for i in range(4)) and all(got[i] == rows[i] for i in range(4, 36))
    assert got[36] == "mail [EMAIL] now" and got[37] == "[CARD] and 300.1.1.1 and [IP]"


def test_text_loses_the_terms_that_are_listed(spark):
    # Name and address are made up for this test.
    texts = [f"{i}a Zorin z@example.org {i}b" for i in range(4)] + [f"{i}c Zorin" for i in range(4)] + [f"plain {i}" for i in range(5000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    listed = personal_data.disclosing_terms(rows, personal_data.scan(rows)).collect()
    assert ("email:z@example.org", "zorin") in {tuple(r) for r in listed}
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitize(rows).where("doc_id < 8").collect()}
    assert [clean[i] for i in range(8)] == [f"{i}a [NAME] [EMAIL] {i}b" for i in range(4)] + [f"{i}c Zorin" for i in range(4)]
