"""Find personal data, and terms that give it away, and remove both.

E-mail addresses, IP addresses, card numbers and phone numbers follow patterns. Each value found is a protected
entity. A term near it can reveal it just as well, for example a name that stands next to the same phone
number again and again. How much a term reveals is measured over the corpus: the pointwise mutual information of term and
entity, as a share of the entity's own information. It is 1 if the term occurs nowhere but with the entity, and about 0 for common
words. Terms above a threshold are generalised (numbers, names) or removed (other words).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourbook.llm.batches import filled
from hourbook.llm.words import ALPHANUMERIC, word_groups
from hourbook.session import materialize

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "term")
REPLACEMENTS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]"}
#: Words on either side of an entity that may reveal it.
CONTEXT_WORDS = 5
#: Different texts in which term and entity must meet before their link counts as knowledge.
LEAST_TEXTS = 3
#: Share of an entity's information from which a term discloses it.
DISCLOSURE = 0.9
#: Candidate terms counted in one pass over the corpus; bounds what is broadcast.
PART_TERMS = 1_000_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_DIGITS = re.compile(r"[^0-9]")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ outwards, so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """The check-digit test of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_patterns(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` of personal data in code points, by start and then kind."""
    spans = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.sub("", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _context(text: str, spans: list[Span]) -> Iterator[tuple[str, str, int, int]]:
    """Entity, term and the term's place, for words close to each span that lie in no span."""
    for kind, start, end in spans:
        value = text[start:end].lower() if kind in ("email", "ip") else _DIGITS.sub("", text[start:end])
        reach = 40 * CONTEXT_WORDS
        low = max(0, start - reach)
        before = list(_WORD.finditer(text, low, start))[-CONTEXT_WORDS:]
        after = list(_WORD.finditer(text, end, min(len(text), end + reach)))[:CONTEXT_WORDS]
        for m in before + after:
            if not any(a < m.end() and m.start() < b for _, a, b in spans):
                yield f"{kind}:{value}", m[0].translate(_FOLD), m.start(), m.end()


_FOLD = {c: c + 32 for c in range(65, 91)}
_MENTIONS = "array<struct<entity: string, term: string, start: int, `end`: int>>"
_SPANS = "array<struct<kind: string, start: int, `end`: int>>"


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``spans`` of the patterns, ``mentions`` of near terms and a ``text_id``."""
    kept = [c for c in docs.columns if c != text]
    schema = StructType([*docs.select(*kept).schema.fields, *StructType.fromDDL(f"text_id long, spans {_SPANS}, mentions {_MENTIONS}").fields])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filled(batches):
            texts = batch[text].fillna("")
            found = [find_patterns(t) for t in texts]
            out = batch[[*kept, "text_id"]].copy()
            out["spans"] = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in found]
            out["mentions"] = [
                [dict(zip(("entity", "term", "start", "end"), m, strict=True)) for m in _context(t, spans)]
                for t, spans in zip(texts, found, strict=True)
            ]
            yield out

    return docs.select(*kept, text, F.xxhash64(text).alias("text_id")).mapInPandas(run, schema)


def _term_counts(docs: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """``(term, n_term)``: how many documents hold each of the ``terms(term)``."""
    parts = max(1, -(-terms.count() // PART_TERMS))
    counted = None
    for part in range(parts):
        names = terms.where(F.pmod(F.xxhash64("term"), F.lit(parts)) == part).toPandas()["term"].tolist()
        found = _count_terms(docs, text, names)
        counted = found if counted is None else counted.unionByName(found)
    return counted


def _count_terms(docs: DataFrame, text: str, names: list[str]) -> DataFrame:
    ids = np.concatenate([np.empty(0, np.uint64), *(g.hashes for g in word_groups(names, ALPHANUMERIC))])
    order = np.argsort(ids)
    shared = docs.sparkSession.sparkContext.broadcast((ids[order], [names[i] for i in order]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, names = shared.value
        counts = np.zeros(len(ids), np.int64)
        for batch in filled(batches):
            for words in word_groups(batch[text].tolist(), ALPHANUMERIC) if len(ids) else ():
                place = np.minimum(np.searchsorted(ids, words.hashes), len(ids) - 1)
                known = ids[place] == words.hashes
                document = np.searchsorted(words.bounds, np.flatnonzero(known), side="right")
                held = np.unique(document * len(ids) + place[known])
                counts += np.bincount(held % len(ids), minlength=len(ids))
        used = np.flatnonzero(counts)
        if len(used):
            yield pd.DataFrame({"term": [names[i] for i in used], "n_term": counts[used]})

    return docs.select(text).mapInPandas(run, "term string, n_term long").groupBy("term").agg(F.sum("n_term").alias("n_term"))


def disclosing_terms(docs: DataFrame, scanned: DataFrame, text: str = "text") -> DataFrame:
    """``(entity, term)`` where the term gives the entity away, by co-occurrence over all ``docs``.

    ``scanned`` may leave out documents without personal data.
    """
    mentions = scanned.select("text_id", F.posexplode("mentions")).select("text_id", "col.entity", "col.term")
    entities = scanned.select(F.explode(F.array_distinct("mentions.entity")).alias("entity"))
    pairs = (
        scanned.select(
            "text_id", F.explode(F.array_distinct(F.transform("mentions", lambda m: F.struct(m["entity"], m["term"])))).alias("m")
        )
        .groupBy("m", "text_id")
        .agg(F.count("*").alias("n"))
        .groupBy("m")
        .agg(F.sum("n").alias("n_both"), F.count("*").alias("n_texts"))
        .where(F.col("n_texts") >= LEAST_TEXTS)
        .select("m.entity", "m.term", "n_both")
    )
    pairs = materialize(pairs, "disclosure-pairs")
    if pairs.isEmpty():
        return mentions.select("entity", "term").limit(0)
    total = F.lit(docs.count())
    own = F.log(total / F.col("n_entity"))
    shared = F.log(F.col("n_both") * total / (F.col("n_entity") * F.col("n_term")))
    return (
        pairs.join(entities.groupBy("entity").agg(F.count("*").alias("n_entity")), "entity")
        .join(_term_counts(docs, text, pairs.select("term").distinct()), "term")
        .where(shared >= DISCLOSURE * own)
        .select("entity", "term")
    )


def term_spans(docs: DataFrame, scanned: DataFrame, text: str = "text") -> DataFrame:
    """``(text_id, terms)``: places of disclosing terms in every different text that has some."""
    places = scanned.select("text_id", F.explode("mentions").alias("m")).select("text_id", "m.*").distinct()
    return (
        places.join(disclosing_terms(docs, scanned, text), ["entity", "term"])
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_set(F.struct(F.lit("term").alias("kind"), "start", "end"))).alias("terms"))
    )


def replace_spans(text: str, spans: list[Span]) -> str:
    """``text`` with every span generalised or removed; overlapping spans count as the first of them."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            value = text[start:end]
            general = "[NUMBER]" if value.isdigit() else "[NAME]" if value[:1].isupper() else ""
            out += [text[done:start], REPLACEMENTS.get(kind, general)]
        done = max(done, end)
    return "".join([*out, text[done:]])


def sanitize(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing terms replaced in its text.

    All rows and columns stay. A null text stays null; a text without findings stays as it is, also if it is
    empty, repeated or very long.
    """
    scanned = materialize(scan(docs.select(text), text).where("size(spans) > 0"), "personal-data")
    held = {c.lower() for c in docs.columns}
    key = next(name for name in (f"text_id_{i}" for i in range(len(held) + 1)) if name not in held)
    terms = term_spans(docs, scanned, text).select(F.col("text_id").alias(key), F.col("terms").alias(f"{key}_terms"))
    joined = docs.withColumn(key, F.xxhash64(text)).join(terms, key, "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filled(batches):
            out = batch[docs_columns].copy()
            out[text] = [
                t if t is None else replace_spans(t, find_patterns(t) + [(s["kind"], s["start"], s["end"]) for s in (terms if terms is not None else ())])
                for t, terms in zip(batch[text], batch[f"{key}_terms"], strict=True)
            ]
            yield out

    docs_columns = docs.columns
    return joined.mapInPandas(run, docs.schema)


def document_personal_data(spark, location: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern spans, and all spans with disclosing terms."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    scanned = materialize(scan(docs), "personal-data")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    rank = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["kind"], s["end"])
    every = F.concat("spans", F.coalesce("terms", F.array().cast(_SPANS)))
    return scanned.join(term_spans(docs, scanned), "text_id", "left").select(
        "doc_id",
        *[count(kind) for kind in KINDS[:4]],
        F.sha2(listed("spans"), 256).alias("base_sha256"),
        listed(F.array_sort(F.transform(every, rank))).alias("spans"),
    )
