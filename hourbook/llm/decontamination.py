"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

A pattern is a window of consecutive benchmark words. For patterns of one length, a shift table tells
from the last two words under the search position how far it may move without passing a pattern; most
positions are never looked at. Where the shift is zero, a bucket keyed by those last words lists the patterns that
may end there, told apart by their first words, and the words themselves are then compared.

The benchmark is searched in parts of bounded size, so neither a task nor a broadcast ever holds more than one part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from hourbook.llm.batches import filled
from hourbook.llm.words import ALPHANUMERIC, Words, runs_of, word_groups
from hourbook.session import materialize

WINDOW_WORDS = 10
#: Characters of benchmark text searched for at once; bounds what is broadcast.
PART_CHARS = 8_000_000

PASSAGES = (
    StructType()
    .add("n_words", LongType())
    .add("hits", ArrayType(StructType().add("first", LongType()).add("last", LongType())))
    .add("items", ArrayType(StringType()))
)

FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _spell(words: Words, start: int, length: int) -> bytes:
    """The words themselves, folded and joined by blanks."""
    places = zip(words.starts[start : start + length].tolist(), words.ends[start : start + length].tolist(), strict=True)
    return b" ".join(words.data[a:b] for a, b in places).translate(FOLD)


class PatternTable:
    """Patterns of one length, with their shift table and buckets."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.farthest = length - self.block + 1
        self.shifts: dict[int, int] = {}
        self.buckets: dict[int, dict[int, dict[bytes, set[int]]]] = defaultdict(dict)

    def add(self, words: Words, start: int, blocks: list[int], item: int) -> None:
        """Add the pattern at word ``start``; ``blocks[i]`` is the hash of the block that begins at word ``i``."""
        for place in range(self.farthest):
            left = self.farthest - 1 - place
            block = blocks[start + place]
            if left < self.shifts.get(block, self.farthest):
                self.shifts[block] = left
        last = blocks[start + self.farthest - 1]
        same = self.buckets[last].setdefault(blocks[start], {})
        same.setdefault(_spell(words, start, self.length), set()).add(item)

    def search(self, words: Words, start: int, end: int, blocks: list[int]) -> Iterator[tuple[int, set[int]]]:
        """Yield the first word and the items of every pattern between words ``start`` and ``end``."""
        shifts, farthest, offset = self.shifts, self.farthest, self.farthest - 1
        at, stop = start + offset, end - self.block
        while at <= stop:
            shift = shifts.get(blocks[at], farthest)
            if shift:
                at += shift
                continue
            first = at - offset
            same = self.buckets[blocks[at]].get(blocks[first]) if blocks[at] in self.buckets else None
            if same and (items := same.get(_spell(words, first, self.length))):
                yield first, items
            at += 1


def build_tables(texts: Iterable[str | None], window: int = WINDOW_WORDS) -> list[PatternTable]:
    """Tables for all windows of the texts, one per length; shorter texts, but not empty ones, are one window."""
    tables: dict[int, PatternTable] = {}
    for words in word_groups(list(texts), ALPHANUMERIC):
        blocks = {size: runs_of(words.hashes, size).tolist() for size in (1, 2)}
        for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
            if a == b:
                continue
            length = min(window, b - a)
            table = tables.setdefault(length, PatternTable(length))
            for start in range(a, b - length + 1):
                table.add(words, start, blocks[table.block], words.first + i)
    return list(tables.values())


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    part_chars: int = PART_CHARS,
    into: str = "passages",
) -> DataFrame:
    """Add a column ``into`` that says which words of each document lie in benchmark passages.

    It is a struct of ``n_words``, ``hits`` (ranges ``first, last`` of hit words, counted from 0, in
    order and apart) and ``items`` (ids of the items found, as sorted strings). Words are runs
    of ASCII letters, digits and characters above ASCII, in lower case. A null or empty text has no words; an
    item with a null id marks words but is not listed. Rows are neither dropped nor moved, whatever
    other columns hold; repeated rows each get their result. ``into`` must not name an existing column.
    """
    if into in docs.columns:
        raise ValueError(f"docs already has a column {into}")
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("words"))
    chars = items.agg(F.sum(F.length("words"))).first()[0] or 0
    parts = max(1, -(-chars // part_chars))
    schema = StructType([*docs.schema.fields, StructField(into, PASSAGES)])
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part) if parts > 1 else items
        rows = chosen.toPandas()
        found = _search(docs, text, rows["id"].tolist(), build_tables(rows["words"].tolist(), window), into, schema)
        docs = materialize(found, "benchmark-search") if part + 1 < parts else found
    return docs


def _search(docs: DataFrame, text: str, ids: list, tables: list[PatternTable], into: str, schema: StructType) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((ids, tables))
    again = into in docs.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, tables = shared.value
        for batch in filled(batches):
            before = batch[into].tolist() if again else [None] * len(batch)
            out = []
            for words in word_groups(batch[text].tolist(), ALPHANUMERIC):
                blocks = {size: runs_of(words.hashes, size).tolist() for size in {t.block for t in tables}}
                for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
                    earlier = before[words.first + i]
                    ranges = [(r["first"], r["last"]) for r in earlier["hits"]] if earlier else []
                    names = set(earlier["items"]) if earlier else set()
                    for table in tables:
                        for first, items in table.search(words, a, b, blocks[table.block]):
                            ranges.append((first - a, first - a + table.length - 1))
                            names.update(ids[k] for k in items if ids[k] is not None)
                    out.append({"n_words": b - a, "hits": _merged(ranges), "items": sorted(names)})
            yield batch.assign(**{into: out})

    return docs.mapInPandas(run, schema)


def _merged(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Ranges joined where they overlap or touch."""
    out: list[dict[str, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def hit_words(passages: str) -> Column:
    """How many words of a document lie in benchmark passages."""
    return F.aggregate(f"{passages}.hits", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)


def contaminated_documents(spark, location: str) -> DataFrame:
    """Benchmark passages of ten words in every document: counts of hit words and of items, and the items' digest."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{location}/benchmark.parquet"))
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        hit_words("passages").alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (F.size("passages.hits") > 0).alias("contaminated"),
        F.col("passages.items").alias("items"),
    )
