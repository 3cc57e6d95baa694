"""Jaccard self-join of texts over word shingles, found through token-combination prefixes.

Two texts are linked when their sets of word shingles overlap by at least a threshold. The join
is exact and returns the classes that the links form.

**Prefixes.** Order all shingles globally, rare ones first. A set of ``n`` shingles can miss at most
``n - ceil(t * n)`` of them in a linked partner, so a short prefix already has to share something.
Rare shingles are indexed singly. Frequent ones are dealt into groups and indexed in pairs
from one group: a group with ``c`` shingles in the prefix counts for ``c - 1``, and the prefix is extended until
the counts exceed what may be missing. Two linked sets then share a rare shingle or such a pair.

**Places.** All that a set holds ahead of the first key it shares with a partner is missing from that partner. So
each key of a set comes with the greatest size that a partner met there may have. A copy with many edits has its own
shingles first; it leaves the keys of its family, unless sets small enough for it are there.

**Hubs.** A key may be shared by a large family of near copies. Its sets are first compared only with
the key's most typical set, that with the least ahead of the key, and the links found are merged into classes. Edits
take a copy away from the text it was made of, so copies too far apart for a link are mostly linked with that text.
Whatever a key then holds of several classes is compared across classes, but only where sizes allow a link and the distances
to the hub differ by no more than a link allows (the Jaccard distance obeys the triangle inequality).
So no link between different classes is missed, and a family of copies is not paired with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from hourbook.llm.batches import filled
from hourbook.llm.bitmaps import key_bitmap, marked
from hourbook.llm.components import connected_components
from hourbook.llm.words import mix, shingles, word_groups
from hourbook.session import materialize

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
#: A shingle is frequent if it holds more than this share of all; there can be no more than 2**20 such.
FREQUENT_SHARE = 2.0**-20
#: Smaller sets are indexed by single shingles alone.
SMALLEST_PAIRED = 8
#: Keys, and bytes of sets, that a task gathers before it passes them on.
KEYS_AT_ONCE = 1 << 17
BYTES_AT_ONCE = 1 << 21


def _signature(tokens: np.ndarray) -> int:
    """One number for a whole set of shingles."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(tokens).sum() + np.uint64(len(tokens))]))[0].view(np.int64))


def _sketch(tokens: np.ndarray) -> list[int]:
    """Bits that each hold the parity of the shingles that fall on them, 64 to a number.

    There is a bit or more for each shingle, 1024 at least, always a power of two. Two sketches of one length never
    differ in more bits than their sets differ in shingles. A sketch's halves, combined by exclusive or, are the sketch of half
    the length.
    """
    bits = max(1024, 1 << (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens >> np.uint64(32)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _sets(texts: pd.Series, length: int) -> Iterator[tuple[int, np.ndarray]]:
    for group in word_groups(texts.tolist()):
        for i, tokens in enumerate(shingles(group, length)):
            yield group.first + i, tokens


def text_sets(docs: DataFrame, text: str = "text", length: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without its text, with ``n_shingles``, ``sketch`` and ``set_id``, which equal sets share (null: empty set)."""
    kept = [c for c in docs.columns if c != text]
    schema = docs.select(*kept).schema.add("n_shingles", "long").add("set_id", "long").add("sketch", ArrayType(LongType()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filled(batches):
            found = [(len(x), _signature(x), _sketch(x)) if len(x) else (0, None, None) for _, x in _sets(batch[text], length)]
            out = batch[kept].copy()
            out["n_shingles"] = [n for n, _, _ in found]
            out["set_id"] = pd.array([s for _, s, _ in found], dtype="Int64")
            out["sketch"] = [s for _, _, s in found]
            yield out

    return docs.mapInPandas(run, schema)


def _frequent(docs: DataFrame, text: str, length: int, total: int) -> np.ndarray:
    """Shingles that hold more than ``FREQUENT_SHARE`` of all, sorted.

    Each task counts its own part and reports what occurs there three times or more. Any choice
    gives right results, because it only orders the prefixes; the share bounds its size.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        size = 0

        def counted() -> pd.DataFrame:
            tokens = np.concatenate(held)
            held.clear()
            tokens.sort()
            # A token that occurs n times equals the one two places before it n - 2 times.
            tokens, n = np.unique(tokens[2:][tokens[2:] == tokens[:-2]], return_counts=True)
            return pd.DataFrame({"token": tokens.view(np.int64), "n": n + 2})

        for batch in filled(batches):
            for _, tokens in _sets(batch[text], length):
                held.append(tokens)
                size += len(tokens)
                if size >= 4_000_000:
                    yield counted()
                    size = 0
        if held:
            yield counted()

    counts = docs.select(text).mapInPandas(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") > max(8, total * FREQUENT_SHARE)).select("token").toPandas()
    return np.sort(found["token"].to_numpy(np.int64).view(np.uint64))


def index_keys(tokens: np.ndarray, frequent: np.ndarray, percent: int = THRESHOLD_PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which one set is indexed, and how many of its shingles a partner lacks whose first shared key it is.

    Linked sets share at least one key.
    """
    n = len(tokens)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    place = np.minimum(np.searchsorted(frequent, tokens), max(0, len(frequent) - 1))
    often = frequent[place] == tokens if len(frequent) else np.zeros(n, bool)
    order = np.lexsort((mix(tokens), often))
    tokens, often = tokens[order], often[order]
    rare = int(n - often.sum())
    needed = n - -(-percent * n // 100) + 1
    keys, lacking = [mix(tokens[: min(rare, needed)])], [np.arange(min(rare, needed))]
    # The smaller partner's size decides how shingles are grouped; index for each size it may have.
    smallest = -(-percent * n // 100)
    if rare < needed:
        if smallest < SMALLEST_PAIRED:
            keys.append(mix(tokens[rare:needed]))
            lacking.append(np.arange(rare, needed))
        band = max(SMALLEST_PAIRED, 1 << (max(1, smallest).bit_length() - 1))
        while band <= n:
            groups = band // 4
            rest = tokens[rare:]
            group = (mix(rest ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(groups)).astype(np.int64)
            first = np.zeros(len(rest), bool)
            first[np.unique(group, return_index=True)[1]] = True
            counted = np.cumsum(~first)
            end = int(np.searchsorted(counted, needed - rare)) + 1
            pairs, later = _pairs(rest[:end], group[:end], band)
            keys.append(pairs)
            # Ahead of the first shared pair, a partner has no rare shingle and at most one of each group.
            lacking.append(rare + counted[later] - 1)
            band *= 2
    every, least = np.concatenate(keys), np.concatenate(lacking)
    order = np.lexsort((least, every))
    every, least = every[order], least[order]
    first = np.concatenate([[True], every[1:] != every[:-1]])
    return every[first], least[first]


def _pairs(tokens: np.ndarray, group: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for every two tokens of one group, and the place of the later one."""
    order = np.argsort(group, kind="stable")
    tokens, group = tokens[order], group[order]
    found, later = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    step = 1
    while step < len(tokens):
        same = group[step:] == group[:-step]
        if not same.any():
            break
        a, b = tokens[step:][same], tokens[:-step][same]
        found.append(mix(np.minimum(a, b) * np.uint64(3) + np.maximum(a, b) + np.uint64(band)))
        later.append(order[step:][same])
        step += 1
    return np.concatenate(found), np.concatenate(later)


def _postings(
    docs: DataFrame, text: str, length: int, percent: int, frequent: np.ndarray, wanted: np.ndarray | None = None
) -> DataFrame:
    """``(key, set_id, n, lacking, most)`` for every set.

    ``n`` is the set's size and ``most`` that of the largest partner it can be linked with if the key is their first shared one.
    ``wanted`` is a bitmap of the only keys of interest.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, wanted))

    def posted(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        keys, lacking, owners, n = (np.concatenate(column) for column in zip(*parts, strict=True))
        most = (n - lacking) * (100 + percent) // percent - n
        return pd.DataFrame({"key": keys, "set_id": owners, "n": n, "lacking": lacking, "most": most})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, wanted = shared.value
        seen: set[int] = set()
        for batch in filled(batches):
            parts: list[tuple[np.ndarray, ...]] = []
            size = 0
            for _, tokens in _sets(batch[text], length):
                if not len(tokens) or (owner := _signature(tokens)) in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(owner)
                keys, lacking = index_keys(tokens, frequent, percent)
                keys = keys.view(np.int64)
                if wanted is not None:
                    kept = marked(wanted, keys)
                    keys, lacking = keys[kept], lacking[kept]
                parts.append((keys, lacking, np.full(len(keys), owner), np.full(len(keys), len(tokens))))
                size += len(keys)
                if size > KEYS_AT_ONCE:
                    yield posted(parts)
                    parts, size = [], 0
            if parts:
                yield posted(parts)

    return docs.select(text).mapInPandas(run, "key long, set_id long, n int, lacking int, most int")


def _wanted_sets(docs: DataFrame, text: str, length: int, wanted: DataFrame) -> DataFrame:
    """``(set_id, tokens)`` of the ``wanted(set_id)``, once each, tokens as bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(key_bitmap(wanted, "set_id"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in filled(batches):
            rows, size = [], 0
            for _, tokens in _sets(batch[text], length):
                if len(tokens) and (owner := _signature(tokens)) not in seen and marked(shared.value, np.array([owner]))[0]:
                    if len(seen) < 1_000_000:
                        seen.add(owner)
                    rows.append((owner, _packed(tokens)))
                    size += len(rows[-1][1])
                    if size > BYTES_AT_ONCE:
                        yield pd.DataFrame(rows, columns=["set_id", "tokens"])
                        rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["set_id", "tokens"])

    sets = docs.select(text).mapInPandas(run, "set_id long, tokens binary")
    return sets.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.first("tokens").alias("tokens"))


def _packed(tokens: np.ndarray) -> bytes:
    """Sorted 40-bit digests of the tokens, five bytes each."""
    return np.ascontiguousarray(tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def _bounded(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``pairs(a, b)`` with the least distance that their sizes and sketches allow, and whether that allows a link."""
    of_a = sizes.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a"))
    of_b = sizes.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b"))

    def no_longer_than(sketch: str, other: str) -> Column:
        """``sketch``, folded once if ``other`` is shorter. If it is still longer, the sizes alone rule out a link."""
        half = F.size(other)
        folded = F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) == 2 * half, folded).otherwise(F.col(sketch))

    differing = F.aggregate(
        F.zip_with(
            no_longer_than("sketch_a", "sketch_b"), no_longer_than("sketch_b", "sketch_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))
        ),
        F.lit(0),
        lambda n, bits: n + bits,
    )
    both = F.col("n_a") + F.col("n_b")
    apart = F.greatest(F.col("apart"), F.abs(F.col("n_a") - F.col("n_b")))
    return (
        pairs.join(of_a, "a")
        .join(of_b, "b")
        .select("a", "b", "n_a", "n_b", differing.alias("apart"))
        .select("a", "b", (2 * apart / (both + apart)).alias("least"), ((100 + percent) * apart <= (100 - percent) * both).alias("may_link"))
    )


def _compare(docs: DataFrame, text: str, length: int, pairs: DataFrame) -> DataFrame:
    """``pairs(a, b)`` with the sizes of the intersection and the union of their sets."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = materialize(_wanted_sets(docs, text, length, wanted), "similarity-sets")
    left = sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("of_b"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: tuple[bytes, np.ndarray] = (b"", np.empty(0, np.uint64))
        for batch in filled(batches):
            shared, union = [], []
            for x, y in zip(batch["of_a"], batch["of_b"], strict=True):
                if y != last[0]:
                    last = (y, _unpacked(y))
                both = np.sort(np.concatenate([_unpacked(x), last[1]]), kind="stable")
                same = int((both[1:] == both[:-1]).sum())
                shared.append(same)
                union.append(len(both) - same)
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "shared": shared, "united": union})

    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")
    return joined.mapInPandas(run, "a long, b long, shared long, united long")


def similar_sets(docs: DataFrame, text: str, members: DataFrame, length: int, percent: int) -> DataFrame:
    """``(node, label)``: the class of every set that is linked with another."""
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    frequent = _frequent(docs, text, length, total)
    shared_keys = (
        _postings(docs, text, length, percent, frequent)
        .groupBy("key")
        .agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
        .where("first < last")
    )
    postings = materialize(_postings(docs, text, length, percent, frequent, key_bitmap(shared_keys, "key")), "similarity-postings")
    sizes = members.where("set_id is not null").groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    sizes = materialize(sizes, "similarity-sizes")
    hubs = (
        postings.groupBy("key")
        .agg(
            F.min(F.struct("lacking", "set_id")).alias("hub"), F.min("n").alias("smallest"),
            F.min("set_id").alias("first"), F.max("set_id").alias("last"),
        )
        .where("first < last")
        .select("key", "smallest", F.col("hub.set_id").alias("hub"))
    )
    lists = postings.join(hubs, "key").where("most >= smallest").select("key", "set_id", "hub", "n", "most").distinct()
    lists = materialize(lists, "similarity-lists")
    linked = f"100 * shared >= {int(percent)} * united"

    def compare(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The pairs with their bounds, and those compared in full."""
        bounded = materialize(_bounded(pairs.where("a <> b").distinct(), sizes, percent), "similarity-bounded")
        compared = _compare(docs, text, length, bounded.where("may_link").select("a", "b"))
        return bounded, materialize(compared, "similarity-compared")

    to_hub, compared = compare(lists.select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
    classes = connected_components(compared.where(linked).select("a", "b"))
    # Sets linked with a key's hub are at most one link's distance from it, and sets more than two such distances
    # away cannot be linked with those; so near and far sets are never compared.
    reach = 1 - percent / 100 + 1e-9
    near, far = F.array(F.lit(0)), F.array(F.lit(1))
    rings = F.when(F.col("linked") | (F.col("set_id") == F.col("hub")), near).when(F.col("least") > 2 * reach, far)
    rows = materialize(
        lists.join(to_hub.select(F.col("a").alias("set_id"), F.col("b").alias("hub"), "least"), ["set_id", "hub"], "left")
        .join(compared.select(F.col("a").alias("set_id"), F.col("b").alias("hub"), F.expr(linked).alias("linked")), ["set_id", "hub"], "left")
        .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select(
            "key", "set_id", "n", "most", F.coalesce("label", "set_id").alias("label"),
            F.explode(F.coalesce(rings, F.array(F.lit(0), F.lit(1)))).alias("ring"),
        ),
        "similarity-open",
    )
    mixed = rows.groupBy("key", "ring").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.min("n").alias("smallest")).where("x < y")
    rows = rows.join(mixed.select("key", "ring", "smallest"), ["key", "ring"]).where("most >= smallest")
    x, y = rows.alias("x"), rows.alias("y")
    across = x.join(y, F.expr("x.key = y.key and x.ring = y.ring and x.label < y.label and x.n <= y.most and y.n <= x.most"))
    more = compare(across.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")))[1].where(linked).select("a", "b")
    if more.isEmpty():
        return classes
    return connected_components(more.union(classes.select(F.col("node").alias("a"), F.col("label").alias("b"))))


def similarity_classes(
    docs: DataFrame,
    text: str = "text",
    length: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
) -> DataFrame:
    """``docs`` without its text, with ``n_shingles``, ``set_id`` and ``class_id``.

    Two rows are linked when ``100 * |intersection| >= percent * |union|`` holds for their sets of
    shingles of ``length`` words; rows connected by links share a ``class_id``. A null or blank
    text has an empty set, null ids and no links. Repeated rows stay and share their class. Words end at
    ASCII white space and ``A-Z`` are folded. An empty table gives an empty result.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100: the index relies on links sharing half of their shingles")
    members = materialize(text_sets(docs, text, length), "similarity-members")
    classes = similar_sets(docs, text, members, length, percent).withColumnRenamed("node", "set_id")
    return members.join(classes, "set_id", "left").select(
        *[c for c in members.columns if c != "sketch"], F.coalesce("label", "set_id").alias("class_id")
    )


def document_classes(spark, location: str) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` of the class; documents without words stand alone.
    """
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    rows = similarity_classes(docs)
    first = rows.where("class_id is not null").groupBy("class_id").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_per_class(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row left of each near-duplicate class: that with the smallest id, null last.

    Of repeated rows with that id and text one stays. Rows without words are not compared and all stay. All
    columns stay as they are.
    """
    held = {c.lower() for c in docs.columns}
    key = next(name for name in (f"text_key_{i}" for i in range(len(held) + 1)) if name not in held)
    keyed = docs.withColumn(key, F.xxhash64(text))
    rows = similarity_classes(docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text")))
    rows = (
        rows.where("class_id is not null")
        .groupBy("class_id", "id", "key")
        .agg(F.count("*").alias("n"))
    )
    first = rows.groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "key")).alias("first"))
    judged = materialize(
        rows.join(first, "class_id").select(
            "id", "key", "n", (F.col("first.id").eqNullSafe(F.col("id")) & (F.col("first.key") == F.col("key"))).alias("stays")
        ),
        "similarity-judged",
    )

    def same(some: DataFrame):
        return keyed[id_column].eqNullSafe(some["id"]) & (keyed[key] == some["key"])

    moved = judged.where("not stays or n > 1").select("id", "key")
    repeated = judged.where("stays and n > 1").select("id", "key")
    once = keyed.join(moved, same(moved), "left_anti")
    one_of = keyed.join(repeated, same(repeated), "left_semi").dropDuplicates([id_column, key])
    return once.unionByName(one_of).select(*docs.columns)
