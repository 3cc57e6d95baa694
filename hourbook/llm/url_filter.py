"""Judge URLs by a list of any length, kept as sorted 64-bit digests on shared storage.

Entries are ``host/path``, for example ``example.net/en/``. An entry fits its host and all hosts below it, if the URL's
path starts with the entry's path. The list is split by digest into segments, each a sorted array of xxHash keys with the entries'
full strings beside it. Tasks memory-map the segments and look up all candidate entries of a batch of URLs by binary search, then
compare strings, so a collision of digests never decides.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hourbook.llm.batches import filled
from hourbook.llm.main_text import host_of
from hourbook.session import materialize, scratch_path

#: Entries per segment, about.
SEGMENT_ENTRIES = 1 << 22

#: Rules that state a verdict of their own.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Hosts that no rule names but that are known for spam, gambling, adult content or tracking.
LISTED_HOSTS = tuple(
    f"{name}.example.{top}/"
    for name in ("adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for top in ("com", "net", "org")
)


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def build_digests(entries: DataFrame, folder: str) -> DataFrame:
    """Store ``entries(entry, verdict, is_rule)`` below ``folder``; return ``(segment, segments, path, lengths)``.

    Null entries are ignored. If an entry is listed more than once, rules go before plain listings, and ``block`` before ``allow``.
    """
    unique = (
        entries.where("entry is not null")
        .groupBy("entry")
        .agg(F.min(F.struct((~F.col("is_rule")).alias("late"), (F.col("verdict") != "block").alias("mild"), "verdict")).alias("best"))
        .select("entry", "best.verdict", (~F.col("best.late")).alias("is_rule"))
    )
    segments = max(1, -(-unique.count() // SEGMENT_ENTRIES))
    name = F.pmod(F.xxhash64("entry"), F.lit(segments))

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        storage, root = _storage(folder)
        storage.create_dir(root, recursive=True)
        encoded = [e.encode("utf-8", "surrogatepass") for e in rows["entry"]]
        digests = np.array([xxhash.xxh64_intdigest(e) for e in encoded], np.uint64)
        order = np.argsort(digests, kind="stable")
        marks = np.where(rows["verdict"] == "block", b"B", b"A")
        ruled = np.where(rows["is_rule"], b"R", b"L")
        strings = [marks[i] + ruled[i] + encoded[i] for i in order]
        ends = np.cumsum([len(s) for s in strings]).astype(np.int64)
        path = f"{root}/{uuid.uuid4().hex}.digests"
        with storage.open_output_stream(path, compression=None) as out:
            out.write(np.array([len(digests)], np.int64).tobytes() + digests[order].tobytes() + ends.tobytes())
            out.write(b"".join(strings))
        lengths = sorted({len(e) - e.index("/") if "/" in e else 0 for e in rows["entry"]})
        return pd.DataFrame({"segment": [rows["segment"].iloc[0]], "path": [path], "lengths": [lengths]})

    found = unique.withColumn("segment", name).groupBy("segment").applyInPandas(write, "segment long, path string, lengths array<long>")
    return materialize(found.withColumn("segments", F.lit(segments)), "digest-segments")


class DigestSegment:
    """One segment, memory-mapped. A segment on remote storage is first copied to the task's own temporary file."""

    def __init__(self, folder: str, path: str) -> None:
        storage, _ = _storage(folder)
        if isinstance(storage, fs.LocalFileSystem):
            data = np.memmap(path, np.uint8, "r")
        else:
            with tempfile.TemporaryFile() as copy, storage.open_input_stream(path, compression=None) as stream:
                shutil.copyfileobj(stream, copy)
                copy.flush()
                os.lseek(copy.fileno(), 0, os.SEEK_SET)
                data = np.memmap(copy, np.uint8, "r")
        n = int(data[:8].view(np.int64)[0])
        self.digests = data[8 : 8 + 8 * n].view(np.uint64)
        self.ends = data[8 + 8 * n : 8 + 16 * n].view(np.int64)
        self.strings = data[8 + 16 * n :]

    def look_up(self, digests: np.ndarray, entries: list[bytes]) -> Iterator[tuple[int, str, bool]]:
        """Index, verdict and kind of every one of ``entries`` that is in the segment."""
        low = np.searchsorted(self.digests, digests, side="left")
        high = np.searchsorted(self.digests, digests, side="right")
        for i in np.flatnonzero(high > low).tolist():
            for place in range(low[i], high[i]):
                stored = self.strings[self.ends[place - 1] if place else 0 : self.ends[place]].tobytes()
                if stored[2:] == entries[i]:
                    yield i, "block" if stored[:1] == b"B" else "allow", stored[1:2] == b"R"


def _candidates(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every entry that could fit, the longest first; of equally long ones that with the longer host."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))] if host else []
    found = [(h, path[:n]) for h in hosts for n in lengths if n <= len(path)]
    return [h + p for h, p in sorted(found, key=lambda x: (-len(x[0]) - len(x[1]), -len(x[0])))]


def judge_urls(pages: DataFrame, digests: DataFrame, folder: str, url: str = "url") -> DataFrame:
    """``pages`` without its URL, with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides; without one a URL is blocked if a listed entry fits, else allowed, and ``rule`` is null. A null URL, or
    one without ``://``, has an empty host and path and is allowed. Other columns named like the new ones are an error.
    """
    kept = [c for c in pages.columns if c != url]
    if clash := {"host", "path", "rule", "verdict"} & set(kept):
        raise ValueError(f"pages already has columns {sorted(clash)}")
    segments = [(r["path"], r["lengths"]) for r in digests.collect()]
    lengths = sorted({n for _, found in segments for n in found})
    path = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))
    rows = pages.select(*kept, host_of(url).alias("host"), path.alias("path"))
    schema = StructType([*rows.schema.fields, StructField("rule", StringType()), StructField("verdict", StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened = [DigestSegment(folder, path) for path, _ in segments]
        for batch in filled(batches):
            entries, owners = [], []
            for i, (host, path) in enumerate(zip(batch["host"], batch["path"], strict=True)):
                found = [e.encode("utf-8", "surrogatepass") for e in _candidates(host, path, lengths)]
                entries += found
                owners += [i] * len(found)
            keys = np.array([xxhash.xxh64_intdigest(e) for e in entries], np.uint64)
            hits = sorted(hit for segment in opened for hit in segment.look_up(keys, entries))
            rules: list[str | None] = [None] * len(batch)
            verdicts = ["allow"] * len(batch)
            for i, verdict, is_rule in hits:
                owner = owners[i]
                if rules[owner] is None and is_rule:
                    rules[owner], verdicts[owner] = entries[i].decode("utf-8", "surrogatepass"), verdict
                elif rules[owner] is None and verdict == "block":
                    verdicts[owner] = "block"
            yield batch.assign(rule=rules, verdict=verdicts)

    return rows.mapInPandas(run, schema)


def judged_pages(spark, location: str) -> DataFrame:
    """The verdict on every page's URL, with the rule that decided it."""
    entries = [(entry, verdict, True) for entry, verdict in RULES] + [(entry, "block", False) for entry in LISTED_HOSTS]
    folder = scratch_path(spark, "url-digests")
    digests = build_digests(spark.createDataFrame(entries, "entry string, verdict string, is_rule boolean"), folder)
    return judge_urls(spark.read.parquet(f"{location}/pages.parquet").select("page_id", "url"), digests, folder)
