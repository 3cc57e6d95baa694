"""Find secrets in text, also where they are encoded, nested to any depth.

A worklist holds layers of text, first the text itself. Each layer is scanned; then every way to decode it
(percent and Unicode escapes over the whole layer, base64 runs, compressed data within those) puts a new layer on the list, until no new
text appears. Layers seen before are skipped, which ends cycles. Every layer knows for each of its characters
which part of the original text it came from, so all findings are spans of the original.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hourbook.llm.batches import filled

#: Kinds of findings, in the order in which spans that start together are listed. Decoded ones carry a prefix.
KINDS = ("assign", "access", "hex")
DECODED = "decoded-"
#: Most characters that one compressed run may unfold to; protects tasks from decompression bombs.
MOST_UNFOLDED = 1 << 26

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

Layer = tuple[str, np.ndarray, np.ndarray]


def find_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of plain secrets, in code points."""
    for m in _ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= 6:
            yield "assign", m.start(), m.end()
    for m in _ACCESS.finditer(text):
        yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _unescape(layer: Layer, pattern: re.Pattern, decode: Callable[[str], str]) -> Iterator[Layer]:
    """The layer with every escape replaced; what an escape stands for comes from all of the escape."""
    text, starts, ends = layer
    pieces, first, last, done = [], [], [], 0
    for m in pattern.finditer(text):
        value = decode(m[0])
        pieces += [text[done : m.start()], value]
        first += [starts[done : m.start()], np.full(len(value), starts[m.start()])]
        last += [ends[done : m.start()], np.full(len(value), ends[m.end() - 1])]
        done = m.end()
    if done:
        yield "".join([*pieces, text[done:]]), np.concatenate([*first, starts[done:]]), np.concatenate([*last, ends[done:]])


def _percent(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def _code_points(run: str) -> str:
    if run[1] == "x":
        return bytes.fromhex(run.replace("\\x", "")).decode("utf-8", "replace")
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")


def _unfold(data: bytes) -> bytes:
    """The content of gzip or zlib data; other data as it is."""
    if data[:2] == b"\x1f\x8b" or (len(data) > 2 and data[0] == 0x78 and (data[0] << 8 | data[1]) % 31 == 0):
        try:
            return zlib.decompressobj(47).decompress(data, MOST_UNFOLDED)
        except zlib.error:
            return data
    return data


def _base64_runs(layer: Layer) -> Iterator[Layer]:
    """One layer for each run that decodes to text, plain or compressed."""
    text, starts, ends = layer
    for m in _BASE64.finditer(text):
        run = m[0].rstrip("=").replace("-", "+").replace("_", "/")
        try:
            value = _unfold(base64.b64decode(run + "=" * (-len(run) % 4), validate=True)).decode("utf-8")
        except (binascii.Error, UnicodeDecodeError):
            continue
        if value and all(c.isprintable() or c in "\t\r\n" for c in value):
            yield value, np.full(len(value), starts[m.start()]), np.full(len(value), ends[m.end() - 1])


def find_all_secrets(text: str) -> list[tuple[str, int, int]]:
    """Plain and decoded secrets as spans of ``text``, by start and then kind."""
    found = list(find_secrets(text))
    plain = set(found)
    decoded: set[tuple[str, int, int]] = set()
    place = np.arange(len(text))
    layers: list[Layer] = [(text, place, place + 1)]
    seen = {(text, 0)}
    while layers:
        layer = layers.pop()
        for decoder in (
            lambda x: _unescape(x, _PERCENT, _percent),
            lambda x: _unescape(x, _UNICODE, _code_points),
            _base64_runs,
        ):
            for new in decoder(layer):
                # The same text may stand in several places, so a decoded run counts with its place.
                if not new[0] or (key := (new[0], int(new[1][0]))) in seen:
                    continue
                seen.add(key)
                layers.append(new)
                for kind, start, end in find_secrets(new[0]):
                    span = (kind, int(new[1][start]), int(new[2][end - 1]))
                    if span not in plain:
                        decoded.add((DECODED + kind, *span[1:]))
    order = [*KINDS, *(DECODED + kind for kind in KINDS)]
    return sorted([*found, *decoded], key=lambda s: (s[1], order.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` without its text, with an array ``into`` of ``kind, start, end``.

    A null text counts as empty and has no findings. Every row is scanned on its own and in full, so repeated
    rows each get theirs and no other column matters. ``into`` must not name another column.
    """
    kept = [c for c in docs.columns if c != text]
    if into in kept:
        raise ValueError(f"docs already has a column {into}")
    spans = StructType.fromDDL("spans array<struct<kind: string, start: long, `end`: long>>")["spans"].dataType
    schema = StructType([*docs.select(*kept).schema.fields, StructField(into, spans)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filled(batches):
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_all_secrets(t or "")] for t in batch[text]]
            yield batch[kept].assign(**{into: found})

    return docs.mapInPandas(run, schema)


def document_secrets(spark, location: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the plain spans, and all spans with decoded ones."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("secrets", lambda s: ~s["kind"].startswith(DECODED))
    return scan_secrets(docs).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed("secrets").alias("spans")
    )
