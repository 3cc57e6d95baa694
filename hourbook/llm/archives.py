"""Write web pages to WARC archives and read archives back.

Each record is a gzip member of its own, so a reader needs no more than one record in memory and any
WARC tool can read the files. A payload that many pages share is stored once; the others refer to it
with revisit records.

Tasks write and read archives through ``pyarrow.fs``, so the folder may be on any storage it knows (``file``, ``hdfs``,
``s3``, ``gs``). A task writes under a name of its own and reports it when the file is complete. Only reported files are
read, so retried or duplicated tasks do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.batches import filled
from hourbook.session import materialize, scratch_path

#: Payloads below this many bytes are always stored in full.
LEAST_SHARED = 100
#: An archive is closed once it has this many compressed bytes.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
_OWN = "<urn:record:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PROTOCOL = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD = "record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def _uri(record_id) -> str:
    return f"{_OWN}{quote(str(record_id), safe='')}>"


def _id(uri: str | None) -> str | None:
    """The id behind a record's URI. Other writers' URIs stay as they are, without their angle brackets."""
    if not uri:
        return None
    return unquote(uri[len(_OWN) : -1]) if uri.startswith(_OWN) else uri.strip("<>")


def encode_record(record_id, target: str | None, payload: bytes, digest: str, refers_to=None) -> bytes:
    """One record as a gzip member; a revisit (``refers_to`` given) leaves its payload out."""
    revisit = refers_to is not None
    block = _PROTOCOL % len(payload) + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _uri("" if record_id is None else record_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if target is None else quote(target, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Refers-To": _uri(refers_to) if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("ascii")) + packer.compress(block + b"\r\n\r\n") + packer.flush()


def read_members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a file, one after the other, without reading ahead of the member."""
    unpacker, parts = zlib.decompressobj(31), []
    data = stream.read(READ_BYTES)
    while data:
        parts.append(unpacker.decompress(data))
        if unpacker.eof:
            yield b"".join(parts)
            data = unpacker.unused_data
            unpacker, parts = zlib.decompressobj(31), []
            data = data or stream.read(READ_BYTES)
        else:
            data = stream.read(READ_BYTES)
    if any(parts):
        raise ValueError("archive ends within a record")


def agrees(digest: str | None, data: bytes) -> bool:
    """Whether ``data`` has the stated digest, such as ``sha1:`` in base 32 or ``sha256:`` in hex. What can't be checked agrees."""
    algorithm, _, value = (digest or "").strip().partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(algorithm, data)
    return value.lower() == found.hexdigest() or value.upper().rstrip("=") == base64.b32encode(found.digest()).decode().rstrip("=")


def _fields(lines: list[str]) -> dict[str, str]:
    """Header fields by lower-case name. A line that begins with white space goes on with the field before it."""
    fields, name = {}, ""
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def decode_record(member: bytes) -> tuple[dict[str, str], bytes, int]:
    """Header fields by lower-case name, payload and full payload length of one record of any type and writer.

    The record must have the length that it states, and the digests where it states any. The payload of an HTTP message is its body, that of
    other records their whole block. A revisit leaves its payload out and gives the length that its HTTP header states, or 0.
    """
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    fields = _fields(lines)
    name = fields.get("warc-record-id")
    length = int(fields.get("content-length", -1))
    block = rest[: max(length, 0)]
    if len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {name} does not have the length that it states")
    if not agrees(fields.get("warc-block-digest"), block):
        raise ValueError(f"record {name} does not match its digest")
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return fields, block, len(block)
    protocol, _, payload = block.partition(b"\r\n\r\n")
    sent = _fields(protocol.decode("latin-1").split("\r\n")[1:])
    if fields.get("warc-type") == "revisit":
        stated = sent.get("content-length", "")
        return fields, payload, int(stated) if stated.isdecimal() else 0
    # A body sent in pieces is stored with their lengths, and writers differ in whether the digest covers these.
    if "transfer-encoding" not in sent and not agrees(fields.get("warc-payload-digest"), payload):
        raise ValueError(f"payload of record {name} does not match its digest")
    return fields, payload, len(payload)


def _row(fields: dict[str, str], payload: bytes, length: int) -> tuple:
    name, target, digest = (fields.get(key) for key in ("warc-record-id", "warc-target-uri", "warc-payload-digest"))
    if target is not None:
        target = unquote(target) if (name or "").startswith(_OWN) else target.strip("<>")
    kind = fields.get("warc-type")
    digest = (digest or "").removeprefix("sha256:") or None if kind == "revisit" else hashlib.sha256(payload).hexdigest()
    return _id(name) or None, target, kind, _id(fields.get("warc-refers-to")), length, digest


def write_archives(pages: DataFrame, folder: str, record_id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write every row as a record below ``folder``; return ``(path, records)`` of the archives.

    Of rows with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the smallest id is a response and the
    others refer to it. Rows that share that id are all responses. A null payload is an empty one, a null url is left out,
    and a null id is written as an empty one. Other columns are ignored. An empty table gives no archives.
    """
    rows = pages.select(
        F.col(record_id).alias("id"), F.col(url).alias("url"), F.encode(F.coalesce(payload, F.lit("")), "utf-8").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    planned = rows.join(shared, "digest", "left").withColumn("refers_to", F.expr("case when not (id <=> first) then first end"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        storage.create_dir(root, recursive=True)
        out, path, size, records = None, "", 0, 0
        for batch in filled(batches):
            for key, target, content, digest, first in zip(
                batch["id"], batch["url"], batch["payload"], batch["digest"], batch["refers_to"], strict=True
            ):
                if out is None:
                    path, size, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = storage.open_output_stream(path, compression=None)
                data = encode_record(key, target, bytes(content), digest, first)
                out.write(data)
                size, records = size + len(data), records + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [records]})

    texts = planned.select(F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
    return materialize(texts.mapInPandas(run, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """A row per record of the archives in ``archives(path)``, with digests and lengths checked.

    Archives of other writers are read too, with all their record types. ``payload_bytes`` and ``payload_digest`` (SHA-256) are those of the
    full payload, for revisits as far as these state them. ``with_payload`` adds what the record itself holds. A damaged archive
    raises an error instead of losing records.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage = fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()
        for batch in filled(batches):
            for path in batch["path"]:
                with storage.open_input_stream(path, compression=None) as stream:
                    rows, size = [], 0
                    for member in read_members(stream):
                        fields, payload, length = decode_record(member)
                        rows.append((*_row(fields, payload, length), *([payload] if with_payload else [])))
                        size += len(payload) * with_payload
                        if len(rows) >= 10_000 or size > 16 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=names)

    schema = _RECORD + (", payload binary" if with_payload else "")
    names = [field.split()[0] for field in schema.split(", ")]
    files = max(1, archives.count())
    return archives.select("path").repartitionByRange(min(files, 10_000), "path").mapInPandas(run, schema)


def archived_pages(spark, location: str) -> DataFrame:
    """Archive every page and read the archives back: payload size and digest, record type and the record referred to."""
    folder = scratch_path(spark, "archives")
    pages = spark.read.parquet(f"{location}/pages.parquet")
    records = read_archives(write_archives(pages, folder), folder)
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), F.col("target_uri").alias("url"),
    )
