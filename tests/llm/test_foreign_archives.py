"""Archives as other programs write them. All records are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from hourbook.llm import archives
from hourbook.session import scratch_path

PAGE = b"<p>made up</p>"
SHA1 = "sha1:" + base64.b32encode(hashlib.sha1(PAGE).digest()).decode()
HTTP = b"HTTP/1.1 200 OK\r\ncontent-length: 14\r\n\r\n"


def _record(block: bytes, **fields: str) -> bytes:
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in {**fields, "Content_Length": str(len(block))}.items()]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_all_record_types_and_digest_forms_are_read(spark):
    http = "application/http; msgtype=response"
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n0\r\n\r\n"
    records = [
        _record(b"software: made up\r\n", WARC_Type="warcinfo", WARC_Record_ID="<urn:uuid:1>", Content_Type="application/warc-fields"),
        _record(b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", WARC_Type="request", WARC_Record_ID="<urn:uuid:2>", Content_Type="application/http"),
        _record(HTTP + PAGE, warc_type="response", warc_record_id="<urn:uuid:3>", warc_target_uri="<http://a/%20b>", content_type=http, warc_payload_digest=SHA1),
        _record(HTTP + PAGE, WARC_Type="response", WARC_Record_ID="<urn:uuid:4>", Content_Type=http),
        _record(chunked, WARC_Type="response", WARC_Record_ID="<urn:uuid:5>", Content_Type=http, WARC_Payload_Digest=SHA1),
        _record(HTTP, WARC_Type="revisit", WARC_Record_ID="<urn:uuid:6>", Content_Type=http, WARC_Refers_To="<urn:uuid:3>", WARC_Payload_Digest=SHA1),
        _record(b"", WARC_Type="metadata", WARC_Record_ID="<urn:uuid:7>"),
    ]
    folder = scratch_path(spark, "foreign-archives")
    path = f"{folder}/made-up.warc.gz"
    spark.range(1).write.parquet(folder)
    with open(path.removeprefix("file:"), "wb") as out:
        out.write(b"".join(gzip.compress(record) for record in records))
    found = archives.read_archives(spark.createDataFrame([(path.removeprefix("file:"),)], "path string"), folder)
    rows = {row.record_id: row for row in found.collect()}
    assert [rows[f"urn:uuid:{i}"].record_type for i in range(1, 8)] == [
        "warcinfo", "request", "response", "response", "response", "revisit", "metadata"]
    page, again = rows["urn:uuid:3"], rows["urn:uuid:6"]
    assert (page.target_uri, page.payload_bytes, page.payload_digest) == ("http://a/%20b", 14, hashlib.sha256(PAGE).hexdigest())
    assert (again.refers_to, again.payload_bytes, again.payload_digest) == ("urn:uuid:3", 14, SHA1)


def test_a_wrong_digest_is_an_error():
    fields = {"WARC_Type": "response", "WARC_Record_ID": "<urn:uuid:3>", "Content_Type": "application/http"}
    with pytest.raises(ValueError):
        archives.decode_record(_record(HTTP + PAGE + b"!", **fields, WARC_Payload_Digest=SHA1))
    with pytest.raises(ValueError):
        archives.decode_record(_record(HTTP + PAGE, **fields, WARC_Block_Digest=SHA1))
