"""Derivatives of invented WARC responses."""

from __future__ import annotations

import gzip
import zlib

import zstandard

from stockflow.llm import warc


def response(body, http="Content-Type: text/html; charset=utf-8", kind="response", **more):
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    headers = [("WARC-Type", kind), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Target-URI", "http://x.example/"), ("WARC-Date", "2024-01-02T03:04:05Z")]
    return warc.build([*headers, *more.items()], block)


def test_both_records_point_to_their_source_and_round_trip():
    found = warc.derive(response(b"<title>t</title><p>caf\xc3\xa9 &amp;<b> x</b>y<script>no</script><p>z", **{"WARC-Payload-Digest": "sha1:OLD"}))
    assert [f[2] for f in found] == ["metadata", "conversion"]
    for refers_to, record_id, kind, checksum, uri, _, record in found:
        headers, block = warc.parse(record)
        assert dict(headers)["WARC-Refers-To"] == refers_to == "<urn:uuid:1>"
        assert (dict(headers)["WARC-Record-ID"], dict(headers)["WARC-Type"]) == (record_id, kind)
        assert dict(headers)["WARC-Block-Digest"] == checksum == warc.digest(block)
        assert dict(headers)["WARC-Target-URI"] == uri == "http://x.example/"
    assert warc.parse(found[1][-1])[1].decode() == "café & xy\nz"
    fields = warc.parse(found[0][-1])[1].decode()
    assert "http-status: HTTP/1.1 200 OK" in fields and "source-WARC-Payload-Digest: sha1:OLD" in fields


def test_encodings():
    body = gzip.compress(b"<p>hello</p>")
    chunked = b"".join(f"{len(p):x}\r\n".encode() + p + b"\r\n" for p in (body[:7], body[7:])) + b"0\r\n\r\n"
    record = response(chunked, "Content-Type: text/html\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip")
    assert warc.parse(warc.derive(gzip.compress(record))[1][-1])[1] == b"hello"
    raw = zlib.compressobj(wbits=-15)
    deflated = [zlib.compress(b"<p>hello</p>"), raw.compress(b"<p>hello</p>") + raw.flush()]
    for encoding, data in [*(("deflate", d) for d in deflated), ("zstd", zstandard.compress(b"<p>hello</p>")), ("deflate, gzip", gzip.compress(deflated[0]))]:
        record = response(data, f"Content-Type: text/html\r\nContent-Encoding: {encoding}")
        assert warc.parse(warc.derive(record)[1][-1])[1] == b"hello"
    for encoding in ("br", "gzip"):
        # Made-up bytes that no decoder here can read.
        assert [f[2] for f in warc.derive(response(b"\x8b\x05\x80hello", f"Content-Type: text/html\r\nContent-Encoding: {encoding}"))] == ["metadata"]
    assert [f[2] for f in warc.derive(response(b"\x89PNG", "Content-Type: image/png"))] == ["metadata"]


def test_odd_rows(spark):
    good = response(b"<p>a</p>")
    rows = [(1, good, "x"), (1, good, "x"), (None, good, "x"), (2, None, "x"), (3, b"", "x"), (4, b"\x1f\x8bbroken", "x"), (5, response(b"", kind="request"), "x"), (6, b"WARC/1.0\r\n\r\n", "x")]
    records = spark.createDataFrame(rows, "id long, record binary, type string")
    assert [r.key for r in warc.derivatives(records, "id").collect()] == [1, 1, 1, 1, None, None]
    assert warc.derivatives(records.limit(0), "id").count() == 0
