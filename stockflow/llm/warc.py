"""Derivatives of web archives: metadata and plain-text records for every response.

Every WARC response becomes two records that point back to it:

* ``metadata`` (application/warc-fields): the response's HTTP status and headers,
  its WARC headers and its digests;
* ``conversion`` (text/plain): the visible text of its payload.

Both keep the target URI, date and address of their source, name it in
WARC-Refers-To, and get identifiers derived from its identifier, so that a
repeated run writes the same records.  The ``record`` column holds complete
records; one after another they form a WARC file.

Defined cases: a record may be gzip-compressed; a null, malformed or non-response
record has no derivatives; an empty payload gives an empty conversion; a payload
that is neither text nor HTML, or whose encoding is unknown or broken, gives a
metadata record only; bytes that do not fit the character set are replaced; repeated
rows give equal records; other columns are ignored; an empty table gives an empty
result.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1
from html import unescape

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NAMES = uuid.UUID("3f6f1c1e-7b1e-4c55-9c0b-5c2f0e9f3a10")
_KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address")
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|template|noscript|textarea)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

Headers = list[tuple[str, str]]


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1(data, usedforsecurity=False).digest()).decode()


def _head(data: bytes) -> tuple[str, Headers, bytes]:
    """First line, header fields and body; continued lines are joined."""
    head, _, body = data.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    fields = [line.partition(":") for line in lines]
    return first, [(name.strip(), value.strip()) for name, colon, value in fields if colon], body


def _get(headers: Headers, name: str) -> str | None:
    return next((v for n, v in headers if n.lower() == name.lower()), None)


def parse(record: bytes) -> tuple[Headers, bytes] | None:
    """Headers and block of one WARC record, or None if it is none."""
    try:
        if record[:2] == b"\x1f\x8b":
            record = gzip.decompress(record)
        version, headers, block = _head(record)
        return (headers, block[: int(_get(headers, "Content-Length"))]) if version.startswith("WARC/") else None
    except (OSError, EOFError, ValueError, TypeError, zlib.error):
        return None


def build(headers: Headers, block: bytes) -> bytes:
    """One complete WARC record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in [*headers, ("Content-Length", str(len(block)))])
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _inflate(data: bytes) -> bytes:
    """Data in ``deflate`` encoding, which some servers send without its header."""
    try:
        return zlib.decompress(data)
    except zlib.error:
        return zlib.decompress(data, -zlib.MAX_WBITS)


_DECODERS = {
    "gzip": gzip.decompress,
    "x-gzip": gzip.decompress,
    "deflate": _inflate,
    "zstd": lambda data: zstandard.ZstdDecompressor().decompressobj().decompress(data),
    "identity": bytes,
    "": bytes,
}


def _entity(headers: Headers, body: bytes) -> bytes | None:
    """The HTTP body without transfer and content encoding, or None if it cannot be decoded."""
    plain = body
    try:
        if "chunked" in (_get(headers, "Transfer-Encoding") or "").lower():
            parts, rest = [], body
            while rest:
                size, _, rest = rest.partition(b"\r\n")
                n = int(size.split(b";")[0], 16)
                if not n:
                    break
                parts.append(rest[:n])
                rest = rest[n + 2 :]
            plain = b"".join(parts)
        for encoding in reversed((_get(headers, "Content-Encoding") or "").lower().split(",")):
            plain = _DECODERS[encoding.strip()](plain) if plain else plain
        return plain
    except (KeyError, OSError, EOFError, ValueError, zlib.error, zstandard.ZstdError):
        return None


def plain_text(html: str) -> str:
    """The visible text, one line per block."""
    text = unescape(_TAG.sub("", _BREAK.sub("\0", " ".join(_HIDDEN.sub("", html).split()))))
    return "\n".join(line for part in text.split("\0") if (line := " ".join(part.split())))


def derive(record: bytes) -> list[tuple[str, str, str, str, str | None, str | None, bytes]]:
    """The derivatives of one record: refers_to, record_id, type, block digest, uri, date and the whole record."""
    parsed = parse(record)
    if not parsed or (_get(parsed[0], "WARC-Type") or "").lower() != "response":
        return []
    source, block = parsed
    refers_to = _get(source, "WARC-Record-ID") or f"<urn:uuid:{uuid.uuid5(_NAMES, digest(record))}>"
    status, http, body = _head(block)
    fields = [("http-status", status), *((f"http-{n}", v) for n, v in http), *((f"source-{n}", v) for n, v in source)]
    if not _get(source, "WARC-Payload-Digest"):
        fields.append(("source-WARC-Payload-Digest", digest(body)))
    made = [("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in fields).encode())]
    kind = (_get(http, "Content-Type") or "text/html").lower()
    if (kind.startswith("text/") or "html" in kind) and (entity := _entity(http, body)) is not None:
        charset = _CHARSET.search(kind)
        try:
            text = entity.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            text = entity.decode("utf-8", "replace")
        made.append(("conversion", "text/plain; charset=utf-8", (plain_text(text) if "html" in kind else text).encode("utf-8", "replace")))
    kept = [(n, v) for n in _KEPT if (v := _get(source, n)) is not None]
    out = []
    for what, content_type, content in made:
        record_id, checksum = f"<urn:uuid:{uuid.uuid5(_NAMES, f'{refers_to} {what}')}>", digest(content)
        headers = [("WARC-Type", what), ("WARC-Record-ID", record_id), ("WARC-Refers-To", refers_to), *kept, ("WARC-Block-Digest", checksum), ("Content-Type", content_type)]
        out.append((refers_to, record_id, what, checksum, _get(source, "WARC-Target-URI"), _get(source, "WARC-Date"), build(headers, content)))
    return out


_COLUMNS = ["refers_to", "record_id", "type", "block_digest", "target_uri", "date"]


def derivatives(records: DataFrame, id_column: str, record_column: str = "record") -> DataFrame:
    """The metadata and conversion records of all responses in ``records``, with the row's ``key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *made) for i, record in enumerate(batch.column(1)) if record.is_valid for made in derive(record.as_py())]
            row, *columns, data = zip(*found, strict=True) if found else [[] for _ in range(len(_COLUMNS) + 2)]
            arrays = [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(c, pa.string()) for c in columns), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["key", *_COLUMNS, "record"])

    kind = records.schema[id_column].dataType.simpleString()
    rows = records.select(F.col(id_column).alias("key"), F.col(record_column).alias("record"))
    return rows.mapInArrow(run, f"key {kind}, {', '.join(f'{c} string' for c in _COLUMNS)}, record binary")
