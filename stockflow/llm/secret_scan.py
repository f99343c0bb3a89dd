"""Secrets in texts: credentials by their form, and random strings by their entropy.

Two kinds of evidence are reported side by side:

* known forms -- a secret's name followed by its value (``assign``), cloud access
  keys (``access``) and long hexadecimal numbers (``hex``);
* random strings (``entropy``) -- every unbroken string of a character class is
  read through a sliding window.  The window keeps a count of each character; one
  character enters and one leaves at each step, so the Shannon entropy of every
  window costs two updates.  Windows that reach the class's number of bits are
  joined.  Words, slugs and decimal numbers stay below it.

Strings on the allow list are no random strings: checksums and embedded files,
told by what stands before them, and placeholders, told by what they contain.
The allow list never suppresses a known form.

Defined cases: a null text counts as empty and has no spans; repeated rows and
null ids are scanned like any other row; only one text is decoded at a time, and
the time is linear in its length; the result has its own column names, so others
in the input cannot clash; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.batches import bound_batches
from stockflow.sources.tables import read_table

#: Known forms in the order in which spans that start together are listed, and the length from which they count.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"(?P<value>AKIA[A-Z0-9]+)")
HEX = re.compile(r"(?P<value>[0-9a-f]+)")
FORMS = {"assign": (ASSIGN, 8), "access": (ACCESS, 16), "hex": (HEX, 32)}
KINDS = [*FORMS, "entropy"]


@dataclass(frozen=True)
class CharacterClass:
    """Characters that random strings of one kind consist of, and what makes a window of them random."""

    characters: str
    window: int
    bits: float


#: A window of random hexadecimal digits has about 3.7 bits a character, one of decimal digits at most 3.3;
#: a window of random base-64 characters has about 4.2, one of words, also joined by hyphens, at most 3.9.
CLASSES = (CharacterClass("0-9A-Fa-f", 32, 3.4), CharacterClass("0-9A-Za-z+/_-", 24, 4.0))

#: What names checksums and embedded files, before the string or as its first part.
ALLOWED_NAMES = r"\b(?:sha-?(?:1|224|256|384|512)|md5|checksum|digest|commit|base64)"
#: What placeholders and alphabets contain, in lower case.
ALLOWED_INSIDE = ("example", "placeholder", "abcdefgh", "0123456789", "qwertyuiop")

_UNIT = 1 << 32


def random_windows(string: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """Places of ``string`` covered by windows of at least ``bits`` Shannon entropy a character, joined where they touch."""
    # Entropy is log2(window) - sum(n * log2(n)) / window; whole numbers keep the running sum exact.
    cost = [0] + [round(n * math.log2(n) * _UNIT) for n in range(1, window + 1)]
    most = round(window * (math.log2(window) - bits) * _UNIT)
    counts: dict[str, int] = {}
    total, first, last = 0, -1, -1
    for i, character in enumerate(string):
        if i >= window:
            gone = string[i - window]
            n = counts[gone]
            counts[gone] = n - 1
            total -= cost[n] - cost[n - 1]
        n = counts.get(character, 0)
        counts[character] = n + 1
        total += cost[n + 1] - cost[n]
        if i >= window - 1 and total <= most:
            start = i - window + 1
            if first < 0:
                first = start
            elif start > last:
                yield first, last
                first = start
            last = i + 1
    if first >= 0:
        yield first, last


def known_forms(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every credential with a known form."""
    for kind, (pattern, least) in FORMS.items():
        for found in pattern.finditer(text):
            if found.end("value") - found.start("value") >= least:
                yield kind, found.start(), found.end()


_STRINGS = [(c, re.compile(f"[{c.characters}]{{{c.window},}}")) for c in CLASSES]
_BEFORE = re.compile(ALLOWED_NAMES + r"\W{0,3}$", re.IGNORECASE)
_FIRST = re.compile(ALLOWED_NAMES + r"[-_/]", re.IGNORECASE)


def allowed(text: str, start: int, end: int) -> bool:
    """Whether the string at this place is on the allow list."""
    if _BEFORE.search(text, max(0, start - 24), start) or _FIRST.match(text, start, end):
        return True
    string = text[start:end].lower()
    return any(part in string for part in ALLOWED_INSIDE)


def random_strings(text: str) -> list[tuple[int, int]]:
    """Start and end of the random strings of all character classes, joined where they overlap."""
    found = []
    for kind, strings in _STRINGS:
        for string in strings.finditer(text):
            start, end = string.span()
            places = list(random_windows(string[0], kind.window, kind.bits))
            if places and not allowed(text, start, end):
                found += [(start + a, start + b) for a, b in places]
    joined: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if joined and start < joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def find(text: str) -> list[tuple[str, int, int]]:
    """All spans of a text as (kind, start, end), by start and then by kind."""
    spans = [*known_forms(text), *(("entropy", a, b) for a, b in random_strings(text))]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """key and spans (kind, start, end, in characters) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], names=["key", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("key"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and random strings in every document."""
    bound_batches(spark)
    found = scan(read_table(spark, tables_dir, "documents"))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select(
        F.col("key").alias("doc_id"),
        *(of_kind(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
