"""Vectorised cutting and hashing of words and lines in Arrow text columns.

Texts are handled as one buffer of UTF-8 bytes with document offsets, so that a
batch of documents costs a fixed number of numpy calls.  All separators used
here are ASCII, so cutting bytes and cutting characters give the same pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = bytes([0x20, *range(0x09, 0x0E)])
CHUNK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_KEYS = np.random.default_rng(20250301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers)), _MULTIPLIER, np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


def byte_set(chars: bytes) -> np.ndarray:
    """Lookup table: True for the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_WHITE_SET = byte_set(WHITE)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_KEYS = _BYTE_KEYS[_LOWER]


@dataclass
class Spans:
    """Pieces of a chunk's documents: byte range and document index of each, in text order."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray


@dataclass
class Chunk:
    """Whole documents as one byte buffer; document i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each document."""
        total = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def cut(self, separator: np.ndarray) -> Spans:
        """Maximal runs of bytes outside ``separator`` (a table from ``byte_set``)."""
        inside = np.zeros(len(self.data) + 2, np.int8)
        inside[1:-1] = ~separator[self.data]
        edge = np.diff(inside)
        start, end = edge[:-1] == 1, edge[1:] == -1
        # Neighbouring documents touch in the buffer: a piece also ends where its document does.
        bounds = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        start[bounds] |= inside[1 + bounds] == 1
        end[bounds - 1] |= inside[bounds] == 1
        starts = np.flatnonzero(start)
        return Spans(starts, np.flatnonzero(end) + 1, np.searchsorted(self.offsets, starts, "right") - 1)

    def words(self, separator: np.ndarray = _WHITE_SET) -> Spans:
        return self.cut(separator)

    def hashes(self, spans: Spans, lower: bool = False) -> np.ndarray:
        """64-bit hash of each span's bytes, equal for equal bytes; ``lower`` folds A-Z."""
        length = spans.end - spans.start
        if not len(length):
            return np.zeros(0, np.uint64)
        first = np.zeros(len(length), np.int64)
        np.cumsum(length[:-1], out=first[1:])
        place = np.arange(length.sum()) - np.repeat(first, length)
        byte = self.data[place + np.repeat(spans.start, length)]
        terms = (_LOWER_KEYS if lower else _BYTE_KEYS)[byte] * _power_table(int(length.max()))[place]
        return mix(np.add.reduceat(terms, first) + length.astype(np.uint64))


def chunks(texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """A text column as chunks of whole documents of about ``size`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield Chunk(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def windows(hashes: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words within one document, and the index of its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(hashes) - n + 1
    out = np.zeros(last, np.uint64)
    for k in range(n):
        out = out * _MULTIPLIER + hashes[k : k + last]
    first = np.flatnonzero(doc[:last] == doc[n - 1 :])
    return mix(out[first]), first


def repeated(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share their key with another entry of the same document, and which with an earlier one."""
    mixed = keys ^ mix(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return shared, later
