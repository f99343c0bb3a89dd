"""Byte-level BPE encoding and decoding of whole texts.

The pieces that the split pattern cuts from a batch of texts are encoded
together, each distinct piece once.  Their bytes form linked lists of tokens.
Every neighbouring pair that can merge waits in the bucket of its merge rank; a
hierarchical bitmap over the ranks finds the first non-empty bucket, all its
pairs merge, and the new pairs enter their buckets.  Entries whose pair has
changed since are skipped.  A very long piece costs no more per byte than a
short one.

Defined cases: a null text counts as empty, and an empty text has no tokens.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.batches import bound_batches
from stockflow.llm.byte_tokens import SPLIT, ranks, vocabulary_path
from stockflow.sources.tables import read_table

_NONE = np.int32(0x7FFFFFFF)
_NO_TOKEN = 0xFFFFF
_BATCH_CHARS = 8 << 20

_SPLIT = regex.compile(SPLIT)
# The pattern cuts before every space that follows a visible character, so texts
# can be cut there first and the units, most of them repeated, looked up.  A space
# between other white space belongs to a longer run.
_RUN = re.compile(r" (?:(?<=\s.)|(?<=\A.))(?:\s|\Z)")
_CUT = re.compile(r"(?<=\S)(?= )")


def units(text: str) -> list[str]:
    """The text cut before spaces that follow a visible character; all but the first unit without that space."""
    if _RUN.search(text):
        first, *rest = _CUT.split(text)
        return [first, *(unit[1:] for unit in rest)]
    return text.split(" ")


class RankQueue:
    """Positions in one bucket per rank, and a three-level bitmap of the buckets in use."""

    def __init__(self):
        self._buckets = defaultdict(list)
        self._low, self._middle, self._high = defaultdict(int), defaultdict(int), 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        self._buckets[rank].append(positions)
        self._low[rank >> 6] |= 1 << (rank & 63)
        self._middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._high |= 1 << (rank >> 12)

    def push_all(self, rank: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(rank, kind="stable")
        rank, positions = rank[order], positions[order]
        cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for r, a, b in zip(rank[starts].tolist(), starts, [*starts[1:], len(rank)], strict=True):
            self.push(r, positions[a:b])

    def pop(self) -> tuple[int, list[np.ndarray]] | None:
        """The lowest rank in use and its positions."""
        if not self._high:
            return None
        top = (self._high & -self._high).bit_length() - 1
        middle = self._middle[top]
        word = top << 6 | (middle & -middle).bit_length() - 1
        low = self._low[word]
        rank = word << 6 | (low & -low).bit_length() - 1
        self._low[word] = low & (low - 1)
        if not self._low[word]:
            self._middle[top] = middle & (middle - 1)
            if not self._middle[top]:
                self._high &= self._high - 1
        return rank, self._buckets.pop(rank)


class Merges:
    """A vocabulary as a table from pairs of tokens to the token they make."""

    def __init__(self, path: str):
        self.ranks = ranks(path)
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        codes, made = [], []
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    codes.append(left << 20 | right)
                    made.append(rank)
        order = np.argsort(codes)
        self._codes = np.append(np.array(codes, np.int64)[order], np.iinfo(np.int64).max)
        self._made = np.append(np.array(made, np.int32)[order], _NONE)
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        code = left.astype(np.int64) << 20 | right
        at = np.searchsorted(self._codes, code)
        return np.where(self._codes[at] == code, self._made[at], _NONE)

    def encode_one(self, piece: bytes) -> list[int]:
        """One piece, merging a single pair at a time."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, _NONE), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == _NONE:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and where each piece's begin (with the end)."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths)
        n = int(ends[-1]) if len(ends) else 0
        # Position n stands for "no neighbour".
        token = np.append(self._bytes[np.frombuffer(b"".join(pieces), np.uint8)], np.int32(_NO_TOKEN))
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        filled = lengths > 0
        after[n] = n
        after[ends[filled] - 1], before[(ends - lengths)[filled]] = n, n
        rank = np.append(self.pair_ranks(token[:n], token[after[:n]]), _NONE)
        alive, tangled = np.ones(n, bool), []
        queue = RankQueue()
        waiting = np.flatnonzero(rank != _NONE)
        if len(waiting):
            queue.push_all(rank[waiting], waiting)
        while popped := queue.pop():
            made, groups = popped
            at = groups[0] if len(groups) == 1 else np.unique(np.concatenate(groups))
            at = at[rank[at] == made]
            if not len(at):
                continue
            second = after[at]
            if (rank[second] == made).any():
                at = self._apart(np.unique(at), after)
                second = after[at]
            third = after[second]
            token[at], after[at], before[third] = made, third, at
            alive[second], rank[second] = False, _NONE
            touched = np.concatenate([before[at], at])
            fresh = self.pair_ranks(token[touched], token[after[touched]])
            rank[touched] = fresh
            rank[n], before[n], after[n] = _NONE, n, n
            able = (fresh != _NONE) & (touched < n)
            if able.any():
                fresh, touched = fresh[able], touched[able]
                if fresh.min() < made:
                    tangled.append(touched[fresh < made])
                queue.push_all(fresh, touched)
        starts = np.concatenate([[0], np.cumsum(alive)])[np.concatenate([[0], ends]).astype(np.int64)]
        ids = token[:n][alive]
        if tangled:
            # A merge gave a pair of lower rank: there the order within a piece matters.
            ids, starts = self._again(pieces, np.unique(np.searchsorted(ends, np.concatenate(tangled), "right")), ids, starts)
        return ids, starts

    @staticmethod
    def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of pairs that share a token, the first, the third and so on."""
        chosen, taken = [], -1
        for first, second in zip(at.tolist(), after[at].tolist(), strict=True):
            if first != taken:
                chosen.append(first)
                taken = second
        return np.array(chosen)

    def _again(self, pieces: list[bytes], which: np.ndarray, ids: np.ndarray, starts: np.ndarray):
        parts = np.split(ids, starts[1:-1])
        for i in which.tolist():
            parts[i] = np.array(self.encode_one(pieces[i]), np.int32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def encode_texts(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        cut = [units(t) for t in texts]
        firsts = [c[0] for c in cut]
        distinct = dict.fromkeys(chain.from_iterable(islice(c, 1, None) for c in cut))
        pieces, bounds = [], [0]
        for unit in chain(firsts, (" " + word for word in distinct)):
            # Letters with at most one space before them are one piece; most units are.
            if unit[1:].isalpha() and (unit[0] == " " or unit[0].isalpha()):
                pieces.append(unit)
            else:
                pieces += _SPLIT.findall(unit)
            bounds.append(len(pieces))
        ids, starts = self.encode([p.encode("utf-8", "replace") for p in pieces])
        at = (4 * starts[bounds]).tolist()
        data = ids.astype("<u4").tobytes()
        found = [data[a:b] for a, b in pairwise(at)]
        table = dict(zip(distinct, found[len(texts) :], strict=True))
        for first, words in zip(found, cut, strict=False):
            yield first + b"".join(map(table.__getitem__, islice(words, 1, None)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def merges(vocabulary: str) -> Merges:
    """The merge table of a vocabulary; one per process."""
    return Merges(vocabulary)


def encode_texts(texts: list[str], vocabulary: str) -> Iterator[bytes]:
    """Token ids of each text as little-endian 32-bit integers."""
    known, at = merges(vocabulary), 0
    while at < len(texts):
        to, size = at, 0
        while to < len(texts) and (to == at or size + len(texts[to]) <= _BATCH_CHARS):
            size += len(texts[to])
            to += 1
        yield from known.encode_texts(texts[at:to])
        at = to


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The batches in groups of about _BATCH_CHARS bytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= _BATCH_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``key`` (the id), ``ids`` (little-endian 32-bit integers) and ``decoded`` (the bytes they stand for) of each row.

    What is not selected from the result costs little; encoding and decoding
    share one pass, so that texts travel to Python once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words repeat between batches, so several are encoded together.
        for held in _gathered(batches):
            ids = encode_texts([t or "" for batch in held for t in batch.column(1).to_pylist()], vocabulary)
            for batch in held:
                found = list(islice(ids, len(batch)))
                decoded = pa.array([merges(vocabulary).decode(x) for x in found], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), decoded], names=["key", "ids", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("key"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, ids binary, decoded binary")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text they decode to."""
    bound_batches(spark)
    vocabulary = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), vocabulary)
    return encoded.select(
        F.col("key").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
