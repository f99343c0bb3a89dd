"""Packing token sequences into as few fixed-length training sequences as possible.

Minimum bin slack: each bin starts with the longest piece left, and a
subset-sum search over the lengths still available finds the combination that
fills it best; that combination is then removed.  Pieces of one length are
interchangeable, so the search runs on counts per length and a combination is
taken as often as the counts allow.  The plan therefore has a bounded size (it
depends on the capacity, not on the corpus) and Spark applies it to all pieces
in parallel.

Defined cases: a null text counts as empty; an empty text is one piece holding
only the end token; repeated rows are packed separately; all columns of the pieces
stay, but their names must not begin with ``_packing``; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from stockflow.llm.batches import bound_batches
from stockflow.llm.byte_tokens import encoder, vocabulary_path
from stockflow.runtime import job_dir
from stockflow.sources.tables import read_table

CAPACITY = 2048
END_TOKEN = 0
_ROWS = 2000


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full ones, but for the first."""
    first = n_tokens % capacity or capacity
    return [(0, min(first, n_tokens)), *((s, capacity) for s in range(first, n_tokens, capacity))]


#: Partition of a piece, and its number among that partition's pieces of its length.
_NUMBERS = ["_packing_part", "_packing_place"]


def _places(lengths: list[int], part: int, seen: dict[int, int]) -> list[pa.Array]:
    """The _NUMBERS of the next pieces of a partition; ``seen`` counts its pieces by length."""
    place = []
    for n in lengths:
        place.append(seen[n])
        seen[n] += 1
    return [pa.array([part] * len(place), pa.int64()), pa.array(place, pa.int64())]


def tokenise(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pieces of each document: key, piece (from 0), start, length and ids (little-endian 32-bit integers).

    They come numbered for :func:`pack`, which spares a second pass through Python.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(vocabulary).encode_ordinary, TaskContext.get().partitionId(), defaultdict(int)
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                row, piece, start, length, ids = [], [], [], [], []
                for i, text in enumerate(batch.column(1)):
                    tokens = np.array([*encode(text.as_py() or ""), END_TOKEN], "<u4")
                    for k, (s, n) in enumerate(cut(len(tokens), capacity)):
                        row.append(i)
                        piece.append(k)
                        start.append(s)
                        length.append(n)
                        ids.append(tokens[s : s + n].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()), *_places(length, part, seen)],
                    names=["key", "piece", "start", "length", "ids", *_NUMBERS],
                )

    rows = docs.select(F.col(id_column).alias("key"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, piece int, start bigint, length bigint, ids binary, {', '.join(f'{n} bigint' for n in _NUMBERS)}")


def fullest(available: dict[int, int], space: int) -> dict[int, int]:
    """The combination of available lengths (with their counts) whose sum comes closest to ``space`` from below."""
    reachable, everything, layers = 1, (1 << (space + 1)) - 1, []
    for length in sorted((x for x in available if x <= space), reverse=True):
        left, take = min(available[length], space // length), 1
        while left and not reachable >> space:
            take = min(take, left)
            layers.append((length, take, reachable))
            reachable |= (reachable << length * take) & everything
            left -= take
            take *= 2
        if reachable >> space:
            break
    total, chosen = reachable.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(layers):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return dict(chosen)


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, in the order they are numbered.

    One row per combination and length: length, number of the first piece,
    pieces per sequence, first sequence, offset in the sequence.
    """
    left, rows, used, sequence = dict(counts), [], defaultdict(int), 0
    while left:
        longest = max(left)
        rest = {k: v - (k == longest) for k, v in left.items()}
        chosen = defaultdict(int, fullest({k: v for k, v in rest.items() if v}, capacity - longest))
        chosen[longest] += 1
        times = min(left[k] // n for k, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            rows.append((length, used[length], n, sequence, offset))
            offset += length * n
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _with(schema: StructType, **more: DataType) -> StructType:
    return StructType([*schema.fields, *(StructField(name, kind) for name, kind in more.items())])


def _numbered(pieces: DataFrame) -> DataFrame:
    """The pieces with their _NUMBERS."""
    at = pieces.columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            numbers = _places(batch.column(at).to_pylist(), part, seen)
            yield pa.RecordBatch.from_arrays([*batch.columns, *numbers], names=[*batch.schema.names, *_NUMBERS])

    return pieces.mapInArrow(run, _with(pieces.schema, **dict.fromkeys(_NUMBERS, LongType())))


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) with their sequence_id and offset."""
    folder = job_dir(spark, "packing", fresh=True)
    numbered = pieces if set(_NUMBERS) <= set(pieces.columns) else _numbered(pieces)
    numbered.write.parquet(f"{folder}/pieces")
    stored = spark.read.parquet(f"{folder}/pieces")
    parts = stored.groupBy("_packing_part", "length").agg((F.max("_packing_place") + 1).alias("n"))
    earlier = Window.partitionBy("length").orderBy("_packing_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("_packing_part", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_packing_before"))
    # Stored, so that Spark knows its size: while it is small, the token ids need not move to meet it.
    before.write.parquet(f"{folder}/before")
    before = spark.read.parquet(f"{folder}/before")
    counts = {r.length: r.n for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most one row per length
    steps = plan(counts, capacity)
    keys = (steps[:, 0] << 48) + steps[:, 1]
    names = [name for name in pieces.columns if name not in _NUMBERS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(names.index("length")).to_numpy()
            number = batch.column(len(names)).to_numpy()
            _, first, each, sequence, offset = steps[np.searchsorted(keys, (length << 48) + number, "right") - 1].T
            turn = number - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + turn // each), pa.array(offset + turn % each * length)],
                names=[*names, "sequence_id", "offset"],
            )

    number = (F.col("_packing_before") + F.col("_packing_place")).alias("_packing_number")
    placed = stored.join(before.drop("n"), ["_packing_part", "length"]).select(*names, number)
    schema = _with(stored.select(names).schema, sequence_id=LongType(), offset=LongType())
    return placed.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document of the table set stands in the packed sequences, with a checksum of its token ids."""
    bound_batches(spark)
    packed = pack_texts(spark, read_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def pack_texts(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The token ids of each piece of each document, with its place in the packed sequences."""
    pieces = tokenise(docs, vocabulary or vocabulary_path("byte_bpe_50k.tiktoken"))
    return pack(spark, pieces.withColumnRenamed("key", "doc_id"))
