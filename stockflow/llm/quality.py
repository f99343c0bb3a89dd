"""Document quality by weak supervision.

Several cheap rules look at each text and vote for good (1), against (-1) or
abstain (0).  Nobody labels documents: expectation-maximisation over the counts
of vote patterns estimates how reliable each rule is, and the posterior
probability of good quality decides instead of requiring every rule to pass.

The corpus is read once to count vote patterns (at most 3 ** rules of them,
whatever the corpus size) and once to decide.

Defined cases: a null text counts as empty and an empty text has no words, so
it fails the length rule of the base checks; repeated rows are decided alike;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.batches import bound_batches
from stockflow.llm.spans import Chunk, Spans, byte_set, chunks, repeated, windows
from stockflow.runtime import job_dir
from stockflow.sources.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VOTES = ["symbols", "symbol_words", "repetition", "stutter", "capitals", "exclamations", "short_words", "length"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = byte_set(b"#*$%&|<>")
_NEWLINE = byte_set(b"\n")
_UPPER = byte_set(bytes(range(65, 91)))
_LETTER = byte_set(bytes([*range(65, 91), *range(97, 123)]))
_EXCLAMATION = byte_set(b"!")


def _lines_repeated(chunk: Chunk, words: Spans) -> np.ndarray:
    lines = chunk.cut(_NEWLINE)
    before = np.searchsorted(words.start, lines.start)
    worded = np.searchsorted(words.start, lines.end) > before
    lines = Spans(lines.start[worded], lines.end[worded], lines.doc[worded])
    _, later = repeated(chunk.hashes(lines), lines.doc)
    return np.bincount(lines.doc[later], minlength=len(chunk))


def _against(value: np.ndarray, bad: float) -> np.ndarray:
    """A vote against from ``bad`` on, else none: lacking one fault does not make a text good."""
    return np.where(value >= bad, -1, 0).astype(np.int8)


def measure_chunk(chunk: Chunk) -> dict[str, np.ndarray]:
    """The measures and votes of each document of a chunk."""
    n = len(chunk)
    words = chunk.words()
    n_words = np.bincount(words.doc, minlength=n)
    lengths = np.zeros(len(chunk.data) + 1, np.int64)
    np.cumsum((chunk.data & 0xC0) != 0x80, out=lengths[1:])
    chars = lengths[words.end] - lengths[words.start]
    word_chars = np.bincount(words.doc, weights=chars, minlength=n).astype(np.int64)
    keyed = chunk.hashes(words)
    keys, first = windows(keyed, words.doc, 3)
    shared, _ = repeated(keys, words.doc[first])
    covered = np.zeros(len(words.doc), bool)
    for k in range(3):
        covered[first[shared] + k] = True
    n_repeat = np.bincount(words.doc[covered], minlength=n)
    symbol = _SYMBOLS[chunk.data]
    n_symbols = chunk.count(symbol)
    n_dup_lines = _lines_repeated(chunk, words)
    some = np.maximum(n_words, 1)

    def share(marked: np.ndarray) -> np.ndarray:
        return np.bincount(words.doc[marked], minlength=n) / some

    symbols_before = np.concatenate([[0], np.cumsum(symbol)])
    same_as_last = np.zeros(len(words.doc), bool)
    same_as_last[1:] = (keyed[1:] == keyed[:-1]) & (words.doc[1:] == words.doc[:-1])
    capitals = chunk.count(_UPPER[chunk.data]) / np.maximum(chunk.count(_LETTER[chunk.data]), 1)
    short = share(chars <= 3)
    votes = {
        "symbols": _against(n_symbols / some, 0.15),
        "symbol_words": _against(share(symbols_before[words.end] > symbols_before[words.start]), 0.15),
        "repetition": _against(n_repeat / some, 0.4),
        "stutter": _against(share(same_as_last), 0.1),
        "capitals": _against(capitals, 0.3),
        "exclamations": _against(chunk.count(_EXCLAMATION[chunk.data]) / some, 0.15),
        "short_words": np.where(short < 0.05, -1, np.where(short < 0.1, 0, 1)).astype(np.int8),
        "length": np.where(n_words < MIN_WORDS, -1, np.where(n_words < 2 * MIN_WORDS, 0, 1)).astype(np.int8),
    }
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat,
    } | {f"vote_{k}": v for k, v in votes.items()}


def _measured(texts: pa.Array) -> dict[str, np.ndarray]:
    parts = [measure_chunk(c) for c in chunks(texts)]
    names = [*MEASURES, *(f"vote_{v}" for v in VOTES)]
    return {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64) for k in names}


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``key`` (the id), the measures and one vote column per rule for each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = _measured(batch.column(1))
            arrays = [pa.array(got[m].astype(np.int64)) for m in MEASURES]
            arrays += [pa.array(got[f"vote_{v}"].astype(np.int8)) for v in VOTES]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["key", *MEASURES, *(f"vote_{v}" for v in VOTES)])

    kind = docs.schema[id_column].dataType.simpleString()
    schema = ", ".join([f"key {kind}", *(f"{m} bigint" for m in MEASURES), *(f"vote_{v} tinyint" for v in VOTES)])
    return docs.select(F.col(id_column).alias("key"), F.col(text_column).cast("string").alias("text")).mapInArrow(run, schema)


def fit_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100, prior_good: float = 0.8) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns (rows of -1, 0, 1) and their counts.

    Returns the log odds of good quality before any vote and, per rule, the log
    odds that a vote of -1, 0 and 1 adds.  Every rule starts as better than
    chance and keeps a weak prior (worth one document in a hundred) to that
    effect, so that good and bad cannot change places.
    """
    if not len(counts):
        return 0.0, np.zeros((patterns.shape[1], 3))
    m, total = patterns.shape[1], counts.sum()
    one_hot = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    start = np.array([[0.4, 0.4, 0.2], [0.02, 0.49, 0.49]])  # votes of a rule on bad and on good documents
    rates, good = np.repeat(start[:, None, :], m, axis=1), prior_good
    strength = max(1.0, 0.01 * total)
    for _ in range(rounds):
        odds = np.log(good / (1 - good)) + np.einsum("pmv,mv->p", one_hot, np.log(rates[1]) - np.log(rates[0]))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        weight = np.stack([(1 - posterior) * counts, posterior * counts])
        seen = np.einsum("cp,pmv->cmv", weight, one_hot) + strength * start[:, None, :]
        rates = seen / seen.sum(axis=2, keepdims=True)
        good = (weight[1].sum() + strength * prior_good) / (total + strength)
    return float(np.log(good / (1 - good))), np.log(rates[1]) - np.log(rates[0])


def fit(measured: DataFrame) -> tuple[float, np.ndarray]:
    """Rule weights from the vote patterns of all documents."""
    names = [f"vote_{v}" for v in VOTES]
    rows = measured.groupBy(*names).count().collect()  # at most 3 ** rules rows
    return fit_rules(np.array([r[:-1] for r in rows]).reshape(-1, len(VOTES)), np.array([r[-1] for r in rows], float))


def _base_failed(n_words, n_repeat):
    return (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)


def posterior(prior: float, weights: np.ndarray) -> Column:
    """Probability of good quality as an expression over the vote columns."""
    odds = F.lit(float(prior))
    for name, (bad, none, good) in zip(VOTES, weights.tolist(), strict=True):
        vote = F.col(f"vote_{name}")
        odds = odds + F.when(vote == -1, bad).when(vote == 1, good).otherwise(none)
    return 1 / (1 + F.exp(-odds))


def judge(measured: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Adds base_failed, quality (the posterior) and kept to measured documents."""
    prior, weights = fit(measured)
    failed = _base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("quality", posterior(prior, weights))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )


def keep_good(docs: DataFrame, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` of good quality, with all their columns."""
    prior, weights = fit(measure(docs.select(F.lit(0).alias("doc_id"), F.col(text_column).alias("text"))))
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = _measured(batch.column(at))
            votes = np.stack([got[f"vote_{v}"] for v in VOTES], axis=1).astype(int) + 1
            odds = prior + weights[np.arange(len(VOTES)), votes].sum(axis=1)
            good = (odds >= np.log(threshold / (1 - threshold))) & ~_base_failed(got["n_words"], got["n_repeat_words"])
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures, posterior and verdict of every document."""
    bound_batches(spark)
    path = job_dir(spark, "document_quality", fresh=True)
    measure(read_table(spark, tables_dir, "documents")).write.parquet(path)
    judged = judge(spark.read.parquet(path))
    return judged.select(F.col("key").alias("doc_id"), *MEASURES, "base_failed", "kept", "quality")
