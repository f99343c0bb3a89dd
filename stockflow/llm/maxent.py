"""Hashed maximum-entropy language model for scoring texts.

The probability of a word is that of its class given the words before it, times
the word's share of its class.  The class comes from a softmax over hashed
features: the last word, the words two and three back (skips), and the last two
together.  The most frequent words are classes of their own, the others are
classed by their ending.  Within a class a word has the share of its training
count, so words never seen have a small share too.

Training is distributed: every document adds its observed and expected class
counts per feature, Spark sums them, and each weight moves by the difference
relative to the expectation.  The first update uses all training documents, each
later one a different part of them.  The slots of word pairs grow with the square root
of the training tokens: a corpus a hundred times as large keeps ten times as many pairs
apart, and the model, which travels to every task, has ten times the size.  The word
counts grow with the corpus and stay in a table, of which only the most frequent words
travel.

Text rules: A-Z is lower-cased, words end at ASCII white space, and every text
ends with an end token.  Defined cases: a null text counts as empty and consists of
the end token; repeated rows are counted and scored each; null ids are ids like any
other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.batches import bound_batches
from stockflow.llm.spans import Chunk, chunks, mix
from stockflow.runtime import job_dir
from stockflow.sources.tables import read_table

FREQUENT = 1 << 19
NAMED = 1024
ENDINGS = 1024
OWN_CLASS = 31
CLASSES = 64
#: Fewest slots of word pairs.
PAIRS = 1 << 13
ROUNDS = 3
PRIOR = 20.0

_START = NAMED + ENDINGS
_END_HASH = np.uint64(0xE2D)
# Where the features of the last word, the words two and three back and the pairs begin.
_OFFSETS = np.arange(4) * (_START + 1)
_ENDING_CLASSES = CLASSES - OWN_CLASS - 1
_BLOCK = 1 << 13
_SUMMED = 8 * _BLOCK


def pair_slots(n_tokens: int) -> int:
    """A power of two near twice the square root of the training tokens."""
    return max(PAIRS, 1 << round(np.log2(2 * max(n_tokens, 1) ** 0.5)))


def tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending (hash of the last three bytes) and document of every token, end tokens included."""
    words = chunk.words()
    total = len(words.doc) + len(chunk)
    at = np.arange(len(words.doc)) + words.doc
    hashes, endings, docs = np.full(total, _END_HASH), np.zeros(total, np.int64), np.zeros(total, np.int64)
    ends = np.cumsum(np.bincount(words.doc, minlength=len(chunk)) + 1) - 1
    hashes[at], docs[at], docs[ends] = chunk.hashes(words, lower=True), words.doc, np.arange(len(chunk))
    ending = np.zeros(len(words.doc), np.int64)
    for k in (1, 2, 3):
        byte = chunk.data[np.maximum(words.end - k, 0)].astype(np.int64)
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        ending = ending * 257 + np.where(words.end - k >= words.start, byte + 1, 0)
    endings[at] = (mix(ending.astype(np.uint64)) >> np.uint64(8)).astype(np.int64)
    return hashes, endings, docs


class Words:
    """The frequent words: their place by count, found through two direct tables."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.lexsort((hashes, -counts))
        self.hashes, self.log_counts = hashes[order], np.log10(counts[order] + 0.5)
        self.tables, left = [], np.arange(len(hashes))
        self.mask = np.uint64((1 << max(4, int(len(hashes)).bit_length())) - 1)
        for turn in range(2):
            # The more frequent word of a slot stays; one displaced twice counts as infrequent.
            slot = self._slot(self.hashes[left], turn)
            _, first = np.unique(slot, return_index=True)
            table = np.full(int(self.mask) + 1, -1, np.int32)
            table[slot[first]] = left[first]
            self.tables.append(table)
            left = np.delete(left, first)

    def _slot(self, hashes: np.ndarray, turn: int) -> np.ndarray:
        return ((hashes >> np.uint64(7 + 25 * turn)) & self.mask).astype(np.int64)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word by count, or -1."""
        out = np.full(len(hashes), -1, np.int32)
        for turn, table in enumerate(self.tables):
            at = table[self._slot(hashes, turn)]
            hit = (at >= 0) & (out < 0)
            hit[hit] = self.hashes[at[hit]] == hashes[hit]
            out[hit] = at[hit]
        return out


def _classes(place: np.ndarray, endings: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    by_ending = OWN_CLASS + 1 + endings % _ENDING_CLASSES
    return np.where(hashes == _END_HASH, OWN_CLASS, np.where((place >= 0) & (place < OWN_CLASS), place, by_ending))


def _features(place: np.ndarray, endings: np.ndarray, docs: np.ndarray, pairs: int) -> np.ndarray:
    """One row of feature numbers per token, from the up to three tokens before it in its document."""
    symbol = np.where((place >= 0) & (place < NAMED), place, NAMED + endings // _ENDING_CLASSES % ENDINGS)
    back = np.full((3, len(symbol)), _START)
    for k in (1, 2, 3):
        same = docs[k:] == docs[:-k]
        back[k - 1, k:][same] = symbol[:-k][same]
    pair = (mix((back[0] * (_START + 1) + back[1]).astype(np.uint64)) % np.uint64(pairs)).astype(np.int64)
    return np.stack([*back, pair], axis=1) + _OFFSETS


def _odds(features: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unnormalised class probabilities of each token, and their sums."""
    scores = np.take(weights, features[:, 0], axis=0, mode="clip")
    more = np.empty_like(scores)
    for k in (1, 2, 3):
        scores += np.take(weights, features[:, k], axis=0, out=more, mode="clip")
    scores += bias
    # Weights are log ratios of counts, so single precision holds their exponentials; the limit guards other weights.
    np.exp(np.minimum(scores, 80, out=scores), out=scores)
    return scores, scores @ np.ones(scores.shape[1], scores.dtype)


def _probabilities(features: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    odds, total = _odds(features, weights, bias)
    odds *= (1 / total)[:, None]
    return odds


def _word_counts(docs: DataFrame, text_column: str) -> DataFrame:
    """hash, ending and n of every training word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            hashes, endings, n = (np.concatenate(x) for x in zip(*held, strict=True))
            found, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            return found, endings[first], np.bincount(which, weights=n).astype(np.int64)

        def batch() -> pa.RecordBatch:
            hashes, endings, n = merged()
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(endings), pa.array(n)], names=["hash", "ending", "n"])

        for texts in batches:
            for chunk in chunks(texts.column(0), 8 << 20):
                hashes, endings, _ = tokens(chunk)
                found, first, n = np.unique(hashes, return_index=True, return_counts=True)
                held.append((found, endings[first] % _ENDING_CLASSES, n))
                if len(held) > 1 and sum(len(h[0]) for h in held[1:]) > len(held[0][0]):
                    held = [merged()]
                    if len(held[0][0]) > 2_000_000:
                        yield batch()
                        held = []
        if held:
            yield batch()

    parts = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(run, "hash bigint, ending bigint, n bigint")
    return parts.groupBy("hash").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> Words:
    """The most frequent words, FREQUENT at most: all words above the lowest count that fits."""
    sizes = sorted((r.n, r.words) for r in counts.groupBy("n").agg(F.count("*").alias("words")).where("n > 1").collect())
    total, least = 0, 1 << 62
    for n, words in reversed(sizes):
        total += words
        if total > FREQUENT:
            break
        least = n
    found = counts.where(F.col("n") >= least).select("hash", "n").toArrow()
    return Words(found["hash"].to_numpy().view(np.uint64), found["n"].to_numpy())


def _class_counts(docs: DataFrame, text_column: str, words: Broadcast, pairs: int, model: Broadcast | None) -> tuple[np.ndarray, np.ndarray]:
    """Observed and expected tokens per feature and class; without a model, what stands for expected is zero."""

    size = int(_OFFSETS[-1]) + pairs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        observed = np.zeros(size * CLASSES)
        expected = np.zeros((size, CLASSES))
        for texts in batches:
            for chunk in chunks(texts.column(0)):
                hashes, endings, doc = tokens(chunk)
                place = words.value.places(hashes)
                actual, features = _classes(place, endings, hashes), _features(place, endings, doc, pairs)
                for k in range(4):
                    observed += np.bincount(features[:, k] * CLASSES + actual, minlength=len(observed))
                for at in range(0, len(actual) if model else 0, _SUMMED):
                    some = features[at : at + _SUMMED]
                    likely = pd.DataFrame(np.concatenate([_probabilities(some[i : i + _BLOCK], *model.value) for i in range(0, len(some), _BLOCK)]))
                    for k in range(4):
                        sums = likely.groupby(some[:, k], sort=False).sum()
                        expected[sums.index] += sums.to_numpy()
        used = np.flatnonzero(observed.reshape(-1, CLASSES).any(axis=1))
        both = np.concatenate([observed.reshape(-1, CLASSES)[used], expected[used]], axis=1).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in both.T)], names=["feature", *names])

    names = [f"o{c}" for c in range(CLASSES)] + [f"e{c}" for c in range(CLASSES)]
    parts = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(run, f"feature bigint, {', '.join(f'{n} float' for n in names)}")
    rows = parts.groupBy("feature").agg(*(F.sum(n).alias(n) for n in names)).toArrow()  # one row per feature at most
    out = np.zeros((2, size, CLASSES))
    if rows.num_rows:
        values = np.stack([rows[n].to_numpy() for n in names], axis=1)
        out[0, rows["feature"].to_numpy()], out[1, rows["feature"].to_numpy()] = values[:, :CLASSES], values[:, CLASSES:]
    return out[0], out[1]


def train(spark: SparkSession, docs: DataFrame, words: Broadcast, pairs: int, id_column: str, text_column: str) -> tuple[np.ndarray, np.ndarray]:
    """Weights per feature and class, and the bias of the classes."""
    observed, _ = _class_counts(docs, text_column, words, pairs, None)
    share = observed[: _START + 1].sum(axis=0) + 0.5
    share /= share.sum()

    def moved(weights: np.ndarray, observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        # The gradient is observed - expected; relative to the expectation it is a safe step.
        return weights + np.log1p((observed - expected) / (expected + PRIOR * share)) / 2

    weights = moved(np.zeros(observed.shape), observed, observed.sum(axis=1, keepdims=True) * share)
    bias = np.log(share).astype(np.float32)
    for turn in range(ROUNDS):
        part = docs.where(F.pmod(F.xxhash64(F.col(id_column), F.lit("round")), F.lit(ROUNDS)) == turn)
        model = spark.sparkContext.broadcast((weights.astype(np.float32), bias))
        weights = moved(weights, *_class_counts(part, text_column, words, pairs, model))
    return weights.astype(np.float32), bias


def _scored(docs: DataFrame, id_column: str, text_column: str, words: Broadcast, model: Broadcast, totals: np.ndarray) -> DataFrame:
    """Per row: key, a row number, tokens, frequent ones, their log counts, the classes' log probability, and the other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        log_totals, pairs = np.log10(totals), len(model.value[0]) - int(_OFFSETS[-1])
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                n = len(chunk)
                hashes, endings, doc = tokens(chunk)
                place = words.value.places(hashes)
                actual, features = _classes(place, endings, hashes), _features(place, endings, doc, pairs)
                chance = np.empty(len(actual))
                for at in range(0, len(actual), _BLOCK):
                    odds, total = _odds(features[at : at + _BLOCK], *model.value)
                    chance[at : at + _BLOCK] = odds[np.arange(len(odds)), actual[at : at + _BLOCK]] / total
                known = place >= 0
                log_count = np.where(known, words.value.log_counts[place] if len(words.value.log_counts) else 0, 0)
                others = np.concatenate([[0], np.cumsum(np.bincount(doc[~known], minlength=n))]).astype(np.int32)
                part = batch.slice(chunk.first, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(np.arange(row, row + n)),
                        pa.array(np.bincount(doc, minlength=n)),
                        pa.array(np.bincount(doc[known], minlength=n)),
                        pa.array(np.bincount(doc, weights=log_count, minlength=n)),
                        pa.array(np.bincount(doc, weights=np.log10(chance + 1e-30) - log_totals[actual], minlength=n)),
                        pa.ListArray.from_arrays(pa.array(others), pa.array(hashes[~known].view(np.int64))),
                    ],
                    names=["key", "row", "n_tokens", "n_frequent", "log_counts", "log_classes", "others"],
                )
                row += n

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("key"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(
        run, f"key {kind}, row bigint, n_tokens bigint, n_frequent bigint, log_counts double, log_classes double, others array<bigint>"
    )


def score_texts(spark: SparkSession, docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, from a model of those where ``training`` holds.

    Returns key, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (from word counts alone) and score (the model's).
    """
    folder = job_dir(spark, "maxent", fresh=True)
    learned = docs.where(training)
    _word_counts(learned, text_column).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    frequent = _frequent(counts)
    words = spark.sparkContext.broadcast(frequent)
    # What the words of each class count together; one more half for those never seen.
    sums = {r.ending: r for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    n_tokens, n_words = sum(r.n for r in sums.values()), sum(r.words for r in sums.values())
    model = spark.sparkContext.broadcast(train(spark, learned, words, pair_slots(n_tokens), id_column, text_column))
    totals = np.full(CLASSES, 0.5)
    for ending, r in sums.items():
        totals[OWN_CLASS + 1 + ending] += r.n + 0.5 * r.words
    alone = [h for h in [*frequent.hashes[:OWN_CLASS].tolist(), int(_END_HASH)]]
    for r in counts.where(F.col("hash").isin([h - (1 << 64) if h >> 63 else h for h in alone])).collect():
        totals[OWN_CLASS + 1 + r.ending] -= r.n + 0.5
        own = OWN_CLASS if r.hash == int(_END_HASH) else alone.index(r.hash % (1 << 64))
        totals[own] = r.n + 0.5

    _scored(docs, id_column, text_column, words, model, totals).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    others = scored.select("row", F.explode("others").alias("hash")).join(counts.select("hash", "n"), "hash", "left")
    rest = others.groupBy("row").agg(F.count("n").alias("n_rest"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log_rest"))
    log_counts = F.col("log_counts") + F.coalesce("log_rest", F.lit(0.0))
    return scored.drop("others").join(rest, "row", "left").select(
        "key",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(n_tokens + 0.5 * (n_words + 1)))).alias("base_score"),
        (log_counts + F.col("log_classes")).alias("score"),
    )


def held_out(id_column: str = "doc_id") -> Column:
    """Documents kept apart from training; a null id counts as an empty one."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 1


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from the documents that are not held out."""
    bound_batches(spark)
    found = score_texts(spark, read_table(spark, tables_dir, "documents"), ~held_out())
    return found.select(
        F.col("key").alias("doc_id"), held_out("key").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
