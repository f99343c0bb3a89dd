"""Phrases whose words belong together, the best of every language.

A phrase of two to four words scores by how often it occurs against its parts: cut
in two, ``2,000,000 * a / (l + r)``, where a, l and r count the phrase and both
parts; its lowest-scoring cut counts.  Phrases that mostly occur inside a longer one
are dropped.

Counting every run of words would shuffle several times the corpus, so phrases grow
best-first from shorter ones:

1. Words are counted, then pairs of frequent words.
2. A longer phrase is at most as frequent as any pair in it.  With that, the counts of
   a pair and of its outer word bound the score of every phrase that the pair begins
   or ends.
3. Each language gets a bar, the score that several times as many pairs reach as
   phrases are wanted.  Only phrases around pairs whose bound reaches the bar are
   counted.  This finds every phrase that reaches the bar, with its parts, and
   everything that could drop it.
4. A language is settled when enough phrases at or above its bar survive; ties at the
   last place are among them.  The other languages get lower bars, down to 0, where
   all frequent phrases are counted.

Which words and pairs are frequent or open reaches the tasks as bit maps of bounded
size.  A bit map can let further phrases through, which costs time only: counts come
from the phrases themselves.

Defined cases: null and empty texts have no words; a null language counts as ``und``;
repeated rows count as often as they occur; other columns are ignored; an empty table
gives an empty result; a long text without any punctuation is one piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.batches import bound_batches
from stockflow.llm.spans import Chunk, Spans, byte_set, chunks, mix, windows
from stockflow.runtime import job_dir
from stockflow.sources.tables import read_table

MIN_COUNT = 30
BEST = 2000
#: A phrase is dropped when a longer one has at least this percentage of its occurrences.
COVERED_PERCENT = 80
#: How many times the wanted phrases the first bar lets through, and by how much more each further one.
OPENING = 4
#: Largest bit map, as a power of two: 16 MB.
MAX_BITS = 27

_PIECE_END = byte_set(b".,;:!?\n\x0b\x0c\r")
_SEPARATOR = _PIECE_END | byte_set(b" \t")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ROWS = "lang string, phrase string, n bigint"


class Words:
    """The words of a chunk, lower-cased, with the piece each stands in."""

    def __init__(self, chunk: Chunk, lang: np.ndarray):
        self.data = np.append(_LOWER[chunk.data], np.uint8(32))
        self.spans: Spans = chunk.cut(_SEPARATOR)
        self.hashes = chunk.hashes(self.spans, lower=True)
        ends = np.zeros(len(chunk.data) + 1, np.int64)
        np.cumsum(_PIECE_END[chunk.data], out=ends[1:])
        self.piece = ends[self.spans.start] + self.spans.doc
        self.lang = lang[self.spans.doc]

    def __len__(self) -> int:
        return len(self.hashes)

    def keys(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every phrase of ``n`` words with its language, and the index of its first word."""
        found, first = windows(self.hashes, self.piece, n)
        return mix(found ^ self.lang[first]), first

    def marked(self, n: int, bits: np.ndarray) -> np.ndarray:
        """At which words a phrase of ``n`` words begins that is in a bit map."""
        found, first = self.keys(n)
        out = np.zeros(len(self), bool)
        out[first] = contains(bits, found)
        return out

    def phrases(self, first: np.ndarray, n: int) -> pa.StringArray:
        """Text of the phrases of ``n`` words that begin at the words ``first``."""
        # Words and the spaces between them as byte ranges; the space stands behind the data.
        start = np.full((len(first), 2 * n - 1), len(self.data) - 1, np.int64)
        size = np.ones_like(start)
        for k in range(n):
            start[:, 2 * k] = self.spans.start[first + k]
            size[:, 2 * k] = self.spans.end[first + k] - start[:, 2 * k]
        ends = np.concatenate([[0], np.cumsum(size.sum(axis=1))])
        start, size = start.reshape(-1), size.reshape(-1)
        at = np.arange(ends[-1]) + np.repeat(start - (np.cumsum(size) - size), size)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(self.data[at])).cast(pa.string())


def contains(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys have their bit set in a map whose size is a power of two."""
    at = keys >> np.uint64(64 - (len(bits) * 64).bit_length() + 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _language_hashes(lang: pa.Array) -> np.ndarray:
    coded = lang.dictionary_encode()
    known = [int.from_bytes(hashlib.blake2b(str(name).encode(), digest_size=8).digest(), "big") for name in coded.dictionary]
    return np.array(known, np.uint64)[coded.indices.to_numpy()]


def _counted(docs: DataFrame, pick: Callable[[Words], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """lang, phrase and n of the phrases that ``pick`` chooses as (number of words, first words); the phrase '' counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch.column(0)
            hashes = _language_hashes(lang)
            for chunk in chunks(batch.column(1)):
                words = Words(chunk, hashes[chunk.first : chunk.first + len(chunk)])
                for size, first in pick(words):
                    if size == 0:
                        docs_of, n = np.unique(words.spans.doc, return_counts=True)
                        text = pa.array([""] * len(n), pa.string())
                    else:
                        keys = words.lang[first]
                        for k in range(size):
                            keys = mix(keys * np.uint64(31) + words.hashes[first + k])
                        _, one, n = np.unique(keys, return_index=True, return_counts=True)
                        docs_of, text = words.spans.doc[first[one]], words.phrases(first[one], size)
                    langs = lang.take(pa.array(docs_of + chunk.first))
                    yield pa.RecordBatch.from_arrays([langs, text, pa.array(n, pa.int64())], names=["lang", "phrase", "n"])

    return docs.mapInArrow(run, _ROWS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _bit_map(phrases: DataFrame) -> np.ndarray:
    """The phrases of a table (lang, phrase), all of one length, as a bit map of at most 2 ** MAX_BITS bits."""
    power = min(MAX_BITS, max(16, (16 * phrases.count()).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                words = Words(chunk, _language_hashes(batch.column(0))[chunk.first : chunk.first + len(chunk)])
                if len(words):
                    keys, _ = words.keys(len(words) // len(chunk))
                    at = np.unique(keys >> np.uint64(64 - power))
                    cell, first = np.unique(at >> np.uint64(6), return_index=True)
                    bits = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first)
                    yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(bits.view(np.int64))], names=["cell", "bits"])

    cells = phrases.select("lang", "phrase").mapInArrow(run, "cell bigint, bits bigint").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (power - 6), np.uint64)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return out


def _score(a: str, parts: str) -> str:
    return f"CAST(2000000 * CAST({a} AS decimal(20,0)) div ({parts}) AS bigint)"


def _bars(pairs: DataFrame, settled: DataFrame | None, wanted: int) -> DataFrame:
    """lang and bar: the score that about ``wanted`` pairs of the language reach, 0 if it has no more."""
    levels = pairs.groupBy("lang", "score").agg(F.count("*").alias("pairs"))
    above = F.sum("pairs").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    bars = levels.withColumn("above", above).groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("above") > wanted, F.col("score"))), F.lit(0)).alias("bar"))
    if settled is None:
        return bars
    return bars.join(settled.select("lang", F.col("bar").alias("old")), "lang", "left").select("lang", F.coalesce("old", "bar").alias("bar"))


def _longer(docs: DataFrame, frequent: np.ndarray, opened: np.ndarray) -> DataFrame:
    """Counts of the phrases of three and four words made of frequent pairs, one of them open."""

    def pick(words: Words) -> Iterator[tuple[int, np.ndarray]]:
        whole = pair = words.marked(2, frequent)
        some = open_pair = words.marked(2, opened)
        for n in (3, 4):
            # A phrase of n words goes on from one of n - 1 by another pair.
            whole, some = whole[:-1] & pair[n - 2 :], some[:-1] | open_pair[n - 2 :]
            yield n, np.flatnonzero(whole & some)

    return _counted(docs, pick)


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """phrases (lang, phrase, a) with l, r and score of their lowest-scoring cut; phrases with uncounted parts are left out."""
    words = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    cuts = cuts.join(counts.selectExpr("lang", "phrase AS left", "n AS l"), ["lang", "left"])
    cuts = cuts.join(counts.selectExpr("lang", "phrase AS right", "n AS r"), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr(_score("a", "l + r")))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.count("*").alias("cuts"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.where(F.col("cuts") == F.size(words) - 1).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _uncovered(scored: DataFrame, longer: DataFrame) -> DataFrame:
    """The phrases that no longer one covers.

    A phrase covered by one two words longer is also covered by the one between,
    so one word more on either side is enough to look at.
    """
    inner = F.array(F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"), F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)"))
    cover = longer.select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("cover"))
    kept = scored.join(cover, ["lang", "phrase"], "left")
    return kept.where(f"cover IS NULL OR 100 * CAST(cover AS decimal(20,0)) < {COVERED_PERCENT} * CAST(a AS decimal(20,0))").drop("cover")


def collocations(
    spark: SparkSession,
    docs: DataFrame,
    best: int = BEST,
    min_count: int = MIN_COUNT,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """lang, rank, phrase, a, l, r, n (words of the language) and score of the ``best`` phrases of every language."""
    folder = job_dir(spark, "collocations", fresh=True)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("string").alias("text"))

    def every_word(words: Words) -> Iterator[tuple[int, np.ndarray]]:
        yield 0, np.zeros(0, np.int64)
        yield 1, np.arange(len(words))

    counted = stored(_counted(docs, every_word).where(f"n >= {min_count} OR phrase = ''"), "words")
    words, totals = counted.where("phrase <> ''"), counted.where("phrase = ''").select("lang", "n")
    known = _bit_map(words)

    def frequent_pairs(found: Words) -> Iterator[tuple[int, np.ndarray]]:
        one = found.marked(1, known)
        _, first = found.keys(2)
        yield 2, first[one[first] & one[first + 1]]

    pairs = _counted(docs, frequent_pairs).where(f"n >= {min_count}").withColumnRenamed("n", "a")
    pairs = pairs.withColumn("left", F.substring_index("phrase", " ", 1)).withColumn("right", F.substring_index("phrase", " ", -1))
    pairs = pairs.join(words.selectExpr("lang", "phrase AS left", "n AS l"), ["lang", "left"])
    pairs = pairs.join(words.selectExpr("lang", "phrase AS right", "n AS r"), ["lang", "right"])
    # Whatever the pair begins or ends is cut between the outer word and a rest at least as frequent as itself.
    bound = F.expr(_score("a", "least(l, r) + a"))
    pairs = stored(pairs.select("lang", "phrase", "a", F.expr(_score("a", "l + r")).alias("score"), bound.alias("bound")), "pairs")
    frequent = _bit_map(pairs)

    settled, turn, wanted = None, 0, OPENING * best
    while True:
        bars = stored(_bars(pairs, settled, wanted), f"bars-{turn}")
        opened = _bit_map(pairs.join(bars, "lang").where("bound >= bar"))
        longer = stored(_longer(docs, frequent, opened).where(f"n >= {min_count}"), f"longer-{turn}")
        short = pairs.select("lang", "phrase", F.col("a").alias("n"))
        phrases = short.union(longer)
        reached = _scored(phrases.withColumnRenamed("n", "a"), words.union(phrases)).join(bars, "lang").where("score >= bar")
        survivors = stored(_uncovered(reached, longer), f"survivors-{turn}")
        enough = survivors.groupBy("lang").agg(F.count("*").alias("kept"))
        state = bars.join(enough, "lang", "left").where(f"bar = 0 OR kept >= {best}")
        settled = stored(state.select("lang", "bar"), f"settled-{turn}")
        if bars.join(settled, "lang", "left_anti").isEmpty():
            break
        turn, wanted = turn + 1, wanted * OPENING
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = survivors.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    bound_batches(spark)
    return collocations(spark, read_table(spark, tables_dir, "documents"))
