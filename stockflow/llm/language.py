"""Language identification by compression.

For every language a sample of its texts becomes a raw-content zstandard
dictionary.  A text is encoded with each dictionary and belongs to the language
whose dictionary makes it smallest; a narrow margin between the two smallest
encodings marks the answer as unreliable.

Texts are encoded whole, in blocks: within a block the dictionary matters more
than what the text itself repeats.

Defined cases: a null text and a text without letters get ``und`` with score 0;
equal sizes go to the language with more training documents, then to the first
by name; training rows with a null text or language are ignored; without
training rows every text is ``und``; repeated rows are each answered; the filter keeps
all columns, whatever their names; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.batches import bound_batches
from stockflow.sources.tables import read_table

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 400
#: Characters learned from one document, in pieces spread evenly over its whole length.
SAMPLE_CHARS = 1500
SAMPLE_PIECES = 5
BLOCK_BYTES = 2000
MIN_MARGIN = 0.004

_ASCII_LETTER = re.compile(r"[A-Za-z]")
_TO_SPACE = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256))


def normalise(text: str) -> bytes:
    """Lower-case letters and single spaces, as UTF-8."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_TO_SPACE).split())


def _spread() -> Column:
    """The whole ``text`` if it is short, else pieces from its start to its end."""
    piece, last = SAMPLE_CHARS // SAMPLE_PIECES, SAMPLE_PIECES - 1
    pieces = f"transform(sequence(0, {last}), i -> substring(text, 1 + CAST(i * (length(text) - {piece}) div {last} AS int), {piece}))"
    return F.expr(f"IF(length(text) <= {SAMPLE_CHARS}, text, concat_ws(' ', {pieces}))")


def learn(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict[str, bytes]:
    """One dictionary per language, most frequent language first.

    Each is built from at most SAMPLE_DOCUMENTS documents of its language, the
    first by a hash of the text, and at most SAMPLE_CHARS characters of each, taken
    from SAMPLE_PIECES places between its start and its end.
    """
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    # Copies of a text are sampled as one, so the share to sample follows from the number of different texts.
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    copies = rows.groupBy("lang", place.alias("place")).count()
    found = copies.groupBy("lang").agg(F.sum("count").alias("n"), F.count("*").alias("texts")).collect()
    counts = {r.lang: r.n for r in found}
    if not counts:
        return {}
    # Thin out by hash first, so that only about as many texts as needed are ordered.
    share = F.lit(0)
    for lang, n in ((r.lang, r.texts) for r in found):
        share = F.when(F.col("lang") == lang, min(1 << 40, int(4 * SAMPLE_DOCUMENTS / n * (1 << 40)))).otherwise(share)
    sampled = (
        rows.select("lang", place.alias("place"), _spread().alias("text"), share.alias("share"))
        .where("place <= share")
        .groupBy("lang", "place")
        .agg(F.min("text").alias("text"))
    )
    found = sampled.orderBy("place", "lang").limit(8 * SAMPLE_DOCUMENTS * len(counts)).collect()
    by_size = sorted(counts, key=lambda x: (-counts[x], x))
    texts = {lang: [normalise(r.text) for r in found if r.lang == lang][:SAMPLE_DOCUMENTS] for lang in by_size}
    return {lang: b" ".join(t) for lang, t in texts.items() if any(t)}


@cache
def _encoders(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in dictionaries:
        learned = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        # Matches from four bytes on: shorter than most words, longer than chance.
        how = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=BLOCK_BYTES, dict_size=len(content), strategy=zstandard.STRATEGY_GREEDY, min_match=4,
            write_content_size=False, write_dict_id=False,
        )
        out.append(zstandard.ZstdCompressor(dict_data=learned, compression_params=how))
    return out


def sizes(text: str, dictionaries: tuple[bytes, ...]) -> list[int]:
    """Encoded size of the whole text with each dictionary."""
    data = normalise(text)
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    return [sum(len(e.compress(b)) for b in blocks) for e in _encoders(dictionaries)]


def decide(text: str | None, languages: list[str], dictionaries: tuple[bytes, ...]) -> tuple[str, float, float]:
    """Language, score (0 to 1) and margin: by how much the second smallest encoding is larger, as a share."""
    if not text or not languages or not (_ASCII_LETTER.search(text) or any(map(str.isalpha, text))):
        return UNDETERMINED, 0.0, 0.0
    found = np.array(sizes(text, dictionaries), float)
    best = int(found.argmin())
    others = np.delete(found, best)
    margin = float(others.min() / found[best] - 1) if len(others) else 1.0
    # A byte saved is eight bits of evidence; over a whole text it is discounted as neighbouring words agree.
    score = 1 / np.exp2(np.clip(found[best] - found, -60, 0)).sum()
    return languages[best], float(score), margin


def predict(docs: DataFrame, dictionaries: dict[str, bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``key`` (the id), ``lang_pred``, ``score`` and ``reliable`` for each row of ``docs``."""
    languages, contents = list(dictionaries), tuple(dictionaries.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [decide(t.as_py(), languages, contents) for t in batch.column(1)]
            lang, score, margin = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array([m >= MIN_MARGIN for m in margin], pa.bool_())],
                names=["key", "lang_pred", "score", "reliable"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("key"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, lang_pred string, score double, reliable boolean")


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is known by more than a narrow margin, with all their columns."""
    languages, contents = list(dictionaries), tuple(dictionaries.values())
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([decide(t.as_py(), languages, contents)[2] >= MIN_MARGIN for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_column: str = "doc_id") -> Column:
    """Documents kept apart from training; a null id counts as an empty one."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    bound_batches(spark)
    docs = read_table(spark, tables_dir, "documents")
    found = predict(docs, learn(docs.where(~held_out())))
    return found.select(F.col("key").alias("doc_id"), held_out("key").alias("held_out"), "lang_pred", "score", "reliable")
