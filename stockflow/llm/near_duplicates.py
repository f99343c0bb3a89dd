"""Near-duplicate documents by weighted minwise hashing.

A text is the multiset of its five-word shingles; two texts are linked when the
weighted Jaccard similarity of their multisets (sum of smaller counts over sum
of larger counts) is at least 0.8.  Linked texts, and texts linked through
others, form a class.

1. Every text gets a BagMinHash signature.  Each shingle owns a Poisson process
   over (time, weight); the weight axis is cut into the blocks 0-1, 1-2, 2-4,
   4-8, ... whose processes are independent, and only blocks up to the shingle's
   count are opened.  Each point falls into one of the signature's slots, and the
   earliest point under the count wins its slot, so two signatures agree in a
   slot with probability equal to the similarity.  Times beyond the point where
   all slots are filled are never generated.
2. Signatures are cut into bands.  In every band bucket the members are paired
   with the bucket's first and last text (by content hash), never with each other, so a
   bucket of n texts costs at most 2n pairs.
3. The shingle multisets of each pair are compared exactly.
4. Links are contracted to classes in rounds of joins, each round stored.
5. In buckets that still hold several classes every text meets every text of the
   other classes, again by its exact multiset.  Classes are joined on the way, and
   texts of one class are not compared, so a bucket of n texts gives fewer than n
   links, and no link inside a bucket stays unseen.  Groups of copies and settled
   classes cost nothing here.

Exact copies are one text from the first step on, whatever their number.

Defined cases: fewer than five words count as one shingle; a text without words
(null, empty, white space) is a duplicate only of texts equal to it; null ids and
repeated rows are members like any other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.batches import bound_batches
from stockflow.llm.spans import CHUNK_BYTES, Chunk, chunks, mix, windows
from stockflow.runtime import job_dir
from stockflow.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5
SLOTS = BANDS * BAND_ROWS
#: Bytes of shingles of a bucket that one task holds on each side; larger buckets are compared block by block.
BLOCK_BYTES = 32 << 20
#: Bits of the bitmap that tells which texts may be compared (16 MB).
BITMAP_BITS = 1 << 27
#: Texts, and shingles that they share, in one comparison.
_TILE = 256
_SHARED = 4096

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and count of every distinct shingle of a chunk, ordered by document."""
    words = chunk.words()
    hashes = chunk.hashes(words)
    keys, first = windows(hashes, words.doc, SHINGLE_WORDS)
    docs = words.doc[first]
    n_words = np.bincount(words.doc, minlength=len(chunk))
    short = (n_words > 0) & (n_words < SHINGLE_WORDS)
    if short.any():
        whole, start = np.zeros(len(chunk), np.uint64), np.cumsum(n_words) - n_words
        for k in range(SHINGLE_WORDS - 1):
            some = np.flatnonzero(short & (n_words > k))
            whole[some] = mix(whole[some] * _STEP + hashes[start[some] + k])
        keys, docs = np.append(keys, whole[short]), np.append(docs, np.flatnonzero(short))
    order = np.lexsort((keys, docs))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    at = np.flatnonzero(new)
    return docs[at], keys[at], np.diff(np.append(at, len(keys)))


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def _fill(best: np.ndarray, found: np.ndarray, doc: np.ndarray, key: np.ndarray, count: np.ndarray, until: np.ndarray) -> None:
    """Write the points of all processes up to each document's time ``until`` into the signatures."""
    blocks = 1 + np.ceil(np.log2(count)).astype(np.int64)
    each = np.repeat(np.arange(len(doc)), blocks)
    block = np.arange(len(each)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.where(block == 0, 0, 2.0 ** (block - 1))
    width = np.where(block == 0, 1, low)
    doc, count = doc[each], count[each]
    state = mix(key[each] + _STEP * (block + 1).astype(np.uint64))
    time, turn, take = np.zeros(len(each)), 0, 1
    while len(doc):
        # The next few points of every process that has not reached its time yet.
        seed = mix(state[:, None] + _STEP * np.arange(turn + 1, turn + take + 1, dtype=np.uint64))
        at = time[:, None] + np.cumsum(-np.log(_uniform(seed)) / width[:, None], axis=1)
        second = mix(seed ^ _STEP)
        under = low[:, None] + width[:, None] * _uniform(second) < count[:, None]
        row, col = np.nonzero(under & (at < until[doc][:, None]))
        slot = doc[row] * SLOTS + (mix(second[row, col]) % np.uint64(SLOTS)).astype(np.int64)
        when = at[row, col]
        np.minimum.at(best, slot, when)
        won = best[slot] == when
        found[slot[won]] = seed[row, col][won]
        time = at[:, -1]
        on = time < until[doc]
        doc, count, low, width, state, time = doc[on], count[on], low[on], width[on], state[on], time[on]
        turn, take = turn + take, min(2 * take, 256)


def signatures(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """One row of SLOTS hashes per document, and the number of its shingles."""
    n = len(chunk)
    doc, key, count = shingles(chunk)
    total = np.bincount(doc, weights=count, minlength=n)
    best, found = np.full(n * SLOTS, np.inf), np.zeros(n * SLOTS, np.uint64)
    until = SLOTS * (np.log(SLOTS) + 4) / np.maximum(total, 1)
    missing = total > 0
    while missing.any():
        some = missing[doc]
        _fill(best, found, doc[some], key[some], count[some], until)
        missing &= np.isinf(best.reshape(n, SLOTS)).any(axis=1)
        until = until * 2
    return found.reshape(n, SLOTS), total.astype(np.int64)


def _sketch(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """key, content (hash of the text), bands and size (number of shingles) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                found, size = signatures(chunk)
                some = size > 0
                rows = found.reshape(len(chunk), BANDS, BAND_ROWS)
                band = np.arange(1, BANDS + 1, dtype=np.uint64) * np.ones((len(chunk), 1), np.uint64)
                for k in range(BAND_ROWS):
                    band = mix(band * _STEP + rows[:, :, k])
                ends = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
                bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(band[some].reshape(-1).view(np.int64)))
                part = batch.slice(chunk.first, len(chunk))
                columns = [part.column(0), part.column(1), bands, pa.array(size)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "content", "bands", "size"])

    kind = docs.schema[id_column].dataType.simpleString()
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("key"), content_hash(text).alias("content"), text.alias("text"))
    return rows.mapInArrow(run, f"key {kind}, content binary, bands array<bigint>, size bigint")


def content_hash(text):
    """Sixteen bytes that stand for a text."""
    return F.unhex(F.md5(text.cast("binary")))


def _possible(rows: DataFrame, contents: DataFrame) -> DataFrame:
    """The rows whose ``content`` may be one of ``contents``: all that are, and few others.

    A bitmap of bounded size goes to every task, so that the other texts need not
    move for the exact join that follows.
    """
    slot = F.pmod(F.xxhash64("content"), F.lit(BITMAP_BITS)) + 1
    page, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    # Single bits move to their page: partial pages would be as large as whole ones.
    bits = contents.select(page.alias("page"), bit.alias("bit")).repartition("page")
    pages = bits.groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(bit, F.lit(8)))), F.lit(2)) == 1
    return rows.join(F.broadcast(pages), (F.col("page") == page) & is_set, "left_semi")


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs (hub, member) of different texts sharing a bucket whose first or last text is the hub."""
    members = texts.select("content", F.explode("bands").alias("band"))
    ends = members.groupBy("band").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high")
    hubs = F.when(F.col("content") == F.col("high"), F.array("low")).otherwise(F.array("low", "high"))
    near = members.join(ends, "band").where("content > low")
    return near.select(F.explode(hubs).alias("hub"), F.col("content").alias("member")).distinct()


def _multisets(texts: DataFrame) -> DataFrame:
    """content and shingles: the multiset of each text as a set of hashes, a repeated shingle having one for each time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                doc, key, count = shingles(chunk)
                turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                every = np.repeat(key, count) ^ mix(turn.astype(np.uint64))
                ends = np.concatenate([[0], np.cumsum(np.bincount(doc, weights=count, minlength=len(chunk)))]).astype(np.int64)
                rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(chunk), [None, pa.py_buffer(8 * ends), pa.py_buffer(every)])
                contents = batch.column(0).slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays([contents, rows.cast(pa.binary())], names=["content", "shingles"])

    return texts.select("content", "text").mapInArrow(run, "content binary, shingles binary")


def _mixed_buckets(signed: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of buckets that hold several classes and uncompared pairs: band, low, high, block, content and component.

    A text is listed for every pair of blocks (low, high) in which it has to be
    compared.  The largest class of a bucket has blocks of its own, which do not meet
    each other.
    """
    named = signed.join(labels.withColumnRenamed("node", "content"), "content", "left")
    named = named.select("content", F.coalesce("component", "content").alias("component"), (8 * F.col("size")).alias("bytes"), "bands")
    members = named.select("content", "component", "bytes", F.explode("bands").alias("band"))
    held = members.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    buckets = held.groupBy("band").agg(
        F.sum("n").alias("n"), F.count("*").alias("classes"), F.sum("bytes").alias("all"), F.max(F.struct("bytes", "component")).alias("largest")
    )
    # Up to three texts, the first and last one have met all others.
    mixed = buckets.where("n > 3 AND classes > 1").select(
        "band",
        F.col("largest.component").alias("main"),
        F.ceil((F.col("all") - F.col("largest.bytes")) / BLOCK_BYTES).alias("others"),
        F.ceil(F.col("largest.bytes") / BLOCK_BYTES).alias("mains"),
    )
    rows = members.join(mixed, "band").withColumn("is_main", F.col("component") == F.col("main"))
    place = F.xxhash64("content")
    block = F.when(F.col("is_main"), F.col("others") + F.pmod(place, F.col("mains"))).otherwise(F.pmod(place, F.col("others")))
    met = F.col("others") + F.when(F.col("is_main"), 0).otherwise(F.col("mains"))
    rows = rows.select("band", "content", "component", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), met - 1)).alias("with"))
    return rows.select("band", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "content", "component")


class _Texts:
    """The shingles of a group of texts, and the classes found so far."""

    def __init__(self, table: pa.Table):
        shingles_of = table["shingles"].combine_chunks()
        self.keys = np.frombuffer(b"".join(shingles_of.to_pylist()), np.uint64)
        self.size = pc.binary_length(shingles_of).to_numpy() // 8
        self.start = np.cumsum(self.size) - self.size
        self.label = table["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()

    def _of(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = self.size[texts]
        row = np.repeat(np.arange(len(texts)), size)
        return row, self.keys[np.arange(size.sum()) + np.repeat(self.start[texts] - (np.cumsum(size) - size), size)]

    def similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which texts on the left are linked to which on the right."""
        (row, key), (column, other) = self._of(left), self._of(right)
        shared = np.intersect1d(key, other)
        both = np.zeros((len(left), len(right)), np.float32)
        sides = []
        for at, keys in ((row, key), (column, other)):
            place = np.searchsorted(shared, keys)
            known = np.flatnonzero(place < len(shared))
            known = known[shared[place[known]] == keys[known]]
            known = known[np.argsort(place[known])]
            sides.append((at[known], place[known]))
        for first in range(0, len(shared), _SHARED):
            holds = []
            for n, (at, place) in zip(both.shape, sides, strict=True):
                a, b = np.searchsorted(place, [first, first + _SHARED])
                part = np.zeros((n, min(_SHARED, len(shared) - first)), np.float32)
                part[at[a:b], place[a:b] - first] = 1
                holds.append(part)
            both += holds[0] @ holds[1].T
        return both >= (SIMILARITY - 1e-12) * (self.size[left][:, None] + self.size[right] - both)

    def links(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links between the two sides that join two classes each; the classes are joined."""
        apart = self.label[left][:, None] != self.label[right]
        left, right = left[apart.any(axis=1)], right[apart.any(axis=0)]
        if not len(left):
            return
        near = self.similar(left, right)
        while True:
            open_pairs = near & (self.label[left][:, None] != self.label[right])
            some = np.flatnonzero(open_pairs.any(axis=1))
            if not len(some):
                return
            for x, y in zip(left[some].tolist(), right[open_pairs[some].argmax(axis=1)].tolist(), strict=True):
                if self.label[x] != self.label[y]:
                    self.label[self.label == self.label[y]] = self.label[x]
                    yield x, y


def _links_inside(mixed: DataFrame, multisets: DataFrame) -> DataFrame:
    """Links (a, b) that join the classes of each bucket."""

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts of one class stand together, so that most comparisons see few classes.
        table = pa.Table.from_batches(batches).sort_by([("block", "ascending"), ("component", "ascending")])
        texts, block = _Texts(table), table["block"].to_numpy()
        one, two = np.flatnonzero(block == key[1].as_py()), np.flatnonzero(block == key[2].as_py())
        found = [
            link
            for i in range(0, len(one), _TILE)
            for j in range(i if key[1] == key[2] else 0, len(two), _TILE)
            for link in texts.links(one[i : i + _TILE], two[j : j + _TILE])
        ]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        content = table["content"].combine_chunks()
        yield pa.RecordBatch.from_arrays([content.take(pa.array(a)), content.take(pa.array(b))], names=["a", "b"])

    return mixed.join(multisets, "content").groupBy("band", "low", "high").applyInArrow(run, "a binary, b binary")


def overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets of each pair of texts."""
    left, right = left.cast(pa.large_string()), right.cast(pa.large_string())
    size = np.cumsum(pc.add(pc.binary_length(left), pc.binary_length(right)).to_numpy())
    out, at = np.zeros(len(left)), 0
    while at < len(left):
        # As many pairs as fit a chunk, so that long texts do not add up.
        done = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, done + CHUNK_BYTES, "right")))
        turns = pa.array(np.arange(2 * (to - at)).reshape(2, -1).T.reshape(-1))
        both = pa.concat_arrays([left.slice(at, to - at), right.slice(at, to - at)]).take(turns)
        (chunk,) = chunks(both, 1 << 62)
        doc, key, count = shingles(chunk)
        pair = doc // 2
        total = np.bincount(pair, weights=count, minlength=to - at)
        mixed = key ^ mix(pair.astype(np.uint64) + np.uint64(1))
        order = np.argsort(mixed)
        same = np.flatnonzero(mixed[order][1:] == mixed[order][:-1])
        x, y = order[same], order[same + 1]
        smaller = np.bincount(pair[x], weights=np.minimum(count[x], count[y]), minlength=to - at)
        out[at:to] = smaller / np.maximum(total - smaller, 1)
        at = to
    return out


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = pa.array(overlaps(batch.column(2), batch.column(3)) >= SIMILARITY - 1e-12)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(near), batch.column(1).filter(near)], names=["a", "b"])

    hubs = texts.select(F.col("content").alias("hub"), F.col("text").alias("hub_text"))
    members = texts.select(F.col("content").alias("member"), F.col("text").alias("member_text"))
    both = pairs.join(hubs, "hub").join(members, "member").select("hub", "member", "hub_text", "member_text")
    return both.mapInArrow(run, "a binary, b binary")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in ``links`` (a, b).

    Every round each component joins its smallest neighbour, and links are
    rewritten between the joined components; each round is stored, so that a
    lost executor repeats one round at most.
    """
    folder = job_dir(spark, "components", fresh=True)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")
    left = stored(links.select(both).select("e.a", "e.b").where("a <> b").distinct(), "links-0")
    labels, turn = None, 0
    while not left.isEmpty():
        turn += 1
        step = left.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("up"))
        step = stored(step, f"step-{turn}")
        higher = step.select(F.col("node").alias("up"), F.col("up").alias("top"))
        step = step.join(higher, "up").select("node", F.col("top").alias("component"))
        step = stored(step, f"jump-{turn}")
        if labels is None:
            labels = step
        else:
            moved = step.select(F.col("node").alias("component"), F.col("component").alias("to"))
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
            labels = stored(labels, f"labels-{turn}")
        ends = left.join(step.select(F.col("node").alias("a"), F.col("component").alias("x")), "a")
        ends = ends.join(step.select(F.col("node").alias("b"), F.col("component").alias("y")), "b")
        left = stored(ends.select(F.col("x").alias("a"), F.col("y").alias("b")).where("a <> b").distinct(), f"links-{turn}")
    return labels if labels is not None else left.select(F.col("a").alias("node"), F.col("b").alias("component"))


def classes(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Near-duplicate classes of ``docs``: the rows as (key, content), and the texts as (content, component, class_id, class_size).

    ``class_id`` is the smallest id in the class, ``class_size`` its number of rows,
    ``component`` its smallest content hash, which stays unique where ids repeat.
    """
    folder = job_dir(spark, "near_duplicates", fresh=True)
    _sketch(docs, id_column, text_column).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    signed = sketches.groupBy("content").agg(F.first("bands").alias("bands"), F.first("size").alias("size"))
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(content_hash(text).alias("content"), text.alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Only texts that are compared move, and copies of one as one.  A text that is
    # alone in all its buckets is never compared, so later steps leave it out too.
    pairs = stored(_candidates(signed), "pairs")
    compared = stored(pairs.select(F.explode(F.array("hub", "member")).alias("content")).distinct(), "compared")
    texts = _possible(rows, compared).join(compared, "content", "left_semi").groupBy("content").agg(F.first("text").alias("text"))
    texts = stored(texts, "texts")
    links = stored(_links(pairs, texts), "links")
    labels = components(spark, links)
    mixed = stored(_mixed_buckets(signed.join(compared, "content", "left_semi"), labels), "mixed")
    if not mixed.isEmpty():
        unsettled = stored(mixed.select("content").distinct(), "unsettled")
        unsettled_texts = texts.join(unsettled, "content", "left_semi")
        links = stored(_links_inside(mixed, stored(_multisets(unsettled_texts), "multisets")), "links-inside")
        if not links.isEmpty():
            labels = components(spark, links.union(labels.select("node", "component")))
    counted = sketches.groupBy("content").agg(F.min("key").alias("key"), F.count("*").alias("n"))
    counted = counted.join(labels.withColumnRenamed("node", "content"), "content", "left")
    counted = counted.withColumn("component", F.coalesce("component", "content"))
    sizes = counted.groupBy("component").agg(F.min("key").alias("class_id"), F.sum("n").alias("class_size"))
    return sketches.select("key", "content"), counted.join(sizes, "component").select("content", "component", "class_id", "class_size")


def keep_one(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of every near-duplicate class, the one with the smallest id, with all its columns."""
    rows, labelled = classes(spark, docs, id_column, text_column)
    named = rows.distinct().join(labelled, "content").where(F.col("key").eqNullSafe(F.col("class_id")))
    # Different texts of a class can share the smallest id: one of them stays.
    stay = named.groupBy("component").agg(F.min("content").alias("content"), F.first("class_id").alias("class_id"))
    stay = stay.select(F.struct("class_id", "content").alias("which"))

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    which = F.struct(F.col(id_column).alias("class_id"), content_hash(text).alias("content"))
    packed = docs.select(which.alias("which"), F.struct("*").alias("row"))

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Repeated rows collapse before the shuffle, however many there are.
        for batch in batches:
            ids, contents = batch.column(0).flatten()
            first = {}
            for i, which in enumerate(zip(ids.to_pylist(), contents.to_pylist(), strict=True)):
                first.setdefault(which, i)
            yield batch if len(first) == len(batch) else batch.take(pa.array(first.values()))

    kept = packed.mapInArrow(once, packed.schema).join(stay, "which", "left_semi").dropDuplicates(["which"])
    return kept.select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    bound_batches(spark)
    rows, labelled = classes(spark, read_table(spark, tables_dir, "documents"))
    return rows.join(labelled, "content").select(F.col("key").alias("doc_id"), "class_id", "class_size")
