"""Ranked word search of many queries over one corpus, sharing the work between queries.

A document's score for a query is a sum over the query's terms, so queries that
share terms share parts of their sums.

1. The queries are taken in blocks of bounded size.  Terms that occur in exactly
   the same queries of a block form one set with one partial sum.
2. Sets that several queries hold side by side (in the order of how many queries
   hold them) are added up pairwise, and the new sums again, until no pair is
   shared.  The result is an acyclic graph: every node is the sum of two others,
   and every query adds up the few nodes that are left to it.
3. One pass over the documents counts them, their terms, and in how many
   documents each term stands.
4. A second pass computes the partial sums of each document once, adds them up
   along the graph for all queries together, and keeps the best documents of
   every query; the best of all tasks are ranked at the end.

Scores are whole numbers (BM25 with fixed-point parts), so they do not depend on
the order of adding up.

Defined cases: null and empty texts have no terms; documents that share no term
with a query are not returned for it, so a query without terms has no rows;
repeated documents are ranked one after the other, null ids last; repeated
queries (same id and text) count once; an empty table on either side gives an
empty result.  Other columns of both inputs are ignored.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.batches import bound_batches
from stockflow.llm.spans import Chunk, byte_set, chunks
from stockflow.sources.tables import read_table

BEST = 20
#: Characters of query text prepared and sent to the tasks at once.
BLOCK_CHARS = 1 << 20
#: Partial sums held at once: nodes of the graph times documents.
_CELLS = 1 << 22

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_SEPARATOR = byte_set(bytes(i for i in range(128) if not chr(i).isalnum()))


class Queries:
    """A block of query texts: their terms, and the graph of the partial sums they share."""

    def __init__(self, texts: list[str | None]):
        terms: list[Counter] = []
        for chunk in chunks(pa.array(texts, pa.string())):
            words = chunk.cut(_SEPARATOR)
            hashes = chunk.hashes(words, lower=True)
            ends = np.searchsorted(words.doc, np.arange(len(chunk) + 1))
            terms += [Counter(hashes[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.vocabulary = np.array(sorted(set().union(*terms)), np.uint64)
        holders = defaultdict(list)
        for query, counted in enumerate(terms):
            for term, times in counted.items():
                holders[term].append((query, times))
        # Terms held alike by the same queries share one set; a query holding it more than once, a multiple of it.
        sets = {key: k for k, key in enumerate(dict.fromkeys(tuple(holders[t]) for t in self.vocabulary.tolist()))}
        self.set_of_term = np.array([sets[tuple(holders[t])] for t in self.vocabulary.tolist()], np.int64)
        self.n_sets = len(sets)
        multiples: dict[tuple[int, int], int] = {}
        held: list[list[int]] = [[] for _ in texts]
        for key, k in sets.items():
            for query, times in key:
                held[query].append(k if times == 1 else multiples.setdefault((k, times), self.n_sets + len(multiples)))
        self.multiples = np.array(list(multiples), np.int64).reshape(-1, 2)
        self.layers = self._share(held, self.n_sets + len(multiples))
        self.n_nodes = self.n_sets + len(multiples) + sum(len(layer) for layer in self.layers)
        self.asked = np.array([q for q, nodes in enumerate(held) if nodes], np.int64)
        self.nodes = np.array([node for nodes in held for node in nodes], np.int64)
        sizes = [len(held[q]) for q in self.asked]
        self.starts = np.cumsum([0, *sizes[:-1]]) if sizes else np.zeros(0, np.int64)

    @staticmethod
    def _share(held: list[list[int]], n_nodes: int) -> list[np.ndarray]:
        """Replace neighbouring nodes that several queries hold by their sum, layer by layer; the summands of each layer."""
        layers = []
        while True:
            n_holders = Counter(node for nodes in held for node in nodes)
            for nodes in held:
                nodes.sort(key=lambda node: (-n_holders[node], node))
            pairs = Counter(pair for nodes in held for pair in zip(nodes, nodes[1:], strict=False))
            shared = {pair for pair, n in pairs.items() if n > 1}
            layer: dict[tuple[int, int], int] = {}
            for nodes in held:
                merged, i = [], 0
                while i < len(nodes):
                    pair = (nodes[i], nodes[i + 1]) if i + 1 < len(nodes) else None
                    following = (nodes[i + 1], nodes[i + 2]) if i + 2 < len(nodes) else None
                    if pair in shared and not (following in shared and pairs[following] > pairs[pair]):
                        merged.append(layer.setdefault(pair, n_nodes + len(layer)))
                        i += 2
                    else:
                        merged.append(nodes[i])
                        i += 1
                nodes[:] = merged
            if not layer:
                return layers
            layers.append(np.array(list(layer), np.int64))
            n_nodes += len(layer)

    def count(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms of each document, and document, term and number of every query term in it."""
        words = chunk.cut(_SEPARATOR)
        hashes = chunk.hashes(words, lower=True)
        n_terms = np.bincount(words.doc, minlength=len(chunk))
        if not len(self.vocabulary):
            return n_terms, *np.zeros((3, 0), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        places, times = np.unique(words.doc[known] * len(self.vocabulary) + at[known], return_counts=True)
        return n_terms, places // len(self.vocabulary), places % len(self.vocabulary), times

    def add_up(self, n_docs: int, doc: np.ndarray, term: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Scores of every asked query (rows) for every document, from the parts that terms add to documents."""
        sums = np.zeros((self.n_nodes, n_docs), np.int64)
        np.add.at(sums, (self.set_of_term[term], doc), part)
        at = self.n_sets
        sums[at : at + len(self.multiples)] = sums[self.multiples[:, 0]] * self.multiples[:, 1:]
        at += len(self.multiples)
        for layer in self.layers:
            sums[at : at + len(layer)] = sums[layer[:, 0]] + sums[layer[:, 1]]
            at += len(layer)
        return np.add.reduceat(sums[self.nodes], self.starts, axis=0) if len(self.asked) else np.zeros((0, n_docs), np.int64)


def statistics(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and in how many documents each query term stands."""
    size = len(queries.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                n_terms, _, term, _ = queries.count(chunk)
                total[:size] += np.bincount(term, minlength=size)
                total[size:] += (n_terms > 0).sum(), n_terms.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["what", "n"])

    counted = docs.mapInArrow(run, "what bigint, n bigint").groupBy("what").agg(F.sum("n").alias("n"))
    total = np.zeros(size + 2, np.int64)
    for what, n in counted.collect():
        total[what] = n
    return int(total[size]), int(total[size + 1]), total[:size]


def _relative_length(n_terms: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """A document's length in percent of the mean, a quarter of it counting."""
    if 25 * int(n_terms.max(initial=0)) * n_docs < 1 << 63:
        return 75 + 25 * n_terms * n_docs // max(all_terms, 1)
    return np.array([75 + 25 * n * n_docs // all_terms for n in n_terms.tolist()], np.int64)


def _best(found: pa.Table, best: int) -> pa.Table:
    """The highest-scoring rows of each query, ties by id."""
    order = pc.sort_indices(found, [("query", "ascending"), ("score", "descending"), ("key", "ascending")])
    found = found.take(order)
    query = found["query"].to_numpy()
    return found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < best))


def _block_scores(docs: DataFrame, queries: Queries, best: int) -> DataFrame:
    """query (number in the block), key and score of the best documents of each task."""
    n_docs, all_terms, held_by = statistics(docs, queries)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
    step = max(1, _CELLS // max(queries.n_nodes, 1))

    def scored(chunk: Chunk) -> Iterator[tuple[int, np.ndarray]]:
        n_terms, doc, term, times = queries.count(chunk)
        length = _relative_length(n_terms, n_docs, all_terms)
        part = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * length[doc]))
        for first in range(0, len(chunk), step):
            a, b = np.searchsorted(doc, [first, first + step])
            yield first, queries.add_up(min(step, len(chunk) - first), doc[a:b] - first, term[a:b], part[a:b])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, bar = None, np.ones(len(queries.asked), np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                for first, scores in scored(chunk):
                    # Only documents that reach the query's last kept score can still enter.
                    row, column = np.nonzero(scores >= bar[:, None])
                    if not len(row):
                        continue
                    keys = batch.column(0).take(pa.array(column + first + chunk.first))
                    found = pa.table({"query": row, "key": keys, "score": scores[row, column]})
                    kept = _best(pa.concat_tables([kept, found]) if kept else found, best)
                    query, n = np.unique(kept["query"].to_numpy(), return_counts=True)
                    full = n == best
                    bar[query[full]] = kept["score"].to_numpy()[np.cumsum(n)[full] - 1]
        if kept:
            kept = kept.set_column(0, "query", pa.array(queries.asked[kept["query"].to_numpy()]))
            yield from kept.combine_chunks().to_batches()

    return docs.mapInArrow(run, f"query bigint, key {docs.schema['key'].dataType.simpleString()}, score bigint")


def search(
    docs: DataFrame,
    items: DataFrame,
    best: int = BEST,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """item, rank (from 1), key and score of the ``best`` documents for each of ``items``."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("key"), F.col(text_column).cast("string").alias("text"))
    items = items.select(F.col(item_column).alias("item"), F.col(item_text_column).cast("string").alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(k, r.item) for k, r in enumerate(rows)], f"query bigint, item {items.schema['item'].dataType.simpleString()}")
        part = _block_scores(docs, Queries([r.text for r in rows]), best).join(F.broadcast(names), "query")
        part = part.withColumn("block", F.lit(block))
        found = part if found is None else found.union(part)
    ranked = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best).select("item", "rank", "key", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    bound_batches(spark)
    found = search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")
