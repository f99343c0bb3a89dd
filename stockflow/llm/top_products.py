"""Exact search for the vectors with the largest inner products.

Every vector belongs to the cell of its nearest pivot, large cells are split into
shards, and every shard builds a ball tree.  No vector of a ball scores higher than
query . centre + |query| * radius, so a node is opened only for the queries whose
current k-th score it could still beat, the most promising node first.  Every query
first searches its own shard; the k-th score found there is the bar it takes to the
other cells, of which it visits only those whose ball could beat it.

Vectors are integers, so scores and ties are exact.

Defined cases: null vectors and vectors with a null or non-finite component take
no part; shorter vectors count as filled up with zeros; of equal scores the
smaller id comes first, a null id last; repeated rows are vectors and queries of
their own; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.runtime import job_dir
from stockflow.sources.tables import read_table

SHARD_ROWS = 16_384
SHARD_QUERIES = 131_072
#: Most pivots; they decide how many shards a query can pass over, never the result.
PIVOTS = 1024
LEAF = 64
_LAST = np.iinfo(np.int64).max
_NO_SCORE = -(2**62)
# Share of |query| * |vector| that rounding in doubles stays below.
_ROUNDING = 1e-11


def highest_score(queries: np.ndarray, lengths: np.ndarray, centre: np.ndarray, radius: np.ndarray | float, longest: float) -> np.ndarray:
    """What no vector within ``radius`` of ``centre`` scores above, for vectors of length ``longest`` at most."""
    return np.floor(queries @ centre + lengths * (radius + _ROUNDING * longest) + 1e-6)


class BallTree:
    """Nested balls around vectors; ``ids`` must ascend."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        # Whole numbers for exact scores, doubles for distances and for scores that doubles hold exactly.
        self.whole, self.vectors, self.ids = vectors, vectors.astype(float), ids
        self.longest = math.sqrt((self.vectors**2).sum(axis=1).max(initial=0))
        self.nodes: list[tuple[np.ndarray, float, int, np.ndarray | None, int, int]] = []
        self.root = self._build(np.arange(len(ids))) if len(ids) else None

    def _build(self, rows: np.ndarray) -> int:
        points = self.vectors[rows]
        centre = points.mean(axis=0)
        away = ((points - centre) ** 2).sum(axis=1)
        radius, smallest = math.sqrt(away.max()), int(self.ids[rows].min())
        if len(rows) <= LEAF:
            node = (centre, radius, smallest, rows, -1, -1)
        else:
            one = points[away.argmax()]
            other = points[((points - one) ** 2).sum(axis=1).argmax()]
            # Equal vectors are halved by id, so that later halves can be passed over.
            order = np.argsort(points @ (other - one), kind="stable")
            half = len(rows) // 2
            node = (centre, radius, smallest, None, self._build(np.sort(rows[order[:half]])), self._build(np.sort(rows[order[half:]])))
        self.nodes.append(node)
        return len(self.nodes) - 1

    def search(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, skip: np.ndarray) -> None:
        """Improve the k best ``scores`` and ``ids`` of every query in place; ``skip`` is each query's own row or -1."""
        if self.root is None or not len(queries):
            return
        whole, queries = queries, queries.astype(float)
        lengths = np.sqrt((queries**2).sum(axis=1))
        in_doubles = lengths.max() * self.longest < 2**52

        def bound(node: int, some: np.ndarray) -> np.ndarray:
            centre, radius, *_ = self.nodes[node]
            return highest_score(queries[some], lengths[some], centre, radius, self.longest)

        def able(node: int, some: np.ndarray, highest: np.ndarray) -> np.ndarray:
            last = scores[some, -1]
            return (highest > last) | ((highest == last) & (self.nodes[node][2] < ids[some, -1]))

        everyone = np.arange(len(queries))
        highest = bound(self.root, everyone)
        waiting = [(-highest.max(), self.root, everyone, highest)]
        while waiting:
            _, node, some, highest = heapq.heappop(waiting)
            some = some[able(node, some, highest)]
            if not len(some):
                continue
            _, _, _, rows, left, right = self.nodes[node]
            if rows is None:
                for child in (left, right):
                    highest = bound(child, some)
                    on = able(child, some, highest)
                    if on.any():
                        heapq.heappush(waiting, (-highest[on].max(), child, some[on], highest[on]))
                continue
            found = (queries[some] @ self.vectors[rows].T).astype(np.int64) if in_doubles else whole[some] @ self.whole[rows].T
            found[rows[None, :] == skip[some][:, None]] = _NO_SCORE
            better = found.max(axis=1) >= scores[some, -1]
            some, found = some[better], found[better]
            all_scores = np.concatenate([scores[some], found], axis=1)
            all_ids = np.concatenate([ids[some], np.broadcast_to(self.ids[rows], found.shape)], axis=1)
            all_ids = np.where(all_scores == _NO_SCORE, _LAST, all_ids)
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, : scores.shape[1]]
            scores[some] = np.take_along_axis(all_scores, best, axis=1)
            ids[some] = np.take_along_axis(all_ids, best, axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < pc.list_value_length(column).to_numpy(zero_copy_only=False)[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _to_cells(pivots: np.ndarray):
    """Adds to every vector its cell, the nearest pivot, its distance from the pivot and its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = (pivots**2).sum(axis=1)
        for batch in batches:
            points = _matrix(batch.column("vector"), pivots.shape[1]).astype(float)
            cell = (2 * points @ pivots.T - squares).argmax(axis=1)
            away, length = (np.sqrt((x**2).sum(axis=1)) for x in (points - pivots[cell], points))
            names = [*batch.schema.names, "cell", "away", "length"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away), pa.array(length)], names=names)

    return run


class Cells:
    """The balls around the pivots that have vectors."""

    def __init__(self, cells: list[int], pivots: np.ndarray, radius: list[float], longest: list[float], smallest: list[int]):
        self.cells, self.pivots = np.array(cells, np.int64), pivots[cells]
        self.radius, self.longest, self.smallest = np.array(radius), max(longest, default=0.0), np.array(smallest, np.int64)

    def reached(self, queries: np.ndarray, bar: np.ndarray, bar_id: np.ndarray) -> np.ndarray:
        """For every query and cell: whether a vector there could come before the query's bar."""
        lengths = np.sqrt((queries**2).sum(axis=1))[:, None]
        highest = highest_score(queries, lengths, self.pivots.T, self.radius, self.longest)
        bar, bar_id = bar[:, None], bar_id[:, None]
        return (highest > bar) | ((highest == bar) & (self.smallest < bar_id))

    def choose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the column ``cells`` of the queries by the cells that they have to visit."""
        for batch in batches:
            queries = _matrix(batch.column("vector"), self.pivots.shape[1]).astype(float)
            reached = self.reached(queries, batch.column("bar").to_numpy(), batch.column("bar_id").to_numpy())
            ends = np.concatenate([[0], reached.sum(axis=1).cumsum()]).astype(np.int32)
            cells = pa.ListArray.from_arrays(pa.array(ends), pa.array(self.cells[np.nonzero(reached)[1]]))
            yield batch.set_column(batch.schema.get_field_index("cells"), "cells", cells)


def _search_shard(k: int):
    """Search of one shard for its queries, whose columns ``bar`` and ``bar_id`` hold the k-th result so far."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"row": pa.array([], pa.binary()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        left = left.sort_by("id")
        width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (left, right))
        ids = left["id"].to_numpy()
        rows = {row: i for i, (row, copy) in enumerate(zip(left["row"].to_pylist(), left["copy"].to_pylist(), strict=True)) if copy == 1}
        n = right.num_rows
        scores, found = np.full((n, k), _NO_SCORE), np.full((n, k), _LAST)
        # The bar stands in the last place: only what beats it comes before it.
        scores[:, -1], found[:, -1] = right["bar"].to_numpy(), right["bar_id"].to_numpy()
        barred = right["bar"].to_numpy() != _NO_SCORE
        scores[barred] = right["bar"].to_numpy()[barred][:, None]
        found[barred] = right["bar_id"].to_numpy()[barred][:, None]
        skip = np.array([rows.get(r, -1) for r in right["row"].to_pylist()], np.int64)
        BallTree(_matrix(left["vector"], width), ids).search(_matrix(right["vector"], width), scores, found, skip)
        new = (scores != _NO_SCORE) & ~(barred[:, None] & (scores == right["bar"].to_numpy()[:, None]) & (found == right["bar_id"].to_numpy()[:, None]))
        query, place = np.nonzero(new)
        return pa.table({"row": right["row"].take(pa.array(query)), "id": found[query, place], "score": scores[query, place]})

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best results of every query row as a sorted array ``top`` of (lost, id)."""
    order = F.struct((-F.col("score")).alias("lost"), "id")
    return found.groupBy("row").agg(F.slice(F.array_sort(F.collect_list(order)), 1, k).alias("top"))


def _pivots(known: DataFrame, n: int, width: int) -> np.ndarray:
    """Up to ``n`` different vectors, at least one, picked by hash."""
    some = _matrix(known.orderBy(F.xxhash64("row")).select("vector").limit(4 * n).toArrow()["vector"], width)
    _, first = np.unique(some, axis=0, return_index=True)
    return some[np.sort(first)[:n]].astype(float) if len(some) else np.zeros((1, width))


def top_products(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best vectors for every query.

    ``vectors`` has vec_id and vector (an array of integers); ``is_query`` is a
    condition on vec_id.  A query's own row is no result.
    """
    folder = job_dir(spark, "top_products", fresh=True)
    known = vectors.where("vector is not null and forall(vector, x -> x is not null)").groupBy("vec_id", "vector").agg(F.count("*").alias("n"))
    known = known.withColumn("row", F.struct("vec_id", "vector")).withColumn("row", F.unhex(F.md5(F.to_json("row").cast("binary"))))
    known.withColumn("query", F.coalesce(is_query, F.lit(False))).write.parquet(f"{folder}/vectors")
    known = spark.read.parquet(f"{folder}/vectors")
    copies = F.least("n", F.lit(k + 1)).cast("int")
    size = known.agg(F.sum(copies).alias("rows"), F.count_if("query").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    pivots = _pivots(known, min(PIVOTS, math.ceil((size.rows or 0) / SHARD_ROWS)), size.width or 0)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in known.schema)
    known.mapInArrow(_to_cells(pivots), f"{kinds}, cell bigint, away double, length double").write.parquet(f"{folder}/cells")
    # Read once for each side of the searches, so that Spark can tell their columns apart.
    known, asking = (spark.read.parquet(f"{folder}/cells").withColumn("id", F.coalesce("vec_id", F.lit(int(_LAST) - 1))) for _ in range(2))

    # One row per pivot at most.
    balls = known.groupBy("cell").agg(F.sum(copies).alias("rows"), F.max("away").alias("away"), F.max("length").alias("length"), F.min("id").alias("id")).collect()
    cells = Cells([b.cell for b in balls], pivots, [b.away for b in balls], [b.length for b in balls], [b.id for b in balls])
    split = np.array([math.ceil(b.rows / SHARD_ROWS) for b in balls], np.int64)
    places = F.broadcast(spark.createDataFrame(pa.table({"cell": cells.cells, "begin": split.cumsum() - split, "split": split})))

    parts = max(1, math.ceil(size.queries / SHARD_QUERIES))
    dealt = known.join(places, "cell").select("id", "vector", "row", "begin", "split", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    dealt = dealt.select("id", "vector", "row", "copy", (F.col("begin") + F.pmod(F.xxhash64("row", "copy"), "split")).alias("shard"))
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    home = F.col("begin") + F.pmod(F.xxhash64("row", F.lit(1)), "split")
    queries = asking.where("query").join(places, "cell").select("row", "vector", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias("part"), home.alias("home"))
    search, schema = _search_shard(k), "row binary, id bigint, score bigint"

    def searched(asked: DataFrame) -> DataFrame:
        return dealt.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInArrow(search, schema)

    first = queries.withColumnRenamed("home", "shard").withColumns({"bar": F.lit(_NO_SCORE), "bar_id": F.lit(int(_LAST))})
    searched(first).write.parquet(f"{folder}/first")
    found = spark.read.parquet(f"{folder}/first")
    if split.sum() > 1:
        bars = _best(found, k).select("row", F.get("top", F.lit(k - 1)).alias("last"))
        barred = queries.join(bars, "row", "left").select(
            "row", "vector", "part", "home", F.coalesce(-F.col("last.lost"), F.lit(_NO_SCORE)).alias("bar"),
            F.coalesce("last.id", F.lit(int(_LAST))).alias("bar_id"), F.array().cast("array<bigint>").alias("cells"),
        )
        rest = barred.mapInArrow(cells.choose, barred.schema).withColumn("cell", F.explode("cells")).drop("cells").join(places, "cell")
        rest = rest.withColumn("shard", F.explode(F.sequence("begin", F.col("begin") + F.col("split") - 1))).where("shard != home")
        found = found.unionByName(searched(rest.select("row", "vector", "part", "shard", "bar", "bar_id")))
    top = _best(found, k).join(known.where("query").select("row", F.col("vec_id").alias("query_id"), "n"), "row")
    each = top.withColumn("_", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n")))).select("query_id", F.posexplode("top").alias("place", "hit"))
    return each.select(
        "query_id", (F.col("place") + 1).alias("rank"), F.nullif(F.col("hit.id"), F.lit(int(_LAST) - 1)).alias("vec_id"), (-F.col("hit.lost")).alias("score")
    )


def scaled(embedding: Column) -> Column:
    """floor(256 x) of every component; null if a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * 256)))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the largest inner products for every fiftieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_products(spark, vectors, F.col("vec_id") % 50 == 0)
