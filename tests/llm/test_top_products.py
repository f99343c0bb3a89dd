"""Inner-product search against brute force over all rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm import top_products as tp


def brute(rows, divisor, k=5):
    good = [(i, v) for i, v in rows if v is not None]
    out = []
    for at, (q, x) in enumerate(good):
        if q is not None and q % divisor == 0:
            hits = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), i is None, i or 0) for n, (i, y) in enumerate(good) if n != at)
            out += [(q, r + 1, None if missing else i, -s) for r, (s, missing, i) in enumerate(hits[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_rows", [70, 10_000])
def test_matches_brute_force_with_ties_copies_and_nulls(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(tp, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(tp, "SHARD_QUERIES", 20)
    rng = random.Random(8)
    rows = [(i, [rng.randint(-3, 3) for _ in range(6)]) for i in range(250)]
    rows += [(i, [3, 3, 3, 0, 0, 0]) for i in range(300, 400)] + rows[:6] + [(5, None), (None, [9] * 6), (10, [1] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = [tuple(r) for r in tp.top_products(spark, vectors, F.col("vec_id") % 5 == 0).collect()]
    assert sorted(got, key=str) == brute(rows, 5)


def test_scores_beyond_the_precision_of_doubles(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1, 1]) * (2**29 + rng.randrange(9)) for _ in range(4)]) for i in range(150)]
    got = tp.top_products(spark, spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 10 == 0)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute(rows, 10)


def test_far_cells_are_passed_over_without_losing_results(spark, monkeypatch):
    monkeypatch.setattr(tp, "SHARD_ROWS", 50)
    rng = random.Random(4)
    rows = [(i, [100 * (i % 6 == j) + rng.randint(-2, 2) for j in range(6)]) for i in range(600)]
    got = tp.top_products(spark, spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 7 == 0)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute(rows, 7)

    pivots = 100.0 * np.eye(6)
    cells = tp.Cells(list(range(6)), pivots, [5.0] * 6, [110.0] * 6, list(range(6)))
    assert (cells.reached(pivots, np.full(6, 9_900), np.full(6, 99)) == np.eye(6, dtype=bool)).all()
    # An equal score counts only with a smaller id.
    assert cells.reached(pivots[:1], np.array([10_500]), np.array([0])).sum() == 0
    assert cells.reached(pivots[:1], np.array([10_500]), np.array([1])).sum() == 1


def test_scaling_drops_what_is_not_finite(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,)]
    got = spark.createDataFrame(rows, "e array<float>").select(tp.scaled(F.col("e")).alias("v")).collect()
    assert [r.v for r in got] == [[128, -1], None, None, None, None]


def test_few_or_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in tp.top_products(spark, vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
    assert tp.top_products(spark, vectors.limit(0), F.col("vec_id") == 0).count() == 0
