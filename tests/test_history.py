"""History checks, sketches and the remaining jobs without reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockflow.functions import snapshot_day
from stockflow.operators import history
from stockflow.operators.enrich import label_node_kind
from stockflow.plans import  quality
from stockflow.sources import lookups


@pytest.fixture(scope="module")
def snaps(spark, sf01):
    return spark.read.parquet(os.path.join(sf01, "replica_snapshots.parquet"))


def test_approx_distinct_blocks_within_tolerance(snaps):
    est = history.approx_distinct_blocks(snaps)
    exact = snaps.groupBy(snapshot_day("now_sec").alias("now"), "node_name").agg(
        F.count_distinct("block_name").alias("exact")
    )
    rows = est.join(exact, ["now", "node_name"]).collect()
    assert len(rows) == exact.count() == est.count()
    errors = [abs(r.n_blocks - r.exact) / r.exact for r in rows]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_rank_error(spark, snaps, sf01):
    nodes = lookups.storage_nodes(spark.read.parquet(os.path.join(sf01, "storage_nodes.parquet")))
    latest = snaps.filter(snapshot_day("now_sec") == snaps.agg(F.max(snapshot_day("now_sec"))).first()[0])
    labelled = label_node_kind(latest, nodes)
    est = {r.node_kind: (r.p50, r.p99) for r in history.approx_size_quantiles(labelled).collect()}
    values: dict[str, list[float]] = {}
    for r in labelled.filter(F.col("br_node_bytes").isNotNull()).select("node_kind", "br_node_bytes").collect():
        values.setdefault(r.node_kind, []).append(r.br_node_bytes)
    assert set(est) == set(values)
    for kind, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, got in zip((0.5, 0.99), est[kind]):
            lo = sum(v < got for v in vs)
            hi = sum(v <= got for v in vs)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_dedupe_leaves_one_row_per_replica_instant(snaps):
    out = history.dedupe_deliveries(snaps)
    assert out.count() == out.select("now_sec", "block_name", "node_name").distinct().count()
    first = snaps.groupBy("now_sec", "block_name", "node_name").agg(F.min("loaded_at").alias("loaded_at"))
    assert out.join(first, ["now_sec", "block_name", "node_name", "loaded_at"], "left_anti").count() == 0


def test_missing_days_and_late_deliveries_by_brute_force(snaps):
    days = {r.d for r in snaps.select(snapshot_day("now_sec").alias("d")).distinct().collect()}
    lo, hi = min(days), max(days)
    import datetime as dt

    span = {lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)}
    assert {r.day for r in history.missing_days(snaps).collect()} == span - days
    deliveries = [tuple(r) for r in snaps.select("dump_dir", "now_sec", "loaded_at").distinct().collect()]
    late = {d for d in deliveries if any(o[1] > d[1] and o[2] < d[2] for o in deliveries)}
    assert {(r.dump_dir, r.now_sec, r.loaded_at) for r in history.late_deliveries(snaps).collect()} == late


def test_lookup_listing_rejects_repeated_ids(spark):
    groups = spark.createDataFrame([(1, "a"), (1, "b")], "user_group_id bigint, user_group_name string")
    nodes = spark.createDataFrame([(5, "N", "Disk", "t")], "node_id bigint, node_name string, node_kind string, node_technology string")
    with pytest.raises(Exception, match="repeats id 1"):
        lookups.lookup_listing(groups, nodes).collect()


def test_dedupe_job_writes_a_table_each_run(spark, sf001):
    a = sorted(quality.dedupe_deliveries(spark, sf001).collect())
    b = sorted(quality.dedupe_deliveries(spark, sf001).collect())
    assert a == b


def test_arrival_latency_ranks(snaps):
    est = {r.node_name: r for r in history.arrival_latency(snaps).collect()}
    per_replica = snaps.groupBy("block_name", "node_name").agg(
        ((F.min("replica_time_create") - F.min("block_time_create")) / 3600.0).alias("h")
    ).filter(F.col("h").isNotNull()).collect()
    values: dict[str, list[float]] = {}
    for r in per_replica:
        values.setdefault(r.node_name, []).append(r.h)
    assert set(est) == set(values)
    for node, vs in values.items():
        vs.sort()
        n = len(vs)
        assert est[node].n_replicas == n
        for q, got in ((0.5, est[node].median_hours), (0.9, est[node].p90_hours)):
            lo, hi = sum(v < got for v in vs), sum(v <= got for v in vs)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
