"""Physical plan shape: no Python in the plan, broadcast lookups, pushed filters, shuffle counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stockflow.operators import delta
from stockflow.plans import aggregates, flow, labels, occupancy, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    occupancy.occupancy_by_group_tier_era_kind,
    occupancy.multi_level_occupancy,
    occupancy.node_kind_daily_stock,
    aggregates.xfer_bytes_all_functions,
    flow.node_delta,
    flow.data_tier_delta,
    labels.enrich_snapshot,
    quality.lookup_id_check,
    quality.dataset_replica_count,
    quality.replica_arrival_latency,
    occupancy.replica_copies_by_tier,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert op not in plan


def test_lookups_are_broadcast_and_scan_is_pruned(spark, sf001):
    plan = _plan(occupancy.occupancy_by_group_tier_era_kind(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "ReadSchema: struct<dataset_name:string,node_id:bigint,br_node_bytes:double,br_user_group_id:bigint>" in plan


@pytest.mark.parametrize("combine_copies,shuffles", [(True, 3), (False, 2)])
def test_flow_shuffles(spark, sf001, combine_copies, shuffles):
    df = spark.read.parquet(os.path.join(sf001, "replica_snapshots.parquet"))
    out = delta.node_delta(df, "br_node_bytes", dt.date(2025, 3, 1), dt.date(2025, 4, 27), 1, combine_copies)
    plan = _plan(out)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "PushedFilters: [IsNotNull(now_sec), GreaterThanOrEqual(now_sec" in plan
    assert plan.count("Window [") == 1
