"""Stock aggregation, filtering, ordering and lookup labelling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockflow.functions import snapshot_day
from stockflow.operators.enrich import enrich, label_node_kind, label_user_group
from stockflow.operators.stock import aggregate, drop_null_keys, filter_equals, sort_columns, top_rows, with_position
from stockflow.sources.lookups import DuplicateIdError, storage_nodes, user_groups

ROWS = [
    (1.0, "/P/A-v1/RAW", "b1", "N1", 1, "y", 2.0**53, 10),
    (2.0, "/P/A-v1/RAW", "b1", "N1", 1, "y", 1.0, 10),
    (3.0, "/P/B-v1/AOD", "b2", "N2", 2, "n", None, None),
    (3.0, "/P/B-v1/AOD", "b3", "N2", 2, "n", 5.0, 11),
    (4.0, None, "b4", "N1", None, "n", 7.0, 10),
]
SCHEMA = (
    "now_sec double, dataset_name string, block_name string, node_name string, node_id bigint, "
    "br_is_custodial string, br_node_bytes double, br_user_group_id bigint"
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_sum_is_exact_past_2_to_53(rows):
    out = {r.node_name: r.sum_br_node_bytes for r in aggregate(rows, ["node_name"], ["br_node_bytes"]).collect()}
    assert out["N1"] == 2**53 + 1 + 7


def test_custodial_key_in_both_spellings(rows):
    a = sorted(aggregate(rows, ["br_is_custodial"], ["br_node_bytes"]).collect())
    b = sorted(aggregate(rows, ["br_is_custiodial"], ["br_node_bytes"]).collect())
    assert a == b
    assert aggregate(rows, ["br_is_custiodial"], ["br_node_bytes"]).columns[0] == "br_is_custodial"


def test_function_per_measure_and_names(rows):
    out = aggregate(rows, ["node_name"], ["br_node_bytes", "br_node_bytes"], ["min", "mean"])
    assert out.columns == ["node_name", "min_br_node_bytes", "mean_br_node_bytes"]


def test_wrong_number_of_functions_is_rejected(rows):
    with pytest.raises(ValueError):
        aggregate(rows, ["node_name"], ["br_node_bytes", "block_files", "br_dest_bytes"], ["sum", "max"])
    with pytest.raises(ValueError):
        aggregate(rows, ["node_name"], ["br_node_bytes"], ["median"])
    with pytest.raises(ValueError):
        aggregate(rows, [], ["br_node_bytes"])


def test_first_and_last_follow_instant_order_and_keep_nulls(rows):
    out = aggregate(rows, ["node_name"], ["br_node_bytes"] * 2, ["first", "last"])
    got = {r.node_name: (r.first_br_node_bytes, r.last_br_node_bytes) for r in out.collect()}
    assert got["N1"] == (2**53, 7)
    assert got["N2"] == (None, 5)


def test_count_counts_values_not_rows(rows):
    got = {r.node_name: r.count_br_node_bytes for r in aggregate(rows, ["node_name"], ["br_node_bytes"], ["count"]).collect()}
    assert got == {"N1": 3, "N2": 1}


def test_sort_by_a_mean_measure(rows):
    out = aggregate(rows, ["node_name"], ["br_node_bytes"], ["mean"], order=["br_node_bytes"], ascending=[False])
    assert [r.node_name for r in out.collect()] == ["N1", "N2"]
    with pytest.raises(ValueError):
        aggregate(rows, ["node_name"], ["br_node_bytes"], ["mean"], order=["node_name"], ascending=[True, False])


def test_limit_keeps_the_top_rows(rows):
    out = aggregate(rows, ["block_name"], ["br_node_bytes"], order=["br_node_bytes"], ascending=False, limit=2)
    assert [r.block_name for r in out.collect()] == ["b1", "b4"]


def test_positions_are_dense_in_sort_order(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v"), (F.col("id") % 3).alias("k"))
    cols = [F.col("k").asc(), F.col("v").desc()]
    ranked = with_position(df.repartition(5), cols).collect()
    assert [r.position for r in ranked] == list(range(1, 501))
    expected = sorted(((r.k, -r.v) for r in df.collect()))
    assert [(r.k, -r.v) for r in ranked] == expected
    top = top_rows(df, cols, 7).collect()
    assert [r.position for r in top] == list(range(1, 8))
    assert [(r.k, r.v) for r in top] == [(r.k, r.v) for r in ranked[:7]]


def test_nulls_first_ascending_last_descending(spark):
    df = spark.createDataFrame([(None, 1), ("a", None), ("b", 2)], "k string, v bigint")
    asc = df.orderBy(*sort_columns(df, ["k"], [True])).collect()
    desc = df.orderBy(*sort_columns(df, ["v"], [False])).collect()
    assert asc[0].k is None and desc[-1].v is None


def test_filter_converts_the_value_to_the_column_type(rows):
    assert filter_equals(rows, "node_id", "2").count() == 2
    assert filter_equals(rows, "now_sec", "3").count() == 2
    assert filter_equals(rows, "now_sec", "not a number").count() == 0
    assert filter_equals(rows, "br_is_custiodial", "y").count() == 2


def test_drop_null_keys_hides_null_and_label(spark):
    df = spark.createDataFrame([("a", 1), ("null", 2), (None, 3)], "k string, v bigint")
    assert [r.k for r in drop_null_keys(df, ["k"]).collect()] == ["a"]


def test_snapshot_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1451520000.0,)], "now_sec double")
    for tz in ["UTC", "America/Los_Angeles", "Asia/Tokyo"]:
        spark.conf.set("spark.sql.session.timeZone", tz)
        assert str(df.select(snapshot_day("now_sec")).first()[0]) == "2015-12-31"
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _lookups(spark, group_rows, node_rows):
    g = spark.createDataFrame(group_rows, "user_group_id bigint, user_group_name string")
    n = spark.createDataFrame(node_rows, "node_id bigint, node_name string, node_kind string, node_technology string")
    return g, n


def test_lookup_labels_null_and_unknown_ids(spark, rows):
    g, n = _lookups(spark, [(10, "soft qcd"), (11, "ops")], [(1, "N1", "Disk", "t"), (2, "N2", "MSS", "t")])
    out = enrich(rows, user_groups(g), storage_nodes(n), columns=["br_user_group", "node_kind"]).collect()
    assert {(r.block_name, r.br_user_group, r.node_kind) for r in out} == {
        ("b1", "soft qcd", "Disk"),
        ("b2", "null", "MSS"),
        ("b3", "ops", "MSS"),
        ("b4", "soft qcd", "null"),
    }
    assert len(out) == len(ROWS)
    missing = user_groups(spark.createDataFrame([(10, "x")], "user_group_id bigint, user_group_name string"))
    with pytest.raises(Exception, match="unknown user group id 11"):
        label_user_group(rows, missing).collect()
    relabelled = label_user_group(rows, missing, on_unknown="null").collect()
    assert {r.br_user_group for r in relabelled if r.br_user_group_id == 11} == {"null"}
    # An unknown id only fails the job when the label is used.
    assert label_node_kind(rows, storage_nodes(n)).select("block_name").count() == len(ROWS)


def test_duplicate_lookup_ids_are_rejected(spark):
    g, _ = _lookups(spark, [(10, "a"), (10, "b")], [(1, "N1", "Disk", "t")])
    with pytest.raises(DuplicateIdError):
        user_groups(g)


@pytest.mark.parametrize("functions", [["sum"], ["count"], ["min"], ["max"], ["mean"], ["first"]])
def test_labelled_aggregate_equals_per_row_labels(spark, odd, functions):
    import os

    from stockflow.operators.stock import aggregate_labelled

    hist = spark.read.parquet(os.path.join(odd, "replica_snapshots.parquet"))
    g = user_groups(spark.read.parquet(os.path.join(odd, "user_groups.parquet")))
    n = storage_nodes(spark.read.parquet(os.path.join(odd, "storage_nodes.parquet")))
    keys = ["now", "node_kind", "br_user_group", "data_tier", "br_is_custodial"]
    measures = ["br_xfer_bytes", "br_node_files"]
    two_stage = aggregate_labelled(hist, keys, measures, functions, g, n)
    per_row = aggregate(enrich(hist, g, n, columns=["now", "node_kind", "br_user_group", "data_tier"]), keys, measures, functions)
    assert sorted(map(tuple, two_stage.collect()), key=str) == sorted(map(tuple, per_row.collect()), key=str)


def test_lookups_checked_together(spark):
    from stockflow.sources.lookups import user_groups_and_nodes

    g, n = _lookups(spark, [(10, "a"), (11, "b")], [(1, "N1", "Disk", "t"), (1, "N1b", "MSS", "t")])
    with pytest.raises(DuplicateIdError, match="node lookup repeats id 1"):
        user_groups_and_nodes(g, n)


def test_lookup_ids_are_checked_alike_at_any_size(spark):
    many = spark.range(150_000).selectExpr("id AS user_group_id", "CAST(id AS STRING) AS user_group_name")
    assert user_groups(many).count() == 150_000
    for extra in (spark.range(5, 6), spark.range(1).selectExpr("CAST(NULL AS BIGINT) AS id")):
        wrong = many.unionByName(extra.selectExpr("id AS user_group_id", "'x' AS user_group_name"))
        with pytest.raises(DuplicateIdError):
            user_groups(wrong)


def test_unknown_ids_fail_although_the_filter_would_drop_them(spark, rows):
    _, nodes = _lookups(spark, [], [(1, "N1", "Disk", "t")])
    labelled = label_node_kind(rows, storage_nodes(nodes))
    with pytest.raises(Exception, match="unknown node id 2"):
        filter_equals(labelled, "node_kind", "Disk").collect()
    with pytest.raises(Exception, match="unknown node id 2"):
        drop_null_keys(labelled, ["node_kind"]).collect()


def test_null_lookup_id_is_rejected(spark):
    g, _ = _lookups(spark, [(None, "nobody"), (3, "ops")], [(1, "N1", "Disk", "t")])
    with pytest.raises(DuplicateIdError, match="has a NULL id"):
        user_groups(g)
