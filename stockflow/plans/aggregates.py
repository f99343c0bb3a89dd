"""Stock jobs that exercise each aggregate function and the default query.

The default stock query totals block files and bytes per dataset and node.
The single-function jobs apply one function to ``br_xfer_bytes`` per dataset
and node; first and last follow ascending (now_sec, block_name, node_name)
and return the row's value even when it is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators.stock import aggregate, aggregate_labelled
from stockflow.plans import inputs

DEFAULT_KEYS = ["dataset_name", "node_name"]


def group_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default stock query: total block files and bytes per dataset and node."""
    return aggregate(inputs.snapshots(spark, base_dir), DEFAULT_KEYS, ["block_files", "block_bytes"], ["sum"])


GROUP_AGGREGATE_SQL = """
SELECT dataset_name, node_name, CAST(sum(block_files) AS BIGINT) AS sum_block_files,
       CAST(sum(CAST(block_bytes AS BIGINT)) AS BIGINT) AS sum_block_bytes
FROM replica_snapshots GROUP BY ALL
"""


def _xfer(spark: SparkSession, base_dir: str, fn: str) -> DataFrame:
    return aggregate(inputs.snapshots(spark, base_dir), DEFAULT_KEYS, ["br_xfer_bytes"], [fn])


def agg_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of br_xfer_bytes per dataset and node."""
    return _xfer(spark, base_dir, "sum")


def agg_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of non-NULL br_xfer_bytes per dataset and node."""
    return _xfer(spark, base_dir, "count")


def agg_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum of br_xfer_bytes per dataset and node."""
    return _xfer(spark, base_dir, "min")


def agg_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximum of br_xfer_bytes per dataset and node."""
    return _xfer(spark, base_dir, "max")


def agg_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of non-NULL br_xfer_bytes per dataset and node."""
    return _xfer(spark, base_dir, "mean")


def agg_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """First br_xfer_bytes per dataset and node in (now_sec, block, node) order."""
    return _xfer(spark, base_dir, "first")


def agg_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last br_xfer_bytes per dataset and node in (now_sec, block, node) order."""
    return _xfer(spark, base_dir, "last")


def xfer_bytes_all_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven functions on br_xfer_bytes per dataset and node, in one aggregate."""
    fns = ["sum", "count", "min", "max", "mean", "first", "last"]
    return aggregate(inputs.snapshots(spark, base_dir), DEFAULT_KEYS, ["br_xfer_bytes"] * len(fns), fns)


def agg_per_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each measure with its own function: min of node files, sum of subscribed files, per tier and era."""
    return aggregate_labelled(
        inputs.snapshots(spark, base_dir), ["data_tier", "acquisition_era"], ["br_node_files", "br_dest_files"], ["min", "sum"]
    )


_X = "CAST(br_xfer_bytes AS BIGINT)"
_ORDER = "ORDER BY now_sec, block_name, node_name"
_XFER_FUNCS = {
    "sum": f"CAST(sum({_X}) AS BIGINT)",
    "count": f"CAST(count({_X}) AS BIGINT)",
    "min": f"min({_X})",
    "max": f"max({_X})",
    "mean": f"CAST(sum({_X}) AS DOUBLE) / count({_X})",
    "first": f"first({_X} {_ORDER})",
    "last": f"last({_X} {_ORDER})",
}


def _xfer_sql(fns: list[str]) -> str:
    cols = ", ".join(f"{_XFER_FUNCS[f]} AS {f}_br_xfer_bytes" for f in fns)
    return f"SELECT dataset_name, node_name, {cols} FROM replica_snapshots GROUP BY ALL"


AGG_SUM_SQL = _xfer_sql(["sum"])
AGG_COUNT_SQL = _xfer_sql(["count"])
AGG_MIN_SQL = _xfer_sql(["min"])
AGG_MAX_SQL = _xfer_sql(["max"])
AGG_MEAN_SQL = _xfer_sql(["mean"])
AGG_FIRST_SQL = _xfer_sql(["first"])
AGG_LAST_SQL = _xfer_sql(["last"])
XFER_BYTES_ALL_FUNCTIONS_SQL = _xfer_sql(["sum", "count", "min", "max", "mean", "first", "last"])

AGG_PER_MEASURE_SQL = """
WITH e AS (
  SELECT *,
    CASE WHEN dataset_name IS NULL THEN NULL ELSE coalesce(nullif(
      regexp_extract(dataset_name, '^/([^/]*)/([^/^-]*)-([^/]*)/([^/]*)$', 2), ''), 'null') END AS acquisition_era,
    CASE WHEN dataset_name IS NULL THEN NULL ELSE coalesce(nullif(
      regexp_extract(dataset_name, '^/([^/]*)/([^/^-]*)-([^/]*)/([^/]*)$', 4), ''), 'null') END AS data_tier
  FROM replica_snapshots)
SELECT data_tier, acquisition_era, CAST(min(br_node_files) AS BIGINT) AS min_br_node_files,
       CAST(sum(br_dest_files) AS BIGINT) AS sum_br_dest_files
FROM e GROUP BY ALL
"""
