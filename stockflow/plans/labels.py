"""Jobs that label snapshot rows: day, dataset-name parts, lookups, enrichment, filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.calendar import snapshot_day as day_of
from stockflow.functions.dataset_names import acquisition_era as era_of
from stockflow.functions.dataset_names import data_tier as tier_of
from stockflow.functions.dataset_names import name_conforms
from stockflow.functions.dataset_names import processing_era as processing_of
from stockflow.operators.enrich import enrich, label_node_kind, label_user_group
from stockflow.operators.stock import filter_equals as keep_equal
from stockflow.plans import inputs
from stockflow.plans.oracle_fragments import ENRICHED_CTE
from stockflow.schema import DERIVED_COLUMNS, SNAPSHOT_COLUMNS


def snapshot_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTC calendar day of each distinct dump instant."""
    return inputs.snapshots(spark, base_dir).select("now_sec").distinct().select("now_sec", day_of("now_sec").alias("now"))


SNAPSHOT_DAY_SQL = """
SELECT DISTINCT now_sec, DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER) AS "now" FROM replica_snapshots
"""


def _distinct_names(spark: SparkSession, base_dir: str) -> DataFrame:
    # Names repeat on every replica row; reduce to distinct names before matching.
    return inputs.snapshots(spark, base_dir).select("dataset_name").filter(F.col("dataset_name").isNotNull()).distinct()


def acquisition_era(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acquisition era label of each distinct dataset name."""
    return _distinct_names(spark, base_dir).select("dataset_name", era_of("dataset_name").alias("acquisition_era"))


def data_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data tier label of each distinct dataset name."""
    return _distinct_names(spark, base_dir).select("dataset_name", tier_of("dataset_name").alias("data_tier"))


def processing_era(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processing era label of each distinct dataset name."""
    return _distinct_names(spark, base_dir).select(
        "dataset_name", processing_of("dataset_name").alias("processing_era")
    )


def _name_part_sql(group: int, alias: str) -> str:
    return (
        f"SELECT DISTINCT dataset_name, coalesce(nullif(regexp_extract(dataset_name, "
        f"'^/([^/]*)/([^/^-]*)-([^/]*)/([^/]*)$', {group}), ''), 'null') AS {alias} "
        f"FROM replica_snapshots WHERE dataset_name IS NOT NULL"
    )


ACQUISITION_ERA_SQL = _name_part_sql(2, "acquisition_era")
PROCESSING_ERA_SQL = _name_part_sql(3, "processing_era")
DATA_TIER_SQL = _name_part_sql(4, "data_tier")


def nonconforming_dataset_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dataset names that break the naming pattern, with the number of rows carrying each.

    Rows are counted per name first (map-side combined), and the pattern is
    matched once per distinct name rather than once per row.
    """
    per_name = (
        inputs.snapshots(spark, base_dir)
        .filter(F.col("dataset_name").isNotNull())
        .groupBy("dataset_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return per_name.filter(~name_conforms("dataset_name"))


NONCONFORMING_DATASET_NAMES_SQL = """
SELECT dataset_name, CAST(count(*) AS BIGINT) AS n_rows FROM replica_snapshots
WHERE dataset_name IS NOT NULL
  AND (regexp_extract(dataset_name, '^/([^/]*)/([^/^-]*)-([^/]*)/([^/]*)$', 2) = ''
       OR regexp_extract(dataset_name, '^/([^/]*)/([^/^-]*)-([^/]*)/([^/]*)$', 4) = '')
GROUP BY dataset_name
"""


def join_user_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each snapshot row labelled with its user-group name; an unknown id fails the job."""
    df = inputs.snapshots(spark, base_dir).select("now_sec", "block_name", "node_name", "br_user_group_id")
    return label_user_group(df, inputs.user_groups(spark, base_dir))


JOIN_USER_GROUP_SQL = f"""
WITH {ENRICHED_CTE}
SELECT now_sec, block_name, node_name, br_user_group_id, br_user_group FROM enriched
"""


def join_node_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each snapshot row labelled with its node kind, matched by node id."""
    df = inputs.snapshots(spark, base_dir).select("now_sec", "block_name", "node_name", "node_id")
    return label_node_kind(df, inputs.storage_nodes(spark, base_dir))


JOIN_NODE_KIND_SQL = f"""
WITH {ENRICHED_CTE}
SELECT now_sec, block_name, node_name, node_id, node_kind FROM enriched
"""


def _enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    df = inputs.snapshots(spark, base_dir).select(*SNAPSHOT_COLUMNS)
    groups, nodes = inputs.lookups(spark, base_dir)
    return enrich(df, groups, nodes)


def enrich_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every snapshot row with user group, node kind, day, acquisition era and data tier appended."""
    return _enriched(spark, base_dir)


_ENRICHED_COLUMNS = ", ".join(SNAPSHOT_COLUMNS + [f'"{c}"' if c == "now" else c for c in DERIVED_COLUMNS])

ENRICH_SNAPSHOT_SQL = f"WITH {ENRICHED_CTE} SELECT {_ENRICHED_COLUMNS} FROM enriched"


def filter_equals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched rows stored on tape nodes (node kind 'MSS'), filtered after enrichment."""
    return keep_equal(_enriched(spark, base_dir), "node_kind", "MSS")


FILTER_EQUALS_SQL = f"WITH {ENRICHED_CTE} SELECT {_ENRICHED_COLUMNS} FROM enriched WHERE node_kind = 'MSS'"
