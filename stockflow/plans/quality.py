"""Jobs that inspect the snapshot history and its deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import history
from stockflow.operators.enrich import label_node_kind
from stockflow.plans import inputs
from stockflow.plans.oracle_fragments import DAY_SQL
from stockflow.runtime import job_dir
from stockflow.schema import HISTORY_SCHEMA
from stockflow.sources import snapshot_csv


def dump_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dump delivery: rows, distinct replicas and stored bytes."""
    return history.dump_inventory(inputs.snapshots(spark, base_dir))


DUMP_INVENTORY_SQL = """
SELECT dump_dir, now_sec, loaded_at, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (block_name, node_name)) AS BIGINT) AS n_replicas,
       CAST(sum(CAST(br_node_bytes AS BIGINT)) AS BIGINT) AS node_bytes
FROM replica_snapshots GROUP BY ALL
"""


def missing_dump_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days within the span that have no dump."""
    return history.missing_days(inputs.snapshots(spark, base_dir))


MISSING_DUMP_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT {DAY_SQL} AS day FROM replica_snapshots),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT day FROM cal WHERE day NOT IN (SELECT day FROM d)
"""


def dump_clock_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dumps whose directory-name date differs from the date of their instant."""
    return history.clock_mismatch(inputs.snapshots(spark, base_dir))


DUMP_CLOCK_MISMATCH_SQL = f"""
WITH d AS (SELECT DISTINCT dump_dir, now_sec FROM replica_snapshots),
x AS (SELECT dump_dir, now_sec,
        TRY_CAST(nullif(regexp_extract(dump_dir, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '') AS DATE) AS dir_day,
        {DAY_SQL} AS sec_day FROM d)
SELECT * FROM x WHERE dir_day <> sec_day
"""


def late_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries that landed after a later dump had already landed, with their lag in hours."""
    return history.late_deliveries(inputs.snapshots(spark, base_dir))


LATE_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT dump_dir, now_sec, loaded_at FROM replica_snapshots)
SELECT dump_dir, now_sec, loaded_at, (epoch(loaded_at) - now_sec) / 3600.0 AS lag_hours FROM d a
WHERE EXISTS (SELECT 1 FROM d b WHERE b.now_sec > a.now_sec AND b.loaded_at < a.loaded_at)
"""

DEDUPED_COLUMNS = ["now_sec", "block_name", "node_name", "loaded_at", "dataset_name", "br_node_bytes", "dump_dir"]


def dedupe_deliveries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history without repeated rows or deliveries; return it read back.

    The table keeps all 30 columns and is written to a new folder each run, so
    a rerun writes an identical table and never touches an earlier one.
    """
    path = out_dir or job_dir(spark, "dedupe_deliveries", fresh=True)
    history.dedupe_deliveries(inputs.snapshots(spark, base_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*DEDUPED_COLUMNS)


DEDUPE_DELIVERIES_SQL = """
SELECT now_sec, block_name, node_name, loaded_at, dataset_name, br_node_bytes, dump_dir FROM (
  SELECT *, row_number() OVER (PARTITION BY now_sec, block_name, node_name ORDER BY loaded_at) AS rn
  FROM replica_snapshots) WHERE rn = 1
"""


def lookup_id_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node and group ids used by snapshot rows or raw lines but missing from the lookups.

    Uses are counted per (lookup, id) first, map-side combined, so only one
    row per distinct id meets the lookup in the anti-join.
    """
    rows = inputs.snapshots(spark, base_dir)
    lines = snapshot_csv.id_fields(inputs.tables.read_snapshot_lines(spark, base_dir))
    used = (
        rows.select(F.lit("node").alias("lookup"), F.col("node_id").alias("id"))
        .unionByName(rows.select(F.lit("group").alias("lookup"), F.col("br_user_group_id").alias("id")))
        .unionByName(lines.select(F.lit("node").alias("lookup"), F.col("node_id").alias("id")))
        .unionByName(lines.select(F.lit("group").alias("lookup"), F.col("br_user_group_id").alias("id")))
        .filter(F.col("id").isNotNull())
        .groupBy("lookup", "id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = (
        inputs.tables.read_storage_nodes(spark, base_dir)
        .select(F.lit("node").alias("lookup"), F.col("node_id").alias("id"))
        .unionByName(
            inputs.tables.read_user_groups(spark, base_dir).select(
                F.lit("group").alias("lookup"), F.col("user_group_id").alias("id")
            )
        )
    )
    return used.join(known, ["lookup", "id"], "left_anti")


LOOKUP_ID_CHECK_SQL = r"""
WITH l AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM snapshot_lines
),
l28 AS (SELECT f FROM l WHERE len(f) = 28),
used AS (
  SELECT 'node' AS lookup, node_id AS id FROM replica_snapshots
  UNION ALL SELECT 'group', br_user_group_id FROM replica_snapshots
  UNION ALL SELECT 'node', CAST(f[15] AS BIGINT) FROM l28 WHERE regexp_full_match(f[15], '-?[0-9]+')
  UNION ALL SELECT 'group', CAST(f[26] AS BIGINT) FROM l28 WHERE regexp_full_match(f[26], '-?[0-9]+')
)
SELECT lookup, id, CAST(count(*) AS BIGINT) AS n_rows FROM used
WHERE id IS NOT NULL
  AND NOT (lookup = 'node' AND id IN (SELECT node_id FROM storage_nodes))
  AND NOT (lookup = 'group' AND id IN (SELECT user_group_id FROM user_groups))
GROUP BY lookup, id
"""


def replica_presence_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last day each replica was seen, and on how many days."""
    return history.presence_spans(inputs.snapshots(spark, base_dir))


REPLICA_PRESENCE_SPANS_SQL = f"""
SELECT block_name, node_name, min({DAY_SQL}) AS first_day, max({DAY_SQL}) AS last_day,
       CAST(count(DISTINCT {DAY_SQL}) AS BIGINT) AS n_days
FROM replica_snapshots GROUP BY ALL
"""


def dataset_replica_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and dataset: number of nodes holding some of its blocks, and of blocks."""
    return history.dataset_replica_count(inputs.snapshots(spark, base_dir))


DATASET_REPLICA_COUNT_SQL = f"""
SELECT {DAY_SQL} AS "now", dataset_id, CAST(count(DISTINCT node_name) AS BIGINT) AS n_nodes,
       CAST(count(DISTINCT block_name) AS BIGINT) AS n_blocks
FROM replica_snapshots GROUP BY ALL
"""


def approx_distinct_blocks_by_node(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct blocks per node per day (about 1% relative error)."""
    return history.approx_distinct_blocks(inputs.snapshots(spark, base_dir))


def approx_replica_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of replica size per node kind on the latest day."""
    rows = inputs.latest_day_rows(inputs.snapshots(spark, base_dir))
    return history.approx_size_quantiles(label_node_kind(rows, inputs.storage_nodes(spark, base_dir)))


def replica_arrival_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node: approximate median and 90th-percentile hours from block creation to replica creation."""
    return history.arrival_latency(inputs.snapshots(spark, base_dir))
