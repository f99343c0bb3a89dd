"""Placement jobs: what is complete where, what one node's loss would cost, and who is over quota.

A dump can hold a replica more than once (repeated deliveries); its row with the
earliest landing time counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.calendar import snapshot_day
from stockflow.operators.enrich import label_user_group
from stockflow.plans import inputs
from stockflow.sources.tables import read_table


def _total(column: str | Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _latest_replicas(rows: DataFrame) -> DataFrame:
    """block_name, node_name, held (bytes) and complete of each replica in the latest dump."""
    latest = rows.agg(F.max("now_sec")).first()[0]
    dump = rows.filter(F.col("now_sec") == F.lit(latest).cast("double"))
    first = dump.groupBy("block_name", "node_name").agg(
        F.min_by(F.struct("br_node_bytes", "block_bytes"), "loaded_at").alias("_row")
    )
    return first.select(
        "block_name",
        "node_name",
        F.col("_row.br_node_bytes").cast("bigint").alias("held"),
        F.expr("coalesce(_row.br_node_bytes >= _row.block_bytes, false)").alias("complete"),
    )


_LATEST_REPLICAS_SQL = """
rep AS (
  SELECT block_name, node_name, CAST(br_node_bytes AS BIGINT) AS held,
         coalesce(br_node_bytes >= block_bytes, false) AS complete
  FROM replica_snapshots WHERE now_sec = (SELECT max(now_sec) FROM replica_snapshots)
  QUALIFY row_number() OVER (PARTITION BY block_name, node_name ORDER BY loaded_at) = 1)
"""


def node_loss_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per node the blocks and bytes that exist complete nowhere else, next to all it holds."""
    copies = F.count_if("complete").over(Window.partitionBy("block_name"))  # at most one row per node
    replicas = _latest_replicas(inputs.snapshots(spark, base_dir)).withColumn("only", F.col("complete") & (copies == 1))
    return replicas.groupBy("node_name").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        _total("held").alias("node_bytes"),
        F.count_if("only").alias("lost_blocks"),
        _total(F.when(F.col("only"), F.col("held"))).alias("lost_bytes"),
    )


NODE_LOSS_IMPACT_SQL = f"""
WITH {_LATEST_REPLICAS_SQL}
SELECT node_name, count(*) AS n_blocks, CAST(coalesce(sum(held), 0) AS BIGINT) AS node_bytes,
       count(*) FILTER (WHERE alone) AS lost_blocks,
       CAST(coalesce(sum(held) FILTER (WHERE alone), 0) AS BIGINT) AS lost_bytes
FROM (SELECT r.*, complete AND NOT EXISTS (
        SELECT 1 FROM rep o WHERE o.block_name = r.block_name AND o.node_name <> r.node_name AND o.complete) AS alone
      FROM rep r)
GROUP BY node_name
"""


def dataset_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dataset and node how many of the dataset's blocks are there and complete, and its number of full copies."""
    replicas = _latest_replicas(inputs.snapshots(spark, base_dir))
    replicas = replicas.withColumn("dataset", F.substring_index("block_name", "#", 1))
    blocks = replicas.groupBy("dataset", "block_name").agg(F.lit(1).alias("one"))
    sizes = blocks.groupBy("dataset").agg(F.count("one").alias("dataset_blocks"))
    held = replicas.groupBy("dataset", "node_name").agg(
        F.count(F.lit(1)).alias("node_blocks"),
        F.count_if("complete").alias("complete_blocks"),
        _total("held").alias("node_bytes"),
    )
    placed = held.join(sizes, "dataset").withColumn("is_complete", F.col("complete_blocks") == F.col("dataset_blocks"))
    full = F.count_if("is_complete").over(Window.partitionBy("dataset"))  # at most one row per node
    return placed.select(
        "dataset", "node_name", "dataset_blocks", "node_blocks", "complete_blocks", "node_bytes", "is_complete",
        full.alias("full_copies"),
    )


DATASET_COMPLETENESS_SQL = f"""
WITH {_LATEST_REPLICAS_SQL},
named AS (SELECT *, split_part(block_name, '#', 1) AS dataset FROM rep),
sizes AS (SELECT dataset, count(DISTINCT block_name) AS dataset_blocks FROM named GROUP BY dataset),
held AS (
  SELECT dataset, node_name, any_value(dataset_blocks) AS dataset_blocks, count(*) AS node_blocks,
         count(*) FILTER (WHERE complete) AS complete_blocks, CAST(coalesce(sum(held), 0) AS BIGINT) AS node_bytes
  FROM named JOIN sizes USING (dataset) GROUP BY dataset, node_name)
SELECT *, complete_blocks = dataset_blocks AS is_complete,
       count(*) FILTER (WHERE complete_blocks = dataset_blocks) OVER (PARTITION BY dataset) AS full_copies
FROM held
"""


def group_quota_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes each user group stores in each day's latest dump against its quota.

    Every dump is totalled first, so choosing a day's latest takes a few rows
    per dump.
    """
    replicas = inputs.snapshots(spark, base_dir).groupBy("block_name", "node_name", "now_sec").agg(
        F.min_by(F.struct("br_user_group_id", "br_node_bytes"), "loaded_at").alias("_row")
    )
    dumps = replicas.groupBy("now_sec", F.col("_row.br_user_group_id").alias("br_user_group_id")).agg(
        _total(F.col("_row.br_node_bytes").cast("bigint")).alias("stored_bytes")
    )
    dated = dumps.withColumn("day", snapshot_day("now_sec"))
    latest = dated.withColumn("_latest", F.max("now_sec").over(Window.partitionBy("day"))).filter("now_sec = _latest")
    quotas = read_table(spark, base_dir, "group_quotas").selectExpr("user_group_id AS br_user_group_id", "quota_bytes")
    named = label_user_group(latest, inputs.user_groups(spark, base_dir)).join(quotas, "br_user_group_id", "left")
    return named.select(
        "day",
        F.col("br_user_group_id").alias("user_group_id"),
        "br_user_group",
        "stored_bytes",
        "quota_bytes",
        F.try_divide("stored_bytes", "quota_bytes").alias("used_fraction"),
        F.expr("coalesce(stored_bytes > quota_bytes, false)").alias("over_quota"),
    )


GROUP_QUOTA_USAGE_SQL = """
WITH d AS (SELECT *, DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER) AS day FROM replica_snapshots),
rep AS (
  SELECT d.* FROM d JOIN (SELECT day, max(now_sec) AS now_sec FROM d GROUP BY day) USING (day, now_sec)
  QUALIFY row_number() OVER (PARTITION BY day, block_name, node_name ORDER BY loaded_at) = 1),
used AS (
  SELECT day, br_user_group_id AS user_group_id,
         CAST(coalesce(sum(CAST(br_node_bytes AS BIGINT)), 0) AS BIGINT) AS stored_bytes
  FROM rep GROUP BY ALL)
SELECT day, u.user_group_id, CASE WHEN u.user_group_id IS NULL THEN 'null' ELSE user_group_name END AS br_user_group,
       stored_bytes, quota_bytes, stored_bytes / nullif(quota_bytes, 0) AS used_fraction,
       coalesce(stored_bytes > quota_bytes, false) AS over_quota
FROM used u LEFT JOIN user_groups g ON u.user_group_id = g.user_group_id
LEFT JOIN group_quotas q ON u.user_group_id = q.user_group_id
"""
