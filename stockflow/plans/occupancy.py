"""Stock jobs: stored bytes by user group, tier, era and node kind, and variants.

The headline question is how many bytes each user group holds, split by data
tier, acquisition era and node kind.  Every job labels only what it groups on:
rows are first combined per label source (dataset name, node and group ids,
instant), the combinations are labelled, and a final aggregate whose shuffle
carries a handful of short label columns produces the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.calendar import snapshot_day
from stockflow.operators.enrich import enrich
from stockflow.operators.stock import (
    aggregate,
    aggregate_labelled,
    drop_null_keys,
    sort_columns,
    top_rows,
    with_position,
)
from stockflow.plans import inputs
from stockflow.plans.oracle_fragments import DAY_SQL, ENRICHED_CTE

HEADLINE_KEYS = ["node_kind", "br_user_group", "data_tier", "acquisition_era"]


def _headline(
    spark: SparkSession,
    base_dir: str,
    rows: DataFrame | None = None,
    day: bool = False,
    where: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Total br_node_bytes by the headline keys (and the day), over ``rows`` or the whole history."""
    keys = (["now"] if day else []) + HEADLINE_KEYS
    groups, nodes = inputs.lookups(spark, base_dir)
    return aggregate_labelled(
        inputs.snapshots(spark, base_dir) if rows is None else rows,
        keys,
        ["br_node_bytes"],
        ["sum"],
        groups,
        nodes,
        where=where,
    )


def occupancy_by_group_tier_era_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline: total br_node_bytes per (node kind, user group, tier, era) over all dumps."""
    return _headline(spark, base_dir)


OCCUPANCY_BY_GROUP_TIER_ERA_KIND_SQL = f"""
WITH {ENRICHED_CTE}
SELECT node_kind, br_user_group, data_tier, acquisition_era,
       CAST(sum(CAST(br_node_bytes AS BIGINT)) AS BIGINT) AS sum_br_node_bytes
FROM enriched GROUP BY ALL
"""


def occupancy_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline per day: the time evolution of stored bytes."""
    return _headline(spark, base_dir, day=True)


OCCUPANCY_OVER_TIME_SQL = f"""
WITH {ENRICHED_CTE}
SELECT "now", node_kind, br_user_group, data_tier, acquisition_era,
       CAST(sum(CAST(br_node_bytes AS BIGINT)) AS BIGINT) AS sum_br_node_bytes
FROM enriched GROUP BY ALL
"""


def latest_day_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's report: the headline over the rows of the most recent day only."""
    return _headline(spark, base_dir, rows=inputs.latest_day_rows(inputs.snapshots(spark, base_dir)))


LATEST_DAY_OCCUPANCY_SQL = f"""
WITH {ENRICHED_CTE}
SELECT node_kind, br_user_group, data_tier, acquisition_era,
       CAST(sum(CAST(br_node_bytes AS BIGINT)) AS BIGINT) AS sum_br_node_bytes
FROM enriched WHERE "now" = (SELECT max("now") FROM enriched) GROUP BY ALL
"""


def drop_null_keys_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline with groups that have a missing key (NULL or 'null') hidden."""
    return _headline(spark, base_dir, where=lambda labelled: drop_null_keys(labelled, HEADLINE_KEYS))


DROP_NULL_KEYS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT node_kind, br_user_group, data_tier, acquisition_era,
       CAST(sum(CAST(br_node_bytes AS BIGINT)) AS BIGINT) AS sum_br_node_bytes
FROM enriched
WHERE node_kind IS NOT NULL AND node_kind <> 'null' AND br_user_group IS NOT NULL AND br_user_group <> 'null'
  AND data_tier IS NOT NULL AND data_tier <> 'null' AND acquisition_era IS NOT NULL AND acquisition_era <> 'null'
GROUP BY ALL
"""

# Sort of the headline result: largest total first, then the keys ascending.
HEADLINE_ORDER = ["sum_br_node_bytes", *HEADLINE_KEYS]
HEADLINE_ASCENDING = [False, True, True, True, True]


def order_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline sorted by total descending then keys ascending, with its 1-based position."""
    res = occupancy_by_group_tier_era_kind(spark, base_dir)
    return with_position(res, sort_columns(res, HEADLINE_ORDER, HEADLINE_ASCENDING))


_HEADLINE_RANKED_SQL = f"""
WITH {ENRICHED_CTE}, res AS (
  SELECT node_kind, br_user_group, data_tier, acquisition_era,
         CAST(sum(CAST(br_node_bytes AS BIGINT)) AS BIGINT) AS sum_br_node_bytes
  FROM enriched GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (ORDER BY sum_br_node_bytes DESC NULLS LAST,
    node_kind ASC NULLS FIRST, br_user_group ASC NULLS FIRST, data_tier ASC NULLS FIRST,
    acquisition_era ASC NULLS FIRST) AS INTEGER) AS position
FROM res
"""

ORDER_RESULTS_SQL = _HEADLINE_RANKED_SQL


def limit_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 50 rows of the sorted headline, with their positions."""
    res = occupancy_by_group_tier_era_kind(spark, base_dir)
    return top_rows(res, sort_columns(res, HEADLINE_ORDER, HEADLINE_ASCENDING), 50)


LIMIT_RESULTS_SQL = f"SELECT * FROM ({_HEADLINE_RANKED_SQL}) WHERE position <= 50"


def multi_level_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bytes at four levels -- node kind, user group, data tier, total -- in one pass.

    One scan: rows are totalled per combination of labels first, then one
    grouping-sets aggregate expands each combination once per level.
    """
    groups, nodes = inputs.lookups(spark, base_dir)
    keys = ["now", "node_kind", "br_user_group", "data_tier"]
    df = aggregate_labelled(inputs.snapshots(spark, base_dir), keys, ["br_node_bytes"], ["sum"], groups, nodes)
    df = df.withColumnRenamed("now", "day").withColumnRenamed("sum_br_node_bytes", "_bytes")
    # grouping_id bits are (day, node_kind, br_user_group, data_tier); a set bit is a rolled-up key.
    out = df.groupingSets(
        [["day", "node_kind"], ["day", "br_user_group"], ["day", "data_tier"], ["day"]],
        "day",
        "node_kind",
        "br_user_group",
        "data_tier",
    ).agg(
        F.sum("_bytes").alias("sum_br_node_bytes"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 3, "kind")
        .when(F.col("_gid") == 5, "group")
        .when(F.col("_gid") == 6, "tier")
        .otherwise("total")
    )
    return out.select(level.alias("level"), "day", "node_kind", "br_user_group", "data_tier", "sum_br_node_bytes")


MULTI_LEVEL_OCCUPANCY_SQL = f"""
WITH {ENRICHED_CTE}, e AS (SELECT "now" AS day, * EXCLUDE ("now") FROM enriched)
SELECT 'kind' AS level, day, node_kind, CAST(NULL AS VARCHAR) AS br_user_group, CAST(NULL AS VARCHAR) AS data_tier,
       CAST(sum(CAST(br_node_bytes AS BIGINT)) AS BIGINT) AS sum_br_node_bytes FROM e GROUP BY day, node_kind
UNION ALL
SELECT 'group', day, NULL, br_user_group, NULL, CAST(sum(CAST(br_node_bytes AS BIGINT)) AS BIGINT)
FROM e GROUP BY day, br_user_group
UNION ALL
SELECT 'tier', day, NULL, NULL, data_tier, CAST(sum(CAST(br_node_bytes AS BIGINT)) AS BIGINT)
FROM e GROUP BY day, data_tier
UNION ALL
SELECT 'total', day, NULL, NULL, NULL, CAST(sum(CAST(br_node_bytes AS BIGINT)) AS BIGINT)
FROM e GROUP BY day
"""


def custodial_occupancy_by_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bytes split by custodial flag and node kind (only the node lookup is joined)."""
    return aggregate_labelled(
        inputs.snapshots(spark, base_dir),
        ["now", "br_is_custiodial", "node_kind"],
        ["br_node_bytes"],
        nodes=inputs.storage_nodes(spark, base_dir),
    )


CUSTODIAL_OCCUPANCY_BY_KIND_SQL = f"""
WITH {ENRICHED_CTE}
SELECT "now", br_is_custodial, node_kind,
       CAST(sum(CAST(br_node_bytes AS BIGINT)) AS BIGINT) AS sum_br_node_bytes
FROM enriched GROUP BY ALL
"""


def transfer_queue_by_node_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribed, stored and in-transfer bytes, and files in transfer, per node per day."""
    df = enrich(inputs.snapshots(spark, base_dir), columns=["now"])
    res = aggregate(
        df, ["now", "node_name"], ["br_dest_bytes", "br_node_bytes", "br_xfer_bytes", "br_xfer_files"], ["sum"]
    )
    return res.select(
        "now",
        "node_name",
        F.col("sum_br_dest_bytes").alias("dest_bytes"),
        F.col("sum_br_node_bytes").alias("node_bytes"),
        F.col("sum_br_xfer_bytes").alias("xfer_bytes"),
        F.col("sum_br_xfer_files").alias("xfer_files"),
    )


TRANSFER_QUEUE_BY_NODE_DAY_SQL = f"""
SELECT {DAY_SQL} AS "now", node_name,
  CAST(sum(CAST(br_dest_bytes AS BIGINT)) AS BIGINT) AS dest_bytes,
  CAST(sum(CAST(br_node_bytes AS BIGINT)) AS BIGINT) AS node_bytes,
  CAST(sum(CAST(br_xfer_bytes AS BIGINT)) AS BIGINT) AS xfer_bytes,
  CAST(sum(br_xfer_files) AS BIGINT) AS xfer_files
FROM replica_snapshots GROUP BY ALL
"""


def top_datasets_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 datasets holding the most bytes on the latest day, with their node counts.

    Two aggregates instead of a distinct count: first per (dataset, node), then
    per dataset, so a dataset spread over many nodes is reduced map-side.
    """
    rows = inputs.latest_day_rows(inputs.snapshots(spark, base_dir)).filter(F.col("dataset_name").isNotNull())
    per_node = rows.groupBy("dataset_name", "node_name").agg(
        F.sum(F.col("br_node_bytes").cast("bigint")).alias("_bytes")
    )
    per_ds = per_node.groupBy("dataset_name").agg(
        F.sum("_bytes").alias("total_bytes"), F.count(F.lit(1)).alias("n_nodes")
    )
    order = [F.col("total_bytes").desc_nulls_last(), F.col("dataset_name").asc()]
    return top_rows(per_ds, order, 50, "rank").select("rank", "dataset_name", "total_bytes", "n_nodes")


TOP_DATASETS_LATEST_SQL = f"""
WITH d AS (SELECT *, {DAY_SQL} AS day FROM replica_snapshots),
latest AS (SELECT * FROM d WHERE day = (SELECT max(day) FROM d) AND dataset_name IS NOT NULL),
agg AS (SELECT dataset_name, CAST(sum(CAST(br_node_bytes AS BIGINT)) AS BIGINT) AS total_bytes,
               CAST(count(DISTINCT node_name) AS BIGINT) AS n_nodes FROM latest GROUP BY dataset_name)
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC NULLS LAST, dataset_name) AS INTEGER) AS rank,
       dataset_name, total_bytes, n_nodes
FROM agg QUALIFY rank <= 50
"""


def node_kind_daily_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """True daily occupancy per node kind: bytes and replicas in each day's latest dump.

    Summing every dump of a span gives byte-days; this report takes, for each
    day, only its latest dump, and counts each replica once however often it
    was delivered.  Every dump is totalled first; choosing the latest of a day
    then takes a few rows per dump.
    """
    replicas = inputs.snapshots(spark, base_dir).groupBy("block_name", "node_name", "now_sec").agg(
        F.max(F.col("br_node_bytes").cast("bigint")).alias("bytes"), F.max("node_id").alias("node_id")
    )
    labelled = enrich(replicas, nodes=inputs.storage_nodes(spark, base_dir), columns=["node_kind"])
    dumps = labelled.groupBy("now_sec", "node_kind").agg(
        F.sum("bytes").alias("stored_bytes"), F.count(F.lit(1)).alias("n_replicas")
    )
    dated = dumps.withColumn("day", snapshot_day("now_sec"))
    latest = dated.withColumn("_latest", F.max("now_sec").over(Window.partitionBy("day")))
    return latest.filter("now_sec = _latest").select("day", "node_kind", "stored_bytes", "n_replicas")


NODE_KIND_DAILY_STOCK_SQL = f"""
WITH d AS (SELECT *, {DAY_SQL} AS day FROM replica_snapshots),
latest AS (SELECT day, max(now_sec) AS now_sec FROM d GROUP BY day),
rep AS (
  SELECT d.day, d.block_name, d.node_name, max(CAST(d.br_node_bytes AS BIGINT)) AS bytes, max(d.node_id) AS node_id
  FROM d JOIN latest USING (now_sec) GROUP BY d.day, d.now_sec, d.block_name, d.node_name)
SELECT day, CASE WHEN rep.node_id IS NULL THEN 'null' ELSE n.node_kind END AS node_kind,
       CAST(sum(bytes) AS BIGINT) AS stored_bytes, CAST(count(*) AS BIGINT) AS n_replicas
FROM rep LEFT JOIN storage_nodes n ON rep.node_id = n.node_id GROUP BY ALL
"""


def replica_copies_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replication overhead per data tier in the latest dump: copies per block, stored vs unique bytes.

    Uses the rows of the history's latest dump instant.  Per tier: distinct
    blocks, replicas (block and node), mean copies per block, bytes stored over
    all replicas and unique bytes (each block's size once).  Rows are reduced
    per replica, then per block, before the tier label is derived.
    """
    rows = inputs.latest_day_rows(inputs.snapshots(spark, base_dir))
    latest = rows.agg(F.max("now_sec")).first()[0]
    dump = rows.filter(F.col("now_sec") == F.lit(latest))
    replicas = dump.groupBy("block_name", "node_name").agg(
        F.max(F.col("br_node_bytes").cast("bigint")).alias("stored"),
        F.max(F.col("block_bytes").cast("bigint")).alias("size"),
        F.max("dataset_name").alias("dataset_name"),
    )
    blocks = replicas.groupBy("block_name").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("stored").alias("stored"),
        F.max("size").alias("size"),
        F.max("dataset_name").alias("dataset_name"),
    )
    tiered = enrich(blocks, columns=["data_tier"])
    return tiered.groupBy("data_tier").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.sum("copies").alias("n_replicas"),
        (F.sum("copies") / F.count(F.lit(1))).alias("copies_per_block"),
        F.sum("stored").alias("stored_bytes"),
        F.sum("size").alias("unique_bytes"),
    )


REPLICA_COPIES_BY_TIER_SQL = f"""
WITH d AS (SELECT *, {DAY_SQL} AS day FROM replica_snapshots),
dump AS (SELECT * FROM d WHERE now_sec = (SELECT max(now_sec) FROM d)),
rep AS (
  SELECT block_name, node_name, max(CAST(br_node_bytes AS BIGINT)) AS stored,
         max(CAST(block_bytes AS BIGINT)) AS size, max(dataset_name) AS dataset_name
  FROM dump GROUP BY block_name, node_name),
blk AS (
  SELECT block_name, count(*) AS copies, sum(stored) AS stored, max(size) AS size, max(dataset_name) AS dataset_name
  FROM rep GROUP BY block_name),
t AS (
  SELECT *, CASE WHEN dataset_name IS NULL THEN NULL ELSE coalesce(nullif(
    regexp_extract(dataset_name, '^/([^/]*)/([^/^-]*)-([^/]*)/([^/]*)$', 4), ''), 'null') END AS data_tier
  FROM blk)
SELECT data_tier, CAST(count(*) AS BIGINT) AS n_blocks, CAST(sum(copies) AS BIGINT) AS n_replicas,
       CAST(sum(copies) AS DOUBLE) / count(*) AS copies_per_block,
       CAST(sum(stored) AS BIGINT) AS stored_bytes, CAST(sum(size) AS BIGINT) AS unique_bytes
FROM t GROUP BY data_tier
"""
