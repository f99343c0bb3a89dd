"""Jobs that follow replicas through all dumps: periods without change, transfers, survival and loss."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.operators import change_history, replicas
from stockflow.operators.enrich import label_node_kind
from stockflow.plans import inputs
from stockflow.plans.oracle_fragments import DAYS_CTE
from stockflow.runtime import job_dir

# Dumps in time order, and each dump's replicas once.
_DUMPS_SQL = """
dumps AS (SELECT now_sec, row_number() OVER (ORDER BY now_sec) AS d FROM (SELECT DISTINCT now_sec FROM replica_snapshots)),
rep AS (
  SELECT r.*, d FROM replica_snapshots r JOIN dumps USING (now_sec)
  QUALIFY row_number() OVER (PARTITION BY r.now_sec, block_name, node_name ORDER BY loaded_at) = 1)
"""


def replica_change_history(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Periods in which a replica stayed unchanged, kept as a stored table and brought up to date in landing order.

    The deliveries are taken in three slices of landing time, as they would arrive,
    late dumps included.
    """
    root = table or job_dir(spark, "replica_change_history", fresh=True)
    history = inputs.snapshots(spark, base_dir)
    thirds = F.percentile_approx(F.unix_micros("loaded_at"), [1 / 3, 2 / 3, 1.0], 1000)
    landed, last = history.agg(thirds, F.max(F.unix_micros("loaded_at"))).first()
    for until in sorted({*(landed or []), last} - {None}):
        moment = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=until)
        change_history.refresh(history, root, moment)
    return change_history.read_periods(spark, root)


REPLICA_CHANGE_HISTORY_SQL = f"""
WITH {_DUMPS_SQL},
runs AS (
  SELECT *, d - row_number() OVER (
      PARTITION BY block_name, node_name, dataset_name, node_id, br_user_group_id, br_is_custodial, br_node_files, br_node_bytes
      ORDER BY d) AS run
  FROM rep)
SELECT block_name, node_name, min(now_sec) AS valid_from,
       (SELECT now_sec FROM dumps WHERE dumps.d = max(runs.d) + 1) AS valid_to,
       dataset_name, node_id, br_user_group_id, br_is_custodial, br_node_files, br_node_bytes, count(*) AS n_dumps
FROM runs
GROUP BY block_name, node_name, dataset_name, node_id, br_user_group_id, br_is_custodial, br_node_files, br_node_bytes, run
"""


def transfer_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every replica transfer: when it began, last progressed and ended, what was missing, and its outcome."""
    return replicas.transfers(inputs.snapshots(spark, base_dir))


# States every replica in every dump, which only suits small tables.
TRANSFER_OUTCOMES_SQL = f"""
WITH {_DUMPS_SQL},
held AS (
  SELECT p.block_name, p.node_name, dumps.now_sec, r.d IS NOT NULL AS held, r.br_node_bytes AS node, r.br_dest_bytes AS dest
  FROM (SELECT DISTINCT block_name, node_name FROM rep) p CROSS JOIN dumps
  LEFT JOIN rep r ON r.block_name = p.block_name AND r.node_name = p.node_name AND r.d = dumps.d),
steps AS (
  SELECT *, held AND node < dest AS incomplete,
         row_number() OVER w AS k, lead(held) OVER w AS next_held,
         lag(held AND node < dest) OVER w AND lag(node) OVER w < node AS progressed
  FROM held WHERE NOT held OR (node IS NOT NULL AND dest IS NOT NULL)
  WINDOW w AS (PARTITION BY block_name, node_name ORDER BY now_sec)),
runs AS (
  SELECT *, k - row_number() OVER (PARTITION BY block_name, node_name ORDER BY k) AS run FROM steps WHERE incomplete)
SELECT block_name, node_name, min(now_sec) AS first_sec, max(now_sec) AS last_sec,
       coalesce(max(now_sec) FILTER (WHERE progressed), min(now_sec)) AS last_progress_sec,
       CAST(last(dest - node ORDER BY k) AS BIGINT) AS missing_bytes,
       CASE last(next_held ORDER BY k) WHEN true THEN 'complete' WHEN false THEN 'vanished' ELSE 'open' END AS outcome
FROM runs GROUP BY block_name, node_name, run
"""


def replica_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of replicas still stored so many days after arrival, per node kind, counting those not yet removed.

    Replicas of the first day are left out, as their arrival is unknown.
    """
    stays = replicas.stays(inputs.snapshots(spark, base_dir)).where("first_number > 1")
    # Few kinds and lengths remain before the running totals.
    lengths = stays.groupBy("node_id", "days").agg(F.count("*").alias("stays"), F.count_if("ended").alias("ended"))
    named = label_node_kind(lengths, inputs.storage_nodes(spark, base_dir))
    counted = named.groupBy("node_kind", "days").agg(F.sum("stays").alias("stays"), F.sum("ended").alias("ended"))
    longest_first, shortest_first = (Window.partitionBy("node_kind").orderBy(order) for order in (F.desc("days"), F.asc("days")))
    at_risk = counted.withColumn("at_risk", F.sum("stays").over(longest_first))
    surviving = F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first)
    return at_risk.withColumn("surviving", surviving).where("ended > 0").select("node_kind", "days", "at_risk", "ended", "surviving")


REPLICA_SURVIVAL_SQL = f"""
WITH {DAYS_CTE},
starts AS (
  SELECT * FROM stock s WHERE d > 1 AND NOT EXISTS (
    SELECT 1 FROM stock b WHERE b.block_name = s.block_name AND b.node_name = s.node_name AND b.d = s.d - 1)),
ends AS (
  SELECT * FROM stock s WHERE NOT EXISTS (
    SELECT 1 FROM stock a WHERE a.block_name = s.block_name AND a.node_name = s.node_name AND a.d = s.d + 1)),
stays AS (
  SELECT CASE WHEN s.node_id IS NULL THEN 'null' ELSE node_kind END AS node_kind, n.day IS NOT NULL AS ended,
         coalesce(n.day, l.day) - s.day AS days
  FROM (SELECT s.*, (SELECT min(e.d) FROM ends e WHERE e.block_name = s.block_name AND e.node_name = s.node_name AND e.d >= s.d) AS last
        FROM starts s) s
  JOIN days l ON l.d = last LEFT JOIN days n ON n.d = last + 1 LEFT JOIN storage_nodes k ON k.node_id = s.node_id),
lengths AS (SELECT node_kind, days, count(*) AS ended FROM stays WHERE ended GROUP BY ALL),
risks AS (
  SELECT node_kind, CAST(days AS INTEGER) AS days, (SELECT count(*) FROM stays s WHERE s.node_kind = l.node_kind AND s.days >= l.days) AS at_risk, ended
  FROM lengths l)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY node_kind ORDER BY days) AS surviving FROM risks
"""


def lost_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks of stored datasets that had a complete copy once and have none on any node now."""
    return replicas.lost_blocks(inputs.snapshots(spark, base_dir))


LOST_BLOCKS_SQL = f"""
WITH {_DUMPS_SQL},
named AS (SELECT *, split_part(block_name, '#', 1) AS dataset, coalesce(br_node_bytes >= block_bytes, false) AS complete FROM rep),
newest AS (SELECT * FROM named WHERE d = (SELECT max(d) FROM dumps)),
last AS (SELECT block_name, max(now_sec) AS now_sec FROM named WHERE complete GROUP BY block_name)
SELECT dataset, block_name, now_sec AS last_complete_sec, count(*) AS complete_copies, min(node_name) AS last_node,
       CAST(max(br_node_bytes) AS BIGINT) AS lost_bytes,
       (SELECT count(*) FROM newest WHERE newest.block_name = named.block_name) AS replicas_left
FROM named JOIN last USING (block_name, now_sec)
WHERE complete AND block_name NOT IN (SELECT block_name FROM newest WHERE complete) AND dataset IN (SELECT dataset FROM newest)
GROUP BY dataset, block_name, now_sec
"""
