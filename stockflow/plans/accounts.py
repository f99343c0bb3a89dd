"""Accounts over the snapshot history: byte-days, a daily ledger, clean-up plans, and new exports against the dump before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockflow.operators import accounting, cleanup, reconciliation
from stockflow.operators.enrich import label_user_group
from stockflow.plans import inputs
from stockflow.plans.oracle_fragments import DAYS_CTE
from stockflow.schema import SNAPSHOT_FIELDS
from stockflow.sources import tables


def storage_accounting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-days of each user group and node kind per month, each day counted once."""
    groups, nodes = inputs.lookups(spark, base_dir)
    return accounting.byte_days(inputs.snapshots(spark, base_dir), groups, nodes)


STORAGE_ACCOUNTING_SQL = """
WITH dated AS (SELECT *, DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER) AS day FROM replica_snapshots),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM dated),
stocks AS (SELECT c.day, max(now_sec) AS now_sec FROM calendar c JOIN dated d ON d.day <= c.day GROUP BY c.day),
rep AS (
  SELECT * FROM replica_snapshots QUALIFY row_number() OVER (PARTITION BY now_sec, block_name, node_name ORDER BY loaded_at) = 1)
SELECT CAST(date_trunc('month', s.day) AS DATE) AS month, user_group_name AS br_user_group, node_kind,
       CAST(coalesce(sum(CAST(br_node_bytes AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS byte_days
FROM stocks s JOIN rep USING (now_sec)
JOIN user_groups ON br_user_group_id = user_group_id JOIN storage_nodes n ON rep.node_id = n.node_id
GROUP BY ALL
"""


def export_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """New raw dumps against the dump before each, node by node: a partial export shows as many vanished replicas."""
    return reconciliation.compare_exports(tables.read_snapshot_lines(spark, base_dir), inputs.snapshots(spark, base_dir))


# Raw lines with their fields; good ones have 28, with numbers in all numeric columns.
_NUMBER = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_NUMERIC = [i + 1 for i, (_, dtype) in enumerate(SNAPSHOT_FIELDS) if not isinstance(dtype, T.StringType)]
_PLACE = {name: i + 1 for i, (name, _) in enumerate(SNAPSHOT_FIELDS)}
_GOOD_LINES_SQL = f"""
fields AS (SELECT dump_dir, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM snapshot_lines),
checked AS (
  SELECT dump_dir, f, len(f) = 28 AND f[{_PLACE["now_sec"]}] NOT IN ('', 'null') AND f[{_PLACE["block_name"]}] NOT IN ('', 'null')
         AND f[{_PLACE["node_name"]}] NOT IN ('', 'null')
         AND {" AND ".join(f"(f[{i}] IN ('', 'null') OR regexp_full_match(f[{i}], '{_NUMBER}'))" for i in _NUMERIC)} AS good
  FROM fields)
"""

EXPORT_RECONCILIATION_SQL = f"""
WITH {_GOOD_LINES_SQL},
every AS (
  SELECT now_sec, block_name, node_name, br_node_bytes, false AS raw FROM replica_snapshots
  UNION ALL
  SELECT TRY_CAST(f[{_PLACE["now_sec"]}] AS DOUBLE), f[{_PLACE["block_name"]}], f[{_PLACE["node_name"]}],
         TRY_CAST(f[{_PLACE["br_node_bytes"]}] AS DOUBLE), true
  FROM checked WHERE good),
dumps AS (SELECT now_sec, bool_or(raw) AS raw FROM every GROUP BY now_sec),
pairs AS (SELECT now_sec, (SELECT max(p.now_sec) FROM dumps p WHERE p.now_sec < d.now_sec) AS before FROM dumps d WHERE raw),
rep AS (
  SELECT now_sec, block_name, node_name, CAST(coalesce(max(br_node_bytes), 0) AS BIGINT) AS bytes
  FROM every GROUP BY now_sec, block_name, node_name),
new AS (SELECT p.now_sec, block_name, node_name, bytes FROM pairs p JOIN rep USING (now_sec)),
old AS (SELECT p.now_sec, block_name, node_name, bytes FROM pairs p JOIN rep r ON r.now_sec = p.before)
SELECT now_sec, node_name, count(n.bytes) AS replicas, CAST(coalesce(sum(n.bytes), 0) AS BIGINT) AS node_bytes,
       count(o.bytes) AS prev_replicas, CAST(coalesce(sum(o.bytes), 0) AS BIGINT) AS prev_node_bytes,
       count(*) FILTER (WHERE o.bytes IS NULL) AS arrived, count(*) FILTER (WHERE n.bytes IS NULL) AS vanished
FROM new n FULL JOIN old o USING (now_sec, block_name, node_name) GROUP BY now_sec, node_name
"""


def ignored_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw dump folder the number of lines that are no valid rows, and so take no part in the comparison."""
    return reconciliation.ignored_lines(tables.read_snapshot_lines(spark, base_dir))


IGNORED_EXPORT_LINES_SQL = f"""
WITH {_GOOD_LINES_SQL}
SELECT dump_dir, count(*) FILTER (WHERE NOT good) AS n_ignored FROM checked GROUP BY dump_dir
"""


def group_storage_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and user group the bytes that arrived, departed, changed size or changed group, between opening and closing stock."""
    ledger = label_user_group(accounting.group_ledger(inputs.snapshots(spark, base_dir)), inputs.user_groups(spark, base_dir))
    return ledger.withColumnRenamed("br_user_group_id", "user_group_id").select("day", "user_group_id", "br_user_group", *accounting.LEDGER)


GROUP_STORAGE_LEDGER_SQL = f"""
WITH {DAYS_CTE},
held AS (SELECT d, block_name, node_name, br_user_group_id AS g, CAST(coalesce(br_node_bytes, 0) AS BIGINT) AS b FROM stock),
pairs AS (
  SELECT coalesce(n.d, o.d + 1) AS d, n.g AS new_g, n.b AS new_b, o.g AS old_g, o.b AS old_b, n.d IS NOT NULL AS now, o.d IS NOT NULL AS before
  FROM held n FULL JOIN held o ON n.block_name = o.block_name AND n.node_name = o.node_name AND n.d = o.d + 1),
postings AS (
  SELECT d, new_g AS g, 0 AS opening, CASE WHEN before THEN 0 ELSE new_b END AS arrived, 0 AS departed,
         CASE WHEN before AND new_g IS DISTINCT FROM old_g THEN old_b ELSE 0 END AS moved_in, 0 AS moved_out,
         CASE WHEN before THEN new_b - old_b ELSE 0 END AS resized, new_b AS closing
  FROM pairs WHERE now
  UNION ALL
  SELECT d, old_g, old_b, 0, CASE WHEN now THEN 0 ELSE old_b END, 0, CASE WHEN now AND new_g IS DISTINCT FROM old_g THEN old_b ELSE 0 END, 0, 0
  FROM pairs WHERE before)
SELECT day, g AS user_group_id, CASE WHEN g IS NULL THEN 'null' ELSE any_value(user_group_name) END AS br_user_group,
       CAST(sum(opening) AS BIGINT) AS opening_bytes, CAST(sum(arrived) AS BIGINT) AS arrived_bytes, CAST(sum(departed) AS BIGINT) AS departed_bytes,
       CAST(sum(moved_in) AS BIGINT) AS moved_in_bytes, CAST(sum(moved_out) AS BIGINT) AS moved_out_bytes,
       CAST(sum(resized) AS BIGINT) AS resized_bytes, CAST(sum(closing) AS BIGINT) AS closing_bytes
FROM postings JOIN days USING (d) LEFT JOIN user_groups ON user_group_id = g GROUP BY day, g
"""


def quota_cleanup_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletions, oldest first, that bring user groups under their quotas without losing a block's last complete copy."""
    return cleanup.plan_deletions(inputs.snapshots(spark, base_dir), tables.read_table(spark, base_dir, "group_quotas"))


_SPARE_SQL = """
latest AS (
  SELECT block_name, node_name, br_user_group_id AS g, CAST(br_node_bytes AS BIGINT) AS b, replica_time_create AS t,
         coalesce(br_node_bytes >= block_bytes, false) AS complete, coalesce(br_is_custodial = 'y', false) AS custodial
  FROM replica_snapshots WHERE now_sec = (SELECT max(now_sec) FROM replica_snapshots)
  QUALIFY row_number() OVER (PARTITION BY block_name, node_name ORDER BY loaded_at) = 1),
over AS (
  SELECT g, coalesce(sum(b), 0) AS stored, quota_bytes AS quota FROM latest JOIN group_quotas ON user_group_id = g
  GROUP BY g, quota_bytes HAVING coalesce(sum(b), 0) > quota_bytes),
kept AS (
  SELECT block_name, node_name FROM latest l WHERE complete AND NOT EXISTS (
    SELECT 1 FROM latest c WHERE c.block_name = l.block_name AND c.complete AND c.custodial)
  QUALIFY row_number() OVER (PARTITION BY block_name ORDER BY t DESC NULLS FIRST, node_name DESC) = 1),
spare AS (
  SELECT latest.*, stored, quota, sum(b) OVER w AS freed, row_number() OVER w AS place FROM latest JOIN over USING (g)
  WHERE NOT custodial AND b > 0 AND (block_name, node_name) NOT IN (SELECT (block_name, node_name) FROM kept)
    AND block_name IN (SELECT block_name FROM latest WHERE complete)
  WINDOW w AS (PARTITION BY g ORDER BY t NULLS LAST, block_name, node_name ROWS UNBOUNDED PRECEDING))
"""

QUOTA_CLEANUP_PLAN_SQL = f"""
WITH {_SPARE_SQL}
SELECT g AS user_group_id, place, block_name, node_name, b AS freed_bytes, CAST(stored - freed AS BIGINT) AS remaining_bytes
FROM spare WHERE stored - freed + b > quota
"""


def groups_over_quota_after_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """User groups that stay over their quota after every deletion the clean-up may make."""
    return cleanup.groups_still_over(inputs.snapshots(spark, base_dir), tables.read_table(spark, base_dir, "group_quotas"))


GROUPS_OVER_QUOTA_AFTER_CLEANUP_SQL = f"""
WITH {_SPARE_SQL}
SELECT g AS user_group_id, quota AS quota_bytes,
       CAST(stored - coalesce((SELECT sum(b) FROM spare WHERE spare.g = over.g), 0) AS BIGINT) AS remaining_bytes
FROM over WHERE remaining_bytes > quota
"""
