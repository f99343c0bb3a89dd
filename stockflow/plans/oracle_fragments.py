"""Shared pieces of the reference SQL that states what the stock jobs return.

The SQL is DuckDB over views named after the tables.  It is the test oracle
of the Spark jobs beside it; the jobs never run it.
"""

# Enriched snapshot rows: lookup labels, UTC day and dataset-name labels.
ENRICHED_CTE = r"""
enriched AS (
  SELECT r.*,
    CASE WHEN r.br_user_group_id IS NULL THEN 'null' ELSE g.user_group_name END AS br_user_group,
    CASE WHEN r.node_id IS NULL THEN 'null' ELSE n.node_kind END AS node_kind,
    DATE '1970-01-01' + CAST(floor(r.now_sec / 86400) AS INTEGER) AS "now",
    CASE WHEN r.dataset_name IS NULL THEN NULL ELSE coalesce(nullif(
      regexp_extract(r.dataset_name, '^/([^/]*)/([^/^-]*)-([^/]*)/([^/]*)$', 2), ''), 'null') END
      AS acquisition_era,
    CASE WHEN r.dataset_name IS NULL THEN NULL ELSE coalesce(nullif(
      regexp_extract(r.dataset_name, '^/([^/]*)/([^/^-]*)-([^/]*)/([^/]*)$', 4), ''), 'null') END
      AS data_tier
  FROM replica_snapshots r
  LEFT JOIN user_groups g ON r.br_user_group_id = g.user_group_id
  LEFT JOIN storage_nodes n ON r.node_id = n.node_id
)
"""

# UTC day of now_sec.
DAY_SQL = "DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER)"

# Every day's latest dump in order, and its replicas once.
DAYS_CTE = """
dated AS (SELECT *, DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER) AS day FROM replica_snapshots),
days AS (SELECT day, max(now_sec) AS now_sec, row_number() OVER (ORDER BY day) AS d FROM dated GROUP BY day),
stock AS (
  SELECT r.*, d FROM dated r JOIN days USING (day, now_sec)
  QUALIFY row_number() OVER (PARTITION BY d, block_name, node_name ORDER BY loaded_at) = 1)
"""
