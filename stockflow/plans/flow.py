"""Flow jobs: node arrivals and departures, and the steps that produce them.

Unless a job fixes its own dates, the calendar runs from the earliest to the
latest day in the snapshot history, found by one aggregate over ``now_sec``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.calendar import snapshot_day
from stockflow.functions.dataset_names import data_tier as data_tier_of
from stockflow.operators import delta
from stockflow.operators.delta import Calendar
from stockflow.operators.enrich import label_node_kind
from stockflow.operators.stock import top_rows
from stockflow.plans import inputs


def _calendar(df: DataFrame, n_days: int) -> Calendar:
    return Calendar(*(inputs.day_span(df) or inputs.NO_DAYS), n_days)


def node_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily gross arrivals and departures of stored bytes per node over the whole span."""
    df = inputs.snapshots(spark, base_dir)
    cal = _calendar(df, 1)
    return delta.node_delta(df, "br_node_bytes", cal.start, cal.end, 1)


def node_delta_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly gross arrivals and departures of stored bytes per node."""
    df = inputs.snapshots(spark, base_dir)
    cal = _calendar(df, 7)
    return delta.node_delta(df, "br_node_bytes", cal.start, cal.end, 7)


def node_flow_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross gains and losses of stored bytes per node over three-day intervals."""
    df = inputs.snapshots(spark, base_dir)
    cal = _calendar(df, 3)
    return delta.node_delta(df, "br_node_bytes", cal.start, cal.end, 3)


def node_delta_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily gross arrivals and departures of stored file counts per node."""
    df = inputs.snapshots(spark, base_dir)
    cal = _calendar(df, 1)
    return delta.node_delta(df, "br_node_files", cal.start, cal.end, 1)


def node_delta_xfer_interval3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-day changes of bytes in transfer per node, 2025-03-03 to 2025-03-19."""
    df = inputs.snapshots(spark, base_dir)
    return delta.node_delta(df, "br_xfer_bytes", dt.date(2025, 3, 3), dt.date(2025, 3, 19), 3)


def largest_user_group(df: DataFrame, groups: DataFrame) -> object:
    """Id of the user group in ``groups`` holding the most stored bytes over the history (ties: smallest id).

    One aggregate per group id, combined map-side; only the winning id
    reaches the driver.
    """
    totals = df.groupBy("br_user_group_id").agg(F.sum(F.col("br_node_bytes").cast("bigint")).alias("_bytes"))
    known = totals.join(groups.select(F.col("user_group_id").alias("br_user_group_id")), "br_user_group_id", "left_semi")
    best = known.orderBy(F.col("_bytes").desc_nulls_last(), F.col("br_user_group_id")).limit(1).collect()
    return best[0][0] if best else None


def node_delta_by_user_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily node arrivals and departures of the bytes owned by the largest user group.

    The largest group is the one holding the most stored bytes.  The filter
    runs before the delta, so a replica that changes group looks like a
    departure.
    """
    df = inputs.snapshots(spark, base_dir)
    cal = _calendar(df, 1)
    largest = largest_user_group(df, inputs.user_groups(spark, base_dir))
    mine = df.filter(F.col("br_user_group_id") == F.lit(largest))
    return delta.node_delta(mine, "br_node_bytes", cal.start, cal.end, 1)


def data_tier_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily arrivals and departures of stored bytes per data tier over the whole span.

    A block's tier is that of the dataset named before the ``#`` in its block
    name, so it is known for every replica row without carrying the dataset name.
    """
    df = inputs.snapshots(spark, base_dir)
    cal = _calendar(df, 1)
    changes = delta.replica_deltas(df, "br_node_bytes", cal).withColumn(
        "_dataset", F.substring_index("block_name", "#", 1)
    )
    return delta.label_flow(changes, cal, data_tier_of("_dataset"), "data_tier")


def latest_in_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest observation of each replica in each three-day interval."""
    df = inputs.snapshots(spark, base_dir)
    return delta.latest_in_interval(df, "br_node_bytes", _calendar(df, 3))


def interval_closing_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closing value of each replica in each three-day interval."""
    df = inputs.snapshots(spark, base_dir)
    return delta.closing_values(df, "br_node_bytes", _calendar(df, 3))


def gap_tombstones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero rows marking replicas that disappear after a three-day interval."""
    df = inputs.snapshots(spark, base_dir)
    return delta.gap_tombstones(df, "br_node_bytes", _calendar(df, 3))


def union_tombstones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closing values per three-day interval together with the disappearance rows."""
    df = inputs.snapshots(spark, base_dir)
    return delta.union_tombstones(df, "br_node_bytes", _calendar(df, 3))


def replica_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of each replica's closing value from its previous three-day interval."""
    df = inputs.snapshots(spark, base_dir)
    return delta.replica_deltas(df, "br_node_bytes", _calendar(df, 3)).select(*delta.REPLICA, "g", "d")


def delta_sign_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each replica's daily change split into its gain and loss parts."""
    df = inputs.snapshots(spark, base_dir)
    return delta.sign_split(delta.replica_deltas(df, "br_node_bytes", _calendar(df, 1)))


def vanished_replicas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replicas present on one day and absent the next."""
    df = inputs.snapshots(spark, base_dir)
    return delta.vanished_replicas(df, _calendar(df, 1))


def custodial_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Custodial replicas on tape nodes that the next dumps no longer hold, with the bytes they held.

    A replica counts on a day when it has a custodial row on a node of kind MSS
    that day and no row at all on the next day that has a dump (a day without
    one says nothing, and the last day is never followed); the bytes are those
    of its latest such row.  These are the disappearances that most likely mean
    lost data rather than a planned clean-up of a disk copy.
    """
    df = inputs.snapshots(spark, base_dir)
    tape = label_node_kind(df.filter(F.col("br_is_custodial") == "y"), inputs.storage_nodes(spark, base_dir))
    held = delta.latest_in_interval(tape.filter(F.col("node_kind") == "MSS"), "br_node_bytes", _calendar(df, 1))
    present = df.select(*delta.REPLICA, snapshot_day("now_sec").alias("_next")).distinct()
    days = df.select(snapshot_day("now_sec").alias("now")).distinct()
    # One row per day of the history, so it is small enough to broadcast.
    following = F.broadcast(days.select("now", F.lead("now").over(Window.orderBy("now")).alias("_next")))
    followed = held.join(following, "now").filter(F.col("_next").isNotNull())
    lost = followed.join(present, [*delta.REPLICA, "_next"], "left_anti")
    return lost.select(*delta.REPLICA, F.col("now").alias("last_day"), F.col("m").alias("br_node_bytes"))


def project_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot rows narrowed to replica key, day and stored bytes."""
    return delta.project_measure(inputs.snapshots(spark, base_dir), "br_node_bytes")


def top_nodes_by_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nodes that received the most bytes over the span (daily deltas summed)."""
    daily = node_delta(spark, base_dir)
    per_node = daily.groupBy("node_name").agg(
        F.sum("delta_plus").alias("gained"), F.sum("delta_minus").alias("lost")
    )
    order = [F.col("gained").desc_nulls_last(), F.col("node_name").asc()]
    return top_rows(per_node, order, 10, "rank").select("rank", "node_name", "gained", "lost")


def interval_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of the seven-day interval each snapshot day falls in."""
    df = inputs.snapshots(spark, base_dir)
    cal = _calendar(df, 7)
    days = df.select(snapshot_day("now_sec").alias("day")).distinct()
    return days.select("day", cal.number("day").alias("g"))


def interval_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last day of each seven-day interval; the last is cut at the end date."""
    cal = _calendar(inputs.snapshots(spark, base_dir), 7)
    last = 0 if (cal.start, cal.end) == inputs.NO_DAYS else cal.last
    g = spark.range(1, last + 1).select(F.col("id").cast("int").alias("g"))
    return g.select("g", cal.first_day("g").alias("start"), cal.last_day("g").alias("end"))


# Reference SQL (DuckDB) for the flow jobs.  It finds previous values and
# tombstones with a full outer self-join of closing values on g = prev.g + 1,
# sharing no logic with the window form above.  Placeholders: {measure},
# {n_days}, {span} (the calendar bounds) and {rows} (a filter on the input).
_FLOW_SQL_TEMPLATE = """
WITH src AS (
  SELECT block_name, node_name, now_sec, CAST({measure} AS BIGINT) AS m,
         DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER) AS day
  FROM replica_snapshots WHERE {rows}
),
params AS (SELECT {span}, {n_days} AS n),
inr AS (
  SELECT s.*, CAST(floor((s.day - p.f) / p.n) AS INTEGER) + 1 AS g
  FROM src s, params p WHERE s.day BETWEEN p.f AND p.t
),
latest AS (
  SELECT block_name, node_name, g, day, m FROM (
    SELECT *, row_number() OVER (PARTITION BY block_name, node_name, g
                                 ORDER BY now_sec DESC, m DESC NULLS LAST) AS rn FROM inr)
  WHERE rn = 1
),
closing AS (
  SELECT l.block_name, l.node_name, l.g,
         CASE WHEN l.day = least(p.f + (l.g * p.n - 1), p.t) THEN l.m ELSE CAST(0 AS BIGINT) END AS v
  FROM latest l, params p
),
last_g AS (SELECT CAST(floor((t - f) / n) AS INTEGER) + 1 AS big_g FROM params),
changes AS (
  SELECT coalesce(c.block_name, p.block_name) AS block_name,
         coalesce(c.node_name, p.node_name) AS node_name,
         coalesce(c.g, p.g + 1) AS g,
         CASE WHEN c.g IS NULL THEN CAST(0 AS BIGINT) ELSE c.v END AS v,
         CASE WHEN c.g IS NULL THEN 0 - p.v WHEN p.g IS NULL THEN c.v ELSE c.v - p.v END AS d,
         c.g IS NULL AS tombstone
  FROM closing c FULL OUTER JOIN closing p
    ON c.block_name = p.block_name AND c.node_name = p.node_name AND c.g = p.g + 1
  WHERE coalesce(c.g, p.g + 1) <= (SELECT big_g FROM last_g)
)
"""

_SPAN_OF_TABLE = (
    "(SELECT min(DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER)) FROM replica_snapshots) AS f, "
    "(SELECT max(DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER)) FROM replica_snapshots) AS t"
)

_NODE_TOTALS = """
SELECT node_name, least(p.f + (c.g * p.n - 1), p.t) AS date,
       CAST(sum(CASE WHEN d > 0 THEN d ELSE 0 END) AS BIGINT) AS delta_plus,
       CAST(sum(CASE WHEN d < 0 THEN d ELSE 0 END) AS BIGINT) AS delta_minus
FROM changes c, params p GROUP BY node_name, c.g, p.f, p.t, p.n
"""


def _flow_sql(measure: str, n_days: int, tail: str, span: str = _SPAN_OF_TABLE, rows: str = "TRUE") -> str:
    return _FLOW_SQL_TEMPLATE.format(measure=measure, n_days=n_days, span=span, rows=rows) + tail


NODE_DELTA_SQL = _flow_sql("br_node_bytes", 1, _NODE_TOTALS)
NODE_DELTA_WEEKLY_SQL = _flow_sql("br_node_bytes", 7, _NODE_TOTALS)
NODE_FLOW_TOTALS_SQL = _flow_sql("br_node_bytes", 3, _NODE_TOTALS)
NODE_DELTA_FILES_SQL = _flow_sql("br_node_files", 1, _NODE_TOTALS)
NODE_DELTA_XFER_INTERVAL3_SQL = _flow_sql(
    "br_xfer_bytes", 3, _NODE_TOTALS, span="DATE '2025-03-03' AS f, DATE '2025-03-19' AS t"
)
NODE_DELTA_BY_USER_GROUP_SQL = _flow_sql(
    "br_node_bytes",
    1,
    _NODE_TOTALS,
    rows="br_user_group_id = (SELECT br_user_group_id FROM replica_snapshots "
    "WHERE br_user_group_id IN (SELECT user_group_id FROM user_groups) GROUP BY 1 ORDER BY sum(CAST(br_node_bytes AS BIGINT)) DESC NULLS LAST, 1 LIMIT 1)",
)
LATEST_IN_INTERVAL_SQL = _flow_sql("br_node_bytes", 3, 'SELECT block_name, node_name, g, day AS "now", m FROM latest')
INTERVAL_CLOSING_VALUE_SQL = _flow_sql("br_node_bytes", 3, "SELECT block_name, node_name, g, v FROM closing")
GAP_TOMBSTONES_SQL = _flow_sql("br_node_bytes", 3, "SELECT block_name, node_name, g, v FROM changes WHERE tombstone")
UNION_TOMBSTONES_SQL = _flow_sql("br_node_bytes", 3, "SELECT block_name, node_name, g, v FROM changes")
REPLICA_DELTA_SQL = _flow_sql("br_node_bytes", 3, "SELECT block_name, node_name, g, d FROM changes")
DELTA_SIGN_SPLIT_SQL = _flow_sql(
    "br_node_bytes",
    1,
    "SELECT block_name, node_name, g, CASE WHEN d > 0 THEN d ELSE 0 END AS delta_plus, "
    "CASE WHEN d < 0 THEN d ELSE 0 END AS delta_minus FROM changes",
)
TOP_NODES_BY_GROWTH_SQL = (
    "WITH daily AS ("
    + NODE_DELTA_SQL
    + """), per_node AS (
  SELECT node_name, CAST(sum(delta_plus) AS BIGINT) AS gained, CAST(sum(delta_minus) AS BIGINT) AS lost
  FROM daily GROUP BY node_name)
SELECT CAST(row_number() OVER (ORDER BY gained DESC NULLS LAST, node_name) AS INTEGER) AS rank, node_name, gained, lost
FROM per_node QUALIFY rank <= 10
"""
)

DATA_TIER_DELTA_SQL = _flow_sql(
    "br_node_bytes",
    1,
    """
SELECT coalesce(nullif(regexp_extract(split_part(block_name, '#', 1), '^/([^/]*)/([^/^-]*)-([^/]*)/([^/]*)$', 4), ''),
                'null') AS data_tier,
       least(p.f + (c.g * p.n - 1), p.t) AS date,
       CAST(sum(CASE WHEN d > 0 THEN d ELSE 0 END) AS BIGINT) AS delta_plus,
       CAST(sum(CASE WHEN d < 0 THEN d ELSE 0 END) AS BIGINT) AS delta_minus
FROM changes c, params p GROUP BY 1, c.g, p.f, p.t, p.n
""",
)

# Presence on one day and absence the next, as a plain NOT EXISTS.
VANISHED_REPLICAS_SQL = """
WITH p AS (
  SELECT DISTINCT block_name, node_name,
    CAST((DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER))
         - (SELECT min(DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER)) FROM replica_snapshots)
         AS INTEGER) + 1 AS g
  FROM replica_snapshots
)
SELECT block_name, node_name, g FROM p a
WHERE g < (SELECT max(g) FROM p)
  AND NOT EXISTS (SELECT 1 FROM p b WHERE b.block_name = a.block_name AND b.node_name = a.node_name AND b.g = a.g + 1)
"""

CUSTODIAL_LOSSES_SQL = """
WITH d AS (SELECT *, DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER) AS day FROM replica_snapshots),
days AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM (SELECT DISTINCT day FROM d)),
present AS (SELECT DISTINCT block_name, node_name, day FROM d),
tape AS (
  SELECT d.* FROM d JOIN storage_nodes n ON d.node_id = n.node_id
  WHERE d.br_is_custodial = 'y' AND n.node_kind = 'MSS'),
latest AS (
  SELECT block_name, node_name, day, m FROM (
    SELECT block_name, node_name, day, CAST(br_node_bytes AS BIGINT) AS m,
           row_number() OVER (PARTITION BY block_name, node_name, day
                              ORDER BY now_sec DESC, CAST(br_node_bytes AS BIGINT) DESC NULLS LAST) AS rn
    FROM tape) WHERE rn = 1)
SELECT l.block_name, l.node_name, l.day AS last_day, l.m AS br_node_bytes
FROM latest l JOIN days USING (day)
WHERE next_day IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM present p
                  WHERE p.block_name = l.block_name AND p.node_name = l.node_name AND p.day = days.next_day)
"""

PROJECT_MEASURE_SQL = """
SELECT block_name, node_name, DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER) AS "now",
       CAST(br_node_bytes AS BIGINT) AS br_node_bytes
FROM replica_snapshots
"""

INTERVAL_BUCKET_SQL = """
WITH d AS (SELECT DISTINCT DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER) AS day FROM replica_snapshots)
SELECT day, CAST(floor((day - (SELECT min(day) FROM d)) / 7) AS INTEGER) + 1 AS g FROM d
"""

INTERVAL_BOUNDS_SQL = """
WITH d AS (SELECT min(DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER)) AS f,
                  max(DATE '1970-01-01' + CAST(floor(now_sec / 86400) AS INTEGER)) AS t FROM replica_snapshots),
gs AS (SELECT CAST(range AS INTEGER) AS g FROM d, range(1, CAST(floor((t - f) / 7) AS INTEGER) + 2))
SELECT g, CAST(f + ((g - 1) * 7) AS DATE) AS start, CAST(least(f + (g * 7 - 1), t) AS DATE) AS "end" FROM gs, d
"""
