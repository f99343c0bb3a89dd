"""Checks on the snapshot history itself: what landed, when, and what is missing.

The history is fed by daily dump deliveries that can be partial, doubled,
late, or missing altogether; a missing day reads as a mass deletion to the
flow operator.  These operators make such problems visible before they
distort a report.  Each reduces the history with map-side-combined
aggregates keyed by dump or replica, so no dump, however large, lands in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.calendar import dir_date, snapshot_day

DELIVERY = ["dump_dir", "now_sec", "loaded_at"]


def dump_inventory(df: DataFrame) -> DataFrame:
    """Per delivery (dump_dir, now_sec, loaded_at): rows, distinct replicas and stored bytes."""
    return df.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("block_name", "node_name").alias("n_replicas"),
        F.sum(F.col("br_node_bytes").cast("bigint")).alias("node_bytes"),
    )


def missing_days(df: DataFrame) -> DataFrame:
    """Days between the first and last dump day on which no row lies: (day).

    The day calendar is generated from the history's own bounds inside the
    plan; it has one row per day of the span, however many rows there are.
    """
    days = df.select(snapshot_day("now_sec").alias("day")).distinct()
    calendar = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return calendar.join(days, "day", "left_anti")


def clock_mismatch(df: DataFrame) -> DataFrame:
    """Dumps whose directory-name date differs from the UTC date of their instant."""
    dumps = df.select("dump_dir", "now_sec").distinct()
    dated = dumps.select("dump_dir", "now_sec", dir_date("dump_dir").alias("dir_day"), snapshot_day("now_sec").alias("sec_day"))
    return dated.filter(F.col("dir_day") != F.col("sec_day"))


def late_deliveries(df: DataFrame) -> DataFrame:
    """Deliveries that landed after some later dump had already landed.

    History rows are first reduced to one row per delivery, then to the
    earliest landing per dump instant; a window over those instants (one row
    per dump, not per replica) gives the earliest landing of any later dump.
    """
    deliveries = df.select(*DELIVERY).distinct()
    per_instant = deliveries.groupBy("now_sec").agg(F.min("loaded_at").alias("_first_landing"))
    later = Window.orderBy(F.col("now_sec").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bar = per_instant.select("now_sec", F.min("_first_landing").over(later).alias("_later_landing"))
    late = deliveries.join(bar, "now_sec").filter(F.col("loaded_at") > F.col("_later_landing"))
    lag_hours = (F.unix_micros("loaded_at") / F.lit(1e6) - F.col("now_sec")) / F.lit(3600.0)
    return late.select("dump_dir", "now_sec", "loaded_at", lag_hours.alias("lag_hours"))


def dedupe_deliveries(df: DataFrame) -> DataFrame:
    """One row per (now_sec, block_name, node_name): the copy that landed first.

    Rows equal in these and ``loaded_at`` are copies, so the choice is unique.
    The row-number filter is planned with a per-task limit ahead of the
    shuffle, so repeated deliveries are thinned before they move.
    """
    w = Window.partitionBy("now_sec", "block_name", "node_name").orderBy("loaded_at")
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def presence_spans(df: DataFrame) -> DataFrame:
    """First and last day each replica was seen and on how many distinct days."""
    day = snapshot_day("now_sec")
    return df.groupBy("block_name", "node_name").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count_distinct(day).alias("n_days")
    )


def dataset_replica_count(df: DataFrame) -> DataFrame:
    """Per day and dataset id: distinct nodes holding some block of it, and distinct blocks."""
    return df.groupBy(snapshot_day("now_sec").alias("now"), "dataset_id").agg(
        F.count_distinct("node_name").alias("n_nodes"), F.count_distinct("block_name").alias("n_blocks")
    )


def approx_distinct_blocks(df: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct blocks per node per day (HyperLogLog++), for dashboards."""
    return df.groupBy(snapshot_day("now_sec").alias("now"), "node_name").agg(
        F.approx_count_distinct("block_name", rsd=relative_sd).alias("n_blocks")
    )


def approx_size_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of replica size per node kind.

    ``df`` must carry ``node_kind``; rows with a NULL size are skipped.  The
    rank error is at most ``1/accuracy`` of the rows.
    """
    q = F.percentile_approx(F.col("br_node_bytes").cast("double"), F.array(F.lit(0.5), F.lit(0.99)), accuracy)
    sized = df.filter(F.col("br_node_bytes").isNotNull())
    return sized.groupBy("node_kind").agg(q.alias("_q")).select(
        "node_kind", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")
    )


def arrival_latency(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per node: how long after a block's creation its replica there was created.

    Each replica (block, node) contributes one latency, ``min(replica_time_create)
    - min(block_time_create)`` in hours, when both are known.  The median and 90th
    percentile are approximate (rank error at most ``1/accuracy`` of the replicas)
    so that a node holding a large share of the replicas is summarised by a
    bounded sketch rather than held in one task.
    """
    per_replica = df.groupBy("block_name", "node_name").agg(
        ((F.min("replica_time_create") - F.min("block_time_create")) / F.lit(3600.0)).alias("_hours")
    )
    known = per_replica.filter(F.col("_hours").isNotNull())
    q = F.percentile_approx("_hours", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return known.groupBy("node_name").agg(F.count(F.lit(1)).alias("n_replicas"), q.alias("_q")).select(
        "node_name", "n_replicas", F.col("_q")[0].alias("median_hours"), F.col("_q")[1].alias("p90_hours")
    )
