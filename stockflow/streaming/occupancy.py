"""Continuous per-day, per-node occupancy as deliveries stream in.

A stateful streaming aggregate keeps, per (day, node), the exact total of
stored bytes and the row count.  It has no watermark on purpose: a delivery
that lands days after later dumps must still update its own day, and the
state is bounded by days times nodes, not by rows.  Every micro-batch emits
the (day, node) rows it changed (update mode), written idempotently by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.calendar import snapshot_day
from stockflow.streaming.batches import newest_per_key, read_batches, write_batch

KEYS = ["day", "node_name"]
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("node_name", T.StringType(), True),
        T.StructField("sum_br_node_bytes", T.LongType(), True),
        T.StructField("n_rows", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("day", T.DateType(), True),
    ]
)


def daily_node_occupancy(rows: DataFrame) -> DataFrame:
    """Per (day, node): exact stored bytes (NULLs skipped) and row count.  Works on streams and tables."""
    return rows.groupBy(snapshot_day("now_sec").alias("day"), "node_name").agg(
        F.sum(F.col("br_node_bytes").cast("bigint")).alias("sum_br_node_bytes"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def start(
    stream: DataFrame, results_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the aggregate over ``stream``; updated rows of each batch go to ``results_dir``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A day has a row per node: one file holds it, where every state partition would write its own.
        rows = batch.select("node_name", "sum_br_node_bytes", "n_rows", "day").repartition("day")
        write_batch(rows, batch_id, results_dir, ["day"])

    writer = (
        daily_node_occupancy(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(spark: SparkSession, results_dir: str) -> DataFrame:
    """The latest totals per (day, node) written so far."""
    rows = read_batches(spark, results_dir, RESULT_SCHEMA)
    return newest_per_key(rows, KEYS).select("day", "node_name", "sum_br_node_bytes", "n_rows")
