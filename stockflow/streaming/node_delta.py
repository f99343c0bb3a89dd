"""Daily node arrivals and departures kept up to date as deliveries stream in.

With one-day intervals, a node's change on day X depends only on its
replicas' rows on days X-1 and X.  So each micro-batch

1. appends its narrow rows (replica, instant, measure) to a history table
   partitioned by day -- idempotently, under its batch id;
2. finds the days D it touched; the days whose result can change are D and
   D+1 (a late delivery revises its own day and the next);
3. recomputes those days with the batch flow operator from the history rows
   of days D-1 .. D+1 only, and writes them under its batch id.

The current result takes, per day, the rows of the newest batch that
recomputed that day.  Work per batch grows with the days it touches, not
with the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.calendar import snapshot_day
from stockflow.operators.delta import node_delta
from stockflow.schema import MEASURES
from stockflow.streaming.batches import read_batches, write_batch

HISTORY = T.StructType(
    [
        T.StructField("block_name", T.StringType(), True),
        T.StructField("node_name", T.StringType(), True),
        T.StructField("now_sec", T.DoubleType(), True),
        T.StructField("m", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("day", T.DateType(), True),
    ]
)
DAYS = T.StructType([T.StructField("day", T.DateType(), True), T.StructField("batch_id", T.LongType(), True)])
RESULT = T.StructType(
    [
        T.StructField("node_name", T.StringType(), True),
        T.StructField("delta_plus", T.LongType(), True),
        T.StructField("delta_minus", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("date", T.DateType(), True),
    ]
)


def update_days(
    spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, measure: str = "br_node_bytes"
) -> list[dt.date]:
    """Fold one batch of delivery rows into the state; returns the days recomputed."""
    if measure not in MEASURES:
        raise ValueError(f"unknown measure {measure!r}")
    history_dir, results_dir, days_dir = f"{state_dir}/history", f"{state_dir}/results", f"{state_dir}/days"
    narrow = batch.select(
        "block_name", "node_name", "now_sec", F.col(measure).cast("bigint").alias("m"), snapshot_day("now_sec").alias("day")
    )
    write_batch(narrow, batch_id, history_dir, ["day"])
    touched = {r.day for r in narrow.select("day").distinct().collect()}
    if not touched:
        return []
    # The days each batch saw, kept apart: the span comes from this small table
    # instead of a pass over the whole history.
    write_batch(spark.createDataFrame([(d,) for d in sorted(touched)], "day date"), batch_id, days_dir)
    first, last = read_batches(spark, days_dir, DAYS).agg(F.min("day"), F.max("day")).first()
    # The day after the last one seen before was out of the span until now.
    earlier = read_batches(spark, days_dir, DAYS).where(F.col("batch_id") < batch_id).agg(F.max("day")).first()[0]
    history = read_batches(spark, history_dir, HISTORY)
    one = dt.timedelta(days=1)
    changed = touched | ({earlier} if earlier else set())
    affected = sorted(d for d in changed | {t + one for t in changed} if first <= d <= last)
    needed = sorted(set(affected) | {d - one for d in affected if d > first})
    rows = history.filter(F.col("day").isin(needed)).withColumnRenamed("m", measure)
    result = node_delta(rows, measure, first, last, 1).filter(F.col("date").isin(affected))
    write_batch(result.select("node_name", "delta_plus", "delta_minus", "date"), batch_id, results_dir, ["date"])
    return affected


def start(
    stream: DataFrame, state_dir: str, checkpoint_dir: str, measure: str = "br_node_bytes", available_now: bool = True
) -> StreamingQuery:
    """Start keeping the daily node flow of ``measure`` up to date from ``stream``."""
    spark = stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        update_days(spark, batch, batch_id, state_dir, measure)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(spark: SparkSession, state_dir: str) -> DataFrame:
    """The daily node flow as of the newest batch that recomputed each day."""
    rows = read_batches(spark, f"{state_dir}/results", RESULT)
    newest = F.max("batch_id").over(Window.partitionBy("date"))
    kept = rows.withColumn("_newest", newest).filter(F.col("batch_id") == F.col("_newest"))
    return kept.select("node_name", "date", "delta_plus", "delta_minus")
