"""Idempotent micro-batch output and reading back the current result.

Each micro-batch writes its rows into its own ``batch_id`` partition with
dynamic partition overwrite; a batch replayed after a failure replaces its
own partition and nothing else.  The current result keeps, per key, the rows
of the newest batch that wrote that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.schema import HISTORY_SCHEMA


#: Bytes of delivered files in one micro-batch.  Every batch has a fixed cost, so many small files share one.
BATCH_BYTES = 1 << 30


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Snapshot rows of the deliveries landing under ``landing_dir``, oldest files first.

    A micro-batch takes ``BATCH_BYTES`` of files, or ``files_per_batch`` files if that is given.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(HISTORY_SCHEMA).option(*limit).option("latestFirst", "false").parquet(landing_dir)


def write_batch(df: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id``, replacing only that batch's earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_by)
        .parquet(path)
    )


def newest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the newest batch per key; a key's rows from older batches are superseded."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_newest", F.max("batch_id").over(w)).filter(F.col("batch_id") == F.col("_newest")).drop(
        "_newest", "batch_id"
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
