"""Maintained tables: ingesting raw exports and keeping a daily occupancy table.

Both can be rerun, or restarted after a stop.  Ingestion replaces each dump it
loads: a report names the run whose rows count for each dump, so nothing of an
earlier delivery remains even where the new one has no good, or no bad, lines.
The daily table is stored partitioned by day and remembers up to which landing
time it is complete.  Each refresh recomputes and replaces exactly the days
touched by the deliveries that landed since -- so a late delivery rewrites its
own day, and the table after any sequence of refreshes equals the table built in
one go.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.calendar import day_bounds_sec, snapshot_day
from stockflow.operators.stock import aggregate_labelled
from stockflow.schema import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from stockflow.sources.folders import children
from stockflow.sources.snapshot_csv import classify_lines

LINE_KEY = ["dump_dir", "file_name", "line_no"]

KEPT_SCHEMA = T.StructType(
    SNAPSHOT_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("run", T.StringType(), True),
        T.StructField("dump_dir", T.StringType(), True),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("run", T.StringType(), True),
        T.StructField("dump_dir", T.StringType(), True),
    ]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("kept", T.LongType(), True),
        T.StructField("quarantined", T.LongType(), True),
        T.StructField("run", T.StringType(), True),
        T.StructField("dump_dir", T.StringType(), True),
    ]
)


def _replace_partitions(df: DataFrame, path: str, column: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def ingest_lines(lines: DataFrame, root: str) -> DataFrame:
    """Parse raw lines into the snapshot table and the quarantine table under ``root``.

    Returns the stored report of this run: kept and quarantined lines per dump.
    The report is written last; a dump whose run stopped before that has no
    rows until ingestion is run again.
    """
    spark, run = lines.sparkSession, uuid.uuid4().hex
    classified = classify_lines(lines).withColumn("run", F.lit(run))
    kept, bad = classified.filter(F.col("reason").isNull()), classified.filter(F.col("reason").isNotNull())
    _replace_partitions(kept.select(*KEPT_SCHEMA.fieldNames()), f"{root}/snapshots", "dump_dir")
    _replace_partitions(bad.select(*QUARANTINE_SCHEMA.fieldNames()), f"{root}/quarantine", "dump_dir")
    # Only the partitions of these dumps are read back, however long the stored history is.
    dumps = [r.dump_dir for r in lines.select("dump_dir").distinct().collect()]
    written = (
        spark.read.schema(KEPT_SCHEMA).parquet(f"{root}/snapshots").select("run", "dump_dir", F.lit(1).alias("good"))
        .unionByName(
            spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{root}/quarantine").select("run", "dump_dir", F.lit(0).alias("good"))
        )
        .filter((F.col("dump_dir").isin(dumps) | F.col("dump_dir").isNull()) & (F.col("run") == run))
    )
    counts = written.groupBy("run", "dump_dir").agg(
        F.sum("good").alias("kept"), F.sum(1 - F.col("good")).alias("quarantined")
    )
    _replace_partitions(counts.select(*REPORT_SCHEMA.fieldNames()), f"{root}/report", "dump_dir")
    return read_report(spark, root).filter(F.col("run") == run).select("dump_dir", "kept", "quarantined")


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """For each ingested dump the run that loaded it last, with its kept and quarantined lines."""
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{root}/report")


def _current(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    rows = spark.read.schema(schema).parquet(f"{root}/{table}")
    return rows.join(read_report(spark, root).select("dump_dir", "run"), ["dump_dir", "run"], "left_semi")


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The ingested snapshot rows: 28 fields plus dump_dir, file_name, line_no."""
    return _current(spark, root, "snapshots", KEPT_SCHEMA).select(*SNAPSHOT_COLUMNS, *LINE_KEY)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The lines set aside, with the reason."""
    return _current(spark, root, "quarantine", QUARANTINE_SCHEMA).select(*LINE_KEY, "line", "reason")


DAILY_KEYS = ["day", "node_kind", "br_user_group", "data_tier", "acquisition_era"]
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("node_kind", T.StringType(), True),
        T.StructField("br_user_group", T.StringType(), True),
        T.StructField("data_tier", T.StringType(), True),
        T.StructField("acquisition_era", T.StringType(), True),
        T.StructField("sum_br_node_bytes", T.LongType(), True),
        T.StructField("day", T.DateType(), True),
    ]
)


def daily_occupancy(history: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Bytes per (day, node kind, user group, tier, era) over the given history rows."""
    keys = ["now", "node_kind", "br_user_group", "data_tier", "acquisition_era"]
    out = aggregate_labelled(history, keys, ["br_node_bytes"], ["sum"], groups, nodes)
    return out.withColumnRenamed("now", "day")


def complete_until(spark: SparkSession, root: str) -> int | None:
    """Landing time (microseconds since 1970) up to which the daily table is complete; None for a new table."""
    try:
        return spark.read.schema("landed bigint").parquet(f"{root}/refreshes").agg(F.max("landed")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _on_days(days: list[dt.date]) -> Column:
    """Rows of the given days as ranges of ``now_sec``, which reach the file scan."""
    spans: list[list[dt.date]] = []
    for day in sorted(days):
        if spans and (day - spans[-1][1]).days == 1:
            spans[-1][1] = day
        else:
            spans.append([day, day])
    bounds = [day_bounds_sec(first, last) for first, last in spans]
    return reduce(or_, [(F.col("now_sec") >= lo) & (F.col("now_sec") < hi) for lo, hi in bounds])


def refresh_daily_occupancy(
    history: DataFrame, groups: DataFrame, nodes: DataFrame, root: str, landed_until: dt.datetime
) -> int:
    """Bring the daily table under ``root`` up to the deliveries landed by ``landed_until``.

    Each day touched since the last refresh is rebuilt from every delivery of
    that day landed by ``landed_until``.  Returns the number of days replaced.
    """
    spark = history.sparkSession
    done = complete_until(spark, root)
    seen = history.filter(F.col("loaded_at") <= F.lit(landed_until))
    new = seen if done is None else seen.filter(F.col("loaded_at") > F.timestamp_micros(F.lit(done)))
    touched = [r.day for r in new.select(snapshot_day("now_sec").alias("day")).distinct().dropna().collect()]
    if touched:
        out = daily_occupancy(seen.filter(_on_days(touched)), groups, nodes)
        _replace_partitions(out.select(*DAILY_SCHEMA.fieldNames()), f"{root}/days", "day")
    landed = F.unix_micros(F.lit(landed_until)).alias("landed")
    spark.range(1).select(landed).write.mode("append").parquet(f"{root}/refreshes")
    return len(touched)


def read_daily_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """The daily table under ``root``; empty before the first delivery."""
    if children(spark, f"{root}/days") is None:
        return spark.createDataFrame([], DAILY_SCHEMA).select(*DAILY_KEYS, "sum_br_node_bytes")
    df = spark.read.schema(DAILY_SCHEMA).parquet(f"{root}/days")
    return df.select(*DAILY_KEYS, "sum_br_node_bytes")
