"""Loading the inputs of a job from a base directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.calendar import day_bounds_sec
from stockflow.sources import lookups as lookup_tables
from stockflow.sources import tables


# A span for histories without rows, on which nothing happens.
NO_DAYS = (dt.date(1970, 1, 1), dt.date(1970, 1, 1))


def snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_snapshots(spark, base_dir)


def user_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup_tables.user_groups(tables.read_user_groups(spark, base_dir))


def storage_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup_tables.storage_nodes(tables.read_storage_nodes(spark, base_dir))


def lookups(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The user-group and node lookups, both checked in one pass."""
    return lookup_tables.user_groups_and_nodes(tables.read_user_groups(spark, base_dir), tables.read_storage_nodes(spark, base_dir))


def day_span(df: DataFrame) -> tuple[dt.date, dt.date] | None:
    """Earliest and latest UTC day of ``now_sec``; None for no rows.

    One small aggregate over a single column; the result becomes literals, so
    later filters on the day reach the file scan.
    """
    lo, hi = df.agg(F.min("now_sec"), F.max("now_sec")).first()
    if lo is None:
        return None
    epoch = dt.date(1970, 1, 1)
    return epoch + dt.timedelta(days=int(lo // 86400)), epoch + dt.timedelta(days=int(hi // 86400))


def rows_of_days(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose UTC day lies in [start, end], as a filter the scan can use."""
    lo, hi = day_bounds_sec(start, end)
    return df.filter((F.col("now_sec") >= lo) & (F.col("now_sec") < hi))


def latest_day_rows(df: DataFrame) -> DataFrame:
    """Rows of the most recent UTC day in ``df`` (both dumps if it has two)."""
    span = day_span(df)
    if span is None:
        return df.limit(0)
    return rows_of_days(df, span[1], span[1])


