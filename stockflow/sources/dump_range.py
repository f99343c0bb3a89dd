"""Choosing the dumps of a date range from a base directory.

Dumps land as children of one base directory, each named with the date it
was taken, e.g. ``time=2025-03-01_03h04m23s`` or ``dump-2025-03-20``; files
with a date in their name qualify too.  An entry is chosen when the first
``YYYY-MM-DD`` date in its name lies in ``[start, end]``; the name decides,
not the instants inside the dump.  The chosen entries are then read as one
scan, rather than one scan per dump.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.calendar import dir_date
from stockflow.schema import SNAPSHOT_SCHEMA
from stockflow.sources.folders import children
from stockflow.sources.snapshot_csv import read_snapshot_csv

LISTING_COLUMNS = T.StructType(
    [
        T.StructField("entry_name", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("entry_type", T.StringType(), True),
    ]
)


def check_range(start: dt.date, end: dt.date) -> None:
    if start > end:
        raise ValueError(f"from date {start} is after to date {end}")


def default_range(start: dt.date | None, end: dt.date | None, today: dt.date) -> tuple[dt.date, dt.date]:
    """Each missing bound defaults to ``today`` on its own."""
    return start or today, end or today


def select_entries(listing: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Entries of a listing (entry_name, path, ...) whose name dates lie in the range: (entry_name, path, day)."""
    check_range(start, end)
    dated = listing.select("entry_name", "path", dir_date("entry_name").alias("day"))
    return dated.filter(F.col("day").between(F.lit(start), F.lit(end)))


def count_rows(entries: DataFrame, rows: DataFrame) -> DataFrame:
    """``entries`` with n_rows: how many of ``rows`` have the entry as their ``dump_dir``, 0 if none has."""
    names = [r.entry_name for r in entries.select("entry_name").collect()]  # one per dump of the range
    counted = rows.where(F.col("dump_dir").isin(names)).groupBy(F.col("dump_dir").alias("entry_name")).agg(F.count("*").alias("n_rows"))
    return entries.join(counted, "entry_name", "left").select(*entries.columns, F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def list_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """What lies directly in ``base_dir``, as (entry_name, path, entry_type 'd' or 'f').

    Hidden names (leading ``_`` or ``.``) and unfinished copies (``._COPYING_``) are
    left out.  Nothing below the entries is listed.
    """
    found = children(spark, base_dir)
    if found is None:
        raise FileNotFoundError(base_dir)
    rows = [
        (entry.name, f"{base_dir.rstrip('/')}/{entry.name}", "d" if entry.is_dir else "f")
        for entry in found
        if entry.name[0] not in "_." and not entry.name.endswith("._COPYING_")
    ]
    return spark.createDataFrame(rows, LISTING_COLUMNS)


def read_range(
    spark: SparkSession, base_dir: str, start: dt.date, end: dt.date, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read every dump under ``base_dir`` whose name dates lie in the range, as one scan.

    An existing directory with no matching dump gives an empty DataFrame with
    the full snapshot schema.
    """
    paths = [r.path for r in select_entries(list_entries(spark, base_dir), start, end).collect()]  # one per dump of the range
    if not paths:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return read_snapshot_csv(spark, paths, mode)
