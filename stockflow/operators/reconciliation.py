"""Comparing new raw exports with the dump before each, to tell a partial export from a mass deletion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.replicas import REPLICA
from stockflow.sources.snapshot_csv import dump_lines

_ROWS = ["now_sec", *REPLICA, "br_node_bytes"]


def ignored_lines(lines: DataFrame) -> DataFrame:
    """dump_dir and n_ignored: its lines that are no valid rows and take no part in a comparison."""
    return dump_lines(lines).groupBy("dump_dir").agg(F.count_if(~F.col("good")).alias("n_ignored"))


def _dump_pairs(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Each raw dump (``compared``) with itself and with the dump before it: now_sec, compared, previous."""
    instants = stored.select("now_sec", F.lit(False).alias("raw")).distinct().union(exported.select("now_sec", F.lit(True)).distinct())
    dumps = instants.groupBy("now_sec").agg(F.bool_or("raw").alias("raw"))  # one row per dump
    before = F.lag("now_sec").over(Window.orderBy("now_sec"))
    pair = F.array(
        F.struct(F.col("now_sec").alias("taken"), F.lit(False).alias("previous")), F.struct(F.col("before").alias("taken"), F.lit(True).alias("previous"))
    )
    paired = dumps.withColumn("before", before).where("raw").select(F.col("now_sec").alias("compared"), F.explode(pair).alias("pair"))
    return paired.select(F.col("pair.taken").alias("now_sec"), "compared", "pair.previous").where("now_sec IS NOT NULL")


def compare_exports(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Per raw dump and node: replicas and bytes of both dumps, and how many replicas arrived and vanished.

    A replica counts once per dump with its largest size; a dump without one before
    it is compared with nothing.
    """
    exported = dump_lines(lines).where("good").select(*_ROWS)
    pairs = _dump_pairs(history, exported)
    needed = [r.now_sec for r in pairs.select("now_sec").distinct().collect()]  # two for each new dump
    rows = history.where(F.col("now_sec").isin(needed)).select(*_ROWS).unionByName(exported)
    sizes = rows.groupBy("now_sec", *REPLICA).agg(F.coalesce(F.max("br_node_bytes"), F.lit(0.0)).cast("bigint").alias("bytes"))

    def of(previous: bool) -> Column:
        return F.max(F.when(F.col("previous") == previous, F.col("bytes")))

    both = sizes.join(F.broadcast(pairs), "now_sec").groupBy("compared", *REPLICA).agg(of(False).alias("bytes"), of(True).alias("before"))
    return both.groupBy(F.col("compared").alias("now_sec"), "node_name").agg(
        F.count("bytes").alias("replicas"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("node_bytes"),
        F.count("before").alias("prev_replicas"),
        F.coalesce(F.sum("before"), F.lit(0)).alias("prev_node_bytes"),
        F.count_if(F.col("before").isNull()).alias("arrived"),
        F.count_if(F.col("bytes").isNull()).alias("vanished"),
    )
