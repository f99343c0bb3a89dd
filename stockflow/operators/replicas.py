"""Replicas over a sequence of dumps.

A dump is a distinct ``now_sec``.  Deliveries repeat, so a dump can hold a replica
more than once; the row that landed first counts.  Dumps are few (about one a day),
so their instants are handled as a small table or list beside the replicas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.calendar import snapshot_day

REPLICA = ["block_name", "node_name"]


def first_landed(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each replica of each dump once: block_name, node_name, now_sec and ``columns`` of its row that landed first."""
    once = history.groupBy(*REPLICA, "now_sec").agg(F.min_by(F.struct(*columns), "loaded_at").alias("_row"))
    return once.select(*REPLICA, "now_sec", "_row.*")


def dump_numbers(history: DataFrame) -> DataFrame:
    """now_sec, dump (numbered from 1 in time order) and latest (whether none follows) of every dump: one row per dump."""
    in_order = Window.orderBy("now_sec")
    return history.select("now_sec").distinct().select(
        "now_sec", F.row_number().over(in_order).alias("dump"), F.lead("now_sec").over(in_order).isNull().alias("latest")
    )


def latest_dumps(history: DataFrame) -> DataFrame:
    """now_sec of every day's latest dump, its day, number (from 1) and next_day (NULL for the last): one row per day with dumps."""
    days = history.select("now_sec").distinct().groupBy(snapshot_day("now_sec").alias("day")).agg(F.max("now_sec").alias("now_sec"))
    in_order = Window.orderBy("day")
    return days.select("now_sec", "day", F.row_number().over(in_order).alias("number"), F.lead("day").over(in_order).alias("next_day"))


def daily_stock(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The replicas of every day's latest dump: block_name, node_name, day, number, next_day and ``columns``."""
    latest = latest_dumps(history)
    dumps = [r.now_sec for r in latest.select("now_sec").collect()]  # one per day; as values they reach the file scan
    stock = first_landed(history.where(F.col("now_sec").isin(dumps)), columns)
    return stock.join(F.broadcast(latest), "now_sec").select(*REPLICA, "day", "number", "next_day", *columns)


def stays(history: DataFrame) -> DataFrame:
    """How long replicas stay: first_number (of the first day), node_id on that day, days and whether the stay ended.

    A stay is a replica's longest run of days with dumps.  It ends on the next such
    day; a stay that reaches the last one is open and counts up to there.
    """
    stock = daily_stock(history, ["node_id"])
    run = F.col("number") - F.row_number().over(Window.partitionBy(*REPLICA).orderBy("number"))
    runs = stock.withColumn("run", run).groupBy(*REPLICA, "run").agg(
        F.min("number").alias("first_number"),
        F.min("day").alias("first_day"),
        F.min_by("node_id", "number").alias("node_id"),
        F.max(F.struct("number", "day", "next_day")).alias("last"),
    )
    until = F.coalesce("last.next_day", "last.day")
    return runs.select("first_number", "node_id", F.datediff(until, "first_day").alias("days"), F.col("last.next_day").isNotNull().alias("ended"))


def lost_blocks(history: DataFrame) -> DataFrame:
    """Blocks that once had a complete replica and have none in the latest dump, though their dataset is still stored."""
    latest = history.agg(F.max("now_sec")).first()[0]
    replicas = first_landed(history, ["br_node_bytes", "block_bytes"])
    whole = F.expr("coalesce(br_node_bytes >= block_bytes, false)")
    dumps = replicas.groupBy("block_name", "now_sec").agg(
        F.count("*").alias("replicas"),
        F.count_if(whole).alias("complete_copies"),
        F.min(F.when(whole, F.col("node_name"))).alias("last_node"),
        F.max(F.when(whole, F.col("br_node_bytes"))).cast("bigint").alias("lost_bytes"),
    )
    now = F.col("now_sec") == F.lit(latest).cast("double")
    last = F.when(F.col("complete_copies") > 0, F.struct("now_sec", "complete_copies", "last_node", "lost_bytes"))
    blocks = dumps.groupBy("block_name").agg(F.max(last).alias("last"), F.coalesce(F.max(F.when(now, F.col("replicas"))), F.lit(0)).alias("replicas_left"))
    dataset = F.substring_index("block_name", "#", 1).alias("dataset")
    stored = history.where(now).select(dataset).distinct()
    gone = blocks.where(F.col("last.now_sec") < F.lit(latest).cast("double")).select(dataset, "*")
    return gone.join(stored, "dataset", "left_semi").select(
        "dataset", "block_name", F.col("last.now_sec").alias("last_complete_sec"), "last.complete_copies", "last.last_node", "last.lost_bytes", "replicas_left"
    )


def transfers(history: DataFrame) -> DataFrame:
    """When each transfer of a replica began, last progressed and ended, and how.

    A replica is in transfer while it holds fewer bytes than are subscribed.  Dumps
    that hold it with an unknown number of bytes are passed over, so the sequence of
    dumps differs by replica.  It is never built: a replica's rows without a dump
    missing between them form a stretch; unknown rows join their neighbours to one
    stretch and then go.  What follows a transfer in its stretch completes it;
    otherwise the replica vanished after the stretch, unless no dump follows.
    """
    rows = first_landed(history, ["br_node_bytes", "br_dest_bytes"]).join(dump_numbers(history), "now_sec")

    by_replica = Window.partitionBy(*REPLICA).orderBy("dump")
    rows = rows.withColumn("stretch", F.col("dump") - F.row_number().over(by_replica))
    whole = Window.partitionBy(*REPLICA, "stretch")
    rows = rows.withColumn("goes_on", F.bool_or("latest").over(whole))
    known = rows.where("br_node_bytes IS NOT NULL AND br_dest_bytes IS NOT NULL")

    in_order = whole.orderBy("dump")
    open_now = F.col("br_node_bytes") < F.col("br_dest_bytes")
    steps = known.select(
        *REPLICA,
        "stretch",
        "goes_on",
        "now_sec",
        open_now.alias("open"),
        (F.col("br_dest_bytes") - F.col("br_node_bytes")).cast("bigint").alias("missing"),
        F.count_if(~open_now).over(in_order).alias("transfer"),
        (F.lag(open_now).over(in_order) & (F.lag("br_node_bytes").over(in_order) < F.col("br_node_bytes"))).alias("progressed"),
        F.lead("dump").over(in_order).isNotNull().alias("followed"),
    ).where("open")
    runs = steps.groupBy(*REPLICA, "stretch", "transfer").agg(
        F.min("now_sec").alias("first_sec"),
        F.max("now_sec").alias("last_sec"),
        F.max(F.when(F.col("progressed"), F.col("now_sec"))).alias("progress_sec"),
        F.max_by("missing", "now_sec").alias("missing_bytes"),
        F.bool_and("followed").alias("completed"),
        F.first("goes_on").alias("goes_on"),
    )
    outcome = F.when(F.col("completed"), "complete").when(F.col("goes_on"), "open").otherwise("vanished")
    return runs.select(
        *REPLICA,
        "first_sec",
        "last_sec",
        F.coalesce("progress_sec", "first_sec").alias("last_progress_sec"),
        "missing_bytes",
        outcome.alias("outcome"),
    )
