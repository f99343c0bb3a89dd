"""Which replicas to delete so that user groups fit their quotas again.

A block never loses its last complete copy: custodial replicas stay, a block without a
complete custodial one keeps its newest complete replica, and blocks without any
complete replica are left alone.  Groups delete their other replicas oldest first.

One group can own a large share of all replicas, so running totals are not taken
group by group: the replicas are range-partitioned in their order, added up inside
each partition, and moved on by the totals of the partitions before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.replicas import REPLICA, first_landed
from stockflow.runtime import job_dir

_COLUMNS = ["br_user_group_id", "br_node_bytes", "block_bytes", "br_is_custodial", "replica_time_create"]


def _oldest_first() -> list[Column]:
    return [F.asc_nulls_last("created"), F.asc("block_name"), F.asc("node_name")]


def latest_replicas(history: DataFrame) -> DataFrame:
    """The replicas of the latest dump: owner, bytes, created, whether complete and whether they may be deleted."""
    latest = history.agg(F.max("now_sec")).first()[0]
    stock = first_landed(history.where(F.col("now_sec") == F.lit(latest).cast("double")), _COLUMNS).select(
        *REPLICA,
        F.col("br_user_group_id").alias("owner"),
        F.col("br_node_bytes").cast("bigint").alias("bytes"),
        F.col("replica_time_create").alias("created"),
        F.expr("coalesce(br_node_bytes >= block_bytes, false)").alias("complete"),
        F.expr("br_is_custodial <=> 'y'").alias("custodial"),
    )
    block = Window.partitionBy("block_name")  # at most one row per node
    newest_first = [F.desc("complete"), F.desc_nulls_first("created"), F.desc("node_name")]
    safe = F.bool_or(F.col("complete") & F.col("custodial")).over(block)
    spare = F.bool_or("complete").over(block) & ~F.col("custodial") & (safe | (F.row_number().over(block.orderBy(*newest_first)) > 1))
    return stock.withColumn("spare", spare & (F.coalesce("bytes", F.lit(0)) > 0))


def _over_quota(replicas: DataFrame, quotas: DataFrame) -> DataFrame:
    stored = replicas.where("owner IS NOT NULL").groupBy("owner").agg(
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("stored"), F.coalesce(F.sum(F.when(F.col("spare"), F.col("bytes"))), F.lit(0)).alias("spare_bytes")
    )
    return stored.join(quotas.selectExpr("user_group_id AS owner", "quota_bytes AS quota"), "owner").where("stored > quota")


def plan_deletions(history: DataFrame, quotas: DataFrame) -> DataFrame:
    """user_group_id, place (from 1), replica, freed_bytes and remaining_bytes of every deletion, in order."""
    spark = history.sparkSession
    replicas = latest_replicas(history)
    over = _over_quota(replicas, quotas).drop("spare_bytes")
    path = job_dir(spark, "cleanup", fresh=True)
    spare = replicas.where("spare").join(over, "owner").select("owner", "stored", "quota", *REPLICA, "bytes", "created")
    # Stored, so that partition numbers and rows stay together.
    spare.repartitionByRange("owner", *_oldest_first()).withColumn("part", F.spark_partition_id()).write.parquet(path)
    placed = spark.read.parquet(path)

    inside = Window.partitionBy("owner", "part").orderBy(*_oldest_first())
    parts = placed.groupBy("owner", "part").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    before = Window.partitionBy("owner").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = parts.select("owner", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("freed"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("places"))
    counted = placed.withColumn("_freed", F.sum("bytes").over(inside.rowsBetween(Window.unboundedPreceding, 0))).withColumn("_place", F.row_number().over(inside))
    total = counted.join(offsets, ["owner", "part"]).withColumn("remaining_bytes", F.col("stored") - F.col("freed") - F.col("_freed"))
    return total.where("remaining_bytes + bytes > quota").select(
        F.col("owner").alias("user_group_id"), (F.col("places") + F.col("_place")).alias("place"), *REPLICA, F.col("bytes").alias("freed_bytes"), "remaining_bytes"
    )


def groups_still_over(history: DataFrame, quotas: DataFrame) -> DataFrame:
    """user_group_id, quota_bytes and remaining_bytes of the groups that no allowed deletion brings under their quota."""
    over = _over_quota(latest_replicas(history), quotas).withColumn("remaining_bytes", F.expr("stored - spare_bytes"))
    return over.where("remaining_bytes > quota").select(F.col("owner").alias("user_group_id"), F.col("quota").alias("quota_bytes"), "remaining_bytes")
