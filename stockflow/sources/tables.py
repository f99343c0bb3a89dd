"""Stored tables: one Parquet dataset per table under a base directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.schema import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``base_dir`` with its known schema.

    A declared schema spares reading file footers to infer one, which over
    thousands of files is a job of its own.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))


def read_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored snapshot history: the 28 export fields plus dump_dir and loaded_at."""
    return read_table(spark, base_dir, "replica_snapshots")


def read_snapshot_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw export lines not yet parsed: dump_dir, file_name, line_no, line."""
    return read_table(spark, base_dir, "snapshot_lines")


def read_user_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_groups")


def read_storage_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "storage_nodes")


def read_dump_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dump_listing")
