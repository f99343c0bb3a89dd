"""The user-group and node lookups.

Both are dimension tables keyed by a unique id; a repeated id would multiply
snapshot rows in a join, and a NULL id never matches.  Preparing a lookup finds
such ids with one aggregation and fails if there are any, whatever the lookup's
size.  How a lookup is joined is left to Spark, which knows its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.schema import NODE_SCHEMA, USER_GROUP_SCHEMA

class DuplicateIdError(ValueError):
    """A lookup holds the same id twice, or a NULL id."""


LookupSpec = tuple[DataFrame, str, list[str], str]


def prepare_lookups(specs: list[LookupSpec]) -> list[DataFrame]:
    """Check the ids of several lookups with one Spark job; returns their columns to join.

    ``specs`` holds (lookup, id column, value columns, name) per lookup.
    """
    ids = [df.select(F.lit(what).alias("what"), F.col(id_col).cast("string").alias("id")) for df, id_col, _, what in specs]
    counted = reduce(DataFrame.unionByName, ids).groupBy("what", "id").agg(F.count("*").alias("n"))
    wrong = counted.where("id IS NULL OR n > 1").orderBy("what", "id").limit(5).collect()
    if wrong:
        what = wrong[0].what
        repeated = [r.id for r in wrong if r.what == what and r.id is not None]
        if repeated:
            raise DuplicateIdError(f"{what} lookup repeats id {', '.join(repeated)}")
        raise DuplicateIdError(f"{what} lookup has a NULL id")
    return [df.select(id_col, *value_cols) for df, id_col, value_cols, _ in specs]


GROUP_SPEC = ("user_group_id", ["user_group_name"], "user group")
NODE_SPEC = ("node_id", ["node_name", "node_kind", "node_technology"], "node")


def user_groups_and_nodes(groups: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both lookups ready to join, checked with one Spark job."""
    g, n = prepare_lookups([(groups, *GROUP_SPEC), (nodes, *NODE_SPEC)])
    return g, n


def user_groups(df: DataFrame) -> DataFrame:
    """User-group lookup ready to join: (user_group_id, user_group_name)."""
    return prepare_lookups([(df, *GROUP_SPEC)])[0]


def storage_nodes(df: DataFrame) -> DataFrame:
    """Node lookup ready to join: (node_id, node_name, node_kind, node_technology)."""
    return prepare_lookups([(df, *NODE_SPEC)])[0]


def read_lookup_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a headerless lookup CSV: ``kind`` is 'group' or 'node'."""
    schema = USER_GROUP_SCHEMA if kind == "group" else NODE_SCHEMA
    return spark.read.schema(schema).option("header", "false").csv(path)


def lookup_listing(groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Both lookups as one table (lookup, id, name, kind); a repeated id fails the job."""

    def listed(df: DataFrame, kind: str, id_col: str, name_col: str, kind_col: str | None) -> DataFrame:
        counted = df.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(id_col)))
        repeats = F.concat(F.lit(f"{kind} lookup repeats id "), F.col(id_col).cast("string"))
        guard = F.when(F.col("_copies") > 1, F.raise_error(repeats))
        return counted.select(
            F.lit(kind).alias("lookup"),
            F.col(id_col).cast("bigint").alias("id"),
            F.coalesce(guard.cast("string"), F.col(name_col)).alias("name"),
            (F.col(kind_col) if kind_col else F.lit(None).cast("string")).alias("kind"),
        )

    return listed(groups, "group", "user_group_id", "user_group_name", None).unionByName(
        listed(nodes, "node", "node_id", "node_name", "node_kind")
    )

