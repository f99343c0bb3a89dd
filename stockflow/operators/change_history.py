"""A stored history of replicas with one row per period in which nothing changed.

Daily dumps repeat nearly all of their rows.  The history keeps a replica's state
once for each longest run of successive dumps that hold it unchanged; any past dump
can be rebuilt from it (:func:`replicas_at`).

:func:`refresh` brings the stored table up to a landing time.  Each dump delivered
since then is taken out of the periods that cover it and put in again from all its
deliveries, so late dumps, repeated deliveries and reruns need no case of their own:
old periods are cut at the touched dumps, the touched dumps' rows become pieces of
one dump each, and neighbouring pieces in the same state are joined.  Periods are
stored in parts by the month in which they ended (``open`` for those that go on), and
only parts that the touched dumps can reach are read and written again.

Every refresh writes new parts and then one row that names the parts in force.  A
stopped refresh therefore leaves the table as it was; one refresh may run at a time.
Parts no longer in force stay until whoever owns the folder removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.calendar import snapshot_day
from stockflow.operators.replicas import REPLICA, first_landed

STATE = ["dataset_name", "node_id", "br_user_group_id", "br_is_custodial", "br_node_files", "br_node_bytes"]
COLUMNS = [*REPLICA, "valid_from", "valid_to", *STATE, "n_dumps"]
PERIOD_SCHEMA = (
    "block_name string, node_name string, valid_from double, valid_to double, dataset_name string, node_id bigint, "
    "br_user_group_id bigint, br_is_custodial string, br_node_files int, br_node_bytes double, n_dumps bigint, "
    "part string"
)
VERSION_SCHEMA = "version bigint, landed bigint, dumps array<double>, parts array<string>"


@dataclass
class Version:
    """What is in force after a refresh: the landing time reached, the dumps held and the stored parts."""

    version: int = 0
    landed: int | None = None
    dumps: list[float] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)


def current_version(spark: SparkSession, root: str) -> Version:
    """The version in force under ``root``; an empty one for a new table."""
    try:
        rows = spark.read.schema(VERSION_SCHEMA).parquet(f"{root}/versions").orderBy(F.desc("version")).head(1)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return Version(**rows[0].asDict()) if rows else Version()


def _periods(spark: SparkSession, root: str, parts: list[str]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], PERIOD_SCHEMA)
    return spark.read.schema(PERIOD_SCHEMA).parquet(f"{root}/periods").where(F.col("part").isin(parts))


def _ended_since(parts: list[str], now_sec: float) -> list[str]:
    """The parts that can hold periods with an end after ``now_sec``, or none."""
    # A part's name begins with its month; the name of periods without an end sorts behind all months.
    day = dt.date(1970, 1, 1) + dt.timedelta(days=now_sec // 86400)
    return [part for part in parts if part >= day.isoformat()[:7]]


def read_periods(spark: SparkSession, root: str) -> DataFrame:
    """All periods: the replica, its state, valid_from, valid_to (NULL if it goes on) and the number of dumps."""
    return _periods(spark, root, current_version(spark, root).parts).select(*COLUMNS)


def replicas_at(spark: SparkSession, root: str, now_sec: float) -> DataFrame:
    """The replicas of a past dump with their states, as the dump held them."""
    version = current_version(spark, root)
    if now_sec not in version.dumps:
        raise ValueError(f"the history holds no dump taken at {now_sec}")
    periods = _periods(spark, root, _ended_since(version.parts, now_sec))
    held = periods.where((F.col("valid_from") <= now_sec) & (F.col("valid_to").isNull() | (F.col("valid_to") > now_sec)))
    return held.select(*REPLICA, *STATE)


def _untouched(dumps: list[float], touched: set[float]) -> list[tuple[int, int]]:
    """First and last number of each run of dumps that are not touched."""
    runs: list[tuple[int, int]] = []
    for i, dump in enumerate(dumps):
        if dump not in touched:
            if runs and runs[-1][1] == i - 1:
                runs[-1] = (runs[-1][0], i)
            else:
                runs.append((i, i))
    return runs


def _cut(periods: DataFrame, numbers: DataFrame, n_dumps: int, runs: list[tuple[int, int]]) -> DataFrame:
    """The periods as pieces (first, last dump number) that cover untouched dumps only."""
    starts = numbers.select(F.col("now_sec").alias("valid_from"), F.col("number").alias("start"))
    ends = numbers.select(F.col("now_sec").alias("valid_to"), F.col("number").alias("end"))
    placed = periods.join(F.broadcast(starts), "valid_from").join(F.broadcast(ends), "valid_to", "left")
    end = F.coalesce("end", F.lit(n_dumps)) - 1
    run = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in runs])).alias("run")
    pieces = placed.select(*REPLICA, F.struct(*STATE).alias("state"), "start", end.alias("end"), run)
    first, last = F.greatest("start", "run.a"), F.least("end", "run.b")
    return pieces.select(*REPLICA, "state", first.alias("first"), last.alias("last")).where("first <= last")


def _joined(pieces: DataFrame, dumps: list[float]) -> DataFrame:
    """Neighbouring pieces in the same state as one period each."""
    in_order = Window.partitionBy(*REPLICA).orderBy("first")
    goes_on = F.lag("state").over(in_order).eqNullSafe(F.col("state")) & (F.lag("last").over(in_order) + 1).eqNullSafe(F.col("first"))
    marked = pieces.select("*", (~goes_on).cast("int").alias("new"))
    counted = marked.withColumn("period", F.sum("new").over(in_order))
    periods = counted.groupBy(*REPLICA, "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.first("state").alias("state")
    )
    at = F.lit(dumps)
    return periods.select(
        *REPLICA,
        F.get(at, F.col("first")).alias("valid_from"),
        F.get(at, F.col("last") + 1).alias("valid_to"),
        "state.*",
        (F.col("last") - F.col("first") + 1).cast("bigint").alias("n_dumps"),
    )


def refresh(history: DataFrame, root: str, landed_until: dt.datetime) -> int:
    """Bring the stored history under ``root`` up to the deliveries landed by ``landed_until``.

    Returns the number of dumps put in or replaced.
    """
    spark = history.sparkSession
    before = current_version(spark, root)
    seen = history.where(F.col("loaded_at") <= F.lit(landed_until))
    new = seen if before.landed is None else seen.where(F.col("loaded_at") > F.timestamp_micros(F.lit(before.landed)))
    touched = {r.now_sec for r in new.select("now_sec").distinct().collect()}  # one row per dump
    parts, dumps = before.parts, sorted({*before.dumps, *touched})
    if touched:
        # A period that ended before the first touched dump stays as it is.
        reached = _ended_since(parts, min(touched))
        rows = first_landed(seen.where(F.col("now_sec").isin(sorted(touched))), STATE)
        numbers = spark.createDataFrame(list(zip(dumps, range(len(dumps)), strict=True)), "now_sec double, number int")
        pieces = rows.join(F.broadcast(numbers), "now_sec").select(
            *REPLICA, F.struct(*STATE).alias("state"), F.col("number").alias("first"), F.col("number").alias("last")
        )
        kept = _untouched(dumps, touched)
        if reached and kept:
            pieces = _cut(_periods(spark, root, reached), numbers, len(dumps), kept).unionByName(pieces)
        run = uuid.uuid4().hex
        month = F.coalesce(F.substring(snapshot_day("valid_to").cast("string"), 1, 7), F.lit("open"))
        out = _joined(pieces, dumps).withColumn("part", F.concat_ws("_", month, F.lit(run)))
        out.write.mode("append").partitionBy("part").parquet(f"{root}/periods")
        written = spark.read.schema(PERIOD_SCHEMA).parquet(f"{root}/periods").where(F.col("part").endswith(run))
        parts = [p for p in parts if p not in reached] + [r.part for r in written.select("part").distinct().collect()]  # one a month
    landed = spark.range(1).select(F.unix_micros(F.lit(landed_until))).first()[0]
    version = [(before.version + 1, landed, dumps, parts)]
    spark.createDataFrame(version, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return len(touched)
