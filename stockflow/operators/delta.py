"""Flow: how much arrived at and left each node per N-day interval.

A snapshot has no delete records -- a removed replica is simply absent -- so
departures are found from gaps.  Given a measure ``m``, a start and end date
and an interval length ``N`` (see :class:`Calendar`):

1. A replica is ``(block_name, node_name)``.  In each interval ``g`` it is
   represented by its latest row: highest ``now_sec``, then highest ``m``.
2. Its closing value ``v(g)`` is that row's ``m`` if the row lies on the
   interval's last day, else 0.  A value seen earlier in the interval is not
   carried forward.
3. A replica seen in ``g < G`` but not in ``g + 1`` gets one zero row at
   ``g + 1`` (a tombstone); a longer gap still gets only one.
4. Its change ``d(g)`` is ``v(g)`` minus its previous row's value, 0 if none.
5. Changes are split by sign per replica and summed per node and interval;
   the interval is labelled with its last day.

Plan shape.  By default the latest-row aggregate per (replica, interval) is
combined map-side before its shuffle, so repeated deliveries or copies of one
replica -- however many -- reach the reducer as at most one row per map task.
The closing values (one row per replica and interval) are then shuffled by
replica for the lag/lead window, and the per-node totals take a third,
map-side-combined shuffle of a few rows per node.  Each window partition holds
at most ``G`` rows, so a node or dataset holding a large share of the data does
not make one task large.  No replica-by-day grid is ever built.

For a history already free of copies (see ``dedupe_deliveries``), pass
``combine_copies=False``: the narrow rows are shuffled once by replica and the
aggregate and window share that partitioning (two shuffles, one sort).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.calendar import (
    day_bounds_sec,
    interval_end,
    interval_end_sql,
    interval_number,
    interval_number_sql,
    interval_start,
    snapshot_day,
    snapshot_day_sql,
)
from stockflow.functions.signs import gain, loss
from stockflow.schema import MEASURES, normalise_name

REPLICA = ["block_name", "node_name"]

# The window over one replica's intervals, in SQL.
_BY_REPLICA = "OVER (PARTITION BY block_name, node_name ORDER BY g)"


@dataclass(frozen=True)
class Calendar:
    """Consecutive ``n_days``-day intervals from ``start``; the last is cut at ``end``."""

    start: dt.date
    end: dt.date
    n_days: int = 1

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"start {self.start} is after end {self.end}")
        if int(self.n_days) < 1:
            raise ValueError(f"interval length must be at least 1 day, got {self.n_days}")

    @property
    def last(self) -> int:
        """G, the number of the last interval."""
        return (self.end - self.start).days // self.n_days + 1

    def number(self, day: str) -> Column:
        return interval_number(day, self.start, self.n_days)

    def first_day(self, g: str) -> Column:
        return interval_start(g, self.start, self.n_days)

    def last_day(self, g: str) -> Column:
        return interval_end(g, self.start, self.end, self.n_days)

    def number_sql(self, day: str) -> str:
        return interval_number_sql(day, self.start, self.n_days)

    def last_day_sql(self, g: str) -> str:
        return interval_end_sql(g, self.start, self.end, self.n_days)


def _measure(measure: str) -> str:
    m = normalise_name(measure)
    if m not in MEASURES:
        raise ValueError(f"unknown measure {m!r}; expected one of {MEASURES}")
    return m


def project_measure(df: DataFrame, measure: str = "br_node_bytes") -> DataFrame:
    """Narrow rows to replica key, day and one measure (as an exact whole number)."""
    m = _measure(measure)
    return df.select(*REPLICA, snapshot_day("now_sec").alias("now"), F.col(m).cast("bigint").alias(m))


def observations(df: DataFrame, measure: str, cal: Calendar, combine_copies: bool = True) -> DataFrame:
    """Rows inside the calendar, narrowed to (block, node, now_sec, m).

    The day filter is written on ``now_sec`` so it reaches the file scan.
    Without ``combine_copies`` the rows are shuffled by replica here.
    """
    m = _measure(measure)
    lo, hi = day_bounds_sec(cal.start, cal.end)
    rows = df.where(f"now_sec >= {lo!r} AND now_sec < {hi!r}")
    narrow = rows.selectExpr("block_name", "node_name", "now_sec", f"CAST(`{m}` AS BIGINT) AS m")
    return narrow if combine_copies else narrow.repartition(*REPLICA)


def latest_in_interval(df: DataFrame, measure: str, cal: Calendar, combine_copies: bool = True) -> DataFrame:
    """Latest row of each replica in each interval: (block, node, g, now, m).

    Latest means highest ``now_sec``, then highest measure (NULL lowest), so
    two dumps on one day resolve to the later one and copies change nothing.
    """
    obs = observations(df, measure, cal, combine_copies).selectExpr(
        "*", f"{cal.number_sql(snapshot_day_sql('now_sec'))} AS g"
    )
    latest = obs.groupBy(*REPLICA, "g").agg(F.expr("max(struct(now_sec, m))").alias("_latest"))
    return latest.selectExpr(*REPLICA, "g", f"{snapshot_day_sql('_latest.now_sec')} AS now", "_latest.m AS m")


def closing_values(df: DataFrame, measure: str, cal: Calendar, combine_copies: bool = True) -> DataFrame:
    """Closing value of each replica in each interval it has rows in: (block, node, g, v).

    ``v`` is the latest row's measure if that row is on the interval's last
    day, else 0; a NULL measure on the last day stays NULL.
    """
    latest = latest_in_interval(df, measure, cal, combine_copies)
    return latest.selectExpr(*REPLICA, "g", f"CASE WHEN now = {cal.last_day_sql('g')} THEN m ELSE CAST(0 AS BIGINT) END AS v")


def replica_changes(closing: DataFrame, cal: Calendar) -> DataFrame:
    """Closing values with their tombstones and changes: (block, node, g, v, d, tombstone).

    One window pass over each replica's intervals: ``lag`` gives the previous
    value when the previous row is the interval just before (otherwise a
    tombstone or nothing came between, so the previous value is 0), and
    ``lead`` finds the gaps that need a tombstone.  The tombstone row is
    emitted by the same pass, so no union or second window is needed.
    """
    framed = closing.selectExpr(
        *REPLICA,
        "g",
        "v",
        f"v - CASE WHEN lag(g) {_BY_REPLICA} = g - 1 THEN lag(v) {_BY_REPLICA} ELSE CAST(0 AS BIGINT) END AS d",
        f"g < {cal.last} AND coalesce(lead(g) {_BY_REPLICA} <> g + 1, true) AS _gap",
    )
    seen = "named_struct('g', g, 'v', v, 'd', d, 'tombstone', false)"
    gone = "named_struct('g', g + 1, 'v', CAST(0 AS BIGINT), 'd', -v, 'tombstone', true)"
    return framed.selectExpr(*REPLICA, f"inline(CASE WHEN _gap THEN array({seen}, {gone}) ELSE array({seen}) END)")


def replica_deltas(df: DataFrame, measure: str, cal: Calendar, combine_copies: bool = True) -> DataFrame:
    """Per replica and interval carrying a value: closing value, change and tombstone flag."""
    return replica_changes(closing_values(df, measure, cal, combine_copies), cal)


def gap_tombstones(df: DataFrame, measure: str, cal: Calendar) -> DataFrame:
    """The zero rows marking replicas that disappear after an interval: (block, node, g, v)."""
    ch = replica_deltas(df, measure, cal)
    return ch.filter("tombstone").select(*REPLICA, "g", "v")


def union_tombstones(df: DataFrame, measure: str, cal: Calendar) -> DataFrame:
    """Closing values together with the tombstones: (block, node, g, v)."""
    return replica_deltas(df, measure, cal).select(*REPLICA, "g", "v")


def sign_split(changes: DataFrame) -> DataFrame:
    """Per replica and interval: the change split into delta_plus >= 0 and delta_minus <= 0."""
    return changes.select(*REPLICA, "g", gain("d").alias("delta_plus"), loss("d").alias("delta_minus"))


def label_flow(changes: DataFrame, cal: Calendar, label: Column, name: str) -> DataFrame:
    """Sum gains and losses per ``label`` (an expression over the replica key) and interval.

    Each interval is labelled with its last day.  Only label-intervals holding
    some closing value or tombstone appear, and (0, 0) rows are kept.  The
    label is computed on the per-replica changes, after the heavy steps, so
    grouping the flow by another key costs one projection.
    """
    split = changes.select(label.alias(name), "g", gain("d").alias("p"), loss("d").alias("n"))
    totals = split.groupBy(name, "g").agg(F.sum("p").alias("delta_plus"), F.sum("n").alias("delta_minus"))
    return totals.selectExpr(f"`{name}`", f"{cal.last_day_sql('g')} AS date", "delta_plus", "delta_minus")


def node_flow(changes: DataFrame, cal: Calendar) -> DataFrame:
    """Sum gains and losses per node and interval: (node_name, date, delta_plus, delta_minus)."""
    return label_flow(changes, cal, F.col("node_name"), "node_name")


def node_delta(
    df: DataFrame, measure: str, start: dt.date, end: dt.date, n_days: int = 1, combine_copies: bool = True
) -> DataFrame:
    """Gross arrivals and departures per node per interval: (node_name, date, delta_plus, delta_minus).

    The first interval reports the whole opening stock as arrivals.  Without
    NULLs the running sum of ``delta_plus + delta_minus`` equals the node's
    stock on each interval's last day.
    """
    cal = Calendar(start, end, n_days)
    return node_flow(replica_deltas(df, measure, cal, combine_copies), cal)


def vanished_replicas(df: DataFrame, cal: Calendar) -> DataFrame:
    """Replicas with rows in interval ``g < G`` and none in ``g + 1``: (block, node, g).

    Written as a set difference -- presence anti-joined with presence shifted
    back one interval -- which needs no ordering; it must agree with the
    tombstones of :func:`replica_changes`.
    """
    lo, hi = day_bounds_sec(cal.start, cal.end)
    rows = df.filter((F.col("now_sec") >= lo) & (F.col("now_sec") < hi))
    present = rows.selectExpr(*REPLICA, f"{cal.number_sql(snapshot_day_sql('now_sec'))} AS g").distinct()
    following = present.select(*REPLICA, (F.col("g") - 1).alias("g"))
    return present.filter(F.col("g") < cal.last).join(following, [*REPLICA, "g"], "left_anti")
