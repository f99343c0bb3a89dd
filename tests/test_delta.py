"""The flow operator on hand-computed cases, and its invariants."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockflow.operators import delta
from stockflow.operators.delta import Calendar

DAY0 = dt.date(2016, 7, 1)


def _instant(day_index: int, hour: int = 3) -> float:
    d = DAY0 + dt.timedelta(days=day_index)
    return float((d - dt.date(1970, 1, 1)).days * 86400 + hour * 3600)


def _rows(table):
    """table: {(block, node): [value per day, '-' for absent]} -> snapshot rows."""
    out = []
    for (block, node), values in table.items():
        for i, v in enumerate(values):
            if v != "-":
                out.append((_instant(i), block, node, None if v is None else float(v)))
    return out


# Replica histories over five days; '-' means no row, None a NULL measure.
HISTORY = {
    ("A", "N1"): [10, 10, 15, 15, 12],
    ("B", "N1"): [7, 7, "-", "-", 7],
    ("C", "N2"): ["-", "-", 4, "-", "-"],
    ("D", "N3"): [5, None, 8, "-", "-"],
}

SCHEMA = "now_sec double, block_name string, node_name string, br_node_bytes double"


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame(_rows(HISTORY), SCHEMA)


def _flow(df, n_days):
    out = delta.node_delta(df, "br_node_bytes", DAY0, DAY0 + dt.timedelta(days=4), n_days)
    return {(r.node_name, (r.date - DAY0).days + 1): (r.delta_plus, r.delta_minus) for r in out.collect()}


def test_daily_flow_matches_hand_computed(history):
    expected = {
        ("N1", 1): (17, 0), ("N1", 2): (0, 0), ("N1", 3): (5, -7), ("N1", 4): (0, 0), ("N1", 5): (7, -3),
        ("N2", 3): (4, 0), ("N2", 4): (0, -4),
        ("N3", 1): (5, 0), ("N3", 2): (0, 0), ("N3", 3): (0, 0), ("N3", 4): (0, -8),
    }
    assert _flow(history, 1) == expected


def test_two_day_flow_matches_hand_computed(history):
    # Intervals end on days 2, 4 and 5 (the last is one day long).
    expected = {
        ("N1", 2): (17, 0), ("N1", 4): (5, -7), ("N1", 5): (7, -3),
        ("N2", 4): (0, 0), ("N2", 5): (0, 0),
        ("N3", 2): (0, 0), ("N3", 4): (0, 0), ("N3", 5): (0, 0),
    }
    assert _flow(history, 2) == expected


def test_calendar_checks(spark):
    with pytest.raises(ValueError):
        Calendar(dt.date(2020, 1, 2), dt.date(2020, 1, 1), 1)
    with pytest.raises(ValueError):
        Calendar(dt.date(2020, 1, 1), dt.date(2020, 1, 2), 0)
    assert Calendar(dt.date(2020, 1, 1), dt.date(2020, 1, 10), 3).last == 4


def test_rows_outside_calendar_are_ignored(spark, history):
    out = delta.node_delta(history, "br_node_bytes", DAY0 + dt.timedelta(days=1), DAY0 + dt.timedelta(days=2), 1)
    got = {(r.node_name, r.date): (r.delta_plus, r.delta_minus) for r in out.collect()}
    # The first interval reports the opening stock as arrivals.
    assert got[("N1", DAY0 + dt.timedelta(days=1))] == (17, 0)
    assert all(d >= DAY0 + dt.timedelta(days=1) for _, d in got)


def test_later_dump_of_a_day_wins(spark):
    rows = [
        (_instant(0, 3), "A", "N1", 10.0),
        (_instant(0, 15), "A", "N1", 30.0),
        (_instant(1, 3), "A", "N1", 30.0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    out = delta.node_delta(df, "br_node_bytes", DAY0, DAY0 + dt.timedelta(days=1), 1)
    got = sorted((r.date, r.delta_plus, r.delta_minus) for r in out.collect())
    assert got == [(DAY0, 30, 0), (DAY0 + dt.timedelta(days=1), 0, 0)]


def _random_history(seed: int, n_blocks=12, n_nodes=3, n_days=15):
    rnd = random.Random(seed)
    rows = []
    for b in range(n_blocks):
        for n in range(n_nodes):
            for d in range(n_days):
                if rnd.random() < 0.55:
                    rows.append((_instant(d), f"b{b}", f"n{n}", float(rnd.randint(1, 1000) * 10**6)))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_net_flow_equals_stock(spark, seed):
    n_days = 15
    df = spark.createDataFrame(_random_history(seed, n_days=n_days), SCHEMA)
    flow = delta.node_delta(df, "br_node_bytes", DAY0, DAY0 + dt.timedelta(days=n_days - 1), 1).collect()
    stock = (
        df.groupBy("node_name", F.date_from_unix_date(F.floor(F.col("now_sec") / 86400).cast("int")).alias("d"))
        .agg(F.sum(F.col("br_node_bytes").cast("bigint")).alias("s"))
        .collect()
    )
    stock_at = {(r.node_name, r.d): r.s for r in stock}
    running: dict[str, int] = {}
    for r in sorted(flow, key=lambda r: (r.node_name, r.date)):
        running[r.node_name] = running.get(r.node_name, 0) + r.delta_plus + r.delta_minus
        assert running[r.node_name] == stock_at.get((r.node_name, r.date), 0)


@pytest.mark.parametrize("n_days", [1, 3])
def test_vanished_equals_tombstones(spark, n_days):
    df = spark.createDataFrame(_random_history(7), SCHEMA)
    cal = Calendar(DAY0, DAY0 + dt.timedelta(days=14), n_days)
    vanished = {(r.block_name, r.node_name, r.g + 1) for r in delta.vanished_replicas(df, cal).collect()}
    tombs = {(r.block_name, r.node_name, r.g) for r in delta.gap_tombstones(df, "br_node_bytes", cal).collect()}
    assert vanished == tombs


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_random_history(11), SCHEMA)
    end = DAY0 + dt.timedelta(days=14)
    one = sorted(delta.node_delta(df.coalesce(1), "br_node_bytes", DAY0, end, 3).collect())
    many = sorted(delta.node_delta(df.repartition(7), "br_node_bytes", DAY0, end, 3).collect())
    assert one == many


@pytest.mark.parametrize("n_days", [1, 4])
def test_both_plans_agree(spark, n_days):
    rows = _random_history(13)
    rows += rows[:40]  # repeated deliveries of some rows
    df = spark.createDataFrame(rows, SCHEMA)
    end = DAY0 + dt.timedelta(days=14)
    combined = sorted(delta.node_delta(df, "br_node_bytes", DAY0, end, n_days).collect())
    single = sorted(delta.node_delta(df, "br_node_bytes", DAY0, end, n_days, combine_copies=False).collect())
    assert combined == single


def test_unknown_measure_is_rejected(spark, history):
    with pytest.raises(ValueError):
        delta.node_delta(history, "no_such_measure", DAY0, DAY0, 1)
