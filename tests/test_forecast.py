"""The node stock forecast against a brute-force least-squares fit."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from stockflow.operators.forecast import forecast_stock, node_daily_stock

DAY0 = dt.date(2020, 3, 1)


def _sec(day_index: int, hour: int = 3) -> float:
    return float(((DAY0 - dt.date(1970, 1, 1)).days + day_index) * 86400 + hour * 3600)


def test_daily_stock_uses_latest_dump_and_counts_copies_once(spark):
    rows = [
        ("N1", "b1", _sec(0), 10.0),
        ("N1", "b1", _sec(0), 10.0),  # a repeated delivery of the same row
        ("N1", "b2", _sec(0), 5.0),
        ("N1", "b1", _sec(0, 15), 12.0),  # a second dump later that day
        ("N1", "b1", _sec(1), None),
    ]
    df = spark.createDataFrame(rows, "node_name string, block_name string, now_sec double, br_node_bytes double")
    got = {(r.day - DAY0).days: r.stored_bytes for r in node_daily_stock(df).collect()}
    assert got == {0: 12, 1: None}


def test_rate_matches_numpy_median(spark):
    rng = np.random.default_rng(5)
    rows, series = [], {}
    for node, slope in [("N1", 3e9), ("N2", -1e9), ("N3", 0.0)]:
        days = sorted(int(d) for d in rng.choice(np.arange(40), size=30, replace=False))
        ys = [int(1e12 + slope * d + rng.normal(0, 1e8)) for d in days]
        series[node] = (days, ys)
        rows += [(node, DAY0 + dt.timedelta(days=d), y) for d, y in zip(days, ys)]
    rows.append(("N4", DAY0, 7))
    rows.append(("N4", DAY0 + dt.timedelta(days=1), None))  # a day whose stock is unknown
    daily = spark.createDataFrame(rows, "node_name string, day date, stored_bytes bigint")
    out = {r.node_name: r for r in forecast_stock(daily, horizon_days=5, fit_days=20).collect()}
    for node, (days, ys) in series.items():
        d, y = np.array(days[-20:], dtype=float), np.array(ys[-20:], dtype=float)
        rate = float(np.median(np.diff(y) / np.diff(d)))
        assert out[node].slope_bytes_per_day == pytest.approx(rate, rel=1e-9)
        assert out[node].forecast_bytes == pytest.approx(max(y[-1] + 5 * rate, 0.0), rel=1e-9)
        assert out[node].n_days == 20
        assert out[node].forecast_day == DAY0 + dt.timedelta(days=days[-1] + 5)
    assert out["N4"].forecast_bytes == 7 and out["N4"].slope_bytes_per_day == 0.0
    with pytest.raises(ValueError):
        forecast_stock(daily, horizon_days=0)


def test_held_out_week_accuracy(spark, sf01):
    import os

    from pyspark.sql import functions as F

    snaps = spark.read.parquet(os.path.join(sf01, "replica_snapshots.parquet"))
    daily = node_daily_stock(snaps).filter(F.col("stored_bytes").isNotNull())
    last = daily.agg(F.max("day")).first()[0]
    cut = last - dt.timedelta(days=7)
    forecast = forecast_stock(daily.filter(F.col("day") <= cut), horizon_days=7, fit_days=28).collect()
    actual = {(r.node_name, r.day): r.stored_bytes for r in daily.collect()}
    errors = [
        abs(r.forecast_bytes - actual[(r.node_name, r.forecast_day)]) / actual[(r.node_name, r.forecast_day)]
        for r in forecast
        if r.last_day == cut and actual.get((r.node_name, r.forecast_day))
    ]
    assert len(errors) >= 20
    assert float(np.median(errors)) <= 0.01
    assert float(np.mean(errors)) <= 0.10
