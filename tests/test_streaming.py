"""Streaming jobs: restart without loss or double counting, late deliveries revise their days."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from stockflow.operators.delta import node_delta
from stockflow.schema import HISTORY_SCHEMA, SNAPSHOT_COLUMNS
from stockflow.streaming import node_delta as stream_delta
from stockflow.streaming import occupancy as stream_occupancy
from stockflow.streaming.batches import landing_stream

DAY0 = dt.date(2021, 6, 1)


def _delivery_rows(day: int, landed_day: int, seed: int):
    """Snapshot rows of one made-up dump of day ``day`` that landed on ``landed_day``."""
    rnd = random.Random(seed)
    now_sec = float(((DAY0 - dt.date(1970, 1, 1)).days + day) * 86400 + 3 * 3600)
    loaded = dt.datetime.combine(DAY0, dt.time(4)) + dt.timedelta(days=landed_day)
    rows = []
    for b in range(6):
        for n in range(2):
            if rnd.random() < 0.6:
                value = None if rnd.random() < 0.05 else float(rnd.randint(1, 50) * 1000)
                fields = {c: None for c in SNAPSHOT_COLUMNS}
                fields.update(now_sec=now_sec, block_name=f"/d/e-p/t#b{b}", node_name=f"T1_N{n}", br_node_bytes=value)
                rows.append(tuple(fields[c] for c in SNAPSHOT_COLUMNS) + (f"time={day}", loaded))
    return rows


def _land(spark, landing: str, name: str, rows, stamp: float) -> None:
    path = os.path.join(landing, name)
    spark.createDataFrame(rows, HISTORY_SCHEMA).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


@pytest.fixture
def deliveries():
    # Days 0..5 land in order, except day 2, which lands after day 5; day 3 lands twice.
    first = [(d, d, d) for d in (0, 1, 3)] + [(3, 3, 3)]
    second = [(d, d, d) for d in (4, 5)] + [(2, 6, 2)]
    return first, second


def _run_two_phases(spark, scratch_dir, deliveries, start, read):
    landing = os.path.join(scratch_dir, "landing")
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    all_rows = []
    stamp = 1_600_000_000.0
    for phase, batch in enumerate(deliveries):
        for i, (day, landed, seed) in enumerate(batch):
            rows = _delivery_rows(day, landed, seed)
            all_rows += rows
            _land(spark, landing, f"p{phase}-{i}", rows, stamp)
            stamp += 10
        query = start(landing_stream(spark, os.path.join(landing, "*", "*.parquet"), files_per_batch=2), state, ckpt)
        query.awaitTermination()
    return read(spark, state), spark.createDataFrame(all_rows, HISTORY_SCHEMA)


def test_daily_occupancy_survives_restart(spark, scratch_dir, deliveries):
    got, history = _run_two_phases(
        spark, scratch_dir, deliveries, stream_occupancy.start, stream_occupancy.current
    )
    want = stream_occupancy.daily_node_occupancy(history)
    assert Counter(got.collect()) == Counter(want.select(*got.columns).collect())


def test_small_deliveries_share_a_batch_and_a_day_has_one_file(spark, scratch_dir):
    landing, results = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "results")
    all_rows = []
    for i in range(10):
        rows = _delivery_rows(i % 2, i, i)
        all_rows += rows
        _land(spark, landing, f"d{i}", rows, 1_600_000_000.0 + i)
    stream = landing_stream(spark, os.path.join(landing, "*", "*.parquet"))
    stream_occupancy.start(stream, results, os.path.join(scratch_dir, "ckpt")).awaitTermination()
    written = [folder for folder, _, files in os.walk(results) for f in files if f.endswith(".parquet")]
    assert sorted(os.path.relpath(f, results) for f in written) == [f"batch_id=0/day=2021-06-0{d}" for d in (1, 2)]
    got = stream_occupancy.current(spark, results)
    want = stream_occupancy.daily_node_occupancy(spark.createDataFrame(all_rows, HISTORY_SCHEMA))
    assert Counter(got.collect()) == Counter(want.select(*got.columns).collect())


def test_node_delta_survives_restart_and_late_days(spark, scratch_dir, deliveries):
    got, history = _run_two_phases(spark, scratch_dir, deliveries, stream_delta.start, stream_delta.current)
    want = node_delta(history, "br_node_bytes", DAY0, DAY0 + dt.timedelta(days=5), 1)
    assert Counter(got.collect()) == Counter(want.collect())


def test_node_delta_reports_departures_on_a_day_without_a_dump(spark, scratch_dir):
    deliveries = [[(0, 0, 0), (1, 1, 1)], [(3, 3, 3)]]
    got, history = _run_two_phases(spark, scratch_dir, deliveries, stream_delta.start, stream_delta.current)
    want = node_delta(history, "br_node_bytes", DAY0, DAY0 + dt.timedelta(days=3), 1)
    assert Counter(got.collect()) == Counter(want.collect())
