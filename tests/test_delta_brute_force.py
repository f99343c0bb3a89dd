"""The flow operator against a direct Python reading of its definition, on random histories."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockflow.operators.delta import node_delta

EPOCH = dt.date(1970, 1, 1)
DAY0 = dt.date(2022, 1, 1)
SCHEMA = "now_sec double, block_name string, node_name string, br_node_bytes double"


def brute_force(rows, start: dt.date, end: dt.date, n: int):
    """Node flow computed replica by replica, interval by interval."""
    def day_of(sec):
        return EPOCH + dt.timedelta(days=math.floor(sec / 86400))

    def g_of(day):
        return (day - start).days // n + 1

    last_g = g_of(end)

    def end_of(g):
        return min(start + dt.timedelta(days=g * n - 1), end)

    latest = {}
    for sec, block, node, m in rows:
        day = day_of(sec)
        if not (start <= day <= end):
            continue
        key = (block, node, g_of(day))
        cand = (sec, -math.inf if m is None else m, m, day)
        if key not in latest or cand[:2] > latest[key][:2]:
            latest[key] = cand
    per_replica = defaultdict(dict)
    for (block, node, g), (_, _, m, day) in latest.items():
        per_replica[(block, node)][g] = (None if m is None else int(m)) if day == end_of(g) else 0
    totals = defaultdict(lambda: [0, 0])
    for (block, node), values in per_replica.items():
        gs = sorted(values)
        seq = []
        for i, g in enumerate(gs):
            seq.append((g, values[g]))
            nxt = gs[i + 1] if i + 1 < len(gs) else None
            if g < last_g and nxt != g + 1:
                seq.append((g + 1, 0))
        prev = 0
        for g, v in seq:
            d = None if v is None or prev is None else v - prev
            prev = v
            t = totals[(node, end_of(g))]
            if d is not None:
                t[0] += max(d, 0)
                t[1] += min(d, 0)
    return {k: tuple(v) for k, v in totals.items()}


row = st.tuples(
    st.integers(min_value=-2, max_value=12),  # day offset (some outside the range)
    st.sampled_from([3, 15]),  # hour: two dumps on some days
    st.integers(min_value=0, max_value=4),  # block
    st.integers(min_value=0, max_value=1),  # node
    st.one_of(st.none(), st.integers(min_value=0, max_value=9)),  # measure
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=60), st.sampled_from([1, 2, 3, 7]), st.integers(min_value=0, max_value=3))
def test_matches_brute_force(spark, rows, n_days, trim):
    start, end = DAY0, DAY0 + dt.timedelta(days=10 - trim)
    data = [
        (float(((DAY0 - EPOCH).days + day) * 86400 + hour * 3600), f"b{b}", f"N{node}", None if m is None else m * 1e9)
        for day, hour, b, node, m in rows
    ]
    data += data[: len(data) // 5]  # repeated deliveries of some rows
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r.node_name, r.date): (r.delta_plus, r.delta_minus) for r in node_delta(df, "br_node_bytes", start, end, n_days).collect()}
    assert got == brute_force(data, start, end, n_days)
