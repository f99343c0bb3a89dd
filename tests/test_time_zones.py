"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from stockflow.plans import flow, occupancy, quality
from tests.oracle import assert_same

JOBS = [
    (occupancy.occupancy_over_time, occupancy.OCCUPANCY_OVER_TIME_SQL),
    (flow.node_delta, flow.NODE_DELTA_SQL),
    (quality.late_deliveries, quality.LATE_DELIVERIES_SQL),
    (quality.dump_clock_mismatch, quality.DUMP_CLOCK_MISMATCH_SQL),
]


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
@pytest.mark.parametrize("job,sql", JOBS, ids=lambda j: getattr(j, "__name__", "sql"))
def test_same_result_in_any_session_zone(spark, sf001, zone, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same(job(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
