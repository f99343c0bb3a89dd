"""Jobs over many dumps against their SQL on small invented histories: replicas come, go, change, stall and repeat."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockflow.operators import accounting, change_history, cleanup
from stockflow.plans import lifecycle
from stockflow.schema import HISTORY_SCHEMA
from tests.oracle import assert_same, duck

START = 1_740_800_000.0


def rows_of_history(seed: int, n_dumps: int = 14, n_blocks: int = 9) -> list[tuple]:
    rng = random.Random(seed)
    names = HISTORY_SCHEMA.fieldNames()
    rows = []
    for dump in range(n_dumps):
        now = START + dump * 86_400 * rng.choice([0.4, 1, 1]) + dump * 40_000
        landed = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=rng.choice([dump, dump, n_dumps - dump]), minutes=dump)
        for block in range(n_blocks):
            for node in range(2):
                if rng.random() < 0.3:
                    continue
                size = float(rng.choice([50, 80, 100, 100]))
                row = dict.fromkeys(names) | {
                    "now_sec": now, "dataset_name": f"/a/b{block % 3}-c/d", "block_name": f"/a/b{block % 3}-c/d#{block}", "node_name": f"n{node}",
                    "node_id": node + 1, "br_user_group_id": rng.choice([1, 1, 1, 2, None]), "br_is_custodial": "n", "br_node_files": 1,
                    "block_bytes": 100.0, "br_dest_bytes": rng.choice([100.0, 100.0, 100.0, None]), "br_node_bytes": rng.choice([size, size, None]),
                    "dump_dir": f"dump-{dump}", "loaded_at": landed,
                }
                rows.append(tuple(row.values()))
                if rng.random() < 0.1:
                    # A later delivery of the same dump says something else; the first one counts.
                    rows.append(tuple((row | {"loaded_at": landed + dt.timedelta(days=3), "br_node_bytes": 7.0}).values()))
    return rows


@pytest.fixture(params=[1, 2, 3])
def invented(spark, scratch_dir, request):
    history = spark.createDataFrame(rows_of_history(request.param), HISTORY_SCHEMA)
    history.write.parquet(f"{scratch_dir}/t/replica_snapshots")
    history.coalesce(1).write.parquet(f"{scratch_dir}/one")
    return history, f"{scratch_dir}/one/*.parquet"


def same_as_sql(got, path: str, sql: str) -> None:
    _, expected = duck("", sql.replace("replica_snapshots", f"'{path}'"))
    key = lambda row: tuple((x is None, x) for x in row)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(expected, key=key)


def test_change_history_in_any_order_of_delivery(spark, scratch_dir, invented):
    history, path = invented
    root = f"{scratch_dir}/table"
    moments = sorted({r.loaded_at for r in history.select("loaded_at").distinct().collect()})
    for moment in [*moments[::3], moments[-1], moments[-1]]:
        change_history.refresh(history, root, moment.replace(tzinfo=dt.timezone.utc))
    same_as_sql(change_history.read_periods(spark, root), path, lifecycle.REPLICA_CHANGE_HISTORY_SQL)

    columns = ", ".join(["block_name", "node_name", *change_history.STATE])
    dumps = change_history.current_version(spark, root).dumps
    for dump in (dumps[0], dumps[len(dumps) // 2], dumps[-1]):
        of_dump = f"""SELECT {columns} FROM replica_snapshots WHERE now_sec = {dump!r}
                      QUALIFY row_number() OVER (PARTITION BY block_name, node_name ORDER BY loaded_at) = 1"""
        same_as_sql(change_history.replicas_at(spark, root, dump), path, of_dump)
    with pytest.raises(ValueError, match="no dump"):
        change_history.replicas_at(spark, root, START - 1)


def test_transfers(spark, invented):
    history, path = invented
    outcomes = lifecycle.replicas.transfers(history)
    same_as_sql(outcomes, path, lifecycle.TRANSFER_OUTCOMES_SQL)
    assert {r.outcome for r in outcomes.select("outcome").distinct().collect()} == {"complete", "vanished", "open"}


def test_lost_blocks(spark, invented):
    history, path = invented
    same_as_sql(lifecycle.replicas.lost_blocks(history), path, lifecycle.LOST_BLOCKS_SQL)


def test_ledger_adds_up(spark, invented):
    ledger = accounting.group_ledger(invented[0]).collect()
    assert any(r.moved_in_bytes for r in ledger) and any(r.resized_bytes for r in ledger)
    closing = {(r.day, r.br_user_group_id): r.closing_bytes for r in ledger}
    days = sorted({r.day for r in ledger})
    for r in ledger:
        assert r.closing_bytes == r.opening_bytes + r.arrived_bytes - r.departed_bytes + r.moved_in_bytes - r.moved_out_bytes + r.resized_bytes
        before = days.index(r.day) - 1
        assert r.opening_bytes == (closing.get((days[before], r.br_user_group_id), 0) if before >= 0 else 0)


def test_cleanup_in_many_parts(spark, invented):
    # Ties in age, unknown ages, one group over its quota by more than it may delete.
    history = invented[0].withColumn("replica_time_create", F.expr("IF(block_bytes % 3 = 0, NULL, CAST(hash(block_name) % 3 AS double))"))
    history = history.withColumn("br_user_group_id", F.expr("CAST(1 + abs(hash(block_name)) % 2 AS bigint)"))
    quotas = spark.createDataFrame([(1, 300), (2, 0), (3, None)], "user_group_id long, quota_bytes long")
    plan = sorted(cleanup.plan_deletions(history, quotas).collect(), key=lambda r: (r.user_group_id, r.place))
    replicas = {(r.block_name, r.node_name): r for r in cleanup.latest_replicas(history).collect()}
    over = {r.user_group_id: r.remaining_bytes for r in cleanup.groups_still_over(history, quotas).collect()}
    expected = []
    for group, quota in ((1, 300), (2, 0)):
        stored = sum(r.bytes or 0 for r in replicas.values() if r.owner == group)
        spare = [r for r in replicas.values() if r.owner == group and r.spare]
        spare.sort(key=lambda r: (r.created is None, r.created, r.block_name, r.node_name))
        for place, r in enumerate(spare, 1):
            if stored > quota:
                stored -= r.bytes
                expected.append((group, place, r.block_name, r.node_name, r.bytes, stored))
        assert over.get(group) == (stored if stored > quota else None)
    assert [tuple(r) for r in plan] == expected
    deleted = {(r.block_name, r.node_name) for r in plan}
    for block in {b for b, _ in replicas}:
        complete = {k for k, r in replicas.items() if k[0] == block and r.complete}
        assert not complete or complete - deleted


def _large(spark):
    # Eleven replicas of 9e17 bytes pass 64 bits together.
    names = HISTORY_SCHEMA.fieldNames()
    rows = list({(r[names.index("block_name")], r[names.index("node_name")]): r for r in rows_of_history(5, 1, 30)}.values())[:11]
    place = names.index("br_node_bytes")
    rows = [(*r[:place], 9e17, *r[place + 1 :]) for r in rows]
    groups = spark.createDataFrame([(1, "one"), (2, "two")], "user_group_id long, user_group_name string")
    nodes = spark.createDataFrame([(1, "n0", "Disk", ""), (2, "n1", "MSS", "")], "node_id long, node_name string, node_kind string, node_technology string")
    return spark.createDataFrame(rows, HISTORY_SCHEMA), groups, nodes


def test_account_parameters(spark):
    history, groups, nodes = _large(spark)
    everything = accounting.byte_days(history, groups, nodes, keys=["node_kind"], measure="br_node_files", keep_missing=True)
    assert sum(r.byte_days for r in everything.collect()) == 11
    disk = accounting.byte_days(history, groups, nodes, ["br_user_group"], "br_node_files", ("node_kind", "Disk"), True)
    assert sum(r.byte_days for r in disk.collect()) == {r.node_kind: r.byte_days for r in everything.collect()}["Disk"]
    for wrong in ({"keys": ["color"]}, {"measure": "weight"}, {"filt": ("shape", 1)}):
        with pytest.raises(ValueError, match="unknown (key|measure|filter)"):
            accounting.byte_days(history, groups, nodes, **wrong)


def test_empty_history(spark, scratch_dir):
    empty = spark.createDataFrame([], HISTORY_SCHEMA)
    assert lifecycle.replicas.transfers(empty).count() == 0
    groups, nodes = _large(spark)[1:]
    assert accounting.byte_days(empty, groups, nodes).count() == 0
    assert change_history.refresh(empty, scratch_dir, dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)) == 0
    assert change_history.read_periods(spark, scratch_dir).count() == 0
