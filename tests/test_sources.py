"""Parsing exports, choosing dumps by date, and writing results and tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import types as T

from stockflow.plans import maintenance
from stockflow.schema import SNAPSHOT_COLUMNS
from stockflow.sources import dump_range, lookups, sinks

# A well-formed export line, made up for the tests: every number is its own.
GOOD = ",".join(
    [
        "1700000000.5", "/Harbour/Tide2023A-first/LOGS", "31", "n", "1690000001.25", "null",
        "/Harbour/Tide2023A-first/LOGS#block-one", "77", "4", "5000", "y", "1690000002", "1690000003",
        "T2_ZZ_Lighthouse_Disk", "9", "y", "1", "1100", "4", "5000", "3", "3900", "1", "1100", "n", "6",
        "1690000004", "1690000005.75",
    ]
)


def _fields(line: str) -> list[str]:
    return line.split(",")


def _with(line: str, index: int, value: str) -> str:
    f = _fields(line)
    f[index] = value
    return ",".join(f)


def _lines(spark, texts):
    rows = [("time=2016-06-22_01h00m00s", "part-0.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "dump_dir string, file_name string, line_no bigint, line string")


def test_read_range_chooses_by_name_date(spark, scratch_dir):
    base = os.path.join(scratch_dir, "dumps")
    entries = {
        "time=2016-07-09_03h00m00s": "a",
        "time=2016-07-10_03h00m00s": "b",
        "time=2016-07-11_03h00m00s": "c",
        "dump-2016-07-10": "d",
        "undated": "e",
    }
    for name, block in entries.items():
        os.makedirs(os.path.join(base, name))
        with open(os.path.join(base, name, "part-0.csv"), "w") as fh:
            fh.write(_with(GOOD, 6, block) + "\n")
    with open(os.path.join(base, "loose-2016-07-10.csv"), "w") as fh:
        fh.write(_with(GOOD, 6, "f") + "\n")
    got = dump_range.read_range(spark, base, dt.date(2016, 7, 9), dt.date(2016, 7, 10))
    assert sorted(r.block_name for r in got.collect()) == ["a", "b", "d", "f"]
    empty = dump_range.read_range(spark, base, dt.date(2017, 1, 1), dt.date(2017, 1, 2))
    assert empty.count() == 0 and empty.columns == SNAPSHOT_COLUMNS
    with pytest.raises(ValueError):
        dump_range.read_range(spark, base, dt.date(2016, 7, 10), dt.date(2016, 7, 9))
    with pytest.raises(FileNotFoundError):
        dump_range.read_range(spark, os.path.join(scratch_dir, "absent"), dt.date(2016, 7, 9), dt.date(2016, 7, 10))
    listed = {(r.entry_name, r.entry_type) for r in dump_range.list_entries(spark, base).collect()}
    assert ("loose-2016-07-10.csv", "f") in listed and ("time=2016-07-09_03h00m00s", "d") in listed
    assert dump_range.default_range(None, dt.date(2016, 7, 10), dt.date(2016, 7, 12)) == (
        dt.date(2016, 7, 12),
        dt.date(2016, 7, 10),
    )


def test_csv_keeps_null_and_label_apart(spark, scratch_dir):
    df = spark.createDataFrame([("null", 1), (None, 2)], "k string, v bigint")
    path = os.path.join(scratch_dir, "out")
    sinks.write_csv(df, path, header=True)
    back = sinks.read_csv_result(spark, path, df.schema, header=True)
    assert sorted(back.collect(), key=lambda r: r.v) == sorted(df.collect(), key=lambda r: r.v)
    with pytest.raises(Exception):
        sinks.write_csv(df, path, header=True)


def test_csv_returns_texts_unchanged(spark, scratch_dir):
    texts = [" /a ", "two\nlines", 'a "quote"', "back\\slash", "", "a,b", None, '"', "\t", "null"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "k string, v bigint")
    path = os.path.join(scratch_dir, "exact")
    sinks.write_csv(df, path)
    back = sinks.read_csv_result(spark, path, df.schema)
    assert [r.k for r in back.orderBy("v").collect()] == texts


def test_run_history_numbers_runs_within_the_day(spark, scratch_dir):
    root = os.path.join(scratch_dir, "runs")
    clock = dt.datetime(2016, 7, 10, 8, 5, 9)
    empty = spark.createDataFrame([], "k string")
    first = sinks.write_run(empty, root, clock)
    second = sinks.write_run(empty, root, clock)
    other_day = sinks.write_run(empty, root, clock + dt.timedelta(days=1))
    assert first.endswith("2016-07-10_08h05m09s_execution_1")
    assert second.endswith("2016-07-10_08h05m09s_execution_2")
    assert other_day.endswith("2016-07-11_08h05m09s_execution_1")


def test_runs_started_together_get_different_numbers(spark, scratch_dir):
    clock = dt.datetime(2016, 7, 10, 8, 5, 9)
    with ThreadPoolExecutor(6) as pool:
        names = list(pool.map(lambda _: sinks.claim_run(spark, scratch_dir, clock), range(12)))
    assert sorted(int(name.rsplit("_", 1)[1]) for name in names) == list(range(1, 13))


def test_entries_count_their_rows(spark):
    listing = spark.createDataFrame(
        [("dump-2025-03-02", "/d/2", "d"), ("dump-2025-03-03", "/d/3", "d"), ("notes", "/d/n", "f")], dump_range.LISTING_COLUMNS
    )
    rows = spark.createDataFrame([("dump-2025-03-02",)] * 3 + [("dump-2025-03-09",)], "dump_dir string")
    chosen = dump_range.select_entries(listing, dt.date(2025, 3, 1), dt.date(2025, 3, 4))
    assert {(r.entry_name, r.n_rows) for r in dump_range.count_rows(chosen, rows).collect()} == {("dump-2025-03-02", 3), ("dump-2025-03-03", 0)}
    none = dump_range.count_rows(dump_range.select_entries(listing, dt.date(2024, 1, 1), dt.date(2024, 1, 1)), rows)
    assert none.count() == 0 and none.columns == ["entry_name", "path", "day", "n_rows"]


def test_csv_with_carriage_returns_in_texts(spark, scratch_dir):
    rows = [("a\rb",), ("c\r\nd",), ("e",), ("\r",), ("f\ng",)]
    path = sinks.write_csv(spark.createDataFrame(rows, "k string").coalesce(1), os.path.join(scratch_dir, "returns"))
    assert sorted(tuple(r) for r in sinks.read_csv_result(spark, path, T.StructType([T.StructField("k", T.StringType())])).collect()) == sorted(rows)


def test_ingest_twice_keeps_one_copy(spark, scratch_dir, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "snapshot_lines.parquet"))
    root = os.path.join(scratch_dir, "ingested")
    report1 = sorted(maintenance.ingest_lines(lines, root).collect())
    first = sorted(maintenance.read_ingested(spark, root).collect())
    report2 = sorted(maintenance.ingest_lines(lines, root).collect())
    second = sorted(maintenance.read_ingested(spark, root).collect())
    assert first == second and report1 == report2
    kept = sum(r.kept for r in report1)
    bad = sum(r.quarantined for r in report1)
    assert kept == len(first) and kept + bad == lines.count()
    assert maintenance.read_quarantine(spark, root).count() == bad


def test_redelivery_leaves_no_line_of_the_delivery_before(spark, scratch_dir):
    root = os.path.join(scratch_dir, "redelivered")

    def counts(texts):
        (report,) = maintenance.ingest_lines(_lines(spark, texts), root).collect()
        stored = maintenance.read_ingested(spark, root).count(), maintenance.read_quarantine(spark, root).count()
        assert stored == (report.kept, report.quarantined)
        return stored

    assert counts([GOOD, "cut off"]) == (1, 1)
    assert counts([GOOD, GOOD]) == (2, 0)
    assert counts(["cut off"]) == (0, 1)
    assert maintenance.read_report(spark, root).count() == 1


def test_daily_table_refresh_equals_one_build(spark, scratch_dir, odd):
    hist = spark.read.parquet(os.path.join(odd, "replica_snapshots.parquet"))
    from stockflow.sources.lookups import storage_nodes, user_groups

    g = user_groups(spark.read.parquet(os.path.join(odd, "user_groups.parquet")))
    n = storage_nodes(spark.read.parquet(os.path.join(odd, "storage_nodes.parquet")))
    landings = sorted({r.loaded_at for r in hist.select("loaded_at").distinct().collect()})
    path = os.path.join(scratch_dir, "daily")
    for until in landings[::15] + [landings[-1]]:
        maintenance.refresh_daily_occupancy(hist, g, n, path, until)
    assert maintenance.refresh_daily_occupancy(hist, g, n, path, landings[-1]) == 0
    incremental = Counter(maintenance.read_daily_occupancy(spark, path).collect())
    whole = maintenance.daily_occupancy(hist, g, n).select(*maintenance.DAILY_KEYS, "sum_br_node_bytes")
    assert incremental == Counter(whole.collect())


def test_lookup_csvs(spark, scratch_dir):
    # Made-up lookup files in the headerless export format.
    groups_csv = os.path.join(scratch_dir, "groups.csv")
    nodes_csv = os.path.join(scratch_dir, "nodes.csv")
    with open(groups_csv, "w") as fh:
        fh.write("1,ops\n7,soft qcd\n")
    with open(nodes_csv, "w") as fh:
        fh.write("2,T1_XX_Harbour_MSS,MSS,Castor\n5,T2_YY_Field,Disk,dCache\n")
    groups = lookups.user_groups(lookups.read_lookup_csv(spark, groups_csv, "group"))
    nodes = lookups.storage_nodes(lookups.read_lookup_csv(spark, nodes_csv, "node"))
    assert {r.user_group_name for r in groups.collect()} == {"ops", "soft qcd"}
    assert {(r.node_id, r.node_kind) for r in nodes.collect()} == {(2, "MSS"), (5, "Disk")}
