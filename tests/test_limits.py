"""Lagging partitions, extreme timestamps and session time zones change no other results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rillet.functions.logs import PERIOD_PATTERN, TS_PATTERN, written
from rillet.operators import lateness, windows
from rillet.plans import scan
from rillet.sources import topic as tp
from rillet.streaming import topic as stream_topic


def _records(*places):
    """Topic records at (partition, offset, hours): made-up people and broker times."""
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return [(p * 1000 + o, tp.DEFAULT_TOPIC, p, o, base + dt.timedelta(hours=h), b"Ann",
             f"Ann,1,{p * 1000 + o}".encode()) for p, o, h in places]


def test_ingest_keeps_lagging_partitions_and_drops_late_copies(spark, scratch_dir):
    schema = "seq long, topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    source = os.path.join(scratch_dir, "topic")
    paths = stream_topic.IngestPaths(*[os.path.join(scratch_dir, x) for x in "abc"])
    batches = [[(0, 0, 90), (0, 1, 91)], [(1, 0, 2), (0, 1, 91)], [(1, 2, 3), (0, 3, 95)],
               [(0, 0, 90), (1, 1, 1), (0, 2, 94)]]
    for batch in batches:  # each run restarts from the checkpoint
        spark.createDataFrame(_records(*batch), schema).coalesce(1).write.mode("append").parquet(source)
        stream_topic.start_ingest(tp.file_stream(spark, source, 1), paths).awaitTermination(120)
    stored = sorted(r.seq for r in spark.read.parquet(paths.records).collect())
    assert stored == [0, 1, 2, 3, 1000, 1001, 1002]


def test_extreme_timestamps_leave_other_windows_alone(spark):
    low, high = windows.LOWEST, windows.HIGHEST
    rows = spark.createDataFrame([(1, "a", low), (2, "a", 500), (3, "a", 1500), (4, "a", 700), (5, "a", high)],
                                 "seq long, name string, ts_ms long")
    fired = {(r.window_start_ms, r.n, r.trigger_seq) for r in lateness.allowed_lateness(rows).collect()}
    assert fired == {(low, 1, 2), (0, 1, 3), (0, 2, 4), (1000, 1, 5), (high // 1000 * 1000, 1, None)}
    assert windows.with_window(rows).where("window_end_ms < window_start_ms").count() == 0


def test_log_times_print_as_stored_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    stored = spark.sql("SELECT timestamp_ntz'2022-03-13 02:30:00' AS ts UNION ALL "
                       "SELECT timestamp_ntz'2022-03-13 02:30:00.05'")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = stored.select(written(F.col("ts"), TS_PATTERN), written(F.col("ts"), PERIOD_PATTERN)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, found)) == [("2022-03-13 02:30:00.000", "2022-03-13 02-30-00"),
                                         ("2022-03-13 02:30:00.050", "2022-03-13 02-30-00")]


def test_far_off_times_leave_blocks_and_sessions_alone(spark, monkeypatch):
    monkeypatch.setattr(scan, "DEFAULT_ROWS_PER_BLOCK", 1000)
    times = [i * 10 for i in range(10_000)] + [windows.LOWEST, windows.HIGHEST]
    rows = spark.createDataFrame([("a", t) for t in times], "name string, ts_ms long")
    scanned = scan.prefix_scan(rows, [], ["ts_ms"], [scan.Scan("n", "count", F.lit(1))])
    assert {r.ts_ms: r.n for r in scanned.collect()} == {t: i + 1 for i, t in enumerate(sorted(times))}
    assert max(r["count"] for r in scanned.groupBy(scan.BLOCK).count().collect()) <= 1100
    found = sorted(map(tuple, windows.session_window(rows, 50).collect()))
    assert found == [("a", windows.LOWEST, windows.LOWEST + 50, 1), ("a", 0, 99_990 + 50, 10_000),
                     ("a", windows.HIGHEST, windows.HIGHEST, 1)]


def test_sessions_count_windows_and_archives_worked_by_hand(spark):
    rows = spark.createDataFrame(
        [(1, "a", 0, 5), (2, "a", 60, 7), (3, "b", 10, 1), (4, "a", 10, None), (5, "a", 121, 2), (6, "a", 125, 3)],
        "seq long, name string, ts_ms long, age int")
    # A gap of exactly 50 joins; 61 does not.
    assert sorted(map(tuple, windows.session_window(rows, 50).collect())) == \
        [("a", 0, 110, 3), ("a", 121, 175, 2), ("b", 10, 60, 1)]
    runs = windows.count_window(rows, 2).select("name", "run_index", "first_seq", "last_seq", "age_sum")
    assert sorted(map(tuple, runs.collect())) == [("a", 0, 1, 2, 12), ("a", 1, 4, 5, 2)]
