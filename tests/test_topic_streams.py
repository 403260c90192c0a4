"""Timers, sessions, runs and state snapshots on streams, for several cuts and across restarts."""

import os
import random
from datetime import datetime

import duckdb
import pytest
import rowcompare

from rillet import schemas
from rillet.plans import reference_sql
from rillet.sources import topic as tp
from rillet.streaming import requests, runs, sessions, state
from rillet.streaming import topic as stream_topic
from rillet.streaming.timers import TimerJob


def cut(table: str, order: str, folder: str, parts: int, only: range) -> None:
    """Write some of ``parts`` equal runs of a table, in ``order``, as files that a stream reads in turn."""
    os.makedirs(folder, exist_ok=True)
    for i in only:
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        duckdb.sql(f"COPY (SELECT * EXCLUDE p FROM (SELECT *, ntile({parts}) OVER (ORDER BY {order}) AS p "
                   f"FROM read_parquet('{table}')) WHERE p = {i + 1}) TO '{path}'")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_timers_are_moved_once(request, spark, scratch_dir, monkeypatch):
    """Requests come to where the timers lie, and timers written once are not added up again."""
    plans = []
    write = requests.write_batch

    def capture(df, path, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, batch_id)

    monkeypatch.setattr(requests, "write_batch", capture)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    request.addfinalizer(lambda: spark.conf.unset(threshold))
    job = TimerJob(os.path.join(scratch_dir, "timers"), "", "")
    timer, cancel = requests.WAITING, requests.REQUEST
    # Made-up people; one timer has no name, one request comes twice, and a timer is set again after it fired.
    for batch_id, rows in enumerate((
            [("Ann", 1500, timer), ("Ann", 1500, timer), ("Bo", 1700, timer), (None, 1800, timer), ("Bo", 9000, timer),
             ("Bo", 1000, cancel), ("Bo", 1000, cancel), ("Cy", 2000, cancel)],
            [("Ann", 1500, timer), ("Bo", 9000, timer), ("Bo", 9500, timer)])):
        requests.process_batch(spark.createDataFrame(rows, "name string, fire_ms long, status string"), batch_id, job)
        got = requests.all_fired(spark, job)
        moved = "Exchange" in got._jdf.queryExecution().executedPlan().toString()
        assert moved == (batch_id > 0)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(
            [("Ann", 1500, 2), (None, 1800, 1), ("Bo", 9000, 1)] if batch_id == 0 else
            [("Ann", 1500, 3), (None, 1800, 1), ("Bo", 9000, 2), ("Bo", 9500, 1)], key=str)
    # All that a join or a sum has to move are the requests.
    assert plans[0].count("ENSURE_REQUIREMENTS") == 1


def run_in_two(spark, small_dir, folder, start, parts=4):
    """Run a stream over the first files of the topic, then restart it for the rest."""
    for run in range(2):
        cut(os.path.join(small_dir, "wire_records.parquet"), "seq", folder, parts,
            range(2) if run == 0 else range(2, parts))
        stream = stream_topic.distinct_stream_records(tp.file_stream(spark, folder, 1))
        start(tp.decode(stream).where("reason IS NULL")).awaitTermination(600)


def test_a_late_record_makes_two_sessions_one(spark, scratch_dir):
    # Made-up people; the second micro-batch is tried twice, as after a failure.
    job = sessions.SessionJob(os.path.join(scratch_dir, "sessions"), "", gap_ms=10)
    table = job.table()
    for batch_id, rows in ((0, [("Ann", 0, 1), ("Ann", 20, 2), ("Ann", 500, 3), ("", 5, 4)]), (1, [("Ann", 10, 5)]),
                           (1, [("Ann", 10, 5)]), (2, [("Ann", 489, 6), ("", 15, 7)])):
        batch = spark.createDataFrame(rows, "name string, ts_ms long, seq long")
        sessions.process_batch(batch, batch_id, table, job.gap_ms)
    assert sorted(map(tuple, sessions.sessions(spark, job).collect())) == [
        ("", 5, 25, 2, 7), ("Ann", 0, 30, 3, 5), ("Ann", 489, 499, 1, 6), ("Ann", 500, 510, 1, 3)]


def test_sessions_across_blocks_and_micro_batches(spark, scratch_dir):
    """Blocks of a few records each: sessions reach over several of them, in and between micro-batches."""
    draw = random.Random(5)
    # Made-up records: a busy name, a quiet one, and times that come twice.
    records = [(draw.choice(["Ann", "Ann", "Ann", "Bo"]), draw.randrange(500), i) for i in range(400)]
    table = sessions.SessionJob(os.path.join(scratch_dir, "sessions"), "").table()
    for batch_id in range(3):
        batch = spark.createDataFrame(records[batch_id::3], "name string, ts_ms long, seq long")
        sessions.process_batch(batch, batch_id, table, 10, rows_per_block=20)
    expected = []
    for name, ts, seq in sorted(records):
        if not expected or expected[-1][0] != name or ts - expected[-1][2] > 10:
            expected.append([name, ts, ts, 0, seq])
        last = expected[-1]
        expected[-1] = [name, last[1], ts, last[3] + 1, max(last[4], seq)]
    got = table.rows(spark).where("n > 0").orderBy("name", "session_start_ms").collect()
    assert [list(r) for r in got] == expected
    assert max(last - first for _, first, last, _, _ in expected) > 100


def test_sessions_move_new_records_once(spark, scratch_dir, monkeypatch):
    plans = []
    write = state.write_batch

    def capture(df, path, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, batch_id)

    monkeypatch.setattr(state, "write_batch", capture)
    table = sessions.SessionJob(os.path.join(scratch_dir, "sessions"), "").table()
    # Made-up people.
    batch = spark.createDataFrame([("Ann", 0, 1), ("Bo", 5, 2)], "name string, ts_ms long, seq long")
    sessions.process_batch(batch, 0, table, 10)
    assert plans[0].count("Exchange hashpartitioning") == 1
    assert "Exchange" not in table.rows(spark)._jdf.queryExecution().executedPlan().toString()


def test_sessions_of_several_blocks_are_joined_in_few_steps(spark, scratch_dir, monkeypatch):
    plans, kept = [], []
    write = state.write_batch

    def filled():
        return {r.id() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo() if r.numCachedPartitions() == r.numPartitions()}

    def capture(df, path, batch_id):
        kept.append(filled() - before)
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, path, batch_id)

    monkeypatch.setattr(state, "write_batch", capture)
    before = filled()
    table = sessions.SessionJob(os.path.join(scratch_dir, "sessions"), "").table()
    # Made-up people; Ann's first session reaches over three blocks, her second is one record, Bo's stays in a block.
    records = [("Ann", t, t) for t in (*range(0, 60, 2), 95)] + [("Bo", t, t) for t in (3, 5, 99, 99)]
    sessions.process_batch(spark.createDataFrame(records, "name string, ts_ms long, seq long"), 0, table, 10, rows_per_block=10)
    got = table.rows(spark).where("n > 0").collect()
    assert sorted(map(tuple, got)) == [("Ann", 0, 58, 30, 58), ("Ann", 95, 95, 1, 95), ("Bo", 3, 5, 2, 5), ("Bo", 99, 99, 2, 99)]
    # One join leaves out what is near other blocks, one puts the blocks together; all else was done before.
    assert plans[0].count(" Join ") == 2
    # What several steps read is there before they start: all blocks' sessions, and those near other blocks.
    assert len(kept[0]) == 2


def test_a_partition_is_cut_into_runs_of_offsets(spark, scratch_dir):
    """Each run has a state of its own; copies are found in all of them, also later."""
    folder, out, checkpoint = (os.path.join(scratch_dir, x) for x in ("in", "out", "checkpoint"))
    offsets = [0, 65_535, 65_536, 70_000, 1 << 40]
    for i, some in enumerate((offsets[:4], [*offsets, 65_537], offsets)):
        # Made-up messages, with a number that a float can't hold.
        rows = [((1 << 60) + 1, tp.DEFAULT_TOPIC, 0, x, datetime(2026, 3, 2), b"Ann", b"Ann,1,5") for x in some * 2]
        spark.createDataFrame(rows, schemas.TOPIC).coalesce(1).write.mode("append").parquet(folder)
        query = stream_topic.distinct_stream_records(tp.file_stream(spark, folder)).writeStream.format("parquet") \
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
        query.awaitTermination(300)
    got = spark.read.parquet(out).select("seq", "offset").collect()
    assert sorted(map(tuple, got)) == [((1 << 60) + 1, x) for x in sorted([*offsets, 65_537])]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3


def test_long_numbers_next_to_nulls_stay_exact(spark, scratch_dir):
    """Offsets travel once, as the run and the place that tell copies apart."""
    folder, out = (os.path.join(scratch_dir, x) for x in ("in", "out"))
    # Made-up messages.
    rows = [(seq, tp.DEFAULT_TOPIC, 1, offset, datetime(2026, 3, 2), None, b"Ann,1,5")
            for seq, offset in (((1 << 60) + 1, (1 << 61) + 7), (None, 5), (-3, 70_000), (None, 5))]
    spark.createDataFrame(rows, schemas.TOPIC).coalesce(1).write.parquet(folder)
    distinct = stream_topic.distinct_stream_records(tp.file_stream(spark, folder))
    assert distinct.columns == schemas.TOPIC.names
    assert "cast(offset" not in distinct._jdf.queryExecution().analyzed().toString()
    distinct.writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch_dir, "checkpoint")) \
        .trigger(availableNow=True).start(out).awaitTermination(300)
    got = spark.read.schema(schemas.TOPIC).parquet(out).collect()
    assert sorted(map(tuple, got), key=str) == sorted({r[3]: r for r in rows}.values(), key=str)


def test_runs_over_micro_batches_with_odd_names(spark, scratch_dir):
    """Names in only some micro-batches, an empty and a missing one, equal places in time, a batch tried twice."""
    draw = random.Random(7)
    # Made-up records: seq, partition, offset, name, ts_ms.
    records = [(i // 2, i % 2, i, draw.choice(["Ann", "Ann", "Bo", "", None]), draw.randrange(100)) for i in range(60)]
    records[20:40] = [r for r in records[20:40] if r[3] != "Bo"]
    job = runs.RunJob(*(os.path.join(scratch_dir, x) for x in ("runs", "state", "checkpoint")))
    table = state.StateTable(job.state, runs.UNFINISHED)
    for batch_id, some in ((0, records[:20]), (1, records[20:30]), (1, records[20:30]), (2, []), (3, records[30:])):
        runs.process_batch(spark.createDataFrame(some, "seq long, partition int, offset long, name string, ts_ms long"),
                           batch_id, table, job)
    expected, left = [], {}
    for name in {r[3] for r in records}:
        own = [r for r in records if r[3] == name]
        for i in range(0, len(own), 3):
            run = own[i:i + 3]
            summary = (run[0][0], run[-1][0], min(r[4] for r in run), max(r[4] for r in run))
            if len(run) == 3:
                expected.append((name, i // 3, *summary))
            left[name] = (len(own), *(summary if len(run) < 3 else [None] * 4))
    assert sorted(map(tuple, runs.full_runs(spark, job).collect()), key=str) == sorted(expected, key=str)
    assert {r["name"]: tuple(r)[1:] for r in table.rows(spark).collect()} == left


def test_unfinished_runs_come_from_the_runs_alone(spark, scratch_dir, monkeypatch):
    plans = []
    write = state.write_batch

    def capture(df, path, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, batch_id)

    monkeypatch.setattr(state, "write_batch", capture)
    job = runs.RunJob(*(os.path.join(scratch_dir, x) for x in ("runs", "state", "checkpoint")))
    # Made-up people.
    batch = spark.createDataFrame([(1, 0, 1, "Ann", 5), (2, 0, 2, "Bo", 6)],
                                  "seq long, partition int, offset long, name string, ts_ms long")
    runs.process_batch(batch, 0, state.StateTable(job.state, runs.UNFINISHED), job)
    assert plans and "Join" not in plans[0]
