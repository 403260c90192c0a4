"""Stream forms equal the table forms, whatever the micro-batch cuts, and
survive a stop and restart."""

import datetime as dt
import os

import pytest
import rowcompare
from streamfiles import split_by_seq

from rillet.plans import records as record_jobs
from rillet.plans import topic as topic_jobs
from rillet.schemas import PERSON
from rillet.sinks.batches import read_batches
from rillet.sinks.outputs import print_lines
from rillet.sources import topic as tp
from rillet.streaming import rolling
from rillet.streaming import topic as stream_topic
from rillet.streaming.state import StateTable


def test_state_table_upserts_compacts_and_repeats_a_batch(spark, scratch_dir):
    table = StateTable(os.path.join(scratch_dir, "state"), "name string, n bigint", whole_every=3)

    def upsert(batch_id, *rows):
        table.upsert(spark.createDataFrame(rows, table.schema), batch_id)

    expected = {}
    for batch_id in range(9):
        assert {r.name: r.n for r in table.rows(spark, before=batch_id).collect()} == expected
        upsert(batch_id, ("hot", -1), (None, -1))  # a failed attempt
        upsert(batch_id, ("hot", batch_id), (f"name {batch_id % 4}", batch_id))
        expected |= {"hot": batch_id, f"name {batch_id % 4}": batch_id}
        assert {r.name: r.n for r in table.rows(spark).collect()} == expected
    kept = [d for path in (table.changes, table.whole) for d in os.listdir(path) if "=" in d]
    assert len(kept) <= 6


def test_printed_projection_and_value_texts(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    split_by_seq(os.path.join(small_dir, "wire_records.parquet"), src, parts=2)
    stream = tp.file_stream(spark, src, 1)
    stream_topic.start_printing(stream, os.path.join(scratch_dir, "a"), sink="memory",
                                queryName="projected").awaitTermination(300)
    got = rowcompare.rows_of(spark.table("projected").collect())
    assert got == rowcompare.rows_of(topic_jobs.topic_ingest_job(spark, small_dir)
                                     .select("name", "age", "tag").collect())
    stream_topic.start_printing(stream, os.path.join(scratch_dir, "b")).awaitTermination(300)
    texts = stream_topic.value_text_stream(stream).writeStream.format("memory").queryName("texts")
    texts.option("checkpointLocation", os.path.join(scratch_dir, "c")) \
        .trigger(availableNow=True).start().awaitTermination(300)
    expected = topic_jobs.source_stream(spark, small_dir)
    assert rowcompare.rows_of(spark.table("texts").select(expected.columns).collect()) == \
        rowcompare.rows_of(expected.collect())


def test_every_record_is_printed_whole(spark, small_dir, scratch_dir, monkeypatch):
    src, printed = os.path.join(scratch_dir, "in"), []
    split_by_seq(os.path.join(small_dir, "wire_records.parquet"), src, parts=2)

    def show(lines):
        printed.extend(r.line for r in lines.collect())
        print_lines(lines)

    monkeypatch.setattr(stream_topic, "print_lines", show)
    stream_topic.start_printing(tp.file_stream(spark, src, 1),
                                os.path.join(scratch_dir, "ckpt")).awaitTermination(300)
    records = topic_jobs.topic_ingest_job(spark, small_dir).select("name", "age", "tag").collect()
    assert len(records) > 40
    assert sorted(printed) == sorted(
        "(" + ",".join("null" if v is None else str(v) for v in r) + ")" for r in records)


def test_timers_wait_until_due_and_can_be_cancelled_meanwhile(spark, scratch_dir):
    from rillet.streaming import timers

    src, requests = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "cancels")
    record = "seq long, partition int, offset long, timestamp timestamp, name string"
    job = timers.TimerJob(*[os.path.join(scratch_dir, x) for x in ("timers", "state", "ckpt")])

    def run(*rows):
        """Records at (seq, seconds, name), of made-up people, then a stop."""
        spark.createDataFrame([(s, 0, s, dt.datetime.fromtimestamp(t), n) for s, t, n in rows],
                              record).coalesce(1).write.mode("append").parquet(src)
        timers.start(spark.readStream.schema(record).parquet(src),
                     lambda: spark.read.schema("name string, cancel_ts timestamp").parquet(requests),
                     job).awaitTermination(300)
        return [sorted((r.name, r.fire_ms, r.registrations) for r in found(spark, job).collect())
                for found in (timers.fired, timers.waiting)]

    def cancel(name, seconds):
        spark.createDataFrame([(name, dt.datetime.fromtimestamp(seconds))],
                              "name string, cancel_ts timestamp").write.mode("append").parquet(requests)

    cancel("Cleo", 90.0)
    assert run((1, 100.0, "Ann"), (2, 100.0, "Ben"), (3, 100.0, "Ben")) == \
        [[], [("Ann", 101_000, 1), ("Ben", 101_000, 2)]]
    cancel("Ann", 100.5)
    assert run((4, 100.9, "Cleo")) == [[], [("Ben", 101_000, 2), ("Cleo", 101_900, 1)]]
    assert run((5, 101.5, "Cleo")) == \
        [[("Ben", 101_000, 2)], [("Cleo", 101_900, 1), ("Cleo", 102_500, 1)]]


def test_running_count_restart_equals_batch(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    out = os.path.join(scratch_dir, "out")
    ckpt = os.path.join(scratch_dir, "ckpt")
    wire = os.path.join(small_dir, "wire_records.parquet")
    split_by_seq(wire, src, parts=6, start=0, stop=3)
    state = os.path.join(scratch_dir, "state")
    q = stream_topic.start_running_count(tp.file_stream(spark, src, 1), out, state, ckpt)
    q.awaitTermination(300)
    first = read_batches(spark, out).count()
    assert first > 0
    split_by_seq(wire, src, parts=6, start=3, stop=6)
    q = stream_topic.start_running_count(tp.file_stream(spark, src, 1), out, state, ckpt)
    q.awaitTermination(300)
    got = rowcompare.rows_of(read_batches(spark, out)
                             .select("seq", "partition", "offset", "name", "n").collect())
    expected = rowcompare.rows_of(topic_jobs.topic_running_count_job(spark, small_dir).collect())
    assert not rowcompare.diff(got, expected), rowcompare.diff(got, expected)


def test_ingest_stream_splits_records_and_rejects(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    split_by_seq(os.path.join(small_dir, "wire_records.parquet"), src, parts=4)
    paths = stream_topic.IngestPaths(os.path.join(scratch_dir, "records"),
                                     os.path.join(scratch_dir, "quarantine"),
                                     os.path.join(scratch_dir, "ckpt"))
    stream_topic.start_ingest(tp.file_stream(spark, src, 1), paths).awaitTermination(300)
    got = rowcompare.rows_of(read_batches(spark, paths.records).select(
        "seq", "partition", "offset", "name", "tag", "ts_ms", "age").collect())
    expected = rowcompare.rows_of(topic_jobs.topic_ingest_job(spark, small_dir).collect())
    assert not rowcompare.diff(got, expected)
    rejects = rowcompare.rows_of(read_batches(spark, paths.quarantine).select(
        "seq", "partition", "offset", "value", "reason").collect())
    assert rejects == rowcompare.rows_of(topic_jobs.decode_rejects(spark, small_dir).collect())


def test_rolling_extremes_stream_equals_table(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "people")
    split_by_seq(os.path.join(small_dir, "person_records.parquet"), src, parts=5)
    stream = spark.readStream.schema(PERSON).option("maxFilesPerTrigger", 1).parquet(src)
    job = rolling.RollingJob(*[os.path.join(scratch_dir, x) for x in ("out", "state", "ckpt")])
    rolling.start(stream, job).awaitTermination(300)
    got = rowcompare.rows_of(read_batches(spark, job.output)
                             .select("seq", "name", "n", "max_age", "min_age").collect())
    expected = rowcompare.rows_of(record_jobs.rolling_extremes_stream(spark, small_dir).collect())
    assert not rowcompare.diff(got, expected), rowcompare.diff(got, expected)


def test_window_stream_matches_table_across_batches_and_restart(spark, small_dir, scratch_dir):
    from rillet.streaming import windows as stream_windows

    src = os.path.join(scratch_dir, "in")
    wire = os.path.join(small_dir, "wire_records.parquet")
    job = stream_windows.WindowJob(
        firings=os.path.join(scratch_dir, "firings"), late=os.path.join(scratch_dir, "late"),
        state_dir=os.path.join(scratch_dir, "state"), checkpoint=os.path.join(scratch_dir, "ckpt"))

    def run():
        stream = stream_topic.distinct_stream_records(tp.file_stream(spark, src, 1))
        recs = tp.accepted(tp.decode(stream)).select("seq", "partition", "offset", "name",
                                                     "tag", "ts_ms")
        stream_windows.start(recs, job).awaitTermination(600)

    split_by_seq(wire, src, parts=5, start=0, stop=2)
    run()
    split_by_seq(wire, src, parts=5, start=2, stop=5)
    run()
    got = rowcompare.rows_of(stream_windows.all_firings(spark, job).collect())
    expected = rowcompare.rows_of(topic_jobs.topic_window_count_job(spark, small_dir).collect())
    assert not rowcompare.diff(got, expected), rowcompare.diff(got, expected)
    late = rowcompare.rows_of(read_batches(spark, job.late).select("seq").collect())
    assert late == rowcompare.rows_of(topic_jobs.topic_late_rows(spark, small_dir)
                                      .select("seq").collect())
    table = rowcompare.rows_of(stream_windows.current_results(spark, job).collect())
    assert table == rowcompare.rows_of(topic_jobs.window_result_upsert(spark, small_dir).collect())


def test_watermarked_count_drops_only_late_rows(spark, small_dir, scratch_dir):
    from rillet.operators import windows

    src = os.path.join(scratch_dir, "people")
    split_by_seq(os.path.join(small_dir, "person_records.parquet"), src, parts=4)
    stream = spark.readStream.schema(PERSON).option("maxFilesPerTrigger", 1).parquet(src)
    q = (windows.tumbling_count_watermarked(stream).writeStream.format("memory")
         .queryName("wm_counts").outputMode("append")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = {(r["name"], r["window_start_ms"]): r["n"] for r in spark.table("wm_counts").collect()}
    full = {(r["name"], r["window_start_ms"]): r["n"]
            for r in record_jobs.tumbling_count(spark, small_dir).collect()}
    assert got and all(k in full and 0 < n <= full[k] for k, n in got.items())
    table = {(r["name"], r["window_start_ms"]): r["n"]
             for r in record_jobs.tumbling_count_watermarked(spark, small_dir).collect()}
    assert table == full


def test_state_snapshot_stream_equals_table(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    table = os.path.join(scratch_dir, "state_table")
    ckpt = os.path.join(scratch_dir, "ckpt")
    wire = os.path.join(small_dir, "wire_records.parquet")
    split_by_seq(wire, src, parts=4, start=0, stop=2)
    stream_topic.start_state_snapshot(tp.file_stream(spark, src, 1), table, ckpt) \
        .awaitTermination(300)
    split_by_seq(wire, src, parts=4, start=2, stop=4)
    stream_topic.start_state_snapshot(tp.file_stream(spark, src, 1), table, ckpt) \
        .awaitTermination(300)
    got = rowcompare.rows_of(stream_topic.state_snapshot(spark, table).collect())
    expected = rowcompare.rows_of(topic_jobs.keyed_state_snapshot(spark, small_dir).collect())
    assert not rowcompare.diff(got, expected), rowcompare.diff(got, expected)


def test_window_stream_one_row_per_batch_with_null_key(spark, scratch_dir):
    from test_golden import TRACE

    from rillet.operators import lateness
    from rillet.streaming import windows as stream_windows

    rows = [(s, n, 0, ts, t) for s, n, t, ts in TRACE] + [(11, None, 0, 2600, "7"),
                                                          (12, None, 0, 2700, "8")]
    src = os.path.join(scratch_dir, "rows")
    for i, row in enumerate(rows):
        path = os.path.join(src, f"row-{i:03d}")
        spark.createDataFrame([row], PERSON).write.parquet(path)
    stream = spark.readStream.schema(PERSON).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    job = stream_windows.WindowJob(
        firings=os.path.join(scratch_dir, "firings"), late=os.path.join(scratch_dir, "late"),
        state_dir=os.path.join(scratch_dir, "state"), checkpoint=os.path.join(scratch_dir, "ckpt"),
        order=("seq",))
    stream_windows.start(stream, job).awaitTermination(600)
    # One run over 13 batches keeps only the last version and the one it read.
    for state in (job.windows_path, job.high_water_path):
        assert len([d for d in os.listdir(state) if d.startswith("batch_id=")]) <= 2
    got = rowcompare.rows_of(stream_windows.all_firings(spark, job).collect())
    table = spark.createDataFrame(rows, PERSON)
    expected = rowcompare.rows_of(lateness.allowed_lateness(table).collect())
    assert not rowcompare.diff(got, expected), rowcompare.diff(got, expected)


def test_log_ingest_stream_equals_table(spark, small_dir, scratch_dir):
    from rillet.plans import logs as log_jobs
    from rillet.streaming import logs as stream_logs

    src = os.path.join(scratch_dir, "lines")
    lines = os.path.join(small_dir, "log_lines.parquet")
    import pyarrow.parquet as pq

    table = pq.read_table(lines)
    os.makedirs(src)
    step = table.num_rows // 3 + 1
    for i in range(3):
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out, bad = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "quarantine")
    ckpt = os.path.join(scratch_dir, "ckpt")
    stream_logs.start_log_ingest(stream_logs.line_stream(spark, src, 1), out, bad, ckpt) \
        .awaitTermination(300)
    got = rowcompare.rows_of(read_batches(spark, out).collect())
    assert got == rowcompare.rows_of(log_jobs.log_ingest(spark, small_dir).collect())
    rejected = rowcompare.rows_of(read_batches(spark, bad).collect())
    assert rejected == rowcompare.rows_of(log_jobs.log_ingest_rejects(spark, small_dir).collect())
    # A restart with no new files reads nothing again.
    stream_logs.start_log_ingest(stream_logs.line_stream(spark, src, 1), out, bad, ckpt) \
        .awaitTermination(300)
    assert rowcompare.rows_of(read_batches(spark, out).collect()) == got


def test_timer_stream_equals_table(spark, small_dir, scratch_dir):
    from rillet.sources.tables import timer_cancels
    from rillet.streaming import timers as stream_timers

    src = os.path.join(scratch_dir, "in")
    wire = os.path.join(small_dir, "wire_records.parquet")
    job = stream_timers.TimerJob(os.path.join(scratch_dir, "timers"),
                                 os.path.join(scratch_dir, "state"),
                                 os.path.join(scratch_dir, "ckpt"))

    def run():
        stream = stream_topic.distinct_stream_records(tp.file_stream(spark, src, 1))
        decoded = tp.decode(stream)
        recs = decoded.filter("reason is null").select("seq", "partition", "offset",
                                                        "timestamp", "name")
        stream_timers.start(recs, lambda: timer_cancels(spark, small_dir), job).awaitTermination(300)

    split_by_seq(wire, src, parts=4, start=0, stop=2)
    run()
    split_by_seq(wire, src, parts=4, start=2, stop=4)
    run()
    got = rowcompare.rows_of(stream_timers.fired(spark, job)
                             .union(stream_timers.waiting(spark, job)).collect())
    expected = rowcompare.rows_of(topic_jobs.topic_timer_job(spark, small_dir).collect())
    assert not rowcompare.diff(got, expected), rowcompare.diff(got, expected)
    stored = rowcompare.rows_of(stream_timers.deadlines(spark, job).collect())
    snapshot = rowcompare.rows_of(topic_jobs.keyed_state_snapshot(spark, small_dir)
                                  .select("name", "deadline_ms").collect())
    assert stored == snapshot


def test_table_sql_on_stream(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    split_by_seq(os.path.join(small_dir, "wire_records.parquet"), src, parts=3)
    res = stream_topic.table_sql_stream(tp.file_stream(spark, src, 1), spark,
                                        view="records_stream")
    q = (res.writeStream.format("memory").queryName("sql_out").outputMode("append")
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = rowcompare.rows_of(spark.table("sql_out").collect())
    assert got == rowcompare.rows_of(topic_jobs.topic_table_sql_job(spark, small_dir).collect())


def _rolling_table(recs):
    """Every rolling aggregate of the table operators, one row per record."""
    from pyspark.sql import functions as F

    from rillet.operators import rolling

    return (rolling.rolling_sum(recs).select("seq", "name", "age_sum")
            .join(rolling.running_count(recs.select("seq", "name")).select("seq", "n"), "seq")
            .join(rolling.rolling_max(recs).select("seq", F.col("age").alias("max_age")), "seq")
            .join(rolling.rolling_min(recs).select("seq", F.col("age").alias("min_age")), "seq")
            .join(rolling.rolling_max_by(recs).select("seq", F.col("by_seq").alias("max_by_seq")),
                  "seq")
            .join(rolling.rolling_min_by(recs).select("seq", F.col("by_seq").alias("min_by_seq")),
                  "seq")
            .join(rolling.rolling_reduce(recs).select("seq", F.col("tag").alias("first_tag")),
                  "seq")
            .select("seq", "name", "n", "age_sum", "max_age", "min_age", "max_by_seq",
                    "min_by_seq", "first_tag"))


@pytest.mark.parametrize("tables,rows_per_block", [("sf0.001", None), ("odd", None),
                                                     ("sf0.001", 64)])
def test_scanned_rolling_stream_equals_table_across_restart(spark, scratch_dir, tables,
                                                            rows_per_block):
    from rillet.sources.tables import person_records
    from rillet.streaming import rolling as stream_rolling

    small_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    src = os.path.join(scratch_dir, "people")
    people = os.path.join(small_dir, "person_records.parquet")
    job = stream_rolling.RollingJob(output=os.path.join(scratch_dir, "out"),
                                    state=os.path.join(scratch_dir, "state"),
                                    checkpoint=os.path.join(scratch_dir, "ckpt"),
                                    rows_per_block=rows_per_block)

    def run():
        stream = spark.readStream.schema(PERSON).option("maxFilesPerTrigger", 1).parquet(src)
        stream_rolling.start(stream, job).awaitTermination(300)

    split_by_seq(people, src, parts=4, start=0, stop=2)
    run()
    split_by_seq(people, src, parts=4, start=2, stop=4)
    run()
    got = rowcompare.rows_of(read_batches(spark, job.output).collect())
    expected = rowcompare.rows_of(_rolling_table(person_records(spark, small_dir)).collect())
    assert not rowcompare.diff(got, expected), rowcompare.diff(got, expected)
