"""Batch jobs over the people topic export.

Records are the topic's distinct ``(topic, partition, offset)`` rows whose
line decodes; arrival order is ``seq`` with ties broken by partition and
offset. The streaming forms of these jobs are in :mod:`rillet.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet import schemas
from rillet.operators import history, lateness, names, rolling, timers, transforms, windows
from rillet.operators.windows import capped_minus
from rillet.plans import scan
from rillet.sinks.folders import fresh_folder
from rillet.sources import topic as tp
from rillet.sources.tables import person_records, table_stream, timer_cancels, wire_records
from rillet.streaming import requests, runs, sessions
from rillet.streaming.timers import TimerJob
from rillet.streaming.topic import distinct_stream_records

ARRIVAL = ("seq", "partition", "offset")


def seq_bounds(spark: SparkSession, data_dir: str) -> tuple[int, int, int]:
    """Scan blocks on seq, measured on the export's seq column alone.

    Reading one column of the raw export is far cheaper than measuring the
    decoded, de-duplicated records, and gives the same blocks up to the few
    rejected or repeated rows.
    """
    return scan.block_width(wire_records(spark, data_dir).select("seq"), "seq",
                            scan.DEFAULT_ROWS_PER_BLOCK)


def records(spark: SparkSession, data_dir: str, topic: str = tp.DEFAULT_TOPIC) -> DataFrame:
    """Accepted, distinct records: seq, partition, offset, name, tag, ts_ms, age."""
    return tp.decoded_records(wire_records(spark, data_dir), topic)


def source_stream(spark: SparkSession, data_dir: str, topic: str = tp.DEFAULT_TOPIC
                  ) -> DataFrame:
    """Each distinct record's value as text with its position (batch form)."""
    return tp.value_text(tp.topic_records(wire_records(spark, data_dir), topic))


def decode_rejects(spark: SparkSession, data_dir: str, topic: str = tp.DEFAULT_TOPIC
                   ) -> DataFrame:
    """Lines that cannot be decoded, with the first reason that applies."""
    return tp.rejected(tp.decode(tp.topic_records(wire_records(spark, data_dir), topic)))


def topic_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted records the ingest stream stores (batch form)."""
    return records(spark, data_dir)


def topic_running_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, the number of records of its name so far in arrival order."""
    recs = records(spark, data_dir).select("seq", "partition", "offset", "name")
    return rolling.running_count(recs, order=ARRIVAL, bounds=seq_bounds(spark, data_dir))


def stateful_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the restartable running count writes across all its runs."""
    return topic_running_count_job(spark, data_dir)


def topic_table_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose tag, as a whole number, exceeds 2, selected with SQL."""
    return transforms.numeric_tag_above_two(spark, records(spark, data_dir))


def keyed_deadline(spark: SparkSession, data_dir: str, delay_ms: int = 1000) -> DataFrame:
    """Per record: the watermark it sees and the deadline it stores for its name."""
    hw = lateness.with_high_water(timed_records(spark, data_dir), ARRIVAL,
                                  bounds=seq_bounds(spark, data_dir))
    return hw.select("seq", "partition", "offset", "name",
                     capped_minus(F.col("max_before_ms"), F.lit(delay_ms + 1)).alias("watermark_ms"),
                     (timers.arrival_ms() + F.lit(delay_ms)).alias("deadline_ms"))


def timed_records(spark: SparkSession, data_dir: str, topic: str = tp.DEFAULT_TOPIC
                  ) -> DataFrame:
    """Accepted, distinct records with their broker timestamp."""
    decoded = tp.decode(tp.topic_records(wire_records(spark, data_dir), topic))
    return decoded.filter(F.col("reason").isNull()).select(
        "seq", "partition", "offset", "timestamp", "name", "tag", "ts_ms", "age")


def keyed_state_snapshot(spark: SparkSession, data_dir: str, delay_ms: int = 1000
                         ) -> DataFrame:
    """Each name's final keyed state: n, first and last seq, stored deadline."""
    return timers.key_state(timed_records(spark, data_dir), delay_ms)


def topic_timer_job(spark: SparkSession, data_dir: str, delay_ms: int = 1000) -> DataFrame:
    """The timers that fire after cancellation requests are honoured."""
    return timers.fired_timers(timed_records(spark, data_dir), timer_cancels(spark, data_dir),
                               delay_ms)


def _classified(spark: SparkSession, data_dir: str,
                bounds: tuple[int, int, int] | None = None) -> DataFrame:
    recs = records(spark, data_dir).select("seq", "partition", "offset", "name", "tag", "ts_ms")
    return lateness.classify(recs, size=1000, delay=0, lateness=2000, order=ARRIVAL,
                             bounds=bounds or seq_bounds(spark, data_dir))


def topic_window_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firing of the per-name 1 s window counts with 2 s allowed lateness."""
    bounds = seq_bounds(spark, data_dir)
    return lateness.firings(_classified(spark, data_dir, bounds), size=1000, delay=0,
                            order=ARRIVAL, bounds=bounds)


def topic_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records diverted to the late-data output."""
    return lateness.late_rows(_classified(spark, data_dir)).select(
        "seq", "partition", "offset", "name", "tag", "ts_ms", "max_before_ms")


def window_result_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window result table after merging every firing by key."""
    return lateness.window_result_table(_classified(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition: rows exported, distinct records, redelivered
    copies, and offsets missing between the lowest and highest seen.

    One grouped pass with map-side combine; distinct offsets are counted
    exactly.
    """
    wire = wire_records(spark, data_dir).select("topic", "partition", "offset")
    per_offset = wire.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("c"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("c") - F.count(F.lit(1))).alias("redelivered"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"))


LAG_ACCURACY = 10_000


def event_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name: how far event time trails arrival (broker time), in ms.

    records, records arriving before their event time (negative lag), the
    approximate median and 99th percentile of the lag, and the exact
    maximum. Percentiles come from a mergeable sketch (relative rank error
    about 1 / LAG_ACCURACY), so a hot name costs no more memory than a cold
    one. This is the input for choosing a watermark delay and an allowed
    lateness.
    """
    recs = timed_records(spark, data_dir)
    lag = capped_minus(timers.arrival_ms(), F.col("ts_ms")).alias("lag_ms")
    lagged = recs.select("name", lag)
    return lagged.groupBy("name").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("lag_ms") < 0).cast("bigint")).alias("ahead"),
        F.percentile_approx("lag_ms", 0.5, LAG_ACCURACY).alias("lag_p50_ms"),
        F.percentile_approx("lag_ms", 0.99, LAG_ACCURACY).alias("lag_p99_ms"),
        F.max("lag_ms").alias("lag_max_ms"))


def topic_age_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with the age its name had at event time, according to the typed records."""
    ages = person_records(spark, data_dir).where("age IS NOT NULL")
    found = history.latest_before(records(spark, data_dir).drop("age", "tag"), ages, ["age"])
    return found.select("seq", "partition", "offset", "name", "ts_ms", F.col("fact_age").alias("age"),
                        F.col("fact_seq").alias("age_seq"))


def topic_hot_names_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest names of every hour of event time."""
    return windows.top_keys(records(spark, data_dir), k)


def keyed_state_snapshot_stream(spark: SparkSession, data_dir: str, batches: int = 4, delay_ms: int = 1000
                                ) -> DataFrame:
    """The state table as it stands after each of ``batches`` equal micro-batches (batch form).

    Records, rejects included, are dealt to micro-batches in arrival order. Each
    name's state of one micro-batch is worked out once and merged into the later ones.
    """
    decoded = tp.decode(tp.topic_records(wire_records(spark, data_dir))).select(
        *ARRIVAL, timers.arrival_ms().alias("arrival_ms"), "name", "reason")
    total = tp.of_topic(wire_records(spark, data_dir)).select(*tp.RECORD_ID).distinct().count()
    placed = scan.prefix_scan(decoded, [], list(ARRIVAL), [scan.Scan("place", "count", F.lit(1))],
                              bounds=seq_bounds(spark, data_dir))
    batch = F.expr(f"CAST({batches} * (place - 1) div {max(total, 1)} AS INT)")
    position = F.struct(*ARRIVAL, "arrival_ms")
    own = placed.where("reason IS NULL").groupBy("name", batch.alias("batch")).agg(
        F.count("*").alias("n"), F.min(position).alias("first"), F.max(position).alias("last"))
    return (own.select("name", F.explode(F.sequence("batch", F.lit(batches - 1))).alias("batch"), "n", "first", "last")
            .groupBy("batch", "name").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
            .select("batch", "name", "n", F.col("first.seq").alias("first_seq"), F.col("last.seq").alias("last_seq"),
                    (F.col("last.arrival_ms") + delay_ms).alias("deadline_ms")))


def topic_timer_job_stream(spark: SparkSession, data_dir: str, delay_ms: int = 1000) -> DataFrame:
    """The timers that fire while records and cancel requests arrive as two streams.

    Reads both tables as streams until they end, in a new folder of the job.
    """
    folder = fresh_folder(spark, "timers")
    job = TimerJob(f"{folder}/timers", f"{folder}/state", f"{folder}/checkpoint", delay_ms)
    cancels = table_stream(spark, data_dir, "timer_cancels", schemas.TIMER_CANCEL)
    requests.start(_record_stream(spark, data_dir, "name", "timestamp"), cancels, job).awaitTermination()
    return requests.all_fired(spark, job)


def _record_stream(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``columns`` of the topic's accepted, distinct records as a stream.

    Copies are exact, so lines are decoded first and only ``columns`` are moved to tell copies apart.
    """
    decoded = tp.decode(tp.of_topic(table_stream(spark, data_dir, "wire_records", schemas.TOPIC)))
    needed = dict.fromkeys([*tp.RECORD_ID, *columns])
    return distinct_stream_records(decoded.where("reason IS NULL").select(*needed))


def topic_sessions_job(spark: SparkSession, data_dir: str, gap_ms: int = 60_000) -> DataFrame:
    """Each name's sessions of activity, kept by a stream that reads the topic until it ends."""
    folder = fresh_folder(spark, "sessions")
    job = sessions.SessionJob(f"{folder}/sessions", f"{folder}/checkpoint", gap_ms)
    sessions.start(_record_stream(spark, data_dir, "name", "ts_ms", "seq"), job).awaitTermination()
    return sessions.sessions(spark, job)


def topic_full_runs_job(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Every full run of ``size`` records of a name, written by a stream that reads the topic until it ends."""
    folder = fresh_folder(spark, "runs")
    job = runs.RunJob(f"{folder}/runs", f"{folder}/state", f"{folder}/checkpoint", size)
    runs.start(_record_stream(spark, data_dir, *ARRIVAL, "name", "ts_ms"), job).awaitTermination()
    return runs.full_runs(spark, job)


def name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the topic and the typed records that differ only in case, white space or Unicode form."""
    return names.name_variants(("topic", records(spark, data_dir)), ("person", person_records(spark, data_dir)))
