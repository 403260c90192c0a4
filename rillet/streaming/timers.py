"""Keyed processing-time timers on a stream.

Each record sets a timer for its name at its broker time plus the delay. A
timer waits, as state, until the highest broker time seen reaches it, and
fires unless a cancel request that covers it has arrived by then. The requests
are read anew in every micro-batch, so one that arrives while a timer waits
still stops it, also after a restart.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.timers import key_state, timers_set, uncancelled
from rillet.sinks.batches import BATCH_COLUMN, batch_ids, read_batches, write_batch
from rillet.streaming.state import AFTER_ALL, StateTable

TIMERS = "name string, fire_ms bigint, registrations bigint, status string"
KEY_STATE = "name string, n bigint, first_seq bigint, last_seq bigint, deadline_ms bigint"
# The clock row keeps the highest broker time seen in ``fire_ms``.
FIRED, WAITING, CLOCK = "fired", "waiting", "clock"


@dataclass
class TimerJob:
    """Folders and settings of one timer stream."""

    timers: str
    key_state: str
    checkpoint: str
    delay_ms: int = 1000


def store_key_state(batch: DataFrame, batch_id: int, table: StateTable, delay_ms: int) -> None:
    """Bring each name's count, first and last seq and latest deadline up to date."""
    now = key_state(batch, delay_ms)
    before = table.rows(batch.sparkSession, before=batch_id)
    deadline = F.when(before["last_seq"] > now["last_seq"], before["deadline_ms"]) \
        .otherwise(now["deadline_ms"])
    changed = now.join(before, now["name"].eqNullSafe(before["name"]), "left").select(
        now["name"], (now["n"] + F.coalesce(before["n"], F.lit(0))).alias("n"),
        F.least(now["first_seq"], before["first_seq"]).alias("first_seq"),
        F.greatest(now["last_seq"], before["last_seq"]).alias("last_seq"),
        deadline.alias("deadline_ms"))
    table.upsert(changed, batch_id)


def _last_timers(spark: SparkSession, job: TimerJob, before: int = AFTER_ALL) -> DataFrame:
    """What the last micro-batch before ``before`` wrote."""
    earlier = [v for v in batch_ids(spark, job.timers) if v < before]
    if not earlier:
        return spark.createDataFrame([], TIMERS)
    return (read_batches(spark, job.timers, schema=TIMERS, keep_batch=True)
            .where(F.col(BATCH_COLUMN) == earlier[-1]).drop(BATCH_COLUMN))


def process_batch(batch: DataFrame, batch_id: int, cancels: DataFrame, job: TimerJob) -> None:
    """Set this micro-batch's timers, drop cancelled ones and fire those that are due."""
    spark = batch.sparkSession
    last = _last_timers(spark, job, batch_id)
    clock = last.where(F.col("status") == CLOCK).agg(F.max("fire_ms")).first()[0]
    timers = (last.where(F.col("status") == WAITING).drop("status")
              .unionByName(timers_set(batch, job.delay_ms))
              .groupBy("name", "fire_ms").agg(F.sum("registrations").alias("registrations"))
              .persist())
    try:
        low, high = timers.agg(F.min("fire_ms"), F.max("fire_ms")).first()
        if high is not None:
            clock = max(high - job.delay_ms, high - job.delay_ms if clock is None else clock)
            # Requests before the first timer was set cannot concern any.
            cancels = cancels.where(F.col("cancel_ts") >= F.timestamp_millis(F.lit(low - job.delay_ms)))
        status = F.when(F.col("fire_ms") <= F.lit(clock), FIRED).otherwise(WAITING)
        kept = uncancelled(timers, cancels, job.delay_ms).withColumn("status", status)
        write_batch(kept.unionByName(spark.createDataFrame([(None, clock, 0, CLOCK)], TIMERS)),
                    job.timers, batch_id)
    finally:
        timers.unpersist()


def start(records: DataFrame, cancels: Callable[[], DataFrame], job: TimerJob,
          trigger: dict | None = None) -> StreamingQuery:
    """Run the timers over a stream of decoded records with their broker time.

    ``cancels()`` reads the cancel requests received so far (``name,
    cancel_ts``); it is called once in each micro-batch.
    """
    state = StateTable(job.key_state, KEY_STATE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            process_batch(batch, batch_id, cancels(), job)
            store_key_state(batch, batch_id, state, job.delay_ms)
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", job.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def fired(spark: SparkSession, job: TimerJob, at_end: DataFrame | None = None) -> DataFrame:
    """Every timer that fired, and those of ``at_end``; registrations that came after a firing are added to it."""
    timers = read_batches(spark, job.timers, schema=TIMERS).where(F.col("status") == FIRED).drop("status")
    if at_end is not None:
        timers = timers.unionByName(at_end)
    if len(batch_ids(spark, job.timers)) == 1:
        # One micro-batch writes each timer once, as fired or as waiting.
        return timers
    return timers.groupBy("name", "fire_ms").agg(F.sum("registrations").alias("registrations"))


def waiting(spark: SparkSession, job: TimerJob) -> DataFrame:
    """Timers that are not due yet."""
    return _last_timers(spark, job).where(F.col("status") == WAITING).drop("status")


def deadlines(spark: SparkSession, job: TimerJob) -> DataFrame:
    """Each name's stored deadline: that of its latest record so far."""
    return StateTable(job.key_state, KEY_STATE).rows(spark).select("name", "deadline_ms")
