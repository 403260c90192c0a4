"""Keyed timers fed by two streams: records set them, requests cancel them.

Both streams run on one processing-time clock, but neither waits for the other, so
a request may be read long before or after the records that it concerns:

- a timer waits until both streams have reached its due time; only then is no
  request for it outstanding;
- a request is kept until the record stream has passed it; only then can no timer
  turn up that was pending when the request arrived.

So the fired timers don't depend on where either stream is cut into micro-batches.
Waiting timers, kept requests and both clocks are written by every micro-batch and
read by the next, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.timers import BUCKET, arrival_ms, due_bucket, uncancelled
from rillet.sinks.batches import write_batch
from rillet.streaming.timers import FIRED, TIMERS, WAITING, TimerJob, _last_timers, fired, waiting

REQUEST, RECORD_CLOCK, REQUEST_CLOCK = "request", "record clock", "request clock"


def process_batch(batch: DataFrame, batch_id: int, job: TimerJob) -> None:
    """Bring timers, requests and clocks up to date with new rows (``name, fire_ms, status``)."""
    spark = batch.sparkSession
    new = batch.withColumn("registrations", F.lit(1).cast("bigint"))
    # Placed as requests meet them, so that adding up and cancelling need not move them again.
    placed = (_last_timers(spark, job, batch_id).where(F.col("status") != FIRED).unionByName(new)
              .withColumn(BUCKET, due_bucket(F.col("fire_ms"), job.delay_ms)).repartition("name", BUCKET))
    rows = placed.groupBy("name", BUCKET, "fire_ms", "status").agg(F.sum("registrations").alias("registrations")).persist()
    try:
        latest = dict(rows.groupBy("status").agg(F.max("fire_ms")).collect())

        def clock(stored: str, seen: str, delay: int) -> int | None:
            times = [latest.get(stored), latest[seen] - delay if latest.get(seen) is not None else None]
            return max((t for t in times if t is not None), default=None)

        records, requests = clock(RECORD_CLOCK, WAITING, job.delay_ms), clock(REQUEST_CLOCK, REQUEST, 0)
        asked = rows.where(F.col("status") == REQUEST)
        timers = uncancelled(rows.where(F.col("status") == WAITING),
                             asked.select("name", F.timestamp_millis("fire_ms").alias("cancel_ts")), job.delay_ms)
        both = None if records is None or requests is None else min(records, requests)
        due = F.coalesce(F.col("fire_ms") <= F.lit(both).cast("bigint"), F.lit(False))
        kept = asked if records is None else asked.where(F.col("fire_ms") >= records)
        clocks = spark.createDataFrame([(None, t, 0, name) for name, t in (
            (RECORD_CLOCK, records), (REQUEST_CLOCK, requests)) if t is not None], TIMERS)
        write_batch(timers.withColumn("status", F.when(due, FIRED).otherwise(WAITING))
                    .unionByName(kept.drop(BUCKET)).unionByName(clocks), job.timers, batch_id)
    finally:
        rows.unpersist()


def start(records: DataFrame, requests: DataFrame, job: TimerJob, trigger: dict | None = None) -> StreamingQuery:
    """Run timers over a stream of records (``name, timestamp``) and one of requests (``name, cancel_ts``)."""
    both = records.select("name", (arrival_ms() + job.delay_ms).alias("fire_ms"), F.lit(WAITING).alias("status")) \
        .union(requests.select("name", arrival_ms("cancel_ts"), F.lit(REQUEST)))
    writer = both.writeStream.foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, job))
    return writer.option("checkpointLocation", job.checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def all_fired(spark: SparkSession, job: TimerJob) -> DataFrame:
    """Every timer that fires if neither stream goes on: those that fired, then the waiting ones."""
    return fired(spark, job, at_end=waiting(spark, job))
