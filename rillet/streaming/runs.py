"""Full runs of a name's records in arrival order, written once each is complete.

The state holds each name's count and what its unfinished run has so far. A run is
put together from partial results, so a busy name is spread over tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.plans.scan import Scan
from rillet.sinks.batches import read_batches, write_batch
from rillet.streaming.rolling import continued
from rillet.streaming.state import StateTable

PLACE = ["seq", "partition", "offset"]
PARTS = ["first_seq", "last_seq", "min_ts_ms", "max_ts_ms"]
SUMMARY = ", ".join(f"{c} bigint" for c in PARTS)
RUN = f"name string, run_index bigint, {SUMMARY}"
UNFINISHED = f"name string, n bigint, {SUMMARY}"


@dataclass
class RunJob:
    """Folders and run length of one stream."""

    runs: str
    state: str
    checkpoint: str
    size: int = 3


def process_batch(batch: DataFrame, batch_id: int, state: StateTable, job: RunJob) -> None:
    """Write the runs that this micro-batch completes, and keep the unfinished ones of its names."""
    before = state.rows(batch.sparkSession, before=batch_id)
    counted, _ = continued(batch, before.select("name", "n"), [Scan("n", "count", F.lit(1))], PLACE)
    now = counted.groupBy("name", F.expr(f"(n - 1) div {job.size}").alias("run_index")).agg(
        F.count("*").alias("held"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min("ts_ms").alias("min_ts_ms"), F.max("ts_ms").alias("max_ts_ms"))
    names = batch.select("name").distinct()
    touched = before.join(names, before["name"].eqNullSafe(names["name"]), "left_semi")
    earlier = touched.where(F.col("n") % job.size > 0).select(
        "name", F.expr(f"n div {job.size}").alias("run_index"), (F.col("n") % job.size).alias("held"), *PARTS)
    runs = now.unionByName(earlier).groupBy("name", "run_index").agg(
        F.sum("held").alias("held"), F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
        F.min("min_ts_ms").alias("min_ts_ms"), F.max("max_ts_ms").alias("max_ts_ms")).persist()
    # Only a name's last run can be unfinished, so the highest value is that run's own.
    rest = [F.max(F.when(F.col("held") < job.size, F.col(c))).alias(c) for c in PARTS]
    try:
        write_batch(runs.where(F.col("held") == job.size).drop("held"), job.runs, batch_id)
        state.upsert(runs.groupBy("name").agg(F.max(F.expr(f"run_index * {job.size} + held")).alias("n"), *rest), batch_id)
    finally:
        runs.unpersist()


def start(records: DataFrame, job: RunJob, trigger: dict | None = None) -> StreamingQuery:
    """Summarise full runs of a stream of decoded records."""
    if job.size < 1:
        raise ValueError("size must be positive")
    state = StateTable(job.state, UNFINISHED)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            process_batch(batch, batch_id, state, job)
        finally:
            batch.unpersist()

    writer = records.select(*PLACE, "name", "ts_ms").writeStream.foreachBatch(handle)
    return writer.option("checkpointLocation", job.checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def full_runs(spark: SparkSession, job: RunJob) -> DataFrame:
    """All full runs so far: their sequence numbers and range of event time."""
    return read_batches(spark, job.runs, schema=RUN)
