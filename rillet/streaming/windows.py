"""Window counts with allowed lateness as a restartable stream.

Spark's own event-time watermark has a single threshold, advances only
between micro-batches and drops late rows without a trace, so it cannot
express accepted-late firings and a late-data output. This job classifies
rows itself inside ``foreachBatch`` with the rule of
:mod:`rillet.operators.lateness` and carries two pieces of state from one
micro-batch to the next:

- the high-water mark ``M`` (highest event time seen so far), and
- the open windows: per key and window, the rows counted so far and whether
  the window has fired.

Both are tables versioned by batch id under ``state_dir``: batch ``b``
reads the latest version before ``b`` and writes version ``b``, so a
retried batch recomputes and replaces its own version. Versions older than
the one a batch read are never read again, so a running stream deletes
those it wrote itself (a restarted stream leaves the earlier run's versions
in place). A window is evicted
once ``M - d >= end + L``, when no row can be counted for it any more, so
the state stays bounded by the windows still within reach of late rows.

Within a micro-batch the same distributed scans as the table form compute
each row's ``M``, the first row that passes a window's end, and running
counts per window. Outputs, written per batch idempotently: every firing
(``name, window_start_ms, window_end_ms, n, trigger_seq``) and the diverted
late rows. :func:`flush` emits the final firings of windows that never fired.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators import lateness as lt
from rillet.operators.windows import LOWEST
from rillet.plans.scan import Scan, prefix_scan
from rillet.sinks.batches import (
    BATCH_COLUMN,
    batch_ids,
    drop_batches,
    read_batches,
    write_batch,
)
from rillet.streaming.state import StateTable

WINDOW_KEY = ["name", "window_start_ms", "window_end_ms"]


@dataclass
class WindowJob:
    """Settings and folders of one windowed-count stream."""

    firings: str
    late: str
    state_dir: str
    checkpoint: str
    size: int = 1000
    delay: int = 0
    lateness: int = 2000
    order: Sequence[str] = ("seq", "partition", "offset")

    @property
    def high_water_path(self) -> str:
        return os.path.join(self.state_dir, "high_water")

    @property
    def windows_path(self) -> str:
        return os.path.join(self.state_dir, "windows")

    def results(self) -> StateTable:
        """The current result of every window that has fired."""
        return StateTable(os.path.join(self.state_dir, "results"), RESULT, key=WINDOW_KEY)

    @property
    def classified_path(self) -> str:
        return os.path.join(self.state_dir, "classified")


def _previous_version(spark: SparkSession, job: WindowJob, batch_id: int):
    """(version, M) of the latest state before ``batch_id``, or (None, None)."""
    earlier = [v for v in batch_ids(spark, job.high_water_path) if v < batch_id]
    if not earlier:
        return None, None
    row = (read_batches(spark, job.high_water_path, schema="high_water bigint", keep_batch=True)
           .filter(F.col(BATCH_COLUMN) == earlier[-1]).first())
    return earlier[-1], row["high_water"]


WINDOW_STATE = "name string, window_start_ms bigint, window_end_ms bigint, n bigint, fired boolean"
RESULT = "name string, window_start_ms bigint, window_end_ms bigint, n bigint, firings bigint"
FIRING = "name string, window_start_ms bigint, window_end_ms bigint, n bigint, trigger_seq bigint"


def _open_windows(spark: SparkSession, job: WindowJob, version) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], WINDOW_STATE)
    # An empty version has no files, so the schema is given, not inferred.
    return (read_batches(spark, job.windows_path, schema=WINDOW_STATE, keep_batch=True)
            .filter(F.col(BATCH_COLUMN) == version).drop(BATCH_COLUMN))


def _with_window_columns(left: DataFrame, right: DataFrame, columns: list[str],
                         how: str = "left") -> DataFrame:
    """Join ``columns`` of ``right`` onto ``left`` by window, a null name matching a null."""
    on = [left[c].eqNullSafe(right[c]) for c in WINDOW_KEY]
    return left.join(right, on, how).select(left["*"], *[right[c] for c in columns])


def _written_once(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """``df`` as read back from ``path``, for several uses within one micro-batch."""
    write_batch(df, path, batch_id)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return (read_batches(df.sparkSession, path, schema=schema, keep_batch=True)
            .filter(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN))


def merge_results(firings: DataFrame, batch_id: int, results: StateTable) -> None:
    """Let each firing of a micro-batch replace its window's row; ``firings`` counts them.

    The latest firing of a window has the highest count, since counts only grow.
    """
    now = firings.groupBy(*WINDOW_KEY).agg(F.max("n").alias("n"), F.count("*").alias("firings"))
    before = results.rows(firings.sparkSession, before=batch_id).withColumnRenamed("firings", "_before")
    results.upsert(_with_window_columns(now, before, ["_before"]).select(
        *WINDOW_KEY, "n", (F.col("firings") + F.coalesce("_before", F.lit(0))).alias("firings")), batch_id)


def process_batch(batch: DataFrame, batch_id: int, job: WindowJob, results: StateTable):
    """Classify one micro-batch, emit its firings and late rows, advance state.

    Returns the state version the batch read (None for the first batch).
    """
    spark = batch.sparkSession
    version, m_prev = _previous_version(spark, job, batch_id)
    state = _open_windows(spark, job, version)
    rows = batch.filter(F.col("ts_ms").isNotNull())

    hw = prefix_scan(rows, [], list(job.order),
                     [Scan("_m_batch", "max", F.col("ts_ms"), inclusive=False)])
    m = F.greatest(F.lit(m_prev).cast("bigint"), F.col("_m_batch"))
    start = lt.window_start(F.col("ts_ms"), job.size)
    end = lt.window_end(F.col("ts_ms"), job.size)
    classified = _written_once(hw.select(
        *[F.col(c) for c in rows.columns], m.alias("max_before_ms"),
        start.alias("window_start_ms"), end.alias("window_end_ms"),
        lt.lateness_class(m, end, job.delay, job.lateness).alias("class")),
        job.classified_path, batch_id)

    counted = classified.filter(F.col("class") != lt.TOO_LATE)
    batch_counts = counted.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("n_batch"),
        F.sum((F.col("class") == lt.ON_TIME).cast("bigint")).alias("n_on_time"),
        F.sum((F.col("class") == lt.LATE_ACCEPTED).cast("bigint")).alias("n_late"))
    # Null-safe window key: a null name is a key of its own.
    on = [state[c].eqNullSafe(batch_counts[c]) for c in WINDOW_KEY]
    merged = (state.join(batch_counts, on, "full_outer")
              .select(*[F.coalesce(state[c], batch_counts[c]).alias(c) for c in WINDOW_KEY],
                      "n", "fired", "n_batch", "n_on_time", "n_late")
              .select(*WINDOW_KEY, F.coalesce("n", F.lit(0)).alias("n_prev"),
                      F.coalesce("fired", F.lit(False)).alias("fired_prev"),
                      F.coalesce("n_batch", F.lit(0)).alias("n_batch"),
                      F.coalesce("n_on_time", F.lit(0)).alias("n_on_time"),
                      F.coalesce("n_late", F.lit(0)).alias("n_late")))

    # On-time firings: unfired windows whose end the batch's event time passes.
    candidates = (merged.filter(~F.col("fired_prev")
                                & ((F.col("n_prev") + F.col("n_on_time")) > 0))
                  .withColumn("_k", lt.end_bucket(job.size)))
    triggers = lt.on_time_triggers(classified, job.size, job.delay, list(job.order),
                                   extra_ends=candidates)
    on_time = (candidates.join(triggers, "_k", "left")
               .select(*WINDOW_KEY, (F.col("n_prev") + F.col("n_on_time")).alias("n"),
                       F.col("_trigger._o0").cast("bigint").alias("trigger_seq")))
    fired_now = on_time.filter(F.col("trigger_seq").isNotNull())

    # Late firings: running count per window on top of the stored count.
    running = prefix_scan(counted, ["name", "window_start_ms"], list(job.order),
                          [Scan("_n", "count", F.lit(1))])
    late_firings = (_with_window_columns(running.filter(F.col("class") == lt.LATE_ACCEPTED),
                                         merged, ["n_prev"])
                    .select(*WINDOW_KEY, (F.col("n_prev") + F.col("_n")).cast("bigint").alias("n"),
                            F.col("seq").cast("bigint").alias("trigger_seq")))
    merge_results(_written_once(fired_now.unionByName(late_firings), job.firings, batch_id), batch_id, results)
    write_batch(lt.late_rows(classified), job.late, batch_id)

    # Next state: counts and fired flags; evict windows no late row can reach.
    m_new = classified.agg(F.max("ts_ms")).first()[0]
    seen = [v for v in (m_prev, m_new) if v is not None]
    m_next = max(seen) if seen else None
    fired_keys = fired_now.select(*WINDOW_KEY, F.lit(True).alias("_fired_now"))
    next_state = (_with_window_columns(merged, fired_keys, ["_fired_now"])
                  .select(*WINDOW_KEY, (F.col("n_prev") + F.col("n_batch")).alias("n"),
                          (F.col("fired_prev") | F.col("_fired_now").isNotNull()
                           | (F.col("n_late") > 0)).alias("fired")))
    if m_next is not None:
        reach = F.lit(max(m_next - job.delay, LOWEST)) < lt.capped_plus(F.col("window_end_ms"), job.lateness)
        next_state = next_state.filter(reach | ~F.col("fired"))
    write_batch(next_state, job.windows_path, batch_id)
    write_batch(spark.createDataFrame([(m_next,)], "high_water bigint"), job.high_water_path,
                batch_id)
    drop_batches(spark, job.classified_path, [batch_id])
    return version


def start(records: DataFrame, job: WindowJob, trigger: dict | None = None) -> StreamingQuery:
    """Run the windowed count over a stream of decoded records."""
    results = job.results()
    written: list[int] = []  # state versions this run wrote, oldest first

    def handle(batch: DataFrame, batch_id: int) -> None:
        read = process_batch(batch, batch_id, job, results)
        stale = [v for v in written if read is not None and v < read]
        if stale:
            drop_batches(batch.sparkSession, job.windows_path, stale)
            drop_batches(batch.sparkSession, job.high_water_path, stale)
            written[:] = [v for v in written if v not in stale]
        if batch_id not in written:
            written.append(batch_id)

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", job.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def flush(spark: SparkSession, job: WindowJob) -> DataFrame:
    """Final firings (trigger_seq null) of windows that never fired, at end of input."""
    version, _ = _previous_version(spark, job, 1 << 62)
    state = _open_windows(spark, job, version)
    return state.filter(~F.col("fired") & (F.col("n") > 0)).select(
        *WINDOW_KEY, "n", F.lit(None).cast("bigint").alias("trigger_seq"))


def all_firings(spark: SparkSession, job: WindowJob) -> DataFrame:
    """Every firing written so far plus the end-of-input flush."""
    return read_batches(spark, job.firings, schema=FIRING).unionByName(flush(spark, job))


def current_results(spark: SparkSession, job: WindowJob) -> DataFrame:
    """The result table: each window's latest count, and how many times it has fired.

    Windows that never fired follow as they would fire at the end of the input.
    """
    last = flush(spark, job).select(*WINDOW_KEY, "n", F.lit(1).cast("bigint").alias("firings"))
    return job.results().rows(spark).select(*last.columns).unionByName(last)
