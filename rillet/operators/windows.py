"""Event-time windows on tables: tumbling, per-window folds, count and
session windows, and windows across all keys.

Windows are epoch-aligned and half-open, ``[start, start + size)`` with
``start = size * floor(ts / size)`` in epoch milliseconds. Rows with a null
event time are left out. Grouped aggregates use map-side combine, so a hot
key costs no more than a cold one; only :func:`window_rows` buffers a
window's rows, because that is what it is asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.shipping import by_value
from rillet.plans.scan import HIGHEST, Scan, block_width, prefix_scan

LOWEST = -HIGHEST - 1


def capped_minus(a: Column, b: Column) -> Column:
    """``a - b``, held at the 64-bit limit it would pass; null if either is."""
    return F.coalesce(F.try_subtract(a, b), F.when(a > b, F.lit(HIGHEST)).when(a < b, F.lit(LOWEST)))


def capped_plus(a: Column, n: int) -> Column:
    """``a + n`` for ``n`` of at least 0, held at the highest 64-bit number."""
    return F.coalesce(F.try_add(a, F.lit(n).cast("bigint")), F.when(a > 0, F.lit(HIGHEST)))


def window_start(ts: Column, size: int) -> Column:
    """Start of the tumbling window holding ``ts`` (floor, also for negatives).

    The first window starts at the lowest 64-bit number.
    """
    return capped_minus(ts, F.pmod(ts, F.lit(size))).cast("bigint")


def window_end(ts: Column, size: int) -> Column:
    """End of the window holding ``ts``; the last window ends at the highest 64-bit number."""
    return F.coalesce(
        F.try_add(ts, (F.lit(size) - F.pmod(ts, F.lit(size))).cast("bigint")),
        F.when(ts > 0, F.lit(HIGHEST))).cast("bigint")


def end_bucket(size: int, end: str = "window_end_ms") -> Column:
    """Number of the first window that starts at ``end`` or later."""
    return F.expr(f"{end} div {size} + IF({end} % {size} > 0, 1, 0)")


def with_window(df: DataFrame, size: int = 1000, ts: str = "ts_ms") -> DataFrame:
    """Rows with event time, plus window_start_ms and window_end_ms."""
    return df.filter(F.col(ts).isNotNull()).select(
        "*", window_start(F.col(ts), size).alias("window_start_ms"),
        window_end(F.col(ts), size).alias("window_end_ms"))


def tumbling_count(df: DataFrame, key: str = "name", size: int = 1000,
                   ts: str = "ts_ms") -> DataFrame:
    """name, window_start_ms, window_end_ms, n per key and window."""
    return (with_window(df, size, ts)
            .groupBy(key, "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("n")))


def top_keys(df: DataFrame, k: int = 10, key: str = "name", size: int = 3_600_000,
             ts: str = "ts_ms") -> DataFrame:
    """The ``k`` keys with most rows in each window, ties in ascending order of their bytes.

    Returns window_start_ms, rank (from 1), the key, its rows ``n`` and the
    window's rows of all keys, ``n_window``. Tasks keep only their own first
    ``k`` keys of a window before keys meet in one task.
    """
    if k < 1:
        raise ValueError("k must be positive")
    counts = tumbling_count(df, key, size, ts).select("window_start_ms", key, "n")
    totals = counts.groupBy("window_start_ms").agg(F.sum("n").alias("n_window"))
    order = Window.partitionBy("window_start_ms").orderBy(F.desc("n"), key)
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(totals, "window_start_ms").select("window_start_ms", "rank", key, "n", "n_window")


def window_reduce(df: DataFrame, key: str = "name", size: int = 1000, ts: str = "ts_ms",
                  seq: str = "seq", with_count: bool = False) -> DataFrame:
    """Fold each window in arrival order: the first-arrived age, and the
    latest-arrived timestamp and tag."""
    first = F.min(F.struct(F.col(seq).alias("s"), F.col("age").alias("age")))
    last = F.max(F.struct(F.col(seq).alias("s"), F.col(ts).alias("ts"), F.col("tag").alias("tag")))
    aggs = [first.alias("_first"), last.alias("_last")]
    if with_count:
        aggs.insert(0, F.count(F.lit(1)).alias("n"))
    res = with_window(df, size, ts).groupBy(key, "window_start_ms", "window_end_ms").agg(*aggs)
    return res.select(key, "window_start_ms", "window_end_ms", *(["n"] if with_count else []),
                      F.col("_first.age").alias("age"), F.col("_last.ts").alias(ts),
                      F.col("_last.tag").alias("tag"))


def tumbling_count_watermarked(df: DataFrame, key: str = "name", size_ms: int = 1000,
                               delay: str = "2 seconds", ts: str = "ts_ms") -> DataFrame:
    """Per-key window counts under the engine's own event-time watermark.

    The fast path for streams: Spark's ``withWatermark`` keeps only windows
    within ``delay`` of the highest event time seen in earlier micro-batches
    and drops rows behind it; in append mode each window is emitted once,
    when the watermark passes its end. On a table (one batch) nothing is
    behind the watermark and the result equals :func:`tumbling_count`.
    """
    timed = df.filter(F.col(ts).isNotNull()).withColumn("_event_time",
                                                        F.timestamp_millis(F.col(ts)))
    counted = (timed.withWatermark("_event_time", delay)
               .groupBy(key, F.window("_event_time", f"{size_ms} milliseconds").alias("_w"))
               .agg(F.count(F.lit(1)).alias("n")))
    return counted.select(key, F.unix_millis(F.col("_w.start")).alias("window_start_ms"),
                          F.unix_millis(F.col("_w.end")).alias("window_end_ms"), "n")


def window_rows(df: DataFrame, key: str = "name", size: int = 1000, ts: str = "ts_ms",
                seq: str = "seq") -> DataFrame:
    """Each window's row count and its seq values in ascending order."""
    return (with_window(df, size, ts)
            .groupBy(key, "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(seq)).alias("seqs")))


def window_apply(df: DataFrame, fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
                 schema: T.StructType | str, key: str = "name", size: int = 1000,
                 ts: str = "ts_ms") -> DataFrame:
    """Hand each key's whole window to ``fn(group_key, rows)`` at once.

    ``group_key`` is ``(key, window_start_ms, window_end_ms)``. A window's
    rows must fit one task's memory; prefer an aggregate where one serves.
    """
    by_value(fn)
    return (with_window(df, size, ts)
            .groupBy(key, "window_start_ms", "window_end_ms")
            .applyInPandas(fn, schema))


def list_and_count(group_key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The window function of :func:`window_rows`, in pandas form."""
    name, start, end = group_key
    seqs = sorted(int(s) for s in rows["seq"])
    return pd.DataFrame({"name": [name], "window_start_ms": [start], "window_end_ms": [end],
                         "n": [len(seqs)], "seqs": [seqs]})


LIST_AND_COUNT_SCHEMA = ("name string, window_start_ms bigint, window_end_ms bigint, n bigint, "
                         "seqs array<bigint>")


def window_all(df: DataFrame, size: int = 1000, ts: str = "ts_ms", key: str = "name"
               ) -> DataFrame:
    """Per window across all keys: n rows and the number of distinct non-null names."""
    return (with_window(df, size, ts)
            .groupBy("window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.col(key)).alias("names")))


def count_window(df: DataFrame, size: int = 3, key: str = "name", order: str = "seq",
                 value: str = "age") -> DataFrame:
    """Aggregate each full run of ``size`` consecutive rows of a key.

    Positions come from a distributed per-key prefix count; the runs are
    then ordinary groups. An incomplete last run gives nothing.
    """
    counted = prefix_scan(df, [key], [order], [Scan("_pos", "count", F.lit(1))])
    runs = counted.select(key, order, value,
                          F.floor((F.col("_pos") - 1) / F.lit(size)).cast("bigint")
                          .alias("run_index"))
    agg = runs.groupBy(key, "run_index").agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("first_seq"),
        F.max(order).alias("last_seq"), F.sum(F.col(value).cast("bigint")).alias("age_sum"))
    return agg.filter(F.col("_n") == size).drop("_n")


def sessions(df: DataFrame, gap: int, key: str | Sequence[str] = "name", ts: str = "ts_ms"
             ) -> DataFrame:
    """Label each row with the start of its session.

    A row joins the current session when it is at most ``gap`` after the
    key's previous row in event-time order (exactly ``gap`` joins). Two
    distributed prefix scans over event time, so a hot key never sits in
    one task: the previous timestamp is the running maximum of earlier rows,
    and the session start is the running maximum of session-opening
    timestamps. Adds ``session_start``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    timed = df.filter(F.col(ts).isNotNull())
    bounds = block_width(timed.select(F.col(ts).alias("_axis")), "_axis")
    prev = prefix_scan(timed, keys, [ts], [Scan("_prev", "max", F.col(ts), inclusive=False)],
                       bounds=bounds)
    apart = capped_minus(F.col(ts), F.col("_prev")) > F.lit(gap)
    opens = F.when(F.col("_prev").isNull() | apart, F.col(ts))
    flagged = prev.select(*[F.col(f"`{c}`") for c in timed.columns], opens.alias("_open"))
    started = prefix_scan(flagged, keys, [ts], [Scan("session_start", "max", F.col("_open"))],
                          bounds=bounds)
    return started.drop("_open")


def session_window(df: DataFrame, gap_ms: int = 60_000, key: str = "name", ts: str = "ts_ms"
                   ) -> DataFrame:
    """name, session_start_ms, session_end_ms (last ts + gap), n per session."""
    labelled = sessions(df.select(key, ts), gap_ms, key, ts)
    return (labelled.groupBy(key, F.col("session_start").alias("session_start_ms"))
            .agg(capped_plus(F.max(ts), gap_ms).alias("session_end_ms"),
                 F.count(F.lit(1)).alias("n")))
