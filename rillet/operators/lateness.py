"""Event-time windows with allowed lateness, on tables.

The rule. Rows arrive in a total order (``seq``). For a row, ``M`` is the
highest event time among **all earlier rows of all keys**; with delay ``d``
the watermark is ``M - d - 1``. A row of the window ``[start, end)`` is

- ``on_time`` when it has no earlier row or ``M - d < end``,
- ``late_accepted`` when ``end <= M - d < end + L``,
- ``too_late`` when ``M - d >= end + L``; it is not counted and goes to the
  late-data output.

A window with counted rows fires once when the running maximum event time
minus ``d`` (the arriving row included) first reaches ``end``, with its
count so far; every late-accepted row makes it fire again at once with its
new total; windows that never fired fire at the end of input.

How it runs at scale. ``M`` is an exclusive prefix maximum over all rows,
computed by the distributed block scan of :mod:`rillet.plans.scan`. The row
that triggers a window's on-time firing is the first row (in arrival order)
whose event time is at least ``end + d``; that is a suffix minimum of
arrival positions over event-time buckets of the window size, again a
distributed scan, over a table with one row per bucket. Windows look it up
with an equi-join on the bucket. Late firing totals are a running count per
``(key, window)``, scanned the same way, so a hot key or a hot window is
never held by one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.windows import (
    HIGHEST,
    capped_minus,
    capped_plus,
    end_bucket,
    window_end,
    window_start,
)
from rillet.plans import scan
from rillet.plans.scan import Scan, materialize, prefix_scan

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"
CLASSES = [ON_TIME, LATE_ACCEPTED, TOO_LATE]

Order = Sequence[str | Column]


def with_high_water(df: DataFrame, order: Order = ("seq",), ts: str = "ts_ms",
                    out: str = "max_before_ms", bounds: tuple[int, int, int] | None = None
                    ) -> DataFrame:
    """Add ``out``: the highest ``ts`` among all strictly earlier rows (null first).

    Rows with a null ``ts`` are left out and do not count for others.
    ``bounds`` are the scan blocks on the first order column, measured when
    not given.
    """
    timed = df.filter(F.col(ts).isNotNull())
    scanned = prefix_scan(timed, [], list(order), [Scan(out, "max", F.col(ts), inclusive=False)],
                          bounds=bounds)
    return scanned.drop("_scan_block")


def watermark(df: DataFrame, delay_ms: int = 0, order: Order = ("seq",), ts: str = "ts_ms"
              ) -> DataFrame:
    """Add max_before_ms and watermark_ms = max_before_ms - delay - 1."""
    hw = with_high_water(df, order, ts)
    return hw.withColumn("watermark_ms", capped_minus(F.col("max_before_ms"), F.lit(delay_ms + 1)))


def lateness_class(m: Column, end: Column, delay: int, lateness: int) -> Column:
    """The class of a row given its ``M`` and its window's end."""
    progress = capped_minus(m, F.lit(delay))
    # No event time passes the end of the last window.
    return (F.when(m.isNull() | (progress < end) | (end == HIGHEST), F.lit(ON_TIME))
            .when(progress < capped_plus(end, lateness), F.lit(LATE_ACCEPTED))
            .otherwise(F.lit(TOO_LATE)))


def classify(df: DataFrame, size: int = 1000, delay: int = 0, lateness: int = 2000,
             order: Order = ("seq",), ts: str = "ts_ms",
             bounds: tuple[int, int, int] | None = None) -> DataFrame:
    """Rows with event time plus window_start_ms, window_end_ms, max_before_ms, class."""
    hw = with_high_water(df, order, ts, bounds=bounds)
    start = window_start(F.col(ts), size)
    end = window_end(F.col(ts), size)
    return hw.select("*", start.alias("window_start_ms"), end.alias("window_end_ms"),
                     lateness_class(F.col("max_before_ms"), end, delay, lateness).alias("class"))


def _position(order: Order) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)])


def on_time_triggers(classified: DataFrame, size: int, delay: int, order: Order,
                     ts: str = "ts_ms", rows_per_block: int | None = None,
                     extra_ends: DataFrame | None = None) -> DataFrame:
    """Per window end bucket ``k = end / size``: the first row with ``ts - d >= end``.

    Returns ``(_k, _trigger)`` where ``_trigger`` is the arrival-position
    struct of that row, or null when event time never reaches the end.
    Ends of windows with on-time rows are looked up, plus ``extra_ends``
    (a ``_k`` column), such as the open windows a stream carries in state.
    """
    reached = classified.withColumn("_reached", capped_minus(F.col(ts), F.lit(delay)))
    bucket = F.expr(f"_reached div {size} - IF(_reached % {size} < 0, 1, 0)")
    rows = reached.select(bucket.alias("_k"), _position(order).alias("_first"))
    firsts = rows.groupBy("_k").agg(F.min("_first").alias("_first"))
    ends = (classified.filter(F.col("class") == ON_TIME)
            .select(end_bucket(size).alias("_k"))
            .distinct())
    if extra_ends is not None:
        ends = ends.unionByName(extra_ends.select("_k"))
    ends = ends.select("_k", F.lit(None).cast(firsts.schema["_first"].dataType).alias("_first"))
    keyed = (firsts.unionByName(ends).groupBy("_k").agg(F.min("_first").alias("_first"))
             .withColumn("_neg_k", -F.col("_k")))
    # Blocks on -k come from the event-time range of the rows: buckets run
    # from the lowest row's to one past the highest row's.
    # The table holds at most one bucket per row plus one end per row, so the
    # block count follows from the smaller of the bucket range and 2 * rows.
    rows_per_block = rows_per_block or scan.DEFAULT_ROWS_PER_BLOCK
    span = classified.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"),
                          F.count(F.lit(1)).alias("n")).first()
    if span["lo"] is None:
        bounds = (0, 1, 1)
    else:
        k_lo = (span["lo"] - delay) // size
        k_hi = (span["hi"] - delay) // size + 1
        distinct = min(k_hi - k_lo + 1, 2 * span["n"])
        n_blocks = max(1, math.ceil(distinct / rows_per_block))
        width = max(1, math.ceil((k_hi - k_lo + 1) / n_blocks))
        bounds = (-k_hi, width, n_blocks)
    # Suffix minimum over buckets: scan buckets from the latest backwards.
    scanned = prefix_scan(keyed, [], ["_neg_k"], [Scan("_trigger", "min", F.col("_first"))],
                          rows_per_block, bounds=bounds, bounds_cover_all=extra_ends is None)
    return scanned.select("_k", "_trigger")


def firings(classified: DataFrame, key: str = "name", size: int = 1000, delay: int = 0,
            order: Order = ("seq",), ts: str = "ts_ms", trigger: str = "seq",
            bounds: tuple[int, int, int] | None = None) -> DataFrame:
    """One row per firing: key, window_start_ms, window_end_ms, n, trigger_seq.

    ``trigger`` names the order column reported as the trigger; null marks
    the firing at end of input. The classified rows feed three branches, so
    they are materialized once (see :func:`rillet.plans.scan.materialize`).
    """
    classified = materialize(classified)
    counted = classified.filter(F.col("class") != TOO_LATE)
    on_time = (counted.filter(F.col("class") == ON_TIME)
               .groupBy(key, "window_start_ms", "window_end_ms")
               .agg(F.count(F.lit(1)).alias("n"))
               .withColumn("_k", end_bucket(size)))
    triggers = on_time_triggers(classified, size, delay, order, ts)
    trig_idx = [i for i, c in enumerate(order) if c == trigger]
    trig_field = f"_o{trig_idx[0] if trig_idx else 0}"
    first_firings = on_time.join(triggers, "_k", "left").select(
        key, "window_start_ms", "window_end_ms", "n",
        F.col(f"_trigger.{trig_field}").cast("bigint").alias("trigger_seq"))

    # A late row fires with its window's on-time rows plus the late rows up
    # to it; on-time rows all arrive before any late row of their window.
    # Only the late rows are scanned, and the on-time counts joined on.
    late = counted.filter(F.col("class") == LATE_ACCEPTED)
    ranked = prefix_scan(late, [key, "window_start_ms"], list(order),
                         [Scan("_rank", "count", F.lit(1))], bounds=bounds)
    on_time_n = on_time.select(F.struct(key).alias("_wk"), "window_start_ms",
                               F.col("n").alias("_on_time"))
    late_firings = (ranked.withColumn("_wk", F.struct(key))
                    .join(on_time_n, ["_wk", "window_start_ms"], "left")
                    .select(key, "window_start_ms", "window_end_ms",
                            (F.coalesce(F.col("_on_time"), F.lit(0)) + F.col("_rank"))
                            .cast("bigint").alias("n"),
                            F.col(trigger).cast("bigint").alias("trigger_seq")))
    return first_firings.unionByName(late_firings)


def allowed_lateness(df: DataFrame, key: str = "name", size: int = 1000, delay: int = 0,
                     lateness: int = 2000, order: Order = ("seq",), ts: str = "ts_ms",
                     bounds: tuple[int, int, int] | None = None) -> DataFrame:
    """Every firing of every window under allowed lateness."""
    if bounds is None:
        first = order[0]
        axis = F.col(first) if isinstance(first, str) else first
        bounds = scan.block_width(df.select(axis.alias("_axis")), "_axis",
                                  scan.DEFAULT_ROWS_PER_BLOCK)
    classified = classify(df, size, delay, lateness, order, ts, bounds=bounds)
    return firings(classified, key, size, delay, order, ts, bounds=bounds)


def late_rows(classified: DataFrame) -> DataFrame:
    """The rows diverted to the late-data output."""
    return classified.filter(F.col("class") == TOO_LATE)


def reconcile(classified: DataFrame, key: str = "name") -> DataFrame:
    """Per window: accepted rows (the last firing's count), too-late rows, and both."""
    late = (F.col("class") == TOO_LATE).cast("bigint")
    return (classified.groupBy(key, "window_start_ms", "window_end_ms")
            .agg(F.sum(1 - late).alias("n_accepted"), F.sum(late).alias("n_too_late"),
                 F.count(F.lit(1)).alias("n_total")))


def accepted_counts(classified: DataFrame, key: str = "name") -> DataFrame:
    """Final count of counted rows per key and window (the last firing's n)."""
    return (classified.filter(F.col("class") != TOO_LATE)
            .groupBy(key, "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("n")))


def window_result_table(classified: DataFrame, key: str = "name") -> DataFrame:
    """The table that merging every firing by (key, window) leaves behind.

    Each firing replaces the window's row, so the final n is the last
    firing's count and ``firings`` counts the replacements: one on-time
    firing when the window had on-time rows, plus one per late-accepted row.
    """
    cls = F.col("class")
    return (classified.filter(cls != TOO_LATE)
            .groupBy(key, "window_start_ms", "window_end_ms")
            .agg(F.count(F.lit(1)).alias("n"),
                 (F.max((cls == ON_TIME).cast("bigint"))
                  + F.sum((cls == LATE_ACCEPTED).cast("bigint"))).alias("firings")))


def profile(classified: DataFrame, key: str = "name") -> DataFrame:
    """Per key: rows on time, late but accepted, and too late."""
    cls = F.col("class")
    return classified.groupBy(key).agg(
        *[F.sum((cls == c).cast("bigint")).alias(f"n_{c}") for c in CLASSES])


def class_counts(classified: DataFrame, spark_classes: Sequence[str] = CLASSES) -> DataFrame:
    """One row per class with its row count, zero included."""
    cls = F.col("class")
    totals = classified.agg(*[F.sum((cls == c).cast("bigint")).alias(c) for c in spark_classes])
    stack = ", ".join(f"'{c}', coalesce(`{c}`, 0L)" for c in spark_classes)
    return totals.select(F.expr(f"stack({len(spark_classes)}, {stack}) as (class, n)"))


DEFAULT_SWEEP = (0, 1000, 2000, 10_000, 60_000, 3_600_000)


def sweep(df: DataFrame, lateness_list: Sequence[int] = DEFAULT_SWEEP, size: int = 1000,
          delay: int = 0, order: Order = ("seq",), ts: str = "ts_ms") -> DataFrame:
    """Class counts for each allowed lateness, from one scan and one aggregate.

    ``M`` does not depend on the lateness, so it is computed once; each row's
    overshoot ``M - d - end`` then decides its class for every setting.
    """
    hw = with_high_water(df, order, ts)
    end = window_end(F.col(ts), size)
    over = hw.select(capped_minus(capped_minus(F.col("max_before_ms"), F.lit(delay)), end)
                     .alias("_over"))
    on_time = F.col("_over").isNull() | (F.col("_over") < 0)
    aggs = [F.sum(on_time.cast("bigint")).alias("on")]
    for i, lat in enumerate(lateness_list):
        aggs.append(F.sum(((~on_time) & (F.col("_over") < lat)).cast("bigint")).alias(f"a{i}"))
        aggs.append(F.sum(((~on_time) & (F.col("_over") >= lat)).cast("bigint")).alias(f"t{i}"))
    totals = over.agg(*aggs)
    parts = []
    for i, lat in enumerate(lateness_list):
        for cls, col in ((ON_TIME, "on"), (LATE_ACCEPTED, f"a{i}"), (TOO_LATE, f"t{i}")):
            parts.append(f"{int(lat)}L, '{cls}', coalesce(`{col}`, 0L)")
    expr = f"stack({len(parts)}, {', '.join(parts)}) as (lateness_ms, class, n)"
    return totals.select(F.expr(expr))
