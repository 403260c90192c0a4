"""Keyed processing-time deadlines and timers, on tables.

Each record arriving at processing time ``p`` (its broker timestamp in
whole milliseconds) sets a timer for its key at ``p + delay``; timers of
one key at the same time are one timer. A cancel request for the key at
time ``c`` removes the timers due in ``(c, c + delay]``. What remains fires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "_bucket"


def arrival_ms(col: str = "timestamp"):
    """Processing time in whole epoch milliseconds (fraction dropped)."""
    return F.unix_millis(F.col(col))


def deadlines(records: DataFrame, delay_ms: int = 1000, key: str = "name") -> DataFrame:
    """Records plus ``deadline_ms``, the timer each one sets for its key."""
    return records.select("*", (arrival_ms() + F.lit(delay_ms)).alias("deadline_ms"))


def timers_set(records: DataFrame, delay_ms: int = 1000, key: str = "name") -> DataFrame:
    """name, fire_ms and the number of records that set this timer."""
    return (deadlines(records, delay_ms, key)
            .groupBy(key, F.col("deadline_ms").alias("fire_ms"))
            .agg(F.count(F.lit(1)).alias("registrations")))


def fired_timers(records: DataFrame, cancels: DataFrame, delay_ms: int = 1000,
                 key: str = "name") -> DataFrame:
    """name, fire_ms, registrations for every timer that is not cancelled."""
    return uncancelled(timers_set(records, delay_ms, key), cancels, delay_ms, key)


def due_bucket(ms: Column, delay_ms: int) -> Column:
    """Number of the span of ``delay_ms`` that holds a time."""
    return F.floor(ms / F.lit(delay_ms))


def uncancelled(timers: DataFrame, cancels: DataFrame, delay_ms: int = 1000,
                key: str = "name") -> DataFrame:
    """The timers that no cancel request covers.

    A cancel at ``c`` can only hit timers due in ``(c, c + delay]``, so both
    sides are bucketed by ``floor(t / delay)`` and joined on (key, bucket);
    each cancel covers its own bucket and the next. A hot key is thereby
    spread over its time buckets instead of meeting in one task. Timers that
    come with their :data:`BUCKET`, placed by key and bucket, are not moved.
    """
    if BUCKET not in timers.columns:
        timers = timers.withColumn(BUCKET, due_bucket(F.col("fire_ms"), delay_ms))
    c_ms = arrival_ms("cancel_ts")
    cancel_rows = cancels.select(F.col(key).alias("_ckey"), c_ms.alias("_c"))
    cancel_buckets = cancel_rows.select(
        "_ckey", "_c",
        F.explode(F.array(due_bucket(F.col("_c"), delay_ms), due_bucket(F.col("_c"), delay_ms) + 1)).alias(BUCKET))
    cond = ((timers[key] == cancel_buckets["_ckey"])
            & (timers[BUCKET] == cancel_buckets[BUCKET])
            & (cancel_buckets["_c"] >= timers["fire_ms"] - F.lit(delay_ms))
            & (cancel_buckets["_c"] < timers["fire_ms"]))
    return timers.join(cancel_buckets, cond, "left_anti").select(key, "fire_ms", "registrations")


def key_state(records: DataFrame, delay_ms: int = 1000, key: str = "name",
              order: tuple[str, ...] = ("seq", "partition", "offset")) -> DataFrame:
    """Final keyed state per name: n, first_seq, last_seq and the stored deadline.

    One grouped aggregate (map-side combined): the earliest and latest
    records in arrival order are a min and a max over position structs.
    """
    pos = F.struct(*[F.col(c) for c in order], arrival_ms().alias("_p"))
    return records.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(pos).alias("_first"),
        F.max(pos).alias("_last"),
    ).select(key, "n", F.col(f"_first.{order[0]}").alias("first_seq"),
             F.col(f"_last.{order[0]}").alias("last_seq"),
             (F.col("_last._p") + F.lit(delay_ms)).alias("deadline_ms"))
