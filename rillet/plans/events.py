"""Batch jobs over the generic event table, through the person-shaped view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import lateness, rolling, windows
from rillet.sources import events as ev
from rillet.sources.tables import events

DAY_MS = ev.DAY_MS
TWO_DAYS_MS = 2 * DAY_MS
SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.as_records(events(spark, data_dir))


def daily_user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user event counts in one-day event-time windows."""
    return windows.tumbling_count(event_records(spark, data_dir), size=DAY_MS)


def _disordered_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = ev.disorder(event_records(spark, data_dir))
    return lateness.classify(recs, size=DAY_MS, delay=0, lateness=TWO_DAYS_MS,
                             order=ev.ARRIVAL_ORDER)


def events_late_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many disordered events are on time, late but accepted, or too late."""
    return lateness.class_counts(_disordered_classes(spark, data_dir))


def events_accepted_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-user daily counts of the disordered events that are counted."""
    return lateness.accepted_counts(_disordered_classes(spark, data_dir))


def events_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each user's events with a 30-minute inactivity gap."""
    evs = events(spark, data_dir).filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timed = evs.select("user_id", "ts", "value",
                       F.timestamp_diff("MICROSECOND", epoch, F.col("ts")).alias("_us"))
    labelled = windows.sessions(timed, SESSION_GAP_MICROS, "user_id", "_us")
    return (labelled.groupBy("user_id", "session_start")
            .agg(F.min("ts").alias("session_start_ts"), F.max("ts").alias("_last"),
                 F.count(F.lit(1)).alias("n"), F.sum("value").alias("value_sum"))
            .select("user_id", F.col("session_start_ts").alias("session_start"),
                    (F.col("_last") + F.expr("INTERVAL 30 MINUTES")).alias("session_end"),
                    "n", "value_sum"))


def events_rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with its user's highest-value event so far (earliest on ties)."""
    recs = event_records(spark, data_dir)
    order = ["event_id", "ts", "event_type", "value", "props"]
    res = rolling.rolling_extreme_by(recs, key="name", value="age", order=order,
                                     payload=("event_id", "age", "ts"), highest=True)
    return res.select("event_id", "name", F.col("chosen.event_id").alias("by_event_id"),
                      F.col("chosen.age").alias("by_age"), F.col("chosen.ts").alias("by_ts"))
