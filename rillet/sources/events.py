"""Person-shaped view of a generic event table.

``events(event_id, ts, user_id, event_type, value, props)`` becomes records
keyed by ``name = 'u' + user_id`` with event time in epoch milliseconds, so
every keyed operator runs on it unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MS = 86_400_000

# Event type to tag, so records from events carry the record's tag field.
EVENT_TYPE_TAGS = {"click": "v1", "view": "v2", "signup": "v3", "purchase": "v4"}
OTHER_TAG = "v5"


def epoch_ms_ntz(ts: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to a zone-less timestamp, floored.

    Works on the wall-clock value, so the session time zone plays no part.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, ts)
    return F.floor(micros / F.lit(1000)).cast("bigint")


def as_records(events: DataFrame) -> DataFrame:
    """Events as records: seq, name, age, ts_ms, tag, plus the source columns.

    ``age`` is the value floored to an integer. The source columns stay so
    callers can break arrival-order ties on them.
    """
    tag = F.lit(OTHER_TAG)
    for event_type, value in reversed(list(EVENT_TYPE_TAGS.items())):
        tag = F.when(F.col("event_type") == event_type, F.lit(value)).otherwise(tag)
    return events.select(
        F.col("event_id").alias("seq"),
        F.concat(F.lit("u"), F.col("user_id").cast("string")).alias("name"),
        F.floor(F.col("value")).cast("int").alias("age"),
        epoch_ms_ntz(F.col("ts")).cast("bigint").alias("ts_ms"),
        tag.alias("tag"),
        "event_id", "ts", "user_id", "event_type", "value", "props",
    )


def disorder(records: DataFrame, every: int = 7, spread: int = 5,
             step_ms: int = DAY_MS) -> DataFrame:
    """Move some events back in event time to exercise late-data handling.

    Rows with ``seq % every == 0`` lose ``(seq % spread) * step_ms``; ``%``
    keeps the sign of seq.
    """
    seq = F.col("seq")
    shift = F.when(seq % every == 0, (seq % spread) * F.lit(step_ms)).otherwise(F.lit(0))
    return records.withColumn("ts_ms", (F.col("ts_ms") - shift).cast("bigint"))


# Arrival order for events: event_id, then the remaining columns break ties.
ARRIVAL_ORDER = ["seq", "ts_ms", "name", "event_type", "value", "props"]
