"""The people topic: subscription, redelivery removal and line decoding.

Messages carry ``name,tag,epoch_ms`` lines with no header, quoting or age.
Decoding is a pure column expression, so it runs inside whole-stage code
generation on batch and streaming inputs alike; nothing leaves the JVM.

A record is identified by ``(topic, partition, offset)``. An at-least-once
export can hold the same record twice; those copies are exact, so one of
them is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet import schemas

DEFAULT_TOPIC = "people.events"

RECORD_ID = ["topic", "partition", "offset"]

# The third field must be an optional sign followed by ASCII digits, nothing
# else; \A and \z anchor at the true ends so a trailing newline fails.
TIMESTAMP_FIELD = r"\A[+-]?[0-9]+\z"

# Reject reasons, in the order they are tested.
NULL_VALUE = "null_value"
BAD_ENCODING = "bad_encoding"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"


def of_topic(df: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Rows of one topic; the filter reaches the parquet scan."""
    return df.filter(F.col("topic") == F.lit(topic))


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one copy of each ``(topic, partition, offset)``.

    On a batch this is a hash aggregate with map-side combine; the copies are
    exact, so which one survives does not matter. On a stream use
    :func:`rillet.streaming.topic.distinct_stream_records`, which keeps
    the offset ranges already seen.
    """
    return df.dropDuplicates(RECORD_ID)


def utf8_text(value: Column) -> Column:
    """Decode UTF-8 bytes, replacing each maximal ill-formed subsequence by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _fields(text: Column) -> Column:
    return F.split(text, ",", -1)


def decode_columns(value: Column | None = None) -> dict[str, Column]:
    """Column expressions for the decoded fields and the reject reason.

    Returns ``name``, ``tag``, ``ts_ms`` and ``reason``; reason is null for
    accepted lines. Nothing is trimmed and empty fields stay empty strings;
    fields after the third are ignored.
    """
    value = F.col("value") if value is None else value
    raw = value.cast("string")
    fields = _fields(raw)
    ts_text = F.get(fields, 2)
    ts_value = ts_text.try_cast("bigint")
    reason = (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~F.is_valid_utf8(raw), F.lit(BAD_ENCODING))
        .when(F.size(fields) < 3, F.lit(MISSING_FIELD))
        .when(~ts_text.rlike(TIMESTAMP_FIELD) | ts_value.isNull(), F.lit(BAD_TIMESTAMP))
    )
    return {
        "name": F.get(fields, 0),
        "tag": F.get(fields, 1),
        "ts_ms": ts_value,
        "reason": reason,
    }


def made_up_age(seed: int = 42) -> Column:
    """A stand-in age for lines that carry none.

    It is a hash of the record's identity, so a record gets the same age on
    every run, retry and redelivery.
    """
    return F.hash(F.col("topic"), F.col("partition"), F.col("offset"), F.lit(seed))


def decode(df: DataFrame, age_seed: int = 42) -> DataFrame:
    """Add ``name, tag, ts_ms, age, reason`` to topic rows."""
    cols = decode_columns(F.col("value"))
    return df.select(
        "*",
        cols["name"].alias("name"),
        cols["tag"].alias("tag"),
        cols["ts_ms"].alias("ts_ms"),
        made_up_age(age_seed).alias("age"),
        cols["reason"].alias("reason"),
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Decoded records in the typed layout: seq, partition, offset, name, tag, ts_ms, age."""
    return decoded.filter(F.col("reason").isNull()).select(
        *[f.name for f in schemas.DECODED.fields])


def rejected(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: seq, partition, offset, value as text, reason."""
    raw = F.col("value").cast("string")
    text = F.when(F.is_valid_utf8(raw), raw)
    return decoded.filter(F.col("reason").isNotNull()).select(
        "seq", "partition", "offset", text.alias("value"), "reason")


def topic_records(wire: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Distinct records of one topic from a batch export."""
    return distinct_records(of_topic(wire, topic))


def decoded_records(wire: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Accepted, distinct records of one topic from a batch export."""
    return accepted(decode(topic_records(wire, topic)))


def value_text(df: DataFrame) -> DataFrame:
    """Each record's value as text with its position; null values are left out."""
    return df.filter(F.col("value").isNotNull()).select(
        "seq", "partition", "offset", "timestamp",
        utf8_text(F.col("value")).alias("text"))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
                 starting_offsets: str = "latest", options: dict[str, str] | None = None
                 ) -> DataFrame:
    """Subscribe to a Kafka topic; rows take the export's topic shape.

    Kafka has no ingestion sequence across partitions, so ``seq`` is the
    broker append time in microseconds; ties are broken by partition and
    offset wherever arrival order matters. Needs the Kafka connector on the
    classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.unix_micros(F.col("timestamp")).alias("seq"),
        "topic", "partition", "offset", "timestamp", "key", "value")


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Read topic-shaped parquet files as a stream (an export landing in a folder)."""
    reader = spark.readStream.schema(schemas.TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
