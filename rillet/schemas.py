"""Declared schemas of the record, topic, log and cancel tables."""

from pyspark.sql import types as T

PERSON = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("tag", T.StringType()),
])

PERSON_FIELDS = ["name", "age", "ts_ms", "tag"]

RECORD_STRUCT = T.StructType([f for f in PERSON.fields if f.name != "seq"])

# The shape of a message-queue export (and of a Kafka source's rows).
TOPIC = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

DECODED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("age", T.IntegerType()),
])

LOG_EVENT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("level", T.StringType()),
    T.StructField("logger", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("thread", T.StringType()),
    T.StructField("template", T.StringType()),
    T.StructField("args", T.ArrayType(T.StringType())),
])

LOG_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("value", T.StringType()),
])

LOG_TABLE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("logger", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("thread", T.StringType()),
    T.StructField("msg", T.StringType()),
])

TIMER_CANCEL = T.StructType([
    T.StructField("cancel_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("cancel_ts", T.TimestampType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])
