"""Readers that enforce a declared schema.

A table is read column by column into the declared types. A missing column
is an error rather than a column of nulls, so a wrong path or an old export
fails at planning time instead of producing silent nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet import schemas


class MissingColumnError(ValueError):
    """A table lacks a column of its declared schema."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"missing columns {missing}; found {sorted(present)}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if present[f.name] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` of a folder as a stream, whether it is one file or a folder of files.

    Spark takes a plain path for a folder, but finds either by a pattern.
    """
    return spark.readStream.schema(schema).parquet(table_path(data_dir, f"[{name[0]}]{name[1:]}"))


def person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed person records: seq, name, age, ts_ms, tag."""
    return read_table(spark, table_path(data_dir, "person_records"), schemas.PERSON)


def wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic export: seq, topic, partition, offset, timestamp, key, value."""
    return read_table(spark, table_path(data_dir, "wire_records"), schemas.TOPIC)


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logging calls before layout."""
    return read_table(spark, table_path(data_dir, "log_events"), schemas.LOG_EVENT)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of rolled log files."""
    return read_table(spark, table_path(data_dir, "log_lines"), schemas.LOG_LINE)


def timer_cancels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to cancel a name's pending timers."""
    return read_table(spark, table_path(data_dir, "timer_cancels"), schemas.TIMER_CANCEL)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic event table: event_id, ts, user_id, event_type, value, props."""
    return read_table(spark, table_path(data_dir, "events"), schemas.EVENTS)
