"""Typed readers, the topic round trip and the decoder's laws."""

import os

import pytest
import rowcompare
from pyspark.sql import functions as F

from rillet.plans import records as record_jobs
from rillet.plans import topic as topic_jobs
from rillet.sinks.outputs import write_topic_export
from rillet.sources import tables
from rillet.sources import topic as tp


def test_missing_column_fails(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "person_records.parquet")
    tables.person_records(spark, small_dir).drop("tag").write.parquet(path)
    with pytest.raises(tables.MissingColumnError):
        tables.person_records(spark, scratch_dir)


def test_declared_types_and_rows_unchanged(spark, data_dir):
    df = record_jobs.source_records(spark, data_dir)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("seq", "bigint"), ("name", "string"), ("age", "int"), ("ts_ms", "bigint"),
        ("tag", "string")]
    assert df.count() == spark.read.parquet(
        os.path.join(data_dir, "person_records.parquet")).count()


def test_records_to_topic_round_trip(spark, data_dir, scratch_dir):
    messages = record_jobs.records_to_topic_job(spark, data_dir)
    out = os.path.join(scratch_dir, "export")
    export = messages.select(
        F.col("seq"), "topic", F.lit(0).alias("partition"), F.col("seq").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), "key", "value")
    write_topic_export(export, out)
    decoded = tp.accepted(tp.decode(spark.read.parquet(out)))
    recs = record_jobs.source_records(spark, data_dir).filter(
        F.col("name").isNotNull() & F.col("tag").isNotNull() & F.col("ts_ms").isNotNull()
        & ~F.col("name").contains(",") & ~F.col("tag").contains(","))
    got = rowcompare.rows_of(decoded.join(recs.select("seq"), "seq")
                             .select("seq", "name", "tag", "ts_ms").collect())
    expected = rowcompare.rows_of(recs.select("seq", "name", "tag", "ts_ms").collect())
    assert got == expected


def test_rejects_plus_records_are_all_distinct_records(spark, data_dir):
    distinct = tp.topic_records(tables.wire_records(spark, data_dir)).count()
    accepted = topic_jobs.topic_ingest_job(spark, data_dir).count()
    rejected = topic_jobs.decode_rejects(spark, data_dir).count()
    assert accepted + rejected == distinct


def test_age_is_stable_across_runs(spark, data_dir):
    first = {(r["partition"], r["offset"]): r["age"]
             for r in topic_jobs.topic_ingest_job(spark, data_dir).collect()}
    again = {(r["partition"], r["offset"]): r["age"]
             for r in topic_jobs.topic_ingest_job(spark, data_dir).collect()}
    assert first == again
