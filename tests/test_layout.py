"""Placement checks for the layout operators."""

import os

from pyspark.sql import functions as F
from rillet.plans import records
from rillet.sources.tables import person_records


def placed(df):
    """part column versus the partition each row really sits in."""
    return df.select("*", F.spark_partition_id().alias("_pid"))


def test_gather_reads_a_table_where_it_lies(spark, data_dir):
    df = records.gather(spark, data_dir)
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    rows = placed(df).select("seq", "part", "_pid").collect()
    assert {(r["part"], r["_pid"]) for r in rows} == {(0, 0)}
    assert len(rows) == person_records(spark, data_dir).count()
