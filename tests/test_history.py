"""Value histories, as-of lookups, rankings and log assembly with small blocks and odd rows."""

import os

import pytest
import rowcompare
from pyspark.sql import functions as F

from rillet.operators import history, logs, windows
from rillet.plans import records, reference_sql, topic

RECORD = "seq long, name string, age int, ts_ms long, tag string"


def test_late_rows_take_their_place_in_a_history(spark):
    # Made-up people; the last row arrives late and splits the run of v1.
    rows = [(1, "Ann", 1, 10, "v1"), (2, "Ann", 1, 30, "v1"), (3, "Ann", 1, 40, ""), (4, "Ben", 1, 5, "v1"),
            (5, None, 1, 1, "v9"), (6, "Ben", 1, None, "v9"), (7, "Ben", 1, 6, None), (8, "Ann", 1, 30, "v2"),
            (9, "Ann", 1, 20, "v2")]
    found = history.value_history(spark.createDataFrame(rows, RECORD)).collect()
    assert sorted(map(tuple, found)) == [
        ("Ann", 0, "v1", 10, 20, 1), ("Ann", 1, "v2", 20, 30, 1), ("Ann", 2, "v1", 30, 30, 1),
        ("Ann", 3, "v2", 30, 40, 1), ("Ann", 4, "", 40, None, 1), ("Ben", 0, "v1", 5, None, 1)]


def test_latest_fact_at_or_before_a_time(spark):
    facts = spark.createDataFrame([(1, "Ann", 20, 10, None), (2, "Ann", 21, 10, None), (3, "Ann", 30, 20, None),
                                   (4, None, 99, 0, None), (5, "Ann", 99, None, None)], RECORD)
    asked = spark.createDataFrame([("Ann", 9, "x"), ("Ann", 10, "x"), ("Ann", 19, "x"), ("Ann", 20, "x"), ("Ann", 20, "x"),
                                   ("ann", 50, "x"), (None, 50, "x")], "name string, ts_ms long, seq string")
    found = history.latest_before(asked, facts, ["age"])
    assert found.columns == ["name", "ts_ms", "seq", "fact_age", "fact_seq"]
    assert sorted(map(str, (tuple(r) for r in found.drop("seq").collect()))) == sorted(map(str, [
        ("Ann", 9, None, None), ("Ann", 10, 21, 2), ("Ann", 19, 21, 2), ("Ann", 20, 30, 3), ("Ann", 20, 30, 3),
        ("ann", 50, None, None), (None, 50, None, None)]))


def test_busiest_names_break_ties_by_bytes(spark):
    rows = [(i, n, 1, 5, "") for i, n in enumerate(["b", "b", "é", "z", "Z", "", ""])]
    table = spark.createDataFrame(rows, RECORD)
    found = windows.top_keys(table, 4).orderBy("rank").collect()
    assert [(r.rank, r.name, r.n, r.n_window) for r in found] == [(1, "", 2, 7), (2, "b", 2, 7), (3, "Z", 1, 7), (4, "z", 1, 7)]
    with pytest.raises(ValueError):
        windows.top_keys(table, 0)


def test_names_are_ranked_in_part_before_they_meet(spark, small_dir):
    plan = topic.topic_hot_names_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_lines_of_no_event_go_to_the_quarantine(spark, small_dir, scratch_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "log_lines.parquet"))
    # Made up: two lines before the first event of a file.
    lines = lines.select("line_id", "file", "value").union(spark.createDataFrame(
        [(-3, "logs/a", "\tat x"), (-2, "logs/a", ""), (-1, "logs/a", "[INFO ] 2026-02-30 00:00:00.000")], lines.schema))
    events, quarantine = (os.path.join(scratch_dir, x) for x in ("events", "quarantine"))
    logs.store_events(lines, events, quarantine)
    stored, orphans = spark.read.parquet(events), spark.read.parquet(quarantine)
    assert stored.agg(F.sum("n_lines")).first()[0] + orphans.count() == lines.count()
    assert {(r.line_id, r.value) for r in orphans.where("file = 'logs/a'").collect()} == {(-3, "\tat x"), (-2, "")}
    assert stored.where("line_id = -1").select("level", "ts", "n_lines").first()[:] == ("INFO", None, 1)
