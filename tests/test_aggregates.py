"""Aggregates written by a caller, names in several spellings, and messages traced to templates."""

import random
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import pytest
import rowcompare

from rillet.operators import aggregates, logs, names
from rillet.plans import records, reference_sql, topic
from rillet.sources.tables import person_records

RECORD = "seq long, name string, age int, ts_ms long, tag string"


class AgeSpan(aggregates.WindowAggregate):
    """Lowest and highest age; a window of null ages has neither."""

    columns = ("age",)
    schema = "low int, high int"

    def create(self):
        return []

    def add(self, state, row):
        return self.merge(state, [row["age"]] * 2 if row["age"] is not None else [])

    def merge(self, state, other):
        both = state + other
        return [min(both), max(both)] if both else []

    def result(self, state):
        return tuple(state) or (None, None)


def test_a_callers_aggregate_works_in_windows(spark, small_dir):
    found = records.daily_top_tag_job(spark, small_dir, AgeSpan())
    assert found.columns == ["name", "window_start_ms", "window_end_ms", "low", "high"]
    ages = defaultdict(list)
    for r in person_records(spark, small_dir).where("ts_ms IS NOT NULL").collect():
        ages[r.name, r.ts_ms // 86_400_000 * 86_400_000].append(r.age)
    expected = {k: (min(filter(None.__ne__, v), default=None), max(filter(None.__ne__, v), default=None))
                for k, v in ages.items()}
    assert {(r.name, r.window_start_ms): (r.low, r.high) for r in found.collect()} == expected


def test_partial_states_of_a_busy_window_are_merged(spark, small_dir, monkeypatch):
    """Tasks hand on their states after every batch, so each window has many partial ones."""
    monkeypatch.setattr(aggregates, "ROWS_HELD", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = rowcompare.rows_of(records.daily_top_tag_job(spark, small_dir).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    _, expected = rowcompare.duckdb_rows(reference_sql.load("daily_top_tag_job"), small_dir)
    assert not rowcompare.diff(got, expected), rowcompare.diff(got, expected)


def test_most_used_value_of_odd_windows(spark):
    # Made-up people; null and empty tags, a tie, a null name and a time before 1970.
    rows = [(1, "Ann", 1, 5, "v2"), (2, "Ann", 1, 6, "v1"), (3, "Ann", 1, 7, None), (4, None, 1, 5, None),
            (5, None, 1, -1, ""), (6, "Ann", 1, None, "v9")]
    day = 86_400_000
    found = aggregates.window_aggregate(spark.createDataFrame(rows, RECORD), aggregates.MostUsed(), size=day)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("Ann", 0, day, 3, "v1", 1), (None, 0, day, 1, None, 0), (None, -day, 0, 1, "", 1)], key=str)
    assert aggregates.window_aggregate(spark.createDataFrame([], RECORD), aggregates.MostUsed()).count() == 0


def test_names_alike_share_a_main_name(spark):
    # Made-up names that differ in case, white space or Unicode form.
    typed = ["Straße", "STRASSE", "strasse", "Jos\u00e9", "Jose\u0301", "Jose", "Ann  Lee", " ann\u3000lee ", "Ben", "Ben",
             "", "\t", None, "x\x1cy", "x y"]
    table = spark.createDataFrame([(n,) for n in typed], "name string")
    heard = spark.createDataFrame([("strasse",), ("Ben",)], "name string")
    found = names.name_variants(("topic", heard), ("person", table))
    assert found.columns == ["name", "main_name", "n_topic", "n_person"]
    assert sorted(map(tuple, found.collect())) == sorted([
        ("Straße", "strasse", 0, 1), ("STRASSE", "strasse", 0, 1), ("strasse", "strasse", 1, 1),
        ("Jos\u00e9", "Jose\u0301", 0, 1), ("Jose\u0301", "Jose\u0301", 0, 1), ("Ann  Lee", " ann\u3000lee ", 0, 1),
        (" ann\u3000lee ", " ann\u3000lee ", 0, 1), ("", "", 0, 1), ("\t", "", 0, 1)])


def test_name_variants_equal_a_comparison_of_all_names(spark, data_dir):
    heard = Counter(r.name for r in topic.records(spark, data_dir).collect())
    typed = Counter(r.name for r in person_records(spark, data_dir).collect() if r.name is not None)

    def form(name):
        plain = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
        return " ".join(w for w in re.split("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]", plain) if w)

    alike = defaultdict(list)
    for name in heard | typed:
        alike[form(name)].append(name)
    expected = [(n, min(group, key=lambda x: (-heard[x] - typed[x], x)), heard[n], typed[n])
                for group in alike.values() if len(group) > 1 for n in group]
    assert sorted(map(tuple, topic.name_variants_job(spark, data_dir).collect())) == sorted(expected)


def test_messages_go_to_the_closest_template(spark):
    # Made-up templates and messages, among them signs that patterns give a meaning.
    templates = ["", "{}", "{} ab {}", "a{}a", "aa{}", "100% _of_ {}", "100%{}", "{{}}", "x\\{}", "{}b{}b{}", "done", "{}{}é"]
    rng = random.Random(3)
    texts = [*templates, "a", "aa", "aaa", "bb", "b", "100% _of_ 7", "100% xofx 7", "{7}", "{}", "x\\", "x\\\ny", "done", "é",
             "DONE", *("".join(rng.choice("ab 1%{}é") for _ in range(rng.randrange(9))) for _ in range(300))]
    at = datetime(2026, 1, 1)
    lines = spark.createDataFrame([("INFO", at, t) for t in texts], "level string, ts timestamp_ntz, msg string")
    for known in (templates, templates[2:], []):
        table = spark.createDataFrame([(t,) for t in [*known, *known, None]], "template string")
        expected = Counter()
        for text in texts:
            fitting = [t for t in known if re.fullmatch(".*".join(map(re.escape, t.split("{}"))), text, re.S)]
            expected[min(fitting, key=lambda t: (-len(t.replace("{}", "")), t), default=None)] += 1
        found = logs.message_templates(lines, table).collect()
        assert {r.template: r.n for r in found} == expected and len(found) == len(expected)
        assert {(r.level, r.first_ts, r.last_ts) for r in found} == {("INFO", at, at)}


@pytest.mark.parametrize("key", ["age", "seq"])
def test_window_aggregates_take_keys_of_any_type(spark, small_dir, key):
    found = aggregates.window_aggregate(person_records(spark, small_dir), aggregates.MostUsed(), key, 1000)
    counted = person_records(spark, small_dir).where("ts_ms IS NOT NULL").count()
    assert found.schema[key].dataType == person_records(spark, small_dir).schema[key].dataType
    assert sum(r.n for r in found.collect()) == counted
