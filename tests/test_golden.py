"""Golden cases on small hand-made inputs."""

from pyspark.sql import functions as F

from rillet.functions.logs import event_line
from rillet.operators import lateness, rolling, routing, transforms, windows
from rillet.plans.records import records_transform_lines
from rillet.sources import topic as tp

SCHEMA = "seq bigint, name string, age int, ts_ms bigint, tag string"

PEOPLE = [(1, "Åsa", 31, 1000, "v1"), (2, "周颖", 23, 2000, "v3"), (3, "Omar", 24, 3000, "v21"),
          (4, "noor", 35, 4000, "v1"), (5, "noor", 41, 5000, "v2"), (6, "teo", 17, 6000, "v12"),
          (7, "teo", 9, 7000, "v4"), (8, "noor", 38, 8000, "v3"), (9, "teo", 62, 9000, "v1")]


def people(spark, rows=PEOPLE):
    return spark.createDataFrame(rows, SCHEMA)


def by_seq(df, cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_rolling_table(spark):
    df = people(spark)
    cols = ("age", "ts_ms", "tag")
    mx = by_seq(rolling.rolling_max(df), cols)
    mn = by_seq(rolling.rolling_min(df), cols)
    mxb = by_seq(rolling.rolling_max_by(df), cols)
    mnb = by_seq(rolling.rolling_min_by(df), cols)
    red = by_seq(rolling.rolling_reduce(df), cols)
    cnt = by_seq(rolling.running_count(df), ("n",))
    expected = {
        5: ((41, 4000, "v1"), (35, 4000, "v1"), (41, 5000, "v2"), (35, 4000, "v1"),
            (41, 5000, "v1"), 2),
        7: ((17, 6000, "v12"), (9, 6000, "v12"), (17, 6000, "v12"), (9, 7000, "v4"),
            (9, 7000, "v12"), 2),
        8: ((41, 4000, "v1"), (35, 4000, "v1"), (41, 5000, "v2"), (35, 4000, "v1"),
            (38, 8000, "v1"), 3),
        9: ((62, 6000, "v12"), (9, 6000, "v12"), (62, 9000, "v1"), (9, 7000, "v4"),
            (62, 9000, "v12"), 3),
    }
    for seq, (a, b, c, d, e, n) in expected.items():
        assert (mx[seq], mn[seq], mxb[seq], mnb[seq], red[seq], cnt[seq][0]) == (a, b, c, d, e, n)
    for seq in (1, 2, 3, 4, 6):
        row = PEOPLE[seq - 1]
        assert mx[seq] == row[2:] and cnt[seq] == (1,)


def test_rolling_ties_nulls_and_blocks(spark):
    rows = [(1, "a", 25, 1, "x"), (2, "a", 29, 2, "y"), (3, "a", 29, 3, "z"), (4, "a", None, 4, None),
            (5, None, None, 5, "n1"), (6, None, 7, 6, "n2"), (7, "a", 29, 7, "w")]
    df = people(spark, rows)
    for rpb in (2, 3, 1 << 17):
        got = by_seq(rolling.rolling_max_by(df, rows_per_block=rpb), ("by_seq",))
        assert got == {1: (1,), 2: (2,), 3: (2,), 4: (2,), 5: (5,), 6: (6,), 7: (2,)}
        low = by_seq(rolling.rolling_min_by(df, rows_per_block=rpb), ("by_seq",))
        assert low == {1: (1,), 2: (1,), 3: (1,), 4: (1,), 5: (5,), 6: (6,), 7: (1,)}
        sums = by_seq(rolling.rolling_sum(df, rows_per_block=rpb), ("age_sum",))
        assert sums == {1: (25,), 2: (54,), 3: (83,), 4: (83,), 5: (None,), 6: (7,), 7: (112,)}


def test_flat_map_tokens_keep_spaces(spark):
    toks = transforms.flat_map_tokens(people(spark)).filter("seq = 4").orderBy("pos").collect()
    assert [t["token"] for t in toks] == ["Person{name='noor'", " age=35",
                                         " localCreateTimeStamps=4000", " tag='v1'}"]
    assert transforms.flat_map_tokens(people(spark)).count() == 36


def test_routes_and_union(spark):
    df = people(spark, PEOPLE + [(11, "x", 1, 1, "v10"), (12, "y", 1, 1, None)])
    parts = routing.routes(df)
    low = sorted(r["seq"] for r in parts[routing.LOW].collect())
    assert low == [1, 3, 4, 6, 9, 11]
    assert routing.union_routes(df).count() == df.count()
    lines = {r["seq"]: r["line"] for r in routing.connect_lines(df).collect()}
    assert lines[4] == "name is :noor tag is :v1"
    assert lines[5] == "name is :noor tag is :高版本"
    assert lines[12] == "name is :y tag is :高版本"


def test_filter_threshold(spark):
    kept = sorted(r["seq"] for r in transforms.filter_threshold(people(spark)).collect())
    assert kept == [1, 3, 4, 5, 8, 9]


def test_transform_job_lines(spark):
    lines = records_transform_lines(people(spark, [(4, "noor", 35, 4000, "v1")])).collect()
    got = {(r["branch"], r["pos"]): r["line"] for r in lines}
    text = "Person{name='noor', age=35, localCreateTimeStamps=4000, tag='v1'}"
    assert got[("mapTest", 0)] == f"mapTest> ({text},noor)"
    assert got[("flatMapTest", 1)] == "flatMapTest> ( age=35,1)"
    assert got[("filterTest", 0)] == f"filterTest> {text}"
    assert len(got) == 6


# Lateness trace: 1 s windows, no delay, 2 s allowed lateness.
TRACE = [(1, "a", "1", 1000), (2, "a", "2", 1999), (3, "b", "3", 2000), (4, "a", "3", 1500),
         (5, "b", "1", 3999), (6, "a", "4", 1200), (7, "c", "2", 1100), (8, "b", "10", 4000),
         (9, "a", "5", 1300), (10, "a", "1", 2500)]


def trace(spark):
    return spark.createDataFrame([(s, n, 0, ts, t) for s, n, t, ts in TRACE], SCHEMA)


def test_lateness_trace(spark):
    classified = lateness.classify(trace(spark))
    classes = {r["seq"]: r["class"] for r in classified.collect()}
    assert classes == {1: "on_time", 2: "on_time", 3: "on_time", 4: "late_accepted",
                       5: "on_time", 6: "late_accepted", 7: "late_accepted", 8: "on_time",
                       9: "too_late", 10: "late_accepted"}
    fired = {(r["name"], r["window_start_ms"], r["trigger_seq"]): r["n"]
             for r in lateness.firings(classified).collect()}
    assert fired == {("a", 1000, 3): 2, ("a", 1000, 4): 3, ("b", 2000, 5): 1, ("a", 1000, 6): 4,
                     ("c", 1000, 7): 1, ("b", 3000, 8): 1, ("a", 2000, 10): 1,
                     ("b", 4000, None): 1}
    late = [r["seq"] for r in lateness.late_rows(classified).collect()]
    assert late == [9]
    rec = {(r["name"], r["window_start_ms"]): r["n_total"]
           for r in lateness.reconcile(classified).collect()}
    assert rec[("a", 1000)] == 5
    folded = windows.window_reduce(classified.filter("class != 'too_late'")
                                   .select("seq", "name", "age", "ts_ms", "tag"))
    a1000 = folded.filter("name = 'a' and window_start_ms = 1000").first()
    assert (a1000["ts_ms"], a1000["tag"]) == (1200, "4")


def test_lateness_trace_across_blocks(spark):
    """The trigger and high-water scans give the same firings with tiny blocks."""
    from rillet.plans import scan

    old = scan.DEFAULT_ROWS_PER_BLOCK
    try:
        classified = lateness.classify(trace(spark))
        expected = sorted(map(tuple, lateness.firings(classified).collect()), key=repr)
        scan.DEFAULT_ROWS_PER_BLOCK = 2
        classified = lateness.classify(trace(spark))
        got = sorted(map(tuple, lateness.firings(classified).collect()), key=repr)
    finally:
        scan.DEFAULT_ROWS_PER_BLOCK = old
    assert got == expected


def test_decode_lines(spark):
    # Lines made up for the test, including malformed ones.
    values = [b"a,v1,1000", b"a,v1,1000,extra", b",,1000", b"a,v1,-1", b"a,v1", b"a,v1,",
              b"a,v1,1.5", b"a,v1, 12", b"a,v1,9223372036854775808", b"a,v1,12\n", None,
              b"\xff\xfe,v1,5", b"a,v1,+5"]
    rows = [(i, "people.events", 0, i, None, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "seq bigint, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, key binary, value binary")
    dec = {r["seq"]: r for r in tp.decode(df).collect()}
    assert (dec[0]["name"], dec[0]["tag"], dec[0]["ts_ms"], dec[0]["reason"]) == \
        ("a", "v1", 1000, None)
    assert dec[1]["reason"] is None and dec[1]["ts_ms"] == 1000
    assert (dec[2]["name"], dec[2]["tag"], dec[2]["reason"]) == ("", "", None)
    assert dec[3]["ts_ms"] == -1 and dec[12]["ts_ms"] == 5
    reasons = {i: dec[i]["reason"] for i in range(4, 12)}
    assert reasons == {4: "missing_field", 5: "bad_timestamp", 6: "bad_timestamp",
                       7: "bad_timestamp", 8: "bad_timestamp", 9: "bad_timestamp",
                       10: "null_value", 11: "bad_encoding"}
    counts = windows.tumbling_count(tp.accepted(tp.decode(df)))
    starts = {r["window_start_ms"] for r in counts.filter("window_end_ms = 0").collect()}
    assert starts == {-1000}


def test_utf8_replacement_matches_python(spark, data_dir):
    import os

    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(data_dir, "wire_records.parquet"),
                          columns=["topic", "partition", "offset", "value"])
    expected = {}
    for topic, part, off, value in zip(*[table.column(c).to_pylist() for c in table.column_names]):
        if value is not None and topic == "people.events":
            expected[(part, off)] = value.decode("utf-8", errors="replace")
    from rillet.plans.topic import source_stream

    got = {(r["partition"], r["offset"]): r["text"] for r in source_stream(spark, data_dir).collect()}
    assert got == {k: v for k, v in expected.items() if k in got}
    assert len(got) == len(expected)


def test_log_layout(spark):
    import datetime as dt

    rows = [(1, dt.datetime(2022, 3, 9, 14, 42, 0, 1000), "WARN", "app.Main", "run",
             23, "main", "hello", []),
            (2, dt.datetime(2022, 3, 9, 14, 42, 0, 1000), "INFO", "C", None, None, "t 1",
             "a {} b {} c {}", ["x", None]),
            (3, dt.datetime(2022, 3, 9, 14, 42, 0, 1000), "ERROR", "C", "m", 1, "t",
             "{}{x}", ["{}", "surplus"])]
    df = spark.createDataFrame(rows, "seq bigint, ts timestamp_ntz, level string, logger string, "
                                     "method string, line_no int, thread string, template string, "
                                     "args array<string>")
    lines = {r["seq"]: r["line"] for r in df.select("seq", event_line().alias("line")).collect()}
    assert lines[1] == ("[WARN ] 2022-03-09 14:42:00.001 class:app.Main method:run "
                        "level_number:23 thread:main msg:hello ")
    assert lines[2].endswith("method:? level_number:? thread:t 1 msg:a x b null c {} ")
    assert lines[3].endswith("msg:{}{x} ")


def test_window_apply_pandas_equals_aggregate(spark, small_dir):
    from rillet.sources.tables import person_records

    recs = person_records(spark, small_dir)
    by_fn = windows.window_apply(recs, windows.list_and_count, windows.LIST_AND_COUNT_SCHEMA)
    by_agg = windows.window_rows(recs)

    def norm(df):
        return sorted((r["name"] is None, r["name"] or "", r["window_start_ms"], r["n"],
                       tuple(r["seqs"])) for r in df.collect())
    assert norm(by_fn) == norm(by_agg)


def test_event_lag_profile_against_exact_quantiles(spark, data_dir):
    import numpy as np

    from rillet.plans import topic

    prof = {r["name"]: r for r in topic.event_lag_profile(spark, data_dir).collect()}
    recs = topic.timed_records(spark, data_dir).select(
        "name", (F.unix_millis("timestamp") - F.col("ts_ms")).alias("lag")).toPandas()
    for name, group in recs.groupby("name", dropna=False):
        row = prof[None if name != name else name]
        lags = np.sort(group["lag"].to_numpy())
        assert row["records"] == len(lags) and row["lag_max_ms"] == lags[-1]
        assert row["ahead"] == int((lags < 0).sum())
        for q, col in ((0.5, "lag_p50_ms"), (0.99, "lag_p99_ms")):
            below = np.searchsorted(lags, row[col], side="left") / len(lags)
            upto = np.searchsorted(lags, row[col], side="right") / len(lags)
            slack = 0.01 + 1.0 / len(lags)
            assert below - slack <= q <= upto + slack
