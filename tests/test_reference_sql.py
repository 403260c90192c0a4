"""Every job with reference SQL returns exactly the rows the SQL states."""

import os

import pytest
import rowcompare

from rillet.plans import events, logs, records, reference_sql, topic

MODULES = (records, topic, events, logs)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_sql(spark, data_dir, name):
    df = job(name)(spark, data_dir)
    cols, expected = rowcompare.duckdb_rows(reference_sql.load(name), data_dir)
    assert list(df.columns) == list(cols)
    got = rowcompare.rows_of(df.collect())
    assert not rowcompare.diff(got, expected), rowcompare.diff(got, expected)


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_sql_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    df = job(name)(spark, odd)
    _, expected = rowcompare.duckdb_rows(reference_sql.load(name), odd)
    got = rowcompare.rows_of(df.collect())
    assert not rowcompare.diff(got, expected), rowcompare.diff(got, expected)


SCAN_JOBS = ["rolling_max_by", "rolling_min", "running_count", "rolling_sum", "watermark",
             "allowed_lateness", "count_window", "session_window", "topic_window_count_job",
             "topic_running_count_job", "events_rolling_max_by", "events_late_classes"]
