"""Physical plans: built-in jobs stay on the JVM and never funnel rows into one task."""

import pytest

from rillet.plans import events, logs, records, topic

# Jobs that run Python in tasks (per-task hooks, a caller's aggregate, Unicode forms).
PYTHON_JOBS = {"map_with_context", "daily_top_tag_job", "name_variants_job"}
ONE_PARTITION_JOBS = {"gather"}
# Jobs whose single-partition exchange carries summaries, not rows: the final
# merge of a global aggregate (one partial row per task) or the block totals
# of a prefix scan (one row per block).
SUMMARY_JOBS = {"events_late_classes", "lateness_sweep", "allowed_lateness",
                "topic_window_count_job"}

JOBS = {name: getattr(module, name)
        for module in (records, topic, events, logs)
        for name in dir(module)
        if not name.startswith("_") and callable(getattr(module, name))
        and getattr(getattr(module, name), "__module__", "") == module.__name__}
EXCLUDED = {"records", "timed_records", "event_records", "seq_bounds", "records_transform_lines"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - EXCLUDED))
def test_plan_shape(spark, small_dir, name):
    plan = physical_plan(JOBS[name](spark, small_dir))
    if name not in PYTHON_JOBS:
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan, f"{name} runs Python: {node}"
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} pairs rows: {node}"
    if name not in ONE_PARTITION_JOBS | SUMMARY_JOBS:
        assert "SinglePartition" not in plan, f"{name} gathers rows into one task"
    if name in SUMMARY_JOBS:
        for line in plan.splitlines():
            if "Exchange SinglePartition" in line:
                below = plan.splitlines()[plan.splitlines().index(line) + 1]
                assert "HashAggregate" in below or "Aggregate" in below, line


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = physical_plan(records.filter_threshold(spark, data_dir))
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,23)]" in plan
    plan = physical_plan(records.session_window(spark, data_dir))
    assert "ReadSchema: struct<name:string,ts_ms:bigint>" in plan
    plan = physical_plan(topic.decode_rejects(spark, data_dir))
    assert "EqualTo(topic,people.events)" in plan


def test_rolling_stream_batch_plans(spark, small_dir, scratch_dir, monkeypatch):
    """Each micro-batch of the scanned rolling stream: JVM only, no row pairing."""
    import os

    from rillet.sources.tables import person_records
    from rillet.streaming import rolling, state

    plans = []
    write = rolling.write_batch

    def capture(df, path, batch_id):
        plans.append(physical_plan(df))
        write(df, path, batch_id)

    monkeypatch.setattr(rolling, "write_batch", capture)
    monkeypatch.setattr(state, "write_batch", capture)
    job = rolling.RollingJob(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "state"),
                             os.path.join(scratch_dir, "ckpt"), rows_per_block=64)
    recs = person_records(spark, small_dir)
    table = state.StateTable(job.state, rolling.STATE_SCHEMA)
    rolling.process_batch(recs.filter("seq < 500"), 0, job, table)
    rolling.process_batch(recs.filter("seq >= 500"), 1, job, table)
    assert len(plans) == 4
    for plan in plans:
        for node in ("ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
            assert node not in plan, node
