"""Writers: labelled branches, single files, exports and rolled archives."""

import os

from rillet.plans import logs as log_jobs
from rillet.plans import records as record_jobs
from rillet.sinks import outputs


def text_lines(folder):
    lines = []
    for root, _, files in os.walk(folder):
        for f in files:
            if f.startswith("part-"):
                with open(os.path.join(root, f), encoding="utf-8") as fh:
                    lines.extend(fh.read().split("\n")[:-1])
    return lines


def test_branches_written_to_own_outputs(spark, small_dir, scratch_dir):
    lines = record_jobs.records_transform_job(spark, small_dir)
    out = os.path.join(scratch_dir, "branches")
    outputs.write_branches(lines, out)
    for branch in ("mapTest", "flatMapTest", "filterTest"):
        written = text_lines(os.path.join(out, f"branch={branch}"))
        expected = [r["line"] for r in lines.filter(f"branch = '{branch}'").collect()]
        assert sorted(written) == sorted(expected)
        assert all(w.startswith(branch + "> ") for w in written)


def test_log_routes_written_to_own_outputs(spark, small_dir, scratch_dir):
    routed = log_jobs.log_route(spark, small_dir)
    out = os.path.join(scratch_dir, "routes")
    outputs.write_routes(routed, out)
    for route in ("console", "file", "rolling"):
        written = spark.read.parquet(os.path.join(out, f"route={route}"))
        expected = routed.where(f"route = '{route}'").select("seq", "level")
        assert sorted(written.collect()) == sorted(expected.collect())


def test_single_file(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "one")
    outputs.write_single_file(record_jobs.gather(spark, small_dir), out)
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 1


def test_export_overwrites(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    lines = log_jobs.log_export(spark, small_dir)
    outputs.write_export(lines, out)
    outputs.write_export(lines, out)
    assert len(text_lines(out)) == lines.count()


def test_archive_split_by_period_and_rows(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "archive")
    lines = log_jobs.log_archive(spark, small_dir, max_rows=2)
    outputs.append_archive(lines, out, max_rows=2)
    periods = [d for d in os.listdir(out) if d.startswith("period=")]
    assert len(periods) == lines.select("period").distinct().count()
    for p in periods:
        for f in os.listdir(os.path.join(out, p)):
            if f.startswith("part-"):
                with open(os.path.join(out, p, f), encoding="utf-8") as fh:
                    assert len(fh.read().split("\n")[:-1]) <= 2
    outputs.append_archive(lines, out, max_rows=2)
    assert len(text_lines(out)) == 2 * lines.count()


def test_appenders(spark, small_dir, scratch_dir):
    lines = log_jobs.log_appenders_job(spark, small_dir)
    file_out, archive = os.path.join(scratch_dir, "file"), os.path.join(scratch_dir, "rolling")
    outputs.write_appenders(lines, file_out, archive)
    assert len(text_lines(file_out)) == lines.filter("appender = 'file'").count()
    assert len(text_lines(archive)) == lines.filter("appender = 'rolling'").count()
