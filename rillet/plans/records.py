"""Batch jobs over the typed person records.

Each function takes a session and the folder holding ``person_records.parquet``
and returns the job's result as a DataFrame. Writers for the jobs that
produce files live in :mod:`rillet.sinks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.render import labelled, pair_text, person_text
from rillet.operators import aggregates, history, lateness, layout, rolling, routing, transforms, windows
from rillet.sources.tables import person_records

DEFAULT_LABEL = "print"


def source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its declared schema, unchanged."""
    return person_records(spark, data_dir)


def sink_labelled(spark: SparkSession, data_dir: str, label: str = DEFAULT_LABEL) -> DataFrame:
    """seq and ``label> Person{...}`` for every record."""
    return person_records(spark, data_dir).select("seq", labelled(label, person_text())
                                                  .alias("line"))


def map_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.map_pair(person_records(spark, data_dir))


def flat_map_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.flat_map_tokens(person_records(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.token_counts(person_records(spark, data_dir))


def filter_threshold(spark: SparkSession, data_dir: str, threshold: int = 23) -> DataFrame:
    return transforms.filter_threshold(person_records(spark, data_dir), threshold)


def split_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.split_routes(person_records(spark, data_dir))


def map_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.map_label(person_records(spark, data_dir))


def table_select(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.table_select(spark, person_records(spark, data_dir))


def union_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.union_routes(person_records(spark, data_dir))


def route_connect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by version, relabel the high route, merge, one line per record."""
    return routing.connect_lines(person_records(spark, data_dir))


# Branch labels of the three-branch transform job.
MAP_BRANCH = "mapTest"
FLAT_MAP_BRANCH = "flatMapTest"
FILTER_BRANCH = "filterTest"


def records_transform_lines(records: DataFrame, threshold: int = 23) -> DataFrame:
    """branch, seq, pos, line for the pair, token and filter branches.

    All three branches come out of one pass over the records: each record
    yields an array of its lines, exploded once, so the source is scanned
    once and nothing is shuffled.
    """
    text = person_text()
    pieces = F.split(text, ",", -1)

    def line(branch: str, pos, body):
        return F.struct(F.lit(branch).alias("branch"), pos.cast("int").alias("pos"),
                        labelled(branch, body).alias("line"))

    pair = F.array(line(MAP_BRANCH, F.lit(0), pair_text(text, F.col("name"))))
    tokens = F.transform(pieces, lambda t, i: line(FLAT_MAP_BRANCH, i,
                                                   F.format_string("(%s,1)", t)))
    kept = F.when(F.col("age") > F.lit(threshold),
                  F.array(line(FILTER_BRANCH, F.lit(0), text))).otherwise(
        F.array().cast("array<struct<branch:string,pos:int,line:string>>"))
    lines = records.select("seq", F.explode(F.concat(pair, tokens, kept)).alias("l"))
    return lines.select("l.branch", "seq", "l.pos", "l.line")


def records_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return records_transform_lines(person_records(spark, data_dir))


def records_to_topic_job(spark: SparkSession, data_dir: str,
                         topic: str = "people.events") -> DataFrame:
    """Name-keyed messages in the ``name,tag,epoch_ms`` line format."""
    recs = person_records(spark, data_dir)
    ok = recs.filter(F.col("name").isNotNull() & F.col("tag").isNotNull()
                     & F.col("ts_ms").isNotNull())
    value = F.concat_ws(",", F.col("name"), F.col("tag"), F.col("ts_ms").cast("string"))
    return ok.select("seq", F.lit(topic).alias("topic"),
                     F.encode(F.col("name"), "UTF-8").alias("key"),
                     F.encode(value, "UTF-8").alias("value"))


def key_by(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    return layout.key_by(person_records(spark, data_dir), n)


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.rolling_max(person_records(spark, data_dir))


def rolling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.rolling_min(person_records(spark, data_dir))


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.rolling_max_by(person_records(spark, data_dir))


def rolling_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.rolling_min_by(person_records(spark, data_dir))


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.rolling_reduce(person_records(spark, data_dir))


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    res = rolling.rolling_sum(person_records(spark, data_dir).select("seq", "name", "age"))
    return res.select("seq", "name", "age_sum")


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    res = rolling.running_count(person_records(spark, data_dir).select("seq", "name"))
    return res.select("seq", "name", "n")


def key_final_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.key_final_summary(person_records(spark, data_dir))


def first_record_latch(spark: SparkSession, data_dir: str, shards: int = 1) -> DataFrame:
    return rolling.first_record_latch(person_records(spark, data_dir), shards)


def watermark(spark: SparkSession, data_dir: str, delay_ms: int = 0) -> DataFrame:
    recs = person_records(spark, data_dir).select("seq", "name", "ts_ms")
    return lateness.watermark(recs, delay_ms)


def tumbling_count(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    return windows.tumbling_count(person_records(spark, data_dir), size=size)


def tumbling_count_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts under the engine watermark (one batch: nothing dropped)."""
    return windows.tumbling_count_watermarked(person_records(spark, data_dir))


def window_reduce(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    return windows.window_reduce(person_records(spark, data_dir), size=size)


def window_apply(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    return windows.window_rows(person_records(spark, data_dir), size=size)


def _classified(spark: SparkSession, data_dir: str, size: int = 1000, delay: int = 0,
                lateness_ms: int = 2000) -> DataFrame:
    return lateness.classify(person_records(spark, data_dir), size, delay, lateness_ms)


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.allowed_lateness(person_records(spark, data_dir))


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    late = lateness.late_rows(_classified(spark, data_dir))
    return late.select("seq", "name", "age", "ts_ms", "tag", "max_before_ms")


def late_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.reconcile(_classified(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.profile(_classified(spark, data_dir))


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.sweep(person_records(spark, data_dir).select("seq", "ts_ms"))


def window_reduce_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = _classified(spark, data_dir).filter(F.col("class") != lateness.TOO_LATE)
    return windows.window_reduce(counted.select("seq", "name", "age", "ts_ms", "tag"),
                                 with_count=True)


def count_window(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    return windows.count_window(person_records(spark, data_dir), size)


def session_window(spark: SparkSession, data_dir: str, gap_ms: int = 60_000) -> DataFrame:
    return windows.session_window(person_records(spark, data_dir), gap_ms)


def window_all(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    return windows.window_all(person_records(spark, data_dir), size)


def shuffle_rows(spark: SparkSession, data_dir: str, n: int = 8, seed: int = 0) -> DataFrame:
    return layout.shuffle_rows(person_records(spark, data_dir), n, seed)


def rebalance(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    return layout.rebalance(person_records(spark, data_dir), n)


def rescale(spark: SparkSession, data_dir: str, m: int = 4, n: int = 8) -> DataFrame:
    return layout.rescale(person_records(spark, data_dir), m, n)


def gather(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.gather(person_records(spark, data_dir), stored=True)


def replicate(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return layout.replicate(person_records(spark, data_dir), n)


def map_with_context(spark: SparkSession, data_dir: str, parallelism: int = 3) -> DataFrame:
    return layout.map_with_context(person_records(spark, data_dir), parallelism)


def rolling_extremes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count, highest and lowest age per record (the stream job's result)."""
    recs = person_records(spark, data_dir).select("seq", "name", "age")
    return rolling.rolling_extremes(recs).select("seq", "name", "n", "max_age", "min_age")


def version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name's versions over event time: one interval per unbroken run of a tag."""
    return history.value_history(person_records(spark, data_dir))


def version_adoption_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names on each version tag at the end of every day, and how many came to it that day."""
    return history.value_adoption(person_records(spark, data_dir))


def daily_top_tag_job(spark: SparkSession, data_dir: str,
                      aggregate: aggregates.WindowAggregate | None = None) -> DataFrame:
    """Each name's most used tag of every day, or another aggregate of its day."""
    return aggregates.window_aggregate(person_records(spark, data_dir), aggregate or aggregates.MostUsed("tag"),
                                       size=86_400_000)
