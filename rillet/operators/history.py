"""How a key's value changes over time, and what held at a given time.

Both questions are answered with prefix scans along event time, so a key with
many rows is spread over tasks, and late rows take their place like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.windows import window_start
from rillet.plans.scan import Scan, block_width, prefix_scan


def value_history(rows: DataFrame, key: str = "name", value: str = "tag", time: str = "ts_ms",
                  order: str = "seq") -> DataFrame:
    """One interval for each unbroken run of equal values of a key.

    Rows are taken by ``time``, ties by ``order``; those with a null key, value or
    time are left out. Returns the key, ``interval_index`` (from 0), the value,
    ``valid_from_ms``, ``valid_to_ms`` (where the next interval starts; null for the
    current value) and ``n``, the interval's rows.
    """
    rows = rows.select(key, value, time, order).dropna(subset=[key, value, time])
    bounds = block_width(rows.select(time), time)
    known = prefix_scan(rows, [key], [time, order], [
        Scan("_before", "max", F.struct(time, order, value), inclusive=False)], bounds=bounds)
    starts = F.col("_before").isNull() | (F.col(f"_before.{value}") != F.col(value))
    counted = prefix_scan(known.select(key, value, time, order, starts.cast("bigint").alias("_starts")),
                          [key], [time, order], [Scan("_runs", "sum", F.col("_starts"))], bounds=bounds)
    runs = counted.groupBy(key, (F.col("_runs") - 1).alias("interval_index")).agg(
        F.min(value).alias(value), F.min(time).alias("valid_from_ms"), F.count("*").alias("n"))
    following = runs.select(key, (F.col("interval_index") - 1).alias("interval_index"),
                            F.col("valid_from_ms").alias("valid_to_ms"))
    return runs.join(following, [key, "interval_index"], "left").select(
        key, "interval_index", value, "valid_from_ms", "valid_to_ms", "n")


def latest_before(rows: DataFrame, facts: DataFrame, values: Sequence[str], key: str = "name",
                  time: str = "ts_ms", order: str = "seq") -> DataFrame:
    """Each of ``rows`` with the latest of ``facts`` about its key, at or before its time.

    Adds ``values`` and ``order`` of the fact as ``fact_<column>``, null where there
    is none. Among facts of one time, the highest ``order`` counts. Facts with a null
    key or time match nothing. Rows and facts are merged into one timeline per key,
    along which the latest fact is carried forward.
    """
    facts = facts.dropna(subset=[key, time])
    bounds = block_width(facts.select(time), time)
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row")
    asked = rows.select(key, time, row, F.lit(1).alias("_asked"))
    known = facts.select(key, time, F.struct(time, order, *values).alias("_fact"), F.lit(0).alias("_asked"))
    # Facts come first among equal times.
    found = prefix_scan(asked.unionByName(known, allowMissingColumns=True), [key], [time, "_asked"],
                        [Scan("_latest", "max", F.col("_fact"))], bounds=bounds, bounds_cover_all=False)
    return found.where("_asked = 1").select(
        "_row.*", *[F.col(f"_latest.{c}").alias(f"fact_{c}") for c in [*values, order]])


def value_adoption(rows: DataFrame, key: str = "name", value: str = "tag", time: str = "ts_ms",
                   order: str = "seq", size: int = 86_400_000) -> DataFrame:
    """Keys on each value at the end of every window with rows, and those new to it.

    A key keeps its value through windows without rows of its own. Returns
    ``day_start_ms``, the value, ``n_names`` and ``n_new``. Only changes are
    counted, one row for each key and window in which its last value differs from
    the one before, and summed up along the windows.
    """
    rows = rows.select(key, value, time, order).dropna(subset=[key, value, time])
    last = (rows.groupBy(key, window_start(F.col(time), size).alias("day_start_ms"))
            .agg(F.max(F.struct(time, order, value))[value].alias(value)))
    moves = prefix_scan(last, [key], ["day_start_ms"], [
        Scan("_before", "max", F.struct("day_start_ms", value), inclusive=False)])
    left = F.col(f"_before.{value}")
    change = F.array(F.struct(F.col(value).alias(value), F.lit(1).alias("change")),
                     F.struct(left.alias(value), F.lit(-1).alias("change")))
    changes = (moves.where(left.isNull() | (left != F.col(value)))
               .select("day_start_ms", F.explode(change).alias("_c")).select("day_start_ms", "_c.*")
               .dropna(subset=[value]).groupBy("day_start_ms", value)
               .agg(F.sum("change").alias("change"), F.sum((F.col("change") > 0).cast("bigint")).alias("n_new")))
    # A value's count stands until its next change, on every window with rows in between.
    days = last.select("day_start_ms").distinct()
    numbered = prefix_scan(days, [], ["day_start_ms"], [Scan("day", "count", F.lit(1))]).select("day_start_ms", "day")
    so_far = Window.partitionBy(value).orderBy("day")
    standing = changes.join(numbered, "day_start_ms").select(
        value, "day", F.sum("change").over(so_far).alias("n_names"), "n_new",
        F.lead("day", 1, days.count() + 1).over(so_far).alias("_until"))
    reported = F.explode(F.sequence("day", F.col("_until") - 1)).alias("_day")
    return (standing.where("n_names > 0 AND _until > day").select("*", reported)
            .join(numbered.withColumnRenamed("day", "_day"), "_day")
            .select("day_start_ms", value, "n_names",
                    F.when(F.col("_day") == F.col("day"), F.col("n_new")).otherwise(0).alias("n_new")))
