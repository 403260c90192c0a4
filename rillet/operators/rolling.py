"""Keyed rolling aggregates: one output row per input row.

Each operator gives, for every record, the aggregate of its key's records
up to and including it in arrival order, as a keyed stream operator emits
them. They are built on :func:`rillet.plans.scan.prefix_scan`, so a hot key
is spread over many tasks instead of one.

Keys compare exactly and a null key is a key of its own. Arrival order is
``order`` (``seq`` by default); its first column must be numeric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.plans.scan import Scan, position_key, prefix_scan

Order = Sequence[str | Column]

# Largest per-shard table (rows) that first_record_latch broadcasts.
BROADCAST_SHARDS = 100_000


def _first_row(payload: Sequence[str], order: Order) -> Column:
    """Struct that a running ``min`` turns into the segment's first row."""
    return F.struct(*position_key(order), *[F.col(f"`{c}`").alias(c) for c in payload])


def _extreme_row(value: str, payload: Sequence[str], highest: bool, order: Order) -> Column:
    """Struct that a running ``min`` turns into the row with the extreme value.

    The highest value is the lowest negated one. The earliest row wins a
    tie; rows with a null value never win.
    """
    v = F.col(f"`{value}`").cast("bigint")
    fields = [(-v if highest else v).alias("_value"), *position_key(order),
              *[F.col(f"`{c}`").alias(c) for c in payload]]
    return F.when(v.isNotNull(), F.struct(*fields))


def with_rolling(df: DataFrame, key: str | Sequence[str], order: Order,
                 scans: list[Scan], rows_per_block: int | None = None,
                 bounds: tuple[int, int, int] | None = None) -> DataFrame:
    """Add running aggregates per key (see :class:`rillet.plans.scan.Scan`).

    ``bounds`` are the scan's blocks on the first order column (see
    :func:`rillet.plans.scan.block_width`); measured when not given.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return prefix_scan(df, keys, list(order), scans, rows_per_block, bounds)


def rolling_max(df: DataFrame, key: str = "name", value: str = "age",
                order: Order = ("seq",), carry: Sequence[str] = ("ts_ms", "tag"),
                **kw) -> DataFrame:
    """Running maximum of ``value``; ``carry`` columns come from the key's first row."""
    return _rolling_extreme(df, key, value, order, carry, "max", **kw)


def rolling_min(df: DataFrame, key: str = "name", value: str = "age",
                order: Order = ("seq",), carry: Sequence[str] = ("ts_ms", "tag"),
                **kw) -> DataFrame:
    """Running minimum of ``value``; ``carry`` columns come from the key's first row."""
    return _rolling_extreme(df, key, value, order, carry, "min", **kw)


def _rolling_extreme(df, key, value, order, carry, op, **kw):
    scans = [Scan("_agg", op, F.col(value)), Scan("_first", "min", _first_row(carry, order))]
    out = with_rolling(df, key, order, scans, **kw)
    replaced = {value: F.col("_agg").alias(value),
                **{c: F.col("_first")[c].alias(c) for c in carry}}
    return out.select(*[replaced.get(c, F.col(f"`{c}`")) for c in df.columns])


def rolling_extreme_by(df: DataFrame, key: str = "name", value: str = "age",
                       order: Order = ("seq",),
                       payload: Sequence[str] = ("seq", "age", "ts_ms", "tag"),
                       highest: bool = True, out: str = "chosen", **kw) -> DataFrame:
    """Add ``out``: the whole row (``payload``) with the extreme value so far.

    The earliest row wins ties, a null value never wins, and until a key has
    a non-null value the key's first row is chosen.
    """
    scans = [Scan("_best", "min", _extreme_row(value, payload, highest, order)),
             Scan("_first", "min", _first_row(payload, order))]
    res = with_rolling(df, key, order, scans, **kw)
    best, first = F.col("_best"), F.col("_first")
    chosen = F.struct(*[F.when(best.isNotNull(), best[c]).otherwise(first[c]).alias(c)
                        for c in payload])
    return res.select(*[F.col(f"`{c}`") for c in df.columns], chosen.alias(out))


def rolling_max_by(df: DataFrame, key: str = "name", value: str = "age",
                   order: Order = ("seq",), **kw) -> DataFrame:
    """seq, name, by_seq, age, ts_ms, tag of the highest-age record so far."""
    res = rolling_extreme_by(df, key, value, order, highest=True, **kw)
    return res.select("seq", key, F.col("chosen.seq").alias("by_seq"), "chosen.age",
                      "chosen.ts_ms", "chosen.tag")


def rolling_min_by(df: DataFrame, key: str = "name", value: str = "age",
                   order: Order = ("seq",), **kw) -> DataFrame:
    """seq, name, by_seq, age, ts_ms, tag of the lowest-age record so far."""
    res = rolling_extreme_by(df, key, value, order, highest=False, **kw)
    return res.select("seq", key, F.col("chosen.seq").alias("by_seq"), "chosen.age",
                      "chosen.ts_ms", "chosen.tag")


def rolling_reduce(df: DataFrame, key: str = "name", order: Order = ("seq",),
                   first: Sequence[str] = ("tag",), **kw) -> DataFrame:
    """Fold in arrival order: ``first`` columns keep the key's first value,
    the others are the current row's (the latest)."""
    scans = [Scan("_first", "min", _first_row(first, order))]
    out = with_rolling(df, key, order, scans, **kw)
    replaced = {c: F.col("_first")[c].alias(c) for c in first}
    return out.select(*[replaced.get(c, F.col(f"`{c}`")) for c in df.columns])


def rolling_sum(df: DataFrame, key: str = "name", value: str = "age",
                order: Order = ("seq",), out: str = "age_sum", **kw) -> DataFrame:
    """Running sum of the non-null ``value``; null while there is none."""
    scans = [Scan(out, "sum", F.col(value).cast("bigint"))]
    return with_rolling(df, key, order, scans, **kw).select(*df.columns, out)


def running_count(df: DataFrame, key: str = "name", order: Order = ("seq",),
                  out: str = "n", **kw) -> DataFrame:
    """1, 2, 3, ... per key in arrival order, as a keyed counter emits."""
    scans = [Scan(out, "count", F.lit(1))]
    res = with_rolling(df, key, order, scans, **kw)
    return res.select(*df.columns, F.col(out).cast("bigint").alias(out))


def rolling_extremes(df: DataFrame, key: str = "name", value: str = "age",
                     order: Order = ("seq",), **kw) -> DataFrame:
    """Add n, max_age and min_age so far: three scans in one pass."""
    scans = [Scan("n", "count", F.lit(1)), Scan("max_age", "max", F.col(value)),
             Scan("min_age", "min", F.col(value))]
    res = with_rolling(df, key, order, scans, **kw)
    return res.select(*df.columns, F.col("n").cast("bigint").alias("n"), "max_age", "min_age")


def key_final_summary(df: DataFrame, key: str = "name", value: str = "age",
                      seq: str = "seq") -> DataFrame:
    """Each key's final state: the last row every rolling aggregate emits for it.

    A plain grouped aggregate with map-side combine; no ordering is needed
    because each result is order-free given the seq column.
    """
    v = F.col(value)
    by_max = F.max(F.when(v.isNotNull(), F.struct(v.alias("v"), (-F.col(seq)).alias("s"))))
    by_min = F.min(F.when(v.isNotNull(), F.struct(v.alias("v"), F.col(seq).alias("s"))))
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(v).alias("max_age"),
        F.min(v).alias("min_age"),
        F.sum(v.cast("bigint")).alias("age_sum"),
        F.min(seq).alias("first_seq"),
        F.max(seq).alias("last_seq"),
        (-by_max["s"]).alias("max_by_seq"),
        by_min["s"].alias("min_by_seq"),
    )


def first_record_latch(df: DataFrame, shards: int = 1, seq: str = "seq",
                       fields: Sequence[str] = ("name", "age", "ts_ms", "tag")) -> DataFrame:
    """Replace each record by the first record of its shard (``seq mod shards``).

    The shard's first row is a grouped ``min`` (map-side combined) joined
    back; the table has at most ``shards`` rows, so it is broadcast when
    that bound is small and shuffled otherwise.
    """
    shard = F.pmod(F.col(seq), F.lit(shards)).cast("int")
    keyed = df.select("*", shard.alias("shard"))
    firsts = keyed.groupBy("shard").agg(
        F.min(F.struct(F.col(seq).alias("first_seq"), *[F.col(c) for c in fields]))
        .alias("_first"))
    small = F.broadcast(firsts) if shards <= BROADCAST_SHARDS else firsts
    joined = keyed.join(small, "shard")
    return joined.select(seq, "shard", F.col("_first.first_seq").alias("first_seq"),
                         *[F.col(f"_first.{c}").alias(c) for c in fields])
