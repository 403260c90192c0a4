"""Distributed segmented prefix scan.

Rolling aggregates ("the key's maximum so far"), the global event-time
high-water mark ("the highest timestamp of all earlier rows") and late
firing counts are all prefix scans: an associative aggregate over every
earlier row of a segment in a total order.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts a whole key in one
task, and ``Window.orderBy(seq)`` puts the whole table in one task. Neither
survives a key holding a third of the rows. This module cuts the order axis
into blocks of about ``rows_per_block`` rows and computes the scan in two
levels:

1. inside each ``(key, block)`` group, a windowed running aggregate (one
   shuffle of the rows, hashed on key and block, so a hot key spreads over
   as many tasks as it has blocks);
2. per ``(key, block)`` a total, then per key an exclusive running
   aggregate over its block totals. That summary has one row per
   ``(key, block)``; when there are more blocks than fit one task the same
   scan is applied to it recursively.

The block prefix is joined back on ``(key, block)``, which is how the rows
are already partitioned, so only the summary moves again. The result equals
a single ordered pass for any associative aggregate.

Supported aggregates (``op``): ``max``, ``min``, ``sum`` and ``count``.
"First row", arg-min and arg-max scans are ``min`` over structs that hold
the order columns after the value (arg-max negates the value), see
:func:`position_key`. Block totals are aggregated from the input rows with
map-side combine, so each scan sorts the rows once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_scan_block"
KEY = "_scan_key"

# Rows per block: one sorted group of about this many rows per task (around
# 100 MB for narrow rows). 10^12 rows give 10^6 blocks, one recursion level.
DEFAULT_ROWS_PER_BLOCK = 1 << 20
HIGHEST = (1 << 63) - 1


@dataclass(frozen=True)
class Scan:
    """One running aggregate.

    ``expr`` is evaluated per row. ``inclusive`` includes the current row;
    otherwise only strictly earlier rows count.
    """

    name: str
    op: str
    expr: Column
    inclusive: bool = True


def position_key(order) -> list[Column]:
    """The row's position in scan order as struct fields (earlier is smaller).

    A ``min`` over structs that carry these fields after a value prefers the
    earlier of two rows with equal values. Rows equal on every order column
    are interchangeable.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.alias(f"_o{i}") for i, c in enumerate(cols)]


def aggregate(op: str, c: Column) -> Column:
    if op == "max":
        return F.max(c)
    if op == "min":
        return F.min(c)
    if op == "sum":
        return F.sum(c)
    if op == "count":
        return F.count(c)
    raise ValueError(f"unknown scan op {op!r}")


def combine(op: str, before: Column, local: Column) -> Column:
    if op == "max":
        return F.greatest(before, local)
    if op == "min":
        return F.least(before, local)
    if op == "sum":
        return F.when(before.isNull(), local).when(local.isNull(), before) \
            .otherwise(before + local)
    if op == "count":
        return F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0))
    raise ValueError(f"unknown scan op {op!r}")


def block_width(df: DataFrame, axis: str, rows_per_block: int | None = None
                ) -> tuple[int, int, int]:
    """Origin, width and count of blocks on a numeric ``axis`` column.

    One aggregation pass over the axis column alone gives its row count and
    the range of its middle 98%; blocks of equal width then hold about
    ``rows_per_block`` rows each when the axis is spread evenly (sequence
    numbers, offsets, time). A few values far outside, such as the times of a
    broken clock, get blocks of their own and leave the width alone.
    """
    value = F.col(axis).cast("bigint")
    row = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"), F.count(value).alias("n"),
                 F.percentile_approx(value, [0.01, 0.99], 1000).alias("middle")).first()
    lo, hi, n = row["lo"], row["hi"], row["n"]
    if n == 0:
        return 0, 1, 1
    blocks = -(-n // (rows_per_block or DEFAULT_ROWS_PER_BLOCK))
    if blocks == 1:
        return lo, min(hi - lo + 1, HIGHEST), 1
    low, high = row["middle"]
    width = -(-(high - low + 1) * 100 // (98 * blocks))
    return low, width, (hi - low) // width + (low - lo) // width + 1


def block_of(axis: Column, origin: int, width: int) -> Column:
    """Number of the block that holds ``axis``, for the origin and width of :func:`block_width`."""
    # Integer division keeps blocks exact; distances beyond 64 bits share the last one.
    distance = F.coalesce(F.try_subtract(axis.cast("bigint"), F.lit(origin).cast("bigint")),
                          F.when(axis > origin, F.lit(HIGHEST)).when(axis < origin, F.lit(-HIGHEST)))
    return F.call_function("div", F.least(distance, F.lit(HIGHEST - 1)), F.lit(int(width)).cast("bigint"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several downstream uses.

    With a shared checkpoint folder (``spark.checkpoint.dir``) the rows are
    written there and the lineage is cut, so a lost executor costs a re-read
    rather than a recomputation. Without one, the rows are persisted to
    memory and local disk.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) persist.
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def prefix_scan(df: DataFrame, keys: list[str], order: list[Column | str],
                scans: list[Scan], rows_per_block: int | None = None,
                bounds: tuple[int, int, int] | None = None,
                bounds_cover_all: bool = True) -> DataFrame:
    """Add one column per :class:`Scan`: its running aggregate per segment.

    ``keys`` name the segment columns (nulls form one segment; empty means
    one segment over all rows). ``order`` is a total order within a segment;
    its first column must be numeric, as blocks are cut along it. Rows that
    tie on every order column are interchangeable: the scan gives each of
    them a distinct position.

    ``bounds`` is ``(origin, width, blocks)``; it is measured with one
    aggregation pass over the first order column when not given. Bounds
    measured on a superset of the rows cover them all; pass
    ``bounds_cover_all=False`` when some rows may lie outside them.

    The output keeps the input columns and adds the scan columns plus
    :data:`BLOCK`.
    """
    if rows_per_block is None:
        rows_per_block = DEFAULT_ROWS_PER_BLOCK
    if rows_per_block < 2:
        raise ValueError("rows_per_block must be at least 2")
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    axis = order_cols[0]
    if bounds is None:
        bounds = block_width(df.select(axis.alias("_axis")), "_axis", rows_per_block)
    origin, width, n_blocks = bounds

    seg = [F.struct(*[F.col(k) for k in keys]).alias(KEY)] if keys else []
    with_block = df.select("*", *seg, block_of(axis, origin, width).alias(BLOCK))
    part = ([KEY] if keys else []) + [BLOCK]

    # Level 1: running aggregates inside each (key, block).
    w_pos = Window.partitionBy(*part).orderBy(*order_cols)
    values = with_block.select("*", *[s.expr.alias(f"_v_{s.name}") for s in scans])
    w_inc = w_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_exc = w_pos.rowsBetween(Window.unboundedPreceding, -1)
    local = values.select(
        "*",
        *[aggregate(s.op, F.col(f"_v_{s.name}")).over(w_inc if s.inclusive else w_exc)
          .alias(f"_l_{s.name}") for s in scans])

    if bounds_cover_all and n_blocks == 1:
        # Every row is in block 0, which holds at most about rows_per_block
        # rows: the local scan is the whole answer.
        return local.select(
            *[F.col(f"`{c}`") for c in df.columns],
            *[combine(s.op, F.lit(None), F.col(f"_l_{s.name}")).alias(s.name) for s in scans],
            F.col(BLOCK))

    # Level 2: block totals, aggregated from the rows with map-side combine
    # (no second sort), then an exclusive running aggregate over each key's
    # blocks.
    totals = values.groupBy(*part).agg(
        *[aggregate(s.op, F.col(f"_v_{s.name}")).alias(f"_t_{s.name}") for s in scans])
    merge_ops = {s.name: ("sum" if s.op == "count" else s.op) for s in scans}
    if n_blocks > rows_per_block:
        # More blocks than one task should sort: scan the totals the same way.
        inner = [Scan(f"_p_{s.name}", merge_ops[s.name], F.col(f"_t_{s.name}"),
                      inclusive=False) for s in scans]
        outer = totals.withColumnRenamed(BLOCK, "_outer_block")
        if keys:
            outer = outer.withColumnRenamed(KEY, "_outer_key")
        # Block numbers run from 0 to n_blocks - 1; each nested block covers
        # rows_per_block of them, so the recursion shrinks by that factor.
        nested_bounds = (0, rows_per_block, math.ceil(n_blocks / rows_per_block))
        nested = prefix_scan(outer, ["_outer_key"] if keys else [], ["_outer_block"], inner,
                             rows_per_block, bounds=nested_bounds)
        prefix = nested.select(
            *([F.col("_outer_key").alias(KEY)] if keys else []),
            F.col("_outer_block").alias(BLOCK),
            *[F.col(f"_p_{s.name}") for s in scans])
    else:
        w_blk = (Window.partitionBy(KEY) if keys else Window).orderBy(BLOCK) \
            .rowsBetween(Window.unboundedPreceding, -1)
        prefix = totals.select(
            *part,
            *[aggregate(merge_ops[s.name], F.col(f"_t_{s.name}")).over(w_blk)
              .alias(f"_p_{s.name}") for s in scans])

    joined = local.join(prefix, on=part, how="left")
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[combine(s.op, F.col(f"_p_{s.name}"), F.col(f"_l_{s.name}")).alias(s.name)
          for s in scans],
        F.col(BLOCK))
