"""Keyed rolling aggregates as a stream that spreads hot keys.

Per record: n, age_sum, max_age, min_age, the seq of the record holding the
highest and the lowest age so far, and the key's first tag, computed in
``foreachBatch`` with the distributed prefix scan of the table operators.
Within a micro-batch a key's rows are cut into blocks of the arrival order, so
the scan of a key holding a third of a large micro-batch is spread over many
tasks. The key's stored row is then joined on by key, where Spark's adaptive
skew handling splits a hot key.

The state is one row per key in a :class:`rillet.streaming.state.StateTable`.
Arrival order must rise from one micro-batch to the next for each key, as an
ingestion sequence does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.rolling import Order, _extreme_row, _first_row, with_rolling
from rillet.plans.scan import Scan, aggregate, combine
from rillet.sinks.batches import write_batch
from rillet.streaming.state import StateTable

ORDER = ("seq",)
# "min" over the structs picks the extreme row (earliest on ties) and the first row.
STATE_SCHEMA = (
    "name string, n bigint, age_sum bigint, "
    "_max struct<_value: bigint, _o0: bigint, seq: bigint>, "
    "_min struct<_value: bigint, _o0: bigint, seq: bigint>, "
    "_first struct<_o0: bigint, tag: string>")


@dataclass
class RollingJob:
    """Folders of one rolling-aggregate stream."""

    output: str
    state: str
    checkpoint: str
    rows_per_block: int | None = None  # scan block size; the scan's default when None


def _scans() -> list[Scan]:
    return [Scan("n", "count", F.lit(1)),
            Scan("age_sum", "sum", F.col("age").cast("bigint")),
            Scan("_max", "min", _extreme_row("age", ["seq"], True, ORDER)),
            Scan("_min", "min", _extreme_row("age", ["seq"], False, ORDER)),
            Scan("_first", "min", _first_row(["tag"], ORDER))]


def continued(batch: DataFrame, state: DataFrame, scans: list[Scan], order: Order,
              rows_per_block: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Running aggregates per ``name`` that carry on from ``state``.

    ``state`` has one row per name with a column for each scan. Returns the
    rows of ``batch`` with their aggregates so far, and the new state of the
    names in ``batch``.
    """
    def on_top(now: DataFrame, columns: list[str]) -> DataFrame:
        return now.join(state, now["name"].eqNullSafe(state["name"]), "left").select(
            *[now[c] for c in columns],
            *[combine(s.op, state[s.name], now[s.name]).alias(s.name) for s in scans])

    scanned = with_rolling(batch, "name", order, scans, rows_per_block=rows_per_block)
    totals = batch.groupBy("name").agg(*[aggregate(s.op, s.expr).alias(s.name) for s in scans])
    return on_top(scanned, batch.columns), on_top(totals, ["name"])


def process_batch(batch: DataFrame, batch_id: int, job: RollingJob, state: StateTable) -> None:
    """Emit one micro-batch's rolling rows and store the state of its keys."""
    rows = batch.select("seq", "name", "age", "tag")
    before = state.rows(batch.sparkSession, before=batch_id)
    out, changed = continued(rows, before, _scans(), ORDER, job.rows_per_block)
    first_seq = F.col("_first._o0")
    write_batch(out.select(
        "seq", "name", "n", "age_sum",
        (-F.col("_max._value")).alias("max_age"), F.col("_min._value").alias("min_age"),
        F.coalesce(F.col("_max.seq"), first_seq).alias("max_by_seq"),
        F.coalesce(F.col("_min.seq"), first_seq).alias("min_by_seq"),
        F.col("_first.tag").alias("first_tag")), job.output, batch_id)
    state.upsert(changed, batch_id)


def start(records: DataFrame, job: RollingJob, trigger: dict | None = None) -> StreamingQuery:
    """Run the rolling aggregates over a stream of person records."""
    state = StateTable(job.state, STATE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            process_batch(batch, batch_id, job, state)
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", job.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
