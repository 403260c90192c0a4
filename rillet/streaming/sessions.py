"""Sessions of activity per name, kept as a table that late records can still change.

A session stands as an interval from its first to its last event time. Each
micro-batch takes the stored sessions near its own records, merges both where they
lie at most the gap apart, writes what results and removes the sessions that went
into others. Sessions elsewhere are not touched, however many a name has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.windows import capped_minus, capped_plus
from rillet.plans.scan import Scan, block_of, block_width, prefix_scan
from rillet.streaming.state import StateTable

SESSION = "name string, session_start_ms bigint, last_ms bigint, n bigint, last_seq bigint"
KEY = ("name", "session_start_ms")
BLOCK = "_block"


@dataclass
class SessionJob:
    """Folders and the largest gap inside a session of one stream."""

    sessions: str
    checkpoint: str
    gap_ms: int = 60_000

    def table(self) -> StateTable:
        return StateTable(self.sessions, SESSION, key=KEY)


def merged_sessions(parts: DataFrame, bounds: tuple[int, int, int]) -> DataFrame:
    """Sessions that ``parts`` of sessions make together, in whatever blocks they lie.

    A part with ``_opens`` begins a session, which takes in the name's later parts up to the next one that does.
    """
    opened = Scan("_session", "max", F.when(F.col("_opens"), F.col("session_start_ms")))
    return prefix_scan(parts, ["name"], ["session_start_ms"], [opened], bounds=bounds).groupBy("name", "_session").agg(
        F.max("last_ms").alias("last_ms"), F.sum("n").alias("n"), F.max("last_seq").alias("last_seq")) \
        .withColumnRenamed("_session", "session_start_ms")


def sessions_by_block(parts: DataFrame, gap_ms: int, bounds: tuple[int, int, int]) -> DataFrame:
    """Sessions that ``parts`` make within each block of start times, and the block of each."""
    block = block_of(F.col("session_start_ms"), *bounds[:2])
    earlier = Window.partitionBy("name", BLOCK).orderBy("session_start_ms")
    reached = F.max("last_ms").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (capped_minus(F.col("session_start_ms"), reached) > gap_ms)
    # Rows of one start time belong together, so a range that takes them all gives each the same session.
    session = F.max(F.when(F.col("_apart"), F.col("session_start_ms"))).over(
        earlier.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (parts.withColumn(BLOCK, block).withColumn("_apart", apart).withColumn("_session", session)
            .groupBy("name", BLOCK, "_session").agg(
                F.max("last_ms").alias("last_ms"), F.sum("n").alias("n"), F.max("last_seq").alias("last_seq"))
            .select("name", F.col("_session").alias("session_start_ms"), "last_ms", "n", "last_seq", BLOCK))


def joined_sessions(local: DataFrame, gap_ms: int, bounds: tuple[int, int, int]) -> tuple[DataFrame, list[DataFrame]]:
    """The sessions of all blocks, where those near other blocks' sessions are merged with them.

    All others, by far the most, stay where they are. The near ones are read several times and
    persisted; the caller releases what the list holds.
    """
    if bounds[2] == 1:
        return local.drop(BLOCK), []
    # Steps that run at once read what is persisted here. Counting fills it first, so that none computes it again.
    local.count()
    blocks = Window.partitionBy("name").orderBy(BLOCK)
    around = local.groupBy("name", BLOCK).agg(F.max("last_ms").alias("_last"), F.min("session_start_ms").alias("_first")).select(
        "name", BLOCK, F.max("_last").over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min("_first").over(blocks.rowsBetween(1, Window.unboundedFollowing)).alias("_after"))
    reached = F.coalesce(capped_minus(F.col("session_start_ms"), F.col("_before")) <= gap_ms, F.lit(False))
    reaches = F.coalesce(capped_minus(F.col("_after"), F.col("last_ms")) <= gap_ms, F.lit(False))
    placed = local.join(around, ["name", BLOCK]).withColumn("_near", reached | reaches)
    columns = [c for c in local.columns if c != BLOCK]
    # Sessions of one block are apart, so only an earlier block can hold the start of one.
    near = placed.where("_near").select(*columns, (~reached).alias("_opens")).persist()
    near.count()
    return placed.where("NOT _near").select(*columns).unionByName(merged_sessions(near, bounds)), [near]


def process_batch(batch: DataFrame, batch_id: int, table: StateTable, gap_ms: int,
                  rows_per_block: int | None = None) -> None:
    """Bring the session table up to date with a micro-batch of records (``name, ts_ms, seq``)."""
    if gap_ms < 1:
        raise ValueError("gap_ms must be positive")
    new = batch.select("name", F.col("ts_ms").alias("session_start_ms"), F.col("ts_ms").alias("last_ms"),
                       F.lit(1).cast("bigint").alias("n"), F.col("seq").alias("last_seq"))
    near = batch.groupBy("name").agg(F.min("ts_ms").alias("_low"), F.max("ts_ms").alias("_high"))
    stored = table.rows(batch.sparkSession, before=batch_id).where("n > 0")
    touched = stored.join(near, "name").where(
        (capped_minus(F.col("_low"), F.col("last_ms")) <= gap_ms)
        & (capped_minus(F.col("session_start_ms"), F.col("_high")) <= gap_ms)).select(*stored.columns)
    parts = new.unionByName(touched)
    bounds = block_width(parts.select("session_start_ms"), "session_start_ms", rows_per_block)
    local = sessions_by_block(parts, gap_ms, bounds).persist()
    persisted = []
    try:
        merged, persisted = joined_sessions(local, gap_ms, bounds)
        # A session without records marks one that is gone.
        gone = touched.join(merged.select(*KEY), list(KEY), "left_anti").withColumn("n", F.lit(0).cast("bigint"))
        table.upsert(merged.unionByName(gone), batch_id)
    finally:
        for part in (*persisted, local):
            part.unpersist()


def start(records: DataFrame, job: SessionJob, trigger: dict | None = None) -> StreamingQuery:
    """Keep the session table of a stream of decoded records."""
    table = job.table()

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            process_batch(batch, batch_id, table, job.gap_ms)
        finally:
            batch.unpersist()

    writer = records.select("name", "ts_ms", "seq").writeStream.foreachBatch(handle)
    return writer.option("checkpointLocation", job.checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def sessions(spark: SparkSession, job: SessionJob) -> DataFrame:
    """The sessions so far; one ends the gap after its last record."""
    return job.table().rows(spark).where("n > 0").select(
        *KEY, capped_plus(F.col("last_ms"), job.gap_ms).alias("session_end_ms"), "n", "last_seq")
