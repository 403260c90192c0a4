"""Streaming jobs over the people topic.

Every job reads a topic-shaped stream (Kafka, or an export landing as
parquet files, see :mod:`rillet.sources.topic`), removes redeliveries
by offset, decodes lines with built-in expressions, and writes each
micro-batch idempotently. Progress and keyed state live in the query's
checkpoint, so a stopped job resumes where it left off: no record is lost,
none is written twice, and keyed counts carry on.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.functions.render import pair_text
from rillet.functions.shipping import by_value
from rillet.plans.scan import Scan
from rillet.sinks.batches import write_batch
from rillet.sinks.outputs import print_lines
from rillet.sources import topic as tp
from rillet.streaming.rolling import continued
from rillet.streaming.state import StateTable
from rillet.streaming.timers import KEY_STATE, store_key_state


# Offsets of a partition are tested in runs of 2^16, each with a state of its own.
RUN_BITS = 16


def _unseen(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows of one run of offsets whose place in it is new; the state holds the ranges seen so far."""
    seen = np.array(json.loads(state.get[0]) if state.exists else [], np.int64).reshape(-1, 2)
    for pdf in chunks:
        pdf = pdf.drop_duplicates("_place")
        places = pdf["_place"].to_numpy()
        at = np.searchsorted(seen[:, 0], places, "right") - 1
        new = (at < 0) | (places > seen[at, 1]) if len(seen) else np.ones(len(pdf), bool)
        ranges = np.concatenate([seen, np.repeat(places[new], 2).reshape(-1, 2)])
        ranges = ranges[np.argsort(ranges[:, 0])]
        first = np.concatenate([[True], ranges[1:, 0] > ranges[:-1, 1] + 1])[:len(ranges)]
        last = np.concatenate([first[1:], [True]])[:len(ranges)]
        seen = np.stack([ranges[first, 0], ranges[last, 1]], axis=1)
        yield pdf[new].drop(columns="topic")
    state.update((json.dumps(seen.tolist()),))


def distinct_stream_records(stream: DataFrame, topic: str = tp.DEFAULT_TOPIC) -> DataFrame:
    """One copy of each ``(topic, partition, offset)`` of one topic, however late it comes.

    Offsets of a partition run on without large gaps, so the ranges already
    seen are a small state that never has to forget: a partition may lag by
    hours, and a copy may return after days. A partition is cut into runs of
    offsets, so a busy one is spread over tasks and none holds more than a run.

    Every column goes through Python; select those needed first.
    """
    rows = tp.of_topic(stream, topic)
    longs = [f.name for f in rows.schema if f.dataType == T.LongType() and f.name != "offset"]
    others = [c for c in rows.columns if c not in ("topic", "offset", *longs)]
    # A null would turn the long numbers next to it into floats, so a flag goes in its place.
    moved = rows.select(
        "topic", F.shiftright("offset", RUN_BITS).alias("_run"),
        F.col("offset").bitwiseAND((1 << RUN_BITS) - 1).cast("int").alias("_place"), *others,
        *[F.coalesce(c, F.lit(0)).alias(c) for c in longs], *[F.isnull(c).alias(f"_no_{c}") for c in longs])
    by_value(_unseen)
    distinct = moved.groupBy("topic", "partition", "_run").applyInPandasWithState(
        _unseen, moved.drop("topic").schema, "ranges string", "append", GroupStateTimeout.NoTimeout)
    restored = {"topic": F.lit(topic), "offset": F.shiftleft("_run", RUN_BITS).bitwiseOR(F.col("_place")),
                **{c: F.when(~F.col(f"_no_{c}"), F.col(c)) for c in longs}}
    return distinct.select(*[restored.get(c, F.col(c)).alias(c) for c in rows.columns])


@dataclass
class IngestPaths:
    """Where the ingest job keeps its outputs and its checkpoint."""

    records: str
    quarantine: str
    checkpoint: str


def start_ingest(stream: DataFrame, paths: IngestPaths, topic: str = tp.DEFAULT_TOPIC,
                 trigger: dict | None = None) -> StreamingQuery:
    """Decode the topic into a records table and a quarantine, restartably.

    Each micro-batch is decoded once (persisted for its two writes) and
    written into its own batch partition of both tables; a retried batch
    replaces its earlier attempt.
    """
    decoded = tp.decode(distinct_stream_records(stream, topic))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(tp.accepted(batch), paths.records, batch_id)
            write_batch(tp.rejected(batch), paths.quarantine, batch_id)
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_running_count(stream: DataFrame, output: str, state: str, checkpoint: str,
                        topic: str = tp.DEFAULT_TOPIC, trigger: dict | None = None
                        ) -> StreamingQuery:
    """Per decoded record, how many records its name has had so far.

    Each name's count is kept in the table ``state``; each micro-batch's rows
    are written to their own batch partition of ``output``, so stopping after
    any batch and restarting yields the rows of one unbroken run.
    """
    place = ["seq", "partition", "offset"]
    records = tp.accepted(tp.decode(distinct_stream_records(stream, topic))).select(*place, "name")
    counts = StateTable(state, "name string, n bigint")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            before = counts.rows(batch.sparkSession, before=batch_id)
            counted, changed = continued(batch, before, [Scan("n", "count", F.lit(1))], place)
            write_batch(counted, output, batch_id)
            counts.upsert(changed, batch_id)
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def value_text_stream(stream: DataFrame, topic: str = tp.DEFAULT_TOPIC) -> DataFrame:
    """Each distinct record's value as text with its position."""
    return tp.value_text(distinct_stream_records(stream, topic))


def table_sql_stream(stream: DataFrame, spark, topic: str = tp.DEFAULT_TOPIC,
                     view: str = "records") -> DataFrame:
    """Decoded records as a view, queried with SQL per micro-batch (see
    :func:`rillet.operators.transforms.numeric_tag_above_two`)."""
    from rillet.operators.transforms import NUMERIC_TAG_ABOVE_TWO_SQL

    records = tp.accepted(tp.decode(distinct_stream_records(stream, topic)))
    records.createOrReplaceTempView(view)
    return spark.sql(NUMERIC_TAG_ABOVE_TWO_SQL.format(view=view))


def start_printing(stream: DataFrame, checkpoint: str, topic: str = tp.DEFAULT_TOPIC,
                   trigger: dict | None = None, sink: str = "console",
                   **options: str) -> StreamingQuery:
    """Print name, age and tag of every decoded record, or send them to another ``sink``.

    Each record is one line on the console of the executor that holds it, with
    its values whole. ``options`` are for other sinks.
    """
    records = tp.accepted(tp.decode(distinct_stream_records(stream, topic))).select("name", "age", "tag")
    if sink == "console":
        # Spark's own console sink shows only the first rows of a micro-batch.
        lines = records.select(pair_text(*map(F.col, records.columns)).alias("line"))
        writer = lines.writeStream.foreachBatch(lambda batch, _: print_lines(batch))
    else:
        writer = records.writeStream.format(sink).options(**options)
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_state_snapshot(stream: DataFrame, table: str, checkpoint: str,
                         topic: str = tp.DEFAULT_TOPIC, delay_ms: int = 1000,
                         trigger: dict | None = None, snapshots: str | None = None) -> StreamingQuery:
    """Keep a table of each name's state, upserted by every micro-batch.

    :func:`state_snapshot` reads it, also while the stream runs. With
    ``snapshots``, every micro-batch also reads the table as it leaves it and
    writes all of it to its own batch partition of that folder.
    """
    decoded = tp.decode(distinct_stream_records(stream, topic))
    records = decoded.filter(F.col("reason").isNull())
    state = StateTable(table, KEY_STATE)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store_key_state(batch, batch_id, state, delay_ms)
            if snapshots:
                write_batch(state.rows(batch.sparkSession, before=batch_id + 1), snapshots, batch_id)
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def state_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The current state per name: n, first and last seq, and the stored deadline."""
    return StateTable(table, KEY_STATE).rows(spark)
