"""Streaming ingest of rolled log files into a typed log table.

New files are picked up as they land; each micro-batch is parsed with the
layout expression once and split into the log table and a quarantine of
rejected lines, both written idempotently per batch. The file source
records finished files in the checkpoint, so a restart does not read them
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet import schemas
from rillet.operators import logs
from rillet.sinks.batches import write_batch


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Log lines landing as parquet files of ``(line_id, file, value)``."""
    reader = spark.readStream.schema(schemas.LOG_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_log_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append parsed lines to ``table`` and rejected ones to ``quarantine``."""
    parsed = logs.parse_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ok = batch.filter(F.col("reason").isNull()).select(
                *[f.name for f in schemas.LOG_TABLE.fields])
            bad = batch.filter(F.col("reason").isNotNull()).select(
                "line_id", "file", "value", "reason")
            write_batch(ok, table, batch_id)
            write_batch(bad, quarantine, batch_id)
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
