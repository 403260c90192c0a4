"""Idempotent micro-batch writers and batch-mode sinks.

A stream's ``foreachBatch`` handler can run again for the same batch id
after a failure. Writing each batch into its own ``batch_id=N`` partition
with dynamic partition overwrite makes a retry replace what the failed
attempt wrote, so the table holds every batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch into ``path/batch_id=N``, replacing a previous attempt."""
    (df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN)
     .format(fmt)
     .save(path))


def read_batches(spark, path: str, fmt: str = "parquet", schema: str | None = None,
                 keep_batch: bool = False) -> DataFrame:
    """Everything written by :func:`write_batch`.

    Give ``schema`` (without the batch column) when every batch may have been
    empty: empty batches leave no files to infer a schema from.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} bigint")
    df = reader.load(path)
    return df if keep_batch else df.drop(BATCH_COLUMN)


def batch_ids(spark, path: str) -> list[int]:
    """Batch ids with a ``batch_id=N`` folder under ``path``, ascending (a listing only)."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    prefix = f"{BATCH_COLUMN}="
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))


def drop_batches(spark, path: str, batch_ids) -> None:
    """Delete the ``batch_id=N`` folders of ``path`` for ``batch_ids``.

    Goes through the Hadoop file system of the path, so it works on any store
    Spark writes to. Callers pass only batches they wrote themselves.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for batch_id in batch_ids:
        folder = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")
        folder.getFileSystem(conf).delete(folder, True)
