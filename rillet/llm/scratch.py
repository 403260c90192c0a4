"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder; on a cluster that
    would not be shared between machines, so it is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="rillet-shared-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root


class Scratch:
    """Tables written once and read back, so that a lost executor costs a re-read.

    ``store`` computes a DataFrame and returns it as read from its files.
    ``drop`` deletes stored tables that nothing reads any more. Tables that a
    returned result still reads stay in the checkpoint folder.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_folder(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self.paths: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.paths)}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(out)] = (out, path)
        return out

    def drop(self, *tables: DataFrame) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            folder = jvm.org.apache.hadoop.fs.Path(self.paths[id(table)][1])
            folder.getFileSystem(conf).delete(folder, True)
