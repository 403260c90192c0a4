"""Folders that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for ``job`` under the session's ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; on a cluster
    that would not be shared between machines, so it is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="rillet-shared-")
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"
