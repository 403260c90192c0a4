"""A table with one row per key, upserted by the micro-batches of a stream.

A micro-batch writes only the rows it changed, into its own batch partition
of ``changes``. Every few micro-batches all current rows are written together
into ``whole``, so reading the table costs the same however long the stream
has run. A retried micro-batch reads the table as it stood before its first
attempt and replaces what that attempt wrote.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sinks.batches import BATCH_COLUMN, batch_ids, drop_batches, read_batches, write_batch

AFTER_ALL = 1 << 62


class StateTable:
    """The state of a stream's keys under ``path``.

    ``schema`` names ``key``, one column or several, and the state columns. All rows are written
    together every ``whole_every`` micro-batches. Folders that this object
    wrote are deleted once no retry can read them; those of an earlier run stay.
    """

    def __init__(self, path: str, schema: str, key: str | Sequence[str] = "name",
                 whole_every: int = 20):
        self.changes, self.whole = f"{path.rstrip('/')}/changes", f"{path.rstrip('/')}/whole"
        self.schema, self.whole_every = schema, whole_every
        self.key = [key] if isinstance(key, str) else list(key)
        self._written: set[tuple[str, int]] = set()

    def rows(self, spark: SparkSession, before: int = AFTER_ALL) -> DataFrame:
        """One row per key: the table before micro-batch ``before``, or as it is now."""
        return self._merged(spark, self._last_whole(spark, before), before)

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Replace the rows of the keys in ``changed``, which holds each key once."""
        spark = changed.sparkSession
        last = self._last_whole(spark, batch_id)
        self._write(changed, self.changes, batch_id)
        if batch_id - last >= self.whole_every:
            self._write(self._merged(spark, last, batch_id + 1), self.whole, batch_id)
        # This micro-batch read from ``last`` on, so no retry reads what lies before.
        stale = {(path, v) for path, v in self._written
                 if v < last or (v == last and path == self.changes)}
        for path, version in stale:
            drop_batches(spark, path, [version])
        self._written -= stale

    def _write(self, rows: DataFrame, path: str, batch_id: int) -> None:
        write_batch(rows, path, batch_id)
        self._written.add((path, batch_id))

    def _last_whole(self, spark: SparkSession, before: int) -> int:
        return max((v for v in batch_ids(spark, self.whole) if v < before), default=-1)

    def _merged(self, spark: SparkSession, last: int, before: int) -> DataFrame:
        batch = F.col(BATCH_COLUMN)
        wanted = {self.whole: (batch == last, lambda v: v == last),
                  self.changes: ((batch > last) & (batch < before), lambda v: last < v < before)}
        versions = {path: sum(map(among, batch_ids(spark, path))) for path, (_, among) in wanted.items()}
        stored = [read_batches(spark, path, schema=self.schema, keep_batch=True).where(wanted[path][0])
                  for path, count in versions.items() if count]
        if not stored:
            # The limit lets Spark leave out joins with a table that has no rows yet.
            return spark.createDataFrame([], self.schema).limit(0)
        rows = reduce(DataFrame.unionByName, stored)
        state = [c for c in rows.columns if c not in (*self.key, BATCH_COLUMN)]
        if sum(versions.values()) == 1:
            # One micro-batch writes each key once.
            return rows.select(*self.key, *state)
        return (rows.groupBy(*self.key).agg(F.max_by(F.struct(*state), BATCH_COLUMN).alias("_state"))
                .select(*self.key, "_state.*"))
