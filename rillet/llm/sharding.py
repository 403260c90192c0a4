"""A uniform shuffle of a table into shards of exact sizes.

Rows lie in blocks. A random matrix says how many rows each block sends to
each shard; drawing it row by row from hypergeometric distributions gives
exactly the matrices that a shuffle of all rows would. Blocks then put their
rows in random order and deal them out by their row of the matrix, and each
shard puts what it got in random order again. No step sorts the whole table,
and shard sizes differ by at most one row.
"""

from __future__ import annotations

import json
import random
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.draws import split_draw
from rillet.llm.scratch import Scratch
from rillet.sources.tables import table_path

#: Rows that one task puts in order.
BLOCK_ROWS = 200_000


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 1) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place there, from 0) to ``rows``.

    Order is random but depends only on the rows and ``seed``, so a repeated
    or restarted run agrees; equal rows may swap places. Any column may be
    null, and texts of any length are moved whole. Existing columns named ``shard``
    or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    total = rows.count()
    blocks = max(ceil(total / BLOCK_ROWS), 16)
    # Input columns travel in one, so that they may have any names.
    columns = [F.col(f"`{c}`") for c in rows.columns]
    dealt = rows.select(F.struct(*columns).alias("_row"), F.xxhash64(F.lit(seed), *columns).alias("_at")) \
        .withColumn("_block", F.pmod("_at", F.lit(blocks)).cast("int"))

    # One row of counts for each block of many rows.
    counts = {r["_block"]: r["count"] for r in dealt.groupBy("_block").count().collect()}
    rng = random.Random(seed)
    room = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = []
    for block, n in sorted(counts.items()):
        taken = split_draw(rng, room, n)
        room = [r - t for r, t in zip(room, taken)]
        matrix.append({"_block": block, "ends": [sum(taken[:j + 1]) for j in range(shards)]})
    plan = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(matrix)), "array<struct<_block: int, ends: array<bigint>>>")))

    place = F.row_number().over(Window.partitionBy("_block").orderBy(F.xxhash64("_at", F.lit(2))))
    sent = Scratch(spark, "sharding").store(
        dealt.withColumn("_place", place).join(plan, "_block")
        .withColumn("shard", F.size(F.filter("ends", lambda e: e < F.col("_place"))))
        .withColumn("_at", F.xxhash64("_at", F.lit(3)))
        .withColumn("_block", F.pmod("_at", F.lit(blocks)).cast("int")).drop("_place", "ends"))

    # A shard is ordered block by block; blocks start where the ones before end.
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = sent.groupBy("shard", "_block").count().select(
        "shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    inside = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_at"))
    return (sent.withColumn("_place", inside).join(first, ["shard", "_block"])
            .select("_row.*", "shard", (F.col("_first") + F.col("_place") - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and digest of each of ``documents``, shuffled whole into eight equal shards."""
    docs = shuffle_into_shards(spark.read.parquet(table_path(data_dir, "documents")))
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    return docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
