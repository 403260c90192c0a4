"""Mixing sources to target weights.

Sources share a word budget by weight; none gives more than its texts read
``most_epochs`` times. Each source is cut into blocks of documents. A source
takes whole blocks up to its target, then single documents of the blocks after
them until no document left fits. A tree then splits these block quotas among output shards: at
each fork a multivariate hypergeometric draw decides how many blocks of each
source go left, so every shard is a random sample of the mix and every quota
is met exactly. Blocks go to shards in random order, and documents get a
random position inside their shard.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.draws import split_draw
from rillet.llm.scratch import Scratch
from rillet.sources.tables import table_path

#: Documents in a block, on average.
BLOCK_DOCS = 200
#: Parts that one output shard is put in random order by.
SHARD_PARTS = 64


def word_count(text: str = "text") -> Column:
    """Words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: list[int], weights: list[float], budget: float, most_epochs: int) -> list[float]:
    """Share ``budget`` by weight; what exceeds a source's limit goes to the others."""
    out, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s]
    while open_:
        level = budget / sum(weights[i] for i in open_)
        full = [i for i in open_ if level * weights[i] >= most_epochs * sizes[i]]
        for i in full or open_:
            out[i] = float(most_epochs * sizes[i]) if full else level * weights[i]
            budget -= out[i] if full else 0
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A few rows known to the driver, as a table."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def split_tree(rng: random.Random, quotas: list[int], shards: int) -> list[list[int]]:
    """Blocks of each source for every shard."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    taken = split_draw(rng, quotas, sum(quotas) * left // shards)
    rest = [q - t for q, t in zip(quotas, taken)]
    return split_tree(rng, taken, left) + split_tree(rng, rest, shards - left)


def _fill(docs: DataFrame, rooms: DataFrame) -> DataFrame:
    """Documents that fill each source's room, taken in order whenever one still fits.

    ``docs`` has ``_s``, ``_block``, ``_turn`` (the block's place), ``position``
    and ``size``; ``rooms`` has ``_s``, ``_left`` words and the place ``_from``
    which to start at. Equal rows are taken together.

    Among sizes of equal bit length, all documents are taken up to the first
    that does not fit, and at most one later, smaller than all passed over. So
    one task only needs documents of the first blocks, as many as fill the room
    alone, and of blocks with a new smallest one.
    """
    rest = (docs.join(F.broadcast(rooms), "_s").where("size > 0 AND _turn >= _from")
            .groupBy("_s", "_left", "_turn", "_block", "position").agg(F.sum("size").alias("size"))
            .where("size <= _left").withColumn("_bits", F.length(F.bin("size"))))
    before = Window.partitionBy("_s", "_bits").orderBy("_turn").rowsBetween(Window.unboundedPreceding, -1)
    useful = (rest.groupBy("_s", "_left", "_bits", "_turn")
              .agg(F.sum("size").alias("_words"), F.min("size").alias("_least"))
              .withColumn("_full", F.coalesce(F.sum("_words").over(before), F.lit(0)) > F.col("_left"))
              .withColumn("_passed", F.min(F.when(F.col("_full"), F.col("_least"))).over(before))
              .where("NOT _full OR _passed IS NULL OR _least < _passed").select("_s", "_bits", "_turn"))
    return (rest.join(useful, ["_s", "_bits", "_turn"])
            .groupBy("_s", "_left", "_turn", "_block")
            .agg(F.sort_array(F.collect_list(F.struct("position", "size"))).alias("_docs"))
            .groupBy("_s", "_left")
            .agg(F.sort_array(F.collect_list(F.struct("_turn", "_block", "_docs"))).alias("_blocks"))
            .select("_s", F.explode(F.expr("""aggregate(_blocks,
                struct(_left AS room, cast(array() AS array<struct<_block: bigint, taken: array<bigint>>>) AS blocks),
                (a, b) -> aggregate(b._docs, struct(a.room AS room, cast(array() AS array<bigint>) AS taken),
                    (c, x) -> if(x.size <= c.room, struct(c.room - x.size AS room,
                                                          concat(c.taken, array(x.position)) AS taken), c),
                    c -> struct(c.room AS room, if(size(c.taken) = 0, a.blocks, concat(a.blocks, array(
                        struct(b._block AS _block, c.taken AS taken)))) AS blocks))
                ).blocks""")).alias("_b"))
            .select("_s", "_b._block", F.explode("_b.taken").alias("position")))


def plan_mix(docs: DataFrame, budget: float = 1.5, weights: tuple[float, ...] = (3, 1, 2),
             most_epochs: int = 2, shards: int = 8, seed: int = 1) -> DataFrame:
    """Decide how often, and into which shards, the mix takes each row of ``docs``.

    ``docs`` has ``source`` and ``text``. Sources in order of their names, null
    last, take ``weights`` in turn; ``budget`` is in multiples of all words.
    Adds ``size`` (words), ``source_size``, ``target``, ``shards`` (one entry
    for each time the row is taken) and ``position`` (random order inside a
    shard); columns of these names are replaced. A rerun decides alike. Rows
    without words are only taken with whole blocks. One row for each source
    reaches the driver.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "shards", "position")
    at = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "source",
                        word_count().alias("size"), at.alias("position"))
    scratch = Scratch(spark, "mixing")
    slim = scratch.store(sized.select("source", "size", "position"))

    found = sorted(slim.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("size"))
                   .collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(found))],
                   budget * sum(sizes), most_epochs)
    table = [{"_name": r["source"], "_s": i, "_blocks": 1 + r["docs"] // BLOCK_DOCS, "_words": s,
              "_target": t, "_epochs": int(t // s) if s else 0, "_part": int(t % s) if s else 0}
             for i, (r, s, t) in enumerate(zip(found, sizes, aims))]
    sources = F.broadcast(_table(spark, table, "_name: string, _s: int, _blocks: bigint, _words: bigint,"
                                               "_target: double, _epochs: int, _part: bigint"))

    def in_blocks(df: DataFrame) -> DataFrame:
        return df.join(sources, F.col("source").eqNullSafe(F.col("_name"))) \
            .withColumn("_block", F.pmod("position", "_blocks"))

    # Whole blocks, in random order, while they fit the part of a further epoch.
    turn = F.struct(F.xxhash64("_block", F.lit(seed)), "_block")
    order = Window.partitionBy("_s").orderBy(turn)
    left = F.col("_part") - F.col("_until") + F.col("_size")
    blocks = scratch.store(
        in_blocks(slim).groupBy("_s", "_block", "_epochs", "_part").agg(F.sum("size").alias("_size"))
        .withColumn("_until", F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .select("_s", "_block", "_epochs", (F.col("_until") <= F.col("_part")).alias("_whole"),
                F.when((F.col("_until") > F.col("_part")) & (left > 0), left).alias("_left")))
    fitted = scratch.store(_fill(
        in_blocks(slim).withColumn("_turn", turn),
        blocks.where("_left IS NOT NULL").select("_s", "_left", turn.alias("_from"))))

    # Quotas in blocks, split among shards, then laid out in random order.
    parts = fitted.select("_s", "_block", F.lit(True).alias("_in_part")).distinct()
    drawn = blocks.join(parts, ["_s", "_block"], "left").withColumn("_times", F.col("_epochs") + (
        F.col("_whole") & (F.col("_epochs") < most_epochs) | F.col("_in_part").isNotNull()).cast("int")) \
        .where("_times > 0")
    quotas = dict(drawn.groupBy("_s").agg(F.sum("_times")).collect())
    shares = split_tree(random.Random(seed), [quotas[k] for k in sorted(quotas)], shards)
    ends = F.broadcast(_table(spark, [{"_s": k, "_ends": [sum(x[i] for x in shares[:j + 1])
                                                          for j in range(shards)]}
                                      for i, k in enumerate(sorted(quotas))], "_s: int, _ends: array<bigint>"))
    draw = Window.partitionBy("_s").orderBy(F.xxhash64("_block", "_time", F.lit(seed)), "_block", "_time")
    placed = (drawn.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times"))))
              .withColumn("_turn", F.row_number().over(draw)).join(ends, "_s")
              .withColumn("_shard", F.size(F.filter("_ends", lambda e: e < F.col("_turn"))))
              .groupBy("_s", "_block", "_in_part")
              .agg(F.sort_array(F.collect_list(F.struct("_time", "_shard")))["_shard"].alias("_draws")))

    chosen = F.col("_in_part").isNull() | F.col("_fits").isNotNull()
    taken = F.when(chosen, F.col("_draws")).otherwise(F.slice("_draws", F.lit(1), F.col("_epochs")))
    return (in_blocks(sized).join(placed, ["_s", "_block"], "left")
            .join(F.broadcast(fitted.withColumn("_fits", F.lit(True))), ["_s", "_block", "position"], "left")
            .select("_row.*", "size", F.col("_words").alias("source_size"),
                    F.col("_target").alias("target"),
                    F.coalesce(taken, F.array().cast("array<int>")).alias("shards"), "position"))


def draw_mix(plan: DataFrame, shard_parts: int = SHARD_PARTS) -> DataFrame:
    """The mix that :func:`plan_mix` planned: each row as often as it is taken.

    ``shard`` takes the place of ``shards``. Each shard's rows are dealt at
    random to its parts and lie in random order there. A task sorts one part, so
    give more ``shard_parts`` where a shard holds more than some ten gigabytes.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in plan.columns if c not in ("shards", "shard")]).alias("_row")
    return (plan.select(row, F.posexplode("shards").alias("_copy", "shard"))
            .withColumn("_at", F.xxhash64("_row.position", "_copy"))
            .repartition("shard", F.pmod("_at", F.lit(shard_parts)))
            .sortWithinPartitions("shard", "_at").select("_row.*", "shard"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document in a mix of one and a half times all words."""
    plan = plan_mix(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text"))
    row = ["doc_id", "size", "source_size", "target", "position"]
    # Counted through a union: right under a sum, Spark would leave out the mix's random order.
    counted = (draw_mix(plan).select(*row, word_count().alias("_words"), F.lit(0).alias("_rows"))
               .unionAll(plan.select(*row, F.lit(0).cast("bigint"), F.lit(1)))
               .groupBy(*row).agg(F.sum("_words").alias("_words"), F.sum("_rows").cast("int").alias("_rows")))
    # Equal documents are taken equally often.
    return counted.select(*row[:-1], F.explode(F.expr("array_repeat(_words div _rows, _rows)")).alias("taken"))
