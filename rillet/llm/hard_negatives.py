"""Hard negatives: rows of another label that score close to an anchor's positives.

Scores are inner products of whole numbers. Several candidates share one
multiplication: their components, made non-negative, lie in separate fields of
one wide number, each field long enough for a whole inner product. So one
product with an anchor's component serves all fields, and the sums come out
exact when the fields are read back.

An anchor's positives are its best rows of its own label, so anchors first meet
only rows of their label. Then they meet all rows, and each positive's score
sets the range in which its negatives lie. Anchors and candidates meet in blocks;
a task searches one block of candidates for one block of anchors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.scratch import Scratch

#: Rows of a block of anchors and of one of candidates, and anchors scored at once.
ANCHOR_ROWS, CANDIDATE_ROWS, STEP = 2_048, 16_384, 64
#: Whole numbers below 2 to this power are exact as doubles, which processors multiply fastest.
EXACT_BITS = 53


class PackedVectors:
    """Vectors of whole numbers, several to a row of wide numbers."""

    def __init__(self, vectors: np.ndarray, least: float, most: float):
        """``least`` and ``most`` bound the components that vectors will be multiplied with."""
        self.count, width = vectors.shape
        self.shift, self.least = vectors.min(initial=0), least
        self.sums = vectors.sum(1) + 0.0
        largest = int(most - least) * int(vectors.max(initial=0) - self.shift) * width
        self.bits = max(largest.bit_length(), 1)
        self.fields = EXACT_BITS // self.bits
        if not self.fields:
            self.packed = vectors.astype(np.int64)
            return
        filled = np.zeros((-(-self.count // self.fields) * self.fields, width))
        filled[:self.count] = vectors - self.shift
        # Candidate k of a row lies in the bits from k * bits on.
        place = 2.0 ** (self.bits * np.arange(self.fields))
        self.packed = np.einsum("rfw,f->rw", filled.reshape(-1, self.fields, width), place)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Exact inner products of all anchors (rows) with all vectors (columns)."""
        if not self.fields:
            return anchors.astype(np.int64) @ self.packed.T
        wide = ((anchors - self.least) @ self.packed.T).astype(np.int64)
        fields = wide[:, :, None] >> self.bits * np.arange(self.fields) & (1 << self.bits) - 1
        plain = fields.reshape(len(anchors), -1)[:, :self.count]
        # Takes out what making components non-negative has added.
        extra = (self.least * (self.sums - self.shift * anchors.shape[1])
                 + self.shift * anchors.sum(1, keepdims=True))
        return plain + extra.astype(np.int64)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros to ``width``."""
    lists = column.combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return out


def _highest(scores: np.ndarray, allowed: np.ndarray, k: int):
    """Row and column of the ``k`` highest allowed scores of each row; ties go to the left."""
    none = np.iinfo(np.int64).min
    scores, rows = np.where(allowed, scores, none), np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        best = scores.argmax(1)
        found = scores[rows, best] > none
        yield rows[found], best[found]
        scores[rows, best] = none


def _meet(anchors: DataFrame, candidates: DataFrame, by: list[Column], search, schema: str) -> DataFrame:
    """Apply ``search`` to each pair of a block of anchors and one of candidates with equal ``by``.

    ``search(anchors, candidates, scores)`` gets tables, candidates in order of
    their ids, and the scores of some anchors; it yields the result's columns.
    """
    def sized(df: DataFrame, rows: int, name: str) -> DataFrame:
        return df.groupBy(*by).agg(F.ceil(F.count("*") / rows).alias(name))

    keys = [f"_by{k}" for k in range(len(by))]
    by = [c.alias(k) for c, k in zip(by, keys)]
    blocks = sized(anchors, ANCHOR_ROWS, "_down").join(sized(candidates, CANDIDATE_ROWS, "_across"), keys)

    def in_blocks(df: DataFrame, own: str, other: str) -> DataFrame:
        # New names for the columns tell both sides apart, which may come from one table.
        return (df.select(*[F.col(c).alias(c) for c in df.columns], *by).join(blocks, keys)
                .withColumn(own, F.pmod(F.xxhash64(F.lit(3), "vec_id"), own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)))
                .groupBy(*keys, "_down", "_across"))

    names = [f.split()[0] for f in schema.split(", ")]

    def cell(asked: pa.Table, found: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] * len(names)]
        if asked.num_rows and found.num_rows:
            found = found.sort_by("vec_id")
            width = max(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max() for t in (asked, found))
            vectors = _matrix(asked["vector"], width)
            packed = PackedVectors(_matrix(found["vector"], width), vectors.min(initial=0), vectors.max(initial=0))
            for k in range(0, len(vectors), STEP):
                out += search(asked.slice(k, STEP), found, packed.scores(vectors[k:k + STEP]))
        return pa.table({n: pa.array(np.concatenate(x).astype(np.int64)) for n, x in zip(names, zip(*out))})

    return in_blocks(anchors, "_down", "_across").cogroup(in_blocks(candidates, "_across", "_down")) \
        .applyInArrow(cell, schema)


def _ids(table: pa.Table, column: str = "vec_id") -> np.ndarray:
    return table[column].to_numpy()


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """The best ``negatives`` of another label for each anchor and each of its ``positives``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole
    numbers as doubles; other columns are ignored, and rows with a null in these
    take no part. A negative scores between the two ``percent`` of the
    positive's score. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; higher scores come first, ties go to the
    smaller id. An anchor is no match of its own id. A repeated anchor id is
    asked once, with its smallest label and vector; repeated candidates are found
    each time. Shorter vectors count as ending in zeros. Scores must stay below
    2^63.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL") \
        .select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), "vector")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")) \
        .select("vec_id", "own.*")

    def like(asked: pa.Table, found: pa.Table, scores: np.ndarray):
        own, other = _ids(asked), _ids(found)
        for a, b in _highest(scores, own[:, None] != other, positives):
            yield own[a], other[b], scores[a, b]

    def first(found: DataFrame, n: int, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    best = scratch.store(first(_meet(anchors, rows, [F.col("label")], like,
                                     "anchor_id bigint, vec_id bigint, score bigint"), positives, "anchor_id"))
    asked = anchors.join(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score")).alias("positive")), "vec_id")

    def unlike(asked: pa.Table, found: pa.Table, scores: np.ndarray):
        labels = pa.concat_arrays([t["label"].combine_chunks() for t in (asked, found)]).dictionary_encode().indices
        label, own, other = labels.to_numpy(), _ids(asked), _ids(found)
        differs = label[:len(own), None] != label[len(own):]
        near = [{x["rank"]: (x["id"], x["score"]) for x in row} for row in asked["positive"].to_pylist()]
        for k in range(1, positives + 1):
            some = np.array([i for i, row in enumerate(near) if k in row], int)
            if not len(some):
                break
            positive, score = np.array([near[i][k] for i in some.tolist()], np.int64).T
            low, high = (np.array([f(p * int(s)) for s in score]) for p, f in (
                (percent[0], lambda x: -(-x // 100)), (percent[1], lambda x: x // 100)))
            here = scores[some]
            allowed = differs[some] & (here >= low[:, None]) & (here <= high[:, None])
            for a, b in _highest(here, allowed, negatives):
                yield own[some[a]], positive[a], score[a], other[b], here[a, b]

    found = _meet(asked, rows, [F.lit(0)], unlike, "anchor_id bigint, positive_id bigint, positive_score bigint, "
                                                   "vec_id bigint, score bigint")
    return first(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
