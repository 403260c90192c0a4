"""Exact nearest vectors by inner product, with the threshold algorithm.

Every dimension keeps its candidates in a list sorted by value. A query reads
all lists from their best ends at once and scores whatever it meets. The inner
product of the query with the values just read bounds the score of everything
not met yet; once the worst of the best ``k`` scores beats that bound, nothing
else can enter, and reading stops.

Candidates and queries are cut into blocks, and each task searches one block of
candidates for one block of queries; the best of all blocks are then ranked.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.sources.tables import table_path

CANDIDATE_ROWS, QUERY_ROWS = 16_384, 2_048


class SortedLists:
    """Integer vectors with a sorted list for each dimension.

    Once a query has met ``most_met`` of all vectors, it reads the rest in one go:
    where no direction stands out, the bound would not stop it before. ``scored``
    counts the vectors that queries have met.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, most_met: float = 0.25):
        self.most_met, self.scored = most_met, 0
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.value = np.take_along_axis(self.vectors, self.order, axis=0)

    def best(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors without the id ``own``; ties to smaller ids."""
        n, used = len(self.ids), np.flatnonzero(query)
        seen = self.ids == own
        rows, scores = np.zeros(0, int), np.zeros(0)
        ahead = query[used] < 0
        depth, step = 0, 8
        while depth < n:
            until = min(n, depth + step)
            if not len(used) or seen.sum() > n * self.most_met:
                until = n
                met = np.flatnonzero(~seen)
            else:
                at = np.where(ahead, np.arange(depth, until)[:, None],
                              n - 1 - np.arange(depth, until)[:, None])
                met = np.unique(self.order[at, used])
                met = met[~seen[met]]
            seen[met] = True
            self.scored += len(met)
            rows = np.concatenate([rows, met])
            scores = np.concatenate([scores, self.vectors[met] @ query])
            keep = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[keep], scores[keep]
            depth, step = until, 2 * step
            edge = np.where(ahead, depth - 1, n - depth)
            if len(rows) == k and scores[-1] > self.value[edge, used] @ query[used]:
                break
        return self.ids[rows], scores


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros to ``width``."""
    lists = column.combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return out


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null if any is null or not finite."""
    ok = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.when(ok, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def best_matches(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers as
    doubles. Returns ``query_id, rank, vec_id, score``, ties to the smaller
    id; a vector is no match of its own id. Null ids and vectors take no part.
    Shorter vectors count as ending in zeros. A repeated query id is asked
    once, with its smallest vector; repeated candidates are matched each time.
    Scores are exact below 2^53.
    """
    queries = queries.where("vec_id IS NOT NULL AND vector IS NOT NULL") \
        .groupBy("vec_id").agg(F.min("vector").alias("vector"))
    candidates = candidates.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector")
    across = ceil(candidates.count() / CANDIDATE_ROWS) or 1
    down = ceil(queries.count() / QUERY_ROWS) or 1
    block = F.xxhash64(F.lit(5), "vec_id")

    def in_cells(df: DataFrame, own: int, other: int, asked: bool) -> DataFrame:
        own_block = F.pmod(block, F.lit(own))
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return df.withColumn("other", every).select(
            (F.col("other") * own + own_block if asked else own_block * other + F.col("other"))
            .alias("cell"), "vec_id", "vector")

    def search(asked: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and found.num_rows:
            width = max(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()
                        for t in (asked, found))
            lists = SortedLists(found["vec_id"].to_numpy(), _matrix(found["vector"], width))
            for own, query in zip(asked["vec_id"].to_pylist(), _matrix(asked["vector"], width)):
                ids, scores = lists.best(query, k, own)
                out.append((np.full(len(ids), own), ids, scores))
        out = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0)] * 3
        return pa.table({name: pa.array(x.astype(np.int64))
                         for name, x in zip(("query_id", "vec_id", "score"), out)})

    found = (in_cells(queries, down, across, True).groupBy("cell")
             .cogroup(in_cells(candidates, across, down, False).groupBy("cell"))
             .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth of ``embeddings`` among all others."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")) \
        .select("vec_id", whole_numbers("embedding").alias("vector"))
    return best_matches(vectors.where("vec_id % 50 = 0"), vectors)
