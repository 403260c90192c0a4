"""Near-duplicate documents by bottom-k sketches of their word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold; a group is everything reachable over links, and its
smallest id stays. The steps:

1. One hash function orders all shingles; a document's sketch is its ``k``
   smallest hashes. Documents with equal sets are one node from here on.
2. Inverted lists of the retained values bring together sketches that
   overlap. Two similar sketches share at least ``least_overlap`` values, so
   each needs only its rarest ``k - least_overlap + 1`` values in the lists,
   and frequent shingles rarely bring strangers together.
3. Within a list, the overlap of two sketches, estimated from 256-bit
   images of them, decides whether they may be similar. Everything connected
   that way forms a family.
4. Within a family, links are confirmed on the full shingle sets.

Lists and families too large for one task are cut into blocks, and every pair
of blocks is compared in a task of its own. In steps 3 and 4 a task emits only
links that connect its items, never all pairs.
"""

from __future__ import annotations

from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.graph import components, forest
from rillet.llm.scratch import Scratch
from rillet.llm.words import distinct_per_doc, pieces, shingles, split_words
from rillet.sources.tables import table_path

#: Values retained per document.
SKETCH = 32
#: Rows of inverted lists, or shingles of families, that one task holds at once.
LIST_ROWS, FAMILY_SHINGLES = 50_000, 1_000_000
#: Values that hashed ids take; their list is broadcast.
ID_HASHES = 1 << 20


def least_overlap(size: int, percent: int, miss: float = 1e-6) -> int:
    """Values that sketches of similar sets share, but for a chance below ``miss``.

    ``size`` is the number of retained values. Sets small enough to be
    retained whole give an exact bound. Otherwise each of the smallest values
    of the union lies in both sets with the probability of their similarity.
    """
    share = percent / 100
    total, bound = 0.0, 0
    while True:
        total += comb(SKETCH, bound) * share**bound * (1 - share) ** (SKETCH - bound)
        if total > miss:
            break
        bound += 1
    return -(-percent * size // 100) if size <= SKETCH * share else min(bound, size)


def _sets(texts: pa.Array, width: int):
    words = split_words(texts)
    doc, value = distinct_per_doc(*shingles(words, words.hashes(), width))
    return np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=words.n_docs))]), value


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document: set size, a 128-bit fingerprint of the set, sketch and its bit image.

    Expects ``doc_id`` and ``text``; a null text is empty.
    """
    def rows(batches):
        for batch in pieces(batches):
            ends, value = _sets(batch.column("text"), width)
            first, count = ends[:-1], np.diff(ends)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(v)])
                    for v in (value, value * (value | np.uint64(1)))]
            kept = np.minimum(count, SKETCH)
            at = np.repeat(first - np.cumsum(kept) + kept, kept) + np.arange(kept.sum())
            low = value[at]
            bits = np.zeros((len(count), 256), np.uint8)
            bits[np.repeat(np.arange(len(count)), kept), low >> np.uint64(8) & np.uint64(255)] = 1
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(count.astype(np.int64)),
                *(pa.array((s[ends[1:]] - s[first]).view(np.int64)) for s in sums),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)]), pa.int32()),
                                         pa.array(low.view(np.int64))),
                pa.array([b.tobytes() for b in np.packbits(bits, axis=1)], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bits"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint,"
              "sketch array<bigint>, bits binary")


def _in_blocks(df: DataFrame, key: str, item: str, blocks: Column, tasks: int) -> DataFrame:
    """Add ``cell`` and ``task``: rows of one ``key`` and ``cell`` are compared together.

    A key of several ``blocks`` gives one cell for each pair of blocks.
    """
    b = blocks.cast("int")
    own = F.pmod(F.xxhash64(F.lit(7), item), b).cast("int")
    cells = F.transform(F.sequence(F.lit(0), b - 1),
                        lambda j: F.least(own, j) * b + F.greatest(own, j))
    return (df.withColumn("cell", F.explode(F.when(b > 1, cells).otherwise(F.array(F.lit(0)))))
            .withColumn("task", F.pmod(F.xxhash64(key, "cell"), F.lit(tasks))))


def _groups(table: pa.Table, key: str):
    """The table sorted by key and cell, and the row ranges of its groups."""
    table = table.sort_by([(key, "ascending"), ("cell", "ascending")]).combine_chunks()
    k, c = table[key].to_numpy(), table["cell"].to_numpy()
    cuts = np.flatnonzero((k[1:] != k[:-1]) | (c[1:] != c[:-1])) + 1
    return table, np.concatenate([[0], cuts, [len(k)]])


def _linked(node: np.ndarray, a: list, b: list) -> pa.Table:
    a = np.concatenate(a) if a else np.zeros(0, int)
    b = np.concatenate(b) if b else np.zeros(0, int)
    return pa.table({"a": node[a], "b": node[b]})


def _candidate_links(nodes: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links between sketches whose estimated overlap allows similar sets."""
    least = np.array([least_overlap(m, percent) for m in range(SKETCH + 1)])
    value = nodes.select("node", F.explode("sketch").alias("value"))
    shared = value.join(value.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1"),
                        "value")
    retained = F.least("n_shingles", F.lit(SKETCH)).cast("int")
    needed = retained - F.element_at(F.lit([int(x) for x in least]), retained + 1) + 1
    listed = (shared.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("docs", "value")))
                                         .alias("shared"))
              .join(nodes.select("node", "n_shingles", "bits"), "node")
              # Values of one document only come first and need no list.
              .withColumn("take", needed - retained + F.size("shared")).where("take > 0")
              .select("node", "n_shingles", "bits",
                      F.explode(F.slice("shared", F.lit(1), F.col("take"))).alias("v"))
              .select("node", "n_shingles", "bits", "v.value", "v.docs"))
    listed = scratch.store(listed)
    tasks = ceil(listed.count() / LIST_ROWS) or 1

    def compare(table: pa.Table) -> pa.Table:
        table, cuts = _groups(table, "value")
        node, size = table["node"].to_numpy(), table["n_shingles"].to_numpy()
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(-1, 4)
        spare = np.minimum(size, SKETCH) - least[np.minimum(size, SKETCH)]

        def alike(i, j):
            x, y = bits[i], bits[j]
            fits = 100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])
            return (fits & (np.bitwise_count(x & ~y).sum(-1) <= spare[i])
                    & (np.bitwise_count(y & ~x).sum(-1) <= spare[j]))

        # All lists at once against their first rows; the rest only where some differ.
        head = np.repeat(cuts[:-1], np.diff(cuts))
        every = np.arange(len(head))
        hit = alike(head, every)
        a, b = [head[hit & (head != every)]], [every[hit & (head != every)]]
        misses = np.add.reduceat(~hit, cuts[:-1])
        for g in np.flatnonzero((misses > 0) & (np.diff(cuts) > 2)):
            first, last = cuts[g], cuts[g + 1]
            for i, found in forest(last - first, lambda i, rest: alike(first + i, first + rest)):
                a.append(np.full(len(found), first + i))
                b.append(first + found)
        return _linked(node, a, b)

    return (_in_blocks(listed, "value", "node", F.ceil(F.col("docs") / LIST_ROWS), tasks)
            .groupBy("task").applyInArrow(compare, "a bigint, b bigint").distinct())


def _confirmed_links(docs: DataFrame, family: DataFrame, width: int, percent: int,
                     scratch: Scratch) -> DataFrame:
    """Links within families (``node, n_shingles, family``), on full shingle sets."""
    sizes = family.groupBy("family").agg(F.sum("n_shingles").alias("weight"))
    tasks = ceil((sizes.agg(F.sum("weight")).first()[0] or 0) / FAMILY_SHINGLES) or 1
    # A short list of hashed ids spares most other texts the shuffle.
    short = F.pmod(F.xxhash64("node"), F.lit(ID_HASHES)).cast("int").alias("short")
    texts = (docs.select(F.col("doc_id").cast("bigint").alias("node"), F.col("text").cast("string"))
             .withColumn("short", short)
             .join(F.broadcast(family.select(short).distinct()), "short", "left_semi")
             .join(family.join(sizes, "family"), "node"))

    def compare(table: pa.Table) -> pa.Table:
        table, cuts = _groups(table, "family")
        node, a, b = table["node"].to_numpy(), [], []
        for first, last in zip(cuts, cuts[1:]):
            ends, value = _sets(table["text"].slice(first, last - first), width)
            _, value = np.unique(value, return_inverse=True)
            size = np.diff(ends)
            member = np.zeros(value.max(initial=-1) + 1, bool)

            def alike(i, rest):
                own = value[ends[i]:ends[i + 1]]
                member[own] = True
                fits = 100 * np.minimum(size[i], size[rest]) >= percent * np.maximum(size[i], size[rest])
                both = np.zeros(len(rest), np.int64)
                some = rest[fits & (size[rest] > 0)]
                if len(some):
                    n = size[some]
                    start = np.cumsum(n) - n
                    at = np.repeat(ends[some] - start, n) + np.arange(n.sum())
                    both[fits & (size[rest] > 0)] = np.add.reduceat(member[value[at]], start,
                                                                   dtype=np.int64)
                member[own] = False
                return fits & (both > 0) & (100 * both >= percent * (size[i] + size[rest] - both))

            for i, found in forest(last - first, alike):
                a.append(np.full(len(found), first + i))
                b.append(first + found)
        return _linked(node, a, b)

    return (_in_blocks(texts, "family", "node", F.ceil(F.col("weight") / FAMILY_SHINGLES), tasks)
            .select("task", "cell", "family", "node", "text")
            .groupBy("task").applyInArrow(compare, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are ``percent`` similar.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of
    ``docs`` (columns ``doc_id`` and ``text``; others are ignored). Words are
    compared with A-Z in lower case. A text with fewer words than ``width`` is
    one shingle; a text without words, or null, has none and is a group of its
    own. Rows that repeat a ``doc_id`` share one group. Rows with a null
    ``doc_id`` join a group only through an equal set under an id; otherwise
    their ``component_id`` is null and they are kept.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = scratch.store(sketches(docs, width))
    same = ["n_shingles", "set_a", "set_b"]
    nodes = scratch.store(rows.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                          .agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch"),
                               F.first("bits").alias("bits")))
    similar = components(_candidate_links(nodes, percent, scratch), scratch)
    family = scratch.store(similar.withColumnRenamed("component", "family")
                           .join(nodes.select("node", "n_shingles"), "node"))
    group = components(_confirmed_links(docs, family, width, percent, scratch), scratch)
    named = (nodes.select(*same, "node").join(group, "node", "left")
             .select(*same, F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (rows.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on two-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), width=2)
