"""Near-duplicate texts by 64-bit fingerprints that differ in few bits.

A text's fingerprint has a bit set where more than half of its shingles' hashes
have it set, so similar texts get close fingerprints. Close pairs are found
through anchor points, the words of a covering code:

1. Of three segments of a fingerprint, at least one holds no more than a third of
   the differing bits. In each segment, the anchors are the values whose first 15
   bits are a word of the Hamming code; every value is at most one bit away from
   an anchor.
2. A fingerprint goes to every anchor within that covering radius plus the
   segment's share of differing bits. So two close fingerprints meet at the
   anchor next to either of them.
3. Each anchor's fingerprints are compared with each other, and only links that
   connect them are passed on.

Equal fingerprints are one from the start. An anchor that more fingerprints meet
at than one task should hold is divided once more: of five pieces of two close
fingerprints, one is equal.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rillet.llm.graph import components, forest
from rillet.llm.scratch import Scratch
from rillet.llm.words import pieces
from rillet.sources.tables import table_path

#: First bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Bits of a segment that the code covers, and the distance within which it does.
CODED, RADIUS = 15, 1
#: Fingerprints of one anchor, and rows of several, that one task holds at once.
ANCHOR_ROWS, TASK_ROWS = 1_000_000, 500_000
#: Up to this size, groups are compared side by side with others.
SMALL = 128


def fingerprint(text: str | None, width: int = 4, seed: int = 42) -> int:
    """The fingerprint of a text's ``width``-word shingles, repeats included; 0 without words.

    Words have A-Z in lower case. A text with fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.concatenate([[0], end[:-1] + 1])
    start, end = start[:max(len(words) - width + 1, 1)], end[min(width, len(words)) - 1:]
    count = np.zeros(64, np.int64)
    for k in range(0, len(start), 1 << 16):
        hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in
                           zip(start[k:k + (1 << 16)].tolist(), end[k:k + (1 << 16)].tolist())], "<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * count > len(start), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed number, of every row."""
    def rows(batches):
        for batch in pieces(batches):
            found = np.array([fingerprint(t.as_py(), width) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(rows, "doc_id bigint, print bigint")


def _syndrome(value: np.ndarray) -> np.ndarray:
    """Which bit, counted from 1, leads from a value to the nearest code word; 0 at a code word."""
    out = np.zeros(np.shape(value), np.int64)
    for bit in range(CODED):
        out ^= np.where(value >> bit & 1, bit + 1, 0)
    return out


def _ways(length: int, reach: int) -> list[np.ndarray]:
    """For each syndrome, the sets of at most ``reach`` bits that lead to an anchor when flipped."""
    flips = np.array([sum(1 << b for b in bits) for n in range(reach + 1)
                      for bits in combinations(range(length), n)])
    return [flips[_syndrome(flips) == s] for s in range(CODED + 1)]


def anchors(prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor that each fingerprint goes to: the fingerprint's position and the anchor's number."""
    at, found = [], []
    for k, (first, length) in enumerate(SEGMENTS):
        value = (prints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & (1 << length) - 1
        syndrome = _syndrome(value)
        for s, ways in enumerate(_ways(length, RADIUS + most_bits // len(SEGMENTS))):
            own = np.flatnonzero(syndrome == s)
            at.append(np.repeat(own, len(ways)))
            found.append((value[own, None] ^ ways).ravel() * len(SEGMENTS) + k)
    return np.concatenate(at), np.concatenate(found)


def close_pairs(group: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect close fingerprints of equal ``group``."""
    order = np.argsort(group, kind="stable")
    group, prints = group[order], prints[order]
    cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    size = np.diff(cuts)
    left = np.repeat(np.where(size <= SMALL, cuts[1:], 0), size)
    a, b, step, here = [], [], 1, np.arange(len(group))
    while len(here := here[here + step < left[here]]):
        close = here[np.bitwise_count(prints[here] ^ prints[here + step]) <= most_bits]
        a.append(close)
        b.append(close + step)
        step += 1
    for k in np.flatnonzero(size > SMALL):
        own = prints[cuts[k]:cuts[k + 1]]
        for i, hit in forest(len(own), lambda i, rest: np.bitwise_count(own[i] ^ own[rest]) <= most_bits):
            a.append(np.full(len(hit), cuts[k] + i))
            b.append(cuts[k] + hit)
    return tuple(order[np.concatenate(x)] if x else np.zeros(0, int) for x in (a, b))


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of items 0 to ``n`` - 1 that each is connected to by the links ``a``-``b``."""
    low = np.arange(n)
    while True:
        new, least = low.copy(), np.minimum(low[a], low[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _links(nodes: DataFrame, most_bits: int, scratch: Scratch) -> DataFrame:
    """Links ``a``, ``b`` that connect all close fingerprints of ``nodes`` (column ``print``)."""
    def place(batches):
        for batch in batches:
            prints = batch.column("print").to_numpy()
            for k in range(0, len(prints), 1 << 14):
                at, anchor = anchors(prints[k:k + (1 << 14)], most_bits)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(prints[k + at])], ["anchor", "print"])

    placed = scratch.store(nodes.select("print").mapInArrow(place, "anchor bigint, print bigint"))
    tasks = ceil(placed.count() / TASK_ROWS) or 1
    full = placed.groupBy("anchor").count().where(F.col("count") > ANCHOR_ROWS).select("anchor", F.lit(1).alias("full"))
    n = most_bits + 1
    edges = [64 * k // n for k in range(n + 1)]
    parts = F.array(*[F.struct(F.lit(k).alias("k"), F.shiftrightunsigned("print", x).bitwiseAND(F.lit((1 << y - x) - 1))
                               .alias("piece")) for k, (x, y) in enumerate(zip(edges, edges[1:]))])
    whole = F.array(F.struct(F.lit(-1).alias("k"), F.lit(0).cast("bigint").alias("piece")))
    dealt = (placed.join(full, "anchor", "left")
             .select("anchor", "print", F.explode(F.when(F.col("full") == 1, parts).otherwise(whole)).alias("part"))
             .select(F.xxhash64("anchor", "part").alias("cell"), "print")
             .withColumn("task", F.pmod("cell", F.lit(tasks))))

    def compare(table: pa.Table) -> pa.Table:
        cell = np.unique(table["cell"].to_numpy(), return_inverse=True)[1]
        nodes, node = np.unique(table["print"].to_numpy(), return_inverse=True)
        prints = nodes[node].view(np.uint64)
        # Rows of large cells only need comparing where a piece is equal.
        large = np.bincount(cell)[cell] > SMALL
        found = [(np.flatnonzero(~large), cell[~large])]
        rows = np.flatnonzero(large)
        for k in range(n if len(rows) else 0):
            first, last = edges[k:k + 2]
            piece = prints[rows] >> np.uint64(first) & np.uint64((1 << last - first) - 1)
            found.append((rows, np.unique(cell[rows] << 32 | piece.astype(np.int64), return_inverse=True)[1]))
        pairs = [tuple(rows[x] for x in close_pairs(group, prints[rows], most_bits)) for rows, group in found]
        low = spanning(*(node[np.concatenate(x)] for x in zip(*pairs)), len(nodes))
        linked = np.flatnonzero(low < np.arange(len(low)))
        return pa.table({"a": nodes[linked], "b": nodes[low[linked]]})

    return dealt.groupBy("task").applyInArrow(compare, "a bigint, b bigint").distinct()


def similar_prints(docs: DataFrame, most_bits: int = 4, width: int = 4) -> DataFrame:
    """Group the rows of ``docs`` whose fingerprints are connected by steps of at most ``most_bits`` bits.

    ``most_bits`` is 1 to 11. ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``fingerprint`` in 16 hexadecimal digits and ``component_id``, the
    smallest id of the group, for every row. A null, empty or blank text has
    fingerprint zero and is linked like any other; texts of any length are read
    whole. Rows without an id link others, and get the id of their group, which
    is null if no row of it has one.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    rows = scratch.store(fingerprints(docs, width))
    nodes = scratch.store(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    group = components(_links(nodes, most_bits, scratch), scratch)
    named = nodes.join(group.withColumnRenamed("node", "print"), "print", "left") \
        .withColumn("component", F.coalesce("component", "print"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Read back from a table, so that Spark can split the rows of a print that many texts share.
    named = scratch.store(named.join(first, "component").select("print", "component_id"))
    return rows.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of ``documents`` and the groups that they form."""
    return similar_prints(spark.read.parquet(table_path(data_dir, "documents")))
