"""Packing documents into training sequences of a fixed length.

Best-fit decreasing: documents longer than a window are first cut into full
windows; the remainders, longest first, each go into the fullest window that
still has room. A segment tree over remaining capacities finds that window in
a few steps however many are open.

Every task packs its own documents while it encodes them, so texts are never
shuffled; each task leaves at most a few windows partly filled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tokens import encode_by_word, tokenizer_file
from rillet.llm.words import pieces
from rillet.sources.tables import table_path

#: Tokens of remainders that a task holds before it packs them.
HELD_TOKENS = 1_000_000

SCHEMA = ("doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint,"
          "sequence_id bigint, offset bigint")


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree of counts."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.ids: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, room: int, n: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += n
            at >>= 1

    def put(self, room: int, window: int) -> None:
        if room:
            self.ids[room].append(window)
            self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, window) for the least room of at least ``size``."""
        at = size + self.leaves
        while not self.count[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._add(room, -1)
        return room, self.ids[room].pop()


def best_fit(sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each item, longest items first, and the windows used."""
    where, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    windows, used = OpenWindows(window), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = windows.take(size)
        if found is None:
            found, used = (window, used), used + 1
        room, where[i] = found
        offset[i] = window - room
        windows.put(room - size, int(where[i]))
    return where, offset, used


def pack_documents(docs: DataFrame, window: int = 2048, end_id: int = 1,
                   tokenizer: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and pack them into sequences of ``window`` ids.

    Returns one row for each piece of a document: its position ``start`` in
    the document's ``doc_tokens`` ids (``end_id`` closes every document), its
    ids as little-endian 32-bit integers, and its place in a sequence. A null
    or empty text is its end alone. Repeated rows are packed each time. A
    sequence's id holds the number of the task that packed it.
    """
    definition = tokenizer_file(tokenizer, folder)

    def rows(batches):
        task = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
        used, held, tokens = 0, [], 0

        def out(found, where, offset):
            doc, start, ids, total = zip(*found)
            return pa.RecordBatch.from_arrays([
                pa.array(doc, pa.int64()), pa.array(start, pa.int64()),
                pa.array([len(x) for x in ids], pa.int64()),
                pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(total, pa.int64()),
                pa.array(task + where), pa.array(offset)],
                ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

        def packed():
            where, offset, n = best_fit(np.array([len(x[2]) for x in held]), window)
            for a in range(0, len(held), 4096):
                b = a + 4096
                yield out(held[a:b], used + where[a:b], offset[a:b])
            return n

        for batch in pieces(batches, most_bytes=6 << 20):
            ids, ends = encode_by_word(batch.column("text"), definition)
            full = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), ends, ends[1:]):
                own = np.append(ids[a:b], np.uint32(end_id))
                for start in range(0, len(own), window):
                    part = own[start:start + window]
                    # A remainder must not keep its whole document in memory.
                    piece = (doc, start, part if len(part) in (window, len(own)) else part.copy(), len(own))
                    (full if len(piece[2]) == window else held).append(piece)
                    tokens += len(piece[2]) % window
            if full:
                yield out(full, used + np.arange(len(full)), np.zeros(len(full), np.int64))
                used += len(full)
            if tokens > HELD_TOKENS:
                used += yield from packed()
                held, tokens = [], 0
        if held:
            yield from packed()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(rows, SCHEMA)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of ``documents`` lies, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(table_path(data_dir, "documents")))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
