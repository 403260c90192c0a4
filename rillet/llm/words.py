"""Words of whole batches of texts, hashed with array arithmetic.

A word is a maximal run of characters other than space and ``\\t \\n \\v \\f
\\r``. All functions work on the UTF-8 bytes of an Arrow string array at once,
so a task spends nanoseconds, not microseconds, per word. Nulls count as empty
texts. Besides the batch itself, memory is bounded by :data:`CHUNK` bytes of
text at a time (or the longest single word).
"""

from __future__ import annotations

import ctypes
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once.
CHUNK = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_EXACT, _FOLDED = _BYTE_VALUE, _BYTE_VALUE[_LOWER]


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of ``n_docs`` texts in order; ``doc`` rises and names each word's text."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.bounds) - 1

    @property
    def per_doc(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.n_docs)

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """A 64-bit hash of each word, with A-Z in lower case if ``fold_case``."""
        value = _FOLDED if fold_case else _EXACT
        out = np.empty(len(self.start), np.uint64)
        shift = powers = _powers(CHUNK + 1)
        a = 0
        while a < len(out):
            first = self.start[a]
            b = max(a + 1, int(np.searchsorted(self.end, first + CHUNK, "right")))
            span = self.data[first:self.end[b - 1]]
            if len(span) >= len(powers):
                powers = _powers(len(span) + 1)
            total = np.zeros(len(span) + 1, np.uint64)
            np.cumsum(value[span] * powers[:len(span)], out=total[1:])
            s, e = self.start[a:b] - first, self.end[a:b] - first
            # Shifts each word's polynomial to the same power wherever it starts.
            at = np.where(s <= CHUNK, CHUNK - s, 0)
            out[a:b] = mix((total[e] - total[s]) * shift[at] + (e - s).astype(np.uint64))
            a = b
        return out


def texts_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets that cut them into texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def split_words(column: pa.Array | pa.ChunkedArray) -> Words:
    """Find every word of every text."""
    data, bounds = texts_of(column)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    edge = inside[1:] != inside[:-1]
    # A text's first byte also starts a word when the text before ends in one.
    cut = np.unique(bounds[1:-1])
    cut = cut[(cut > 0) & (cut < len(data))]
    cut = cut[inside[cut] & inside[cut + 1]]
    edges = np.flatnonzero(edge)
    start, end = edges[::2], edges[1::2]
    if len(cut):
        start = np.sort(np.concatenate([start, cut]))
        end = np.sort(np.concatenate([end, cut]))
    doc = np.searchsorted(bounds, start, "right") - 1
    return Words(data, bounds, start, end, doc)


def shingles(words: Words, hashes: np.ndarray, width: int,
             short_whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``width`` words, in order.

    A text with fewer words gives one shingle of all its words, or none if
    ``short_whole`` is false. Texts without words give none.
    """
    n = len(hashes)
    runs = max(0, n - width + 1)
    h = np.zeros(runs, np.uint64)
    for k in range(width):
        h = mix(h + hashes[k:k + runs]) if runs else h
    whole = words.doc[:runs] == words.doc[width - 1:width - 1 + runs]
    doc, h = words.doc[:runs][whole], h[whole]
    if not short_whole:
        return doc, h
    count = words.per_doc
    short = np.flatnonzero((count > 0) & (count < width))
    first = np.cumsum(count) - count
    extra = []
    for d in short:
        x = np.uint64(0)
        with np.errstate(over="ignore"):
            for w in hashes[first[d]:first[d] + count[d]]:
                x = mix(np.atleast_1d(x + w))[0]
            extra.append(mix(np.atleast_1d(x + np.uint64(count[d])))[0])
    if not extra:
        return doc, h
    doc, h = np.concatenate([doc, short]), np.concatenate([h, np.array(extra, np.uint64)])
    order = np.argsort(doc, kind="stable")
    return doc[order], h[order]


def distinct_per_doc(doc: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(text, hash)`` pairs, ordered by text, then hash.

    Hashes keep their upper 50 bits, which leaves room for the text's number
    and makes one sort of plain integers do.
    """
    h = h >> np.uint64(14)
    if len(doc) and doc.max() < 1 << 14:
        both = np.sort(doc.astype(np.uint64) << np.uint64(50) | h)
        both = both[np.concatenate([[True], both[1:] != both[:-1]])]
        return (both >> np.uint64(50)).astype(np.int64), both & np.uint64((1 << 50) - 1)
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (h[1:] != h[:-1])
    return doc[new], h[new]


def give_back_memory() -> None:
    """Return freed memory to the system, which a Python worker would keep for its next tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def pieces(batches, column: str = "text", most_bytes: int = 4 << 20):
    """Cut Arrow record batches into runs of rows with about ``most_bytes`` of text."""
    for batch in batches:
        give_back_memory()
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        run = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
    batch = None
    give_back_memory()
