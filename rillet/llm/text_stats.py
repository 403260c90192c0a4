"""Counts that describe how a text is written, for quality rules and models."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import SPACE, distinct_per_doc, mix, pieces, split_words

#: Words of a window; a window found twice in a text marks its words as repeated.
WINDOW = 5


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


#: Bytes of a character after its first, in UTF-8.
_FOLLOWING = np.arange(256) & 0xC0 == 0x80
_BYTES = {
    "n_symbols": _table(b"#*$%&|<>"),
    "n_upper": _table(bytes(range(ord("A"), ord("Z") + 1))),
    "n_digits": _table(b"0123456789"),
    "n_stops": _table(b".,;:!?"),
    "n_shouts": _table(b"!?"),
}

#: Columns that :func:`text_stats` adds, all counts.
COLUMNS = ["n_words", "word_chars", *_BYTES, "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words"]


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(marks), bounds))


def count_all(texts: pa.Array) -> dict[str, np.ndarray]:
    """Every count of :data:`COLUMNS` for each text."""
    words = split_words(texts)
    n = words.n_docs
    out = {"n_words": words.per_doc}
    in_words = np.bincount(words.doc, words.end - words.start, minlength=n).astype(np.int64)
    out["word_chars"] = in_words - _per_text(_FOLLOWING[words.data], words.bounds)
    out |= {name: _per_text(chars[words.data], words.bounds) for name, chars in _BYTES.items()}

    # Lines end at \n and at the end of the text; only those with a word count.
    ends = np.union1d(np.flatnonzero(words.data == 10), words.bounds[1:])
    starts = np.concatenate([[0], ends[:-1]])
    starts = starts + ((starts > 0) & (words.data[np.minimum(starts, len(words.data) - 1)] == 10)
                       & ~np.isin(starts, words.bounds)) if len(words.data) else starts
    # A text may itself start with \n: the empty line before it holds no word.
    full = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[full], ends[full]
    doc = np.searchsorted(words.bounds, starts, "right") - 1
    lead = words.data[starts] == 10
    lines = replace(words, start=starts + lead, end=ends, doc=doc)
    out["n_lines"] = lines.per_doc
    kept, _ = distinct_per_doc(doc, lines.hashes(fold_case=False))
    out["n_dup_lines"] = out["n_lines"] - np.bincount(kept, minlength=n)

    hashes = words.hashes(fold_case=False)
    kept, _ = distinct_per_doc(words.doc, hashes)
    out["n_distinct_words"] = np.bincount(kept, minlength=n)
    runs = max(0, len(hashes) - WINDOW + 1)
    window = words.doc[:runs].astype(np.uint64)
    for k in range(WINDOW):
        window = mix(window + hashes[k:k + runs])
    at = np.flatnonzero(words.doc[:runs] == words.doc[WINDOW - 1:]) if runs else np.zeros(0, int)
    window = window[at]
    ranked = np.sort(window)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    found = np.minimum(np.searchsorted(twice, window), max(0, len(twice) - 1))
    again = twice[found] == window if len(twice) else np.zeros(len(at), bool)
    repeated = np.zeros(len(hashes), bool)
    for k in range(WINDOW):
        repeated[at[again] + k] = True
    out["n_repeat_words"] = np.bincount(words.doc[repeated], minlength=n)
    return out


def text_stats(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the counts of :data:`COLUMNS`.

    A null text is empty. Windows and lines are compared exactly, letter case
    included.
    """
    source = docs.select(*keep, F.col(text).cast("string").alias("_text"))

    def rows(batches):
        for batch in pieces(batches, "_text"):
            counts = count_all(batch.column("_text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in range(len(keep))),
                 *(pa.array(counts[c].astype(np.int64)) for c in COLUMNS)], [*keep, *COLUMNS])

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    return source.mapInArrow(rows, ", ".join(kept + [f"{c} bigint" for c in COLUMNS]))
