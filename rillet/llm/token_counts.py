"""Token counts of the sections of documents, from one encoding of each document.

Encoding sections one by one would give other tokens than training sees, where
a token may run over a line break. Here a document is encoded once, whole.
Byte-level tokens spell out its text, so their lengths give every token's span
of characters, and the spans are joined to the sections they fall into.

A token that crosses a boundary counts for one section: by rule ``first`` the
one that holds its first character, by rule ``most`` the one that holds most of
its characters (the earlier one, if equal).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tokens import byte_encoder, tokenizer_file
from rillet.llm.words import pieces
from rillet.sources.tables import table_path

SCHEMA = ("doc_id bigint, section bigint, start_char bigint, n_chars bigint, n_tokens bigint,"
          "n_crossing bigint")


def char_spans(text: str, encoder) -> np.ndarray:
    """Where each token of ``text`` starts, in characters, and the text's length.

    A token that starts inside a character counts from the next one on.
    """
    tokens = encoder.decode_tokens_bytes(encoder.encode_ordinary(text))
    ends = np.cumsum([0, *map(len, tokens)])
    if text.isascii():
        return ends
    raw = np.frombuffer(text.encode(), np.uint8)
    return np.concatenate([[0], np.cumsum(raw & 0xC0 != 0x80)])[ends]


def attribute(spans: np.ndarray, bounds: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them reach into a later section.

    ``bounds`` holds every section's start and the end of the last one.
    """
    start, end = spans[:-1], spans[1:]
    last = len(bounds) - 2
    first = np.clip(np.searchsorted(bounds, start, "right") - 1, 0, last)
    crossing = end > bounds[first + 1]
    section = first
    if rule == "most" and crossing.any():
        section = first.copy()
        for t in np.flatnonzero(crossing):
            until = np.searchsorted(bounds, end[t])
            cuts = np.clip(bounds[first[t]:until + 1], start[t], end[t])
            section[t] += np.argmax(np.diff(cuts))
    return (np.bincount(section, minlength=last + 1),
            np.bincount(section[crossing], minlength=last + 1))


def section_tokens(docs: DataFrame, rule: str = "first", tokenizer: str = "byte_bpe_50k.tiktoken",
                   folder: str | None = None) -> DataFrame:
    """Token counts for each line of ``docs`` (columns ``doc_id`` and ``text``).

    A section is a line with its line break. Every document has at least one
    section: a null or empty text gives one without characters or tokens.
    Counts of a document's sections add up to the tokens of its whole text.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"rule must be first or most, not {rule!r}")
    ranks = tokenizer_file(tokenizer, folder)

    def rows(batches):
        encoder = byte_encoder(ranks)
        for batch in pieces(batches):
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                lengths = [len(x) + 1 for x in (text or "").split("\n")]
                lengths[-1] -= 1
                if not lengths[-1] and len(lengths) > 1:
                    lengths.pop()
                bounds = np.cumsum([0, *lengths])
                tokens, crossing = attribute(char_spans(text or "", encoder), bounds, rule)
                n = len(lengths)
                out.append((np.full(n, -1 if doc is None else doc), np.full(n, doc is None),
                            np.arange(n), bounds[:-1], lengths, tokens, crossing))
            doc, missing, *rest = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64(), mask=missing), *(pa.array(x, pa.int64()) for x in rest)],
                ["doc_id", "section", "start_char", "n_chars", "n_tokens", "n_crossing"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(rows, SCHEMA)


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts for every line of ``documents``."""
    return section_tokens(spark.read.parquet(table_path(data_dir, "documents")))
