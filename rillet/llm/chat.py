"""Chat conversations as token ids with a loss mask.

A turn reads ``<|role|>user<|text|>...<|end|>``. Roles and texts are encoded
separately and the three marks are ids of their own beyond the vocabulary, so
no text can imitate a mark. In the written form, ``<|`` inside a text becomes
``<\\|`` (and ``<\\|`` becomes ``<\\\\|``, and so on), which undoes exactly.

The loss mask covers what assistants say. It is the running sum of +1 where
such a text starts and -1 where it ends.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tokens import byte_encoder, tokenizer_file
from rillet.llm.words import pieces

MARKS = ["<|role|>", "<|text|>", "<|end|>"]
LEARNT_ROLE = "assistant"
TOKENIZER = "byte_bpe_50k.tiktoken"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def assemble(role: str, text: str, encoder) -> tuple[str, np.ndarray, np.ndarray]:
    """The written turn, its ids and its loss mask."""
    role, text = escape(role), escape(text)
    marks = encoder.n_vocab + np.arange(3)
    parts = [marks[:1], encoder.encode_ordinary(role), marks[1:2], encoder.encode_ordinary(text),
             marks[2:]]
    start = np.cumsum([0, *map(len, parts)])
    step = np.zeros(start[-1] + 1, np.int8)
    if role == LEARNT_ROLE:
        np.add.at(step, start[3:5], [1, -1])
    written = MARKS[0] + role + MARKS[1] + text + MARKS[2]
    return written, np.concatenate(parts).astype(np.uint32), np.cumsum(step[:-1], dtype=np.int8)


def format_turns(turns: DataFrame, folder: str | None = None) -> DataFrame:
    """Format conversations (columns ``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row for each turn: ``conv_id``, the written turn, ``ids``
    (little-endian 32-bit) and ``loss`` (a byte for each id). The rows of a
    conversation lie together and in order (by turn, nulls first, then role
    and text), and joined they are its training sequence; a conversation of any
    length passes through a task row by row. Null roles and texts are empty;
    rows without ``conv_id`` are one conversation. Repeated rows stay.
    """
    ranks = tokenizer_file(TOKENIZER, folder)

    def rows(batches):
        encoder = byte_encoder(ranks)
        for batch in pieces(batches):
            made = [assemble(r or "", t or "", encoder)
                    for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([m[0] for m in made], pa.string()),
                 *(pa.array([m[k].tobytes() for m in made], pa.binary()) for k in (1, 2))],
                ["conv_id", "written", "ids", "loss"])

    ordered = turns.select(F.col("conv_id").cast("bigint"), "turn", F.col("role").cast("string"),
                           F.col("text").cast("string")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        rows, "conv_id bigint, written string, ids binary, loss binary")


def read_turn(ids: np.ndarray, loss: np.ndarray, encoder) -> tuple[str, str, str]:
    """Role, text and learnt text of a turn, from its ids and mask alone."""
    first, middle, last = (np.flatnonzero(ids == encoder.n_vocab + k)[0] for k in range(3))
    role, text, learnt = (unescape(encoder.decode(x.tolist())) for x in (
        ids[first + 1:middle], ids[middle + 1:last], ids[loss.astype(bool)]))
    return role, text, learnt


def conversation_digests(formatted: DataFrame, folder: str | None = None) -> DataFrame:
    """Read formatted conversations back and digest what they say.

    Per conversation: turns, SHA-256 of its roles and texts (each followed by
    a line break), length and SHA-256 of the text under the loss mask, and the
    length of the written form. Expects the row order of :func:`format_turns`.
    """
    ranks = tokenizer_file(TOKENIZER, folder)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def rows(batches):
        encoder = byte_encoder(ranks)
        current, state, done = None, None, []

        def closed():
            return (current[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(),
                    state[4])

        def batch_of(rows):
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for conv, written, ids, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if current != (conv,):
                    if current:
                        done.append(closed())
                    current, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learnt = read_turn(np.frombuffer(ids, np.uint32),
                                               np.frombuffer(loss, np.int8), encoder)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(written)
            if done:
                yield batch_of(done)
                done = []
        if current:
            yield batch_of([closed()])

    return formatted.mapInArrow(
        rows, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,"
              "loss_sha256 string, formatted_chars bigint")
