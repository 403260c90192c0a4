"""Token ids of many texts at once, with public tokenizer files.

A task receives the contents of the tokenizer file, so executors need no copy
of it. What a Python worker builds once (the tokenizer, the ids of words it
has met) serves all tasks that the worker runs.
"""

from __future__ import annotations

import base64
import json
import os
import re
import sys
import types
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a worker remembers at most; beyond that it keeps those in use.
REMEMBERED = 250_000
#: Marks that are encoded apart from a letter or digit before them.
TRAILING = ".,;:!?#$%&*"

#: White space of this length is encoded apart, as the split pattern steps back through all of it.
LONG_RUN = 100_000
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def once_per_worker(key: str, make):
    """The value ``make()`` gave the first time this Python process asked for ``key``."""
    held = sys.modules.setdefault("_rillet_worker", types.ModuleType("_rillet_worker")).__dict__
    if key not in held:
        held[key] = make()
    return held[key]


def _composed(words: pa.Array) -> pa.Array:
    """Words with composed letters, as the tokenizer sees them."""
    accented = pc.invert(pc.string_is_ascii(words))
    text = " ".join(words.filter(accented).to_pylist())
    if unicodedata.is_normalized("NFC", text):
        return words
    composed = pa.array(unicodedata.normalize("NFC", text).split(" "), pa.large_string())
    return pc.replace_with_mask(words, accented, composed)


def _stems(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Words without their trailing marks, in lower case where that is plain, and the marks."""
    stems = pc.ascii_rtrim(words, TRAILING)
    # The lower case of this letter ends in a combining mark.
    split = pc.and_not(pc.match_substring_regex(stems, r"[\p{L}\p{Nd}]$"), pc.ends_with(stems, "\u0130"))
    marks = pc.replace_substring_regex(words, f"^.*[^{TRAILING}]", "")
    stems, marks = pc.if_else(split, stems, words), pc.if_else(split, marks, "")
    plain = pc.and_not(pc.string_is_ascii(stems), pc.match_substring(stems, "|"))
    return pc.if_else(plain, pc.ascii_lower(stems), stems), marks


class WordEncoder:
    """Ids of single words, of which it remembers those it met."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        plain = parts | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {
            "type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}]}}
        self.full, self.plain = Tokenizer.from_str(definition.decode()), Tokenizer.from_str(json.dumps(plain))
        suffix = parts["model"].get("end_of_word_suffix")
        self.closing = np.zeros(self.full.get_vocab_size(), bool)
        self.closing[[i for t, i in self.full.get_vocab().items() if suffix and t.endswith(suffix)]] = True
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def _one_by_one(self, words: pa.Array) -> pa.Array:
        out = []
        for a in range(0, len(words), 10_000):
            found = self.full.encode_batch_fast(words[a:a + 10_000].to_pylist(), add_special_tokens=False)
            out += [array("I", e.ids).tobytes() for e in found]
        return pa.array(out, pa.large_binary())

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode words of small letters as one text, and cut it after each token that closes a word."""
        out = [pa.array([], pa.large_binary())]
        for a in range(0, len(words), 10_000):
            some = words[a:a + 10_000]
            found, = self.plain.encode_batch_fast([" ".join(some.to_pylist())], add_special_tokens=False)
            ids = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) != len(some):
                out.append(self._one_by_one(some))
                continue
            bounds = np.concatenate([[0], 4 * ends])
            out.append(pa.Array.from_buffers(pa.large_binary(), len(some), [
                None, pa.py_buffer(bounds), pa.py_buffer(ids)]))
        return pa.concat_arrays(out)

    def encode(self, words: pa.Array) -> pa.Array:
        """Each distinct word's ids, as little-endian 32-bit integers."""
        at = pc.index_in(words, self.words)
        new = words.filter(at.is_null())
        # Small letters alone need no splitting or normalising.
        letters = pc.and_(pc.utf8_is_alpha(new), pc.equal(new, pc.utf8_lower(new)))
        groups = new.filter(letters), new.filter(pc.invert(letters))
        known = pa.concat_arrays([self.words, *groups])
        ids = pa.concat_arrays([self.ids, self._together(groups[0]), self._one_by_one(groups[1])])
        found = ids.take(pc.index_in(words, known))
        self.words, self.ids = (known, ids) if len(known) <= REMEMBERED else (words, found)
        return found


def encode_by_word(texts: pa.Array, definition: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row (uint32), and the bounds of each text in them.

    For tokenizers that drop white space and letter case and split marks from
    letters, so that no token spans two words or a word and the marks after
    it: each distinct one is encoded once. Nulls are empty.
    """
    encoder = once_per_worker(f"words {hash(definition)}", lambda: WordEncoder(definition))
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = split.flatten().dictionary_encode()
    stems, marks = _stems(_composed(coded.dictionary))
    parts = pa.concat_arrays([stems, marks]).dictionary_encode()
    ids = encoder.encode(parts.dictionary).take(parts.indices)
    ids = pc.binary_join_element_wise(ids[:len(stems)], ids[len(stems):], pa.scalar(b"", pa.large_binary()))
    found = ids.take(coded.indices)
    _, bounds, flat = found.buffers()
    ends = np.frombuffer(bounds, np.int64)[:len(found) + 1] // 4
    offsets = split.offsets.to_numpy()
    return np.frombuffer(flat or b"", np.uint32)[:ends[-1]], ends[offsets - offsets[0]]


def byte_encoder(ranks: bytes):
    """A byte-level encoder from the text of a rank file; its ids spell out the text's bytes."""
    def load():
        import tiktoken

        class Encoding(tiktoken.Encoding):
            """Also takes texts with white space of any length, and gives them the same ids."""

            def encode_ordinary(self, text: str) -> list[int]:
                ids, done = [], 0
                for run in long_run.finditer(text) if len(text) >= LONG_RUN else ():
                    # The last character of white space belongs to what follows.
                    end = run.end() - (run.end() < len(text))
                    ids += super().encode_ordinary(text[done:run.start()])
                    ids += blanks.encode_ordinary(text[run.start():end])
                    done = end
                return ids + super().encode_ordinary(text[done:] if done else text)

        long_run = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_RUN)
        pairs = (line.split() for line in ranks.splitlines() if line)
        known = {base64.b64decode(t): int(r) for t, r in pairs}
        blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", special_tokens={}, mergeable_ranks=known)
        return Encoding("ranks", pat_str=SPLIT, special_tokens={}, mergeable_ranks=known)

    return once_per_worker(f"ranks {hash(ranks)}", load)
