"""A hidden Markov language model, trained and applied over a whole corpus.

Hidden states emit words. A frequent word has a probability of its own in each
state; all others share the state's probability of their ending, and within it
go by how often they occur. So a state has a few thousand parameters for a
vocabulary of any size, while every word's count still comes from all training
texts. An unknown word has the share of words that training saw once.

1. Texts become word numbers in batches of documents; each batch keeps the
   hashes and counts of its distinct words.
2. Counts are added up by ranges of hashes, and the sums go back to the batches.
   A row holds all words of a batch in a range, so it costs little more than them.
3. Baum-Welch: tasks sum expected emissions and transitions over their batches,
   Spark adds them up, and the driver gets one small table per pass. Long texts
   run in parts side by side, each entered and left with the state its neighbours
   give it, so the sums are those of whole texts.
4. The scaled forward recursion gives the exact probability of each whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.scratch import Scratch
from rillet.llm.words import pieces, split_words
from rillet.sources.tables import table_path

STATES, PASSES = 8, 6
#: A word with at least this share of all tokens is frequent; so there are at most 5,000.
FREQUENT = 1 / 5000
#: Classes of endings for the other words.
ENDINGS = 512
#: Tokens of a long text that training steps through in one go.
PART = 1024
#: Words, one for each batch that holds them, whose counts are added up at once.
RANGE = 1 << 20
END = np.uint64(0xE0D)

BATCH = ("batch bigint, doc_id array<bigint>, held_out binary, ends binary, word binary,"
         "hashes binary, counts binary, endings binary, train_tokens bigint, words bigint")
TOTALS = ("batch bigint, range bigint, totals binary, often binary,"
          "known bigint, once bigint, frequent binary")


def _read(value: bytes, kind) -> np.ndarray:
    return np.frombuffer(value, kind)


def _by_place(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones, and so on, which compresses better."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_places(value: bytes, kind) -> np.ndarray:
    return _read(value, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def number_words(docs: DataFrame) -> DataFrame:
    """Batches of documents with their words as numbers into the batch's distinct words.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``. Every text closes with an
    end token.
    """
    def rows(batches):
        task = TaskContext.get().partitionId()
        for k, batch in enumerate(pieces(batches, most_bytes=6 << 20)):
            words = split_words(batch.column("text"))
            ends = np.cumsum(words.per_doc + 1)
            inner = np.ones(ends[-1], bool)
            inner[ends - 1] = False
            tail = np.zeros(ends[-1], np.uint16)
            last = words.data[words.end - 1].astype(np.uint16)
            before = words.data[np.maximum(words.end - 2, words.start)].astype(np.uint16)
            tail[inner] = (last * 31 + before * 7) % ENDINGS
            hashes = np.full(ends[-1], END, np.uint64)
            hashes[inner] = words.hashes()
            # Each of these is many times as large as the text.
            del words, last, before, inner
            distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
            word, tail = word.astype(np.uint32), tail[first]
            del hashes, first
            held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            sizes = np.diff(ends, prepend=0)
            counts = np.bincount(word[np.repeat(~held, sizes)], minlength=len(distinct)).astype(np.uint32)
            yield pa.RecordBatch.from_pylist([{
                "batch": (task << 32) + k, "doc_id": batch.column("doc_id").to_pylist(),
                "held_out": held.tobytes(), "ends": ends.tobytes(),
                "word": _by_place(word), "hashes": distinct.tobytes(),
                "counts": counts.tobytes(), "endings": tail.tobytes(),
                "train_tokens": int(sizes[~held].sum()), "words": len(distinct)}], schema=schema)

    schema = pa.schema([("batch", pa.int64()), ("doc_id", pa.list_(pa.int64())),
                        *((c, pa.binary()) for c in ("held_out", "ends", "word", "hashes", "counts", "endings")),
                        *((c, pa.int64()) for c in ("train_tokens", "words"))])
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), "held_out") \
        .mapInArrow(rows, BATCH)


def word_ranges(numbered: DataFrame, ranges: int) -> DataFrame:
    """Hashes and counts of each batch's distinct words, one row for each range of hashes."""
    def rows(batches):
        for batch in batches:
            for row in batch.to_pylist():
                hashes, counts = _read(row["hashes"], np.uint64), _read(row["counts"], np.uint32)
                at = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(at, prepend=-1))
                ends = [*cuts[1:].tolist(), len(at)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(cuts), row["batch"])), pa.array(at[cuts]),
                    pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                    pa.array([counts[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())],
                    ["batch", "range", "hashes", "counts"])

    return numbered.select("batch", "hashes", "counts").mapInArrow(
        rows, "batch bigint, range bigint, hashes binary, counts binary")


def least_count(tokens: int) -> float:
    """How often a frequent word occurs among ``tokens`` training tokens."""
    return max(tokens * FREQUENT, 2)


def add_counts(words: DataFrame, least: float) -> DataFrame:
    """Each row of :func:`word_ranges` with its words' counts in all batches.

    ``often`` has the hashes of its words that occur at least ``least`` times. One row
    of each range also tells how many words of the range training knows and saw
    once, and the hashes of all its frequent ones.
    """
    def add(table: pa.Table) -> pa.Table:
        hashes = [_read(x.as_py(), np.uint64) for x in table["hashes"]]
        counts = np.concatenate([_read(x.as_py(), np.uint32) for x in table["counts"]])
        distinct, word = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.bincount(word, counts, len(distinct)).astype(np.int64)
        own = np.split(total[word], np.cumsum([len(x) for x in hashes])[:-1])
        others = [0] * (len(hashes) - 1)
        return pa.table({
            "batch": table["batch"], "range": table["range"],
            "totals": pa.array([_by_place(x) for x in own], pa.binary()),
            "often": pa.array([h[x >= least].tobytes() for h, x in zip(hashes, own)], pa.binary()),
            "known": pa.array([int((total > 0).sum()), *others], pa.int64()),
            "once": pa.array([int((total == 1).sum()), *others], pa.int64()),
            "frequent": pa.array([distinct[total >= least].tobytes(), *(b"" for _ in others)], pa.binary())})

    return words.groupBy("range").applyInArrow(add, TOTALS)


@dataclass
class Vocabulary:
    """What scoring needs to know of all training words."""

    tokens: int
    known: int
    once: int
    frequent: np.ndarray

    @classmethod
    def of(cls, tokens: int, totals: DataFrame) -> Vocabulary:
        """The vocabulary of ``tokens`` training tokens, from the result of :func:`add_counts`."""
        known, once = (x or 0 for x in totals.agg(F.sum("known"), F.sum("once")).first())
        frequent = totals.where("length(frequent) > 0").select("frequent").collect()
        return cls(tokens, known, once, np.sort(_read(b"".join(r["frequent"] for r in frequent), np.uint64)))

    @property
    def classes(self) -> int:
        return len(self.frequent) + ENDINGS

    @property
    def unknown_share(self) -> float:
        return min(max(self.once, 0.5) / self.tokens, 0.5) if self.tokens else 1.0


def classify(numbered: DataFrame, totals: DataFrame, v: Vocabulary) -> DataFrame:
    """Batches with each token's class, and each document's sums over its words."""
    def one(batch: pa.Table, found: pa.Table) -> pa.Table:
        row, = batch.to_pylist()
        found = found.sort_by("range")
        word, ends = _from_places(row["word"], np.uint32), _read(row["ends"], np.int64)
        count = np.concatenate([_from_places(x.as_py(), np.int64) for x in found["totals"]])
        often = np.concatenate([_read(x.as_py(), np.uint64) for x in found["often"]])
        own = count >= least_count(v.tokens)
        kind = len(v.frequent) + _read(row["endings"], np.uint16).astype(np.int64)
        kind[own] = np.searchsorted(v.frequent, often)
        kind[count == 0] = v.classes
        base = np.log10((count + 0.1) / (v.tokens + 0.1 * (v.known + 1)))
        inside = np.where(own | (count == 0), 0.0, np.log10(np.maximum(count, 1)))
        starts = np.concatenate([[0], ends[:-1]])
        return pa.Table.from_pylist([{
            "doc_id": row["doc_id"], "held_out": row["held_out"], "ends": row["ends"],
            "kind": kind.astype(np.uint16)[word].tobytes(),
            "known": np.add.reduceat((count > 0)[word], starts, dtype=np.int64).tobytes(),
            "base": np.add.reduceat(base[word], starts).tobytes(),
            "inside": np.add.reduceat(inside[word], starts).tobytes()}], schema=schema)

    names = ["held_out", "ends", "kind", "known", "base", "inside"]
    schema = pa.schema([("doc_id", pa.list_(pa.int64())), *((c, pa.binary()) for c in names)])
    texts = numbered.select("batch", "doc_id", "held_out", "ends", "word", "endings").groupBy("batch")
    return texts.cogroup(totals.select("batch", "range", "totals", "often").groupBy("batch")).applyInArrow(
        one, "doc_id array<bigint>, " + ", ".join(f"{c} binary" for c in names))


@dataclass
class Chain:
    """Start, transition and emission probabilities; the last class is the unknown word."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def initial(cls, classes: int) -> Chain:
        """States that tend to last, with mildly different random emissions."""
        rng = np.random.default_rng(1)
        emit = rng.gamma(2.0, size=(classes + 1, STATES))
        move = np.full((STATES, STATES), 0.05 / max(STATES - 1, 1))
        np.fill_diagonal(move, 0.95)
        return cls(np.full(STATES, 1 / STATES), move, emit / emit.sum(0))

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Chain:
        """Expected counts, each with a little added, as probabilities; unknown words emit alike."""
        start, move = start + 0.1, move + 0.1
        seen = emit.sum(1, keepdims=True)
        emit = emit + 0.5 * seen / max(seen.sum(), 1) * len(seen) + 1e-9
        emit /= emit.sum(0)
        return cls(start / start.sum(), move / move.sum(1, keepdims=True),
                   np.vstack([emit, np.ones(STATES)]))

    def through(self, kind: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """For each part, a matrix from the state it is entered with to the one of its last token.

        Entries are in proportion only. Parts come by falling length.
        """
        out = np.eye(STATES) * self.emit[kind[first]][:, None, :]
        for t in range(1, int(size.max(initial=0))):
            n = np.searchsorted(-size, -t, "left")
            now = (out[:n] @ self.move) * self.emit[kind[first[:n] + t]][:, None, :]
            out[:n] = now / now.sum((1, 2), keepdims=True)
        return out

    def borders(self, kind: np.ndarray, first: np.ndarray, size: np.ndarray, per_doc: np.ndarray
                ) -> tuple[np.ndarray, ...]:
        """How each part of a text is entered, how left, and the state of the token before it."""
        enter, leave = np.tile(self.start, (len(first), 1)), np.ones((len(first), STATES))
        before = np.zeros((len(first), STATES))
        long = np.flatnonzero(np.repeat(per_doc > 1, per_doc))
        if not len(long):
            return enter, leave, before
        order = long[np.argsort(-size[long], kind="stable")]
        whole = np.zeros((len(first), STATES, STATES))
        whole[order] = self.through(kind, first[order], size[order])
        starts = np.cumsum(per_doc) - per_doc
        for j in range(1, per_doc.max()):
            at = starts[per_doc > j] + j
            last = np.einsum("ns,nst->nt", enter[at - 1], whole[at - 1])
            before[at] = last / last.sum(1, keepdims=True)
            enter[at] = before[at] @ self.move
        for j in reversed(range(1, per_doc.max())):
            at = starts[per_doc > j] + j
            ahead = np.einsum("nst,nt->ns", whole[at], leave[at]) @ self.move.T
            leave[at - 1] = ahead / (before[at] * ahead).sum(1, keepdims=True)
        return enter, leave, before

    def expected(self, kind: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Expected starts, moves and emissions of whole sequences, by the forward-backward method."""
        sizes = np.diff(ends, prepend=0)
        per_doc = -(-sizes // PART)
        part = np.arange(per_doc.sum()) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
        first = np.repeat(ends - sizes, per_doc) + PART * part
        size = np.minimum(first + PART, np.repeat(ends, per_doc)) - first
        order = np.argsort(-size, kind="stable")
        enter, leave, before = (x[order] for x in self.borders(kind, first, size, per_doc))
        first, size, opens = first[order], size[order], part[order] == 0
        # Parts by falling length: at step t the first active[t] of them still run.
        steps = int(size.max(initial=0))
        active = np.searchsorted(-size, -np.arange(steps), "left")
        ahead, scale = [], []
        for t in range(steps):
            n = active[t]
            now = (ahead[-1][:n] @ self.move if t else enter) * self.emit[kind[first[:n] + t]]
            scale.append(now.sum(1, keepdims=True))
            ahead.append(now / scale[-1])
        moves, emits = np.zeros((STATES, STATES)), np.zeros((len(self.emit), STATES))
        back = share = np.zeros((0, STATES))
        for t in reversed(range(steps)):
            n, later = active[t], len(back)
            behind = leave[:n].copy()
            if later:
                behind[:later] = back @ self.move.T
                moves += self.move * (ahead[t][:later].T @ back)
            share = ahead.pop() * behind
            at = kind[first[:n] + t]
            for s in range(STATES):
                emits[:, s] += np.bincount(at, share[:, s], len(emits))
            back = behind * self.emit[at] / scale[t]
        moves += self.move * (before.T @ back)
        return share[opens].sum(0), moves, emits[:-1]

    def log10(self, kind: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-probability of each whole sequence, by the scaled forward recursion."""
        sizes = np.diff(ends, prepend=0)
        order = np.argsort(-sizes, kind="stable")
        first, size = (ends - sizes)[order], sizes[order]
        total, now = np.zeros(len(ends)), None
        active = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")
        for t, n in enumerate(active.tolist()):
            now = (now[:n] @ self.move if t else self.start) * self.emit[kind[first[:n] + t]]
            scale = now.sum(1)
            now /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(ends))
        out[order] = total
        return out


def train(batches: DataFrame, classes: int) -> tuple[Chain, np.ndarray]:
    """Baum-Welch over all training documents; also how often each class occurs."""
    chain, width = Chain.initial(classes), 64

    def rows(held, chain: Chain):
        total = [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((classes, STATES))]
        for batch in held:
            for row in batch.to_pylist():
                ends, kind = _read(row["ends"], np.int64), _read(row["kind"], np.uint16)
                keep, sizes = ~_read(row["held_out"], bool), np.diff(ends, prepend=0)
                if keep.any():
                    found = chain.expected(kind[np.repeat(keep, sizes)], np.cumsum(sizes[keep]))
                    total = [a + b for a, b in zip(total, found)]
        table = np.vstack([total[0][None], total[1], total[2]])
        cut = [table[a:a + width].tobytes() for a in range(0, len(table), width)]
        yield pa.RecordBatch.from_pydict({"part": list(range(len(cut))), "sums": cut})

    def add(table: pa.Table) -> pa.Table:
        sums = np.sum([_read(x.as_py(), float) for x in table["sums"]], axis=0)
        return pa.table({"part": table["part"][:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    schema = "part bigint, sums binary"
    seen = np.zeros(classes)
    for _ in range(PASSES):
        found = (batches.select("held_out", "ends", "kind")
                 .mapInArrow(lambda held, chain=chain: rows(held, chain), schema)
                 .groupBy("part").applyInArrow(add, schema).collect())
        if not found:
            break
        table = _read(b"".join(r["sums"] for r in sorted(found)), float).reshape(-1, STATES)
        start, move, emit = np.split(table, [1, 1 + STATES])
        chain, seen = Chain.from_counts(start[0], move, emit), emit.sum(1)
    return chain, seen


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10-probability of every row's whole text (columns ``doc_id`` and ``text``).

    Learns from the rows whose id is not held out (one in ten is, by its
    checksum; a null id is not). Tokens are words with A-Z in lower case and an
    end; a null or empty text is an end alone. Also returns each text's tokens,
    the known ones among them, the training tokens, and ``base_score``, the
    score by smoothed word counts alone. Without training texts, words are
    unknown and have probability one.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    numbered = scratch.store(number_words(
        docs.select("doc_id", "text", F.coalesce(checksum % 10 == 0, F.lit(False)).alias("held_out"))))
    tokens, words = (x or 0 for x in numbered.agg(F.sum("train_tokens"), F.sum("words")).first())
    totals = scratch.store(add_counts(word_ranges(numbered, words // RANGE + 1), least_count(tokens)))
    v = Vocabulary.of(tokens, totals)
    batches = scratch.store(classify(numbered, totals, v))
    scratch.drop(numbered, totals)
    chain, seen = train(batches, v.classes)

    # A word other than the frequent ones takes its share of its ending's tokens.
    share = np.log10(1 - v.unknown_share) if v.tokens else 0.0
    part = np.full(v.classes + 1, share)
    part[len(v.frequent):-1] -= np.log10(np.maximum(seen[len(v.frequent):], 1))
    part[-1] = np.log10(v.unknown_share)

    def rows(held):
        for batch in held:
            for row in batch.to_pylist():
                ends, kind = _read(row["ends"], np.int64), _read(row["kind"], np.uint16)
                starts = np.concatenate([[0], ends[:-1]])
                score = (chain.log10(kind, ends) + np.add.reduceat(part[kind], starts)
                         + _read(row["inside"], float))
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_id"], pa.int64()), pa.array(_read(row["held_out"], bool)),
                    pa.array(ends - starts), pa.array(_read(row["known"], np.int64)),
                    pa.array(np.full(len(ends), v.tokens)), pa.array(_read(row["base"], float)),
                    pa.array(score)],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return batches.mapInArrow(rows, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,"
                                    "train_tokens bigint, base_score double, score double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of ``documents``."""
    return score_texts(spark.read.parquet(table_path(data_dir, "documents")))
