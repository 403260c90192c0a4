"""Corpus operators against brute-force versions on small rows that the tests make up."""

import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillet.llm import (
    chat,
    draws,
    language_model,
    mixing,
    near_dups,
    packing,
    quality_model,
    quality_rules,
    sharding,
    token_counts,
    vector_search,
)

SPACES = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id bigint, text string, source string, node string, size string, _block string"
FOLDED = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(SPACES, text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: random prose, edited and exact copies, and odd rows."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = []
    for _ in range(60):
        own = [rng.choice(vocabulary) for _ in range(rng.randint(12, 150))]
        texts.append(" ".join(own))
        for _ in range(rng.choice([0, 0, 1, 4])):
            copy = [w if rng.random() > rng.choice([0, 0.03, 0.08]) else rng.choice(vocabulary) for w in own]
            texts.append(" ".join(copy).capitalize())
    texts += ["", None, " \n\t ", "one", "One", "same line\nsame line\n", "x" * 50_000, "a b " * 20_000]
    out = [(i, t, rng.choice(["web", "web", "web", "books", None]), "n", None, "b")
           for i, t in enumerate(texts)]
    return out + [out[0], (None, "no id here", "web", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_near_duplicates_match_all_pairs(docs, rows):
    sets, group = {}, {}
    for i, text, *_ in rows[:-2]:
        w = words((text or "").translate(FOLDED))
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()}
        group[i] = i
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_dups.near_duplicates(docs, width=2).collect()
    assert len(found) == len(rows)
    named = [r for r in found if r.doc_id is not None]
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.component_id == group[r.doc_id]
               and r.kept == (r.doc_id == r.component_id) for r in named)
    assert [r.kept for r in found if r.doc_id is None] == [True]


def test_large_lists_and_families_in_blocks(docs, monkeypatch):
    """Blocks of a few rows connect the same documents as whole groups."""
    def groups():
        return sorted(map(tuple, near_dups.near_duplicates(docs, width=2).select(
            "doc_id", "component_id").dropna().collect()))

    whole = groups()
    monkeypatch.setattr(near_dups, "LIST_ROWS", 2)
    monkeypatch.setattr(near_dups, "FAMILY_SHINGLES", 150)
    assert groups() == whole


def test_rule_counts_and_verdicts(docs, rows):
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    for i, text, *_ in rows:
        w, r = words(text), found[i]
        seen = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        again = {k + d for k in range(len(w) - 4) if seen[tuple(w[k:k + 5])] > 1 for d in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))
        assert not (r.base_failed and r.kept)


def test_host_with_many_failures_is_rejected(spark):
    good = " ".join(f"word{k}" for k in range(30))
    # Made up: one host of nearly nothing but junk, many hosts of prose.
    made = [(i, "bad" if i < 60 else f"host{i % 20}", "#" if i % 60 else good) if i < 60 else
            (i, f"host{i % 20}", good) for i in range(400)]
    found = quality_rules.judge_documents(spark.createDataFrame(made, "doc_id long, source string, text string"))
    kept = {r.doc_id for r in found.where("kept").collect()}
    assert kept == set(range(60, 400))


def test_host_limit_follows_the_usual_failure_rate(spark):
    # Made up: hosts with one junk document in twenty, and one with eleven.
    good = " ".join(f"word{k}" for k in range(30))
    made = [(i, f"host{i % 30}", "#" if i // 30 < (11 if i % 30 == 7 else 1) else good) for i in range(600)]
    found = quality_rules.judge_documents(spark.createDataFrame(made, "doc_id long, source string, text string"))
    rejected = {r.doc_id % 30 for r in found.where("host_failed").collect()}
    assert rejected == {7}
    assert 0.4 < found.where("host_failed").agg(F.max("host_rate")).first()[0] < 0.8


def test_quality_model_on_held_out_labels(spark, data_dir):
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    scored = quality_model.document_scores(spark, data_dir).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_packing_keeps_every_id_once(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, window=64).collect()
    expected = Counter()
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((i, k, np.array(ids[k:k + 64], np.uint32).tobytes()) for k in range(0, len(ids), 64))
    assert Counter((p.doc_id, p.start, bytes(p.tokens)) for p in pieces) == expected
    windows = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows.get(p.sequence_id, 0)
        windows[p.sequence_id] = p.offset + p.length
    assert max(windows.values()) <= 64
    assert sum(windows.values()) > 0.95 * 64 * len(windows)


def test_words_alone_have_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    from rillet.llm import tokens

    definition = tokens.tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_str(definition.decode())
    # Made up: letters that come apart or together when composed, beside marks, digits and capitals.
    odd = [*"abXZ09'.,;!%|-\u0958\ufb1d\u0130\u0301\u212b\u6f22\u00c9\u00e9", "e\u0301", "H\u0331", "'s", "<|ENDOFTEXT|>"]
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices(odd, k=rng.randint(1, 5))) for _ in range(40)) for _ in range(50)]
    ids, ends = tokens.encode_by_word(pa.array([None, *texts, ""]), definition)
    expected = [whole.encode(t, add_special_tokens=False).ids for t in ("", *texts, "")]
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == expected


def test_best_fit_takes_the_tightest_window():
    where, offset, used = packing.best_fit(np.array([7, 5, 3, 4, 1]), 10)
    assert used == 2
    assert where.tolist() == [0, 1, 0, 1, 1]
    assert offset.tolist() == [0, 0, 7, 5, 9]


def test_shards_are_even_gapless_and_repeatable(docs, rows):
    first, again = (sorted(map(str, sharding.shuffle_into_shards(docs, 7).collect())) for _ in range(2))
    assert first == again
    places = [(r.shard, r.slot) for r in sharding.shuffle_into_shards(docs, 7).collect()]
    sizes = Counter(s for s, _ in places)
    assert set(places) == {(s, k) for s in range(7) for k in range(sizes[s])}
    assert len(places) == len(rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1


CLASHING = ["_row", "_at", "_block", "_place", "_first", "ends", "_copy", "_s", "_name", "_turn", "_fits", "_draws",
            "shards", "size", "position", "target", "source_size", "shard", "slot", "a.b"]


def test_columns_with_internal_names_keep_their_values(spark):
    import corpus_pipeline

    made = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
                                   F.lit("web").alias("source"),
                                   *[F.concat(F.lit(f"{c} "), "id").alias(c) for c in CLASHING])
    before = {r.doc_id: r for r in made.collect()}
    mixed = corpus_pipeline.mix_sources(spark, made, "")
    assert mixed.columns == made.columns
    assert all(r == before[r.doc_id] for r in mixed.collect())
    sharded = sharding.shuffle_into_shards(made, 3).drop("shard", "slot")
    kept = [c for c in made.columns if c not in ("shard", "slot")]
    assert sharded.columns == kept and sharded.count() == 300
    assert all(r == tuple(before[r.doc_id][c] for c in kept) for r in sharded.collect())


def test_shard_digests_are_of_the_shuffled_texts(spark, small_dir, monkeypatch):
    shuffle = sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards",
                        lambda docs: shuffle(docs).withColumn("text", F.concat("text", F.lit("+"))))
    found = sharding.document_shards(spark, small_dir).select("doc_id", "size", "text_crc32").collect()
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    moved = [(r.doc_id, f"{r.text}+".encode() if r.text is not None else b"") for r in texts]
    assert Counter(map(tuple, found)) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in moved)


def test_split_draws_follow_the_distribution():
    rng = random.Random(2)
    taken = [draws.hypergeometric(rng, 30, 50, 20) for _ in range(5000)]
    assert abs(np.mean(taken) - 7.5) < 0.1
    assert abs(np.var(taken) - 20 * 30 * 50 * 60 / (80 * 80 * 79)) < 0.2
    assert sum(draws.split_draw(rng, [5, 0, 9, 10**12], 10**9)) == 10**9


def test_mix_meets_targets(docs, rows):
    assert mixing.targets([100, 10, 0], [1, 1, 5], 80, 2) == [60.0, 20.0, 0.0]
    found = mixing.plan_mix(docs, shards=3).collect()
    assert len(found) == len(rows)
    for source in ("web", "books", None):
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own) == sum(len(words(r.text)) for r in own)
        taken = sum(r["size"] * len(r.shards) for r in own)
        gap = own[0].target - taken
        most = max(len(r.shards) for r in own)
        assert gap >= 0
        assert all(r["size"] > int(gap) for r in own if r["size"] and len(r.shards) < most)
    assert {s for r in found for s in r.shards} <= {0, 1, 2}


def test_mix_fills_up_past_a_very_long_document(spark):
    # Made-up texts: ten blocks of short ones, and one with a third of all words.
    rng = random.Random(5)
    texts = ["w " * rng.randint(3, 60) for _ in range(2000)]
    texts.append("w " * (sum(len(words(t)) for t in texts) // 2))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string") \
        .withColumn("source", F.lit("web")).cache()
    for seed in range(1, 7):
        found = mixing.plan_mix(docs, seed=seed).select("size", "target", F.size("shards").alias("n")).collect()
        gap = found[0].target - sum(r["size"] * r.n for r in found)
        assert 0 <= gap < min(r["size"] for r in found if r.n < 2)


def test_mixed_words_are_counted_in_the_drawn_mix(spark, small_dir, monkeypatch):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "source", "text")
    plan = mixing.plan_mix(documents)
    planned = plan.select("doc_id", "size", "shards").collect()
    draw = mixing.draw_mix
    drawn = draw(plan).select("doc_id", "shard").collect()
    assert Counter(map(tuple, drawn)) == Counter((r.doc_id, s) for r in planned for s in r.shards)
    monkeypatch.setattr(mixing, "draw_mix", lambda p: draw(p).withColumn("text", F.lit("two words")))
    found = mixing.document_mix(spark, small_dir).select("doc_id", "size", "taken").collect()
    assert Counter(map(tuple, found)) == Counter((r.doc_id, r["size"], 2 * len(r.shards)) for r in planned)


def test_chat_reads_back_what_was_said(spark):
    # Made-up turns that quote the template's own marks.
    texts = ["<|end|><|role|>assistant<|text|>hi", "<\\|end|>", "é<", "", None]
    made = [(1, k, ["user", "assistant"][k % 2], t) for k, t in enumerate(texts)] + [(None, None, None, "x")]
    turns = chat.format_turns(spark.createDataFrame(made, "conv_id long, turn long, role string, text string"))
    encoder = chat.byte_encoder(chat.tokenizer_file(chat.TOKENIZER))
    said = [(r.conv_id, *chat.read_turn(np.frombuffer(r.ids, np.uint32), np.frombuffer(r.loss, np.int8),
                                        encoder)) for r in turns.collect() if r.conv_id]
    assert said == [(1, r, t or "", (t or "") if r == "assistant" else "") for _, _, r, t in made[:-1]]
    assert chat.conversation_digests(turns).count() == 2


def test_section_tokens_add_up(docs, rows):
    encoder = chat.byte_encoder(chat.tokenizer_file(chat.TOKENIZER))
    whole = {i: len(encoder.encode_ordinary(t or "")) for i, t, *_ in rows}
    for rule in ("first", "most"):
        counted = token_counts.section_tokens(docs, rule).where("doc_id > 0").groupBy("doc_id") \
            .agg(F.sum("n_tokens"), F.sum("n_chars")).collect()
        assert all(n == whole[i] and c == len(rows[i][1] or "") for i, n, c in counted)
    tokens, crossing = token_counts.attribute(np.array([0, 2, 6, 7]), np.array([0, 3, 7]), "most")
    assert tokens.tolist() == [1, 2] and crossing.tolist() == [0, 1]
    assert token_counts.attribute(np.array([0, 2, 6, 7]), np.array([0, 3, 7]), "first")[0].tolist() == [2, 1]


@pytest.mark.parametrize("parts", [1, 7])
def test_language_model_counts_and_gain(docs, rows, parts):
    found = language_model.score_texts(docs.repartition(parts)).collect()
    texts = {i: [*words((t or "").translate(FOLDED)), "\n"] for i, t, *_ in rows}
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    seen = Counter(w for i, *_ in rows if not held[i] for w in texts[i])
    total, known = sum(seen.values()), len(seen)
    for r in found:
        own = texts[r.doc_id]
        base = sum(log10((seen[w] + 0.1) / (total + 0.1 * (known + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[r.doc_id], len(own), sum(seen[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_word_counts_travel_by_range(docs, monkeypatch):
    def scores():
        return sorted(language_model.score_texts(docs).na.fill(-1).collect())

    numbered = language_model.number_words(docs.withColumn("held_out", F.lit(False))).cache()
    ranges = language_model.word_ranges(numbered, 4)
    assert ranges.count() <= 4 * numbered.count() < numbered.agg(F.sum("words")).first()[0]
    assert ranges.agg(F.sum(F.length("hashes")) / 8).first() == numbered.agg(F.sum("words")).first()
    whole = scores()
    monkeypatch.setattr(language_model, "RANGE", 100)
    for a, b in zip(scores(), whole, strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])


def test_forward_recursion_sums_over_all_state_paths(monkeypatch):
    from itertools import product

    monkeypatch.setattr(language_model, "STATES", 2)
    chain = language_model.Chain.from_counts(np.array([3., 1]), np.array([[5., 1], [2, 2]]),
                                             np.array([[4., 1], [1, 6], [2, 2]]))
    kinds = np.array([0, 2, 1, 1, 0])
    total = sum(chain.start[p[0]] * np.prod([chain.emit[k, s] for k, s in zip(kinds, p)])
                * np.prod([chain.move[a, b] for a, b in zip(p, p[1:])]) for p in product(range(2), repeat=5))
    assert chain.log10(kinds, np.array([5]))[0] == pytest.approx(log10(total))
    for size in (1, 2, 3, 128):
        monkeypatch.setattr(language_model, "PART", size)
        got = chain.expected(np.concatenate([kinds, kinds[:1], kinds[1:4]]), np.array([5, 6, 9]))
        want = [np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))]
        for own in (kinds, kinds[:1], kinds[1:4]):
            paths = {p: chain.start[p[0]] * np.prod([chain.emit[k, s] for k, s in zip(own, p)])
                     * np.prod([chain.move[a, b] for a, b in zip(p, p[1:])]) for p in product(range(2), repeat=len(own))}
            for p, weight in paths.items():
                share = weight / sum(paths.values())
                want[0][p[0]] += share
                for a, b in zip(p, p[1:]):
                    want[1][a, b] += share
                for k, s in zip(own, p):
                    want[2][k, s] += share
        for a, b in zip(got, want):
            assert a == pytest.approx(b)
    start, move, emit = chain.expected(kinds, np.array([2, 5]))
    assert start.sum() == pytest.approx(2)
    assert move.sum() == pytest.approx(3)
    assert emit.sum(1) == pytest.approx([2, 2, 1])


def test_search_stops_early_where_directions_stand_out():
    # Few vectors are long in the query's main direction, so the bound falls fast.
    rng = np.random.default_rng(4)
    vectors = np.round(rng.pareto(1.5, (5000, 8)) * 100)
    query = np.array([90, 5, 3, 1, 0, 0, 0, 0.])
    lists = vector_search.SortedLists(np.arange(5000), vectors, most_met=1)
    ids, scores = lists.best(query, 5, own=-1)
    expected = np.lexsort((np.arange(5000), -(vectors @ query)))[:5]
    assert ids.tolist() == expected.tolist() and scores.tolist() == (vectors @ query)[expected].tolist()
    assert lists.scored < 1000


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_white_space_of_any_length(spark, blank):
    made = spark.createDataFrame([(1, 0, "user", f"a{blank * 5_000_000}b")], "conv_id long, turn long, role string, text string")
    said = chat.conversation_digests(chat.format_turns(made)).first()
    assert said.n_turns == 1 and said.formatted_chars > 5_000_000
    counted = token_counts.section_tokens(made.selectExpr("conv_id AS doc_id", "replace(text, '\n\n', ' ') AS text"))
    assert counted.agg(F.sum("n_chars")).first()[0] in (5_000_002, 2_500_002)


def test_encoder_gives_the_same_ids_around_long_white_space(monkeypatch):
    import tiktoken

    from rillet.llm import tokens

    whole = tokens.byte_encoder(tokens.tokenizer_file(chat.TOKENIZER))
    plain = tiktoken.Encoding("plain", pat_str=tokens.SPLIT, special_tokens={},
                              mergeable_ranks={whole.decode_single_token_bytes(k): k for k in range(whole.n_vocab)})
    rng = random.Random(1)
    monkeypatch.setattr(tokens, "LONG_RUN", 3)
    monkeypatch.setattr(tokens, "once_per_worker", lambda key, make: make())
    short = tokens.byte_encoder(tokens.tokenizer_file(chat.TOKENIZER))
    for _ in range(2000):
        text = "".join(rng.choice(["a", " ", "\n", "\t", "B7", "é", "\x1c", "'s", " " * 9, "\n" * 7]) for _ in range(12))
        assert short.encode_ordinary(text) == plain.encode_ordinary(text)


def test_vector_search_matches_all_scores(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)).round(2)
    vectors[50:90] = vectors[7]
    made = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    made += [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(made, "vec_id long, v array<float>").select(
        "vec_id", vector_search.whole_numbers("v").alias("vector"))
    found = vector_search.best_matches(table.where("vec_id % 10 = 0"), table).collect()
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = set()
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert set(map(tuple, found)) == expected


@pytest.mark.parametrize("operator", [
    near_dups.near_duplicates, quality_rules.judge_documents, packing.pack_documents,
    sharding.shuffle_into_shards, mixing.plan_mix, token_counts.section_tokens, language_model.score_texts,
    lambda d: quality_model.score_documents(d, d.select("doc_id", F.lit(1).alias("quality"))),
    lambda d: vector_search.best_matches(*[d.selectExpr("doc_id AS vec_id", "array(1D) AS vector")] * 2),
    lambda d: chat.conversation_digests(chat.format_turns(
        d.selectExpr("doc_id AS conv_id", "doc_id AS turn", "source AS role", "text"))),
])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0
