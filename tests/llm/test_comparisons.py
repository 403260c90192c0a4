"""Comparisons of texts, sources and vectors, against brute force and reference SQL."""

import os
import random
import re

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rillet.llm import divergence, hard_negatives, simhash

SCHEMA = ("doc_id bigint, text string, lang string, source string, term string, n string, anchor string,"
          "print string, total string, rank string")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents in two languages: prose, edited and exact copies, and odd rows."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcDEßñ") for _ in range(rng.randint(1, 5))) for _ in range(120)]
    texts = []
    for _ in range(60):
        own = [rng.choice(vocabulary) for _ in range(rng.randint(5, 200))]
        for edits in (0, 0, 1, 3)[:rng.randint(1, 4)]:
            for _ in range(edits):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", ", "]).join(own))
    texts += ["", None, " \n\t ", "one", "One", "1 2 3 4 5 6", "x" * 300_000, "a b " * 50_000, "\x00é\x7f"]
    made = [(i, t, rng.choice(["en", "en", "fr", None]), rng.choice(["web", "web", "books", "", None]), *"abcdef")
            for i, t in enumerate(texts)]
    # A repeated row, a row without an id, and a language without any term.
    return made + [made[0], (None, texts[3], "en", "web", *"abcdef"), (10_000, "?", "de", "web", *"abcdef"),
                   (10_001, None, "de", "books", *"abcdef")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def expected_sources(documents) -> list[tuple]:
    """What the reference SQL returns over a table of documents."""
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.sql(divergence.reference_sql()).fetchall())


def test_sources_match_sql(docs, spark, data_dir):
    found = sorted(map(tuple, divergence.audit_sources(docs).collect()))
    assert found == expected_sources(docs.toArrow())
    assert {(r[3], r[4]) for r in found if r[0] == "de"} == {("web", 0), ("books", 0)}
    path = os.path.join(data_dir, "documents.parquet")
    assert sorted(map(tuple, divergence.document_sources(spark, data_dir).collect())) == \
        expected_sources(duckdb.read_parquet(path).to_arrow_table())


def test_sources_in_blocks_and_slices(docs, monkeypatch):
    """Blocks of one source and slices of a few terms add up to the same result."""
    whole = sorted(map(tuple, divergence.audit_sources(docs).collect()))
    for name, value in (("BLOCK_SOURCES", 2), ("SLICE_COUNTS", 50), ("DENSE_TERMS", 7), ("STEP_BYTES", 2000),
                        ("HELD_COUNTS", 100)):
        monkeypatch.setattr(divergence, name, value)
    assert sorted(map(tuple, divergence.audit_sources(docs).collect())) == whole


def test_close_fingerprints_match_all_pairs(docs, rows, monkeypatch):
    folded = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    prints, ids = [], []
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(folded))
        parts = [" ".join(w[k:k + 4]) for k in range(max(len(w) - 3, 1))] if w else []
        hashes = np.array([xxhash.xxh64(p.encode(), seed=42).intdigest() for p in parts], np.uint64)
        prints.append(sum(1 << b for b in range(64)
                          if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(parts)))
        ids.append(i)
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min(i for i, h in zip(ids, group) if h == g and i is not None) for g in set(group)}
    expected = sorted((str(i), f"{p:016x}", first[g]) for i, p, g in zip(ids, prints, group))

    def found():
        return sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in simhash.similar_prints(docs).collect())

    assert found() == expected
    assert len(set(group)) < len(ids) - 25
    monkeypatch.setattr(simhash, "SMALL", 2)
    monkeypatch.setattr(simhash, "ANCHOR_ROWS", 2)
    monkeypatch.setattr(simhash, "TASK_ROWS", 300)
    assert found() == expected


def test_every_close_pair_meets_at_an_anchor():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 63, 500, dtype=np.uint64) * np.uint64(2)
    for bits in range(5):
        flipped = prints.copy()
        for _ in range(bits):
            flipped ^= np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64)
        met = [set(zip(*(x.tolist() for x in simhash.anchors(p, 4)))) for p in (prints, flipped)]
        assert {at for at, _ in met[0] & met[1]} == set(range(500))


def test_hard_negatives_match_all_scores(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-40, 90, size=(300, 6)).astype(float)
    vectors[50:90] = vectors[7]
    labels = rng.integers(0, 3, 300)
    made = [(i, int(k), v.tolist(), "x") for i, (k, v) in enumerate(zip(labels, vectors))]
    # Rows that take no part, and one label of a single row.
    made += [(900, 1, None, "x"), (901, None, [1.0] * 6, "x"), (None, 1, [1.0] * 6, "x"), (910, 7, [9.0] * 6, "x")]
    table = spark.createDataFrame(made, "vec_id long, label int, vector array<double>, score string")
    ids, labels = np.array([*range(300), 910]), np.array([*labels, 7])
    whole = np.vstack([vectors, [9.0] * 6]).astype(int)
    expected = set()
    for q in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[q]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if i != q and labels[i] == labels[q]][:5]:
            near = [i for i in order if labels[i] != labels[q] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            expected |= {(int(ids[q]), int(ids[p]), k + 1, int(ids[i]), int(scores[p]), int(scores[i]))
                         for k, i in enumerate(near[:3])}

    def found():
        return sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))

    assert found() == sorted(expected)
    for name, value in (("ANCHOR_ROWS", 4), ("CANDIDATE_ROWS", 90), ("STEP", 3)):
        monkeypatch.setattr(hard_negatives, name, value)
    assert found() == sorted(expected)


@pytest.mark.parametrize("low, high, fields", [(-3, 4, 4), (-300, 300, 2), (-10**6, 10**6, 1), (-10**8, 10**8, 0)])
def test_packed_products_are_exact(low, high, fields):
    rng = np.random.default_rng(1)
    vectors, anchors = rng.integers(low, high, (101, 9)), rng.integers(low, high, (5, 9))
    packed = hard_negatives.PackedVectors(vectors.astype(float), anchors.min(), anchors.max())
    assert packed.fields >= fields and (packed.fields > 0) == (fields > 0)
    assert (packed.scores(anchors.astype(float)) == anchors @ vectors.T).all()


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert divergence.audit_sources(none).count() == 0
    assert simhash.similar_prints(none).count() == 0
    vectors = none.selectExpr("doc_id AS vec_id", "1 AS label", "array(1D) AS vector")
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(True)).count() == 0
