"""How the sources of a language differ in the words they use.

A term's frequency in a source is compared with its frequency in another source
or in the whole language. Both are smoothed shares in billionths, ``p`` and
``q``, and the difference counts as ``(p - q)^2 / (p + q)``, rounded down.

Terms that occur equally often in a source and equally often in its language
have equal values. So the characteristic terms of a source are ranked by count
cells: the value is worked out once for each pair of counts, cells are ranked by
how many terms lie before them, and only the cells that reach the first ranks
are turned back into terms. Sources are compared with each other term by term,
in blocks of sources and slices of the vocabulary, of which each task sums one.
"""

from __future__ import annotations

from importlib import resources
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.scratch import Scratch
from rillet.llm.words import pieces, texts_of
from rillet.sources.tables import table_path

#: Bytes of text that a task cuts into terms at once, and counts that it adds up before it passes them on.
STEP_BYTES, HELD_COUNTS = 4 << 20, 500_000
#: Sources of one block, counts of one slice, and terms that a task lays out at once.
BLOCK_SOURCES, SLICE_COUNTS, DENSE_TERMS = 128, 200_000, 4096

# Bytes of terms stay, A-Z in lower case; other ASCII characters separate terms.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:0x80] = 0x20
_PLAIN[0x61:0x7B] = _PLAIN[0x41:0x5B] = np.arange(0x61, 0x7B)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text number and term number of every term, and the distinct terms."""
    data, bounds = texts_of(texts)
    plain = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(_PLAIN[data]))
    split = pc.ascii_split_whitespace(plain)
    coded = split.flatten().dictionary_encode()
    doc = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    term = coded.indices.to_numpy()
    some = pc.binary_length(coded.dictionary).to_numpy()[term] > 0 if len(term) else slice(0)
    return doc[some], term[some].astype(np.int64), coded.dictionary


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term``: how often each term occurs (``n``), and in how many rows (``docs``).

    Each task adds up its own texts before anything is shuffled. The rows of one
    ``lang`` and ``term`` end up in one partition.
    """
    keys = ["lang", "source", "term"]

    def counted(batch: pa.RecordBatch) -> pa.Table:
        doc, term, names = _terms(batch.column("text"))
        group = np.zeros(batch.num_rows, np.int64)
        for column in ("lang", "source"):
            codes = batch.column(column).dictionary_encode()
            group = group * len(codes.dictionary) + codes.indices.to_numpy()
        _, first, group = np.unique(group, return_index=True, return_inverse=True)
        in_doc, n = np.unique(doc * len(names) + term, return_counts=True)
        doc, term = np.divmod(in_doc, max(len(names), 1))
        found, at = np.unique(group[doc] * len(names) + term, return_inverse=True)
        group, term = np.divmod(found, max(len(names), 1))
        return pa.table([
            *(batch.column(c).take(pa.array(first[group])) for c in ("lang", "source")),
            names.take(pa.array(term)).cast(pa.string()),
            pa.array(np.bincount(at, n, len(found)).astype(np.int64)),
            pa.array(np.bincount(at, minlength=len(found)))], [*keys, "n", "docs"])

    def rows(batches):
        held = []
        for batch in pieces(batches, most_bytes=STEP_BYTES):
            held.append(counted(batch))
            if len(held) > 1 and sum(map(len, held)) > HELD_COUNTS:
                held = [_added_up(held, keys)]
                if len(held[0]) > HELD_COUNTS // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from (_added_up(held, keys) if len(held) > 1 else held[0]).to_batches()

    return (docs.mapInArrow(rows, "lang string, source string, term string, n bigint, docs bigint")
            .repartition("lang", "term").groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _added_up(tables: list[pa.Table], keys: list[str]) -> pa.Table:
    summed = pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum"), ("docs", "sum")])
    return summed.select([*keys, "n_sum", "docs_sum"]).rename_columns([*keys, "n", "docs"])


def share(count: str | Column, total: str, terms: str) -> Column:
    """A count out of ``total`` as a smoothed share of a vocabulary, in billionths."""
    wide = "decimal(38,0)"
    count, total, terms = (F.col(c) if isinstance(c, str) else c for c in (count, total, terms))
    whole = F.greatest(total.cast(wide) + 2 * terms.cast(wide), F.lit(1).cast(wide))
    return F.lit(1).cast("bigint") + F.call_function("div", F.lit(10**9).cast(wide) * (count + 2).cast(wide),
                                                     whole.cast(wide))


def difference(p: Column, q: Column) -> Column:
    """``(p - q)^2 / (p + q)``, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def characteristic_terms(counts: DataFrame, totals: DataFrame, ranks: int) -> DataFrame:
    """The first ``ranks`` terms of each source that it uses more than its language does.

    ``counts`` has ``lang, source, term``, the source's count ``n`` and the
    language's count ``m``; ``totals`` has one row for each source.
    """
    group = ["lang", "source"]
    p, q = share("n", "total", "terms"), share("m", "lang_total", "terms")
    cells = (counts.groupBy(*group, "n", "m").agg(F.count("*").alias("size")).join(totals, group)
             .withColumns({"p": p, "q": q}).where("p > q").withColumn("value", difference(F.col("p"), F.col("q"))))
    before = Window.partitionBy(*group).orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    reached = (cells.groupBy(*group, "value").agg(F.sum("size").alias("size"), F.collect_set(F.struct("n", "m")).alias("cells"))
               .withColumn("ahead", F.coalesce(F.sum("size").over(before), F.lit(0))).where(F.col("ahead") < ranks)
               .select(*group, "value", F.explode("cells").alias("cell")).select(*group, "value", "cell.*"))
    order = Window.partitionBy(*group).orderBy(F.desc("value"), "term")
    return (counts.join(reached, [*group, "n", "m"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= ranks)
            .select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def _sum_pairs(table: pa.Table) -> pa.Table:
    """Differences of all pairs of sources in one cell, over one slice of the vocabulary.

    Rows without a term introduce the sources. The difference of two sources in a
    term that both lack counts for all terms of the language in slice 0, and each
    term that occurs changes it.
    """
    lacks = table["term"].is_null().to_numpy()
    side, at = table["side"].to_numpy(), table["at"].to_numpy()
    place = side * BLOCK_SOURCES + at
    known = np.flatnonzero(lacks)
    known = known[np.argsort(place[known])]
    names = table["source"].combine_chunks().take(pa.array(known))
    row = np.searchsorted(place[known], place)
    terms = int(table["terms"].to_numpy()[known].max(initial=0))
    whole = [max(n + 2 * terms, 1) for n in table["total"].to_numpy()[known].tolist()]
    # Few counts occur, and whole Python numbers of any size give their shares.
    cells, at = np.unique(np.stack([row, table["n"].to_numpy()]), axis=1, return_inverse=True)
    p = np.array([1 + 10**9 * (n + 2) // whole[k] for k, n in cells.T.tolist()], np.int64)[at.ravel()]
    base = p[known]
    terms = terms if table["slice"][0].as_py() == 0 else 0
    term = table["term"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    one_block = not side.any()
    first = np.arange(len(known)) if one_block else np.flatnonzero(side[known] == 0)
    total = {}
    for start in range(0, term.max(initial=-1) + 1, DENSE_TERMS) or [0]:
        here = (term >= start) & (term < start + DENSE_TERMS)
        width = min(DENSE_TERMS, term.max(initial=-1) + 1 - start)
        dense = np.repeat(base[:, None], width, axis=1)
        dense[row[here], term[here] - start] = p[here]
        for a in first:
            b = slice(a + 1 if one_block else len(first), None)
            unlike = (dense[a] - dense[b]) ** 2 // (dense[a] + dense[b])
            plain = (base[a] - base[b]) ** 2 // (base[a] + base[b])
            total[a] = total.get(a, terms * plain) + unlike.sum(1) - width * plain
    a = np.repeat(first, [len(total[k]) for k in first])
    b = np.concatenate([np.arange(len(known) - len(total[k]), len(known)) for k in first] or [a])
    value = np.concatenate([total[k] for k in first] or [a]).astype(np.int64)
    return pa.table({"lang": table["lang"].combine_chunks().take(pa.array(np.zeros(2 * len(a), int))),
                     "source": names.take(pa.array(np.concatenate([a, b]).astype(int))),
                     "item": names.take(pa.array(np.concatenate([b, a]).astype(int))),
                     "value": np.concatenate([value, value])})


def source_pairs(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """The summed difference of every source from every other source of its language."""
    slices = ceil(counts.count() / SLICE_COUNTS) or 1
    in_lang = Window.partitionBy("lang")
    placed = totals.select(
        "lang", "source", "total", "terms", (F.row_number().over(in_lang.orderBy("source")) - 1).alias("place"),
        F.ceil(F.count("*").over(in_lang) / BLOCK_SOURCES).cast("int").alias("blocks"))
    none = F.lit(None).cast("string").alias("term"), F.lit(0).cast("bigint").alias("n")
    known = placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), *none)
    found = counts.join(placed, ["lang", "source"]).select(
        *placed.columns, F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int").alias("slice"), "term", "n")
    own = F.floor(F.col("place") / BLOCK_SOURCES).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least(own, k).alias("low"), F.greatest(own, k).alias("high"), (own > k).cast("int").alias("side")))
    return (known.union(found).select("*", F.explode(cells).alias("cell"))
            .select("lang", "cell.*", "slice", "source", (F.col("place") % BLOCK_SOURCES).alias("at"),
                    "total", "terms", "term", "n")
            .groupBy("lang", "low", "high", "slice")
            .applyInArrow(_sum_pairs, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, ranks: int = 10, least_docs: int = 10) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    ``docs`` has ``text``, ``lang`` and ``source``, null meaning ''; other
    columns are ignored. Terms are runs of letters A-Z, in lower case, and of
    characters beyond ASCII; those in fewer than ``least_docs`` rows of their
    language are left out. Returns ``lang, source, part, item, value, rank``.
    Part ``pair`` ranks the other sources of the language by their difference,
    part ``term`` the first ``ranks`` terms that the source uses more than its
    language does; equal values go by the bytes of ``item``. A language without
    such terms has pairs of value 0. Texts of any length are read whole, in
    steps of whole texts.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    scratch = Scratch(docs.sparkSession, "source-divergence")
    in_lang = Window.partitionBy("lang", "term")
    counts = scratch.store(
        count_terms(docs).withColumns({"m": F.sum("n").over(in_lang), "all_docs": F.sum("docs").over(in_lang)})
        .where(F.col("all_docs") >= least_docs).select("lang", "source", "term", "n", "m"))
    langs = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = scratch.store(
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(counts, totals).select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                                                F.row_number().over(order).alias("rank"))
    return pairs.unionByName(characteristic_terms(counts, totals, ranks))


def reference_sql() -> str:
    """What :func:`document_sources` returns, as SQL over a view ``documents`` (DuckDB dialect)."""
    return resources.files("rillet.llm").joinpath("sql", "source_divergence.sql").read_text("utf-8")


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of ``documents``, and their ten most characteristic terms."""
    return audit_sources(spark.read.parquet(table_path(data_dir, "documents")))
