"""Quality rules for documents and for the hosts they come from.

A document fails on its own counts. A host whose documents fail a rule far
more often than usual loses all of them. A host's failure rate is shrunk
towards the corpus: the rates of all hosts give a beta prior (by the method of
moments), so that a host with a handful of documents is not judged on them
alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.scratch import Scratch
from rillet.llm.text_stats import text_stats
from rillet.sources.tables import table_path

#: A host is rejected when its shrunk failure rate of any rule is this many times the usual one,
HOST_FACTOR = 4
#: but never below the first of these rates, and always above the second.
HOST_LIMITS = 0.3, 0.8


def rules() -> dict[str, Column]:
    """Each rule's test of a document, true where it fails."""
    n = F.col("n_words")
    return {
        "short": n < 10,
        "repetitive": 100 * F.col("n_repeat_words") > 20 * n,
        "symbols": 10 * F.col("n_symbols") > 3 * n,
        "same_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    }


def host_verdicts(marked: DataFrame, names: list[str]) -> DataFrame:
    """``host, host_rate, host_failed`` from documents with one 0/1 column per rule."""
    hosts = marked.groupBy("host").agg(F.count("*").alias("docs"),
                                       *[F.sum(r).alias(r) for r in names])
    rates = {r: F.col(r) / F.col("docs") for r in names}
    prior = hosts.agg(*[F.struct(F.avg(x).alias("m"), F.var_pop(x).alias("v")).alias(f"p_{r}")
                        for r, x in rates.items()])
    shrunk, limits = [], []
    for r in names:
        m, v = F.col(f"p_{r}.m"), F.col(f"p_{r}.v")
        # Weight of the prior in documents; hosts that all agree leave no variance.
        weight = F.when(v > 0, F.greatest(m * (1 - m) / v - 1, F.lit(1.0))).otherwise(F.lit(1e6))
        shrunk.append((F.col(r) + m * weight) / (F.col("docs") + weight))
        limits.append(F.greatest(F.lit(HOST_LIMITS[0]), F.least(F.lit(HOST_LIMITS[1]), HOST_FACTOR * m)))
    # The prior is a single row.
    return (hosts.join(F.broadcast(prior), how="inner")
            .select("host", F.greatest(*shrunk).alias("host_rate"),
                    F.greatest(*[rate > limit for rate, limit in zip(shrunk, limits)]).alias("host_failed")))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Judge every row of ``docs`` (columns ``doc_id``, ``text`` and ``host``).

    Returns the counts, ``base_failed`` (too short or repetitive), the rate
    and verdict of the host, and ``kept``: no rule failed and the host not
    rejected. A null text is empty and fails as too short. Rows with a null
    host count as one host. Repeated rows are judged alike.
    """
    tests = rules()
    stats = text_stats(docs.select("doc_id", F.col(host).cast("string").alias("host"), "text"),
                       ["doc_id", "host"])
    marked = Scratch(docs.sparkSession, "quality-rules").store(
        stats.select("*", *[test.cast("int").alias(r) for r, test in tests.items()]))
    hosts = host_verdicts(marked, list(tests)).withColumnRenamed("host", "judged")
    return (marked.join(hosts, F.col("host").eqNullSafe(F.col("judged")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", (F.col("short") + F.col("repetitive") > 0).alias("base_failed"),
                    "host_rate", "host_failed",
                    (~F.col("host_failed") & (F.greatest(*tests) == 0)).alias("kept")))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule verdicts for ``documents``, with their source as host."""
    return judge_documents(spark.read.parquet(table_path(data_dir, "documents")))
