"""A quality classifier: regularised quadratic discriminant over text statistics.

Each class is a normal distribution of transformed counts. Covariances are
shrunk towards their diagonal, and their Cholesky factors, computed once, turn
a score into two triangular products. Training needs only sums over the
labelled rows, which Spark aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.scratch import Scratch
from rillet.llm.text_stats import text_stats
from rillet.sources.tables import table_path

#: Share of the diagonal in a class's covariance, and the least variance.
SHRINKAGE, LEAST_VARIANCE = 0.1, 1e-3
#: A document is predicted good from this score on.
THRESHOLD = 0.3


def features() -> list[Column]:
    """Transformed statistics: lengths on a log scale, shares as square roots."""
    def share(part: str, whole: str) -> Column:
        return F.sqrt(F.least(F.col(part) / F.greatest(F.col(whole), F.lit(1)), F.lit(4.0)))

    return [
        F.log1p("n_words"),
        F.log1p(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))),
        F.log1p(F.col("n_words") / F.greatest(F.col("n_lines"), F.lit(1))),
        share("n_symbols", "n_words"), share("n_upper", "word_chars"),
        share("n_digits", "word_chars"), share("n_stops", "n_words"), share("n_shouts", "n_words"),
        share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"),
        share("n_distinct_words", "n_words"),
    ]


@dataclass
class Discriminant:
    """Class means, Cholesky factors of inverse covariances, and log weights."""

    means: np.ndarray
    whiten: np.ndarray
    bias: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        logs = [b - 0.5 * (((x - m) @ w) ** 2).sum(1)
                for m, w, b in zip(self.means, self.whiten, self.bias)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(rows: DataFrame) -> Discriminant | None:
    """Fit on ``x`` (array of doubles) and ``label`` (0 or 1); None without rows.

    Only one row of sums for each class reaches the driver. A class without
    rows keeps a weight of half a row and the other class's distribution.
    """
    d = len(features())
    x = [F.element_at("x", i + 1) for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = {r["label"]: r for r in rows.groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.sum(c) for c in x]).alias("s"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("q")).collect()}
    if not sums:
        return None
    means, whiten, bias = [], [], []
    for label in (0, 1):
        r = sums.get(label) or sums[1 - label]
        mean = np.array(r["s"]) / r["n"]
        second = np.zeros((d, d))
        for (i, j), q in zip(pairs, r["q"]):
            second[i, j] = second[j, i] = q / r["n"]
        cov = second - np.outer(mean, mean)
        spread = np.diag(np.maximum(np.diag(cov), 0) + LEAST_VARIANCE)
        factor = np.linalg.cholesky(np.linalg.inv((1 - SHRINKAGE) * cov + SHRINKAGE * spread
                                                  + LEAST_VARIANCE * np.eye(d)))
        means.append(mean)
        whiten.append(factor)
        bias.append(np.log(np.diag(factor)).sum()
                    + np.log(sums[label]["n"] if label in sums else 0.5))
    return Discriminant(np.array(means), np.array(whiten), np.array(bias))


def score_documents(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) for quality.

    Learns from the rows of ``labels`` (``doc_id`` and a 0/1 column ``label``)
    whose id is not held out: one id in five is, by its checksum. Returns
    ``doc_id, held_out, score, predicted``. A null text is empty and is scored
    like any other. Null labels and ids teach nothing; a null id is not held
    out. Without any labelled row every score is 0.5.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    stats = Scratch(docs.sparkSession, "quality-model").store(
        text_stats(docs, ["doc_id"])
        .select("doc_id", F.coalesce(checksum % 5 == 0, F.lit(False)).alias("held_out"),
                F.array(*features()).alias("x")))
    marks = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    model = fit(stats.where("not held_out").join(marks, "doc_id"))

    def score(x: pd.Series) -> pd.Series:
        if model is None or not len(x):
            return pd.Series(np.full(len(x), 0.5))
        return pd.Series(model.scores(np.stack(x.to_numpy())))

    scored = stats.select("doc_id", "held_out", F.pandas_udf(score, "double")("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of ``documents``, learnt from ``labels``."""
    return score_documents(spark.read.parquet(table_path(data_dir, "documents")),
                           spark.read.parquet(table_path(data_dir, "labels")))
