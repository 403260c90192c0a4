"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before kept, and all but the last return the
columns of ``documents``. Documents are removed by their id, so rows without
one pass the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.llm.mixing import draw_mix, plan_mix
from rillet.llm.near_dups import near_duplicates
from rillet.llm.packing import pack_documents
from rillet.llm.quality_model import score_documents
from rillet.llm.quality_rules import judge_documents
from rillet.llm.scratch import Scratch
from rillet.sources.tables import table_path


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the quality classifier rejects."""
    scores = score_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.join(scores.where("predicted = 0").select("doc_id"), "doc_id", "left_anti") \
        .select(docs.columns)


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that fail a rule, or whose source does."""
    return docs.join(judge_documents(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti") \
        .select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti") \
        .select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in random order."""
    # Other columns get names of their own for the mix, which adds some itself.
    plain = [c if c in ("source", "text") else f"column_{k}" for k, c in enumerate(docs.columns)]
    return draw_mix(plan_mix(docs.toDF(*plain))).select(*plain).toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix and pack it into sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
