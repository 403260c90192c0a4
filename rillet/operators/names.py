"""Names that differ only in how they are written."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.shipping import by_value

#: Characters with the Unicode property White_Space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_form(name: str) -> str:
    """The name decomposed, without case, and with single spaces between its words."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return WHITE_SPACE.sub(" ", folded).strip(" ")


def name_variants(*sources: tuple[str, DataFrame]) -> DataFrame:
    """Names that equal another in :func:`plain_form`, each with the one to use instead.

    ``sources`` are pairs of a label and a table with a column ``name``. Returns
    name, main_name and ``n_<label>``, the rows with exactly that name, for each
    source. The main name has most rows in all, ties going by ascending UTF-8
    bytes. Names are counted before any is put in plain form, so that Python sees
    each distinct name once.
    """
    by_value(name_variants)
    labels = [label for label, _ in sources]
    marked = [df.where("name IS NOT NULL").select("name", F.lit(label).alias("_source")) for label, df in sources]
    rows = marked[0]
    for other in marked[1:]:
        rows = rows.unionAll(other)
    counts = rows.groupBy("name").agg(
        *[F.count_if(F.col("_source") == label).alias(f"n_{label}") for label in labels])

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_form)

    formed = counts.withColumn("_plain", plain("name"))
    total = sum((F.col(f"n_{label}") for label in labels), F.lit(0))
    groups = formed.groupBy("_plain").agg(
        F.count("*").alias("_names"), F.min(F.struct((-total).alias("rows"), "name")).alias("_main"))
    return formed.join(groups.where("_names > 1"), "_plain").select(
        "name", F.col("_main.name").alias("main_name"), *[f"n_{label}" for label in labels])
