"""Row transforms and table queries on records.

All are narrow (no shuffle) except :func:`token_counts`, which is one
hash aggregation with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.render import person_text

RECORD_FIELDS = ["name", "age", "ts_ms", "tag"]


def map_pair(df: DataFrame) -> DataFrame:
    """seq, the whole record as a struct, and its name."""
    return df.select("seq", F.struct(*RECORD_FIELDS).alias("record"), "name")


def tokens(df: DataFrame) -> DataFrame:
    """Every comma-separated piece of each rendered record: seq, pos, token.

    Pieces keep their spaces and empty pieces are kept; a comma inside a
    field cuts it further.
    """
    return df.select("seq", F.posexplode(F.split(person_text(), ",", -1)).alias("pos", "token"))


def flat_map_tokens(df: DataFrame) -> DataFrame:
    """seq, pos, token and the count 1 for every piece, without summing."""
    return tokens(df).select("seq", F.col("pos").cast("int").alias("pos"), "token",
                             F.lit(1).alias("one"))


def token_counts(df: DataFrame) -> DataFrame:
    """How often each piece occurs over all records (exact comparison)."""
    return tokens(df).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def filter_threshold(df: DataFrame, threshold: int = 23, column: str = "age") -> DataFrame:
    """Rows with ``column > threshold``; a null never passes."""
    return df.filter(F.col(column) > F.lit(threshold))


def table_select(spark: SparkSession, df: DataFrame, view: str = "persons") -> DataFrame:
    """Register ``df`` as a view and project seq, name, age and tag with SQL."""
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, name, age, tag FROM `{view}`")


# A whole number (optional sign, ASCII digits only) strictly above 2, for
# any number of digits: drop a leading '+' and leading zeros, then compare
# by length and first digit. A negative number is never above 2.
NUMERIC_TAG_ABOVE_TWO_SQL = """
SELECT seq, `partition`, `offset`, name
FROM `{view}`
WHERE tag RLIKE '\\\\A\\\\+?[0-9]+\\\\z'
  AND (length(trim(LEADING '0' FROM trim(LEADING '+' FROM tag))) > 1
       OR trim(LEADING '0' FROM trim(LEADING '+' FROM tag)) > '2')
"""


def numeric_tag_above_two(spark: SparkSession, records: DataFrame,
                          view: str = "records") -> DataFrame:
    """Register decoded records as a view and select those whose tag, read as
    a whole number of any size, exceeds 2."""
    records.createOrReplaceTempView(view)
    return spark.sql(NUMERIC_TAG_ABOVE_TWO_SQL.format(view=view))
