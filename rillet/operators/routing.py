"""Splitting records into version routes and merging them back.

A route is a column, so splitting costs no shuffle. Every record has exactly
one route; jobs that merge the routes again work on that column and read the
source once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.render import ROUTE_LINE_TEMPLATE

# Route names: low version (tag contains the character '1') and high version.
LOW = "低版本"
HIGH = "高版本"


def route_of(tag: Column | None = None) -> Column:
    """LOW when the tag contains '1' anywhere, else HIGH (a null tag included)."""
    tag = F.col("tag") if tag is None else tag
    return F.when(tag.contains("1"), F.lit(LOW)).otherwise(F.lit(HIGH))


def split_routes(df: DataFrame) -> DataFrame:
    """All columns plus ``route``."""
    return df.select("*", route_of().alias("route"))


def routes(df: DataFrame) -> dict[str, DataFrame]:
    """Each route as its own output, columns unchanged. The main output is empty."""
    routed = split_routes(df)
    return {name: routed.filter(F.col("route") == name).drop("route") for name in (LOW, HIGH)}


def map_label(df: DataFrame, label: str = HIGH) -> DataFrame:
    """The high route as seq, name and a fixed label."""
    return routes(df)[HIGH].select("seq", "name", F.lit(label).alias("label"))


def union_routes(df: DataFrame) -> DataFrame:
    """Merge both routes back into one stream, keeping duplicates."""
    return split_routes(df).filter(F.col("route").isin(LOW, HIGH)).drop("route")


def connect_lines(df: DataFrame) -> DataFrame:
    """Merge the two routes, each through its own mapping, into one line per record.

    High rows print the high label in place of their tag; low rows print
    their tag. seq, route, line.
    """
    shown = F.when(F.col("route") == LOW, F.col("tag")).otherwise(F.lit(HIGH))
    return split_routes(df).select(
        "seq", "route", F.format_string(ROUTE_LINE_TEMPLATE, F.col("name"), shown).alias("line"))
