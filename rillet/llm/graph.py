"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``).

    The component is its smallest node. Alternates two rewrites that hang
    every node below the smallest node it sees, until nothing changes; each
    pass is written to the shared folder. No step gathers a component in one
    task, and the number of links never grows.
    """
    links = scratch.store(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = both.join(low, "a").where("b > a").select(F.col("b").alias("a"),
                                                         F.col("low").alias("b")).distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = (wide.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
            .select("x.*").where("a <> b").distinct())
        after = scratch.store(near)
        scratch.drop(links)
        links = after
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select("b").distinct()
    return links.union(roots.select("b", "b")).toDF("node", "component")


def forest(count: int, alike) -> list[tuple[int, np.ndarray]]:
    """Links that connect what ``alike`` connects among items 0 to ``count`` - 1.

    ``alike(i, rest)`` tells which items of the array ``rest`` are similar to
    item ``i``. Each item is linked at most once, and is no longer compared
    with items already connected, so a dense group costs about one comparison
    per item instead of one per pair.
    """
    found, rest = [], np.arange(count)
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            hit = alike(i, rest)
            if hit.any():
                found.append((i, rest[hit]))
                queue.extend(rest[hit])
                rest = rest[~hit]
    return found
