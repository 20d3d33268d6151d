"""Connected components of an undirected graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truckwise.llm.common import stored


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node that is not itself the smallest.

    ``links`` has integer columns ``a`` and ``b``. Returns ``node`` and
    ``component``; nodes without a row are the smallest of their component.
    Every step points neighbours at the lowest node seen, so a chain of n links
    takes about log(n) steps; only two counters reach the driver per step.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    before = None
    while True:
        counted = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if counted == before:
            return edges.select("node", F.col("other").alias("component"))
        before = counted
        both = edges.union(edges.select("other", "node"))
        low = _lowest(both).select("node", F.least("low", "node").alias("low"))
        larger = (both.join(low, "node").where("other > node")
                  .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        low = _lowest(larger)
        edges = stored(
            larger.join(low, "node").where("other <> low")
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .union(low.select("node", "low")).distinct())
