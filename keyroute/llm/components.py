"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyroute.llm.tables import stored


def _hook(links: DataFrame, upward: bool) -> DataFrame:
    """Link every node's neighbours to the smallest of them and itself: those above the node, or else those below."""
    both = links.union(links.select("b", "a")).toDF("node", "near")
    if not upward:
        both = both.where("near < node")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
    joined = both.join(least, "node")
    moved = joined.where("near > node").select("near", "least") if upward else joined.select("near", "least").union(least)
    return moved.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): for every linked node the smallest node that it can reach.

    ``links`` has two columns of ids, in any order. Alternately linking larger
    and smaller neighbours to the smallest one turns each component into a
    star in a few rounds, whatever its shape, and never gathers one in memory.
    """
    links = links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    before = None
    while True:
        links = stored(_hook(_hook(links, upward=True), upward=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
