"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.llm.common import join_groups, stored


def _hook(pairs: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours of each vertex `a` to the least of them and itself, if `keep` holds."""
    least = stored(pairs.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"), F.count("*").alias("size")), "least")
    return join_groups(pairs, least, "a", "size").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """Component of each vertex in `links` (a, b): vertex and the smallest vertex it is linked with.

    Links are turned towards smaller vertices, first among larger and then
    among smaller neighbours, until all point to the least vertex of their
    component. That takes about as many rounds as the logarithm of its size.
    Vertices without a link to another one are absent.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_hook(both, "b > a").where("a != b").distinct(), "links")
        small = _hook(large, "b != least")
        least = large.groupBy("a").agg(F.min("b").alias("b"))
        edges = stored(small.unionByName(least).where("a != b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        before = state
