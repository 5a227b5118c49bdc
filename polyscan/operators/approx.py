"""Approximate counts whose samples are chosen so that the error bound holds on every graph.

What a search would shuffle and intersect is thinned by a hash of its ids
and a seed, so a repeated task keeps the same rows. Rows that may hold many
shapes are kept more often than others, or leave a trace of every large
group, so no single edge or pair can hide a large part of the count. A
sample grows until its own figures show that the error is small enough; at
full size the count is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyscan.functions.columns import choose2
from polyscan.operators.graph import degrees, oriented_edges, out_lists, simple_edges, stored_ranked
from polyscan.operators.quadrilaterals import top_wedges
from polyscan.operators.triangles import count_k4, suffix_rows, triangles, with_out_list
from polyscan.sources.tables import Scratch

_SCALE = 1 << 30
# Standard errors that fit into the allowed error of a quadrilateral count.
_DEVIATIONS = 8


def _chosen(chance: float | Column, seed: int, *ids: str | Column) -> Column:
    """True for a share of all ids, by their hash."""
    return F.pmod(F.xxhash64(*ids, F.lit(seed)), F.lit(_SCALE)) < chance * F.lit(float(_SCALE))


def sample_edges(edges: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Raw rows whose unordered pair hashes below `fraction`; same pair, same fate."""
    if fraction >= 1.0:
        return edges
    return edges.where(_chosen(fraction, seed, F.least("src", "dst"), F.greatest("src", "dst")))


def _triangle_estimate(edges: DataFrame, within: float, start: float, seed: int) -> float:
    scratch = Scratch(edges.sparkSession)
    lists = scratch.keep(out_lists(oriented_edges(simple_edges(edges))), "lists")
    pairs = suffix_rows(lists.withColumnRenamed("vertex", "u"), [], "u", "v", "out", "later")
    needed, share = 50 / within**2, start
    while True:
        chance = F.least(F.lit(1.0), F.size("later") * F.lit(share))
        kept = pairs.withColumn("chance", chance).where(_chosen(F.col("chance"), seed, "u", "v"))
        closed = with_out_list(kept, lists, [], "v", "u", "v_out")
        found = closed.agg(F.sum(F.size(F.array_intersect("later", "v_out")) / F.col("chance"))).first()[0] or 0.0
        if share >= 1 or found * share >= needed:
            return found
        share = min(1.0, max(4 * share, 1.2 * needed / found if found else 0.0))


def approx_triangle_count(edges: DataFrame, within: float = 0.1, start: float = 1 / 64, seed: int = 17) -> DataFrame:
    """(estimate): the triangle count, at most the share `within` off.

    Every triangle belongs to one oriented edge. Edges are kept with a chance
    of `share` for each triangle they could hold, so none adds more than
    1 / share to the estimate. By Bernstein's inequality, an error above
    `within` then has a chance below 1 in 10^9 once share * triangles reaches
    50 / within^2. `start` is the first share tried.
    """
    return edges.sparkSession.range(1).select(F.lit(_triangle_estimate(edges, within, start, seed)).alias("estimate"))


def approx_quadrilateral_count(edges: DataFrame, within: float = 0.1, start: float = 1 / 16, seed: int = 17) -> DataFrame:
    """(estimate): the number of quadrilaterals, at most the share `within` off.

    Wedges between the same two ends form 4-cycles in pairs. Each wedge is
    kept with the chance `share`, before they are shuffled, so ends with many
    wedges always keep some. Pairs and triples of kept wedges give the
    variance of the estimate; the share grows until eight standard errors
    fit into the allowed error. 4-cliques are counted exactly.
    """
    known = stored_ranked(simple_edges(edges), Scratch(edges.sparkSession))
    wedges = top_wedges(known.oriented, known.lists)
    cliques = count_k4(known).first()["k4"] or 0
    share, n = start, F.col("n").cast("double")
    while True:
        groups = wedges.where(_chosen(share, seed, "top", "mid", "opp")).groupBy("top", "opp").agg(F.count("*").alias("n"))
        pairs, triples = groups.agg(F.sum(n * (n - 1) / 2), F.sum(n * (n - 1) * (n - 2) / 6)).first()
        pairs, triples = pairs or 0.0, triples or 0.0
        estimate = pairs / share**2 - 2.0 * cliques
        error = (pairs / share**2 * (1 / share**2 - 1) + 6 * triples / share**3 * (1 / share - 1)) ** 0.5
        # Few pairs would say too little about the variance itself.
        if share >= 1 or (pairs >= 100 * _DEVIATIONS**2 and _DEVIATIONS * error <= within * estimate):
            return edges.sparkSession.range(1).select(F.lit(estimate).alias("estimate"))
        share = min(1.0, 4 * share)


def approx_global_transitivity(edges: DataFrame, within: float = 0.05, start: float = 1 / 64, seed: int = 17) -> DataFrame:
    """(transitivity): 3 * estimated triangles / exact wedge count, at most the share `within` off."""
    wedges = degrees(simple_edges(edges)).agg(F.sum(choose2(F.col("degree"))).cast("double").alias("wedges"))
    closed = F.lit(3.0 * _triangle_estimate(edges, within, start, seed))
    return wedges.select(F.when(F.col("wedges") > 0, closed / F.col("wedges")).alias("transitivity"))


def approx_triangles_per_vertex(edges: DataFrame, fraction: float = 0.5, seed: int = 17) -> DataFrame:
    """(vertex, triangles): per-vertex triangle estimates from one edge sample.

    Every vertex with a simple edge gets a row; the estimate is the
    vertex's triangle count in the sample divided by p^3.
    """
    simple = simple_edges(edges)
    kept = simple_edges(sample_edges(simple, fraction, seed))
    tri = triangles(kept, clean=False)
    per_vertex = (
        tri.select(F.explode(F.array("v1", "v2", "v3")).alias("vertex"))
        .groupBy("vertex")
        .agg(F.count("*").alias("_n"))
    )
    return degrees(simple).join(per_vertex, "vertex", "left").select(
        "vertex", (F.coalesce("_n", F.lit(0)).cast("double") / F.lit(min(1.0, fraction) ** 3)).alias("triangles")
    )
