"""Shape rows of an uncleaned edge list (`simple=False` semantics).

Listing wedges by position in a raw neighbour list, as naive jobs do,
turns loops and repeated lines into extra rows that repeat a vertex. Those
rows follow fixed rules, stated here on the simple graph plus two counts:
m(a, b), the number of non-loop lines joining a and b in either order, and
the number of loop lines at each vertex. Computing the rules directly costs
joins proportional to the extra rows, instead of enumerating every wedge.

Triangles: the simple triangles; (a, a, a) for each vertex with a loop;
and the sorted (a, a, b) for each such a and each neighbour b.

Quadrilaterals: the simple quadrilaterals plus, each sorted,
(a, a, b, c) for distinct neighbours b, c of a when m(a,b)*m(a,c) >= 2 or
a has a loop and b ~ c; (a, a, b, b) when m(a, b) >= 3 or both have
loops; (a, a, a, b) when a has a loop; (a, a, a, a) when a has two or more
loop lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.functions.columns import sorted_ids
from polyscan.operators.graph import stored_ranked
from polyscan.operators.quadrilaterals import QUAD_COLUMNS, quadrilaterals
from polyscan.operators.triangles import TRIANGLE_COLUMNS, triangles
from polyscan.sources.tables import Scratch


def _non_null(edges: DataFrame) -> DataFrame:
    s = F.col("src").cast("bigint")
    d = F.col("dst").cast("bigint")
    return edges.where(s.isNotNull() & d.isNotNull()).select(s.alias("src"), d.alias("dst"))


def multiplicities(edges: DataFrame) -> DataFrame:
    """(src, dst, m): each unordered non-loop pair, src < dst, with its line count."""
    nn = _non_null(edges)
    return (
        nn.where(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .agg(F.count("*").alias("m"))
    )


def loop_counts(edges: DataFrame) -> DataFrame:
    """(vertex, loops): vertices with at least one loop line, and how many."""
    nn = _non_null(edges)
    return nn.where(F.col("src") == F.col("dst")).groupBy(F.col("src").alias("vertex")).agg(
        F.count("*").alias("loops")
    )


def _weighted_arcs(mult: DataFrame) -> DataFrame:
    return mult.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("m")),
                F.struct(F.col("dst").alias("a"), F.col("src").alias("b"), F.col("m")),
            )
        )
    )


def triangles_multigraph(edges: DataFrame) -> DataFrame:
    """Triangle rows of a raw edge list, repeated vertices included (v1 <= v2 <= v3)."""
    mult = multiplicities(edges)
    simple = mult.select("src", "dst")
    loops = loop_counts(edges).select(F.col("vertex").alias("a"))
    plain = triangles(simple, clean=False)
    single = loops.select(F.col("a").alias("v1"), F.col("a").alias("v2"), F.col("a").alias("v3"))
    with_nbr = (
        _weighted_arcs(mult)
        .join(loops, "a", "left_semi")
        .select(*sorted_ids(["a", "a", "b"], TRIANGLE_COLUMNS))
    )
    return plain.unionByName(single).unionByName(with_nbr)


def quadrilaterals_multigraph(edges: DataFrame) -> DataFrame:
    """Quadrilateral rows of a raw edge list, repeated vertices included (sorted, distinct).

    Most rules need the line counts, and two searches need the oriented
    graph, so these are stored first.
    """
    scratch = Scratch(edges.sparkSession)
    mult = scratch.keep(multiplicities(edges), "multiplicities")
    simple = mult.select("src", "dst")
    known = stored_ranked(simple, scratch)
    loops = scratch.keep(loop_counts(edges), "loops")
    looped = loops.select(F.col("vertex").alias("a"))
    warcs = _weighted_arcs(mult)

    plain = quadrilaterals(known)

    repeated = warcs.where(F.col("m") >= 2).select("a", "b")
    others = warcs.select("a", F.col("b").alias("c"))
    via_repeat = (
        repeated.join(others, "a").where(F.col("b") != F.col("c"))
        .select(*sorted_ids(["a", "a", "b", "c"], QUAD_COLUMNS))
    )

    tri = triangles(known)
    corners = tri.select(
        F.inline(
            F.array(
                F.struct(F.col("v1").alias("a"), F.col("v2").alias("b"), F.col("v3").alias("c")),
                F.struct(F.col("v2").alias("a"), F.col("v1").alias("b"), F.col("v3").alias("c")),
                F.struct(F.col("v3").alias("a"), F.col("v1").alias("b"), F.col("v2").alias("c")),
            )
        )
    )
    via_loop = corners.join(looped, "a", "left_semi").select(*sorted_ids(["a", "a", "b", "c"], QUAD_COLUMNS))

    tripled = mult.where(F.col("m") >= 3).select(
        *sorted_ids(["src", "src", "dst", "dst"], QUAD_COLUMNS)
    )
    both_looped = (
        simple.join(looped.withColumnRenamed("a", "src"), "src", "left_semi")
        .join(looped.withColumnRenamed("a", "dst"), "dst", "left_semi")
        .select(*sorted_ids(["src", "src", "dst", "dst"], QUAD_COLUMNS))
    )
    loop_and_edge = warcs.join(looped, "a", "left_semi").select(*sorted_ids(["a", "a", "a", "b"], QUAD_COLUMNS))
    double_loop = loops.where(F.col("loops") >= 2).select(
        *sorted_ids(["vertex", "vertex", "vertex", "vertex"], QUAD_COLUMNS)
    )

    extra = (
        via_repeat.unionByName(via_loop)
        .unionByName(tripled)
        .unionByName(both_looped)
        .unionByName(loop_and_edge)
        .unionByName(double_loop)
        .distinct()
    )
    return plain.unionByName(extra)
