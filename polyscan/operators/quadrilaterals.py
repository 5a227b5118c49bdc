"""Quadrilaterals: sets of four vertices that hold a 4-cycle.

A quadrilateral is a vertex set, not a cycle: a square and a chorded square
hold one 4-cycle, a 4-clique holds three but is still one set. Hence
quadrilaterals = 4-cycles - 2 * 4-cliques.

Plan. Every 4-cycle has a unique highest-ranked vertex `top`; its two
cycle neighbours `mid` rank below it, and so does the opposite vertex
`opp`. A top wedge is (top, mid, opp) with mid -> top an oriented edge and
mid ~ opp any edge with opp ranked below top. Two top wedges with the same
(top, opp) and different mids close one 4-cycle, and each 4-cycle arises
from exactly one such pair. Counting needs only a grouped count per
(top, opp); listing self-joins the wedges on (top, opp).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.functions.columns import choose2, sorted_ids
from polyscan.operators.graph import HOT_VERTEX_LIMIT, Ranked, oriented_edges, out_lists, simple_edges
from polyscan.operators.triangles import HUB_LIST_LIMIT, count_k4, suffix_rows

QUAD_COLUMNS = ("v1", "v2", "v3", "v4")


def top_wedges(oriented: DataFrame, lists: DataFrame, by: Sequence[str] = (),
               hub_limit: int = HUB_LIST_LIMIT) -> DataFrame:
    """(top, mid, opp): wedges top-mid-opp whose centre and far end rank below `top`.

    More exactly: mid -> top is oriented and opp, a neighbour of mid,
    ranks below top. Two kinds, by where opp ranks:

    * above mid: opp and top both lie in out(mid), top after opp, so the
      rows come from the suffixes of each out-list without any join;
    * below mid: opp -> mid is oriented and every top in out(mid) counts.
      These edges are keyed by mid, which can be a hub with a huge
      in-degree. Centres with more than 2m / `hub_limit` edges (known from
      the degree on each oriented edge) take their out-list from a
      broadcast: fewer than `hub_limit` vertices qualify and their lists
      only hold each other, so it holds fewer than hub_limit^2 / 2 ids.
      In the shuffle join for the other centres, hub rows carry a key
      that matches nothing and is spread by opp.

    The number of rows is at most the sum over mid of out-degree * degree,
    which the orientation bounds by 2m * sqrt(2m).
    """
    by = list(by)
    upper = suffix_rows(lists.withColumnRenamed("vertex", "mid"), by, "mid", "opp", "out", "_later").select(
        *by, F.explode("_later").alias("top"), "mid", "opp"
    )
    two_m = oriented.agg(F.count("*") * 2).scalar()
    hub_out = F.broadcast(
        lists.where(F.col("degree") * F.lit(hub_limit) > two_m).select(
            *by, F.col("vertex").alias("mid"), F.col("out").alias("_hub_out")
        )
    )
    is_hub = F.col("hi_deg") * F.lit(hub_limit) > two_m
    lower = (
        oriented.select(*by, F.col("hi").alias("mid"), F.col("lo").alias("opp"), is_hub.alias("_hub"))
        .join(hub_out, [*by, "mid"], "left")
        .withColumn("_k", F.when(F.col("_hub"), F.col("opp")).otherwise(F.col("mid")))
    )
    cold = lists.select(*by, F.lit(False).alias("_hub"), F.col("vertex").alias("_k"), F.col("out").alias("_out"))
    below = lower.join(cold, [*by, "_hub", "_k"], "left").select(
        *by, F.explode(F.coalesce("_hub_out", "_out")).alias("top"), "mid", "opp"
    )
    return upper.unionByName(below)


def _wedges(edges: DataFrame | Ranked, by: list[str], clean: bool, hot_limit: int) -> DataFrame:
    if isinstance(edges, Ranked):
        return top_wedges(edges.oriented, edges.lists, by)
    e = simple_edges(edges, by) if clean else edges
    oriented = oriented_edges(e, by, hot_limit)
    return top_wedges(oriented, out_lists(oriented, by), by)


def four_cycle_rows(edges: DataFrame | Ranked, by: Sequence[str] = (), clean: bool = True,
                    hot_limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """(top, m1, opp, m2): each 4-cycle top-m1-opp-m2-top exactly once (m1 < m2)."""
    by = list(by)
    w = _wedges(edges, by, clean, hot_limit)
    a = w.select(*by, "top", "opp", F.col("mid").alias("m1"))
    b = w.select(*by, "top", "opp", F.col("mid").alias("m2"))
    return a.join(b, [*by, "top", "opp"]).where(F.col("m1") < F.col("m2")).select(*by, "top", "m1", "opp", "m2")


def quadrilaterals(edges: DataFrame | Ranked, by: Sequence[str] = (), clean: bool = True,
                   hot_limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """Each vertex set holding a 4-cycle once: v1 < v2 < v3 < v4.

    The final `distinct` only collapses the three cycles of a 4-clique.
    """
    by = list(by)
    cycles = four_cycle_rows(edges, by, clean, hot_limit)
    return cycles.select(*by, *sorted_ids(["top", "m1", "opp", "m2"], QUAD_COLUMNS)).distinct()


def count_four_cycles(edges: DataFrame | Ranked, by: Sequence[str] = (), clean: bool = True,
                      hot_limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """Number of 4-cycles, from the size c of each (top, opp) group: sum C(c, 2)."""
    by = list(by)
    w = _wedges(edges, by, clean, hot_limit)
    per_pair = w.groupBy(*by, "top", "opp").agg(F.count("*").alias("c"))
    counted = per_pair.groupBy(*by).agg(F.sum(choose2(F.col("c"))).cast("bigint").alias("cycles"))
    if by:
        return counted
    return counted.select(F.coalesce("cycles", F.lit(0)).cast("bigint").alias("cycles"))


def cycle_and_clique_counts(edges: DataFrame | Ranked, by: Sequence[str] = (), clean: bool = True,
                            hot_limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """(cycles, k4, quadrilaterals) without listing any set."""
    by = list(by)
    e = simple_edges(edges, by) if clean and not isinstance(edges, Ranked) else edges
    cycles = count_four_cycles(e, by, clean=False, hot_limit=hot_limit)
    k4 = count_k4(e, by, clean=False, hot_limit=hot_limit)
    if by:
        joined = cycles.join(k4, by, "full")
    else:
        # Both sides are single-row totals; the clique count rides along as a scalar subquery.
        joined = cycles.select("cycles", k4.select("k4").scalar().alias("k4"))
    return joined.select(
        *by,
        F.coalesce("cycles", F.lit(0)).cast("bigint").alias("cycles"),
        F.coalesce("k4", F.lit(0)).cast("bigint").alias("k4"),
        (F.coalesce("cycles", F.lit(0)) - 2 * F.coalesce("k4", F.lit(0))).cast("bigint").alias("quadrilaterals"),
    )


def count_quadrilaterals(edges: DataFrame | Ranked, by: Sequence[str] = (), clean: bool = True,
                         hot_limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """Number of quadrilateral sets, as 4-cycles - 2 * 4-cliques (one row `n`)."""
    by = list(by)
    counts = cycle_and_clique_counts(edges, by, clean, hot_limit)
    return counts.select(*by, F.col("quadrilaterals").alias("n"))


def quadrilateral_shapes(edges: DataFrame, hot_limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """Each quadrilateral with its edge count (4, 5 or 6) and 4-cycle count (1 or 3).

    A set holds three cycles only when it is a 4-clique; otherwise its one
    cycle top-m1-opp-m2 has at most one chord, (top, opp) or (m1, m2).
    """
    simple = simple_edges(edges)
    cycles = four_cycle_rows(simple, clean=False, hot_limit=hot_limit)
    flag = simple.select("src", "dst", F.lit(1).alias("_hit"))

    def chord(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
        keyed = df.withColumn("src", F.least(a, b)).withColumn("dst", F.greatest(a, b))
        return keyed.join(flag, ["src", "dst"], "left").select(
            *df.columns, F.coalesce("_hit", F.lit(0)).alias(name)
        )

    with_chords = chord(chord(cycles, "top", "opp", "_c1"), "m1", "m2", "_c2")
    per_set = with_chords.select(
        *sorted_ids(["top", "m1", "opp", "m2"], QUAD_COLUMNS), (F.col("_c1") + F.col("_c2")).alias("_chords")
    )
    return per_set.groupBy(*QUAD_COLUMNS).agg(
        (F.lit(4) + F.max("_chords")).cast("int").alias("edges"),
        F.count("*").cast("int").alias("cycles"),
    )


def quadrilaterals_per_vertex(edges: DataFrame, hot_limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """(vertex, quadrilaterals): sets containing each vertex in at least one set."""
    quads = quadrilaterals(edges, hot_limit=hot_limit)
    return (
        quads.select(F.explode(F.array(*QUAD_COLUMNS)).alias("vertex"))
        .groupBy("vertex")
        .agg(F.count("*").cast("bigint").alias("quadrilaterals"))
    )
