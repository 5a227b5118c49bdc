"""Triangle listing and the statistics built on it.

Plan. Edges are oriented by (degree, id) rank (see `graph`). For each
vertex u, its out-list holds the higher-ranked neighbours sorted by rank.
Every triangle u < v < w (by rank) is found exactly once, at u, by
intersecting the part of out(u) that ranks above v with out(v). Rows for v
carry only that suffix, so a pair whose v is the top-ranked vertex of u's
list (typically the hub) is dropped before any shuffle. The lists of other
hubs come from a bounded broadcast (see `with_out_list`), so that no task
gets all rows of one. One shuffle join per level, no `distinct`, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.functions.columns import choose2, sorted_ids
from polyscan.operators.graph import HOT_VERTEX_LIMIT, Numbered, Ranked, degrees, numbered_graph, oriented_edges, out_lists, simple_edges
from polyscan.sources.tables import Scratch

TRIANGLE_COLUMNS = ("v1", "v2", "v3")
# Vertices with more than this share of all degrees have their out-lists broadcast.
HUB_LIST_LIMIT = 1000


def suffix_rows(lists: DataFrame, by: list[str], owner: str, member: str, array_col: str, rest: str) -> DataFrame:
    """One row per element of a rank-sorted list, with the elements after it."""
    return (
        lists.select(*by, F.col(owner), F.posexplode(array_col).alias("_pos", "_elem"), F.col(array_col))
        .select(
            *by,
            F.col(owner),
            F.col("_elem").alias(member),
            F.slice(F.col(array_col), F.col("_pos") + 2, F.size(array_col) - F.col("_pos") - 1).alias(rest),
        )
        .where(F.size(rest) > 0)
    )


def with_out_list(rows: DataFrame, lists: DataFrame, by: Sequence[str], key: str, spread: str, name: str,
                  hub_limit: int = HUB_LIST_LIMIT) -> DataFrame:
    """Add the out-list of vertex `key` to each row, as `name`; rows whose vertex has none are dropped.

    Vertices with more than 1 / `hub_limit` of all degrees get their lists
    from a broadcast: fewer than `hub_limit` qualify, and their lists only
    hold each other and the top-ranked vertices above them. In the shuffle
    join for the rest, their rows carry a key that matches nothing and is
    spread by the column `spread`.
    """
    by = list(by)
    total = lists.agg(F.sum("degree")).scalar()
    hubs = lists.where(F.col("degree") * F.lit(hub_limit) > total)
    hubs = F.broadcast(hubs.select(*by, F.col("vertex").alias(key), F.col("out").alias("_hub_out")))
    found = rows.join(hubs, [*by, key], "left").withColumn("_hub", F.col("_hub_out").isNotNull())
    found = found.withColumn("_k", F.when(F.col("_hub"), F.col(spread)).otherwise(F.col(key)))
    cold = lists.select(*by, F.lit(False).alias("_hub"), F.col("vertex").alias("_k"), F.col("out").alias("_out"))
    joined = found.join(cold, [*by, "_hub", "_k"], "left").withColumn(name, F.coalesce("_hub_out", "_out"))
    return joined.where(F.col(name).isNotNull()).select(*rows.columns, name)


def closing_rows(lists: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(u, v, common): oriented edge u -> v with every w closing a triangle.

    `common` lists, in rank order, the w ranked above v that are
    out-neighbours of both u and v.
    """
    by = list(by)
    pairs = suffix_rows(lists.withColumnRenamed("vertex", "u"), by, "u", "v", "out", "later")
    return with_out_list(pairs, lists, by, "v", "u", "v_out").select(
        *by, "u", "v", F.array_intersect("later", "v_out").alias("common")
    )


def _prepared(edges: DataFrame | Ranked | Numbered, by: list[str], simple: bool, hot_limit: int) -> DataFrame:
    if isinstance(edges, Ranked | Numbered):
        return edges.lists
    e = simple_edges(edges, by) if simple else edges
    return out_lists(oriented_edges(e, by, hot_limit), by)


def triangle_rows(edges: DataFrame | Ranked | Numbered, by: Sequence[str] = (), clean: bool = True,
                  hot_limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """(u, v, w) per triangle, in rank order; `clean=False` means `edges` is already simple."""
    by = list(by)
    closing = closing_rows(_prepared(edges, by, clean, hot_limit), by)
    return closing.select(*by, "u", "v", F.explode("common").alias("w"))


def triangles(edges: DataFrame | Ranked | Numbered, by: Sequence[str] = (), clean: bool = True,
              hot_limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """Every triangle of the simple graph once: v1 < v2 < v3 (numeric order)."""
    by = list(by)
    rows = triangle_rows(edges, by, clean, hot_limit)
    return rows.select(*by, *sorted_ids(["u", "v", "w"], TRIANGLE_COLUMNS))


def count_triangles(edges: DataFrame | Ranked | Numbered, by: Sequence[str] = (), clean: bool = True,
                    hot_limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """Triangle count without listing: sum of intersection sizes.

    Without `by` the result is exactly one row `n` (0 on an empty graph);
    with `by`, one row per graph that has an oriented edge. A single graph
    that still has to be cleaned is stored with numbered vertices first.
    """
    by = list(by)
    if isinstance(edges, DataFrame) and clean and not by:
        edges = numbered_graph(simple_edges(edges), Scratch(edges.sparkSession))
    closing = closing_rows(_prepared(edges, by, clean, hot_limit), by)
    counted = closing.groupBy(*by).agg(F.sum(F.size("common")).cast("bigint").alias("n"))
    if by:
        return counted
    return counted.select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def triangles_per_vertex(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(vertex, triangles) for every vertex with a simple edge, zeros included."""
    by = list(by)
    simple = simple_edges(edges, by)
    tri = triangles(simple, by, clean=False)
    counts = (
        tri.select(*by, F.explode(F.array("v1", "v2", "v3")).alias("vertex"))
        .groupBy(*by, "vertex")
        .agg(F.count("*").alias("triangles"))
    )
    deg = degrees(simple, by)
    return deg.join(counts, [*by, "vertex"], "left").select(
        *by, "vertex", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def edge_support(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(src, dst, support): triangles through each simple edge, zeros included."""
    by = list(by)
    simple = simple_edges(edges, by)
    tri = triangles(simple, by, clean=False)
    counts = (
        tri.select(
            *by,
            F.inline(
                F.array(
                    F.struct(F.col("v1").alias("src"), F.col("v2").alias("dst")),
                    F.struct(F.col("v1").alias("src"), F.col("v3").alias("dst")),
                    F.struct(F.col("v2").alias("src"), F.col("v3").alias("dst")),
                )
            ),
        )
        .groupBy(*by, "src", "dst")
        .agg(F.count("*").alias("support"))
    )
    return simple.join(counts, [*by, "src", "dst"], "left").select(
        *by, "src", "dst", F.coalesce("support", F.lit(0)).cast("bigint").alias("support")
    )


def triangles_through(edges: DataFrame, vertex: int) -> DataFrame:
    """(a, b): pairs a < b of neighbours of `vertex` that are adjacent.

    The neighbour set can be a large share of all vertices, so it is not
    broadcast blindly: both semi joins are ordinary joins that adaptive
    execution turns into broadcasts only when the set proves small.
    """
    simple = simple_edges(edges)
    v = F.lit(vertex).cast("bigint")
    nbrs = simple.where((F.col("src") == v) | (F.col("dst") == v)).select(
        F.when(F.col("src") == v, F.col("dst")).otherwise(F.col("src")).alias("n")
    )
    others = simple.where((F.col("src") != v) & (F.col("dst") != v))
    return (
        others.join(nbrs.withColumnRenamed("n", "src"), "src", "left_semi")
        .join(nbrs.withColumnRenamed("n", "dst"), "dst", "left_semi")
        .select(F.col("src").alias("a"), F.col("dst").alias("b"))
    )


def wedge_totals(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(wedges, max_degree): sum of d(d-1)/2 over simple degrees, and the largest d."""
    by = list(by)
    deg = degrees(simple_edges(edges, by), by)
    agg = deg.groupBy(*by).agg(
        F.sum(choose2(F.col("degree"))).cast("bigint").alias("wedges"),
        F.max("degree").cast("bigint").alias("max_degree"),
    )
    if by:
        return agg
    return agg.select(
        F.coalesce("wedges", F.lit(0)).cast("bigint").alias("wedges"),
        F.coalesce("max_degree", F.lit(0)).cast("bigint").alias("max_degree"),
    )


def k4_cliques(edges: DataFrame | Ranked, by: Sequence[str] = (), clean: bool = True,
               hot_limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """Every 4-clique once: v1 < v2 < v3 < v4.

    Extends each triangle u < v < w (rank) by the x ranked above w that are
    out-neighbours of all three, so each clique is found once, at its
    lowest-ranked vertex.
    """
    by = list(by)
    lists = _prepared(edges, by, clean, hot_limit)
    closing = closing_rows(lists, by).where(F.size("common") > 1)
    rows = (
        closing.select(*by, "u", "v", F.posexplode("common").alias("_pos", "_elem"), "common")
        .select(
            *by, "u", "v", F.col("_elem").alias("w"),
            F.slice("common", F.col("_pos") + 2, F.size("common") - F.col("_pos") - 1).alias("rest"),
        )
        .where(F.size("rest") > 0)
    )
    cliques = with_out_list(rows, lists, by, "w", "u", "w_out").select(
        *by, "u", "v", "w", F.explode(F.array_intersect("rest", "w_out")).alias("_x")
    )
    return cliques.select(*by, *sorted_ids(["u", "v", "w", "_x"], ("v1", "v2", "v3", "v4")))


def count_k4(edges: DataFrame | Ranked, by: Sequence[str] = (), clean: bool = True,
             hot_limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """Number of 4-cliques per graph (one row `k4` without `by`)."""
    by = list(by)
    counted = k4_cliques(edges, by, clean, hot_limit).groupBy(*by).agg(F.count("*").alias("k4"))
    if by:
        return counted
    return counted.select(F.coalesce("k4", F.lit(0)).cast("bigint").alias("k4"))
