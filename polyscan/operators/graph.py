"""Cleaning, degrees and the degree ordering every shape search starts from.

An edge table is any DataFrame with integral `src` and `dst` columns. The
optional `by` columns name independent graphs inside one table (for
example `graph_id`): every key below includes them, so vertices of
different graphs never meet.

Skew. A single vertex may own a large share of all edges. Degrees are
counted with partial aggregation, so the hub costs nothing there. Putting
the degree of both ends on every edge is a lookup join whose hot keys
would all land in one task; `with_degrees` answers the hottest vertices
from a broadcast whose size is bounded by construction (see
`hot_vertices`) and keeps their edges spread out in the shuffle join that
answers the rest.

Orientation. Each simple edge is directed from the end that ranks lower in
(degree, id) order to the one that ranks higher. No vertex then has more
than sqrt(2m) out-neighbours (Chiba and Nishizeki 1985), which keeps every
per-vertex list and every join group below that bound, however large the
hub is.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.functions.columns import ranks_below
from polyscan.operators.numbering import number_rows
from polyscan.sources.tables import Scratch

# Upper bound on the number of vertices broadcast as "hot" by `with_degrees`.
# Vertices whose degree exceeds 2m / HOT_VERTEX_LIMIT are hot; fewer than
# HOT_VERTEX_LIMIT vertices can qualify, so the broadcast stays under a few MB.
HOT_VERTEX_LIMIT = 100_000


def simple_edges(edges: DataFrame, by: Sequence[str] = (), src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per distinct unordered pair of distinct non-null ids: src < dst.

    Rows with a null end and loops are dropped; (a, b) and (b, a) are one
    edge; repeats count once. The distinct runs with map-side partial
    aggregation, so a pair repeated many times is collapsed before the
    shuffle.
    """
    by = list(by)
    s = F.col(src).cast("bigint")
    d = F.col(dst).cast("bigint")
    return (
        edges.where(s.isNotNull() & d.isNotNull() & (s != d))
        .select(*by, F.least(s, d).alias("src"), F.greatest(s, d).alias("dst"))
        .distinct()
    )


def symmetrize(edges: DataFrame, by: Sequence[str] = (), src: str = "src", dst: str = "dst") -> DataFrame:
    """Every non-null row (a, b) as (a, b) and (b, a); nothing deduplicated.

    A single scan emits both directions through `inline`, so the input is
    read once.
    """
    by = list(by)
    s = F.col(src).cast("bigint")
    d = F.col(dst).cast("bigint")
    return edges.where(s.isNotNull() & d.isNotNull()).select(
        *by,
        F.inline(F.array(F.struct(s.alias("src"), d.alias("dst")), F.struct(d.alias("src"), s.alias("dst")))),
    )


def arcs(simple: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both directions of each simple edge as (vertex, neighbor)."""
    return simple.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.col("src").alias("vertex"), F.col("dst").alias("neighbor")),
                F.struct(F.col("dst").alias("vertex"), F.col("src").alias("neighbor")),
            )
        ),
    )


def degrees(simple: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(vertex, degree) for every vertex with at least one simple edge."""
    by = list(by)
    return arcs(simple, by).groupBy(*by, "vertex").agg(F.count("*").alias("degree"))


def hot_vertices(deg: DataFrame, limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """Vertices whose degree exceeds 2m / limit, where 2m is the sum of degrees.

    Since the degrees sum to 2m, fewer than `limit` vertices can pass the
    test, whatever the data: the result is safe to broadcast. The total is
    a scalar subquery, so the threshold is computed inside the same plan.
    """
    total = deg.agg(F.sum("degree")).scalar()
    return deg.where(F.col("degree") * F.lit(limit) > total)


def with_degrees(simple: DataFrame, by: Sequence[str] = (), hot_limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """Simple edges with `src_deg` and `dst_deg`, the degrees of both ends.

    Each end is looked up in two steps. A broadcast left join against the
    hot vertices (bounded, see `hot_vertices`) answers hot ends without a
    shuffle. A shuffle left join against all degrees answers the rest;
    there, rows whose end is hot carry the key (hot, other end) instead of
    (cold, this end), which matches nothing and spreads them by the other
    end, so no reducer receives a hot vertex's edges.
    """
    return _with_values(simple, degrees(simple, by), "degree", "deg", list(by), hot_limit)


def _with_values(simple: DataFrame, deg: DataFrame, value: str, suffix: str, by: list[str], hot_limit: int) -> DataFrame:
    """Simple edges with column `value` of both ends, from a table of degrees, as `src_<suffix>` and `dst_<suffix>`."""
    hot = F.broadcast(hot_vertices(deg, hot_limit).select(*by, "vertex", F.col(value).alias("degree")))
    cold = deg.select(*by, F.lit(False).alias("_hot"), F.col("vertex").alias("_k"), F.col(value).alias("_cd"))
    e = simple
    for end, other, name in (("src", "dst", f"src_{suffix}"), ("dst", "src", f"dst_{suffix}")):
        e = e.join(hot.select(*by, F.col("vertex").alias(end), F.col("degree").alias("_hd")), [*by, end], "left")
        is_hot = F.col("_hd").isNotNull()
        e = e.withColumn("_hot", is_hot).withColumn("_k", F.when(is_hot, F.col(other)).otherwise(F.col(end)))
        e = e.join(cold, [*by, "_hot", "_k"], "left")
        e = e.withColumn(name, F.coalesce("_hd", "_cd")).drop("_hd", "_cd", "_hot", "_k")
    return e


def oriented_edges(simple: DataFrame, by: Sequence[str] = (), hot_limit: int = HOT_VERTEX_LIMIT) -> DataFrame:
    """Simple edges directed from the lower to the higher (degree, id) rank.

    Columns: by..., lo, lo_deg, hi, hi_deg.
    """
    by = list(by)
    e = with_degrees(simple, by, hot_limit)
    src_low = ranks_below(F.col("src_deg"), F.col("src"), F.col("dst_deg"), F.col("dst"))
    return e.select(
        *by,
        F.when(src_low, F.col("src")).otherwise(F.col("dst")).alias("lo"),
        F.when(src_low, F.col("src_deg")).otherwise(F.col("dst_deg")).alias("lo_deg"),
        F.when(src_low, F.col("dst")).otherwise(F.col("src")).alias("hi"),
        F.when(src_low, F.col("dst_deg")).otherwise(F.col("src_deg")).alias("hi_deg"),
    )


def out_lists(oriented: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(vertex, out, degree): the ids of the higher-ranked neighbours, ascending by rank.

    The list is sorted as (degree, id) pairs and then reduced to plain ids,
    so later steps slice, ship and intersect primitive arrays. A list never
    holds more than sqrt(2m) entries.
    """
    by = list(by)
    ranked = F.array_sort(F.collect_list(F.struct(F.col("hi_deg").alias("degree"), F.col("hi").alias("id"))))
    return oriented.groupBy(*by, F.col("lo").alias("vertex")).agg(
        F.transform(ranked, lambda x: x["id"]).alias("out"),
        F.first("lo_deg").alias("degree"),
    )


class Ranked(NamedTuple):
    """A simple graph as oriented edges and out-lists. Shape searches take it in place of an edge table."""

    oriented: DataFrame
    lists: DataFrame


def stored_ranked(simple: DataFrame, scratch: Scratch) -> Ranked:
    """Orient simple edges once, for several searches of the same graph."""
    oriented = scratch.keep(oriented_edges(simple), "oriented")
    return Ranked(oriented, scratch.keep(out_lists(oriented), "lists"))


class Numbered(NamedTuple):
    """Out-lists of a simple graph whose vertices are numbered from 0 in the order of their ids.

    `vertices` holds (vertex, degree, number). Shape searches take this in
    place of an edge table, and then name vertices by their numbers.
    """

    vertices: DataFrame
    lists: DataFrame


def numbered_graph(simple: DataFrame, scratch: Scratch) -> Numbered:
    """Number the vertices and store their out-lists.

    Shape searches send every list to many places, and a number takes half
    the room of an id. There can be up to 2^31 vertices; more are an error.
    """
    simple = scratch.keep(simple, "simple")
    numbered = number_rows(degrees(simple), ["vertex"], first=0)
    vertices = scratch.keep(numbered.select("vertex", "degree", F.col("line").cast("int").alias("number")), "vertices")
    # Degree and number in one value, which sorts as (degree, id) does.
    ranked = vertices.withColumn("rank", F.shiftleft("degree", 32) + F.col("number"))
    ends = _with_values(simple, ranked, "rank", "rank", [], HOT_VERTEX_LIMIT)
    number = lambda rank: rank.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    oriented = ends.select(F.least("src_rank", "dst_rank").alias("lo"), F.greatest("src_rank", "dst_rank").alias("hi"))
    lists = oriented.groupBy("lo").agg(F.transform(F.array_sort(F.collect_list("hi")), number).alias("out"))
    return Numbered(vertices, scratch.keep(lists.select(number(F.col("lo")).alias("vertex"), "out", F.shiftright("lo", 32).alias("degree")), "lists"))


def adjacency(simple: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(id, neighbors): every distinct neighbour of a vertex, ascending.

    The row holds the whole list, so its size is the vertex degree; use it
    where the list itself is wanted, not as a step of a shape search.
    """
    by = list(by)
    return arcs(simple, by).groupBy(*by, F.col("vertex").alias("id")).agg(
        F.array_sort(F.collect_list("neighbor")).alias("neighbors")
    )
