"""Connected components, and communities of triangles that share edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.operators.graph import numbered_graph, simple_edges
from polyscan.operators.joins import join_groups
from polyscan.operators.triangles import triangles
from polyscan.sources.tables import Scratch


# A vertex with one link, to a smaller vertex, shares that one's component, whatever else happens to it.
SETTLED = "size = 1 AND NOT inner"


def components(links: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of `links` (a, b), where component is the smallest vertex it is linked with.

    Vertices can be of any type that Spark can order, and links may repeat.
    Each round links the larger neighbours of every vertex, and then its
    smaller ones, to the least vertex around it. A path of n vertices becomes
    a star in about log n rounds. Vertices left with one link to a smaller one
    leave the search at once, so a round only handles what is still open. They
    get their component at the end, from the last to leave to the first.
    """
    scratch = Scratch(links.sparkSession)
    edges, rounds = scratch.keep(links.where("a != b").select("a", "b"), "links"), []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = scratch.keep(both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"), F.count("*").alias("size")), "least")
        moved = join_groups(both.where("b > a"), least, "a", "size").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = scratch.keep(moved.distinct(), "larger")
        ends = larger.select("a", "b").unionByName(larger.select(F.col("b").alias("a")), allowMissingColumns=True)
        around = ends.groupBy("a").agg(F.min("b").alias("least"), F.count("b").alias("size"), F.bool_or(F.col("b").isNull()).alias("inner"))
        around = scratch.keep(around, f"around-{len(rounds)}")
        rounds.append(around.where(SETTLED).select(F.col("a").alias("vertex"), F.col("least").alias("parent")))
        still = around.where(f"size > 0 AND NOT ({SETTLED})")
        smaller = join_groups(larger, still, "a", "size").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = scratch.keep(smaller.unionByName(still.select("a", F.col("least").alias("b"))).distinct(), "links")
    found = edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    for turn, left in reversed(list(enumerate(rounds))):
        above = found.select(F.col("vertex").alias("parent"), "component")
        named = left.join(above, "parent", "left").select("vertex", F.coalesce("component", "parent").alias("component"))
        found = found.unionByName(scratch.keep(named, f"found-{turn}"))
    return found.unionByName(found.select(F.col("component").alias("vertex"), "component").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex with a simple edge; component is the smallest id reachable."""
    return components(simple_edges(edges).select(F.col("src").alias("a"), F.col("dst").alias("b")))


def triangle_communities(edges: DataFrame) -> DataFrame:
    """(community, vertex): groups held together by triangles that share an edge.

    Edges are the vertices of the search here, and every triangle links its
    three, so triangles through one edge meet without being paired. An edge is
    one number, made of those of its ends, which sorts as the edge does. A
    community is named after its smallest edge, as 'a,b'.
    """
    scratch = Scratch(edges.sparkSession)
    graph = numbered_graph(simple_edges(edges), scratch)
    side = lambda a, b: F.shiftleft(F.col(a).cast("bigint"), 32) + F.col(b)
    first = side("v1", "v2")
    links = triangles(graph).select(F.inline(F.array(*(F.struct(first.alias("a"), side(*x).alias("b")) for x in (("v1", "v3"), ("v2", "v3"))))))
    ends = lambda edge: (F.shiftright(edge, 32).cast("int"), F.col(edge).bitwiseAND(F.lit((1 << 32) - 1)).cast("int"))
    found = components(links).select("component", F.explode(F.array(*ends("vertex"))).alias("number"))
    members = scratch.keep(found.distinct(), "members")
    groups = members.groupBy("component").agg(F.count("*").alias("members"))
    low, high = ends("component")
    groups = scratch.keep(groups.select("component", "members", low.alias("low"), high.alias("number")), "groups")
    for end in ("number", "low"):
        ids = graph.vertices.select(F.col("number").alias(end), "degree", F.col("vertex").cast("string").alias(f"{end}_id"))
        groups = scratch.keep(join_groups(groups, ids, end, "degree").drop("degree"), f"named-{end}")
    names = groups.select("component", "members", F.concat_ws(",", "low_id", "number_id").alias("community"))
    named = scratch.keep(join_groups(members, names, "component", "members").select("community", "number"), "community")
    return join_groups(named, graph.vertices, "number", "degree").select("community", "vertex")
