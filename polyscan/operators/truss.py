"""k-truss decomposition by repeated bulk peeling.

The k-truss is the largest subgraph in which every edge lies in at least
k - 2 triangles of that subgraph. Triangles are listed once; each round
recounts the support of the surviving edges from the surviving triangles,
removes every edge below the current threshold at once, and drops the
triangles that lost an edge. Rounds are joins and grouped counts over the
triangle table; each round's state is written with `checkpoint()` to the
cluster's shared checkpoint folder, so lineage stays short and a lost
executor costs at most one round. Only one number per round (the smallest
support) reaches the driver.

In a batch of graphs, those small enough for one task need no rounds: the
graphs are dealt over the tasks, and each is peeled edge by edge.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.operators.graph import simple_edges
from polyscan.operators.triangles import triangles
from polyscan.sources.tables import Scratch, ensure_checkpoint_dir

# Graphs with more edges are peeled by joins over all tasks, others in one task each.
TASK_EDGES = 50_000


def _triangle_edges(tri: DataFrame, by: list[str]) -> DataFrame:
    return tri.select(
        *by,
        F.inline(
            F.array(
                F.struct(F.col("v1").alias("src"), F.col("v2").alias("dst")),
                F.struct(F.col("v1").alias("src"), F.col("v3").alias("dst")),
                F.struct(F.col("v2").alias("src"), F.col("v3").alias("dst")),
            )
        ),
    )


def _support(alive_edges: DataFrame, alive_tri: DataFrame, by: list[str]) -> DataFrame:
    counts = _triangle_edges(alive_tri, by).groupBy(*by, "src", "dst").agg(F.count("*").alias("support"))
    return alive_edges.join(counts, [*by, "src", "dst"], "left").select(
        *by, "src", "dst", F.coalesce("support", F.lit(0)).alias("support")
    )


def _drop_triangles(alive_tri: DataFrame, removed: DataFrame, by: list[str]) -> DataFrame:
    gone = removed.select(*by, "src", "dst")
    for a, b in (("v1", "v2"), ("v1", "v3"), ("v2", "v3")):
        alive_tri = alive_tri.join(
            gone.withColumnRenamed("src", a).withColumnRenamed("dst", b), [*by, a, b], "left_anti"
        )
    return alive_tri


def _start(edges: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    ensure_checkpoint_dir(edges.sparkSession)
    simple = simple_edges(edges, by).checkpoint()
    tri = triangles(simple, by, clean=False).checkpoint()
    return simple, tri


def truss_numbers(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., src, dst, truss): the largest k whose k-truss holds the edge (at least 2).

    All graphs that `by` tells apart are peeled together, level by level.
    """
    by = list(by)
    alive, tri = _start(edges, by)
    k = 3
    assigned: list[DataFrame] = []
    while True:
        support = _support(alive, tri, by).checkpoint()
        smallest = support.agg(F.min("support")).first()[0]
        if smallest is None:
            break
        if smallest >= k - 2:
            # Every surviving edge already lies in the k-truss; jump to the
            # first level that removes something.
            k = smallest + 3
        # `support` is checkpointed, so these filters of it need no checkpoint of their own.
        weak = support.where(F.col("support") < k - 2)
        assigned.append(weak.select(*by, "src", "dst", F.lit(k - 1).cast("int").alias("truss")))
        alive = support.where(F.col("support") >= k - 2).select(*by, "src", "dst")
        tri = _drop_triangles(tri, weak, by).checkpoint()
    if not assigned:
        return alive.select(*by, "src", "dst", F.lit(2).cast("int").alias("truss"))
    return reduce(DataFrame.unionByName, assigned)


def k_truss(edges: DataFrame, k: int = 4) -> DataFrame:
    """(src, dst): edges of the k-truss; empty when it has none."""
    if k < 2:
        raise ValueError("k must be at least 2")
    alive, tri = _start(edges, [])
    need = k - 2
    while True:
        support = _support(alive, tri, []).checkpoint()
        weak = support.where(F.col("support") < need)
        if weak.isEmpty():
            return support.select("src", "dst")
        alive = support.where(F.col("support") >= need).select("src", "dst")
        tri = _drop_triangles(tri, weak, []).checkpoint()


def _peeled(graph: pa.Table) -> pa.Table:
    """Add the truss numbers of one graph's simple edges (src < dst)."""
    edges = list(zip(graph["src"].to_pylist(), graph["dst"].to_pylist(), strict=True))
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    support = {(a, b): len(near[a] & near[b]) for a, b in edges}
    found, k = {}, 2
    while support:
        k = max(k, min(support.values()) + 2)
        weak = [e for e, n in support.items() if n <= k - 2]
        while weak:
            a, b = edge = weak.pop()
            if edge in found:
                continue
            found[edge] = k
            del support[edge]
            near[a].remove(b)
            near[b].remove(a)
            for c in near[a] & near[b]:
                for side in ((min(a, c), max(a, c)), (min(b, c), max(b, c))):
                    support[side] -= 1
                    if support[side] <= k - 2:
                        weak.append(side)
    return graph.append_column("truss", pa.array([found[e] for e in edges], pa.int32()))


def truss_numbers_per_graph(edges: DataFrame, key: str, task_edges: int = TASK_EDGES) -> DataFrame:
    """(key, src, dst, truss) as `truss_numbers` gives it, for a table of many graphs that `key` tells apart.

    A graph of up to `task_edges` simple edges is peeled in one task, so its
    triangles are never stored or shuffled. Larger ones go through
    `truss_numbers` together.
    """
    simple = Scratch(edges.sparkSession).keep(simple_edges(edges, [key]), "edges")
    large = simple.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > task_edges).select(key)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in simple.schema) + ", truss int"
    if large.isEmpty():
        return simple.groupBy(key).applyInArrow(_peeled, schema)
    small = simple.join(large, key, "left_anti").groupBy(key).applyInArrow(_peeled, schema)
    return small.unionByName(truss_numbers(simple.join(large, key, "left_semi"), [key]))
