"""Maximal cliques: groups in which all are adjacent and which no further vertex could join."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.operators.graph import oriented_edges, out_lists, simple_edges
from polyscan.operators.triangles import closing_rows, edge_support
from polyscan.sources.tables import Scratch

ROWS = 10_000  # cliques in one output batch


def cliques_around(inner: list[dict], earlier: list[list[int]]) -> Iterator[tuple[int, ...]]:
    """Maximal cliques of one vertex's higher-ranked neighbours, without the vertex itself.

    `inner` lists adjacent neighbours, each pair once. Each list in `earlier`
    holds the neighbours that some lower-ranked vertex also knows; cliques
    within one could still grow by that vertex, so they don't count. This is
    the search of Bron and Kerbosch with pivots, on a stack, so that a clique
    may have any size.
    """
    near: dict = {}
    for row in inner:
        for other in row["near"]:
            near.setdefault(row["id"], set()).add(other)
            near.setdefault(other, set()).add(row["id"])
    members = set(near)
    for i, known in enumerate(earlier):
        near[i,] = set(known)
        for v in members.intersection(known):
            near[v].add((i,))
    stack = [((), members, set(near) - members)]
    while stack:
        chosen, free, done = stack.pop()
        if not free:
            if not done:
                yield chosen
            continue
        pivot = max(free | done, key=lambda v: len(near[v] & free))
        for v in free - near[pivot]:
            stack.append(((*chosen, v), free & near[v], done & near[v]))
            free, done = free - {v}, done | {v}


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_of = lambda found: pa.record_batch([pa.array(found, pa.list_(pa.int64()))], ["ids"])
    found = []
    for batch in batches:
        for i in range(batch.num_rows):
            vertex, inner, earlier = (batch[c][i].as_py() for c in ("vertex", "inner", "earlier"))
            for clique in cliques_around(inner, earlier or []):
                found.append([vertex, *clique])
                if len(found) == ROWS:
                    yield batch_of(found)
                    found = []
    if found:
        yield batch_of(found)


def maximal_cliques(edges: DataFrame) -> DataFrame:
    """(members, size): every maximal clique of two or more vertices, as ascending ids joined by commas.

    A clique is found at its member of lowest rank by (degree, id), among
    that vertex's higher-ranked neighbours, of which there are at most
    sqrt(2m). What lower-ranked vertices know of them is collected without
    repeats, so a hub's many neighbours add few rows. Edges without a
    triangle are cliques of two.
    """
    scratch = Scratch(edges.sparkSession)
    simple = scratch.keep(simple_edges(edges), "simple-edges")
    closing = closing_rows(out_lists(oriented_edges(simple)), []).where(F.size("common") > 0)
    closing = scratch.keep(closing.select("u", "v", "common"), "closing")
    inner = closing.groupBy(F.col("u").alias("vertex")).agg(F.collect_list(F.struct(F.col("v").alias("id"), F.col("common").alias("near"))).alias("inner"))
    # A vertex that knows only one of the neighbours can't join a clique of three.
    known = closing.where(F.size("common") > 1).select(F.col("v").alias("vertex"), "common").distinct()
    earlier = known.groupBy("vertex").agg(F.collect_list("common").alias("earlier"))
    found = inner.join(earlier, "vertex", "left").mapInArrow(_search, "ids ARRAY<BIGINT>")
    pairs = edge_support(simple).where("support = 0").select(F.array("src", "dst").alias("ids"))
    members = F.concat_ws(",", F.array_sort("ids").cast("array<string>"))
    return found.unionByName(pairs).select(members.alias("members"), F.size("ids").alias("size"))
