"""Small graphs that are equal in structure, however their vertices are numbered."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.operators.graph import simple_edges
from polyscan.operators.joins import join_groups
from polyscan.sources.tables import Scratch

Colours = dict[int, int]
Graph = dict[int, set[int]]


def _hash(*values: int) -> int:
    return int.from_bytes(blake2b(repr(values).encode(), digest_size=8).digest(), "big", signed=True)


def neighbours(edges: list[dict]) -> Graph:
    near: Graph = defaultdict(set)
    for e in edges:
        near[e["src"]].add(e["dst"])
        near[e["dst"]].add(e["src"])
    return dict(near)


def refined(near: Graph, colours: Colours) -> Colours:
    """Tell vertices apart by their neighbours' colours until that makes no further difference."""
    kinds = len(set(colours.values()))
    while True:
        colours = {v: _hash(colours[v], *sorted(colours[u] for u in near[v])) for v in near}
        if len(set(colours.values())) == kinds:
            return colours
        kinds = len(set(colours.values()))


def twins_apart(near: Graph, colours: Colours) -> Colours:
    """Number vertices of one colour that have the same neighbours, or are adjacent and have all others in common.

    Such vertices can be exchanged freely, so any order of them will do.
    """
    for closed in (False, True):
        met: Counter = Counter()
        new = {}
        for v, c in colours.items():
            key = c, frozenset(near[v] | {v} if closed else near[v])
            new[v] = _hash(c, met[key]) if met[key] else c
            met[key] += 1
        colours = new
    return colours


def same_structure(a: Graph, b: Graph, in_a: Colours | None = None, in_b: Colours | None = None) -> bool:
    """Whether the vertices of two graphs can be matched so that the same pairs are adjacent.

    One vertex of the smallest group of one colour is matched with each
    vertex of that colour in the other graph, until the colours match all.
    """
    in_a, in_b = (refined(g, c or twins_apart(g, refined(g, dict.fromkeys(g, 0)))) for g, c in ((a, in_a), (b, in_b)))
    sizes = Counter(in_a.values())
    if sizes != Counter(in_b.values()):
        return False
    open_colours = [(n, c) for c, n in sizes.items() if n > 1]
    if not open_colours:
        partner = {c: v for v, c in in_b.items()}
        return all({partner[in_a[u]] for u in a[v]} == b[partner[in_a[v]]] for v in a)
    colour = min(open_colours)[1]
    v = next(v for v, c in in_a.items() if c == colour)
    return any(same_structure(a, b, in_a | {v: 1}, in_b | {u: 1}) for u, c in in_b.items() if c == colour)


def _coloured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Only one graph at a time becomes Python objects, which take many times the memory of its Arrow columns.
    for batch in batches:
        found = []
        for edges in batch["edges"]:
            near = neighbours(edges.as_py())
            found.append(_hash(*sorted(refined(near, dict.fromkeys(near, 0)).values())))
        yield pa.record_batch([batch["graph_id"], batch["edges"], pa.array(found, pa.int64())], ["graph_id", "edges", "colours"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["edges"], batch["first_edges"], strict=True)
        equal = [a.equals(b) or same_structure(neighbours(a.as_py()), neighbours(b.as_py())) for a, b in pairs]
        columns = [batch[c] for c in ("graph_id", "edges", "colours", "representative")]
        yield pa.record_batch([*columns, pa.array(equal, pa.bool_())], ["graph_id", "edges", "colours", "representative", "equal"])


def graph_classes(graph_edges: DataFrame) -> DataFrame:
    """(graph_id, representative, members) for every graph_id in `graph_edges` (graph_id, src, dst).

    `representative` is the smallest graph_id of equal structure, and `members`
    the number of such graphs. Colours found by refinement sort the graphs;
    each is then compared exactly with the first of its colours. Those that
    differ from it are compared with the first among themselves, and so on. A
    graph must be small enough for one task; the number of graphs, equal
    ones included, isn't limited.
    """
    scratch = Scratch(graph_edges.sparkSession)
    listed = simple_edges(graph_edges, ["graph_id"]).groupBy("graph_id").agg(F.array_sort(F.collect_list(F.struct("src", "dst"))).alias("edges"))
    graphs = graph_edges.select("graph_id").distinct().join(listed, "graph_id", "left")
    graphs = graphs.select("graph_id", F.coalesce("edges", F.array().cast("array<struct<src:bigint,dst:bigint>>")).alias("edges"))
    kinds = "graph_id BIGINT, edges ARRAY<STRUCT<src: BIGINT, dst: BIGINT>>, colours BIGINT"
    left = scratch.keep(graphs.mapInArrow(_coloured, kinds), "coloured")
    done, turn = None, 0
    while turn == 0 or not left.isEmpty():
        first = left.groupBy("colours").agg(F.min(F.struct("graph_id", "edges")).alias("first"), F.count("*").alias("size"))
        first = scratch.keep(first.select("colours", "size", F.col("first.graph_id").alias("representative"), F.col("first.edges").alias("first_edges")), "first")
        pairs = join_groups(left, first, "colours", "size")
        compared = scratch.keep(pairs.mapInArrow(_compared, kinds + ", representative BIGINT, equal BOOLEAN"), f"compared-{turn}")
        found = compared.where("equal").select("graph_id", "representative")
        done, left, turn = done.unionByName(found) if done else found, compared.where("NOT equal").select("graph_id", "edges", "colours"), turn + 1
    sizes = scratch.keep(done.groupBy("representative").agg(F.count("*").alias("members")), "members")
    return join_groups(done, sizes, "representative", "members").select("graph_id", "representative", "members")
