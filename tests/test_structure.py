"""Classes of equal graphs against trying all numberings."""

from __future__ import annotations

import itertools
import random
import tracemalloc

import pyarrow as pa
from conftest import rows

from polyscan.operators.structure import _coloured, graph_classes, neighbours, same_structure


def edges_of(pairs) -> list[dict]:
    return [{"src": a, "dst": b} for a, b in pairs]


def test_graphs_of_equal_structure_meet(spark):
    pick, graphs = random.Random(3), {}
    for i in range(150):
        n = pick.randint(2, 5)
        graphs[i] = [(a, b) for a, b in itertools.combinations(range(n), 2) if pick.random() < 0.6]
    names = {i: min(tuple(sorted(tuple(sorted((p[a], p[b]))) for a, b in g)) for p in itertools.permutations(range(5))) for i, g in graphs.items()}
    raw = [(i, 10 * b, 10 * a) for i, g in graphs.items() for a, b in g]
    raw += [(i, b, a) for i, a, b in raw[::3]] + [(i, 7, 7) for i in graphs]  # repeated backwards, and a loop each
    found = graph_classes(spark.createDataFrame(raw, "graph_id BIGINT, src BIGINT, dst BIGINT"))
    same = {i: [j for j in graphs if names[j] == names[i]] for i in graphs}
    assert rows(found) == [(i, min(same[i]), len(same[i])) for i in graphs]


def test_equal_colours_do_not_suffice(spark):
    # Every vertex has two neighbours in both, and three in both of the others.
    ring = lambda vs: [(vs[i - 1], vs[i]) for i in range(len(vs))]
    hexagon, triangles = ring([0, 1, 2, 3, 4, 5]), ring([0, 1, 2]) + ring([3, 4, 5])
    prism, crossed = triangles + [(0, 3), (1, 4), (2, 5)], [(a, b) for a in (0, 1, 2) for b in (3, 4, 5)]
    graphs = [hexagon, triangles, prism, crossed, ring([5, 3, 1, 0, 2, 4]), ring([9, 1, 5]) + ring([2, 7, 4])]
    frame = spark.createDataFrame([(i, *e) for i, g in enumerate(graphs) for e in g], "graph_id BIGINT, src BIGINT, dst BIGINT")
    assert rows(graph_classes(frame)) == [(0, 0, 2), (1, 1, 2), (2, 2, 1), (3, 3, 1), (4, 0, 2), (5, 1, 2)]
    assert rows(graph_classes(frame.where("false"))) == []


def test_symmetric_graphs_are_matched_quickly():
    clique = list(itertools.combinations(range(34), 2))
    star = [(0, i) for i in range(1, 2500)]
    for g in (clique, star):
        other = [(99 - a, 99 - b) for a, b in g] if g is clique else [(5000, i) for i in range(2499)]
        assert same_structure(neighbours(edges_of(g)), neighbours(edges_of(other)))


def test_graphs_become_objects_one_at_a_time():
    ring = edges_of((i, (i + 1) % 40) for i in range(40))
    columns = [pa.array(range(1000)), pa.array([ring] * 1000, pa.list_(pa.struct({"src": pa.int64(), "dst": pa.int64()})))]
    batch = pa.record_batch(columns, ["graph_id", "edges"])
    tracemalloc.start()
    try:
        (coloured,) = _coloured([batch])
        assert tracemalloc.get_traced_memory()[1] < 1_000_000
    finally:
        tracemalloc.stop()
    assert len(set(coloured["colours"].to_pylist())) == 1
