"""Hand-derived graphs with known triangles and quadrilaterals."""

from __future__ import annotations

import pytest
from conftest import rows

from polyscan.operators.multigraph import quadrilaterals_multigraph, triangles_multigraph
from polyscan.operators.quadrilaterals import cycle_and_clique_counts, quadrilaterals
from polyscan.operators.triangles import count_triangles, k4_cliques, triangles

SIMPLE = {
    "triangle with vertex 0": ("0 1;1 2;2 0", [(0, 1, 2)], [], 0),
    "square out of id order": ("1 3;3 2;2 4;4 1", [], [(1, 2, 3, 4)], 1),
    "square with a chord": ("1 2;2 3;3 4;4 1;1 3", [(1, 2, 3), (1, 3, 4)], [(1, 2, 3, 4)], 1),
    "K4": ("1 2;1 3;1 4;2 3;2 4;3 4", [(1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4)], [(1, 2, 3, 4)], 3),
    "K2,3": ("1 3;1 4;1 5;2 3;2 4;2 5", [], [(1, 2, 3, 4), (1, 2, 3, 5), (1, 2, 4, 5)], 3),
    "star": ("0 1;0 2;0 3;0 4", [], [], 0),
    "triangle with a tail": ("1 2;2 3;3 1;3 4", [(1, 2, 3)], [], 0),
    "5-cycle": ("1 2;2 3;3 4;4 5;5 1", [], [], 0),
    "numeric order": ("2 10;10 9;9 2", [(2, 9, 10)], [], 0),
    "negative and 64-bit ids": ("-7 5000000000;5000000000 3;3 -7", [(-7, 3, 5000000000)], [], 0),
    "square through -1": ("-1 1;1 2;2 3;3 -1", [], [(-1, 1, 2, 3)], 1),
    "largest id": ("1 2;2 9223372036854775807;9223372036854775807 1", [(1, 2, 9223372036854775807)], [], 0),
}

MULTI = {
    "lone edge both ways": ("1 2;2 1", [], []),
    "doubled edge on a path": ("1 2;1 2;2 3", [], [(1, 2, 2, 3)]),
    "tripled edge": ("1 2;1 2;1 2", [], [(1, 1, 2, 2)]),
    "triangle both ways": ("1 2;2 1;2 3;3 2;1 3;3 1", [(1, 2, 3)], [(1, 1, 2, 3), (1, 2, 2, 3), (1, 2, 3, 3)]),
    "lone loop": ("1 1", [(1, 1, 1)], []),
    "loop and edge": ("1 1;1 2", [(1, 1, 1), (1, 1, 2)], [(1, 1, 1, 2)]),
    "loop on a triangle": (
        "1 1;1 2;2 3;3 1",
        [(1, 1, 1), (1, 1, 2), (1, 1, 3), (1, 2, 3)],
        [(1, 1, 1, 2), (1, 1, 1, 3), (1, 1, 2, 3)],
    ),
    "doubled loop": ("1 1;1 1", [(1, 1, 1)], [(1, 1, 1, 1)]),
    "adjacent loops": (
        "1 1;2 2;1 2",
        [(1, 1, 1), (1, 1, 2), (1, 2, 2), (2, 2, 2)],
        [(1, 1, 1, 2), (1, 1, 2, 2), (1, 2, 2, 2)],
    ),
}


@pytest.mark.parametrize("name", sorted(SIMPLE))
def test_simple_graphs(edges_of, name):
    text, tri, quad, cycles = SIMPLE[name]
    e = edges_of(text)
    assert rows(triangles(e)) == tri
    assert rows(quadrilaterals(e)) == quad
    counts = cycle_and_clique_counts(e).first()
    assert counts["cycles"] == cycles
    assert counts["quadrilaterals"] == len(quad)
    assert count_triangles(e).first()["n"] == len(tri)
    # On a simple graph the uncleaned rows are the same.
    assert rows(triangles_multigraph(e)) == tri
    assert rows(quadrilaterals_multigraph(e)) == quad


@pytest.mark.parametrize("name", sorted(MULTI))
def test_repeated_edges_and_loops(edges_of, name):
    text, tri, quad = MULTI[name]
    e = edges_of(text)
    assert rows(triangles_multigraph(e)) == tri
    assert rows(quadrilaterals_multigraph(e)) == quad
    # Cleaning keeps exactly the rows with distinct vertices.
    assert rows(triangles(e)) == [t for t in tri if len(set(t)) == 3]
    assert rows(quadrilaterals(e)) == [q for q in quad if len(set(q)) == 4]


def test_k4_listing(edges_of):
    e = edges_of("1 2;1 3;1 4;2 3;2 4;3 4;4 5;3 5")
    assert rows(k4_cliques(e)) == [(1, 2, 3, 4)]


def test_empty_input(spark):
    e = spark.createDataFrame([], "src BIGINT, dst BIGINT")
    assert rows(triangles(e)) == []
    assert rows(quadrilaterals(e)) == []
    assert count_triangles(e).collect()[0]["n"] == 0
    c = cycle_and_clique_counts(e).collect()
    assert len(c) == 1 and tuple(c[0]) == (0, 0, 0)


def test_null_ends_are_dropped(spark):
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, None), (None, 2), (None, None)], "src BIGINT, dst BIGINT")
    assert rows(triangles(e)) == [(1, 2, 3)]
    assert rows(triangles_multigraph(e)) == [(1, 2, 3)]


def test_direction_repeats_and_order_do_not_matter(edges_of):
    base = "1 2;2 3;3 1;3 4;4 1;4 2;5 1;5 2"
    shuffled = "2 5;1 5;2 4;1 4;4 3;1 3;3 2;2 1;2 1;4 3"
    assert rows(triangles(edges_of(base))) == rows(triangles(edges_of(shuffled)))
    assert rows(quadrilaterals(edges_of(base))) == rows(quadrilaterals(edges_of(shuffled)))
