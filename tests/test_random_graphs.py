"""Random graphs against brute force, many graphs per Spark job (ids offset apart)."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
from conftest import rows

from polyscan.operators.multigraph import quadrilaterals_multigraph, triangles_multigraph
from polyscan.operators.quadrilaterals import cycle_and_clique_counts, quadrilateral_shapes, quadrilaterals
from polyscan.operators.triangles import edge_support, k4_cliques, triangles, triangles_per_vertex
from polyscan.operators.truss import k_truss, truss_numbers


def random_graphs(seed: int, count: int, multi: bool = False) -> list[list[tuple[int, int]]]:
    rng = random.Random(seed)
    graphs = []
    for g in range(count):
        n = rng.randint(3, 11)
        p = rng.choice([0.2, 0.4, 0.6, 0.9])
        offset = (g - count // 2) * 1000
        lines = []
        for a, b in itertools.combinations(range(n), 2):
            if rng.random() < p:
                lines.append((a + offset, b + offset) if rng.random() < 0.5 else (b + offset, a + offset))
        if multi:
            for _ in range(rng.randint(0, 3)):
                if lines:
                    lines.append(rng.choice(lines))
            for _ in range(rng.randint(0, 2)):
                v = rng.randrange(n) + offset
                lines.append((v, v))
        rng.shuffle(lines)
        graphs.append(lines)
    return graphs


def adjacency(lines):
    adj = defaultdict(set)
    for a, b in lines:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def brute_triangles(lines):
    adj = adjacency(lines)
    return {t for t in itertools.combinations(sorted(adj), 3) if t[1] in adj[t[0]] and t[2] in adj[t[0]] and t[2] in adj[t[1]]}


def cycles_on(adj, q):
    a, b, c, d = q
    orders = [(a, b, c, d), (a, b, d, c), (a, c, b, d)]
    return sum(all(x[(i + 1) % 4] in adj[x[i]] for i in range(4)) for x in orders)


def brute_quads(lines):
    adj = adjacency(lines)
    return {q: cycles_on(adj, q) for q in itertools.combinations(sorted(adj), 4) if cycles_on(adj, q)}


def brute_truss(lines):
    adj = adjacency(lines)
    alive = {(a, b) for a in adj for b in adj[a] if a < b}

    def support(e):
        return len({w for w in adj[e[0]] & adj[e[1]] if tuple(sorted((e[0], w))) in alive and tuple(sorted((e[1], w))) in alive})

    truss = {}
    k = 3
    while alive:
        weak = [e for e in alive if support(e) < k - 2]
        if not weak:
            k += 1
            continue
        for e in weak:
            truss[e] = k - 1
            alive.discard(e)
    return truss


def naive_rows(lines):
    """What a positional wedge listing over raw neighbour lists outputs (triangles, quadrilaterals)."""
    lists = defaultdict(list)
    arcs = set()
    for a, b in lines:
        lists[a].append(b)
        lists[b].append(a)
        arcs.add((a, b))
        arcs.add((b, a))
    centers = defaultdict(list)
    for v, nb in lists.items():
        nb = sorted(nb)
        for i, j in itertools.combinations(range(len(nb)), 2):
            centers[(nb[i], nb[j])].append(v)
    tri = set()
    quad = set()
    for (x, y), cs in centers.items():
        if (x, y) in arcs:
            tri.update(tuple(sorted((x, y, c))) for c in cs)
        for i, j in itertools.combinations(range(len(cs)), 2):
            quad.add(tuple(sorted((x, y, cs[i], cs[j]))))
    return tri, quad


@pytest.fixture(scope="module")
def simple_batch(spark):
    graphs = random_graphs(11, 80)
    df = spark.createDataFrame([e for g in graphs for e in g], "src BIGINT, dst BIGINT")
    return graphs, df


def test_triangles_and_quadrilaterals(simple_batch):
    graphs, df = simple_batch
    want_tri = sorted(t for g in graphs for t in brute_triangles(g))
    quads = {}
    for g in graphs:
        quads.update(brute_quads(g))
    assert rows(triangles(df)) == want_tri
    assert rows(quadrilaterals(df)) == sorted(quads)
    counts = cycle_and_clique_counts(df).first()
    assert counts["cycles"] == sum(quads.values())
    assert counts["quadrilaterals"] == len(quads)
    assert counts["k4"] == sum(1 for c in quads.values() if c == 3)
    shapes = {r[:4]: (r[4], r[5]) for r in rows(quadrilateral_shapes(df))}
    adj = adjacency([e for g in graphs for e in g])
    for q, c in quads.items():
        n_edges = sum(1 for a, b in itertools.combinations(q, 2) if b in adj[a])
        assert shapes[q] == (n_edges, c)


def test_k4_and_supports(simple_batch):
    graphs, df = simple_batch
    want_k4 = []
    for g in graphs:
        ga = adjacency(g)
        want_k4 += [q for q in itertools.combinations(sorted(ga), 4) if all(b in ga[a] for a, b in itertools.combinations(q, 2))]
    assert rows(k4_cliques(df)) == sorted(want_k4)
    lines = [e for g in graphs for e in g]
    adj = adjacency(lines)
    tri = brute_triangles(lines)
    support = defaultdict(int)
    for t in tri:
        for a, b in itertools.combinations(t, 2):
            support[(a, b)] += 1
    got = rows(edge_support(df))
    assert got == sorted((a, b, support[(a, b)]) for a in adj for b in adj[a] if a < b)
    per_vertex = defaultdict(int)
    for t in tri:
        for v in t:
            per_vertex[v] += 1
    assert rows(triangles_per_vertex(df)) == sorted((v, per_vertex[v]) for v in adj)


def test_truss(simple_batch):
    graphs, df = simple_batch
    want = {}
    for g in graphs:
        want.update(brute_truss(g))
    assert rows(truss_numbers(df)) == sorted((a, b, k) for (a, b), k in want.items())
    assert rows(k_truss(df, 4)) == sorted(e for e, k in want.items() if k >= 4)


def test_uncleaned_rows_match_positional_listing(spark):
    graphs = random_graphs(5, 120, multi=True)
    df = spark.createDataFrame([e for g in graphs for e in g], "src BIGINT, dst BIGINT")
    want_tri, want_quad = set(), set()
    for g in graphs:
        t, q = naive_rows(g)
        want_tri |= t
        want_quad |= q
    assert rows(triangles_multigraph(df)) == sorted(want_tri)
    assert rows(quadrilaterals_multigraph(df)) == sorted(want_quad)


def test_rows_of_raw_lines_read_stored_line_counts(edges_of):
    found = quadrilaterals_multigraph(edges_of("1 2;2 3;3 4;4 1;1 1"))
    assert found.inputFiles()  # the lines aren't parsed and counted again for every rule
    assert (1, 2, 3, 4) in rows(found)
