"""Maximal cliques against brute force."""

from __future__ import annotations

import itertools

from conftest import data_dir, rows
from test_random_graphs import adjacency, random_graphs

from polyscan.operators.cliques import cliques_around, maximal_cliques
from polyscan.operators.graph import simple_edges
from polyscan.plans import edge_file_jobs

EDGES = "src BIGINT, dst BIGINT"


def brute_cliques(lines) -> list[tuple[str, int]]:
    adj = adjacency(lines)
    sets = [s for n in range(2, len(adj) + 1) for s in itertools.combinations(sorted(adj), n)]
    cliques = [s for s in sets if all(b in adj[a] for a, b in itertools.combinations(s, 2))]
    return [(",".join(map(str, s)), len(s)) for s in cliques if not set.intersection(*(adj[v] for v in s))]


def test_random_graphs_match_brute_force(spark):
    graphs = random_graphs(23, 60, multi=True)
    edges = spark.createDataFrame([*itertools.chain(*graphs), (None, 1), (5, None), (77, 77)], EDGES)
    assert rows(maximal_cliques(edges)) == sorted(itertools.chain(*map(brute_cliques, graphs)))


def test_no_edges(spark):
    assert rows(maximal_cliques(spark.createDataFrame([(None, 1), (7, 7)], EDGES))) == []


def test_many_pairwise_strangers(spark):
    # Six groups of three strangers, where all others know one another: one member of each group.
    lines = [(a, b) for a, b in itertools.combinations(range(18), 2) if a // 3 != b // 3]
    found = rows(maximal_cliques(spark.createDataFrame(lines, EDGES)))
    assert len(set(found)) == len(found) == 3**6 and {size for _, size in found} == {6}


def test_clique_larger_than_the_call_stack():
    inner = [{"id": a, "near": list(range(a + 1, 1050))} for a in range(1049)]
    assert [sorted(c) for c in cliques_around(inner, [[1, 2, 3]])] == [list(range(1050))]
    assert list(cliques_around(inner, [list(range(1050))])) == []


def test_every_edge_of_a_text_file_lies_in_a_clique(spark):
    folder = str(data_dir() / "sf0.001")
    found = [frozenset(map(int, m.split(","))) for m, _ in rows(edge_file_jobs.maximal_cliques(spark, folder))]
    covered = {pair for ids in found for pair in itertools.combinations(sorted(ids), 2)}
    assert covered == set(rows(simple_edges(edge_file_jobs.parse_edge_lines(spark, folder))))
    assert len(set(found)) == len(found)
