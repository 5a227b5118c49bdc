"""Approximate counts against exact ones, with the sample forced below the whole graph."""

from __future__ import annotations

from collections import Counter

from conftest import data_dir

from polyscan.operators import approx
from polyscan.operators.graph import Ranked
from polyscan.operators.metrics import approx_distinct_vertices
from polyscan.operators.quadrilaterals import cycle_and_clique_counts
from polyscan.operators.triangles import count_k4, count_triangles
from polyscan.sources.tables import table


def test_sampled_estimates_are_close(spark):
    edges = table(spark, str(data_dir() / "sf0.01"), "edges")
    exact_t = count_triangles(edges).first()["n"]
    exact_q = cycle_and_clique_counts(edges).first()["quadrilaterals"]
    for seed in (1, 2):
        t = approx.approx_triangle_count(edges, seed=seed).first()[0]
        assert abs(t - exact_t) <= 0.1 * exact_t
        q = approx.approx_quadrilateral_count(edges, seed=seed).first()[0]
        assert abs(q - exact_q) <= 0.1 * exact_q


def test_all_shapes_through_one_edge(spark):
    # 60,000 others know both 0 and 1: one edge is in all triangles, one pair of ends in nearly all 4-cycles.
    n = 60_000
    edges = spark.range(10, n + 10).selectExpr("id AS src", "explode(array(0L, 1L)) AS dst")
    edges = edges.unionByName(spark.createDataFrame([(0, 1), (1, 0), (3, 3), (None, 4)], "src BIGINT, dst BIGINT")).repartition(4)
    found = [approx.approx_triangle_count(edges, start=0.1, seed=seed).first()[0] for seed in range(10)]
    assert all(abs(t - n) <= 0.1 * n for t in found)
    assert len(set(found)) > 1  # the estimates came from samples
    cycles = n * (n - 1) / 2
    for seed in range(3):
        assert abs(approx.approx_quadrilateral_count(edges, seed=seed).first()[0] - cycles) <= 0.1 * cycles
    wedges = n * (n + 1) + n
    assert abs(approx.approx_global_transitivity(edges).first()[0] - 3 * n / wedges) <= 0.05 * 3 * n / wedges


def test_few_or_no_shapes_are_counted_exactly(spark, edges_of):
    square = edges_of("1 2;2 3;3 4;4 1;1 3")
    assert approx.approx_triangle_count(square).first()[0] == 2
    assert approx.approx_quadrilateral_count(square).first()[0] == 1
    for none in (edges_of("1 1"), edges_of("1 2")):
        assert (approx.approx_triangle_count(none).first()[0], approx.approx_quadrilateral_count(none).first()[0]) == (0, 0)
    assert approx.approx_global_transitivity(edges_of("1 1")).first()[0] is None


def test_same_seed_same_sample(spark):
    edges = table(spark, str(data_dir() / "sf0.001"), "edges")
    a = approx.sample_edges(edges, 0.3, seed=4).collect()
    b = approx.sample_edges(edges.repartition(5), 0.3, seed=4).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    assert 0 < len(a) < edges.count()


def test_distinct_vertices_estimate(spark):
    edges = table(spark, str(data_dir() / "sf0.01"), "edges")
    ids = edges.selectExpr("explode(array(src, dst)) AS v").where("v IS NOT NULL").distinct().count()
    est = approx_distinct_vertices(edges).first()[0]
    assert abs(est - ids) <= 0.02 * ids


def test_cliques_are_counted_in_the_stored_graph(edges_of, monkeypatch):
    asked = []
    monkeypatch.setattr(approx, "count_k4", lambda graph, **how: asked.append(graph) or count_k4(graph, **how))
    assert approx.approx_quadrilateral_count(edges_of("1 2;1 3;1 4;2 3;2 4;3 4")).first()[0] == 1
    assert isinstance(asked[0], Ranked)
