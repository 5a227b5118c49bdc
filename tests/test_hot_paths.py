"""The hot (broadcast) and cold (shuffle) lookup paths give the same answers."""

from __future__ import annotations

from conftest import data_dir, rows

from polyscan.operators.graph import oriented_edges, out_lists, simple_edges, with_degrees
from polyscan.operators.quadrilaterals import cycle_and_clique_counts, top_wedges
from polyscan.operators.triangles import triangles
from polyscan.sources.tables import table

# hot_limit=1: no vertex is hot; 10**9: every vertex is; 50: a mix.
LIMITS = (1, 50, 10**9)


def test_degree_lookup_paths_agree(spark):
    simple = simple_edges(table(spark, str(data_dir() / "sf0.001"), "edges"))
    results = [rows(with_degrees(simple, hot_limit=h).select("src", "dst", "src_deg", "dst_deg")) for h in LIMITS]
    assert results[0] == results[1] == results[2]
    shapes = [rows(triangles(simple, clean=False, hot_limit=h)) for h in LIMITS]
    assert shapes[0] == shapes[1] == shapes[2]
    counts = [tuple(cycle_and_clique_counts(simple, clean=False, hot_limit=h).first()) for h in LIMITS]
    assert counts[0] == counts[1] == counts[2]


def test_wedge_hub_paths_agree(spark):
    simple = simple_edges(table(spark, str(data_dir() / "sf0.001"), "edges"))
    oriented = oriented_edges(simple)
    lists = out_lists(oriented)
    results = [rows(top_wedges(oriented, lists, hub_limit=h)) for h in LIMITS]
    assert results[0] == results[1] == results[2]
    assert len(results[0]) > 0
