"""Components, communities, core numbers and per-graph statistics against brute force."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
from conftest import data_dir, rows
from pyspark.sql import functions as F
from test_random_graphs import adjacency, brute_triangles, brute_truss, random_graphs

from polyscan.operators import components as comp, triangles as tri, truss
from polyscan.operators.batch import clustering_per_graph, k_truss_per_graph
from polyscan.operators.components import connected_components, triangle_communities
from polyscan.operators.graph import numbered_graph, oriented_edges, out_lists, simple_edges
from polyscan.sources.tables import Scratch

DIRTY = [(None, 1), (5, None), (77, 77)]


@pytest.fixture(scope="module")
def graphs():
    return random_graphs(11, 40, multi=True)


@pytest.fixture(scope="module")
def edges(spark, graphs):
    return spark.createDataFrame([*itertools.chain(*graphs), *DIRTY], "src BIGINT, dst BIGINT")


def groups(links) -> dict:
    """Smallest member of the group of each thing that `links` joins."""
    of = {}
    for a, b in links:
        merged = of.get(a, {a}) | of.get(b, {b})
        of.update(dict.fromkeys(merged, merged))
    return {x: min(g) for x, g in of.items()}


def test_components(graphs, edges):
    want = groups((a, b) for lines in graphs for a, b in lines if a != b)
    assert rows(connected_components(edges)) == sorted(want.items())


def test_long_path_takes_few_rounds(spark, monkeypatch):
    kept, keep = [], Scratch.keep
    monkeypatch.setattr(Scratch, "keep", lambda self, df, name: kept.append(name) or keep(self, df, name))
    order = list(range(10_000))
    random.Random(1).shuffle(order)
    path = spark.createDataFrame(list(itertools.pairwise(order)), "src BIGINT, dst BIGINT")
    found = connected_components(path)
    assert (found.count(), found.where("component = 0").count()) == (10_000, 10_000)
    assert kept.count("larger") <= 16


def test_settled_vertices_leave_the_search(spark, monkeypatch):
    looked_at, keep = [], Scratch.keep

    def counting(self, df, name):
        kept = keep(self, df, name)
        looked_at.extend([kept.count()] if name == "larger" else [])
        return kept

    monkeypatch.setattr(Scratch, "keep", counting)
    order = list(range(60))
    random.Random(2).shuffle(order)
    stars = [(100 + i, 1000 + 5 * i + j) for i in range(200) for j in range(5)]
    found = rows(connected_components(spark.createDataFrame([*itertools.pairwise(order), *stars], "src BIGINT, dst BIGINT")))
    assert found == sorted([*((v, 0) for v in order), *((a, a) for a in range(100, 300)), *((b, a) for a, b in stars)])
    assert looked_at[0] >= 1000 and len(looked_at) > 2 and max(looked_at[1:]) < 60


def test_triangle_communities(graphs, edges):
    want = set()
    for lines in graphs:
        links = []
        for a, b, c in brute_triangles(lines):
            links += [((a, b), (a, c)), ((a, b), (b, c))]
        want |= {(f"{name[0]},{name[1]}", v) for edge, name in groups(links).items() for v in edge}
    assert rows(triangle_communities(edges)) == sorted(want)


def test_each_graph_of_a_batch(spark, graphs):
    frame = spark.createDataFrame([(i, a % 1000, b % 1000) for i, lines in enumerate(graphs) for a, b in lines], "graph_id BIGINT, src BIGINT, dst BIGINT")
    catalog = spark.createDataFrame([(0,), (99,)], "graph_id BIGINT")
    own = [[(a % 1000, b % 1000) for a, b in lines] for lines in graphs]
    assert rows(k_truss_per_graph(frame)) == sorted((i, *e, k) for i, lines in enumerate(own) for e, k in brute_truss(lines).items())
    found = {r.graph_id: r for r in clustering_per_graph(frame, catalog).collect()}
    assert tuple(found[99])[1:] == (0, None, None)
    for i, lines in enumerate(own):
        adj, hits = adjacency(lines), defaultdict(int)
        for v in itertools.chain(*brute_triangles(lines)):
            hits[v] += 1
        wedges = {v: len(n) * (len(n) - 1) // 2 for v, n in adj.items()}
        if adj:
            assert found[i].average == pytest.approx(sum(hits[v] / max(1, wedges[v]) for v in adj) / len(adj))
        if sum(wedges.values()):
            assert found[i].transitivity == pytest.approx(sum(hits.values()) / sum(wedges.values()))


def test_rows_of_several_hubs_are_spread(spark):
    # Five hubs that know each other, each with all of 2,000 leaves.
    leaf = spark.range(5).withColumnRenamed("id", "src").join(spark.range(10, 2010).withColumnRenamed("id", "dst"))
    among = spark.createDataFrame(list(itertools.combinations(range(5), 2)), "src BIGINT, dst BIGINT")
    edges = leaf.unionByName(among)
    assert tri.count_triangles(edges).first().n == 10 + 10 * 2000
    assert tri.k4_cliques(edges).count() == 5 + 10 * 2000
    lists = out_lists(oriented_edges(simple_edges(edges)))
    pairs = tri.suffix_rows(lists.withColumnRenamed("vertex", "u"), [], "u", "v", "out", "later")
    plan = tri.with_out_list(pairs, lists, [], "v", "u", "v_out")._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
    hubs = lists.where(F.col("degree") * tri.HUB_LIST_LIMIT > lists.agg(F.sum("degree")).scalar())
    assert {r.vertex for r in hubs.collect()} == {0, 1, 2, 3}  # the highest-ranked hub has no list


def test_partitioned_report(spark, tmp_path):
    from polyscan.plans import edge_file_jobs as jobs

    folder = str(data_dir() / "sf0.001")
    whole = jobs.triangle_report(spark, folder, str(tmp_path / "one"))
    parts = jobs.triangle_report_partitioned(spark, folder, str(tmp_path / "parts"), part_lines=100)
    assert [(r.line, r.value) for r in parts.orderBy("line").collect()] == [tuple(r) for r in whole.orderBy("line").collect()]
    folders = sorted((tmp_path / "parts/report").glob("part=*"), key=lambda p: int(p.name[5:]))
    files = [list(p.glob("*.txt")) for p in folders]
    assert len(files) > 2 and all(len(f) == 1 for f in files)
    text = "".join(f[0].read_text() for f in files)
    assert text == "".join(f"{r.value}\n" for r in whole.orderBy("line").collect())
    before = sorted(tmp_path.rglob("*"))
    for job in (jobs.triangle_report, jobs.quadrilateral_report, jobs.triangle_report_partitioned):
        with pytest.raises(FileExistsError):
            job(spark, folder, str(tmp_path / "one"))
    assert sorted(tmp_path.rglob("*")) == before


def test_small_graphs_are_peeled_without_listing_triangles(spark, graphs, monkeypatch):
    frame = spark.createDataFrame([(i, *e) for i, lines in enumerate(graphs) for e in lines], "graph_id BIGINT, src BIGINT, dst BIGINT")
    want = sorted((i, *e, k) for i, lines in enumerate(graphs) for e, k in brute_truss(lines).items())
    sizes = sorted(len(brute_truss(lines)) for lines in graphs)
    assert rows(truss.truss_numbers_per_graph(frame, "graph_id", sizes[-3])) == want
    monkeypatch.setattr(truss, "triangles", None)
    assert rows(k_truss_per_graph(frame)) == want


def test_numbered_lists_hold_the_same_neighbours(spark, edges):
    simple = simple_edges(edges)
    graph = numbered_graph(simple, Scratch(spark))
    ids = {r.number: r.vertex for r in graph.vertices.collect()}
    assert [ids[n] for n in range(len(ids))] == sorted(ids.values())
    found = sorted((ids[r.vertex], [ids[n] for n in r.out], r.degree) for r in graph.lists.collect())
    assert found == sorted((r.vertex, r.out, r.degree) for r in out_lists(oriented_edges(simple)).collect())


def test_triangles_are_counted_on_short_numbers(edges, monkeypatch):
    sent, closing = [], tri.closing_rows
    monkeypatch.setattr(tri, "closing_rows", lambda lists, by=(): sent.append(dict(lists.dtypes)["out"]) or closing(lists, by))
    assert tri.count_triangles(edges).first().n == tri.triangles(edges).count()
    assert sent == ["array<int>", "array<bigint>"]


def test_communities_search_over_numbered_edges(edges, monkeypatch):
    searched, search = [], comp.components
    monkeypatch.setattr(comp, "components", lambda links: searched.append(links.dtypes) or search(links))
    far = edges.select((F.col("src") - 2**62).alias("src"), (F.col("dst") - 2**62).alias("dst"))
    name = lambda community: ",".join(str(int(v) - 2**62) for v in community.split(","))
    assert rows(triangle_communities(far)) == sorted((name(c), v - 2**62) for c, v in rows(triangle_communities(edges)))
    assert searched == [[("a", "bigint"), ("b", "bigint")]] * 2
