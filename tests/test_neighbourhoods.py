"""Recommendations and triangles through one vertex against brute force."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

from conftest import rows

from polyscan.operators.graph import simple_edges
from polyscan.operators import recommend
from polyscan.operators.recommend import friend_recommendations
from polyscan.operators.triangles import triangles_through


def random_lines(seed: int, n: int, p: float):
    rng = random.Random(seed)
    lines = [(a, b) for a, b in itertools.combinations(range(n), 2) if rng.random() < p]
    lines += [(0, v) for v in range(1, n) if rng.random() < 0.6]   # vertex 0 as a hub
    lines += [rng.choice(lines) for _ in range(5)] + [(3, 3)]
    return lines


def adjacency(lines):
    adj = defaultdict(set)
    for a, b in lines:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def test_recommendations(spark):
    lines = random_lines(3, 40, 0.12)
    adj = adjacency(lines)
    want = []
    for v in sorted(adj):
        cands = [(len(adj[v] & adj[u]), u) for u in adj if u != v and u not in adj[v]]
        cands = sorted((c for c in cands if c[0] >= 2), key=lambda c: (-c[0], c[1]))[:10]
        want += [(v, u, c, r + 1) for r, (c, u) in enumerate(cands)]
    df = spark.createDataFrame(lines, "src BIGINT, dst BIGINT")
    assert rows(friend_recommendations(simple_edges(df))) == sorted(want)


def test_triangles_through_a_vertex(spark):
    lines = random_lines(8, 30, 0.2)
    adj = adjacency(lines)
    df = spark.createDataFrame(lines, "src BIGINT, dst BIGINT")
    for v in (0, 5, 999):
        want = sorted((a, b) for a, b in itertools.combinations(sorted(adj[v]), 2) if b in adj[a])
        assert rows(triangles_through(df, v)) == want


def test_wedges_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    star = simple_edges(spark.createDataFrame([(0, v) for v in range(1, 21)] + [(21, v) for v in range(1, 3)], "src BIGINT, dst BIGINT"))
    monkeypatch.setattr(recommend, "TASK_WEDGES", 10)
    found = friend_recommendations(star)
    assert rows(found) == [(0, 21, 2, 1), (1, 2, 2, 1), (2, 1, 2, 1), (21, 0, 2, 1)]
    # 190 pairs around 0, and one each around 21, 1 and 2.
    assert "RepartitionByExpression [x" in (plan := found._jdf.queryExecution().optimizedPlan().toString())
    assert "], 20" in plan
