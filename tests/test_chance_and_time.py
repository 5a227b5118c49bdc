"""Expected shape counts, bursts of connections and link forecasts, on small made-up graphs."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from conftest import data_dir, rows
from pyspark.sql import functions as F
from test_random_graphs import adjacency, brute_quads, brute_triangles

from polyscan.operators.chance import expected_shapes, motif_significance
from polyscan.operators.temporal import temporal_triangles
from polyscan.plans import stream_jobs
from polyscan.plans.forecast import link_forecast

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("chance", [0.1, 0.3, 0.6])
def test_expected_counts_are_near_the_mean_of_switched_graphs(chance):
    # Exchanging the ends of two random links again and again gives every graph of these degrees equally often.
    pick = random.Random(6)
    links = [e for e in itertools.combinations(range(25), 2) if pick.random() < chance or e[0] == 0]
    adj, found = adjacency(links), []
    degree = sorted(len(n) for n in adj.values())
    for step in range(40_000):
        i, j = pick.sample(range(len(links)), 2)
        (a, b), (c, d) = links[i], pick.choice([links[j], links[j][::-1]])
        if len({a, b, c, d}) == 4 and d not in adj[a] and b not in adj[c]:
            links[i], links[j] = (a, d), (c, b)
            for x, old, new in ((a, b, d), (b, a, c), (c, d, b), (d, c, a)):
                adj[x].remove(old)
                adj[x].add(new)
        if step % 400 == 399:
            found.append((len(brute_triangles(links)), len(brute_quads(links))))
    some = sorted(set(degree))
    got = expected_shapes(np.array(some, float), np.array([degree.count(d) for d in some], float))
    assert got == pytest.approx(np.mean(found, axis=0), rel=0.1, abs=1)


def test_significance_of_a_clique(spark):
    edges = spark.createDataFrame(list(itertools.combinations(range(6), 2)), "src BIGINT, dst BIGINT")
    found = {r.motif: r for r in motif_significance(edges).collect()}
    assert (found["triangle"].observed, found["quadrilateral"].observed) == (20, 15)
    assert found["triangle"].ratio == pytest.approx(1, rel=0.05)
    assert rows(motif_significance(edges.where("false"))) == [("quadrilateral", 0, 0.0, None), ("triangle", 0, 0.0, None)]


def test_bursts_equal_brute_force(spark):
    pick = random.Random(8)
    adds = [(*pick.sample(range(7), 2), START + dt.timedelta(hours=pick.randrange(60))) for _ in range(90)]
    times = defaultdict(list)
    for a, b, t in adds:
        times[min(a, b), max(a, b)].append(t)
    want = []
    for a, b, c in itertools.combinations(range(7), 3):
        bursts = [max(x) for x in itertools.product(times[a, b], times[a, c], times[b, c]) if max(x) - min(x) <= dt.timedelta(hours=9)]
        if bursts:
            want.append((a, b, c, len(bursts), min(bursts).timestamp()))
    found = temporal_triangles(spark.createDataFrame(adds, "src BIGINT, dst BIGINT, event_time TIMESTAMP"), dt.timedelta(hours=9))
    assert rows(found.withColumn("first_closed", F.unix_micros("first_closed") / 1e6)) == want


def test_forecast_ranks_new_links_first(spark):
    folder = str(data_dir() / "sf0.01")
    scored = stream_jobs.link_forecast(spark, folder)
    new = stream_jobs._adds(spark, folder).where(F.col("event_time") >= F.lit(stream_jobs.DELTA_CUTOFF)).select("src", "dst").distinct()
    frame = scored.join(new.withColumn("hit", F.lit(1)), ["src", "dst"], "left").toPandas()
    assert frame.score.between(0, 1).all()
    hit, ranks = frame.hit.notna(), frame.score.rank()
    area = (ranks[hit].sum() - hit.sum() * (hit.sum() + 1) / 2) / (hit.sum() * (~hit).sum())
    assert area >= 0.75


def test_later_links_change_no_score(spark):
    pick = random.Random(1)
    pairs = [(*sorted(pick.sample(range(40), 2)), START + dt.timedelta(days=pick.randrange(60))) for _ in range(250)]
    frame = spark.createDataFrame(pairs, "src BIGINT, dst BIGINT, first_added TIMESTAMP").dropDuplicates(["src", "dst"]).cache()
    cutoff = START + dt.timedelta(days=40)
    one = rows(link_forecast(frame, cutoff))
    two = rows(link_forecast(frame.where(F.col("first_added") < F.lit(cutoff)), cutoff))
    assert [r[:2] for r in one] == [r[:2] for r in two] and len(one) > 50
    assert [r[2] for r in one] == pytest.approx([r[2] for r in two])


def test_searches_share_one_oriented_graph(edges_of):
    found = motif_significance(edges_of("1 2;2 3;3 1;3 4;4 1"))
    assert found.inputFiles()  # both searches read what was stored once
    assert {r.motif: r.observed for r in found.collect()} == {"triangle": 2, "quadrilateral": 1}
