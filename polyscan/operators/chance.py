"""Whether a graph holds more triangles and quadrilaterals than vertices of the same degrees would by chance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.operators.graph import degrees, simple_edges, stored_ranked
from polyscan.operators.quadrilaterals import count_quadrilaterals
from polyscan.operators.triangles import count_triangles
from polyscan.sources.tables import Scratch

EXACT_DEGREES = 32  # larger degrees share a class with those less than a tenth apart
CLASS_RATIO = 1.1


def link_probabilities(degree: np.ndarray, count: np.ndarray) -> np.ndarray:
    """How likely vertices of two degrees are adjacent, in the most random graphs with these mean degrees.

    The odds of a link are a product of one weight per vertex (Park and
    Newman 2004); the weights are found by repeated substitution.
    """
    weight = degree / np.sqrt((degree * count).sum())
    for _ in range(5000):
        shares = weight / (1 + np.outer(weight, weight))
        others = shares @ count - np.diag(shares)
        new = np.minimum(np.sqrt(weight * degree / np.maximum(others, 1e-300)), 1e9)
        done = np.allclose(new, weight, rtol=1e-10)
        weight = new
        if done:
            break
    odds = np.outer(weight, weight)
    return odds / (1 + odds)


def expected_shapes(degree: np.ndarray, count: np.ndarray) -> tuple[float, float]:
    """Mean numbers of triangles and quadrilaterals in simple graphs with `count[i]` vertices of `degree[i]`.

    Links of one vertex aren't independent, as their number is fixed: two of
    them are less likely together by (1-p)(1-q) over the variance of their
    sum (Hájek 1964). Quadrilaterals are 4-cycles without the two that each
    4-clique has too many. The work depends on the number of degrees only.
    Within a few per cent for graphs of some dozen vertices or more; dense
    graphs of five or six vertices can be off by two fifths.
    """
    if not len(degree):
        return 0.0, 0.0
    p = link_probabilities(degree, count)
    free = 1 - p
    each = p * free
    spread = np.maximum(each @ count - np.diag(each), 1e-9)
    # A sum of few terms varies less when one of them is given.
    spread = np.maximum(spread - (each**2 @ count - np.diag(each**2)) / spread, 1e-9)
    one = np.eye(len(degree))
    triangles = cycles = cliques = 0.0
    # Three links of one vertex: the same correction, averaged over its neighbours.
    triple = np.maximum(1 - spread / degree**2, 0) * np.maximum(1 - 2 * spread / degree**2, 0)
    own = np.diag(p)
    for u in range(len(degree)):
        # Rows stand for w, columns for v; both are neighbours of u in a triangle, and v is between u and w in a cycle.
        others = np.maximum(count - one[u], 0)
        third = np.maximum(count - one[u] - one, 0)
        at_v = np.maximum(1 - free[u] * free / spread, 0)
        at_u = np.maximum(1 - np.outer(free[u], free[u]) / spread[u], 0)
        at_w = np.maximum(1 - free[u][:, None] * free / spread[:, None], 0)
        paths = third * p[u] * p * at_v
        triangles += count[u] * (others * ((paths * p[u][:, None] * at_u * at_w).sum(axis=1))).sum()
        # Two such paths: what they do to u and w is a sum of products, one factor per path.
        from_u, from_w = free[u] / np.sqrt(spread[u]), free / np.sqrt(spread)[:, None]
        both = paths.sum(axis=1) ** 2 - (paths * from_u).sum(axis=1) ** 2 - (paths * from_w).sum(axis=1) ** 2
        both += (paths * from_u * from_w).sum(axis=1) ** 2
        once = third * (p[u] * p * at_v) ** 2 * (1 - from_u**2) * (1 - from_w**2)
        cycles += count[u] * (others * np.maximum(both - once.sum(axis=1), 0)).sum()
        # Three different neighbours of u that know each other: all triples without those that repeat a vertex.
        near = p[u] * triple
        all_three = (others * near) @ (p * ((p * others * near) @ p)) @ (others * near)
        two_same = (others * near**2 * own) @ p**2 @ (others * near)
        cliques += count[u] * triple[u] * (all_three - 3 * two_same + 2 * (others * near**3 * own**3).sum())
    return triangles / 6, max(0.0, cycles / 8 - cliques / 12)


def degree_classes(edges: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean degree and number of vertices by class of like degrees; a few hundred classes at most."""
    d = F.col("degree")
    wide = F.floor(F.log(d / EXACT_DEGREES) / np.log(CLASS_RATIO)) + EXACT_DEGREES + 1
    grouped = degrees(edges).groupBy(F.when(d <= EXACT_DEGREES, d).otherwise(wide).alias("class"))
    found = grouped.agg(F.avg("degree").alias("degree"), F.count("*").alias("n")).orderBy("class").collect()
    return np.array([r.degree for r in found], float), np.array([r.n for r in found], float)


def motif_significance(edges: DataFrame) -> DataFrame:
    """(motif, observed, expected, ratio) for triangles and quadrilaterals.

    `expected` is the mean over all simple graphs in which every vertex keeps
    its degree, from a closed formula over degrees, so it is the same in every
    run; `ratio` is null if it is 0.
    """
    known = stored_ranked(simple_edges(edges), Scratch(edges.sparkSession))
    expected = expected_shapes(*degree_classes(known.oriented.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))))
    out = None
    for motif, counted, chance in zip(("triangle", "quadrilateral"), (count_triangles, count_quadrilaterals), expected, strict=True):
        ratio = F.col("observed") / F.lit(chance) if chance else F.lit(None).cast("double")
        row = counted(known).select(F.lit(motif).alias("motif"), F.col("n").alias("observed"), F.lit(float(chance)).alias("expected"))
        row = row.withColumn("ratio", ratio)
        out = out.unionByName(row) if out else row
    return out
