"""The classic wedge pipeline: wedges, common neighbours, closed wedges, wedge pairs.

`wedges` and `common_neighbors` list every wedge x-center-y, so their output
grows with the sum of d(d-1)/2 over degrees. Closed wedges and wedge pairs
are a small part of that. They come from the triangles and 4-cycles, which
are found by degree ordering without listing the other wedges.

All steps are joins and aggregations, not per-row list expansion, so a
high-degree centre is spread over many tasks by adaptive skew handling
rather than exploded inside one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.functions.columns import sorted_ids
from polyscan.operators.graph import arcs
from polyscan.operators.quadrilaterals import four_cycle_rows
from polyscan.operators.triangles import triangles


def wedges(simple: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(x, y, center): each unordered pair x < y of neighbours of each centre."""
    by = list(by)
    a = arcs(simple, by)
    left = a.select(*by, F.col("vertex").alias("center"), F.col("neighbor").alias("x"))
    right = a.select(*by, F.col("vertex").alias("center"), F.col("neighbor").alias("y"))
    return left.join(right, [*by, "center"]).where(F.col("x") < F.col("y")).select(*by, "x", "y", "center")


def common_neighbors(wedge_rows: DataFrame, min_count: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """(x, y, centers): the common neighbours of each pair with at least `min_count`."""
    by = list(by)
    grouped = wedge_rows.groupBy(*by, "x", "y").agg(
        F.array_sort(F.collect_list("center")).alias("centers")
    )
    return grouped.where(F.size("centers") >= min_count)


def closed_wedges(simple: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(x, y, center): wedges whose ends x < y are adjacent, three per triangle."""
    by = list(by)
    row = lambda x, y, center: F.struct(F.col(x).alias("x"), F.col(y).alias("y"), F.col(center).alias("center"))
    each = F.array(row("v1", "v2", "v3"), row("v1", "v3", "v2"), row("v2", "v3", "v1"))
    return triangles(simple, by, clean=False).select(*by, F.inline(each))


def wedge_pairs(simple: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(x, y, c1, c2): two distinct common neighbours c1 < c2 of the pair x < y.

    Each 4-cycle gives two rows, one per diagonal.
    """
    by = list(by)
    low, high = F.least("top", "opp"), F.greatest("top", "opp")
    row = lambda *ids: F.struct(*(i.alias(n) for i, n in zip(ids, ("x", "y", "c1", "c2"), strict=True)))
    each = F.array(row(low, high, F.col("m1"), F.col("m2")), row(F.col("m1"), F.col("m2"), low, high))
    return four_cycle_rows(simple, by, clean=False).select(*by, F.inline(each))


def vertex_sets(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None,
                by: Sequence[str] = ()) -> DataFrame:
    """Sort the ids within each row and keep distinct rows."""
    by = list(by)
    names = list(names) if names else [f"v{i + 1}" for i in range(len(cols))]
    return df.select(*by, *sorted_ids(list(cols), names)).distinct()
