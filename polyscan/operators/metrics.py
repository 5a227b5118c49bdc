"""Per-vertex and whole-graph statistics derived from degrees and triangles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polyscan.functions.columns import choose2
from polyscan.operators.graph import degrees, simple_edges
from polyscan.operators.triangles import count_triangles, triangles


def degree_distribution(edges: DataFrame) -> DataFrame:
    """(degree, vertices): how many vertices have each simple degree."""
    deg = degrees(simple_edges(edges))
    return deg.groupBy("degree").agg(F.count("*").cast("bigint").alias("vertices"))


def local_clustering(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., vertex, degree, triangles, coefficient) for every vertex with a simple edge.

    coefficient = t / (d(d-1)/2), or 0.0 when d < 2.
    """
    by = list(by)
    simple = simple_edges(edges, by)
    deg = degrees(simple, by)
    tri = triangles(simple, by, clean=False)
    per_vertex = (
        tri.select(*by, F.explode(F.array("v1", "v2", "v3")).alias("vertex"))
        .groupBy(*by, "vertex")
        .agg(F.count("*").alias("triangles"))
    )
    joined = deg.join(per_vertex, [*by, "vertex"], "left").select(
        *by, "vertex", F.col("degree").cast("bigint").alias("degree"),
        F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
    )
    coefficient = F.when(
        F.col("degree") >= 2, 2 * F.col("triangles").cast("double") / (F.col("degree").cast("double") * (F.col("degree") - 1))
    ).otherwise(F.lit(0.0))
    return joined.withColumn("coefficient", coefficient)


def average_clustering(edges: DataFrame) -> DataFrame:
    """(vertices, average): mean local coefficient over vertices with a simple edge."""
    local = local_clustering(edges)
    return local.agg(
        F.count("*").cast("bigint").alias("vertices"),
        F.avg("coefficient").alias("average"),
    )


def global_transitivity(edges: DataFrame) -> DataFrame:
    """(triangles, wedges, transitivity): 3T / W, null when there is no wedge."""
    simple = simple_edges(edges)
    wedges_total = degrees(simple).agg(F.sum(choose2(F.col("degree"))).alias("w")).scalar()
    tri = count_triangles(simple, clean=False)
    return tri.select(
        F.col("n").alias("triangles"),
        F.coalesce(wedges_total, F.lit(0)).cast("bigint").alias("wedges"),
    ).withColumn(
        "transitivity",
        F.when(F.col("wedges") > 0, F.lit(3.0) * F.col("triangles") / F.col("wedges")),
    )


def top_vertices_by_triangles(edges: DataFrame, k: int = 100) -> DataFrame:
    """(rank, vertex, triangles): the k vertices in the most triangles, ties by smaller id.

    A top-k report: Spark keeps k rows per partition and merges them, so
    no task ever sees more than k * partitions rows.
    """
    tri = triangles(edges)
    per_vertex = (
        tri.select(F.explode(F.array("v1", "v2", "v3")).alias("vertex"))
        .groupBy("vertex")
        .agg(F.count("*").cast("bigint").alias("triangles"))
    )
    top = per_vertex.orderBy(F.col("triangles").desc(), F.col("vertex").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("triangles").desc(), F.col("vertex").asc())).cast("int")
    )
    return ranked.select("rank", "vertex", "triangles")


def edges_quality(edges: DataFrame) -> DataFrame:
    """One-row profile of an edge table's dirt before graph jobs run."""
    s, d = F.col("src"), F.col("dst")
    null_row = s.isNull() | d.isNull()
    counts = edges.agg(
        F.count("*").cast("bigint").alias("total_rows"),
        F.count(F.when(null_row, 1)).cast("bigint").alias("null_rows"),
        F.count(F.when(~null_row & (s == d), 1)).cast("bigint").alias("loop_rows"),
    )
    simple = simple_edges(edges)
    n_simple = simple.agg(F.count("*")).scalar()
    n_vertices = degrees(simple).agg(F.count("*")).scalar()
    return counts.select(
        "total_rows",
        "null_rows",
        "loop_rows",
        n_simple.cast("bigint").alias("simple_edges"),
        (F.col("total_rows") - F.col("null_rows") - F.col("loop_rows") - n_simple).cast("bigint").alias(
            "duplicate_rows"
        ),
        n_vertices.cast("bigint").alias("vertices"),
    )


def approx_distinct_vertices(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """(vertices): HyperLogLog++ estimate of distinct non-null ids in src or dst."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("v")).where(F.col("v").isNotNull())
    return ids.agg(F.approx_count_distinct("v", rsd).cast("double").alias("vertices"))
