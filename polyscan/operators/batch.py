"""Many small graphs in one table, keyed by `graph_id`.

Every operator in this package accepts `by` columns; here they are set to
the graph key, so one Spark job searches the whole batch and vertices of
different graphs never combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.functions.columns import choose2
from polyscan.operators.graph import degrees, simple_edges
from polyscan.operators.metrics import local_clustering
from polyscan.operators.quadrilaterals import cycle_and_clique_counts, quadrilaterals
from polyscan.operators.triangles import count_triangles, triangles
from polyscan.operators.truss import truss_numbers_per_graph

GRAPH_KEY = ("graph_id",)


def triangles_per_graph(graph_edges: DataFrame) -> DataFrame:
    """(graph_id, v1, v2, v3): the triangles of every graph."""
    return triangles(graph_edges, GRAPH_KEY)


def quadrilaterals_per_graph(graph_edges: DataFrame) -> DataFrame:
    """(graph_id, v1, v2, v3, v4): the quadrilaterals of every graph."""
    return quadrilaterals(graph_edges, GRAPH_KEY)


def motif_profile(graph_edges: DataFrame, graphs: DataFrame) -> DataFrame:
    """Per graph: edges, wedges, triangles, quadrilaterals, 4-cycles and label.

    One row per graph_id found in the catalog or the edges; graphs without
    edges get zeros; label is null when the catalog has none. Counts come
    from the grouped counting plans, so no shape is listed.
    """
    by = list(GRAPH_KEY)
    simple = simple_edges(graph_edges, by)
    edge_counts = simple.groupBy(*by).agg(F.count("*").alias("edges"))
    wedge_counts = degrees(simple, by).groupBy(*by).agg(F.sum(choose2(F.col("degree"))).alias("wedges"))
    tri = count_triangles(simple, by, clean=False).withColumnRenamed("n", "triangles")
    quads = cycle_and_clique_counts(simple, by, clean=False)
    ids = graphs.select(*by).unionByName(graph_edges.select(*by)).distinct()
    labels = graphs.select(*by, "label")
    joined = (
        ids.join(edge_counts, by, "left")
        .join(wedge_counts, by, "left")
        .join(tri, by, "left")
        .join(quads, by, "left")
        .join(labels, by, "left")
    )
    zero = F.lit(0)
    return joined.select(
        *by,
        F.coalesce("edges", zero).cast("bigint").alias("edges"),
        F.coalesce("wedges", zero).cast("bigint").alias("wedges"),
        F.coalesce("triangles", zero).cast("bigint").alias("triangles"),
        F.coalesce("quadrilaterals", zero).cast("bigint").alias("quadrilaterals"),
        F.coalesce("cycles", zero).cast("bigint").alias("cycles"),
        F.col("label").cast("int").alias("label"),
    )


def clustering_per_graph(graph_edges: DataFrame, graphs: DataFrame) -> DataFrame:
    """(graph_id, vertices, average, transitivity) for every graph_id in the catalog or the edges.

    average is the mean local clustering coefficient, null without edges;
    transitivity is 3T / W, null without wedges. Both come from the same
    per-vertex counts.
    """
    by = list(GRAPH_KEY)
    wedges = F.sum(choose2(F.col("degree")))
    counted = local_clustering(graph_edges, by).groupBy(*by).agg(
        F.count("*").alias("vertices"),
        F.avg("coefficient").alias("average"),
        F.when(wedges > 0, F.sum("triangles") / wedges).alias("transitivity"),
    )
    ids = graphs.select(*by).unionByName(graph_edges.select(*by)).distinct()
    return ids.join(counted, by, "left").fillna(0, ["vertices"])


def k_truss_per_graph(graph_edges: DataFrame) -> DataFrame:
    """(graph_id, src, dst, truss): the truss number of every simple edge of every graph."""
    return truss_numbers_per_graph(graph_edges, *GRAPH_KEY)


def validate_graph_edges(graph_edges: DataFrame, graphs: DataFrame) -> DataFrame:
    """(graph_id, src, dst, reason) for each edge row that does not fit the catalog.

    reason is the first that applies: 'unknown_graph', 'out_of_range'
    (an end outside 0 .. n_nodes - 1) or 'loop'. Repeated rows repeat.
    """
    catalog = graphs.select("graph_id", "n_nodes", F.lit(True).alias("_known"))
    joined = graph_edges.join(catalog, "graph_id", "left")
    n = F.col("n_nodes")

    def outside(c: str) -> F.Column:
        return (F.col(c) < 0) | (F.col(c) >= n)

    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_graph"))
        .when(outside("src") | outside("dst"), F.lit("out_of_range"))
        .when(F.col("src") == F.col("dst"), F.lit("loop"))
    )
    return joined.select("graph_id", "src", "dst", reason.alias("reason")).where(F.col("reason").isNotNull())
