"""Jobs over a batch of small graphs: `graph_edges` with its catalog `graphs`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polyscan.operators import batch, structure
from polyscan.plans.classify import predict_labels
from polyscan.sources.tables import fresh_path, table


def _graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "graph_edges").select("graph_id", "src", "dst")


def _graphs(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "graphs")


def triangles_per_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles of every small graph, keyed by graph_id."""
    return batch.triangles_per_graph(_graph_edges(spark, folder))


def quadrilaterals_per_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Quadrilaterals of every small graph, keyed by graph_id."""
    return batch.quadrilaterals_per_graph(_graph_edges(spark, folder))


def motif_profile_per_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Edges, wedges, triangles, quadrilaterals, 4-cycles and label per graph."""
    return batch.motif_profile(_graph_edges(spark, folder), _graphs(spark, folder))


def clustering_per_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Average clustering and transitivity of every small graph."""
    return batch.clustering_per_graph(_graph_edges(spark, folder), _graphs(spark, folder))


def k_truss_per_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Truss number of every edge of every small graph."""
    return batch.k_truss_per_graph(_graph_edges(spark, folder))


def graph_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Small graphs that are equal in structure, however their vertices are numbered."""
    return structure.graph_classes(_graph_edges(spark, folder))


def graph_label_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class of every catalogued graph from its shape counts."""
    return predict_labels(_graph_edges(spark, folder), _graphs(spark, folder))


def graph_edges_validation(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Edge rows that do not fit the catalog, written to a quarantine table."""
    target = path or fresh_path(spark, "graph_edges_quarantine")
    rows = batch.validate_graph_edges(_graph_edges(spark, folder), _graphs(spark, folder))
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
