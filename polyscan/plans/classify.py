"""Graph classification from shape counts, trained with Spark MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.operators.batch import motif_profile
from polyscan.sources.tables import Scratch

FEATURES = (
    "n_nodes", "edges", "wedges", "triangles", "quadrilaterals", "cycles",
    "density", "mean_degree", "transitivity", "triangles_per_edge",
)


def shape_features(graph_edges: DataFrame, graphs: DataFrame) -> DataFrame:
    """Per catalogued graph: label and numeric features from its shape counts."""
    profile = motif_profile(graph_edges, graphs).drop("label")
    base = graphs.select("graph_id", F.col("n_nodes").cast("double").alias("n_nodes"), F.col("label").cast("int").alias("label"))
    joined = base.join(profile, "graph_id", "left").na.fill(0, ["edges", "wedges", "triangles", "quadrilaterals", "cycles"])
    n = F.col("n_nodes")
    e = F.col("edges").cast("double")
    pairs = n * (n - 1) / 2
    return joined.select(
        "graph_id", "label", "n_nodes",
        *[F.col(c).cast("double").alias(c) for c in ("edges", "wedges", "triangles", "quadrilaterals", "cycles")],
        F.when(pairs > 0, e / pairs).otherwise(0.0).alias("density"),
        F.when(n > 0, 2 * e / n).otherwise(0.0).alias("mean_degree"),
        F.when(F.col("wedges") > 0, 3 * F.col("triangles") / F.col("wedges")).otherwise(0.0).alias("transitivity"),
        F.when(e > 0, F.col("triangles") / e).otherwise(0.0).alias("triangles_per_edge"),
    )


def predict_labels(graph_edges: DataFrame, graphs: DataFrame, seed: int = 7) -> DataFrame:
    """(graph_id, predicted): a random forest fitted on the labelled graphs, applied to all.

    Training and prediction are distributed MLlib stages; every graph in
    the catalog gets a prediction, including graphs without edges. Fitting
    reads the features several times, so they are stored first.
    """
    feats = Scratch(graph_edges.sparkSession).keep(shape_features(graph_edges, graphs), "features")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30, maxDepth=5, seed=seed)
    model = Pipeline(stages=[assembler, forest]).fit(feats.where(F.col("label").isNotNull()))
    return model.transform(feats).select("graph_id", F.col("prediction").cast("int").alias("predicted"))
