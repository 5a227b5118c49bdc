"""Graph batches: held-out accuracy of the label model and catalog validation."""

from __future__ import annotations

from conftest import data_dir, rows
from pyspark.sql import functions as F

from polyscan.operators.batch import motif_profile, validate_graph_edges
from polyscan.plans.classify import predict_labels
from polyscan.sources.tables import table


def test_held_out_label_accuracy(spark):
    folder = str(data_dir() / "sf0.01")
    graphs = table(spark, folder, "graphs")
    edges = table(spark, folder, "graph_edges")
    held_out = F.pmod(F.xxhash64("graph_id"), F.lit(3)) == 0
    hidden = graphs.withColumn("label", F.when(held_out, F.lit(None)).otherwise(F.col("label")))
    pred = predict_labels(edges, hidden)
    truth = graphs.where(held_out & F.col("label").isNotNull()).select("graph_id", "label")
    scored = truth.join(pred, "graph_id").agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert pred.count() == graphs.count()
    assert scored >= 0.85


def test_catalog_validation_and_profile(spark):
    graphs = spark.createDataFrame([(1, "a", 3, 1), (2, "b", 4, None), (3, "c", 2, 0)],
                                   "graph_id BIGINT, name STRING, n_nodes INT, label INT")
    edges = spark.createDataFrame(
        [(1, 0, 1), (1, 1, 2), (1, 2, 0), (1, 2, 0), (1, 1, 1), (1, 0, 3), (9, 0, 1), (2, 0, 1), (2, 1, 2),
         (2, 2, 3), (2, 3, 0), (2, 0, 2), (2, 1, 3)],
        "graph_id BIGINT, src BIGINT, dst BIGINT",
    )
    assert rows(validate_graph_edges(edges, graphs)) == [(1, 0, 3, "out_of_range"), (1, 1, 1, "loop"),
                                                          (9, 0, 1, "unknown_graph")]
    profile = {r["graph_id"]: tuple(r)[1:] for r in motif_profile(edges, graphs).collect()}
    assert profile[2] == (6, 12, 4, 1, 3, None)
    assert profile[3] == (0, 0, 0, 0, 0, 0)
    assert profile[9] == (1, 0, 0, 0, 0, None)
    assert profile[1][2] == 1


def test_labels_are_learnt_from_stored_features(spark):
    graphs = spark.createDataFrame([(i, f"g{i}", 3, i % 2) for i in range(8)], "graph_id BIGINT, name STRING, n_nodes INT, label INT")
    pairs = [(i, a, b) for i in range(8) for a, b in ((0, 1), (1, 2), (0, 2))[: 2 + i % 2]]
    pred = predict_labels(spark.createDataFrame(pairs, "graph_id BIGINT, src BIGINT, dst BIGINT"), graphs)
    assert pred.inputFiles()  # the shapes aren't counted again for each reading
    assert {r.graph_id for r in pred.collect()} == set(range(8))
