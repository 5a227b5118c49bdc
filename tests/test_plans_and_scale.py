"""Plan shape checks and a hub that a naive wedge listing could not survive."""

from __future__ import annotations

from conftest import data_dir, rows
from pyspark.sql import functions as F

from polyscan.operators.quadrilaterals import cycle_and_clique_counts, quadrilaterals
from polyscan.operators.triangles import count_triangles, triangles
from polyscan.plans import contact_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shape_plans_stay_in_the_jvm(spark):
    folder = str(data_dir() / "sf0.001")
    for df in (
        contact_jobs.triangles(spark, folder),
        contact_jobs.quadrilaterals(spark, folder),
        contact_jobs.count_four_cycles(spark, folder),
        contact_jobs.k4_cliques(spark, folder),
    ):
        text = plan_text(df)
        for op in FORBIDDEN:
            assert op not in text


def test_scan_reads_only_the_edge_columns(spark):
    folder = str(data_dir() / "sf0.001")
    text = plan_text(contact_jobs.triangles(spark, folder))
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in text


def test_hub_star_with_triangles(spark):
    # A star with 100,000 leaves has about 5e9 wedges; the degree ordering never lists them.
    leaves = 100_000
    star = spark.range(1, leaves + 1).select(F.lit(0).cast("bigint").alias("src"), F.col("id").alias("dst"))
    ring = spark.range(1, 101).select(F.col("id").alias("src"), (F.col("id") % 100 + 1).alias("dst"))
    edges = star.unionByName(ring)
    assert count_triangles(edges).first()["n"] == 100
    assert rows(triangles(edges))[:2] == [(0, 1, 2), (0, 1, 100)]
    counts = cycle_and_clique_counts(edges).first()
    # Squares 0-i-(i+1)-(i+2)-0 along the ring: one per i, plus the ring itself is longer.
    assert counts["cycles"] == 100 and counts["k4"] == 0
    assert quadrilaterals(edges).count() == 100
