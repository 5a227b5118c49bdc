"""Replace-on-success writes."""

from __future__ import annotations

import pytest
from conftest import rows
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from polyscan.functions.columns import choose2
from polyscan.sources import tables
from polyscan.sources.tables import write_replacing


def test_failed_job_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    old = spark.createDataFrame([(1, 2)], "src BIGINT, dst BIGINT")
    assert rows(write_replacing(old, path)) == [(1, 2)]
    failing = spark.createDataFrame([(3, 4)], "src BIGINT, dst BIGINT").select(
        F.when(F.col("src") == 3, F.raise_error(F.lit("job fails"))).otherwise(F.col("src")).cast("bigint").alias("src"),
        "dst",
    )
    with pytest.raises(PySparkException):
        write_replacing(failing, path)
    assert rows(spark.read.parquet(path)) == [(1, 2)]
    new = spark.createDataFrame([(5, 6), (7, 8)], "src BIGINT, dst BIGINT")
    assert rows(write_replacing(new, path)) == [(5, 6), (7, 8)]
    assert [p.name for p in tmp_path.iterdir() if "staging" in p.name] == []


def test_failed_swap_keeps_the_old_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    write_replacing(spark.createDataFrame([(1, 2)], "src BIGINT, dst BIGINT"), path)
    rename = tables._rename

    def failing(session, source, target):
        if ".staging-" in source:
            raise OSError("no rename")
        rename(session, source, target)

    monkeypatch.setattr(tables, "_rename", failing)
    with pytest.raises(OSError, match="no rename"):
        write_replacing(spark.createDataFrame([(3, 4)], "src BIGINT, dst BIGINT"), path)
    assert rows(spark.read.parquet(path)) == [(1, 2)]


def test_pairs_of_huge_degrees_are_exact(spark):
    degrees = [0, 1, 2, 3, 200_000_003, 3_500_000_000]
    found = spark.createDataFrame([(d,) for d in degrees], "d BIGINT").select("d", choose2(F.col("d"))).collect()
    assert dict(map(tuple, found)) == {d: d * (d - 1) // 2 for d in degrees}
