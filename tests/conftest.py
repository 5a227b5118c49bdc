from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="polyscan-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("polyscan-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.conf.set("polyscan.output.dir", f"{scratch}/out")
    yield session
    session.stop()


@pytest.fixture
def edges_of(spark):
    """Build an edge DataFrame from 'a b;c d' text, as the fixtures write graphs."""

    def build(text: str):
        rows = [tuple(int(x) for x in part.split()) for part in text.split(";") if part.strip()]
        return spark.createDataFrame(rows, "src BIGINT, dst BIGINT")

    return build


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())
