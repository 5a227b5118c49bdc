"""Each job against its DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb
import pytest
from conftest import data_dir

import polyscan.plans
from polyscan.plans import batch_jobs, contact_jobs, edge_file_jobs, stream_jobs

SQL_DIR = Path(polyscan.plans.__file__).parent / "sql"
MODULES = (contact_jobs, edge_file_jobs, batch_jobs, stream_jobs)
# The queries on the `odd` tables (nulls, repeated rows, repeated keys) that carry the most logic.
ODD_CASES = (
    "triangles", "quadrilaterals", "triangles_multigraph", "quadrilaterals_multigraph", "edges_quality_report",
    "parse_edge_lines_lenient", "edge_file_quarantine", "edge_stream_ingest", "current_edges_upsert",
    "daily_triangle_snapshot", "motif_profile_per_graph", "graph_edges_validation", "friend_recommendations",
)


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def normal(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def oracle_rows(folder: Path, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in folder.glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return sorted(tuple(normal(v) for v in r) for r in con.execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return sorted(tuple(normal(v) for v in r) for r in df.collect())


def check(spark, folder: Path, name: str) -> None:
    sql = (SQL_DIR / f"{name}.sql").read_text()
    got = spark_rows(job(name)(spark, str(folder)))
    assert got == oracle_rows(folder, sql)


@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql")))
def test_small_scale(spark, name):
    check(spark, data_dir() / "sf0.001", name)
