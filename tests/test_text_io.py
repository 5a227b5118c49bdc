"""Line rules, the fail-fast check, folder reads and written reports."""

from __future__ import annotations

import pytest
from conftest import rows
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from polyscan.operators.multigraph import quadrilaterals_multigraph
from polyscan.operators.quadrilaterals import quadrilaterals
from polyscan.operators.triangles import triangles
from polyscan.plans import reports
from polyscan.sources.edge_text import bad_lines, parse_edges, read_edge_list
from polyscan.sources.tables import fresh_path

# (line, default result, lenient result); None = bad, "skip" = skipped by the lenient rule.
CASES = [
    ("1 2", (1, 2), (1, 2)),
    ("1 2 ", (1, 2), (1, 2)),
    ("1 2 9.5", (1, 2), (1, 2)),
    ("+1 007", (1, 7), (1, 7)),
    ("-5 3", (-5, 3), (-5, 3)),
    (" 1 2", None, (1, 2)),
    ("1  2", None, (1, 2)),
    ("1\t2", None, (1, 2)),
    ("1 2\t", None, (1, 2)),
    ("", None, "skip"),
    ("   ", None, "skip"),
    ("# note", None, "skip"),
    ("1,2", None, None),
    ("1.0 2", None, None),
    ("9223372036854775808 1", None, None),
    ("9223372036854775807 -9223372036854775808", (9223372036854775807, -9223372036854775808),
     (9223372036854775807, -9223372036854775808)),
    ("1", None, None),
    ("１ ２", None, None),
    ("source target", None, None),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(i + 1, c[0]) for i, c in enumerate(CASES)], "line_no BIGINT, value STRING")


def test_default_rule(lines):
    got = {r["line_no"]: (r["src"], r["dst"]) for r in parse_edges(lines, keep=("line_no",)).collect()}
    want = {i + 1: c[1] for i, c in enumerate(CASES) if c[1] is not None}
    assert got == want


def test_lenient_rule(lines):
    got = {r["line_no"]: (r["src"], r["dst"]) for r in parse_edges(lines, lenient=True, keep=("line_no",)).collect()}
    want = {i + 1: c[2] for i, c in enumerate(CASES) if isinstance(c[2], tuple)}
    assert got == want


def test_quarantine_lenient_status(lines):
    got = {r["line_no"]: r["lenient"] for r in bad_lines(lines).collect()}
    status = {None: "bad", "skip": "skipped"}
    want = {i + 1: status.get(c[2], "good") if not isinstance(c[2], tuple) else "good"
            for i, c in enumerate(CASES) if c[1] is None}
    assert got == want


def test_strict_check_fails_on_bad_line(lines):
    with pytest.raises(PySparkException, match="bad edge line"):
        parse_edges(lines, on_bad="error").count()


def test_strict_check_passes_clean_lines(spark):
    clean = spark.createDataFrame([(1, "1 2"), (2, "2 3")], "line_no BIGINT, value STRING")
    assert rows(parse_edges(clean, on_bad="error")) == [(1, 2), (2, 3)]


def test_folder_read(spark, tmp_path):
    folder = tmp_path / "edges"
    folder.mkdir()
    (folder / "a.txt").write_text("1 2\n2 3\n")
    (folder / "b.txt").write_text("3 1\n# comment\n")
    assert rows(read_edge_list(spark, str(folder))) == [(1, 2), (2, 3), (3, 1)]
    assert rows(triangles(read_edge_list(spark, str(folder), lenient=True))) == [(1, 2, 3)]


def test_reports_of_a_chorded_square(edges_of, spark):
    e = edges_of("1 2;2 3;3 4;4 1;1 3")
    tri = reports.triangle_report(triangles(e))
    assert [r["value"] for r in tri.orderBy("line").collect()] == ["=== Unique Triangles ===", "1,2,3", "1,3,4"]
    quad = reports.quadrilateral_report(quadrilaterals(e))
    assert [tuple(r) for r in quad.orderBy("line").collect()] == [
        (1, "=== Unique Quadrilaterals ==="), (2, "1,2,3,4"), (3, "quadrilateral num: 1")
    ]


def test_report_numbering_is_consecutive_and_sorted(spark):
    # Many rows over several partitions: line numbers must follow the sort order exactly.
    n = 5000
    shapes = spark.range(n).select(
        (F.col("id") * 7919 % n - 2500).alias("v1"), F.lit(0).cast("bigint").alias("v2"), F.lit(1).cast("bigint").alias("v3")
    ).repartition(7)
    report = reports.triangle_report(shapes).orderBy("line").collect()
    assert [r["line"] for r in report] == list(range(1, n + 2))
    assert [int(r["value"].split(",")[0]) for r in report[1:]] == sorted(int(r["value"].split(",")[0]) for r in report[1:])


def test_written_report_is_one_file_and_refuses_existing_folder(spark, edges_of, tmp_path):
    e = edges_of("1 1;1 2;1 2;2 3")
    report = reports.quadrilateral_report(quadrilaterals_multigraph(e))
    path = str(tmp_path / "report")
    reports.write_report(report, path)
    parts = [p for p in (tmp_path / "report").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    assert parts[0].read_text().splitlines() == [
        "=== Unique Quadrilaterals ===", "1,1,1,2", "1,2,2,3", "quadrilateral num: 2"
    ]
    with pytest.raises(PySparkException):
        reports.write_report(report, path)


def test_report_lines_are_sorted_by_several_tasks(spark, monkeypatch, tmp_path):
    stored, frame = [], type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self: stored.append(checkpoint(self)) or stored[-1])
    report = spark.range(1, 1001).select(F.col("id").alias("line"), F.col("id").cast("string").alias("value")).orderBy(F.rand(3))
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        reports.write_report(report, str(tmp_path / "report"))
    finally:
        spark.conf.set(merged, before)
    (file,) = (tmp_path / "report").glob("*.txt")
    assert file.read_text() == "".join(f"{i}\n" for i in range(1, 1001))
    assert len(stored) == 1 and stored[0].rdd.getNumPartitions() > 1


def test_fresh_paths_differ(spark):
    assert fresh_path(spark, "x") != fresh_path(spark, "x")
