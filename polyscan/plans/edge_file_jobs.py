"""Jobs over a text edge file, given as the table `edge_lines` (line_no, value).

They parse every line by the default or lenient rule, set bad lines
aside in a quarantine table, and run the shape searches and the wedge
pipeline on the good ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyscan.operators import cliques, multigraph, wedges as wp
from polyscan.operators.graph import adjacency, simple_edges
from polyscan.operators.quadrilaterals import quadrilaterals
from polyscan.operators.recommend import friend_recommendations as recommend
from polyscan.operators.triangles import triangles
from polyscan.plans import reports
from polyscan.sources.edge_text import BAD, bad_lines, classify_lines, parse_edges
from polyscan.sources.tables import fresh_path, path_exists, table, write_replacing


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "edge_lines").select("line_no", "value")


def _good_edges(spark: SparkSession, folder: str, lenient: bool = False) -> DataFrame:
    return parse_edges(_lines(spark, folder), lenient=lenient, keep=("line_no",))


def _simple(spark: SparkSession, folder: str) -> DataFrame:
    return simple_edges(_good_edges(spark, folder))


def write_quarantine(lines: DataFrame, path: str, lenient: bool = False) -> DataFrame:
    """Write the lines a rule rejects (line_no, value) as a new Parquet table."""
    rejected = classify_lines(lines, lenient=lenient).where(F.col("status") == BAD).select("line_no", "value")
    write_replacing(rejected, path)
    return lines.sparkSession.read.parquet(path)


def parse_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(line_no, src, dst) for every line good by the default rule."""
    return _good_edges(spark, folder)


def parse_edge_lines_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """(line_no, src, dst) for every line good by the lenient rule."""
    return _good_edges(spark, folder, lenient=True)


def edge_file_strict_check(spark: SparkSession, folder: str) -> DataFrame:
    """(src, dst) per line, failing the job on the first bad line met."""
    return parse_edges(_lines(spark, folder), on_bad="error")


def edge_file_quarantine(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Bad lines by the default rule, each with its lenient-rule status, written as a table."""
    rows = bad_lines(_lines(spark, folder)).select("line_no", "value", "lenient")
    target = path or fresh_path(spark, "edge_file_quarantine")
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def edge_file_to_table(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Clean, deduplicated (src, dst, lines) table, with bad lines quarantined.

    `lines` counts the good lines naming each pair in either order.
    """
    target = path or fresh_path(spark, "edge_table")
    lines = _lines(spark, folder)
    write_quarantine(lines, f"{target}.quarantine")
    good = parse_edges(lines)
    s, d = F.col("src"), F.col("dst")
    pairs = good.where(s != d).groupBy(F.least(s, d).alias("src"), F.greatest(s, d).alias("dst")).agg(
        F.count("*").cast("bigint").alias("lines")
    )
    return write_replacing(pairs, target)


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Ascending neighbour list of every vertex of the file's simple graph."""
    return adjacency(_simple(spark, folder))


def wedges(spark: SparkSession, folder: str) -> DataFrame:
    """Every wedge x-center-y (x < y) of the file's simple graph."""
    return wp.wedges(_simple(spark, folder))


def common_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with two or more common neighbours, and those neighbours."""
    return wp.common_neighbors(wp.wedges(_simple(spark, folder)), min_count=2)


def common_neighbors_all(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with any common neighbour, and those neighbours."""
    return wp.common_neighbors(wp.wedges(_simple(spark, folder)), min_count=1)


def closed_wedges(spark: SparkSession, folder: str) -> DataFrame:
    """Wedges whose ends are adjacent: three per triangle."""
    return wp.closed_wedges(_simple(spark, folder))


def wedge_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Two common neighbours c1 < c2 of each pair: two rows per 4-cycle."""
    return wp.wedge_pairs(_simple(spark, folder))


def vertex_sets_of_closed_wedges(spark: SparkSession, folder: str) -> DataFrame:
    """Closed wedges collapsed to sorted distinct vertex sets: the triangles."""
    return wp.vertex_sets(wp.closed_wedges(_simple(spark, folder)), ("x", "y", "center"))


def quadrilaterals_multigraph(spark: SparkSession, folder: str) -> DataFrame:
    """Quadrilateral rows of the uncleaned good lines, repeated vertices included."""
    return multigraph.quadrilaterals_multigraph(_good_edges(spark, folder))


def friend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten non-neighbours per vertex, ranked by common neighbours."""
    return recommend(_simple(spark, folder))


def _new_folder(spark: SparkSession, name: str, path: str | None) -> str:
    """Where a report goes; an existing folder is an error, and is left as it is."""
    if path and path_exists(spark, path):
        raise FileExistsError(f"the output folder {path} exists")
    return path or fresh_path(spark, name)


def _report_job(spark: SparkSession, folder: str, name: str, lenient: bool, build, path: str | None) -> DataFrame:
    target = _new_folder(spark, name, path)
    lines = _lines(spark, folder)
    write_quarantine(lines, f"{target}/quarantine", lenient=lenient)
    report = build(parse_edges(lines, lenient=lenient))
    reports.write_report(report, f"{target}/report")
    return report


def triangle_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Whole triangle job: parse, quarantine bad lines, list triangles, write the sorted report."""
    return _report_job(spark, folder, "triangle_report", False,
                       lambda e: reports.triangle_report(triangles(e)), path)


def triangle_report_partitioned(spark: SparkSession, folder: str, path: str | None = None,
                                part_lines: int = reports.PART_LINES) -> DataFrame:
    """The triangle report in several numbered parts of `part_lines` lines, for results too large for one writer."""
    target = _new_folder(spark, "triangle_report_partitioned", path)
    lines = _lines(spark, folder)
    write_quarantine(lines, f"{target}/quarantine")
    report = reports.with_parts(reports.triangle_report(triangles(parse_edges(lines))), part_lines)
    reports.write_parts(report, f"{target}/report")
    return report


def triangle_report_lenient(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The triangle job with the lenient line rule."""
    return _report_job(spark, folder, "triangle_report_lenient", True,
                       lambda e: reports.triangle_report(triangles(e)), path)


def triangle_report_multigraph(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The triangle job without cleaning: loop rows included."""
    return _report_job(spark, folder, "triangle_report_multigraph", False,
                       lambda e: reports.triangle_report(multigraph.triangles_multigraph(e)), path)


def quadrilateral_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Whole quadrilateral job: parse, quarantine, list sets, count them, write the report."""
    return _report_job(spark, folder, "quadrilateral_report", False,
                       lambda e: reports.quadrilateral_report(quadrilaterals(e)), path)


def quadrilateral_report_multigraph(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The quadrilateral job without cleaning: rows for loops and repeated lines included."""
    return _report_job(spark, folder, "quadrilateral_report_multigraph", False,
                       lambda e: reports.quadrilateral_report(multigraph.quadrilaterals_multigraph(e)), path)


def maximal_cliques(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the file's vertices, of any size, in which all know one another and which nobody else could join."""
    return cliques.maximal_cliques(_good_edges(spark, folder))
