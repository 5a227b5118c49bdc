"""Numbered, sorted text reports of shapes, written as one text file.

A report is a DataFrame (line, value): a header on line 1, one shape per
line sorted by its ids, and for quadrilaterals a trailing count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.functions.columns import format_ids
from polyscan.operators.numbering import number_rows
from polyscan.sources.tables import ensure_checkpoint_dir

TRIANGLE_HEADER = "=== Unique Triangles ==="
QUADRILATERAL_HEADER = "=== Unique Quadrilaterals ==="
QUADRILATERAL_TRAILER = "quadrilateral num: "

# Lines in one part of a report that several tasks write.
PART_LINES = 1_000_000


def shape_report(shapes: DataFrame, cols: Sequence[str], header: str, count_prefix: str | None = None) -> DataFrame:
    """(line, value): header, the shapes sorted and comma-joined, optional count line."""
    spark = shapes.sparkSession
    body = number_rows(shapes.select(*cols, format_ids(cols).alias("value")), cols, first=2).select("line", "value")
    head = spark.range(1).select(F.lit(1).cast("bigint").alias("line"), F.lit(header).alias("value"))
    report = head.unionByName(body)
    if count_prefix is not None:
        tail = body.agg(F.count("*").alias("_n")).select(
            (F.col("_n") + 2).cast("bigint").alias("line"),
            F.concat(F.lit(count_prefix), F.col("_n").cast("string")).alias("value"),
        )
        report = report.unionByName(tail)
    return report


def triangle_report(triangle_rows: DataFrame) -> DataFrame:
    return shape_report(triangle_rows, ("v1", "v2", "v3"), TRIANGLE_HEADER)


def quadrilateral_report(quad_rows: DataFrame) -> DataFrame:
    return shape_report(quad_rows, ("v1", "v2", "v3", "v4"), QUADRILATERAL_HEADER, QUADRILATERAL_TRAILER)


def write_report(report: DataFrame, path: str) -> None:
    """Write the report lines in order as one text file in a new folder.

    Fails if the folder exists. Many tasks sort the lines and store them in
    sorted runs; the one task that writes the file only copies these one after
    the other, so its memory doesn't grow with the report.
    """
    ensure_checkpoint_dir(report.sparkSession)
    report.orderBy("line").select("value").checkpoint().coalesce(1).write.mode("errorifexists").text(path)


def with_parts(report: DataFrame, part_lines: int = PART_LINES) -> DataFrame:
    """`report` (line, value) plus `part`: 0 for the first `part_lines` lines, 1 for the next, and so on."""
    return report.withColumn("part", F.floor((F.col("line") - 1) / part_lines).cast("int"))


def write_parts(report: DataFrame, path: str) -> None:
    """Write report lines (line, value, part) as text into a new folder, with a folder and one file for each part.

    Parts are shared among tasks; their files hold the lines in order. Fails
    if the folder exists.
    """
    sorted_parts = report.repartition("part").sortWithinPartitions("part", "line")
    sorted_parts.select("value", "part").write.partitionBy("part").mode("errorifexists").text(path)
