"""Text edge lists: reading files and turning lines into edges.

Two line rules are supported.

* Default: `<id><space><id>` optionally followed by a space and anything.
  ASCII digits only, an optional sign, leading zeros allowed; both ids must
  fit a signed 64-bit integer. Any other line is bad.
* Lenient, for hand-edited files: blank or white-space-only lines and lines
  whose first non-space character is `#` are skipped; otherwise any run of
  white space may surround and separate the two ids.

Each rule is a regular expression plus `try_cast`, evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Line rules: the default one-space form and the lenient white-space form.
DEFAULT_PATTERN = r"^([+-]?[0-9]+) ([+-]?[0-9]+)( |$)"
LENIENT_PATTERN = r"^\s*([+-]?[0-9]+)\s+([+-]?[0-9]+)(\s|$)"
# Lines the lenient rule skips: empty, only white space, or a `#` comment.
SKIP_PATTERN = r"^\s*(#|$)"

GOOD, SKIPPED, BAD = "good", "skipped", "bad"


def _ids(value: Column, pattern: str) -> tuple[Column, Column]:
    src = F.regexp_extract(value, pattern, 1).try_cast("bigint")
    dst = F.regexp_extract(value, pattern, 2).try_cast("bigint")
    return src, dst


def line_status(value: Column, lenient: bool = False) -> Column:
    """'good', 'skipped' or 'bad' for one line under the chosen rule."""
    pattern = LENIENT_PATTERN if lenient else DEFAULT_PATTERN
    src, dst = _ids(value, pattern)
    good = value.rlike(pattern) & src.isNotNull() & dst.isNotNull()
    status = F.when(good, F.lit(GOOD))
    if lenient:
        status = F.when(value.rlike(SKIP_PATTERN), F.lit(SKIPPED)).when(good, F.lit(GOOD))
    return status.otherwise(F.lit(BAD))


def classify_lines(lines: DataFrame, col: str = "value", lenient: bool = False) -> DataFrame:
    """The input plus `status`, `src` and `dst` (null unless the line is good)."""
    pattern = LENIENT_PATTERN if lenient else DEFAULT_PATTERN
    value = F.col(col)
    src, dst = _ids(value, pattern)
    status = line_status(value, lenient)
    good = status == F.lit(GOOD)
    return lines.select(
        "*",
        status.alias("status"),
        F.when(good, src).alias("src"),
        F.when(good, dst).alias("dst"),
    )


def parse_edges(lines: DataFrame, col: str = "value", lenient: bool = False, on_bad: str = "drop",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Edges (src, dst) from a column of text lines, one row per good line.

    `on_bad="drop"` leaves bad lines out; `on_bad="error"` fails the job on
    the first bad line a task meets, naming it (and its `line_no` when the
    input has one). The check sits in a filter, where Catalyst cannot prune
    it. Skipped lines (lenient rule) never raise. `keep` lists input
    columns to carry along, such as `line_no`.
    """
    if on_bad not in ("drop", "error"):
        raise ValueError("on_bad must be 'drop' or 'error'")
    classified = classify_lines(lines, col, lenient)
    keep_line = F.col("status") == F.lit(GOOD)
    if on_bad == "error":
        where = F.lit("")
        if "line_no" in lines.columns:
            where = F.concat(F.lit(" at line_no "), F.col("line_no").cast("string"))
        message = F.concat(F.lit("bad edge line"), where, F.lit(": "), F.col(col))
        # One expression, so the optimizer cannot evaluate the keep test alone and skip the raise.
        keep_line = F.when(F.col("status") == F.lit(BAD), F.raise_error(message)).otherwise(keep_line)
    return classified.where(keep_line).select(*keep, "src", "dst")


def bad_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines the default rule rejects, with how the lenient rule treats them."""
    value = F.col(col)
    return lines.where(line_status(value, lenient=False) == F.lit(BAD)).select(
        "*", line_status(value, lenient=True).alias("lenient")
    )


def read_edge_list(spark: SparkSession, path: str, lenient: bool = False, on_bad: str = "drop") -> DataFrame:
    """Read a text file, folder or glob on any Hadoop file system as edges."""
    return parse_edges(spark.read.text(path), "value", lenient, on_bad)
