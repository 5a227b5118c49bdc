"""Column expressions shared by the graph operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Vertex ids are never used in arithmetic:
ANSI mode would raise on overflow and ids may span the full 64-bit range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_list(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def sorted_ids(cols: Sequence[str], names: Sequence[str]) -> list[Column]:
    """Sort the ids of one row ascending and return them under `names`."""
    ordered = F.array_sort(F.array(*col_list(cols)))
    return [ordered[i].alias(n) for i, n in enumerate(names)]


def format_ids(cols: Sequence[str]) -> Column:
    """Render ids as decimal text joined by commas, without spaces."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def ranks_below(deg_a: Column, id_a: Column, deg_b: Column, id_b: Column) -> Column:
    """True when vertex a comes before vertex b in (degree, id) order."""
    return (deg_a < deg_b) | ((deg_a == deg_b) & (id_a < id_b))


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def normalised_op(op: Column) -> Column:
    """Operation word trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(op))


def choose2(n: Column) -> Column:
    """n * (n - 1) / 2 as BIGINT, exact wherever it fits, for n of 0 or more."""
    n = n.cast("bigint")
    even = n % 2 == 0
    return F.when(even, F.shiftright(n, 1) * (n - 1)).otherwise(n * F.shiftright(n - 1, 1))
