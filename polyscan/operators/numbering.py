"""Consecutive numbers for rows in a given order.

They are assigned without funnelling rows through one task: the rows
are range-partitioned and sorted, tagged with their partition and
position, frozen with `checkpoint()` so retries see the same tags, and
offset by the row counts of the partitions before them (a table with one
row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polyscan.sources.tables import ensure_checkpoint_dir

_POSITION_BITS = 33


def number_rows(df: DataFrame, order: Sequence[str], first: int = 1) -> DataFrame:
    """`df` plus `line`: consecutive numbers from `first` in `order`."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_rid", _POSITION_BITS)
    counts = tagged.groupBy(part.alias("_p")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    position = F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    numbered = tagged.withColumn("_p", part).join(F.broadcast(offsets.select("_p", "_off")), "_p")
    return numbered.withColumn("line", (F.col("_off") + position + F.lit(first)).cast("bigint")).drop(
        "_p", "_off", "_rid"
    )
