"""Joins to one row per key that stay balanced when a few keys own most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups that each hold more than this share of the rows are joined by broadcast.
HOT_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join each row to the one row of `groups` that has its key.

    `size` is the number of rows that have the key. Since sizes add up to
    the row count, fewer than HOT_SHARE groups can exceed its thousandth;
    these are broadcast, so no large group meets in one task. Both inputs are
    read more than once; give stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) * HOT_SHARE > F.lit(total)
    hot = F.broadcast(groups.where(is_hot))
    cold_rows = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(cold_rows.join(groups.where(~is_hot), key))
