"""Column-level helpers (pure Spark expressions)."""

from polyscan.functions.columns import (
    choose2,
    format_ids,
    normalised_op,
    ranks_below,
    sorted_ids,
    utc_day,
)

__all__ = ["choose2", "format_ids", "normalised_op", "ranks_below", "sorted_ids", "utc_day"]
