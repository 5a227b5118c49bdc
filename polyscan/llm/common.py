"""What the corpus operators share: stored intermediate tables, skew-proof joins, text batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.sources.tables import fresh_path

# Groups that each hold more than this share of the rows are joined by broadcast.
HOT_SHARE = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the cluster's shared folder and read it back.

    This cuts the lineage: later stages, and tasks repeated after a lost
    executor, read the files instead of computing `df` again.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join each row to the one row of `groups` that has its key.

    `size` is the number of rows that have the key. Since sizes add up to
    the row count, fewer than HOT_SHARE groups can exceed its thousandth;
    these are broadcast, so no large group meets in one task.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) * HOT_SHARE > F.lit(total)
    hot = F.broadcast(groups.where(is_hot))
    cold_rows = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(cold_rows.join(groups.where(~is_hot), key))


def chosen_texts(docs: DataFrame, labels: DataFrame, column: str, most: int, most_chars: int = 200_000) -> list:
    """Texts of at most `most` labelled documents, chosen by a hash of doc_id: rows of doc_id, text and `column`.

    Only ids are sorted, and then broadcast; texts over `most_chars` aren't
    fetched, which bounds what reaches the driver.
    """
    ids = labels.select("doc_id", column).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    fit = docs.select("doc_id", "text").where(F.length("text").between(1, most_chars))
    return fit.join(F.broadcast(ids), "doc_id").collect()


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `limit` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(np.diff(offsets_of(data)))
        first = 0
        while first < batch.num_rows:
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def offsets_of(column: pa.Array) -> np.ndarray:
    """Byte offsets of a string or binary column's values in its data buffer."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.dtype(np.int64 if wide else np.int32)
    got = np.frombuffer(column.buffers()[1], kind, len(column) + 1, column.offset * kind.itemsize)
    return got.astype(np.int64)


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column without nulls, and the offsets of its values in them."""
    offsets = offsets_of(column)
    data = column.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
