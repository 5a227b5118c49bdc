"""Token ids in Simple-8b files: 64-bit words that each hold as many ids as fit."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polyscan.llm.common import stored, text_batches
from polyscan.llm.tokens import ids_of

# Selector s stands in the top 4 bits of a word: COUNTS[s] values of WIDTHS[s] bits follow.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
# This selector says that the next word is one value of up to 64 bits.
ESCAPE = 15
BLOCK = 1 << 15


def pack_block(values: np.ndarray) -> np.ndarray:
    """Simple-8b words of up to BLOCK unsigned integers."""
    n = len(values)
    values = values.astype(np.uint64)
    room = np.concatenate([values, np.zeros(60, np.uint64)])
    # Rounding may count a bit too many near 2^60; the value is then written as it is.
    bits = np.frexp(room.astype(float))[1].astype(np.int8)
    choice = np.full(n, ESCAPE, np.int8)
    for s, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist(), strict=True)):
        # Where do `count` values in a row fit? The zeros at the end always do; the reader cuts them off.
        wide, reach = bits > width, 1
        while reach < count:
            step = min(reach, count - reach)
            wide = wide[:-step] | wide[step:]
            reach += step
        np.minimum(choice, wide[:n].view(np.int8) << 4 | s, out=choice)
    steps = np.where(choice == ESCAPE, 1, COUNTS[np.minimum(choice, len(COUNTS) - 1)]).tolist()
    at, starts = 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = choice[starts]
    places = np.arange(len(starts)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    words[places] = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        here = chosen == s
        if s == ESCAPE:
            words[places[here] + 1] = values[starts[here]]
            continue
        shifts = np.arange(COUNTS[s], dtype=np.uint64) * np.uint64(WIDTHS[s])
        parts = room[starts[here][:, None] + np.arange(COUNTS[s])] << shifts
        words[places[here]] |= np.bitwise_or.reduce(parts, axis=1)
    return words


def unpack_block(words: np.ndarray, n: int) -> np.ndarray:
    """The first `n` values of a block's words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    if (selectors == ESCAPE).any():
        # A literal may look like any selector, so literals are found from the front.
        literal = np.zeros(len(words), bool)
        for i in np.flatnonzero(selectors == ESCAPE):
            if not literal[i]:
                literal[i + 1] = True
        heads = np.flatnonzero(~literal)
    else:
        heads = np.arange(len(words))
    chosen = selectors[heads]
    sizes = np.where(chosen == ESCAPE, 1, COUNTS[np.minimum(chosen, len(COUNTS) - 1)])
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint64)
    for s in np.unique(chosen):
        here = chosen == s
        if s == ESCAPE:
            out[starts[here]] = words[heads[here] + 1]
            continue
        steps = np.arange(COUNTS[s])
        mask = (np.uint64(1) << np.uint64(WIDTHS[s])) - np.uint64(1)
        out[starts[here][:, None] + steps] = words[heads[here]][:, None] >> (steps * WIDTHS[s]).astype(np.uint64) & mask
    return out[:n]


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Words of all blocks, and for each block the number of words before it (unsigned 64-bit, little-endian)."""
    blocks = [pack_block(values[i : i + BLOCK]) for i in range(0, len(values), BLOCK)]
    before = np.cumsum([0, *map(len, blocks)])[:-1]
    return np.concatenate(blocks or [np.zeros(0, np.uint64)]).astype("<u8").tobytes(), before.astype("<u8").tobytes()


def unpack(words: bytes, blocks: bytes, n: int) -> np.ndarray:
    words, before = np.frombuffer(words, "<u8"), np.frombuffer(blocks, "<u8").astype(np.int64)
    ends = np.append(before[1:], len(words))
    out = [unpack_block(words[a:b], min(BLOCK, n - i * BLOCK)) for i, (a, b) in enumerate(zip(before, ends, strict=True))]
    return np.concatenate(out or [np.zeros(0, np.uint64)])


FILE_COLUMNS = (
    "shard INT, first_id BIGINT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, doc_tokens ARRAY<BIGINT>, blocks BINARY, words BINARY"
)


def _write_rows(path: str, end_id: int, most: int) -> Callable:
    """Task function: rows of the file format for documents that arrive in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        held: list[tuple] = []

        def row() -> pa.RecordBatch:
            nonlocal first, held
            ids = np.concatenate([x[1] for x in held])
            words, blocks = pack(ids)
            sizes = [len(x[1]) for x in held]
            got = [shard], [first], [len(ids)], [[x[0] for x in held]], [sizes], [blocks], [words]
            first, held = first + len(ids), []
            kinds = pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()
            names = "shard", "first_id", "n_ids", "doc_ids", "doc_tokens", "blocks", "words"
            return pa.record_batch([pa.array(v, k) for v, k in zip(got, kinds, strict=True)], names)

        waiting = 0
        for batch in text_batches(batches):
            for doc, ids in zip(batch["doc_id"].to_pylist(), ids_of(path, batch["text"], end_id), strict=True):
                held.append((doc, ids))
                waiting += len(ids)
                if waiting >= most:
                    yield row()
                    waiting = 0
        if held:
            yield row()

    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, row_ids: int = 1 << 18) -> DataFrame:
    """Write the ids of `docs` (doc_id, text) in ascending doc_id order; returns the files as a table.

    Each Parquet file is one shard of the order. A row holds whole documents
    with `row_ids` ids or more together: their Simple-8b `words`, the number
    of words before each block of 32,768 ids (`blocks`), the documents and
    their token counts, and the number of ids before it in its shard. Every
    document ends with `end_id`, so an empty or null text has one id. Rows
    with equal doc_ids stand side by side; null doc_ids come first.
    """
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    return stored(ordered.mapInArrow(_write_rows(tokenizer_path, end_id, row_ids), FILE_COLUMNS), "token-files")


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["words"], row["blocks"], row["n_ids"]).astype("<u4")
            sizes = np.array(row["doc_tokens"], np.int64)
            ends = np.cumsum(sizes)
            parts = [ids[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["start"] + ends - sizes, pa.int64()),
                    "n_tokens": pa.array(sizes, pa.int64()),
                    "ids": pa.array(parts, pa.binary()),
                }
            )


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of token files: doc_id, ids before it in all files, token count and ids (little-endian, 32 bits)."""
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    # One row per file: few enough for one task and for a broadcast.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    rows = files.join(F.broadcast(shards), "shard").withColumn("start", F.col("before") + F.col("first_id"))
    return rows.mapInArrow(_read_rows, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY")
