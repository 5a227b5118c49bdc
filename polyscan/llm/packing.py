"""Packing documents into training sequences with a bounded number of open windows."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.llm.common import stored, text_batches
from polyscan.llm.tokens import ids_of

# Partitions whose leftovers meet in one task.
MERGED = 512
PIECE_COLUMNS = "doc_id BIGINT, start BIGINT, doc_tokens BIGINT, ids BINARY, sequence_id BIGINT, offset BIGINT, part INT"

Piece = tuple  # doc_id, start, doc_tokens, ids as little-endian 32-bit integers


def cut(piece: Piece, n: int) -> tuple[Piece, Piece]:
    """The first n ids of a piece, and the rest."""
    doc, start, total, ids = piece
    return (doc, start, total, ids[: 4 * n]), (doc, start + n, total, ids[4 * n :])


class Packer:
    """Fills windows of `size` ids, of which at most `most` are open.

    A piece goes to the window that it leaves with the least room. If none
    has room for it and no more may be opened, the fullest is filled up with
    the piece's first ids and leaves; the rest of the piece goes on.
    """

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.open: list[tuple[int, int]] = []  # room left and number of each open window, in order
        self.windows: dict[int, list[Piece]] = {}
        self.count = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the windows that became full."""
        while (n := len(piece[3]) // 4) >= self.size:
            head, piece = cut(piece, self.size)
            yield [head]
        while n:
            at = bisect_left(self.open, (n, -1))
            if at < len(self.open):
                room, window = self.open.pop(at)
            elif len(self.open) < self.most:
                room, window = self.size, self.count
                self.windows[window] = []
                self.count += 1
            else:
                room, window = self.open.pop(0)
            head, piece = cut(piece, min(n, room))
            self.windows[window].append(head)
            room -= len(head[3]) // 4
            n = len(piece[3]) // 4
            if room:
                insort(self.open, (room, window))
            else:
                yield self.windows.pop(window)

    def leftovers(self) -> Iterator[Piece]:
        """Pieces of the windows still open, the fullest first."""
        for _, window in self.open:
            yield from self.windows.pop(window)
        self.open = []


def fill(pieces: Iterator[Piece], size: int) -> Iterator[list[Piece]]:
    """Pieces one after another in windows of `size` ids; the last may be shorter."""
    packer = Packer(size, 1)
    for piece in pieces:
        yield from packer.add(piece)
    if rest := list(packer.leftovers()):
        yield rest


def _rows(sequences: list[tuple[int | None, list[Piece]]], part: int) -> pa.RecordBatch:
    """Rows of placed pieces; those of a sequence without number are leftovers."""
    out: list[tuple] = []
    for number, pieces in sequences:
        at = 0
        for doc, start, total, ids in pieces:
            out.append((doc, start, total, ids, number, at, part))
            at += len(ids) // 4
    kinds = pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32()
    names = [x.split()[0] for x in PIECE_COLUMNS.split(", ")]
    columns = zip(*out, strict=True) if out else [()] * len(kinds)
    return pa.record_batch([pa.array(v, k) for v, k in zip(columns, kinds, strict=True)], names)


def _pack(path: str, end_id: int, size: int, most: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        packer = Packer(size, most)
        for batch in text_batches(batches):
            full = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), ids_of(path, batch["text"], end_id), strict=True):
                for pieces in packer.add((doc, 0, len(ids), ids.tobytes())):
                    full.append(((2 * part) << 32 | number, pieces))
                    number += 1
            yield _rows(full, part)
        last = list(fill(packer.leftovers(), size))
        numbered = []
        for pieces in last:
            whole = sum(len(p[3]) for p in pieces) == 4 * size
            numbered.append(((2 * part) << 32 | number if whole else None, pieces))
            number += whole
        yield _rows(numbered, part)

    return run


def _merge(size: int) -> Callable:
    """Group function: full sequences of leftovers, and shorter ones of 2^k ids for the rest."""

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["part"], r["offset"]))
        group, number, out = rows[0]["part"] // MERGED, 0, []
        for pieces in fill(((r["doc_id"], r["start"], r["doc_tokens"], r["ids"]) for r in rows), size):
            left = sum(len(p[3]) for p in pieces) // 4
            while left:
                length = size if left == size else 1 << left.bit_length() - 1
                sequence, room = [], length
                while room:
                    head, rest = cut(pieces[0], min(room, len(pieces[0][3]) // 4))
                    sequence.append(head)
                    room -= len(head[3]) // 4
                    pieces = ([rest] if rest[3] else []) + pieces[1:]
                out.append(((2 * group + 1) << 32 | number, sequence))
                number, left = number + 1, left - length
        return pa.Table.from_batches([_rows(out, group)])

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 4096, open_windows: int = 64) -> DataFrame:
    """Pack the token ids of `docs` (doc_id, text) into sequences of `size` ids.

    Each document's ids are followed by `end_id`; an empty or null text has
    that id alone. Long documents are cut, and so is one that fits no open
    window. All sequences are full except the last few, whose lengths are
    powers of two. Returns one row per piece: doc_id, start (ids of its
    document before it), doc_tokens, ids (little-endian, 32 bits),
    sequence_id and offset. Rows that repeat a doc_id are packed as they
    come; no rows give no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = stored(texts.mapInArrow(_pack(tokenizer_path, end_id, size, open_windows), PIECE_COLUMNS), "packed")
    # Less than one window of each partition is left over.
    left = placed.where(F.col("sequence_id").isNull())
    merged = left.groupBy((F.col("part") / MERGED).cast("int")).applyInArrow(_merge(size), PIECE_COLUMNS)
    return placed.where(F.col("sequence_id").isNotNull()).unionByName(merged).drop("part")
