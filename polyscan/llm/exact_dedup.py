"""Exact deduplication through an index of live digests."""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.llm.common import join_groups, stored

SLOTS = 4
MOST_KICKS = 200


class DigestIndex:
    """A cuckoo filter whose buckets also hold the digests that made the fingerprints.

    A lookup compares 16-bit fingerprints in two buckets; a hit counts only
    if the digest stored in that slot is the same. Digests can be removed.
    When an insertion finds no room, the index doubles and is filled anew
    from the stored digests.
    """

    def __init__(self, buckets: int = 1024):
        self._reset(buckets)
        self._random = random.Random(0)

    def _reset(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.marks = [0] * (buckets * SLOTS)
        self.entries: list[tuple | None] = [None] * (buckets * SLOTS)
        self.size = 0

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        word = int.from_bytes(digest[:8], "little")
        mark = (word >> 48) or 1
        first = word & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _find(self, digest: bytes) -> int:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.marks[slot] == mark and self.entries[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes):
        """The value stored for a digest, or None."""
        slot = self._find(digest)
        return None if slot < 0 else self.entries[slot][1]

    def remove(self, digest: bytes) -> None:
        slot = self._find(digest)
        if slot >= 0:
            self.marks[slot], self.entries[slot] = 0, None
            self.size -= 1

    def insert(self, digest: bytes, value) -> None:
        """Add a digest that the index doesn't hold."""
        waiting = [(digest, value)]
        while waiting:
            left = self._place(waiting.pop())
            if left is not None:
                waiting += [left, *self.items()]
                self._reset(2 * (self.mask + 1))

    def _place(self, entry: tuple) -> tuple | None:
        """Store an entry, moving others if need be; returns the one left without a place."""
        mark, first, second = self._places(entry[0])
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.marks[slot]:
                    self.marks[slot], self.entries[slot] = mark, entry
                    self.size += 1
                    return None
        bucket = self._random.choice((first, second))
        for _ in range(MOST_KICKS):
            slot = bucket * SLOTS + self._random.randrange(SLOTS)
            mark, self.marks[slot] = self.marks[slot], mark
            entry, self.entries[slot] = self.entries[slot], entry
            bucket = self._other(bucket, mark)
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.marks[slot]:
                    self.marks[slot], self.entries[slot] = mark, entry
                    self.size += 1
                    return None
        return entry

    def items(self) -> list[tuple]:
        return [x for x in self.entries if x is not None]


def live_digests(most: int):
    """Task function: the live document and the number of copies of each digest in a partition.

    A later document with a known digest takes the place of the live one.
    After `most` digests the task emits what it has and goes on with an
    empty index; the counts are summed afterwards.
    """

    def rows(index: DigestIndex) -> pa.RecordBatch:
        items = index.items()
        return pa.record_batch(
            {
                "digest": pa.array([d for d, _ in items], pa.binary()),
                "keep_id": pa.array([v[0] for _, v in items], pa.int64()),
                "copies": pa.array([v[1] for _, v in items], pa.int64()),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex()
        for batch in batches:
            for doc, digest in zip(batch["doc_id"].to_pylist(), batch["digest"].to_pylist(), strict=True):
                live = index.get(digest)
                if live is None:
                    index.insert(digest, (doc, 1))
                else:
                    newest = max((x for x in (live[0], doc) if x is not None), default=None)
                    index.remove(digest)
                    index.insert(digest, (newest, live[1] + 1))
                if index.size >= most:
                    yield rows(index)
                    index = DigestIndex()
        yield rows(index)

    return run


def exact_copies(docs: DataFrame, most_live: int = 500_000) -> DataFrame:
    """For each row of `docs` (doc_id, text): which document of its equal texts stays.

    Texts are equal if they are identical; null counts as empty. Of equal
    texts the largest doc_id stays. Returns doc_id, keep_id, group_size,
    kept and text_sha256. Rows that repeat a doc_id and its text are counted
    and kept together. A null doc_id stays only if no equal text has an id.
    No rows give no rows; other columns are ignored.

    Each partition keeps an index of its live digests, at most `most_live`
    at a time; only one row per digest leaves it, so copies are gone before
    the shuffle.
    """
    digests = stored(
        docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")), "digests"
    )
    live = digests.mapInArrow(live_digests(most_live), "digest BINARY, keep_id BIGINT, copies BIGINT")
    groups = stored(
        live.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size")), "digest-groups"
    )
    return join_groups(digests, groups, "digest", "group_size").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
