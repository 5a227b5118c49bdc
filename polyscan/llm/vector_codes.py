"""Short codes for vectors: each part of a vector becomes the number of the codebook entry nearest to it.

The codebooks are learnt by Lloyd's method. Parts live with the owner of
their entry. In each round, owners sum up the parts they hold, and only parts
that are now nearer to another entry move.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.llm.common import stored

SCALE = 4096
LARGEST = 1 << 25  # of a component, after scaling
EXACT = 1 << 20  # doubles hold all sums of squares of parts with components up to this
OWNER_PARTS = 1 << 16  # parts of one entry that one owner holds, on average
LEAST_SALTS = 16
MEMBERS = "position INT, entry INT, salt INT, born INT, n BIGINT, part ARRAY<BIGINT>"
TOTALS = "position INT, entry INT, place INT, total BIGINT, n BIGINT"


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each part from each entry, exact for integers up to LARGEST."""
    if max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) > EXACT:
        return np.stack([((parts - e) ** 2).sum(axis=1) for e in entries], axis=1)
    p, e = parts.astype(np.float64), entries.astype(np.float64)
    return ((p**2).sum(axis=1)[:, None] - 2 * (p @ e.T) + (e**2).sum(axis=1)).astype(np.int64)


def integers(column: pa.Array, size: int) -> np.ndarray:
    """Scaled components of vectors that all have `size` of them, a row per vector."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.clip(np.floor(x * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _member_batch(position, entry, salt, born, n, parts: np.ndarray) -> pa.RecordBatch:
    count, size = parts.shape
    lists = pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * size), pa.array(parts.ravel()))
    columns = [np.broadcast_to(np.asarray(x, t), count) for x, t in ((position, "i4"), (entry, "i4"), (salt, "i4"), (born, "i4"), (n, "i8"))]
    return pa.record_batch([*map(pa.array, columns), lists], [x.split()[0] for x in MEMBERS.split(", ")])


def _settle(codebooks: np.ndarray, salts: int, size: int):
    """Task function: the parts of new vectors, each with the entry nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = 0
        for batch in batches:
            vectors = integers(batch["vector"], size)
            salt = (dealt + np.arange(len(vectors))) % salts
            dealt += len(vectors)
            for position, (parts, book) in enumerate(zip(np.split(vectors, len(codebooks), axis=1), codebooks, strict=True)):
                yield _member_batch(position, distances(parts, book).argmin(axis=1), salt, 0, 1, parts)

    return run


def _migrate(history: list[np.ndarray]):
    """Task function: parts that leave their entry in the latest round, and the sum of those that stay.

    A part left its place earlier if any codebook since its arrival has put
    it elsewhere; its newer place then deals with it.
    """
    now = len(history) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(history[0].shape, np.int64)
        counts = np.zeros(history[0].shape[:2], np.int64)
        for batch in batches:
            parts = batch["part"].flatten().to_numpy().reshape(batch.num_rows, -1)
            position, entry, salt, born = (batch[x].to_numpy() for x in ("position", "entry", "salt", "born"))
            for p in np.unique(position):
                here = np.flatnonzero(position == p)
                for round_ in range(born[here].min(initial=now) + 1, now):
                    moved = distances(parts[here], history[round_][p]).argmin(axis=1) != entry[here]
                    here = here[~moved | (born[here] >= round_)]
                nearest = distances(parts[here], history[now][p]).argmin(axis=1)
                stays = nearest == entry[here]
                np.add.at(sums[p], nearest[stays], parts[here[stays]])
                counts[p] += np.bincount(nearest[stays], minlength=counts.shape[1])
                gone = here[~stays]
                if len(gone):
                    yield _member_batch(p, nearest[~stays], salt[gone], now, 1, parts[gone])
        position, entry = np.nonzero(counts)
        if len(position):
            yield _member_batch(position, entry, -1, now, counts[position, entry], sums[position, entry])

    return run


def _add_up(shape: tuple[int, int, int]):
    """Task function: sums of the parts at each place of each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            at = batch["position"].to_numpy(), batch["entry"].to_numpy()
            np.add.at(sums, at, batch["part"].flatten().to_numpy().reshape(batch.num_rows, -1))
            np.add.at(counts, at, batch["n"].to_numpy())
        position, entry = np.nonzero(counts)
        place = np.tile(np.arange(shape[2], dtype=np.int32), len(position))
        position, entry = (np.repeat(x, shape[2]).astype(np.int32) for x in (position, entry))
        columns = position, entry, place, sums[position, entry, place], counts[position, entry]
        yield pa.record_batch([*map(pa.array, columns)], [x.split()[0] for x in TOTALS.split(", ")])

    return run


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Rows of `vectors` (vector, ...) whose vector isn't null and holds finite numbers only."""
    return vectors.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def first_codebooks(vectors: DataFrame, size: int, parts: int, entries: int) -> np.ndarray:
    """Codebooks (part, entry, place) of the vectors with the smallest vec_ids; of rows with one vec_id, the least vector."""
    ids = [r.vec_id for r in vectors.where("vec_id IS NOT NULL").select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    rows = vectors.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    start = integers(pa.array([r.vector for r in rows], pa.list_(pa.float64())), size)
    return start.reshape(len(rows), parts, size // parts).swapaxes(0, 1)


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks for the equal, consecutive parts of `vectors` (vec_id, vector): integers by part, entry and place.

    Components count as floor(4096 x), and no further than 8,192 from 0. Each
    round gives every part to its nearest entry, the first of several, and
    then moves entries to the rounded down mean of their parts; entries
    without parts stay. Rows without vec_id take part but start no entry.
    There are fewer entries if there are fewer vectors, and none without any.
    Vectors that are null, hold a null or a number that isn't finite, or are
    shorter than the longest are left out. The longest's length must be a
    multiple of `parts`.

    Parts are dealt by position, entry and a salt that splits entries of any
    size among many owners. They are written where they arrive; a round reads
    them there and writes only those that move on.
    """
    found = finite_vectors(vectors)
    size = found.agg(F.max(F.size("vector"))).first()[0] or 0
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    if not size:
        return np.zeros((parts, 0, 0), np.int64)
    found = found.where(F.size("vector") == size)
    count = found.count()
    history = [first_codebooks(found, size, parts, entries)]
    salts = max(LEAST_SALTS, -(-count // OWNER_PARTS))
    arrivals = []
    for now in range(rounds):
        if now:
            residents = reduce(DataFrame.unionByName, arrivals).where("salt >= 0")
            placed = residents.mapInArrow(_migrate(history), MEMBERS)
        else:
            placed = found.select("vector").mapInArrow(_settle(history[0], salts, size), MEMBERS)
        arrivals.append(stored(placed.repartition("position", "entry", "salt"), "resident-parts"))
        totals = arrivals[-1].mapInArrow(_add_up(history[0].shape), TOTALS)
        book = history[-1].copy()
        for r in totals.groupBy("position", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            book[r.position, r.entry, r.place] = r.total // r.n
        history.append(book)
    return history[-1]


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Replace `vector` in `vectors` by its `code` and the code's `error`; other columns stay.

    `code` has the number of the nearest entry for each part, two hexadecimal
    digits each; `error` is the sum of the squared distances. Rows that
    `learn_codebooks` leaves out are left out here too.
    """
    size = codebooks.shape[0] * codebooks.shape[2]
    found = finite_vectors(vectors).where((F.size("vector") == size) & F.lit(size > 0))
    others = [c for c in vectors.columns if c not in ("vector", "code", "error")]
    digits = np.array([f"{i:02x}" for i in range(codebooks.shape[1])], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, error = np.full(batch.num_rows, "", object), np.zeros(batch.num_rows, np.int64)
            for parts, book in zip(np.split(integers(batch["vector"], size), len(codebooks), axis=1), codebooks, strict=True):
                far = distances(parts, book)
                code = code + digits[far.argmin(axis=1)]
                error += far.min(axis=1)
            yield pa.record_batch([*(batch[c] for c in others), pa.array(code, pa.string()), pa.array(error)], [*others, "code", "error"])

    kinds = vectors.select(others).schema.add("code", "string").add("error", "long")
    return found.select(*others, "vector").mapInArrow(run, kinds)
