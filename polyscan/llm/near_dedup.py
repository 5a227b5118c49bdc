"""Near-duplicate documents by an LSH forest over MinHash signatures."""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.llm.common import join_groups, stored, text_batches
from polyscan.llm.components import components
from polyscan.llm.shingles import shingle_sets
from polyscan.llm.spans import mix


@dataclass(frozen=True)
class Forest:
    """What counts as near-duplicate, and the shape of the forest.

    Documents are linked if `least` percent of their united shingles of
    `words` words are common. Each of `trees` orders sorts signatures of
    `depth` values; only documents with the same first `root` values can
    become candidates in it. At a similarity of 0.85 a pair shares them in
    61 % of the orders, so all 16 miss it once in four million cases.
    """

    words: int = 5
    least: int = 80
    trees: int = 16
    root: int = 3
    depth: int = 6
    back: int = 32  # rows looked back at in one order; larger groups are then compared on full sets
    tile: int = 1 << 19  # shingles of a large group that one task compares with as many others


FEATURES = "doc_id BIGINT, n_shingles BIGINT, set_key BINARY, signature BINARY"
MEMBERS = "root BIGINT, doc BIGINT, length BIGINT, deep BINARY, sketch BINARY"


def signatures(sets: list[np.ndarray], count: int) -> np.ndarray:
    """MinHash values of sets of hashes, none empty: one row per set."""
    random = np.random.default_rng(7)
    masks = random.integers(0, 1 << 32, count, dtype=np.uint32)
    factors = random.integers(0, 1 << 32, count, dtype=np.uint32) | np.uint32(1)
    out = np.empty((len(sets), count), np.uint32)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    with np.errstate(over="ignore"):
        for i in range(count):
            out[:, i] = np.minimum.reduceat((values ^ masks[i]) * factors[i], starts)
    return out


def _features(forest: Forest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = shingle_sets(batch["text"], forest.words)
            filled = [i for i, x in enumerate(sets) if len(x)]
            found: list[bytes | None] = [None] * len(sets)
            keys: list[bytes | None] = [None] * len(sets)
            if filled:
                for i, row in zip(filled, signatures([sets[i] for i in filled], forest.trees * forest.depth), strict=True):
                    found[i] = row.astype(">u4").tobytes()
                    with np.errstate(over="ignore"):
                        keys[i] = np.array([sets[i].sum(), mix(sets[i] + np.uint64(1)).sum()], "<u8").tobytes()
            sizes = pa.array([len(x) for x in sets], pa.int64())
            columns = [batch["doc_id"], sizes, pa.array(keys, pa.binary()), pa.array(found, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_key", "signature"])

    return run


def _branches(forest: Forest):
    """Task function: a row for each tree of a document: hash of its first values, the deeper ones, and a sketch of all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.frombuffer(b"".join(batch["signature"].to_pylist()), ">u4").reshape(-1, forest.trees, forest.depth)
            root = np.full(rows.shape[:2], np.arange(1, forest.trees + 1), np.uint64)
            for i in range(forest.root):
                root = mix(root ^ mix(rows[:, :, i].astype(np.uint64) + np.uint64(i + 1)))
            n = len(rows) * forest.trees
            deep = np.ascontiguousarray(rows[:, :, forest.root :]).tobytes()
            size = 4 * (forest.depth - forest.root)
            sketch = (rows & 0xFF).astype(np.uint8).reshape(len(rows), -1)
            yield pa.record_batch(
                [
                    pa.array(root.view(np.int64).ravel()),
                    pa.array(np.repeat(batch["doc"].to_numpy(), forest.trees)),
                    pa.array(np.repeat(batch["n_shingles"].to_numpy(), forest.trees)),
                    pa.array([deep[i * size : (i + 1) * size] for i in range(n)], pa.binary()),
                    pa.array([x.tobytes() for x in sketch for _ in range(forest.trees)], pa.binary()),
                ],
                ["root", "doc", "length", "deep", "sketch"],
            )

    return run


def _neighbours(forest: Forest, first: bool):
    """Task function: candidates among rows in signature order.

    A document is compared with those before it that have the same root and
    belong to another cluster. In the first round only the last document of
    each cluster is looked at, and only the likeliest one taken. Sorting puts the longest common prefixes
    side by side, so crowded regions are searched at a greater depth. Later,
    groups of up to `back` rows are compared completely.
    """
    least = max(0.0, forest.least / 100 - 0.2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, last = None, OrderedDict()
        for batch in batches:
            pairs = []
            columns = (batch[x].to_pylist() for x in ("root", "doc", "cluster", "sketch"))
            for here, doc, cluster, sketch in zip(*columns, strict=True):
                if here != root:
                    root, last = here, OrderedDict()
                own = np.frombuffer(sketch, np.uint8)
                others = [x for x in last.values() if x[0] != cluster]
                if others:
                    table = np.frombuffer(b"".join(x[2] for x in others), np.uint8).reshape(len(others), -1)
                    alike = (table == own).mean(axis=1)
                    likely = [alike.argmax()] if first else range(len(others))
                    pairs += [(doc, others[i][1]) for i in likely if alike[i] >= least]
                key = cluster if first else doc
                last.pop(key, None)
                last[key] = cluster, doc, sketch
                if len(last) > forest.back:
                    last.popitem(last=False)
            a, b = zip(*pairs, strict=True) if pairs else ((), ())
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def confirmed(pairs: DataFrame, texts: DataFrame, forest: Forest) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough; `texts` has doc and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text_a"):
            left, right = (shingle_sets(batch[x], forest.words) for x in ("text_a", "text_b"))
            good = []
            for x, y in zip(left, right, strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * common >= forest.least * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    side = lambda name: texts.select(F.col("doc").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a BIGINT, b BIGINT")


def links_across(texts: pa.Table, tile: int, forest: Forest) -> list[tuple[int, int]]:
    """Links between documents of different clusters, enough of them to connect all that are similar.

    `texts` has doc, cluster, side and shingles. If `tile` is 0, all
    documents are compared with each other, else those of one side with those
    of the other.
    """
    sets = [np.frombuffer(x, np.uint64) for x in texts["shingles"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, doc = sizes[order], texts["doc"].to_numpy()[order]
    side = texts["side"].to_numpy()[order]
    cluster = np.unique(texts["cluster"].to_numpy()[order], return_inverse=True)[1]
    names, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    marks = np.zeros(len(names), np.int32)
    links = []
    for i in range(len(sizes) - 1):
        # Later documents are as long or longer, up to the length at which too little can be common.
        stop = int(np.searchsorted(sizes, 100 * sizes[i] // forest.least, "right"))
        others = cluster[i + 1 : stop] != cluster[i]
        if tile:
            others &= side[i + 1 : stop] != side[i]
        if not others.any():
            continue
        own = flat[starts[i] : ends[i]]
        marks[own] = 1
        common = np.add.reduceat(marks[flat[starts[i + 1] : ends[stop - 1]]], starts[i + 1 : stop] - starts[i + 1])
        marks[own] = 0
        alike = 100 * common >= forest.least * (sizes[i] + sizes[i + 1 : stop] - common)
        found = i + 1 + np.flatnonzero(others & alike)
        if len(found):
            joined, one = np.unique(cluster[found], return_index=True)
            links += [(int(doc[i]), int(doc[j])) for j in found[one]]
            cluster[np.isin(cluster, joined)] = cluster[i]
    return links


def _crowd_links(members: DataFrame, texts: DataFrame, forest: Forest) -> DataFrame:
    """Links (a, b) between different clusters of the same root, without a limit on candidates.

    `members` has root, doc, length and cluster. The largest cluster of a
    root needs no comparison within itself. All else is dealt into tiles of
    bounded size, and each pair of tiles is compared on full shingle sets.
    """
    shares = members.groupBy("root", "cluster").agg(F.sum("length").alias("length"), F.count("*").alias("n"))
    main = F.max(F.struct("length", "cluster")).alias("main")
    groups = shares.groupBy("root").agg(main, F.sum("length").alias("total"), F.sum("n").alias("n"), F.count("*").alias("kinds"))
    tiles = lambda length: F.ceil(length / forest.tile).cast("long")
    groups = stored(
        groups.where("kinds > 1").select(
            "root", "n", F.col("main.cluster").alias("main"), tiles(F.col("total") - F.col("main.length")).alias("rest"), tiles(F.col("main.length")).alias("most")
        ),
        "crowds",
    )
    rest, is_main = F.col("rest"), F.col("cluster") == F.col("main")
    place = F.pmod(F.xxhash64("doc"), F.when(is_main, F.col("most")).otherwise(rest)) + F.when(is_main, rest).otherwise(0)
    others = F.sequence(F.lit(0).cast("long"), F.when(is_main, rest).otherwise(rest + F.col("most")) - 1)
    dealt = (
        join_groups(members, groups, "root", "n")
        .select("root", "doc", "cluster", place.alias("side"), F.explode(others).alias("other"))
        .select("root", "doc", "cluster", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    )
    dealt = stored(dealt.withColumn("pair", F.xxhash64("root", "low", "high")), "crowd-tiles")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = [x.tobytes() for x in shingle_sets(batch["text"], forest.words)]
            yield pa.record_batch([batch["doc"], pa.array(sets, pa.binary())], ["doc", "shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts)
            links = links_across(rows, rows["high"][0].as_py() - rows["low"][0].as_py(), forest)
            return pa.record_batch({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch[x].to_numpy() for x in ("root", "low", "high")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for first, last in pairwise(cuts):
                part = batch.slice(first, last - first)
                if held and any(held[-1][x][0] != part[x][0] for x in ("root", "low", "high")):
                    yield compared(held)
                    held = []
                held.append(part)
        if held:
            yield compared(held)

    sets = texts.join(dealt.select("doc").distinct(), "doc").select("doc", "text").mapInArrow(shingles, "doc BIGINT, shingles BINARY")
    filled = dealt.join(stored(sets, "crowd-sets"), "doc").repartition("pair").sortWithinPartitions("root", "low", "high")
    return filled.drop("pair").mapInArrow(run, "a BIGINT, b BIGINT")


def near_duplicates(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Groups of near-duplicates among `docs` (doc_id, text), one row per document.

    Returns doc_id, n_shingles (distinct ones), component_id (the smallest
    doc_id that links lead to) and kept (whether that is the document
    itself). Letters A to Z count as small ones. Texts without words are
    linked with nothing; texts with equal shingle sets are one document to
    the search, which keeps groups of copies cheap. All links are confirmed
    on full sets. Rows that repeat a doc_id are treated alike. A null doc_id
    gets no component of its own.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    features = stored(texts.mapInArrow(_features(forest), FEATURES), "signatures")
    filled = features.where(F.col("n_shingles") > 0)
    classes = stored(
        filled.groupBy("set_key").agg(F.min("doc_id").alias("doc"), F.count("*").alias("size"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")),
        "shingle-classes",
    )

    branches = classes.where(F.col("doc").isNotNull()).select("doc", "signature", "n_shingles").mapInArrow(_branches(forest), MEMBERS)
    roots = stored(
        branches.groupBy("root").agg(F.min(F.struct("length", "doc")).alias("first"), F.count("*").alias("size")).where("size > 1"), "forest-roots"
    )
    members = stored(join_groups(branches, roots, "root", "size"), "forest-members")
    # Most of a large group is linked to its shortest document right away, as copies often add to a text; only what is left needs neighbours.
    near = F.col("first.length") * 100 >= F.col("length") * forest.least
    firsts = stored(members.groupBy("doc").agg(F.min(F.when(near, F.col("first"))).alias("first")).select("doc", F.col("first.doc").alias("first")), "forest-firsts")
    known = stored(texts.withColumnRenamed("doc_id", "doc").join(firsts.select("doc"), "doc").dropDuplicates(["doc"]), "forest-texts")
    stars = stored(confirmed(firsts.where("first != doc").select(F.col("doc").alias("a"), F.col("first").alias("b")), known, forest), "stars")

    def clustered(links: DataFrame) -> DataFrame:
        clusters = stored(components(links).withColumnRenamed("vertex", "doc"), "clusters")
        return members.join(clusters, "doc", "left").withColumn("cluster", F.coalesce("component", "doc")).drop("component")

    def likely(ordered: DataFrame, first: bool) -> DataFrame:
        rows = ordered.select("root", "deep", "doc", "cluster", "sketch").sortWithinPartitions("root", "deep", "doc")
        pairs = rows.mapInArrow(_neighbours(forest, first), "a BIGINT, b BIGINT")
        pairs = stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "candidates")
        return confirmed(pairs, known, forest)

    # Documents that are linked already aren't compared again, so crowded regions thin out from round to round.
    links = stored(stars.unionByName(likely(clustered(stars).repartitionByRange("root", "deep", "doc"), True)), "near-links")
    left = stored(clustered(links), "forest-left")
    small = likely(left.where(F.col("size") <= forest.back).repartition("root"), False)
    crowds = _crowd_links(left.where(F.col("size") > forest.back).select("root", "doc", "length", "cluster"), known, forest)
    links = stored(links.unionByName(small).unionByName(crowds), "near-links")

    found = components(links).withColumnRenamed("vertex", "doc")
    named = stored(
        classes.select("set_key", "doc", "size")
        .join(found, "doc", "left")
        .select("set_key", "size", F.coalesce("component", "doc").alias("component_id")),
        "class-components",
    )
    placed = join_groups(filled.select("doc_id", "n_shingles", "set_key"), named, "set_key", "size")
    alone = features.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return placed.select(*columns).unionByName(alone.select(*columns))
