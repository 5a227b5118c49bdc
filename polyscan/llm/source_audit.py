"""How far the words of a language's sources differ, from counts kept in segment trees.

Each source has a segment tree over the terms of its language, with term
counts as leaves. Subtrees with equal counts are one node, whichever source
and place they belong to. Two trees are compared from their roots down, and
a pair of nodes that comes up again is only counted, not followed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polyscan.llm.common import bytes_of, stored, text_batches
from polyscan.llm.grams import FOLD

LEAST_DOCUMENTS = 30  # that hold a term
SCALE = 1000  # shares are parts of a thousand million, reached by three exact divisions
PRIOR = 5  # added to each term's count
LEAVES = 2048  # terms in one tree; larger vocabularies are cut into several
STATES = 1 << 21  # pairs of nodes that are followed at the same time
COUNTS = "lang STRING, source STRING, term STRING, n BIGINT, documents BIGINT"
PRICES = "lang STRING, a STRING, b STRING, value BIGINT"


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, by language and source."""
    for batch in text_batches(batches, limit=1 << 22):
        data, offsets = bytes_of(batch["text"])
        folded = FOLD[data]
        inside = folded != 0x20
        new = inside.copy()
        new[1:] &= ~inside[:-1]
        edges = offsets[:-1][np.diff(offsets) > 0]
        new[edges] = inside[edges]  # terms end where their text does
        begins = np.flatnonzero(new)
        if not len(begins):
            continue
        places = np.cumsum(inside)
        bounds = np.append(places[begins] - 1, places[-1]).astype(np.int32)
        letters = folded[inside].tobytes()
        terms = pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode()
        size = len(terms.dictionary)
        owner = np.searchsorted(offsets, begins, "right") - 1
        pairs, counts = np.unique(owner * size + terms.indices.to_numpy(), return_counts=True)
        lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        groups = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        keys, at = np.unique(groups[pairs // size] * size + pairs % size, return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, at, counts)
        group, term = np.divmod(keys, size)
        yield pa.record_batch(
            [
                lang.dictionary.take(pa.array(group // len(source.dictionary))),
                source.dictionary.take(pa.array(group % len(source.dictionary))),
                terms.dictionary.take(pa.array(term)),
                pa.array(total),
                pa.array(np.bincount(at, minlength=len(keys)).astype(np.int64)),
            ],
            [x.split()[0] for x in COUNTS.split(", ")],
        )


def shares(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 (count + PRIOR) / size), exactly."""
    rest, found = counts + PRIOR, np.zeros_like(counts)
    for _ in range(3):
        whole, rest = np.divmod(rest * SCALE, size)
        found = found * SCALE + whole
    return found + 1


def _share(count: str, size: str) -> Column:
    """The same as `shares`, in SQL."""
    rest, found = f"({count} + {PRIOR})", "0L"
    for _ in range(3):
        found, rest = f"({found} * {SCALE} + ({rest} * {SCALE}) div {size})", f"(({rest} * {SCALE}) % {size})"
    return F.expr(f"{found} + 1")


class CountTrees:
    """Segment trees over equally many counts each, in which equal subtrees are one node.

    `counts` has a row per tree; -1 marks places without a term.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        padded = np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1)
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.children = []  # by level, from the leaves up: left and right child of each node
        size = len(self.leaves)
        while nodes.shape[1] > 1:
            known, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            self.children.append(np.divmod(known, size))
            nodes, size = above.reshape(len(nodes), -1), len(known)
        self.roots = nodes[:, 0]

    def common_states(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pairs of leaves that tree a[i] and tree b[i] have at the same places.

        Returns i, both counts, and how many places have them.
        """
        pair, left, right, times = np.arange(len(a)), self.roots[a], self.roots[b], np.ones(len(a), np.int64)
        for level in range(len(self.children) - 1, -1, -1):
            size = len(self.children[level - 1][0]) if level else len(self.leaves)
            below = [(pair * size + child[left]) * size + child[right] for child in self.children[level]]
            states, at = np.unique(np.concatenate(below), return_inverse=True)
            total = np.zeros(len(states), np.int64)
            np.add.at(total, at, np.tile(times, 2))
            rest, right = np.divmod(states, size)
            pair, left = np.divmod(rest, size)
            times = total
        return pair, self.leaves[left], self.leaves[right], times


def _prices(rows: pa.Table) -> pa.Table:
    """Distances of all pairs of one language's sources over a block of its terms.

    Rows with a term are counts; those without give each source's size.
    """
    is_source = pc.is_null(rows["term"])
    sources, counts = rows.filter(is_source), rows.filter(pc.invert(is_source))
    names = sources["source"].combine_chunks()
    sizes = sources["n"].to_numpy()
    a, b = np.triu_indices(len(names), 1)
    value = np.zeros(len(a), np.int64)
    if len(counts):
        terms = counts["term"].combine_chunks().dictionary_encode()
        term, n = terms.indices.to_numpy(), counts["n"].to_numpy()
        # Terms with like counts stand side by side, so that sources share subtrees.
        total = np.zeros(len(terms.dictionary), np.int64)
        np.add.at(total, term, n)
        place = np.empty(len(total), np.int64)
        place[np.argsort(-total, kind="stable")] = np.arange(len(total))
        table = np.zeros((len(names), len(total)), np.int64)
        table[pc.index_in(counts["source"], names).to_numpy(), place[term]] = n
        trees = CountTrees(table)
        step = max(1, STATES // len(total))
        for first in range(0, len(a), step):
            i, j = a[first : first + step], b[first : first + step]
            pair, left, right, times = trees.common_states(i, j)
            real = left >= 0
            pair, left, right, times = pair[real], left[real], right[real], times[real]
            apart = np.abs(shares(left, sizes[i[pair]]) - shares(right, sizes[j[pair]]))
            np.add.at(value, first + pair, apart * times)
    lang = pa.repeat(rows["lang"][0], len(a))
    return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value)], [x.split()[0] for x in PRICES.split(", ")])


def source_divergence(docs: DataFrame, top: int = 50, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Compare the sources of each language in `docs` (text, lang, source) by their terms.

    Terms are runs of letters and characters beyond ASCII, with A to Z as
    small letters. A language keeps those in `least` of its documents or more.
    Null text, lang and source count as empty. A term's share is 1 plus its
    count and PRIOR in thousand millionths of all such counts of the source or
    language, rounded down. Returns lang, source, part, item, value and rank:

    - part `pair`: each other source of the language (item), and the sum of
      the differences between both sources' shares (0 without terms);
    - part `term`: the `top` terms whose share in the source exceeds that in the
      language the most, and by how much.

    Ranks start at 1 with the largest value; equal values rank by item.
    """
    lang, source = (F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))
    texts = docs.select(lang, source, F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_term_counts, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    everywhere = Window.partitionBy("lang", "term")
    counted = counted.withColumns({"in_lang": F.sum("n").over(everywhere), "documents": F.sum("documents").over(everywhere)})
    terms = stored(counted.where(F.col("documents") >= least).drop("documents"), "term-counts")

    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.count_distinct("term").alias("v"))
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["n", "lang_n", "v"])
    prior = F.col("v") * PRIOR
    groups = groups.select("lang", "source", (F.col("n") + prior).alias("size"), (F.col("lang_n") + prior).alias("lang_size"), "v")
    groups = stored(groups.withColumn("blocks", F.greatest(F.ceil(F.col("v") / LEAVES), F.lit(1))), "source-sizes")

    sized = terms.join(groups, ["lang", "source"])
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    leaves = sized.select("lang", block, "source", "term", "n")
    roots = groups.select("lang", every_block, "source", F.lit(None).cast("string").alias("term"), F.col("size").alias("n"))
    priced = leaves.unionByName(roots).groupBy("lang", "block").applyInArrow(_prices, PRICES)
    both = F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = priced.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).select("lang", both, "value")

    typical = sized.select("lang", "source", F.col("term").alias("item"), (_share("n", "size") - _share("in_lang", "lang_size")).alias("value"))
    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    shown = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", ranks)
    return shown(pairs, "pair").unionByName(shown(typical.where("value > 0"), "term").where(F.col("rank") <= top))
