"""Toxicity of a text, from the labelled examples nearest to it."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.llm.common import bytes_of, chosen_texts, text_batches
from polyscan.llm.grams import gram_buckets

ORDERS = (4, 5)
BITS = 21
BLOCK = 64
NEIGHBOURS = 15
# Likelihood ratio above which a subword's link with the label isn't chance.
SIGNIFICANT = 30.0


class ExampleIndex:
    """Labelled examples as TF-IDF vectors in an inverted index with block maxima.

    Terms are the hashed subwords that speak for label 1. Examples
    stand in blocks of 64; for each term and block the index holds the
    largest weight. A search adds these up to bounds on the cosine, visits
    blocks from the highest bound down, and stops when no bound exceeds the
    worst neighbour found: the neighbours are exact.
    """

    def __init__(self, ids: list[int], texts: list[str], labels: list[int], terms: int = 1024):
        labelled = np.array(labels, float)
        self._choose_terms(texts, labelled, terms)
        vectors = [self._vector(*self._bag(x)) for x in texts]  # bags are made twice, as all together are large
        held = np.arange(len(ids)) % 5 == 4
        self._build(vectors, np.flatnonzero(~held), ids, labelled)
        self.slope, self.shift = 1.0, 0.0
        if held.any():
            self._calibrate(np.array([self.vote(*vectors[i])[0] for i in np.flatnonzero(held)]), labelled[held])
        self._build(vectors, np.arange(len(ids)), ids, labelled)

    @staticmethod
    def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(text.encode(), np.uint8)
        places = np.concatenate([gram_buckets(data, np.array([0, len(data)]), order, BITS) for order in ORDERS])
        return np.unique(places[places > 0], return_counts=True)

    def _choose_terms(self, texts: list[str], labels: np.ndarray, most: int) -> None:
        """Keep the subwords that are most clearly over twice as common with label 1, by a likelihood ratio test."""
        counted = np.zeros((2, 1 << BITS), np.int32)
        for text, label in zip(texts, labels, strict=True):
            counted[int(label), self._bag(text)[0]] += 1
        size = np.array([(labels == 0).sum(), (labels == 1).sum()], float)[:, None]
        common = np.flatnonzero(counted.sum(axis=0) >= 5)  # rarer ones can't be significant
        seen = counted[:, common].astype(float)
        total = seen.sum(axis=0)

        def part(found: np.ndarray, expected: np.ndarray) -> np.ndarray:
            return found * np.log(np.maximum(found, 1e-9) / np.maximum(expected, 1e-9))

        share = total / size.sum()
        ratio = 2 * (part(seen, size * share) + part(size - seen, size * (1 - share))).sum(axis=0)
        ratio[seen[1] * size[0] <= 2 * seen[0] * size[1]] = 0
        chosen = np.argsort(-ratio, kind="stable")[:most]
        chosen = np.sort(chosen[ratio[chosen] > SIGNIFICANT])
        self.numbers = np.full(1 << BITS, -1, np.int16)
        self.numbers[common[chosen]] = np.arange(len(chosen))
        self.idf = np.log((1 + size.sum()) / (1 + total[chosen])) + 1

    def _vector(self, places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights, of length one, of a bag of subwords."""
        terms = self.numbers[places].astype(np.int64)
        known = terms >= 0
        return self._weighted(terms[known], counts[known])

    def _weighted(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / max(1e-12, np.sqrt((weights**2).sum()))

    def _build(self, vectors: list, chosen: np.ndarray, ids: list[int], labels: np.ndarray) -> None:
        filled = [i for i in chosen if len(vectors[i][0])]
        bare = [labels[i] for i in chosen if not len(vectors[i][0])]
        # Examples with the same heaviest term stand together, which keeps block maxima low elsewhere.
        filled.sort(key=lambda i: (vectors[i][0][vectors[i][1].argmax()], i))
        self.base = (sum(bare) + 0.1) / (len(bare) + 1)
        self.ids, self.labels = np.array([ids[i] for i in filled], np.int64), labels[filled]
        self.blocks = -(-len(filled) // BLOCK)
        sizes = [len(vectors[i][0]) for i in filled]
        example = np.repeat(np.arange(len(filled)), sizes)
        term = np.concatenate([vectors[i][0] for i in filled] or [np.zeros(0, np.int64)])
        weight = np.concatenate([vectors[i][1] for i in filled] or [np.zeros(0)])
        order = np.argsort(term * max(1, self.blocks) + example // BLOCK, kind="stable")
        cell = (term * max(1, self.blocks) + example // BLOCK)[order]
        self.posted, self.weight = (example % BLOCK)[order].astype(np.int8), weight[order]
        cells = len(self.idf) * self.blocks
        self.begin = np.searchsorted(cell, np.arange(cells + 1)).astype(np.int32)
        self.top = np.zeros(cells)
        np.maximum.at(self.top, cell, self.weight)
        self.top = self.top.reshape(len(self.idf), self.blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples, ties by place."""
        bounds = weights @ self.top[terms]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        at, take = 0, 4
        while at < len(order):
            if len(cosines) == NEIGHBOURS and bounds[order[at]] < cosines[-1]:
                break
            some = order[at : at + take]
            at, take = at + take, take * 2
            cells = (terms[:, None] * self.blocks + some).ravel()
            first, sizes = self.begin[cells], self.begin[cells + 1] - self.begin[cells]
            upto = np.cumsum(sizes)
            post = np.arange(upto[-1]) + np.repeat(first - upto + sizes, sizes)
            column = np.tile(np.arange(len(some)), len(terms))
            sums = np.bincount(
                np.repeat(column, sizes) * BLOCK + self.posted[post],
                self.weight[post] * np.repeat(np.repeat(weights, len(some)), sizes),
                len(some) * BLOCK,
            )
            hit = np.flatnonzero(sums)
            found = np.concatenate([found, some[hit // BLOCK] * BLOCK + hit % BLOCK])
            cosines = np.concatenate([cosines, sums[hit]])
            best = np.lexsort((found, -cosines))[:NEIGHBOURS]
            found, cosines = found[best], cosines[best]
        return found, cosines

    def vote(self, terms: np.ndarray, weights: np.ndarray) -> tuple[float, list[int]]:
        """Share of label 1 among the neighbours, weighted by squared cosine, and their ids.

        The share among examples without any term counts as one more neighbour,
        so that a few chance subwords don't decide.
        """
        if not len(terms) or not self.blocks:
            return self.base, []
        found, cosines = self.nearest(terms, weights)
        near = cosines**2
        return float((near @ self.labels[found] + self.base) / (near.sum() + 1)), self.ids[found].tolist()

    def _calibrate(self, votes: np.ndarray, labels: np.ndarray) -> None:
        """Logistic curve from votes to probabilities, by gradient descent with a weak pull to a plain slope."""
        a, b = 6.0, -3.0
        for _ in range(2000):
            miss = 1 / (1 + np.exp(-(a * votes + b))) - labels
            a -= 2.0 * ((miss * votes).mean() + 0.001 * (a - 6))
            b -= 2.0 * (miss.mean() + 0.001 * (b + 3))
        self.slope, self.shift = a, b

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Probability of label 1 for each text, and the ids of its neighbours."""
        data, offsets = bytes_of(texts)
        doc, term = [], []
        for order in ORDERS if len(data) else ():
            numbers = self.numbers[gram_buckets(data, offsets, order, BITS)]
            at = np.flatnonzero(numbers >= 0)
            doc.append(np.searchsorted(offsets, at, "right") - 1)
            term.append(numbers[at].astype(np.int64))
        votes, evidence = np.full(len(texts), self.base), [[] for _ in range(len(texts))]
        if doc and len(self.idf):
            cells, counts = np.unique(np.concatenate(doc) * len(self.idf) + np.concatenate(term), return_counts=True)
            owner = cells // len(self.idf)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            for i in np.unique(owner):
                here = slice(ends[i], ends[i + 1])
                votes[i], evidence[i] = self.vote(*self._weighted(cells[here] % len(self.idf), counts[here]))
        return 1 / (1 + np.exp(-(self.slope * votes + self.shift))), evidence


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 3000) -> ExampleIndex | None:
    """Index the texts of up to `most` toxic and `2 * most` other rows of `labels` (doc_id, toxic); None without any."""
    rows = []
    for label, limit in ((1, most), (0, 2 * most)):
        rows += chosen_texts(docs, labels.where(F.col("toxic") == label), "toxic", limit)
    # An order that has nothing to do with the label, as every fifth example is kept back once.
    rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.text))
    return ExampleIndex([r.doc_id for r in rows], [r.text for r in rows], [r.toxic for r in rows]) if rows else None


def toxicity_scores(docs: DataFrame, index: ExampleIndex | None) -> DataFrame:
    """Toxicity of each row of `docs` (doc_id, text).

    Returns doc_id, score (calibrated probability, 0 to 1) and evidence (ids
    of the nearest examples). Null and empty texts, and texts without any
    telling subword, get the share of toxic examples among such texts.
    Without an index every score is 0. Each row is judged by its text alone.
    """
    kinds = "doc_id BIGINT, score DOUBLE, evidence ARRAY<BIGINT>"
    if index is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.array().cast("array<bigint>").alias("evidence"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            score, evidence = index.scores(batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], pa.array(score), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"]
            )

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, kinds)
