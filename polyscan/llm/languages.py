"""Language of a text, by averaged embeddings of hashed subwords and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyscan.llm.common import bytes_of, chosen_texts, offsets_of, text_batches
from polyscan.llm.grams import gram_buckets

ORDERS = (2, 3, 4)
BITS = 16
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log odds of each language by subword bucket, and how sure a prediction has to be."""

    languages: list[str]
    odds: np.ndarray  # one row per language
    bias: np.ndarray
    least: float  # predictions under this probability are to be rejected

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row of probabilities per text."""
        data, offsets = bytes_of(texts)
        total = np.zeros((len(self.languages), len(texts)))
        grams = np.zeros(len(texts))
        filled = np.flatnonzero(np.diff(offsets))
        for order in ORDERS if len(data) else ():
            places = gram_buckets(data, offsets, order, BITS)
            grams[filled] += np.add.reduceat(places > 0, offsets[filled], dtype=np.int64)
            for row, odds in zip(total, self.odds, strict=True):
                row[filled] += np.add.reduceat(odds[places], offsets[filled], dtype=np.float64)
        return softmax((total / np.maximum(grams, 1)).T + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Subword buckets of a text and their shares."""
    data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    places = np.concatenate([gram_buckets(data, offsets, order, BITS) for order in ORDERS])
    found, counts = np.unique(places[places > 0], return_counts=True)
    return found, counts / max(1, counts.sum())


def train(texts: list[str], labels: list[str], size: int = 16, epochs: int = 6, seed: int = 1) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent.

    Besides each whole text, a random window of it is learnt in every epoch,
    so that short texts are judged as well as long ones. A fifth of the
    texts is kept back: it sets the temperature of the probabilities and the
    least probability, which one in a hundred right predictions falls below.
    """
    random = np.random.default_rng(seed)
    names = sorted(set(labels))
    wanted = np.array([names.index(x) for x in labels])
    raw = [x.encode() for x in texts]
    vectors = random.normal(0, 0.1, (1 << BITS, size))
    weights, bias = np.zeros((size, len(names))), np.zeros(len(names))
    checked = np.arange(len(raw)) % 5 == 4
    learnt = np.flatnonzero(~checked)
    bags = {i: _bag(raw[i]) for i in learnt}
    rate = 20.0
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(learnt):
            length = int(random.integers(20, 200))
            start = int(random.integers(0, max(1, len(raw[i]) - length)))
            for places, shares in (bags[i], _bag(raw[i][start : start + length])):
                if not len(places):
                    continue
                mean = shares @ vectors[places]
                miss = softmax(mean @ weights + bias)
                miss[wanted[i]] -= 1
                back = weights @ miss
                weights -= 0.05 * step * np.outer(mean, miss)
                bias -= 0.001 * step * miss
                vectors[places] -= step * shares[:, None] * back
    odds = (vectors @ weights).T
    odds[:, 0] = 0
    model = LanguageModel(names, odds.astype(np.float32), bias, 0.0)
    kept = np.flatnonzero(checked)
    if len(kept):
        raw_scores = np.log(model.probabilities(pa.array([texts[i] for i in kept])) + 1e-12)
        loss = {t: -np.log(softmax(raw_scores * t)[np.arange(len(kept)), wanted[kept]] + 1e-12).mean() for t in (0.25, 0.5, 1, 2, 4)}
        sharpness = min(loss, key=loss.get)
        model.odds, model.bias = model.odds * np.float32(sharpness), bias * sharpness
        found = softmax(raw_scores * sharpness)
        right = found.argmax(axis=1) == wanted[kept]
        if right.any():
            model.least = float(np.quantile(found.max(axis=1)[right], 0.01))
    return model


def learn_languages(labelled: DataFrame, most: int = 4000) -> LanguageModel | None:
    """Fit a model on up to `most` rows of `labelled` (doc_id, text, lang); None if there are none."""
    rows = chosen_texts(labelled, labelled.where(F.col("lang").isNotNull()), "lang", most)
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of each row of `docs` (doc_id, text).

    Returns doc_id, lang_pred, score (its probability) and accepted: whether
    the score reaches the model's least probability. Texts that are null or
    hold no letter, and all texts if there is no model, are `und` with score
    0 and not accepted. Each row is judged by its text alone.
    """

    columns = ["doc_id", "lang_pred", "score", "accepted"]
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias(columns[1]), F.lit(0.0).alias(columns[2]), F.lit(False).alias(columns[3]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNKNOWN])
        for batch in text_batches(batches):
            found = model.probabilities(batch["text"])
            empty = np.diff(offsets_of(batch["text"])) == 0
            score = np.where(empty, 0.0, found.max(axis=1))
            best = np.where(empty, len(model.languages), found.argmax(axis=1))
            accepted = ~empty & (score >= model.least)
            yield pa.record_batch([batch["doc_id"], names.take(pa.array(best)), pa.array(score), pa.array(accepted)], columns)

    text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).otherwise("")
    kinds = "doc_id BIGINT, lang_pred STRING, score DOUBLE, accepted BOOLEAN"
    return docs.select("doc_id", text.alias("text")).mapInArrow(run, kinds)
