"""Cleans a corpus of documents and packs it into training sequences.

Stages run one after another; each reads what the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyscan.llm import exact_dedup, near_dedup, packing, suffix_dedup, toxicity
from polyscan.llm.common import stored
from polyscan.sources.tables import table

# Passages of 50 words have about 300 bytes, and rarely less than this.
REPEATED_BYTES = 200


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of `docs` whose doc_id isn't in `rejected`; rows without doc_id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled examples nearest to them don't mark as toxic."""
    index = toxicity.learn_toxicity(docs, table(spark, folder, "labels"))
    return _without(docs, toxicity.toxicity_scores(docs, index).where("score >= 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with identical texts, that with the largest doc_id."""
    return _without(docs, exact_dedup.exact_copies(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % or more of its five-word shingles."""
    return _without(docs, near_dedup.near_duplicates(docs).where("NOT kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without strings of REPEATED_BYTES bytes that the corpus holds more than once.

    n_chars follows the text, and documents of which nothing is left are
    dropped.
    """
    found = suffix_dedup.without_repeats(docs, REPEATED_BYTES, whole_characters=True).where("n_removed > 0")
    cut = found.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("key"), F.col("kept").cast("string").alias("rest"))
    # Columns of the documents stay in a struct, so that theirs may have any name.
    rows = docs.select(F.struct("*").alias("row")).join(stored(cut, "cut"), F.col("row.doc_id") == F.col("key"), "left")
    rows = rows.where(F.col("key").isNull() | (F.col("rest") != ""))
    old = {c: F.col("row").getField(c) for c in docs.columns}
    new = {"text": F.coalesce("rest", old["text"])}
    if "n_chars" in old:
        new["n_chars"] = F.coalesce(F.length("rest").cast(docs.schema["n_chars"].dataType), old["n_chars"])
    return rows.select(*(x.alias(c) for c, x in (old | new).items()))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 4,096 ids, a row per piece of a document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, vocabulary, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` in `folder`."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
