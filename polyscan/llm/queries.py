"""Whole corpus jobs over a folder of tables, each returning one row per document or piece."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polyscan.llm import (
    decontamination,
    exact_dedup,
    languages,
    licenses,
    near_dedup,
    packing,
    quality,
    sentencepieces,
    source_audit,
    suffix_dedup,
    token_files,
    toxicity,
    vector_codes,
)
from polyscan.llm.common import join_groups, stored
from polyscan.sources.tables import table

END_ID = 2


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts; the largest doc_id of each stays."""
    return exact_dedup.exact_copies(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 4,096 tokens, a row per piece."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), END_ID)
    return pieces.select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    files = token_files.write_token_files(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with a SentencePiece model, decode the ids and return digests of both."""
    model = vocabulary("piece_bpe_32k.model")
    ids = sentencepieces.encode_texts(table(spark, folder, "documents"), model, END_ID, decode=True)
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _fold(folds: int) -> Column:
    """Fold of a document, from its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them; fold 2 of 4 is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = languages.learn_languages(docs.where(_fold(4) != 2))
    return languages.predict_languages(docs, model).withColumn("held_out", _fold(4) == 2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; fold 0 of 5 is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(_fold(5) != 0)
    found = toxicity.toxicity_scores(docs, toxicity.learn_toxicity(docs, labels))
    return found.withColumns({"held_out": _fold(5) == 0, "predicted": (F.col("score") >= 0.5).cast("int")})


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_verdicts(table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.licence_labels(table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their three-word shingles."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), near_dedup.Forest(words=3, least=85))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its repeated strings of 400 bytes."""
    left = suffix_dedup.without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding by codebooks learnt from all of them, with errors by vector and label."""
    vectors = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    books = vector_codes.learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = vector_codes.encode_vectors(vectors, books).withColumn("group", F.to_json(F.struct("label"))).drop("label")
    coded = stored(coded, "vector-codes")
    labels = stored(coded.groupBy("group").agg(F.sum("error").alias("label_error"), F.count("*").alias("size")), "label-errors")
    joined = join_groups(coded, labels, "group", "size")
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of ten words of benchmark items."""
    found = decontamination.contaminated_words(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_audit.source_divergence(table(spark, folder, "documents"))
