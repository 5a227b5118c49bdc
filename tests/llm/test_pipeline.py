"""Each stage of the corpus pipeline, and the registered corpus jobs, on small made-up documents."""

from __future__ import annotations

import random

import pytest
from conftest import data_dir

import corpus_pipeline
from polyscan.llm import queries

# Extra columns have names that the stages use themselves.
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, gone STRING, key INT, rest INT, score DOUBLE, kept BOOLEAN, spans INT"
pick = random.Random(9)
WORDS = ["".join(pick.choice("abdeghilmnorstué") for _ in range(pick.randint(3, 9))) for _ in range(900)]


def words(n: int) -> str:
    return " ".join(pick.choices(WORDS, k=n))


PASSAGE = words(55)
TEXTS = {
    0: None, 1: "", 2: "short", 3: words(80), 5: f"{words(70)} {PASSAGE} {words(60)}", 6: f"{words(40)} {PASSAGE} {words(90)}",
    7: words(40_000), 8: words(90) + " � ok", 9: PASSAGE,
}
TEXTS |= {4: TEXTS[3], 10: TEXTS[5] + " end", 11: words(20) + " grumblefoot " + words(20)}  # a made-up insult


def frame(spark, texts: dict):
    return spark.createDataFrame([(i, t, None, "s", len(t or ""), "x", 1, 2, 0.1, True, 3) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with labelled examples of the insult."""
    path = tmp_path_factory.mktemp("corpus")
    examples = {1000 + i: words(20) + (" grumblefoot " if i % 4 == 0 else " ") + words(20) for i in range(300)}
    frame(spark, TEXTS | examples).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in examples], "doc_id BIGINT, toxic INT").write.parquet(f"{path}/labels.parquet")
    return str(path)


def run(spark, folder, stage, texts) -> dict:
    docs = frame(spark, texts)
    found = stage(spark, docs, folder)
    assert found.schema.simpleString() == docs.schema.simpleString()
    assert stage(spark, docs.where("false"), folder).collect() == []
    return {r.doc_id: r for r in found.collect()}


def test_toxic_documents_go(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    left = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, documents, folder).collect()}
    assert left >= TEXTS.keys() - {11} and not left & {11, 1000, 1004}


def test_copies_go(spark, folder):
    assert run(spark, folder, corpus_pipeline.drop_copies, TEXTS).keys() == TEXTS.keys() - {0, 3}


def test_near_copies_go(spark, folder):
    assert run(spark, folder, corpus_pipeline.drop_near_copies, TEXTS).keys() == TEXTS.keys() - {4, 10}


def test_repeated_passages_go(spark, folder):
    texts = {i: t for i, t in TEXTS.items() if i not in (4, 10)}
    found = run(spark, folder, corpus_pipeline.cut_repeats, texts)
    assert found.keys() == texts.keys() - {9}
    for i, row in found.items():
        if i in (5, 6):
            assert PASSAGE[:200] not in row.text and row.text[:150] == texts[i][:150] and row.n_chars == len(row.text)
        else:
            assert row.text == texts[i]


def test_pieces_hold_every_document(spark, folder):
    found = corpus_pipeline.pack(spark, frame(spark, TEXTS), folder).collect()
    assert {r.doc_id for r in found} == TEXTS.keys()
    assert corpus_pipeline.pack(spark, frame(spark, {}), folder).collect() == []


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job",
    [queries.exact_duplicates, queries.document_near_duplicates, queries.sentencepiece_round_trip, queries.token_file_index, queries.document_quality,
     queries.document_licences, queries.document_languages, queries.document_toxicity, queries.documents_without_repeats, queries.benchmark_passages],
)
def test_corpus_jobs_return_every_document(spark, job, tables):
    path = data_dir() / tables
    if not path.is_dir():
        pytest.skip("no such tables")
    documents = spark.read.parquet(f"{path}/documents.parquet")
    found = job(spark, str(path))
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == sorted(r.doc_id for r in documents.select("doc_id").collect())
