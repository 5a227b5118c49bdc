"""Corpus operators on small made-up texts, against direct computation."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from polyscan.llm import exact_dedup, languages, licenses, near_dedup, packing, quality, sentencepieces, suffix_dedup, token_files, toxicity
from polyscan.llm.suffixes import suffix_order

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, size INT"
pick = random.Random(5)
WORDS = ["".join(pick.choice("abcdeimnorst") for _ in range(pick.randint(1, 8))) for _ in range(400)]


def words(n: int) -> str:
    return " ".join(pick.choice(WORDS) for _ in range(n))


LONG = words(300)
TEXTS = [
    None, "", " \n", "one", "one", "ONE", LONG, LONG, LONG.replace(" ", "  ", 1), LONG + " end", words(3000), "é ß 日本 🙂\t#x",
    "All rights reserved. CC BY 4.0", "Licensed under the Apache License, Version 2.0.", words(60), "a b\na b\na b\na b",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "xx", "s", 1) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text(i: int) -> str:
    return TEXTS[i] or ""


def test_equal_texts_keep_the_largest_id(docs):
    rows = exact_dedup.exact_copies(docs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        same = [i for i in range(len(TEXTS)) if text(i) == text(r.doc_id)]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))


def test_digest_index_grows_and_forgets():
    index = exact_dedup.DigestIndex(1)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(2000)]
    for i, d in enumerate(digests):
        index.insert(d, i)
    for d in digests[::2]:
        index.remove(d)
    assert [index.get(d) for d in digests] == [i if i % 2 else None for i in range(2000)]


def test_near_duplicates_are_grouped(docs):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs, near_dedup.Forest(words=3, least=85)).collect()}
    assert {i: r.component_id for i, r in found.items()} == {i: {4: 3, 5: 3, 7: 6, 8: 6, 9: 6}.get(i, i) for i in range(len(TEXTS))}
    assert [found[i].n_shingles for i in (0, 1, 2, 3, 15)] == [0, 0, 0, 1, 2]


@pytest.mark.parametrize("cut", [False, True])
def test_copies_that_are_only_near_their_original(spark, cut):
    # Each copy adds words of its own or, with `cut`, half of them lack a part; two copies have too little in common.
    own = random.Random(3)
    fresh = lambda n: [f"w{own.getrandbits(40)}" for _ in range(n)]
    original, texts = fresh(200), []
    for i in range(3000):
        at = own.randrange(170)
        texts.append(original[:at] + original[at + 24 :] if cut and i % 2 else original + fresh(28))
    texts[1500] = original
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING")
    assert {r.component_id for r in near_dedup.near_duplicates(frame).collect()} == {0}


def test_packing_keeps_every_id_once(docs):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces, sequences = {}, {}
    for r in packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), 2, size=64, open_windows=2).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for i in range(len(TEXTS)):
        ids = np.frombuffer(b"".join(bytes(x) for _, x in sorted(pieces[i])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text(i), add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        size = sum(n for _, n in parts)
        assert size <= 64 and size & (size - 1) == 0


def test_token_files_give_back_all_ids(docs):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    at = 0
    files = token_files.write_token_files(docs, vocabulary("byte_bpe_50k.json"), 2, row_ids=100)
    for r in sorted(token_files.read_token_files(files).collect()):
        ids = [*tokenizer.encode(text(r.doc_id), add_special_tokens=False).ids, 2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (at, ids)
        at += len(ids)


def test_words_hold_any_number():
    values = np.array([0, 1, 2**60 - 1, 2**60, 2**64 - 1, *range(5000)], np.uint64)
    assert (token_files.unpack(*token_files.pack(values), len(values)) == values).all()


def test_sentencepiece_equals_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = vocabulary("piece_bpe_32k.model")
    model, ids = SentencePieceProcessor(model_file=path), sentencepieces.encode_texts(docs, path, 2)
    for r in ids.select("*", sentencepieces.decoded(ids.ids, path).alias("text")).collect():
        assert (r.ids, r.text) == ([*model.encode(text(r.doc_id)), 2], model.decode(model.encode(text(r.doc_id))))


def test_quality_counts(docs):
    for r in quality.quality_verdicts(docs).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", text(r.doc_id))
        windows = Counter(zip(found, found[1:], found[2:], strict=False))
        again = {j for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for j in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(again))
        assert r.base_failed == (len(found) < 50 or len(again) > 0.5 * len(found))


def test_quality_limits_follow_the_documents(spark):
    # Two of 400 texts have a fifth of their lines twice.
    texts = []
    for i in range(400):
        lines = [words(8) for _ in range(16)]
        texts.append("\n".join(lines + (lines[:4] if i < 2 else [words(8) for _ in range(4)])))
    frame = spark.createDataFrame([(i, t, "xx", "s") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, lang STRING, source STRING")
    kept = {r.doc_id for r in quality.quality_verdicts(frame).where("kept").collect()}
    assert not kept & {0, 1} and len(kept) > 380


def test_licence_labels(docs):
    found = {r.doc_id: r for r in licenses.licence_labels(docs).collect()}
    assert (found[12].base_labels, found[12].n_base, found[12].first_word, found[12].last_word) == ("cc-by,reserved", 2, 0, 3)
    assert (found[13].labels, found[13].base_labels, found[13].first_word) == ("apache", "", None)
    assert all(not r.labels for i, r in found.items() if i not in (12, 13)) and len(found) == len(TEXTS)


def test_notices_need_the_name_of_the_licence(spark):
    asked = {
        "Licensed under a Creative Commons Zero license": "",
        "subject to the terms of the Mozilla Foundation": "",
        "so it is licensed under a Creative Commons Attribution 4.0 license": "cc-by",
        "subject to the terms of the Mozilla Public License": "mpl",
    }
    found = licenses.licence_labels(spark.createDataFrame(list(enumerate(asked)), "doc_id BIGINT, text STRING"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == list(asked.values())


def test_languages_of_made_up_words(spark):
    rows = [(i, " ".join(pick.choice(("ba", "bo", "bi") if i % 2 else ("ze", "zu", "zy")) * 2 for _ in range(30)), "xy"[i % 2]) for i in range(200)]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING"))
    asked = spark.createDataFrame([(1, "baba bobo"), (2, "zeze zuzu"), (3, None), (4, "12 !")], "doc_id BIGINT, text STRING")
    assert {r.doc_id: r.lang_pred for r in languages.predict_languages(asked, model).collect()} == {1: "y", 2: "x", 3: "und", 4: "und"}


def test_toxicity_by_nearest_examples(spark):
    # "grumblefoot" is a made-up insult.
    rows = [(i, words(20) + (" grumblefoot " if i % 4 == 0 else " ") + words(20), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    index = toxicity.learn_toxicity(frame, frame)
    asked = spark.createDataFrame([(1, "you grumblefoot"), (2, words(30)), (3, None)], "doc_id BIGINT, text STRING")
    assert {r.doc_id: r.score >= 0.5 for r in toxicity.toxicity_scores(asked, index).collect()} == {1: True, 2: False, 3: False}


@pytest.mark.parametrize("letters", [1, 2, 20])
def test_suffix_order(letters):
    for _ in range(100):
        t = [pick.randint(1, letters) for _ in range(pick.randint(0, 50))] + [0]
        order = sorted(range(len(t)), key=lambda i: t[i:], reverse=True)
        shared = [0] + [min(5, len(os.path.commonprefix([t[a:], t[b:]]))) for a, b in pairwise(order)]
        found = [(i, n) for starts, common in suffix_order(np.array(t, np.int16), 5) for i, n in zip(starts, common, strict=True)]
        assert found == list(zip(order, shared, strict=True))


def test_repeated_strings_are_removed(docs):
    length = 50
    data = [text(i).encode() for i in range(len(TEXTS))]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for r in suffix_dedup.without_repeats(docs, length).collect():
        own = data[r.doc_id]
        gone = {j for i in range(len(own) - length + 1) if seen[own[i : i + length]] > 1 for j in range(i, i + length)}
        assert (r.n_removed, bytes(r.kept)) == (len(gone), bytes(b for i, b in enumerate(own) if i not in gone))


def test_common_passages_are_compared_in_bounded_parts(spark, monkeypatch):
    # A footer shorter than the strings sought, with other text around it; only two texts each go on alike.
    length, most, footer, found = 100, 4000, words(40)[:60], []
    tails = [words(25) for _ in range(100)]
    data = [f"{words(20)} {footer} {tails[i // 2]} {words(9)}" for i in range(200)]
    frame = spark.createDataFrame(list(enumerate(data)), "doc_id BIGINT, text STRING")
    whole = suffix_dedup.shared_segments
    monkeypatch.setattr(suffix_dedup, "shared_segments", lambda docs, length: found.append(whole(docs, length, most)) or found[0])
    removed = {r.doc_id: r.n_removed for r in suffix_dedup.without_repeats(frame, length).collect()}
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for n, d in enumerate(data):
        assert removed[n] == len({j for i in range(len(d) - length + 1) if seen[d[i : i + length]] > 1 for j in range(i, i + length)})
    sizes = Counter()
    for r in found[0][1].collect():
        sizes[r.anchor] += len(r.bytes)
    assert any(removed.values()) and max(sizes.values()) <= most


def test_empty_table(docs):
    none = docs.where("false")
    for found in (
        exact_dedup.exact_copies(none),
        near_dedup.near_duplicates(none),
        quality.quality_verdicts(none),
        licenses.licence_labels(none),
        suffix_dedup.without_repeats(none),
        packing.pack_documents(none, vocabulary("word_bpe_49k.json"), 2),
        token_files.read_token_files(token_files.write_token_files(none, vocabulary("byte_bpe_50k.json"), 2)),
        toxicity.toxicity_scores(none, toxicity.learn_toxicity(none, none.selectExpr("doc_id", "1 AS toxic"))),
        languages.predict_languages(none, languages.learn_languages(none)),
    ):
        assert found.collect() == []
