"""Vector codes against Lloyd's method in plain Python, on small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from polyscan.llm import vector_codes

SCHEMA = "vec_id BIGINT, vector ARRAY<FLOAT>, error STRING"


def plain(rows: list[tuple], parts: int, entries: int, rounds: int):
    """Codebooks, and code and error by vec_id, all by loops."""
    kept = [(i, [math.floor(4096 * float(np.float32(x))) for x in v]) for i, v in rows if v and None not in v and all(map(math.isfinite, v))]
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    seeds = sorted({i: v for i, v in sorted(kept, reverse=True)}.items())[:entries]
    books = [[cut(v, p) for _, v in seeds] for p in range(parts)]
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            held = {}
            for _, v in kept:
                held.setdefault(nearest(v, p), []).append(cut(v, p))
            for e, vs in held.items():
                books[p][e] = [sum(x) // len(vs) for x in zip(*vs, strict=True)]
    codes = [[nearest(v, p) for p in range(parts)] for _, v in kept]
    return books, sorted((i, "".join(f"{e:02x}" for e in c), sum(far(cut(v, p), books[p][e]) for p, e in enumerate(c))) for (i, v), c in zip(kept, codes, strict=True))


@pytest.mark.parametrize("scale", [1, 500])
def test_codes_equal_plain_lloyd(spark, scale):
    pick = random.Random(scale)
    centres = [[pick.gauss(0, scale) for _ in range(8)] for _ in range(5)]
    rows = [(i, [x + pick.gauss(0, scale / 3) for x in pick.choice(centres)]) for i in range(300)]
    rows += [(i, [0.25] * 8) for i in range(300, 500)]  # one very common vector
    rows += [(7, rows[7][1]), (500, None), (501, [1.0] * 7 + [None]), (502, [math.nan] * 8), (503, [math.inf] * 8)]
    frame = spark.createDataFrame([(i, v, "other") for i, v in rows], SCHEMA).repartition(5)
    books = vector_codes.learn_codebooks(frame, parts=4, entries=6, rounds=5)
    want_books, want = plain(rows, 4, 6, 5)
    assert books.tolist() == want_books
    found = vector_codes.encode_vectors(frame, books)
    assert found.columns == ["vec_id", "code", "error"]
    assert sorted(tuple(r) for r in found.collect()) == want


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [3.0], ""), (None, [1.0, 2.0], "")], SCHEMA)
    books = vector_codes.learn_codebooks(frame, parts=2)
    assert books.tolist() == [[[4096]], [[8192]]]
    assert [tuple(r) for r in vector_codes.encode_vectors(frame, books).orderBy("vec_id").collect()] == [(None, "0000", 0), (1, "0000", 0)]
    none = frame.where("false")
    assert vector_codes.encode_vectors(none, vector_codes.learn_codebooks(none)).collect() == []
