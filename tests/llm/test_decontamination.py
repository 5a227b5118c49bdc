"""Benchmark passages in documents against direct search, on small made-up texts."""

from __future__ import annotations

import random
import re

from polyscan.llm import decontamination


def words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def direct(docs, items, length: int) -> list[tuple]:
    out = []
    for doc, text in docs:
        own, hit, ids = words(text), set(), set()
        for item, passage in items:
            sought = words(passage)
            for i in range(max(1, len(sought) - length + 1)) if sought else ():
                window = sought[i : i + length]
                for j in range(len(own) - len(window) + 1):
                    if own[j : j + len(window)] == window:
                        hit |= set(range(j, j + len(window)))
                        ids |= {str(item)} - {"None"}
        out.append((doc, len(own), len(hit), sorted(ids), bool(hit)))
    return sorted(out, key=str)


def test_passages_equal_direct_search(spark):
    pick = random.Random(4)
    text = lambda n, of: pick.choice([" ", ", "]).join(pick.choices(of, k=n))
    few, many = ["a", "B", "é"], [f"w{i}" for i in range(500)]
    items = [(i, text(pick.randint(4, 12), few if i % 2 else many)) for i in range(30)]
    items += [(2, items[0][1]), (None, items[4][1]), (40, "only two"), (41, "Solo"), (42, None), (43, "..."), (44, "w1 w2 w3 w4 w5")]
    docs = [(i, text(pick.randint(1, 60), few if i % 3 else many)) for i in range(60)]
    docs += [(100 + i, f"{text(5, many)} {items[i % 30][1].upper()} {text(i, few)}") for i in range(40)]
    docs += [(200, None), (201, ""), (202, "solo"), (203, "only-two only three"), (None, items[6][1]), (204, text(20_000, many) + " " + items[8][1]), (100, docs[60][1])]
    docs += [(300 + i, "the same " + items[10][1]) for i in range(50)]
    left = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id BIGINT, text STRING, words INT, places STRING").repartition(4)
    right = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    found = [tuple(r) for r in decontamination.contaminated_words(left, right, 6).collect()]
    assert sorted(found, key=str) == direct(docs, items, 6)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id BIGINT, text STRING")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert decontamination.contaminated_words(docs.where("false"), items).collect() == []
    assert [tuple(r) for r in decontamination.contaminated_words(docs, items.where("false")).collect()] == [(1, 3, 0, [], False)]
