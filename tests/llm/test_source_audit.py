"""Differences between sources against direct computation, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from polyscan.llm import source_audit


def direct(rows, top: int, least: int) -> list[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = []
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]
        own = {s: c for (at, s), c in counts.items() if at == lang}
        own[None] = sum(own.values(), Counter())
        size = {s: sum(c[t] for t in kept) + 5 * len(kept) for s, c in own.items()}
        share = lambda s, t: 1 + 10**9 * (own[s][t] + 5) // size[s]
        for s in own.keys() - {None}:
            pairs = [(-sum(abs(share(s, t) - share(o, t)) for t in kept), o.encode()) for o in own.keys() - {s, None}]
            terms = [(share(None, t) - share(s, t), t.encode()) for t in kept if own[s][t] and share(s, t) > share(None, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("leaves", [4, 2048])
def test_divergence_equals_direct_computation(spark, monkeypatch, leaves):
    monkeypatch.setattr(source_audit, "LEAVES", leaves)
    pick = random.Random(2)
    words = ["alpha", "Beta", "GAMMA", "éÉ", "日本", "a", "zz", *(f"w{c}" for c in "abcdefghijkl")]
    rows = []
    for i in range(300):
        source = pick.choice("pqqqq")
        use = words[: 12 if source == "p" else 19]
        rows.append((pick.choice(" ,1_").join(pick.choices(use, k=pick.randint(1, 30))), pick.choice(["xx", "yy"]), source))
    rows += [(None, "xx", None), ("", None, "r"), ("alone", None, None), ("1 2", "xx", "empty"), ("alpha " * 50_000, "yy", "long"), ("one", "zz", "s")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "text STRING, lang STRING, source STRING, n STRING").repartition(3)
    found = source_audit.source_divergence(frame, top=5, least=8)
    assert sorted(tuple(r) for r in found.collect()) == direct(rows, 5, 8)
    assert source_audit.source_divergence(frame.where("false")).collect() == []


def test_equal_subtrees_are_one_node():
    trees = source_audit.CountTrees(np.array([[0, 0, 0, 0, 3], [0, 0, 0, 0, 3], [1, 0, 0, 0, 3]]))
    assert trees.roots[0] == trees.roots[1] != trees.roots[2]
    pair, left, right, times = trees.common_states(np.array([0]), np.array([2]))
    assert sorted(zip(pair, left, right, times, strict=True)) == [(0, -1, -1, 3), (0, 0, 0, 3), (0, 0, 1, 1), (0, 3, 3, 1)]
