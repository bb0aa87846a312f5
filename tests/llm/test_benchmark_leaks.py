"""Benchmark decontamination against a brute-force version on small invented texts."""

from __future__ import annotations

import random
import re

import pytest

from openitems.llm import benchmark_leaks
from openitems.llm.benchmark_leaks import mark_benchmark_leaks

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(WORD, lowered)


def brute_force(text, items, size):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(size, len(w))
        for i in range(len(w) - n + 1) if n else ():
            for j in range(len(own) - n + 1):
                if own[j:j + n] == w[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(item)
    return len(own), hit, sorted(x for x in found if x is not None)


@pytest.mark.parametrize("broadcast_bytes", [8 << 20, 100])
def test_same_as_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(benchmark_leaks, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice(["The", "of", "É", "x9", "Ça", "oh"]) + rng.choice(
        [" ", "-", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.randint(5, 20))) for i in range(8)]
    items += [(8, "short One"), (9, ""), (10, None), (None, text(9)), (2, text(7)), (1, items[1][1])]
    docs = [None, "", "!!", text(400), "a SHORT one"]
    for _ in range(30):
        docs.append(text(rng.randint(0, 9)) + (rng.choice(items)[1] or "").upper() + text(5))
    frame = spark.createDataFrame([(i, t, 5) for i, t in enumerate(docs)],
                                  "doc_id long, text string, N_WORDS int")
    found = mark_benchmark_leaks(frame, spark.createDataFrame(items, "item_id long, text string"),
                                 size=6)
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(docs)
    for i, t in enumerate(docs):
        n, hit, ids = brute_force(t, items, 6)
        r = rows[i]
        assert (r.n_words, r.item_ids) == (n, ids)
        assert {k for s in r.leaked for k in range(s.start, s.start + s.length)} == hit
        assert words(r.clean_text) == [w for k, w in enumerate(words(t)) if k not in hit]
        if not hit:
            assert r.clean_text == t


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.leaked for r in mark_benchmark_leaks(docs, none).collect()] == [[]]
    assert mark_benchmark_leaks(docs.limit(0), none).collect() == []
