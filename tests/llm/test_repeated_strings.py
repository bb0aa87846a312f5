"""Removal of strings of earlier documents against a brute-force version on small invented texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from openitems.llm.repeated_strings import without_earlier_strings

LAST = 1 << 62


def brute_force(docs, size):
    first = {}
    for i, t in docs:
        raw = (t or "").encode()
        for k in range(len(raw) - size + 1):
            s = raw[k:k + size]
            first[s] = min(first.get(s, LAST + 1), LAST if i is None else i)
    out = []
    for i, t in docs:
        raw, gone = (t or "").encode(), set()
        for k in range(len(raw) - size + 1):
            if first[raw[k:k + size]] < (LAST if i is None else i):
                gone.update(range(k, k + size))
        spans = sum(k - 1 not in gone for k in gone)
        out.append((i, t, len(raw), len(gone), spans, bytes(b for k, b in enumerate(raw) if k not in gone)))
    return out


@pytest.mark.parametrize("seed, size, anchor", [(0, 20, 7), (1, 12, 4)])
def test_same_as_brute_force(spark, seed, size, anchor):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("ab né日 ") for _ in range(n))
    shared = [text(rng.randint(10, 60)) for _ in range(5)]
    texts = [None, "", "a" * 90, "a" * 40, text(3000)]
    texts += [text(rng.randint(0, 40)) + rng.choice(["", *shared]) + text(rng.randint(0, 40)) for _ in range(60)]
    for _ in range(30):
        copy = list(rng.choice(texts[5:]) + "-")
        copy[rng.randrange(len(copy))] = rng.choice(["#", "", "##"])
        texts.append("".join(copy))
    docs = [(None if i % 17 == 9 else i // 2 if i % 5 == 0 else i, t) for i, t in enumerate(texts)]
    docs += [docs[20], docs[30], docs[30]]
    rng.shuffle(docs)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_bytes int")
    got = without_earlier_strings(frame.repartition(4), size=size, anchor=anchor).collect()
    assert Counter((r.doc_id, r.text, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept_bytes))
                   for r in got) == Counter(brute_force(docs, size))


def test_empty_table(spark):
    assert without_earlier_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
