"""Removal of repeated passages against a brute-force version on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from openitems.llm.repeated_passages import without_repeated_passages


def brute_force(texts, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i:i + size])] > 1:
                gone.update(range(i, i + size))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def invented_texts(seed):
    """Made up for the test: random words, shared passages, edited copies and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "of", "a", "né", "日本", "x%", "r\xa0s", "onan", "thely"])
    text = lambda n: "".join(word() + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(n))
    shared = [text(rng.randint(8, 30)) for _ in range(4)]
    out = [None, "", " ", "one", "a a a a a a a a a a a a a a a a a a a a", text(4000)]
    for _ in range(60):
        out.append(text(rng.randint(0, 40)) + rng.choice(["", *shared]) + text(rng.randint(0, 40)))
    for _ in range(25):
        copy = rng.choice(out[6:]).split(" ")
        copy[rng.randrange(len(copy))] = "edited"
        out.append(" ".join(copy))
    return [*out, out[7], out[7]]


def test_same_as_brute_force(spark):
    for seed, (size, anchor) in enumerate([(12, 4), (7, 3)]):
        texts = invented_texts(seed)
        docs = spark.createDataFrame([(i // 2 if i % 9 else None, t, "kept") for i, t in
                                      enumerate(texts)], "doc_id long, text string, n_words string")
        got = without_repeated_passages(docs.repartition(5), size=size, anchor=anchor).collect()
        assert len(got) == len(texts)
        want = Counter((t, *x) for t, x in zip(texts, brute_force(texts, size)))
        assert Counter((r.text, r.n_words, r.n_removed, r.kept_text) for r in got) == want
        for r in got:
            gone = {i for s in r.removed for i in range(s.start, s.start + s.length)}
            assert len(gone) == r.n_removed


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_passages(docs).collect() == []
