"""Near-duplicate classes against all pairs compared by brute force, on small invented texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from openitems.llm import near_duplicates as nd


def shingles(text):
    words = (text or "").split()
    n = min(5, len(words))
    return Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if n else Counter()


def alike(a, b):
    if not a or not b:
        return 0.0
    plain = len(a.keys() & b.keys()) / len(a.keys() | b.keys())
    return max(plain, sum(1 / sum(max(a[e] / a[d], b[e] / b[d]) for e in a.keys() | b.keys())
                          for d in a.keys() & b.keys()))


def test_similarity_and_estimate():
    rng = random.Random(5)
    word = lambda: rng.choice("one two three four five six seven eight nine ten".split())
    for edits in (1, 4, 12):
        a = [word() for _ in range(120)] * 2
        b = list(a)
        for _ in range(edits):
            b[rng.randrange(len(b))] = "edited"
        texts = pa.array([" ".join(a), " ".join(b)])
        owner, hashes, weight, _ = nd.weighted_shingles(texts)
        own = [np.repeat(hashes[owner == i], weight[owner == i]) for i in (0, 1)]
        exact = nd.similarity(*own)
        assert abs(exact - alike(shingles(" ".join(a)), shingles(" ".join(b)))) < 1e-9
        signature = nd.prob_min_hash(owner, hashes, weight, 2, slots=2048)
        assert abs((signature[0] == signature[1]).mean() - exact) < 0.08


def test_copies_that_repeat_a_passage_share_a_band():
    texts = []
    for k in range(200):
        once = [f"w{k}x{i}" for i in range(104)]
        texts += [" ".join(once), " ".join(once + once[-24:] * 9), " ".join(once + once[-24:] * 3), None]
    owner, hashes, weight, _ = nd.weighted_shingles(pa.array(texts))
    owner, keys = nd.band_keys(owner, hashes, weight, len(texts))
    bands = [keys[owner == i].tolist() for i in range(len(texts))]
    assert all(len(b) == len(set(b)) for b in bands)
    for i in range(0, len(texts), 4):
        once, often, thrice, nothing = map(set, bands[i:i + 4])
        assert once & often and once & thrice and often & thrice
        assert len(once) == nd.BANDS and not nothing


def test_classes_same_as_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    docs = [None, "", " ", "one two", "one two", "x" * 100_000]
    original = text(150)
    for _ in range(60):  # copies are like the original, but often not like each other
        copy = list(original)
        for _ in range(rng.choice([1, 2, 3, 4, 5])):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        docs.append(" ".join(copy))
    docs += [" ".join(original)] * 5
    chain = text(100)
    for i in range(12):  # each like the one before
        chain[7 * i:7 * i + 1] = ["new", "words"]
        docs.append(" ".join(chain))
    docs += [" ".join(text(rng.randint(1, 60))) for _ in range(40)]
    for _ in range(8):  # alike but for how often they repeat a passage
        once = text(104)
        docs += [" ".join(once), " ".join(once + once[-24:] * 9)]
    docs = [(i if i != 9 else None, t, 5) for i, t in enumerate(docs)]
    rng.shuffle(docs)
    docs.append(docs[0])
    own = [shingles(t) for _, t, _ in docs]
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(docs)):
        for j in range(i):
            if alike(own[i], own[j]) >= 0.8 and root(i) != root(j):
                parent[root(i)] = root(j)
    want = defaultdict(list)
    for i, (doc, _, _) in enumerate(docs):
        want[root(i)].append(-1 if doc is None else doc)
    frame = spark.createDataFrame(docs, "doc_id long, text string, class_size int").repartition(3)
    got, first = defaultdict(list), Counter()
    for k, r in enumerate(nd.near_duplicate_classes(frame).collect()):
        alone = r.class_size == 1
        got[("alone", k) if alone else r.class_id].append(-1 if r.doc_id is None else r.doc_id)
        first[("alone", k) if alone else r.class_id] += r.is_first
        assert r.class_id is None or r.class_id == r.doc_id or not alone
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))
    assert set(first.values()) == {1}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_classes(docs).collect() == []


def test_classes_without_the_texts(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(3, text, "a"), (1, text + " more", "b"), (2, "other words", "c")],
                                 "doc_id long, text string, source string")
    found = nd.near_duplicate_classes(docs, keep_text=False)
    assert found.columns == ["doc_id", "source", "class_id", "class_size", "is_first"]
    assert sorted(map(tuple, found.collect())) == [
        (1, "b", 1, 2, True), (2, "c", 2, 1, True), (3, "a", 1, 2, False)]


def test_links_between_classes_of_a_crowded_group(spark, monkeypatch):
    """Cells of a few texts each find the same links as comparing everybody with everybody."""
    monkeypatch.setattr(nd, "CELL_BYTES", 2000)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 32, 100, np.uint32)
    texts = []
    for i in range(60):
        own = base.copy()
        own[:i % 25] = rng.integers(0, 1 << 32, i % 25, np.uint32)
        texts.append(np.sort(np.append(own, own[50:50 + i % 3 * 20])))
    classes = [0 if i % 4 else i for i in range(60)]
    members = spark.createDataFrame([(7, i, c) for i, c in enumerate(classes)], "band long, node long, class long")
    shingles = spark.createDataFrame([(i, bytearray(t.tobytes())) for i, t in enumerate(texts)],
                                     "node long, __shingles binary")
    found = nd._links_between_classes(members, shingles, 0.8).collect()
    expected = {(i, j) for i in range(60) for j in range(i) if classes[i] != classes[j]
                and nd.similarity(texts[i], texts[j]) >= 0.8}
    assert expected and {(max(r), min(r)) for r in found} == expected
