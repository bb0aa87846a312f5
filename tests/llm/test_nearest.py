"""Nearest neighbours: recall against an exhaustive search, exact scores, odd vectors."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

from openitems.llm import nearest


def exhaustive(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    out = {}
    for query in queries:
        score = x @ x[np.flatnonzero(ids == query)[0]]
        score[ids == query] = -2
        out[query] = ids[np.argsort(-score, kind="stable")[:k]].tolist()
    return out


def test_recall(spark, sf_mid):
    location = os.path.join(os.path.dirname(sf_mid), "sf0.1")
    table = spark.read.parquet(f"{location}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.orderBy("vec_id").collect()]
    queries = [i for i, _ in rows if i % 4 == 0]
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(table, table.filter("vec_id % 4 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
        assert r["rank"] == len(found[r.query_id])
    want = exhaustive(rows, queries, 5)
    assert found.keys() == want.keys()
    assert sum(len({*found[q]} & {*want[q]}) for q in want) >= 0.9 * 5 * len(want)


def test_few_vectors_are_verified():
    x = np.random.default_rng(3).normal(size=(8_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    verified = 0
    for query, steps in enumerate(nearest.CollisionIndex(x).widening(x[:50])):
        score = np.zeros(0)
        for radius, found in steps:
            verified += len(found)
            score = np.sort(np.append(score, x[found] @ x[query]))
            if len(score) > 5 and score[-6] >= 1 - radius ** 2 / 2:
                break
    assert verified < 0.25 * 50 * len(x)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [None, 1.0]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, []), (9, [1.0, 1.0]), (None, [1.0, 0.0]),
            (10, [3.0, 0.0]), (11, [1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame([(i, v, "kept") for i, v in rows],
                                    "vec_id long, embedding array<double>, score string")
    got = nearest.nearest_neighbours(vectors, vectors.filter("vec_id in (1, 3, 11)")).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(1, 1, 2), (1, 2, 10), (1, 3, 9)]
    assert abs(got[2].score - 0.5 ** 0.5) < 1e-15
    assert nearest.nearest_neighbours(vectors.limit(0), vectors).collect() == []
