"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from openitems.llm import vector_duplicates


def brute_force(rows, least=0.95):
    """``rows``: (vec_id, vector), all usable; counts of links and smallest ids of components."""
    x = np.array([v for _, v in rows], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    same = x @ x.T >= least
    np.fill_diagonal(same, False)
    name = np.array([i for i, _ in rows])
    while True:
        smaller = np.minimum(name, np.where(same, name, name.max()).min(axis=1))
        if (smaller == name).all():
            return {i: (int(n), int(c), i == c) for (i, _), n, c in zip(rows, same.sum(axis=1), name)}
        name = smaller


def result(df):
    rows = df.collect()
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows}
    assert len(found) == len(rows)
    return found


def made_up(rng, length=24):
    """Random directions, some with copies of different closeness: the widest are links in part only."""
    x = [rng.normal(size=(900, length))]
    for copies, noise in ((400, 0.02), (150, 0.12), (60, 0.2), (30, 0.23)):
        x.append(rng.normal(size=length) * (1 + rng.random((copies, 1))))
        x[-1] += noise * np.linalg.norm(x[-1], axis=1)[:, None] * rng.normal(size=(copies, length)) / length ** 0.5
    for pair in range(40):
        one = rng.normal(size=length)
        x += [one[None], (one + 0.2 * rng.normal(size=length))[None]]
    x = np.concatenate(x)
    return [(int(i), v) for i, v in zip(rng.permutation(len(x)) * 3, x.tolist())]


def test_all_links(spark, monkeypatch):
    # Small cells, so that copies meet only by way of the neighbour graph, as in large tables.
    monkeypatch.setattr(vector_duplicates, "CELL", 200)
    rows = made_up(np.random.default_rng(5))
    want = brute_force(rows)
    got = result(vector_duplicates.near_duplicate_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>")))
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _, _ in got.values()) >= 0.98 * sum(n for n, _, _ in want.values())
    assert sum(got[i] == want[i] for i in want) >= 0.98 * len(want)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 0.0]), (3, [2.0, 0.0]), (9, [1.0, 0.1]), (7, None), (8, []), (10, [0.0, 0.0]), (11, [None, 1.0]),
            (12, [nan, 1.0]), (13, [inf, 1.0]), (14, [1.0]), (15, [0.0, 1.0]), (16, [1e300, 0.0]), (17, [1e-300, 0.0])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, row int")
    got = result(vector_duplicates.near_duplicate_vectors(vectors))
    alone = {i: (0, i, True) for i in (7, 8, 10, 11, 12, 13, 14, 15)}
    assert got == alone | {i: (4, 3, i == 3) for i in (3, 5, 9, 16, 17)}
    assert result(vector_duplicates.near_duplicate_vectors(vectors.limit(0))) == {}
    again = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (None, [2.0])], "vec_id long, embedding array<double>")
    rows = vector_duplicates.near_duplicate_vectors(again).orderBy("vec_id").collect()
    assert [tuple(r) for r in rows] == [(None, 2, 1, False), (1, 2, 1, True), (1, 2, 1, True)]
