"""Quality classifier: accuracy on held-out rows of invented and of given documents, odd rows."""

from __future__ import annotations

import numpy as np

from openitems.llm import quality


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((6000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = quality.fit_boosted_trees(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.97
    assert quality.fit_boosted_trees(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_held_out_accuracy(spark, sf_mid):
    scores = quality.quality_scores(spark, sf_mid)
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    rows = scores.filter("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        found = [r.predicted == label for r in rows if r.quality == label]
        assert sum(found) / len(found) > 0.75
    assert scores.count() == spark.read.parquet(f"{sf_mid}/documents.parquet").count()


def test_odd_rows(spark):
    # Texts made up for the test.
    texts = [None, "", "\n\n", "word", "x" * 300_000, "one\none\none"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(0, 1), (1, None), (None, 1), (3, 0), (3, 0), (5, 1)],
                                   "doc_id long, quality int")
    scored = quality.with_quality(docs, quality.train_quality_model(docs, labels)).collect()
    assert len(scored) == len(texts) and all(0 <= r.score <= 1 for r in scored)
    model = quality.train_quality_model(docs.limit(0), labels.limit(0))
    assert quality.with_quality(docs.limit(0), model).collect() == []
