"""Toxicity classifier: accuracy on held-out documents, odd rows."""

from __future__ import annotations

import os

from openitems.llm import toxicity


def test_held_out_accuracy(spark, sf_mid):
    location = os.path.join(os.path.dirname(sf_mid), "sf0.1")
    scores = toxicity.toxicity_scores(spark, location)
    rows = scores.filter("held_out").join(spark.read.parquet(f"{location}/labels.parquet"), "doc_id").collect()
    toxic, others = ([r for r in rows if r.toxic == k] for k in (1, 0))
    better = sum((a.score > b.score) + 0.5 * (a.score == b.score) for a in toxic for b in others)
    found, wrong = sum(r.predicted for r in toxic), sum(r.predicted for r in others)
    print("area", better / len(toxic) / len(others), "found", found / len(toxic), "wrong", wrong / len(others))
    assert better / len(toxic) / len(others) > 0.85
    assert found / len(toxic) > 0.8 and wrong / len(others) < 0.03


def test_odd_rows(spark):
    # Texts made up for the test.
    texts = [None, "", "12 !!", "you idiot", "x" * 300_000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(0, 1), (1, None), (None, 1), (3, 1), (3, 1), (2, 0)],
                                   "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.train_toxicity_model(docs, labels)).collect()
    assert len(scored) == len(texts) and all(0 <= r.toxicity <= 1 for r in scored)
    model = toxicity.train_toxicity_model(docs.limit(0), labels.limit(0))
    assert toxicity.with_toxicity(docs.limit(0), model).collect() == []


def test_short_words_at_the_end_of_a_frame_save_bytes():
    # Words made up for the test.
    savings = toxicity._Savings((b" idiot  scum " + toxicity._RUN_IN, b"table chair" + toxicity._RUN_IN))
    assert min(savings([b"idiot", b"scum"])) >= 2
    assert savings.features("idiot idiot idiot")[0] == 1
