"""The corpus pipeline, stage by stage, over documents with something for each stage to find."""

from __future__ import annotations

import random

import corpus_pipeline


def made_up(seed=1):
    """Texts invented for the test: harmful words, copies, shared passages, a benchmark item, odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    docs = {i: prose(rng.randint(60, 120)) for i in range(300)}
    labels = [(i, 1, 0) for i in range(0, 150)]
    for i in range(400, 500):
        words = prose(80).split()
        for _ in range(4):
            words.insert(rng.randrange(80), rng.choice(["vrokzut", "qwarblix", "zzunkwert"]))
        docs[i] = " ".join(words)
        labels += [(i, 0, 1)] if i < 480 else []
    item, passage = prose(14), prose(60)
    docs |= {600: docs[200], 601: docs[201] + " end", 610: f"{prose(50)} {passage} {prose(40)}",
             611: f"{prose(30)} {passage} {prose(50)}", 620: f"{prose(50)} {item} {prose(50)}",
             630: None, 631: "", 632: " ".join(rng.choices(vocabulary, k=60_000))}
    return [(i, t) for i, t in docs.items()], labels, [(7, item), (None, None)]


def test_each_stage(spark, tmp_path):
    docs, labels, benchmark = made_up()
    docs.append(docs[0])  # a row that is there twice
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write([(i, t, "en", None, len(t or "")) for i, t in docs],
          "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write(labels, "doc_id long, quality int, toxic int", "labels")
    write(benchmark, "item_id long, text string", "benchmark")
    left, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = left.columns
        left = corpus_pipeline.tables.stored(stage(spark, left, str(tmp_path)))
        kept[name] = [r.doc_id for r in left.select("doc_id").collect()]
        if name == "repeated_passages":
            texts = {r.doc_id: r for r in left.collect()}
        assert name == "packing" or left.columns == columns
    gone = lambda after, before: {*kept[before]} - {*kept[after]}
    clean = {i for i, _ in docs if i < 400}
    assert clean <= {*kept["toxicity"]} and len({*kept["toxicity"]} & {*range(400, 500)}) <= 5
    assert gone("near_duplicates", "toxicity") == {600, 601}
    assert kept["near_duplicates"].count(0) == 1
    given = dict(docs)
    for i in (610, 611):
        assert len(texts[i].text.split()) == len(given[i].split()) - 60 and texts[i].n_chars == len(texts[i].text)
    assert all(texts[i].text == given[i] for i in texts if i not in (610, 611))
    assert gone("benchmark_leaks", "repeated_passages") == {620}
    assert {*kept["packing"]} == {*kept["benchmark_leaks"]}
    assert left.groupBy("sequence_id").agg({"length": "sum"}).agg({"sum(length)": "max"}).first()[0] <= 4096
