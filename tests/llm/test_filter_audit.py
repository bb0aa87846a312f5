"""Filter interactions against a plain loop over documents and orders."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from openitems.llm import filter_audit

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failures(rows):
    """Letters of the filters that each (doc_id, text) fails, judged one text at a time."""
    out = []
    for doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A"} if len(words) < 50 else set()
        failed |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
        failed |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        if any(d is not None and doc_id is not None and d < doc_id and (t or "") == text for d, t in rows):
            failed |= {"E"}
        out.append(failed)
    return out


def brute_force(rows, labels):
    """``rows``: (doc_id, text, source); ``labels``: doc_id to (quality, toxic)."""
    failed = failures([r[:2] for r in rows])
    parts = [r[2] or "" for r in rows]
    out, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in set(parts):
            left = [i for i, p in enumerate(parts) if p == part]
            everyone = list(left)
            for step, letter in enumerate(order, 1):
                removed = [i for i in left if letter in failed[i]]
                kept = [i for i in left if letter not in failed[i]]
                label = lambda k: sum(labels.get(rows[i][0], (0, 0))[k] == 1 for i in removed)
                out[part, order, step] = [
                    len(kept), len(removed), sum(letter in failed[i] for i in everyone) - len(removed),
                    sum(failed[i] == {letter} for i in everyone), label(0), label(1)]
                shapley[part, letter] += len(removed)
                left = kept
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def result(df, part="part"):
    rows = df.collect()
    found = {(r[part], r.filter_order, r.step): (*[r[c] for c in COUNTS], r.shapley) for r in rows}
    assert len(found) == len(rows)
    return found


def test_whole_tables(spark, odd):
    docs = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality, r.toxic)
              for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    assert result(filter_audit.filter_audit(spark, odd)) == brute_force(docs, labels)


def test_odd_texts(spark):
    plain = " ".join(f"word{i}" for i in range(50))
    rows = [(1, plain), (2, plain), (3, None), (4, ""), (5, " \t\n"), (6, "\x0b" + plain + "\r\n"),
            (7, "A" + plain), (8, plain + " #"), (9, "x " * 40_000), (None, plain), (10, "É" * 60),
            (1, plain), (11, plain.replace(" ", " ")), (12, "AB CD"), (13, plain + "\x1c")]
    docs = spark.createDataFrame([(i, t, "gone", "a") for i, t in rows],
                                 "doc_id long, text string, failed string, `so.urce` string")
    got = filter_audit.with_failures(docs)
    assert got.columns == ["doc_id", "so.urce", "failed"]
    want = Counter((i, sum(1 << "ABCDE".index(x) for x in f)) for (i, _), f in zip(rows, failures(rows)))
    assert Counter((r.doc_id, r.failed) for r in got.collect()) == want


def test_other_filters(spark):
    seen = spark.createDataFrame([(None, 0, None, True), ("", 3, True, None), ("", 2, True, True), ("b", 1, False, False)],
                                 "part string, failed int, good boolean, toxic boolean")
    got = result(filter_audit.filter_interactions(seen, "XY"))
    assert got == {("", "XY", 1): (2, 1, 0, 0, 1, 0, 1), ("", "XY", 2): (1, 1, 1, 1, 1, 1, 3),
                   ("", "YX", 1): (1, 2, 0, 1, 2, 1, 3), ("", "YX", 2): (1, 0, 1, 0, 0, 0, 1),
                   ("b", "XY", 1): (0, 1, 0, 1, 0, 0, 2), ("b", "XY", 2): (0, 0, 0, 0, 0, 0, 0),
                   ("b", "YX", 1): (1, 0, 0, 0, 0, 0, 0), ("b", "YX", 2): (0, 1, 0, 1, 0, 0, 2)}
    assert filter_audit.filter_interactions(seen.limit(0), "XY").collect() == []
    with pytest.raises(ValueError):
        filter_audit.filter_interactions(seen, "XX")
