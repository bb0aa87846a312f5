"""Packing: tokens as the tokenizer gives them, every piece placed, sequences nearly full."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from openitems.llm import packing


@pytest.mark.parametrize("seed", range(6))
def test_best_two_fit(seed):
    rng = np.random.default_rng(seed)
    capacity = 200
    lengths = [rng.integers(1, 60, 800), rng.integers(1, 201, 500), rng.integers(60, 110, 300),
               np.full(50, 200), np.full(7, 67), rng.integers(1, 2, 3)][seed]
    sequence, offset = packing.best_two_fit(lengths, capacity)
    by = defaultdict(list)
    for s, o, n in zip(sequence, offset, lengths):
        by[s].append((o, n))
    for places in by.values():
        at = 0
        for o, n in sorted(places):
            assert o == at
            at += n
        assert at <= capacity
    if seed < 2:
        assert len(by) <= lengths.sum() / capacity * (1.01 if seed == 0 else 1.1) + 1


def test_two_smaller_pieces_replace_one():
    sequence, _ = packing.best_two_fit(np.array([60, 35, 20, 20, 60]), 100)
    assert len(set(sequence)) == 2
    assert sequence[2] == sequence[3] != sequence[1]


def test_tokens_and_places(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(1)
    # Invented texts with separators and signs on which a tokenizer could trip.
    parts = ["It's", "DON'T", "né", "é", "́x", "\xa0", "\x85", "\x1c", "\x0b", " ", "日本",
             "12.5", "<|endoftext|>", "<|endof", "ΣΣ", "İ", "...", "a" * 50, "\U0001f600", "\x00"]
    texts = [None, "", " \n", *["".join(rng.choice(parts) + rng.choice(["", " ", "\n", "\t ", "\x0b", "\x0c"])
                                        for _ in range(rng.randint(1, 60))) for _ in range(200)]]
    docs = spark.createDataFrame([(i if i % 7 else None, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, piece int")
    got = packing.packed_sequences(docs.repartition(3), path, capacity=64, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted((i if i % 7 else -1, k // 64, k, zlib.crc32(np.array(ids[k:k + 64], "<u4").tobytes()))
                  for i, t in enumerate(texts)
                  for ids in [tokenizer.encode(t or "", add_special_tokens=False).ids + [1]]
                  for k in range(0, len(ids), 64))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.piece, r.start, r.ids_crc32)
                  for r in got) == want
    by = defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        by[r.sequence_id].append((r.offset, r.length))
    for places in by.values():
        ends = [o + n for o, n in sorted(places)]
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.packed_sequences(docs.limit(0), path).collect() == []
