"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised once into pieces of at most one sequence. Pieces are then dealt into groups
of bounded size, and each group is packed on its own by *best-two-fit*: fill a sequence greedily with
the largest pieces that still fit, then see whether its smallest piece can give way to two unpacked
ones that fill the enlarged gap more tightly. A group can waste part of one sequence at its end, so
with tens of thousands of pieces each, the groups cost next to nothing against packing all at once.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openitems.llm import tables

#: Pieces that one task packs together.
GROUP_PIECES = 30_000
#: Distinct words whose ids a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset for each piece; no length may exceed ``capacity`` or be below 1."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    left = counts.tolist()
    below = list(range(-1, capacity))  # where to look on when a length has run out

    def largest(limit: int) -> int:
        """The largest length at hand up to ``limit``, or 0."""
        passed = []
        while limit and not left[limit]:
            passed.append(limit)
            limit = below[limit]
        for length in passed:
            below[length] = limit
        return limit

    bins: list[list[int]] = []
    top = largest(capacity)
    while top:
        chosen, gap = [], capacity
        while size := largest(gap):
            chosen.append(size)
            left[size] -= 1
            counts[size] -= 1
            gap -= size
        if gap and len(chosen) > 1:
            smallest = chosen[-1]
            room = gap + smallest
            pair = _closest_pair(counts, gap, room)
            if pair and sum(pair) > smallest:
                chosen[-1:] = pair
                for size, change in ((smallest, 1), (pair[0], -1), (pair[1], -1)):
                    left[size] += change
                    counts[size] += change
                # A length that had run out is at hand again.
                if left[smallest] == 1:
                    below[:] = range(-1, capacity)
        bins.append(chosen)
        top = largest(capacity)
    sizes = np.array([s for b in bins for s in b], np.int64)
    sequence = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    offset = np.concatenate([np.cumsum([0, *b[:-1]]) for b in bins]) if bins else sizes
    placed, pieces = np.argsort(sizes, kind="stable"), np.argsort(lengths, kind="stable")
    out = np.empty((2, len(lengths)), np.int64)
    out[0, pieces], out[1, pieces] = sequence[placed], offset[placed]
    return out[0], out[1]


def _closest_pair(counts: np.ndarray, gap: int, room: int) -> list[int] | None:
    """Two unpacked lengths with the largest sum up to ``room``; all at hand are above ``gap``."""
    at_hand = np.flatnonzero(counts[gap + 1:room - gap]) + gap + 1
    if not len(at_hand):
        return None
    partner = np.searchsorted(at_hand, room - at_hand, "right") - 1
    own = np.arange(len(at_hand))
    partner -= (partner == own) & (counts[at_hand] < 2)  # one piece can't be used twice
    sums = np.where(partner >= 0, at_hand + at_hand[partner], 0)
    best = int(np.argmax(sums))
    return [int(at_hand[best]), int(at_hand[partner[best]])] if sums[best] else None


class _Words:
    """Ids of words, as little-endian 32-bit numbers, each tokenised once while it is remembered.

    The tokenizer drops white space and never looks across it, so the ids of a text are those of its
    words. It also parts letters from the punctuation after them, so most new words are known ones
    with another ending.
    """

    _ENDING = re.compile(rb"(.*[0-9A-Za-z])([.,;:!?#$%&*]+)", re.DOTALL)

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {}

    def ids(self, text: bytes) -> bytes:
        words = text.split()
        new = {w for w in words if w not in self.words}
        if new:
            if len(self.words) > REMEMBERED_WORDS:
                self.words.clear()
                new = set(words)
            split = {w: m.groups() if (m := self._ENDING.fullmatch(w)) else (w,) for w in new}
            wanted = {part for parts in split.values() for part in parts}
            if len(self.parts) > 2 * REMEMBERED_WORDS:
                self.parts.clear()
            self._tokenise([p for p in wanted if p not in self.parts])
            for word, parts in split.items():
                self.words[word] = b"".join(map(self.parts.__getitem__, parts))
        return b"".join(map(self.words.__getitem__, words))

    def forget(self) -> None:
        self.words.clear()
        self.parts.clear()

    def _tokenise(self, parts: list[bytes]) -> None:
        """Words of letters alone go in as one text, and are told apart by the tokens that end words."""
        texts = [p.decode() for p in parts]
        plain = [unicodedata.normalize("NFC", t).lower().isalpha() for t in texts]
        letters = [i for i, p in enumerate(plain) if p]
        ids = np.array(self.tokenizer.encode(" ".join(texts[i] for i in letters),
                                             add_special_tokens=False).ids, "<u4")
        cuts = np.flatnonzero(self.ends[ids]) + 1
        if len(cuts) == len(letters):
            raw, at = ids.tobytes(), [0, *(4 * cuts).tolist()]
            self.parts.update(zip([parts[i] for i in letters],
                                  [raw[a:b] for a, b in zip(at, at[1:])]))
            rest = [i for i, p in enumerate(plain) if not p]
        else:  # a tokenizer that does not mark ends of words
            rest = range(len(parts))
        for i, found in zip(rest, self.tokenizer.encode_batch([texts[i] for i in rest],
                                                              add_special_tokens=False)):
            self.parts[parts[i]] = np.array(found.ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> _Words:
    """Loaded once for all tasks that a Python process runs."""
    return _Words(path)


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                     doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` and place them in sequences of at most ``capacity`` tokens.

    ``tokenizer``: a tokenizer file whose tokens never span white space. Every document ends with
    ``end_id``; a null or empty text is that id alone. Only documents longer than a sequence are cut.
    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset``, and ``ids`` if asked for. Repeated rows are
    packed as often as they occur; an empty table gives an empty result.
    """
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        dealt = TaskContext.get().partitionId() * 7919
        words = _tokenizer(tokenizer)
        for batch in batches:
            for rows in tables.slices(batch, "text"):
                data, offsets = tables.text_buffer(rows.column(1))
                raw, at = data.tobytes(), offsets.tolist()
                out = []
                for i, (first, last) in enumerate(zip(at, at[1:])):
                    ids = words.ids(raw[first:last]) + end
                    for k in range(0, len(ids), width):
                        part = ids[k:k + width]
                        out.append((i, k // width, k // 4, len(part) // 4, zlib.crc32(part),
                                    part if with_ids else None))
                row, piece, start, length, crc, ids = zip(*out)
                yield pa.record_batch({
                    "doc_id": rows.column(0).take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64()),
                    "dealt": pa.array(np.arange(dealt, dealt + len(out))),
                    "ids": pa.array(ids, pa.binary())})
                dealt += len(out)
        # The process lives on and may run other jobs next, which need the memory.
        words.forget()

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = best_two_fit(table.column("length").to_numpy(), capacity)
        first = table.column("dealt")[0].as_py() % groups << 32
        table = table.drop_columns(["dealt"])
        return table.append_column("sequence_id", pa.array(sequence + first)).append_column(
            "offset", pa.array(offset))

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
    pieces = tables.stored(source.mapInArrow(tokenise, columns + "dealt long, ids binary"))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    packed = pieces.groupBy((F.col("dealt") % groups).alias("group")).applyInArrow(
        pack, columns + "ids binary, sequence_id long, offset long")
    return packed if with_ids else packed.drop("ids")


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where each document stands when the corpus is packed into sequences of 4096 tokens."""
    return packed_sequences(spark.read.parquet(f"{location}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
