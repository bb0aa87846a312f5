"""Benchmark decontamination: find and remove test items that leaked into training documents.

Every window of ten consecutive words of a benchmark item is hashed. The hashes are broadcast in blocks
of bounded size, and each document is scanned once for each block, with rolling hashes over whole
texts. Each place whose hash is known is verified word for word, so a hash collision never counts.
There is no shuffle: a document's marks travel with its row from one block to the next.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from openitems.llm import hashing, tables

#: Letters, digits and everything beyond ASCII; A-Z are lower-cased first.
WORD_BYTES = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
#: Bytes of benchmark text behind one broadcast; a larger benchmark is searched in several blocks.
BROADCAST_BYTES = 8 << 20

_MARKS = "__leaked"
_ADDED = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("leaked", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                      T.StructField("length", T.LongType())]))),
    T.StructField("item_ids", T.ArrayType(T.LongType())),
    T.StructField("clean_text", T.StringType())])


class _Text:
    """Lower-cased words of a batch of texts."""

    def __init__(self, column: pa.Array) -> None:
        self.raw, self.offsets = tables.text_buffer(column)
        self.data = _LOWER[self.raw]
        self.starts, self.ends, self.firsts = hashing.words(self.data, self.offsets, WORD_BYTES)
        self.sums = hashing.prefix_sums(hashing.word_hashes(self.data, self.starts, self.ends))

    def phrase(self, window: int, size: int) -> bytes:
        data = self.data
        return b" ".join(data[a:b].tobytes() for a, b in zip(self.starts[window:window + size],
                                                             self.ends[window:window + size]))


class _Windows:
    """The windows of a block of benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[int | None, str | None]], size: int) -> None:
        text = _Text(pa.array([t for _, t in items], pa.string()))
        found: dict[int, dict[int, dict[bytes, set]]] = defaultdict(lambda: defaultdict(dict))
        for i, (item, _) in enumerate(items):
            first, end = int(text.firsts[i]), int(text.firsts[i + 1])
            length = min(size, end - first)
            if length:
                at = np.arange(first, end - length + 1)
                for window, key in zip(at, hashing.stretch_hashes(text.sums, at, at + length).tolist()):
                    found[length][key].setdefault(text.phrase(window, length), set()).add(item)
        self.by_length = {n: (np.array(sorted(keys), np.uint64), dict(keys))
                          for n, keys in found.items()}

    def hits(self, text: _Text) -> Iterator[tuple[int, int, set]]:
        """Verified places: first word, number of words, items."""
        for length, (keys, phrases) in self.by_length.items():
            windows = hashing.window_starts(text.firsts, length)
            hashes = hashing.stretch_hashes(text.sums, windows, windows + length)
            # A bit table throws out nearly all windows before the exact search.
            table = np.zeros(1 << 20, bool)
            table[keys >> np.uint64(44)] = True
            maybe = np.flatnonzero(table[hashes >> np.uint64(44)])
            maybe = maybe[tables.contained(hashes[maybe], keys)]
            for window, key in zip(windows[maybe].tolist(), hashes[maybe].tolist()):
                items = phrases[key].get(text.phrase(window, length))
                if items:
                    yield window, length, items


def _item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple]]:
    """The benchmark's items in blocks of bounded size; only one block at a time is held."""
    block, size = [], 0
    for row in benchmark.select(item_id, text).toLocalIterator():
        block.append((row[0], row[1]))
        size += len((row[1] or "").encode())
        if size >= BROADCAST_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def mark_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                         item_id: str = "item_id", item_text: str = "text",
                         size: int = 10) -> DataFrame:
    """Mark every word of a document inside any occurrence of a window of a benchmark item.

    A window is ``size`` consecutive words; an item with fewer words, but not none, is one window.
    Returns the rows of ``docs`` with ``n_words``, ``leaked`` (stretches of words, counted from 0),
    ``item_ids`` (of the items with occurring windows, each once) and ``clean_text`` (the text without
    the leaked stretches). Columns of these names are replaced. A null text has no words; an item
    without an id marks words but is not listed; an empty benchmark marks nothing.
    """
    docs = tables.without(docs, *_ADDED.names)
    marks = "array<struct<start:bigint,length:bigint,items:array<bigint>>>"
    marked = docs.withColumn(_MARKS, F.expr(f"cast(array() as {marks})"))
    schema = marked.schema

    def scan(windows):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in tables.slices(batch, text):
                    own = _Text(rows.column(rows.schema.get_field_index(text)))
                    places: dict[int, list] = defaultdict(list)
                    for window, length, items in windows.value.hits(own):
                        row = int(np.searchsorted(own.firsts, window, "right")) - 1
                        places[row].append({"start": window - int(own.firsts[row]), "length": length,
                                            "items": sorted(x for x in items if x is not None)})
                    if places:
                        column = rows.column(rows.num_columns - 1)
                        values = column.to_pylist()
                        for row, more in places.items():
                            values[row] = values[row] + more
                        rows = rows.set_column(rows.num_columns - 1, rows.schema.field(_MARKS),
                                               pa.array(values, column.type))
                    yield rows
        return run

    for items in _item_blocks(benchmark, item_id, item_text):
        windows = docs.sparkSession.sparkContext.broadcast(_Windows(items, size))
        marked = marked.mapInArrow(scan(windows), schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in tables.slices(batch, text):
                yield _finished(rows, text)

    return marked.mapInArrow(finish, T.StructType([*docs.schema.fields, *_ADDED.fields]))


def _finished(rows: pa.RecordBatch, text: str) -> pa.RecordBatch:
    column = rows.column(rows.schema.get_field_index(text))
    own = _Text(column)
    spans, items, texts = [], [], {}
    for i, marks in enumerate(rows.column(rows.num_columns - 1)):
        if not len(marks):
            spans.append([])
            items.append([])
            continue
        marks = marks.as_py()
        first, end = int(own.firsts[i]), int(own.firsts[i + 1])
        hit = np.zeros(end - first + 2, np.int8)
        for m in marks:
            hit[m["start"] + 1:m["start"] + 1 + m["length"]] = 1
        edges = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
        spans.append([{"start": int(a), "length": int(b - a)} for a, b in edges])
        items.append(sorted({x for m in marks for x in m["items"]}))
        at, pieces = int(own.offsets[i]), []
        for a, b in edges:
            pieces.append(own.raw[at:own.starts[first + a]].tobytes())
            at = int(own.ends[first + b - 1])
        texts[i] = b"".join([*pieces, own.raw[at:own.offsets[i + 1]].tobytes()]).decode()
    clean = column
    if texts:
        values = column.to_pylist()
        for i, value in texts.items():
            values[i] = value
        clean = pa.array(values, column.type)
    leaked = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
    return pa.RecordBatch.from_arrays(
        [*rows.columns[:-1], pa.array(np.diff(own.firsts).astype(np.int64)), leaked,
         pa.array(items, pa.list_(pa.int64())), clean],
        [*rows.schema.names[:-1], *_ADDED.names])


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and which items those are."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    found = mark_benchmark_leaks(docs, spark.read.parquet(f"{location}/benchmark.parquet"))
    n_hit = F.aggregate("leaked", F.lit(0).cast("long"), lambda n, x: n + x["length"])
    ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
