"""Removal of long passages that occur more than once in a corpus.

Windows of consecutive words are the edges of a de Bruijn graph. Its nonbranching paths are compacted
before anything is compared one by one:

1. Each document's edges are cut into runs that share an *anchor* (the smallest word k-mer within a
   window), as graph compactors partition their k-mers. A run is one row of two hashes, about a
   fifteenth of the windows.
2. Runs meet by anchor. A run that occurs again is a nonbranching repeated path: all its windows
   repeat, and it is settled as a whole. An anchor with different runs is a branching place; only
   there single windows matter, from one copy of each run.
3. The windows at branching places meet by hash, and those that occur again are taken back to their
   source coordinates, where the document's own words are marked.

Documents stay packed in stored blocks, so every place is (block, word) and no step groups documents.
Keys meet in buckets to which a block sends each key at most twice: a passage in a third of all
documents costs a bucket two keys from each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from openitems.llm import hashing, tables

#: Words are separated by these characters alone: space, tab, line feed and their like.
WORD_BYTES = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
_RUN = np.dtype([("anchor", np.uint64), ("run", np.uint64)])


def _at_most_twice(keys: np.ndarray) -> np.ndarray:
    """Sorted keys, none more than twice: enough to know what repeats."""
    keys = np.sort(keys)
    keep = np.ones(len(keys), bool)
    keep[2:] = keys[2:] != keys[:-2]
    return keys[keep]


class _Windows:
    """Words of one block, and the runs of its windows."""

    def __init__(self, rows: pa.RecordBatch, text: str, size: int, anchor: int) -> None:
        self.data, self.offsets = tables.text_buffer(rows.column(rows.schema.get_field_index(text)))
        self.starts, self.ends, self.firsts = hashing.words(self.data, self.offsets, WORD_BYTES)
        self.size = size
        self.sums = hashing.prefix_sums(hashing.word_hashes(self.data, self.starts, self.ends))
        windows = hashing.window_starts(self.firsts, size)
        self.start, self.count, self.anchor, self.run = hashing.anchored_runs(
            self.sums, windows, size, anchor)

    def in_runs(self, chosen: np.ndarray) -> np.ndarray:
        """Starts of all windows of the chosen runs."""
        start, count = self.start[chosen], self.count[chosen]
        first = np.cumsum(count) - count
        return np.arange(count.sum()) - np.repeat(first - start, count)

    def hashes(self, windows: np.ndarray) -> np.ndarray:
        return hashing.stretch_hashes(self.sums, windows, windows + self.size)


def _settle_runs(table: pa.Table) -> pa.Table:
    """One bucket's runs: which repeat as a whole, and which must be looked at window by window."""
    keys, row = tables.keyed_arrays(table, _RUN)
    order = np.lexsort((row, keys["run"], keys["anchor"]))
    anchor, run, row = keys["anchor"][order], keys["run"][order], row[order]
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new_run = new_anchor | np.append(True, run[1:] != run[:-1])
    kind = np.cumsum(new_run) - 1
    repeats = np.bincount(kind)[kind] > 1
    group = np.cumsum(new_anchor) - 1
    branching = np.bincount(group, new_run)[group] > 1
    pieces = []
    for found in (repeats, branching & new_run):  # of a repeated run, its first copy speaks for all
        at, values = row[found], run[found]
        by_row = np.argsort(at, kind="stable")
        pieces.append(np.split(values[by_row], np.cumsum(np.bincount(at, minlength=len(table)))[:-1]))
    keep = [i for i in range(len(table)) if len(pieces[0][i]) or len(pieces[1][i])]
    return pa.table({"block": table.column("block").take(pa.array(keep, pa.int64())),
                     "whole": pa.array([pieces[0][i].tobytes() for i in keep], pa.binary()),
                     "single": pa.array([pieces[1][i].tobytes() for i in keep], pa.binary())})


def _repeated_keys(table: pa.Table) -> pa.Table:
    """One bucket's window hashes that occur more than once, for each block that has them."""
    keys, row = tables.keyed_arrays(table, np.uint64)
    order = np.argsort(keys, kind="stable")
    keys, row = keys[order], row[order]
    same = keys[1:] == keys[:-1]
    again = np.append(same, False) | np.append(False, same)
    by_row = np.argsort(row[again], kind="stable")
    values = np.split(keys[again][by_row],
                      np.cumsum(np.bincount(row[again], minlength=len(table)))[:-1])
    keep = [i for i, x in enumerate(values) if len(x)]
    return pa.table({"block": table.column("block").take(pa.array(keep, pa.int64())),
                     "repeated": pa.array([values[i].tobytes() for i in keep], pa.binary())})


def without_repeated_passages(docs: DataFrame, text: str = "text", size: int = 35,
                              anchor: int = 8) -> DataFrame:
    """Mark every word covered by a window of ``size`` words that also starts anywhere else.

    Windows are judged on the input, so every copy of a passage goes, the first one too. Returns the
    rows of ``docs`` with ``n_words``, ``n_removed``, ``removed`` (stretches of words, counted from 0)
    and ``kept_text``, the remaining words joined by one space. Columns of these names are replaced.
    A null text has no words. Repeated rows count as copies of each other. An empty table gives an
    empty result.
    """
    docs = tables.without(docs, "n_words", "n_removed", "removed", "kept_text")
    blocks = tables.in_blocks(docs, text)
    buckets = tables.bucket_count(blocks)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                own = _Windows(tables.block_rows(rows), text, size, anchor)
                keys = np.empty(len(own.run), _RUN)
                keys["anchor"], keys["run"] = own.anchor, own.run
                keys = keys[np.lexsort((keys["run"], keys["anchor"]))]
                keep = np.ones(len(keys), bool)
                keep[2:] = keys[2:] != keys[:-2]
                keys = keys[keep]
                yield tables.keyed_rows(block, keys, keys["anchor"], buckets)

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows, single in zip(batch.column("block").to_pylist(), batch.column("rows"),
                                           batch.column("single")):
                wanted = tables.gathered(single, np.uint64)
                if len(wanted):
                    own = _Windows(tables.block_rows(rows), text, size, anchor)
                    chosen = tables.contained(own.run, wanted)
                    # One copy of each run is enough here too.
                    first = np.zeros(len(own.run), bool)
                    first[np.unique(own.run, return_index=True)[1]] = True
                    keys = _at_most_twice(own.hashes(own.in_runs(chosen & first)))
                    yield tables.keyed_rows(block, keys, keys >> np.uint64(8), buckets)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, whole, single, repeated in zip(*(batch.column(c) for c in (
                    "rows", "whole", "single", "repeated"))):
                rows = tables.block_rows(rows)
                own = _Windows(rows, text, size, anchor)
                settled = tables.contained(own.run, tables.gathered(whole, np.uint64))
                windows = own.in_runs(settled)
                if len(keys := tables.gathered(repeated, np.uint64)):
                    open_ = own.in_runs(~settled & tables.contained(
                        own.run, tables.gathered(single, np.uint64)))
                    windows = np.concatenate(
                        (windows, open_[tables.contained(own.hashes(open_), keys)]))
                yield _result(rows, own, hashing.covered(windows, size, len(own.starts)))

    settled = tables.stored(blocks.select("block", "rows").mapInArrow(runs, tables.KEYED)
                            .groupBy("bucket").applyInArrow(
                                _settle_runs, "block long, whole binary, single binary"))
    repeated = (tables.joined_bytes(blocks, settled.filter(F.length("single") > 0), "single")
                .mapInArrow(branches, tables.KEYED)
                .groupBy("bucket").applyInArrow(_repeated_keys, "block long, repeated binary"))
    found = settled.withColumn("repeated", F.lit(None).cast("binary")).unionByName(
        repeated.selectExpr("block", "cast(null as binary) whole", "cast(null as binary) single",
                            "repeated"))
    schema = T.StructType([*docs.schema.fields, *_ADDED.fields])
    return tables.joined_bytes(blocks, found, "whole", "single", "repeated").mapInArrow(marked, schema)


_ADDED = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
    T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                       T.StructField("length", T.LongType())]))),
    T.StructField("kept_text", T.StringType())])


def _result(rows: pa.RecordBatch, own: _Windows, gone: np.ndarray) -> pa.RecordBatch:
    """The block's rows with what was removed from each and the words that stay."""
    n_words = np.diff(own.firsts)
    before = np.concatenate(([0], np.cumsum(gone)))
    n_removed = np.diff(before[own.firsts])
    edge = np.zeros(len(gone) + 1, bool)
    edge[own.firsts] = True
    first = np.flatnonzero(gone & (np.append(True, ~gone[:-1]) | edge[:-1])) if len(gone) else gone
    last = np.flatnonzero(gone & (np.append(~gone[1:], True) | edge[1:])) + 1 if len(gone) else gone
    texts, data = [], own.data.tobytes()
    for i, n in enumerate(n_removed):
        words = data[own.offsets[i]:own.offsets[i + 1]].split()
        if n:
            stay = ~gone[own.firsts[i]:own.firsts[i + 1]]
            words = [words[j] for j in np.flatnonzero(stay)]
        texts.append(b" ".join(words))
    spans = pa.StructArray.from_arrays(
        [pa.array((first - np.repeat(own.firsts[:-1], np.diff(np.searchsorted(first, own.firsts))))
                  .astype(np.int64)), pa.array((last - first).astype(np.int64))], ["start", "length"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, own.firsts).astype(np.int32)),
                                     spans)
    return pa.RecordBatch.from_arrays(
        [*rows.columns, pa.array(n_words.astype(np.int64)), pa.array(n_removed.astype(np.int64)),
         lists, pa.array(texts, pa.binary()).cast(pa.string())],
        [*rows.schema.names, *(f.name for f in _ADDED.fields)])


def documents_without_repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document goes when passages of 35 words or more may occur only once."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return without_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
