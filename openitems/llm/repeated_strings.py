"""Removal of byte strings that already stand in an earlier document.

Every 50-byte string has an *anchor*, its substring with the smallest hash. Strings that follow each
other and share an anchor form a run, about one for each sixteen bytes.

1. Runs meet by anchor. The smallest document id of each distinct run settles all its strings at once,
   wherever the run stands in a later document.
2. Where an anchor stands in several different runs, these may still share single strings. The earliest
   document of each run then sends it as text. All runs of an anchor meet in one bucket, their strings
   are sorted into groups of equal ones, and each group learns its earliest document.
3. Both findings return to the blocks of documents they came from, which mark what an earlier document
   has.

Equal runs cost a bucket one key from each block, however many copies of a passage there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from openitems.llm import hashing, tables

_RUN = np.dtype([("run", "<u8"), ("anchor", "<u4"), ("first", "<i8")])
_FIRST = np.dtype([("run", "<u8"), ("first", "<i8")])
_SENT = np.dtype([("run", "<u8"), ("first", "<i8"), ("length", "<i8")])
#: Stands for a null document id, which is later than all others.
_NO_ID = np.iinfo(np.int64).max
_ADDED = T.StructType([
    T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
    T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                                       T.StructField("length", T.LongType())]))),
    T.StructField("kept_bytes", T.BinaryType())])


def _stretch(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions of several stretches, one after the other."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


class _Strings:
    """Bytes of one block, and the runs of its strings of ``size`` bytes."""

    def __init__(self, rows: pa.RecordBatch, text: str, doc_id: str, size: int, anchor: int) -> None:
        self.data, self.offsets = tables.text_buffer(rows.column(rows.schema.get_field_index(text)))
        ids = rows.column(rows.schema.get_field_index(doc_id)).cast(pa.int64()).fill_null(_NO_ID)
        self.sums, self.size = hashing.prefix_sums(hashing.BYTE_VALUES[self.data]), size
        self.start, self.count, self.anchor, self.run = hashing.anchored_runs(
            self.sums, hashing.window_starts(self.offsets, size), size, anchor)
        self.owner = ids.to_numpy(zero_copy_only=False)[
            np.searchsorted(self.offsets, self.start, "right") - 1]
        # Each distinct run's earliest place in this block.
        order = np.lexsort((self.owner, self.run))
        new = np.append(True, self.run[order][1:] != self.run[order][:-1])[:len(order)]
        self.earliest = order[new]

    def first_here(self) -> np.ndarray:
        """For each run the smallest id in this block that has it."""
        at = self.earliest
        return self.owner[at][np.searchsorted(self.run[at], self.run)]


def _deal_back(table: pa.Table, row: np.ndarray, pieces: dict) -> pa.Table:
    """Return findings to the rows, and so to the blocks, that they concern."""
    columns, some = {}, np.zeros(len(table), bool)
    for name, (chosen, values) in pieces.items():
        counts = np.bincount(row[chosen], minlength=len(table))
        some |= counts > 0
        columns[name] = np.split(values[chosen][np.argsort(row[chosen], kind="stable")],
                                 np.cumsum(counts)[:-1])
    keep = np.flatnonzero(some)
    return pa.table({"block": table.column("block").take(pa.array(keep)),
                     **{name: pa.array([values[i].tobytes() for i in keep], pa.binary())
                        for name, values in columns.items()}})


def _first_of_runs(table: pa.Table) -> pa.Table:
    """One bucket's runs: ids earlier than a block's own, and runs whose text a block must send."""
    keys, row = tables.keyed_arrays(table, _RUN)
    order = np.lexsort((keys["first"], keys["run"], keys["anchor"]))
    keys, row = keys[order], row[order]
    new_anchor = np.append(True, keys["anchor"][1:] != keys["anchor"][:-1])
    new = new_anchor | np.append(True, keys["run"][1:] != keys["run"][:-1])
    first = keys["first"][new][np.cumsum(new) - 1]
    group = np.cumsum(new_anchor) - 1
    branching = np.bincount(group, new)[group] > 1
    found = np.empty(len(keys), _FIRST)
    found["run"], found["first"] = keys["run"], first
    return _deal_back(table, row, {"whole": (keys["first"] > first, found),
                                   "send": (branching & (keys["first"] == first), keys["run"])})


def _shared_strings(size: int):
    """For one bucket's texts of runs: the strings in them that an earlier document has too."""
    def find(table: pa.Table) -> pa.Table:
        heads, bodies = [], []
        for value in table.column("keys"):
            raw = value.as_buffer()
            n = int(np.frombuffer(raw, "<i8", 1)[0])
            heads.append(np.frombuffer(raw, _SENT, n, 8))
            bodies.append(np.frombuffer(raw, np.uint8, offset=8 + n * _SENT.itemsize))
        row = np.repeat(np.arange(len(heads)), [len(h) for h in heads])
        head, data = np.concatenate(heads), np.concatenate(bodies)
        offsets = np.append(0, np.cumsum(head["length"]))
        starts = hashing.window_starts(offsets, size)
        strings = hashing.stretch_hashes(hashing.prefix_sums(hashing.BYTE_VALUES[data]), starts,
                                         starts + size)
        of = np.searchsorted(offsets, starts, "right") - 1
        order = np.lexsort((head["first"][of], strings))
        strings, of = strings[order], of[order]
        new = np.append(True, strings[1:] != strings[:-1])
        first = head["first"][of][new][np.cumsum(new) - 1]
        return _deal_back(table, row[of], {"strings": (
            first < head["first"][of], hashing.mixed(strings ^ hashing.mixed(head["run"][of])))})
    return find


def without_earlier_strings(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                            size: int = 50, anchor: int = 20) -> DataFrame:
    """Mark each byte covered by a string of ``size`` bytes that also starts in an earlier document.

    Earlier means a smaller ``doc_id``; a null id is later than all others, and rows with equal ids do
    not affect each other. Texts are UTF-8 bytes, judged as they came in; null is empty. Returns the rows
    of ``docs`` with ``n_bytes``, ``n_removed``, ``removed`` (maximal stretches) and ``kept_bytes``, in
    which a character may be cut. Columns of these names are replaced.
    """
    docs = tables.without(docs, *_ADDED.names)
    blocks = tables.in_blocks(docs, text)
    buckets = tables.bucket_count(blocks)
    strings_of = lambda rows: _Strings(rows, text, doc_id, size, anchor)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                own = strings_of(tables.block_rows(rows))
                at = own.earliest
                keys = np.empty(len(at), _RUN)
                keys["run"], keys["first"] = own.run[at], own.owner[at]
                keys["anchor"] = own.anchor[at] >> np.uint64(32)
                yield tables.keyed_rows(block, keys, own.anchor[at], buckets)

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows, send in zip(batch.column("block").to_pylist(), batch.column("rows"),
                                         batch.column("send")):
                wanted = tables.gathered(send, np.uint64)
                if not len(wanted):
                    continue
                own = strings_of(tables.block_rows(rows))
                at = own.earliest[tables.contained(own.run[own.earliest], wanted)]
                head = np.empty(len(at), _SENT)
                head["run"], head["first"] = own.run[at], own.owner[at]
                head["length"] = own.count[at] + size - 1
                bucket = (own.anchor[at] % np.uint64(buckets)).astype(np.int64)
                found = np.unique(bucket)
                texts = [np.int64(len(mine)).tobytes() + head[mine].tobytes() + own.data[
                    _stretch(own.start[at[mine]], head["length"][mine])].tobytes()
                    for b in found for mine in [np.flatnonzero(bucket == b)]]
                yield pa.record_batch({"bucket": pa.array(found), "keys": pa.array(texts, pa.binary()),
                                       "block": pa.array(np.full(len(found), block))}
                                      ).select(["bucket", "block", "keys"])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, whole, strings in zip(*(batch.column(c) for c in ("rows", "whole", "strings"))):
                rows = tables.block_rows(rows)
                own = strings_of(rows)
                first = own.first_here()
                if len(found := tables.gathered(whole, _FIRST)):
                    at = np.minimum(np.searchsorted(found["run"], own.run), len(found) - 1)
                    first = np.where(found["run"][at] == own.run, found["first"][at], first)
                gone = own.owner > first
                starts = _stretch(own.start[gone], own.count[gone])
                if len(keys := tables.gathered(strings, np.uint64)):
                    rest = _stretch(own.start[~gone], own.count[~gone])
                    hashes = hashing.stretch_hashes(own.sums, rest, rest + size)
                    run = np.repeat(own.run[~gone], own.count[~gone])
                    starts = np.append(starts, rest[tables.contained(hashing.mixed(hashes ^ hashing.mixed(run)), keys)])
                yield _result(rows, own, hashing.covered(starts, size, len(own.data)))

    settled = tables.stored(blocks.select("block", "rows").mapInArrow(runs, tables.KEYED)
                            .groupBy("bucket").applyInArrow(
                                _first_of_runs, "block long, whole binary, send binary"))
    shared = (tables.joined_bytes(blocks, settled.filter(F.length("send") > 0), "send")
              .mapInArrow(branches, tables.KEYED)
              .groupBy("bucket").applyInArrow(_shared_strings(size), "block long, strings binary"))
    found = settled.selectExpr("block", "whole", "cast(null as binary) strings").unionByName(
        shared.selectExpr("block", "cast(null as binary) whole", "strings"))
    return tables.joined_bytes(blocks, found, "whole", "strings").mapInArrow(
        marked, T.StructType([*docs.schema.fields, *_ADDED.fields]))


def _result(rows: pa.RecordBatch, own: _Strings, gone: np.ndarray) -> pa.RecordBatch:
    """The block's rows with what was removed from each and the bytes that stay."""
    n = len(gone)
    before = np.append(0, np.cumsum(gone))
    edge = np.zeros(n + 1, bool)
    edge[own.offsets] = True
    first = np.flatnonzero(gone & (~np.append(False, gone)[:n] | edge[:-1]))
    last = np.flatnonzero(gone & (~np.append(gone, False)[1:] | edge[1:])) + 1
    cuts = np.searchsorted(first, own.offsets)
    spans = pa.StructArray.from_arrays(
        [pa.array(first - np.repeat(own.offsets[:-1], np.diff(cuts))), pa.array(last - first)],
        ["start", "length"])
    kept = own.data[~gone].tobytes()
    at = (own.offsets - before[own.offsets]).tolist()
    return pa.RecordBatch.from_arrays(
        [*rows.columns, pa.array(np.diff(own.offsets)), pa.array(np.diff(before[own.offsets])),
         pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), spans),
         pa.array([kept[a:b] for a, b in zip(at, at[1:])], pa.binary())],
        [*rows.schema.names, *_ADDED.names])


def documents_without_earlier_strings(spark: SparkSession, location: str) -> DataFrame:
    """What remains of each document when strings of 50 bytes stay only where they stand first."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return without_earlier_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"))
