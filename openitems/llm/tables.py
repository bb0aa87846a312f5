"""Intermediate tables, and documents packed into blocks that tasks can address.

Several jobs look at a corpus more than once: a first pass finds what may repeat, later passes
return to exactly those places. Row ids given out on the fly change when a task is repeated, so the
corpus is written once as *blocks*, rows holding a few megabytes of documents each. A place is then
(block, offset), which stays true for repeated, null or otherwise odd document ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openitems.session import shared_dir

#: Bytes of text in one block; one longer document is a block of its own.
BLOCK_BYTES = 2 << 20


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet folder in the cluster's shared folder and read it back.

    This cuts lineage for good: a lost executor costs a re-read, not a recomputation, and values
    that depend on the order of rows cannot change between uses.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns that would clash with those an operator is about to add."""
    lowered = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in lowered])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offsets between them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice has about ``size`` bytes of text, or one row."""
    if not batch.num_rows:
        return
    ends = text_buffer(batch.column(batch.schema.get_field_index(text)))[1][1:]
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def in_blocks(df: DataFrame, text: str = "text") -> DataFrame:
    """Pack the rows of ``df`` into stored blocks: ``block`` (unique id), ``rows`` (Arrow, zstd)."""
    options = {"compression": "zstd"}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, text):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema,
                                       options=pa.ipc.IpcWriteOptions(**options)) as out:
                    out.write_batch(part)
                yield pa.record_batch({"block": pa.array([block], pa.int64()),
                                       "rows": pa.array([sink.getvalue().to_pybytes()],
                                                        pa.binary())})
                block += 1

    return stored(df.mapInArrow(pack, "block long, rows binary"))


def block_rows(value: pa.Scalar) -> pa.RecordBatch:
    """The documents of one block."""
    with pa.ipc.open_stream(value.as_buffer()) as source:
        return source.read_next_batch()


def bucket_count(blocks: DataFrame) -> int:
    """Buckets for keys gathered from ``blocks``: what meets in one bucket stays bounded."""
    partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, blocks.count() // 64)


def keyed_rows(block: int, keys: np.ndarray, by: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Deal ``keys`` (any numpy rows) of a block out by hash ``by``: one row for each bucket."""
    bucket = (by % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    keys, bucket = keys[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    starts = np.concatenate(([0], cuts)) if len(keys) else np.zeros(0, np.int64)
    return pa.record_batch({
        "bucket": pa.array(bucket[starts], pa.int64()),
        "block": pa.array(np.full(len(starts), block), pa.int64()),
        "keys": pa.array([x.tobytes() for x in np.split(keys, cuts)] if len(keys) else [],
                         pa.binary())})


KEYED = "bucket long, block long, keys binary"


def keyed_arrays(table: pa.Table, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All keys of one bucket, and for each key the position of its row in ``table``."""
    parts = [np.frombuffer(x.as_buffer(), dtype) for x in table.column("keys")]
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(x) for x in parts])


def joined_bytes(blocks: DataFrame, found: DataFrame, *names: str) -> DataFrame:
    """Bring the pieces found for each block, bounded by the block's own size, back to it."""
    gathered = found.groupBy("block").agg(*[F.collect_list(n).alias(n) for n in names])
    return blocks.join(gathered, "block", "left")


def gathered(value: pa.Scalar, dtype) -> np.ndarray:
    """Sorted keys of one block, out of a list of binary pieces that may be null."""
    parts = [np.frombuffer(x.as_buffer(), dtype) for x in (value.values or [])] \
        if value.is_valid else []
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, dtype)


def contained(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return among[at] == values
