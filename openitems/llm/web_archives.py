"""Web archives (WARC) compressed with Zstandard: writing pages and reading them back.

An archive starts with a skippable frame that holds the dictionary its records were compressed with;
then each record is a frame of its own, so one record can be read without the others. Pages with equal
payloads are stored once: the others are *revisit* records that refer to it.

Archives lie in the cluster's shared folder. Which files count is said by a table of their paths, so
files of task attempts that were lost or repeated are never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from openitems.llm import tables
from openitems.session import shared_dir

#: Equal payloads from this size on are stored once.
SHARED_PAYLOAD_BYTES = 1000
#: Compressed bytes after which a new archive begins.
ARCHIVE_BYTES = 64 << 20
_DICTIONARY_MAGIC = 0x184D2A5D
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a Hadoop-style location."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def _header_value(value: object) -> str:
    """A value that stays on its header line; white space in it becomes a blank."""
    return " ".join(str(value).split())


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            date: str) -> bytes:
    """One WARC record; a revisit keeps the payload's headers, but not the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <page:{'unknown' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {_header_value(url or 'unknown:')}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
             "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
        payload = b""
    lines += [f"Content-Length: {len(http) + len(payload)}", "", ""]
    return "\r\n".join(lines).encode() + http + payload + b"\r\n\r\n"


class _Archive:
    """An archive being written, with a dictionary trained on its first records."""

    def __init__(self, uri: str, first: list[bytes]) -> None:
        self.uri, self.records, self.bytes = uri, 0, 0
        where, path = _opened(uri)
        self.file = where.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor()
        try:
            dictionary = zstandard.train_dictionary(16 << 10, first, k=200, d=8)
        except zstandard.ZstdError:
            return  # too few records to learn from; an archive may do without
        content = dictionary.as_bytes()
        self._write(struct.pack("<II", _DICTIONARY_MAGIC, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(dict_data=dictionary)

    def _write(self, data: bytes) -> None:
        self.file.write(data)
        self.bytes += len(data)

    def add(self, record: bytes) -> None:
        self._write(self.compressor.compress(record))
        self.records += 1


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` with ``payload_digest`` and ``refers_to``, the page that holds an equal payload.

    Among equal payloads of at least ``SHARED_PAYLOAD_BYTES`` the largest ``page_id`` holds it; rows
    that repeat that id hold it too. A page without id refers to the others, if any has an id.
    """
    pages = tables.without(pages, "payload_digest", "refers_to")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digest, large = F.sha1(payload), F.octet_length(payload) >= SHARED_PAYLOAD_BYTES
    holders = (pages.filter(large).groupBy(digest.alias("held")).agg(
        F.max("page_id").alias("holder"), F.count("*").alias("copies")).filter("copies > 1"))
    joined = pages.withColumn("payload_digest", digest).join(
        holders, F.col("payload_digest") == F.col("held"), "left")
    other = F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("page_id"))
    return joined.withColumn("refers_to", F.when(other, F.col("holder"))).drop(*holders.columns)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into ``folder``.

    Null ``html`` is an empty payload. ``date``: when the pages were fetched. Returns a stored table
    with ``path``, ``records`` and ``bytes`` of each archive.
    """
    where, path = _opened(folder)
    where.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, archive, done = TaskContext.get(), None, []
        name = f"{folder}/part-{context.partitionId():05d}-{context.taskAttemptId()}"
        for batch in batches:
            for rows in tables.slices(batch, "html"):
                data, offsets = tables.text_buffer(rows.column(2))
                raw, at = data.tobytes(), offsets.tolist()
                records = [_record(i, url, raw[a:b], digest, refers_to, date)
                           for i, url, a, b, digest, refers_to in zip(
                               rows.column(0).to_pylist(), rows.column(1).to_pylist(), at, at[1:],
                               rows.column(3).to_pylist(), rows.column(4).to_pylist())]
                if archive is None:
                    archive = _Archive(f"{name}-{len(done)}.warc.zst", records)
                for record in records:
                    archive.add(record)
                if archive.bytes >= ARCHIVE_BYTES:
                    archive.file.close()
                    done.append(archive)
                    archive = None
        if archive:
            archive.file.close()
            done.append(archive)
        yield pa.record_batch({"path": pa.array([a.uri for a in done], pa.string()),
                               "records": pa.array([a.records for a in done], pa.int64()),
                               "bytes": pa.array([a.bytes for a in done], pa.int64())})

    rows = with_revisits(pages).select("page_id", "url", "html", "payload_digest", "refers_to")
    return tables.stored(rows.mapInArrow(write, "path string, records long, bytes long"))


def _frames(file, chunk: int = 1 << 18) -> Iterator[bytes]:
    """Decompressed frames of an open archive, one at a time."""
    data = file.read(8)
    decompressor = zstandard.ZstdDecompressor()
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == _DICTIONARY_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(file.read(struct.unpack("<I", data[4:])[0]))
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        data = b""
    data = data or file.read(chunk)
    while data:
        frame, out = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            out.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(chunk)
        yield b"".join(out)
        data = data or file.read(chunk)


def _parsed(record: bytes) -> dict:
    """Fields of a record, and in ``problem`` what is wrong with it, if anything is."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    number = lambda name: int(x) if (x := fields.get(name, "")[6:-1]).lstrip("-").isdigit() else None
    length = int(fields.get("content-length", "-1"))
    http, _, payload = rest[:max(length, 0)].partition(b"\r\n\r\n")
    sizes = [int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    out = {"page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"),
           "record_type": fields.get("warc-type"), "refers_to": number("warc-refers-to"),
           "payload_bytes": sizes[0] if sizes else None,
           "payload_digest": base64.b32decode(digest).hex() if digest else None, "problem": None}
    whole = out["record_type"] == "response"
    if not version.startswith("WARC/1."):
        out["problem"] = "not a WARC record"
    elif length < 0 or rest[length:] != b"\r\n\r\n":
        out["problem"] = "wrong record length"
    elif whole and len(payload) != out["payload_bytes"]:
        out["problem"] = "wrong payload length"
    elif whole and algorithm == "sha1" and hashlib.sha1(payload).hexdigest() != out["payload_digest"]:
        out["problem"] = "wrong payload digest"
    return out | {"payload": payload if whole else None}


_RECORD = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("record_type", T.StringType()), T.StructField("refers_to", T.LongType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("problem", T.StringType()), T.StructField("payload", T.BinaryType())])


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives in column ``path``, decoded one at a time and checked.

    ``problem`` is null for a record whose version, lengths and digest are right. A revisit has the
    size and digest of the payload it refers to, but no ``payload``.
    """
    kinds = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
             ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
             ("problem", pa.string()), ("payload", pa.binary())]
    schema = pa.schema(kinds if with_payload else kinds[:-1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                where, path = _opened(uri)
                rows, size = [], 0
                with where.open_input_stream(path, compression=None) as file:
                    for record in _frames(file):
                        rows.append(_parsed(record))
                        size += len(record)
                        if size >= tables.BLOCK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # One archive is a task's worth of work.
    paths = archives.select("path")
    return paths.repartition(max(1, paths.count()), "path").mapInArrow(
        read, T.StructType(_RECORD.fields if with_payload else _RECORD.fields[:-1]))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to web archives, read those back, and say how each page was stored."""
    pages = spark.read.parquet(f"{location}/pages.parquet").select("page_id", "url", "html")
    archives = write_archives(pages, f"{shared_dir(spark)}/archives/{uuid.uuid4().hex}")
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
