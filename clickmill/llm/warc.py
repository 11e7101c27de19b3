"""Write web pages as WARC archives and read archives by byte ranges.

Each record is a gzip member of its own, as the format advises.  A reading task
gets a range of a file, looks in it for the bytes that start a gzip member,
checks each candidate by decoding its first bytes, and reads every record that
starts inside the range, also where it ends beyond it.  So one large archive is
read by many tasks without an index.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.storage import locate, new_file
from clickmill.sources.workspace import work_folder

#: The first bytes of a gzip member with the deflate method.
MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
#: Payloads below this many bytes are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
_READ = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def _member(headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers), f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One page as a compressed record: a response, or a revisit that leaves the payload out."""
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
    ]
    if url:
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _PROFILE)]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _member(headers, http.encode() + (payload if refers_to is None else b""))


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Write one record per page under ``folder``; returns the files as (path, size).

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with
    the smallest key is a response and the others are revisits of it; with
    repeated keys, all rows that hold the smallest key are responses.  A null
    payload is empty, a null url is left out; other columns are not read.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("bigint").alias("page"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (
        rows.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
        .select(F.col("digest").alias("shared_digest"), "first")
    )
    linked = rows.join(shared, F.col("digest") == F.col("shared_digest"), "left").select(
        "page", "url", "payload", "digest", F.when(F.col("first") != F.col("page"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = None
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if out is None:
                    path = new_file(folder, TaskContext.get().partitionId(), ".warc.gz")
                    store, inner = locate(path)
                    # The archive compresses its own records; the stream must not compress by file name.
                    out = store.open_output_stream(inner, compression=None)
                    out.write(_member([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:file:{path[-40:-8]}>"),
                                       ("WARC-Date", "1970-01-01T00:00:00Z"),
                                       ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"))
                out.write(page_record(*row))
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size], pa.int64())], ["path", "size"])

    listing = f"{folder}/files"
    linked.mapInArrow(write, "path string, size bigint").write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def _read_record(file: BinaryIO, at: int) -> tuple[Record, int] | None:
    """The record whose gzip member starts at ``at`` and where it ends, or None if none starts there."""
    file.seek(at)
    unpacker, data, used = zlib.decompressobj(wbits=31), bytearray(), 0
    while not unpacker.eof:
        chunk = file.read(_READ if data else 4096)
        try:
            data += unpacker.decompress(chunk)
        except zlib.error:
            chunk = b""
        if not chunk or data[:5] != b"WARC/"[: len(data)]:
            if data[:5] == b"WARC/":
                raise ValueError(f"record at {at} is cut off or damaged")
            return None
        used += len(chunk)
    head, _, block = bytes(data).partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    return Record(headers, block[: int(headers.get("content-length", len(block)))]), at + used - len(unpacker.unused_data)


def read_range(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Every record of a compressed archive that starts at ``start`` or later and before ``end``."""
    at = start
    while at < end:
        file.seek(at)
        window = file.read(min(_READ, end - at) + len(MAGIC) - 1)
        if len(window) < len(MAGIC):
            return
        found = window.find(MAGIC)
        if found < 0:
            at += len(window) - len(MAGIC) + 1
            continue
        at += found
        while at < end and (read := _read_record(file, at)):
            record, at = read
            yield record
        at += 1  # not a record: look on behind it


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The page records of archives listed as (path, size), read in ranges of ``range_bytes``.

    One row per response or revisit: record_id, url, record_type, payload_bytes,
    payload_digest, refers_to and html (null for a revisit).  The payload's size and
    digest are computed from a response's payload and taken from a revisit's headers;
    they are null if those do not give them or give another kind of digest.
    """
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes)))
    ranges = files.select("path", starts.alias("start"))
    # A stated number of tasks: the list itself is so small that Spark would otherwise read it all in one.
    ranges = ranges.repartition(max(1, ranges.count()), "path", "start")
    schema = ("record_id string, url string, record_type string, payload_bytes bigint, payload_digest string,"
              " refers_to string, html string")
    names = [column.split()[0] for column in schema.split(", ")]

    def rows(path: str, start: int) -> Iterator[tuple]:
        store, inner = locate(path)
        with store.open_input_file(inner) as file:
            for headers, block in read_range(file, start, start + range_bytes):
                kind = headers.get("warc-type")
                if kind not in ("response", "revisit"):
                    continue
                http, _, payload = block.partition(b"\r\n\r\n")
                if kind == "response":
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                else:
                    stated = re.search(rb"(?im)^content-length: *(\d+)", http)
                    size = int(stated[1]) if stated else None
                    stated = re.fullmatch(r"(?i)sha-?256:([0-9a-f]{64})", headers.get("warc-payload-digest", ""))
                    digest = stated[1].lower() if stated else None
                yield (headers.get("warc-record-id"), headers.get("warc-target-uri"), kind, size, digest,
                       headers.get("warc-refers-to"), payload.decode("utf-8", "replace") if kind == "response" else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64() if name == "payload_bytes" else pa.string() for name in names]
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held, size = [], 0
                for row in rows(path, start):
                    held.append(row)
                    size += len(row[-1] or "")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    return ranges.mapInArrow(read, schema)


def page_number(record_id: Column) -> Column:
    """The page's key in a record id that :func:`page_record` wrote."""
    return F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1).cast("bigint")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read the archives back and describe each record."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    records = read_archives(write_archives(pages, work_folder(spark, "archives")))
    refers_to = F.when(F.col("refers_to").isNotNull(), page_number(F.col("refers_to")))
    return records.select(
        page_number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        refers_to.alias("refers_to"))
