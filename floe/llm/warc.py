"""Web archives (WARC 1.1): one gzip member for each record, written and read by many tasks.

Each task writes archives of its own into shared storage and reports their paths; only
paths from tasks that ended well are read, so a lost executor leaves nothing half-written
in the result.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floe.llm.columns import read_corpus
from floe.llm.staging import stage
from floe.session import job, run_folder

ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 16
ID = "urn:page:"
RECORDS = "id long, uri string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, digest_ok boolean"


@dataclass(frozen=True)
class Record:
    """One record as read: its headers, the HTTP headers in its block, and the payload."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes
    digest_ok: bool


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(out: BinaryIO, page: int | None, uri: str | None, payload: bytes, refers_to: int | None, date: str) -> int:
    """Append one record as a gzip member; with ``refers_to`` a revisit, which holds no payload.  Returns its size."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{ID}{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or ""),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block))}
    if revisit:
        headers["WARC-Refers-To"] = f"<{ID}{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    member = gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)
    out.write(member)
    return len(member)


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The decompressed gzip members of ``stream``, read in small steps."""
    rest = b""
    while rest or (rest := stream.read(READ_BYTES)):
        inflate, parts = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            rest = rest or stream.read(READ_BYTES)
            if not rest:
                raise EOFError("the archive ends inside a record")
            parts.append(inflate.decompress(rest))
            rest = b""
        rest = inflate.unused_data
        yield b"".join(parts)


def _headers(text: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in text.decode().split("\r\n")[1:])}


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive from front to back.

    The content length frames each block; a wrong length or a cut archive raises, while a
    digest that does not match is reported in ``digest_ok``.
    """
    for member in _members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        headers = _headers(head)
        length = int(headers["content-length"])
        if not head.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"no record of {length} bytes: {head[:80]!r}")
        block = rest[:length]
        http, _, payload = block.partition(b"\r\n\r\n")
        ok = headers["warc-block-digest"] == _digest(block) and (
            headers["warc-type"] == "revisit" or headers["warc-payload-digest"] == _digest(payload))
        yield Record(headers, _headers(http), payload, ok)


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """Local paths may come as ``file:/folder``, which Arrow does not read."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Pages with ``refers_to``: of equal payloads of at least ``min_bytes``, the greatest id that the others refer to.

    Takes ``id``, ``uri`` and ``payload``.  Payloads are compared by SHA-1; null ids refer
    to others but are referred to only where all ids are null, which makes them responses.
    """
    keyed = pages.select("id", "uri", "payload").withColumn("digest", F.when(F.length("payload") >= min_bytes, F.sha1("payload")))
    first = (keyed.where("digest is not null").groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    # A short payload gets a key of its own that matches nothing; nulls would all meet in one task.
    own = F.concat_ws("-", F.lit("short"), F.xxhash64("id", "uri", "payload"))
    return keyed.withColumn("digest", F.coalesce("digest", own)).join(first, "digest", "left").select(
        "id", "uri", "payload", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``id``, ``uri``, ``payload`` and ``refers_to`` as archives below ``folder``; returns their ``path`` and ``n_records``."""
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _storage(folder)
        store.create_dir(root, recursive=True)
        out, path, size, count = None, "", 0, 0

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "n_records": pa.array([count], pa.int64())})

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    if out is None:
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out, path, size, count = store.open_output_stream(f"{root}/{name}", compression=None), f"{folder}/{name}", 0, 0
                    size += write_record(out, row["id"], row["uri"], row["payload"], row["refers_to"], date)
                    count += 1
                    if size >= archive_bytes:
                        yield close()
                        out = None
        if out is not None:
            yield close()

    return stage(pages.select("id", "uri", "payload", "refers_to").mapInArrow(write, "path string, n_records long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives at ``path``, one task for each archive; without ``payloads`` that column is null."""
    def page(value: str | None) -> int | None:
        number = (value or "").strip("<>").removeprefix(ID)
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, place = _storage(path)
                rows, held = [], 0
                with store.open_input_stream(place, compression=None) as stream:
                    for r in read_records(stream):
                        digest = base64.b32decode(r.headers["warc-payload-digest"].removeprefix("sha1:")).hex()
                        rows.append((page(r.headers["warc-record-id"]), r.headers["warc-target-uri"], r.headers["warc-type"],
                                     page(r.headers.get("warc-refers-to")), int(r.http["content-length"]), digest,
                                     r.payload if payloads else None, r.digest_ok))
                        held += len(r.payload) if payloads else 100
                        if held > 1 << 23:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    n = max(archives.count(), 1)
    return archives.select("path").repartitionByRange(n, "path").mapInArrow(read, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.bool_()]
    names = [x.split()[0] for x in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


@job
def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report what each record holds."""
    pages = read_corpus(spark, data_dir, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    archives = write_archives(mark_revisits(pages), run_folder(spark, "warc"))
    return read_archives(archives, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "digest_ok")
