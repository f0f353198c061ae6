"""Seekable WARC bundles.

Web pages are written as WARC records into bundles of Zstandard frames.  Every
frame can be decompressed by itself, and a seek table in a last, skippable frame
lists the frames' sizes, so ordinary Zstandard readers see one archive while a
reader that seeks fetches one frame.  An index table maps each record to its
bundle, its frame and its place inside the decompressed frame.

Of records with equal payloads only one holds the payload, that of the smallest
page id; the others refer to it.  Each task writes bundles under new names and
the index lists only those of tasks that finished, so a task run again after a
failure leaves no trace in the result.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import stage_table, work_path
from shopfloor.sources.tables import table_path

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id[len("<urn:page:"):-1]
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisits: bool) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisits else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisits else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
               f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
               f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
               f"Content-Length: {len(block)}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + " ".join(url.split()))
    if revisits:
        headers += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of RECORDS from one WARC record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    revisits = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisits and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"Damaged record {fields['WARC-Record-ID']}")
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "payload_bytes": length, "payload_digest": digest,
            "refers_to": _page_id(fields["WARC-Refers-To"]) if revisits else None, "payload": None if revisits else payload}


def arrow_address(path: str) -> str:
    """A file's address as Arrow names it; Hadoop has names of its own for S3."""
    return re.sub(r"^s3[an]://", "s3://", path)


class Bundle:
    """Writes records into one file of independent frames and a seek table."""

    def __init__(self, path: str) -> None:
        self.path = path
        files, place = fs.FileSystem.from_uri(arrow_address(path))
        files.create_dir(place.rpartition("/")[0], recursive=True)
        self.file = files.open_output_stream(place, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.start, self.open, self.waiting = 0, bytearray(), []

    def add(self, page_id: int | None, record: bytes) -> list[dict]:
        """Take a record; returns the index rows of the frame that it completes, if any."""
        self.waiting.append((page_id, len(self.open), len(record)))
        self.open += record
        return self._end_frame() if len(self.open) >= FRAME_BYTES else []

    def _end_frame(self) -> list[dict]:
        frame = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
        self.file.write(frame)
        rows = [{"page_id": page_id, "bundle": self.path, "frame_start": self.start, "frame_bytes": len(frame),
                 "record_start": start, "record_bytes": size} for page_id, start, size in self.waiting]
        self.frames.append((len(frame), len(self.open)))
        self.start += len(frame)
        self.open, self.waiting = bytearray(), []
        return rows

    def close(self) -> list[dict]:
        rows = self._end_frame() if self.waiting else []
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()
        return rows


def seek_table(tail: bytes) -> list[tuple[int, int]]:
    """``(start, compressed bytes)`` of each frame, from the end of a bundle."""
    frames, _, magic = struct.unpack("<IBI", tail[-9:])
    if magic != _SEEKABLE:
        raise ValueError("The bundle has no seek table")
    starts, at = [], 0
    for size, _ in struct.iter_unpack("<II", tail[-9 - 8 * frames:-9]):
        starts.append((at, size))
        at += size
    return starts


def _batches(rows: Iterator[dict], kind: pa.Schema, most: int = 1000, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row.get("payload") or b"")
        if len(waiting) == most or size >= most_bytes:
            yield pa.RecordBatch.from_pylist(waiting, kind)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, kind)


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``page_id, url, html`` under a shared folder; returns the index, one row per page.

    Null pages count as empty.  Rows that repeat the smallest page id of a
    payload are all written in full; an empty table writes no bundle.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    # Only payloads on several pages need a look-up; written first, so that Spark knows the table's size.
    first = stage_table(pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
                        .where(F.col("pages") > 1).select("digest", "first"), "payloads")
    rows = pages.join(first, "digest", "left").select(
        "page_id", "url", "html", "first", (~F.col("first").eqNullSafe(F.col("page_id"))
                                            & F.col("first").isNotNull()).alias("revisits"))
    kind = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame_start", pa.int64()),
                      ("frame_bytes", pa.int64()), ("record_start", pa.int64()), ("record_bytes", pa.int64())])

    def index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        bundle = None
        for batch in batches:
            for page_id, url, html, refers_to, revisits in zip(*(c.to_pylist() for c in batch.columns)):
                bundle = bundle or Bundle(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                yield from bundle.add(page_id, warc_record(page_id, url, html, refers_to, revisits))
                if bundle.start >= BUNDLE_BYTES:
                    yield from bundle.close()
                    bundle = None
        if bundle:
            yield from bundle.close()

    return stage_table(rows.mapInArrow(lambda batches: _batches(index_rows(batches), kind), INDEX), "bundle_index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of an index point to, one row each.

    Only their frames are read; a frame is read once for neighbouring rows.
    """
    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                      ("payload", pa.binary())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        at, frame = None, b""
        for batch in batches:
            for bundle, start, size, first, length in zip(*(c.to_pylist() for c in batch.columns)):
                if at != (bundle, start):
                    files, place = fs.FileSystem.from_uri(arrow_address(bundle))
                    with files.open_input_file(place) as file:
                        frame = zstandard.ZstdDecompressor().decompress(file.read_at(size, start))
                    at = (bundle, start)
                yield parse_record(frame[first:first + length])

    places = index.select("bundle", "frame_start", "frame_bytes", "record_start", "record_bytes")
    return places.mapInArrow(lambda batches: _batches(records(batches), kind), RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, and report each record as read back from the bundles."""
    bundles = work_path(spark, "bundles", uuid.uuid4().hex)
    index = write_bundles(spark.read.parquet(table_path(folder, "pages")), bundles)
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
