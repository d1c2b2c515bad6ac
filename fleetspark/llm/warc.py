"""Web archives as seekable Zstandard bundles.

Pages are written as WARC/1.1 records.  Records are grouped into frames that
decompress on their own, and a bundle ends with the seek table of the
Zstandard seekable format, so any reader can open it and one record costs one
frame.  An index maps every record to its bundle, frame and place in the frame.
Of pages with the same payload one holds it as a response; the others are
revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.tables import open_folder, stored
from fleetspark.session import scratch_path

FRAME_BYTES = 512 * 1024
BUNDLE_BYTES = 512 * 1024 * 1024
# Of the seekable format: the skippable frame of the seek table and its last four bytes.
SEEK_FRAME = 0x184D2A5E
SEEK_END = 0x8F92EAB1
RECORD_ID = "<urn:page:{}>"

INDEX = "page_id long, record_id string, bundle string, frame int, start int, size int"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit names its payload's digest and length and holds no payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format("none" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = RECORD_ID.format(refers_to)
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of a decompressed frame, in the columns of RECORD."""
    at = 0
    number = lambda value: None if value in (None, RECORD_ID.format("none")) else int(value.split(":")[-1][:-1])
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start, size = end + 4, int(head["Content-Length"])
        http, _, payload = data[start:start + size].partition(b"\r\n\r\n")
        length = int(http.rpartition(b"Content-Length: ")[2])
        response = head["WARC-Type"] == "response"
        if response and len(payload) != length:
            raise ValueError(f"record {head['WARC-Record-ID']} is cut short")
        yield {"page_id": number(head["WARC-Record-ID"]), "payload_bytes": length,
               "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": head["WARC-Type"],
               "refers_to": number(head.get("WARC-Refers-To")), "payload": payload if response else None}
        at = start + size + 4


class BundleWriter:
    """Writes records into frames and keeps their sizes for the seek table."""

    def __init__(self, files: pafs.FileSystem, path: str):
        self.path, self.out = path, files.open_output_stream(path, compression=None)
        self.frame, self.sizes, self.written = bytearray(), [], 0
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame and its start in there."""
        if self.frame and len(self.frame) + len(record) > FRAME_BYTES:
            self.flush()
        place = len(self.sizes), len(self.frame)
        self.frame += record
        return place

    def flush(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.written += len(packed)
        self.frame.clear()

    def close(self) -> None:
        if self.frame:
            self.flush()
        table = b"".join(struct.pack("<II", *x) for x in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEK_END)
        self.out.write(struct.pack("<II", SEEK_FRAME, len(table)) + table)
        self.out.close()


def seek_table(file) -> list[tuple[int, int]]:
    """Offset and packed size of every frame of an open bundle."""
    file.seek(file.size() - 9)
    count, _, end = struct.unpack("<IBI", file.read(9))
    if end != SEEK_END:
        raise ValueError("not a seekable bundle")
    file.seek(file.size() - 9 - 8 * count)
    sizes, at, frames = struct.unpack(f"<{2 * count}I", file.read(8 * count))[::2], 0, []
    for size in sizes:
        frames.append((at, size))
        at += size
    return frames


def read_frame(file, place: tuple[int, int]) -> bytes:
    file.seek(place[0])
    return zstandard.ZstdDecompressor().decompress(file.read(place[1]))


def with_roles(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and refers_to, null for the page that holds its payload."""
    plain = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    digest = F.sha1("payload")
    first = plain.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first"))
    repeats = (F.octet_length("payload") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    return plain.withColumn("digest", digest).join(first, "digest").select(
        "page_id", "url", "payload", F.when(repeats, F.col("first")).alias("refers_to"))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to bundles in ``folder``; return the index, one row per record.

    Of pages with equal html of at least ``least_bytes`` bytes, that with the
    smallest page_id is the response, and all rows with that id are.  Null html
    is an empty payload; a null page_id is never the smallest if there is
    another.  Every attempt of a task writes files of its own, and only those
    of attempts that succeeded are in the index.  ``folder`` is a URI that all
    executors reach.
    """
    def write(batches):
        files, base = open_folder(folder)
        files.create_dir(base, recursive=True)
        context, count, bundle = TaskContext.get(), 0, None
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if bundle is None or bundle.written >= BUNDLE_BYTES:
                    if bundle:
                        bundle.close()
                    name = f"pages-{context.partitionId():06d}-{context.taskAttemptId()}-{count}.warc.zst"
                    bundle, count = BundleWriter(files, f"{base}/{name}"), count + 1
                record = warc_record(page["page_id"], page["url"], page["payload"], page["refers_to"], date)
                frame, start = bundle.add(record)
                rows.append({"page_id": page["page_id"], "bundle": name, "frame": frame, "start": start, "size": len(record),
                             "record_id": RECORD_ID.format("none" if page["page_id"] is None else page["page_id"])})
            yield pa.RecordBatch.from_pylist(rows, INDEX_SCHEMA)
        if bundle:
            bundle.close()

    return stored(with_roles(pages, least_bytes).mapInArrow(write, INDEX), "archive-index")


INDEX_SCHEMA = pa.schema([("page_id", pa.int64()), ("record_id", pa.string()), ("bundle", pa.string()), ("frame", pa.int32()),
                          ("start", pa.int32()), ("size", pa.int32())])
RECORD_SCHEMA = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """All records of the bundles that ``index`` names, frame by frame, in the columns of RECORD."""
    def read(batches):
        files, base = open_folder(folder)
        for batch in batches:
            for name, frame in zip(batch["bundle"].to_pylist(), batch["frame"].to_pylist(), strict=True):
                with files.open_input_file(f"{base}/{name}") as file:
                    yield pa.RecordBatch.from_pylist(list(parse_records(read_frame(file, seek_table(file)[frame]))), RECORD_SCHEMA)

    return index.select("bundle", "frame").distinct().mapInArrow(read, RECORD)


def read_record(folder: str, bundle: str, frame: int, start: int, size: int) -> dict:
    """One record by its row of the index; reads the seek table and one frame."""
    files, base = open_folder(folder)
    with files.open_input_file(f"{base}/{bundle}") as file:
        return next(parse_records(read_frame(file, seek_table(file)[frame])[start:start + size]))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold, payloads left out."""
    folder = scratch_path(spark, "archive")
    index = write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archive(index, folder).drop("payload")


ARCHIVED_PAGES_SQL = """
SELECT page_id, octet_length(encode(coalesce(html, ''))) AS payload_bytes,
       CASE WHEN page_id = min(page_id) OVER same THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(min(page_id) OVER same, page_id) AS refers_to
FROM pages
WINDOW same AS (PARTITION BY coalesce(html, ''))
"""
