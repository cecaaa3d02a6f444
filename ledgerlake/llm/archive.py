"""WARC archives in seekable Zstandard bundles.

A bundle is a run of independent Zstandard frames with a seek table in a
skippable frame at its end (the public seekable format). Each frame holds
whole WARC records, and the bundle's index maps record ids to a frame and an
offset inside it, so one record costs one frame. Bundles are rows of a Parquet
table: Spark can write them to any store, and a lost task leaves no half file.
A bundle's ``content`` is a valid ``.warc.zst`` file by itself.

Of pages with equal payloads, the one with the least ``page_id`` is stored as a
response and the others as revisits of it. Null pages have an empty payload.
Repeated rows with that least id are all stored as responses. A page without an
id is the response only if no page with one has its payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_batches, stored, table
from ledgerlake.session import run_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 16 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_DATE = "1970-01-01T00:00:00Z"  # the pages carry no capture time


def _clean(value: str) -> str:
    return "".join(" " if c in "\r\n" else c for c in value)


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str,
           refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {_DATE}", f"WARC-Target-URI: {_clean(url or '')}", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(head).encode() + body + b"\r\n\r\n"


class Bundle:
    """Collects records into frames; ``close`` gives the content and the index."""

    def __init__(self):
        self.frames: list[tuple[bytes, int]] = []
        self.open, self.open_size, self.size = [], 0, 0
        self.index: list[dict] = []

    def add(self, page_id: int | None, data: bytes) -> None:
        self.index.append({"page_id": page_id, "frame": len(self.frames), "offset": self.open_size, "length": len(data)})
        self.open.append(data)
        self.open_size += len(data)
        if self.open_size >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        if self.open:
            frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.open))
            self.frames.append((frame, self.open_size))
            self.size += len(frame)
            self.open, self.open_size = [], 0

    def close(self) -> tuple[bytes, list[dict]]:
        self._end_frame()
        table = b"".join(struct.pack("<II", len(f), n) for f, n in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        return b"".join([*(f for f, _ in self.frames), struct.pack("<II", _SKIPPABLE, len(table)), table]), self.index


def frame_offsets(content: bytes) -> list[tuple[int, int]]:
    """(start, end) of each frame, from the seek table in the footer."""
    count, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != _SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    out, at = [], 0
    for size, _ in struct.iter_unpack("<II", content[-9 - 8 * count:-9]):
        out.append((at, at + size))
        at += size
    return out


def read_frame(content: bytes, span: tuple[int, int]) -> bytes:
    return zstandard.ZstdDecompressor().decompress(content[span[0]:span[1]])


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC header, HTTP header, payload) of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_archive(pages: DataFrame, path: str) -> None:
    """Writes every page as a record into bundles at ``path``."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    # Ids are counted before the shuffle; only payloads found twice come back to the pages.
    shared = stored(pages.groupBy("digest").agg(F.count("*").alias("n"), F.min("page_id").alias("first"))
                    .where("n > 1").select("digest", "first"))
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    rows = (pages.join(shared, "digest", "left").withColumn("revisit", revisit)
            .select("page_id", "url", "digest", "first", "revisit", F.octet_length("html").alias("size"),
                    F.when(~F.col("revisit"), F.col("html")).alias("html")))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(bundle: Bundle) -> pa.RecordBatch:
            content, index = bundle.close()
            return pa.RecordBatch.from_arrays(
                [pa.array([content], pa.binary()), pa.array([index], pa.list_(pa.struct(
                    [("page_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())])))],
                names=["content", "index"])

        bundle = Bundle()
        for batch in batches:
            for r in batch.to_pylist():
                digest = base64.b32encode(bytes.fromhex(r["digest"])).decode()
                bundle.add(r["page_id"], record(r["page_id"], r["url"], (r["html"] or "").encode(), r["size"], digest,
                                                r["first"], r["revisit"]))
                if bundle.size >= BUNDLE_BYTES:
                    yield row(bundle)
                    bundle = Bundle()
        if bundle.index:
            yield row(bundle)

    (map_batches(rows, step, "content binary, index array<struct<page_id:long,frame:int,offset:long,length:long>>")
     .write.option("compression", "none").option("parquet.block.size", str(32 << 20)).parquet(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """What the records say of each page; payloads that are stored are measured and checked again."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                content, out = batch.column("content")[k].as_py(), []
                spans, held, frame = frame_offsets(content), -1, b""
                for place in batch.column("index")[k].as_py():
                    if place["frame"] != held:
                        held, frame = place["frame"], read_frame(content, spans[place["frame"]])
                    fields, http, payload = parse(frame[place["offset"]:place["offset"] + place["length"]])
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    size = int(http["Content-Length"])
                    if kind == "response" and (size, digest) != (
                            len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()):
                        raise ValueError(f"damaged record of page {place['page_id']}")
                    refers = fields.get("WARC-Refers-To", "").removeprefix("<urn:page:").removesuffix(">")
                    out.append({"page_id": place["page_id"], "payload_bytes": size, "payload_digest": digest,
                                "record_type": kind, "refers_to": int(refers) if refers else None})
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
                    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64())]))

    bundles = spark.read.parquet(path)
    records = map_batches(bundles, step, "page_id long, payload_bytes long, payload_digest string, "
                                         "record_type string, refers_to long")
    return records


def archive_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives all pages and reports each record as read back."""
    path = run_dir(spark, "archive")
    write_archive(table(spark, source_dir, "pages"), path)
    return read_archive(spark, path)
