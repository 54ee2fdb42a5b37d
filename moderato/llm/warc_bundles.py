"""Web archives that can be read from any record: WARC in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A seek table of all frames ends
each file, as a skippable frame that plain Zstandard readers pass over, and an index maps
every record to its file, frame and offset within the frame.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.llm.storage import create_file, open_file, stage
from moderato.session import scratch_path
from moderato.sources.tables import read_table

LEAST_SHARED_BYTES = 100
_FRAME_BYTES = 1 << 20
_FILE_BYTES = 256 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, path string, frame long, offset long"


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Add ``digest`` (SHA-256 of the HTML) and ``original``, the page whose payload this one repeats.

    The original of equal payloads is the one with the smallest id. Payloads below
    ``least_bytes`` repeat nothing; null HTML counts as empty.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")) \
        .withColumn("digest", F.sha2(F.col("html"), 256))
    firsts = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest") \
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").drop("n")
    return rows.join(firsts, "digest", "left").withColumn(
        "original", F.when(F.col("original") != F.col("page_id"), F.col("original")))


def warc_record(page_id: int | None, url: str | None, html: bytes, digest: str,
                original: int | None, date: str) -> bytes:
    """One WARC 1.1 record: a response with its payload, or a revisit with headers alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(html)}\r\n\r\n").encode()
    headers = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
               f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
               f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if original is not None:
        headers += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {_PROFILE}"]
    block = http + (html if original is None else b"")
    headers.append(f"Content-Length: {len(block)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes records into one file, frame by frame, and the seek table at its end."""

    def __init__(self, path: str):
        self.path, self.size = path, 0
        self._out, self._zstd = create_file(path), zstandard.ZstdCompressor(level=3)
        self._frame, self._length, self._table = [], 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset in the frame."""
        if self._length >= _FRAME_BYTES:
            self._flush()
        at = len(self._table), self._length
        self._frame.append(record)
        self._length += len(record)
        return at

    def _flush(self) -> None:
        if self._frame:
            data = self._zstd.compress(b"".join(self._frame))
            self._out.write(data)
            self._table.append((len(data), self._length))
            self._frame, self._length, self.size = [], 0, self.size + len(data)

    def close(self) -> None:
        """Write what is left and the seek table."""
        self._flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._table)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table) + 9) + table
                        + struct.pack("<IBI", len(self._table), 0, _SEEKABLE))
        self._out.close()


class BundleReader:
    """Random access to the frames and records of a bundle."""

    def __init__(self, path: str):
        self._file = open_file(path)
        size = self._file.size()
        n, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self._file.read_at(8 * n, size - 9 - 8 * n)
        self._frames, start = [], 0
        for packed, plain in struct.iter_unpack("<II", table):
            self._frames.append((start, packed, plain))
            start += packed

    def __len__(self) -> int:
        return len(self._frames)

    def frame(self, number: int) -> bytes:
        """A frame's records, decompressed without any other frame."""
        start, packed, plain = self._frames[number]
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, start), plain)

    def record(self, frame: int, offset: int) -> tuple[dict[str, str], dict[str, str], bytes]:
        """WARC headers, HTTP headers and payload of the record at an index entry."""
        return parse_record(self.frame(frame), offset)[:3]


def _fields(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], dict[str, str], bytes, int]:
    """The record at ``at``: WARC headers, HTTP headers, payload, and where the next one starts."""
    end = data.index(b"\r\n\r\n", at)
    warc = _fields(data[at:end])
    start = end + 4
    stop = start + int(warc["Content-Length"])
    body = data.index(b"\r\n\r\n", start) + 4
    return warc, _fields(data[start:body - 4]), data[body:stop], stop + 4


def write_bundles(marked: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Archive the rows of ``mark_revisits`` in ``folder``; returns the stored index of records.

    A task that is run again writes files of other names; only files of completed tasks are
    in the index. ``date`` is the records' time, now if not given.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            page_ids, urls, pages, *rest = (c.to_pylist() for c in batch.columns)
            paths, places = [], []
            for page_id, url, html, digest, original in zip(page_ids, urls, pages, *rest):
                if bundle is None:
                    bundle = BundleWriter(f"{folder}/pages-{uuid.uuid4().hex}.warc.zst")
                places.append(bundle.add(warc_record(page_id, url, html, digest, original, date)))
                paths.append(bundle.path)
                if bundle.size > _FILE_BYTES:
                    bundle.close()
                    bundle = None
            frames, offsets = zip(*places) if places else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(paths, pa.string()), pa.array(frames, pa.int64()),
                 pa.array(offsets, pa.int64())], ["page_id", "path", "frame", "offset"])
        if bundle is not None:
            bundle.close()

    rows = marked.select("page_id", "url", F.encode("html", "UTF-8"), "digest", "original")
    return stage(rows.mapInArrow(write, _INDEX), "page-index")


def read_bundles(index: DataFrame) -> DataFrame:
    """Every record of the indexed files: id, type, what it refers to, payload and its full size.

    A revisit has no payload of its own; ``payload_bytes`` and ``digest`` describe the full one.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda uri: int(uri[len("<urn:page:"):-1]) if uri and uri[-2] != ":" else None
        for batch in batches:
            for path in batch.column(0).to_pylist():
                bundle = BundleReader(path)
                for number in range(len(bundle)):
                    data, at, rows = bundle.frame(number), 0, []
                    while at < len(data):
                        warc, http, payload, at = parse_record(data, at)
                        rows.append({
                            "page_id": page(warc["WARC-Record-ID"]), "record_type": warc["WARC-Type"],
                            "refers_to": page(warc.get("WARC-Refers-To")),
                            "payload_bytes": int(http["Content-Length"]),
                            "digest": warc["WARC-Payload-Digest"].removeprefix("sha256:"),
                            "payload": payload if warc["WARC-Type"] == "response" else None})
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("digest", pa.string()), ("payload", pa.binary())])
    files = index.select("path").distinct()
    return files.repartition(max(1, files.count())).mapInArrow(
        read, "page_id long, record_type string, refers_to long, payload_bytes long, "
              "digest string, payload binary")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive ``pages`` and read the archives back: one row for each page's record.

    Sizes and digests of responses are taken from the payloads as read.
    """
    marked = mark_revisits(read_table(spark, tables_dir, "pages"))
    records = read_bundles(write_bundles(marked, scratch_path(spark, "page-archives")))
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"),
        "record_type", "refers_to")
