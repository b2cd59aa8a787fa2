"""Web archives in seekable Zstandard bundles, from which single records can be read.

Pages become WARC records.  Equal payloads are stored once: the page with the smallest id
holds it and the others revisit it.  Each task writes bundles of independent frames of about
a megabyte, ending in the table of frame sizes that the seekable Zstandard format defines.
An index maps each record to its bundle, its frame and its place in the frame, so a reader
unpacks one frame to get a record, and many tasks can share a bundle.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut, read_table, shared_folder

#: Magic numbers of the seekable format: of the frame that holds the table, and of its last four bytes.
TABLE_FRAME, TABLE_END = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 30
#: Tasks over which the copies of one payload are spread, and the least number of copies for which this is done.
SPREAD, MANY_COPIES = 64, 2_000

INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


class BundleWriter:
    """Writes records to one bundle, in frames that can each be unpacked alone."""

    def __init__(self, folder: str):
        from zstandard import ZstdCompressor

        files, root = FileSystem.from_uri(folder)
        # A repeated task attempt writes a bundle of its own, and only the index of the finished one counts.
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = files.open_output_stream(f"{root}/{self.name}", compression=None)
        self.packer = ZstdCompressor(level=3)
        self.sizes: list[tuple[int, int]] = []
        self.frame = bytearray()
        self.written = 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Bundle, frame, offset in the frame and length of the record."""
        place = (self.name, len(self.sizes), len(self.frame), len(record))
        self.frame += record
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.out.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.written += len(packed)
        self.frame.clear()

    def close(self) -> None:
        if self.frame:
            self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, TABLE_END)
        self.out.write(struct.pack("<II", TABLE_FRAME, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle."""

    def __init__(self, folder: str, name: str):
        files, root = FileSystem.from_uri(folder)
        self.file = files.open_input_file(f"{root}/{name}")
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != TABLE_END:
            raise ValueError(f"{name} has no seek table")
        sizes = struct.iter_unpack("<II", self.file.read_at(8 * count, end - 9 - 8 * count))
        self.frames, at = [], 0
        for packed, unpacked in sizes:
            self.frames.append((at, packed, unpacked))
            at += packed

    def frame(self, number: int) -> bytes:
        from zstandard import ZstdDecompressor

        at, packed, unpacked = self.frames[number]
        return ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=unpacked)


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def to_record(page_id: int | None, url: str | None, html: bytes, digest: str, original: int | None, revisit: bool, date: str) -> bytes:
    """A WARC record of a page; one that revisits ``original`` keeps only the HTTP header, which tells the payload's length."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        # A header ends at a line break, so white space and control characters are escaped.
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    lines.append(f"WARC-Payload-Digest: sha256:{digest}")
    if revisit:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_record_id(original)}"]
    else:
        block += html
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def from_record(record: bytes) -> tuple:
    """The columns of :data:`RECORDS`; a payload that does not match its digest is an error."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    refers_to = _page_id(fields["WARC-Refers-To"]) if revisit else None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return _page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], refers_to, digest, size, None if revisit else payload


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names)


def with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """page_id, url, html as bytes, digest, original (smallest page_id with an equal payload) and revisit of every page."""
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html")).withColumn("digest", F.sha2("html", 256))
    known = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
    known = cut(known.where("n > 1"))
    # Fewer than a thousand payloads can have over a thousandth of all copies each.
    least = max(MANY_COPIES, (known.agg(F.sum("n")).first()[0] or 0) // 1000 + 1)
    many = F.col("digest").isin([r.digest for r in known.where(F.col("n") >= least).select("digest").collect()])
    everywhere = F.sequence(F.lit(0), F.lit(SPREAD - 1))
    known = known.select("digest", "original", F.explode(F.when(many, everywhere).otherwise(F.array(F.lit(0)))).alias("salt"))
    salt = F.when(many, F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int")).otherwise(0)
    joined = rows.withColumn("salt", salt).join(known, ["digest", "salt"], "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return joined.select("page_id", "url", "html", "digest", "original", revisit.alias("revisit"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) to bundles in ``folder``, and return their index.

    Payloads of at least ``min_bytes`` bytes are stored once.  The index has page_id, bundle, frame, offset in the
    unpacked frame, and length; it is kept in ``<folder>/index``.  A NULL html is an empty payload, and rows that repeat a page_id
    have records of their own.  ``folder`` must be new and open to all executors, by a path or an address that Arrow can open.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for page in zip(*(column.to_pylist() for column in batch.columns)):
                bundle = bundle or BundleWriter(folder)
                rows.append((page[0], *bundle.add(to_record(*page, date))))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            yield _batch(rows, INDEX)
        if bundle:
            bundle.close()

    with_originals(pages, min_bytes).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (all or some rows of that of :func:`write_archives`) names.

    Returns page_id, url, record_type (response or revisit), refers_to (the page a revisit stands for), payload_digest (SHA-256)
    and payload_bytes of the full payload, and payload (NULL for a revisit).  Payloads are checked against their digests.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = frame = None
        reader, data = None, b""
        for batch in batches:
            rows, size = [], 0
            for name, number, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if name != bundle:
                    reader, bundle, frame = BundleReader(folder, name), name, None
                if number != frame:
                    data, frame = reader.frame(number), number
                rows.append(from_record(data[offset : offset + length]))
                size += length
                if size >= 16 * FRAME_BYTES:
                    yield _batch(rows, RECORDS)
                    rows, size = [], 0
            yield _batch(rows, RECORDS)

    places = index.select("bundle", "frame", "offset", "length").repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    return places.mapInArrow(read, RECORDS)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages below the shared checkpoint folder and describe each record as read back."""
    archives = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    records = read_archives(write_archives(read_table(spark, folder, "pages"), archives), archives)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
