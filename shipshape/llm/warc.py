"""Web archives (WARC) in seekable Zstandard bundles.

Records are grouped into independent frames, each readable on its own; a
footer lists the frames' sizes, so a reader finds any frame without the ones
before it.  An index maps each record to its bundle, frame and place within
the frame.  Equal payloads are stored once and revisited by other records.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.session import job_dir

FRAME = 1 << 20  # bytes of records from which a frame is closed
BUNDLE = 64 << 20  # compressed bytes from which a bundle is closed
READ = 1 << 30  # bytes of records that a task reads back
HELD = 8 << 20  # bytes of records that a task hands on at once
LEAST_REVISIT = 1000  # bytes of a payload from which copies become revisits
#: Seekable format: skippable frame, its table's end, and the footer's size.
SKIPPABLE, SEEKABLE, FOOTER = 0x184D2A5E, 0x8F92EAB1, 9
INDEX = "page_id bigint, bundle string, frame int, start bigint, length bigint"


def file_system(folder: str):
    """File system and path of ``folder``, a local path or a URI as Spark
    takes it (``s3a://`` is Hadoop's name for S3, and ``dbfs:/`` is mounted at
    ``/dbfs`` on every machine)."""
    from pyarrow import fs
    folder = re.sub("^s3[an]://", "s3://", folder)
    folder = re.sub("^dbfs:/+", "/dbfs/", folder)
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def warc_record(page_id: int | None, url: str | None, payload: bytes | None, digest: str,
                refers_to: int | None) -> bytes:
    """One record; ``payload`` is left out of a revisit."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" \
        + (b"" if revisit else payload or b"")
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    name = "" if page_id is None else page_id
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
              f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Target-URI: {target}",
              "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(fields).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


class BundleWriter:
    """Writes frames and, at the end, the table of their sizes."""

    def __init__(self, folder: str):
        self.files, folder = file_system(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = self.files.open_output_stream(posixpath.join(folder, self.name),
                                                 compression=None)
        self.frames: list[tuple[int, int]] = []
        self.waiting, self.size, self.written = [], 0, 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        place = (self.name, len(self.frames), self.size, len(record))
        self.waiting.append(record)
        self.size += len(record)
        if self.size >= FRAME:
            self.close_frame()
        return place

    def close_frame(self) -> None:
        if self.waiting:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.waiting))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.written += len(packed)
            self.waiting, self.size = [], 0

    def close(self) -> None:
        self.close_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) \
            + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames through the table at the end of the file."""

    def __init__(self, folder: str, name: str):
        files, folder = file_system(folder)
        self.file = files.open_input_file(posixpath.join(folder, name))
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(FOOTER, size - FOOTER))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        table = self.file.read_at(8 * count, size - FOOTER - 8 * count)
        self.places, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.places.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, full = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at),
                                                       max_output_size=full)


def _write_bundles(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for row in chain.from_iterable(batch.slice(i, 100).to_pylist()
                                           for i in range(0, len(batch), 100)):
                if bundle is None:
                    bundle = BundleWriter(folder)
                rows.append((row["page_id"], *bundle.add(warc_record(
                    row["page_id"], row["url"], row["payload"], row["digest"],
                    row["refers_to"]))))
                if bundle.written >= BUNDLE:
                    bundle.close()
                    bundle = None
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["page_id", "bundle", "frame", "start", "length"])
        if bundle is not None:
            bundle.close()
    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) below ``folder``, which all
    executors must reach, and return the index of their records.

    Of equal payloads of LEAST_REVISIT bytes or more, the page with the
    largest id holds the payload and the others revisit it.  A null html is an
    empty payload, a null url ``about:blank``; a page without an id always
    holds its payload.  Bundles have names of their
    own and the index lists only those of tasks that succeeded, so a repeated
    task does no harm.
    """
    rows = pages.select("page_id", "url",
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    large = F.octet_length("payload") >= LEAST_REVISIT
    keyed = rows.where(large).withColumn("key", F.sha2("payload", 256))
    holders = keyed.groupBy("key").agg(F.max("page_id").alias("holder"))
    revisit = F.coalesce(F.col("page_id") < F.col("holder"), F.lit(False))
    shared = keyed.join(holders, "key").select(
        "page_id", "url", F.when(~revisit, F.col("payload")).alias("payload"),
        F.sha1("payload").alias("digest"), F.when(revisit, F.col("holder")).alias("refers_to"))
    single = rows.where(~large).select("page_id", "url", "payload", F.sha1("payload").alias("digest"),
                                       F.lit(None).cast("bigint").alias("refers_to"))
    files, path = file_system(folder)
    files.create_dir(posixpath.join(path, "bundles"))
    index = posixpath.join(folder, "index")
    shared.unionByName(single).mapInArrow(_write_bundles(posixpath.join(folder, "bundles")), INDEX) \
        .write.parquet(index)
    return pages.sparkSession.read.schema(INDEX).parquet(index)


def _read_bundles(folder: str):
    kinds = {"page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload": pa.binary(), "digest": pa.string()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = number = bundle = frame = None
        rows, size = [], 0

        def records() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * len(kinds)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    name, number = row["bundle"], None
                    bundle = BundleReader(folder, name)
                if row["frame"] != number:
                    number = row["frame"]
                    frame = bundle.frame(number)
                fields, payload = parse_record(frame[row["start"]:row["start"] + row["length"]])
                refers, page = fields.get("WARC-Refers-To"), fields["WARC-Record-ID"][10:-1]
                rows.append((int(page) if page else None, fields["WARC-Type"],
                             refers and int(refers[10:-1]), None if refers else payload,
                             fields["WARC-Payload-Digest"].removeprefix("sha1:")))
                size += row["length"]
                if size >= HELD:
                    yield records()
                    rows, size = [], 0
        yield records()
    return read


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Records that ``index`` lists: ``page_id``, ``record_type``,
    ``refers_to``, ``payload`` and the ``digest`` it states; each frame needed
    is read once.

    The index is small beside what it points to, so the number of tasks
    follows from the bytes of the records, READ for each.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // READ)
    return (index.repartitionByRange(tasks, "bundle", "frame")
            .sortWithinPartitions("bundle", "frame", "start")
            .mapInArrow(_read_bundles(posixpath.join(folder, "bundles")),
                        "page_id bigint, record_type string, refers_to bigint, payload binary,"
                        " digest string"))


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive ``pages``, read the archives back and report each record.

    ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1) of the full
    payload, ``record_type`` and ``refers_to``.  Without ``folder`` a new one
    below the cluster's shared folder is used.
    """
    folder = folder or job_dir(pages.sparkSession, "web_archives")
    records = read_records(write_archives(pages, folder), folder) \
        .select("page_id", "record_type", "refers_to",
                F.octet_length("payload").cast("bigint").alias("payload_bytes"),
                F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"))
    facts = posixpath.join(folder, "records")
    records.write.parquet(facts)
    records = pages.sparkSession.read.schema(records.schema).parquet(facts)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = records.where("refers_to is null")
    # An id may hold several payloads, so a revisit's size goes by its digest too.
    held = responses.groupBy(F.col("page_id").alias("refers_to"), "payload_digest") \
        .agg(F.max("payload_bytes").alias("payload_bytes"))
    revisits = records.where("refers_to is not null").drop("payload_bytes")
    return responses.select(columns).unionByName(
        revisits.join(held, ["refers_to", "payload_digest"]).select(columns))
