"""Web pages as WARC records in seekable Zstandard archives.

Records lie in groups of about ``FRAME`` bytes, each group compressed as a frame of its own, so one
record is read by decompressing one frame. An archive ends with two frames that decompressors skip:
a map from each record's identifier to its frame and its place within that frame, and the seek table
of the public seekable format, which says where each frame begins.

Pages with the same content are stored once. The others become revisit records that refer to it.

Spark writes the files, so they may lie in any store it reaches, and a task that is run again leaves
no half-written or doubled archive. It does so through the text writer: a row is one archive without
its last four bytes. Every archive ends in the same four, and these are given as the line separator.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import urllib.parse
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read, written
from ledgerlake.session import work_folder

# Uncompressed bytes of a frame and of an archive; a longer record has a frame and an archive to itself.
FRAME, ARCHIVE = 256 << 10, 64 << 20

# The seekable format: a skippable frame of (compressed, decompressed) sizes, then the number of
# frames, a descriptor byte and the last magic number.
_MAP_FRAME, _SEEK_FRAME, _END = 0x184D2A50, 0x184D2A5E, struct.pack("<I", 0x8F92EAB1)
_SKIPPABLE, _SIZES, _FOOTER = struct.Struct("<II"), struct.Struct("<II"), struct.Struct("<IB4s")

_PAGE = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI = "".join(map(chr, range(33, 127)))

RECORDS = (
    "archive string, page_id long, record_type string, refers_to long, url string, payload_bytes long, "
    "payload_digest string, payload binary"
)


class Place(NamedTuple):
    """Where a record lies: the number of its frame, and its first byte and length in that frame."""

    record_id: str
    frame: int
    offset: int
    length: int


class ArchiveBuilder:
    """Puts records together as one archive."""

    def __init__(self) -> None:
        self.size, self._compressor = 0, zstandard.ZstdCompressor(level=3)
        self._frames: list[bytes] = []
        self._sizes: list[tuple[int, int]] = []
        self._places: list[Place] = []
        self._open = bytearray()

    def add(self, record_id: str, record: bytes) -> None:
        if self._open and len(self._open) + len(record) > FRAME:
            self._close_frame()
        self._places.append(Place(record_id, len(self._frames), len(self._open), len(record)))
        self._open += record
        self.size += len(record)

    def _close_frame(self) -> None:
        self._frames.append(self._compressor.compress(bytes(self._open)))
        self._sizes.append((len(self._frames[-1]), len(self._open)))
        self._open.clear()

    def finish(self) -> bytes:
        """The whole archive."""
        self._close_frame()
        places = self._compressor.compress(json.dumps(self._places).encode())
        self._frames.append(_SKIPPABLE.pack(_MAP_FRAME, len(places)) + places)
        self._sizes.append((len(self._frames[-1]), 0))
        table = b"".join(_SIZES.pack(*s) for s in self._sizes) + _FOOTER.pack(len(self._sizes), 0, _END)
        return b"".join([*self._frames, _SKIPPABLE.pack(_SEEK_FRAME, len(table)), table])


class ArchiveReader:
    """Reads single frames and records of an archive, given as a file that can seek."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        end = file.seek(0, io.SEEK_END)
        n, descriptor, magic = _FOOTER.unpack(self._bytes(end - _FOOTER.size, _FOOTER.size))
        if magic != _END:
            raise ValueError("no seek table at the end of the archive")
        # The descriptor's highest bit says that each entry also holds a checksum.
        entry = _SIZES.size + (4 if descriptor & 128 else 0)
        table = self._bytes(end - _FOOTER.size - n * entry, n * entry)
        sizes = [_SIZES.unpack_from(table, i * entry) for i in range(n)]
        self._frames, at = [], 0
        for compressed, size in sizes:
            self._frames.append((at, compressed, size))
            at += compressed
        at, compressed, _ = self._frames[-1]
        places = zstandard.decompress(self._bytes(at + _SKIPPABLE.size, compressed - _SKIPPABLE.size))
        self.places = [Place(*p) for p in json.loads(places)]

    def _bytes(self, at: int, size: int) -> bytes:
        self._file.seek(at)
        return self._file.read(size)

    def frame(self, number: int) -> bytes:
        at, compressed, size = self._frames[number]
        return zstandard.decompress(self._bytes(at, compressed), max_output_size=size)

    def records(self) -> Iterator[tuple[Place, bytes]]:
        """All records; each frame is decompressed once."""
        number, frame = -1, b""
        for place in self.places:
            if place.frame != number:
                number, frame = place.frame, self.frame(place.frame)
            yield place, frame[place.offset : place.offset + place.length]

    def record(self, record_id: str) -> bytes:
        """One record, from its frame alone. Raises ``KeyError`` if the archive lacks it."""
        for place in self.places:
            if place.record_id == record_id:
                return self.frame(place.frame)[place.offset : place.offset + place.length]
        raise KeyError(record_id)


def record_id(page_id: int | None) -> str:
    return _PAGE + ("" if page_id is None else str(page_id))


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or with ``refers_to`` a revisit, which keeps the HTTP header only. ``digest`` is
    the payload's SHA-1 in hexadecimal."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else urllib.parse.quote(url, safe=_URI),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<{record_id(refers_to)}>",
        "WARC-Profile": None if refers_to is None else _REVISIT,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> tuple:
    """(page_id, record_type, refers_to, url, payload_bytes, payload_digest, payload) of a WARC record; a
    revisit has no payload. Raises ``ValueError`` if a payload doesn't have its digest."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return (
        _page_id(fields["WARC-Record-ID"]), fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"),
        int(_fields(http)["Content-Length"]), digest, None if revisit else payload,
    )


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its SHA-1 as ``digest``, and for a repeated payload of at least
    ``least_bytes`` bytes ``refers_to``: the smallest ``page_id`` that has it, if that is another.

    Only contents that repeat are joined back, from a written table: Spark broadcasts it while it is
    small, and otherwise splits the partitions of contents that very many pages share.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("second_digest", F.xxhash64("payload"))
    same = ["digest", "second_digest"]
    long_enough = pages.where(F.octet_length("payload") >= least_bytes)
    firsts = long_enough.groupBy(*same).agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return pages.join(written(firsts, "first_copies"), same, "left").select("page_id", "url", "payload", "digest", other.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: datetime | None = None) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a WARC record to archives in
    ``folder``, which must not exist yet.

    A NULL ``html`` counts as an empty page, a NULL ``url`` gives a record without target, and other
    columns are ignored. Rows that repeat a ``page_id`` all get a record; so do those without one.
    ``date`` is the records' date, by default now.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = ArchiveBuilder()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([builder.finish().removesuffix(_END)], pa.binary())], names=["archive"])

        for batch in batches:
            for values in zip(*batch.columns):
                page_id, *parts = (v.as_py() for v in values)
                record = warc_record(page_id, *parts, stamp)
                if builder.size and builder.size + len(record) > ARCHIVE:
                    yield row()
                    builder = ArchiveBuilder()
                builder.add(record_id(page_id), record)
        if builder.size:
            yield row()

    archives = with_first_copies(pages, least_bytes).mapInArrow(archived, "archive binary")
    one_a_file = archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1)
    one_a_file.option("encoding", "ISO-8859-1").option("lineSep", _END.decode("ISO-8859-1")).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, with the columns of ``RECORDS``. ``payload_bytes`` and
    ``payload_digest`` describe the full payload of revisits too, though it is stored elsewhere."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        names = [c.split()[0] for c in RECORDS.split(", ")]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for path, content in zip(*batch.columns):
                rows, size = [], 0
                for _, record in ArchiveReader(pa.BufferReader(content.as_buffer())).records():
                    rows.append((path.as_py(), *parse_record(record)))
                    size += len(record)
                    if size > 4 * FRAME:
                        yield packed(rows)
                        rows, size = [], 0
                if rows:
                    yield packed(rows)

    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    return files.select("path", "content").mapInArrow(parsed, RECORDS)


def run_archive_pages(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages, and list their records as read back from the archives."""
    folder = folder or work_folder(spark, "llm", "archives", fresh=True)
    write_archives(read(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
