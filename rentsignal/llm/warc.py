"""Write and read web archives (WARC) compressed with Zstandard.

An archive starts with its dictionary in a skippable frame; then each record
is a frame of its own, so that it can be read alone.  Payloads that occur more
than once are stored once: the others are revisits that refer to that record.
Archives lie in the cluster's shared work folder, and tasks read and write
them as streams.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentsignal.llm.batches import new_folder, saved, text_slices

#: First bytes of the dictionary's frame and of a compressed frame.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20
RECORD = "page_id bigint, uri string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


class ArchiveError(ValueError):
    """An archive that breaks the format or whose lengths or digests don't hold."""


@dataclass(frozen=True)
class Record:
    page_id: int | None
    uri: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None

    def to_bytes(self, date: str) -> bytes:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {self.payload_bytes}\r\n\r\n".encode()
        block = http + (self.payload or b"")
        fields = [
            ("WARC-Type", self.record_type),
            ("WARC-Record-ID", name_of(self.page_id)),
            ("WARC-Date", date),
            ("WARC-Payload-Digest", f"sha1:{self.payload_digest}"),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", str(len(block))),
        ]
        if self.uri is not None:
            fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", self.uri)))
        if self.record_type == "revisit":
            fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", name_of(self.refers_to))]
        return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"

    @classmethod
    def from_bytes(cls, data: bytes) -> Record:
        """Parse one record; an error tells what is wrong with it."""
        head, found, rest = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        if not found or version not in ("WARC/1.0", "WARC/1.1"):
            raise ArchiveError(f"no WARC record: {data[:40]!r}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        for name in ("warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"):
            if name not in fields:
                raise ArchiveError(f"a record has no {name}")
        length = int(fields["content-length"])
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ArchiveError(f"{fields['warc-record-id']}: its block has {len(rest) - 4} bytes, not {length}")
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        full = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and (len(payload) != full or digest_of(payload) != digest):
            raise ArchiveError(f"{fields['warc-record-id']}: its payload doesn't match its length or digest")
        refers_to = id_in(fields["warc-refers-to"]) if revisit else None
        return cls(id_in(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], refers_to, full, digest, None if revisit else payload)


def name_of(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def id_in(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(payloads: list[bytes], size: int = 16_384) -> bytes:
    """A compression dictionary from sample payloads; empty where they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(size, payloads).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


class ArchiveWriter:
    def __init__(self, file: BinaryIO, dictionary: bytes):
        self.file, self.size = file, 0
        if dictionary:
            packed = zstandard.ZstdCompressor().compress(dictionary)
            self._write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
        self.compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def _write(self, data: bytes) -> None:
        self.file.write(data)
        self.size += len(data)

    def add(self, record: Record, date: str) -> None:
        self._write(self.compressor.compress(record.to_bytes(date)))


def read_exactly(file: BinaryIO, size: int) -> bytes:
    data = file.read(size)
    if len(data) < size:
        raise ArchiveError(f"the archive ends {size - len(data)} bytes too early")
    return data


def read_archive(file: BinaryIO) -> Iterator[Record]:
    """The records of an archive, one in memory at a time."""
    data, dictionary = file.read(8), None
    if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_FRAME:
        content = read_exactly(file, struct.unpack("<II", data)[1])
        if content.startswith(ZSTD_FRAME):
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    data = data or file.read(READ_BYTES)
    while data:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ArchiveError("the last record is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(READ_BYTES)
        yield Record.from_bytes(b"".join(parts))
        data = data or file.read(READ_BYTES)


def write_archives(
    pages: DataFrame,
    date: str,
    revisit_from: int = 0,
    sample_pages: int = 500,
    most_bytes: int = 64_000_000,
) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); returns each archive's path and records.

    Of equal payloads with ``revisit_from`` bytes or more, the one with the largest
    page_id is stored and the others refer to it.  Shorter ones are all stored.  A
    null html is an empty payload.  Rows that repeat the largest page_id are all
    stored, and so is a payload whose rows have no page_id.  ``sample_pages``
    bounds what the dictionary is trained on; an archive is closed once it has
    ``most_bytes``.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("text"))
    rows = rows.withColumn("sha1", F.sha1("text"))
    dictionary = train_dictionary([bytes(r["text"]) for r in rows.select("text").limit(sample_pages).collect()])
    stored = rows.groupBy("sha1").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    folder = new_folder(pages.sparkSession, "archives")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = fs.FileSystem.from_uri(folder)
        system.create_dir(top)
        file = writer = path = None
        n = 0
        for batch in text_slices(batches):
            for page_id, url, payload, stored_id in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "text", "stored_id"))):
                if writer is None:
                    path, n = f"{top}/{uuid.uuid4().hex}.warc.zst", 0
                    file = system.open_output_stream(path)
                    writer = ArchiveWriter(file, dictionary)
                revisit = len(payload) >= revisit_from and stored_id is not None and page_id != stored_id
                kind = "revisit" if revisit else "response"
                writer.add(Record(page_id, url, kind, stored_id if revisit else None, len(payload), digest_of(payload), None if revisit else payload), date)
                n += 1
                if writer.size >= most_bytes:
                    file.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})
                    writer = None
        if writer is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    # Only archives of tasks that finished are listed; a repeated task writes files of its own.
    listed = rows.join(stored, "sha1", "left").select("page_id", "url", "text", "stored_id").mapInArrow(write, "path string, records bigint")
    return saved(listed, "archive-list").withColumn("folder", F.lit(folder))


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the listed archives (path, folder, records); fails on a broken or incomplete one."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, folder, records in zip(*(batch[c].to_pylist() for c in ("path", "folder", "records"))):
                with fs.FileSystem.from_uri(folder)[0].open_input_stream(path) as file:
                    rows, held, n = [], 0, 0
                    for record in read_archive(file):
                        rows.append(record.__dict__)
                        held, n = held + record.payload_bytes, n + 1
                        if held > 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    if n != records:
                        raise ArchiveError(f"{path} has {n} records, not {records}")
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in RECORD.split(", ")])
    spread = archives.select("path", "folder", "records").repartition(archives.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(read, RECORD)
