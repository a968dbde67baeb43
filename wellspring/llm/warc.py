"""WARC archives compressed record by record with a shared Zstandard dictionary.

Each task writes the pages it holds to one ``.warc.zst`` file. The file opens with a
skippable frame that embeds a dictionary built from the file's first records; every
record is then a frame of its own, so one record can be read without the others. A page
whose content is archived under another page becomes a ``revisit`` record.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.frames import written

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: Records are held back up to this size, to build the dictionary from them.
SAMPLE_BYTES = 4 << 20
#: Payloads shorter than this are always archived in full.
REVISIT_BYTES = 1000

RECORDS = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; ``refers_to`` makes it a revisit without payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        # White space and control characters would end or fold the header line.
        fields.append(("WARC-Target-URI", "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)))
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of the samples, or none where there are too few to build one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(stream: io.IOBase, records: Iterator[bytes]) -> None:
    held, size = [], 0
    for item in records:
        held.append(item)
        size += len(item)
        if size >= SAMPLE_BYTES:
            break
    content = _dictionary(held)
    stream.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None)
    for group in (held, records):
        for item in group:
            stream.write(packer.compress(item))


def read_archive(stream: io.IOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not open with a dictionary frame")
    content = stream.read(size)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None)
    lines = io.BufferedReader(unpacker.stream_reader(stream, read_across_frames=True), 1 << 20)
    while lines.readline():
        fields = {}
        while line := lines.readline().strip():
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, lines.read(int(fields["Content-Length"]))
        lines.read(4)


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path and the path in it; Spark names S3 by its own schemes."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``page_id, url, html`` under ``folder``; returns the files' paths.

    ``folder`` must be shared by all executors. Of pages with equal content of at least
    ``REVISIT_BYTES`` bytes the one with the largest id is archived and the others are
    revisits of it; pages without an id are archived in full. A null html is empty. Every
    attempt of a task writes a file of its own, and only those of finished tasks are
    listed, so a lost executor leaves no half-written or repeated records behind.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    # Short pages have keys of their own, so that they spread over all tasks of the join.
    own_key = F.concat_ws("-", F.lit("page"), "page_id")
    content = content.withColumn("content_key", F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha2("html", 256)).otherwise(own_key))
    copies = content.groupBy("content_key").agg(F.max("page_id").alias("archived"), F.count("*").alias("n")).where("n > 1")
    planned = content.join(copies, "content_key", "left").select("page_id", "url", "html", F.when(F.col("archived") != F.col("page_id"), F.col("archived")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*batch.columns):
                    yield record(page_id.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date)

        rows = records()
        first = next(rows, None)
        if first is not None:
            system, base = _file_system(folder)
            system.create_dir(base)
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with system.open_output_stream(f"{base}/{name}") as stream:
                write_archive(stream, _chain(first, rows))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

    return written(planned.mapInArrow(write, "path string"))


def _chain(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_pages(archives: DataFrame) -> DataFrame:
    """The records of the archives listed in ``path``, one row each.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest`` (bare
    lower-case hex SHA-1) are of the full payload. A payload that does not match its
    digest raises an error.
    """
    names = ["page_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path.as_py() for batch in batches for path in batch.column(0)):
            system, name = _file_system(path)
            with system.open_input_stream(name) as stream:
                rows, size = [], 0
                for fields, block in read_archive(stream):
                    head, _, body = block.partition(b"\r\n\r\n")
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    full = fields["WARC-Type"] == "response"
                    if full and hashlib.sha1(body).hexdigest() != digest:
                        raise ValueError(f"{path}: {fields['WARC-Record-ID']} does not match its digest")
                    length = int(head.rpartition(b"Content-Length: ")[2])
                    rows.append((_page(fields["WARC-Record-ID"]), fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"), length, digest, body if full else None))
                    size += len(block)
                    if size >= SAMPLE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    return archives.repartition(max(1, archives.count())).mapInArrow(read, RECORDS)
