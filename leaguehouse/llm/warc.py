"""Web archives: writing WARC files in parallel and reading them in splits.

Every record is a gzip member of its own. A reader task gets a range of bytes, looks for
the gzip magic number, and takes a place for a record's start only if what follows decodes
to a WARC header. It owns the records that start inside its range and reads the last one
past the range's end, so every record is read once, however files are cut.

Archives lie in any store that Arrow's file systems open (local or mounted folders, HDFS,
S3, Google Cloud). Tasks write under names of their own; only files of finished tasks are
listed, so what a lost executor leaves behind is never read.

Payloads that repeat are written once: the page with the smallest id holds a ``response``
record, the others a ``revisit`` record that names it. A null payload counts as empty. A
page without an id is always a response; so is every row that repeats the smallest id. A
null address is left out of the record. An empty table gives no record.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguehouse.session import stored

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 16_000_000
FILE_BYTES = 1_000_000_000
_READ = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit of the record ``refers_to``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
            "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        head["WARC-Target-URI"] = urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``record_id``, ``url``, ``payload`` (binary) and ``refers_to`` as archives; returns their ``path`` and ``size``."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        store.create_dir(root, recursive=True)
        out, name, size = None, "", 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())], names=["path", "size"])

        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = record(*(batch.column(c)[i].as_py() for c in range(4)), date)
                out.write(data)
                size += len(data)
                if size >= FILE_BYTES:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    rows = records.select("record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"), "refers_to")
    return stored(rows.mapInArrow(write, "path string, size bigint"), "archives")


def members(file, start: int, end: int) -> Iterator[bytes]:
    """The content of every record of an open file that starts at a byte from ``start`` up to ``end``."""
    file.seek(start)
    buffer, at = b"", start  # at: the file position of the buffer's first byte
    while at < end:
        found = buffer.find(MAGIC)
        if found < 0 or len(buffer) - found < 512:  # enough to decode a header's beginning
            more = file.read(_READ)
            if more:
                skipped = found if found >= 0 else max(0, len(buffer) - 2)
                buffer, at = buffer[skipped:] + more, at + skipped
                continue
            if found < 0:
                return
        buffer, at = buffer[found:], at + found
        if at >= end:
            return
        try:
            is_record = zlib.decompressobj(31).decompress(buffer[:512], 5) == b"WARC/"
        except zlib.error:
            is_record = False
        if not is_record:
            buffer, at = buffer[1:], at + 1
            continue
        unpacker, parts, read = zlib.decompressobj(31), [], len(buffer)
        data = buffer
        while True:
            parts.append(unpacker.decompress(data))
            if unpacker.eof:
                break
            data = file.read(_READ)
            if not data:
                raise ValueError(f"the archive ends within the record at byte {at}")
            read += len(data)
        buffer = unpacker.unused_data
        at += read - len(buffer)
        yield b"".join(parts)


def parse(content: bytes) -> tuple[str, str, str | None, str | None, str, int, bytes | None]:
    """Type, id, URL, referred id, payload digest, payload size and payload (None for a revisit) of a record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged: its payload does not match its digest")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    refers_to = fields.get("WARC-Refers-To")
    return (kind, fields["WARC-Record-ID"].strip("<>"), fields.get("WARC-Target-URI"), refers_to and refers_to.strip("<>"),
            digest, size, payload if kind == "response" else None)


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives listed in ``files`` (``path``, ``size``), read in ranges of ``split_bytes``."""
    schema = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                store, path = _open_store(split["path"])
                rows, size = [], 0
                with store.open_input_file(path) as file:
                    for content in members(file, split["start"], split["start"] + split_bytes):
                        rows.append(parse(content))
                        size += len(content)
                        if size > 8_000_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    splits = files.where("size > 0").select("path", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))).alias("start"))
    # A task for each split: rows this small would otherwise be put together in one.
    return splits.repartition(max(1, splits.count())).mapInArrow(
        read, "record_type string, record_id string, url string, refers_to string, payload_digest string, payload_bytes bigint, payload binary")


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records of ``pages`` (``page_id``, ``url``, ``html``); repeated payloads of ``least_bytes`` or more become revisits."""
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    firsts = pages.select("page_id", F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8")).alias("digest")).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    name = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    repeats = (F.col("page_id") > F.col("first_id")) & (F.octet_length("payload") >= least_bytes)
    return rows.join(firsts, "digest").select(name("page_id").alias("record_id"), "url", "payload", F.when(repeats, name("first_id")).alias("refers_to"))
