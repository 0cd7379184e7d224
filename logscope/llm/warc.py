"""Write web pages as WARC archives and read WARC archives in parallel.

Archives hold one gzip member per record. A reading task gets a byte range of a
file, scans it for the gzip magic number, checks each candidate by decoding the
start of its WARC header, and owns the records that start inside its range (the
last one may end beyond it). So one large archive is read by many tasks, and no
index is needed. Files are opened through Arrow's file systems, which reach local,
HDFS and object-store paths alike.

Defined results: a null payload is written as an empty one, a null URL is left
out. Rows with equal ids are copies. An empty table gives no archive and an empty
result. Bytes between members that are no WARC record are skipped. An archive
stored uncompressed inside another archive's record may be taken for records.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.session import scratch_path, stage

MAGIC = b"\x1f\x8b\x08"
GZIP = 31  # zlib's window setting for the gzip format
MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 64 << 20
FILE_BYTES = 1 << 30
READ_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
                 "refers_to string, payload binary")
_ARROW_RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                            ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])


def _record(record_id: str, kind: str, url: str | None, digest: str, refers_to: str | None, payload: bytes,
            date: str) -> bytes:
    """One WARC record as a gzip member."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (payload if kind == "response" else b"")
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http;msgtype=response"),
              ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(header.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", id_prefix: str = "urn:page:",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write every page as a WARC record into ``folder``; returns the files (path, length).

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id is stored in full and the others refer to it. A task that
    is run again writes a new file, and only files of finished tasks are returned.
    """
    body = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), body.alias("payload"),
                        F.sha2(body, 256).alias("digest"))
    # Only payloads that occur more than once need a partner; their table is small.
    repeated = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id")
    linked = rows.join(repeated, "digest", "left").select(
        F.concat(F.lit(id_prefix), F.col("id").cast("string")).alias("id"), "url", "payload", "digest",
        F.when(F.col("id") != F.col("first_id"), F.concat(F.lit(id_prefix), F.col("first_id").cast("string")))
        .alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        out, name, written = None, None, 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "length": [written]})

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                page, url, payload, digest, refers_to = row
                if out is None:
                    system.create_dir(root, recursive=True)
                    name, written = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                record = _record(page or f"urn:uuid:{uuid.uuid4()}", "revisit" if refers_to else "response", url,
                                 digest, refers_to, payload, date)
                out.write(record)
                written += len(record)
                if written >= FILE_BYTES:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    return stage(linked.mapInArrow(write, "path string, length long"), "archive-files")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """The archives (path, length) found in a folder."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")


def _members(file, start: int, end: int, size: int) -> Iterator[bytes]:
    """Decoded WARC records whose gzip member starts in [start, end)."""
    base, data = start, b""  # ``data`` holds the file's bytes from ``base`` on

    def more() -> bool:
        nonlocal data
        file.seek(base + len(data))
        part = file.read(min(READ_BYTES, size - base - len(data)))
        data += part
        return bool(part)

    at = 0
    while base + at < end:
        found = data.find(MAGIC, at)
        if found < 0:
            at = max(at, len(data) - len(MAGIC) + 1)
            base, data, at = base + at, data[at:], 0
            if not more():
                return
            continue
        if base + found >= end:
            return
        base, data, at = base + found, data[found:], 0
        unpack, parts, used, valid = zlib.decompressobj(GZIP), [], 0, None
        try:
            while not unpack.eof:
                if used == len(data) and not more():
                    break
                parts.append(unpack.decompress(data[used:]))
                used = len(data)
                if valid is None and sum(map(len, parts)) >= 5:
                    valid = b"".join(parts).startswith(b"WARC/")
                    if not valid:
                        break
        except zlib.error:
            valid = False
        if valid and unpack.eof:
            at = len(data) - len(unpack.unused_data)
            yield b"".join(parts)
        else:
            at = 1


def _parse(record: bytes) -> dict:
    """Header fields and payload of one decoded record."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = {}
    for line in header.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip().decode("utf-8", "replace")
    block = rest[: int(fields.get(b"content-length", 0))]
    if fields.get(b"content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    refers_to = fields.get(b"warc-refers-to")
    return {"record_id": fields.get(b"warc-record-id", "").strip("<>"), "record_type": fields.get(b"warc-type"),
            "target_uri": fields.get(b"warc-target-uri"),
            "payload_digest": fields.get(b"warc-payload-digest", "").rpartition(":")[2] or None,
            "refers_to": refers_to.strip("<>") if refers_to else None, "payload": block}


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of the archives ``files`` (path, length), read in byte ranges."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    splits = files.where("length > 0").select("path", "length", starts.alias("start"))
    n = max(1, splits.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                system, path = fs.FileSystem.from_uri(split["path"])
                rows, held = [], 0
                with system.open_input_file(path) as file:
                    for record in _members(file, split["start"], split["start"] + split_bytes, split["length"]):
                        rows.append(_parse(record))
                        held += len(record)
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_RECORDS)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_RECORDS)

    return splits.repartition(min(n, 10_000), "path", "start").mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Write pages as archives, read them back and describe each page's record.

    Returns (id, payload_bytes, payload_digest, record_type, refers_to, target_uri).
    Length and digest come from the payload read back; a revisit takes them from
    the record it refers to. ``folder`` defaults to a new one in the shared
    checkpoint folder.
    """
    prefix = "urn:page:"
    folder = folder or scratch_path(pages.sparkSession, "archives")
    id_type = pages.schema[id_col].dataType
    page_id = lambda c: F.regexp_replace(F.col(c), f"^{prefix}", "").cast(id_type)
    records = read_archives(write_archives(pages, folder, id_col, url_col, payload_col, prefix), split_bytes)
    read_back = stage(records.where(F.col("record_type").isin("response", "revisit")).select(
        page_id("record_id").alias("id"), F.octet_length("payload").cast("long").alias("n"),
        F.sha2("payload", 256).alias("digest"), "record_type", page_id("refers_to").alias("refers_to"), "target_uri"),
        "archive-records")
    revisits = read_back.where("record_type = 'revisit'").select("id", "record_type", "refers_to", "target_uri")
    stored = read_back.join(revisits.select(F.col("refers_to").alias("id")).distinct(), "id", "left_semi").select(
        F.col("id").alias("refers_to"), "n", "digest").distinct()
    columns = [F.col("id").alias(id_col), F.col("n").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
               "record_type", "refers_to", "target_uri"]
    return read_back.where("record_type = 'response'").select(columns).unionByName(
        revisits.join(stored, "refers_to", "left").select(columns))
