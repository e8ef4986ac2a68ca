"""Web archives packaged as ZIP files: writing them, and reading single records.

An archive is a ZIP file that stores, uncompressed as far as ZIP goes, one
WARC member of separately compressed records and one index member with the
place of every record.  A reader needs the ZIP directory, the index and then
only the bytes of the records it wants; nothing is unpacked.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.storage import read_table, saved
from tillstar.session import fresh_dir

#: Shorter payloads are not worth a reference to an earlier record.
LEAST_SHARED_BYTES = 100
#: An archive is closed once it holds this much.
ARCHIVE_BYTES = 64 << 20

_END = struct.Struct("<4s4H2LH")
_END64_AT = struct.Struct("<4sLQL")
_END64 = struct.Struct("<4sQ2H2L4Q")
_ENTRY = struct.Struct("<4s6H3L5H2L")
_LOCAL = struct.Struct("<4s5H3L2H")
_FULL = 0xFFFFFFFF


def members(source: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """First byte and length of every stored member of a ZIP or ZIP64 file."""
    tail_at = max(0, size - _END.size - 65535)
    source.seek(tail_at)
    tail = source.read(size - tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end record")
    *_, count, length, start, _ = _END.unpack_from(tail, at)
    if _FULL in (length, start) or count == 0xFFFF:
        source.seek(tail_at + at - _END64_AT.size)
        _, _, where, _ = _END64_AT.unpack(source.read(_END64_AT.size))
        source.seek(where)
        *_, length, start = _END64.unpack(source.read(_END64.size))
    source.seek(start)
    directory, at, found = source.read(length), 0, {}
    while at < length:
        entry = _ENTRY.unpack_from(directory, at)
        method, packed, plain = entry[4], entry[8], entry[9]
        name_size, extra_size, comment_size, local = entry[10], entry[11], entry[12], entry[16]
        name = directory[at + _ENTRY.size:at + _ENTRY.size + name_size].decode()
        extra = directory[at + _ENTRY.size + name_size:][:extra_size]
        while len(extra) >= 4:  # ZIP64 sizes stand in an extra field, in this order, only where they do not fit
            tag, field = struct.unpack_from("<2H", extra)
            if tag == 1:
                wide = list(struct.unpack_from(f"<{field // 8}Q", extra, 4))
                plain = wide.pop(0) if plain == _FULL else plain
                packed = wide.pop(0) if packed == _FULL else packed
                local = wide.pop(0) if local == _FULL else local
            extra = extra[4 + field:]
        if method == 0:
            source.seek(local)
            header = _LOCAL.unpack(source.read(_LOCAL.size))
            found[name] = (local + _LOCAL.size + header[9] + header[10], packed)
        at += _ENTRY.size + name_size + extra_size + comment_size
    return found


def _record(page: dict) -> bytes:
    """A WARC record; a revisit keeps the headers of the response and leaves out its body."""
    body = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + body
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{page['page_id']}>",
             f"WARC-Target-URI: {''.join((page['url'] or '').split())}", f"WARC-Payload-Digest: sha256:{page['digest']}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def parsed_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one compressed record."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    read = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if ": " in line)
    headers = read(head)
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, read(http), payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages into archives under ``folder``; returns their ``path``, ``size`` and ``records``.

    Every attempt of a task writes files of its own, and only files of tasks
    that succeeded are returned, so a lost executor leaves no gap or double.
    Of pages with equal payloads of ``LEAST_SHARED_BYTES`` or more, the one
    with the smallest ``page_id`` is a response and the others revisit it.  Null
    pages have an empty payload.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    listed = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    first = (listed.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    linked = (listed.join(first, "digest", "left")
              .select("page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in batch.to_pylist())
        page = next(rows, None)
        while page is not None:
            path, index, at = f"{root}/{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open("archive/data.warc.gz", "w", force_zip64=True) as member:
                    while page is not None and at < ARCHIVE_BYTES:
                        record = _record(page)
                        member.write(record)
                        index.append({"page": page["page_id"], "offset": at, "length": len(record)})
                        at += len(record)
                        page = next(rows, None)
                archive.writestr("indexes/index.jsonl", "\n".join(map(json.dumps, index)))
            yield pa.record_batch([pa.array([path]), pa.array([store.get_file_info(path).size], pa.int64()),
                                   pa.array([len(index)], pa.int64())], names=["path", "size", "records"])
    return saved(linked.mapInArrow(write, "path string, size long, records long"), "archive-list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    A response's digest is computed from what was read; a revisit has the
    digest and the size that its headers give for the payload it refers to.
    """
    import hashlib

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
    page_of = lambda reference: int(n) if (n := reference.removeprefix("<urn:page:").removesuffix(">")) != "None" else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path, size in ((r["path"], r["size"]) for batch in batches for r in batch.to_pylist()):
            with store.open_input_file(path) as source:
                found = members(source, size)
                source.seek(found["indexes/index.jsonl"][0])
                index = source.read(found["indexes/index.jsonl"][1]).decode().splitlines()
                start, rows = found["archive/data.warc.gz"][0], []
                for entry in map(json.loads, index):
                    source.seek(start + entry["offset"])
                    warc, http, payload = parsed_record(source.read(entry["length"]))
                    revisit = warc["WARC-Type"] == "revisit"
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
                    rows.append((page_of(warc["WARC-Record-ID"]), int(http["Content-Length"]) if revisit else len(payload), digest,
                                 warc["WARC-Type"], page_of(warc["WARC-Refers-To"]) if revisit else None))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
    # A given number of partitions is not merged again, so archives are read side by side.
    return archives.select("path", "size").repartition(max(1, archives.count())).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def run_web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into archives in shared storage and read every record back."""
    folder = fresh_dir(spark, "archives")
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
