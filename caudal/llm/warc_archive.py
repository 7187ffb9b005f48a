"""Web archives in WARC files with a two-level capture index.

Writing: every page is a record of its own gzip member, so a reader needs only
its file, offset and length.  Of pages with equal content one is stored
and the others refer to it.

Index: captures are sorted by URL key with the host reversed
(``com,example,www)/path``), so a site's pages lie together, and packed into
compressed blocks.  A sparse directory holds the first key of each block.  A
lookup finds its blocks there by binary search, unpacks only them, and
reads only the byte ranges they name.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.workspace import saved

BLOCK_LINES = 3000
"""Captures in an index block, unless that makes the directory too long."""

DIRECTORY_ENTRIES = 50_000
"""Most blocks of an index: larger indexes get larger blocks, so the directory always fits a worker."""

CAPTURES = "url_key string, page_id long, file string, offset long, length long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, then path and query in lower case, without scheme, ``www.`` and fragment."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url.strip().lower()
    labels = host.removeprefix("www.").split(".")
    return ",".join(reversed(labels)) + port + ")" + ((parts.path or "/") + (f"?{parts.query}" if parts.query else "")).lower()


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(member: bytes) -> dict:
    """Fields and payload of one record as it lies in a file."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
    refers_to = fields.get("WARC-Refers-To")
    return {
        "page_id": int(fields["WARC-Record-ID"][len("<urn:page:"):-1]), "url": fields.get("WARC-Target-URI"),
        "payload_bytes": length, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"], "refers_to": int(refers_to[len("<urn:page:"):-1]) if refers_to else None,
        "payload": payload if refers_to is None else None,
    }


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it.  Spark's names for S3, such as ``s3a``, mean the same store."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def _written(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened(folder)
        # A name of its own for every attempt: files of lost attempts are never referred to.
        name, stream, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None:
                    store.create_dir(root, recursive=True)
                    stream = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = (html or "").encode()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                packer = zlib.compressobj(6, wbits=31)
                member = packer.compress(_record(page_id, url, payload, digest, refers_to, date)) + packer.flush()
                stream.write(member)
                rows.append((url_key(url), page_id, name, at, len(member)))
                at += len(member)
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["url_key", "page_id", "file", "offset", "length"])
        if stream is not None:
            stream.close()

    return run


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files below ``folder``; returns the captures: key, page, file, offset, length.

    ``folder`` is an address that every executor reaches.  A null page is an
    empty payload.  Of pages with equal content the one with the largest id is
    stored, the others are revisits of it.  An empty table writes no file.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    rows = rows.withColumn("digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    repeated = rows.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies")).where("copies > 1")
    refers_to = F.when(F.col("stored") != F.col("page_id"), F.col("stored"))
    linked = rows.join(repeated, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return saved(linked.mapInArrow(_written(folder, date), CAPTURES), "captures")


@dataclass
class CaptureIndex:
    """Compressed blocks of sorted captures, and the sparse directory of their first and last keys."""

    folder: str
    blocks: DataFrame
    first_keys: list[str]
    last_keys: list[str]


def _packed(lines: int):
    def block(rows: list[tuple]) -> pa.RecordBatch:
        body = zlib.compress("\n".join(json.dumps(r, separators=(",", ":")) for r in rows).encode())
        return pa.record_batch([pa.array([rows[0][0]]), pa.array([rows[-1][0]]), pa.array([body])], names=["first_key", "last_key", "body"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            rows += zip(*(c.to_pylist() for c in batch.columns))
            while len(rows) >= lines:
                yield block(rows[:lines])
                rows = rows[lines:]
        if rows:
            yield block(rows)

    return run


def build_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort the captures of the archive in ``folder`` into blocks."""
    lines = max(BLOCK_LINES, -(-captures.count() // DIRECTORY_ENTRIES))
    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    blocks = saved(ordered.mapInArrow(_packed(lines), "first_key string, last_key string, body binary"), "index")
    directory = sorted((r.first_key, r.last_key) for r in blocks.select("first_key", "last_key").collect())
    return CaptureIndex(folder, blocks, [first for first, _ in directory], [last for _, last in directory])


def _searched(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = index.value
        for batch in batches:
            found = set()
            for key in map(url_key, batch.column(0).to_pylist()):
                # Blocks that may hold the key: the first that ends at or after it, to the last that starts at or before it.
                found.update((key, first[k], last[k]) for k in range(bisect_left(last, key), bisect_right(first, key)))
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["url_key", "first_key", "last_key"])

    return run


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for body in batch.column(0).to_pylist():
            rows = [json.loads(line) for line in zlib.decompress(body).decode().split("\n")]
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["url_key", "page_id", "file", "offset", "length"])


def find_captures(index: CaptureIndex, urls: DataFrame, url: str = "url") -> DataFrame:
    """Captures of every URL in ``urls``, each once however often it is asked for; unknown URLs give none."""
    directory = urls.sparkSession.sparkContext.broadcast((index.first_keys, index.last_keys))
    wanted = urls.select(F.col(url).cast("string")).mapInArrow(_searched(directory), "url_key string, first_key string, last_key string")
    wanted = wanted.distinct()
    bodies = index.blocks.join(wanted.select("first_key", "last_key").distinct(), ["first_key", "last_key"], "left_semi")
    return bodies.select("body").mapInArrow(_unpacked, CAPTURES).join(wanted.select("url_key").distinct(), "url_key", "left_semi")


def _fetched(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = opened(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    name, source = file, store.open_input_file(f"{root}/{file}")
                rows.append(read_record(source.read_at(length, offset)))
                if len(rows) == 500:
                    yield _as_batch(rows)
                    rows = []
            if rows:
                yield _as_batch(rows)

    return run


def _as_batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}
    return pa.record_batch([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in rows[0]], names=list(rows[0]))


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records of ``captures`` by their byte ranges, file by file in order."""
    ordered = captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(_fetched(folder), RECORDS)
