"""WARC archives: one gzip member per record, written and read in parallel.

Pages with equal payloads are stored once; the others are ``revisit`` records that refer to it.
Archives are read in splits: a task looks for gzip headers from the start of its byte range, takes
the first whose content begins like a WARC record, and reads every record that starts in the range.

Defined cases: a null page is an empty payload; rows without a url have no target; repeated rows are
one record each, of which a repeated greatest id is the response every time; rows without an id are
left out; no pages, no archives.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import config

SPLIT_BYTES = 32 << 20
MAX_TASKS = 20_000  # that read at the most; beyond, each reads several splits
_MAGIC = b"\x1f\x8b\x08"
_BLOCK = 1 << 20
_MANIFEST = "path string, bytes bigint, records bigint"
_RECORDS = "id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(number: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the HTTP header, which states the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{number}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        fields.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``(id, refers_to)`` of pages whose payload a page with a greater id has too."""
    slim = pages.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes")).filter(F.col("bytes") >= min_bytes)
    shared = slim.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return slim.join(shared, "digest").filter(F.col("id") < F.col("refers_to")).select("id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, *, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives into ``folder``, which every executor must reach; returns the manifest.

    Only files in the manifest count: a task that ran twice leaves a file that is not in it.
    """
    config.ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).filter(F.col("id").isNotNull())
    stored = rows.join(_revisits(rows, min_bytes), "id", "left").select("id", "url", "payload", "refers_to")

    def write(batches):
        name, out, written, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0, 0
        for batch in batches:
            for number, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store, path = fs.FileSystem.from_uri(name)
                    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                member = packer.compress(_record(number, url, payload, refers_to)) + packer.flush()
                out.write(member)
                written += len(member)
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "bytes": [written], "records": [records]})

    return stored.mapInArrow(write, _MANIFEST).checkpoint()


class _Archive:
    """Byte-range access to the members of one archive."""

    def __init__(self, file, size: int):
        self.file, self.size = file, size

    def read(self, at: int, count: int) -> bytes:
        self.file.seek(at)
        return self.file.read(min(count, self.size - at)) if at < self.size else b""

    def starts_record(self, at: int) -> bool:
        try:
            return zlib.decompressobj(31).decompress(self.read(at, 4096), 8).startswith(b"WARC/1.")
        except zlib.error:
            return False

    def next_record(self, at: int, end: int) -> int | None:
        """Where the first record from ``at`` on starts, if that is before ``end``."""
        while at < end:
            block = self.read(at, min(_BLOCK, end - at) + len(_MAGIC) - 1)
            found = block.find(_MAGIC)
            while found >= 0:
                if at + found < end and self.starts_record(at + found):
                    return at + found
                found = block.find(_MAGIC, found + 1)
            at += _BLOCK
        return None

    def member(self, at: int) -> tuple[bytes, int]:
        """The content of the member at ``at`` and where the next one starts."""
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            block = self.read(at, 64 << 10)
            if not block:
                raise zlib.error("truncated member")
            parts.append(unpacker.decompress(block))
            at += len(block) - len(unpacker.unused_data)
        return b"".join(parts), at

    def records(self, start: int, end: int):
        at = self.next_record(start, end)
        while at is not None and at < end:
            try:
                content, after = self.member(at)
            except zlib.error:  # damaged: go on from the next header
                at = self.next_record(at + 1, end)
                continue
            yield content
            at = after if after >= end or self.starts_record(after) else self.next_record(after, end)


def _parse(content: bytes):
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    return (
        number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"), length,
        fields["WARC-Payload-Digest"].removeprefix("sha1:"), None if revisit else payload,
    )


def read_archives(spark: SparkSession, manifest: DataFrame, *, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row per record of the archives in ``manifest`` (``path``, ``bytes``); revisits have no payload."""
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    splits = manifest.select("path", "bytes", F.explode(starts).alias("start"))
    # A stated number of tasks: the rows are so small that Spark would otherwise give them all to one.
    splits = splits.repartition(max(1, min(splits.count(), MAX_TASKS)))
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [field.strip().split(" ")[0] for field in _RECORDS.split(",")]

    def read(batches):
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, inside = fs.FileSystem.from_uri(path)
                with store.open_input_file(inside) as file:
                    rows, held = [], 0
                    for content in _Archive(file, size).records(start, min(size, start + split_bytes)):
                        rows.append(_parse(content))
                        held += len(content)
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return splits.mapInArrow(read, _RECORDS)
