"""Exact deduplication of lines across documents.

Every line long enough gets a key: the line without surrounding white space and with A-Z in
lower case. Of a key found in several documents only the least document keeps its lines.

Hashes of the keys are range-partitioned with a secondary sort by document, so one pass over each
partition sees the first holder of a key before all others. The document is part of the range, so
a very frequent line spreads over many partitions; what such a line's first holder is, partitions
learn from one another through two rows each. The result is a compressed bitmap per document, not
text: lines are cut out where the text is next read.

Defined cases: a null or empty text is one empty line and keeps it; rows that repeat an id with the
same text count as one document and are treated alike; rows without an id are left whole.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside import config

_KEYS = "h1 bigint, h2 bigint, doc bigint, body bigint, lines array<int>"
_FOUND = "kind string, h1 bigint, h2 bigint, doc bigint, body bigint, lines array<int>"


def line_key(line: bytes) -> bytes:
    """The form in which lines are compared: ASCII white space stripped, A-Z lower-cased."""
    return line.strip().lower()


def _line_keys(min_length: int):
    def keys(batches):
        for batch in batches:
            rows = []
            for doc, body, text in zip(*(c.to_pylist() for c in batch.columns)):
                own: dict[bytes, list[int]] = {}
                for at, line in enumerate(text.encode("utf-8", "surrogatepass").split(b"\n")):
                    key = line_key(line)
                    if len(key) >= min_length and (len(key) >= 4 * min_length or len(key.decode("utf-8", "replace")) >= min_length):
                        own.setdefault(hashlib.blake2b(key, digest_size=16).digest(), []).append(at)
                rows += [(int.from_bytes(h[:8], "big", signed=True), int.from_bytes(h[8:], "big", signed=True), doc, body, at) for h, at in own.items()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.list_(pa.int32())])],
                names=["h1", "h2", "doc", "body", "lines"],
            )

    return keys


def _later_holders(batches):
    """Stream a sorted partition: lines of later holders are dropped; the partition's first key stays
    open, since its first holder may be in an earlier partition. ``edge`` rows name the first holder
    that this partition saw of its first and of its last key."""
    key = holder = None
    opening = True
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc = (batch.column(i).to_numpy() for i in range(3))
        new = np.ones(len(h1), dtype=bool)
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        new[0] = key != (h1[0], h2[0])
        group = np.cumsum(new)
        firsts = np.concatenate([[holder if holder is not None else doc[0]], doc[new]])
        first_holder = firsts[group]
        open_rows = group <= (1 if key is None else 0) if opening else np.zeros(len(h1), dtype=bool)
        edges = []
        if key is None:
            edges.append((h1[0], h2[0], doc[0]))
        dropped = (doc != first_holder) & ~open_rows
        opening = opening and bool(open_rows[-1])
        key, holder = (h1[-1], h2[-1]), first_holder[-1]
        for kind, chosen in (("open", open_rows), ("drop", dropped)):
            if chosen.any():
                picked = batch.filter(pa.array(chosen))
                yield pa.RecordBatch.from_arrays([pa.array([kind] * picked.num_rows), *picked.columns], names=["kind", *picked.schema.names])
        if edges:
            yield _edge_rows(edges)
    if key is not None:
        yield _edge_rows([(*key, holder)])


def _edge_rows(edges) -> pa.RecordBatch:
    h1, h2, doc = (pa.array([int(e[i]) for e in edges], pa.int64()) for i in range(3))
    n = len(edges)
    return pa.RecordBatch.from_arrays(
        [pa.array(["edge"] * n), h1, h2, doc, pa.nulls(n, pa.int64()), pa.nulls(n, pa.list_(pa.int32()))],
        names=["kind", "h1", "h2", "doc", "body", "lines"],
    )


def _body(text: Column) -> Column:
    return F.xxhash64(text)


def repeated_lines(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   min_length: int = 10) -> DataFrame:
    """``(doc, body, bitmap)`` per document that loses lines: zlib-compressed bits, 1 where a line stays.

    ``body`` is the hash of the text that the bitmap belongs to. Ids must be integers.
    """
    spark = documents.sparkSession
    config.ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = documents.select(F.col(id_column).cast("long").alias("doc"), _body(text).alias("body"), text.alias("text"))
    keys = rows.filter(F.col("doc").isNotNull()).mapInArrow(_line_keys(min_length), _KEYS).checkpoint()
    found = (
        keys.repartitionByRange("h1", "h2", "doc").sortWithinPartitions("h1", "h2", "doc")
        .mapInArrow(_later_holders, _FOUND).checkpoint()
    )
    # Two edge rows per partition at most: small whatever the number of lines.
    edges = found.filter("kind = 'edge'").groupBy("h1", "h2").agg(F.min("doc").alias("holder"))
    late = found.filter("kind = 'open'").join(F.broadcast(edges), ["h1", "h2"]).filter(F.col("doc") != F.col("holder"))
    dropped = found.filter("kind = 'drop'").select("doc", "body", "lines").unionByName(late.select("doc", "body", "lines"))

    @F.udf("binary", useArrow=True)
    def bitmap(lines):
        gone = np.array(lines, dtype=np.int64)
        bits = np.ones(8 * (int(gone.max()) // 8 + 1), dtype=np.uint8)  # whole bytes: lines beyond stay
        bits[gone] = 0
        return zlib.compress(np.packbits(bits).tobytes())

    return dropped.groupBy("doc", "body").agg(F.flatten(F.collect_set("lines")).alias("lines")).select(
        "doc", "body", bitmap("lines").alias("bitmap")
    )


def kept_lines(text: str | None, bitmap: bytes | None) -> list[str]:
    """The lines of ``text`` that its bitmap keeps; lines beyond the bitmap stay."""
    lines = (text or "").split("\n")
    if bitmap is None:
        return lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8))[: len(lines)]
    return [line for at, line in enumerate(lines) if at >= len(bits) or bits[at]]


def with_bitmaps(documents: DataFrame, bitmaps: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` as a struct ``row`` beside its ``bitmap`` (null: keep everything)."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                            F.col(id_column).cast("long").alias("doc"), _body(text).alias("body"))
    return rows.join(bitmaps, ["doc", "body"], "left").select("row", "bitmap")


def drop_repeated_lines(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                        min_length: int = 10) -> DataFrame:
    """``documents`` with later copies of lines cut out of the text; the other columns are unchanged."""
    bitmaps = repeated_lines(documents, id_column=id_column, text_column=text_column, min_length=min_length)

    @F.udf("string", useArrow=True)
    def cut(text, bitmap):
        return "\n".join(kept_lines(text, bitmap))

    marked = with_bitmaps(documents, bitmaps, id_column=id_column, text_column=text_column)
    text = F.col("row").getField(text_column)
    return marked.select(*[
        F.when(F.col("bitmap").isNull(), text).otherwise(cut(text.cast("string"), "bitmap")).alias(c) if c == text_column
        else F.col("row").getField(c).alias(c)
        for c in documents.columns
    ])


def line_report(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", min_length: int = 10) -> DataFrame:
    """``(id, n_lines, n_dropped, kept_sha256)`` per document: the digest is of the text that stays."""
    bitmaps = repeated_lines(documents, id_column=id_column, text_column=text_column, min_length=min_length)
    marked = with_bitmaps(documents.select(id_column, text_column), bitmaps, id_column=id_column, text_column=text_column)
    id_type = documents.select(id_column).schema[0].dataType.simpleString()

    def report(batches):
        for batch in batches:
            counts, dropped, digests = [], [], []
            for text, bitmap in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                kept = kept_lines(text, bitmap)
                counts.append((text or "").count("\n") + 1)
                dropped.append(counts[-1] - len(kept))
                digests.append(hashlib.sha256("\n".join(kept).encode("utf-8", "surrogatepass")).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digests, pa.string())],
                names=[id_column, "n_lines", "n_dropped", "kept_sha256"],
            )

    row = F.col("row")
    return marked.select(row.getField(id_column).alias("id"), row.getField(text_column).cast("string").alias("text"), "bitmap").mapInArrow(
        report, f"`{id_column}` {id_type}, n_lines bigint, n_dropped bigint, kept_sha256 string"
    )
