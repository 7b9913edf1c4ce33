"""Ready-made jobs over a folder of tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each takes ``(spark, data_dir)`` and returns one row per document, piece, page, finding or result.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import config
from curbside.llm import (
    alignment, bpe, extraction, fill_in_middle, knn_join, line_dedup, near_duplicates, packing, quality_rules, secrets, token_counts,
    toxicity, warc,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    config.ship_package(spark)
    return spark.read.parquet(config.feed_path(data_dir, name))


def held_out(doc_id) -> F.Column:
    """A fifth of all documents, by their id, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.apply_rules(_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fitted on the labelled documents outside the held-out fifth."""
    labels = _table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    return toxicity.train(_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    scored = toxicity.score_toxicity(_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings in documents that look like credentials, and whether they are."""
    return secrets.secret_report(_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))


def word_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to word-piece ids and back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_and_digest(_table(spark, data_dir, "documents"), path)


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because an earlier document has them."""
    return line_dedup.line_report(_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    # Checksums take the place of the ids before these would be written and shuffled.
    return packing.pack(with_checksums(packing.cut_documents(_table(spark, data_dir, "documents"), byte_bpe())))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, over little-endian 32-bit numbers, in place of ``ids``."""
    at = pieces.columns.index("ids")

    def digest(batches):
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy().astype("<i4").tobytes()) for ids in batch.column(at)]
            columns = [*batch.columns[:at], pa.array(sums, pa.int64()), *batch.columns[at + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["ids_crc32" if name == "ids" else name for name in pieces.columns]
    kinds = ["bigint" if name == "ids" else kind for name, kind in pieces.dtypes]
    return pieces.mapInArrow(digest, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds)))


def byte_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract(_table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read their records back."""
    manifest = warc.write_archives(_table(spark, data_dir, "pages"), config.new_run_dir(spark, "archives"))
    return warc.read_archives(spark, manifest).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return knn_join.top_k(_table(spark, data_dir, "embeddings"), lambda vec_id: vec_id % 50 == 0)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary correspond in every document."""
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align_tokenizers(_table(spark, data_dir, "documents"), first, second, digest_groups=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


TOKEN_LIMIT = 512


def token_counts_per_document(spark: SparkSession, data_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of a short context.

    With a lasting ``cache_dir`` only texts that no earlier run has seen are encoded.
    """
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), byte_bpe(), config.tables_dir(spark, "token-cache", cache_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and restored, as digests."""
    texts = fill_in_middle.rearrange(_table(spark, data_dir, "documents"))
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_in_middle.restore(), 256).alias("restored_sha256"),
    )
