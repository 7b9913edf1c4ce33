"""Token counts of whole texts, with a lasting cache of counts by content.

A count depends only on the text and on the tokenizer, so the cache maps the SHA-256 of a text, in a folder per
tokenizer version, to its count. A run looks all digests up, encodes each text that is new once, however many
documents have it, and appends the counts. Texts of known digests are neither shuffled nor encoded.

Defined cases: a null text counts as an empty one, with no tokens; each row gives one row, repeated rows and rows
without an id included; special tokens written out in a text count as the tokenizer's library counts them.
Runs that share a cache at the same time may store a count twice, which changes no result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import config
from curbside.llm import vocabularies
from curbside.llm.arrow_groups import text_slices

_STORED = "digest binary, n_tokens bigint"


def read_cache(spark: SparkSession, cache_dir: str, tokenizer_path: str) -> DataFrame:
    """``(digest, n_tokens)`` of all texts counted so far with this version of the tokenizer."""
    folder = _folder(cache_dir, tokenizer_path)
    spark.createDataFrame([], _STORED).write.mode("ignore").parquet(folder)
    return spark.read.schema(_STORED).parquet(folder).dropDuplicates(["digest"])


def _folder(cache_dir: str, tokenizer_path: str) -> str:
    return f"{cache_dir.rstrip('/')}/tokenizer={vocabularies.fingerprint(tokenizer_path)}"


def encode_counts(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(digest, n_tokens)`` for rows ``(digest, text)``."""
    loaded = []

    def count(batches):
        if not loaded:
            loaded.append(vocabularies.load(tokenizer_path))
        for batch in text_slices(batches, 1, 4 << 20):
            counts = [len(ids) for ids in loaded[0].encode_all(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(count, _STORED)


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_dir: str, *, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` per row of ``documents``. Every executor must reach ``tokenizer_path``."""
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    # The new digests are written down, so that their size decides how the texts are matched with them.
    new = f"{config.new_run_dir(spark, 'token-counts')}/new"
    documents.select(digest).distinct().join(read_cache(spark, cache_dir, tokenizer_path), "digest", "left_anti").write.parquet(new)
    texts = documents.select(digest, text.alias("text")).dropDuplicates(["digest"])
    misses = texts.join(spark.read.schema("digest binary").parquet(new), "digest", "left_semi")
    encode_counts(misses, tokenizer_path).write.mode("append").parquet(_folder(cache_dir, tokenizer_path))
    keys = documents.select(F.col(id_column), F.octet_length(text).cast("bigint").alias("n_bytes"), digest)
    return keys.join(read_cache(spark, cache_dir, tokenizer_path), "digest").select(id_column, "n_bytes", "n_tokens")
