"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, documents, data_dir)`` and works on all that the one before it kept.
``run`` writes every stage's result to the cluster's shared folder and reads it back, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import config
from curbside.llm import jobs, line_dedup, near_duplicates, packing, secrets, toxicity


def _recounted(documents: DataFrame) -> DataFrame:
    """``n_chars`` follows the text."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Toxic documents go."""
    return toxicity.drop_toxic(documents, jobs.toxicity_model(spark, data_dir))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Lines stay in the first document that has them. Documents without any text left, such as whole copies, go."""
    return _recounted(line_dedup.drop_repeated_lines(documents)).filter(F.col("text").rlike(r"\S"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return near_duplicates.drop_near_duplicates(documents, percent=80)


def remove_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Credentials are cut out of the texts."""
    return _recounted(secrets.remove_secrets(documents))


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents are tokenized and packed into training sequences."""
    return packing.pack_documents(documents, jobs.byte_bpe())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    config.ship_package(spark)
    folder = config.new_run_dir(spark, "corpus")
    documents = spark.read.parquet(config.feed_path(data_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
