"""Reading landed feeds under fixed text schemas.

Passing the schema skips per-file inference, makes files with missing columns
read as NULL, and keeps the scan columnar: Spark prunes to the columns a job
uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside import config, schemas


def read_bronze(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan every Parquet file under ``path`` with a fixed schema."""
    return spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed feed table ``name`` of ``data_dir`` under its fixed bronze schema."""
    return read_bronze(spark, config.feed_path(data_dir, name), schemas.BRONZE_SCHEMAS[name])


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API's citation records (nested point still a struct)."""
    return spark.read.schema(schemas.RECORD_SCHEMA).parquet(config.feed_path(data_dir, schemas.CITATION_RECORDS))
