"""Data-quality jobs: validation with quarantine, load profiling, key audits, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside import config, schemas
from curbside.jobs import inputs, layers
from curbside.operators import clean, quality


def quarantine_bad_citations(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Split landed citations: usable rows go on to silver, the rest to a quarantine table.

    Returns the quarantine table (raw text of the key columns and the reasons).
    """
    tagged = quality.tag_citations(inputs.bronze(spark, data_dir, schemas.CITATIONS))
    passed, failed = quality.split(tagged)
    out = config.tables_dir(spark, "quarantine_citations", lake_dir)
    clean.clean_citations(passed).write.mode("overwrite").parquet(f"{out}/silver")
    failed.select("ticket_number", "issue_date", "issue_time", "fine_amount", "run_id", "reasons").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def validate_occupancy_events(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Split landed sensor events: valid ones go on, the rest to a quarantine table (returned)."""
    tagged = quality.tag_occupancy(
        inputs.bronze(spark, data_dir, schemas.OCCUPANCY), inputs.bronze(spark, data_dir, schemas.INVENTORY)
    )
    passed, failed = quality.split(tagged)
    out = config.tables_dir(spark, "validate_occupancy", lake_dir)
    clean.clean_occupancy(passed).write.mode("overwrite").parquet(f"{out}/silver")
    failed.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def profile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_load(
        inputs.bronze(spark, data_dir, schemas.CITATIONS),
        inputs.bronze(spark, data_dir, schemas.OCCUPANCY),
        inputs.bronze(spark, data_dir, schemas.INVENTORY),
    )


def audit_keys(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Audit the keys of the star schema under ``lake_dir``; it is built from ``data_dir`` only if it isn't there."""
    built = layers.read_gold(spark, lake_dir) if lake_dir else None
    return quality.audit_keys(built or layers.gold_from_feeds(spark, data_dir, lake_dir))


def conflicting_ticket_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_versions(inputs.bronze(spark, data_dir, schemas.CITATIONS))
