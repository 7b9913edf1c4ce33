"""The layers every job starts from, derived lazily from the landed feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from curbside import schemas
from curbside.operators import clean, latest
from curbside.plans import staging
from curbside.sources import feeds


def bronze(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return feeds.read_feed(spark, data_dir, name)


def silver_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All citation rows of all runs, typed; repeats kept."""
    return clean.clean_citations(bronze(spark, data_dir, schemas.CITATIONS))


def silver_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_occupancy(bronze(spark, data_dir, schemas.OCCUPANCY))


def staged_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_inventory(bronze(spark, data_dir, schemas.INVENTORY))


def latest_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticket's newest landed row, typed (NULL-ticket rows of the newest run included)."""
    return latest.latest_citations(bronze(spark, data_dir, schemas.CITATIONS))


def distinct_tickets(spark: SparkSession, data_dir: str, shares: Sequence[Column] = ()) -> DataFrame:
    """One typed row per non-NULL ticket number: its newest landing; dealt out by ``shares``, if given."""
    return clean.clean_citations(latest.latest_tickets(bronze(spark, data_dir, schemas.CITATIONS), shares))


def occupancy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sensor events with a space and a time."""
    return latest.distinct_events(silver_occupancy(spark, data_dir))


def latest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest.latest_inventory(bronze(spark, data_dir, schemas.INVENTORY))
