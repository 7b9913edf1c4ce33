"""Occupancy jobs: cleaning, deduplication and analyses of sensor events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside import schemas
from curbside.jobs import inputs
from curbside.operators import clean, latest
from curbside.plans import marts, occupancy, staging


def clean_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The occupancy feed typed: event time text to a zone-less timestamp."""
    return inputs.silver_occupancy(spark, data_dir)


def dedupe_occupancy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest.dedupe_occupancy(inputs.silver_occupancy(spark, data_dir))


def latest_inventory_per_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.latest_inventory(spark, data_dir)


def occupancy_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.sessions(inputs.occupancy_events(spark, data_dir))


def hourly_occupancy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.hourly_occupancy_rate(inputs.occupancy_events(spark, data_dir))


def meter_turnover_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.meter_turnover_daily(occupancy.sessions(inputs.occupancy_events(spark, data_dir)))


def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.sensor_gaps(inputs.occupancy_events(spark, data_dir))


def occupancy_state_shares_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.state_shares_daily(inputs.occupancy_events(spark, data_dir))


def open_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.open_parking(inputs.occupancy_events(spark, data_dir), inputs.latest_inventory(spark, data_dir))


def nearest_open_parking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where to park near a destination: the three nearest vacant spaces of every known street location."""
    locations = marts.dim_location(inputs.silver_citations(spark, data_dir), inputs.staged_inventory(spark, data_dir))
    meters = staging.stage_inventory(inputs.latest_inventory(spark, data_dir))
    return occupancy.nearest_open_parking(spark, locations, inputs.occupancy_events(spark, data_dir), meters)


def parking_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when to park: vacancy and ticket risk per street address and hour of day."""
    hourly = occupancy.hourly_occupancy_rate(inputs.occupancy_events(spark, data_dir))
    return occupancy.parking_guide(hourly, inputs.distinct_tickets(spark, data_dir), inputs.latest_inventory(spark, data_dir))


def ingest_occupancy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV export in the API's shape (see ``sinks.landing.land_occupancy_export`` to land it)."""
    return clean.conform_occupancy_export(inputs.bronze(spark, data_dir, schemas.OCCUPANCY_EXPORT))


def reconcile_occupancy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.reconcile_sources(
        inputs.occupancy_events(spark, data_dir), ingest_occupancy_export(spark, data_dir)
    )


def utilization_vs_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.utilization_vs_enforcement(
        inputs.occupancy_events(spark, data_dir), inputs.distinct_tickets(spark, data_dir)
    )


def citation_occupancy_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.citation_occupancy_asof(
        inputs.distinct_tickets(spark, data_dir), inputs.occupancy_events(spark, data_dir)
    )


def occupancy_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy share per weekday and hour across all sensed spaces."""
    return occupancy.occupancy_heatmap(occupancy.hourly_occupancy_rate(inputs.occupancy_events(spark, data_dir)))


def tickets_at_vacant_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered tickets written while the sensor said the space was vacant, per violation code."""
    return occupancy.tickets_at_vacant_spaces(
        inputs.distinct_tickets(spark, data_dir), inputs.occupancy_events(spark, data_dir)
    )
