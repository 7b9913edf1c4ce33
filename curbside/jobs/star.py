"""Star-schema jobs: each gold table on its own, and the full build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.jobs import inputs
from curbside.plans import marts, reports


def _staging(spark: SparkSession, data_dir: str):
    return (
        inputs.silver_citations(spark, data_dir),
        inputs.silver_occupancy(spark, data_dir),
        inputs.staged_inventory(spark, data_dir),
    )


def dim_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_agency(inputs.silver_citations(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_date(inputs.silver_occupancy(spark, data_dir), inputs.silver_citations(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_location(inputs.silver_citations(spark, data_dir), inputs.staged_inventory(spark, data_dir))


def dim_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_meter(inputs.staged_inventory(spark, data_dir))


def dim_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_time_of_day(inputs.silver_occupancy(spark, data_dir), inputs.silver_citations(spark, data_dir))


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_vehicle(inputs.silver_citations(spark, data_dir))


def dim_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_violation(inputs.silver_citations(spark, data_dir))


def fact_citation(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_citation(inputs.silver_citations(spark, data_dir))


def fact_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_occupancy(inputs.silver_occupancy(spark, data_dir))


def top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most ticketed vehicle makes (dashboard chart data)."""
    citations = inputs.silver_citations(spark, data_dir)
    return reports.top_makes(marts.fact_citation(citations), marts.dim_vehicle(citations))


def daily_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per issue date, oldest first (dashboard chart data)."""
    return reports.daily_citations(marts.fact_citation(inputs.silver_citations(spark, data_dir)))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten loaded citations: ticket number, fine and point."""
    return reports.preview(
        inputs.silver_citations(spark, data_dir), ["ticket_number", "fine_amount", "geocodelocation"]
    )
