"""Model jobs: enforcement hotspots, ticket forecasts and space vacancy chances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.jobs import inputs
from curbside.plans import models


def enforcement_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.hotspot_clusters(inputs.distinct_tickets(spark, data_dir))


def forecast_daily_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.forecast_daily(models.daily_counts_by_agency(inputs.distinct_tickets(spark, data_dir)))


def predict_space_vacancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensed space of the inventory: the chance that it is vacant an hour after its latest event."""
    listed = inputs.bronze(spark, data_dir, "parking_inventory_policies").filter(
        F.col("spaceid").isNotNull()
    ).select("spaceid").distinct()
    events = inputs.occupancy_events(spark, data_dir).join(listed, "spaceid", "left_semi")
    return models.vacancy_chances(models.vacancy_examples(events), models.current_states(events))
