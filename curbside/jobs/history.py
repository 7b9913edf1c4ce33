"""Inventory history, snapshot differences, citation upserts and address resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import config, schemas
from curbside.functions import geo
from curbside.jobs import inputs
from curbside.operators import history, merge
from curbside.plans import spatial, staging
from curbside.sources import feeds
from curbside.streaming.state import VersionedTable


def inventory_policy_history(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Rewrites the meter policy history table in full (so re-running adds no versions) and returns it."""
    out = config.tables_dir(spark, "inventory_policy_history", lake_dir)
    history.policy_history(inputs.bronze(spark, data_dir, schemas.INVENTORY)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def inventory_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.snapshot_diff(inputs.bronze(spark, data_dir, schemas.INVENTORY))


def merge_citation_updates(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Upsert the API's newest citation records into deduplicated silver citations.

    Each merge writes a new version of the table, so the current one stays readable until
    the next is complete. The first merge into a folder starts from the landed citations,
    later ones from the result before; applying the same records again yields the same table.
    """
    table = VersionedTable(spark, config.tables_dir(spark, "merged_citations", lake_dir))
    current = table.latest()
    if current is None:
        current = inputs.distinct_tickets(spark, data_dir).withColumnRenamed(schemas.RUN_ID, "last_source")
    records = merge.newest_records(feeds.read_records(spark, data_dir))
    table.write(table.next_version(), merge.upsert_citations(current, records))
    return table.latest()


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.resolve_locations(inputs.silver_citations(spark, data_dir), inputs.staged_inventory(spark, data_dir))


def nearest_meter_for_citation(spark: SparkSession, data_dir: str) -> DataFrame:
    tickets = inputs.distinct_tickets(spark, data_dir)
    probes = tickets.filter(F.col("meter_id").isNull() & geo.valid_point("loc_lat", "loc_long")).select(
        "ticket_number", F.col("loc_lat").alias("lat"), F.col("loc_long").alias("lon")
    )
    current = staging.stage_inventory(inputs.latest_inventory(spark, data_dir))
    meters = current.filter(F.col("spaceid").isNotNull() & geo.valid_point("latitude", "longitude")).select(
        "spaceid", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    return spatial.nearest_meter(probes, meters)
