"""The dashboard's citation rollup, kept current landing by landing.

Each landing leaves a partial result: tickets, fines and a sketch of its vehicles per month and agency. Partial
results add up, sketches too, so the rollup comes from these small tables and no landed row is read twice. A
landing that is repeated replaces its own partial result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import config, schemas
from curbside.jobs import ingest, inputs, refresh
from curbside.operators import clean
from curbside.plans import marts
from curbside.streaming.state import VersionedTable

SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8 %
GROUP = ["year", "month", "agency_key"]


def partial_result(citations: DataFrame) -> DataFrame:
    """Mergeable results of typed citation rows per month and agency."""
    fact = marts.fact_citation(citations).select(F.year("date_key").alias("year"), F.month("date_key").alias("month"), "*")
    return fact.groupBy(*GROUP).agg(
        F.count("ticket_number").alias("tickets"), F.sum("fine_amount").cast("decimal(20,2)").alias("total_fine"),
        F.hll_sketch_agg("vehicle_key", SKETCH_BITS).alias("vehicles"),
    )


def roll_up(partials: DataFrame) -> DataFrame:
    """Partial results with subtotals per month (level 1), year (2) and in all (3)."""
    # A level's own groups may have NULL years or agencies, so the number of grouped columns tells levels apart.
    level = F.bit_count(F.grouping_id()).cast("int").alias("level")
    return partials.rollup(*GROUP).agg(
        level, F.sum("tickets").alias("tickets"), F.sum("total_fine").cast("decimal(20,2)").alias("total_fine"),
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).cast("double").alias("approx_vehicles"),
    )


class CitationRollup:
    """The stored rollup at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.partials = spark, f"{root.rstrip('/')}/partials"
        self.table = VersionedTable(spark, f"{root.rstrip('/')}/rollup")

    def add(self, landing: str, citations: DataFrame) -> None:
        """Count the rows of a new or repeated ``landing``."""
        partial_result(citations).write.mode("overwrite").parquet(f"{self.partials}/landing={landing}")
        self.table.write(self.table.next_version(), roll_up(self.spark.read.parquet(self.partials)))

    def read(self) -> DataFrame:
        return self.table.latest()


def refresh_citation_rollup(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Count the landed citations, then each saved day of the API as it lands; returns the rollup after the last."""
    root = config.tables_dir(spark, "citation_rollup", lake_dir)
    rollup = CitationRollup(spark, root)
    rollup.add("first", inputs.silver_citations(spark, data_dir))
    for run_id, records in refresh.SAVED_RUNS.items():
        source = {"fetcher": "parquet", "path": config.feed_path(data_dir, records)}
        landed = ingest.land_pages(spark, schemas.CITATIONS, source, f"{root}/bronze", run_id)
        rollup.add(run_id, clean.clean_citations(landed))
    return rollup.read()
