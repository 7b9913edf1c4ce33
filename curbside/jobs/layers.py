"""The layered batch jobs: bronze to silver, silver to staging, staging to gold.

Each stage writes real tables under a lake folder and the next stage reads them
back, so every layer is materialized and lineage is cut between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import config, schemas
from curbside.jobs import inputs
from curbside.operators import clean
from curbside.plans import marts, staging
from curbside.sinks import tables

SILVER = {schemas.CITATIONS: "silver/parking_citations", schemas.OCCUPANCY: "silver/meter_occupancy",
          schemas.INVENTORY: "silver/parking_inventory_policies"}
# Only Parquet part files of the silver folders are loaded (no markers or stray files).
PART_FILES = "part-*.parquet"


def write_silver(citations: DataFrame, occupancy: DataFrame, inventory: DataFrame, lake: str) -> None:
    """Type citations and occupancy, copy the inventory unchanged, overwrite the three silver folders."""
    tables.write_parquet_tables({
        f"{lake}/{SILVER[schemas.CITATIONS]}": clean.clean_citations(citations),
        f"{lake}/{SILVER[schemas.OCCUPANCY]}": clean.clean_occupancy(occupancy),
        f"{lake}/{SILVER[schemas.INVENTORY]}": inventory,
    })


def read_silver(spark: SparkSession, lake: str, feed: str) -> DataFrame:
    schema = {
        schemas.CITATIONS: schemas.silver_citation_schema(),
        schemas.OCCUPANCY: schemas.SILVER_OCCUPANCY,
        schemas.INVENTORY: schemas.BRONZE_INVENTORY,
    }[feed]
    return spark.read.schema(schema).option("pathGlobFilter", PART_FILES).parquet(f"{lake}/{SILVER[feed]}")


def _clean_feeds(spark: SparkSession, data_dir: str, lake_dir: str | None) -> str:
    """Write the silver tables of the landed feeds; returns their lake."""
    lake = config.tables_dir(spark, "lake", lake_dir)
    feeds = [inputs.bronze(spark, data_dir, name) for name in (schemas.CITATIONS, schemas.OCCUPANCY, schemas.INVENTORY)]
    write_silver(*feeds, lake)
    return lake


def clean_bronze_to_silver(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The cleaning job over the landed feeds of ``data_dir``; returns silver citations as written."""
    lake = _clean_feeds(spark, data_dir, lake_dir)
    return read_silver(spark, lake, schemas.CITATIONS)


STAGING_VIEWS = {
    schemas.OCCUPANCY: "raw_meter_occupancy",
    schemas.INVENTORY: "raw_parking_inventory_policies",
    schemas.CITATIONS: "raw_parking_citations",
}


def load_staging_tables(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    """Load the silver part files into typed staging tables and expose pass-through views.

    The JSON point columns are stored parsed, as variants; the staging inventory
    also carries ``latitude``/``longitude`` read from its point, which the gold
    layer uses.
    """
    inv = read_silver(spark, lake, schemas.INVENTORY)
    cit = read_silver(spark, lake, schemas.CITATIONS)
    occ = read_silver(spark, lake, schemas.OCCUPANCY)
    staged = {
        schemas.INVENTORY: staging.stage_inventory(inv, keep_point=True),
        schemas.CITATIONS: cit.withColumn("geocodelocation", F.try_parse_json("geocodelocation")),
        schemas.OCCUPANCY: occ,
    }
    tables.write_parquet_tables({f"{lake}/staging/{feed}": df for feed, df in staged.items()})
    out = {}
    for feed in staged:
        path = f"{lake}/staging/{feed}"
        spark.read.parquet(path).createOrReplaceTempView(f"staging_{feed}")
        spark.table(f"staging_{feed}").createOrReplaceTempView(STAGING_VIEWS[feed])
        out[feed] = spark.table(STAGING_VIEWS[feed])
    return out


def load_staging(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Clean to silver, load staging, and return the staging inventory with its parsed point."""
    views = load_staging_tables(spark, _clean_feeds(spark, data_dir, lake_dir))
    return views[schemas.INVENTORY].select(
        "spaceid", "blockface", "metertype", "ratetype", "raterange", "timelimit", "latitude", "longitude", "run_id"
    )


# Facts are sorted by date within each write task (no shuffle), so Parquet's per-row-group
# min/max statistics let date-filtered queries skip most of a large fact table.
FACT_SORT = {"fact_citation": ["date_key", "time_of_day_key"], "fact_occupancy": ["date_key", "time_of_day_key"]}


def build_gold(spark: SparkSession, citations: DataFrame, occupancy: DataFrame, inventory: DataFrame,
               lake: str, select: list[str] | None = None) -> dict[str, DataFrame]:
    """Write all nine gold tables, or the ``select``-ed ones (replacing earlier builds),
    and return them read back."""
    built = marts.build_marts(citations, occupancy, inventory, select)
    built = {name: df.sortWithinPartitions(*FACT_SORT[name]) if name in FACT_SORT else df
             for name, df in built.items()}
    tables.write_parquet_tables({f"{lake}/gold/{name}": df for name, df in built.items()})
    return {name: spark.read.parquet(f"{lake}/gold/{name}") for name in built}


def read_gold(spark: SparkSession, lake_dir: str) -> dict[str, DataFrame] | None:
    """The gold tables that an earlier build left under ``lake_dir``, or None unless all nine are complete."""
    paths = {name: f"{config.tables_dir(spark, 'lake', lake_dir)}/gold/{name}" for name in marts.DIMENSIONS + marts.FACTS}
    if not all(tables.is_complete(spark, path) for path in paths.values()):
        return None
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def gold_from_feeds(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> dict[str, DataFrame]:
    """Clean the landed feeds, load staging, and build all gold tables from the written staging tables."""
    lake = _clean_feeds(spark, data_dir, lake_dir)
    staged = load_staging_tables(spark, lake)
    return build_gold(spark, staged[schemas.CITATIONS], staged[schemas.OCCUPANCY], staged[schemas.INVENTORY], lake)


def build_star_schema(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Build the nine gold tables in full, replacing earlier builds; returns each one's row
    count, read from the written tables."""
    gold = gold_from_feeds(spark, data_dir, lake_dir)
    counts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name, df in gold.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
