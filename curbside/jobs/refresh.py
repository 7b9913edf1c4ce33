"""The lake kept up to date run by run: current tickets, the citation fact and the dimensions of the star.

A run changes few tickets, and everything else follows from those. Each changed ticket gives a row as it was and a
row as it is now. The silver tickets and the fact replace the buckets these fall into. For the dimensions the lake
counts how many tickets have each combination of the columns that a dimension is made of; the changes are added to
and taken off these counts, and the dimension is built from the combinations that remain, not from the tickets.

All tables get the number of the run's version, and a version counts once the last of them, ``committed``, is
written. So a run that stops anywhere leaves the lake as it was, and starting it again gives what one run gives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from curbside import config, schemas
from curbside.functions import keys
from curbside.jobs import ingest, inputs
from curbside.operators import clean, latest, matching, merge
from curbside.plans import marts
from curbside.sinks import landing, tables
from curbside.sinks.buckets import BucketedTable
from curbside.streaming.state import VersionedTable

LAST_RUN = "last_run"
TICKETS = StructType([f for f in schemas.silver_citation_schema(with_run_id=False)]).add(LAST_RUN, StringType())
TICKET_COLUMNS = TICKETS.fieldNames()
_FACT = (
    "ticket_number string, fine_amount decimal(10,2), date_key date, agency_key int, meter_key string, time_of_day_key string, "
    f"violation_key string, location_key string, vehicle_key string, {LAST_RUN} string"
)

# The ticket columns that each dimension is made of.
DIMENSION_COLUMNS = {
    "dim_agency": ["agency", "agency_desc"],
    "dim_date": ["issue_date", "plate_expiry_date"],
    "dim_location": ["loc_lat", "loc_long", "location"],
    "dim_time_of_day": ["issue_time"],
    "dim_vehicle": list(keys.VEHICLE_COLUMNS),
    "dim_violation": ["violation_code", "violation_description"],
}


class TicketLake:
    """The current tickets of the lake at ``root`` and the star made from them."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark, self.root = spark, root.rstrip("/")
        self.tickets = BucketedTable(spark, f"{self.root}/silver/tickets", "ticket_number", TICKETS, buckets)
        self.fact = BucketedTable(spark, f"{self.root}/gold/fact_citation", "ticket_number", StructType.fromDDL(_FACT), buckets)
        self.changes = VersionedTable(spark, f"{self.root}/silver/changes")
        self.committed = VersionedTable(spark, f"{self.root}/committed")

    def _combinations(self, dimension: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/silver/combinations/{dimension}")

    def _next(self) -> int:
        return self.committed.next_version()

    def read_tickets(self) -> DataFrame:
        return self.tickets.read(before=self._next())

    def read_fact(self) -> DataFrame:
        return self.fact.read(before=self._next())

    def read_dimension(self, name: str) -> DataFrame:
        return VersionedTable(self.spark, f"{self.root}/gold/{name}").latest(before=self._next())

    def is_new(self) -> bool:
        return self._next() == 0

    def start(self, tickets: DataFrame, occupancy: DataFrame, inventory: DataFrame, dealt: bool = False) -> None:
        """Fill a new lake with ``tickets`` (typed, one per number, with ``last_run``) and build its star.

        Dates, times and places also come from sensor events and the inventory; their distinct ones are kept here.
        Tickets already ``dealt`` out by the shares of the table are not shuffled again.
        """
        clock = F.to_timestamp_ntz(F.concat(F.lit("1970-01-01 "), keys.timestamp_clock_key("eventtime")))
        tables.write_parquet_tables({
            f"{self.root}/silver/event_days": occupancy.select(F.to_date("eventtime").cast("timestamp_ntz").alias("eventtime")).distinct(),
            f"{self.root}/silver/event_clocks": occupancy.select(clock.alias("eventtime")).distinct(),
            f"{self.root}/silver/meter_places": inventory.select("latitude", "longitude", "blockface").distinct(),
        })
        self.tickets.write(0, tickets, dealt)
        current = self.tickets.read()
        self.fact.write(0, self._fact_rows(current), dealt=True)
        self._finish(0, current.withColumn("_tickets", F.lit(1)), "start")

    def read_daily_counts(self) -> DataFrame:
        """Current tickets per issue day."""
        days = self._combinations("dim_date").latest(before=self._next()).filter("issue_date IS NOT NULL")
        return days.groupBy(F.to_date("issue_date").alias("issue_day")).agg(F.sum("_tickets").alias("tickets"))

    def apply(self, changed: DataFrame, rows_of: Callable[[DataFrame], DataFrame], run_id: str) -> None:
        """Give the tickets of ``changed`` (a column ``ticket_number``) new rows, or none, which removes them.

        ``rows_of`` gets the tickets' numbers from a written table, so that Spark knows how many there are, and
        returns their rows.
        """
        version = self._next()
        keys_dir = f"{self.root}/silver/changed_keys"
        names = VersionedTable(self.spark, keys_dir)
        names.write(version, changed.select("ticket_number").filter("ticket_number IS NOT NULL").distinct())
        changed = names.latest(before=version + 1)
        before = matching.having(self.tickets.read(before=version), changed, "ticket_number")
        self.changes.write(version, rows_of(changed).select(*TICKET_COLUMNS, F.lit(1).alias("_tickets")).unionByName(
            before.select(*TICKET_COLUMNS, F.lit(-1).alias("_tickets"))
        ))
        changes = self.changes.latest(before=version + 1)
        now = changes.filter("_tickets = 1")
        self.tickets.replace(version, changed, now)
        self.fact.replace(version, changed, self._fact_rows(now))
        self._finish(version, changes, run_id)

    @staticmethod
    def _fact_rows(tickets: DataFrame) -> DataFrame:
        return tickets.select(*marts.fact_citation_columns(), LAST_RUN)

    def _finish(self, version: int, changes: DataFrame, run_id: str) -> None:
        """Bring the dimensions up to date with ``changes`` and commit the version."""
        combinations = {}
        for name, columns in DIMENSION_COLUMNS.items():
            counted = changes.groupBy(*columns).agg(F.sum("_tickets").cast(LongType()).alias("_tickets"))
            before = self._combinations(name).latest(before=version)
            if before is not None:
                counted = counted.unionByName(before).groupBy(*columns).agg(F.sum("_tickets").alias("_tickets"))
            combinations[f"{self._combinations(name).root}/v={version}"] = counted.filter("_tickets > 0")
        tables.write_parquet_tables(combinations)
        found = {name: self._combinations(name).latest(before=version + 1) for name in DIMENSION_COLUMNS}
        days, clocks, places = (self.spark.read.parquet(f"{self.root}/silver/{name}") for name in ("event_days", "event_clocks", "meter_places"))
        tables.write_parquet_tables({f"{self.root}/gold/{name}/v={version}": table for name, table in {
            "dim_agency": marts.dim_agency(found["dim_agency"]),
            "dim_date": marts.dim_date(days, found["dim_date"]),
            "dim_location": marts.dim_location(found["dim_location"], places),
            "dim_time_of_day": marts.dim_time_of_day(clocks, found["dim_time_of_day"]),
            "dim_vehicle": marts.dim_vehicle(found["dim_vehicle"]),
            "dim_violation": marts.dim_violation(found["dim_violation"]),
        }.items()})
        self.committed.write(version, self.spark.createDataFrame([(run_id,)], "run_id string"))

    def upsert_records(self, landed: DataFrame, run_id: str) -> None:
        """Give each ticket of a landed run its newest record there. Records without a ticket number change nothing."""
        records = merge.newest_records(landed).withColumn(LAST_RUN, F.lit(run_id))
        self.apply(records, lambda _: records, run_id)

    def correct_run(self, run_id: str, rows: DataFrame) -> None:
        """Land a run again with other ``rows``, or none to withdraw it, and let its tickets follow.

        What the run brought before is known from the tickets themselves: those whose row is from this run go back
        to the newest run that still has them, or disappear. Other runs' files are read but not changed.
        """
        landing.land_run(rows.select(*schemas.CITATION_COLUMNS), f"{self.root}/bronze", schemas.CITATIONS, run_id)
        landed = landing.read_landed(self.spark, f"{self.root}/bronze", schemas.CITATIONS, schemas.CITATION_COLUMNS)
        old = self.read_tickets().filter(F.col(LAST_RUN) == run_id).select("ticket_number")
        new = landed.filter(F.col(schemas.RUN_ID) == run_id).select("ticket_number")

        def newest(changed: DataFrame) -> DataFrame:
            found = latest.latest_tickets(matching.having(landed, changed, "ticket_number"))
            return clean.clean_citations(found).withColumnRenamed(schemas.RUN_ID, LAST_RUN)

        self.apply(old.union(new), newest, run_id)


# The saved days of the citations API, by the run that ingests them.
SAVED_RUNS = {"20260615_060000": schemas.CITATION_RECORDS, "20260616_060000": schemas.CITATION_RECORDS_NEXT}


def open_ticket_lake(spark: SparkSession, data_dir: str, root: str) -> TicketLake:
    """The lake at ``root``, filled from the landed feeds of ``data_dir`` if it is new."""
    lake = TicketLake(spark, root)
    if lake.is_new():
        tickets = inputs.distinct_tickets(spark, data_dir, lake.tickets.shares()).withColumnRenamed(schemas.RUN_ID, LAST_RUN)
        lake.start(tickets, inputs.silver_occupancy(spark, data_dir), inputs.staged_inventory(spark, data_dir), dealt=True)
    return lake


def refresh_star(spark: SparkSession, lake: TicketLake, source: dict[str, str], run_id: str) -> None:
    """One daily run: page and land the new citation records, upsert them, bring the star up to date."""
    landed = ingest.land_pages(spark, schemas.CITATIONS, source, f"{lake.root}/bronze", run_id)
    lake.upsert_records(landed, run_id)


def refresh_star_daily(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Run the daily refresh for each saved day of the API; returns the citation fact with each ticket's last run."""
    lake = open_ticket_lake(spark, data_dir, config.tables_dir(spark, "ticket_lake", lake_dir))
    for run_id, records in SAVED_RUNS.items():
        refresh_star(spark, lake, {"fetcher": "parquet", "path": config.feed_path(data_dir, records)}, run_id)
    return lake.read_fact()
