"""Feed specifications and the fixed schemas every layer reads and writes.

Bronze holds the feeds exactly as landed: every column is nullable text, because
the open-data API returns text and a fixed schema avoids per-file inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

INVENTORY = "parking_inventory_policies"
OCCUPANCY = "meter_occupancy"
CITATIONS = "parking_citations"
CITATION_RECORDS = "citation_records"
CITATION_RECORDS_NEXT = "citation_records_next"
OCCUPANCY_RECORDS = "occupancy_records"
INVENTORY_RECORDS = "inventory_records"
OCCUPANCY_EXPORT = "occupancy_export"

# Landing-run id column added by every ingest run (text, yyyyMMdd_HHmmss).
RUN_ID = "run_id"

# Inventory feed columns, in feed order.
INVENTORY_COLUMNS = ["spaceid", "blockface", "metertype", "ratetype", "raterange", "timelimit", "latlng"]

# Occupancy feed columns, in feed order.
OCCUPANCY_COLUMNS = ["spaceid", "eventtime", "occupancystate"]

# Citation feed columns, in feed order (22 columns).
CITATION_COLUMNS = [
    "ticket_number", "issue_date", "issue_time", "meter_id", "marked_time",
    "rp_state_plate", "plate_expiry_date", "make", "body_style", "color",
    "location", "route", "agency", "violation_code", "violation_description",
    "fine_amount", "agency_desc", "color_desc", "body_style_desc",
    "loc_lat", "loc_long", "geocodelocation",
]

# Column names of the occupancy CSV export, mapped onto the API's names.
EXPORT_COLUMNS = {"SpaceID": "spaceid", "EventTime_UTC": "eventtime", "OccupancyState": "occupancystate"}

# Occupancy states the sensors report.
OCCUPANCY_STATES = ["OCCUPIED", "VACANT", "UNKNOWN"]


def text_schema(columns: list[str], with_run_id: bool = True) -> T.StructType:
    """An all-text, all-nullable schema for the given columns."""
    names = list(columns) + ([RUN_ID] if with_run_id else [])
    return T.StructType([T.StructField(c, T.StringType(), True) for c in names])


BRONZE_INVENTORY = text_schema(INVENTORY_COLUMNS)
BRONZE_OCCUPANCY = text_schema(OCCUPANCY_COLUMNS)
BRONZE_CITATIONS = text_schema(CITATION_COLUMNS)
BRONZE_EXPORT = text_schema(list(EXPORT_COLUMNS))

BRONZE_SCHEMAS = {
    INVENTORY: BRONZE_INVENTORY,
    OCCUPANCY: BRONZE_OCCUPANCY,
    CITATIONS: BRONZE_CITATIONS,
    OCCUPANCY_EXPORT: BRONZE_EXPORT,
}

# The API delivers the point of a ticket as a GeoJSON object.
GEOCODE_TYPE = T.StructType([
    T.StructField("type", T.StringType(), True),
    T.StructField("coordinates", T.ArrayType(T.DoubleType(), True), True),
])

# Citation records as the API returns them: the feed columns plus the feed's own
# row id, with the point still nested.
RECORD_SCHEMA = T.StructType(
    [T.StructField("row_id", T.StringType(), True)]
    + [T.StructField(c, GEOCODE_TYPE if c == "geocodelocation" else T.StringType(), True)
       for c in CITATION_COLUMNS]
)

# Silver citation types; columns not listed stay text.
SILVER_CITATION_TYPES = {
    "issue_date": T.TimestampNTZType(),
    "agency": T.IntegerType(),
    "fine_amount": T.DecimalType(10, 2),
    "loc_lat": T.DoubleType(),
    "loc_long": T.DoubleType(),
}


def silver_citation_schema(with_run_id: bool = True) -> T.StructType:
    names = CITATION_COLUMNS + ([RUN_ID] if with_run_id else [])
    return T.StructType([T.StructField(c, SILVER_CITATION_TYPES.get(c, T.StringType()), True) for c in names])


SILVER_OCCUPANCY = T.StructType([
    T.StructField("spaceid", T.StringType(), True),
    T.StructField("eventtime", T.TimestampNTZType(), True),
    T.StructField("occupancystate", T.StringType(), True),
    T.StructField(RUN_ID, T.StringType(), True),
])


@dataclass(frozen=True)
class Feed:
    """A remote dataset: its lake name, its id at the open-data portal and its schema."""

    name: str
    dataset_id: str
    schema: T.StructType
    cutoff_column: str | None = None


# The three feeds of the city's open-data portal.
FEEDS = {
    INVENTORY: Feed(INVENTORY, "s49e-q6j2", BRONZE_INVENTORY),
    OCCUPANCY: Feed(OCCUPANCY, "e7h6-4a3e", BRONZE_OCCUPANCY),
    CITATIONS: Feed(CITATIONS, "4f5p-udkv", BRONZE_CITATIONS, cutoff_column="issue_date"),
}


def record_schema(feed: str) -> T.StructType:
    """Records of ``feed`` as the API returns them; values that are objects become JSON text, but for a ticket's point."""
    if feed == CITATIONS:
        return RECORD_SCHEMA
    columns = [c for c in FEEDS[feed].schema.fieldNames() if c != RUN_ID]
    return T.StructType([T.StructField(c, T.StringType(), True) for c in ["row_id", *columns]])
