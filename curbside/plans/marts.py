"""Gold layer: seven dimensions and two facts, built from staging (silver) frames.

Facts are single projections of their input (no shuffle, no lookups): each key
is recomputed from the same expressions its dimension uses (``functions.keys``).
Dimensions are ``distinct`` projections, which Spark plans as a partial
aggregate before the shuffle, so repeated values collapse map-side.

Inputs are silver citations (``operators.clean.clean_citations``), silver
occupancy (``clean_occupancy``) and the staging inventory
(``plans.staging.stage_inventory``, which adds parsed ``latitude``/``longitude``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions import keys, parse


def citation_time_key() -> F.Column:
    return keys.clock_key("issue_time")


def dim_agency(citations: DataFrame) -> DataFrame:
    """Each distinct (agency, description) with a non-NULL agency; a key may repeat."""
    return (
        citations.filter(F.col("agency").isNotNull())
        .select(F.col("agency").alias("agency_key"), F.col("agency_desc").alias("description"))
        .distinct()
    )


def dim_date(occupancy: DataFrame, citations: DataFrame) -> DataFrame:
    """Every distinct observed date: event days, issue days and plate expiry months.

    Citations are scanned once: each row yields its issue day and its expiry date.
    """
    ticket_dates = citations.select(
        F.explode(F.array(F.to_date("issue_date"), parse.expiry_date("plate_expiry_date"))).alias("date_key")
    )
    dates = (
        occupancy.select(F.to_date("eventtime").alias("date_key"))
        .unionByName(ticket_dates)
        .filter(F.col("date_key").isNotNull())
        .distinct()
    )
    d = F.col("date_key")
    return dates.select(
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.dayname(d).alias("day_of_week"),
        F.monthname(d).alias("month_name"),
    )


def location_candidates(citations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rounded points with a candidate address and its source priority (inventory first)."""
    cit = citations.select(
        keys.coordinate("loc_lat").alias("lat"),
        keys.coordinate("loc_long").alias("lon"),
        F.col("location").alias("address"),
        F.lit(1).alias("priority"),
    )
    inv = inventory.select(
        keys.coordinate("latitude").alias("lat"),
        keys.coordinate("longitude").alias("lon"),
        F.col("blockface").alias("address"),
        F.lit(0).alias("priority"),
    )
    both = cit.unionByName(inv)
    return both.filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
    )


def dim_location(citations: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per distinct rounded point with one address: inventory addresses first,
    then the least address, NULLs last; a NULL winner becomes ``UNKNOWN ADDRESS``.

    Candidates are first made distinct (a hash aggregate, so repeated tickets at
    one place collapse map-side), then one aggregate picks each point's winner
    (``min`` over a struct): a hot point is combined, not ranked in one task.
    """
    best = F.min(F.struct(F.col("priority"), F.col("address").isNull(), F.col("address")))
    points = location_candidates(citations, inventory).distinct().groupBy("lat", "lon").agg(best.alias("_best"))
    return points.select(
        keys.surrogate_key("lat", "lon").alias("location_key"),
        F.coalesce(F.col("_best.address"), F.lit(keys.UNKNOWN_ADDRESS)).alias("address_number_street"),
        F.col("lat").cast("double").alias("latitude"),
        F.col("lon").cast("double").alias("longitude"),
    )


def dim_meter(inventory: DataFrame) -> DataFrame:
    """Distinct meter profiles with a non-NULL space id, each pointing at its location key."""
    return (
        inventory.filter(F.col("spaceid").isNotNull())
        .select(
            F.col("spaceid").alias("meter_key"),
            F.col("metertype").alias("meter_type"),
            F.col("ratetype").alias("rate_type"),
            F.col("raterange").alias("rate_range"),
            F.col("timelimit").alias("time_limit"),
            keys.point_key("latitude", "longitude").alias("location_key"),
        )
        .distinct()
    )


def dim_time_of_day(occupancy: DataFrame, citations: DataFrame) -> DataFrame:
    """Every distinct observed clock time of events and tickets, as ``HH:mm:ss``."""
    times = (
        occupancy.select(keys.timestamp_clock_key("eventtime").alias("time_of_day_key"))
        .unionByName(citations.select(citation_time_key().alias("time_of_day_key")))
        .filter(F.col("time_of_day_key").isNotNull())
        .distinct()
    )
    t = F.col("time_of_day_key")
    return times.select(
        t,
        F.substring(t, 1, 2).cast("int").alias("hour"),
        F.substring(t, 4, 2).cast("int").alias("minute"),
    )


def dim_vehicle(citations: DataFrame) -> DataFrame:
    """Distinct raw vehicle profiles whose plate state and expiry are known."""
    return (
        citations.filter(F.col("rp_state_plate").isNotNull() & F.col("plate_expiry_date").isNotNull())
        .select(*keys.VEHICLE_COLUMNS)
        .distinct()
        .select(keys.vehicle_key().alias("vehicle_key"), *keys.VEHICLE_COLUMNS)
    )


def dim_violation(citations: DataFrame) -> DataFrame:
    """Distinct cleaned (code, description) pairs with unknown placeholders."""
    return (
        citations.select(
            keys.violation_code().alias("code"),
            keys.violation_description().alias("description"),
        )
        .distinct()
        .select(keys.surrogate_key("code", "description").alias("violation_key"), "code", "description")
    )


def fact_citation_columns() -> list[F.Column]:
    """The citation fact's columns as expressions over a silver citation row."""
    return [
        F.col("ticket_number"),
        F.col("fine_amount"),
        F.to_date("issue_date").alias("date_key"),
        F.col("agency").alias("agency_key"),
        F.col("meter_id").alias("meter_key"),
        citation_time_key().alias("time_of_day_key"),
        keys.violation_key().alias("violation_key"),
        keys.fact_location_key("loc_lat", "loc_long").alias("location_key"),
        keys.vehicle_key().alias("vehicle_key"),
    ]


def fact_citation(citations: DataFrame) -> DataFrame:
    """One row per silver citation row with its measure and every dimension key."""
    return citations.select(*fact_citation_columns())


def fact_occupancy(occupancy: DataFrame) -> DataFrame:
    """One row per event with a space and a readable time; the state is not carried."""
    return occupancy.filter(F.col("spaceid").isNotNull() & F.col("eventtime").isNotNull()).select(
        keys.surrogate_key(F.col("spaceid"), keys.timestamp_text("eventtime")).alias("occupancy_key"),
        F.col("spaceid").alias("meter_key"),
        F.to_date("eventtime").alias("date_key"),
        keys.timestamp_clock_key("eventtime").alias("time_of_day_key"),
    )


DIMENSIONS = ["dim_agency", "dim_date", "dim_location", "dim_meter", "dim_time_of_day", "dim_vehicle", "dim_violation"]
FACTS = ["fact_citation", "fact_occupancy"]


def build_marts(
    citations: DataFrame, occupancy: DataFrame, inventory: DataFrame, select: list[str] | None = None
) -> dict[str, DataFrame]:
    """The nine gold tables (or the ``select``-ed ones), each built only from the staging frames."""
    unknown = set(select or []) - set(DIMENSIONS + FACTS)
    if unknown:
        raise ValueError(f"unknown gold tables: {sorted(unknown)}")
    built = {
        "dim_agency": dim_agency(citations),
        "dim_date": dim_date(occupancy, citations),
        "dim_location": dim_location(citations, inventory),
        "dim_meter": dim_meter(inventory),
        "dim_time_of_day": dim_time_of_day(occupancy, citations),
        "dim_vehicle": dim_vehicle(citations),
        "dim_violation": dim_violation(citations),
        "fact_citation": fact_citation(citations),
        "fact_occupancy": fact_occupancy(occupancy),
    }
    return {name: df for name, df in built.items() if select is None or name in select}
