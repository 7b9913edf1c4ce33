"""Reports over the star schema.

Reports that join a fact to a dimension aggregate the fact by the join key first
(one partial aggregate, combined map-side), so the join sees one row per key
instead of one per ticket, and a hot key cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions import keys
from curbside.plans import marts


def top_makes(fact: DataFrame, vehicles: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` makes with the most tickets: fact joined to ``dim_vehicle`` (inner),
    counting non-NULL ticket numbers; ties by make ascending, NULL make last."""
    per_vehicle = fact.groupBy("vehicle_key").agg(F.count("ticket_number").alias("_tickets"))
    per_make = (
        per_vehicle.join(vehicles.select("vehicle_key", "make"), "vehicle_key", "inner")
        .groupBy("make")
        .agg(F.sum("_tickets").cast("bigint").alias("total_citations"))
    )
    return (
        per_make.orderBy(F.col("total_citations").desc(), F.col("make").asc_nulls_last())
        .limit(n)
        .select(F.col("make").alias("vehicle_manufacturer"), "total_citations")
    )


def daily_citations(fact: DataFrame) -> DataFrame:
    """Tickets per issue date, NULL date a group of its own, oldest first."""
    return (
        fact.groupBy("date_key")
        .agg(F.count("ticket_number").alias("daily_ticket_volume"))
        .orderBy(F.col("date_key").asc_nulls_last())
        .select(F.col("date_key").alias("citation_date"), "daily_ticket_volume")
    )


def preview(df: DataFrame, columns: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows of ``columns``, in no set order."""
    return df.select(*columns).limit(n)


def fine_stats(fact: DataFrame, violations: DataFrame) -> DataFrame:
    """Tickets, fined tickets, total and average fine per violation, largest total first."""
    per_key = fact.groupBy("violation_key").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count("fine_amount").alias("fined"),
        F.sum("fine_amount").cast("decimal(20,2)").alias("total_fine"),
    )
    return (
        per_key.join(violations, "violation_key", "inner")
        .select(
            "violation_key", "code", "description", "tickets", "fined", "total_fine",
            F.try_divide(F.col("total_fine").cast("double"), F.col("fined")).alias("avg_fine"),
        )
        .orderBy(F.col("total_fine").desc_nulls_last(), "code", "description")
    )


def citation_rollup(fact: DataFrame) -> DataFrame:
    """Tickets and fines by (year, month, agency) with subtotals and a grand total.

    ``level`` counts the rolled-up columns (0 = finest, 3 = grand total).
    """
    base = fact.select(
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        "agency_key", "ticket_number", "fine_amount",
    )
    return base.rollup("year", "month", "agency_key").agg(
        F.grouping_id().cast("int").alias("_gid"),
        F.count("ticket_number").alias("tickets"),
        F.sum("fine_amount").cast("decimal(20,2)").alias("total_fine"),
    ).select(
        "year", "month", "agency_key",
        # grouping_id bits are (year, month, agency); the rollup only drops from the right.
        F.bit_count(F.col("_gid")).cast("int").alias("level"),
        "tickets", "total_fine",
    )


WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
HOURS = list(range(24))


def citation_crosstab(fact: DataFrame) -> DataFrame:
    """Weekday by hour counts of tickets (h00..h23), for a heat map."""
    rows = fact.filter(
        F.col("date_key").isNotNull() & F.col("time_of_day_key").isNotNull() & F.col("ticket_number").isNotNull()
    ).select(
        F.dayname("date_key").alias("day_of_week"),
        F.substring("time_of_day_key", 1, 2).cast("int").alias("hour"),
    )
    pivoted = rows.groupBy("day_of_week").pivot("hour", HOURS).count()
    return pivoted.select(
        "day_of_week",
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in HOURS],
    )


def citation_cube(tickets: DataFrame) -> DataFrame:
    """Distinct tickets (one row per ticket, e.g. ``latest_citations``) for every
    combination of agency, cleaned violation code and body style, with all subtotals."""
    base = tickets.select(
        F.col("agency"),
        keys.violation_code().alias("violation_code"),
        "body_style_desc",
        "ticket_number",
    )
    # Input rows are already one per ticket, so a plain count is the distinct count
    # and the cube keeps its map-side partial aggregation.
    return base.cube("agency", "violation_code", "body_style_desc").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count("ticket_number").alias("tickets"),
    )


def enforcement_rank(fact: DataFrame, meters: DataFrame) -> DataFrame:
    """Tickets per meter of ``dim_meter`` (0 when none), share of all, dense rank."""
    counts = (
        fact.filter(F.col("ticket_number").isNotNull() & F.col("meter_key").isNotNull())
        .groupBy("meter_key")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    meter_keys = meters.select("meter_key").distinct()
    per_meter = meter_keys.join(counts, "meter_key", "left").select(
        "meter_key", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("tickets")
    )
    total = per_meter.agg(F.sum("tickets")).scalar()
    # Dense rank without a global sort of all meters: rank the distinct ticket counts
    # instead. Counts sum to the number of tickets N, so there are at most
    # sqrt(2N) + 1 distinct values (about 224k for 25 billion tickets), a proven
    # bound that makes both the one-task window and the broadcast safe.
    levels = per_meter.select("tickets").distinct()
    ranked = levels.select(
        "tickets", F.dense_rank().over(Window.orderBy(F.col("tickets").desc())).cast("int").alias("enforcement_rank")
    )
    return per_meter.join(F.broadcast(ranked), "tickets", "inner").select(
        "meter_key",
        "tickets",
        F.when(total > 0, F.col("tickets") / total).otherwise(F.lit(0.0)).alias("ticket_share"),
        "enforcement_rank",
    )


def _one_agency(agencies: DataFrame) -> DataFrame:
    """``dim_agency`` reduced to one row per key: the least description, NULL last."""
    return agencies.groupBy("agency_key").agg(F.min("description").alias("agency_description"))


def _one_meter(meters: DataFrame) -> DataFrame:
    """``dim_meter`` reduced to one row per key: the least profile as text, NULLs last."""
    cols = ["meter_type", "rate_type", "rate_range", "time_limit", "location_key"]
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(c)]
    best = meters.groupBy("meter_key").agg(F.min(F.struct(*parts)).alias("_m"))
    return best.select("meter_key", *[F.col(f"_m.{c}").alias(c) for c in cols])


def denormalize_citations(gold: dict[str, DataFrame]) -> DataFrame:
    """The citation fact widened with the attributes of every dimension (left joins).

    Dimensions whose keys may repeat (agency, meter) are first reduced to one row
    per key, so the result keeps exactly the fact's rows. Joins are left to the
    optimizer: adaptive execution broadcasts dimensions that turn out small and
    splits skewed keys (such as ``UNKNOWN_LOCATION``) of the large ones.
    ``dim_time_of_day`` is broadcast outright: it cannot exceed 86,400 rows.
    """
    fact = gold["fact_citation"]
    dates = gold["dim_date"].select("date_key", "day_of_week", "month_name")
    agencies = _one_agency(gold["dim_agency"])
    meters = _one_meter(gold["dim_meter"]).drop("location_key")
    times = F.broadcast(gold["dim_time_of_day"])
    violations = gold["dim_violation"].select(
        "violation_key", F.col("code").alias("violation_code"), F.col("description").alias("violation_description")
    )
    locations = gold["dim_location"].select(
        "location_key", F.col("address_number_street").alias("address"), "latitude", "longitude"
    )
    vehicles = gold["dim_vehicle"].select("vehicle_key", "rp_state_plate", "make")
    wide = (
        fact.join(dates, "date_key", "left")
        .join(agencies, "agency_key", "left")
        .join(meters, "meter_key", "left")
        .join(times, "time_of_day_key", "left")
        .join(violations, "violation_key", "left")
        .join(locations, "location_key", "left")
        .join(vehicles, "vehicle_key", "left")
    )
    return wide.select(*DENORMALIZED_COLUMNS)


def tickets_per_meter_policy(fact: DataFrame, current_inventory: DataFrame) -> DataFrame:
    """Meters and tickets per (rate type, time limit) of the current inventory."""
    counts = (
        fact.filter(F.col("ticket_number").isNotNull() & F.col("meter_key").isNotNull())
        .groupBy("meter_key")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    spaces = current_inventory.filter(F.col("spaceid").isNotNull()).select("spaceid", "ratetype", "timelimit")
    joined = spaces.join(counts, spaces["spaceid"] == counts["meter_key"], "left")
    return joined.groupBy("ratetype", "timelimit").agg(
        F.count(F.lit(1)).alias("meters"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("tickets"),
    ).withColumn("tickets_per_meter", F.col("tickets") / F.col("meters"))


def _look_up(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined to ``dimension`` on ``key``, a text.

    Most tickets have no meter and many no place. They find nothing, so each looks for a text of its own
    that no dimension holds; with one and the same key they would all meet in one task.
    """
    missing = F.col(key).isNull() | (F.col(key) == keys.UNKNOWN_LOCATION)
    nothing = F.concat(F.lit(keys.NULL_PART), F.xxhash64("ticket_number", "vehicle_key", "date_key", "time_of_day_key").cast("string"))
    sought = rows.withColumn("_sought", F.when(missing, nothing).otherwise(F.col(key)))
    return sought.join(dimension.withColumnRenamed(key, "_sought"), "_sought", "left").drop("_sought")


def widen_citations(citations: DataFrame, agencies: DataFrame, meters: DataFrame, locations: DataFrame) -> DataFrame:
    """The same wide table as :func:`denormalize_citations`, computed from silver citations.

    Date, time-of-day, violation and vehicle keys are hashes of the row's own
    values, and their dimensions hold a row for every such key (the vehicle
    dimension only when plate state and expiry are known). Their attributes are
    therefore read off the row itself, with no join; only agency, meter and
    location, whose attributes come from other rows or feeds, are joined.
    """
    known_vehicle = F.col("rp_state_plate").isNotNull() & F.col("plate_expiry_date").isNotNull()
    time_key = marts.citation_time_key()
    rows = citations.select(
        *marts.fact_citation_columns(),
        F.dayname(F.to_date("issue_date")).alias("day_of_week"),
        F.monthname(F.to_date("issue_date")).alias("month_name"),
        F.substring(time_key, 1, 2).cast("int").alias("hour"),
        F.substring(time_key, 4, 2).cast("int").alias("minute"),
        keys.violation_code().alias("violation_code"),
        keys.violation_description().alias("violation_description"),
        F.when(known_vehicle, F.col("rp_state_plate")).alias("rp_state_plate"),
        F.when(known_vehicle, F.col("make")).alias("make"),
    )
    one_meter = _one_meter(meters).drop("location_key")
    located = locations.select(
        "location_key", F.col("address_number_street").alias("address"), "latitude", "longitude"
    )
    wide = _look_up(rows.join(_one_agency(agencies), "agency_key", "left"), one_meter, "meter_key")
    return _look_up(wide, located, "location_key").select(*DENORMALIZED_COLUMNS)


DENORMALIZED_COLUMNS = [
    "ticket_number", "fine_amount", "date_key", "agency_key", "meter_key", "time_of_day_key",
    "violation_key", "location_key", "vehicle_key", "day_of_week", "month_name", "agency_description",
    "meter_type", "rate_type", "rate_range", "time_limit", "hour", "minute", "violation_code",
    "violation_description", "address", "latitude", "longitude", "rp_state_plate", "make",
]
