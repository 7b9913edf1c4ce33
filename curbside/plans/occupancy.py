"""Occupancy analyses over distinct sensor events.

``events`` is ``operators.latest.dedupe_occupancy`` output restricted to rows with
a space and a time, so ``(spaceid, eventtime)`` identifies an event. Per-space
sequences (previous/next event, last state at a time) use the skew-safe scans of
``operators.sequence``: a busy sensor is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions import geo, keys, parse, text
from curbside.operators import nearest, sequence

OCCUPIED, VACANT = "OCCUPIED", "VACANT"
KEY, TIME = ["spaceid"], ["eventtime"]
MICROS = 1_000_000.0  # per second


def sessions(events: DataFrame) -> DataFrame:
    """Parking sessions: from an OCCUPIED event that follows a non-OCCUPIED one (or none)
    to the space's next event of another state; open sessions end NULL."""
    with_prev = sequence.with_neighbours(events, KEY, TIME, ["occupancystate"], following=False)
    state, prev = F.col("occupancystate"), F.col("prev_occupancystate")
    is_occ = F.coalesce(state == OCCUPIED, F.lit(False))
    prev_occ = F.coalesce(prev == OCCUPIED, F.lit(False))
    transitions = with_prev.filter(is_occ != prev_occ).select(
        "spaceid", "eventtime", is_occ.alias("starts")
    )
    paired = sequence.with_neighbours(transitions, KEY, TIME, ["eventtime"], previous=False)
    return paired.filter("starts").select(
        "spaceid",
        F.col("eventtime").alias("session_start"),
        F.col("next_eventtime").alias("session_end"),
        F.floor(parse.micros_between("eventtime", "next_eventtime") / MICROS).alias("duration_seconds"),
    )


def state_spans(events: DataFrame) -> DataFrame:
    """Each event's state held from its time until the space's next event, or after the
    last event until the greatest event time of all events."""
    horizon = events.agg(F.max("eventtime")).scalar()
    nxt = sequence.with_neighbours(events, KEY, TIME, ["eventtime"], previous=False)
    return nxt.select(
        "spaceid", "occupancystate",
        F.col("eventtime").alias("span_start"),
        F.coalesce(F.col("next_eventtime"), horizon).alias("span_end"),
    ).filter(F.col("span_end") > F.col("span_start"))


def _clock_hour(ts: F.Column) -> F.Column:
    """The start of a zone-less time's hour, also for hours that the session's time zone skips or repeats."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def hourly_occupancy_rate(events: DataFrame) -> DataFrame:
    """Per space and clock hour: occupied and known (OCCUPIED or VACANT) seconds and their ratio."""
    spans = state_spans(events).filter(F.col("occupancystate").isin(OCCUPIED, VACANT))
    first_hour = _clock_hour(F.col("span_start"))
    last_hour = _clock_hour(F.col("span_end") - F.expr("INTERVAL 1 MICROSECOND"))
    hours = spans.select(
        "*", F.explode(F.sequence(first_hour, last_hour, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    hour_end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    overlap = parse.micros_between(F.greatest("span_start", "hour_start"), F.least(F.col("span_end"), hour_end))
    pieces = hours.select("spaceid", "hour_start", "occupancystate", overlap.alias("_us"))
    agg = pieces.groupBy("spaceid", "hour_start").agg(
        F.sum(F.when(F.col("occupancystate") == OCCUPIED, F.col("_us")).otherwise(0)).alias("_occupied"),
        F.sum("_us").alias("_known"),
    )
    return agg.filter(F.col("_known") > 0).select(
        "spaceid", "hour_start",
        (F.col("_occupied") / MICROS).alias("occupied_seconds"),
        (F.col("_known") / MICROS).alias("known_seconds"),
        (F.col("_occupied") / F.col("_known")).alias("occupancy_rate"),
    )


def meter_turnover_daily(session_rows: DataFrame) -> DataFrame:
    """Sessions begun per space and day, how many closed, and their mean duration."""
    return session_rows.groupBy("spaceid", F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count("session_end").alias("closed"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
    )


def sensor_gaps(events: DataFrame, hours: float = 6.0) -> DataFrame:
    """Consecutive events of a space more than ``hours`` apart."""
    nxt = sequence.with_neighbours(events, KEY, TIME, ["eventtime"], previous=False)
    gap = parse.micros_between("eventtime", "next_eventtime") / MICROS / 3600.0
    return nxt.select(
        "spaceid", F.col("eventtime").alias("gap_start"), F.col("next_eventtime").alias("gap_end"),
        gap.alias("gap_hours"),
    ).filter(F.col("gap_hours") > hours)


def state_shares_daily(events: DataFrame) -> DataFrame:
    """Events per (day, state) and their share of the day's events."""
    per = events.groupBy(F.to_date("eventtime").alias("day"), "occupancystate").agg(
        F.count(F.lit(1)).alias("events")
    )
    # One row per (day, state): the per-day window holds at most a handful of rows.
    day_total = F.sum("events").over(Window.partitionBy("day"))
    return per.withColumn("share", F.col("events") / day_total)


def latest_state(events: DataFrame) -> DataFrame:
    """Each space's state at its greatest event time (a partial aggregate per space)."""
    return events.groupBy("spaceid").agg(
        F.max("eventtime").alias("last_event"),
        F.max_by("occupancystate", "eventtime").alias("occupancystate"),
    )


def open_parking(events: DataFrame, current_inventory: DataFrame) -> DataFrame:
    """Per street address: sensed spaces, vacant spaces and the vacant share."""
    states = latest_state(events)
    spaces = current_inventory.filter(F.col("spaceid").isNotNull()).select("spaceid", "blockface")
    matched = states.join(spaces, "spaceid", "inner")
    return matched.groupBy(F.col("blockface").alias("address")).agg(
        F.count(F.lit(1)).alias("sensed_spaces"),
        F.count_if(F.col("occupancystate") == VACANT).alias("vacant_spaces"),
    ).withColumn("vacant_share", F.col("vacant_spaces") / F.col("sensed_spaces"))


def nearest_open_parking(
    spark: SparkSession, locations: DataFrame, events: DataFrame, current_meters: DataFrame, count: int = 3
) -> DataFrame:
    """For every street location, the ``count`` nearest metered spaces whose sensor last said VACANT.

    ``current_meters`` is the newest inventory with its ``latitude`` and ``longitude``.
    """
    vacant = latest_state(events).filter(F.col("occupancystate") == VACANT).select("spaceid")
    placed = current_meters.filter(geo.valid_point("latitude", "longitude"))
    spaces = placed.join(vacant, "spaceid", "left_semi").select("spaceid", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    on_globe = locations.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    destinations = on_globe.select("location_key", "address_number_street", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    found = nearest.nearest_points(spark, destinations, spaces, "location_key", "spaceid", count)
    return found.select("location_key", "rank", "address_number_street", "spaceid", "distance_m")


def parking_guide(hourly: DataFrame, tickets: DataFrame, current_inventory: DataFrame) -> DataFrame:
    """Per street address and hour of day: how often its spaces stand vacant, and tickets per occupied hour.

    ``hourly`` has ``hourly_occupancy_rate`` rows. Tickets count while the sensor of their meter was
    working. They are counted per meter and hour before they meet the hours, so a meter with a large
    share of all tickets adds no more rows than others.
    """
    address = text.normalize_address("blockface")
    spaces = current_inventory.select("spaceid", address.alias("address")).filter("spaceid IS NOT NULL AND address IS NOT NULL")
    issued = keys.issue_timestamp()
    timed = tickets.filter(F.col("issue_date").isNotNull() & keys.clock_key("issue_time").isNotNull())
    written = timed.groupBy(F.col("meter_id").alias("spaceid"), _clock_hour(issued).alias("hour_start")).agg(F.count(F.lit(1)).alias("_tickets"))
    hours = hourly.join(written, ["spaceid", "hour_start"], "left").join(spaces, "spaceid", "inner")
    # Partial sums per space make the distinct count of spaces a plain count.
    hour = F.hour("hour_start").alias("hour")
    per_space = hours.groupBy("address", hour, "spaceid").agg(
        F.sum("occupied_seconds").alias("_occupied"), F.sum("known_seconds").alias("_known"), F.sum("_tickets").alias("_tickets")
    )
    totals = per_space.groupBy("address", "hour").agg(
        F.count(F.lit(1)).alias("spaces"), F.sum("_occupied").alias("_occupied"), F.sum("_known").alias("_known"),
        F.coalesce(F.sum("_tickets"), F.lit(0)).alias("tickets"),
    )
    occupied_hours = F.col("_occupied") / 3600
    return totals.select(
        "address", "hour", "spaces",
        ((F.col("_known") - F.col("_occupied")) / F.col("_known")).alias("vacant_share"),
        occupied_hours.alias("occupied_hours"), "tickets",
        F.try_divide(F.col("tickets"), occupied_hours).alias("tickets_per_occupied_hour"),
    )


def export_latest(export_rows: DataFrame) -> DataFrame:
    """Per export run and space: the row with the greatest time (NULL lowest), then least state."""
    typed = export_rows.filter(F.col("spaceid").isNotNull()).withColumn("_ts", parse.to_ntz("eventtime"))
    w = Window.partitionBy("run_id", "spaceid").orderBy(
        F.col("_ts").desc_nulls_last(), F.col("occupancystate").asc_nulls_last()
    )
    return (
        typed.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
        .select("run_id", "spaceid", F.col("_ts").alias("export_eventtime"),
                F.col("occupancystate").alias("export_state"))
    )


def api_state_at_runs(events: DataFrame, runs: DataFrame) -> DataFrame:
    """For each run (``run_id``, ``run_ts``) and space: the space's latest event at or before ``run_ts``.

    Event ``e`` answers run ``r`` exactly when ``e.time <= r.ts < next(e).time``. The
    range join is bucketed by day: each event is spread over the days its span
    covers, joined to the runs of those days by equality, then filtered, so the
    output is produced without pairing every event with every run.
    """
    horizon = runs.agg(F.max("run_ts")).scalar()
    nxt = sequence.with_neighbours(events, KEY, TIME, ["eventtime"], previous=False)
    span_end = F.coalesce(F.col("next_eventtime"), horizon + F.expr("INTERVAL 1 DAY"))
    spans = nxt.filter(F.col("eventtime") <= horizon).select(
        "spaceid", "eventtime", "occupancystate", F.col("next_eventtime"),
        F.explode(F.sequence(F.to_date("eventtime"), F.to_date(F.least(span_end, horizon)))).alias("_day"),
    )
    run_days = runs.select("run_id", "run_ts", F.to_date("run_ts").alias("_day"))
    hit = (F.col("eventtime") <= F.col("run_ts")) & (
        F.col("next_eventtime").isNull() | (F.col("run_ts") < F.col("next_eventtime"))
    )
    return spans.join(run_days, "_day", "inner").filter(hit).select(
        "run_id", "spaceid", F.col("eventtime").alias("api_eventtime"), F.col("occupancystate").alias("api_state")
    )


def reconcile_sources(events: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Compare each export snapshot with the API events known at the export time."""
    exp = export_latest(export_rows)
    runs = export_rows.select("run_id").distinct().select("run_id", parse.run_timestamp("run_id").alias("run_ts"))
    api = api_state_at_runs(events, runs.filter(F.col("run_ts").isNotNull()))
    same = (
        F.col("api_eventtime").eqNullSafe(F.col("export_eventtime"))
        & F.col("api_state").eqNullSafe(F.col("export_state"))
    )
    has_api = F.col("api_spaceid").isNotNull()
    has_exp = F.col("exp_spaceid").isNotNull()
    both = exp.withColumn("exp_spaceid", F.col("spaceid")).join(
        api.withColumn("api_spaceid", F.col("spaceid")), ["run_id", "spaceid"], "full"
    )
    return both.select(
        "run_id", "spaceid",
        F.when(has_api & has_exp & same, "match")
        .when(has_api & has_exp, "differs")
        .when(has_exp, "export_only")
        .otherwise("api_only").alias("status"),
        "api_eventtime", "export_eventtime",
    )


def utilization_vs_enforcement(events: DataFrame, tickets: DataFrame) -> DataFrame:
    """Pearson correlation, over sensed spaces, of occupancy rate and tickets in the sensing period."""
    spans = state_spans(events).filter(F.col("occupancystate").isin(OCCUPIED, VACANT))
    held = parse.micros_between("span_start", "span_end")
    rates = spans.groupBy("spaceid").agg(
        F.sum(F.when(F.col("occupancystate") == OCCUPIED, held).otherwise(0)).alias("_occ"),
        F.sum(held).alias("_known"),
    ).filter(F.col("_known") > 0).select("spaceid", (F.col("_occ") / F.col("_known")).alias("rate"))
    lo = events.agg(F.min(F.to_date("eventtime"))).scalar()
    hi = events.agg(F.max(F.to_date("eventtime"))).scalar()
    counts = (
        tickets.filter(F.col("meter_id").isNotNull() & F.to_date("issue_date").between(lo, hi))
        .groupBy(F.col("meter_id").alias("spaceid"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_space = rates.join(counts, "spaceid", "left").select(
        "rate", F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("tickets")
    )
    stats = per_space.agg(
        F.count(F.lit(1)).alias("spaces"),
        F.covar_pop("rate", "tickets").alias("_cov"),
        F.stddev_pop("rate").alias("_sr"),
        F.stddev_pop("tickets").alias("_st"),
    )
    ok = (F.col("spaces") >= 2) & (F.col("_sr") > 0) & (F.col("_st") > 0)
    r = F.try_divide(F.col("_cov"), F.col("_sr") * F.col("_st"))
    return stats.select("spaces", F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))).alias("correlation"))


def citation_occupancy_asof(tickets: DataFrame, events: DataFrame) -> DataFrame:
    """Each metered ticket with its space's last sensor state at or before the issue time.

    An as-of join: tickets and events of a space are scanned in time order and each
    ticket takes the latest event before it (events sort before tickets at the same
    instant). The scan is skew-safe, so a meter with a large share of all tickets
    is split over many tasks.
    """
    key = keys.clock_key("issue_time")
    probes = tickets.filter(
        F.col("meter_id").isNotNull() & F.col("issue_date").isNotNull() & key.isNotNull()
    ).select(
        F.col("meter_id").alias("spaceid"), keys.issue_timestamp().alias("_ts"), F.lit(1).alias("_kind"),
        F.col("ticket_number").alias("_tie"), F.lit(None).cast("string").alias("occupancystate"),
    )
    sources = events.select(
        "spaceid", F.col("eventtime").alias("_ts"), F.lit(0).alias("_kind"),
        F.lit("").alias("_tie"), "occupancystate",
    )
    scanned = sequence.carry_forward(
        probes.unionByName(sources), KEY, ["_ts", "_kind", "_tie"], ["occupancystate", "_ts"],
        source=F.col("_kind") == 0,
    )
    return scanned.filter(F.col("_kind") == 1).select(
        F.col("_tie").alias("ticket_number"),
        F.col("spaceid").alias("meter_id"),
        F.col("_ts").alias("issue_ts"),
        F.col("last_occupancystate").alias("occupancystate"),
        F.col("last__ts").alias("state_since"),
    )


def occupancy_heatmap(hourly: DataFrame) -> DataFrame:
    """Network-wide time-weighted occupancy per weekday and clock hour (from
    ``hourly_occupancy_rate`` rows): occupied over known seconds of all spaces."""
    return hourly.groupBy(
        F.dayname("hour_start").alias("day_of_week"), F.hour("hour_start").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("space_hours"),
        F.sum("occupied_seconds").alias("occupied_seconds"),
        F.sum("known_seconds").alias("known_seconds"),
    ).withColumn("occupancy_rate", F.col("occupied_seconds") / F.col("known_seconds"))


def tickets_at_vacant_spaces(tickets: DataFrame, events: DataFrame) -> DataFrame:
    """Per cleaned violation code: metered tickets with a known sensor state at issue time,
    how many were written while the space's sensor said VACANT, and their share.

    Tickets at spaces the sensor saw as vacant point to sensor faults or ticket
    errors worth a review.
    """
    asof = citation_occupancy_asof(tickets, events).filter(F.col("occupancystate").isNotNull())
    codes = tickets.select("ticket_number", keys.violation_code().alias("violation_code"))
    return (
        asof.join(codes, "ticket_number", "inner")
        .groupBy("violation_code")
        .agg(
            F.count(F.lit(1)).alias("sensed_tickets"),
            F.count_if(F.col("occupancystate") == VACANT).alias("vacant_tickets"),
        )
        .withColumn("vacant_share", F.col("vacant_tickets") / F.col("sensed_tickets"))
    )
