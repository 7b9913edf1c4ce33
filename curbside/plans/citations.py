"""Citation analyses over distinct tickets.

Most analyses count each ticket once: its newest landed row
(``operators.latest.latest_citations``), typed. ``tickets`` below is that frame
restricted to non-NULL ticket numbers, so counting rows counts distinct tickets.

Calendar series (monthly, daily) are built from a spine of every month or day
between the first and last issue date. A spine has one row per calendar unit, so
its windows and joins are bounded by the calendar, not by the number of tickets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions import geo, keys, parse, text


def _calendar(df: DataFrame, col: str, step: str, name: str) -> DataFrame:
    """Every ``step`` ('day' or 'month') from the least to the greatest value of ``col``."""
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return bounds.filter(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL 1 {step.upper()}"))).alias(name)
    )


def monthly_fine_revenue(tickets: DataFrame) -> DataFrame:
    """Tickets and fines per issue month with a running total; empty months give 0."""
    dated = tickets.filter(F.col("issue_date").isNotNull()).select(
        F.trunc(F.to_date("issue_date"), "month").alias("month"), "fine_amount"
    )
    per_month = dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("fine_amount").alias("_fine")
    )
    spine = _calendar(per_month, "month", "month", "month")
    filled = spine.join(per_month, "month", "left").select(
        "month",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce(F.col("_fine"), F.lit(0)).cast("decimal(20,2)").alias("total_fine"),
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("running_total", F.sum("total_fine").over(running).cast("decimal(22,2)"))


def violation_trend_yoy(tickets: DataFrame) -> DataFrame:
    """Tickets per (cleaned violation code, issue year) with the previous year's count."""
    per_year = (
        tickets.filter(F.col("issue_date").isNotNull())
        .select(keys.violation_code().alias("violation_code"), F.year("issue_date").alias("year"))
        .groupBy("violation_code", "year")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    previous = per_year.select(
        "violation_code", (F.col("year") + 1).alias("year"), F.col("tickets").alias("_prev")
    )
    prev = F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint")
    return per_year.join(previous, ["violation_code", "year"], "left").select(
        "violation_code",
        F.col("year").cast("int").alias("year"),
        "tickets",
        prev.alias("prev_year_tickets"),
        F.when(prev != 0, (F.col("tickets") - prev) * 100.0 / prev).alias("change_pct"),
    )


def top_violations_per_agency(tickets: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most ticketed cleaned violation codes of each agency; ties by code."""
    counts = (
        tickets.filter(F.col("agency").isNotNull())
        .select("agency", keys.violation_code().alias("violation_code"))
        .groupBy("agency", "violation_code")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    w = Window.partitionBy("agency").orderBy(F.col("tickets").desc(), F.col("violation_code"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("agency", F.col("rank").cast("int"), "violation_code", "tickets")
    )


def daily_series(tickets: DataFrame) -> DataFrame:
    """Distinct tickets per issue day, every day from the first to the last, gaps as 0."""
    per_day = (
        tickets.filter(F.col("issue_date").isNotNull())
        .groupBy(F.to_date("issue_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    spine = _calendar(per_day, "day", "day", "day")
    return spine.join(per_day, "day", "left").select(
        "day", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("tickets")
    )


def daily_moving_average(tickets: DataFrame, days: int = 7) -> DataFrame:
    """Daily tickets with the mean over the ``days`` days ending each day (fewer at the start)."""
    w = Window.orderBy("day").rowsBetween(-(days - 1), Window.currentRow)
    return daily_series(tickets).withColumn(f"avg_{days}d", F.avg("tickets").over(w))


def volume_anomalies(tickets: DataFrame, history: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose count lies more than ``threshold`` population standard deviations from
    the mean of the previous ``history`` days (days with a full history only)."""
    w = Window.orderBy("day").rowsBetween(-history, -1)
    scored = daily_series(tickets).select(
        "day", "tickets",
        F.count(F.lit(1)).over(w).alias("_days"),
        F.avg("tickets").over(w).alias("trailing_mean"),
        F.stddev_pop("tickets").over(w).alias("trailing_sd"),
    )
    z = F.try_divide(F.col("tickets") - F.col("trailing_mean"), F.col("trailing_sd"))
    return (
        scored.filter((F.col("_days") == history) & (F.col("trailing_sd") > 0))
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > threshold)
        .select("day", "tickets", "trailing_mean", "trailing_sd", "z")
    )


def make_counts_normalized(tickets: DataFrame) -> DataFrame:
    """Tickets per make after trimming white space and upper-casing; blank is 'UNKNOWN'."""
    make = F.coalesce(text.normalize_upper("make"), F.lit("UNKNOWN"))
    return (
        tickets.groupBy(make.alias("make"))
        .agg(F.count(F.lit(1)).alias("tickets"))
        # One row per make.
        .withColumn("share", F.col("tickets") / F.sum("tickets").over(Window.partitionBy()))
    )


def geocode_point(col: str = "geocodelocation") -> tuple[Column, Column]:
    """(lat, lon) of a GeoJSON text point whose coordinates are two numbers, longitude first."""
    v = F.try_parse_json(F.col(col))
    arr = F.try_variant_get(v, "$.coordinates", "array<variant>")

    def number(i: int) -> Column:
        el = arr[i]
        kind = F.schema_of_variant(el)
        numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(el, "$", "double"))

    two = F.coalesce(F.size(arr) == 2, F.lit(False))
    lon = F.when(two, number(0))
    lat = F.when(two, number(1))
    return lat, lon


def geocode_mismatch(tickets: DataFrame, max_metres: float = 100.0) -> DataFrame:
    """Tickets whose geocoded point lies more than ``max_metres`` from their coordinates."""
    glat, glon = geocode_point()
    pts = tickets.select("ticket_number", "loc_lat", "loc_long", glat.alias("_glat"), glon.alias("_glon"))
    ok = (
        geo.valid_point("loc_lat", "loc_long")
        & F.col("_glat").between(-90, 90) & F.col("_glon").between(-180, 180)
    )
    dist = geo.haversine_m("loc_lat", "loc_long", "_glat", "_glon")
    return pts.filter(ok).select("ticket_number", dist.alias("distance_m")).filter(F.col("distance_m") > max_metres)


def landing_latency(citations: DataFrame) -> DataFrame:
    """Per landing run: rows, distinct tickets, and how many days after issue tickets landed."""
    rd = parse.run_date("run_id")
    latency = F.datediff(rd, F.to_date("issue_date"))
    return citations.groupBy("run_id").agg(
        F.first(rd).alias("run_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ticket_number").alias("tickets"),
        F.max(latency).cast("int").alias("max_latency_days"),
        F.count_if(latency > 2).alias("late_rows"),
    ).select("run_id", "run_date", "rows", "tickets", "max_latency_days", "late_rows")


def route_workload(tickets: DataFrame) -> DataFrame:
    """Per route: active days, tickets, tickets per active day and the busiest day (earliest on ties)."""
    per_day = (
        tickets.filter(F.col("route").isNotNull() & F.col("issue_date").isNotNull())
        .groupBy("route", F.to_date("issue_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_day.groupBy("route").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("_n").cast("bigint").alias("tickets"),
        F.min_by("day", F.struct(-F.col("_n"), F.col("day"))).alias("busiest_day"),
    ).select("route", "active_days", "tickets", (F.col("tickets") / F.col("active_days")).alias("avg_per_day"),
             "busiest_day")


def out_of_state_share_monthly(tickets: DataFrame, home_state: str = "CA") -> DataFrame:
    """Per issue month: tickets, unknown plate states, out-of-state plates and their share."""
    state = text.normalize_upper("rp_state_plate")
    rows = tickets.filter(F.col("issue_date").isNotNull()).select(
        F.trunc(F.to_date("issue_date"), "month").alias("month"), state.alias("_state")
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("_state").isNull()).alias("unknown_state"),
        F.count_if(F.col("_state").isNotNull() & (F.col("_state") != home_state)).alias("out_of_state"),
    ).withColumn("share", F.col("out_of_state") / F.col("tickets"))


def geo_grid(raw_tickets: DataFrame, cell: str = "0.01") -> DataFrame:
    """Tickets per grid cell, cells found by flooring the exact decimal text of the coordinates.

    ``raw_tickets`` carries the coordinates as landed text.
    """
    lat_d, lon_d = parse.to_double("loc_lat"), parse.to_double("loc_long")
    size = F.lit(cell).cast("decimal(6,2)")

    def floor_cell(c: str) -> Column:
        exact = F.trim(F.col(c)).try_cast("decimal(38,18)")
        return (F.floor(exact / size) * size).cast("decimal(6,2)")

    valid = geo.valid_point(lat_d, lon_d)
    return (
        raw_tickets.filter(valid)
        .groupBy(floor_cell("loc_lat").alias("cell_lat"), floor_cell("loc_long").alias("cell_lon"))
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def time_limit_overstay(tickets: DataFrame) -> DataFrame:
    """Minutes between the chalk mark and the ticket, per cleaned violation code."""
    rows = tickets.select(keys.violation_code().alias("violation_code"), keys.overstay_minutes().alias("_m")).filter(
        F.col("_m").isNotNull()
    )
    return rows.groupBy("violation_code").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("_m").alias("avg_overstay_minutes"),
        F.max("_m").cast("int").alias("max_overstay_minutes"),
    )


def limit_minutes(timelimit: str) -> Column:
    """A time limit such as ``2HR`` or ``30MIN`` in minutes, in any case and with blanks around it; else NULL."""
    number, unit = (F.regexp_extract(text.normalize_upper(timelimit), "^([0-9]+)(HR|MIN)$", group) for group in (1, 2))
    return F.when(unit == "HR", F.try_multiply(number.try_cast("int"), F.lit(60))).when(unit == "MIN", number.try_cast("int"))


def review_time_limit_tickets(tickets: DataFrame, policies: DataFrame) -> DataFrame:
    """Chalked tickets at meters against the time limit that held when they were written.

    ``policies`` has the versions of each meter's rules. A meter has few, so they travel as one row and each ticket
    picks its own: a meter with very many tickets adds no rows, and its tickets can be split over tasks.
    Tickets older than a meter's first version take that one; those written while it was removed are left out.
    """
    since, until = (
        F.regexp_replace(name, "^(....)(..)(..)_(..)(..)(..)$", "$1-$2-$3 $4:$5:$6").try_cast("timestamp_ntz") for name in ("valid_from", "valid_to")
    )
    version = F.struct(since.alias("since"), until.alias("until"), "valid_from", "timelimit")
    meters = policies.groupBy("spaceid").agg(F.sort_array(F.collect_list(version)).alias("_versions"))
    written = tickets.select(
        "ticket_number", F.col("meter_id").alias("spaceid"), keys.issue_timestamp().alias("issue_ts"), keys.overstay_minutes().alias("overstay_minutes"),
    ).filter("spaceid IS NOT NULL AND issue_ts IS NOT NULL AND overstay_minutes IS NOT NULL")
    in_force = F.expr("""
        CASE WHEN issue_ts < _versions[0].since THEN _versions[0]
             ELSE get(filter(_versions, v -> v.since <= issue_ts AND (v.until IS NULL OR issue_ts < v.until)), 0) END""")
    found = written.join(meters, "spaceid").withColumn("_version", in_force).withColumn("limit_minutes", limit_minutes("_version.timelimit"))
    return found.filter("limit_minutes IS NOT NULL").select(
        "ticket_number", "spaceid", "issue_ts", F.col("_version.valid_from").alias("valid_from"), "limit_minutes", "overstay_minutes",
        (F.col("overstay_minutes") < F.col("limit_minutes")).alias("too_early"),
    )


def approx_distinct_vehicles_monthly(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicle keys per month (relative error ``rsd``)."""
    return (
        fact.filter(F.col("date_key").isNotNull())
        .groupBy(F.trunc("date_key", "month").alias("month"))
        .agg(F.approx_count_distinct("vehicle_key", rsd).cast("double").alias("approx_vehicles"))
    )


def approx_fine_quantiles(tickets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile fine per cleaned violation code."""
    q = F.percentile_approx("fine_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        tickets.filter(F.col("fine_amount").isNotNull())
        .groupBy(keys.violation_code().alias("violation_code"))
        .agg(F.count(F.lit(1)).alias("fined"), q.alias("_q"))
        .select(
            "violation_code", "fined",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
        )
    )


def top_locations(tickets: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most ticketed normalized street addresses.

    One aggregation pass: counts combine map-side, so the shuffle carries one row
    per address per task, and the top ``n`` is taken without a global sort. The
    counts are exact, which is within any error bound an estimate is allowed.
    """
    addr = text.normalize_address("location")
    return (
        tickets.select(addr.alias("address"))
        .filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("approx_tickets"))
        .orderBy(F.col("approx_tickets").desc(), F.col("address"))
        .limit(n)
    )


def repeat_offender_vehicles(tickets: DataFrame, min_tickets: int = 2) -> DataFrame:
    """Vehicle profiles (plate state, expiry, make, body style, color) with at least
    ``min_tickets`` distinct tickets: their count, first and last issue day and the
    span between them, most ticketed first."""
    rows = tickets.filter(F.col("rp_state_plate").isNotNull() & F.col("plate_expiry_date").isNotNull())
    per = rows.groupBy(*keys.VEHICLE_COLUMNS).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.min(F.to_date("issue_date")).alias("first_day"),
        F.max(F.to_date("issue_date")).alias("last_day"),
    ).filter(F.col("tickets") >= min_tickets)
    return per.select(
        keys.vehicle_key().alias("vehicle_key"), *keys.VEHICLE_COLUMNS, "tickets", "first_day", "last_day",
        F.datediff("last_day", "first_day").alias("span_days"),
    ).orderBy(F.col("tickets").desc(), "vehicle_key")
