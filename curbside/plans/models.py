"""Descriptive and predictive models over tickets and sensor events, as Spark aggregations.

* ``hotspot_clusters``: dense grid cells of ticket locations, joined into clusters
  when they touch (connected components over cell adjacency).
* ``forecast_daily``: a level-times-weekday-factor forecast of daily tickets per agency.
* ``vacancy_chances``: the chance that a space is vacant one hour after it was seen
  in a given state at a given hour of day, from how often it and all spaces were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions import geo
from curbside.operators import graph, sequence
from curbside.plans import occupancy


def hotspot_clusters(tickets: DataFrame, cell_deg: float = 0.002, quantile: float = 0.9) -> DataFrame:
    """Clusters of dense cells, merged when they share an edge or a corner.

    A cell is dense when its ticket count is at least the ``quantile`` of all
    non-empty cells and at least twice the median cell, so a map of mostly
    single-ticket cells does not make every cell a hotspot.

    Per cluster: its id (least cell), ticket-weighted centre, tickets and cells,
    ranked by tickets.
    """
    pts = tickets.filter(geo.valid_point("loc_lat", "loc_long")).select(
        F.floor(F.col("loc_lat") / cell_deg).cast("long").alias("cy"),
        F.floor(F.col("loc_long") / cell_deg).cast("long").alias("cx"),
        "loc_lat", "loc_long",
    )
    cells = pts.groupBy("cy", "cx").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("loc_lat").alias("_slat"), F.sum("loc_long").alias("_slon")
    )
    levels = cells.agg(F.percentile_approx("tickets", [quantile, 0.5], 10000).alias("_q"))
    cut = levels.select(F.greatest(F.col("_q")[0], F.col("_q")[1] * 2)).scalar()
    dense = cells.filter(F.col("tickets") >= cut).withColumn(
        "cell", F.format_string("%012d,%012d", F.col("cy") + F.lit(10 ** 9), F.col("cx") + F.lit(10 ** 9))
    )
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1) if (dy, dx) > (0, 0)])
    probes = dense.select("cell", "cy", "cx", F.explode(offsets).alias("o")).select(
        F.col("cell").alias("u"), (F.col("cy") + F.col("o.dy")).alias("cy"), (F.col("cx") + F.col("o.dx")).alias("cx")
    )
    links = probes.join(dense.select("cy", "cx", F.col("cell").alias("v")), ["cy", "cx"]).select("u", "v")
    self_links = dense.select(F.col("cell").alias("u"), F.col("cell").alias("v"))
    labels = graph.connected_components(links.unionByName(self_links))
    clustered = dense.join(labels, dense["cell"] == labels["vertex"]).groupBy("component").agg(
        F.sum("tickets").alias("tickets"),
        F.count(F.lit(1)).alias("cells"),
        (F.sum("_slat") / F.sum("tickets")).alias("centre_lat"),
        (F.sum("_slon") / F.sum("tickets")).alias("centre_lon"),
    )
    # One row per cluster: the rank window runs over the (small) cluster table.
    rank = F.row_number().over(Window.orderBy(F.col("tickets").desc(), F.col("component")))
    return clustered.select(
        rank.alias("cluster"), "centre_lat", "centre_lon", "tickets", "cells"
    )


def daily_counts_by_agency(tickets: DataFrame) -> DataFrame:
    """Distinct tickets per (agency, issue day), every day from the
    agency's first to the last day of the whole feed, quiet days as 0."""
    per = (
        tickets.filter(F.col("agency").isNotNull() & F.col("issue_date").isNotNull())
        .groupBy("agency", F.to_date("issue_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    last = per.agg(F.max("day")).scalar()
    spine = per.groupBy("agency").agg(F.min("day").alias("_first")).select(
        "agency", F.explode(F.sequence("_first", last)).alias("day")
    )
    return spine.join(per, ["agency", "day"], "left").select(
        "agency", "day", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("tickets")
    )


def forecast_daily(history: DataFrame, horizon_days: int = 28, level_weeks: int = 52) -> DataFrame:
    """Forecast each agency's daily tickets for ``horizon_days`` after its last day.

    Forecast = level x weekday factor: the level is the agency's mean daily count
    over the last ``level_weeks`` weeks, the factor the weekday's mean over the
    agency's whole history divided by its overall mean. The band is +/- 1.96
    standard deviations of the model's residuals over the level window (floored
    at 0). Every step is an aggregate per agency (and weekday), so the work is
    spread by agency and the history is read once per aggregate.
    """
    dow = F.dayofweek("day")
    last = history.groupBy("agency").agg(F.max("day").alias("_last"))
    recent = history.join(last, "agency").filter(F.col("day") > F.date_sub("_last", 7 * level_weeks))
    level = recent.groupBy("agency").agg(F.avg("tickets").alias("_level"))
    overall = history.groupBy("agency").agg(F.avg("tickets").alias("_mean"))
    factor = (
        history.groupBy("agency", dow.alias("_dow")).agg(F.avg("tickets").alias("_wd"))
        .join(overall, "agency")
        .select("agency", "_dow", F.try_divide(F.col("_wd"), F.col("_mean")).alias("_factor"))
    )
    model = level.join(factor, "agency")
    residual = (
        recent.withColumn("_dow", dow).join(model, ["agency", "_dow"])
        .groupBy("agency")
        .agg(F.stddev_pop(F.col("tickets") - F.col("_level") * F.coalesce("_factor", F.lit(0.0))).alias("_sd"))
    )
    future = last.select(
        "agency", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias("day")
    ).withColumn("_dow", F.dayofweek("day"))
    point = F.col("_level") * F.coalesce("_factor", F.lit(0.0))
    band = F.lit(1.96) * F.coalesce("_sd", F.lit(0.0))
    return future.join(model, ["agency", "_dow"], "left").join(residual, "agency", "left").select(
        "agency", "day",
        point.alias("forecast_tickets"),
        F.greatest(point - band, F.lit(0.0)).alias("lower"),
        (point + band).alias("upper"),
    )


VACANT = "VACANT"
NO_DIFFERENCE = 1e6  # pseudo-observations where spaces differ by chance only


def vacancy_examples(events: DataFrame, horizon: str = "1 HOUR") -> DataFrame:
    """For each event: its space, day, hour of day, state, and whether the space was vacant
    ``horizon`` later (its latest event at or before then). Events without a full
    horizon of history after them are left out."""
    end = events.agg(F.max("eventtime")).scalar()
    probes = events.select(
        "spaceid", (F.col("eventtime") + F.expr(f"INTERVAL {horizon}")).alias("_ts"), F.lit(1).alias("_kind"),
        F.col("eventtime").alias("_seen"), F.col("occupancystate").alias("current_state"),
        F.lit(None).cast("string").alias("occupancystate"),
    ).filter(F.col("_ts") <= end)
    sources = events.select(
        "spaceid", F.col("eventtime").alias("_ts"), F.lit(0).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("_seen"), F.lit(None).cast("string").alias("current_state"),
        "occupancystate",
    )
    scanned = sequence.carry_forward(
        sources.unionByName(probes), ["spaceid"], ["_ts", "_kind"], ["occupancystate"], source=F.col("_kind") == 0
    )
    return scanned.filter(F.col("_kind") == 1).select(
        "spaceid", F.to_date("_seen").alias("day"), F.hour("_seen").alias("hour_of_day"), "current_state",
        (F.coalesce(F.col("last_occupancystate"), F.lit("")) == VACANT).cast("int").alias("vacant_later"),
    )


def current_states(events: DataFrame) -> DataFrame:
    """Each space's latest event as a state to predict from."""
    return occupancy.latest_state(events).select(
        "spaceid", "last_event", F.hour("last_event").alias("hour_of_day"), F.col("occupancystate").alias("current_state")
    )


def vacancy_chances(examples: DataFrame, states: DataFrame) -> DataFrame:
    """``states`` (space, hour of day, current state) with the chance to be vacant one hour later.

    The chance is the share among the space's own examples of that hour and state, smoothed
    towards the share of all spaces. How strongly follows from the examples: the less spaces
    differ beyond chance, the more observations of its own a space needs. An hour and state
    that no space was seen in takes the share of all examples.
    """
    overall = examples.agg(F.avg("vacant_later")).scalar()
    situation = ["hour_of_day", "current_state"]
    own = examples.groupBy("spaceid", *situation).agg(F.count(F.lit(1)).alias("_n"), F.sum("vacant_later").alias("_vacant"))
    shared = own.groupBy(*situation).agg((F.sum("_vacant") / F.sum("_n")).alias("_prior"))
    # Empirical Bayes: the spread between spaces against the spread that chance alone gives.
    apart = F.sum(F.col("_n") * F.pow(F.col("_vacant") / F.col("_n") - F.col("_prior"), 2))
    by_chance = F.sum(F.col("_prior") * (1 - F.col("_prior")))
    weight = own.join(shared, situation).agg(
        F.when(apart > by_chance, F.least(by_chance / F.count(F.lit(1)) * F.sum("_n") / (apart - by_chance), F.lit(NO_DIFFERENCE)))
        .otherwise(NO_DIFFERENCE)
    ).scalar()
    observations = F.coalesce("_n", F.lit(0))
    prior = F.coalesce("_prior", overall)
    chance = (F.coalesce("_vacant", F.lit(0)) + weight * prior) / (observations + weight)
    return states.join(own, ["spaceid", *situation], "left").join(shared, situation, "left").select(
        *states.columns, observations.alias("observations"), chance.alias("p_vacant_next_hour")
    )
