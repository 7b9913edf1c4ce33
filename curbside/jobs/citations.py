"""Citation analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside import schemas
from curbside.jobs import inputs
from curbside.operators import history, latest
from curbside.plans import citations, marts, reports


def latest_citation_per_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticket's row from its newest landing run, typed."""
    return inputs.latest_citations(spark, data_dir)


def fine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    c = inputs.silver_citations(spark, data_dir)
    return reports.fine_stats(marts.fact_citation(c), marts.dim_violation(c))


def citation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.citation_rollup(marts.fact_citation(inputs.silver_citations(spark, data_dir)))


def citation_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.citation_crosstab(marts.fact_citation(inputs.silver_citations(spark, data_dir)))


def citation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.citation_cube(inputs.distinct_tickets(spark, data_dir))


def enforcement_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.enforcement_rank(
        marts.fact_citation(inputs.silver_citations(spark, data_dir)),
        marts.dim_meter(inputs.staged_inventory(spark, data_dir)),
    )


def denormalize_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The citation fact widened with every dimension's attributes (one row per fact row)."""
    cit = inputs.silver_citations(spark, data_dir)
    inv = inputs.staged_inventory(spark, data_dir)
    return reports.widen_citations(cit, marts.dim_agency(cit), marts.dim_meter(inv), marts.dim_location(cit, inv))


def tickets_per_meter_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tickets_per_meter_policy(
        marts.fact_citation(inputs.silver_citations(spark, data_dir)), inputs.latest_inventory(spark, data_dir)
    )


def monthly_fine_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.monthly_fine_revenue(inputs.distinct_tickets(spark, data_dir))


def violation_trend_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.violation_trend_yoy(inputs.distinct_tickets(spark, data_dir))


def top_violations_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.top_violations_per_agency(inputs.distinct_tickets(spark, data_dir))


def daily_citations_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.daily_moving_average(inputs.distinct_tickets(spark, data_dir))


def citation_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.volume_anomalies(inputs.distinct_tickets(spark, data_dir))


def make_counts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.make_counts_normalized(inputs.distinct_tickets(spark, data_dir))


def geocode_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.geocode_mismatch(inputs.distinct_tickets(spark, data_dir))


def landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.landing_latency(inputs.silver_citations(spark, data_dir))


def route_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.route_workload(inputs.distinct_tickets(spark, data_dir))


def out_of_state_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.out_of_state_share_monthly(inputs.distinct_tickets(spark, data_dir))


def citation_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.geo_grid(latest.latest_tickets(inputs.bronze(spark, data_dir, schemas.CITATIONS)))


def time_limit_overstay(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.time_limit_overstay(inputs.distinct_tickets(spark, data_dir))


def review_time_limit_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chalked tickets at meters that were written before or after the time limit then in force."""
    policies = history.policy_history(inputs.bronze(spark, data_dir, schemas.INVENTORY))
    return citations.review_time_limit_tickets(inputs.distinct_tickets(spark, data_dir), policies)


def approx_distinct_vehicles_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.approx_distinct_vehicles_monthly(marts.fact_citation(inputs.silver_citations(spark, data_dir)))


def approx_fine_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.approx_fine_quantiles(inputs.distinct_tickets(spark, data_dir))


def approx_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return citations.top_locations(inputs.distinct_tickets(spark, data_dir))


def repeat_offender_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle profiles ticketed at least twice (distinct tickets), most ticketed first."""
    return citations.repeat_offender_vehicles(inputs.distinct_tickets(spark, data_dir))
