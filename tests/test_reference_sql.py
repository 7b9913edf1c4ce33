"""Spark jobs against independent DuckDB statements of the same rules, as multisets."""

import os

import duckdb
import pytest

from curbside.jobs import citations, history, ingest, layers, occupancy, quality, star
from curbside.plans import reference_sql

from helpers import duckdb_rows, spark_rows

FEEDS = ["parking_citations", "meter_occupancy", "parking_inventory_policies", "occupancy_export", "citation_records"]

JOBS = {
    "fact_citation": star.fact_citation,
    "fact_occupancy": star.fact_occupancy,
    "dim_agency": star.dim_agency,
    "dim_date": star.dim_date,
    "dim_location": star.dim_location,
    "dim_meter": star.dim_meter,
    "dim_time_of_day": star.dim_time_of_day,
    "dim_vehicle": star.dim_vehicle,
    "dim_violation": star.dim_violation,
    "top_makes": star.top_makes,
    "daily_citations": star.daily_citations,
    "clean_occupancy": occupancy.clean_occupancy,
    "clean_bronze_to_silver": layers.clean_bronze_to_silver,
    "latest_citation_per_ticket": citations.latest_citation_per_ticket,
    "fine_stats": citations.fine_stats,
    "citation_rollup": citations.citation_rollup,
    "dedupe_occupancy_events": occupancy.dedupe_occupancy_events,
    "sensor_gaps": occupancy.sensor_gaps,
    "occupancy_sessions": occupancy.occupancy_sessions,
    "citation_occupancy_asof": occupancy.citation_occupancy_asof,
    "enforcement_rank": citations.enforcement_rank,
    "monthly_fine_revenue": citations.monthly_fine_revenue,
    "violation_trend_yoy": citations.violation_trend_yoy,
    "top_violations_per_agency": citations.top_violations_per_agency,
    "daily_citations_moving_average": citations.daily_citations_moving_average,
    "citation_volume_anomalies": citations.citation_volume_anomalies,
    "make_counts_normalized": citations.make_counts_normalized,
    "landing_latency": citations.landing_latency,
    "route_workload": citations.route_workload,
    "out_of_state_share_monthly": citations.out_of_state_share_monthly,
    "time_limit_overstay": citations.time_limit_overstay,
    "citation_cube": citations.citation_cube,
    "review_time_limit_tickets": citations.review_time_limit_tickets,
    "latest_inventory_per_space": occupancy.latest_inventory_per_space,
    "tickets_per_meter_policy": citations.tickets_per_meter_policy,
    "open_parking": occupancy.open_parking,
    "occupancy_state_shares_daily": occupancy.occupancy_state_shares_daily,
    "meter_turnover_daily": occupancy.meter_turnover_daily,
    "hourly_occupancy_rate": occupancy.hourly_occupancy_rate,
    "profile_load": quality.profile_load,
    "conflicting_ticket_versions": quality.conflicting_ticket_versions,
    "quarantine_bad_citations": quality.quarantine_bad_citations,
    "validate_occupancy_events": quality.validate_occupancy_events,
    "ingest_occupancy_export": ingest.ingest_occupancy_export,
    "citation_crosstab": citations.citation_crosstab,
    "geocode_mismatch": citations.geocode_mismatch,
    "citation_geo_grid": citations.citation_geo_grid,
    "nearest_meter_for_citation": history.nearest_meter_for_citation,
    "inventory_snapshot_diff": history.inventory_snapshot_diff,
    "inventory_policy_history": history.inventory_policy_history,
    "denormalize_citations": citations.denormalize_citations,
    "audit_keys": quality.audit_keys,
    "reconcile_occupancy_sources": occupancy.reconcile_occupancy_sources,
    "utilization_vs_enforcement": occupancy.utilization_vs_enforcement,
    "merge_citation_updates": history.merge_citation_updates,
    "repeat_offender_vehicles": citations.repeat_offender_vehicles,
    "occupancy_heatmap": occupancy.occupancy_heatmap,
    "approx_top_locations": citations.approx_top_locations,
    "resolve_locations": history.resolve_locations,
    "tickets_at_vacant_spaces": occupancy.tickets_at_vacant_spaces,
    "parking_guide": occupancy.parking_guide,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, tables, name):
    path, con = tables
    expected = duckdb_rows(con, reference_sql.BY_JOB[name])
    got = spark_rows(JOBS[name](spark, path))
    assert len(got) == len(expected)
    assert got == expected


def test_nearest_open_parking_matches_reference_sql(spark, tables):
    path, con = tables
    expected = sorted(con.execute(reference_sql.NEAREST_OPEN_PARKING).fetchall())
    got = sorted(map(tuple, occupancy.nearest_open_parking(spark, path).collect()))
    assert [row[:4] for row in got] == [row[:4] for row in expected]
    assert [row[4] for row in got] == pytest.approx([row[4] for row in expected], abs=1e-5)


def test_top_makes_order(spark, sf001):
    rows = star.top_makes(spark, sf001).collect()
    counts = [r.total_citations for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert len(rows) <= 10
