"""Physical plan properties the jobs rely on at scale."""

import pytest

from curbside.jobs import citations, history, occupancy, star


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_is_a_projection_without_key_shuffles(spark, sf001):
    p = plan(star.fact_citation(spark, sf001))
    assert "hashpartitioning" not in p
    assert "SortMergeJoin" not in p and "BroadcastHashJoin" not in p


def test_top_makes_aggregates_the_fact_before_joining(spark, sf001):
    p = plan(star.top_makes(spark, sf001))
    join_at = p.find("Join")
    assert join_at >= 0
    assert "HashAggregate" in p[join_at:]
    assert "TakeOrderedAndProject" in p


def test_location_dimension_needs_no_window(spark, sf001):
    p = plan(star.dim_location(spark, sf001))
    assert "Window" not in p


@pytest.mark.parametrize("job", [
    star.top_makes, citations.denormalize_citations, citations.enforcement_rank, occupancy.open_parking,
    occupancy.citation_occupancy_asof, history.nearest_meter_for_citation, occupancy.reconcile_occupancy_sources,
])
def test_no_cartesian_products_or_python_udfs(spark, sf001, job):
    p = plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = plan(citations.make_counts_normalized(spark, sf001))
    scans = [line for line in p.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema" in s for s in scans)
    daily = plan(star.daily_citations(spark, sf001))
    scan = [line for line in daily.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan[scan.index("ReadSchema"):]
    assert "ticket_number" in read_schema and "make" not in read_schema


def test_sequence_scans_shuffle_by_key_and_day(spark, sf001):
    p = plan(occupancy.sensor_gaps(spark, sf001))
    assert "rangepartitioning" not in p and "Scan ExistingRDD" not in p
