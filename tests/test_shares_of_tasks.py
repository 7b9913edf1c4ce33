"""No task gets a whole file to sort, or all rows that find nothing, and large sides of joins are not broadcast."""

import pytest
from pyspark.sql import functions as F

from curbside import schemas
from curbside.jobs import ingest
from curbside.operators import latest, merge
from curbside.plans import reports
from curbside.streaming import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plain_joins(spark):
    """Shuffled joins, and partitions as they are dealt out."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_landed_tickets_are_sorted_after_they_are_dealt_out(spark):
    landed = spark.createDataFrame([], schemas.BRONZE_SCHEMAS[schemas.CITATIONS])
    above, below = _plan(latest.latest_tickets(landed)).split("Exchange", 1)
    assert "Sort" in above and "Sort" not in below


def test_records_are_sorted_after_they_are_dealt_out(spark):
    records = spark.createDataFrame([], schemas.record_schema(schemas.CITATIONS))
    above, below = _plan(merge.newest_records(records)).split("Exchange", 1)
    assert "Sort" in above and "Sort" not in below


def test_seen_events_are_not_broadcast(spark):
    events = spark.sql("SELECT s AS spaceid, TIMESTAMP_NTZ'2026-06-01 00:00:00' AS eventtime FROM VALUES ('a'), ('b') AS t(s)")
    fresh = jobs._unseen(events, events.filter("spaceid = 'a'"))
    assert "Broadcast" not in _plan(fresh)
    assert [row.spaceid for row in fresh.collect()] == ["b"]


def test_saved_feed_is_read_by_all_cores(spark, tmp_path):
    names = schemas.record_schema(schemas.CITATIONS)
    rows = spark.range(200).select(*[
        (F.format_string("%04d", "id") if field.name == "row_id" else F.when(F.col("id") % 2 == 0, "2022-01-01T00:00:00").otherwise("2019-01-01T00:00:00") if field.name == "issue_date"
         else F.lit(None).cast(field.dataType)).alias(field.name)
        for field in names
    ])
    path = str(tmp_path / "saved.parquet")
    rows.coalesce(1).write.parquet(path)
    read = ingest.read_pages(spark, schemas.CITATIONS, {"fetcher": "parquet", "path": path}, page_size=10)
    assert read.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism > 2
    assert sorted(row.row_id for row in read.select("row_id").collect()) == [f"{n:04}" for n in range(0, 200, 2)]


def test_tickets_without_a_meter_or_place_are_spread(spark, plain_joins):
    numbers = {name: F.lit(None).cast("string") for name in schemas.CITATION_COLUMNS}
    tickets = spark.range(4000).select(*[column.alias(name) for name, column in (numbers | {
        "ticket_number": F.col("id").cast("string"), "issue_date": F.lit("2026-06-01").cast("timestamp_ntz"),
        "agency": F.lit(1), "fine_amount": F.lit(63).cast("decimal(10,2)"),
        "loc_lat": F.lit(None).cast("double"), "loc_long": F.lit(None).cast("double"),
    }).items()])
    agencies = spark.createDataFrame([(1, "one")], "agency_key int, description string")
    meters = spark.createDataFrame(
        [("m", "a", "b", "c", "d", "e")], "meter_key string, meter_type string, rate_type string, rate_range string, time_limit string, location_key string"
    )
    places = spark.createDataFrame([("p", "1 A ST", 1.0, 2.0)], "location_key string, address_number_street string, latitude double, longitude double")
    wide = reports.widen_citations(tickets, agencies, meters, places)
    shares = [row["count"] for row in wide.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 4000 and max(shares) < 1000
    assert wide.filter("meter_key IS NULL AND location_key = 'UNKNOWN_LOCATION' AND address IS NULL").count() == 4000
