"""Zone-less times on the days when clocks change in the session's time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbside.plans import occupancy


@pytest.mark.parametrize("day", ["2026-03-08", "2026-11-01"])
def test_hours_are_the_same_in_every_time_zone(spark, day):
    start = dt.datetime.fromisoformat(day)
    events = [("A", start + dt.timedelta(minutes=25 * n), "OCCUPIED" if n % 2 else "VACANT") for n in range(20)]
    data = spark.createDataFrame(events, "spaceid string, eventtime timestamp_ntz, occupancystate string").withColumn("run_id", F.lit("r"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(sorted(map(tuple, occupancy.hourly_occupancy_rate(data).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]
    assert [row[1] for row in found[0]] == [start + dt.timedelta(hours=h) for h in range(8)]
    assert all(row[3] == 3600 for row in found[0][:-1])
