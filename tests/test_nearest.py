"""Nearest points without a distance limit, and the parking guide, against plain versions on made-up rows."""

import datetime as dt
import math
import random

import pytest

from curbside.operators import nearest
from curbside.plans import occupancy

R = 6_371_008.8
SCHEMA = "id string, lat double, lon double"


def _metres(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


def _search(spark, places, points, count):
    names = "place string, lat double, lon double"
    found = nearest.nearest_points(spark, spark.createDataFrame(places, names), spark.createDataFrame(points, SCHEMA), "place", "id", count)
    return {(row.place, row["rank"]): (row.id, row.distance_m) for row in found.collect()}


def _assert_same(found, places, points, count):
    assert len(found) == len(places) * min(count, len(points))
    for place in places:
        best = sorted((0.0 if _metres(place, point) < 0.001 else _metres(place, point), point[0]) for point in points)[:count]
        for rank, (distance, name) in enumerate(best, 1):
            got, metres = found[place[0], rank]
            assert got == name and metres == pytest.approx(distance, abs=1e-4)


def test_nearest_points_anywhere_on_the_globe(spark):
    rng = random.Random(5)
    town = [(f"t{n:03}", 34 + rng.random() / 20, -118 - rng.random() / 20) for n in range(150)]
    far = [("east", 10.0, 179.9), ("west", 10.0, -179.9), ("north", 89.9, 20.0), ("south", -90.0, 0.0), ("edge", -45.0, -22.5)]
    shared = [(f"s{n}", 34.01, -118.01) for n in range(6)]  # a car park: its spaces share a position
    points = town + far + shared
    rng.shuffle(points)
    places = [(f"p{n:03}", 34 + rng.random() / 15, -118 - rng.random() / 15) for n in range(60)] + [
        ("at the car park", 34.01, -118.01), ("date line", 10.1, -179.99), ("pole", 90.0, -160.0), ("ocean", -30.0, -120.0),
        ("antipode", -34.0, 62.0), ("corner", -90.0, -180.0), ("other corner", 90.0, 180.0),
    ]
    found = _search(spark, places, points, 3)
    _assert_same(found, places, points, 3)
    assert [found["at the car park", rank][0] for rank in (1, 2, 3)] == ["s0", "s1", "s2"]


def test_nearest_points_with_few_or_none(spark):
    places = [("a", 1.0, 1.0), ("b", -50.0, 170.0)]
    two = [("x", 1.0, 2.0), ("y", 60.0, -170.0)]
    _assert_same(_search(spark, places, two, 3), places, two, 3)
    assert _search(spark, places, [], 3) == {}
    assert _search(spark, [], two, 3) == {}


def test_places_meet_few_points_however_dense_these_are(spark, monkeypatch):
    rng = random.Random(7)
    points = [(f"d{n:04}", 34 + rng.random() / 1500, -118 - rng.random() / 1500) for n in range(1500)]  # within some 70 metres
    places = [(f"p{n:02}", 34 + rng.random() / 1500, -118 - rng.random() / 1500) for n in range(40)]
    folder = nearest.config.new_run_dir(spark, "dense")
    monkeypatch.setattr(nearest.config, "new_run_dir", lambda *_: folder)
    _assert_same(_search(spark, places, points, 3), places, points, 3)
    most = spark.read.parquet(f"{folder}/near").selectExpr("max(size(_near))").first()[0]
    assert most <= nearest.FEW


def test_parking_guide_counts_tickets_of_sensed_hours_only(spark):
    ten = dt.datetime(2026, 6, 1, 10)
    hours = [("A1", ten, 1800.0, 3600.0), ("A2", ten, 0.0, 1800.0), ("A1", ten + dt.timedelta(days=1), 900.0, 900.0),
             ("B1", ten, 0.0, 3600.0), ("C1", ten, 60.0, 60.0), ("D1", ten, 60.0, 60.0)]
    hourly = spark.createDataFrame(hours, "spaceid string, hour_start timestamp_ntz, occupied_seconds double, known_seconds double")
    spaces = [("A1", " 1 main  st"), ("A2", "1 MAIN ST"), ("B1", "2 MAIN ST"), ("C1", " "), (None, "3 MAIN ST")]
    inventory = spark.createDataFrame(spaces, "spaceid string, blockface string")
    day = dt.datetime(2026, 6, 1)
    written = [("A1", day, "1059")] * 500 + [("A1", day, "1100"), ("A1", None, "1010"), ("A1", day, "2460"), (None, day, "1010"), ("B1", day, "1000")]
    tickets = spark.createDataFrame(written, "meter_id string, issue_date timestamp_ntz, issue_time string")
    rows = {(r.address, r.hour): tuple(r)[2:] for r in occupancy.parking_guide(hourly, tickets, inventory).collect()}
    assert rows == {
        ("1 MAIN ST", 10): (2, 3600 / 6300, 0.75, 500, 500 / 0.75),
        ("2 MAIN ST", 10): (1, 1.0, 0.0, 1, None),
    }
