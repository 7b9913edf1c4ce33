"""Hand-built rows for the typing and key rules, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest

from curbside import schemas
from curbside.functions import keys, parse, text
from curbside.operators import clean
from curbside.plans import marts, staging


def citations(spark, rows):
    """Bronze citation rows from dicts; missing columns are NULL, run id defaults to one run."""
    full = [tuple(r.get(c) for c in schemas.CITATION_COLUMNS) + (r.get("run_id", "20260608_060000"),) for r in rows]
    return spark.createDataFrame(full, schemas.BRONZE_CITATIONS)


def test_issue_time_padding_and_keys(spark):
    times = ["5", "845", "2359", "9:30", "12:30", "", "2460", "    ", None]
    df = clean.clean_citations(citations(spark, [{"issue_time": t} for t in times]))
    got = [(r.issue_time, r.k) for r in df.select("issue_time", keys.clock_key("issue_time").alias("k")).collect()]
    assert got == [
        ("0005", "00:05:00"), ("0845", "08:45:00"), ("2359", "23:59:00"), ("9:30", "09:30:00"),
        ("12:3", "01:23:00"), ("0000", "00:00:00"), ("2460", None), ("    ", None), (None, None),
    ]


def test_issue_date_and_numbers(spark):
    rows = [
        {"issue_date": "2026-06-04T00:00:00.000", "fine_amount": "68", "agency": " 54 ", "loc_lat": "34.05"},
        {"issue_date": "N/A", "fine_amount": "68.005", "agency": "N/A", "loc_lat": "0"},
        {"issue_date": "00/00/0000", "fine_amount": "123456789", "agency": "54.0", "loc_lat": "99999"},
        {"issue_date": "2026-03-08 02:30", "fine_amount": "63.5", "agency": None, "loc_lat": "x"},
    ]
    got = clean.clean_citations(citations(spark, rows)).select("issue_date", "fine_amount", "agency", "loc_lat").collect()
    assert [tuple(r) for r in got] == [
        (dt.datetime(2026, 6, 4), Decimal("68.00"), 54, 34.05),
        (None, Decimal("68.01"), None, 0.0),
        (None, None, None, 99999.0),
        (dt.datetime(2026, 3, 8, 2, 30), Decimal("63.50"), None, None),
    ]


def test_event_time_has_no_zone_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    df = spark.createDataFrame([("S1", "2026-03-08T02:30:00.000", "VACANT", "r")], schemas.BRONZE_OCCUPANCY)
    fact = marts.fact_occupancy(clean.clean_occupancy(df)).collect()[0]
    assert fact.time_of_day_key == "02:30:00"
    assert fact.date_key == dt.date(2026, 3, 8)


def test_expiry_dates(spark):
    df = spark.createDataFrame([("202605",), ("202600",), ("0",), ("2026-05-03",), (None,)], "e string")
    got = [r[0] for r in df.select(parse.expiry_date("e")).collect()]
    assert got == [dt.date(2026, 5, 1), None, None, dt.date(2026, 5, 3), None]


def test_violation_cleaning_and_unknowns(spark):
    rows = [
        {"violation_code": " V1 ", "violation_description": "DESC"},
        {"violation_code": "V1", "violation_description": "DESC"},
        {"violation_code": "  ", "violation_description": None},
        {"violation_code": "\tV2", "violation_description": "X\u00a0"},
    ]
    dim = marts.dim_violation(clean.clean_citations(citations(spark, rows)))
    got = sorted((r.code, r.description) for r in dim.collect())
    # Tabs and no-break spaces are not trimmed.
    assert got == [("\tV2", "X\u00a0"), ("UNKNOWN CODE", "UNKNOWN DESCRIPTION"), ("V1", "DESC")]
    fact = marts.fact_citation(clean.clean_citations(citations(spark, rows)))
    assert fact.join(dim, "violation_key", "left_anti").count() == 0


def test_key_parts_are_distinguished(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "")], "x string, y string")
    hashes = [r[0] for r in df.select(keys.surrogate_key("x", "y")).collect()]
    assert len(set(hashes)) == 3
    assert all(len(h) == 32 and h == h.lower() for h in hashes)


def test_location_priority_and_unknowns(spark):
    cit = clean.clean_citations(citations(spark, [
        {"loc_lat": "34.1", "loc_long": "-118.2", "location": "1 CITATION ST"},
        {"loc_lat": "34.3", "loc_long": "-118.4", "location": "2 CITATION ST"},
        {"loc_lat": "0", "loc_long": "-118.4", "location": "ZERO"},
        {"loc_lat": None, "loc_long": "-118.4", "location": "NULL"},
    ]))
    inv = staging.stage_inventory(spark.createDataFrame([
        ("M1", "9 METER AVE", None, None, None, None, '{"latitude": "34.1", "longitude": "-118.2"}', "r"),
        ("M2", None, None, None, None, None, '{"latitude": 34.3, "longitude": "-118.4"}', "r"),
        ("M3", "X", None, None, None, None, '{"latitude": "34.5"', "r"),
    ], schemas.BRONZE_INVENTORY))
    dim = {(r.latitude, r.longitude): r.address_number_street for r in marts.dim_location(cit, inv).collect()}
    assert dim == {(34.1, -118.2): "9 METER AVE", (34.3, -118.4): "UNKNOWN ADDRESS"}
    fact = marts.fact_citation(cit).select("location_key").collect()
    assert [r[0] for r in fact][2:] == ["UNKNOWN_LOCATION", "UNKNOWN_LOCATION"]


def test_inventory_points(spark):
    inv = spark.createDataFrame([
        ("A", '{"latitude": "34.05", "longitude": "-118.25"}'),
        ("B", '{"latitude": 0, "longitude": 0}'),
        ("C", '{"longitude": "-118.25"}'),
        ("D", '{"latitude": true, "longitude": "x"}'),
        ("E", "not json"),
        ("F", None),
        ("G", "[1, 2]"),
    ], "spaceid string, latlng string")
    got = [(r.spaceid, r.lat, r.lon) for r in inv.select(
        "spaceid", parse.json_number("latlng", "latitude").alias("lat"),
        parse.json_number("latlng", "longitude").alias("lon")).collect()]
    assert got == [("A", 34.05, -118.25), ("B", 0.0, 0.0), ("C", None, -118.25), ("D", None, None),
                   ("E", None, None), ("F", None, None), ("G", None, None)]


def test_vehicle_dimension_keeps_raw_text(spark):
    cit = clean.clean_citations(citations(spark, [
        {"rp_state_plate": "CA", "plate_expiry_date": "202601", "make": "TOYT"},
        {"rp_state_plate": "CA", "plate_expiry_date": "202601", "make": "TOYT "},
        {"rp_state_plate": None, "plate_expiry_date": "202601", "make": "HOND"},
    ]))
    dim = marts.dim_vehicle(cit)
    assert sorted(r.make for r in dim.collect()) == ["TOYT", "TOYT "]
    fact = marts.fact_citation(cit)
    assert fact.count() == 3
    assert fact.join(dim, "vehicle_key", "left_anti").count() == 1


def test_agency_with_two_labels(spark):
    cit = clean.clean_citations(citations(spark, [
        {"agency": "54", "agency_desc": "54 - WEST"}, {"agency": "54", "agency_desc": "54 - WEST DIV"},
        {"agency": "N/A", "agency_desc": "X"},
    ]))
    rows = marts.dim_agency(cit).collect()
    assert sorted((r.agency_key, r.description) for r in rows) == [(54, "54 - WEST"), (54, "54 - WEST DIV")]


def test_export_time_and_header_rows(spark):
    df = spark.createDataFrame([
        ("QX12", "2025 Feb 03 01:10:05 PM", "OCCUPIED", "r1"),
        ("QX30", "2025 Feb 04 12:30:07 AM", "VACANT", "r1"),
        ("SpaceID", "EventTime_UTC", "OccupancyState", "r1"),
        ("X", "", "VACANT", "r1"),
        ("Y", "2026 Mar 08 02:30:00 AM", "VACANT", "r1"),
    ], schemas.BRONZE_EXPORT)
    got = [tuple(r) for r in clean.conform_occupancy_export(df).collect()]
    assert got == [
        ("QX12", "2025-02-03T13:10:05.000", "OCCUPIED", "r1"),
        ("QX30", "2025-02-04T00:30:07.000", "VACANT", "r1"),
        ("X", None, "VACANT", "r1"),
        ("Y", "2026-03-08T02:30:00.000", "VACANT", "r1"),
    ]


@pytest.mark.parametrize("raw,expected", [
    ("  toyt ", "TOYT"), ("Toyota", "TOYOTA"), ("\t", None), (None, None),
])
def test_make_normalization(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "m string")
    assert df.select(text.normalize_upper("m")).collect()[0][0] == expected


def test_address_normalization(spark):
    df = spark.createDataFrame([("  100  main  st ",), ("",), (None,)], "a string")
    assert [r[0] for r in df.select(text.normalize_address("a")).collect()] == ["100 MAIN ST", None, None]


def test_empty_feed_gives_empty_tables_with_schema(spark):
    empty = citations(spark, [])
    fact = marts.fact_citation(clean.clean_citations(empty))
    assert fact.count() == 0
    assert fact.columns == ["ticket_number", "fine_amount", "date_key", "agency_key", "meter_key",
                            "time_of_day_key", "violation_key", "location_key", "vehicle_key"]
    assert dict(fact.dtypes)["fine_amount"] == "decimal(10,2)"
