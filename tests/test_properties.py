"""Properties of the star schema on generated citation and occupancy rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbside import schemas
from curbside.operators import clean
from curbside.plans import marts, staging

from helpers import spark_rows

# Feed-like text values, dirty ones included.
times = st.sampled_from([None, "", "    ", "5", "845", "1330", "2359", "2460", "9:30", "12:30", "abc"])
dates = st.sampled_from([None, "N/A", "00/00/0000", "2021-01-01T00:00:00.000", "2026-03-08T02:30:00.000",
                         "2019-12-31", "2024-02-29T10:00:00.000"])
codes = st.sampled_from([None, "", "  ", " V1 ", "V1", "V2\t", "v1"])
descs = st.sampled_from([None, "", "DESC", "desc ", "DESC "])
states = st.sampled_from([None, "CA", "NV", "ca "])
expiry = st.sampled_from([None, "0", "202605", "202600", "2026-05-01", "20265"])
coords = st.sampled_from([None, "0", "34.1", "34.10000001", "-118.2", "99999", "x"])
fines = st.sampled_from([None, "N/A", "63", "63.5", "63.005", "123456789"])

citation_row = st.fixed_dictionaries({
    "ticket_number": st.sampled_from([None, "1", "2", "3"]), "issue_date": dates, "issue_time": times,
    "violation_code": codes, "violation_description": descs, "rp_state_plate": states,
    "plate_expiry_date": expiry, "make": st.sampled_from([None, "TOYT", "TOYT "]), "loc_lat": coords,
    "loc_long": coords, "location": st.sampled_from([None, "1 A ST", "2 B ST"]), "fine_amount": fines,
    "agency": st.sampled_from([None, "51", " 52", "N/A"]), "agency_desc": st.sampled_from([None, "X", "Y"]),
})
event_row = st.tuples(st.sampled_from([None, "S1", "S2", "S1-const"]),
                      st.sampled_from([None, "N/A", "2026-03-08T02:30:00.000", "2026-06-01T10:00:00.500"]),
                      st.sampled_from(["OCCUPIED", "VACANT", "UNKNOWN"]))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _citations(spark, rows):
    data = [tuple(r.get(c) for c in schemas.CITATION_COLUMNS) + ("r1",) for r in rows]
    return clean.clean_citations(spark.createDataFrame(data, schemas.BRONZE_CITATIONS))


def _occupancy(spark, rows):
    return clean.clean_occupancy(spark.createDataFrame([r + ("r1",) for r in rows], schemas.BRONZE_OCCUPANCY))


def _inventory(spark):
    return staging.stage_inventory(spark.createDataFrame([
        ("S1", "1 A ST", "Single-Space", "TOD", "$1", "1HR", '{"latitude": "34.1", "longitude": "-118.2"}', "r1"),
        ("S2", None, "Multi-Space", "FLAT", "$2", "2HR", '{"latitude": 0, "longitude": 0}', "r1"),
    ], schemas.BRONZE_INVENTORY))


@SETTINGS
@given(st.lists(citation_row, min_size=1, max_size=25), st.lists(event_row, max_size=10))
def test_star_schema_invariants(spark, cit_rows, occ_rows):
    cit, occ, inv = _citations(spark, cit_rows), _occupancy(spark, occ_rows), _inventory(spark)
    gold = marts.build_marts(cit, occ, inv)
    fact = gold["fact_citation"]
    assert fact.count() == len(cit_rows)
    for dim, key in [("dim_vehicle", "vehicle_key"), ("dim_violation", "violation_key"),
                     ("dim_location", "location_key"), ("dim_time_of_day", "time_of_day_key"),
                     ("dim_date", "date_key")]:
        d = gold[dim]
        assert d.count() == d.select(key).distinct().count(), dim
    assert fact.join(gold["dim_violation"], "violation_key", "left_anti").count() == 0
    for key, dim in [("date_key", "dim_date"), ("time_of_day_key", "dim_time_of_day")]:
        missing = fact.filter(F.col(key).isNotNull()).join(gold[dim], key, "left_anti").count()
        assert missing == 0, key
    occ_fact = gold["fact_occupancy"]
    for key, dim in [("date_key", "dim_date"), ("time_of_day_key", "dim_time_of_day")]:
        assert occ_fact.join(gold[dim], key, "left_anti").count() == 0, key


@SETTINGS
@given(st.lists(citation_row, min_size=1, max_size=25), st.lists(event_row, max_size=10))
def test_results_do_not_depend_on_partitions_or_time_zone(spark, cit_rows, occ_rows):
    def build():
        gold = marts.build_marts(_citations(spark, cit_rows), _occupancy(spark, occ_rows), _inventory(spark))
        return {k: spark_rows(v) for k, v in gold.items()}

    before_zone = spark.conf.get("spark.sql.session.timeZone")
    before_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        first = build()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        second = build()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before_zone)
        spark.conf.set("spark.sql.shuffle.partitions", before_parts)
    assert first == second
