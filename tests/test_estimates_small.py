"""Estimates and models on small rows built here, odd values included."""

import datetime as dt
import math

from pyspark.sql import functions as F

from curbside import schemas
from curbside.operators import clean
from curbside.plans import citations, marts, models, reports


def _tickets(spark, rows):
    """Typed citation rows from dicts; one run; unlisted columns are NULL."""
    data = [tuple(r.get(c) for c in schemas.CITATION_COLUMNS) + ("r1",) for r in rows]
    return clean.clean_citations(spark.createDataFrame(data, schemas.BRONZE_CITATIONS))


def test_preview_rows_come_from_distinct_input_rows(spark):
    rows = [{"ticket_number": str(i), "fine_amount": "63", "geocodelocation": None} for i in range(25)]
    rows.append({"ticket_number": None, "fine_amount": "N/A"})
    df = _tickets(spark, rows)
    got = reports.preview(df, ["ticket_number", "fine_amount", "geocodelocation"]).collect()
    source = {tuple(r) for r in df.select("ticket_number", "fine_amount", "geocodelocation").collect()}
    assert len(got) == 10 and len({tuple(r) for r in got}) == 10 and {tuple(r) for r in got} <= source


def test_distinct_vehicles_and_quantiles_on_odd_rows(spark):
    rows = []
    for i in range(400):
        rows.append({
            "ticket_number": f"T{i}", "issue_date": ["2026-01-05T00:00:00.000", "2026-02-07", "N/A"][i % 3],
            "rp_state_plate": [None, "CA", "NV"][i % 3], "plate_expiry_date": str(202600 + 1 + i % 12),
            "make": f"M{i % 37}", "violation_code": [" V1 ", "V1", "", None][i % 4],
            "fine_amount": [None, "68", str(10 + i), "N/A"][i % 4],
        })
    df = _tickets(spark, rows)
    fact = marts.fact_citation(df)
    approx = {r.month: r.approx_vehicles for r in citations.approx_distinct_vehicles_monthly(fact).collect()}
    exact = {r.m: r.n for r in fact.filter(F.col("date_key").isNotNull()).groupBy(
        F.trunc("date_key", "month").alias("m")).agg(F.count_distinct("vehicle_key").alias("n")).collect()}
    assert set(approx) == set(exact) == {dt.date(2026, 1, 1), dt.date(2026, 2, 1)}
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    q = {r.violation_code: r for r in citations.approx_fine_quantiles(df).collect()}
    assert set(q) == {"V1", "UNKNOWN CODE"}
    for code, r in q.items():
        fines = sorted(x.fine_amount for x in df.filter(F.col("fine_amount").isNotNull()).select(
            F.coalesce(F.nullif(F.trim("violation_code"), F.lit("")), F.lit("UNKNOWN CODE")).alias("c"),
            "fine_amount").collect() if x.c == code)
        assert r.fined == len(fines)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(fines) if x == v]
            assert any(abs(k - p * len(fines)) <= 0.01 * len(fines) + 1 for k in ranks)


def test_top_locations_normalizes_and_skips_blanks(spark):
    places = ["1 main st"] * 5 + ["1  MAIN ST "] * 3 + [" 2 OAK AVE"] * 4 + ["", "   ", None] + ["3 ELM"] * 2
    df = _tickets(spark, [{"ticket_number": str(i), "location": a} for i, a in enumerate(places)])
    got = [(r.address, r.approx_tickets) for r in citations.top_locations(df).collect()]
    assert got == [("1 MAIN ST", 8), ("2 OAK AVE", 4), ("3 ELM", 2)]


def test_hotspots_find_two_separate_blobs(spark):
    rows = []
    for i in range(300):
        lat, lon = (34.0501, -118.2501) if i % 2 else (34.2001, -118.4001)
        rows.append({"ticket_number": str(i), "loc_lat": str(lat + (i % 3) * 0.0001),
                     "loc_long": str(lon - (i % 5) * 0.0001)})
    rows += [{"ticket_number": f"x{i}", "loc_lat": "0", "loc_long": "-118.3"} for i in range(50)]  # no point
    rows += [{"ticket_number": f"s{i}", "loc_lat": str(33.5 + i * 0.01), "loc_long": "-117.5"} for i in range(20)]
    got = models.hotspot_clusters(_tickets(spark, rows)).collect()
    assert len(got) == 2
    centres = sorted((round(r.centre_lat, 2), round(r.centre_lon, 2)) for r in got)
    assert centres == [(34.05, -118.25), (34.2, -118.4)]
    assert sum(r.tickets for r in got) == 300


def test_forecast_recovers_a_weekly_pattern(spark):
    start = dt.date(2025, 1, 6)  # a Monday
    days = [start + dt.timedelta(days=i) for i in range(7 * 60)]
    pattern = [10, 12, 14, 16, 18, 4, 2]  # Monday..Sunday
    rows = [(51, d, pattern[d.weekday()]) for d in days] + [(52, d, 3) for d in days[::2]]
    history = spark.createDataFrame(rows, "agency int, day date, tickets bigint")
    filled = history.unionByName(spark.createDataFrame(
        [(52, d, 0) for d in days[1::2]], "agency int, day date, tickets bigint"))
    got = models.forecast_daily(filled, horizon_days=14).collect()
    assert len(got) == 28
    for r in got:
        if r.agency == 51:
            assert math.isclose(r.forecast_tickets, pattern[r.day.weekday()], rel_tol=1e-9)
            assert r.lower <= r.forecast_tickets <= r.upper
        else:
            assert 0 <= r.forecast_tickets <= 3


def test_vacancy_model_learns_a_regular_space(spark):
    base = dt.datetime(2026, 6, 1)
    rows = []
    for day in range(20):
        for hour in range(24):
            t = base + dt.timedelta(days=day, hours=hour)
            # Made-up sensor: occupied from 08:00 to 17:59 every day, vacant otherwise.
            rows.append(("S1", t, "OCCUPIED" if 8 <= hour < 18 else "VACANT"))
    rows.append(("S2", base, None))
    events = spark.createDataFrame(rows, "spaceid string, eventtime timestamp_ntz, occupancystate string")
    examples = models.vacancy_examples(events)
    model = {(r.spaceid, r.hour_of_day, r.current_state): r.p_vacant_next_hour
             for r in models.vacancy_chances(examples, examples.select("spaceid", "hour_of_day", "current_state").distinct()).collect()}
    assert model[("S1", 17, "OCCUPIED")] > 0.7
    assert model[("S1", 10, "OCCUPIED")] < 0.3
    assert model[("S1", 20, "VACANT")] > 0.7


def test_vacancy_chances_tell_unlike_spaces_apart(spark):
    # Made-up examples: at the same hour and state, one space is mostly vacant later and the other rarely.
    rows = [(space, day, 9, "OCCUPIED", int(day % 10 < often)) for space, often in (("S1", 9), ("S2", 1)) for day in range(40)]
    examples = spark.createDataFrame(rows, "spaceid string, day int, hour_of_day int, current_state string, vacant_later int")
    states = spark.createDataFrame([("S1", 9, "OCCUPIED"), ("S2", 9, "OCCUPIED"), ("NEW", 9, "OCCUPIED"), ("NEW", 3, None)],
                                   "spaceid string, hour_of_day int, current_state string")
    got = {(r.spaceid, r.hour_of_day): r.p_vacant_next_hour for r in models.vacancy_chances(examples, states).collect()}
    assert got["S1", 9] > 0.8 and got["S2", 9] < 0.2
    assert got["NEW", 9] == got["NEW", 3] == 0.5
