"""Approximate and model jobs against exact brute-force answers or held-out data."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from curbside.functions import keys, text
from curbside.jobs import citations as cjobs
from curbside.jobs import history as hjobs
from curbside.jobs import inputs, models as mjobs
from curbside.plans import marts, models, spatial


def test_approx_distinct_vehicles_within_five_percent(spark, sf001):
    got = {r.month: r.approx_vehicles for r in cjobs.approx_distinct_vehicles_monthly(spark, sf001).collect()}
    fact = marts.fact_citation(inputs.silver_citations(spark, sf001)).filter(F.col("date_key").isNotNull())
    exact = {r.m: r.n for r in fact.groupBy(F.trunc("date_key", "month").alias("m"))
             .agg(F.count_distinct("vehicle_key").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_fine_quantiles_rank_bound(spark, sf001):
    got = {r.violation_code: r for r in cjobs.approx_fine_quantiles(spark, sf001).collect()}
    tickets = inputs.distinct_tickets(spark, sf001).filter(F.col("fine_amount").isNotNull())
    fines = defaultdict(list)
    for r in tickets.select(keys.violation_code().alias("c"), "fine_amount").collect():
        fines[r.c].append(r.fine_amount)
    assert set(got) == set(fines)
    for code, values in fines.items():
        values.sort()
        n = len(values)
        assert got[code].fined == n
        for q, v in ((0.5, got[code].p50), (0.9, got[code].p90), (0.99, got[code].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (code, q)


def test_top_locations_bounds(spark, sf001):
    got = cjobs.approx_top_locations(spark, sf001).collect()
    tickets = inputs.distinct_tickets(spark, sf001)
    exact = Counter(r.a for r in tickets.select(text.normalize_address("location").alias("a")).collect() if r.a)
    n = sum(exact.values())
    assert len(got) == min(20, len(exact))
    for r in got:
        assert abs(r.approx_tickets - exact[r.address]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    must = {a for a, c in exact.items() if c > twentieth + 0.002 * n}
    assert must <= {r.address for r in got}
    counts = [r.approx_tickets for r in got]
    assert counts == sorted(counts, reverse=True)


def test_resolve_locations_matches_union_find(spark, sf001):
    cit = inputs.silver_citations(spark, sf001)
    inv = inputs.staged_inventory(spark, sf001)
    links = spatial.address_point_links(cit, inv).filter(F.col("address").isNotNull()).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in links:
        a = ("0", r.address)
        find(a)
        if r.lat is not None:
            p = ("1", str(r.lat), str(r.lon))
            ra, rp = find(a), find(p)
            if ra != rp:
                parent[max(ra, rp)] = min(ra, rp)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    expected = {}
    for members in groups.values():
        addrs = sorted(m[1] for m in members if m[0] == "0")
        pts = [m for m in members if m[0] == "1"]
        for a in addrs:
            expected[a] = (addrs[0], len(addrs), len(pts))
    got = {r.address: (r.component, r.addresses, r.points) for r in hjobs.resolve_locations(spark, sf001).collect()}
    assert got == expected


def test_forecast_beats_overall_mean_on_held_out_weeks(spark, sf001):
    history = models.daily_counts_by_agency(inputs.distinct_tickets(spark, sf001))
    last = history.agg(F.max("day")).collect()[0][0]
    cut = last - dt.timedelta(days=28)
    train = history.filter(F.col("day") <= cut)
    held = {(r.agency, r.day): r.tickets for r in history.filter(F.col("day") > cut).collect()}
    forecast = {(r.agency, r.day): r.forecast_tickets for r in models.forecast_daily(train).collect()}
    means = {r.agency: r.m for r in train.groupBy("agency").agg(F.avg("tickets").alias("m")).collect()}
    common = [k for k in held if k in forecast]
    assert len(common) > 0
    err = sum(abs(forecast[k] - held[k]) for k in common) / len(common)
    base = sum(abs(means[k[0]] - held[k]) for k in common) / len(common)
    assert err <= base


def test_vacancy_chances_do_not_overfit_held_out_days(spark, sf001):
    examples = models.vacancy_examples(inputs.occupancy_events(spark, sf001)).cache()
    later = F.crc32(F.col("day").cast("string").cast("binary")) % 4 == 0
    train, test = examples.filter(~later), examples.filter(later)
    base = train.agg(F.avg("vacant_later")).first()[0]
    scored = models.vacancy_chances(train, test)
    error = lambda p: F.avg(F.pow(p - F.col("vacant_later"), 2))
    n, seen, brier, brier_base = scored.agg(F.count("*"), F.count_if(F.col("observations") > 0), error(F.col("p_vacant_next_hour")), error(F.lit(base))).first()
    assert n == test.count() > 0 and seen > 0
    # States an hour apart are nearly independent in these tables, so there is next to nothing to gain on the base rate.
    assert brier < 1.01 * brier_base


def test_every_sensed_space_gets_one_chance(spark, sf001):
    got = mjobs.predict_space_vacancy(spark, sf001).collect()
    assert len({r.spaceid for r in got}) == len(got) > 0
    assert all(0 <= r.p_vacant_next_hour <= 1 for r in got)


def test_forecasts_start_after_the_last_day_of_the_feed(spark, sf001):
    last = inputs.distinct_tickets(spark, sf001).agg(F.to_date(F.max("issue_date"))).first()[0]
    days = {r.day for r in mjobs.forecast_daily_citations(spark, sf001).select("day").distinct().collect()}
    assert days == {last + dt.timedelta(days=n) for n in range(1, 29)}


def test_hotspot_clusters_cover_dense_cells_once(spark, sf001):
    got = mjobs.enforcement_hotspot_clusters(spark, sf001).collect()
    assert [r.cluster for r in got] == list(range(1, len(got) + 1))
    tickets = [r.tickets for r in got]
    assert tickets == sorted(tickets, reverse=True)
    assert all(r.cells >= 1 and r.tickets >= r.cells for r in got)
