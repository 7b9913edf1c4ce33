"""Custom operators against brute-force versions on small rows built here."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from curbside import schemas
from curbside.functions import geo
from curbside.operators import graph, history, latest, sequence
from curbside.plans import occupancy, spatial


def _events(spark, n=600, seed=7):
    """Events of a few spaces; one hot space holds a third of the rows."""
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2026, 6, 1)
    for i in range(n):
        space = "HOT" if i % 3 == 0 else f"S{rnd.randint(0, 9)}"
        rows.append((space, base + dt.timedelta(seconds=rnd.randint(0, 10 ** 6)), rnd.choice(["OCCUPIED", "VACANT", None])))
    df = spark.createDataFrame(rows, "spaceid string, eventtime timestamp_ntz, occupancystate string")
    return df.dropDuplicates(["spaceid", "eventtime"]), rows


def test_neighbours_match_brute_force(spark):
    df, _ = _events(spark)
    got = sequence.with_neighbours(df, ["spaceid"], ["eventtime"], ["occupancystate", "eventtime"])
    rows = sorted(tuple(r) for r in df.collect())
    expected = {}
    for i, (s, t, st) in enumerate(rows):
        prev = rows[i - 1] if i > 0 and rows[i - 1][0] == s else None
        nxt = rows[i + 1] if i + 1 < len(rows) and rows[i + 1][0] == s else None
        expected[(s, t)] = (prev and prev[2], prev and prev[1], nxt and nxt[2], nxt and nxt[1])
    for r in got.collect():
        assert expected[(r.spaceid, r.eventtime)] == (
            r.prev_occupancystate, r.prev_eventtime, r.next_occupancystate, r.next_eventtime
        )
    assert got.count() == len(rows)


def test_carry_forward_is_an_asof_lookup(spark):
    df, _ = _events(spark)
    sources = df.select("spaceid", F.col("eventtime").alias("ts"), F.lit(0).alias("kind"), "occupancystate")
    probe_rows = [("HOT", dt.datetime(2026, 6, 1) + dt.timedelta(seconds=s), 1, None) for s in range(0, 10 ** 6, 7919)]
    probe_rows += [("S3", dt.datetime(2026, 6, 5), 1, None), ("NOPE", dt.datetime(2026, 6, 5), 1, None)]
    probes = spark.createDataFrame(probe_rows, "spaceid string, ts timestamp_ntz, kind int, occupancystate string")
    got = sequence.carry_forward(sources.unionByName(probes), ["spaceid"], ["ts", "kind"], ["occupancystate", "ts"],
                                 source=F.col("kind") == 0).filter("kind = 1").collect()
    events = sorted((r.spaceid, r.eventtime, r.occupancystate) for r in df.collect())
    for r in got:
        before = [e for e in events if e[0] == r.spaceid and e[1] <= r.ts]
        last = before[-1] if before else (None, None, None)
        assert (r.last_ts, r.last_occupancystate) == (last[1], last[2])
    assert len(got) == len(probe_rows)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = {}
    for x in list(parent):
        comp[x] = find(x)
    least = {}
    for x, c in comp.items():
        least[c] = min(least.get(c, x), x)
    return {x: least[c] for x, c in comp.items()}


def test_connected_components_long_chain_and_stars(spark):
    rnd = random.Random(3)
    edges = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)]  # one long chain
    edges += [("hub", f"s{i:03d}") for i in range(50)]  # a star
    edges += [(f"r{rnd.randint(0, 80):03d}", f"r{rnd.randint(0, 80):03d}") for _ in range(60)]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.vertex: r.component for r in graph.connected_components(df).collect()}
    assert got == _union_find(edges)


def test_resolve_locations_links_transitively(spark):
    cit = spark.createDataFrame([
        ("1 a st", 34.1, -118.1), ("1 A ST ", 34.2, -118.2), ("2 B ST", 34.2, -118.2),
        ("3 C ST", 34.3, -118.3), ("4 D ST", None, None), ("", 34.4, -118.4),
    ], "location string, loc_lat double, loc_long double")
    inv = spark.createDataFrame([("0 Z ST", 34.3, -118.3), ("5 E ST", 34.1, -118.1)],
                                "blockface string, latitude double, longitude double")
    got = {r.address: (r.component, r.addresses, r.points) for r in spatial.resolve_locations(cit, inv).collect()}
    assert got == {
        "1 A ST": ("1 A ST", 3, 2), "2 B ST": ("1 A ST", 3, 2), "5 E ST": ("1 A ST", 3, 2),
        "3 C ST": ("0 Z ST", 2, 1), "0 Z ST": ("0 Z ST", 2, 1), "4 D ST": ("4 D ST", 1, 0),
    }


def test_resolve_locations_follows_only_shared_points(spark, monkeypatch):
    cit = spark.createDataFrame(
        [(f"{i} OWN ST", 34.0 + i / 100, -118.1) for i in range(1, 20)] + [("A ST", 35.0, -118.1), ("B ST", 35.0, -118.1), ("B ST", 35.1, -118.1)],
        "location string, loc_lat double, loc_long double",
    )
    inv = spark.createDataFrame([], "blockface string, latitude double, longitude double")
    followed, components = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda edges: followed.extend(edges.collect()) or components(edges))
    got = {r.address: (r.component, r.addresses, r.points) for r in spatial.resolve_locations(cit, inv).collect()}
    assert {vertex for edge in followed for vertex in edge} == {"A ST", "B ST"}
    assert got == {f"{i} OWN ST": (f"{i} OWN ST", 1, 1) for i in range(1, 20)} | {"A ST": ("A ST", 2, 2), "B ST": ("A ST", 2, 2)}


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * geo.EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_meter_matches_brute_force(spark):
    rnd = random.Random(11)
    meters = [(f"M{i:03d}", 34.0 + rnd.random() * 0.01, -118.0 - rnd.random() * 0.01) for i in range(150)]
    meters += [("M900", meters[0][1], meters[0][2]), ("M000A", meters[0][1], meters[0][2])]  # a shared pay-station point
    tickets = [(f"T{i:03d}", 34.0 + rnd.random() * 0.01, -118.0 - rnd.random() * 0.01) for i in range(200)]
    tickets.append(("TSAME", meters[0][1], meters[0][2]))
    m_df = spark.createDataFrame(meters, "spaceid string, lat double, lon double")
    t_df = spark.createDataFrame(tickets, "ticket_number string, lat double, lon double")
    got = {r.ticket_number: (r.spaceid, r.distance_m) for r in spatial.nearest_meter(t_df, m_df).collect()}
    expected = {}
    for t, la, lo in tickets:
        cands = sorted((_haversine(la, lo, mla, mlo), s) for s, mla, mlo in meters)
        cands = [c for c in cands if c[0] <= 50.0]
        if cands:
            expected[t] = (cands[0][1], cands[0][0])
    assert set(got) == set(expected)
    for t, (s, d) in expected.items():
        assert got[t][0] == s and abs(got[t][1] - d) < 1e-6
    assert got["TSAME"][0] == "M000"


def test_latest_per_key_ties_and_null_keys(spark):
    rows = [
        ("T1", "63", "A", "r1"), ("T1", "70", "B", "r2"), ("T1", "80", "C", "r2"), ("T1", "80", "A", "r2"),
        ("T2", None, "A", "r2"), ("T2", "1", "B", "r1"),
        (None, "5", "X", "r1"), (None, "5", "Y", "r2"), (None, "5", "Y", "r2"),
    ]
    cols = ["ticket_number", "fine_amount", "location", "run_id"]
    full = spark.createDataFrame(
        [tuple(dict(zip(cols, r)).get(c) for c in schemas.CITATION_COLUMNS + ["run_id"]) for r in rows],
        schemas.BRONZE_CITATIONS,
    )
    got = sorted((r.ticket_number or "", r.location, r.run_id) for r in latest.latest_citations(full).collect())
    assert got == [("", "Y", "r2"), ("T1", "A", "r2"), ("T2", "A", "r2")]


def _inventory(spark, rows):
    return spark.createDataFrame(
        [(s, b, None, None, None, None, None, r) for s, b, r in rows], schemas.BRONZE_INVENTORY
    )


def test_policy_history_and_snapshot_diff(spark):
    inv = _inventory(spark, [
        ("A", "1 X", "r1"), ("A", "1 X", "r2"), ("A", "2 X", "r3"), ("A", "2 X", "r4"),
        ("B", "B", "r1"), ("B", "B", "r3"),
        ("C", None, "r2"), ("C", None, "r2"), ("C", None, "r3"), ("C", "z", "r3"),
        ("D", "d", "r4"), (None, "n", "r4"),
    ])
    hist = sorted((r.spaceid, r.blockface, r.valid_from, r.valid_to, r.is_current)
                  for r in history.policy_history(inv).collect())
    assert hist == [
        ("A", "1 X", "r1", "r3", False), ("A", "2 X", "r3", None, True),
        ("B", "B", "r1", "r2", False), ("B", "B", "r3", "r4", False),
        ("C", None, "r2", "r4", False),
        ("D", "d", "r4", None, True),
    ]
    diff = sorted(tuple(r) for r in history.snapshot_diff(inv).collect())
    assert diff == [
        ("r2", "r1", 1, 1, 0, 1),
        ("r3", "r2", 1, 0, 1, 1),
        ("r4", "r3", 1, 2, 0, 1),
    ]


def test_scans_cross_days_without_events(spark):
    at = lambda day, hour: dt.datetime(2026, 6, day, hour)
    rows = [("A", at(1, 8), "x"), ("A", at(1, 9), None), ("A", at(4, 8), "y"), ("A", at(9, 8), "z"), ("A", at(9, 9), "w")]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v string")
    near = sequence.with_neighbours(df, ["k"], ["t"], ["v"]).orderBy("t").collect()
    assert [(r.prev_v, r.next_v) for r in near] == [(None, None), ("x", "y"), (None, "z"), ("y", "w"), ("z", None)]
    last = sequence.carry_forward(df, ["k"], ["t"], ["v"], source=F.col("v") == "x").orderBy("t").collect()
    assert [r.last_v for r in last] == ["x"] * 5


def test_hours_add_up_exactly(spark):
    start = dt.datetime(2026, 6, 1, 8)
    tenths = lambda n: start + dt.timedelta(milliseconds=100 * n)
    rows = [("A", tenths(0), "OCCUPIED"), ("A", tenths(1), "VACANT"), ("A", tenths(2), "OCCUPIED"), ("A", tenths(4), "VACANT"),
            ("A", tenths(10), "VACANT")]
    events = spark.createDataFrame(rows, "spaceid string, eventtime timestamp_ntz, occupancystate string")
    (hour,) = occupancy.hourly_occupancy_rate(events).collect()
    assert (hour.occupied_seconds, hour.known_seconds, hour.occupancy_rate) == (0.3, 1.0, 0.3)


def test_tickets_without_a_number_repeat_only_if_their_values_differ(spark):
    row = lambda fine: tuple({"make": "AUDI", "fine_amount": fine}.get(c) for c in schemas.CITATION_COLUMNS) + ("r1",)
    bronze = spark.createDataFrame([row("63"), row("63.00"), row("73")], schemas.BRONZE_CITATIONS)
    assert sorted(float(r.fine_amount) for r in latest.latest_citations(bronze).collect()) == [63.0, 73.0]


def test_nearest_meter_across_the_date_line_and_beside_a_pole(spark):
    tickets = spark.createDataFrame(
        [("date line", 34.0, 179.9999), ("pole", 89.9999, 10.0), ("city", 34.05, -118.25), ("far", 34.05, -118.3)],
        "ticket_number string, lat double, lon double")
    meters = spark.createDataFrame(
        [("M1", 34.0, -179.9999), ("M2", 89.9999, -170.0), ("M3", 34.0501, -118.2501), ("M4", 34.0502, -118.2501)],
        "spaceid string, lat double, lon double")
    got = {r.ticket_number: r.spaceid for r in spatial.nearest_meter(tickets, meters).collect()}
    assert got == {"date line": "M1", "pole": "M2", "city": "M3"}
