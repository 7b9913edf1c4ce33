"""Tickets against the rule in force, on made-up rows with a busy meter, a gap and odd limits."""

import datetime as dt

from curbside.plans import citations


def test_each_ticket_takes_the_version_in_force(spark):
    policies = [  # B1 was removed for a day; C1's limit is no number of hours or minutes
        ("A1", "20260601_060000", "20260603_060000", " 2hr "), ("A1", "20260603_060000", None, "30MIN"),
        ("B1", "20260601_060000", "20260602_060000", "1HR"), ("B1", "20260603_060000", None, "1HR"), ("C1", "20260601_060000", None, "No Limit"),
    ]
    times = [dt.datetime(2026, 5, 30, 12) + dt.timedelta(hours=7 * n) for n in range(25)]
    tickets = [(f"{meter}-{n}-{copy}", meter, ts.replace(hour=0), ts.strftime("%H%M"), (ts - dt.timedelta(minutes=45)).strftime("%H%M"))
               for meter, copies in (("A1", 40), ("B1", 1), ("C1", 1), ("D1", 1)) for n, ts in enumerate(times) for copy in range(copies)]
    expected = set()
    for number, meter, day, clock, _ in tickets:
        ts = dt.datetime.combine(day, dt.datetime.strptime(clock, "%H%M").time())
        versions = [(dt.datetime.strptime(a, "%Y%m%d_%H%M%S"), b and dt.datetime.strptime(b, "%Y%m%d_%H%M%S"), a, limit)
                    for m, a, b, limit in policies if m == meter and limit != "No Limit"]
        used = [v for v in versions if v[0] <= ts and (v[1] is None or ts < v[1])] or [v for v in versions[:1] if ts < v[0]]
        for version in used:
            minutes = {" 2hr ": 120, "30MIN": 30, "1HR": 60}[version[3]]
            expected.add((number, meter, ts, version[2], minutes, 45, 45 < minutes))
    rows = spark.createDataFrame(tickets, "ticket_number string, meter_id string, issue_date timestamp_ntz, issue_time string, marked_time string")
    history = spark.createDataFrame(policies, "spaceid string, valid_from string, valid_to string, timelimit string")
    got = citations.review_time_limit_tickets(rows, history).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert {row.valid_from for row in got if row.spaceid == "A1"} == {"20260601_060000", "20260603_060000"}
