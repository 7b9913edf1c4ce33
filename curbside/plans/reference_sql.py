"""Reference SQL (DuckDB dialect) stating what several jobs return, over the landed
feed tables registered as views under their own names.

Tests run each statement in DuckDB and compare the result with the Spark job as
a multiset. The statements are written for clarity, not speed: they restate the
rules of each job independently of the DataFrame code.
"""

from __future__ import annotations

# Typing rules shared by several statements, as common table expressions.
ISO_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
INT_TEXT = r" *[+-]?[0-9]+ *"
DEC_TEXT = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *"
NUM_TEXT = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

def typed_citations(source: str, geocode: str = "geocodelocation", extra: str = "run_id") -> str:
    """The citation typing rules over ``source``."""
    return f"""
SELECT ticket_number,
  CASE WHEN regexp_full_match(issue_date, '{ISO_TS}') THEN try_cast(replace(issue_date, 'T', ' ') AS TIMESTAMP) END AS issue_date,
  lpad(issue_time, 4, '0') AS issue_time,
  meter_id, marked_time, rp_state_plate, plate_expiry_date, make, body_style, color, location, route,
  CASE WHEN regexp_full_match(agency, '{INT_TEXT}') THEN try_cast(trim(agency) AS INTEGER) END AS agency,
  violation_code, violation_description,
  CASE WHEN regexp_full_match(fine_amount, '{DEC_TEXT}') THEN try_cast(trim(fine_amount) AS DECIMAL(10,2)) END AS fine_amount,
  agency_desc, color_desc, body_style_desc,
  CASE WHEN regexp_full_match(loc_lat, '{NUM_TEXT}') THEN try_cast(trim(loc_lat) AS DOUBLE) END AS loc_lat,
  CASE WHEN regexp_full_match(loc_long, '{NUM_TEXT}') THEN try_cast(trim(loc_long) AS DOUBLE) END AS loc_long,
  {geocode} AS geocodelocation, {extra}
FROM {source}
"""


SILVER_CITATIONS = typed_citations("parking_citations")

SILVER_OCCUPANCY = f"""
SELECT spaceid,
  CASE WHEN regexp_full_match(eventtime, '{ISO_TS}') THEN try_cast(replace(eventtime, 'T', ' ') AS TIMESTAMP) END AS eventtime,
  occupancystate, run_id
FROM meter_occupancy
"""


def _json_num(field: str) -> str:
    value = f"json_extract_string(try_cast(latlng AS JSON), '$.{field}')"
    return (f"CASE WHEN json_type(try_cast(latlng AS JSON), '$.{field}') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT', 'DECIMAL') "
            f"AND regexp_full_match({value}, '{NUM_TEXT}') THEN try_cast(trim({value}) AS DOUBLE) END")


def staged_inventory(source: str) -> str:
    return f"""
SELECT spaceid, blockface, metertype, ratetype, raterange, timelimit,
  {_json_num('latitude')} AS latitude, {_json_num('longitude')} AS longitude, run_id
FROM {source}
"""


STAGED_INVENTORY = staged_inventory("parking_inventory_policies")


def _key(*parts: str) -> str:
    texts = ", ".join(f"coalesce(CAST({p} AS VARCHAR), chr(30))" for p in parts)
    return f"md5(concat_ws(chr(31), {texts}))"


def _clock_key(col: str) -> str:
    digits = f"lpad(regexp_replace({col}, '[^0-9]', '', 'g'), 4, '0')"
    hh, mm = f"try_cast(substr({digits}, 1, 2) AS INTEGER)", f"try_cast(substr({digits}, 3, 2) AS INTEGER)"
    return (f"CASE WHEN {col} IS NULL OR trim({col}) = '' THEN NULL "
            f"WHEN {hh} BETWEEN 0 AND 23 AND {mm} BETWEEN 0 AND 59 THEN printf('%02d:%02d:00', {hh}, {mm}) END")


def _label(col: str, unknown: str) -> str:
    return f"coalesce(nullif(trim({col}, ' '), ''), '{unknown}')"


def _coord(col: str) -> str:
    return f"try_cast({col} AS DECIMAL(18,8))"


VIOLATION_KEY = _key(_label("violation_code", "UNKNOWN CODE"), _label("violation_description", "UNKNOWN DESCRIPTION"))
VEHICLE_KEY = _key("rp_state_plate", "plate_expiry_date", "make", "body_style_desc", "color_desc")
FACT_LOCATION_KEY = (f"CASE WHEN loc_lat IS NULL OR loc_long IS NULL OR loc_lat = 0 OR loc_long = 0 "
                     f"THEN 'UNKNOWN_LOCATION' ELSE {_key(_coord('loc_lat'), _coord('loc_long'))} END")

FACT_CITATION = f"""
WITH s AS ({SILVER_CITATIONS})
SELECT ticket_number, fine_amount, CAST(issue_date AS DATE) AS date_key, agency AS agency_key,
  meter_id AS meter_key, {_clock_key('issue_time')} AS time_of_day_key,
  {VIOLATION_KEY} AS violation_key, {FACT_LOCATION_KEY} AS location_key, {VEHICLE_KEY} AS vehicle_key
FROM s
"""

FACT_OCCUPANCY = f"""
WITH o AS ({SILVER_OCCUPANCY})
SELECT {_key('spaceid', "strftime(eventtime, '%Y-%m-%d %H:%M:%S')")} AS occupancy_key, spaceid AS meter_key,
  CAST(eventtime AS DATE) AS date_key, strftime(eventtime, '%H:%M:%S') AS time_of_day_key
FROM o WHERE spaceid IS NOT NULL AND eventtime IS NOT NULL
"""

DIM_AGENCY = f"""
WITH s AS ({SILVER_CITATIONS})
SELECT DISTINCT agency AS agency_key, agency_desc AS description FROM s WHERE agency IS NOT NULL
"""

EXPIRY_DATE = ("CASE WHEN regexp_full_match(plate_expiry_date, '[0-9]{4}(0[1-9]|1[0-2])') "
               "THEN try_strptime(plate_expiry_date || '01', '%Y%m%d')::DATE "
               "WHEN regexp_full_match(plate_expiry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
               "THEN try_strptime(plate_expiry_date, '%Y-%m-%d')::DATE END")

DIM_DATE = f"""
WITH s AS ({SILVER_CITATIONS}), o AS ({SILVER_OCCUPANCY}),
d AS (
  SELECT CAST(eventtime AS DATE) AS date_key FROM o
  UNION SELECT CAST(issue_date AS DATE) FROM s
  UNION SELECT {EXPIRY_DATE} FROM s
)
SELECT date_key, CAST(day(date_key) AS INTEGER) AS day, CAST(month(date_key) AS INTEGER) AS month,
  CAST(year(date_key) AS INTEGER) AS year, strftime(date_key, '%a') AS day_of_week, strftime(date_key, '%b') AS month_name
FROM d WHERE date_key IS NOT NULL
"""

DIM_LOCATION = f"""
WITH s AS ({SILVER_CITATIONS}), i AS ({STAGED_INVENTORY}),
c AS (
  SELECT {_coord('loc_lat')} AS lat, {_coord('loc_long')} AS lon, location AS address, 1 AS priority FROM s
  UNION ALL
  SELECT {_coord('latitude')}, {_coord('longitude')}, blockface, 0 FROM i
),
r AS (
  SELECT lat, lon, address,
    row_number() OVER (PARTITION BY lat, lon ORDER BY priority, address ASC NULLS LAST) AS rn
  FROM c WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
)
SELECT {_key('lat', 'lon')} AS location_key, coalesce(address, 'UNKNOWN ADDRESS') AS address_number_street,
  CAST(lat AS DOUBLE) AS latitude, CAST(lon AS DOUBLE) AS longitude
FROM r WHERE rn = 1
"""

DIM_METER = f"""
WITH i AS ({STAGED_INVENTORY})
SELECT DISTINCT spaceid AS meter_key, metertype AS meter_type, ratetype AS rate_type, raterange AS rate_range,
  timelimit AS time_limit, {_key(_coord('latitude'), _coord('longitude'))} AS location_key
FROM i WHERE spaceid IS NOT NULL
"""

DIM_TIME_OF_DAY = f"""
WITH s AS ({SILVER_CITATIONS}), o AS ({SILVER_OCCUPANCY}),
t AS (
  SELECT strftime(eventtime, '%H:%M:%S') AS k FROM o WHERE eventtime IS NOT NULL
  UNION SELECT {_clock_key('issue_time')} FROM s
)
SELECT k AS time_of_day_key, CAST(substr(k, 1, 2) AS INTEGER) AS hour, CAST(substr(k, 4, 2) AS INTEGER) AS minute
FROM t WHERE k IS NOT NULL
"""

DIM_VEHICLE = f"""
WITH s AS ({SILVER_CITATIONS}),
v AS (SELECT DISTINCT rp_state_plate, plate_expiry_date, make, body_style_desc, color_desc FROM s
      WHERE rp_state_plate IS NOT NULL AND plate_expiry_date IS NOT NULL)
SELECT {VEHICLE_KEY} AS vehicle_key, * FROM v
"""

DIM_VIOLATION = f"""
WITH s AS ({SILVER_CITATIONS}),
v AS (SELECT DISTINCT {_label('violation_code', 'UNKNOWN CODE')} AS code,
        {_label('violation_description', 'UNKNOWN DESCRIPTION')} AS description FROM s)
SELECT {_key('code', 'description')} AS violation_key, code, description FROM v
"""

TOP_MAKES = f"""
WITH f AS ({FACT_CITATION}), v AS ({DIM_VEHICLE}),
m AS (SELECT v.make, count(f.ticket_number) AS n FROM f JOIN v ON f.vehicle_key = v.vehicle_key GROUP BY v.make)
SELECT make AS vehicle_manufacturer, n AS total_citations FROM m ORDER BY n DESC, make ASC NULLS LAST LIMIT 10
"""

DAILY_CITATIONS = f"""
WITH f AS ({FACT_CITATION})
SELECT date_key AS citation_date, count(ticket_number) AS daily_ticket_volume FROM f
GROUP BY date_key ORDER BY date_key NULLS LAST
"""

CLEAN_OCCUPANCY = SILVER_OCCUPANCY
CLEAN_BRONZE_TO_SILVER = SILVER_CITATIONS

LATEST_CITATION_PER_TICKET = f"""
WITH b AS (SELECT * FROM parking_citations),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_number ORDER BY run_id DESC,
    CASE WHEN regexp_full_match(fine_amount, '{DEC_TEXT}') THEN try_cast(trim(fine_amount) AS DECIMAL(10,2)) END DESC NULLS LAST,
    ticket_number NULLS FIRST, issue_date NULLS FIRST, issue_time NULLS FIRST, meter_id NULLS FIRST,
    marked_time NULLS FIRST, rp_state_plate NULLS FIRST, plate_expiry_date NULLS FIRST, make NULLS FIRST,
    body_style NULLS FIRST, color NULLS FIRST, location NULLS FIRST, route NULLS FIRST, agency NULLS FIRST,
    violation_code NULLS FIRST, violation_description NULLS FIRST, fine_amount NULLS FIRST,
    agency_desc NULLS FIRST, color_desc NULLS FIRST, body_style_desc NULLS FIRST, loc_lat NULLS FIRST,
    loc_long NULLS FIRST, geocodelocation NULLS FIRST) AS rn
  FROM b WHERE ticket_number IS NOT NULL
),
kept AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
  UNION ALL
  SELECT DISTINCT * FROM b WHERE ticket_number IS NULL AND run_id = (SELECT max(run_id) FROM b)
)
SELECT * FROM kept
"""
LATEST_BRONZE_CITATIONS = LATEST_CITATION_PER_TICKET
LATEST_CITATION_PER_TICKET = typed_citations(f"({LATEST_BRONZE_CITATIONS})")

FINE_STATS = f"""
WITH f AS ({FACT_CITATION}), v AS ({DIM_VIOLATION}),
g AS (SELECT violation_key, count(*) AS tickets, count(fine_amount) AS fined,
        CAST(sum(fine_amount) AS DECIMAL(20,2)) AS total_fine FROM f GROUP BY violation_key)
SELECT g.violation_key, v.code, v.description, g.tickets, g.fined, g.total_fine,
  CAST(g.total_fine AS DOUBLE) / g.fined AS avg_fine
FROM g JOIN v USING (violation_key)
"""

CITATION_ROLLUP = f"""
WITH f AS ({FACT_CITATION}),
b AS (SELECT CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month, agency_key,
        ticket_number, fine_amount FROM f)
SELECT year, month, agency_key, 0 AS level, count(ticket_number) AS tickets, CAST(sum(fine_amount) AS DECIMAL(20,2)) AS total_fine
  FROM b GROUP BY year, month, agency_key
UNION ALL SELECT year, month, NULL, 1, count(ticket_number), CAST(sum(fine_amount) AS DECIMAL(20,2)) FROM b GROUP BY year, month
UNION ALL SELECT year, NULL, NULL, 2, count(ticket_number), CAST(sum(fine_amount) AS DECIMAL(20,2)) FROM b GROUP BY year
UNION ALL SELECT NULL, NULL, NULL, 3, count(ticket_number), CAST(sum(fine_amount) AS DECIMAL(20,2)) FROM b
"""

DEDUPE_OCCUPANCY_EVENTS = f"""
WITH o AS ({SILVER_OCCUPANCY}),
r AS (SELECT *, row_number() OVER (PARTITION BY spaceid, eventtime ORDER BY run_id DESC, occupancystate NULLS LAST) AS rn
      FROM o WHERE spaceid IS NOT NULL AND eventtime IS NOT NULL)
SELECT spaceid, eventtime, occupancystate, run_id FROM r WHERE rn = 1
UNION ALL
SELECT DISTINCT * FROM o WHERE (spaceid IS NULL OR eventtime IS NULL) AND run_id = (SELECT max(run_id) FROM o)
"""

EVENTS = f"""
SELECT spaceid, eventtime, occupancystate FROM ({DEDUPE_OCCUPANCY_EVENTS}) WHERE spaceid IS NOT NULL AND eventtime IS NOT NULL
"""

SENSOR_GAPS = f"""
WITH e AS ({EVENTS}),
n AS (SELECT spaceid, eventtime, lead(eventtime) OVER (PARTITION BY spaceid ORDER BY eventtime) AS nxt FROM e)
SELECT spaceid, eventtime AS gap_start, nxt AS gap_end, epoch_us(nxt - eventtime) / 3600e6 AS gap_hours
FROM n WHERE nxt IS NOT NULL AND epoch_us(nxt - eventtime) > 6 * 3600e6
"""

OCCUPANCY_SESSIONS = f"""
WITH e AS ({EVENTS}),
p AS (SELECT *, coalesce(lag(occupancystate) OVER (PARTITION BY spaceid ORDER BY eventtime) = 'OCCUPIED', false) AS prev_occ,
        coalesce(occupancystate = 'OCCUPIED', false) AS occ FROM e),
t AS (SELECT spaceid, eventtime, occ FROM p WHERE occ <> prev_occ),
s AS (SELECT spaceid, eventtime, occ, lead(eventtime) OVER (PARTITION BY spaceid ORDER BY eventtime) AS nxt FROM t)
SELECT spaceid, eventtime AS session_start, nxt AS session_end,
  CAST(floor(epoch_us(nxt - eventtime) / 1e6) AS BIGINT) AS duration_seconds
FROM s WHERE occ
"""

CITATION_OCCUPANCY_ASOF = f"""
WITH b AS ({LATEST_CITATION_PER_TICKET}),
t AS (SELECT ticket_number, meter_id,
        CAST(CAST(issue_date AS DATE) AS TIMESTAMP) + CAST({_clock_key('issue_time')} AS INTERVAL) AS issue_ts
      FROM b WHERE ticket_number IS NOT NULL AND meter_id IS NOT NULL AND issue_date IS NOT NULL
        AND {_clock_key('issue_time')} IS NOT NULL),
e AS ({EVENTS})
SELECT t.ticket_number, t.meter_id, t.issue_ts, e.occupancystate, e.eventtime AS state_since
FROM t ASOF LEFT JOIN e ON t.meter_id = e.spaceid AND t.issue_ts >= e.eventtime
"""


TICKETS = f"""
SELECT * FROM ({LATEST_CITATION_PER_TICKET}) WHERE ticket_number IS NOT NULL
"""

CODE = _label("violation_code", "UNKNOWN CODE")

ENFORCEMENT_RANK = f"""
WITH f AS ({FACT_CITATION}), m AS (SELECT DISTINCT meter_key FROM ({DIM_METER})),
c AS (SELECT m.meter_key, count(f.ticket_number) AS tickets FROM m LEFT JOIN f ON f.meter_key = m.meter_key GROUP BY m.meter_key),
t AS (SELECT sum(tickets) AS total FROM c)
SELECT meter_key, tickets, CASE WHEN total > 0 THEN tickets / total ELSE 0.0 END AS ticket_share,
  CAST(dense_rank() OVER (ORDER BY tickets DESC) AS INTEGER) AS enforcement_rank
FROM c, t
"""

MONTHLY_FINE_REVENUE = f"""
WITH t AS (SELECT date_trunc('month', issue_date)::DATE AS month, fine_amount FROM ({TICKETS}) WHERE issue_date IS NOT NULL),
g AS (SELECT month, count(*) AS n, sum(fine_amount) AS fine FROM t GROUP BY month),
spine AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM g),
f AS (SELECT spine.month, coalesce(n, 0) AS tickets, CAST(coalesce(fine, 0) AS DECIMAL(20,2)) AS total_fine
      FROM spine LEFT JOIN g USING (month))
SELECT month, tickets, total_fine, CAST(sum(total_fine) OVER (ORDER BY month) AS DECIMAL(22,2)) AS running_total FROM f
"""

VIOLATION_TREND_YOY = f"""
WITH g AS (SELECT {CODE} AS violation_code, CAST(year(issue_date) AS INTEGER) AS year, count(*) AS tickets
           FROM ({TICKETS}) WHERE issue_date IS NOT NULL GROUP BY ALL)
SELECT a.violation_code, a.year, a.tickets, coalesce(b.tickets, 0) AS prev_year_tickets,
  CASE WHEN coalesce(b.tickets, 0) <> 0 THEN (a.tickets - b.tickets) * 100.0 / b.tickets END AS change_pct
FROM g a LEFT JOIN g b ON a.violation_code = b.violation_code AND b.year = a.year - 1
"""

TOP_VIOLATIONS_PER_AGENCY = f"""
WITH g AS (SELECT agency, {CODE} AS violation_code, count(*) AS tickets FROM ({TICKETS})
           WHERE agency IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY agency ORDER BY tickets DESC, violation_code) AS INTEGER) AS rank FROM g)
SELECT agency, rank, violation_code, tickets FROM r WHERE rank <= 3
"""

DAILY_SERIES = f"""
WITH g AS (SELECT CAST(issue_date AS DATE) AS day, count(*) AS n FROM ({TICKETS}) WHERE issue_date IS NOT NULL GROUP BY ALL),
spine AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM g)
SELECT spine.day, coalesce(n, 0) AS tickets FROM spine LEFT JOIN g USING (day)
"""

DAILY_CITATIONS_MOVING_AVERAGE = f"""
SELECT day, tickets, avg(tickets) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM ({DAILY_SERIES})
"""

CITATION_VOLUME_ANOMALIES = f"""
WITH s AS (SELECT day, tickets,
    count(*) OVER w AS days, avg(tickets) OVER w AS trailing_mean, stddev_pop(tickets) OVER w AS trailing_sd
  FROM ({DAILY_SERIES}) WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, tickets, trailing_mean, trailing_sd, (tickets - trailing_mean) / trailing_sd AS z
FROM s WHERE days = 28 AND trailing_sd > 0 AND abs((tickets - trailing_mean) / trailing_sd) > 3
"""

_WS_CLASS = "[\\s\\x0b\\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"

MAKE_COUNTS_NORMALIZED = f"""
WITH t AS (SELECT coalesce(nullif(upper(regexp_replace(make, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')), ''), 'UNKNOWN') AS make
           FROM ({TICKETS}))
SELECT make, count(*) AS tickets, count(*) / (SELECT count(*) FROM t) AS share FROM t GROUP BY make
"""

LANDING_LATENCY = f"""
WITH s AS ({SILVER_CITATIONS}),
r AS (SELECT *, try_strptime(substr(run_id, 1, 8), '%Y%m%d')::DATE AS run_date,
        date_diff('day', CAST(issue_date AS DATE), try_strptime(substr(run_id, 1, 8), '%Y%m%d')::DATE) AS latency FROM s)
SELECT run_id, any_value(run_date) AS run_date, count(*) AS rows, count(DISTINCT ticket_number) AS tickets,
  CAST(max(latency) AS INTEGER) AS max_latency_days, count(*) FILTER (WHERE latency > 2) AS late_rows
FROM r GROUP BY run_id
"""

ROUTE_WORKLOAD = f"""
WITH d AS (SELECT route, CAST(issue_date AS DATE) AS day, count(*) AS n FROM ({TICKETS})
           WHERE route IS NOT NULL AND issue_date IS NOT NULL GROUP BY ALL)
SELECT route, count(*) AS active_days, sum(n) AS tickets, sum(n) / count(*) AS avg_per_day,
  arg_min(day, (-n, day)) AS busiest_day
FROM d GROUP BY route
"""

OUT_OF_STATE_SHARE_MONTHLY = f"""
WITH t AS (SELECT date_trunc('month', issue_date)::DATE AS month,
             nullif(upper(regexp_replace(rp_state_plate, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')), '') AS st
           FROM ({TICKETS}) WHERE issue_date IS NOT NULL)
SELECT month, count(*) AS tickets, count(*) FILTER (WHERE st IS NULL) AS unknown_state,
  count(*) FILTER (WHERE st IS NOT NULL AND st <> 'CA') AS out_of_state,
  count(*) FILTER (WHERE st IS NOT NULL AND st <> 'CA') / count(*) AS share
FROM t GROUP BY month
"""

TIME_LIMIT_OVERSTAY = f"""
WITH t AS (SELECT {CODE} AS violation_code,
    CAST(substr({_clock_key('issue_time')}, 1, 2) AS INTEGER) * 60 + CAST(substr({_clock_key('issue_time')}, 4, 2) AS INTEGER) AS i,
    CAST(substr({_clock_key('marked_time')}, 1, 2) AS INTEGER) * 60 + CAST(substr({_clock_key('marked_time')}, 4, 2) AS INTEGER) AS m
  FROM ({TICKETS})),
o AS (SELECT violation_code, CASE WHEN i - m < 0 THEN i - m + 1440 ELSE i - m END AS overstay FROM t
      WHERE i IS NOT NULL AND m IS NOT NULL)
SELECT violation_code, count(*) AS tickets, avg(overstay) AS avg_overstay_minutes,
  CAST(max(overstay) AS INTEGER) AS max_overstay_minutes FROM o GROUP BY violation_code
"""

CITATION_CUBE = f"""
WITH t AS (SELECT agency, {CODE} AS violation_code, body_style_desc, ticket_number FROM ({TICKETS}))
SELECT agency, violation_code, body_style_desc,
  CAST(grouping(agency, violation_code, body_style_desc) AS INTEGER) AS grouping_id,
  count(DISTINCT ticket_number) AS tickets
FROM t GROUP BY CUBE (agency, violation_code, body_style_desc)
"""

LATEST_INVENTORY_PER_SPACE = f"""
WITH b AS (SELECT * FROM parking_inventory_policies),
r AS (SELECT *, row_number() OVER (PARTITION BY spaceid ORDER BY run_id DESC, blockface NULLS FIRST,
        metertype NULLS FIRST, ratetype NULLS FIRST, raterange NULLS FIRST, timelimit NULLS FIRST, latlng NULLS FIRST) AS rn
      FROM b WHERE spaceid IS NOT NULL)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
UNION ALL
SELECT DISTINCT * FROM b WHERE spaceid IS NULL AND run_id = (SELECT max(run_id) FROM b)
"""

TICKETS_PER_METER_POLICY = f"""
WITH f AS ({FACT_CITATION}), i AS (SELECT * FROM ({LATEST_INVENTORY_PER_SPACE}) WHERE spaceid IS NOT NULL),
c AS (SELECT meter_key, count(ticket_number) AS n FROM f GROUP BY meter_key)
SELECT ratetype, timelimit, count(*) AS meters, coalesce(sum(n), 0) AS tickets, coalesce(sum(n), 0) / count(*) AS tickets_per_meter
FROM i LEFT JOIN c ON c.meter_key = i.spaceid GROUP BY ratetype, timelimit
"""

OPEN_PARKING = f"""
WITH e AS ({EVENTS}),
s AS (SELECT spaceid, arg_max(occupancystate, eventtime) AS state FROM e GROUP BY spaceid),
i AS (SELECT spaceid, blockface FROM ({LATEST_INVENTORY_PER_SPACE}) WHERE spaceid IS NOT NULL)
SELECT i.blockface AS address, count(*) AS sensed_spaces, count(*) FILTER (WHERE s.state = 'VACANT') AS vacant_spaces,
  count(*) FILTER (WHERE s.state = 'VACANT') / count(*) AS vacant_share
FROM s JOIN i USING (spaceid) GROUP BY i.blockface
"""

OCCUPANCY_STATE_SHARES_DAILY = f"""
WITH g AS (SELECT CAST(eventtime AS DATE) AS day, occupancystate, count(*) AS events FROM ({EVENTS}) GROUP BY ALL)
SELECT day, occupancystate, events, events / sum(events) OVER (PARTITION BY day) AS share FROM g
"""

METER_TURNOVER_DAILY = f"""
SELECT spaceid, CAST(session_start AS DATE) AS day, count(*) AS arrivals, count(session_end) AS closed,
  avg(duration_seconds) AS avg_duration_seconds
FROM ({OCCUPANCY_SESSIONS}) GROUP BY ALL
"""

HOURLY_OCCUPANCY_RATE = f"""
WITH e AS ({EVENTS}),
sp AS (SELECT spaceid, occupancystate AS st, eventtime AS s,
         coalesce(lead(eventtime) OVER (PARTITION BY spaceid ORDER BY eventtime), (SELECT max(eventtime) FROM e)) AS t
       FROM e),
k AS (SELECT * FROM sp WHERE st IN ('OCCUPIED', 'VACANT') AND t > s),
h AS (SELECT spaceid, st, s, t, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', t - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start FROM k),
p AS (SELECT spaceid, hour_start, st,
        epoch_us(least(t, hour_start + INTERVAL 1 HOUR) - greatest(s, hour_start)) / 1e6 AS secs FROM h)
SELECT spaceid, hour_start, sum(CASE WHEN st = 'OCCUPIED' THEN secs ELSE 0 END) AS occupied_seconds,
  sum(secs) AS known_seconds, sum(CASE WHEN st = 'OCCUPIED' THEN secs ELSE 0 END) / sum(secs) AS occupancy_rate
FROM p GROUP BY spaceid, hour_start HAVING sum(secs) > 0
"""

PROFILE_LOAD = f"""
WITH c AS (SELECT * FROM parking_citations), s AS ({SILVER_CITATIONS}), o AS (SELECT * FROM meter_occupancy),
so AS ({SILVER_OCCUPANCY}), i AS (SELECT * FROM parking_inventory_policies), si AS ({STAGED_INVENTORY})
SELECT 'parking_citations' AS feed, 'issue_date' AS column_name, (SELECT count(*) FROM c) AS rows,
  (SELECT count(issue_date) FROM c) AS present, (SELECT count(issue_date) FROM c) - (SELECT count(issue_date) FROM s) AS lost
UNION ALL SELECT 'parking_citations', 'agency', (SELECT count(*) FROM c), (SELECT count(agency) FROM c),
  (SELECT count(agency) FROM c) - (SELECT count(agency) FROM s)
UNION ALL SELECT 'parking_citations', 'fine_amount', (SELECT count(*) FROM c), (SELECT count(fine_amount) FROM c),
  (SELECT count(fine_amount) FROM c) - (SELECT count(fine_amount) FROM s)
UNION ALL SELECT 'parking_citations', 'loc_lat', (SELECT count(*) FROM c), (SELECT count(loc_lat) FROM c),
  (SELECT count(loc_lat) FROM c) - (SELECT count(loc_lat) FROM s)
UNION ALL SELECT 'parking_citations', 'loc_long', (SELECT count(*) FROM c), (SELECT count(loc_long) FROM c),
  (SELECT count(loc_long) FROM c) - (SELECT count(loc_long) FROM s)
UNION ALL SELECT 'meter_occupancy', 'eventtime', (SELECT count(*) FROM o), (SELECT count(eventtime) FROM o),
  (SELECT count(eventtime) FROM o) - (SELECT count(eventtime) FROM so)
UNION ALL SELECT 'parking_inventory_policies', 'latitude', (SELECT count(*) FROM i), (SELECT count(latlng) FROM i),
  (SELECT count(latlng) FROM i) - (SELECT count(latitude) FROM si)
UNION ALL SELECT 'parking_inventory_policies', 'longitude', (SELECT count(*) FROM i), (SELECT count(latlng) FROM i),
  (SELECT count(latlng) FROM i) - (SELECT count(longitude) FROM si)
"""

CONFLICTING_TICKET_VERSIONS = f"""
WITH b AS (SELECT * FROM parking_citations WHERE ticket_number IS NOT NULL),
v AS (SELECT DISTINCT * EXCLUDE (run_id) FROM b),
g AS (SELECT ticket_number, count(*) AS versions,
  list_sort(list_filter([
    {", ".join(f"CASE WHEN count(DISTINCT coalesce({c}, chr(0) || 'null')) > 1 THEN '{c}' END" for c in
               ["agency", "agency_desc", "body_style", "body_style_desc", "color", "color_desc", "fine_amount",
                "geocodelocation", "issue_date", "issue_time", "loc_lat", "loc_long", "location", "make",
                "marked_time", "meter_id", "plate_expiry_date", "route", "rp_state_plate", "violation_code",
                "violation_description"])}
  ], lambda x: x IS NOT NULL)) AS differing_columns
  FROM v GROUP BY ticket_number HAVING count(*) >= 2),
r AS (SELECT ticket_number, count(DISTINCT run_id) AS runs FROM b GROUP BY ticket_number)
SELECT g.ticket_number, g.versions, r.runs, g.differing_columns FROM g JOIN r USING (ticket_number)
"""

QUARANTINE_BAD_CITATIONS = f"""
WITH b AS (SELECT *, lpad(issue_time, 4, '0') AS padded FROM parking_citations),
r AS (SELECT ticket_number, issue_date, issue_time, fine_amount, run_id, list_filter([
    CASE WHEN NOT regexp_full_match(coalesce(fine_amount, ''), '{DEC_TEXT}')
           OR try_cast(trim(fine_amount) AS DECIMAL(10,2)) IS NULL THEN 'bad_fine' END,
    CASE WHEN NOT regexp_full_match(coalesce(issue_date, ''), '{ISO_TS}')
           OR try_cast(replace(issue_date, 'T', ' ') AS TIMESTAMP) IS NULL THEN 'bad_issue_date' END,
    CASE WHEN {_clock_key('padded')} IS NULL THEN 'bad_issue_time' END,
    CASE WHEN ticket_number IS NULL OR trim(ticket_number) = '' THEN 'missing_ticket' END
  ], lambda x: x IS NOT NULL) AS reasons FROM b)
SELECT * FROM r WHERE len(reasons) > 0
"""

VALIDATE_OCCUPANCY_EVENTS = f"""
WITH listed AS (SELECT DISTINCT spaceid FROM parking_inventory_policies WHERE spaceid IS NOT NULL),
r AS (SELECT o.spaceid, o.eventtime, o.occupancystate, o.run_id, list_filter([
    CASE WHEN occupancystate IS NULL OR occupancystate NOT IN ('OCCUPIED', 'VACANT', 'UNKNOWN') THEN 'bad_state' END,
    CASE WHEN NOT regexp_full_match(coalesce(eventtime, ''), '{ISO_TS}')
           OR try_cast(replace(eventtime, 'T', ' ') AS TIMESTAMP) IS NULL THEN 'bad_time' END,
    CASE WHEN o.spaceid IS NULL THEN 'missing_space' END,
    CASE WHEN o.spaceid IS NOT NULL AND l.spaceid IS NULL THEN 'unknown_space' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM meter_occupancy o LEFT JOIN listed l ON o.spaceid = l.spaceid)
SELECT * FROM r WHERE len(reasons) > 0
"""


def _valid_point(lat: str, lon: str) -> str:
    return (f"({lat} IS NOT NULL AND {lon} IS NOT NULL AND {lat} <> 0 AND {lon} <> 0 "
            f"AND {lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)")


def _haversine(a: str, b: str, c: str, d: str) -> str:
    h = (f"pow(sin((radians({c}) - radians({a})) / 2), 2) + cos(radians({a})) * cos(radians({c})) "
         f"* pow(sin((radians({d}) - radians({b})) / 2), 2)")
    return f"(2 * 6371008.8 * asin(sqrt(least(1.0, {h}))))"


INGEST_OCCUPANCY_EXPORT = """
SELECT SpaceID AS spaceid,
  CASE WHEN regexp_full_match(EventTime_UTC, '[0-9]{4} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M')
    THEN strftime(try_strptime(EventTime_UTC, '%Y %b %d %I:%M:%S %p'), '%Y-%m-%dT%H:%M:%S.000') END AS eventtime,
  OccupancyState AS occupancystate, run_id
FROM occupancy_export
WHERE NOT coalesce(SpaceID = 'SpaceID' AND EventTime_UTC = 'EventTime_UTC' AND OccupancyState = 'OccupancyState', false)
"""

CITATION_CROSSTAB = f"""
WITH r AS (SELECT strftime(date_key, '%a') AS d, CAST(substr(time_of_day_key, 1, 2) AS INTEGER) AS h
           FROM ({FACT_CITATION}) WHERE date_key IS NOT NULL AND time_of_day_key IS NOT NULL AND ticket_number IS NOT NULL)
SELECT d AS day_of_week, {", ".join(f"count(*) FILTER (WHERE h = {h}) AS h{h:02d}" for h in range(24))}
FROM r GROUP BY d
"""

GEOCODE_MISMATCH = f"""
WITH j AS (SELECT ticket_number, loc_lat, loc_long, try_cast(geocodelocation AS JSON) AS g FROM ({TICKETS})),
p AS (SELECT ticket_number, loc_lat, loc_long,
  CASE WHEN json_array_length(g, '$.coordinates') = 2
        AND json_type(g, '$.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(g, '$.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(g, '$.coordinates[0]') AS DOUBLE) END AS glon,
  CASE WHEN json_array_length(g, '$.coordinates') = 2
        AND json_type(g, '$.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(g, '$.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(g, '$.coordinates[1]') AS DOUBLE) END AS glat
  FROM j),
d AS (SELECT ticket_number, {_haversine('loc_lat', 'loc_long', 'glat', 'glon')} AS distance_m FROM p
      WHERE {_valid_point('loc_lat', 'loc_long')} AND glat BETWEEN -90 AND 90 AND glon BETWEEN -180 AND 180)
SELECT * FROM d WHERE distance_m > 100
"""

CITATION_GEO_GRID = f"""
WITH b AS (SELECT loc_lat AS la, loc_long AS lo,
    CASE WHEN regexp_full_match(loc_lat, '{NUM_TEXT}') THEN try_cast(trim(loc_lat) AS DOUBLE) END AS dla,
    CASE WHEN regexp_full_match(loc_long, '{NUM_TEXT}') THEN try_cast(trim(loc_long) AS DOUBLE) END AS dlo
  FROM ({LATEST_BRONZE_CITATIONS}) WHERE ticket_number IS NOT NULL)
SELECT CAST(floor(try_cast(trim(la) AS DECIMAL(38,18)) * 100) / 100 AS DECIMAL(6,2)) AS cell_lat,
  CAST(floor(try_cast(trim(lo) AS DECIMAL(38,18)) * 100) / 100 AS DECIMAL(6,2)) AS cell_lon, count(*) AS tickets
FROM b WHERE {_valid_point('dla', 'dlo')} GROUP BY ALL
"""

NEAREST_METER_FOR_CITATION = f"""
WITH t AS (SELECT ticket_number, loc_lat AS lat, loc_long AS lon FROM ({TICKETS})
           WHERE meter_id IS NULL AND {_valid_point('loc_lat', 'loc_long')}),
i AS (SELECT spaceid, latitude AS lat, longitude AS lon
      FROM ({staged_inventory(f"({LATEST_INVENTORY_PER_SPACE})")})
      WHERE spaceid IS NOT NULL AND {_valid_point('latitude', 'longitude')}),
d AS (SELECT t.ticket_number, i.spaceid, {_haversine('t.lat', 't.lon', 'i.lat', 'i.lon')} AS distance_m FROM t, i)
SELECT ticket_number, arg_min(spaceid, (distance_m, spaceid)) AS spaceid, min(distance_m) AS distance_m
FROM d WHERE distance_m <= 50 GROUP BY ticket_number
"""

_INV_ROW = "blockface, metertype, ratetype, raterange, timelimit, latlng"
_INV_SAME = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _INV_ROW.split(", "))

INVENTORY_ROWS_PER_RUN = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY spaceid, run_id ORDER BY
    {", ".join(c + " NULLS FIRST" for c in _INV_ROW.split(", "))}) AS rn
  FROM parking_inventory_policies WHERE spaceid IS NOT NULL),
n AS (SELECT run_id, CAST(dense_rank() OVER (ORDER BY run_id) AS INTEGER) - 1 AS run_no
      FROM (SELECT DISTINCT run_id FROM r))
SELECT r.spaceid, r.run_id, n.run_no, {", ".join("r." + c for c in _INV_ROW.split(", "))} FROM r JOIN n USING (run_id) WHERE rn = 1
"""

INVENTORY_SNAPSHOT_DIFF = f"""
WITH p AS ({INVENTORY_ROWS_PER_RUN}),
runs AS (SELECT DISTINCT run_id, run_no FROM p),
j AS (SELECT coalesce(a.run_no, b.run_no + 1) AS run_no, a.spaceid AS now_space, b.spaceid AS before_space,
        ({_INV_SAME}) AS same
      FROM p a FULL JOIN p b ON a.spaceid = b.spaceid AND a.run_no = b.run_no + 1),
g AS (SELECT run_no, count(*) FILTER (WHERE before_space IS NULL) AS added, count(*) FILTER (WHERE now_space IS NULL) AS removed,
        count(*) FILTER (WHERE now_space IS NOT NULL AND before_space IS NOT NULL AND NOT same) AS changed,
        count(*) FILTER (WHERE now_space IS NOT NULL AND before_space IS NOT NULL AND same) AS unchanged
      FROM j GROUP BY run_no)
SELECT cur.run_id, prev.run_id AS previous_run_id, coalesce(added, 0) AS added, coalesce(removed, 0) AS removed,
  coalesce(changed, 0) AS changed, coalesce(unchanged, 0) AS unchanged
FROM runs cur JOIN runs prev ON prev.run_no = cur.run_no - 1 LEFT JOIN g ON g.run_no = cur.run_no
"""

INVENTORY_POLICY_HISTORY = f"""
WITH p AS ({INVENTORY_ROWS_PER_RUN}),
runs AS (SELECT DISTINCT run_id, run_no FROM p),
f AS (SELECT a.*, (b.spaceid IS NULL OR NOT ({_INV_SAME})) AS start
      FROM p a LEFT JOIN p b ON a.spaceid = b.spaceid AND b.run_no = a.run_no - 1),
v AS (SELECT *, sum(CAST(start AS INTEGER)) OVER (PARTITION BY spaceid ORDER BY run_no) AS version FROM f),
g AS (SELECT spaceid, version, arg_min(run_id, run_no) AS valid_from, max(run_no) AS last_no,
        {", ".join(f"any_value({c}) AS {c}" for c in _INV_ROW.split(", "))} FROM v GROUP BY spaceid, version)
SELECT g.spaceid, {", ".join("g." + c for c in _INV_ROW.split(", "))}, g.valid_from, nxt.run_id AS valid_to,
  nxt.run_id IS NULL AS is_current
FROM g LEFT JOIN runs nxt ON nxt.run_no = g.last_no + 1
"""

def _run_time(run_id: str) -> str:
    return f"strptime({run_id}, '%Y%m%d_%H%M%S')"


REVIEW_TIME_LIMIT_TICKETS = f"""
WITH t AS (SELECT ticket_number, meter_id AS spaceid,
    CAST(CAST(CAST(issue_date AS DATE) AS VARCHAR) || ' ' || {_clock_key('issue_time')} AS TIMESTAMP) AS issue_ts,
    CAST(substr({_clock_key('issue_time')}, 1, 2) AS INTEGER) * 60 + CAST(substr({_clock_key('issue_time')}, 4, 2) AS INTEGER)
      - CAST(substr({_clock_key('marked_time')}, 1, 2) AS INTEGER) * 60 - CAST(substr({_clock_key('marked_time')}, 4, 2) AS INTEGER) AS diff
  FROM ({TICKETS})),
h AS (SELECT *, {_run_time('valid_from')} AS s, {_run_time('valid_to')} AS e, min({_run_time('valid_from')}) OVER (PARTITION BY spaceid) AS first,
    upper(regexp_extract(timelimit, '^\\s*([0-9]+(?i:HR|MIN))\\s*$', 1)) AS l
  FROM ({INVENTORY_POLICY_HISTORY})),
m AS (SELECT *, CASE WHEN l LIKE '%HR' THEN 60 * CAST(replace(l, 'HR', '') AS INTEGER) WHEN l LIKE '%MIN' THEN CAST(replace(l, 'MIN', '') AS INTEGER) END AS limit_minutes
  FROM h)
SELECT t.ticket_number, t.spaceid, t.issue_ts, m.valid_from, m.limit_minutes, (diff + 1440) % 1440 AS overstay_minutes,
  (diff + 1440) % 1440 < m.limit_minutes AS too_early
FROM t JOIN m ON t.spaceid = m.spaceid AND ((issue_ts >= s AND (e IS NULL OR issue_ts < e)) OR (issue_ts < first AND s = first))
WHERE diff IS NOT NULL AND limit_minutes IS NOT NULL
"""

DENORMALIZE_CITATIONS = f"""
WITH f AS ({FACT_CITATION}), dd AS ({DIM_DATE}),
da AS (SELECT agency_key, min(description) AS agency_description FROM ({DIM_AGENCY}) GROUP BY agency_key),
dm AS (SELECT * EXCLUDE (rn, location_key) FROM (SELECT *, row_number() OVER (PARTITION BY meter_key ORDER BY meter_type NULLS LAST,
         rate_type NULLS LAST, rate_range NULLS LAST, time_limit NULLS LAST, location_key NULLS LAST) AS rn
       FROM ({DIM_METER})) WHERE rn = 1),
dt AS ({DIM_TIME_OF_DAY}), dv AS ({DIM_VIOLATION}), dl AS ({DIM_LOCATION}), dh AS ({DIM_VEHICLE})
SELECT f.*, dd.day_of_week, dd.month_name, da.agency_description, dm.meter_type, dm.rate_type, dm.rate_range,
  dm.time_limit, dt.hour, dt.minute, dv.code AS violation_code, dv.description AS violation_description,
  dl.address_number_street AS address, dl.latitude, dl.longitude, dh.rp_state_plate, dh.make
FROM f LEFT JOIN dd USING (date_key) LEFT JOIN da USING (agency_key) LEFT JOIN dm USING (meter_key)
  LEFT JOIN dt USING (time_of_day_key) LEFT JOIN dv USING (violation_key) LEFT JOIN dl USING (location_key)
  LEFT JOIN dh USING (vehicle_key)
"""


def _audit(name: str, child: str, col: str, dim: str, dcol: str) -> str:
    return f"""
SELECT '{name}' AS relationship, count(*) AS child_rows, count(*) FILTER (WHERE {col} IS NULL) AS null_keys,
  count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {dcol} FROM {dim} WHERE {dcol} IS NOT NULL)) AS orphan_rows,
  (SELECT count(*) FROM (SELECT {dcol} FROM {dim} WHERE {dcol} IS NOT NULL GROUP BY {dcol} HAVING count(*) > 1)) AS duplicate_dim_keys
FROM {child}"""


_RELATIONSHIPS = [
    ("fact_citation", "date_key", "dim_date", "date_key"),
    ("fact_citation", "agency_key", "dim_agency", "agency_key"),
    ("fact_citation", "meter_key", "dim_meter", "meter_key"),
    ("fact_citation", "time_of_day_key", "dim_time_of_day", "time_of_day_key"),
    ("fact_citation", "violation_key", "dim_violation", "violation_key"),
    ("fact_citation", "location_key", "dim_location", "location_key"),
    ("fact_citation", "vehicle_key", "dim_vehicle", "vehicle_key"),
    ("fact_occupancy", "meter_key", "dim_meter", "meter_key"),
    ("fact_occupancy", "date_key", "dim_date", "date_key"),
    ("fact_occupancy", "time_of_day_key", "dim_time_of_day", "time_of_day_key"),
    ("dim_meter", "location_key", "dim_location", "location_key"),
]

AUDIT_KEYS = f"""
WITH fact_citation AS ({FACT_CITATION}), fact_occupancy AS ({FACT_OCCUPANCY}), dim_date AS ({DIM_DATE}),
dim_agency AS ({DIM_AGENCY}), dim_meter AS ({DIM_METER}), dim_time_of_day AS ({DIM_TIME_OF_DAY}),
dim_violation AS ({DIM_VIOLATION}), dim_location AS ({DIM_LOCATION}), dim_vehicle AS ({DIM_VEHICLE})
{" UNION ALL ".join(_audit(f"{c}.{col}->{d}", c, col, d, dc) for c, col, d, dc in _RELATIONSHIPS)}
"""

RECONCILE_OCCUPANCY_SOURCES = f"""
WITH x AS (SELECT *, CAST(replace(eventtime, 'T', ' ') AS TIMESTAMP) AS ts FROM ({INGEST_OCCUPANCY_EXPORT}) WHERE spaceid IS NOT NULL),
xs AS (SELECT run_id, spaceid, ts AS export_eventtime, occupancystate AS export_state FROM (
         SELECT *, row_number() OVER (PARTITION BY run_id, spaceid ORDER BY ts DESC NULLS LAST, occupancystate NULLS LAST) AS rn
         FROM x) WHERE rn = 1),
runs AS (SELECT DISTINCT run_id, try_strptime(run_id, '%Y%m%d_%H%M%S') AS run_ts FROM occupancy_export),
e AS ({EVENTS}),
api AS (SELECT r.run_id, e.spaceid, max(e.eventtime) AS api_eventtime, arg_max(e.occupancystate, e.eventtime) AS api_state
        FROM runs r JOIN e ON e.eventtime <= r.run_ts GROUP BY r.run_id, e.spaceid)
SELECT coalesce(xs.run_id, api.run_id) AS run_id, coalesce(xs.spaceid, api.spaceid) AS spaceid,
  CASE WHEN xs.spaceid IS NOT NULL AND api.spaceid IS NOT NULL THEN
    CASE WHEN api_eventtime IS NOT DISTINCT FROM export_eventtime AND api_state IS NOT DISTINCT FROM export_state
         THEN 'match' ELSE 'differs' END
  WHEN xs.spaceid IS NOT NULL THEN 'export_only' ELSE 'api_only' END AS status,
  api_eventtime, export_eventtime
FROM xs FULL JOIN api ON xs.run_id = api.run_id AND xs.spaceid = api.spaceid
"""

UTILIZATION_VS_ENFORCEMENT = f"""
WITH e AS ({EVENTS}),
sp AS (SELECT spaceid, occupancystate AS st, eventtime AS s,
         coalesce(lead(eventtime) OVER (PARTITION BY spaceid ORDER BY eventtime), (SELECT max(eventtime) FROM e)) AS t FROM e),
r AS (SELECT spaceid, sum(CASE WHEN st = 'OCCUPIED' THEN epoch_us(t - s) ELSE 0 END) / sum(epoch_us(t - s)) AS rate
      FROM sp WHERE st IN ('OCCUPIED', 'VACANT') GROUP BY spaceid HAVING sum(epoch_us(t - s)) > 0),
c AS (SELECT meter_id, count(*) AS n FROM ({TICKETS})
      WHERE meter_id IS NOT NULL AND CAST(issue_date AS DATE) BETWEEN (SELECT min(CAST(eventtime AS DATE)) FROM e)
        AND (SELECT max(CAST(eventtime AS DATE)) FROM e) GROUP BY meter_id),
j AS (SELECT rate, CAST(coalesce(n, 0) AS DOUBLE) AS tickets FROM r LEFT JOIN c ON c.meter_id = r.spaceid)
SELECT count(*) AS spaces,
  CASE WHEN count(*) >= 2 AND stddev_pop(rate) > 0 AND stddev_pop(tickets) > 0
       THEN covar_pop(rate, tickets) / (stddev_pop(rate) * stddev_pop(tickets)) END AS correlation
FROM j
"""

MERGE_CITATION_UPDATES = f"""
WITH tgt AS ({TICKETS}),
src0 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_number ORDER BY row_id DESC) AS rn
                        FROM citation_records WHERE ticket_number IS NOT NULL) WHERE rn = 1),
src AS ({typed_citations("src0", geocode="CAST(to_json(geocodelocation) AS VARCHAR)", extra="'records' AS last_source")})
SELECT * FROM src
UNION ALL
SELECT * EXCLUDE (run_id), run_id AS last_source FROM tgt WHERE ticket_number NOT IN (SELECT ticket_number FROM src)
"""


def ingested_citations(records: str, run_id: str) -> str:
    """What an ingest run lands of the API's ``records``."""
    return f"""
SELECT row_id, * EXCLUDE (row_id, geocodelocation), CAST(to_json(geocodelocation) AS VARCHAR) AS geocodelocation,
  '{run_id}' AS run_id
FROM {records}
WHERE regexp_full_match(issue_date, '{ISO_TS}')
  AND try_cast(replace(issue_date, 'T', ' ') AS TIMESTAMP) >= TIMESTAMP '2021-01-01 00:00:00'
"""


INGEST_CITATIONS_PAGED = ingested_citations("citation_records", "20260615_060000")


def fact_of(silver: str, extra: str = "") -> str:
    """The citation fact of typed citations."""
    return FACT_CITATION.replace(SILVER_CITATIONS, silver).replace(" AS vehicle_key", f" AS vehicle_key{extra}")


# Each ticket's row from the last of both daily runs that brings it, else its newest landed row.
REFRESH_STAR_DAILY = fact_of(f"""
WITH runs AS ({ingested_citations("citation_records", "20260615_060000")} UNION ALL BY NAME
              {ingested_citations("citation_records_next", "20260616_060000")}),
newest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_number ORDER BY run_id DESC, row_id DESC) AS rn FROM runs WHERE ticket_number IS NOT NULL
) WHERE rn = 1)
SELECT * FROM ({typed_citations("newest")})
UNION ALL BY NAME
SELECT * FROM ({TICKETS}) WHERE ticket_number NOT IN (SELECT ticket_number FROM newest)
""", extra=", run_id AS last_run")

_RUN = "'20260615_060000' AS run_id"
RUN_DAILY_INGEST = f"""
SELECT 'meter_occupancy' AS feed, row_id, {_RUN}, spaceid, eventtime, occupancystate,
  {", ".join(f"NULL AS {c}" for c in ("blockface", "metertype", "ratetype", "raterange", "timelimit", "latlng"))} FROM occupancy_records
UNION ALL BY NAME
SELECT 'parking_inventory_policies' AS feed, * EXCLUDE (latlng), CAST(to_json(latlng) AS VARCHAR) AS latlng, {_RUN} FROM inventory_records
UNION ALL BY NAME
SELECT 'parking_citations' AS feed, * FROM ({INGEST_CITATIONS_PAGED})
"""

EXPORT_OCCUPANCY_TO_DATABASE = "SELECT SpaceID, EventTime_UTC, OccupancyState, run_id FROM occupancy_export"

LOAD_STAGING = STAGED_INVENTORY

_GOLD = [("dim_agency", DIM_AGENCY), ("dim_date", DIM_DATE), ("dim_location", DIM_LOCATION), ("dim_meter", DIM_METER),
         ("dim_time_of_day", DIM_TIME_OF_DAY), ("dim_vehicle", DIM_VEHICLE), ("dim_violation", DIM_VIOLATION),
         ("fact_citation", FACT_CITATION), ("fact_occupancy", FACT_OCCUPANCY)]

BUILD_STAR_SCHEMA = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in _GOLD
)


REPEAT_OFFENDER_VEHICLES = f"""
WITH g AS (SELECT rp_state_plate, plate_expiry_date, make, body_style_desc, color_desc, count(*) AS tickets,
             min(CAST(issue_date AS DATE)) AS first_day, max(CAST(issue_date AS DATE)) AS last_day
           FROM ({TICKETS}) WHERE rp_state_plate IS NOT NULL AND plate_expiry_date IS NOT NULL GROUP BY ALL)
SELECT {VEHICLE_KEY} AS vehicle_key, rp_state_plate, plate_expiry_date, make, body_style_desc, color_desc, tickets,
  first_day, last_day, CAST(date_diff('day', first_day, last_day) AS INTEGER) AS span_days
FROM g WHERE tickets >= 2
"""

OCCUPANCY_HEATMAP = f"""
SELECT strftime(hour_start, '%a') AS day_of_week, CAST(hour(hour_start) AS INTEGER) AS hour, count(*) AS space_hours,
  sum(occupied_seconds) AS occupied_seconds, sum(known_seconds) AS known_seconds,
  sum(occupied_seconds) / sum(known_seconds) AS occupancy_rate
FROM ({HOURLY_OCCUPANCY_RATE}) GROUP BY ALL
"""


APPROX_TOP_LOCATIONS = f"""
WITH t AS (SELECT nullif(upper(regexp_replace(regexp_replace(location, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g'),
                 '{_WS_CLASS}+', ' ', 'g')), '') AS address FROM ({TICKETS}))
SELECT address, count(*) AS approx_tickets FROM t WHERE address IS NOT NULL
GROUP BY address ORDER BY approx_tickets DESC, address LIMIT 20
"""


def _norm_address(col: str) -> str:
    return (f"nullif(upper(regexp_replace(regexp_replace({col}, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g'), "
            f"'{_WS_CLASS}+', ' ', 'g')), '')")


def _point_node(lat: str, lon: str) -> str:
    la, lo = _coord(lat), _coord(lon)
    return (f"CASE WHEN {la} IS NOT NULL AND {lo} IS NOT NULL AND {la} <> 0 AND {lo} <> 0 "
            f"THEN '1' || CAST({la} AS VARCHAR) || ',' || CAST({lo} AS VARCHAR) END")


RESOLVE_LOCATIONS = f"""
WITH RECURSIVE
rows AS (
  SELECT {_norm_address('location')} AS a, {_point_node('loc_lat', 'loc_long')} AS p FROM ({SILVER_CITATIONS})
  UNION ALL
  SELECT {_norm_address('blockface')}, {_point_node('latitude', 'longitude')} FROM ({STAGED_INVENTORY})
),
links AS (SELECT DISTINCT '0' || a AS u, p AS v FROM rows WHERE a IS NOT NULL),
edges AS (SELECT u, v FROM links WHERE v IS NOT NULL UNION SELECT v, u FROM links WHERE v IS NOT NULL
          UNION SELECT u, u FROM links),
reach(node, label) AS (
  SELECT u, u FROM edges
  UNION
  SELECT e.v, r.label FROM reach r JOIN edges e ON r.node = e.u
),
comp AS (SELECT node, min(label) AS component FROM reach GROUP BY node),
sizes AS (SELECT component, count(*) FILTER (WHERE node LIKE '0%') AS addresses,
            count(*) FILTER (WHERE node LIKE '1%') AS points FROM comp GROUP BY component)
SELECT substr(c.node, 2) AS address, substr(c.component, 2) AS component, s.addresses, s.points
FROM comp c JOIN sizes s USING (component) WHERE c.node LIKE '0%'
"""


TICKETS_AT_VACANT_SPACES = f"""
WITH a AS ({CITATION_OCCUPANCY_ASOF}),
c AS (SELECT ticket_number, {CODE} AS violation_code FROM ({TICKETS}))
SELECT violation_code, count(*) AS sensed_tickets, count(*) FILTER (WHERE occupancystate = 'VACANT') AS vacant_tickets,
  count(*) FILTER (WHERE occupancystate = 'VACANT') / count(*) AS vacant_share
FROM a JOIN c USING (ticket_number) WHERE occupancystate IS NOT NULL GROUP BY violation_code
"""

PARKING_GUIDE = f"""
WITH h AS ({HOURLY_OCCUPANCY_RATE}),
i AS (SELECT spaceid, {_norm_address('blockface')} AS address FROM ({LATEST_INVENTORY_PER_SPACE}) WHERE spaceid IS NOT NULL),
t AS (SELECT meter_id, date_trunc('hour', CAST(CAST(issue_date AS DATE) AS TIMESTAMP) + CAST({_clock_key('issue_time')} AS INTERVAL)) AS issue_hour
      FROM ({TICKETS}) WHERE issue_date IS NOT NULL AND {_clock_key('issue_time')} IS NOT NULL),
n AS (SELECT h.*, (SELECT count(*) FROM t WHERE t.meter_id = h.spaceid AND t.issue_hour = h.hour_start) AS tickets FROM h)
SELECT address, CAST(hour(hour_start) AS INTEGER) AS hour, count(DISTINCT n.spaceid) AS spaces,
  (sum(known_seconds) - sum(occupied_seconds)) / sum(known_seconds) AS vacant_share,
  sum(occupied_seconds) / 3600 AS occupied_hours, CAST(sum(tickets) AS BIGINT) AS tickets,
  sum(tickets) / nullif(sum(occupied_seconds) / 3600, 0) AS tickets_per_occupied_hour
FROM n JOIN i USING (spaceid) WHERE address IS NOT NULL GROUP BY ALL
"""

NEAREST_OPEN_PARKING = f"""
WITH l AS (SELECT * FROM ({DIM_LOCATION}) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
s AS (SELECT spaceid FROM ({EVENTS}) GROUP BY spaceid HAVING arg_max(coalesce(occupancystate, ''), eventtime) = 'VACANT'),
i AS (SELECT spaceid, latitude AS lat, longitude AS lon FROM ({staged_inventory(f"({LATEST_INVENTORY_PER_SPACE})")})
      WHERE {_valid_point('latitude', 'longitude')} AND spaceid IN (SELECT spaceid FROM s)),
d AS (SELECT location_key, address_number_street, spaceid, {_haversine('l.latitude', 'l.longitude', 'i.lat', 'i.lon')} AS metres FROM l, i),
c AS (SELECT *, CASE WHEN metres < 0.001 THEN 0 ELSE metres END AS distance_m FROM d),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY location_key ORDER BY distance_m, spaceid) AS INTEGER) AS rank FROM c)
SELECT location_key, rank, address_number_street, spaceid, distance_m FROM r WHERE rank <= 3
"""

# Statements keyed by the job they state.
BY_JOB = {
    "review_time_limit_tickets": REVIEW_TIME_LIMIT_TICKETS,
    "run_daily_ingest": RUN_DAILY_INGEST,
    "refresh_star_daily": REFRESH_STAR_DAILY,
    "fact_citation": FACT_CITATION,
    "fact_occupancy": FACT_OCCUPANCY,
    "dim_agency": DIM_AGENCY,
    "dim_date": DIM_DATE,
    "dim_location": DIM_LOCATION,
    "dim_meter": DIM_METER,
    "dim_time_of_day": DIM_TIME_OF_DAY,
    "dim_vehicle": DIM_VEHICLE,
    "dim_violation": DIM_VIOLATION,
    "top_makes": TOP_MAKES,
    "daily_citations": DAILY_CITATIONS,
    "clean_occupancy": CLEAN_OCCUPANCY,
    "clean_bronze_to_silver": CLEAN_BRONZE_TO_SILVER,
    "latest_citation_per_ticket": LATEST_CITATION_PER_TICKET,
    "fine_stats": FINE_STATS,
    "citation_rollup": CITATION_ROLLUP,
    "dedupe_occupancy_events": DEDUPE_OCCUPANCY_EVENTS,
    "sensor_gaps": SENSOR_GAPS,
    "occupancy_sessions": OCCUPANCY_SESSIONS,
    "citation_occupancy_asof": CITATION_OCCUPANCY_ASOF,
    "enforcement_rank": ENFORCEMENT_RANK,
    "monthly_fine_revenue": MONTHLY_FINE_REVENUE,
    "violation_trend_yoy": VIOLATION_TREND_YOY,
    "top_violations_per_agency": TOP_VIOLATIONS_PER_AGENCY,
    "daily_citations_moving_average": DAILY_CITATIONS_MOVING_AVERAGE,
    "citation_volume_anomalies": CITATION_VOLUME_ANOMALIES,
    "make_counts_normalized": MAKE_COUNTS_NORMALIZED,
    "landing_latency": LANDING_LATENCY,
    "route_workload": ROUTE_WORKLOAD,
    "out_of_state_share_monthly": OUT_OF_STATE_SHARE_MONTHLY,
    "time_limit_overstay": TIME_LIMIT_OVERSTAY,
    "citation_cube": CITATION_CUBE,
    "latest_inventory_per_space": LATEST_INVENTORY_PER_SPACE,
    "tickets_per_meter_policy": TICKETS_PER_METER_POLICY,
    "open_parking": OPEN_PARKING,
    "occupancy_state_shares_daily": OCCUPANCY_STATE_SHARES_DAILY,
    "meter_turnover_daily": METER_TURNOVER_DAILY,
    "hourly_occupancy_rate": HOURLY_OCCUPANCY_RATE,
    "profile_load": PROFILE_LOAD,
    "conflicting_ticket_versions": CONFLICTING_TICKET_VERSIONS,
    "quarantine_bad_citations": QUARANTINE_BAD_CITATIONS,
    "validate_occupancy_events": VALIDATE_OCCUPANCY_EVENTS,
    "ingest_occupancy_export": INGEST_OCCUPANCY_EXPORT,
    "citation_crosstab": CITATION_CROSSTAB,
    "geocode_mismatch": GEOCODE_MISMATCH,
    "citation_geo_grid": CITATION_GEO_GRID,
    "nearest_meter_for_citation": NEAREST_METER_FOR_CITATION,
    "inventory_snapshot_diff": INVENTORY_SNAPSHOT_DIFF,
    "inventory_policy_history": INVENTORY_POLICY_HISTORY,
    "denormalize_citations": DENORMALIZE_CITATIONS,
    "audit_keys": AUDIT_KEYS,
    "reconcile_occupancy_sources": RECONCILE_OCCUPANCY_SOURCES,
    "utilization_vs_enforcement": UTILIZATION_VS_ENFORCEMENT,
    "merge_citation_updates": MERGE_CITATION_UPDATES,
    "ingest_citations_paged": INGEST_CITATIONS_PAGED,
    "export_occupancy_to_database": EXPORT_OCCUPANCY_TO_DATABASE,
    "load_staging": LOAD_STAGING,
    "build_star_schema": BUILD_STAR_SCHEMA,
    "repeat_offender_vehicles": REPEAT_OFFENDER_VEHICLES,
    "occupancy_heatmap": OCCUPANCY_HEATMAP,
    "approx_top_locations": APPROX_TOP_LOCATIONS,
    "resolve_locations": RESOLVE_LOCATIONS,
    "tickets_at_vacant_spaces": TICKETS_AT_VACANT_SPACES,
    "parking_guide": PARKING_GUIDE,
}
