"""Surrogate keys and the derived key columns that dimensions and facts share.

Dimensions and facts compute the same key expressions independently, so a fact
never has to look its keys up in a dimension (no join when building facts).

Key rule: every part is cast to text, a NULL part is written as U+001E, the parts
are joined with U+001F, and the key is the lower-case hex MD5 of the result.
Coordinates enter keys as ``decimal(18,8)`` text such as ``34.05000000``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PART = "\u001e"  # stands for a NULL key part
PART_SEPARATOR = "\u001f"  # joins key parts

UNKNOWN_CODE = "UNKNOWN CODE"
UNKNOWN_DESCRIPTION = "UNKNOWN DESCRIPTION"
UNKNOWN_ADDRESS = "UNKNOWN ADDRESS"
UNKNOWN_LOCATION = "UNKNOWN_LOCATION"

VEHICLE_COLUMNS = ["rp_state_plate", "plate_expiry_date", "make", "body_style_desc", "color_desc"]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def surrogate_key(*parts: str | Column) -> Column:
    """MD5 surrogate key over the given parts (see the module docstring for the rule)."""
    texts = [F.coalesce(_c(p).cast("string"), F.lit(NULL_PART)) for p in parts]
    return F.md5(F.concat_ws(PART_SEPARATOR, *texts))


def coordinate(col: str | Column) -> Column:
    """A coordinate rounded to ``decimal(18,8)``; NULL when it cannot be represented."""
    return _c(col).try_cast("decimal(18,8)")


def point_key(lat: str | Column, lon: str | Column) -> Column:
    """Key of a point from two coordinates, each rounded to ``decimal(18,8)`` (no NULL guard)."""
    return surrogate_key(coordinate(lat), coordinate(lon))


def fact_location_key(lat: str | Column, lon: str | Column) -> Column:
    """A ticket's location key: ``UNKNOWN_LOCATION`` when a coordinate is NULL or zero."""
    lat_c, lon_c = _c(lat), _c(lon)
    missing = lat_c.isNull() | lon_c.isNull() | (lat_c == 0) | (lon_c == 0)
    return F.when(missing, F.lit(UNKNOWN_LOCATION)).otherwise(point_key(lat_c, lon_c))


def clock_key(hhmm: str | Column) -> Column:
    """Clock text to an ``HH:MM:00`` key, or NULL when the time cannot be read.

    NULL when the text is NULL or only spaces. Otherwise its digits are kept,
    left-padded with zeros to four and cut to four, and read as hour and minute;
    an hour outside 0-23 or a minute outside 0-59 gives NULL.
    """
    c = _c(hhmm)
    digits = F.lpad(F.regexp_replace(c, "[^0-9]", ""), 4, "0")
    hour = F.substring(digits, 1, 2).cast("int")
    minute = F.substring(digits, 3, 2).cast("int")
    valid = c.isNotNull() & (F.trim(c) != "") & hour.between(0, 23) & minute.between(0, 59)
    return F.when(valid, F.format_string("%02d:%02d:00", hour, minute))


def clock_minutes(hhmm: str | Column) -> Column:
    """Minutes since midnight of clock text read as in :func:`clock_key`, else NULL."""
    key = clock_key(hhmm)
    return F.substring(key, 1, 2).cast("int") * 60 + F.substring(key, 4, 2).cast("int")


def issue_timestamp() -> Column:
    """A ticket's issue day and clock time as one zone-less timestamp; NULL unless both are readable."""
    return F.to_timestamp_ntz(F.concat(F.to_date("issue_date").cast("string"), F.lit(" "), clock_key("issue_time")))


def overstay_minutes() -> Column:
    """Minutes from the chalk mark to the ticket, over midnight if need be; NULL unless both times are readable."""
    minutes = clock_minutes("issue_time") - clock_minutes("marked_time")
    return F.when(minutes < 0, minutes + 1440).otherwise(minutes)


def timestamp_clock_key(ts: str | Column) -> Column:
    """The ``HH:mm:ss`` of a zone-less timestamp, fraction dropped and no zone shift."""
    return F.substring(_c(ts).cast("string"), 12, 8)


def timestamp_text(ts: str | Column) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss`` text, fraction dropped."""
    return F.substring(_c(ts).cast("string"), 1, 19)


def clean_label(col: str | Column, unknown: str) -> Column:
    """Trim outer U+0020 spaces (tabs and no-break spaces stay); blank or NULL becomes ``unknown``."""
    return F.coalesce(F.nullif(F.trim(_c(col)), F.lit("")), F.lit(unknown))


def violation_code(col: str | Column = "violation_code") -> Column:
    return clean_label(col, UNKNOWN_CODE)


def violation_description(col: str | Column = "violation_description") -> Column:
    return clean_label(col, UNKNOWN_DESCRIPTION)


def violation_key(code: str | Column = "violation_code", description: str | Column = "violation_description") -> Column:
    return surrogate_key(violation_code(code), violation_description(description))


def vehicle_key() -> Column:
    return surrogate_key(*VEHICLE_COLUMNS)
