"""Typing of feed text: timestamps, integers, decimals, doubles and JSON points.

Bad text becomes NULL instead of failing the job; ``quality.profile_load`` counts
the values lost this way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO date, optionally followed by 'T' or a space and a time with an optional fraction.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"
# Integer text with optional surrounding spaces.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# Plain decimal text with optional surrounding spaces.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"
# Numeric text, exponent allowed.
NUMERIC_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_ntz(col: str | Column) -> Column:
    """ISO text to a zone-less timestamp with no shift; anything else is NULL."""
    c = _c(col)
    return F.when(c.rlike(ISO_TIMESTAMP), c.try_cast("timestamp_ntz"))


def to_int(col: str | Column) -> Column:
    """Integer text (surrounding spaces ignored) to int; anything else is NULL."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def to_money(col: str | Column) -> Column:
    """Decimal text rounded half up to cents; NULL if not a number or over 8 integer digits."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("decimal(10,2)"))


def to_double(col: str | Column) -> Column:
    """Numeric text to double; anything else is NULL."""
    c = _c(col)
    return F.when(c.rlike(NUMERIC_TEXT), c.try_cast("double"))


def pad_hhmm(col: str | Column) -> Column:
    """Left-pad clock text to four characters with zeros; longer text is cut to four."""
    return F.lpad(_c(col), 4, "0")


def json_number(json_text: str | Column, field: str) -> Column:
    """A top-level field of a JSON object, given as a number or numeric text, as double.

    NULL when the text is NULL or not valid JSON, is not an object, lacks the
    field, or the value is not numeric.
    """
    value = F.try_variant_get(F.try_parse_json(_c(json_text)), f"$.{field}", "string")
    return to_double(value)


def expiry_date(col: str | Column) -> Column:
    """Plate expiry text as a date: six digits ``yyyyMM`` (first of the month) or ``yyyy-MM-dd``."""
    c = _c(col)
    return (
        F.when(c.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$"), F.try_to_date(c, "yyyyMM"))
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    )


def run_timestamp(col: str | Column) -> Column:
    """A landing run id ``yyyyMMdd_HHmmss`` as a zone-less timestamp."""
    c = _c(col)
    iso = F.concat(
        F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2),
        F.lit(" "), F.substring(c, 10, 2), F.lit(":"), F.substring(c, 12, 2), F.lit(":"), F.substring(c, 14, 2),
    )
    return F.when(c.rlike(r"^[0-9]{8}_[0-9]{6}$"), iso.try_cast("timestamp_ntz"))


def run_date(col: str | Column) -> Column:
    """The date in the first eight characters (``yyyyMMdd``) of a run id."""
    c = F.substring(_c(col), 1, 8)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds between two zone-less timestamps, whatever the session's time zone."""
    start, end = (F.col(ts) if isinstance(ts, str) else ts for ts in (start, end))
    return ((end - start).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")
