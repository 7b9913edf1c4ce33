"""Normalization of free text: addresses, makes and plate states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind, the no-break space included.
_WS = r"[\s\x0b\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_c(col), f"^{_WS}+|{_WS}+$", "")


def normalize_upper(col: str | Column) -> Column:
    """Outer white space removed, then upper-cased; empty becomes NULL."""
    return F.nullif(F.upper(strip_space(col)), F.lit(""))


def normalize_address(col: str | Column) -> Column:
    """Outer white space removed, inner runs collapsed to one space, upper-cased; empty is NULL."""
    collapsed = F.regexp_replace(strip_space(col), f"{_WS}+", " ")
    return F.nullif(F.upper(collapsed), F.lit(""))
