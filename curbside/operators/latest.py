"""Latest-row selection over repeated landings.

Each ingest run lands a full copy of a feed, and a retry may land a run twice, so
a key can hold many rows. These operators keep one row per key from the newest
run. They use ``row_number() = 1``, which Spark plans as a partial top-1 before
the shuffle and a final top-1 after it: at most one row per key leaves each map
task, so even a key holding a third of all rows ships little data.

Rows whose key is NULL cannot be matched across runs; they are kept from the
newest run of the table only, once per distinct row. The newest run is found
with a scalar subquery, so no row passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside import schemas
from curbside.functions import parse
from curbside.operators import clean


def newest_run(df: DataFrame, run_col: str = schemas.RUN_ID) -> Column:
    """The greatest run id of ``df`` as a scalar subquery column."""
    return df.agg(F.max(run_col)).scalar()


def _has_key(keys: Sequence[str]) -> Column:
    return reduce(and_, [F.col(k).isNotNull() for k in keys])


def newest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], run_col: str = schemas.RUN_ID
) -> DataFrame:
    """One row per non-NULL key: the first row under ``run_col`` descending, then ``order``."""
    w = Window.partitionBy(*keys).orderBy(F.col(run_col).desc(), *order)
    ranked = df.filter(_has_key(keys)).withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def newest_without_key(df: DataFrame, keys: Sequence[str], run_col: str = schemas.RUN_ID) -> DataFrame:
    """The newest run's rows with any NULL key part, repeats included."""
    return df.filter(~_has_key(keys) & (F.col(run_col) == newest_run(df, run_col)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], run_col: str = schemas.RUN_ID
) -> DataFrame:
    """``newest_per_key``, and each distinct row of ``newest_without_key``."""
    return newest_per_key(df, keys, order, run_col).unionByName(newest_without_key(df, keys, run_col).distinct())


def text_order(columns: Sequence[str]) -> list[Column]:
    """Order rows column by column as text, NULLs first."""
    return [F.col(c).cast("string").asc_nulls_first() for c in columns]


def latest_tickets(bronze: DataFrame, shares: Sequence[Column] = ()) -> DataFrame:
    """Each non-NULL ticket's row from its newest landing run (bronze text in, bronze text out).

    Within that run, the largest fine wins (NULL lowest), then the least row
    compared column by column as text.

    Tickets repeat little within a file, so ranking them there first would sort whole files and drop next to
    nothing. Rows are dealt out by ticket before they are ranked; a task sorts one such share. ``shares``, made from
    the ticket number, deal them out as a table needs them that is written next.
    """
    order = [parse.to_money("fine_amount").desc_nulls_last()] + text_order(schemas.CITATION_COLUMNS)
    named = {f"_share_{n}": share for n, share in enumerate(shares)}
    dealt = bronze.filter("ticket_number IS NOT NULL").withColumns(named).repartition(*(named or ["ticket_number"]))
    return newest_per_key(dealt, [*named, "ticket_number"], order).drop(*named)


def latest_citations(bronze: DataFrame) -> DataFrame:
    """``latest_tickets`` typed, and the newest run's rows without a ticket number, once per
    distinct typed row: ``63`` and ``63.00`` are the same fine."""
    without_number = clean.clean_citations(newest_without_key(bronze, ["ticket_number"])).distinct()
    return clean.clean_citations(latest_tickets(bronze)).unionByName(without_number)


def latest_inventory(bronze: DataFrame) -> DataFrame:
    """Each space's row from the newest snapshot run that lists it (text unchanged)."""
    return latest_per_key(bronze, ["spaceid"], text_order(schemas.INVENTORY_COLUMNS))


EVENT_KEY, EVENT_ORDER = ["spaceid", "eventtime"], "occupancystate"


def distinct_events(silver: DataFrame) -> DataFrame:
    """``dedupe_occupancy`` without the rows that lack a space or a time."""
    return newest_per_key(silver, EVENT_KEY, [F.col(EVENT_ORDER).asc_nulls_last()])


def dedupe_occupancy(silver: DataFrame) -> DataFrame:
    """One row per (spaceid, eventtime): newest run first, then the alphabetically first state."""
    return latest_per_key(silver, EVENT_KEY, [F.col(EVENT_ORDER).asc_nulls_last()])
