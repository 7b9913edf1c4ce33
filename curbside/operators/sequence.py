"""Skew-safe scans over rows ordered by time within a key (previous / next row, carry-forward).

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a
busy sensor or meter with a large share of all rows would be read by one task.
Here rows are shuffled by key and calendar day, and each day of a key is scanned
on its own. What a scan needs from other days comes from a second, small window:
it sees at most two rows per key and day.

The day follows from the row itself, so a task that runs again after an executor
loss finds the same rows, and nothing has to be written in between.

The first order column is a date or timestamp. It and the keys are never NULL, and
the order columns together with the keys identify a row (a total order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = "_day"


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    previous: bool = True,
    following: bool = True,
) -> DataFrame:
    """Add ``prev_<c>`` and/or ``next_<c>`` for each ``c`` in ``columns``: the values of the
    previous and next row of the same key in ``order`` (NULL at the ends)."""
    within_day = Window.partitionBy(*keys, DAY).orderBy(*order)
    across_days = Window.partitionBy(*keys).orderBy(*order)
    row = F.struct(*[F.col(c) for c in columns])
    scanned = df.withColumn(DAY, F.to_date(order[0])).select(
        "*", F.lag(row).over(within_day).alias("_before"), F.lead(row).over(within_day).alias("_after")
    )
    at_edge = F.col("_before").isNull() | F.col("_after").isNull()
    edges = scanned.filter(at_edge).withColumns({
        "_before": F.coalesce("_before", F.lag(row).over(across_days)),
        "_after": F.coalesce("_after", F.lead(row).over(across_days)),
    })
    out = [F.col(f"_before.{c}").alias(f"prev_{c}") for c in columns] if previous else []
    out += [F.col(f"_after.{c}").alias(f"next_{c}") for c in columns] if following else []
    return scanned.filter(~at_edge).unionByName(edges).select(*df.columns, *out)


def carry_forward(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], source: Column
) -> DataFrame:
    """Add ``last_<c>``: the values of the latest row at or before each row, within its key,
    among rows where ``source`` is true (an as-of lookup). NULL when there is none."""
    day = [*keys, DAY]
    so_far = Window.partitionBy(*day).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row = F.struct(*[F.col(c) for c in columns])
    scanned = df.withColumn(DAY, F.to_date(order[0])).withColumn(
        "_hit", F.last(F.when(source, row), ignorenulls=True).over(so_far)
    )
    # Rows before the first source row of their day take the last one of the days before.
    ends = scanned.groupBy(*day).agg(F.max_by("_hit", F.struct(*[F.col(c) for c in order])).alias("_end"))
    days_before = Window.partitionBy(*keys).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*day, F.last("_end", ignorenulls=True).over(days_before).alias("_carried"))
    return scanned.join(carried, day, "left").withColumn("_hit", F.coalesce("_hit", "_carried")).select(
        *df.columns, *[F.col(f"_hit.{c}").alias(f"last_{c}") for c in columns]
    )
