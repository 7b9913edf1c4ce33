"""Snapshot history: slowly changing versions of meters and run-to-run differences.

Each inventory run is a full snapshot. Runs are numbered in ``run_id`` order over
the whole table, and a space's row in run ``i`` is compared with its row in run
``i - 1`` by an equi-join on ``(spaceid, run number)``; no per-space window over
the whole history is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside import schemas

ATTRIBUTES = [c for c in schemas.INVENTORY_COLUMNS if c != "spaceid"]


def rows_per_run(inventory: DataFrame) -> DataFrame:
    """One row per (space, run): the least of its rows, compared column by column, NULLs first."""
    best = F.min(F.struct(*[F.col(c) for c in ATTRIBUTES])).alias("_row")
    return (
        inventory.filter(F.col("spaceid").isNotNull())
        .groupBy("spaceid", "run_id")
        .agg(best)
        .select("spaceid", "run_id", *[F.col(f"_row.{c}").alias(c) for c in ATTRIBUTES])
    )


def number_runs(per_run: DataFrame) -> DataFrame:
    """(run_id, run_no) for every run of the table, numbered from 0 in run_id order.

    There is one row per landing run, so this window runs over a small table.
    """
    runs = per_run.select("run_id").distinct()
    return runs.select("run_id", (F.row_number().over(Window.orderBy("run_id")) - 1).alias("run_no"))


def _same_row(left: str, right: str) -> F.Column:
    cond = F.lit(True)
    for c in ATTRIBUTES:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def _with_previous(per_run: DataFrame, runs: DataFrame) -> DataFrame:
    numbered = per_run.join(runs, "run_id", "inner")
    prev = numbered.select(
        "spaceid", (F.col("run_no") + 1).alias("run_no"), F.struct(*[F.col(c) for c in ATTRIBUTES]).alias("_p")
    )
    cur = numbered.select("spaceid", "run_no", "run_id", F.struct(*[F.col(c) for c in ATTRIBUTES]).alias("_c"))
    return cur.join(prev, ["spaceid", "run_no"], "left")


def policy_history(inventory: DataFrame) -> DataFrame:
    """Versions of each space: one per unbroken span of identical rows in consecutive runs."""
    per_run = rows_per_run(inventory)
    runs = number_runs(per_run)
    pair = _with_previous(per_run, runs)
    starts = F.col("_p").isNull() | ~_same_row("_c", "_p")
    flagged = pair.select("spaceid", "run_no", "run_id", "_c", starts.alias("_start"))
    # The next run's row of the same space decides whether the version continues.
    following = flagged.select("spaceid", (F.col("run_no") - 1).alias("run_no"), F.col("_start").alias("_next_start"))
    ends = flagged.join(following, ["spaceid", "run_no"], "left").withColumn(
        "_ends", F.coalesce(F.col("_next_start"), F.lit(True))
    )
    # A space has one row per landing run, so its window stays small.
    so_far = Window.partitionBy("spaceid").orderBy("run_no")
    version = ends.withColumn("valid_from", F.last(F.when(F.col("_start"), F.col("run_id")), ignorenulls=True).over(so_far))
    closed = version.filter("_ends").select("spaceid", "valid_from", "run_no", "_c")
    last_run = runs.agg(F.max("run_no")).scalar()
    nxt = runs.select((F.col("run_no") - 1).alias("run_no"), F.col("run_id").alias("valid_to"))
    out = closed.join(nxt, "run_no", "left").select(
        "spaceid", *[F.col(f"_c.{c}").alias(c) for c in ATTRIBUTES], "valid_from",
        F.when(F.col("run_no") < last_run, F.col("valid_to")).alias("valid_to"),
    )
    return out.withColumn("is_current", F.col("valid_to").isNull())


def snapshot_diff(inventory: DataFrame) -> DataFrame:
    """Per run after the first: spaces added, removed, changed and unchanged since the previous run."""
    per_run = rows_per_run(inventory)
    runs = number_runs(per_run)
    numbered = per_run.join(runs, "run_id", "inner").select(
        "spaceid", "run_no", F.struct(*[F.col(c) for c in ATTRIBUTES]).alias("_r")
    )
    before = numbered.select("spaceid", (F.col("run_no") + 1).alias("run_no"), F.col("_r").alias("_b"))
    pairs = numbered.join(before, ["spaceid", "run_no"], "full")
    same = F.lit(True)
    for c in ATTRIBUTES:
        same = same & F.col(f"_r.{c}").eqNullSafe(F.col(f"_b.{c}"))
    counts = pairs.groupBy("run_no").agg(
        F.count_if(F.col("_b").isNull()).alias("added"),
        F.count_if(F.col("_r").isNull()).alias("removed"),
        F.count_if(F.col("_r").isNotNull() & F.col("_b").isNotNull() & ~same).alias("changed"),
        F.count_if(F.col("_r").isNotNull() & F.col("_b").isNotNull() & same).alias("unchanged"),
    )
    prev_runs = runs.select((F.col("run_no") + 1).alias("run_no"), F.col("run_id").alias("previous_run_id"))
    return (
        runs.filter(F.col("run_no") > 0)
        .join(prev_runs, "run_no", "inner")
        .join(counts, "run_no", "left")
        .select(
            "run_id", "previous_run_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["added", "removed", "changed", "unchanged"]],
        )
    )
