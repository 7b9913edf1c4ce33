"""The streaming jobs. Each call processes the files landed since its last call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside import schemas
from curbside.functions import parse
from curbside.operators import clean, latest
from curbside.sinks import landing
from curbside.streaming.state import VersionedTable


def _bronze_stream(spark: SparkSession, lake: str, feed: str) -> DataFrame:
    return spark.readStream.schema(schemas.BRONZE_SCHEMAS[feed]).parquet(f"{lake.rstrip('/')}/{feed}")


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_citations_incremental(spark: SparkSession, lake: str, silver: str, checkpoint: str) -> None:
    """Type the citation runs landed since the last call and add them to ``silver``.

    Silver holds one partition per landing run, written from all files that the run has in
    bronze. A batch that is repeated after a failure, or a run that is landed once more,
    replaces its own partition and no other, so each bronze row is there exactly once.
    """
    def write_runs(batch: DataFrame, batch_id: int) -> None:
        runs = [row.run_id for row in batch.select(schemas.RUN_ID).distinct().collect()]  # folder names
        landed = landing.read_landed(spark, lake, schemas.CITATIONS, schemas.CITATION_COLUMNS)
        typed = clean.clean_citations(landed.filter(F.col(schemas.RUN_ID).isin(runs)))
        typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(schemas.RUN_ID).parquet(silver)

    stream = _bronze_stream(spark, lake, schemas.CITATIONS)
    _run(stream.writeStream.foreachBatch(write_runs).option("checkpointLocation", checkpoint))


OCCUPANCY_WINDOW = "15 minutes"
OCCUPANCY_LATENESS = "24 hours"
OPEN_WINDOWS = "_state/open"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _as_instant(ntz: str) -> F.Column:
    """A zone-less time as the instant with the same UTC wall clock (watermarks need instants)."""
    return F.timestamp_micros(parse.micros_between(F.expr(_EPOCH_NTZ), ntz))


def _as_wall_clock(instant: F.Column) -> F.Column:
    """The inverse of :func:`_as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))


def _unseen(events: DataFrame, seen: DataFrame) -> DataFrame:
    """``events`` that are not among ``seen``. A day of these is small as a file but not in memory, so they are
    shuffled, not gathered and broadcast."""
    return events.join(seen.hint("merge"), ["spaceid", "eventtime"], "left_anti")


def occupancy_window_counts(spark: SparkSession, lake: str, out: str, checkpoint: str) -> None:
    """Count distinct sensor events per 15-minute window and state.

    Landing runs count in the order of their ids, however many wait in one batch. The
    watermark of a run is the greatest event time of all runs before it minus 24 hours;
    events below it are dropped. An event (space, time) counts once, in the first run that
    has it, with the alphabetically first state there.

    A window is written under ``out/batch=<id>`` once, when the watermark has passed its
    end. Open windows, the events seen since the watermark and the greatest event time are
    versioned state under ``out/_state``. A batch that runs again computes the same output
    from the same committed state, so nothing is counted twice.
    """
    events = clean.clean_occupancy(_bronze_stream(spark, lake, schemas.OCCUPANCY)).filter(
        F.col("spaceid").isNotNull() & F.col("eventtime").isNotNull()
    )
    seen = VersionedTable(spark, f"{out}/_state/seen")
    marks = VersionedTable(spark, f"{out}/_state/marks")
    open_windows = VersionedTable(spark, f"{out}/{OPEN_WINDOWS}")
    lateness = F.expr(f"INTERVAL {OCCUPANCY_LATENESS}")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("spaceid", "eventtime", "occupancystate", "run_id").persist()
        past_mark, past_seen, past_open = (table.latest(before=batch_id) for table in (marks, seen, open_windows))

        # One row per run; what earlier batches saw stands before the first.
        run_marks = batch.groupBy("run_id").agg(F.max("eventtime").alias("max_eventtime"))
        if past_mark is not None:
            run_marks = run_marks.unionByName(past_mark.select(F.lit("").alias("run_id"), "max_eventtime"))
        runs_before = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
        watermarks = run_marks.select("run_id", (F.max("max_eventtime").over(runs_before) - lateness).alias("watermark"))
        on_time = batch.join(watermarks, "run_id").filter("watermark IS NULL OR eventtime >= watermark")

        # Within a run the least state counts, NULL last.
        state = F.struct("run_id", F.col("occupancystate").isNull().alias("unknown"), "occupancystate")
        fresh = on_time.groupBy("spaceid", "eventtime").agg(F.min(state)["occupancystate"].alias("occupancystate"))
        if past_seen is not None:
            fresh = _unseen(fresh, past_seen)
        counts = fresh.groupBy(F.window(_as_instant("eventtime"), OCCUPANCY_WINDOW).alias("w"), "occupancystate").agg(
            F.count(F.lit(1)).alias("events")
        ).select(
            _as_wall_clock(F.col("w.start")).alias("window_start"), _as_wall_clock(F.col("w.end")).alias("window_end"),
            "occupancystate", "events",
        )
        if past_open is not None:
            counts = counts.unionByName(past_open).groupBy("window_start", "window_end", "occupancystate").agg(
                F.sum("events").alias("events")
            )
        counts = counts.persist()

        mark = run_marks.agg(F.max("max_eventtime").alias("max_eventtime"))
        watermark = mark.select(F.col("max_eventtime") - lateness).scalar()
        finished = F.col("window_end") <= watermark
        counts.filter(finished).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        open_windows.write(batch_id, counts.filter(~finished))
        keys = fresh.select("spaceid", "eventtime")
        if past_seen is not None:
            keys = keys.unionByName(past_seen)
        seen.write(batch_id, keys.filter(F.col("eventtime") >= watermark))
        marks.write(batch_id, mark)
        counts.unpersist()
        batch.unpersist()

    _run(events.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint))


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """Events per window and state: the finished windows, and the open ones as they stand."""
    finished = spark.read.parquet(out).drop("batch")
    return finished.unionByName(VersionedTable(spark, f"{out}/{OPEN_WINDOWS}").latest())


def latest_space_state(spark: SparkSession, lake: str, state_root: str, checkpoint: str) -> None:
    """Upsert each space's current state (greatest event time; ties by later run, then
    alphabetically first state) after every batch; a late event never replaces a newer one."""
    events = clean.clean_occupancy(_bronze_stream(spark, lake, schemas.OCCUPANCY)).filter(
        F.col("spaceid").isNotNull() & F.col("eventtime").isNotNull()
    )
    table = VersionedTable(spark, state_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select("spaceid", F.col("eventtime").alias("last_event"), "occupancystate", "run_id")
        previous = table.latest(before=batch_id)
        both = incoming if previous is None else incoming.unionByName(previous)
        w = Window.partitionBy("spaceid").orderBy(
            F.col("last_event").desc(), F.col("run_id").desc(), F.col("occupancystate").asc_nulls_last()
        )
        best = both.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
        table.write(batch_id, best)

    _run(events.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint))


def daily_ticket_counts(spark: SparkSession, lake: str, state_root: str, checkpoint: str) -> None:
    """Keep, per ticket, the issue day of its newest landing, and count tickets per day.

    Each batch picks its newest row per ticket (as ``latest.latest_tickets``) and
    merges it into the per-ticket state: a ticket seen in a newer run moves to that
    run's day, so repeated and late landings never double count.
    """
    table = VersionedTable(spark, state_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        chosen = latest.latest_tickets(batch)
        incoming = clean.clean_citations(chosen).select(
            "ticket_number", "run_id", F.to_date("issue_date").alias("issue_day")
        )
        previous = table.latest(before=batch_id)
        both = incoming if previous is None else incoming.unionByName(previous)
        state = both.groupBy("ticket_number").agg(
            F.max("run_id").alias("run_id"), F.max_by("issue_day", "run_id").alias("issue_day")
        )
        table.write(batch_id, state)

    _run(_bronze_stream(spark, lake, schemas.CITATIONS).writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint))


def read_daily_ticket_counts(spark: SparkSession, state_root: str) -> DataFrame:
    state = VersionedTable(spark, state_root).latest()
    return (
        state.filter(F.col("issue_day").isNotNull())
        .groupBy("issue_day")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
