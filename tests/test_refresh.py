"""The lake kept up to date by daily runs: tickets, fact, dimensions and what a repeated or broken run leaves."""

import duckdb
import pytest
from helpers import duckdb_rows, spark_rows
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside import config, schemas
from curbside.jobs import inputs, refresh, rollup
from curbside.operators import clean, latest, matching
from curbside.plans import marts, reference_sql, reports
from curbside.sinks import landing
from curbside.sinks.buckets import BucketedTable
from curbside.streaming.state import VersionedTable


def _run(spark, lake, data_dir, run_id):
    refresh.refresh_star(spark, lake, {"fetcher": "parquet", "path": config.feed_path(data_dir, refresh.SAVED_RUNS[run_id])}, run_id)


def _star(lake):
    return {"fact": spark_rows(lake.read_fact()), **{name: spark_rows(lake.read_dimension(name)) for name in refresh.DIMENSION_COLUMNS}}


def test_two_runs_equal_a_full_build(spark, odd_dir, tmp_path, monkeypatch):
    data_dir = odd_dir
    lake = refresh.open_ticket_lake(spark, data_dir, str(tmp_path))
    first, last = refresh.SAVED_RUNS
    _run(spark, lake, data_dir, first)
    # The next run stops before it is complete: the lake stays as it was, and starting again repairs everything.
    before = _star(lake)
    with monkeypatch.context() as broken:
        broken.setattr(lake.committed, "write", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            _run(spark, lake, data_dir, last)
    assert _star(lake) == before
    _run(spark, lake, data_dir, last)

    con = duckdb.connect()
    for name in ("parking_citations", "citation_records", "citation_records_next"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    after = _star(lake)
    assert after["fact"] == duckdb_rows(con, reference_sql.REFRESH_STAR_DAILY)
    full = marts.build_marts(lake.read_tickets(), inputs.silver_occupancy(spark, data_dir), inputs.staged_inventory(spark, data_dir), list(refresh.DIMENSION_COLUMNS))
    assert {name: spark_rows(table) for name, table in full.items()} == {name: after[name] for name in full}

    _run(spark, lake, data_dir, last)
    assert _star(lake) == after


def test_tickets_without_a_row_vanish(spark, sf001, tmp_path):
    lake = refresh.open_ticket_lake(spark, sf001, str(tmp_path))
    numbers = [row.ticket_number for row in lake.read_tickets().orderBy("ticket_number").limit(5).collect()]
    n = lake.read_fact().count()
    lake.apply(spark.createDataFrame([(number,) for number in numbers], "ticket_number string"), lambda _: lake.read_tickets().limit(0), "none")
    assert lake.read_fact().count() == n - 5
    assert lake.read_tickets().filter(F.col("ticket_number").isin(numbers)).count() == 0


def test_a_change_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    table = BucketedTable(spark, str(tmp_path), "key", schema, buckets=16)
    table.write(0, spark.range(1000).selectExpr("CAST(id AS string) AS key", "CAST(id AS int) AS value"))
    assert len(table._folders(None)) == 16
    keys = VersionedTable(spark, str(tmp_path / "keys"))
    keys.write(0, spark.createDataFrame([("5",), ("new",)], "key string"))
    # The number of buckets stays, whatever a later caller asks for.
    table = BucketedTable(spark, str(tmp_path), "key", schema, buckets=99)
    table.replace(1, keys.latest(), spark.createDataFrame([("5", -5), ("new", 1)], schema))
    assert sorted(table._folders(None).values()) in ([0] * 14 + [1] * 2, [0] * 15 + [1])
    expected = {str(i): i for i in range(1000)} | {"5": -5, "new": 1}
    assert {row.key: row.value for row in table.read().collect()} == expected
    assert table.read(before=1).count() == 1000
    # The rows of the table stay where they are; only the few keys are sent to them.
    plan = table.read().join(keys.latest(), "key", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_many_keys_are_matched_without_moving_other_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(matching, "FEW", 100)
    table = BucketedTable(spark, str(tmp_path / "table"), "key", StructType.fromDDL("key string, value int"), buckets=4)
    table.write(0, spark.range(20000).selectExpr("IF(id % 5000 = 1, NULL, CAST(id % 15000 AS string)) AS key", "CAST(id AS int) AS value"))
    keys = VersionedTable(spark, str(tmp_path / "keys"))
    keys.write(0, spark.range(10, 30000, 13).selectExpr("CAST(id AS string) AS key"))
    rows, keys = table.read(), keys.latest()
    assert spark_rows(matching.having(rows, keys, "key")) == spark_rows(rows.join(keys, "key", "left_semi"))
    kept = matching.lacking(rows, keys, "key")
    assert spark_rows(kept) == spark_rows(rows.join(keys, "key", "left_anti"))
    # Of the rows without a key, few are shuffled: those whose bit another key has set.
    marked, is_set = matching._marked(rows, keys, "key", keys.count())
    assert marked.filter(is_set).join(keys, "key", "left_anti").count() < 0.15 * kept.count()
    expected = spark_rows(kept)
    table.replace(1, keys, rows.limit(0))
    assert spark_rows(table.read()) == expected


def test_tickets_are_shuffled_once_on_their_way_into_a_table(spark, sf001, tmp_path):
    table = refresh.TicketLake(spark, str(tmp_path)).tickets
    tickets = inputs.distinct_tickets(spark, sf001, table.shares())
    plan = tickets._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    table.write(0, tickets.withColumnRenamed("run_id", "last_run"), dealt=True)
    assert spark_rows(table.read()) == spark_rows(inputs.distinct_tickets(spark, sf001).withColumnRenamed("run_id", "last_run"))


def test_an_empty_table_can_be_filled(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    table = BucketedTable(spark, str(tmp_path), "key", schema)
    assert table.read() is None
    table.write(0, spark.createDataFrame([], schema))
    assert table.read().count() == 0
    table.replace(1, spark.createDataFrame([("a",)], "key string"), spark.createDataFrame([("a", 1)], schema))
    assert [tuple(row) for row in table.read().collect()] == [("a", 1)]


def test_corrected_runs_equal_a_lake_built_afresh(spark, odd_dir, tmp_path):
    landed = inputs.bronze(spark, odd_dir, schemas.CITATIONS)
    runs = sorted(row.run_id for row in landed.select("run_id").distinct().collect())
    withdrawn, replaced = runs[-1], runs[-2]
    # The replaced run gets the rows of the withdrawn one and those of the first run's tickets.
    other = landed.filter(F.col("run_id").isin(withdrawn, runs[0])).drop("run_id")

    def rows(lake):
        return spark_rows(lake.read_tickets().drop("geocodelocation")), spark_rows(lake.read_daily_counts())

    def opened(name, feed):
        landing.land_run(feed, str(tmp_path / name / "bronze"), schemas.CITATIONS)
        lake = refresh.TicketLake(spark, str(tmp_path / name), buckets=4)
        tickets = clean.clean_citations(latest.latest_tickets(feed)).withColumnRenamed("run_id", "last_run")
        lake.start(tickets, inputs.silver_occupancy(spark, odd_dir), inputs.staged_inventory(spark, odd_dir))
        return lake

    corrected = landed.filter(~F.col("run_id").isin(withdrawn, replaced)).unionByName(other.withColumn("run_id", F.lit(replaced)))
    expected = rows(opened("afresh", corrected))
    assert expected != rows(one := opened("one", landed))
    one.correct_run(withdrawn, other.limit(0))
    one.correct_run(replaced, other)
    assert rows(one) == expected
    one.correct_run(withdrawn, other.limit(0))
    assert rows(one) == expected
    two = opened("two", landed)
    two.correct_run(replaced, other)
    two.correct_run(withdrawn, other.limit(0))
    assert rows(two) == expected


def test_the_rollup_follows_new_and_repeated_landings(spark, odd_dir, tmp_path):
    citations = inputs.silver_citations(spark, odd_dir)
    kept = rollup.CitationRollup(spark, str(tmp_path))
    parts = [citations.filter(F.pmod(F.xxhash64("ticket_number", "run_id"), F.lit(3)) == part) for part in range(3)]
    for name, part in (("a", parts[0]), ("b", parts[1]), ("c", parts[2]), ("b", parts[1])):
        kept.add(name, part)
    fact = marts.fact_citation(citations)
    exact = {tuple(row[:4]): row[4:] for row in reports.citation_rollup(fact).collect()}
    found = {tuple(row[:4]): row[4:] for row in kept.read().collect()}
    assert {key: value[:2] for key, value in found.items()} == {key: tuple(value) for key, value in exact.items()}
    vehicles = fact.groupBy(F.year("date_key"), F.month("date_key"), "agency_key").agg(F.collect_set("vehicle_key")).collect()
    for (year, month, agency, level), (_, _, estimate) in found.items():
        wanted = (year, month, agency)[: 3 - level]
        n = len(set().union(*(row[3] for row in vehicles if tuple(row[: 3 - level]) == wanted)))
        assert abs(estimate - n) <= 0.05 * n
    assert kept.read().columns == ["year", "month", "agency_key", "level", "tickets", "total_fine", "approx_vehicles"]
