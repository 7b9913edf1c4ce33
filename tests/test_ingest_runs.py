"""The daily run over several feeds, its restart, the catalog it keeps, and real CSV files."""

import pytest

from curbside import config, schemas
from curbside.jobs import ingest
from curbside.sinks import runs
from curbside.sources import catalog


def _sources(data_dir):
    return {feed: {"fetcher": "parquet", "path": config.feed_path(data_dir, saved)} for feed, saved in ingest.SAVED_RECORDS.items()}


def test_a_stopped_run_goes_on_where_it_failed(spark, odd_dir, tmp_path, monkeypatch):
    lake, sources, landed = str(tmp_path), _sources(odd_dir), []
    land = ingest.land_pages

    def watched(spark, feed, *args, **more):
        if feed == schemas.INVENTORY and not landed.count(feed):
            landed.append(feed)
            raise OSError("the portal does not answer")
        landed.append(feed)
        return land(spark, feed, *args, **more)

    monkeypatch.setattr(ingest, "land_pages", watched)
    with pytest.raises(OSError):
        ingest.land_daily_run(spark, sources, lake, "20260615_060000", page_size=7)
    assert runs.RunLog(spark, lake).landed_since_start("20260615_060000") == {schemas.OCCUPANCY}
    ingest.land_daily_run(spark, sources, lake, "20260615_060000", page_size=7)
    assert landed == [schemas.OCCUPANCY, schemas.INVENTORY, schemas.INVENTORY, schemas.CITATIONS]

    def rows():
        found = ingest.landed_rows(spark, lake, "20260615_060000", list(sources))
        return sorted((r.feed, r.row_id) for r in found.select("feed", "row_id").collect())

    def expected():
        for feed, saved in ingest.SAVED_RECORDS.items():
            records = spark.read.parquet(config.feed_path(odd_dir, saved))
            if feed == schemas.CITATIONS:
                records = records.filter("try_cast(substr(issue_date, 1, 10) AS date) >= '2021-01-01' AND issue_date LIKE '____-__-__%'")
            yield from ((feed, r.row_id) for r in records.select("row_id").collect())

    assert rows() == sorted(expected())
    # A complete run started again lands every feed anew, and the tables hold its rows once.
    ingest.land_daily_run(spark, sources, lake, "20260615_060000")
    assert landed[4:] == list(sources) and rows() == sorted(expected())
    for feed in sources:
        assert spark.table(f"lake_{feed}").filter("run_id = '20260615_060000'").count() == sum(f == feed for f, _ in rows())


def test_the_catalog_follows_a_run_by_its_own_files(spark, tmp_path):
    path = str(tmp_path / "feed")
    spark.createDataFrame([("a", 1)], "x string, y int").write.parquet(f"{path}/run_id=1_a")
    report = lambda run: {(r.column_name, r.change) for r in catalog.follow_run(spark, {"runs": path}, f"run_id={run}", prefix="test_").collect()}
    assert report("1_a") == {("x", "added"), ("y", "added"), ("run_id", "added")}
    # An older file that cannot be read any more shows that only the new run's files are opened.
    for file in (tmp_path / "feed" / "run_id=1_a").glob("*.parquet"):
        file.write_bytes(b"not a table")
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    spark.createDataFrame([("b", 2.5)], "x string, z double").write.parquet(f"{path}/run_id=2_b")
    assert report("2_b") == {("z", "added"), ("y", "vanished")}
    assert spark.table("test_runs").columns == ["x", "y", "z", "run_id"]
    assert [tuple(r) for r in spark.table("test_runs").filter("run_id = '2_b'").collect()] == [("b", None, 2.5, "2_b")]


def test_csv_files_with_other_column_orders_quotes_and_line_breaks(spark, tmp_path):
    # Made-up files, as an export could write them.
    (tmp_path / "one").mkdir()
    (tmp_path / "one" / "a.csv").write_bytes(b'SpaceID,EventTime_UTC,OccupancyState\nA1,2026 Jan 02 03:04:05 PM,VACANT\nSpaceID,EventTime_UTC,OccupancyState\n"B,""2""\n x",,\n')
    (tmp_path / "one" / "b.csv").write_bytes('OccupancyState,Note,SpaceID,EventTime_UTC\r\nOCCUPIED,n, Ç3 ,bad\r\n"a\\",n,"",""\r\n'.encode())
    (tmp_path / "two.csv").write_text("EventTime_UTC,OccupancyState,SpaceID\n")
    files = {"20260101_000000": str(tmp_path / "one"), "20260102_000000": str(tmp_path / "two.csv")}
    for _ in range(2):
        landed = ingest.land_occupancy_csv_runs(spark, files, str(tmp_path / "lake"))
        assert sorted(map(tuple, landed.collect()), key=repr) == sorted([
            ("A1", "2026-01-02T15:04:05.000", "VACANT", "20260101_000000"), ('B,"2"\n x', None, None, "20260101_000000"),
            (" Ç3 ", None, "OCCUPIED", "20260101_000000"), (None, None, "a\\", "20260101_000000"),
        ], key=repr)
    (tmp_path / "bad.csv").write_text("SpaceID,Other\n1,2\n")
    with pytest.raises(Exception, match="EventTime_UTC"):
        ingest.land_occupancy_csv(spark, str(tmp_path / "bad.csv"), str(tmp_path / "lake"), "20260103_000000")
