"""Landing, paging, database and streaming jobs on rows built here, in fresh folders."""

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbside import schemas
from curbside.jobs import ingest
from curbside.operators import latest, quality
from curbside.sinks import landing
from curbside.sources import catalog, paged
from curbside.streaming import jobs
from curbside.streaming.state import VersionedTable


def _records_file(n=137):
    """A saved API response: records with nested points, some before the cutoff or undated."""
    rows = []
    for i in range(n):
        date = ["2020-12-31T23:59:59.000", "2021-01-01T00:00:00.000", "2023-05-06", "N/A", None][i % 5]
        point = None if i % 7 == 0 else {"type": "Point", "coordinates": [-118.0 - i / 1000, 34.0 + i / 1000]}
        rows.append({"row_id": f"row-{(i * 37) % n:05d}", "ticket_number": str(4600000000 + i), "issue_date": date,
                     "geocodelocation": point, **{c: None for c in schemas.CITATION_COLUMNS
                                                  if c not in ("ticket_number", "issue_date", "geocodelocation")}})
    path = tempfile.mkdtemp(prefix="records-") + "/citation_records.parquet"
    pq.write_table(pa.Table.from_pylist(rows), path)
    return path, rows


def test_paged_reading_loses_and_repeats_nothing(spark):
    path, rows = _records_file()
    cutoff = dt.datetime(2021, 1, 1)
    expected = sorted(r["row_id"] for r in rows
                      if (paged.parse_floating_timestamp(r["issue_date"]) or dt.datetime.min) >= cutoff)
    for page_size, parts in [(10, 1), (10, 3), (1000, 2), (7, 4)]:
        df = ingest.read_pages(spark, schemas.CITATIONS, {"fetcher": "parquet", "path": path}, page_size=page_size,
                                        partitions=parts)
        got = sorted(r.row_id for r in df.select("row_id").collect())
        assert got == expected, (page_size, parts)


class ShortPages:
    """A made-up portal that serves at most 7 rows of a page, and now and then fewer."""

    def __init__(self, options):
        self.rows = [{"row_id": f"row-{i:03}"} for i in range(99)]

    def count(self, cutoff):
        return 90  # nine rows come in after the count

    def fetch(self, offset, limit, order, cutoff):
        return self.rows[offset : offset + min(limit, 7 - offset % 3)]


def test_short_pages_do_not_end_the_read():
    reader = paged.PagedApiReader(schemas.text_schema(["row_id"], False), {"page_size": "10", "partitions": "3"})
    original, paged.make_fetcher = paged.make_fetcher, ShortPages
    try:
        got = [[row[0] for row in reader.read(part)] for part in reader.partitions()]
    finally:
        paged.make_fetcher = original
    assert [len(part) for part in got] == [30, 30, 39]
    assert sum(got, []) == [f"row-{i:03}" for i in range(99)]


def test_tasks_read_even_shares_of_whole_pages():
    path, rows = _records_file()
    options = {"fetcher": "parquet", "path": path, "partitions": "4", "page_size": "10", "cutoff_column": "issue_date", "cutoff": "2021-01-01"}
    reader = paged.PagedApiReader(schemas.record_schema(schemas.CITATIONS), options)
    sizes = [sum(1 for _ in reader.read(part)) for part in reader.partitions()]
    assert max(sizes) - min(sizes) <= 20 and sum(sizes) == paged.ParquetPageFetcher(options).count(reader.cutoff)
    assert paged.HttpPageFetcher.row_count(b'[{"rows": "123"}]') == 123  # a made-up answer


def test_portal_row_ids_become_a_column():
    body = b'[{":id": "row-1", "ticket_number": "9"}]'  # made up
    assert paged.HttpPageFetcher.records(body) == [{"row_id": "row-1", "ticket_number": "9"}]


def test_landing_a_run_again_without_rows_leaves_none(spark, tmp_path):
    rows = spark.createDataFrame([("S1", "2026-01-01T00:00:00.000", "VACANT")], schemas.text_schema(schemas.OCCUPANCY_COLUMNS, False))
    for run in ("20260101_060000", "20260102_060000"):
        landing.land_run(rows, str(tmp_path), schemas.OCCUPANCY, run)
    landing.land_run(rows.limit(0), str(tmp_path), schemas.OCCUPANCY, "20260101_060000")
    left = landing.read_landed(spark, str(tmp_path), schemas.OCCUPANCY, schemas.OCCUPANCY_COLUMNS).collect()
    assert [r.run_id for r in left] == ["20260102_060000"]


def test_catalog_table_follows_a_moved_folder(spark, tmp_path):
    for name, count in (("a", 1), ("b", 5)):
        spark.range(count).write.parquet(str(tmp_path / name))
        catalog.register_folders(spark, {"moved": str(tmp_path / name)})
        assert spark.table("lake_moved").count() == count


def test_landing_a_run_again_replaces_it(spark, tmp_path):
    path, _ = _records_file()
    lake = str(tmp_path / "lake")
    source = {"fetcher": "parquet", "path": path}
    first = ingest.land_pages(spark, schemas.CITATIONS, source, lake, "20260101_000000", page_size=10)
    n = first.count()
    again = ingest.land_pages(spark, schemas.CITATIONS, source, lake, "20260101_000000", page_size=10)
    other = ingest.land_pages(spark, schemas.CITATIONS, source, lake, "20260102_000000", page_size=25)
    assert again.count() == n and other.count() == n
    landed = landing.read_landed(spark, lake, schemas.CITATIONS, ingest.RECORD_COLUMNS)
    assert landed.count() == 2 * n
    geo = [r.geocodelocation for r in again.collect() if r.geocodelocation is not None]
    assert all(g.startswith("{") and '"coordinates"' in g for g in geo)


def test_parse_floating_timestamp():
    assert paged.parse_floating_timestamp("2021-01-01") == dt.datetime(2021, 1, 1)
    assert paged.parse_floating_timestamp("2021-01-01 10:11") == dt.datetime(2021, 1, 1, 10, 11)
    assert paged.parse_floating_timestamp("2021-02-30T00:00:00") is None
    assert paged.parse_floating_timestamp("00/00/0000") is None


def test_catalog_reports_added_changed_and_vanished_columns(spark, tmp_path):
    path = str(tmp_path / "feed")
    spark.createDataFrame([("a", 1)], "x string, y int").write.parquet(path)
    first = {(r.column_name, r.change) for r in catalog.register_folders(spark, {"t1": path}, prefix="test_").collect()}
    assert first == {("x", "added"), ("y", "added")}
    spark.createDataFrame([("a", "b")], "x string, z string").write.mode("overwrite").parquet(path)
    second = {(r.column_name, r.change) for r in catalog.register_folders(spark, {"t1": path}, prefix="test_").collect()}
    assert second == {("z", "added"), ("y", "vanished")}


def test_quarantine_partitions_the_input(spark, odd_dir):
    bronze = spark.read.schema(schemas.BRONZE_CITATIONS).parquet(f"{odd_dir}/parking_citations.parquet")
    passed, failed = quality.split(quality.tag_citations(bronze))
    assert passed.count() + failed.count() == bronze.count()
    assert failed.filter(F.size("reasons") == 0).count() == 0


def _land_runs(spark, lake, feed, runs):
    for run_id, rows in runs:
        cols = schemas.BRONZE_SCHEMAS[feed].fieldNames()[:-1]
        df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
        landing.land_run(df, lake, feed, run_id)
        yield run_id


def test_incremental_cleaning_processes_each_file_once(spark, tmp_path):
    lake, silver, ckpt = str(tmp_path / "lake"), str(tmp_path / "silver"), str(tmp_path / "ckpt")
    row = lambda t, fine: tuple({"ticket_number": t, "fine_amount": fine}.get(c) for c in schemas.CITATION_COLUMNS)
    runs = [("20260101_000000", [row("1", "10"), row("2", "x")]), ("20260102_000000", [row("1", "12")])]
    for _ in _land_runs(spark, lake, schemas.CITATIONS, runs):
        jobs.clean_citations_incremental(spark, lake, silver, ckpt)
        jobs.clean_citations_incremental(spark, lake, silver, ckpt)  # a restart adds nothing
    out = spark.read.parquet(silver)
    assert sorted((r.ticket_number, r.run_id) for r in out.collect()) == [
        ("1", "20260101_000000"), ("1", "20260102_000000"), ("2", "20260101_000000")]


def test_latest_space_state_stream_equals_batch(spark, tmp_path):
    lake, state, ckpt = str(tmp_path / "lake"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    runs = [
        ("20260101_060000", [("A", "2026-01-01T10:00:00.000", "OCCUPIED"), ("B", "2026-01-01T09:00:00.000", "VACANT")]),
        ("20260102_060000", [("A", "2026-01-01T09:00:00.000", "VACANT"),  # late, older: must not win
                             ("B", "2026-01-01T09:00:00.000", "OCCUPIED"),  # same time, later run wins
                             (None, "2026-01-01T11:00:00.000", "VACANT"), ("C", "N/A", "VACANT")]),
    ]
    for _ in _land_runs(spark, lake, schemas.OCCUPANCY, runs):
        jobs.latest_space_state(spark, lake, state, ckpt)
    got = sorted(tuple(r) for r in VersionedTable(spark, state).latest().collect())
    assert got == [("A", dt.datetime(2026, 1, 1, 10), "OCCUPIED", "20260101_060000"),
                   ("B", dt.datetime(2026, 1, 1, 9), "OCCUPIED", "20260102_060000")]


def test_daily_ticket_stream_counts_each_ticket_once(spark, tmp_path):
    lake, state, ckpt = str(tmp_path / "lake"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    row = lambda t, d: tuple({"ticket_number": t, "issue_date": d}.get(c) for c in schemas.CITATION_COLUMNS)
    runs = [
        ("20260101_000000", [row("1", "2025-12-30T00:00:00.000"), row("2", "2025-12-31T00:00:00.000")]),
        ("20260102_000000", [row("1", "2025-12-31T00:00:00.000"), row("3", "2025-12-01T00:00:00.000"),
                             row("3", "2025-12-01T00:00:00.000"), row("4", "N/A")]),
    ]
    all_rows = []
    for run_id, rows in runs:
        all_rows += [r + (run_id,) for r in rows]
    for _ in _land_runs(spark, lake, schemas.CITATIONS, runs):
        jobs.daily_ticket_counts(spark, lake, state, ckpt)
    got = sorted(tuple(r) for r in jobs.read_daily_ticket_counts(spark, state).collect())
    batch = latest.latest_citations(spark.createDataFrame(all_rows, schemas.BRONZE_CITATIONS))
    expected = sorted(
        tuple(r) for r in batch.filter(F.col("ticket_number").isNotNull())
        .groupBy(F.to_date("issue_date").alias("d"))
        .count().filter("d IS NOT NULL").collect()
    )
    assert got == expected == [(dt.date(2025, 12, 1), 1), (dt.date(2025, 12, 31), 2)]


def test_window_counts_drop_late_events(spark, tmp_path):
    lake, out, ckpt = str(tmp_path / "lake"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    runs = [
        ("20260103_060000", [("A", "2026-01-03T10:05:00.000", "OCCUPIED"), ("B", "2026-01-03T10:10:00.000", "VACANT")]),
        ("20260104_060000", [("A", "2026-01-03T10:05:00.000", "OCCUPIED"),  # repeat: counted once
                             ("C", "2026-01-02T09:00:00.000", "VACANT"),  # older than the 24 h watermark: dropped
                             ("D", "2026-01-02T11:00:00.000", "VACANT")]),  # within 24 h: counted
    ]
    for _ in _land_runs(spark, lake, schemas.OCCUPANCY, runs):
        jobs.occupancy_window_counts(spark, lake, out, ckpt)
    got = sorted(tuple(r) for r in jobs.read_window_counts(spark, out).collect())
    assert got == [
        (dt.datetime(2026, 1, 2, 11, 0), dt.datetime(2026, 1, 2, 11, 15), "VACANT", 1),
        (dt.datetime(2026, 1, 3, 10, 0), dt.datetime(2026, 1, 3, 10, 15), "OCCUPIED", 1),
        (dt.datetime(2026, 1, 3, 10, 0), dt.datetime(2026, 1, 3, 10, 15), "VACANT", 1),
    ]


def test_csv_export_reads_as_text_with_its_header(spark, tmp_path):
    path = tmp_path / "export.csv"
    # Made-up export lines in the portal's CSV layout.
    path.write_text("OccupancyState,SpaceID,EventTime_UTC\nOCCUPIED,QX12,2025 Feb 03 01:10:05 PM\n"
                    "UNKNOWN,QX7B-const,2025 Feb 03 01:20:06 PM\nVACANT,007,\n")
    rows = [tuple(r) for r in ingest.read_csv_export(spark, str(path)).collect()]
    assert rows == [("QX12", "2025 Feb 03 01:10:05 PM", "OCCUPIED"),
                    ("QX7B-const", "2025 Feb 03 01:20:06 PM", "UNKNOWN"), ("007", None, "VACANT")]


def test_gold_build_of_chosen_tables(spark, sf001, tmp_path):
    from curbside.jobs import inputs, layers

    gold = layers.build_gold(spark, inputs.silver_citations(spark, sf001), inputs.silver_occupancy(spark, sf001),
                               inputs.staged_inventory(spark, sf001), str(tmp_path), select=["dim_agency"])
    assert list(gold) == ["dim_agency"] and gold["dim_agency"].count() > 0


def test_window_counts_take_the_first_state_within_a_batch(spark, tmp_path):
    lake, out, ckpt = str(tmp_path / "lake"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    runs = [
        ("20260103_060000", [("E", "2026-01-03T10:05:00.000", "VACANT"), ("E", "2026-01-03T10:05:00.000", "OCCUPIED")]),
        ("20260104_060000", [("E", "2026-01-03T10:05:00.000", "UNKNOWN")]),  # a later arrival does not count
    ]
    for _ in _land_runs(spark, lake, schemas.OCCUPANCY, runs):
        jobs.occupancy_window_counts(spark, lake, out, ckpt)
    got = [tuple(r) for r in jobs.read_window_counts(spark, out).collect()]
    assert got == [(dt.datetime(2026, 1, 3, 10, 0), dt.datetime(2026, 1, 3, 10, 15), "OCCUPIED", 1)]


def test_versioned_state_reads_committed_versions_only(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "state"))
    assert table.latest() is None
    table.write(0, spark.createDataFrame([("a", 1)], "k string, n int"))
    table.write(1, spark.createDataFrame([("a", 2)], "k string, n int"))
    # A batch re-run after a failure rewrites its own version; nothing is appended.
    table.write(1, spark.createDataFrame([("a", 3)], "k string, n int"))
    (tmp_path / "state" / "v=2").mkdir()  # a version whose write never committed
    assert [tuple(r) for r in table.latest(before=1).collect()] == [("a", 1)]
    assert [tuple(r) for r in table.latest().collect()] == [("a", 3)]


def test_window_counts_survive_a_failure_inside_a_batch(spark, tmp_path, monkeypatch):
    runs = [
        ("20260103_060000", [("A", "2026-01-03T10:05:00.000", "OCCUPIED"), ("B", "2026-01-03T10:10:00.000", "VACANT")]),
        ("20260104_060000", [("A", "2026-01-03T10:05:00.000", "OCCUPIED"), ("D", "2026-01-03T11:00:00.000", "VACANT")]),
    ]

    def run(root, fail_once):
        lake, out, ckpt = str(root / "lake"), str(root / "out"), str(root / "ckpt")
        original = VersionedTable.write
        failed = []

        def flaky(self, version, df):
            if fail_once and version == 1 and not failed and self.root.endswith("seen"):
                failed.append(version)
                raise RuntimeError("simulated loss after the counts were written")
            original(self, version, df)

        monkeypatch.setattr(VersionedTable, "write", flaky)
        for _ in _land_runs(spark, lake, schemas.OCCUPANCY, runs):
            try:
                jobs.occupancy_window_counts(spark, lake, out, ckpt)
            except Exception:
                jobs.occupancy_window_counts(spark, lake, out, ckpt)  # restart re-runs the batch
        monkeypatch.setattr(VersionedTable, "write", original)
        return sorted(tuple(r) for r in jobs.read_window_counts(spark, out).collect()), failed

    clean_run, _ = run(tmp_path / "clean", fail_once=False)
    restarted, failed = run(tmp_path / "restarted", fail_once=True)
    assert failed == [1]
    assert restarted == clean_run
    assert sum(r[3] for r in clean_run) == 3


def test_http_page_request_carries_paging_order_cutoff_and_token():
    import urllib.parse

    # Made-up endpoint and token, only inspected, never called.
    fetcher = paged.HttpPageFetcher({"url": "https://portal.example/resource/abcd-1234.json", "app_token": "t0k"})
    req = fetcher.request(40000, 20000, ":id", paged.Cutoff("issue_date", "2021-01-01T00:00:00"))
    query = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(req.full_url).query))
    assert query == {"$select": ":id,*", "$limit": "20000", "$offset": "40000", "$order": ":id",
                     "$where": "issue_date >= '2021-01-01T00:00:00'"}
    assert req.get_header("X-app-token") == "t0k"
    assert fetcher.timeout == 120.0


def test_portal_source_names_each_feeds_dataset():
    # Made-up address, never called.
    urls = {feed: ingest.portal_source(feed, "https://portal.example/")["url"] for feed in schemas.FEEDS}
    assert urls[schemas.OCCUPANCY] == "https://portal.example/resource/e7h6-4a3e.json"
    assert len(set(urls.values())) == 3


def test_other_feeds_land_page_by_page(spark, tmp_path):
    # Made-up records of three spaces.
    rows = [(str(i), f"S{i}", "2026-01-01T10:00:00.000", "VACANT") for i in range(3)]
    spark.createDataFrame(rows, schemas.record_schema(schemas.OCCUPANCY)).write.parquet(str(tmp_path / "records"))
    source = {"fetcher": "parquet", "path": str(tmp_path / "records")}
    landed = ingest.land_pages(spark, schemas.OCCUPANCY, source, str(tmp_path / "lake"), "20260101_000000", page_size=2)
    assert sorted((r.row_id, r.spaceid, r.run_id) for r in landed.collect()) == [(str(i), f"S{i}", "20260101_000000") for i in range(3)]


def test_a_run_landed_again_replaces_its_silver_rows(spark, tmp_path):
    lake, silver, ckpt = str(tmp_path / "lake"), str(tmp_path / "silver"), str(tmp_path / "ckpt")
    row = lambda t: tuple({"ticket_number": t}.get(c) for c in schemas.CITATION_COLUMNS)
    runs = [("20260101_000000", [row("1")]), ("20260102_000000", [row("2")]), ("20260101_000000", [row("1"), row("3")])]
    for _ in _land_runs(spark, lake, schemas.CITATIONS, runs):
        jobs.clean_citations_incremental(spark, lake, silver, ckpt)
    assert sorted(r.ticket_number for r in spark.read.parquet(silver).collect()) == ["1", "2", "3"]


def test_waiting_runs_count_as_if_each_had_its_own_batch(spark, tmp_path):
    runs = [
        ("20260103_060000", [("A", "2026-01-03T10:05:00.000", "OCCUPIED")]),
        ("20260104_060000", [("B", "2026-01-02T09:00:00.000", "VACANT"),  # late: dropped
                             ("A", "2026-01-04T12:00:00.000", "VACANT")]),
        ("20260105_060000", [("A", "2026-01-05T12:00:00.000", "VACANT"), ("C", "2026-01-03T10:06:00.000", "OCCUPIED")]),  # late
    ]
    results = []
    for name, every_run in (("each", True), ("together", False)):
        lake, out, ckpt = (str(tmp_path / name / part) for part in ("lake", "out", "ckpt"))
        for _ in _land_runs(spark, lake, schemas.OCCUPANCY, runs):
            if every_run:
                jobs.occupancy_window_counts(spark, lake, out, ckpt)
        if not every_run:
            jobs.occupancy_window_counts(spark, lake, out, ckpt)
        results.append(sorted(tuple(r) for r in jobs.read_window_counts(spark, out).collect()))
        finished = [(r.window_start, r.occupancystate) for r in spark.read.parquet(out).collect()]
        assert len(finished) == len(set(finished)) == 1
    assert results[0] == results[1]
    assert [r[3] for r in results[0]] == [1, 1, 1]


def test_repeated_jobs_leave_one_set_of_tables(spark, sf001, tmp_path):
    from curbside.jobs import history, layers

    lake = str(tmp_path)
    rows = lambda df: sorted(map(repr, df.collect()))
    for job in (layers.clean_bronze_to_silver, layers.build_star_schema, history.inventory_policy_history,
                history.merge_citation_updates):
        assert rows(job(spark, sf001, lake)) == rows(job(spark, sf001, lake))
    assert sorted(p.name for p in tmp_path.iterdir()) == ["inventory_policy_history", "lake", "merged_citations"]
