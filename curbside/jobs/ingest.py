"""Ingest jobs: the paged API of the three feeds, the CSV occupancy export, the database sink,
and catalog registration of the lake folders."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside import config, schemas
from curbside.jobs import inputs
from curbside.operators import clean
from curbside.sinks import database, landing, runs
from curbside.sources import catalog, paged

CITATION_CUTOFF = "2021-01-01T00:00:00"  # tickets issued before this are not ingested
DAILY_RUN_ID = "20260615_060000"  # of the saved API records
RECORD_COLUMNS = ["row_id", *schemas.CITATION_COLUMNS]


def portal_source(feed: str, portal: str, app_token: str | None = None) -> dict[str, str]:
    """Options to read ``feed`` from the open-data portal at the address ``portal``."""
    source = {"fetcher": "http", "url": f"{portal.rstrip('/')}/resource/{schemas.FEEDS[feed].dataset_id}.json"}
    return {**source, "app_token": app_token} if app_token else source


def read_pages(
    spark: SparkSession, feed: str, fetch_options: dict[str, str], page_size: int = paged.DEFAULT_PAGE_SIZE,
    partitions: int | None = None, cutoff: str | None = CITATION_CUTOFF,
) -> DataFrame:
    """A feed read page by page in the order of its row ids; citations before ``cutoff`` are not asked for.

    Without ``partitions``, two tasks read from the portal, which rejects many parallel calls; a saved copy is
    read by as many as the cluster runs at once.
    """
    saved = fetch_options.get("fetcher") == "parquet"
    partitions = partitions or (spark.sparkContext.defaultParallelism if saved else 2)
    config.ship_package(spark)
    spark.dataSource.register(paged.PagedApiDataSource)
    options = {
        **fetch_options, "page_size": str(page_size), "partitions": str(partitions),
        "order": "row_id" if saved else ":id",
    }
    cutoff_column = schemas.FEEDS[feed].cutoff_column
    if cutoff and cutoff_column:
        options.update({"cutoff_column": cutoff_column, "cutoff": cutoff})
    return spark.read.format("paged_api").schema(schemas.record_schema(feed)).options(**options).load()


def land_pages(
    spark: SparkSession, feed: str, fetch_options: dict[str, str], lake: str, run_id: str, **read_args
) -> DataFrame:
    """One ingest run: read the pages, flatten nested values to JSON text, land as bronze.

    Re-running the same ``run_id`` replaces that run's files. Read and write
    errors fail the run. Returns the run's landed rows.
    """
    records = clean.flatten_nested(read_pages(spark, feed, fetch_options, **read_args))
    landing.land_run(records, lake, feed, run_id)
    landed = landing.read_landed(spark, lake, feed, records.columns)
    return landed.filter(F.col(schemas.RUN_ID) == run_id)


def ingest_citations_paged(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Replay the daily citations ingest from the saved API records of ``data_dir``."""
    lake = config.tables_dir(spark, "lake", lake_dir)
    source = {"fetcher": "parquet", "path": config.feed_path(data_dir, schemas.CITATION_RECORDS)}
    return land_pages(spark, schemas.CITATIONS, source, lake, DAILY_RUN_ID)


# The saved records of each feed's API, in the order in which the daily run lands the feeds.
SAVED_RECORDS = {
    schemas.OCCUPANCY: schemas.OCCUPANCY_RECORDS, schemas.INVENTORY: schemas.INVENTORY_RECORDS, schemas.CITATIONS: schemas.CITATION_RECORDS,
}


def land_daily_run(spark: SparkSession, sources: dict[str, dict[str, str]], lake: str, run_id: str, **read_args) -> DataFrame:
    """The scheduled run: land each feed of ``sources`` in turn, then bring the catalog tables up to date.

    An error ends the run. Started again, it goes on with the feed that failed; a run that was complete lands
    everything anew. Returns the column changes of the catalog tables.
    """
    log = runs.RunLog(spark, lake)
    done = log.landed_since_start(run_id)
    for feed, source in sources.items():
        if feed not in done:
            land_pages(spark, feed, source, lake, run_id, **read_args)
            log.add(run_id, feed)
    folders = {feed: f"{lake}/{feed}" for feed in sources}
    changes = catalog.follow_run(spark, folders, f"{schemas.RUN_ID}={run_id}")
    log.add(run_id)
    return changes


def landed_rows(spark: SparkSession, lake: str, run_id: str, feeds: list[str]) -> DataFrame:
    """What a run landed of all ``feeds``, with the feed's name; columns that a feed lacks are NULL."""
    tables = []
    for feed in feeds:
        landed = landing.read_landed(spark, lake, feed, schemas.record_schema(feed).fieldNames())
        tables.append(landed.filter(F.col(schemas.RUN_ID) == run_id).withColumn("feed", F.lit(feed)))
    first = ["feed", "row_id", schemas.RUN_ID]
    union = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), tables)
    return union.select(*first, *[name for name in union.columns if name not in first])


def run_daily_ingest(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Replay the scheduled run from the saved API records of ``data_dir``; returns all rows it landed."""
    lake = config.tables_dir(spark, "lake", lake_dir)
    sources = {feed: {"fetcher": "parquet", "path": config.feed_path(data_dir, saved)} for feed, saved in SAVED_RECORDS.items()}
    land_daily_run(spark, sources, lake, DAILY_RUN_ID)
    return landed_rows(spark, lake, DAILY_RUN_ID, list(sources))


def land_occupancy_export(export: DataFrame, lake: str) -> None:
    """Land CSV export runs under the occupancy feed's folder, in the API's shape."""
    landing.land_run(clean.conform_occupancy_export(export), lake, schemas.OCCUPANCY)


def ingest_occupancy_export(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Land every export run of ``data_dir`` in the API's shape and return the landed rows."""
    lake = config.tables_dir(spark, "lake", lake_dir)
    land_occupancy_export(inputs.bronze(spark, data_dir, schemas.OCCUPANCY_EXPORT), lake)
    return landing.read_landed(spark, lake, schemas.OCCUPANCY, schemas.OCCUPANCY_COLUMNS)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export, one file or a folder of them, as text.

    Each file's columns are found by its own header. Quoted values may hold commas, doubled quotes and line
    breaks, so a file is read by one task. Empty values are NULL; a file that is no such table fails the read.
    """
    # Without explicit options blanks around values, and quotes inside them, would not come back unchanged.
    options = {"header": True, "multiLine": True, "escape": '"', "mode": "FAILFAST", "enforceSchema": False}
    files = sorted(spark.read.text(path).inputFiles())
    tables = [spark.read.options(**options).csv(file) for file in files]
    columns = [F.nullif(F.col(name), F.lit("")).alias(name) for name in schemas.EXPORT_COLUMNS]
    return reduce(DataFrame.unionByName, [table.select(*columns) for table in tables])


def land_occupancy_csv(spark: SparkSession, path: str, lake: str, run_id: str) -> None:
    """Land a CSV export file (or folder of files) as one run, in the API's shape."""
    export = read_csv_export(spark, path).withColumn(schemas.RUN_ID, F.lit(run_id))
    landing.land_run(clean.conform_occupancy_export(export), lake, schemas.OCCUPANCY, run_id)


def land_occupancy_csv_runs(spark: SparkSession, files: dict[str, str], lake: str, max_parallel: int = 8) -> DataFrame:
    """Land the CSV exports ``files`` (run id to path), some at a time; returns the landed rows of these runs."""
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        list(pool.map(lambda run: land_occupancy_csv(spark, files[run], lake, run), files))
    return landing.read_landed(spark, lake, schemas.OCCUPANCY, schemas.OCCUPANCY_COLUMNS).filter(F.col(schemas.RUN_ID).isin(list(files)))


JDBC_URL_CONF = "spark.curbside.jdbc.url"


def export_occupancy_to_database(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Replace a database table with the occupancy export, in batches of 100 rows; return it read back.

    The target comes from ``url`` or the session setting ``spark.curbside.jdbc.url``;
    without either, an in-memory Derby database inside the Spark JVM is used.
    """
    url = url or spark.conf.get(JDBC_URL_CONF, None) or "jdbc:derby:memory:curbside;create=true"
    rows = inputs.bronze(spark, data_dir, schemas.OCCUPANCY_EXPORT)
    database.write_table(rows, url, "OCCUPANCY_EXPORT", batch_size=100)
    back = database.read_table(spark, url, "OCCUPANCY_EXPORT")
    return back.select(*[F.col(c).cast("string").alias(c) for c in rows.columns])


def register_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three feed folders of ``data_dir`` as catalog tables; report column changes."""
    folders = {name: config.feed_path(data_dir, name) for name in (schemas.CITATIONS, schemas.OCCUPANCY, schemas.INVENTORY)}
    return catalog.register_folders(spark, folders)
