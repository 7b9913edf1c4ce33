"""Registering lake folders as catalog tables and reporting schema drift.

After each ingest the lake folders are (re-)registered as external Parquet
tables. The schema found in the files (merged over all files) is compared with
the one registered before, giving one row per added, changed or vanished column.
Vanished columns are only reported; the table keeps reading whatever the files hold.

For a lake that grows run by run, ``follow_run`` reads the schema of the new run's files only and adds it
to the one registered before, so that the cost does not grow with the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("old_type", T.StringType(), True),
    T.StructField("new_type", T.StringType(), True),
    T.StructField("change", T.StringType(), False),
])


def _registered_columns(spark: SparkSession, table: str) -> dict[str, str]:
    if not spark.catalog.tableExists(table):
        return {}
    return {f.name: f.dataType.simpleString() for f in spark.table(table).schema.fields}


def _changes(table: str, before: dict[str, str], after: dict[str, str]) -> list[tuple]:
    found = [
        (table, name, before.get(name), kind, "changed" if name in before else "added") for name, kind in after.items() if before.get(name) != kind
    ]
    return found + [(table, name, kind, None, "vanished") for name, kind in before.items() if name not in after]


def _columns(schema: T.StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema.fields}


def _register(spark: SparkSession, table: str, path: str, schema: T.StructType) -> None:
    # Registered anew each time, so that the table follows a moved folder and newly landed files.
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet", schema=schema)


def register_folders(spark: SparkSession, folders: dict[str, str], prefix: str = "lake_") -> DataFrame:
    """Register each ``{name: path}`` as table ``<prefix><name>``; return the column changes."""
    changes = []
    for name, path in folders.items():
        table = f"{prefix}{name}"
        found = spark.read.option("mergeSchema", True).parquet(path).schema
        changes += _changes(table, _registered_columns(spark, table), _columns(found))
        _register(spark, table, path, found)
    return spark.createDataFrame(changes, REPORT)


def follow_run(spark: SparkSession, folders: dict[str, str], run: str, prefix: str = "lake_") -> DataFrame:
    """Bring the tables of ``{name: path}`` up to date with the files under each ``<path>/<run>``.

    Returns how these files' columns differ from those registered before. A table keeps the columns that only older
    files have, and takes a column's type from the newest ones. A folder that is not registered yet is read whole.
    """
    changes = []
    for name, path in folders.items():
        table = f"{prefix}{name}"
        known = spark.table(table).schema if spark.catalog.tableExists(table) else T.StructType()
        files = f"{path}/{run}" if known.fields else path
        found = spark.read.option("mergeSchema", True).option("basePath", path).parquet(files).schema
        changes += _changes(table, _columns(known), _columns(found))
        new = {field.name: field for field in found.fields}
        merged = [new.pop(field.name, field) for field in known.fields] + list(new.values())
        _register(spark, table, path, T.StructType(merged))
    return spark.createDataFrame(changes, REPORT)
