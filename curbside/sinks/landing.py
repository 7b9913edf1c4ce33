"""Landing runs into the bronze lake.

A feed's bronze folder holds one sub-folder per landing run
(``<feed>/run_id=<yyyyMMdd_HHmmss>/``). Re-running a run replaces that run's
folder (a retry after a failure part-way leaves exactly one copy) and never
touches other runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside import schemas


def run_folder(lake: str, feed: str, run_id: str) -> str:
    return f"{lake.rstrip('/')}/{feed}/{schemas.RUN_ID}={run_id}"


def land_run(
    df: DataFrame, lake: str, feed: str, run_id: str | None = None, rows_per_file: int = 1_000_000
) -> None:
    """Write ``df`` as bronze text Parquet under ``<lake>/<feed>/run_id=<run>/``.

    Every column is cast to text first (bronze is all text). With ``run_id`` the
    whole frame is one run; without it, ``df`` must carry a ``run_id`` column.
    """
    cols = [c for c in df.columns if c != schemas.RUN_ID]
    if run_id is not None:
        # The run's own folder is replaced, also by a run without rows.
        text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
        text.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(run_folder(lake, feed, run_id))
        return
    run = F.col(schemas.RUN_ID)
    text = df.select(*[F.col(c).cast("string").alias(c) for c in cols], run.alias(schemas.RUN_ID))
    (
        text.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(schemas.RUN_ID)
        .parquet(f"{lake.rstrip('/')}/{feed}")
    )


def read_landed(spark: SparkSession, lake: str, feed: str, columns: list[str]) -> DataFrame:
    """Read a landed feed with all-text columns plus ``run_id`` taken from the folders."""
    schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in columns]
        + [T.StructField(schemas.RUN_ID, T.StringType(), True)]
    )
    return spark.read.schema(schema).parquet(f"{lake.rstrip('/')}/{feed}")
