"""Writing several independent tables at once.

Spark runs jobs submitted from different driver threads concurrently, so the
tasks of independent writes (the nine gold tables, the three silver folders)
share the cluster instead of queueing one table behind another.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_parquet_tables(tables: dict[str, DataFrame], max_parallel: int = 8) -> None:
    """Overwrite each ``{path: frame}`` as Parquet; independent writes run concurrently.

    Any failed write fails the call.
    """
    def write(item):
        path, df = item
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        for _ in pool.map(write, tables.items()):
            pass
