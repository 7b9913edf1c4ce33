"""Versioned state tables for ``foreachBatch`` jobs.

Micro-batch ``n`` reads the newest version written by an earlier batch, merges
its input, and writes version ``n`` with overwrite. A batch re-executed after a
failure rewrites the same version from the same inputs, so the state is updated
exactly once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The newest committed version (older than ``before`` if given), or None."""
        versions = [v for v in self._versions() if before is None or v < before]
        return self.spark.read.parquet(f"{self.root}/v={versions[-1]}") if versions else None

    def next_version(self) -> int:
        return max(self._versions(), default=-1) + 1

    def write(self, version: int, df: DataFrame) -> None:
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.root}/v={version}")
