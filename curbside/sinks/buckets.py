"""Tables that hold one current row per key and are changed in place, bucket by bucket.

Rows lie in folders by a hash of their key. A change writes new folders for the buckets it touches and a new list
of which folder holds each bucket; all other buckets stay as they are. The list is written last, so readers see a
change whole or not at all, and a change that stopped half-way is simply made again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from curbside.operators import matching
from curbside.streaming.state import VersionedTable

BUCKET = "_bucket"
SHARES = 8  # of a bucket, each written by one task


class BucketedTable:
    """``buckets`` counts when the table is first written; later changes keep to it."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: StructType, buckets: int = 32):
        self.spark, self.root, self.key, self.schema, self.buckets = spark, root.rstrip("/"), key, schema, buckets
        self.folders = VersionedTable(spark, f"{self.root}/folders")

    def _folders(self, before: int | None) -> dict[int, int] | None:
        """The version that wrote each bucket with rows; one entry per bucket at most."""
        table = self.folders.latest(before)
        if table is None:
            return None
        rows = table.collect()
        self.buckets = rows[0].buckets
        return {row.bucket: row.version for row in rows if row.bucket >= 0}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def shares(self) -> list[Column]:
        """What rows are dealt out by before they are written: their bucket and a share of it."""
        return [self._bucket(), F.pmod(F.xxhash64(F.lit(SHARES), self.key), F.lit(SHARES)).cast("int")]

    def _read(self, folders: dict[int, int]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/rows/version={version}/{BUCKET}={bucket}" for bucket, version in folders.items()]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The current rows (as of the versions under ``before``, if given), or None when nothing was written."""
        folders = self._folders(before)
        return None if folders is None else self._read(folders)

    def _write(self, version: int, rows: DataFrame, others: dict[int, int]) -> None:
        path = f"{self.root}/rows/version={version}"
        rows.withColumn(BUCKET, self._bucket()).write.mode("overwrite").option("compression", "zstd").partitionBy(BUCKET).parquet(path)
        schema = StructType([*self.schema.fields, StructField(BUCKET, IntegerType())])
        written = self.spark.read.schema(schema).parquet(path).select(BUCKET).distinct().collect()
        folders = [(bucket, at, self.buckets) for bucket, at in {**others, **{row[0]: version for row in written}}.items()]
        # The entry of bucket -1 keeps the number of buckets of a table without rows.
        self.folders.write(version, self.spark.createDataFrame([*folders, (-1, version, self.buckets)], "bucket int, version int, buckets int"))

    def write(self, version: int, rows: DataFrame, dealt: bool = False) -> None:
        """The whole table anew. Rows already ``dealt`` out by ``shares``, or read from such a table, are not shuffled."""
        self._folders(version)
        rows = rows.select(*self.schema.fieldNames())
        self._write(version, rows if dealt else rows.repartition(*self.shares()), {})

    def replace(self, version: int, keys: DataFrame, rows: DataFrame) -> None:
        """Take out all rows of ``keys`` and put in ``rows``, whose keys are among them.

        Rows of the table that stay are hardly shuffled, however many ``keys`` there are; these should come from a
        written table.
        """
        folders = self._folders(version) or {}
        touched = {row[0] for row in keys.select(self._bucket()).distinct().collect()}  # numbers below self.buckets
        kept = matching.lacking(self._read({bucket: at for bucket, at in folders.items() if bucket in touched}), keys, self.key)
        new = rows.select(*self.schema.fieldNames()).repartition(self._bucket())
        self._write(version, kept.unionByName(new), {bucket: at for bucket, at in folders.items() if bucket not in touched})
