"""A lake's record of which feeds each run has landed.

The record is a small table of its own beside the feeds' folders, with a line for every feed that a run has
completed, also without rows, and a line for the run as a whole. A run that is started again after it stopped
finds there what is left to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_RUN = "*"
_LINES = "run_id string, feed string, logged_at timestamp"


class RunLog:
    def __init__(self, spark: SparkSession, lake: str):
        self.spark, self.path = spark, f"{lake.rstrip('/')}/_runs"

    def lines(self) -> DataFrame:
        self.spark.createDataFrame([], _LINES).write.mode("ignore").parquet(self.path)
        return self.spark.read.schema(_LINES).parquet(self.path)

    def add(self, run_id: str, feed: str = WHOLE_RUN) -> None:
        line = self.spark.createDataFrame([(run_id, feed)], "run_id string, feed string").withColumn("logged_at", F.current_timestamp())
        line.coalesce(1).write.mode("append").parquet(self.path)

    def landed_since_start(self, run_id: str) -> set[str]:
        """Feeds that the run has landed since it was last complete; empty for a new or a complete run."""
        lines = self.lines().filter(F.col("run_id") == run_id)
        complete = lines.filter(F.col("feed") == WHOLE_RUN).agg(F.max("logged_at")).scalar()
        later = lines.filter(complete.isNull() | (F.col("logged_at") > complete))
        return {row.feed for row in later.select("feed").distinct().collect()}  # a few feed names
