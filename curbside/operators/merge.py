"""Upsert of citation updates into deduplicated silver citations.

Spark without a table format has no ``MERGE``; the upsert is expressed as
"every source row, plus every target row whose key the source does not have"
(an anti join), and the result replaces the table as a whole. Applying the same
source twice gives the same table, so the merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside import schemas
from curbside.operators import clean


def newest_records(records: DataFrame) -> DataFrame:
    """API records with a ticket number, flattened and typed; per ticket the greatest row id."""
    keyed = records.filter(F.col("ticket_number").isNotNull()).repartition("ticket_number")  # a task sorts its share, not a whole file
    w = Window.partitionBy("ticket_number").orderBy(F.col("row_id").desc())
    newest = keyed.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    return clean.clean_citations(clean.flatten_nested(newest))


def upsert_citations(target: DataFrame, source: DataFrame, source_name: str = "records") -> DataFrame:
    """Source rows replace target rows with the same ticket; other target rows stay.

    ``last_source`` tells where each row came from: ``source_name``, or what the
    target row says (the landing run it was first taken from).
    """
    cols = schemas.CITATION_COLUMNS
    incoming = source.select(*cols, F.lit(source_name).alias("last_source"))
    kept = (
        target.filter(F.col("ticket_number").isNotNull())
        .join(source.select("ticket_number"), "ticket_number", "left_anti")
        .select(*cols, "last_source")
    )
    return incoming.unionByName(kept)
