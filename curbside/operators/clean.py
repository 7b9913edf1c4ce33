"""Bronze to silver: typing and conforming of the landed feeds.

Every function here is a row-wise projection: no shuffle, no dropped rows
(except ``conform_occupancy_export``, which removes header lines read as data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside import schemas
from curbside.functions import parse


def clean_citations(df: DataFrame) -> DataFrame:
    """Type the citation feed; text columns pass through untrimmed.

    ``issue_time`` is padded to four characters, ``issue_date`` becomes a
    zone-less timestamp, ``agency`` an int, ``fine_amount`` a ``decimal(10,2)``
    and the coordinates doubles. Text that does not parse becomes NULL.
    """
    return df.withColumns({
        "issue_time": parse.pad_hhmm("issue_time"),
        "issue_date": parse.to_ntz("issue_date"),
        "agency": parse.to_int("agency"),
        "fine_amount": parse.to_money("fine_amount"),
        "loc_lat": parse.to_double("loc_lat"),
        "loc_long": parse.to_double("loc_long"),
    })


def clean_occupancy(df: DataFrame) -> DataFrame:
    """Type the occupancy feed: ``eventtime`` text to a zone-less timestamp."""
    return df.withColumn("eventtime", parse.to_ntz("eventtime"))


# Time format of the occupancy CSV export, e.g. '2026 Jan 02 03:04:05 PM'.
EXPORT_TIME_FORMAT = "yyyy MMM dd hh:mm:ss a"


def export_time(col: str = "EventTime_UTC"):
    """Export time text to a zone-less timestamp, NULL when it does not match the format."""
    c = F.col(col)
    fmt = F.lit(EXPORT_TIME_FORMAT)
    # The guard keeps to_timestamp_ntz, which raises on bad text, away from rows that do not parse.
    return F.when(
        c.rlike(r"^[0-9]{4} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [AaPp][Mm]$")
        & F.try_to_timestamp(c, fmt).isNotNull(),
        F.to_timestamp_ntz(c, fmt),
    )


def api_time_text(ts) -> F.Column:
    """A zone-less timestamp written the way the API writes times: ``yyyy-MM-ddTHH:mm:ss.000``."""
    return F.concat(F.regexp_replace(F.substring(ts.cast("string"), 1, 19), " ", "T"), F.lit(".000"))


def conform_occupancy_export(df: DataFrame) -> DataFrame:
    """Map the CSV export onto the API's shape: names, time format, header lines dropped."""
    header = (
        (F.col("SpaceID") == "SpaceID")
        & (F.col("EventTime_UTC") == "EventTime_UTC")
        & (F.col("OccupancyState") == "OccupancyState")
    )
    kept = df.filter(~F.coalesce(header, F.lit(False)))
    return kept.select(
        F.col("SpaceID").alias("spaceid"),
        api_time_text(export_time("EventTime_UTC")).alias("eventtime"),
        F.col("OccupancyState").alias("occupancystate"),
        F.col(schemas.RUN_ID),
    )


def flatten_nested(df: DataFrame) -> DataFrame:
    """Serialize every struct, array or map column to JSON text; scalars pass through.

    A NULL object stays NULL; NULL fields inside an object are written as JSON null.
    """
    out = []
    for field in df.schema.fields:
        name = field.name
        if field.dataType.typeName() in ("struct", "array", "map"):
            out.append(F.to_json(F.col(name), {"ignoreNullFields": "false"}).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
