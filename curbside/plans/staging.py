"""Staging: typed tables over silver files, with the JSON point columns parsed.

``stage_inventory`` is the frame the gold layer reads for meters: the inventory
text plus ``latitude`` and ``longitude`` parsed from ``latlng``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside import schemas
from curbside.functions import parse


def stage_inventory(inventory: DataFrame, keep_point: bool = False) -> DataFrame:
    """Inventory columns unchanged plus ``latitude``/``longitude`` parsed from the ``latlng`` JSON.

    With ``keep_point`` the parsed point itself is kept as a variant column ``latlng``.
    """
    point = [F.try_parse_json("latlng").alias("latlng")] if keep_point else []
    return inventory.select(
        *[F.col(c) for c in schemas.INVENTORY_COLUMNS if c != "latlng"],
        *point,
        parse.json_number("latlng", "latitude").alias("latitude"),
        parse.json_number("latlng", "longitude").alias("longitude"),
        F.col(schemas.RUN_ID),
    )
