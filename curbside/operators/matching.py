"""Rows that have, or have not, one of many keys, without moving the rows that have none.

Few keys are sent to the rows by Spark itself. Of many keys, each sets a bit of a bitmap that is sent to the rows. A
row whose bit is not set has none of the keys for certain and stays where it is; only the others are joined by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEW = 500_000  # keys that need no bitmap
BITS_PER_KEY = 16
MAP_BITS = 1 << 15  # of one binary value of Spark's bitmap functions
MOST_MAPS = 1 << 11  # 8 MB at most; with more keys, more rows are joined


def _marked(rows: DataFrame, keys: DataFrame, key: str, count: int) -> tuple[DataFrame, Column]:
    """``rows`` with the bitmap they look into, and whether their bit is set."""
    maps = min(MOST_MAPS, count * BITS_PER_KEY // MAP_BITS + 1)
    at = F.pmod(F.xxhash64(key), F.lit(maps * MAP_BITS))
    number, position = F.bitmap_bucket_number(at), F.bitmap_bit_position(at)
    bitmaps = keys.select(number.alias("_map"), position.alias("_position")).groupBy("_map").agg(F.bitmap_construct_agg("_position").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn("_map", number).join(F.broadcast(bitmaps), "_map", "left"), is_set


def having(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys``, a written table."""
    count = keys.count()
    if count > FEW:
        marked, is_set = _marked(rows, keys, key, count)
        rows = marked.filter(is_set).select(*rows.columns)
    return rows.join(keys, key, "left_semi")


def lacking(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is not in ``keys``, a written table."""
    count = keys.count()
    if count <= FEW:
        return rows.join(keys, key, "left_anti")
    marked, is_set = _marked(rows, keys, key, count)
    joined = marked.filter(is_set).select(*rows.columns).join(keys, key, "left_anti")
    return marked.filter(~is_set).select(*rows.columns).unionByName(joined)
