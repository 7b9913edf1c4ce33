"""The nearest points to each of many places, however far away they are.

The globe is cut into nested cells, each four times finer than the one above. A cell is
known by its midpoint and its radius, the distance from there to the farthest thing in
it, so two cells know the least and greatest distance between what they hold. Places of
one cell are looked after together: going down the levels, their cell keeps the cells of
points that can still hold a nearest point of any of them. Once these hold few points,
the places measure their distance to each; only cells with more go down further. So a
place meets few points, however densely they lie, and whether the nearest one is across
the street or across the sea.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside import config
from curbside.functions import geo

TOP_DEGREES = 22.5  # side of the coarsest cells: at most 153 of them cover the globe
LEVELS = 12  # the finest cells are some 60 cm high
FEW = 32  # points that a place may be compared with one by one
SLACK_M = 1.0  # more than distances lose to rounding
SAME_PLACE_M = 0.001  # points closer than this are at the place itself


def _side(level: int) -> float:
    return TOP_DEGREES / 4**level


def _cell(degrees: str, level: int) -> Column:
    """A coordinate's cell number on ``level``, by the finest one: cells nest exactly."""
    finest = F.floor(F.col(degrees) / _side(LEVELS - 1))
    return F.shiftright(finest, 2 * (LEVELS - 1 - level))


def _cells(located: DataFrame, level: int) -> DataFrame:
    """The cells of ``level`` that hold rows of ``located``: midpoint, radius and number of rows."""
    placed = located.select("lat", "lon", _cell("lat", level).alias("row"), _cell("lon", level).alias("column"))
    middle = [((F.col(name) + 0.5) * _side(level)) for name in ("row", "column")]
    cells = placed.withColumns({"mid_lat": middle[0], "mid_lon": middle[1]}).groupBy("row", "column", "mid_lat", "mid_lon")
    return cells.agg(F.max(geo.haversine_m("mid_lat", "mid_lon", "lat", "lon")).alias("radius"), F.count(F.lit(1)).alias("held"))


def _within_reach(candidates: DataFrame, count: int, few: int) -> DataFrame:
    """Of the cells of points that each cell of places (``_row``, ``_column``) may look into, those not farther than
    some ``count`` points are for certain from every place; ``settled`` when they hold ``few`` points at most."""
    middle = geo.haversine_m("_mid_lat", "_mid_lon", "mid_lat", "mid_lon")
    cell = Window.partitionBy("_row", "_column")
    held = F.sum("held").over(cell.orderBy("_most").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    most, least = F.col("_middle") + F.col("radius") + F.col("_radius"), F.col("_middle") - F.col("radius") - F.col("_radius")
    bounded = candidates.withColumn("_middle", middle).withColumn("_most", most).withColumn("_held", held)
    enough = F.min(F.when(F.col("_held") >= count, F.col("_most"))).over(cell)
    kept = bounded.withColumn("_enough", enough).filter(F.col("_enough").isNull() | (least <= F.col("_enough") + SLACK_M))
    return kept.select("_row", "_column", "row", "column", (F.sum("held").over(cell) <= few).alias("settled"))


def nearest_points(
    spark: SparkSession, places: DataFrame, points: DataFrame, place_id: str, point_id: str, count: int
) -> DataFrame:
    """The ``count`` nearest ``points`` of each of ``places``, ranked from 1, with their distance in metres.

    Both have ``lat`` and ``lon`` in degrees and an id that is not repeated; other columns of ``places``
    are kept. Equal distances are ranked by the point's id, and points that share their position each
    take a rank. With fewer points than ``count``, each place gets them all.

    Places, points and what the cells may look into are written to the shared folder first, as every
    level reads them.
    """
    at_position = Window.partitionBy("lat", "lon").orderBy(point_id)
    # Of points at one position only the first ones can be among the nearest.
    usable = points.select(point_id, "lat", "lon").withColumn("_at", F.row_number().over(at_position)).filter(F.col("_at") <= count)
    folder = config.new_run_dir(spark, "nearest_points")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    points, places = stored(usable.drop("_at"), "points"), stored(places, "places")
    few = max(FEW, 4 * count)
    found, reach = [], None
    for level in range(LEVELS):
        inner = _cells(points, level)
        if reach is None:
            asked, outer = places, None
        else:
            outer = reach.filter("NOT settled").withColumnsRenamed({"_row": "_up", "_column": "_left", "row": "up", "column": "left"})
            above = {"_up": _cell("lat", level - 1), "_left": _cell("lon", level - 1)}
            asked = places.select("lat", "lon").withColumns(above).join(outer.select("_up", "_left").distinct(), ["_up", "_left"], "left_semi")
        around = _cells(asked, level).drop("held").withColumnsRenamed(
            {"row": "_row", "column": "_column", "mid_lat": "_mid_lat", "mid_lon": "_mid_lon", "radius": "_radius"}
        )
        if outer is None:
            candidates = around.crossJoin(inner)
        else:
            around = around.withColumns({"_up": F.shiftright("_row", 2), "_left": F.shiftright("_column", 2)})
            inner = inner.withColumns({"up": F.shiftright("row", 2), "left": F.shiftright("column", 2)})
            candidates = around.join(outer.drop("settled"), ["_up", "_left"]).join(inner, ["up", "left"])
        reach = stored(_within_reach(candidates, count, few if level < LEVELS - 1 else 1 << 62), f"reach/{level}")
        at = points.withColumns({"row": _cell("lat", level), "column": _cell("lon", level)})
        found.append(reach.filter("settled").join(at, ["row", "column"]).select(F.lit(level).alias("_level"), "_row", "_column", point_id, "lat", "lon"))
        if reach.filter("NOT settled").isEmpty():
            break

    near = found[0]
    for more in found[1:]:
        near = near.unionByName(more)
    listed = stored(near.groupBy("_level", "_row", "_column").agg(F.collect_list(F.struct("lat", "lon", point_id)).alias("_near")), "near")
    cells = [F.struct(F.lit(n).alias("_level"), _cell("lat", n).alias("_row"), _cell("lon", n).alias("_column")) for n in range(len(found))]
    # Each place lies in one settled cell.
    met = places.select("*", F.inline(F.array(*cells))).join(listed, ["_level", "_row", "_column"])

    def measured(point: Column) -> Column:
        metres = geo.haversine_m("lat", "lon", point["lat"], point["lon"])
        return F.struct(F.when(metres >= SAME_PLACE_M, metres).otherwise(0.0).alias("distance_m"), point[point_id].alias(point_id))

    nearest = F.slice(F.array_sort(F.transform("_near", measured)), 1, count)
    kept = [name for name in places.columns if name not in ("lat", "lon")]
    ranked = met.select(*kept, F.posexplode(nearest).alias("_before", "_point"))
    return ranked.select(*kept, (F.col("_before") + 1).alias("rank"), F.col(f"_point.{point_id}").alias(point_id), "_point.distance_m")
