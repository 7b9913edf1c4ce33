"""Spatial analyses: address resolution, nearest meters and enforcement hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside import config
from curbside.functions import geo, keys, text
from curbside.operators import graph

def address_point_links(citations: DataFrame, inventory: DataFrame) -> DataFrame:
    """(address, lat, lon) of every row; address normalized, point rounded, either may be NULL."""
    def side(df: DataFrame, addr: str, lat: str, lon: str) -> DataFrame:
        la, lo = keys.coordinate(lat), keys.coordinate(lon)
        ok = la.isNotNull() & lo.isNotNull() & (la != 0) & (lo != 0)
        return df.select(
            text.normalize_address(addr).alias("address"),
            F.when(ok, la).alias("lat"),
            F.when(ok, lo).alias("lon"),
        )

    return side(citations, "location", "loc_lat", "loc_long").unionByName(
        side(inventory, "blockface", "latitude", "longitude")
    ).distinct()


def resolve_locations(citations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Group normalized addresses that share points, transitively, across tickets and meters.

    Per address: its component (the least address in it) and the numbers of
    distinct addresses and points in that component.

    Most points have one address and connect nothing. The others link each of their addresses to the least one;
    only these links are followed. A point is counted with its least address.
    """
    config.ensure_checkpoint_dir(citations.sparkSession)
    links = address_point_links(citations, inventory).checkpoint().filter("address IS NOT NULL")
    located = links.filter("lat IS NOT NULL")
    points = located.groupBy("lat", "lon").agg(F.min("address").alias("least"), F.count(F.lit(1)).alias("n"))
    shared = located.join(points.filter("n > 1"), ["lat", "lon"]).select(F.col("address").alias("u"), F.col("least").alias("v"))
    labels = graph.connected_components(shared).withColumnRenamed("vertex", "address")

    counted = links.select("address", F.lit(0).alias("points")).unionByName(points.select(F.col("least").alias("address"), F.lit(1).alias("points")))
    own = counted.groupBy("address").agg(F.sum("points").alias("own_points"))
    sizes = labels.join(own, "address").groupBy("component").agg(F.count(F.lit(1)).alias("addresses"), F.sum("own_points").alias("points"))
    return own.join(labels.join(sizes, "component"), "address", "left").select(
        "address",
        F.coalesce("component", "address").alias("component"),
        F.coalesce("addresses", F.lit(1)).alias("addresses"),
        F.coalesce("points", "own_points").alias("points"),
    )


def nearest_meter(tickets: DataFrame, meters: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """For each ticket, the nearest meter within ``radius_m`` (ties to the least space id).

    ``tickets`` has ``ticket_number``, ``lat``, ``lon``; ``meters`` has ``spaceid``,
    ``lat``, ``lon``. The globe is cut into rows, and each row into cells, at least
    ``radius_m`` high and wide. Meters, the small side, are placed in their own and
    the neighbouring cells, also across longitude 180; each ticket looks at its own
    cell only (an equi-join), so no ticket is paired with far meters. Meters sharing a point are reduced to the least space id first, since only it
    can win a tie.
    """
    lat_step = radius_m * 1.0001 / (geo.EARTH_RADIUS_M * 3.141592653589793 / 180.0)
    row = F.floor(F.col("lat") / lat_step)
    # Cells around the globe in a row, by the latitude nearest to a pole in it and its neighbours.
    # Beside a pole, where longitudes no longer tell near from far, a row is one cell.
    narrowest = F.cos(F.radians(F.least((F.greatest(F.abs("_cy"), F.abs(F.col("_cy") + 1)) + 1) * lat_step, F.lit(90.0))))
    around = F.when(narrowest > 50 * radius_m / geo.EARTH_RADIUS_M, F.floor(360 * narrowest / lat_step)).otherwise(1)
    cell = F.least(F.floor(F.pmod(F.col("lon") + 180, F.lit(360.0)) / 360 * F.col("_around")), F.col("_around") - 1)

    points = meters.groupBy("lat", "lon").agg(F.min("spaceid").alias("spaceid"))
    rows = points.withColumn("_cy", F.explode(F.array(row - 1, row, row + 1))).withColumn("_around", around)
    cells = F.array_distinct(F.array(*[F.pmod(cell + side, F.col("_around")) for side in (-1, 0, 1)]))
    placed = rows.select("spaceid", F.col("lat").alias("_mlat"), F.col("lon").alias("_mlon"), "_cy", F.explode(cells).alias("_cx"))
    probes = tickets.withColumn("_cy", row).withColumn("_around", around).withColumn("_cx", cell)
    dist = geo.haversine_m("lat", "lon", "_mlat", "_mlon")
    pairs = probes.join(placed, ["_cy", "_cx"], "inner").select(
        "ticket_number", "spaceid", dist.alias("distance_m")
    ).filter(F.col("distance_m") <= radius_m)
    best = pairs.groupBy("ticket_number").agg(F.min(F.struct("distance_m", "spaceid")).alias("_b"))
    return best.select("ticket_number", F.col("_b.spaceid").alias("spaceid"), F.col("_b.distance_m").alias("distance_m"))
