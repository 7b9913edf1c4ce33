"""Connected components of an undirected graph, as iterated DataFrame joins.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converges in O(log^2 n) rounds
whatever the length of the chains, and each round is a few aggregations and
joins over the edge list: no vertex's neighbourhood is ever gathered into one
task. Every round is checkpointed to cut the lineage of the iteration.

At the fixed point every vertex points to the least vertex of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside import config


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than ``u`` to the least vertex of ``u``'s closed neighbourhood."""
    sym = _both_ways(edges)
    least = sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        sym.join(least, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the least of them."""
    sym = _both_ways(edges)
    lower = sym.filter(F.col("v") < F.col("u"))
    least = lower.groupBy("u").agg(F.min("v").alias("m"))
    spokes = lower.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = least.select("u", F.col("m").alias("v"))
    return spokes.unionByName(centre).filter(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """The number of distinct ``edges`` and two combined hashes: equal for equal sets, whatever their order."""
    return tuple(edges.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", F.lit(1), "u"))
    ).first())


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges`` (columns ``u``, ``v``);
    ``component`` is the least vertex of its component."""
    config.ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("u", "v").distinct().checkpoint()  # read again for the vertices at the end
    current = edges.filter(F.col("u") != F.col("v"))
    before = _fingerprint(current)
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    vertices = edges.select(F.col("u").alias("vertex")).unionByName(edges.select(F.col("v").alias("vertex"))).distinct()
    parent = current.groupBy(F.col("u").alias("vertex")).agg(F.min("v").alias("component"))
    return vertices.join(parent, "vertex", "left").select(
        "vertex", F.coalesce(F.col("component"), F.col("vertex")).alias("component")
    )
