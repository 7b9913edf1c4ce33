"""Exact top-k search by inner product as a Voronoi join of queries and candidates.

Every candidate belongs to the cell of its nearest pivot (Lu et al., "Efficient Processing of k Nearest Neighbor
Joins using MapReduce", 2012). No candidate x of a cell with pivot p and radius R scores more than q.p + |q|R with a
query q. Each query is first solved in its most promising cell. Its k-th best score there is a bound that the
results reach, so the query goes on only to cells whose highest possible score reaches it too. Candidates never
leave their cell; only queries are copied.

Large cells are split into blocks. A task holds one block of candidates while the queries for it stream past, so
neither the size of a cell nor the number of its queries matters for memory.

Vectors are compared as integers ``floor(scale * component)``, so scores are exact and ties are real;
ties go to the smaller id. Defined cases: vectors that are null, empty, of another length than most
rows, or that hold a null or non-finite component take no part; equal vectors are solved once, through the
k + 1 smallest ids that hold them, which is all that any result can name; a repeated id counts once per
distinct vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside import config

CANDIDATE_BLOCK = 20_000
MAX_PIVOTS = 64
PIVOT_SAMPLE = 4_096  # rows, by the hash of their id, from which pivots are taken


def integer_vectors(vectors: DataFrame, *, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """``(id, v)`` with integer components, without the rows that take no part."""
    v = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    usable = F.col("v").isNotNull() & (F.size("v") > 0) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("v"))
        .filter(F.col("id").isNotNull() & F.coalesce(usable, F.lit(False)))
        .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("v"))
    )


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer products; through doubles where these hold every partial sum exactly."""
    if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1] < 2**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Pivots far apart: each is the sample row farthest from those before."""
    chosen = [0]
    distance = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < count and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


_VECTORS = "id bigint, v array<bigint>"


def _assigned(candidates: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``candidates`` with the ``cell`` of their nearest pivot and their distance from it."""
    def assign(batches):
        for batch in batches:
            v = _matrix(batch.column("v")).astype(np.float64)
            cell = ((pivots**2).sum(axis=1)[None, :] - 2 * v @ pivots.T).argmin(axis=1)
            distance = np.sqrt(((v - pivots[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(distance)], names=["id", "v", "cell", "distance"])

    return candidates.mapInArrow(assign, f"{_VECTORS}, cell bigint, distance double")


def _routed(queries: DataFrame, pivots: np.ndarray, radii: np.ndarray, first: bool) -> DataFrame:
    """A row per query and cell to search: the most promising cell, or with ``first`` off all others that reach its ``bound``."""
    def route(batches):
        for batch in batches:
            v = _matrix(batch.column("v")).astype(np.float64)
            centre, slack = v @ pivots.T, np.sqrt((v**2).sum(axis=1))[:, None] * radii[None, :]
            highest = np.where(radii >= 0, centre + slack + 1e-9 * (np.abs(centre) + slack) + 1e-6, -np.inf)  # allows for rounding
            home = np.where(radii >= 0, centre, -np.inf).argmax(axis=1)
            if first:
                row, cell = np.arange(len(v)), home
            else:
                bound = batch.column("bound").to_numpy(zero_copy_only=False)
                row, cell = np.nonzero((highest >= bound[:, None]) & (radii >= 0)[None, :] & (np.arange(len(radii)) != home[:, None]))
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([taken.column("id"), taken.column("v"), pa.array(cell)], names=["id", "v", "cell"])

    return queries.mapInArrow(route, f"{_VECTORS}, cell bigint")


def _best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """``(query id, id, score)`` of the best ``k`` for each query; ``ids`` ascend, so equal scores stay in their order."""
    for at in range(0, len(query_ids), 200):
        mine = query_ids[at : at + 200]
        scores = _scores(queries[at : at + 200], vectors)
        scores[mine[:, None] == ids[None, :]] = -(2**62)
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(mine), -(2**62))
        for query, score, bound in zip(mine, scores, least):
            chosen = np.flatnonzero(score >= bound)
            chosen = chosen[np.argsort(-score[chosen], kind="stable")[:k]]
            chosen = chosen[ids[chosen] != query]
            yield np.full(len(chosen), query), ids[chosen], score[chosen]


def _solved(routed: DataFrame, cells: DataFrame, blocks: F.Column, k: int) -> DataFrame:
    """The best ``k`` candidates per query, cell and block."""
    number = F.element_at(blocks, F.col("cell"))
    offered = cells.select("id", "v", "cell", F.pmod(F.xxhash64("id"), number).alias("block"), F.lit(0).alias("asks"))
    asking = routed.select("id", "v", "cell", F.explode(F.sequence(F.lit(0).cast("long"), number - 1)).alias("block"), F.lit(1).alias("asks"))

    def solve(batches):
        key, held, ids, vectors = None, [], None, None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("cell", "block", "asks")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if end == start:
                    continue
                part = batch.slice(start, end - start)
                if tuple(keys[start][:2]) != key:
                    key, held, ids = tuple(keys[start][:2]), [], None
                if not keys[start][2]:
                    held.append((part.column("id").to_numpy(), _matrix(part.column("v"))))
                    continue
                if held:
                    ids, vectors = (np.concatenate(some) for some in zip(*held))
                    order = ids.argsort(kind="stable")
                    ids, vectors, held = ids[order], vectors[order], []
                if ids is not None:
                    found = zip(*_best_of(part.column("id").to_numpy(), _matrix(part.column("v")), ids, vectors, k))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], names=["query_id", "id", "score"])

    # In each block the candidates come first, then its queries.
    both = offered.unionByName(asking).repartition("cell", "block").sortWithinPartitions("cell", "block", "asks")
    return both.mapInArrow(solve, "query_id bigint, id bigint, score bigint")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query, *, k: int = 5, scale: int = 256, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best other rows of each row where ``is_query(id)`` holds."""
    spark = vectors.sparkSession
    config.ensure_checkpoint_dir(spark)
    rows = integer_vectors(vectors, id_column=id_column, vector_column=vector_column, scale=scale).distinct().checkpoint()
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").head()
    if sizes is None:
        return spark.createDataFrame([], f"query_id bigint, rank int, `{id_column}` bigint, score bigint")
    rows = rows.filter(F.size("v") == sizes["size"])
    copies = Window.partitionBy("v").orderBy("id")
    candidates = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).select("id", "v")
    queries = rows.filter(is_query(F.col("id")))

    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("v").toArrow()
    pivots = _spread_pivots(_matrix(sample.column("v")).astype(np.float64), MAX_PIVOTS)
    cells = _assigned(candidates, pivots).checkpoint()
    radii, blocks = np.full(len(pivots), -1.0), {}  # a cell without candidates has no radius
    for cell in cells.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect():  # MAX_PIVOTS rows at most
        radii[cell["cell"]], blocks[cell["cell"]] = cell["radius"], cell["n"] // CANDIDATE_BLOCK + 1
    blocks = F.create_map(*[F.lit(x).cast("long") for pair in blocks.items() for x in pair])

    near = _ranked(_solved(_routed(queries, pivots, radii, first=True), cells, blocks, k), k).checkpoint()
    bounds = near.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("bound"))
    bounded = queries.join(bounds, "id", "left").select("id", "v", F.coalesce("bound", F.lit(float("-inf"))).alias("bound"))
    far = _solved(_routed(bounded, pivots, radii, first=False), cells, blocks, k)
    best = _ranked(near.drop("rank").unionByName(far), k)
    return best.select("query_id", "rank", F.col("id").alias(id_column), "score")
