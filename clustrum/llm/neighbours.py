"""Exact nearest neighbours by a block matrix join.

Queries and candidates are dealt into blocks, and every pair of blocks meets in
one task.  There, products of int8 vectors give all distances with a bound on
their error, so most candidates are ruled out cheaply.  The distances of the
others are computed from the original vectors, and heaps keep each query's best.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries in a block, at most on average.
CANDIDATES = 16_384
QUERIES = 4_096

#: Candidates whose products are in memory at once.
_TILE = 2_048


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``(id, v)`` of vectors that are finite and not zero; the least one of each id."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (rows.where(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .groupBy(F.col(key).cast("long").alias("id")).agg(F.min(vector).alias("v")))


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 vectors, their scales, and the distance of each from the original."""
    scale = np.maximum(np.abs(x).max(1) / 127, np.finfo(np.float64).tiny)
    small = np.rint(x / scale[:, None]).astype(np.int8)
    return small, scale, np.sqrt(((x - small * scale[:, None]) ** 2).sum(1))


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                     k: int) -> list[list[tuple[float, int]]]:
    """For each query the ``k`` nearest rows with another id, as sorted ``(distance, id)``."""
    best: list[list[tuple[float, int]]] = [[] for _ in queries]
    limit = np.full(len(queries), np.inf)
    small, scale, off = quantise(queries)
    norm = (small.astype(np.float64) ** 2).sum(1) * scale ** 2
    # Sums of products of int8 values are exact in float32 up to 1,040 dimensions.
    exact = np.float32 if queries.shape[1] <= 1040 else np.float64
    for start in range(0, len(rows), _TILE):
        part, ids = rows[start:start + _TILE], row_ids[start:start + _TILE]
        tile, tile_scale, tile_off = quantise(part)
        product = (small.astype(exact) @ tile.astype(exact).T) * scale[:, None] * tile_scale
        square = norm[:, None] + (tile.astype(np.float64) ** 2).sum(1) * tile_scale ** 2 - 2 * product
        about = np.sqrt(np.maximum(square, 0))
        # Rounding of the products moves a distance far less than this.
        error = off[:, None] + tile_off + 1e-6 * (np.sqrt(norm)[:, None] + 1) + 1e-3 * np.sqrt(norm)[:, None] * (about < 1e-2)
        about[query_ids[:, None] == ids] = np.inf
        if len(ids) > k:
            limit = np.minimum(limit, np.partition(about + error, k - 1, axis=1)[:, k - 1])
        for q in range(len(queries)):
            near = np.flatnonzero((about[q] - error[q] <= limit[q]) & (about[q] < np.inf))
            if len(near):
                distance = np.sqrt(((part[near] - queries[q]) ** 2).sum(1))
                best[q] = heapq.nsmallest(k, [*best[q], *zip(distance.tolist(), ids[near].tolist())])
                if len(best[q]) == k:
                    limit[q] = min(limit[q], best[q][-1][0])
    return best


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """Return ``query_id, rank, key, score``: the ``k`` nearest of ``rows`` for each of ``queries``.

    The score is the Euclidean distance of the original vectors in double
    precision; ties go to the smaller key.  A query's own key is no candidate,
    and a query with fewer than ``k`` candidates gets all of them.  Vectors
    that are null or zero or hold null or non-finite numbers take no part, and
    vectors of different lengths are not compared.  Of several rows with one
    key, the one with the least vector counts.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates, asked = usable_vectors(rows, key, vector), usable_vectors(queries, key, vector)
    candidates, asked = candidates.checkpoint(), asked.checkpoint()
    least = 4 * rows.sparkSession.sparkContext.defaultParallelism
    across = max(least, -(-candidates.count() // CANDIDATES))
    down = max(1, -(-asked.count() // QUERIES))

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return frame.select(F.size("v").alias("n"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
                            "id", "v")

    def compare(asked: pa.Table, candidates: pa.Table) -> pa.Table:
        if asked.num_rows and candidates.num_rows:
            x, y = (np.asarray(t["v"].combine_chunks().flatten(), np.float64).reshape(t.num_rows, -1)
                    for t in (asked, candidates))
            names = asked["id"].to_numpy()
            best = nearest_in_block(x, names, y, candidates["id"].to_numpy(), k)
        else:
            names, best = [], []
        found = [(int(q), i, d) for q, own in zip(names, best) for d, i in own]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), key: pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    place = ["n", "across", "down"]
    found = (dealt(asked, "down", down, "across", across).groupBy(*place)
             .cogroup(dealt(candidates, "across", across, "down", down).groupBy(*place))
             .applyInArrow(compare, f"query_id long, `{key}` long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", key))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
