"""K-means with hundreds of centres, from a start that needs no sorting.

The start follows k-means||: a few rounds each draw about ``2 k`` rows with a
chance that grows with their distance to what was drawn before.  The drawn rows
are weighted by the rows nearest to them and reduced to ``k`` centres, and
passes of nearest-centre averaging refine these.  Every pass runs as one map
over the rows that adds up per task, so a task sends at most one row per centre,
and only centres and drawn rows reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 5
DRAWN_PER_CENTER = 2

#: Rows times centres whose distances are held at once; few enough to stay in a core's cache.
_CELLS = 1 << 17

#: More than the relative error of a rank in single precision.
_ERROR = 4e-6


def _measured(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`nearest_of` from the differences to every centre."""
    sq = np.zeros((len(x), len(centers)))
    for i in range(x.shape[1]):
        sq += (x[:, i:i + 1] - centers[:, i]) ** 2
    return sq.argmin(1), sq.min(1)


def nearest_of(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre of every row (ties to the lowest) and the squared distance to it.

    A product of matrices in single precision ranks the centres.  Rows where a
    second centre comes within its error of the first are measured in full.
    """
    index, distance = np.empty(len(x), np.int64), np.empty(len(x))
    with np.errstate(over="ignore", invalid="ignore"):
        norms = (centers ** 2).sum(1)
        # Far centres have the larger errors; taking these off keeps their ranks below the true ones.
        weights = np.vstack([-2 * centers.T, norms * (1 - _ERROR)]).astype(np.float32)
        step = max(_CELLS // len(centers), 1)
        for at in range(0, len(x), step):
            part = x[at:at + step]
            every = np.arange(len(part))
            rank = np.column_stack([part, np.ones(len(part))]).astype(np.float32) @ weights
            best = rank.argmin(1)
            limit = rank[every, best] + 2 * _ERROR * ((part ** 2).sum(1) + norms[best])
            rank[every, best] = np.inf
            sq = np.zeros(len(part))
            for i in range(x.shape[1]):
                sq += (part[:, i] - centers[best, i]) ** 2
            close = np.flatnonzero(~(rank.min(1) > limit))
            if len(close):
                best[close], sq[close] = _measured(part[close], centers)
            index[at:at + step], distance[at:at + step] = best, sq
    return index, distance


def _matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns])


def center_sums(rows: DataFrame, features: Sequence[str], centers: np.ndarray, extra: Sequence[str] = ()) -> dict:
    """Per centre with rows: their number, their summed squared distance, and the sums of features and ``extra``."""
    columns = [*features, *extra]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centers), 2 + len(columns)))
        for batch in batches:
            values = _matrix(batch, columns)
            index, distance = nearest_of(values[:, :len(features)], centers)
            values = np.column_stack([np.ones(len(index)), distance, values])
            total += np.stack([np.bincount(index, v, len(centers)) for v in values.T], axis=1)
        some = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(v) for v in total[some].T)],
                                         names=["center", *(f"s{i}" for i in range(total.shape[1]))])

    names = [f"s{i}" for i in range(2 + len(columns))]
    found = rows.select(columns).mapInArrow(add, "center long, " + ", ".join(f"{n} double" for n in names))
    return {r[0]: np.array(r[1:]) for r in found.groupBy("center").agg(*[F.sum(n) for n in names]).collect()}


def _drawn(rows: DataFrame, features: Sequence[str], key: str, centers: np.ndarray, scale: float, seed: int) -> np.ndarray:
    """Rows drawn with the chance ``scale`` times their squared distance; the key decides, so a rerun draws the same."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, distance = nearest_of(_matrix(batch, features), centers)
            yield batch.filter(pa.array(batch.column("_u").to_numpy() < scale * distance)).drop_columns(["_u"])

    chance = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    sample = rows.select(*[F.col(f).cast("double").alias(f) for f in features], chance.alias("_u"))
    found = sample.mapInArrow(draw, ", ".join(f"`{f}` double" for f in features)).collect()
    return np.array(found, float).reshape(-1, len(features))


def _reduced(points: np.ndarray, weights: np.ndarray, k: int, seed: int, tries: int = 5) -> np.ndarray:
    """``k`` centres of few weighted points: the best of several k-means++ starts."""
    random, best, least = np.random.default_rng(seed), points[:k], np.inf
    for _ in range(tries):
        centers = points[[random.choice(len(points), p=weights / weights.sum())]]
        sq = ((points - centers[0]) ** 2).sum(1)
        while len(centers) < k and (chance := weights * sq).sum() > 0:
            centers = np.r_[centers, points[[random.choice(len(points), p=chance / chance.sum())]]]
            sq = np.minimum(sq, ((points - centers[-1]) ** 2).sum(1))
        for _ in range(20):
            index, sq = nearest_of(points, centers)
            n = np.bincount(index, weights, len(centers))
            moved = np.stack([np.bincount(index, weights * v, len(centers)) for v in points.T], axis=1)
            centers = np.where(n[:, None] > 0, moved / np.maximum(n, 1e-300)[:, None], centers)
        cost = (weights * nearest_of(points, centers)[1]).sum()
        if cost < least:
            best, least = centers, cost
    return best


def fit_many(rows: DataFrame, features: Sequence[str], key: str, k: int, seed: int = 1, max_iter: int = 40,
             tol: float = 1e-4) -> np.ndarray:
    """``k`` centres, each with rows, in lexicographic order; with fewer distinct rows these are the centres.

    ``rows`` should be cached.  Passes stop when one lowers the cost by less
    than the share ``tol``.
    """
    distinct = np.array(rows.select(*features).distinct().limit(k).collect(), float).reshape(-1, len(features))
    if len(distinct) < k:
        return np.array(sorted(distinct.tolist())).reshape(-1, len(features))
    first = rows.orderBy(F.xxhash64(F.col(key), F.lit(seed)), key).select(*features).limit(1).collect()
    drawn = np.array(first, float)
    for i in range(ROUNDS):
        cost = sum(s[1] for s in center_sums(rows, features, drawn).values())
        more = _drawn(rows, features, key, drawn, DRAWN_PER_CENTER * k / cost if cost else 0.0, seed + 1 + i)
        drawn = np.unique(np.r_[drawn, more], axis=0)
    if len(drawn) < k:
        drawn = np.unique(np.r_[drawn, distinct], axis=0)
    near = center_sums(rows, features, drawn)
    centers = _reduced(drawn, np.array([near[i][0] if i in near else 0.0 for i in range(len(drawn))]), k, seed)

    before = np.inf
    for i in range(max_iter):
        sums = center_sums(rows, features, centers)
        cost = sum(s[1] for s in sums.values())
        if len(sums) == k and cost >= (1 - tol) * before:
            break
        centers = np.array([s[2:] / s[0] for s in sums.values()])
        if len(sums) < k:  # a centre without rows starts again at a row that lies far from the others
            far = _drawn(rows, features, key, centers, DRAWN_PER_CENTER * k / cost if cost else 0.0, seed + 100 + i)
            far = np.unique(np.r_[far, distinct], axis=0)
            for _ in range(k - len(sums)):
                _, sq = nearest_of(far, centers)
                centers = np.r_[centers, far[[sq.argmax()]]]
        before = cost
    return np.array(sorted(centers.tolist()))
