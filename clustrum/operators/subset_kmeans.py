"""Two-centre k-means on every combination of some features, all fitted in the same passes over the rows.

Each pass assigns every row once per combination and adds up the features of
either side per task, so a task sends two rows per combination, and only
centres reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustrum.operators.kmeans import MAX_ITER, TOLERANCE, CentroidModel


def all_subsets(features: Sequence[str]) -> list[tuple[int, ...]]:
    """Positions of every non-empty combination, in feature order."""
    return [s for n in range(1, len(features) + 1) for s in combinations(range(len(features)), n)]


def _extremes(rows: DataFrame, features: Sequence[str], key: str) -> list[np.ndarray]:
    """Per feature, the rows that have its least and its greatest value; ties go to the lowest key."""
    every = [F.col(f).cast("double").alias(f"v{i}") for i, f in enumerate(features)]
    found = rows.agg(*[F.min_by(F.array(*every), F.struct(sign * F.col(f), F.col(key))) for f in features for sign in (1, -1)])
    values = list(found.first())
    if values[0] is None:
        raise ValueError("cannot fit centres: no rows")
    return list(np.array(values).reshape(len(features), 2, len(features)))


def _sides(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """True for rows nearer to the second centre."""
    first, second = (sum((x[:, i] - c[i]) ** 2 for i in range(len(c))) for c in centers)
    return second < first


def _sums(rows: DataFrame, features: Sequence[str], open_fits: dict[tuple[int, ...], np.ndarray]) -> dict:
    """Per combination and side: the number of rows and the sums of all features."""
    subsets = list(open_fits)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * len(subsets), 1 + len(features)))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            member = np.empty((2 * len(subsets), len(x)))
            for i, subset in enumerate(subsets):
                member[2 * i + 1] = _sides(x[:, subset], open_fits[subset])
                member[2 * i] = 1 - member[2 * i + 1]
            total += member @ np.column_stack([np.ones(len(x)), x])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), *map(pa.array, total.T)], names=["side", *names])

    names = [f"s{i}" for i in range(1 + len(features))]
    found = (rows.select(*[F.col(f).cast("double").alias(f) for f in features])
             .mapInArrow(add, "side long, " + ", ".join(f"{n} double" for n in names))
             .groupBy("side").agg(*[F.sum(n) for n in names]).collect())
    by_side = {r[0]: np.array(r[1:]) for r in found}
    return {s: [by_side[2 * i], by_side[2 * i + 1]] for i, s in enumerate(subsets)}


def fit_subsets(rows: DataFrame, features: Sequence[str], key: str = "id") -> dict[tuple[int, ...], CentroidModel]:
    """Two centres for every combination: the fixed points that separate fits would reach.

    Each fit starts from the rows with the least and the greatest value of its
    first feature.  ``rows`` should be cached.
    """
    extremes = _extremes(rows, features, key)
    fits = {s: np.array(sorted(extremes[s[0]][:, s].tolist())) for s in all_subsets(features)}
    still = dict(fits)
    for _ in range(MAX_ITER):
        if not still:
            return {s: CentroidModel([features[i] for i in s], c.tolist()) for s, c in fits.items()}
        for subset, sides in _sums(rows, features, still).items():
            old = fits[subset]
            new = np.array([t[1:][list(subset)] / t[0] if t[0] else c for t, c in zip(sides, old)])
            fits[subset] = np.array(sorted(new.tolist()))
            if (np.abs(new - old) <= TOLERANCE * np.maximum(1, np.abs(old))).all():
                del still[subset]
            else:
                still[subset] = fits[subset]
    raise RuntimeError(f"k-means did not converge in {MAX_ITER} iterations")
