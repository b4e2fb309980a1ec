"""Small linear models over hashed byte n-grams, trained on a bounded sample.

The sample is collected to the Spark driver, so its size is always an explicit
number of rows; scoring runs on the executors over all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustrum.llm.arrays import lower

_BLANK_UNLESS_LETTER = np.where(
    np.isin(np.arange(256), [*range(97, 123), *range(128, 256)]), np.arange(256), 32).astype(np.uint8)


def fold_of(key: Column | str, folds: int = 4) -> Column:
    """A stable fold from 0 to ``folds - 1``: the CRC-32 of the key's text modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, size: int, key: str, per: str | None = None) -> pa.Table:
    """About ``size`` rows (for each value of ``per``), chosen by a hash of ``key``; all if fewer.

    Only the keys are read to find the shares to take, so texts are read once.
    """
    groups = [per] if per else []
    n = {r[0] if per else None: r["count"] for r in
         (rows.groupBy(*groups).agg(F.count("*").alias("count"))).collect()}
    share = F.lit(0.0)
    for value, count in n.items():
        here = F.lit(True) if per is None else F.col(per).eqNullSafe(F.lit(value))
        share = F.when(here, min(1.0, size / max(count, 1))).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(drawn < share).toArrow()


def ngram_shares(data: np.ndarray, bounds: np.ndarray, bins: int, letters_only: bool) -> np.ndarray:
    """Square roots of each row's shares of hashed byte trigrams, as a (rows, bins) matrix.

    With ``letters_only``, case is folded and everything but letters is blank.
    """
    n = len(bounds) - 1
    if len(data) < 3:
        return np.zeros((n, bins), np.float32)
    if letters_only:
        data = _BLANK_UNLESS_LETTER[lower(data)]
    wide = data.astype(np.uint32)
    code = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    code *= np.uint32(2654435761)
    code >>= np.uint32(32 - (bins.bit_length() - 1))
    at = np.repeat(np.arange(n) * bins, np.diff(bounds))[:-2] + code
    inside = np.ones(len(at), bool)  # no trigram may reach into the next row
    for back in (1, 2):
        edges = bounds[1:] - back
        inside[edges[(edges >= 0) & (edges < len(at))]] = False
    counts = np.bincount(at[inside], minlength=n * bins).reshape(n, bins).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def fit_ridge(x: np.ndarray, y: np.ndarray, penalty: float, weight: np.ndarray | None = None) -> np.ndarray:
    """Least-squares weights for targets ``y``; the last row is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    xw = x if weight is None else x * weight[:, None].astype(x.dtype)
    left = (xw.T @ x).astype(np.float64)
    left[np.diag_indices_from(left)] += penalty
    return np.linalg.solve(left, (xw.T @ y).astype(np.float64)).astype(np.float32)


def apply_ridge(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Newton steps for a few well-scaled features; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - y) + penalty * np.r_[w[:-1], 1e-3 * w[-1]]
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.diag([*[1.0] * (len(w) - 1), 1e-3])
        step = np.linalg.solve(hessian, gradient)
        w -= step * min(1.0, 4.0 / (np.abs(step).max() + 1e-12))
    return w


def apply_logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(x @ weights[:-1] + weights[-1])


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))
