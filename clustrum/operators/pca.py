"""Principal axes from a distributed covariance.

The d x d sample covariance is one aggregation (``covar_samp`` per pair of
features, merged from partial aggregates); only that small matrix reaches
the driver, where it is decomposed.  Each axis is sign-normalised so that
its largest-magnitude loading is positive, which makes results
reproducible.  Projection is a plain dot product, without centring, as a
standard PCA transform does.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class PrincipalAxes:
    features: list[str]
    axes: list[list[float]]        # k unit vectors, by decreasing eigenvalue
    eigenvalues: list[float]       # all d eigenvalues, decreasing


def covariance(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    d = len(features)
    aggs = []
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_samp(F.col(features[i]).cast("double"),
                                     F.col(features[j]).cast("double")).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    return cov


def sign_normalise(v: np.ndarray) -> np.ndarray:
    i = int(np.argmax(np.abs(v)))
    return -v if v[i] < 0 else v


def fit_pca(df: DataFrame, features: Sequence[str], k: int = 2) -> PrincipalAxes:
    cov = covariance(df, features)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    axes = [sign_normalise(vecs[:, i]).tolist() for i in range(k)]
    return PrincipalAxes(list(features), axes, vals.tolist())


def project(df: DataFrame, pca: PrincipalAxes, names: Sequence[str] = ("x", "y"),
            dtype: str = "float", features: Sequence[str] | None = None) -> DataFrame:
    """Add one column per axis: the dot product of the features with it."""
    feats = features or pca.features
    cols = {}
    for name, axis in zip(names, pca.axes):
        expr = None
        for f, w in zip(feats, axis):
            t = F.col(f) * F.lit(float(w))
            expr = t if expr is None else expr + t
        cols[name] = expr.cast(dtype)
    return df.withColumns(cols)
