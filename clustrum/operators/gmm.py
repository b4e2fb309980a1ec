"""Three ways to get a full-covariance Gaussian mixture, one way to score it.

* ``fit_labelled_mixture``: one component per known label, with its share
  of rows as weight and the mean and covariance (divisor n) of its rows;
  one grouped aggregation.
* ``fit_mixture_from``: expectation-maximisation from given clusters to its
  fixed point; each pass is one aggregation of weighted sums and products.
* ``fit_mixture``: expectation-maximisation from a random start with ``pyspark.ml``'s
  ``GaussianMixture``; components are renumbered by the lexicographic order
  of their means.

``posteriors`` scores rows with native expressions over the (small)
parameters: ``p_j = (eps + w_j f_j) / sum_k (eps + w_k f_k)`` with
``eps = 2**-52``, so a row far from every component gets a uniform
posterior.  Singular covariances use the pseudo-inverse and
pseudo-determinant.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPSILON = 2.0 ** -52


@dataclass
class MixtureParams:
    features: list[str]
    weights: list[float]
    means: list[list[float]]
    covariances: list[list[list[float]]]


def _precision(cov: np.ndarray):
    vals, vecs = np.linalg.eigh(cov)
    tol = EPSILON * max(float(np.max(vals)), 0.0) * cov.shape[0]
    keep = vals > tol
    if not keep.any():
        raise ValueError("degenerate covariance")
    inv = (vecs[:, keep] / vals[keep]) @ vecs[:, keep].T
    logdet = float(np.sum(np.log(vals[keep])))
    return inv, logdet


def fit_labelled_mixture(df: DataFrame, features: Sequence[str], label: str,
                         k: int = 2) -> MixtureParams:
    """One Gaussian per label value (0..k-1), from one grouped aggregation.

    A label without rows keeps its number and gets the weight 0.
    """
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(f)).alias(f"m{i}") for i, f in enumerate(features)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.covar_pop(F.col(features[i]), F.col(features[j])).alias(f"c{i}_{j}"))
    rows = {r[label]: r for r in df.where(F.col(label).isin(*range(k))).groupBy(label).agg(*aggs).collect()}
    total = sum(r["n"] for r in rows.values())
    weights, means, covs = [], [], []
    for value in range(k):
        if value not in rows:
            weights.append(0.0)
            means.append([0.0] * d)
            covs.append(np.eye(d).tolist())
            continue
        r = rows[value]
        weights.append(r["n"] / total)
        means.append([r[f"m{i}"] for i in range(d)])
        cov = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
        covs.append(cov.tolist())
    return MixtureParams(list(features), weights, means, covs)


def fit_mixture(df: DataFrame, features: Sequence[str], k: int = 2, seed: int = 2,
                max_iter: int = 20, tol: float = 0.01) -> tuple[MixtureParams, object]:
    """EM with ``pyspark.ml``; returns canonically ordered parameters and the MLlib model."""
    from pyspark.ml.clustering import GaussianMixture
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(features), outputCol="_features").transform(df)
    model = GaussianMixture(k=k, seed=seed, maxIter=max_iter, tol=tol,
                            featuresCol="_features").fit(vec)
    gaussians = model.gaussians
    comps = []
    for w, g in zip(model.weights, gaussians):
        comps.append((list(map(float, g.mean.toArray())), float(w),
                      g.cov.toArray().tolist()))
    comps.sort(key=lambda c: c[0])
    params = MixtureParams(list(features), [c[1] for c in comps], [c[0] for c in comps],
                           [c[2] for c in comps])
    return params, model


def varying_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """The features that are not the same in all rows."""
    row = df.agg(*[(F.min(f) < F.max(f)).alias(f) for f in features]).first()
    return [f for f in features if row[f]]


def _moments(df: DataFrame, features: Sequence[str], shares: Sequence, center: Sequence[float]) -> MixtureParams:
    """Weights, means and covariances (divisor n) of rows that belong to each component by a share."""
    d = len(features)
    # Distances from a point among the rows keep the products small, so little is lost in their differences.
    x = [F.col(f) - F.lit(float(c)) for f, c in zip(features, center)]
    rows = df.select(*[s.alias(f"s{j}") for j, s in enumerate(shares)], *[v.alias(f"x{i}") for i, v in enumerate(x)])
    pairs = [(a, b) for a in range(d) for b in range(a, d)]
    sums = []
    for j in range(len(shares)):
        s = F.col(f"s{j}")
        sums += [F.sum(s), *[F.sum(s * F.col(f"x{i}")) for i in range(d)],
                 *[F.sum(s * F.col(f"x{a}") * F.col(f"x{b}")) for a, b in pairs]]
    found = np.array(rows.agg(*[c.alias(str(i)) for i, c in enumerate(sums)]).first(), float).reshape(len(shares), -1)
    total, weights, means, covariances = found[:, 0].sum(), [], [], []
    for n, *rest in found:
        mean = np.array(rest[:d]) / n
        cov = np.zeros((d, d))
        for (a, b), v in zip(pairs, rest[d:]):
            cov[a, b] = cov[b, a] = v / n - mean[a] * mean[b]
        weights.append(n / total)
        means.append((mean + center).tolist())
        covariances.append(cov.tolist())
    return MixtureParams(list(features), weights, means, covariances)


def fit_mixture_from(df: DataFrame, features: Sequence[str], cluster, k: int = 2, tol: float = 1e-10,
                     max_iter: int = 1000) -> MixtureParams:
    """The fixed point of expectation-maximisation that starts from the clusters 0 to k - 1 of ``cluster``.

    Components are numbered in lexicographic order of their means.  ``df``
    should be cached, as every pass reads it; features must vary, and every
    cluster needs rows.
    """
    params = _moments(df, features, [F.when(cluster == j, 1.0).otherwise(0.0) for j in range(k)], [0.0] * len(features))
    for _ in range(max_iter):
        # Densities are compared by their logarithms, so a far row still belongs to its nearest component.
        logs = [F.lit(math.log(params.weights[j])) + log_density(params, j) for j in range(k)]
        rows = df.withColumns({f"_l{j}": v for j, v in enumerate(logs)})
        most = F.greatest(*[F.col(f"_l{j}") for j in range(k)]) if k > 1 else F.col("_l0")
        rows = rows.withColumns({f"_e{j}": F.exp(F.col(f"_l{j}") - most) for j in range(k)})
        total = sum((F.col(f"_e{j}") for j in range(1, k)), F.col("_e0"))
        center = np.array(params.weights) @ np.array(params.means)
        new = _moments(rows, features, [F.col(f"_e{j}") / total for j in range(k)], center.tolist())
        moved = max(np.abs(np.array(a) - np.array(b)).max() for a, b in (
            (new.weights, params.weights), (new.means, params.means), (new.covariances, params.covariances)))
        params = new
        if moved <= tol:
            order = sorted(range(k), key=lambda j: params.means[j])
            return MixtureParams(params.features, *([v[j] for j in order] for v in (
                params.weights, params.means, params.covariances)))
    raise RuntimeError(f"the mixture did not settle in {max_iter} passes")


def log_density(params: MixtureParams, j: int, features: Sequence[str] | None = None):
    feats = features or params.features
    d = len(feats)
    inv, logdet = _precision(np.array(params.covariances[j]))
    mu = params.means[j]
    diffs = [F.col(f) - F.lit(float(m)) for f, m in zip(feats, mu)]
    q = None
    for a in range(d):
        for b in range(a, d):
            coef = float(inv[a, b]) * (1.0 if a == b else 2.0)
            t = diffs[a] * diffs[b] * F.lit(coef)
            q = t if q is None else q + t
    const = -0.5 * (d * math.log(2 * math.pi) + logdet)
    return F.lit(const) - F.lit(0.5) * q


def posteriors(df: DataFrame, params: MixtureParams, prefix: str = "p",
               cluster: str = "cluster", features: Sequence[str] | None = None) -> DataFrame:
    """Add ``p0..p{k-1}`` and the most likely component (ties to the lowest id)."""
    k = len(params.weights)
    num = [F.lit(EPSILON) + F.lit(float(params.weights[j])) * F.exp(log_density(params, j, features))
           for j in range(k)]
    tmp = {f"_u{j}": num[j] for j in range(k)}
    out = df.withColumns(tmp)
    total = None
    for j in range(k):
        total = F.col(f"_u{j}") if total is None else total + F.col(f"_u{j}")
    out = out.withColumns({f"{prefix}{j}": F.col(f"_u{j}") / total for j in range(k)})
    best = F.greatest(*[F.col(f"{prefix}{j}") for j in range(k)])
    choice = F.lit(k - 1)
    for j in range(k - 2, -1, -1):
        choice = F.when(F.col(f"{prefix}{j}") == best, F.lit(j)).otherwise(choice)
    return out.withColumn(cluster, choice.cast("int")).drop(*tmp.keys())
