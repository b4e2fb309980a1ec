"""Logistic regression with an exact optimum: Newton steps from sums that Spark computes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LogisticModel:
    """Weights and intercept; without both labels in training, ``constant`` is every row's chance."""

    features: list[str]
    weights: list[float]
    intercept: float | None
    constant: float | None = None

    def chance(self) -> Column:
        """The chance of label 1; null if the model has seen no label."""
        if self.intercept is None:
            return F.lit(self.constant).cast("double")
        return 1 / (1 + F.exp(-self.margin()))

    def margin(self) -> Column:
        total = F.lit(float(self.intercept))
        for f, w in zip(self.features, self.weights):
            total = total + F.col(f) * float(w)
        return total


def _pass(rows: DataFrame, features: Sequence[str], label: str, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Summed loss, gradient and second derivatives at ``at`` (weights, then the intercept)."""
    d = len(features)
    model = LogisticModel(list(features), at[:-1].tolist(), float(at[-1]))
    x = [*map(F.col, features), F.lit(1.0)]
    pairs = [(i, j) for i in range(d + 1) for j in range(i, d + 1)]
    scored = rows.select(*features, F.col(label).cast("double").alias("_y"), model.margin().alias("_m")) \
        .withColumn("_p", 1 / (1 + F.exp(-F.col("_m"))))
    away = F.when(F.col("_y") == 1, -F.col("_m")).otherwise(F.col("_m"))
    row = scored.agg(
        F.sum(F.greatest(away, F.lit(0.0)) + F.log1p(F.exp(-F.abs("_m")))),
        *[F.sum((F.col("_p") - F.col("_y")) * v) for v in x],
        *[F.sum(F.col("_p") * (1 - F.col("_p")) * x[i] * x[j]) for i, j in pairs]).first()
    second = np.zeros((d + 1, d + 1))
    for (i, j), v in zip(pairs, row[d + 2:]):
        second[i, j] = second[j, i] = v
    return row[0], np.array(row[1:d + 2]), second


def fit_logistic(rows: DataFrame, features: Sequence[str], label: str, penalty: float, tol: float = 1e-10,
                 max_iter: int = 200) -> LogisticModel:
    """The only minimum of the mean log loss plus ``penalty`` times the squared weights.

    Rows whose label is neither 0 nor 1 are passed over; the intercept is not
    penalised.  ``rows`` should be cached.  A step that does not lower the loss
    is halved.
    """
    known = rows.where(F.col(label).isin(0, 1))
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    if len(counts) < 2:
        return LogisticModel(list(features), [], None, float(next(iter(counts))) if counts else None)
    n = sum(counts.values())
    ridge = np.r_[np.full(len(features), 2 * penalty), 0]

    def at_point(w: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient, second = _pass(known, features, label, w)
        step = np.linalg.solve(second / n + np.diag(ridge), gradient / n + ridge * w)
        return loss / n + (ridge * w * w).sum() / 2, step

    w = np.zeros(len(features) + 1)
    loss, step = at_point(w)
    for _ in range(max_iter):
        if np.abs(step).max() <= tol:
            return LogisticModel(list(features), (w - step)[:-1].tolist(), float((w - step)[-1]))
        new_loss, new_step = at_point(w - step)
        if new_loss <= loss + 1e-12:
            w, loss, step = w - step, new_loss, new_step
        else:
            step = step / 2
    raise RuntimeError(f"no minimum found in {max_iter} steps")
