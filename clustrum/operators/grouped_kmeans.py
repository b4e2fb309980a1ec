"""Two-centre k-means fitted separately for every group (e.g. every room).

All groups iterate together.  The centres of every group are a small
table (one row per group) joined to the cached rows; the join is a
broadcast while that table is small and a salted shuffle join otherwise,
so a hot group with a large share of the rows is spread over many tasks.
Each pass then sums rows per (group, cluster) with map-side partial
aggregation, over the groups whose centres still move.  The centres table
of each pass is checkpointed to the shared checkpoint folder, so the lineage
does not grow with the number of passes.  Groups with fewer than two distinct
vectors are not fitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustrum.operators.kmeans import MAX_ITER, TOLERANCE
from clustrum.session import BROADCAST_MAX_ROWS, join_small, work_root


def _dist(features, prefix):
    return sum(((F.col(f) - F.col(f"{prefix}{i}")) ** 2 for i, f in enumerate(features[1:], 1)),
               (F.col(features[0]) - F.col(f"{prefix}0")) ** 2)


def _ordered(df: DataFrame, d: int) -> DataFrame:
    """Swap the two centres of a group where b sorts before a (lexicographic order)."""
    a = F.array(*[F.col(f"a{i}") for i in range(d)])
    b = F.array(*[F.col(f"b{i}") for i in range(d)])
    swap = b < a
    cols = {}
    for i in range(d):
        cols[f"a{i}"] = F.when(swap, F.col(f"b{i}")).otherwise(F.col(f"a{i}"))
        cols[f"b{i}"] = F.when(swap, F.col(f"a{i}")).otherwise(F.col(f"b{i}"))
    return df.withColumns(cols)


def fit_grouped_kmeans(df: DataFrame, group: str, features: Sequence[str], key: str,
                       max_iter: int = MAX_ITER, tol: float = TOLERANCE,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Per group: the two centres ``a0..``, ``b0..`` (lexicographic, a first).

    Returns one row per fitted group.
    """
    features = list(features)
    d = len(features)
    work_root(df.sparkSession)
    data = df.select(group, key, *features).persist(StorageLevel.MEMORY_AND_DISK)
    first = F.col(features[0])
    vec = F.array(*[F.col(f) for f in features])
    starts = data.groupBy(group).agg(
        F.min(F.struct(first.alias("f"), F.col(key).alias("k"), vec.alias("v"))).alias("lo"),
        F.max(F.struct(first.alias("f"), (-F.col(key)).alias("k"), vec.alias("v"))).alias("hi"),
        (F.min(vec) < F.max(vec)).alias("differ"))
    centers = starts.where("differ").select(
        group, *[F.col("lo.v")[i].alias(f"a{i}") for i in range(d)],
        *[F.col("hi.v")[i].alias(f"b{i}") for i in range(d)])
    centers = _ordered(centers, d).withColumn("_moved", F.lit(float("inf"))).checkpoint()
    try:
        for _ in range(max_iter):
            joined = join_small(data, centers.where(F.col("_moved") > tol), group, max_rows=max_rows, salt_key=key)
            cl = F.when(_dist(features, "b") < _dist(features, "a"), 1).otherwise(0)
            sums = (joined.select(group, cl.alias("_c"), *features)
                    .groupBy(group).agg(
                        *[F.sum(F.when(F.col("_c") == j, F.col(f))).alias(f"s{j}_{i}")
                          for j in range(2) for i, f in enumerate(features)],
                        *[F.count_if(F.col("_c") == j).alias(f"m{j}") for j in range(2)]))
            upd = centers.join(sums, group, "left")
            new_cols = {}
            for j, p in ((0, "a"), (1, "b")):
                for i in range(d):
                    new_cols[f"{p}{i}"] = F.when(F.col(f"m{j}") > 0, F.col(f"s{j}_{i}") / F.col(f"m{j}")) \
                        .otherwise(F.col(f"{p}{i}"))
            moved_expr = F.greatest(*[F.abs(new_cols[f"{p}{i}"] - F.col(f"{p}{i}")) /
                                      F.greatest(F.lit(1.0), F.abs(F.col(f"{p}{i}")))
                                      for p in "ab" for i in range(d)])
            upd = upd.withColumn("_moved", F.when(F.col("m0").isNotNull(), moved_expr).otherwise(0.0)) \
                .withColumns(new_cols)
            centers = _ordered(upd.select(group, "_moved", *[f"{p}{i}" for p in "ab" for i in range(d)]), d) \
                .checkpoint()
            if centers.where(F.col("_moved") > tol).isEmpty():
                return centers.drop("_moved")
        raise RuntimeError(f"grouped k-means did not converge in {max_iter} iterations")
    finally:
        data.unpersist()


def assign_grouped(df: DataFrame, centers: DataFrame, group: str, features: Sequence[str],
                   key: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of fitted groups with ``cluster`` (0/1, ties 0) and ``sq`` (squared distance)."""
    features = list(features)
    j = join_small(df, centers, group, max_rows=max_rows, salt_key=key)
    da, db = _dist(features, "a"), _dist(features, "b")
    d = len(features)
    return (j.withColumn("cluster", F.when(db < da, 1).otherwise(0))
            .withColumn("sq", F.least(da, db))
            .drop(*[f"{p}{i}" for p in "ab" for i in range(d)]))
