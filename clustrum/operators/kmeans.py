"""K-means as Spark aggregations.

``fit_kmeans`` runs Lloyd's algorithm from a deterministic start: the rows
with the least and the greatest first feature (ties to the lowest key).
Each iteration is one pass over the cached features: rows are assigned to
the nearest centre with a generated arithmetic expression, then
``groupBy(cluster)`` sums them with map-side partial aggregation, so only
k x (d + 1) numbers per task cross the shuffle.  The loop stops at the
fixed point where the centres no longer move.  Centres are numbered in
lexicographic order, which makes cluster ids reproducible across runs and
algorithms; equidistant rows go to the lower id.

``fit_kmeans_mllib`` wraps ``pyspark.ml.clustering.KMeans`` (k-means||
start) for k > 2, where no deterministic two-point start applies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustrum.functions.columns import nearest_center
from clustrum.operators.ranking import global_rank

MAX_ITER = 1000
TOLERANCE = 1e-12


@dataclass
class CentroidModel:
    """Centres in the coordinates of ``features``, numbered 0..k-1."""

    features: list[str]
    centers: list[list[float]]
    iterations: int = 0
    sizes_at_fit: list[int] = field(default_factory=list)

    @property
    def k(self) -> int:
        return len(self.centers)

    def cluster_expr(self, features: Sequence[str] | None = None):
        cluster, _ = nearest_center(features or self.features, self.centers)
        return cluster

    def assign(self, df: DataFrame, cluster_col: str = "cluster",
               distance_col: str | None = None,
               features: Sequence[str] | None = None) -> DataFrame:
        """Add the nearest centre's id (and optionally the Euclidean distance)."""
        cluster, sq = nearest_center(features or self.features, self.centers)
        cols = {cluster_col: cluster}
        if distance_col:
            cols[distance_col] = F.sqrt(sq)
        return df.withColumns(cols)

    def centers_frame(self, spark: SparkSession, names: Sequence[str] | None = None) -> DataFrame:
        """Rows ``(cluster, position, feature, value)``."""
        names = list(names or self.features)
        rows = [(j, p, names[p], float(v)) for j, c in enumerate(self.centers)
                for p, v in enumerate(c)]
        schema = T.StructType([
            T.StructField("cluster", T.IntegerType(), False),
            T.StructField("position", T.IntegerType(), False),
            T.StructField("feature", T.StringType(), False),
            T.StructField("value", T.DoubleType(), False)])
        return spark.createDataFrame(rows, schema)


def extreme_rows(df: DataFrame, features: Sequence[str], key: str) -> list[list[float]]:
    """Feature vectors of the rows with the least and the greatest first feature.

    Ties go to the lowest key.  Each is an ordered limit of one row
    (``TakeOrderedAndProject``): a local top-1 per partition, then a merge.
    """
    first = F.col(features[0])
    vec = F.array(*[F.col(f).cast("double") for f in features]).alias("v")
    lo = df.orderBy(first.asc(), F.col(key).asc()).select(vec).limit(1).collect()
    hi = df.orderBy(first.desc(), F.col(key).asc()).select(vec).limit(1).collect()
    if not lo:
        raise ValueError("cannot fit centres: no rows")
    return [list(lo[0]["v"]), list(hi[0]["v"])]


def spaced_rows(df: DataFrame, features: Sequence[str], key: str, k: int) -> list[list[float]]:
    """Feature vectors of ``k`` rows at equal steps of the order by first feature, then key."""
    ranked = global_rank(df, [features[0], key], "_rank")
    n = df.count()
    if not n:
        raise ValueError("cannot fit centres: no rows")
    at = [j * (n - 1) // (k - 1) for j in range(k)]
    vec = F.array(*[F.col(f).cast("double") for f in features]).alias("v")
    found = {r["_rank"]: list(r["v"])
             for r in ranked.where(F.col("_rank").isin(at)).select("_rank", vec).collect()}
    return [found[i] for i in at]


def cluster_sums(df: DataFrame, features: Sequence[str], centers, extra_group=None):
    """One pass: per nearest centre, the row count and the feature sums."""
    cluster, _ = nearest_center(features, centers)
    aggs = [F.count(F.lit(1)).alias("m")] + [F.sum(F.col(f).cast("double")).alias(f"s{i}")
                                             for i, f in enumerate(features)]
    rows = df.select(cluster.alias("cluster"), *features).groupBy("cluster").agg(*aggs).collect()
    out = {}
    for r in rows:
        out[r["cluster"]] = (r["m"], [r[f"s{i}"] for i in range(len(features))])
    return out


def _moved(old, new, tol):
    for a, b in zip(old, new):
        for x, y in zip(a, b):
            if abs(x - y) > tol * max(1.0, abs(x)):
                return True
    return False


def lloyd(df: DataFrame, features: Sequence[str], init: Sequence[Sequence[float]],
          max_iter: int = MAX_ITER, tol: float = TOLERANCE) -> CentroidModel:
    """Lloyd iterations from ``init`` until the centres stop moving.

    Centres are kept in lexicographic order at every step, so ties always
    go to the lexicographically smaller centre.  A centre that receives no
    rows stays where it is.  ``df`` should be cached by the caller.
    """
    centers = sorted([list(map(float, c)) for c in init])
    sizes = [0] * len(centers)
    it = 0
    for it in range(1, max_iter + 1):
        sums = cluster_sums(df, features, centers)
        new = []
        sizes = []
        for j, c in enumerate(centers):
            m, s = sums.get(j, (0, None))
            sizes.append(m)
            new.append([v / m for v in s] if m else list(c))
        moved = _moved(centers, new, tol)
        order = sorted(range(len(new)), key=lambda j: new[j])
        centers = [new[j] for j in order]
        sizes = [sizes[j] for j in order]
        if not moved:
            break
    else:
        raise RuntimeError(f"k-means did not converge in {max_iter} iterations")
    return CentroidModel(list(features), centers, it, sizes)


def fit_kmeans(df: DataFrame, features: Sequence[str], key: str = "id",
               max_iter: int = MAX_ITER, tol: float = TOLERANCE, k: int = 2) -> CentroidModel:
    """``k`` centres by Lloyd's algorithm.

    Two centres start from the extreme rows of the first feature, more of
    them from rows at equal steps of its order.
    """
    if k < 2:
        raise ValueError("k must be 2 or more")
    data = df.select(key, *features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        init = extreme_rows(data, features, key) if k == 2 else spaced_rows(data, features, key, k)
        return lloyd(data, features, init, max_iter, tol)
    finally:
        data.unpersist()


def cluster_sizes(df: DataFrame, model: CentroidModel, cluster_col: str | None = None) -> list[int]:
    """Rows per cluster, empty clusters included, from one single-row aggregate."""
    cluster = F.col(cluster_col) if cluster_col else model.cluster_expr()
    row = df.agg(*[F.count_if(cluster == j).alias(f"c{j}") for j in range(model.k)]).first()
    return [row[f"c{j}"] for j in range(model.k)]


def cost(df: DataFrame, model: CentroidModel) -> tuple[int, float]:
    """Row count and within-cluster sum of squared distances."""
    _, sq = nearest_center(model.features, model.centers)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(sq).alias("cost")).first()
    return row["n"], (row["cost"] or 0.0)


def fit_kmeans_mllib(df: DataFrame, features: Sequence[str], k: int, seed: int = 1,
                     max_iter: int = 200):
    """MLlib k-means (k-means|| start); returns the fitted model and its training cost."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(features), outputCol="_features").transform(df)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features").fit(vec)
    return model
