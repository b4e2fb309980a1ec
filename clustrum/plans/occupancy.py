"""Room-occupancy jobs: scale, cluster, evaluate against the recorded label.

Every job reads the raw ``room_readings`` log from ``folder`` and:

1. keeps readings whose five climate features are finite, one per id;
2. z-scores each split (``train``, ``test1``, ``test2``) with that split's
   own means and sample deviations (or with the training statistics);
3. fits two centres on the training rows (k-means, bisecting k-means or a
   Gaussian mixture);
4. scores rows and reports counts, rates, previews or projections.

Each function takes ``(spark, folder)`` and returns a DataFrame; jobs that
also write artifacts put them below the session's shared work folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clustrum.functions.columns import SECONDS_PER_DAY, utc_day, zscore_lit
from clustrum.operators import report
from clustrum.operators.bisecting import fit_bisecting
from clustrum.operators.gmm import fit_labelled_mixture, fit_mixture, fit_mixture_from, posteriors, varying_features
from clustrum.operators.grouped_kmeans import fit_grouped_kmeans
from clustrum.operators.kmeans import (
    CentroidModel, cluster_sizes, cluster_sums, cost, fit_kmeans, fit_kmeans_mllib)
from clustrum.operators.pca import fit_pca, project
from clustrum.operators.prepare import (
    OCCUPANCY_FEATURES, assemble, feature_stats, global_stats, invalid_rows, standardize_by)
from clustrum.plans.common import (
    TEST_SPLITS, TRAIN, Z, occupancy_rows, occupancy_scaled, scale_occupancy)
from clustrum.session import new_work_dir
from clustrum.sources.tables import read_table

FEATURES = OCCUPANCY_FEATURES
#: Display names of the two occupancy clusters (cluster 1 has the warmer centre).
CLUSTER_NAMES = {0: "Not Occupied", 1: "Occupied"}


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "room_readings")


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == TRAIN)


def _tests(df: DataFrame) -> DataFrame:
    return df.where(F.col("split").isin(*TEST_SPLITS))


class Fitted:
    """Scaled readings (over cached clean rows) with a two-centre model fitted on train.

    Only the columns a job names in ``extra`` are read beside the features.
    A job that returns model figures uses it in a ``with`` block, which frees
    the cached rows; a job that returns scored rows leaves them cached, as
    its result is computed from them later.
    """

    def __init__(self, spark: SparkSession, folder: str, scaling: str = "split",
                 method: str = "kmeans", extra: Sequence[str] = (), k: int = 2):
        self.spark = spark
        self.rows = occupancy_rows(readings(spark, folder), extra).persist(StorageLevel.MEMORY_AND_DISK)
        self.scaled = scale_occupancy(self.rows, scaling)
        train = _train(self.scaled)
        if method == "kmeans":
            self.model = fit_kmeans(train, Z, k=k)
            self.tree = None
        elif method == "bisecting":
            self.tree = fit_bisecting(train, Z, k=2)
            self.model = self.tree.leaf_model()
        else:
            raise ValueError(method)

    def __enter__(self) -> Fitted:
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()

    def scored(self, distance: bool = False) -> DataFrame:
        if self.tree is not None:
            return self.tree.assign(self.scaled)
        return self.model.assign(self.scaled, distance_col="distance" if distance else None)

    def mixture(self):
        """A Gaussian per cluster, refined on the training rows without labels."""
        train = _train(self.scaled).select(*Z).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            features = varying_features(train, Z)
            return fit_mixture_from(train, features, self.model.cluster_expr(), self.model.k)
        finally:
            train.unpersist()

    def centers(self) -> DataFrame:
        return self.model.centers_frame(self.spark, FEATURES)


def _evaluation(scored_tests: DataFrame, aligned: bool = True) -> DataFrame:
    counts = report.mismatch_counts(scored_tests).select("split", "mismatches", "total")
    pooled = report.with_pooled(counts, sums=("mismatches", "total"))
    return report.with_rates(pooled, aligned)


def _model_row_frame(spark, rows, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# -- fitting -----------------------------------------------------------------

def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Two k-means centres of the z-scored training readings: (cluster, position, value)."""
    with Fitted(spark, folder) as fit:
        return fit.centers().select("cluster", "position", "value")


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid reading of every split with its nearest trained centre and distance."""
    fit = Fitted(spark, folder)
    return fit.scored(distance=True).select("id", "split", "cluster", "distance")


def cluster_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training readings per k-means cluster (empty clusters as 0), with k."""
    with Fitted(spark, folder) as fit:
        sizes = cluster_sizes(_train(fit.scaled), fit.model)
    schema = "cluster int, size bigint, k int"
    return spark.createDataFrame([(j, int(s), fit.model.k) for j, s in enumerate(sizes)], schema)


def kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squared distances of the training readings."""
    with Fitted(spark, folder) as fit:
        n, c = cost(_train(fit.scaled), fit.model)
    return spark.createDataFrame([(int(n), float(c), c / n if n else None)],
                                 "rows bigint, cost double, mean_cost double")


def kmeans_k_sweep(spark: SparkSession, folder: str, ks=range(2, 9), seed: int = 1) -> DataFrame:
    """MLlib k-means for each k on the z-scored training readings: cost and sizes per k."""
    scaled = occupancy_scaled(readings(spark, folder))
    train = _train(scaled).select(*Z).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for k in ks:
            model = fit_kmeans_mllib(train, Z, k, seed)
            s = model.summary
            rows.append((k, float(s.trainingCost), [int(x) for x in s.clusterSizes],
                         int(s.numIter)))
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "k int, cost double, sizes array<bigint>, iterations int")


def kmeans_any_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Every valid reading with the nearest of ``k`` trained centres and its distance.

    Writes the centres as (cluster, feature, value).
    """
    fit = Fitted(spark, folder, k=k)
    fit.centers().select("cluster", "feature", "value") \
        .write.parquet(f"{new_work_dir(spark, 'kmeans_any_k')}/centers")
    return fit.scored(distance=True).select("id", "split", "cluster", "distance")


def bisecting_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Two-leaf bisecting tree on z-scored training readings: leaf centres and sizes."""
    with Fitted(spark, folder, method="bisecting") as fit:
        sizes = fit.model.sizes_at_fit
    rows = [(j, p, float(v), int(sizes[j])) for j, c in enumerate(fit.model.centers)
            for p, v in enumerate(c)]
    return spark.createDataFrame(rows, "cluster int, position int, value double, size bigint")


def bisecting_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Test readings with the leaf they reach in the two-leaf tree."""
    fit = Fitted(spark, folder, method="bisecting")
    return _tests(fit.scored()).select("id", "split", "cluster")


def bisecting_tree(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """A four-leaf bisecting tree of z-scored training readings: every node's size and centre."""
    scaled = occupancy_scaled(readings(spark, folder))
    tree = fit_bisecting(_train(scaled), Z, k=k)
    return tree.nodes_frame(spark)


def gmm_fit(spark: SparkSession, folder: str) -> DataFrame:
    """EM mixture of two full-covariance Gaussians on z-scored training readings."""
    scaled = occupancy_scaled(readings(spark, folder))
    params, _ = fit_mixture(_train(scaled).select(*Z), Z, k=2, seed=2, max_iter=20)
    rows = []
    for j in range(len(params.weights)):
        for p in range(len(FEATURES)):
            rows.append((j, float(params.weights[j]), p, FEATURES[p], float(params.means[j][p]),
                         [float(v) for v in params.covariances[j][p]]))
    return spark.createDataFrame(
        rows, "component int, weight double, position int, feature string, mean double, "
              "covariance array<double>")


def _labelled_mixture(spark, folder):
    rows = occupancy_rows(readings(spark, folder), ["Occupancy"]).persist(StorageLevel.MEMORY_AND_DISK)
    scaled = scale_occupancy(rows)
    params = fit_labelled_mixture(_train(scaled), Z, "Occupancy")
    return scaled, params


def gmm_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior probabilities of test readings under a label-learned two-Gaussian mixture."""
    scaled, params = _labelled_mixture(spark, folder)
    return posteriors(_tests(scaled), params).select("id", "split", "p0", "p1", "cluster")


def gmm_uncertain_rows(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """Test readings whose larger posterior is below ``threshold``."""
    scaled, params = _labelled_mixture(spark, folder)
    return (posteriors(_tests(scaled), params)
            .where(F.greatest("p0", "p1") < threshold)
            .select("id", "split", "p0", "p1", "cluster"))


def gmm_em_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior probabilities of test readings under the mixture that is fitted without labels."""
    with Fitted(spark, folder) as fit:
        scored = posteriors(_tests(fit.scaled), fit.mixture())
        return scored.select("id", "split", "p0", "p1", "cluster").checkpoint()


def occupancy_gmm(spark: SparkSession, folder: str) -> DataFrame:
    """The occupancy evaluation with a mixture: training sizes and the test splits' mismatch rates."""
    with Fitted(spark, folder, extra=["Occupancy"]) as fit:
        params = fit.mixture()
        scored = posteriors(fit.scaled, params)
        sizes = cluster_sizes(_train(scored), CentroidModel(Z, params.means), "cluster")
        out = _evaluation(_tests(scored)).withColumns({
            "train_size0": F.lit(sizes[0]).cast("bigint"), "train_size1": F.lit(sizes[1]).cast("bigint"),
            "weight0": F.lit(float(params.weights[0])), "weight1": F.lit(float(params.weights[1]))})
        return out.checkpoint()


# -- evaluation --------------------------------------------------------------

def _write_occupancy_artifacts(spark, fit: Fitted, raw: DataFrame, name: str,
                               with_stats: bool = True) -> str:
    out = new_work_dir(spark, name)
    excluded = invalid_rows(raw, FEATURES).groupBy("reason").agg(
        F.countDistinct("id").alias("ids"), F.count(F.lit(1)).alias("rows"))
    excluded.write.mode("overwrite").parquet(f"{out}/excluded")
    fit.centers().write.mode("overwrite").parquet(f"{out}/centers")
    if with_stats:
        feature_stats(fit.scaled, FEATURES, "split").write.mode("overwrite") \
            .parquet(f"{out}/scaling")
    pca = fit_pca(_train(fit.scaled), Z, 2)
    points = project(_tests(fit.scored()), pca, ("x", "y"), features=Z) \
        .select("split", "id", "x", "y", "cluster")
    points.write.mode("overwrite").partitionBy("split").parquet(f"{out}/pca_points")
    return out


def occupancy_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Per-split scaling, two k-means centres on train, disagreement with occupancy per test split.

    Writes the exclusion counts, the centres, the per-split scaling
    statistics and the PCA points of both test splits.
    """
    fit = Fitted(spark, folder, extra=["Occupancy"])
    _write_occupancy_artifacts(spark, fit, readings(spark, folder), "occupancy_kmeans")
    return _evaluation(_tests(fit.scored()))


def occupancy_bisecting(spark: SparkSession, folder: str) -> DataFrame:
    """The occupancy evaluation with a two-leaf bisecting tree, with training leaf sizes."""
    fit = Fitted(spark, folder, method="bisecting", extra=["Occupancy"])
    _write_occupancy_artifacts(spark, fit, readings(spark, folder), "occupancy_bisecting",
                               with_stats=False)
    sizes = fit.model.sizes_at_fit
    return (_evaluation(_tests(fit.scored()), aligned=False)
            .withColumns({"train_size0": F.lit(sizes[0]).cast("bigint"),
                          "train_size1": F.lit(sizes[1]).cast("bigint")}))


def occupancy_kmeans_train_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """The k-means evaluation with every split scaled by the training statistics."""
    fit = Fitted(spark, folder, scaling="train", extra=["Occupancy"])
    return _evaluation(_tests(fit.scored()), aligned=False)


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per test split: scored readings, mismatches with occupancy and unlabeled readings."""
    fit = Fitted(spark, folder, extra=["Occupancy"])
    return report.mismatch_counts(_tests(fit.scored())).select(
        "split", "total", "mismatches", "unlabeled")


def mismatch_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled disagreement of both test splits: total mismatches over total rows."""
    fit = Fitted(spark, folder, extra=["Occupancy"])
    counts = report.mismatch_counts(_tests(fit.scored()))
    pooled = counts.agg(F.sum("mismatches").cast("bigint").alias("mismatches"),
                        F.sum("total").cast("bigint").alias("total"))
    return report.with_rates(pooled.select(
        F.coalesce("mismatches", F.lit(0).cast("bigint")).alias("mismatches"),
        F.coalesce("total", F.lit(0).cast("bigint")).alias("total")))


def filter_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Test readings whose cluster disagrees with a recorded occupancy."""
    fit = Fitted(spark, folder, extra=["date", "room", "Occupancy"])
    s = _tests(fit.scored())
    return (s.where(F.col("Occupancy").isNotNull() & (F.col("Occupancy") != F.col("cluster")))
            .select("id", "split", "date", "room", "Occupancy", "cluster"))


def name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Scored test readings with display names of their clusters."""
    fit = Fitted(spark, folder)
    s = report.name_clusters(_tests(fit.scored()), CLUSTER_NAMES)
    return s.select("id", "split", "cluster", "name")


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The five smallest-id scored readings of each test split."""
    fit = Fitted(spark, folder, extra=["Occupancy"])
    s = fit.scored().withColumn("z", F.array(*Z))
    return report.first_rows(s, [F.col("id")], n, "split", TEST_SPLITS) \
        .select("split", "id", "z", "Occupancy", "cluster")


def cluster_label_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per test split, cluster and occupancy value (null included)."""
    fit = Fitted(spark, folder, extra=["Occupancy"])
    return (_tests(fit.scored()).groupBy("split", "cluster", F.col("Occupancy").alias("occupancy"))
            .agg(F.count(F.lit(1)).alias("rows")))


def cluster_majority_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label each cluster with its training majority and measure test accuracy."""
    fit = Fitted(spark, folder, extra=["Occupancy"])
    scored = fit.scored()
    votes = (_train(scored).where(F.col("Occupancy").isNotNull())
             .groupBy("cluster", "Occupancy").count().collect())
    labels = {}
    for j in range(fit.model.k):
        counts = {r["Occupancy"]: r["count"] for r in votes if r["cluster"] == j}
        best = max(counts.values()) if counts else None
        tops = [lab for lab, c in counts.items() if c == best]
        labels[j] = tops[0] if len(tops) == 1 else j
    pairs = []
    for j, lab in labels.items():
        pairs += [F.lit(j), F.lit(int(lab))]
    predicted = F.element_at(F.create_map(*pairs), F.col("cluster"))
    lab = F.col("Occupancy")
    return (_tests(scored).where(lab.isNotNull())
            .groupBy("split").agg(F.count(F.lit(1)).alias("labeled"),
                                  F.count_if(predicted == lab).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("labeled"))
            .withColumns({"label0": F.lit(int(labels[0])), "label1": F.lit(int(labels[1]))}))


def compare_occupancy_clusterers(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled test mismatch rate of k-means and of bisecting k-means, same preparation."""
    out = None
    for method in ("kmeans", "bisecting"):
        fit = Fitted(spark, folder, method=method, extra=["Occupancy"])
        counts = report.mismatch_counts(_tests(fit.scored())).agg(
            F.sum("mismatches").cast("bigint").alias("mismatches"),
            F.sum("total").cast("bigint").alias("total")).first()
        row = spark.createDataFrame(
            [(method, int(counts["mismatches"] or 0), int(counts["total"] or 0))],
            "method string, mismatches bigint, total bigint")
        out = row if out is None else out.unionByName(row)
    return report.with_rates(out, aligned=False)


def algorithm_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often k-means and bisecting k-means agree on a test reading's cluster."""
    km = Fitted(spark, folder)
    bi = Fitted(spark, folder, method="bisecting")
    scored = km.scored().withColumnRenamed("cluster", "c_kmeans")
    scored = bi.tree.assign(scored, "c_bisecting")
    return (_tests(scored).groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("c_kmeans") == F.col("c_bisecting")).alias("agree"))
            .withColumn("agree_rate", F.col("agree") / F.col("rows")))


def label_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Squared-distance silhouette of the occupancy label on train-scaled training readings.

    The mean squared distance from a row to a group is
    ``|x|^2 - 2 x.mean_G + mean_G(|y|^2)``, so each row needs only the
    per-group count, mean vector and mean squared norm: no pairs are formed.
    """
    rows = occupancy_rows(readings(spark, folder), ["Occupancy"])
    train = _train(rows)
    stats = global_stats(train, FEATURES)
    from clustrum.operators.prepare import standardize_with
    z = standardize_with(train.where(F.col("Occupancy").isNotNull()), stats, FEATURES)
    norm = sum((F.col(c) * F.col(c) for c in Z[1:]), F.col(Z[0]) * F.col(Z[0]))
    g = z.groupBy("Occupancy").agg(F.count(F.lit(1)).alias("n"),
                                   F.avg(norm).alias("q"),
                                   *[F.avg(c).alias(f"m{i}") for i, c in enumerate(Z)]).collect()
    groups = {r["Occupancy"]: r for r in g}

    def msd(label_row):
        dot = sum((F.col(c) * F.lit(float(label_row[f"m{i}"])) for i, c in enumerate(Z[1:], 1)),
                  F.col(Z[0]) * F.lit(float(label_row["m0"])))
        return norm - 2 * dot + F.lit(float(label_row["q"]))

    if len(groups) < 2:
        return spark.createDataFrame([(sum(r["n"] for r in g), None)],
                                     "rows bigint, silhouette double")
    labels = sorted(groups)
    own = None
    other = None
    for lab in labels:
        rest = [m for m in labels if m != lab]
        a = msd(groups[lab])
        b = msd(groups[rest[0]])
        for m in rest[1:]:
            b = F.least(b, msd(groups[m]))
        own = F.when(F.col("Occupancy") == lab, a) if own is None else own.when(F.col("Occupancy") == lab, a)
        other = F.when(F.col("Occupancy") == lab, b) if other is None else other.when(F.col("Occupancy") == lab, b)
    s = (z.withColumns({"_a": own, "_b": other})
         .withColumn("_s", F.when(F.greatest("_a", "_b") == 0, F.lit(0.0))
                     .otherwise((F.col("_b") - F.col("_a")) / F.greatest("_a", "_b"))))
    return s.agg(F.count(F.lit(1)).alias("rows"), F.avg("_s").alias("silhouette"))


# -- features ----------------------------------------------------------------

def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with all five features present and not NaN, packed as one array."""
    df = assemble(readings(spark, folder), FEATURES, "features", handle_invalid="skip")
    return df.select("id", "features")


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample standard deviation of each feature over valid training readings."""
    stats = global_stats(_train(occupancy_rows(readings(spark, folder))), FEATURES)
    rows = [(p, f, stats["mean"][p], stats["std"][p]) for p, f in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "position int, feature string, mean double, std double")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid reading z-scored with the training statistics."""
    df = occupancy_scaled(readings(spark, folder), "train")
    return df.select("id", "split", F.array(*Z).alias("z"))


def standardize_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid reading z-scored with its own split's statistics."""
    df = occupancy_scaled(readings(spark, folder), "split")
    return df.select("id", "split", F.array(*Z).alias("z"))


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """First two train-scaled features of each valid reading as 32-bit floats."""
    df = occupancy_scaled(readings(spark, folder), "train")
    return df.select("id", F.col(Z[0]).cast("float").alias("x"),
                     F.col(Z[1]).cast("float").alias("y"))


def _unpivot(wide: DataFrame, keys, names, fields) -> DataFrame:
    """Turn per-feature columns ``<field>_<i>`` of a small aggregate into one row per feature."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), *[F.col(f"{fld}_{i}").alias(fld) for fld in fields])
        for i, n in enumerate(names)]))
    return wide.select(*keys, rows.alias("_r")).select(*keys, "_r.*")


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per split and feature: rows, nulls, non-finite values and moments of the finite ones.

    One grouped aggregation over the de-duplicated rows computes every
    feature's figures side by side; only the small result is reshaped.
    """
    from clustrum.functions.columns import is_finite
    rows = readings(spark, folder).select("id", "split", *FEATURES).distinct()
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(FEATURES):
        c = F.col(f)
        v = F.when(is_finite(c), c)
        aggs += [F.count_if(c.isNull()).alias(f"nulls_{i}"),
                 F.count_if(c.isNotNull() & ~is_finite(c)).alias(f"bad_{i}"),
                 F.min(v).alias(f"min_{i}"), F.max(v).alias(f"max_{i}"),
                 F.avg(v).alias(f"mean_{i}"), F.stddev_samp(v).alias(f"std_{i}")]
    wide = rows.groupBy("split").agg(*aggs)
    long = _unpivot(wide, ["split", "rows"], FEATURES, ["nulls", "bad", "min", "max", "mean", "std"])
    return long.select("split", "feature", "rows", "nulls", "bad", "min", "max", "mean", "std")


def approx_feature_quantiles(spark: SparkSession, folder: str,
                             probabilities=(0.01, 0.25, 0.5, 0.75, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Percentiles of each finite feature per split, rank error at most n / accuracy.

    One grouped aggregation keeps a mergeable quantile sketch per split and
    feature (partial aggregation, bounded size); non-finite values are
    masked to null, which the sketch ignores.
    """
    from clustrum.functions.columns import is_finite
    rows = readings(spark, folder).select("id", "split", *FEATURES).distinct()
    aggs = [F.percentile_approx(F.when(is_finite(f), F.col(f)), list(probabilities), accuracy)
            .alias(f"q_{i}") for i, f in enumerate(FEATURES)]
    wide = rows.groupBy("split").agg(*aggs)
    long = _unpivot(wide, ["split"], FEATURES, ["q"])
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return long.select("split", "feature", F.posexplode(ps).alias("i", "p"), "q") \
        .select("split", "feature", "p", F.element_at("q", F.col("i") + 1).alias("value"))


def pca_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Top two principal axes of the z-scored training readings, sign-normalised."""
    scaled = occupancy_scaled(readings(spark, folder))
    pca = fit_pca(_train(scaled), Z, 2)
    rows = [(i + 1, p, FEATURES[p], float(w)) for i, a in enumerate(pca.axes)
            for p, w in enumerate(a)]
    return spark.createDataFrame(rows, "component int, position int, feature string, loading double")


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Eigenvalues of the scaled training covariance with their share of the variance."""
    scaled = occupancy_scaled(readings(spark, folder))
    pca = fit_pca(_train(scaled), Z, 2)
    total = sum(pca.eigenvalues)
    rows, cum = [], 0.0
    for i, e in enumerate(pca.eigenvalues):
        cum += e
        rows.append((i + 1, float(e), e / total, cum / total))
    return spark.createDataFrame(rows, "component int, eigenvalue double, share double, cumulative double")


def _pca_points(spark, folder) -> DataFrame:
    fit = Fitted(spark, folder)
    pca = fit_pca(_train(fit.scaled), Z, 2)
    return project(_tests(fit.scored()), pca, ("x", "y"), features=Z)


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Test readings projected on the training axes (32-bit x, y) with their cluster."""
    return _pca_points(spark, folder).select("id", "split", "x", "y", "cluster")


def scatter_points(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The bounded plot table: the ``n`` smallest-id projected points per test split."""
    pts = _pca_points(spark, folder).select("split", "id", "x", "y", "cluster")
    return report.first_rows(pts, [F.col("id")], n, "split", TEST_SPLITS)


def sample_scatter_points(spark: SparkSession, folder: str, n: int = 1000,
                          seed: int = 7) -> DataFrame:
    """A uniform random sample without replacement of ``n`` projected points per test split.

    Each row gets a seeded hash of its id as a random key; the sample is the
    ``n`` smallest keys of each split, an ordered limit per split.
    """
    pts = _pca_points(spark, folder).select("split", "id", "x", "y", "cluster") \
        .withColumn("_key", F.xxhash64(F.col("id"), F.lit(seed)))
    return report.first_rows(pts, [F.col("_key"), F.col("id")], n, "split", TEST_SPLITS) \
        .drop("_key")


def sampled_kmeans(spark: SparkSession, folder: str, fraction: float = 0.01,
                   seed: int = 11) -> DataFrame:
    """Two centres fitted on a ~1% Bernoulli sample of scaled training rows.

    The training split is z-scored with its full statistics first.  The
    sample cuts the cost of the Lloyd passes; one last averaging pass over
    all training rows removes most of the sampling error.
    """
    scaled = occupancy_scaled(readings(spark, folder))
    sample = _train(scaled).sample(withReplacement=False, fraction=fraction, seed=seed) \
        .select("id", *Z).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = sample.count()
        model = fit_kmeans(sample, Z)
    finally:
        sample.unpersist()
    sums = cluster_sums(_train(scaled), Z, model.centers)
    centers = sorted([v / sums[j][0] for v in sums[j][1]] if j in sums else c
                     for j, c in enumerate(model.centers))
    rows = [(j, p, float(v), int(n)) for j, c in enumerate(centers) for p, v in enumerate(c)]
    return spark.createDataFrame(rows, "cluster int, position int, value double, sample_rows bigint")


def centers_in_raw_units(spark: SparkSession, folder: str) -> DataFrame:
    """The z-scored k-means centres translated back with the training means and deviations."""
    with Fitted(spark, folder) as fit:
        stats = global_stats(_train(fit.rows), FEATURES)
    rows = []
    for j, c in enumerate(fit.model.centers):
        for p, v in enumerate(c):
            m, s = stats["mean"][p], stats["std"][p]
            raw = m if not s else v * s + m
            rows.append((j, p, FEATURES[p], float(raw)))
    return spark.createDataFrame(rows, "cluster int, position int, feature string, raw double")


def nearest_readings_to_centers(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` training readings closest to each k-means centre."""
    fit = Fitted(spark, folder)
    s = _train(fit.scored(distance=True))
    parts = None
    for j in range(fit.model.k):
        top = (s.where(F.col("cluster") == j).orderBy("distance", "id").limit(n))
        parts = top if parts is None else parts.unionByName(top)
    w = Window.partitionBy("cluster").orderBy("distance", "id")
    return parts.withColumn("rank", F.row_number().over(w)) \
        .select("cluster", "rank", "id", "distance", *FEATURES)


def reading_distance_outliers(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` training readings farthest from their own centre."""
    fit = Fitted(spark, folder, extra=["room"])
    s = _train(fit.scored(distance=True))
    top = s.orderBy(F.col("distance").desc(), F.col("id")).limit(n)
    w = Window.orderBy(F.col("distance").desc(), F.col("id"))
    return top.withColumn("rank", F.row_number().over(w)) \
        .select("rank", "id", "room", "cluster", "distance")


def room_daily_occupied_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per room and UTC day, the share of readings in the occupied-looking cluster."""
    fit = Fitted(spark, folder, extra=["date", "room"])
    s = fit.scored().withColumn("day", utc_day("date"))
    return (s.groupBy("room", "day").agg(F.count(F.lit(1)).alias("readings"),
                                         F.count_if(F.col("cluster") == 1).alias("occupied"))
            .withColumn("share", F.col("occupied") / F.col("readings")))


def _join_runs(parts: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Put neighbouring runs of readings together: one run per ``keys``, in ``order``.

    A run has its first and last cluster, its length and its switches; where two
    runs meet, one more switch may lie between them.
    """
    before = F.lag("last").over(Window.partitionBy(*keys).orderBy(*order))
    met = parts.withColumn("_before", before)
    at = F.struct(*order)
    return met.groupBy(*keys).agg(
        F.min_by("first", at).alias("first"), F.max_by("last", at).alias("last"),
        F.sum("readings").alias("readings"),
        F.sum(F.col("to_occupied") + F.when((F.col("_before") == 0) & (F.col("first") == 1), 1)
              .otherwise(0)).alias("to_occupied"),
        F.sum(F.col("to_empty") + F.when((F.col("_before") == 1) & (F.col("first") == 0), 1)
              .otherwise(0)).alias("to_empty"))


def room_cluster_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per room: how often consecutive readings switch between the two clusters.

    Readings are put in order within a minute first, then minutes within a
    day, then days, so a busy room is spread over many tasks.
    """
    scored = Fitted(spark, folder, extra=["date", "room"]).scored()
    zero = F.lit(0).cast("bigint")
    runs = scored.select(
        "room", F.date_trunc("day", "date").alias("day"), F.date_trunc("minute", "date").alias("minute"),
        "date", "id", F.col("cluster").alias("first"), F.col("cluster").alias("last"),
        F.lit(1).cast("bigint").alias("readings"), zero.alias("to_occupied"), zero.alias("to_empty"))
    runs = _join_runs(runs, ["room", "day", "minute"], ["date", "id"])
    runs = _join_runs(runs, ["room", "day"], ["minute"])
    runs = _join_runs(runs, ["room"], ["day"])
    pairs = F.col("readings") - 1
    return runs.select("room", "readings", "to_occupied", "to_empty",
                       F.when(pairs > 0, (F.col("to_occupied") + F.col("to_empty")) / pairs)
                       .alias("switch_rate"))


def load_room_readings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw log: declared schema, quarantine unusable rows, one row per id.

    Writes the clean table partitioned by split, the quarantined rows with
    their reason, and the counts read / copies dropped / quarantined.
    Returns the clean table as written.
    """
    out = out_dir or new_work_dir(spark, "load_room_readings")
    raw = readings(spark, folder)
    clean = occupancy_rows(raw, ["date", "room", "Occupancy"]).select(*[f.name for f in raw.schema.fields])
    clean.write.mode("overwrite").partitionBy("split").parquet(f"{out}/clean")
    bad = invalid_rows(raw, FEATURES)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"),
                   F.countDistinct("id").alias("ids_read")).first()
    quarantined = bad.agg(F.countDistinct("id").alias("n")).first()["n"]
    spark.createDataFrame(
        [(int(read["rows_read"]), int(read["ids_read"]),
          int(read["rows_read"] - read["ids_read"]), int(quarantined))],
        "rows_read bigint, ids_read bigint, copies_dropped bigint, ids_quarantined bigint",
    ).write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/clean").select(*[f.name for f in raw.schema.fields])


def per_room_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """A separate two-centre clustering of every room's training readings.

    Each room's readings are z-scored with that room's own statistics and
    all rooms are fitted together (see :mod:`clustrum.operators.grouped_kmeans`);
    the shared hall, with a large share of all rows, is just one group.
    Rooms with fewer than two distinct readings are skipped.
    """
    from clustrum.operators.grouped_kmeans import assign_grouped, fit_grouped_kmeans
    from clustrum.operators.prepare import standardize_by
    train = _train(occupancy_rows(readings(spark, folder), ["room"]))
    z = standardize_by(train, FEATURES, "room", salt_key="id").select("room", "id", *Z) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    centers = fit_grouped_kmeans(z, "room", Z, "id")
    scored = assign_grouped(z, centers, "room", Z, "id")
    return scored.groupBy("room").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("cluster") == 0).alias("size0"),
        F.count_if(F.col("cluster") == 1).alias("size1"),
        F.sum("sq").alias("cost"))


# -- ageing of models ---------------------------------------------------------

def age_models(rows: DataFrame, period: str, label: str, features: Sequence[str] = FEATURES,
               key: str = "id") -> DataFrame:
    """Fit two centres on the rows of every period and try them on the rows of all later ones.

    Each period is z-scored with its own means and deviations, later rows with
    those of the period that the centres come from.  A row's clusters under all
    earlier models are found together, and rows with the same clusters and
    label are counted before they are dealt to the models, so the work does not
    grow with the number of pairs.  Returns ``fit_<period>, scored_<period>,
    mismatches, total, mismatch_rate``; rows without a label count as right.
    """
    z = [f"z_{f}" for f in features]
    rows = rows.select(period, label, key, *features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = feature_stats(rows, features, period)
        scaled = standardize_by(rows, features, period, stats=stats)
        centers = fit_grouped_kmeans(scaled, period, z, key)

        def values(template: str, names):
            return F.array(*[F.col(template.format(n)) for n in names])

        at = range(len(features))
        models = stats.join(centers, period, "left").select(F.struct(
            F.col(period).alias("period"), values("mean_{}", features).alias("mean"), values("std_{}", features).alias("std"),
            values("a{}", at).alias("a"), values("b{}", at).alias("b")).alias("m"))
        found = [r["m"] for r in models.collect()]  # one row per period
        if not found:
            return rows.sparkSession.createDataFrame(
                [], f"fit_{period} int, scored_{period} int, mismatches bigint, total bigint, mismatch_rate double")

        def second(m):
            """1 where a row is nearer to the model's second centre; a period of equal rows has one centre."""
            near = {c: None for c in "ab"}
            for c in near:
                for i, f in enumerate(features):
                    d = (zscore_lit(f, m["mean"][i], m["std"][i]) - F.lit(m[c][i])) ** 2
                    near[c] = d if near[c] is None else near[c] + d
            return F.when(near["b"] < near["a"], 1).otherwise(0)

        earlier = F.array(*[F.struct(F.lit(m["period"]).alias("fit"), (
            second(m) if m["a"][0] is not None else F.lit(0)).alias("cluster")) for m in found])
        counted = (rows.select(period, label, earlier.alias("models")).groupBy(period, label, "models")
                   .agg(F.count(F.lit(1)).alias("n")).withColumn("m", F.explode("models")).where(F.col("m.fit") < F.col(period)))
        wrong = F.when(F.col(label) != F.col("m.cluster"), F.col("n")).otherwise(0)
        return (counted.groupBy(F.col("m.fit").alias(f"fit_{period}"), F.col(period).alias(f"scored_{period}"))
                .agg(F.sum(wrong).alias("mismatches"), F.sum("n").alias("total"))
                .withColumn("mismatch_rate", F.col("mismatches") / F.col("total")).checkpoint())
    finally:
        rows.unpersist()


def occupancy_model_aging(spark: SparkSession, folder: str, start: str = "2026-03-02T00:00:00Z") -> DataFrame:
    """How often a model that was fitted on one week disagrees with the occupancy of each later week."""
    week = F.floor((F.unix_micros("date") - F.unix_micros(F.lit(start).cast("timestamp"))) / (7 * SECONDS_PER_DAY * 10 ** 6))
    rows = occupancy_rows(readings(spark, folder), ["date", "Occupancy"])
    return age_models(rows.withColumn("week", F.greatest(week, F.lit(0)).cast("int")), "week", "Occupancy")


# -- typical states -------------------------------------------------------------

def room_climate_states(spark: SparkSession, folder: str, k: int = 200) -> DataFrame:
    """``k`` typical climates of the training readings, with how many readings each has and how many were occupied."""
    from clustrum.operators.many_kmeans import center_sums, fit_many

    scaled = occupancy_scaled(readings(spark, folder), extra=["Occupancy"])
    train = _train(scaled).select("id", *Z, F.col("Occupancy").isNotNull().cast("int").alias("labeled"),
                                  (F.coalesce("Occupancy", F.lit(0)) == 1).cast("int").alias("occupied"))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    centers = fit_many(train, Z, "id", k)
    sums = center_sums(train, Z, centers, ["labeled", "occupied"]) if len(centers) else {}
    train.unpersist()
    rows = [(n, centers[j].tolist(), int(s[0]), int(s[-2]), int(s[-1]), float(s[1]))
            for n, (j, s) in enumerate(sorted(sums.items()))]
    return spark.createDataFrame(
        rows, "state int, center array<double>, readings bigint, labeled bigint, occupied bigint, cost double")
