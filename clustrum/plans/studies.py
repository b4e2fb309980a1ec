"""Studies about occupancy detection: which sensors it needs, and how good it could be at best."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustrum.operators.logistic import fit_logistic
from clustrum.operators.prepare import OCCUPANCY_FEATURES
from clustrum.operators.subset_kmeans import fit_subsets
from clustrum.plans.common import TEST_SPLITS, TRAIN, Z, occupancy_scaled
from clustrum.plans.occupancy import Fitted, readings
from clustrum.session import new_work_dir


def occupancy_sensor_subsets(spark: SparkSession, folder: str) -> DataFrame:
    """How often two clusters disagree with recorded occupancy, for every combination of the five measures.

    All combinations are fitted in the same passes over the training readings
    and judged in one pass over the test readings.
    """
    scaled = occupancy_scaled(readings(spark, folder), extra=["Occupancy"]).select("id", "split", "Occupancy", *Z) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = fit_subsets(scaled.where(F.col("split") == TRAIN), Z)
        wrong = [F.count_if(F.col("Occupancy") != m.cluster_expr()) for m in fits.values()]
        total, *mismatches = scaled.where(F.col("split").isin(*TEST_SPLITS)).agg(F.count(F.lit(1)), *wrong).first()
    finally:
        scaled.unpersist()
    rates = [m / total if total else None for m in mismatches]
    rows = [("+".join(OCCUPANCY_FEATURES[i] for i in subset), m, total, r, None if r is None else min(r, 1 - r))
            for subset, m, r in zip(fits, mismatches, rates)]
    return spark.createDataFrame(
        rows, "features string, mismatches bigint, total bigint, mismatch_rate double, aligned_rate double")


def occupancy_from_labels(spark: SparkSession, folder: str, penalty: float = 0.005) -> DataFrame:
    """The chance that the room is occupied for every test reading, learned from the labels of the training readings.

    A yardstick for the clusterings, which see no labels.  Writes the weights
    with the intercept, and the pooled mismatch rate of the test readings
    beside that of the two k-means clusters.
    """
    out = new_work_dir(spark, "occupancy_from_labels")
    with Fitted(spark, folder, extra=["Occupancy"]) as fit:
        train = fit.scaled.where(F.col("split") == TRAIN).select("Occupancy", *Z).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            model = fit_logistic(train, Z, "Occupancy", penalty)
        finally:
            train.unpersist()
        names = [*OCCUPANCY_FEATURES[:len(model.weights)], "intercept"]
        spark.createDataFrame(list(zip(names, [*model.weights, model.intercept])), "feature string, weight double") \
            .write.parquet(f"{out}/weights")
        tests = fit.scored().where(F.col("split").isin(*TEST_SPLITS)).withColumn("p", model.chance())
        tests.select("id", "split", "p", (F.col("p") > 0.5).cast("int").alias("predicted"), "cluster", "Occupancy") \
            .write.parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    scored.agg(*[F.try_divide(F.count_if(F.col("Occupancy") != F.col(c)), F.count(F.lit(1))).alias(name)
                 for c, name in (("predicted", "from_labels"), ("cluster", "kmeans"))]).write.parquet(f"{out}/mismatch_rates")
    return scored.select("id", "split", "p", "predicted")
