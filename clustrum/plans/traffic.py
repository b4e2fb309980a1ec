"""Road-traffic jobs: segment five-minute reports into free-flowing and jammed.

Every job reads ``traffic_readings`` from ``folder``, keeps usable reports
(three measures present, status ``OK``), collapses re-sent reports to the
lowest ``reading_id`` per (segment, interval), and clusters the three
measures into two groups, raw or z-scored.  Cluster 1 is the centre with
the larger travel time: the congested group.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clustrum.functions.columns import canonical_text, utc_hour, utc_weekend
from clustrum.operators.bisecting import fit_bisecting
from clustrum.operators.gmm import fit_mixture, posteriors
from clustrum.operators.kmeans import cluster_sizes, fit_kmeans
from clustrum.operators.prepare import TRAFFIC_FEATURES, global_stats, standardize_with, zcols
from clustrum.plans.common import traffic_features_double, traffic_rows
from clustrum.session import new_work_dir
from clustrum.sources.tables import read_table

FEATURES = TRAFFIC_FEATURES
Z = zcols(FEATURES)


def reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "traffic_readings")


class RawFit:
    """Usable reports (cached) with two k-means centres on the raw measures."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.rows = traffic_features_double(traffic_rows(reports(spark, folder))) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        self.model = fit_kmeans(self.rows, FEATURES, key="reading_id")

    def scored(self) -> DataFrame:
        return self.model.assign(self.rows)


def _scaled(spark, folder):
    rows = traffic_rows(reports(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    stats = global_stats(rows, FEATURES)
    return standardize_with(rows, stats, FEATURES), stats


def traffic_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable report with its raw measures (as doubles) and its k-means cluster.

    Writes the cluster sizes with k, the centres as (cluster, feature,
    value) and the members of cluster 1.
    """
    fit = RawFit(spark, folder)
    out = new_work_dir(spark, "traffic_kmeans")
    scored = fit.scored().select("reading_id", "report_id", "ts", *FEATURES, "cluster")
    sizes = cluster_sizes(scored, fit.model, "cluster")
    spark.createDataFrame([(j, int(s), fit.model.k) for j, s in enumerate(sizes)],
                          "cluster int, size bigint, k int").write.parquet(f"{out}/sizes")
    fit.model.centers_frame(spark, FEATURES).write.parquet(f"{out}/centers")
    scored.where(F.col("cluster") == 1).write.parquet(f"{out}/cluster1")
    return scored


def cluster_centers(spark: SparkSession, folder: str) -> DataFrame:
    """The two raw-unit k-means centres of the traffic reports."""
    fit = RawFit(spark, folder)
    fit.rows.unpersist()
    return fit.model.centers_frame(spark, FEATURES)


def filter_cluster(spark: SparkSession, folder: str, cluster: int = 1) -> DataFrame:
    """Members of one traffic cluster with their measures as read."""
    fit = traffic_rows(reports(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_kmeans(traffic_features_double(fit), FEATURES, key="reading_id")
    scored = model.assign(fit, features=[F.col(f).cast("double") for f in FEATURES])
    return (scored.where(F.col("cluster") == cluster)
            .select("reading_id", "report_id", "ts", "avgSpeed", "avgMeasuredTime", "vehicleCount"))


def traffic_bisecting(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scored reports split once, top-down: each report with its z-scores and leaf.

    Writes the leaf sizes and the centres in z units.
    """
    scaled, _ = _scaled(spark, folder)
    tree = fit_bisecting(scaled, Z, key="reading_id", k=2)
    scored = tree.assign(scaled)
    out = new_work_dir(spark, "traffic_bisecting")
    model = tree.leaf_model()
    spark.createDataFrame([(j, int(s)) for j, s in enumerate(model.sizes_at_fit)],
                          "cluster int, size bigint").write.parquet(f"{out}/sizes")
    model.centers_frame(spark, FEATURES).write.parquet(f"{out}/centers")
    return scored.select("reading_id", "report_id", *Z, "cluster")


def traffic_gmm(spark: SparkSession, folder: str) -> DataFrame:
    """Two-Gaussian EM mixture of z-scored reports; every report with its posteriors."""
    scaled, _ = _scaled(spark, folder)
    params, _ = fit_mixture(scaled.select(*Z), Z, k=2, seed=2, max_iter=20)
    return posteriors(scaled, params).select("reading_id", "report_id", "ts", *Z,
                                             "p0", "p1", "cluster")


def traffic_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster and measure: reports, mean, minimum and maximum in raw units."""
    fit = RawFit(spark, folder)
    s = fit.scored()
    aggs = [F.count(F.lit(1)).alias("reports")]
    for i, f in enumerate(FEATURES):
        v = F.col(f).cast("int")
        aggs += [F.avg(v).alias(f"mean_{i}"), F.min(v).alias(f"min_{i}"), F.max(v).alias(f"max_{i}")]
    wide = s.groupBy("cluster").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("measure"), F.col(f"mean_{i}").alias("mean"),
                 F.col(f"min_{i}").alias("min"), F.col(f"max_{i}").alias("max"))
        for i, n in enumerate(FEATURES)]))
    return wide.select("cluster", "reports", rows.alias("_r")) \
        .select("cluster", "_r.measure", "reports", "_r.mean", "_r.min", "_r.max")


def traffic_hourly_cluster_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Reports per weekend flag, UTC hour of day and cluster."""
    fit = RawFit(spark, folder)
    s = fit.scored()
    return (s.groupBy(utc_weekend("ts").alias("weekend"), utc_hour("ts").alias("hour"), "cluster")
            .agg(F.count(F.lit(1)).alias("reports")))


def traffic_segment_cluster_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per road segment: reports, congested reports (cluster 1) and their share."""
    fit = RawFit(spark, folder)
    s = fit.scored()
    return (s.groupBy("report_id").agg(F.count(F.lit(1)).alias("reports"),
                                       F.count_if(F.col("cluster") == 1).alias("congested"))
            .withColumn("share", F.col("congested") / F.col("reports")))


def load_traffic_readings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw reports: drop failed or incomplete ones, collapse re-sent ones.

    Writes the clean table, the rejected reports with a reason, and the
    number of re-sent reports collapsed.
    """
    out = out_dir or new_work_dir(spark, "load_traffic_readings")
    raw = reports(spark, folder)
    status = canonical_text("status")
    missing = None
    for f in reversed(FEATURES):
        r = F.when(F.col(f).isNull(), F.lit(f"null {f}"))
        missing = r if missing is None else F.coalesce(r, missing)
    reason = F.coalesce(
        F.when(status.isNull(), F.lit("null status"))
        .when(status != "OK", F.concat(F.lit("status "), status)), missing)
    raw.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .write.mode("overwrite").parquet(f"{out}/rejected")
    clean = traffic_rows(raw, ["medianMeasuredTime"]).select(
        "reading_id", "report_id", "ts", "avgMeasuredTime", "avgSpeed",
        "medianMeasuredTime", "vehicleCount")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    valid = raw.where(reason.isNull()).count()
    kept = spark.read.parquet(f"{out}/clean").count()
    spark.createDataFrame([(int(valid), int(kept), int(valid - kept))],
                          "valid_reports bigint, kept bigint, resent_collapsed bigint") \
        .write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/clean")


def traffic_jam_episodes(spark: SparkSession, folder: str, max_gap_minutes: int = 60) -> DataFrame:
    """Jams per road segment: longest runs of congested reports with no long gap between them.

    Reports are put in order within each day of a segment; what goes on past
    midnight is carried over from a small table with one row per segment and
    day, so no task holds all reports of a busy segment.
    """
    day = F.date_trunc("day", "ts")
    reports_ = RawFit(spark, folder).scored().select(
        "report_id", day.alias("day"), "ts", (F.col("cluster") == 1).alias("jam"),
        F.col("avgMeasuredTime").cast("int").alias("time"), F.col("vehicleCount").cast("bigint").alias("count"))
    in_day = Window.partitionBy("report_id", "day").orderBy("ts")
    over_days = Window.partitionBy("report_id").orderBy("day")
    ends = reports_.groupBy("report_id", "day").agg(F.max(F.struct("ts", "jam")).alias("end"))
    ends = ends.select("report_id", "day", F.lag("end").over(over_days).alias("_carried"))
    before = F.coalesce(F.lag(F.struct("ts", "jam")).over(in_day), F.col("_carried"))
    gap = F.unix_micros("ts") - F.unix_micros("_before.ts")
    goes_on = F.coalesce(F.col("_before.jam") & (gap <= max_gap_minutes * 60_000_000), F.lit(False))
    marked = (reports_.join(ends, ["report_id", "day"]).withColumn("_before", before)
              .withColumn("_start", F.when(F.col("jam") & ~goes_on, F.col("ts")))
              .withColumn("_start", F.last("_start", ignorenulls=True).over(in_day)))
    pieces = marked.where("jam").groupBy("report_id", "day", "_start").agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("reports"),
        F.max("time").alias("max_time"), F.sum("count").alias("vehicles"))
    # A piece without a start goes on from the last jam that began on an earlier day.
    begun = pieces.groupBy("report_id", "day").agg(F.max("_start").alias("_begun"))
    begun = begun.select("report_id", "day", F.last("_begun", ignorenulls=True).over(
        over_days.rowsBetween(Window.unboundedPreceding, -1)).alias("_begun"))
    return (pieces.join(begun, ["report_id", "day"])
            .groupBy("report_id", F.coalesce("_start", "_begun").alias("start_ts"))
            .agg(F.max("end_ts").alias("end_ts"), F.sum("reports").alias("reports"),
                 F.max("max_time").alias("max_time"), F.sum("vehicles").alias("vehicles")))


def traffic_unusual_delays(spark: SparkSession, folder: str, judged_from: str = "2026-03-16T00:00:00Z") -> DataFrame:
    """Travel times per road segment and hour, beside what is usual there at that time of the week.

    Usual is the median of the reports before ``judged_from`` in the same hour
    of the day, weekends apart from working days.  Medians are taken over
    counts of equal travel times, which tasks merge, so a busy segment is no
    burden to one of them.
    """
    start = F.lit(judged_from).cast("timestamp")
    rows = traffic_rows(reports(spark, folder)).select("report_id", "ts", "avgMeasuredTime")
    road = ["report_id", "_hour", "_weekend"]
    usual = (rows.where(F.col("ts") < start)
             .groupBy("report_id", utc_hour("ts").alias("_hour"), utc_weekend("ts").alias("_weekend"))
             .agg(F.median("avgMeasuredTime").alias("usual")))
    hours = (rows.where(F.col("ts") >= start)
             .groupBy("report_id", F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600).alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("reports"), F.median("avgMeasuredTime").alias("travel_time"))
             .withColumns({"_hour": utc_hour("hour_start"), "_weekend": utc_weekend("hour_start")}))
    return hours.join(usual, road, "left").select(
        "report_id", "hour_start", "reports", "travel_time", "usual",
        F.try_divide("travel_time", "usual").alias("ratio"))


def score_report_stream(spark: SparkSession, history: DataFrame, reports: DataFrame, root: str) -> DataFrame:
    """Score streamed reports against two centres of the raw measures of ``history``; nothing is learned.

    ``reports`` is a streaming DataFrame.  Copies of a report count once, as
    the one with the lowest ``reading_id``: the stream's state keeps that copy
    per segment and time for good, so neither the bounds of micro-batches nor
    the delay of a copy change the result.  Returns ``reading_id, report_id,
    ts, cluster``.
    """
    model = fit_kmeans(traffic_features_double(traffic_rows(history)), TRAFFIC_FEATURES, key="reading_id")
    key = ["report_id", "ts"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/scored/batch_id={int(batch_id)}")

    scored = model.assign(traffic_rows(reports)).select("reading_id", *key, "cluster")
    query = (scored.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True)
             .option("checkpointLocation", f"{root}/checkpoint").start())
    query.awaitTermination()
    # A report is written again whenever a copy arrives.
    kept = spark.read.parquet(f"{root}/scored").groupBy(*key).agg(F.min(F.struct("reading_id", "cluster")).alias("r"))
    return kept.select("r.reading_id", *key, "r.cluster")
