"""Evaluation and reporting over scored readings.

Counts are single partial aggregations; pooled figures are computed from
the per-group rows, never from a second pass over the data.  Bounded
previews use ordered limits (``TakeOrderedAndProject``: a local top-n per
partition, then a merge), and so does a small top-n per group
(``WindowGroupLimit``); a large one ranks in two salted stages, so that a hot
group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mismatch_counts(scored: DataFrame, label: str = "Occupancy", cluster: str = "cluster",
                    by: str = "split") -> DataFrame:
    """Per group: ``total`` rows, ``mismatches`` (label present and unequal) and ``unlabeled``."""
    lab, cl = F.col(label), F.col(cluster)
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lab.isNotNull() & (lab != cl)).alias("mismatches"),
        F.count_if(lab.isNull()).alias("unlabeled"))


def with_pooled(counts: DataFrame, by: str = "split", pooled: str = "all",
                sums: Sequence[str] = ("total", "mismatches", "unlabeled")) -> DataFrame:
    """Append one row that sums the per-group counts (label ``pooled``)."""
    total = counts.agg(*[F.sum(c).cast("bigint").alias(c) for c in sums]) \
        .withColumn(by, F.lit(pooled))
    return counts.unionByName(total.select(counts.columns))


def with_rates(counts: DataFrame, aligned: bool = True) -> DataFrame:
    """``mismatch_rate = mismatches / total`` (null for no rows) and ``aligned_rate``."""
    rate = F.try_divide(F.col("mismatches").cast("double"), F.col("total").cast("double"))
    out = counts.withColumn("mismatch_rate", rate)
    if aligned:
        out = out.withColumn("aligned_rate", F.least(F.col("mismatch_rate"),
                                                     1 - F.col("mismatch_rate")))
    return out


def name_clusters(df: DataFrame, names: dict[int, str], cluster: str = "cluster",
                  out: str = "name") -> DataFrame:
    """Map cluster ids to display names; an id outside the map gets null."""
    pairs = []
    for k, v in sorted(names.items()):
        pairs += [F.lit(int(k)), F.lit(v)]
    return df.withColumn(out, F.try_element_at(F.create_map(*pairs), F.col(cluster)))


def first_rows(df: DataFrame, order: Sequence, n: int, group: str | None = None,
               groups: Sequence | None = None) -> DataFrame:
    """The first ``n`` rows by ``order``, for each listed value of ``group``.

    Each group is an ordered limit, planned as a partial top-n per
    partition followed by a merge of at most n rows per partition.
    """
    if group is None:
        return df.orderBy(*order).limit(n)
    parts = [df.where(F.col(group) == g).orderBy(*order).limit(n) for g in groups]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Rows per group up to which each task drops the others before they are shuffled; Spark does so below 1000.
LOCAL_LIMIT = 100


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence, n: int,
                    salt_key: str, buckets: int = 512, rank_col: str = "rank") -> DataFrame:
    """Exact top-n per group for an open set of groups, robust to hot groups.

    Up to ``LOCAL_LIMIT`` rows, each task sends only its first n of a group to
    the ranking.  For more, stage one ranks rows within (group, bucket), where
    the bucket is a hash of ``salt_key``, and keeps n per bucket; stage two
    ranks the at most ``n * buckets`` survivors of each group.
    """
    group = list(group)
    if n <= LOCAL_LIMIT:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        return df.withColumn(rank_col, rank).where(F.col(rank_col) <= n)
    bucket = F.pmod(F.xxhash64(F.col(salt_key)), F.lit(buckets))
    w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    stage1 = (df.withColumn("_bucket", bucket)
              .withColumn("_r", F.row_number().over(w1))
              .where(F.col("_r") <= n).drop("_r", "_bucket"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    return stage1.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= n)
