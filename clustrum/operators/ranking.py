"""Exact global ranks without funnelling rows through one task.

A window over the whole table (``row_number() OVER (ORDER BY k)``) puts
every row in a single partition.  Instead the rows are range-partitioned
on the key and sorted within each partition; a per-partition count (one
row per partition) gives each partition's offset, and a row's rank is its
partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def global_rank(df: DataFrame, key: str | Sequence[str], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 0-based rank by ascending ``key``, one or several columns (keys must be distinct)."""
    keys = [key] if isinstance(key, str) else list(key)
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
               .withColumns({"_pid": F.spark_partition_id(),
                             "_mid": F.monotonically_increasing_id()})
               .persist(StorageLevel.MEMORY_AND_DISK))
    stats = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"),
                                        F.min("_mid").alias("first")).collect()
    # What to add to a row's running id to get its rank, by partition number.
    shift, total = [0] * (1 + max((r["_pid"] for r in stats), default=0)), 0
    for r in sorted(stats, key=lambda r: r["_pid"]):
        shift[r["_pid"]] = total - r["first"]
        total += r["n"]
    shifts = F.array(*[F.lit(s).cast("bigint") for s in shift])
    rank = F.col("_mid") + F.element_at(shifts, F.col("_pid") + 1)
    return ordered.withColumn(rank_col, rank.cast("bigint")).drop("_pid", "_mid")
