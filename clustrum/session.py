"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest number of rows a lookup side may have to be broadcast.
BROADCAST_MAX_ROWS = 200_000

#: Rows that a task of a gathered frame takes before there are more tasks than cores.
ROWS_PER_TASK = 100_000


def work_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach
    (HDFS, object storage).  Only a local-mode session without the setting
    gets a fresh temporary folder of its own, which is then registered as
    the checkpoint folder of the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="clustrum-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below :func:`work_root` for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, salt_key: str | None = None,
               salt_buckets: int = 64) -> DataFrame:
    """Join ``big`` with a lookup table (one row per key), broadcasting it when small.

    The lookup side is computed once (cached) and counted; with at most
    ``max_rows`` rows it is broadcast, so the big side is never shuffled.  Above that the join is
    a shuffle join; with ``salt_key`` the big side is spread over
    ``salt_buckets`` sub-keys per key (a hash of ``salt_key``) and the
    lookup rows are repeated once per sub-key, so a hot key does not land
    in a single task.
    """
    on = [on] if isinstance(on, str) else list(on)
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    if salt_key is None:
        return big.join(small, on, how)
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt_buckets)))
    spread = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted.join(spread, on + ["_salt"], how).drop("_salt")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a frame over the available cores when it has fewer partitions.

    Small inputs (a single file, a single row group) arrive as one
    partition; CPU-heavy per-row work such as parsing then runs in one
    task.  Large inputs already have many partitions and pass unchanged.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def gather(df: DataFrame, rows: int) -> DataFrame:
    """Bring a shuffled frame of at most ``rows`` rows to as few partitions as they need.

    A cached frame keeps all partitions of its last shuffle, however small,
    and every pass over it pays for each of them.  All cores stay busy, and
    large frames keep their partitions.
    """
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TASK))


def local_frame(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType | str) -> DataFrame:
    """A few rows of the driver's as a frame that is part of the plan.

    A frame made from a plain list is read by Python workers in a job of its
    own, which takes longer than most uses of so small a table.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = zip(*rows) if rows else [()] * len(schema)
    return spark.createDataFrame(pa.table({f.name: list(c) for f, c in zip(schema, columns)}), schema)
