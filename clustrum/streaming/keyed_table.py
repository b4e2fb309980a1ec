"""A table with one row per key that micro-batches merge changes into.

Keys are dealt into buckets by hash.  A merge reads and rewrites only the
buckets that its changes fall into, in a folder named after the micro-batch::

    root/batch_id=7/bucket=12/part-*.parquet

A bucket's rows are those of its latest folder.  A repeated micro-batch reads
what lies before it and replaces its own folder, so it changes nothing twice.
Folders that a later, finished micro-batch has replaced are removed by the run
that wrote them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedTable:
    """Rows of ``schema``, one per ``key``, in ``buckets`` buckets; the number must stay the same for a folder."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str, key: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.buckets = buckets
        self._written: set[str] = set()

    def _listed(self, before: int | None = None) -> dict[int, list[tuple[int, str]]]:
        """Per bucket: the micro-batches that wrote it, in order, with their folders."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found: dict[int, list[tuple[int, str]]] = {}
        for batch in files.listStatus(root) if files.exists(root) else []:
            number = int(batch.getPath().getName().split("=", 1)[1])
            if before is None or number < before:
                for folder in files.listStatus(batch.getPath()):
                    name = folder.getPath().getName()
                    if name.startswith("bucket="):
                        found.setdefault(int(name.split("=", 1)[1]), []).append((number, folder.getPath().toString()))
        return {bucket: sorted(folders) for bucket, folders in found.items()}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def merge(self, changes: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Merge ``changes``; ``combine`` makes one row per key of old and changed rows together."""
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r[0] for r in changes.select(bucket).distinct().collect()]  # at most one per bucket
            before = self._listed(batch_id)
            old = self._read([before[b][-1][1] for b in touched if b in before])
            target = f"{self.root}/batch_id={int(batch_id)}"
            (combine(old.unionByName(changes)).withColumn("bucket", bucket).repartition("bucket")
             .write.mode("overwrite").partitionBy("bucket").parquet(target))
            self._written |= {f"{target}/bucket={b}" for b in touched}
        finally:
            changes.unpersist()
        self._remove_replaced(before)

    def _remove_replaced(self, before: dict[int, list[tuple[int, str]]]) -> None:
        """Drop this run's folders that a finished micro-batch replaced; ``before`` lists finished ones only."""
        jvm = self.spark.sparkContext._jvm
        for folders in before.values():
            for number, path in folders[:-1]:
                own = next((w for w in self._written if path.endswith(w.split("://")[-1])), None)
                if own:
                    place = jvm.org.apache.hadoop.fs.Path(path)
                    place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
                    self._written.discard(own)

    def read(self) -> DataFrame:
        """All rows as the last merge left them."""
        return self._read([folders[-1][1] for folders in self._listed().values()])
