"""Keyed upsert of topic records: a later message replaces an earlier one.

Each micro-batch is reduced to one winner per key (greatest timestamp,
ties to the greater (partition, offset)), then merged into a keyed table,
which rewrites only the buckets with changed keys and takes a replayed batch
once.  Offsets live in the stream checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustrum.streaming.keyed_table import KeyedTable
from clustrum.streaming.kmeans import parse_messages

TARGET_SCHEMA = ("id bigint, features array<double>, partition int, offset bigint, timestamp timestamp, "
                 "versions bigint")


def latest_per_key(valid: DataFrame, weight: str | None = None) -> DataFrame:
    """Per key: the winning message and how many valid messages were merged."""
    count = F.sum(weight) if weight else F.count(F.lit(1))
    win = valid.groupBy("id").agg(
        F.max(F.struct("timestamp", "partition", "offset", "features")).alias("m"),
        count.cast("bigint").alias("versions"))
    return win.select("id", "m.features", "m.partition", "m.offset", "m.timestamp", "versions")


class TopicUpsert:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.target = KeyedTable(spark, f"{self.root}/target", TARGET_SCHEMA, "id")

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (parsed.where(~F.col("valid"))
             .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "partition", "offset",
                     "reason", "value")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{self.root}/quarantine"))
            self.target.merge(latest_per_key(parsed.where("valid")), batch_id,
                              lambda rows: latest_per_key(rows, weight="versions"))
        finally:
            parsed.unpersist()

    def run(self, stream: DataFrame) -> DataFrame:
        q = (stream.writeStream.foreachBatch(self.merge_batch)
             .option("checkpointLocation", f"{self.root}/checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return self.latest()

    def latest(self) -> DataFrame:
        return self.target.read()
