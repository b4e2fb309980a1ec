"""Score gateway text files as they arrive, and account for every line in them.

Each trigger numbers the lines of the files that have piled up, scores the valid
ones and writes all of them to a folder of its own, which a repeated trigger
replaces.  Whether a line repeats an earlier one's key is told from these
folders, so it depends on the lines' places alone, not on the order or the age
in which the files were found, and the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustrum.streaming.batches import FILES_AT_ONCE, BatchNumbers, show_first
from clustrum.streaming.kmeans import assign_nearest, number_lines, parse_lines, stream_text_files
from clustrum.streaming.state import StreamState

SCHEMA = "file string, line_no int, id long, cluster int"


class TextFileScoring:
    """Lines below ``files``, scored with fixed centres; results lie below ``root``."""

    def __init__(self, spark: SparkSession, files: str, root: str, model: StreamState, preview_rows: int = 10):
        self.spark = spark
        self.files = files.rstrip("/")
        self.root = root.rstrip("/")
        self.model = model
        self.preview_rows = preview_rows
        self.numbers = BatchNumbers(spark, f"{self.root}/batches", "file")

    def process_batch(self, lines: DataFrame, trigger: int) -> None:
        parsed = assign_nearest(parse_lines(number_lines(lines)), self.model)
        target = f"{self.root}/lines/trigger={int(trigger)}"
        (parsed.select("file", "line_no", "id", F.when(F.col("valid"), F.col("cluster")).alias("cluster"))
         .write.mode("overwrite").parquet(target))
        if self.preview_rows:
            written = self.spark.read.schema(SCHEMA).parquet(target)
            arrived = self.numbers.arrived(written, trigger)
            show_first(arrived.number(written.where("cluster is not null")), self.preview_rows, len(arrived.values))

    def run(self, pattern: str, files_at_once: int = FILES_AT_ONCE) -> None:
        """Score the files in folders that match ``pattern`` and were not scored before.

        A pattern for folders is found faster than one for all their files.
        """
        stream = stream_text_files(self.spark, f"{self.files}/{pattern}", files_at_once)
        query = (stream.writeStream.foreachBatch(self.process_batch).trigger(availableNow=True)
                 .option("checkpointLocation", f"{self.root}/checkpoint").start())
        query.awaitTermination()

    def outcomes(self) -> DataFrame:
        """Every line so far as ``file, line_no, outcome, id, cluster``.

        ``outcome`` is ``rejected`` for a line that is no valid record,
        ``repeat`` for one whose key stood on an earlier valid line, by file
        and then line number, else ``scored``.
        """
        lines = self.spark.read.schema(SCHEMA).parquet(f"{self.root}/lines")
        lines = lines.withColumn("file", F.substring_index("file", f"{self.files.split('://')[-1]}/", -1))
        place = F.struct("file", "line_no")
        first = (lines.where("cluster is not null").groupBy("id").agg(F.min(place).alias("first"))
                 .select("first.*", F.lit(True).alias("is_first")))
        outcome = (F.when(F.col("cluster").isNull(), "rejected").when(F.col("is_first"), "scored").otherwise("repeat"))
        return (lines.join(first, ["file", "line_no"], "left")
                .select("file", "line_no", outcome.alias("outcome"), "id", "cluster"))
