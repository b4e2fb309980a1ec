"""Jobs over raw gateway lines and topic messages.

Gateways write text files of sensor records (``reading_lines``: one row per
line with its file and line number); a producer sends the same records to
a topic (``sensor_messages``: rows in the Kafka layout).  These jobs parse
records, quarantine what cannot be used, collapse retries and repeats, and
render clean readings back into the record layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustrum.functions.columns import utc_datetime_text
from clustrum.functions.records import decode_utf8, parse_records, positional_features, render_record
from clustrum.operators.prepare import OCCUPANCY_FEATURES
from clustrum.plans.common import occupancy_rows
from clustrum.streaming.kmeans import parse_messages
from clustrum.session import new_work_dir, spread
from clustrum.sources.tables import read_table, stream_table
from clustrum.sources.topic import to_messages, write_message_files

TOPIC = "room-readings"


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "reading_lines"))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "sensor_messages"))


def parsed_lines(df: DataFrame) -> DataFrame:
    """Lines with the parsed record fields ``id``, ``features``, ``valid``, ``reason``, ``header``."""
    return parse_records(df, "value")


def parsed_messages(df: DataFrame) -> DataFrame:
    """Topic rows with their value decoded as UTF-8 and parsed as a record."""
    return parse_messages(df)


def parse_features(spark: SparkSession, folder: str) -> DataFrame:
    """Positional features of every line that has at least one, all finite numbers."""
    df = lines(spark, folder).withColumn("features", positional_features("value"))
    return df.where(F.col("features").isNotNull()).select("file", "line_no", "features")


def parse_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records of the gateway lines as (file, line_no, id, features).

    Writes the other lines with file, line number and reason.
    """
    parsed = parsed_lines(lines(spark, folder))
    out = new_work_dir(spark, "parse_reading_lines")
    parsed.where(~F.col("valid")).select("file", "line_no", "reason", "value") \
        .write.mode("overwrite").parquet(f"{out}/invalid")
    return parsed.where("valid").select("file", "line_no", "id", "features")


def stream_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per gateway: lines, valid records, headers, other invalid lines and repeated keys.

    A repeat is a valid line whose key already appeared on an earlier line
    of the same gateway; per (gateway, key) that is the count minus one, so
    two partial aggregations replace any ordering of the lines.
    """
    parsed = parsed_lines(lines(spark, folder)).withColumn(
        "gateway", F.substring_index("file", "/", 1))
    counts = parsed.groupBy("gateway").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("valid").alias("valid"),
        F.count_if("header").alias("headers"))
    repeats = (parsed.where("valid").groupBy("gateway", "id").agg(F.count(F.lit(1)).alias("c"))
               .groupBy("gateway").agg(F.sum(F.col("c") - 1).cast("bigint").alias("repeats")))
    out = counts.join(repeats, "gateway", "left")
    return out.select("gateway", "lines", "valid", "headers",
                      (F.col("lines") - F.col("valid") - F.col("headers")).alias("invalid"),
                      F.coalesce("repeats", F.lit(0).cast("bigint")).alias("repeats"))


def decode_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable, valid message as (partition, offset, timestamp, id, features).

    Writes the other messages with partition, offset and reason.
    """
    parsed = parsed_messages(messages(spark, folder))
    out = new_work_dir(spark, "decode_topic_messages")
    parsed.where(~F.col("valid")).select("partition", "offset", "timestamp", "reason", "value") \
        .write.mode("overwrite").parquet(f"{out}/invalid")
    return parsed.where("valid").select("partition", "offset", "timestamp", "id", "features")


def dedupe_topic_retries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per key: the message with the smallest (partition, offset), and its copies."""
    valid = parsed_messages(messages(spark, folder)).where("valid")
    kept = valid.groupBy("id").agg(
        F.min(F.struct("partition", "offset", "timestamp", "features")).alias("m"),
        F.count(F.lit(1)).alias("copies"))
    return kept.select("id", "m.partition", "m.offset", "m.timestamp", "m.features", "copies")


def topic_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid message per key, merged micro-batch by micro-batch into a keyed table.

    The recorded topic table is read as a stream; each micro-batch is
    merged into a versioned target table keyed by the record id.
    """
    from clustrum.streaming.upsert import TopicUpsert
    stream = stream_table(spark, folder, "sensor_messages")
    return TopicUpsert(spark, new_work_dir(spark, "topic_upsert_latest")).run(stream)


def publish_readings_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings rendered as keyless record lines, one per distinct valid id.

    The value is ``id,date,features...,Occupancy`` with the date in UTC and
    each number in Java's round-trip decimal form; the messages are kept
    in the topic layout below the work folder.
    """
    rows = occupancy_rows(read_table(spark, folder, "room_readings"), ["date", "Occupancy"])
    out = rows.select("id", render_record("id", utc_datetime_text("date"), OCCUPANCY_FEATURES,
                                          "Occupancy").alias("value"))
    write_message_files(to_messages(out), f"{new_work_dir(spark, 'publish_readings')}/messages",
                        TOPIC)
    return out


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed vectors of a stream of records: ``(id, features)`` of every valid line."""
    return parsed_lines(lines(spark, folder)).where("valid").select("id", "features")


def parse_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Records as (file, line_no, id, features), bare or quoted key alike, key as a 64-bit id."""
    return parsed_lines(lines(spark, folder)).where("valid").select("file", "line_no", "id", "features")


def parse_keyed_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """The records whose key was written in quotes, parsed the same way."""
    from clustrum.functions.records import strip_line_end
    quoted = F.trim(F.substring_index(strip_line_end("value"), ",", 1)).startswith('"')
    return (parsed_lines(lines(spark, folder)).where(F.col("valid") & quoted)
            .select("file", "line_no", "id", "features"))


def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """A topic read as a stream from its first offset, keeping each message's value as text.

    The recorded topic table is the stream source; the result is the set of
    (partition, offset, value) rows the stream delivered.
    """
    from clustrum.sources.tables import TOPIC_MESSAGE_SCHEMA, single_file_glob, table_path
    root = new_work_dir(spark, "topic_source")
    stream = (spark.readStream.schema(TOPIC_MESSAGE_SCHEMA)
              .parquet(single_file_glob(table_path(folder, "sensor_messages"))))
    q = (stream.select("partition", "offset", "timestamp", decode_utf8("value").alias("value"))
         .writeStream.format("parquet").option("path", f"{root}/values")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{root}/values")


def topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings as keyless topic messages (null key, UTF-8 value), kept in topic layout."""
    rows = occupancy_rows(read_table(spark, folder, "room_readings"), ["date", "Occupancy"])
    text = rows.select(render_record("id", utc_datetime_text("date"), OCCUPANCY_FEATURES,
                                     "Occupancy").alias("value"))
    out = f"{new_work_dir(spark, 'topic_sink')}/messages"
    write_message_files(to_messages(text), out, TOPIC)
    return spark.read.parquet(out)
