"""Readers for the sensor tables, with declared schemas.

Parquet carries its own schema, but the loaders still pass the declared
one so that a drifted file fails fast instead of silently changing types,
and so that CSV and JSON copies of the same tables read without a schema
inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROOM_READINGS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("room", T.StringType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Humidity", T.DoubleType()),
    T.StructField("Light", T.DoubleType()),
    T.StructField("CO2", T.DoubleType()),
    T.StructField("HumidityRatio", T.DoubleType()),
    T.StructField("Occupancy", T.IntegerType()),
    T.StructField("split", T.StringType()),
])

TRAFFIC_READINGS_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("report_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("avgMeasuredTime", T.IntegerType()),
    T.StructField("avgSpeed", T.IntegerType()),
    T.StructField("medianMeasuredTime", T.IntegerType()),
    T.StructField("vehicleCount", T.IntegerType()),
])

READING_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

#: The column layout of a Kafka source row.
TOPIC_MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SCHEMAS = {
    "room_readings": ROOM_READINGS_SCHEMA,
    "traffic_readings": TRAFFIC_READINGS_SCHEMA,
    "reading_lines": READING_LINES_SCHEMA,
    "sensor_messages": TOPIC_MESSAGE_SCHEMA,
}


#: Size of the files that one trigger takes when a stored table is read as a stream.
BYTES_AT_ONCE = 1 << 30


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with the declared schema when one exists."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def single_file_glob(path: str) -> str:
    """A glob that matches exactly one file, so a file stream source accepts it."""
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The same table as a stream.

    A trigger takes files up to a size, not a number: what a trigger costs,
    such as its state and a merge, is then not paid for every small file.
    """
    return (spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", BYTES_AT_ONCE)
            .parquet(single_file_glob(table_path(folder, name))))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True) -> DataFrame:
    """Comma-separated text with a header line.

    With a schema there is no inference pass; without one, types are
    inferred from the data as a spreadsheet export would need.
    """
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line (column ``value``) with its source ``file``."""
    from pyspark.sql import functions as F
    return spark.read.text(path).withColumn("file", F.col("_metadata.file_path"))
