"""Declared schemas of the landed tables and readers that never infer a schema.

Each reader takes the folder that holds the tables; a table ``name`` lives in
``{folder}/{name}.parquet``.  Passing the schema keeps the read independent of
whatever a file footer says and lets the scan prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("value", T.StringType()),
])

LOG_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RELAY_EVENTS = T.StructType([
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("body", T.BinaryType()),
])

SHARD_RECORDS = T.StructType([
    T.StructField("data", T.BinaryType()),
    T.StructField("stream_name", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("sequence_number", T.StringType()),
    T.StructField("approximate_arrival_ts", T.TimestampType()),
])

POST_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
])

POST_FEED = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("user", POST_USER),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
])

NUMERIC_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("value", T.StringType()),
])

REQUEST_LATEST = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("agent", T.StringType()),
    T.StructField("updated_ts", T.TimestampType()),
])

KMEANS_SEEDS = T.StructType([
    T.StructField("centre_id", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "access_lines": ACCESS_LINES,
    "log_messages": LOG_MESSAGES,
    "relay_events": RELAY_EVENTS,
    "shard_records": SHARD_RECORDS,
    "post_feed": POST_FEED,
    "cluster_lines": NUMERIC_LINES,
    "speed_lines": NUMERIC_LINES,
    "request_latest": REQUEST_LATEST,
    "kmeans_seeds": KMEANS_SEEDS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``path`` with the declared schema of ``name``.

    The file source records every file it has read in the query's checkpoint, so a
    restarted query picks up only files that are new since its last batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
