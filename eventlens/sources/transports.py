"""Access lines delivered by message transports: broker topics, sharded record
streams and log relay agents.

Each transport has two halves.  The *connector* half builds a streaming reader
for a live system (the Kafka source, or any connector with the same columns).
The *decoding* half turns the transport's rows into text lines and works on any
DataFrame with the transport's layout, so it runs the same on landed copies,
on tables and on streams.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import decode_utf8


def broker_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str = "latest",
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` on the given brokers with Spark's Kafka source.

    Consumed offsets are committed with the query checkpoint, so a restarted query
    resumes where it stopped.  Requires the ``spark-sql-kafka`` package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def broker_lines(messages: DataFrame, topics: Iterable[str] | None = None) -> DataFrame:
    """Decode broker message values into lines with their positions.

    One row per message with a non-NULL value: topic, partition, offset, timestamp,
    line.  Keys are ignored; a message delivered twice gives two rows.
    """
    rows = messages.where(F.col("value").isNotNull())
    if topics is not None:
        rows = rows.where(F.col("topic").isin(list(topics)))
    return rows.select("topic", "partition", "offset", "timestamp", decode_utf8(F.col("value")).alias("line"))


def shard_stream(
    spark: SparkSession,
    stream_name: str,
    region: str,
    endpoint: str | None = None,
    initial_position: str = "LATEST",
    checkpoint_interval: str = "2s",
    source_format: str = "kinesis",
) -> DataFrame:
    """Reader for a sharded record stream through a connector registered as ``source_format``.

    A first run starts at the latest position; afterwards the position is the one saved
    in the query checkpoint.  No such connector ships with Spark, so one must be on
    the classpath; the options follow the common connector names.
    """
    reader = (
        spark.readStream.format(source_format)
        .option("streamName", stream_name)
        .option("region", region)
        .option("initialPosition", initial_position)
        .option("checkpointInterval", checkpoint_interval)
    )
    if endpoint:
        reader = reader.option("endpointUrl", endpoint)
    return reader.load()


def shard_lines(records: DataFrame) -> DataFrame:
    """Decode sharded-stream records into lines, keeping their position columns."""
    return records.select(
        "sequence_number",
        "partition_key",
        "approximate_arrival_ts",
        decode_utf8(F.col("data")).alias("line"),
    )


def relay_lines(events: DataFrame) -> DataFrame:
    """Decode relay-agent events into lines, keeping the header map unchanged.

    Events pushed by an agent or pulled from it land in the same layout
    (``received_ts``, ``headers``, ``body``); both are read the same way.
    """
    return events.select("received_ts", "headers", decode_utf8(F.col("body")).alias("line"))


def once(rows: DataFrame, clock: str, keys: list[str], within: str | None = None) -> DataFrame:
    """Rows that are equal in ``keys`` once.

    A stream has to say ``within`` what time a delivery may be repeated; it forgets the keys
    of older rows, so its state stays bounded.
    """
    if within is None:
        return rows.dropDuplicates(keys)
    return rows.withWatermark(clock, within).dropDuplicatesWithinWatermark(keys)


def merged_lines(files: DataFrame, messages: DataFrame, events: DataFrame, records: DataFrame, within: str | None = None) -> DataFrame:
    """``source``, ``arrival_ts`` and ``value`` of the lines of all transports, each delivered line once.

    A broker message repeats another if topic, partition and offset are the same, a shard
    record if stream and sequence number are.  Landed lines and relay events have no such
    position and all count.  NULL values give no line.  The inputs are tables or streams.
    """
    messages = once(messages.where(F.col("value").isNotNull()), "timestamp", ["topic", "partition", "offset"], within)
    records = once(records.where(F.col("data").isNotNull()), "approximate_arrival_ts", ["stream_name", "sequence_number"], within)
    parts = (
        ("file", files, "arrival_ts", F.col("value")),
        ("broker", messages, "timestamp", decode_utf8(F.col("value"))),
        ("relay", events, "received_ts", decode_utf8(F.col("body"))),
        ("shard", records, "approximate_arrival_ts", decode_utf8(F.col("data"))),
    )
    merged = None
    for name, rows, clock, value in parts:
        lines = rows.select(F.lit(name).alias("source"), F.col(clock).alias("arrival_ts"), value.alias("value"))
        merged = lines if merged is None else merged.unionByName(lines)
    return merged.where(F.col("value").isNotNull())
