"""Jobs over access lines delivered by a broker, a sharded stream or a relay agent.

Decoding is the same for all three; after it, lines go through the same parsing
and sliding top-k as lines read from landed files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import access, sliding
from eventlens.sources import transports
from eventlens.sources.tables import read_table


def _strict_urls(lines: DataFrame, clock: str) -> DataFrame:
    staged = lines.select(F.col(clock).alias("ts"), F.col("line").alias("value"))
    parsed = access.request_columns(access.parse_access_log(staged, event_time=False))
    return parsed.select("ts", F.col("url_strict").alias("url"))


def broker_lines(spark: SparkSession, folder: str, topics: Iterable[str] | None = None) -> DataFrame:
    return transports.broker_lines(read_table(spark, folder, "log_messages"), topics)


def broker_top_urls(spark: SparkSession, folder: str, topics: Iterable[str] | None = None) -> DataFrame:
    urls = _strict_urls(broker_lines(spark, folder, topics), "timestamp")
    return sliding.sliding_top_k(urls, "ts", "url", 300, 1)


def shard_lines(spark: SparkSession, folder: str) -> DataFrame:
    return transports.shard_lines(read_table(spark, folder, "shard_records"))


def shard_top_urls(spark: SparkSession, folder: str) -> DataFrame:
    urls = _strict_urls(shard_lines(spark, folder), "approximate_arrival_ts")
    return sliding.sliding_top_k(urls, "ts", "url", 300, 1)


def relay_lines(spark: SparkSession, folder: str) -> DataFrame:
    return transports.relay_lines(read_table(spark, folder, "relay_events"))


def relay_top_urls(spark: SparkSession, folder: str) -> DataFrame:
    urls = _strict_urls(relay_lines(spark, folder), "received_ts")
    return sliding.sliding_top_k(urls, "ts", "url", 300, 1)


def merged_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line of all transports once, with typed fields; invalid ones keep their text."""
    tables = [read_table(spark, folder, t) for t in ("access_lines", "log_messages", "relay_events", "shard_records")]
    return access.typed_log(transports.merged_lines(*tables))


def unified_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """One typed log of the valid lines from landed files, broker, relay agents and shards."""
    return merged_log(spark, folder).where("is_valid").select(*access.TYPED_LINE)


def land_unified_log(spark: SparkSession, folder: str, out: str) -> None:
    """Write the typed log and, beside it, the invalid lines with their source, in one pass.

    The folders ``is_valid=true`` and ``is_valid=false`` hold the two.
    """
    merged_log(spark, folder).write.mode("overwrite").partitionBy("is_valid").parquet(out)
