"""Structured Streaming forms of the post jobs: source, preview, running statistics and
the capped text archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import escape_line_breaks, render_post, utf16_length
from eventlens.operators import posts
from eventlens.sources.tables import POST_FEED
from eventlens.streaming import sinks


def post_stream(spark: SparkSession, folder: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts landing in ``folder`` under the declared post schema; nothing is inferred or filtered."""
    reader = spark.readStream.schema(POST_FEED).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return posts.flatten_posts(reader.load(folder))


def post_lines(stream: DataFrame) -> DataFrame:
    """``[author]: text`` lines of a flattened post stream."""
    return stream.select("post_id", "arrival_ts", render_post(F.col("user_name"), F.col("text")).alias("line"))


def preview(n: int = 10):
    """``foreachBatch`` handler printing the first ``n`` posts of each batch by (arrival_ts, post_id)."""

    def show(batch: DataFrame, batch_id: int) -> None:
        sinks.show_head(post_lines(batch).orderBy("arrival_ts", "post_id").select("post_id", "line"), n)

    return show


def running_length_stats(stream: DataFrame) -> DataFrame:
    """Complete-mode running count, total, shortest, longest and integer average length.

    Spark keeps the four running aggregates in the checkpointed state store.
    """
    lengths = stream.where(F.col("text").isNotNull()).select(utf16_length(F.col("text")).alias("length"))
    totals = lengths.agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.sum("length").alias("total_chars"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )
    return totals.withColumn("avg_length", F.floor(F.col("total_chars") / F.col("total_posts")).cast("bigint"))


class CappedTextArchive:
    """``foreachBatch`` handler writing post text batch by batch until more than ``cap`` are saved.

    Empty batches are skipped.  A batch is written (one text file under its batch id)
    while the posts saved before it number at most ``cap``; the handler then reports
    ``done`` and the caller stops the query.  Line breaks inside a post can be escaped.
    """

    def __init__(self, archive_path: str, ledger_path: str, cap: int = 1000, escape_newlines: bool = False):
        self.archive_path, self.ledger_path, self.cap, self.escape = archive_path, ledger_path, cap, escape_newlines
        self.done = False
        self.last_report: tuple[int, int] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        previous = sinks.latest_before(spark, self.ledger_path, batch_id, sinks.LEDGER)
        before = previous.first().running_total if previous is not None else 0
        if before > self.cap:
            self.done = True
            return
        text = F.coalesce(F.col("text"), F.lit("null"))
        if self.escape:
            text = escape_line_breaks(text)
        sinks.write_batch_text(batch.select(text.alias("value")), self.archive_path, batch_id)
        self.last_report = sinks.record_batch_count(batch, self.ledger_path, batch_id)
        if self.last_report[1] > self.cap:
            self.done = True
