"""Operators over arrival batches, the table form of a micro-batch stream.

Batch ``b`` of an interval ``i`` holds the rows with floor(epoch seconds of the
arrival time / i) = b.  On a stored table every micro-batch is visible at once,
so per-batch results are grouped aggregates and running results are distributed
prefix aggregates over the batch index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.timecols import batch_index
from eventlens.operators.ordered import running_aggregates, top_k


def with_batch_id(rows: DataFrame, ts_col: str = "arrival_ts", interval_seconds: int = 1) -> DataFrame:
    return rows.withColumn("batch_id", batch_index(F.col(ts_col), interval_seconds))


def batch_head(rows: DataFrame, order_cols: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows of each batch under ``order_cols``, numbered in ``position``."""
    return top_k(rows, ["batch_id"], [F.col(c).asc() for c in order_cols], n, rank_col="position")


def batch_row_counts(rows: DataFrame) -> DataFrame:
    """Rows per non-empty batch and the running total since the first batch."""
    per_batch = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    running = running_aggregates(per_batch, "batch_id", sums=["rows"])
    return running.select("batch_id", "rows", F.col("running_rows").cast("bigint").alias("running_total"))


def running_length_stats(lengths: DataFrame) -> DataFrame:
    """Running count, total, minimum, maximum and integer average of ``length`` per batch.

    Rows with a NULL length are not counted; batches without a counted row give no row.
    """
    per_batch = (
        lengths.where(F.col("length").isNotNull())
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum("length").alias("chars"),
            F.min("length").alias("shortest"),
            F.max("length").alias("longest"),
        )
    )
    running = running_aggregates(per_batch, "batch_id", sums=["posts", "chars"], mins=["shortest"], maxs=["longest"])
    posts = F.col("running_posts").cast("bigint")
    chars = F.col("running_chars").cast("bigint")
    return running.select(
        "batch_id",
        posts.alias("total_posts"),
        chars.alias("total_chars"),
        F.col("running_shortest").cast("int").alias("min_length"),
        F.col("running_longest").cast("int").alias("max_length"),
        # Exact integer division: subtract the remainder before dividing.
        ((chars - F.pmod(chars, posts)) / posts).cast("bigint").alias("avg_length"),
    )


def capped_batches(rows: DataFrame, cap: int = 1000) -> DataFrame:
    """Batch ids kept by a capture that stops once more than ``cap`` rows are saved.

    Batches are taken in order; a batch is kept while the rows of earlier kept batches
    number at most ``cap``, so the batch that crosses the cap is kept whole.  Returns
    batch_id, rows and running_total of the kept batches: at most ``cap + 1`` rows.
    """
    counts = batch_row_counts(rows)
    return counts.where(F.col("running_total") - F.col("rows") <= cap)
