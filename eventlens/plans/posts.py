"""Jobs over the post feed.  Each takes a session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import render_post
from eventlens.operators import batches, posts, sliding
from eventlens.sources.tables import read_table


def post_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "post_feed")


def post_source(spark: SparkSession, folder: str) -> DataFrame:
    """Posts under the declared schema, author name lifted out, every delivery kept."""
    return posts.flatten_posts(post_feed(spark, folder))


def format_posts(spark: SparkSession, folder: str) -> DataFrame:
    return posts.format_posts(post_feed(spark, folder))


def post_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return posts.tokens(post_feed(spark, folder))


def post_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return posts.hashtags(posts.tokens(post_feed(spark, folder)))


def post_words(spark: SparkSession, folder: str) -> DataFrame:
    return posts.words(posts.tokens(post_feed(spark, folder)))


def post_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return posts.lengths(post_feed(spark, folder))


def hourly_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return posts.hourly_hashtag_counts(post_feed(spark, folder))


def related_hashtags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each hashtag, the ``k`` hashtags most closely tied to it by use in the same posts."""
    return posts.related_hashtags(post_feed(spark, folder), k)


def post_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` posts of each one-second arrival batch as ``[author]: text`` lines."""
    feed = batches.with_batch_id(post_feed(spark, folder))
    head = batches.batch_head(feed, ["arrival_ts", "post_id"], n)
    return head.select("batch_id", "position", "post_id", render_post(F.col("user.name"), F.col("text")).alias("line"))


def capped_post_archive(spark: SparkSession, folder: str, cap: int = 1000) -> DataFrame:
    """Posts of the batches a capped capture keeps: it stops once more than ``cap`` are saved."""
    feed = batches.with_batch_id(post_feed(spark, folder))
    kept = batches.capped_batches(feed, cap).select("batch_id")
    return feed.join(kept, on="batch_id", how="left_semi").select(
        "batch_id", "post_id", F.coalesce(F.col("text"), F.lit("null")).alias("text")
    )


def running_post_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    feed = batches.with_batch_id(post_feed(spark, folder))
    return batches.running_length_stats(posts.lengths(feed, keep=("batch_id",)))


def token_lines(spark: SparkSession, folder: str) -> DataFrame:
    return posts.tokens(post_feed(spark, folder), keep=("arrival_ts",))


def top_hashtags_sliding(spark: SparkSession, folder: str, size: int = 300, slide: int = 1) -> DataFrame:
    tags = posts.hashtags(token_lines(spark, folder), keep=("arrival_ts",)).withColumnRenamed("hashtag", "token")
    return sliding.sliding_top_k(tags, "arrival_ts", "token", size, slide)


def top_words_sliding(spark: SparkSession, folder: str, size: int = 30, slide: int = 4) -> DataFrame:
    w = posts.words(token_lines(spark, folder), keep=("arrival_ts",)).withColumnRenamed("word", "token")
    return sliding.sliding_top_k(w, "arrival_ts", "token", size, slide)
