"""Operators on short posts: projection, rendering, tokens, hashtags, words and lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import is_hashtag, post_tokens, render_post, utf16_length
from eventlens.functions.timecols import truncate_to_hour
from eventlens.operators.ordered import top_k


def flatten_posts(feed: DataFrame) -> DataFrame:
    """Posts with the author's name lifted to ``user_name`` (NULL when user or name is NULL)."""
    return feed.select("post_id", "created_at", "arrival_ts", F.col("user.name").alias("user_name"), "text", "lang")


def format_posts(feed: DataFrame) -> DataFrame:
    """Text unchanged and the post rendered as ``[author]: text``."""
    return feed.select("post_id", "text", render_post(F.col("user.name"), F.col("text")).alias("rendered"))


def tokens(feed: DataFrame, keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """One row per token with its position from 0 within the post."""
    return feed.select(*keep, F.posexplode(post_tokens(F.col("text"))).alias("position", "token"))


def hashtags(tokens_df: DataFrame, keep: tuple[str, ...] = ("post_id", "position")) -> DataFrame:
    """Tokens starting with ``#``, lower-cased; punctuation and a lone ``#`` are kept."""
    return tokens_df.where(is_hashtag(F.col("token"))).select(*keep, F.lower(F.col("token")).alias("hashtag"))


def words(tokens_df: DataFrame, keep: tuple[str, ...] = ("post_id", "position")) -> DataFrame:
    """All other tokens, lower-cased; the empty token is a word and there are no stop words."""
    return tokens_df.where(~is_hashtag(F.col("token"))).select(*keep, F.lower(F.col("token")).alias("word"))


def lengths(feed: DataFrame, keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """Length of each post in UTF-16 code units; NULL text gives NULL."""
    return feed.select(*keep, utf16_length(F.col("text")).alias("length"))


def hourly_hashtag_counts(feed: DataFrame) -> DataFrame:
    """Hashtag use per hour of posting time (tumbling one-hour windows of ``created_at``)."""
    tags = hashtags(tokens(feed, keep=("created_at",)), keep=("created_at",))
    return tags.groupBy(truncate_to_hour(F.col("created_at")).alias("window_start"), "hashtag").agg(
        F.count(F.lit(1)).alias("count")
    )


def related_hashtags(feed: DataFrame, k: int = 10) -> DataFrame:
    """For each hashtag, the ``k`` hashtags used most in the same posts, by shared posts over posts with either.

    A post counts once however often it is delivered, and a hashtag once per post.  Every
    pair of a post is counted in one direction only, and summed within tasks first, so a
    hashtag in a third of all posts leaves a task as one row per partner.
    """
    tokens_of = F.filter(post_tokens(F.col("text")), is_hashtag)
    tags = F.array_sort(F.array_distinct(F.transform(tokens_of, F.lower)))
    posts = feed.select("post_id", tags.alias("tags")).where(F.size("tags") > 0).dropDuplicates(["post_id"])
    used = posts.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").agg(F.count(F.lit(1)).alias("used"))
    firsts = posts.select(F.posexplode("tags").alias("at", "one"), "tags").where(F.col("at") + 1 < F.size("tags"))
    pairs = firsts.select("one", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("other"))
    both = pairs.groupBy("one", "other").agg(F.count(F.lit(1)).alias("posts"))
    for side in ("one", "other"):
        both = both.join(used.select(F.col("hashtag").alias(side), F.col("used").alias(f"{side}_used")), side)
    alike = both.withColumn("similarity", F.col("posts") / (F.col("one_used") + F.col("other_used") - F.col("posts")))
    ways = F.array(*[F.struct(F.col(a).alias("hashtag"), F.col(b).alias("related")) for a, b in (("one", "other"), ("other", "one"))])
    each = alike.select(F.inline(ways), "posts", "similarity")
    return top_k(each, ["hashtag"], [F.desc("similarity"), F.asc("related")], k).select("hashtag", "rank", "related", "posts", "similarity")
