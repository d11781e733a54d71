"""Clickstream sessions per client address, split by an idle gap.

A session is a maximal run of a key's requests, each at most ``gap`` after the
previous one (exactly ``gap`` stays in).  Per session: first and last time,
length in requests, the URLs of its first ten requests in order (repeats kept),
and success, redirect and error counts.

Plan, built for one address sending a large share of all traffic:

1. Requests are reduced per (key, pane), a pane being ``gap`` long.  Two
   requests in one pane are less than ``gap`` apart, so a session can only break
   between panes.  Counts use partial aggregation; the first ten URLs use a
   ``row_number() <= 10`` filter that Spark applies on the map side too.
2. Sessions are found over the panes of each key, whose number grows with the
   time span, not with the traffic.
3. Each session sums its panes and keeps the first ten URLs from the few panes
   that precede its tenth request.

A NULL key is a key of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import MICROS, floor_div
from eventlens.operators.ordered import top_k

_KN = "__key_null"
_KV = "__key_value"


def _keyed(records: DataFrame, key_col: str) -> DataFrame:
    # NULL-safe grouping and joining: a non-null value plus a null flag.
    return records.withColumn(_KN, F.col(key_col).isNull()).withColumn(_KV, F.coalesce(F.col(key_col), F.lit("")))


def _pane_summaries(records: DataFrame, pane: F.Column, max_urls: int) -> DataFrame:
    keys = [_KN, _KV, "pane"]
    staged = records.withColumn("pane", pane)
    totals = staged.groupBy(*keys).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n"),
        F.sum("success").alias("successes"),
        F.sum("redirect").alias("redirects"),
        F.sum("error").alias("errors"),
    )
    firsts = (
        top_k(staged, keys, [F.col("ts").asc(), F.col("tie").asc()], max_urls, rank_col="__r")
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("ts", "tie", "url")).alias("firsts"))
    )
    return totals.join(firsts, on=keys, how="inner")


def _session_rows(panes: DataFrame, max_urls: int) -> DataFrame:
    keys = [_KN, _KV, "sid"]
    return panes.groupBy(*keys).agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("n").cast("bigint").alias("session_length"),
        F.transform(
            F.slice(
                F.array_sort(F.flatten(F.collect_list(F.when(F.size("firsts") > 0, F.col("firsts"))))), 1, max_urls
            ), lambda x: x["url"]
        ).alias("click_stream"),
        F.sum("successes").cast("bigint").alias("successes"),
        F.sum("redirects").cast("bigint").alias("redirects"),
        F.sum("errors").cast("bigint").alias("errors"),
    )


def sessionize(records: DataFrame, key_col: str = "ip", gap_seconds: int = 1800, max_urls: int = 10) -> DataFrame:
    """Sessions from records with columns key, ``ts``, ``tie``, ``url``, ``success``, ``redirect``, ``error``.

    Rows are ordered by (ts, tie); ``tie`` must be unique (such as a line id).
    """
    keyed = _keyed(records, key_col)
    gap_us = int(gap_seconds) * MICROS
    panes = _pane_summaries(keyed, floor_div(F.unix_micros(F.col("ts")), gap_us), max_urls)
    by_key = Window.partitionBy(_KN, _KV).orderBy("pane")
    prev_last = F.lag("last_ts").over(by_key)
    starts = F.when(
        prev_last.isNull() | (F.unix_micros(F.col("first_ts")) - F.unix_micros(prev_last) > F.lit(gap_us)), 1
    ).otherwise(0)
    with_sid = panes.withColumn("__new", starts).withColumn(
        "sid", F.sum("__new").over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    )
    # Only panes that start before the session's tenth request can hold its first URLs.
    before = F.sum("n").over(
        Window.partitionBy(_KN, _KV, "sid").orderBy("pane").rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = with_sid.withColumn(
        "firsts",
        F.when(F.coalesce(before, F.lit(0)) < max_urls, F.col("firsts")).otherwise(
            F.array().cast("array<struct<ts:timestamp,tie:bigint,url:string>>")
        ),
    )
    sessions = _session_rows(trimmed, max_urls)
    return sessions.select(
        F.when(~F.col(_KN), F.col(_KV)).alias(key_col),
        "session_start",
        "session_end",
        "session_length",
        "click_stream",
        "successes",
        "redirects",
        "errors",
    )


def click_streams(records: DataFrame, key_col: str = "ip", max_urls: int = 10) -> DataFrame:
    """One session per key over the whole input, with no timeout."""
    keyed = _keyed(records, key_col)
    panes = _pane_summaries(keyed, F.lit(0).cast("bigint"), max_urls).withColumn("sid", F.lit(0))
    sessions = _session_rows(panes, max_urls)
    return sessions.select(
        F.when(~F.col(_KN), F.col(_KV)).alias(key_col),
        "session_length",
        "click_stream",
        "successes",
        "redirects",
        "errors",
    )


def live_sessions(sessions: DataFrame, as_of, gap_seconds: int = 1800) -> DataFrame:
    """Sessions whose last request is at most ``gap`` before ``as_of`` (a column or timestamp)."""
    limit = F.timestamp_micros(F.unix_micros(as_of) - F.lit(int(gap_seconds) * MICROS))
    return sessions.where(F.col("session_end") >= limit)


def length_histogram(sessions: DataFrame) -> DataFrame:
    """Number of sessions of each length."""
    return sessions.groupBy("session_length").agg(F.count(F.lit(1)).alias("sessions"))


def page_transitions(records: DataFrame, key_col: str = "ip", gap_seconds: int = 1800) -> DataFrame:
    """How often each page follows another directly within a session, and its share of all that follows.

    Requests are put in order within panes of one gap, so a hot key is spread over as many
    tasks as it has panes.  Only the first and last request of each pane are then compared
    across panes.  A NULL key has no sessions.
    """
    gap_us = int(gap_seconds) * MICROS
    panes = records.where(F.col(key_col).isNotNull()).select(
        F.col(key_col).alias("key"), floor_div(F.unix_micros(F.col("ts")), gap_us).alias("pane"), "ts", "tie", "url"
    )
    in_pane = Window.partitionBy("key", "pane").orderBy("ts", "tie")
    lined = panes.select(
        "key", "ts", "tie", "url",
        F.lag(F.struct("url")).over(in_pane).alias("before"),
        F.lead(F.struct("url")).over(in_pane).isNull().alias("is_last"),
    )
    within = lined.where(F.col("before").isNotNull()).select(F.col("before.url").alias("from_url"), F.col("url").alias("to_url"))
    ends = lined.where(F.col("before").isNull() | F.col("is_last"))
    earlier = F.lag(F.struct("ts", "url")).over(Window.partitionBy("key").orderBy("ts", "tie"))
    across = ends.select("ts", "url", F.col("before").isNull().alias("is_first"), earlier.alias("earlier")).where(
        F.col("is_first") & (F.unix_micros("ts") - F.unix_micros("earlier.ts") <= gap_us)
    )
    pairs = within.unionByName(across.select(F.col("earlier.url").alias("from_url"), F.col("url").alias("to_url")))
    counts = pairs.groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("transitions"))
    totals = counts.groupBy("from_url").agg(F.sum("transitions").alias("all"))
    return counts.join(totals, "from_url").select("from_url", "to_url", "transitions", (F.col("transitions") / F.col("all")).alias("share"))
