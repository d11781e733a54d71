"""Sliding-window counts and trending keys without copying rows per window.

Windows last ``size`` seconds and end at every epoch multiple of ``slide``
seconds, covering ``[end - size, end)``.  A row at second ``p`` is in the windows
whose index ``k`` (end = k * slide) runs from ``floor(p / slide) + 1`` to
``floor((p + size) / slide)``.

Spark's ``window()`` copies each row ``size / slide`` times (300 for a 300 s
window sliding every second).  Here rows are first counted per (key, second);
each count becomes a ``+c`` event where its window range starts and a ``-c``
event where it ends.  A running sum over a key's events gives its count as a
step function, and only the steps with a positive count are expanded into
window rows, so the work is proportional to the output, not to ``size / slide``
times the input.  Events are cut at buckets of ``bucket_seconds`` so that one
hot key is spread over many time buckets instead of one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import epoch_seconds, floor_div, from_epoch_seconds
from eventlens.operators.ordered import materialize, top_k


def _check(size: int, slide: int) -> None:
    if int(size) != size or int(slide) != slide or size <= 0 or slide <= 0:
        raise ValueError("window size and slide must be positive whole seconds")


def pane_counts(rows: DataFrame, ts_col: str, key_cols: Sequence[str]) -> DataFrame:
    """Rows counted per key and whole epoch second (``pane``); partial aggregation applies."""
    return rows.groupBy(*key_cols, epoch_seconds(F.col(ts_col)).alias("pane")).agg(F.count(F.lit(1)).alias("c"))


def level_steps(
    panes: DataFrame,
    key_cols: Sequence[str],
    size: int,
    slide: int,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Each key's window count as steps: (keys, bucket, t, t_next, level, bucket_start, bucket_end).

    The key counts ``level`` in every window index k with t <= k < t_next; steps never
    cross a time bucket, which spans the window indexes from ``bucket_start`` to before ``bucket_end``.
    """
    _check(size, slide)
    keys = list(key_cols)
    width = max(1, math.ceil(max(int(bucket_seconds or 0), size, 300) / slide))
    p = F.col("pane")
    k_lo = floor_div(p, slide) + 1
    k_hi = floor_div(p + size, slide)
    ranged = panes.select(*keys, "c", k_lo.alias("k_lo"), k_hi.alias("k_hi")).where(F.col("k_lo") <= F.col("k_hi"))
    pieces = ranged.select(
        *keys,
        "c",
        "k_lo",
        "k_hi",
        F.explode(F.sequence(floor_div(F.col("k_lo"), width), floor_div(F.col("k_hi"), width))).alias("bucket"),
    )
    start = F.greatest(F.col("k_lo"), F.col("bucket") * width)
    end = F.least(F.col("k_hi") + 1, (F.col("bucket") + 1) * width)
    events = pieces.select(
        *keys,
        "bucket",
        F.explode(
            F.array(
                F.struct(start.alias("t"), F.col("c").alias("delta")),
                F.struct(end.alias("t"), (-F.col("c")).alias("delta")),
            )
        ).alias("e"),
    ).select(*keys, "bucket", "e.t", "e.delta")
    # One shuffle serves both the step sums and the running window: rows are clustered by
    # (key, bucket), which satisfies grouping by (key, bucket, t).  Panes are already
    # counted, so a partial aggregate before this shuffle would save little.  The stage
    # after it expands each step into up to ``size / slide`` window rows, so the partition
    # count is set explicitly: adaptive execution would size it by the small shuffle and
    # leave the expansion to a few tasks.
    parts = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = events.repartition(parts, *keys, "bucket").groupBy(*keys, "bucket", "t").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy(*keys, "bucket").orderBy("t")
    level = steps.select(
        *keys,
        "bucket",
        "t",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("level"),
        F.lead("t").over(w).alias("t_next"),
    ).where((F.col("level") > 0) & F.col("t_next").isNotNull())
    return level.select("*", (F.col("bucket") * width).alias("bucket_start"), ((F.col("bucket") + 1) * width).alias("bucket_end"))


def indexed_counts(
    panes: DataFrame,
    key_cols: Sequence[str],
    size: int,
    slide: int,
    bucket_seconds: int | None = None,
    count_col: str = "count",
) -> DataFrame:
    """Per-window counts from (keys, pane, c) rows as (k, keys, count), window end = k * slide."""
    level = level_steps(panes, key_cols, size, slide, bucket_seconds)
    return level.select(
        F.explode(F.sequence(F.col("t"), F.col("t_next") - 1)).alias("k"), *key_cols, F.col("level").cast("bigint").alias(count_col)
    )


def _with_bounds(indexed: DataFrame, size: int, slide: int) -> DataFrame:
    end_s = F.col("k") * slide
    rest = [c for c in indexed.columns if c != "k"]
    return indexed.select(
        from_epoch_seconds(end_s - size).alias("window_start"), from_epoch_seconds(end_s).alias("window_end"), *rest
    )


def counts_from_panes(
    panes: DataFrame,
    key_cols: Sequence[str],
    size: int,
    slide: int,
    bucket_seconds: int | None = None,
    count_col: str = "count",
) -> DataFrame:
    """Per-window counts from (keys, pane, c) rows; one row per (window, key) with count > 0."""
    return _with_bounds(indexed_counts(panes, key_cols, size, slide, bucket_seconds, count_col), size, slide)


def sliding_counts(
    rows: DataFrame, ts_col: str, key_cols: Sequence[str], size: int = 300, slide: int = 1, count_col: str = "count"
) -> DataFrame:
    """Rows per key in every window; only positive counts are listed."""
    return counts_from_panes(pane_counts(rows, ts_col, key_cols), key_cols, size, slide, count_col=count_col)


def rank_windows(counts: DataFrame, key_col: str, k: int = 10, count_col: str = "count") -> DataFrame:
    """Top ``k`` keys per window by count, ties to the key first in binary order."""
    ranked = top_k(counts, ["window_end"], [F.col(count_col).desc(), F.col(key_col).asc()], k)
    return ranked.select("window_start", "window_end", "rank", key_col, count_col)


#: Tasks among which the steps of one bucket are dealt to meet its least rank level.
_SPREAD = 32


def contenders(steps: DataFrame, key_col: str, k: int) -> DataFrame:
    """The steps without those of keys that rank among the first ``k`` in no window of their bucket.

    ``steps`` carry the lowest and highest level of their key in the bucket (``low`` is 0 if
    the key is ever absent).  At least ``k`` keys always stand at the ``k``-th largest ``low``
    or above it, so a key that never reaches that level can't be listed.
    """
    lows = steps.where("low > 0").select("bucket", key_col, "low").distinct()
    least = (
        top_k(lows, ["bucket"], [F.col("low").desc()], k)
        .groupBy("bucket")
        .agg(F.min("low").alias("least"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == k)
        .select("bucket", "least", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("part"))
    )
    dealt = steps.withColumn("part", F.pmod(F.xxhash64(key_col), F.lit(_SPREAD)).cast("int"))
    kept = dealt.join(least, ["bucket", "part"], "left").where(F.col("least").isNull() | (F.col("high") >= F.col("least")))
    return kept.select(steps.columns)


def top_k_from_panes(panes: DataFrame, key_col: str, size: int, slide: int, k: int = 10) -> DataFrame:
    """Top ``k`` keys per window from (key, pane, c) rows.

    Keys that can't rank in any window of a time bucket are dropped first (:func:`contenders`).
    Counts change only where some key's step starts or ends, so windows are ranked only
    at those change points; each ranking then holds until the bucket's next change point
    and is expanded over the windows in between.  A bucket has at most its width of change
    points, whatever the data volume, and with sparse traffic far fewer windows are ranked
    than exist.  Window bounds are built only for the rows that survive the limit.
    """
    # Steps feed both the change points and the join; written once, the raw input is read
    # once.  Read back as a few small files, they are spread again before the expansion.
    parts = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = Window.partitionBy(key_col, "bucket")
    always = F.sum(F.col("t_next") - F.col("t")).over(whole) == F.col("bucket_end") - F.col("bucket_start")
    levels = level_steps(panes, [key_col], size, slide).select(
        "*", F.max("level").over(whole).alias("high"), F.when(always, F.min("level").over(whole)).otherwise(0).alias("low")
    )
    steps = materialize(contenders(materialize(levels), key_col, k)).repartition(parts, key_col, "bucket")
    points = (
        steps.select("bucket", "bucket_end", F.explode(F.array("t", "t_next")).alias("p"))
        .where(F.col("p") < F.col("bucket_end"))
        .groupBy("bucket", "bucket_end")
        .agg(F.array_sort(F.collect_set("p")).alias("pts"))
    )
    spans = points.select(
        "bucket",
        F.transform(
            "pts",
            lambda p, i: F.struct(
                p.alias("e"), F.coalesce(F.try_element_at("pts", i + 2), F.col("bucket_end")).alias("e_next")
            ),
        ).alias("spans"),
    )
    at_points = steps.join(spans, on="bucket", how="inner").select(
        key_col,
        F.col("level").cast("bigint").alias("count"),
        F.explode(F.filter("spans", lambda x: (x["e"] >= F.col("t")) & (x["e"] < F.col("t_next")))).alias("span"),
    )
    ranked = top_k(
        at_points.select(key_col, "count", "span.e", "span.e_next"), ["e"], [F.col("count").desc(), F.col(key_col).asc()], k
    )
    expanded = ranked.select(F.explode(F.sequence(F.col("e"), F.col("e_next") - 1)).alias("k"), "rank", key_col, "count")
    return _with_bounds(expanded, size, slide).select("window_start", "window_end", "rank", key_col, "count")


def sliding_top_k(
    rows: DataFrame, ts_col: str, key_col: str, size: int = 300, slide: int = 1, k: int = 10
) -> DataFrame:
    """Trending keys: the ``k`` most frequent keys of every sliding window."""
    return top_k_from_panes(pane_counts(rows, ts_col, [key_col]), key_col, size, slide, k)


def approx_sliding_top_k(
    rows: DataFrame,
    ts_col: str,
    key_col: str,
    size: int = 300,
    slide: int = 1,
    k: int = 10,
    epsilon: float = 0.001,
) -> DataFrame:
    """Trending keys with a bounded count error, for rates where exact windows cost too much.

    In every one-second pane a key whose count is at most ``epsilon`` times the pane's
    line count is dropped before windowing.  A window's estimate therefore undercounts
    by at most ``epsilon`` times the window's line count N, and the top ``k`` by
    estimate lists every key whose true count exceeds T + 2 epsilon N and none below
    T - 2 epsilon N (T the true k-th count).  Each pane keeps at most 1/epsilon keys,
    so the windowed state no longer grows with the number of rare keys.
    """
    panes = pane_counts(rows, ts_col, [key_col])
    pane_total = F.sum("c").over(Window.partitionBy("pane"))
    kept = panes.withColumn("pane_total", pane_total).where(F.col("c") > F.lit(float(epsilon)) * F.col("pane_total"))
    return top_k_from_panes(kept.drop("pane_total"), key_col, size, slide, k).drop("rank")
