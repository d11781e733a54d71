"""Tumbling one-hour event-time reports over parsed access lines.

Hours are ``event_ts`` truncated to the hour with epoch arithmetic.  Lines that
fail the pattern or have an unreadable date are left out.  All reports are
partial-then-final hash aggregates; the top-k reports rank with a per-hour
``row_number`` that Spark limits before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.timecols import MICROS, add_seconds, batch_index, floor_div, truncate_to_hour
from eventlens.operators.ordered import materialize, running_aggregates, top_k


def timed(records: DataFrame) -> DataFrame:
    """Valid lines with a readable event time, with their hour in ``window_start``."""
    return records.where(F.col("is_valid") & F.col("event_ts").isNotNull()).withColumn(
        "window_start", truncate_to_hour(F.col("event_ts"))
    )


def status_counts(records: DataFrame) -> DataFrame:
    """Lines per (hour, status as written), ordered by hour then status."""
    counts = timed(records).groupBy("window_start", "status").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "window_start", add_seconds(F.col("window_start"), 3600).alias("window_end"), "status", "count"
    ).orderBy("window_start", "status")


def outcome_totals(records: DataFrame) -> DataFrame:
    """Successes, failures, other lines and failures/successes (NULL without success) per hour."""
    o = F.col("outcome")
    totals = timed(records).groupBy("window_start").agg(
        F.count(F.when(o == "Success", 1)).alias("successes"),
        F.count(F.when(o == "Failure", 1)).alias("failures"),
        F.count(F.when(o == "Other", 1)).alias("others"),
    )
    ratio = F.when(F.col("successes") > 0, F.col("failures").cast("double") / F.col("successes"))
    return totals.select("window_start", "successes", "failures", "others", ratio.alias("ratio"))


def top_keys(records: DataFrame, key_col: str, k: int = 10, count_col: str = "count", alias: str | None = None) -> DataFrame:
    """The ``k`` most frequent keys per hour, ties to the key first in binary order."""
    counts = records.groupBy("window_start", key_col).agg(F.count(F.lit(1)).alias(count_col))
    ranked = top_k(counts, ["window_start"], [F.col(count_col).desc(), F.col(key_col).asc()], k)
    return ranked.select("window_start", "rank", F.col(key_col).alias(alias or key_col), count_col)


def top_urls(records: DataFrame, k: int = 10) -> DataFrame:
    return top_keys(timed(records), "url_strict", k, alias="url")


def top_failing_urls(records: DataFrame, k: int = 10) -> DataFrame:
    failing = timed(records).where(F.col("outcome") == "Failure")
    return top_keys(failing, "url_strict", k, count_col="failures", alias="url")


def top_clients(records: DataFrame, k: int = 10) -> DataFrame:
    """Busiest addresses per hour with their share of the hour's lines (NULL address lines included)."""
    # One aggregate per (hour, address), NULL addresses included, feeds both the ranking and
    # the hour totals, so the lines are read and parsed once.
    counts = timed(records).groupBy("window_start", "ip").agg(F.count(F.lit(1)).alias("requests"))
    per_hour = counts.groupBy("window_start").agg(F.sum("requests").alias("hour_lines"))
    # Lines without an address rank after every address and are dropped after ranking; a
    # filter before it would be pushed below the aggregate and split the two readers.
    order = [F.col("ip").isNull().asc(), F.col("requests").desc(), F.col("ip").asc()]
    ranked = top_k(counts, ["window_start"], order, k).where(F.col("ip").isNotNull())
    return ranked.join(per_hour, on="window_start", how="inner").select(
        "window_start", "rank", "ip", "requests", (F.col("requests") / F.col("hour_lines")).alias("share")
    )


def watermarked_status_counts(
    records: DataFrame, delay_seconds: int = 600, interval_seconds: int = 1, clock: str = "event_instant"
) -> DataFrame:
    """Hourly status counts as an append-mode stream with a watermark emits them.

    Lines are replayed in arrival batches of ``interval_seconds``.  The watermark of a
    batch is the largest ``clock`` time of all earlier batches minus ``delay_seconds``.  A
    line is dropped if its hour has ended by then; any other line counts, however late.  An
    hour is emitted once the watermark after the last batch reaches its end.
    """
    # Few rows per batch, written once: both the watermark and the counts read them.
    counts = materialize(
        records.where(F.col("is_valid") & F.col(clock).isNotNull())
        .groupBy(
            batch_index(F.col("arrival_ts"), interval_seconds).alias("batch_id"),
            truncate_to_hour(F.col(clock)).alias("window_start"),
            "status",
        )
        .agg(F.count(F.lit(1)).alias("count"), F.max(F.unix_micros(F.col(clock))).alias("max_event"))
        .withColumn("window_end", add_seconds(F.col("window_start"), 3600))
    )
    per_batch = materialize(counts.groupBy("batch_id").agg(F.max("max_event").alias("max_event")))
    marks = running_aggregates(per_batch, "batch_id", maxs=["max_event"], inclusive=False, keep_lazy=True).select(
        "batch_id", (F.col("running_max_event") - F.lit(delay_seconds * MICROS)).alias("mark")
    )
    final_mark = per_batch.select(F.max("max_event") - F.lit(delay_seconds * MICROS)).scalar()
    end = F.unix_micros("window_end")
    in_time = counts.join(marks, on="batch_id", how="inner").where((F.col("mark").isNull() | (end > F.col("mark"))) & (end <= final_mark))
    return in_time.groupBy("window_start", "window_end", "status").agg(F.sum("count").alias("count"))


def daily_report(records: DataFrame) -> DataFrame:
    """Requests, visitors, first-time visitors, bytes and server failures per day of ``event_ts``.

    Lines without an address count in everything but the visitors; a size that is not a
    whole number of up to 63 bits adds nothing.
    """
    size = F.when(F.col("bytes").rlike(r"^[0-9]+\z"), F.col("bytes").try_cast("bigint"))
    per_visitor = (
        records.where(F.col("is_valid") & F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("day"), "ip")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum(size).alias("bytes"), F.count_if(F.col("outcome") == "Failure").alias("failures"))
    )
    first = per_visitor.where("ip is not null").groupBy("ip").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("new_visitors"))
    days = per_visitor.groupBy("day").agg(
        F.sum("requests").alias("requests"), F.count("ip").alias("visitors"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes_sent"), F.sum("failures").alias("failures")
    )
    return days.join(first, "day", "left").select(
        "day", "requests", "visitors", F.coalesce("new_visitors", F.lit(0)).alias("new_visitors"), "bytes_sent", "failures"
    )


def arrival_lateness(records: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per arrival hour: lines with a readable instant, how many arrived more than
    ``late_after_seconds`` after their logged instant, and the largest delay in seconds.

    The figures for choosing a watermark delay: a delay below the observed lateness
    drops lines as late.
    """
    lag = F.unix_micros(F.col("arrival_ts")) - F.unix_micros(F.col("event_instant"))
    timed_lines = records.where(F.col("is_valid") & F.col("event_instant").isNotNull())
    counted = timed_lines.groupBy(truncate_to_hour(F.col("arrival_ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(lag > late_after_seconds * MICROS, 1)).alias("late_lines"),
        F.max(lag).alias("max_lag"),
    )
    # The largest delay in whole seconds, rounded down.
    return counted.select("window_start", "lines", "late_lines", floor_div(F.col("max_lag"), MICROS).alias("max_delay_seconds"))


def status_counts_by_server(records: DataFrame) -> DataFrame:
    """Lines per (event-time hour, server, status); the server is the landed file's folder."""
    server = F.substring_index(F.col("file_name"), "/", 1)
    return timed(records).groupBy("window_start", server.alias("server"), "status").agg(F.count(F.lit(1)).alias("count"))
