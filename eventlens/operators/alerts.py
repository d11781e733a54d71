"""Site-health alarms over sliding arrival-time windows.

Per window: successes (status 200-299) and failures (500-599).  The verdict is
``NO_TRAFFIC`` with neither, ``LOW_VOLUME`` for 1 to ``min_volume`` of them,
``ALARM`` when there is no success or failures / successes exceeds the threshold,
else ``OK``.  Every window end between the first and last arrival gets a verdict,
empty windows included, so silence is reported rather than skipped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import epoch_seconds, floor_div, from_epoch_seconds
from eventlens.operators.ordered import consecutive_runs, materialize
from eventlens.operators.sliding import sliding_counts

ALARM = "ALARM"
OK = "OK"
LOW_VOLUME = "LOW_VOLUME"
NO_TRAFFIC = "NO_TRAFFIC"


def windowed_outcome_counts(records: DataFrame, ts_col: str = "arrival_ts", window: int = 3, slide: int = 3) -> DataFrame:
    """Lines per outcome in each window; only positive counts are listed."""
    counts = sliding_counts(records, ts_col, ["outcome"], window, slide)
    return counts.select("window_end", "outcome", "count")


def verdict(successes, failures, threshold: float, min_volume: int = 100):
    total = successes + failures
    return (
        F.when(total == 0, F.lit(NO_TRAFFIC))
        .when(total <= min_volume, F.lit(LOW_VOLUME))
        .when((successes == 0) | (failures / successes > F.lit(float(threshold))), F.lit(ALARM))
        .otherwise(F.lit(OK))
    )


def error_ratio_alarms(
    records: DataFrame,
    ts_col: str = "arrival_ts",
    window: int = 3,
    slide: int = 3,
    threshold: float = 0.5,
    min_volume: int = 100,
    clock_rows: DataFrame | None = None,
) -> DataFrame:
    """A verdict for every window end from just after the first arrival to just after the last.

    ``clock_rows`` (default ``records``) gives the first and last arrival; passing the
    unparsed lines spares a parse for that lookup.
    """
    spark: SparkSession = records.sparkSession
    counted = records.where(F.col("outcome").isin("Success", "Failure"))
    counts = (
        sliding_counts(counted, ts_col, ["outcome"], window, slide)
        .groupBy("window_end")
        .agg(
            F.sum(F.when(F.col("outcome") == "Success", F.col("count")).otherwise(0)).alias("successes"),
            F.sum(F.when(F.col("outcome") == "Failure", F.col("count")).otherwise(0)).alias("failures"),
        )
        .withColumn("k", floor_div(F.unix_seconds(F.col("window_end")), slide))
    )
    clock = records if clock_rows is None else clock_rows
    span = clock.agg(F.min(epoch_seconds(F.col(ts_col))).alias("lo"), F.max(epoch_seconds(F.col(ts_col))).alias("hi")).first()
    if span is None or span["lo"] is None:
        empty = "window_end timestamp, successes bigint, failures bigint, verdict string"
        return spark.createDataFrame([], empty)
    k_first = span["lo"] // slide + 1
    k_last = span["hi"] // slide + 1
    # Every window end, generated in parallel; the join keeps windows without traffic.
    ends = spark.range(k_first, k_last + 1).withColumnRenamed("id", "k")
    joined = ends.join(counts.drop("window_end"), on="k", how="left")
    s = F.coalesce(F.col("successes"), F.lit(0)).cast("bigint")
    f = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return joined.select(
        from_epoch_seconds(F.col("k") * slide).alias("window_end"),
        s.alias("successes"),
        f.alias("failures"),
        verdict(s, f, threshold, min_volume).alias("verdict"),
    )


def verdict_runs(alarms: DataFrame, wanted: str, slide: int = 3) -> DataFrame:
    """Maximal runs of consecutive window ends (at the slide) whose verdict is ``wanted``.

    Gives run_start_end (first window end), run_end (last window end), windows and the
    summed successes and failures of the run.
    """
    hits = alarms.where(F.col("verdict") == wanted).withColumn("k", floor_div(F.unix_seconds(F.col("window_end")), slide))
    runs = consecutive_runs(hits, "k")
    return runs.groupBy("run_id").agg(
        F.min("window_end").alias("first_end"),
        F.max("window_end").alias("last_end"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("successes").cast("bigint").alias("successes"),
        F.sum("failures").cast("bigint").alias("failures"),
    )


def outage_periods(alarms: DataFrame, window: int = 3, slide: int = 3) -> DataFrame:
    """Runs of no-traffic windows as outage periods with start, end and length."""
    runs = verdict_runs(alarms, NO_TRAFFIC, slide)
    return runs.select(
        F.timestamp_seconds(F.unix_seconds(F.col("first_end")) - window).alias("outage_start"),
        F.col("last_end").alias("outage_end"),
        F.col("windows").cast("bigint").alias("windows"),
    )


def alarm_episodes(alarms: DataFrame, window: int = 3, slide: int = 3) -> DataFrame:
    """Runs of alarm windows as episodes with their request totals."""
    runs = verdict_runs(alarms, ALARM, slide)
    return runs.select(
        F.timestamp_seconds(F.unix_seconds(F.col("first_end")) - window).alias("episode_start"),
        F.col("last_end").alias("episode_end"),
        F.col("windows").cast("bigint").alias("windows"),
        "successes",
        "failures",
    )


CALLS = "sent bigint, kind string, successes bigint, failures bigint, held_back bigint"


def held_back_calls(alarms: DataFrame, pause: int = 1800, slide: int = 3, free_from: dict[str, int] | None = None, day: int = 86400) -> DataFrame:
    """:data:`CALLS`: the windows that send a message, and how many each of them holds back.

    ``sent`` counts slides since the epoch.  ``free_from`` gives the first slide at which a
    kind may send again; windows held back by an earlier message come as a row of that
    message without successes and failures.

    Whether a window sends depends on the last message, and so on all windows before.  Still
    days are worked on in parallel: what an earlier day leaves behind is only the slide from
    which sending is free again, at most one pause ahead.  So each day first works out where
    it would end for every such beginning, these answers (one row per day and kind) are
    chained, and then each day sends its messages.
    """
    wait = -(-int(pause) // slide)
    width = max(day // slide, wait)
    calls = materialize(
        alarms.where(F.col("verdict").isin(ALARM, NO_TRAFFIC)).select(
            F.col("verdict").alias("kind"), floor_div(F.unix_seconds("window_end"), slide).alias("k"), "successes", "failures"
        ).withColumn("day", floor_div(F.col("k"), width))
    )

    def outcomes(rows: pd.DataFrame) -> pd.DataFrame:
        # An earlier message holds back no more than one pause of these calls.
        times = np.sort(rows["k"].to_numpy())
        free = times[0] + np.arange(wait + 1)
        while len(open_ := np.flatnonzero(free <= times[-1])):
            free[open_] = times[np.searchsorted(times, free[open_])] + wait
        return pd.DataFrame({"kind": rows["kind"].iloc[:1].tolist(), "day": rows["day"].iloc[:1].tolist(), "first": times[:1], "free": [free]})

    def chain(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        free, begins = (free_from or {}).get(days["kind"].iloc[0], 0), []
        for first, after in zip(days["first"], days["free"]):
            begins.append(free)
            free = after[max(0, free - first)]
        return pd.DataFrame({"kind": days["kind"], "day": days["day"], "free": begins})

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("k")
        times, free, sent = rows["k"].to_numpy(), rows["free"].iloc[0], []
        begin = free - wait
        while free <= times[-1]:
            sent.append(int(np.searchsorted(times, free)))
            free = times[sent[-1]] + wait
        out = rows.iloc[sent][["k", "kind", "successes", "failures"]].rename(columns={"k": "sent"})
        out["held_back"] = np.diff([*sent, len(times)]) - 1
        held = sent[0] if sent else len(times)
        before = pd.DataFrame({"sent": [begin], "kind": rows["kind"].iloc[:1].tolist(), "successes": [None], "failures": [None], "held_back": [held]})
        return pd.concat([before.astype({"successes": "Int64", "failures": "Int64"}), out]) if held else out

    # At most one row per slide of a day.
    ends = calls.groupBy("kind", "day").applyInPandas(outcomes, "kind string, day bigint, first bigint, free array<bigint>")
    begins = ends.groupBy("kind").applyInPandas(chain, "kind string, day bigint, free bigint")
    sent = calls.join(begins, ["kind", "day"]).groupBy("kind", "day").applyInPandas(send, CALLS)
    return sent.groupBy("sent", "kind").agg(*[F.sum(c).alias(c) for c in ("successes", "failures", "held_back")])


def alarm_notifications(alarms: DataFrame, pause: int = 1800, slide: int = 3) -> DataFrame:
    """The alarm and no-traffic windows that send a message: none of the same kind was sent
    less than ``pause`` seconds before.  ``held_back`` windows kept quiet after it."""
    calls = held_back_calls(alarms, pause, slide)
    return calls.select(from_epoch_seconds(F.col("sent") * slide).alias("sent_at"), "kind", "successes", "failures", "held_back")
