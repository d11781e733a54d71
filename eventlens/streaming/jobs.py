"""Ready-to-start streaming jobs: source, operators and sink wired together.

Each function takes a streaming DataFrame (or what is needed to open one), folders for
state and the checkpoint, and returns the started :class:`StreamingQuery`.  The line
sources are interchangeable: landed files (:func:`eventlens.sources.tables.stream_table`,
:func:`eventlens.streaming.logs.text_file_lines`), a broker, a sharded stream or a relay
agent once decoded (:mod:`eventlens.sources.transports`), or the tailing file source.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import is_hashtag, post_tokens
from eventlens.operators import access
from eventlens.plans.access import session_records
from eventlens.sources import transports
from eventlens.streaming import learning as stream_learning
from eventlens.streaming import logs, posts, sessions


def hourly_status_counts(lines: DataFrame, checkpoint: str, sink: str = "console", trigger: str = "1 second") -> StreamingQuery:
    """Complete hourly status counts after every micro-batch, in window order."""
    return logs.start(logs.hourly_status_counts(lines), checkpoint, "complete", trigger, sink=sink)


def hourly_status_counts_watermarked(lines: DataFrame, checkpoint: str, delay: str = "10 minutes", sink: str = "console",
                                     trigger: str = "1 second") -> StreamingQuery:
    """Each closed hour once, dropping lines later than ``delay`` behind the watermark."""
    return logs.start(logs.hourly_status_counts_watermarked(lines, delay), checkpoint, "append", trigger, sink=sink)


def top_urls(lines: DataFrame, state: str, checkpoint: str, clock: str = "arrival_ts", size: int = 300, slide: int = 1,
             trigger: str = "1 second", show: bool = True) -> StreamingQuery:
    """Trending URLs over sliding arrival-time windows, printed after each slide."""
    handler = logs.SlidingTopK(state, "url", size=size, slide=slide, show=show)
    return logs.start(logs.strict_urls(lines, clock), checkpoint, trigger=trigger, foreach_batch=handler)


def decoded_top_urls(decoded: DataFrame, clock: str, state: str, checkpoint: str, trigger: str = "1 second") -> StreamingQuery:
    """Trending URLs over transport lines (column ``line``) with their own clock column."""
    lines = decoded.select(F.col(clock).alias("arrival_ts"), F.col("line").alias("value"))
    return top_urls(lines, state, checkpoint, trigger=trigger)


def error_ratio_alarms(lines: DataFrame, state: str, checkpoint: str, window: int = 3, threshold: float = 0.5,
                       heartbeat: bool = True, trigger: str = "3 seconds") -> StreamingQuery:
    """A verdict at every slide; heartbeat rows keep verdicts coming while no line arrives."""
    parsed = access.request_columns(access.parse_access_log(lines, event_time=False)).select("arrival_ts", "outcome")
    if heartbeat:
        parsed = parsed.unionByName(logs.heartbeat(lines.sparkSession))
    handler = logs.OutcomeAlarms(state, window=window, threshold=threshold)
    return logs.start(parsed, checkpoint, trigger=trigger, foreach_batch=handler)


def alarm_messages(lines: DataFrame, state: str, checkpoint: str, deliver=None, pause: int = 1800, window: int = 3, threshold: float = 0.5,
                   heartbeat: bool = True, trigger: str = "3 seconds") -> StreamingQuery:
    """Send alarms to people through ``deliver``, one of each kind within ``pause`` seconds."""
    parsed = access.request_columns(access.parse_access_log(lines, event_time=False)).select("arrival_ts", "outcome")
    if heartbeat:
        parsed = parsed.unionByName(logs.heartbeat(lines.sparkSession))
    handler = logs.AlarmMessages(logs.OutcomeAlarms(state, window=window, threshold=threshold), state, deliver, pause)
    return logs.start(parsed, checkpoint, trigger=trigger, foreach_batch=handler)


def unified_access_log(files: DataFrame, messages: DataFrame, events: DataFrame, records: DataFrame, table: str, checkpoint: str,
                       within: str = "1 hour", trigger: str = "1 second") -> StreamingQuery:
    """One typed log of all transports; a delivery repeated ``within`` that time counts once."""
    merged = transports.merged_lines(files, messages, events, records, within)
    return logs.start(merged, checkpoint, trigger=trigger, foreach_batch=logs.UnifiedLog(table))


def agent_counts_json_archive(lines: DataFrame, archive: str, counts: str, checkpoint: str, heartbeat: bool = True,
                              trigger: str = "1 second") -> StreamingQuery:
    """A JSON folder and agent counts for every batch; heartbeat rows give a folder to batches without lines too."""
    lines = lines.select("value", F.lit(False).alias("beat"))
    if heartbeat:
        lines = lines.unionByName(logs.heartbeat(lines.sparkSession).select(F.lit(None).cast("string").alias("value"), F.lit(True).alias("beat")))
    return logs.start(lines, checkpoint, trigger=trigger, foreach_batch=logs.AgentCountArchive(archive, counts))


def latest_request_upsert(lines: DataFrame, table: str, initial: DataFrame, ledger: str, checkpoint: str,
                          trigger: str = "10 seconds") -> StreamingQuery:
    handler = logs.LatestRequestUpsert(table, initial, ledger)
    return logs.start(lines, checkpoint, trigger=trigger, foreach_batch=handler)


def ip_sessions(lines: DataFrame, table: str, checkpoint: str, gap_seconds: int = 1800, trigger: str = "1 second",
                show: bool = False) -> StreamingQuery:
    """Per-address session state with an idle timeout; live sessions listed after each batch."""
    parsed = access.request_columns(access.parse_access_log(lines, event_time=False))
    changes = sessions.sessions_stream(session_records(parsed), gap_seconds)
    return logs.start(changes, checkpoint, "update", trigger, foreach_batch=sessions.SessionSnapshot(table, show=show, gap_seconds=gap_seconds))


def post_preview(spark: SparkSession, landing: str, checkpoint: str, n: int = 10, trigger: str = "1 second") -> StreamingQuery:
    return logs.start(posts.post_stream(spark, landing), checkpoint, trigger=trigger, foreach_batch=posts.preview(n))


def running_post_length_stats(spark: SparkSession, landing: str, checkpoint: str, sink: str = "console",
                              trigger: str = "1 second") -> StreamingQuery:
    return logs.start(posts.running_length_stats(posts.post_stream(spark, landing)), checkpoint, "complete", trigger, sink=sink)


def capped_post_archive(spark: SparkSession, landing: str, archive: str, ledger: str, checkpoint: str, cap: int = 1000,
                        trigger: str = "1 second", poll_seconds: float = 1.0, escape_newlines: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Archive post text batch by batch and stop the query once more than ``cap`` are saved."""
    handler = posts.CappedTextArchive(archive, ledger, cap, escape_newlines)
    feed = posts.post_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    query = logs.start(feed, checkpoint, trigger=trigger, foreach_batch=handler)

    def stop_when_done() -> None:
        while query.isActive:
            if handler.done:
                query.stop()
                return
            query.awaitTermination(poll_seconds)

    threading.Thread(target=stop_when_done, daemon=True).start()
    return query


def trending_tokens(spark: SparkSession, landing: str, state: str, checkpoint: str, hashtags: bool = True,
                    size: int = 300, slide: int = 1, trigger: str = "1 second") -> StreamingQuery:
    """Trending hashtags (300 s every 1 s) or words (use size=30, slide=4, trigger="2 seconds")."""
    feed = posts.post_stream(spark, landing)
    toks = feed.select("arrival_ts", F.explode(post_tokens(F.col("text"))).alias("token"))
    picked = toks.where(is_hashtag(F.col("token")) if hashtags else ~is_hashtag(F.col("token")))
    handler = logs.SlidingTopK(state, "token", size=size, slide=slide, show=True)
    return logs.start(picked.select("arrival_ts", F.lower("token").alias("token")), checkpoint, trigger=trigger, foreach_batch=handler)


def kmeans_train(points: DataFrame, model: str, seeds: DataFrame, checkpoint: str, trigger: str = "1 second") -> StreamingQuery:
    """Streaming k-means over a stream of ``features`` rows; a model version per batch."""
    return logs.start(points, checkpoint, trigger=trigger, foreach_batch=stream_learning.KMeansTrainer(model, seeds))


def regression_train(points: DataFrame, model: str, checkpoint: str, trigger: str = "1 second") -> StreamingQuery:
    """Streaming regression over a stream of (x, y) rows; a model version per non-empty batch."""
    return logs.start(points, checkpoint, trigger=trigger, foreach_batch=stream_learning.RegressionTrainer(model))


def kmeans_predict(points: DataFrame, model: str, seeds: DataFrame, out: str, checkpoint: str, trigger: str = "1 second",
                   show: bool = True) -> StreamingQuery:
    """Nearest centre of each (line_id, label, features) row under the newest model, printed and written per batch."""
    score = lambda batch: stream_learning.kmeans_predictions(batch, model, seeds)
    return logs.start(points, checkpoint, trigger=trigger, foreach_batch=stream_learning.Predictions(score, out, show))


def regression_predict(points: DataFrame, model: str, out: str, checkpoint: str, trigger: str = "1 second",
                       show: bool = True) -> StreamingQuery:
    """Label and prediction of each (line_id, x, y) row under the newest model, printed and written per batch."""
    score = lambda batch: stream_learning.regression_predictions(batch, model)
    return logs.start(points, checkpoint, trigger=trigger, foreach_batch=stream_learning.Predictions(score, out, show))
