"""Jobs over landed access lines.  Each takes a session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import logs as L
from eventlens.functions.timecols import batch_index
from eventlens.operators import access, alerts, batches, hourly, replays, sessions, sliding, upsert
from eventlens.sources.tables import read_table

PARSED_COLUMNS = ["line_id", "file_name", "is_valid", *L.LOG_FIELDS, "event_ts"]

# Per-batch agent counts, run as SQL over the batch's request records.
AGENT_COUNTS_SQL = "SELECT batch_id, agent, count(*) AS total FROM {records} GROUP BY batch_id, agent"

# Default user SQL over the request records of each one-second batch: requests per status.
BATCH_STATUS_SQL = "SELECT batch_id, status, count(*) AS requests FROM {batch} GROUP BY batch_id, status"


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_lines")


def parsed_lines(spark: SparkSession, folder: str, event_time: bool = False) -> DataFrame:
    """Every access line parsed, with the request columns derived (and ``event_ts`` if asked)."""
    return access.request_columns(access.parse_access_log(access_lines(spark, folder), event_time=event_time))


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed table of the nine combined-format fields and event time, one row per line."""
    return access.parse_access_log(access_lines(spark, folder)).select(*PARSED_COLUMNS)


def land_parsed_lines(spark: SparkSession, folder: str, out: str) -> None:
    """Write the typed table of valid lines and the quarantine of invalid ones in one pass.

    One write partitioned by ``is_valid``: valid lines keep their typed fields, invalid
    lines keep their raw text with file name and line id.  Read the two halves back with
    :func:`read_typed_lines` and :func:`read_quarantine`.
    """
    lines = access_lines(spark, folder)
    parsed = L.with_log_fields(lines, "value", keep_value=True, event_time=True)
    staged = parsed.withColumn("value", F.when(~F.col("is_valid"), F.col("value")))
    staged.select(*PARSED_COLUMNS, "value").write.mode("overwrite").partitionBy("is_valid").parquet(out)


def read_typed_lines(spark: SparkSession, out: str) -> DataFrame:
    """Valid lines with their typed fields, as written by :func:`land_parsed_lines`."""
    typed = spark.read.parquet(f"{out.rstrip('/')}/is_valid=true")
    return typed.select(*[c for c in PARSED_COLUMNS if c != "is_valid"])


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Invalid lines with their origin and raw text, as written by :func:`land_parsed_lines`."""
    return spark.read.parquet(f"{out.rstrip('/')}/is_valid=false").select("line_id", "file_name", "value")


def access_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that fail the pattern, with their line id, file name and text."""
    parsed = L.with_log_fields(access_lines(spark, folder), "value", keep_value=True)
    return access.quarantine(parsed)


def log_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Both readings of the log date for valid lines: zone ignored, and zone honoured."""
    timed = access.with_event_times(access_lines(spark, folder))
    return timed.where(F.col("is_valid")).select("line_id", "event_ts", "event_instant")


def request_urls_strict(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_lines(spark, folder).select("line_id", F.col("url_strict").alias("url"))


def request_records(spark: SparkSession, folder: str) -> DataFrame:
    return access.request_records(access.parse_access_log(access_lines(spark, folder), event_time=False))


def status_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_lines(spark, folder).select("line_id", "outcome")


def status_families(spark: SparkSession, folder: str) -> DataFrame:
    return access.status_families(access.parse_access_log(access_lines(spark, folder), event_time=False))


def hourly_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per status code in tumbling event-time hours, ordered by hour and status."""
    return hourly.status_counts(parsed_lines(spark, folder, event_time=True))


def hourly_status_counts_watermarked(spark: SparkSession, folder: str, delay: int = 600) -> DataFrame:
    """Hourly status counts that drop lines whose hour ended ``delay`` seconds before the latest
    event and list an hour only once it has closed, replayed over one-second arrival batches."""
    parsed = access.request_columns(access.with_event_times(access_lines(spark, folder)))
    return hourly.watermarked_status_counts(parsed, delay)


def arrival_lateness_hourly(spark: SparkSession, folder: str, late_after: int = 600) -> DataFrame:
    """Per arrival hour: timed lines, lines later than ``late_after`` seconds, and the largest delay."""
    parsed = access.with_event_times(access_lines(spark, folder))
    return hourly.arrival_lateness(parsed, late_after)


def hourly_status_counts_by_server(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per event-time hour, server and status, to tell which server fails."""
    return hourly.status_counts_by_server(parsed_lines(spark, folder, event_time=True))


def replayed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeating the exact text of an earlier arrival, with that first arrival."""
    return replays.replayed_lines(access_lines(spark, folder))


def hourly_outcome_totals(spark: SparkSession, folder: str) -> DataFrame:
    return hourly.outcome_totals(parsed_lines(spark, folder, event_time=True))


def daily_site_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, visitors, first-time visitors, bytes sent and server failures of each day."""
    return hourly.daily_report(parsed_lines(spark, folder, event_time=True))


def top_urls_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return hourly.top_urls(parsed_lines(spark, folder, event_time=True))


def top_failing_urls_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return hourly.top_failing_urls(parsed_lines(spark, folder, event_time=True))


def top_clients_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return hourly.top_clients(parsed_lines(spark, folder, event_time=True))


def batch_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` lines of each one-second arrival batch."""
    lines = batches.with_batch_id(access_lines(spark, folder))
    head = batches.batch_head(lines, ["arrival_ts", "line_id"], n)
    return head.select("batch_id", "position", "line_id", "value")


def batch_row_counts(spark: SparkSession, folder: str, interval: int = 10) -> DataFrame:
    lines = batches.with_batch_id(access_lines(spark, folder), interval_seconds=interval)
    return batches.batch_row_counts(lines)


def request_batches(spark: SparkSession, folder: str, interval: int = 1) -> DataFrame:
    """Request records (url, status, agent) with their arrival batch."""
    r = parsed_lines(spark, folder)
    return r.select(
        batch_index(F.col("arrival_ts"), interval).alias("batch_id"),
        "url",
        F.col("status_code").alias("status"),
        F.col("record_agent").alias("agent"),
    )


def agent_counts_json_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per user agent in each one-second batch, counted with SQL over the records."""
    return spark.sql(AGENT_COUNTS_SQL, records=request_batches(spark, folder))


def sql_over_batch(spark: SparkSession, folder: str, sql: str = BATCH_STATUS_SQL) -> DataFrame:
    """User SQL over the request records of every one-second batch, registered as ``{batch}``.

    The SQL sees all batches at once with their ``batch_id``; per-batch SQL on a live
    stream runs through :class:`eventlens.streaming.sinks.SqlOverBatch`.
    """
    return spark.sql(sql, batch=request_batches(spark, folder))


def quarantine_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines per landed file."""
    return access.quarantine_report(access_log_quarantine(spark, folder))


def upsert_batch_counts(spark: SparkSession, folder: str, interval: int = 10) -> DataFrame:
    """Rows upserted per ten-second batch (lines with an address) and the running total."""
    keyed = _keyed_records(spark, folder).where(F.col("ip").isNotNull())
    return batches.batch_row_counts(batches.with_batch_id(keyed, interval_seconds=interval))


def _keyed_records(spark: SparkSession, folder: str) -> DataFrame:
    r = parsed_lines(spark, folder)
    return r.select(
        "line_id",
        "arrival_ts",
        F.col("record_ip").alias("ip"),
        "url",
        F.col("status_code").alias("status"),
        F.col("record_agent").alias("agent"),
    )


def latest_request_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's most recent request among the incoming lines."""
    return upsert.latest_by_key(
        _keyed_records(spark, folder), "ip", ["arrival_ts", "line_id"], ["url", "status", "agent", "arrival_ts"]
    )


def latest_request_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table of latest requests after all incoming lines are upserted."""
    existing = read_table(spark, folder, "request_latest")
    return upsert.upsert_latest(existing, _keyed_records(spark, folder))


def strict_url_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_lines(spark, folder).select("arrival_ts", F.col("url_strict").alias("url"))


def sliding_url_counts(spark: SparkSession, folder: str, size: int = 300, slide: int = 1) -> DataFrame:
    """Requests per URL in every sliding arrival-time window; positive counts only."""
    return sliding.sliding_counts(strict_url_lines(spark, folder), "arrival_ts", ["url"], size, slide)


def top_urls_sliding(spark: SparkSession, folder: str, size: int = 300, slide: int = 1) -> DataFrame:
    """The ten most requested URLs of every sliding arrival-time window."""
    return sliding.sliding_top_k(strict_url_lines(spark, folder), "arrival_ts", "url", size, slide)


def approx_top_urls_sliding(spark: SparkSession, folder: str, size: int = 300, slide: int = 1) -> DataFrame:
    return sliding.approx_sliding_top_k(strict_url_lines(spark, folder), "arrival_ts", "url", size, slide)


def outcome_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_lines(spark, folder).select("arrival_ts", "outcome")


def windowed_outcome_counts(spark: SparkSession, folder: str, window: int = 3) -> DataFrame:
    return alerts.windowed_outcome_counts(outcome_lines(spark, folder), window=window)


def error_ratio_alarms(spark: SparkSession, folder: str, window: int = 3, threshold: float = 0.5) -> DataFrame:
    return alerts.error_ratio_alarms(
        outcome_lines(spark, folder), window=window, threshold=threshold, clock_rows=access_lines(spark, folder)
    )


def outage_periods(spark: SparkSession, folder: str, window: int = 3, threshold: float = 0.5) -> DataFrame:
    return alerts.outage_periods(error_ratio_alarms(spark, folder, window, threshold), window=window)


def alarm_notifications(spark: SparkSession, folder: str, window: int = 3, threshold: float = 0.5, pause: int = 1800) -> DataFrame:
    """The alarms that are sent to people: one message of each kind within ``pause`` seconds."""
    return alerts.alarm_notifications(error_ratio_alarms(spark, folder, window, threshold), pause)


def alarm_episodes(spark: SparkSession, folder: str, window: int = 3, threshold: float = 0.5) -> DataFrame:
    return alerts.alarm_episodes(error_ratio_alarms(spark, folder, window, threshold), window=window)


def session_records(parsed: DataFrame, clock: str = "arrival_ts") -> DataFrame:
    """Session input: address (``error`` for invalid lines, NULL kept), time, tie, URL and flags."""
    return parsed.select(
        F.col("record_ip").alias("ip"),
        F.col(clock).alias("ts"),
        F.col("line_id").alias("tie"),
        "url",
        *L.family_flags(F.col("family")),
    )


def session_windows(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """All sessions per address split by ``gap`` idle seconds of arrival time."""
    return sessions.sessionize(session_records(parsed_lines(spark, folder)), "ip", gap)


def session_windows_event_time(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """Sessions split by idle logged event time, so a replay gives the same sessions."""
    parsed = parsed_lines(spark, folder, event_time=True).where(F.col("is_valid") & F.col("event_ts").isNotNull())
    return sessions.sessionize(session_records(parsed, "event_ts"), "ip", gap)


def ip_sessions(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """Sessions still live at the end of the input: last request within ``gap`` of the latest arrival."""
    lines = access_lines(spark, folder)
    latest = lines.select(F.max("arrival_ts")).scalar()
    return sessions.live_sessions(session_windows(spark, folder, gap), latest, gap)


def ip_click_streams(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.click_streams(session_records(parsed_lines(spark, folder)), "ip")


def session_length_histogram(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    return sessions.length_histogram(session_windows(spark, folder, gap))


def page_transitions(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """Click paths: how often visitors go from one page straight to another within a session.

    Lines without a client address, and invalid lines, mix clients and are left out.
    """
    records = session_records(parsed_lines(spark, folder))
    return sessions.page_transitions(records.where(F.col("ip") != L.RECORD_ERROR), "ip", gap)


def text_file_source(spark: SparkSession, folder: str) -> DataFrame:
    """One-off batch read of all landed lines (the backfill form of the file stream)."""
    return access_lines(spark, folder).select("file_name", "line_id", "value")
