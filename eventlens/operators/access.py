"""Row-level operators on access lines: parsing, quarantine, request records,
status outcomes and status families.

All of them are narrow projections: they run inside the scan's stage with no
shuffle and keep every input row (repeated lines stay repeated).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import logs as L


def parse_access_log(lines: DataFrame, value_col: str = "value", event_time: bool = True) -> DataFrame:
    """Nine combined-format fields, ``is_valid`` and (unless turned off) ``event_ts`` for every line.

    Other input columns are kept; the raw ``value_col`` is dropped.
    """
    return L.with_log_fields(lines, value_col, keep_value=False, event_time=event_time)


def with_event_times(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parsed lines with both clocks: ``event_ts`` (zone ignored) and ``event_instant``."""
    return L.with_log_fields(lines, value_col, keep_value=False, event_time=True, instant=True)


def quarantine(parsed: DataFrame, keep: tuple[str, ...] = ("line_id", "file_name", "value")) -> DataFrame:
    """Lines that fail the pattern, with their origin and text unchanged.

    Takes the output of :func:`with_log_fields` run with ``keep_value=True``.
    A line with a valid shape but an unreadable date is not quarantined.
    """
    return parsed.where(~F.col("is_valid")).select(*keep)


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines per landed file."""
    return quarantined.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


def request_columns(parsed: DataFrame) -> DataFrame:
    """Add the derived request columns to parsed lines.

    ``url_strict``: the URL of a three-piece request, else ``[error]``.
    ``url``: the lenient URL (second piece, ``[error]`` if none, ``error`` if invalid).
    ``status_code``: integer status, 0 for invalid lines.
    ``record_ip`` and ``record_agent``: ``error`` for invalid lines.
    ``outcome``: Success, Failure or Other.  ``family``: first status character.
    """
    v = F.col("is_valid")
    code = L.status_code(v, F.col("status"))
    return parsed.select(
        "*",
        L.strict_url(v, F.col("request")).alias("url_strict"),
        L.lenient_url(v, F.col("request")).alias("url"),
        code.alias("status_code"),
        F.when(v, F.col("ip")).otherwise(F.lit(L.RECORD_ERROR)).alias("record_ip"),
        F.when(v, F.col("agent")).otherwise(F.lit(L.RECORD_ERROR)).alias("record_agent"),
        L.status_outcome(code).alias("outcome"),
        L.status_family_digit(v, F.col("status")).alias("family"),
    )


def request_records(parsed: DataFrame) -> DataFrame:
    """Address, lenient URL, integer status and agent per line, with sentinels."""
    r = request_columns(parsed)
    return r.select(
        "line_id",
        F.col("record_ip").alias("ip"),
        "url",
        F.col("status_code").alias("status"),
        F.col("record_agent").alias("agent"),
    )


def status_families(parsed: DataFrame) -> DataFrame:
    """Success, redirect and error flags by the first digit of the status."""
    r = request_columns(parsed)
    return r.select("line_id", *L.family_flags(F.col("family")))


TYPED_LINE = ["source", "arrival_ts", "event_ts", "ip", "request", "status", "bytes", "referer", "agent"]


def typed_log(lines: DataFrame) -> DataFrame:
    """Lines of any source with typed fields, ``is_valid``, and the text of those that fail the pattern.

    ``bytes`` is NULL unless it is a number of plain digits that fits.
    """
    parsed = L.with_log_fields(lines, "value", keep_value=True, event_time=True)
    size = F.when(F.col("bytes").rlike(r"\A[0-9]+\z"), F.col("bytes").try_cast("bigint"))
    typed = parsed.withColumns({"status": F.col("status").try_cast("int"), "bytes": size})
    return typed.select("is_valid", *TYPED_LINE, F.when(~F.col("is_valid"), F.col("value")).alias("value"))
