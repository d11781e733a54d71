"""Parsing of Apache combined-format access lines with built-in column functions.

The whole line must match the pattern below; a line that does not is *invalid*
and every parsed field of it is NULL.  The pattern is evaluated once per line:
``regexp_replace`` rewrites a matching line into its nine groups joined by NUL,
and ``split`` turns that into an array.  Lines that already contain a NUL byte
(garbled input) take a slower path with one ``regexp_extract`` per group, so
the separator can never be confused with data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Apache combined log format, anchored so that the whole line must match.
# Groups: ip (optional), client, user, [date], "request", status, bytes, "referer", "agent".
COMBINED_LOG_PATTERN = (
    r'\A(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"\z'
)

# Field names of the nine groups, in pattern order.
LOG_FIELDS = ("ip", "client", "user", "date_time", "request", "status", "bytes", "referer", "agent")

# Shape of the bracketed date: day of one or two digits, English month abbreviation,
# four-digit year, time, and a signed four-digit zone offset.
LOG_DATE_SHAPE = (
    r"\A\[\d{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\]\z"
)
LOG_DATE_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"

# Sentinels written for lines that fail the pattern.
STRICT_URL_ERROR = "[error]"
RECORD_ERROR = "error"

_SEP = "\u0000"
_PARTS = "__log_parts"


def with_log_fields(
    df: DataFrame,
    value_col: str = "value",
    keep_value: bool = True,
    event_time: bool = False,
    instant: bool = False,
) -> DataFrame:
    """Add ``is_valid`` and the nine text fields parsed from ``value_col``.

    ``ip`` is NULL when the line has no address; all fields are NULL on invalid lines.
    ``event_time`` adds ``event_ts`` (the logged wall clock, zone ignored) and
    ``instant`` adds ``event_instant`` (the zone honoured).
    """
    v = F.col(value_col)
    joined = F.regexp_replace(v, F.lit(COMBINED_LOG_PATTERN), F.lit(_SEP.join(f"${i}" for i in range(1, 10))))
    has_sep = F.instr(v, _SEP) > 0
    slow_parts = F.when(
        v.rlike(COMBINED_LOG_PATTERN), F.array(*[F.regexp_extract(v, COMBINED_LOG_PATTERN, i) for i in range(1, 10)])
    )
    # A line that does not match comes back from regexp_replace unchanged, as one piece.
    parts = F.when(v.isNull(), F.lit(None)).when(has_sep, slow_parts).otherwise(F.split(joined, _SEP, -1))
    # The array is produced in its own projection so the regex runs once per line, and
    # the fields leave through a one-row generator: a later filter on a parsed field
    # cannot be pushed below a generator, so the pattern is never inlined into it.
    staged = df.withColumn(_PARTS, parts)
    valid = F.coalesce(F.size(F.col(_PARTS)) == len(LOG_FIELDS), F.lit(False))
    fields = [valid.alias("is_valid")]
    for i, name in enumerate(LOG_FIELDS):
        item = F.col(_PARTS)[i]
        if name == "ip":
            item = F.nullif(item, F.lit(""))
        fields.append(F.when(valid, item).alias(name))
    date_time = F.when(valid, F.col(_PARTS)[3])
    if event_time:
        fields.append(event_wall_clock(date_time).alias("event_ts"))
    if instant:
        fields.append(event_instant(date_time).alias("event_instant"))
    rest = [c for c in df.columns if c not in LOG_FIELDS and (keep_value or c != value_col)]
    return staged.select(*rest, F.inline(F.array(F.struct(*fields))))


def _date_inner(date_time: Column) -> Column:
    # The date text between the surrounding brackets.
    return F.substring(date_time, F.lit(2), F.length(date_time) - 2)


def event_instant(date_time: Column) -> Column:
    """Instant of a bracketed log date, honouring its zone offset; NULL if unreadable."""
    return F.when(
        date_time.rlike(LOG_DATE_SHAPE),
        F.try_to_timestamp(_date_inner(date_time), F.lit(LOG_DATE_FORMAT)),
    )


def event_wall_clock(date_time: Column) -> Column:
    """Wall clock of a bracketed log date read as UTC, with the zone ignored.

    ``[29/Nov/2015:03:50:05 -0800]`` gives 2015-11-29 03:50:05.  NULL when the zone
    is missing or the date does not exist.
    """
    # The zone only has to be there; reading the rest as UTC also accepts offsets that no clock has.
    inner = _date_inner(date_time)
    in_utc = F.concat(F.substring(inner, F.lit(1), F.length(inner) - 5), F.lit("+0000"))
    return F.when(date_time.rlike(LOG_DATE_SHAPE), F.try_to_timestamp(in_utc, F.lit(LOG_DATE_FORMAT)))


def request_pieces(request: Column) -> Column:
    """The request split on single spaces, trailing empty pieces dropped."""
    return F.split(F.rtrim(request), " ", -1)


def strict_url(is_valid: Column, request: Column) -> Column:
    """Second piece of a three-piece request; ``[error]`` otherwise or for invalid lines."""
    pieces = request_pieces(request)
    return F.when(is_valid & (F.size(pieces) == 3), F.get(pieces, 1)).otherwise(F.lit(STRICT_URL_ERROR))


def lenient_url(is_valid: Column, request: Column) -> Column:
    """Second piece of the request if any (``[error]`` if none); ``error`` for invalid lines."""
    pieces = request_pieces(request)
    return F.when(is_valid, F.coalesce(F.get(pieces, 1), F.lit(STRICT_URL_ERROR))).otherwise(F.lit(RECORD_ERROR))


def status_code(is_valid: Column, status: Column) -> Column:
    """Integer status of a valid line; 0 for an invalid line."""
    return F.when(is_valid, status.cast("int")).otherwise(F.lit(0))


def status_outcome(code: Column) -> Column:
    """``Success`` for 200-299, ``Failure`` for 500-599, ``Other`` for anything else."""
    return (
        F.when(code.between(200, 299), F.lit("Success"))
        .when(code.between(500, 599), F.lit("Failure"))
        .otherwise(F.lit("Other"))
    )


def status_family_digit(is_valid: Column, status: Column) -> Column:
    """First character of the status as written; ``0`` for invalid lines."""
    return F.when(is_valid, F.substring(status, 1, 1)).otherwise(F.lit("0"))


def family_flags(first_digit: Column) -> list[Column]:
    """Success, redirect and error flags (0 or 1) from the first status digit."""
    return [
        (first_digit == "2").cast("int").alias("success"),
        (first_digit == "3").cast("int").alias("redirect"),
        first_digit.isin("4", "5").cast("int").alias("error"),
    ]
