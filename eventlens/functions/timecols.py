"""Time arithmetic on epoch numbers, independent of the session time zone.

Every window, batch and hour boundary in the library is computed from epoch
microseconds with exact integer arithmetic, so results do not change with
``spark.sql.session.timeZone`` and never go through floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(numerator: Column, divisor: int) -> Column:
    """Exact floor division of a BIGINT column by a positive integer."""
    d = F.lit(int(divisor)).cast("bigint")
    return ((numerator - F.pmod(numerator, d)) / d).cast("bigint")


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return floor_div(F.unix_micros(_col(ts)), MICROS)


def batch_index(ts, interval_seconds: int = 1) -> Column:
    """Index of the arrival batch holding ``ts``: floor(epoch seconds / interval)."""
    return floor_div(F.unix_micros(_col(ts)), int(interval_seconds) * MICROS)


def from_epoch_seconds(seconds: Column) -> Column:
    """TIMESTAMP at a whole number of epoch seconds."""
    return F.timestamp_seconds(seconds.cast("bigint"))


def truncate_to(ts, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` that holds ``ts`` (epoch aligned)."""
    return F.timestamp_micros(floor_div(F.unix_micros(_col(ts)), seconds * MICROS) * (seconds * MICROS))


def truncate_to_hour(ts) -> Column:
    return truncate_to(ts, 3600)


def add_seconds(ts, seconds) -> Column:
    """Shift a timestamp by a (possibly column) number of seconds."""
    s = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    return F.timestamp_micros(F.unix_micros(_col(ts)) + s.cast("bigint") * MICROS)
