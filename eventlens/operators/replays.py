"""Replayed lines: a line whose exact text already arrived earlier under another id.

The first arrival of each text is found with a partial ``min_by`` aggregate per text
(one row per text and task leaves each map task), and lines are matched back to it
with an equi-join on the text, which adaptive execution splits if one text is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replayed_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """line_id, arrival_ts, first_line_id, first_arrival_ts for every line that is not the
    first arrival of its text (order by arrival_ts, then line_id)."""
    first = lines.groupBy(value_col).agg(
        F.min_by(F.struct("line_id", "arrival_ts"), F.struct("arrival_ts", "line_id")).alias("first")
    )
    joined = lines.select("line_id", "arrival_ts", value_col).join(first, on=value_col, how="inner")
    return joined.where(F.col("line_id") != F.col("first.line_id")).select(
        "line_id", "arrival_ts", F.col("first.line_id").alias("first_line_id"), F.col("first.arrival_ts").alias("first_arrival_ts")
    )
