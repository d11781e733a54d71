"""Latest-row-per-key tables: the keyed upsert of each client's latest request.

The newest candidate per key wins under a total order of stamps, so the result
does not depend on batch boundaries, and replaying a batch changes nothing.  The
choice is a ``max_by`` aggregate, which Spark computes partially on each map
task; a key holding a third of all rows still sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_COLUMNS = ("url", "status", "agent")


def latest_by_key(records: DataFrame, key_col: str, order: list[str], payload: list[str]) -> DataFrame:
    """Per key, the payload of the row greatest in ``order``; NULL keys are dropped."""
    best = F.max_by(F.struct(*payload), F.struct(*order))
    return (
        records.where(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(best.alias("__best"))
        .select(key_col, *[F.col(f"__best.{c}").alias(c) for c in payload])
    )


def upsert_latest(existing: DataFrame, incoming: DataFrame, key_col: str = "ip") -> DataFrame:
    """Merge incoming request records into a keyed table.

    ``existing``: key, url, status, agent, updated_ts.  ``incoming``: key, url, status,
    agent, arrival_ts, line_id.  Each key keeps its newest candidate; at equal stamps a
    line beats an existing row, and a higher line id beats a lower one.
    """
    old = existing.select(
        key_col,
        *RECORD_COLUMNS,
        F.col("updated_ts").alias("stamp"),
        F.lit(0).alias("source_rank"),
        F.lit(None).cast("bigint").alias("line_id"),
    )
    new = incoming.where(F.col(key_col).isNotNull()).select(
        key_col,
        *RECORD_COLUMNS,
        F.col("arrival_ts").alias("stamp"),
        F.lit(1).alias("source_rank"),
        F.col("line_id"),
    )
    merged = latest_by_key(
        old.unionByName(new), key_col, ["stamp", "source_rank", "line_id"], [*RECORD_COLUMNS, "stamp"]
    )
    return merged.select(key_col, "url", F.col("status").cast("int").alias("status"), "agent", F.col("stamp").alias("updated_ts"))
