"""Line sources that need a live endpoint, and posts carried as JSON lines.

These readers only configure Spark's built-in sources; nothing here opens a
listener.  The socket source is a TCP client of a server run elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.tables import POST_FEED


def socket_lines(spark: SparkSession, host: str = "127.0.0.1", port: int = 9999) -> DataFrame:
    """Newline-delimited text from a TCP server as a stream of (value, arrival_ts).

    The socket source keeps no replayable offsets, so it suits demos; a restarted
    query may miss lines sent while it was down.  Landed files or a broker topic are
    the restart-safe alternatives.
    """
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", int(port))
        .option("includeTimestamp", True)
        .load()
    )
    return raw.select("value", F.col("timestamp").alias("arrival_ts"))


def posts_from_json(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Posts from JSON lines of any line source, under the declared post schema (nothing inferred)."""
    parsed = lines.select(F.from_json(F.col(value_col), POST_FEED).alias("p"))
    return parsed.select(
        "p.post_id", "p.created_at", "p.arrival_ts", F.col("p.user.name").alias("user_name"), "p.text", "p.lang"
    )
