"""Clickstream sessions as a stateful stream.

``applyInPandasWithState`` keeps one live session per address in the state store.
A batch's requests for an address arrive unordered and possibly in several
chunks, so the state keeps the ten earliest (time, tie, URL) triples and merges
by sort, which does not depend on arrival order; a gap of more than ``gap``
inside the batch or against the state closes the session.  An event-time
timeout at the session's last time plus ``gap`` frees the state of idle sessions once
the watermark has passed it, so late requests still find their session.

After each batch the changed sessions are written to a session table keyed by address.
Sessions idle for more than ``gap`` at the latest request count as closed, and all live
sessions are listed with SQL over a view of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlens.operators.sessions import live_sessions
from eventlens.streaming import sinks

STATE_SCHEMA = (
    "session_start timestamp, session_end timestamp, session_length bigint, successes bigint, "
    "redirects bigint, errors bigint, first_ts array<timestamp>, first_tie array<bigint>, first_url array<string>"
)
STATE_SCHEMA_FIELDS = [f.strip().split(" ")[0] for f in STATE_SCHEMA.split(", ")]
OUTPUT_SCHEMA = (
    "ip string, session_start timestamp, session_end timestamp, session_length bigint, click_stream array<string>, "
    "successes bigint, redirects bigint, errors bigint, is_open boolean"
)

# Live sessions after a batch, run over the snapshot view of the session table.
LIVE_SESSIONS_SQL = "SELECT ip, session_start, session_end, session_length, click_stream, successes, redirects, errors FROM {view} WHERE is_open"


def _emit(ip, s: dict, is_open: bool) -> dict:
    return {
        "ip": ip, "session_start": s["session_start"], "session_end": s["session_end"],
        "session_length": s["session_length"], "click_stream": list(s["first_url"]),
        "successes": s["successes"], "redirects": s["redirects"], "errors": s["errors"], "is_open": is_open,
    }


def session_updates(gap_seconds: int = 1800, max_urls: int = 10):
    """State function for ``applyInPandasWithState`` over (ip, ts, tie, url, success, redirect, error)."""
    gap = pd.Timedelta(seconds=gap_seconds)

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ip = key[0]
        if state.hasTimedOut:
            s = dict(zip(STATE_SCHEMA_FIELDS, state.get))
            state.remove()
            yield pd.DataFrame([_emit(ip, s, False)])
            return
        rows = pd.concat(list(frames), ignore_index=True).sort_values(["ts", "tie"], kind="stable")
        s = dict(zip(STATE_SCHEMA_FIELDS, state.get)) if state.exists else None
        out = []
        for r in rows.itertuples(index=False):
            if s is not None and r.ts - s["session_end"] > gap:
                out.append(_emit(ip, s, False))
                s = None
            if s is None:
                s = {"session_start": r.ts, "session_end": r.ts, "session_length": 0, "successes": 0,
                     "redirects": 0, "errors": 0, "first_ts": [], "first_tie": [], "first_url": []}
            s["session_start"] = min(s["session_start"], r.ts)
            s["session_end"] = max(s["session_end"], r.ts)
            s["session_length"] += 1
            s["successes"] += int(r.success)
            s["redirects"] += int(r.redirect)
            s["errors"] += int(r.error)
            firsts = sorted([*zip(s["first_ts"], s["first_tie"], s["first_url"]), (r.ts, r.tie, r.url)])[:max_urls]
            s["first_ts"] = [f[0] for f in firsts]
            s["first_tie"] = [f[1] for f in firsts]
            s["first_url"] = [f[2] for f in firsts]
        state.update(tuple(s[f] for f in STATE_SCHEMA_FIELDS))
        state.setTimeoutTimestamp(int((pd.Timestamp(s["session_end"]) + gap).timestamp() * 1000) + 1)
        out.append(_emit(ip, s, True))
        yield pd.DataFrame(out)

    return update


def sessions_stream(records: DataFrame, gap_seconds: int = 1800, watermark: str = "30 minutes") -> DataFrame:
    """Session changes per batch (update mode): live sessions and those just closed.

    ``records``: streaming DataFrame of ip, ts, tie, url, success, redirect, error.
    """
    return (
        records.withWatermark("ts", watermark)
        .groupBy("ip")
        .applyInPandasWithState(
            session_updates(gap_seconds), OUTPUT_SCHEMA, STATE_SCHEMA, "Update", GroupStateTimeout.EventTimeTimeout
        )
    )


class SessionSnapshot:
    """``foreachBatch`` handler: write the sessions that a batch changed, and list every live
    session with SQL over the table registered as a view.

    Only changes are written, so the work of a batch follows the requests in it and not the
    number of live sessions; the list is read when somebody looks at the view.  The clock is
    the latest request of any address.  Its session is live, so the table always holds it.
    """

    def __init__(self, table_path: str, view: str = "session_data", show: bool = False, gap_seconds: int = 1800, compact_every: int = 64):
        self.table = sinks.ChangedTable(table_path, OUTPUT_SCHEMA, self.open_sessions, compact_every)
        self.view, self.show, self.gap_seconds = view, show, gap_seconds

    def open_sessions(self, rows: DataFrame) -> DataFrame:
        """The newest session of each address, unless closed or idle for more than the gap."""
        columns = [c for c in rows.columns if c != "batch_id"]
        newest = rows.groupBy("ip").agg(F.max_by(F.struct(*columns), F.struct("batch_id", "is_open", "session_end")).alias("s")).select("s.*")
        return live_sessions(newest.where("is_open"), rows.select(F.max("session_end")).scalar(), self.gap_seconds)

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        self.table.write(changes, batch_id)
        self.live(changes.sparkSession, batch_id)
        if self.show:
            changes.sparkSession.sql(LIVE_SESSIONS_SQL.format(view=self.view)).show(20, truncate=False)

    def live(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """All live sessions after a batch (the last one by default), also as the view."""
        table = self.table.read(spark, batch_id)
        table.createOrReplaceTempView(self.view)
        return table
