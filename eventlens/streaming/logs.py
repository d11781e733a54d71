"""Structured Streaming forms of the access-line jobs.

Every job reads a streaming DataFrame of landed lines (``line_id``, ``arrival_ts``,
``file_name``, ``value``), runs the same operators as the table jobs, and writes
through a checkpointed query, so a stopped job resumes without losing or
repeating input.  Stateless and aggregate jobs let Spark keep the state;
jobs that need ordered or windowed state across batches keep it in tables
keyed by batch id (see :mod:`eventlens.streaming.sinks`).
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.timecols import epoch_seconds, from_epoch_seconds
from eventlens.operators import access, alerts, hourly, sliding, upsert
from eventlens.streaming import sinks


# Requests per user agent in one micro-batch, run over the batch registered as a view.
BATCH_AGENT_COUNTS_SQL = "SELECT agent, count(*) AS total FROM {view} GROUP BY agent"


def start(
    df: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    trigger: str = "1 second",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    sink: str = "console",
    name: str | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a query with its own checkpoint folder (one per query, so restarts resume it)."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger == "available-now" else writer.trigger(processingTime=trigger)
    if name:
        writer = writer.queryName(name)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    return writer.format(sink).start()


def text_file_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of raw text log files as they land in ``folder``, with their file name.

    The file source remembers the files it has read in the query checkpoint, so each
    line is delivered once; ``wholetext`` is off, so empty lines are kept.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.load(folder)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.current_timestamp().alias("arrival_ts"), "value")


def text_file_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """One-off batch read of every file in ``folder`` (the backfill mode of the stream)."""
    return spark.read.format("text").load(folder).select(F.col("_metadata.file_path").alias("file_name"), "value")


def hourly_status_counts(lines: DataFrame) -> DataFrame:
    """Complete-mode hourly status counts, re-emitted in window order after each batch.

    No watermark: a late line updates its own hour whenever it arrives.
    """
    parsed = access.request_columns(access.parse_access_log(lines, event_time=True))
    return hourly.status_counts(parsed)


def hourly_status_counts_watermarked(lines: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Append-mode hourly status counts: lines later than ``delay`` behind the watermark are
    dropped and each hour is emitted once, when the watermark passes its end."""
    parsed = access.with_event_times(lines).where(F.col("is_valid") & F.col("event_instant").isNotNull())
    counts = (
        parsed.withWatermark("event_instant", delay)
        .groupBy(F.window("event_instant", "1 hour"), "status")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "status", "count")


class SlidingTopK:
    """``foreachBatch`` handler for trending keys over sliding arrival-time windows.

    Each batch writes its per-second key counts (panes) into a pane table bucketed by
    hour, then recomputes the windows the batch touched from the panes of the last
    ``size`` seconds (read from the one or two buckets they sit in) and writes their top
    ``k``.  Everything is keyed by batch id, so a replayed batch rewrites its own rows;
    the current ranking of a window is the one written by the highest batch id.

    With ``show``, the ranking of every window is printed once, when a line has arrived at
    or after its end, however many windows a batch closes.
    """

    CLOSED = "window_end bigint"

    def __init__(self, state_path: str, key_col: str, ts_col: str = "arrival_ts", size: int = 300, slide: int = 1,
                 k: int = 10, show: bool = False, bucket_seconds: int = 3600):
        self.panes = f"{state_path.rstrip('/')}/panes"
        self.ranked = f"{state_path.rstrip('/')}/ranked"
        self.closed = f"{state_path.rstrip('/')}/closed"
        self.key_col, self.ts_col, self.size, self.slide, self.k, self.show = key_col, ts_col, size, slide, k, show
        self.bucket = max(int(bucket_seconds), size)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        panes = sliding.pane_counts(batch, self.ts_col, [self.key_col]).persist()
        span = panes.agg(F.min("pane"), F.max("pane")).first()
        if span[0] is None:
            panes.unpersist()
            return
        sinks.write_bucketed(panes.withColumn("bucket", F.floor(F.col("pane") / self.bucket).cast("bigint")), self.panes, batch_id, "bucket")
        panes.unpersist()
        lo_end = (span[0] // self.slide + 1) * self.slide
        hi_end = ((span[1] + self.size) // self.slide) * self.slide
        earlier = sinks.latest_before(spark, self.closed, batch_id, self.CLOSED)
        # Windows up to this one are closed; those that closed in silence are ranked once more.
        shown = earlier.first().window_end if earlier is not None else lo_end - self.slide
        closed = max(shown, span[1] // self.slide * self.slide)
        lo_end = min(lo_end, shown + self.slide)
        first, last = lo_end - self.size, hi_end - 1
        buckets = list(range(first // self.bucket, last // self.bucket + 1))
        schema = f"{self.key_col} string, pane bigint, c bigint"
        recent = (
            sinks.read_buckets(spark, self.panes, "bucket", buckets, schema)
            .where((F.col("pane") >= first) & (F.col("pane") <= last))
            .groupBy(self.key_col, "pane")
            .agg(F.sum("c").alias("c"))
        )
        counts = sliding.counts_from_panes(recent, [self.key_col], self.size, self.slide)
        touched = counts.where(F.col("window_end").between(from_epoch_seconds(F.lit(lo_end)), from_epoch_seconds(F.lit(hi_end))))
        top = sliding.rank_windows(touched, self.key_col, self.k)
        bucketed = top.withColumn("bucket", F.floor(F.unix_seconds("window_end") / self.bucket).cast("bigint"))
        sinks.write_bucketed(bucketed, self.ranked, batch_id, "bucket")
        if self.show:
            new = top.where(F.unix_seconds("window_end").between(shown + 1, closed))
            # At most k rows for each slide since the last batch.
            for window_end, rows in groupby(new.orderBy("window_end", "rank").toLocalIterator(), key=lambda r: r.window_end):
                print(window_end, *[f"{r['rank']:3} {r['count']:8} {r[self.key_col]}" for r in rows], sep="\n", flush=True)
        sinks.write_version(spark.createDataFrame([(int(closed),)], self.CLOSED), self.closed, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest ranking of every window written so far."""
        ranked = spark.read.parquet(self.ranked)
        latest = ranked.groupBy("window_end").agg(F.max("batch_id").alias("batch_id"))
        kept = ranked.join(latest, on=["window_end", "batch_id"], how="left_semi")
        return kept.select("window_start", "window_end", "rank", self.key_col, "count")


def strict_urls(lines: DataFrame, clock: str = "arrival_ts") -> DataFrame:
    parsed = access.request_columns(access.parse_access_log(lines, event_time=False))
    return parsed.select(F.col(clock).alias("arrival_ts"), F.col("url_strict").alias("url"))


class AgentCountArchive:
    """``foreachBatch`` handler: archive each batch's request records as JSON (a folder per
    batch id, empty batches included), then count requests per agent with SQL over the
    batch registered as a view, and store the counts under the batch id.

    Spark runs no batch when nothing has arrived; rows with a true ``beat`` make it run one
    all the same, and are left out here.
    """

    def __init__(self, archive_path: str, counts_path: str, view: str = "requests"):
        self.archive_path, self.counts_path, self.view = archive_path, counts_path, view

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if "beat" in batch.columns:
            batch = batch.where("NOT beat")
        parsed = access.request_columns(access.parse_access_log(batch, event_time=False))
        records = parsed.select("url", F.col("status_code").alias("status"), F.col("record_agent").alias("agent"))
        sinks.write_batch_json(records, self.archive_path, batch_id)
        records.createOrReplaceTempView(self.view)
        counted = batch.sparkSession.sql(BATCH_AGENT_COUNTS_SQL.format(view=self.view))
        sinks.write_version(counted, self.counts_path, batch_id)


class LatestRequestUpsert:
    """``foreachBatch`` handler keeping each address's latest request as a keyed table.

    Each batch writes only its own winners (the latest line per address, stamped with its
    arrival time and line id) under its batch id.  The table is the starting table merged
    with every batch's winners by the same latest-wins rule, so the merge does not depend
    on batch boundaries and a replayed batch, which rewrites its own winners, changes
    nothing.  The winners are compacted as the stream goes on (:class:`~eventlens.streaming.sinks.ChangedTable`).  Rows per batch and the running total go to a ledger; ``external`` receives
    each batch's winners for a keyed store.
    """

    WINNERS = "ip string, url string, status int, agent string, arrival_ts timestamp, line_id bigint"

    def __init__(
        self,
        table_path: str,
        initial: DataFrame,
        ledger_path: str,
        external: Callable[[DataFrame], None] | None = None,
        compact_every: int = 64,
    ):
        latest = lambda rows: upsert.latest_by_key(rows, "ip", ["arrival_ts", "line_id"], ["url", "status", "agent", "arrival_ts", "line_id"])
        self.table = sinks.ChangedTable(table_path, self.WINNERS, latest, compact_every)
        self.initial, self.ledger_path, self.external = initial, ledger_path, external
        self.last_report: tuple[int, int] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = access.request_columns(access.parse_access_log(batch, event_time=False))
        incoming = parsed.select(
            F.col("record_ip").alias("ip"), "url", F.col("status_code").alias("status"),
            F.col("record_agent").alias("agent"), "arrival_ts", "line_id",
        ).where(F.col("ip").isNotNull()).persist()
        winners = upsert.latest_by_key(incoming, "ip", ["arrival_ts", "line_id"], ["url", "status", "agent", "arrival_ts", "line_id"])
        self.table.write(winners, batch_id)
        if self.external is not None:
            self.external(winners.drop("line_id"))
        self.last_report = sinks.record_batch_count(incoming, self.ledger_path, batch_id)
        incoming.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        """The keyed table after every batch written so far."""
        return upsert.upsert_latest(self.initial, self.table.read(spark))


def keyed_store_writer(keyspace: str, table: str, fmt: str = "org.apache.spark.sql.cassandra") -> Callable[[DataFrame], None]:
    """Writer that appends rows to a keyed store whose primary key makes appends upserts
    (the Cassandra connector, when it is on the classpath)."""

    def write(rows: DataFrame) -> None:
        rows.write.format(fmt).option("keyspace", keyspace).option("table", table).mode("append").save()

    return write


class OutcomeAlarms:
    """``foreachBatch`` handler giving an error-ratio verdict at every slide.

    Lines are counted per outcome and second into a pane table bucketed by hour; after
    each batch the verdicts of all windows closed since the last verdict (ending no later
    than the batch's latest arrival) are written, empty windows included.  Union heartbeat rows (outcome
    NULL) from the ``rate`` source so that verdicts keep coming while no line arrives.
    """

    PROGRESS = "last_k bigint"

    def __init__(self, state_path: str, window: int = 3, slide: int = 3, threshold: float = 0.5,
                 min_volume: int = 100, bucket_seconds: int = 3600):
        root = state_path.rstrip("/")
        self.panes, self.verdicts, self.progress = f"{root}/panes", f"{root}/verdicts", f"{root}/progress"
        self.window, self.slide, self.threshold, self.min_volume = window, slide, threshold, min_volume
        self.bucket = max(int(bucket_seconds), window)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        panes = batch.groupBy("outcome", epoch_seconds(F.col("arrival_ts")).alias("pane")).agg(
            F.count(F.lit(1)).alias("c")
        ).persist()
        span = panes.agg(F.min("pane"), F.max("pane")).first()
        if span[0] is None:
            panes.unpersist()
            return
        sinks.write_bucketed(panes.withColumn("bucket", F.floor(F.col("pane") / self.bucket).cast("bigint")), self.panes, batch_id, "bucket")
        panes.unpersist()
        previous = sinks.latest_before(spark, self.progress, batch_id, self.PROGRESS)
        last_done = previous.first().last_k if previous is not None else None
        start_k = span[0] // self.slide + 1 if last_done is None else last_done + 1
        # Only closed windows get a verdict: those ending no later than the latest arrival.
        last_k = span[1] // self.slide
        if last_k < start_k:
            sinks.write_version(spark.createDataFrame([(int(start_k - 1),)], self.PROGRESS), self.progress, batch_id)
            return
        first_pane = start_k * self.slide - self.window
        buckets = list(range(first_pane // self.bucket, (last_k * self.slide) // self.bucket + 1))
        recent = (
            sinks.read_buckets(spark, self.panes, "bucket", buckets, "outcome string, pane bigint, c bigint")
            .where((F.col("pane") >= first_pane) & F.col("outcome").isNotNull())
            .groupBy("outcome", "pane")
            .agg(F.sum("c").alias("c"))
        )
        counts = (
            sliding.counts_from_panes(recent, ["outcome"], self.window, self.slide)
            .groupBy("window_end")
            .agg(
                F.sum(F.when(F.col("outcome") == "Success", F.col("count")).otherwise(0)).alias("successes"),
                F.sum(F.when(F.col("outcome") == "Failure", F.col("count")).otherwise(0)).alias("failures"),
            )
        )
        ends = spark.range(start_k, last_k + 1).select(from_epoch_seconds(F.col("id") * self.slide).alias("window_end"))
        joined = ends.join(counts, on="window_end", how="left")
        s = F.coalesce(F.col("successes"), F.lit(0)).cast("bigint")
        f = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
        out = joined.select("window_end", s.alias("successes"), f.alias("failures"),
                            alerts.verdict(s, f, self.threshold, self.min_volume).alias("verdict"))
        sinks.write_version(out, self.verdicts, batch_id)
        sinks.write_version(spark.createDataFrame([(int(last_k),)], self.PROGRESS), self.progress, batch_id)


def heartbeat(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """Rows with no outcome stamped with the processing time, to keep windows closing in silence."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(F.col("timestamp").alias("arrival_ts"), F.lit(None).cast("string").alias("outcome"))


class UnifiedLog:
    """``foreachBatch`` handler writing the typed log of all transports as a table.

    Each batch has its own folder, and in it the invalid lines lie apart from the valid ones,
    with their source.  A replayed batch replaces its own folder, so a restart repeats nothing.
    """

    SCHEMA = (
        "source string, arrival_ts timestamp, event_ts timestamp, ip string, request string, status int, "
        "bytes bigint, referer string, agent string, value string, is_valid boolean"
    )

    def __init__(self, table_path: str):
        self.table_path = table_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        typed = access.typed_log(batch)
        typed.write.mode("overwrite").partitionBy("is_valid").parquet(sinks.version_folder(self.table_path, batch_id))

    def lines(self, spark: SparkSession) -> DataFrame:
        """The valid lines written so far."""
        return sinks.read_versions(spark, self.table_path, self.SCHEMA).where("is_valid").select(*access.TYPED_LINE)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """The invalid lines written so far, with their source and text."""
        return sinks.read_versions(spark, self.table_path, self.SCHEMA).where("NOT is_valid").select("source", "arrival_ts", "value")


class AlarmMessages:
    """``foreachBatch`` handler that decides which alarms are sent to people.

    Takes the batches of :class:`OutcomeAlarms` and, after their verdicts, writes the messages
    of the batch and from when each kind may be sent again, under the batch id.  ``deliver``
    gets the messages (``sent_at``, ``kind``, ``successes``, ``failures``) of a batch once they
    are written; a replayed batch whose messages were delivered isn't delivered again.
    """

    MESSAGES = "sent bigint, kind string, successes bigint, failures bigint, held_back bigint"
    FREE = "kind string, free bigint"

    def __init__(self, alarms: OutcomeAlarms, state_path: str, deliver: Callable[[list], None] | None = None, pause: int = 1800):
        root = state_path.rstrip("/")
        self.alarms, self.deliver, self.pause = alarms, deliver, pause
        self.messages, self.free, self.delivered = f"{root}/messages", f"{root}/free", f"{root}/delivered"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.alarms(batch, batch_id)
        spark = batch.sparkSession
        folder = sinks.version_folder(self.alarms.verdicts, batch_id)
        if not sinks.path_exists(spark, folder):
            return
        # Two kinds, so two rows at most.
        earlier = sinks.latest_before(spark, self.free, batch_id, self.FREE)
        free = {r.kind: r.free for r in earlier.collect()} if earlier is not None else {}
        calls = alerts.held_back_calls(spark.read.parquet(folder), self.pause, self.alarms.slide, free)
        sinks.write_version(calls, self.messages, batch_id)
        written = spark.read.schema(self.MESSAGES).parquet(sinks.version_folder(self.messages, batch_id))
        wait = -(-self.pause // self.alarms.slide)
        free |= {r.kind: r.last + wait for r in written.groupBy("kind").agg(F.max("sent").alias("last")).collect()}
        sinks.write_version(spark.createDataFrame(list(free.items()), self.FREE), self.free, batch_id)
        done = sinks.version_folder(self.delivered, batch_id)
        if self.deliver is not None and not sinks.path_exists(spark, done):
            new = written.where("successes is not null").withColumn("sent_at", from_epoch_seconds(F.col("sent") * self.alarms.slide))
            # At most one message of each kind per pause.
            self.deliver(new.select("sent_at", "kind", "successes", "failures").orderBy("sent_at", "kind").collect())
            sinks.write_version(new.select("sent", "kind"), self.delivered, batch_id)

    def sent(self, spark: SparkSession) -> DataFrame:
        """All messages so far, with the windows that each held back."""
        rows = sinks.read_versions(spark, self.messages, self.MESSAGES)
        summed = rows.groupBy("sent", "kind").agg(*[F.sum(c).alias(c) for c in ("successes", "failures", "held_back")])
        return summed.select(from_epoch_seconds(F.col("sent") * self.alarms.slide).alias("sent_at"), "kind", "successes", "failures", "held_back")
