"""Streaming forms: a stream over landed files equals the table job, across a restart,
and the batch-keyed sinks are safe to replay."""
import os

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators import alerts, learning
from eventlens.plans import access as A
from eventlens.plans import posts as P
from eventlens.plans import transports as T
from eventlens.sources.tables import read_table, stream_table
from eventlens.sources.tail import TailedLinesSource
from eventlens.streaming import jobs
from eventlens.streaming import logs as SL
from eventlens.streaming import posts as SP
from eventlens.streaming import learning as SLn
from eventlens.streaming import sessions as SS
from eventlens.streaming import sinks
from tests.compare import spark_rows
from tests.conftest import data_dir


def _land(spark, folder, name, target, parts=3):
    """Split a table into ``parts`` files by arrival order, written one by one into ``target``."""
    df = read_table(spark, folder, name)
    tie = "line_id" if "line_id" in df.columns else "post_id"
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy("arrival_ts", tie)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(target, f"part-{i}")
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _move_in(src, landing):
    os.makedirs(landing, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, f), os.path.join(landing, f"{os.path.basename(src)}-{f}"))


def test_hourly_status_counts_stream_equals_table_across_restart(spark, tmp_path):
    folder = data_dir("sf0.001")
    parts = _land(spark, folder, "access_lines", str(tmp_path / "staged"))
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    _move_in(parts[0], landing)
    lines = stream_table(spark, landing, "access_lines", max_files_per_trigger=1)
    q = SL.start(SL.hourly_status_counts(lines), checkpoint, "complete", "available-now", sink="memory", name="hourly_a")
    q.awaitTermination()
    first = spark.table("hourly_a").count()
    for p in parts[1:]:
        _move_in(p, landing)
    lines = stream_table(spark, landing, "access_lines", max_files_per_trigger=1)
    q = SL.start(SL.hourly_status_counts(lines), checkpoint, "complete", "available-now", sink="memory", name="hourly_b")
    q.awaitTermination()
    assert 0 < first
    assert spark_rows(spark.table("hourly_b")) == spark_rows(A.hourly_status_counts(spark, folder))


def test_sliding_top_urls_stream_equals_table(spark, tmp_path):
    folder = data_dir("sf0.001")
    parts = _land(spark, folder, "access_lines", str(tmp_path / "staged"))
    landing = str(tmp_path / "landing")
    for p in parts:
        _move_in(p, landing)
    handler = SL.SlidingTopK(str(tmp_path / "state"), "url")
    urls = SL.strict_urls(stream_table(spark, landing, "access_lines", max_files_per_trigger=1))
    SL.start(urls, str(tmp_path / "checkpoint"), trigger="available-now", foreach_batch=handler).awaitTermination()
    assert spark_rows(handler.current(spark)) == spark_rows(A.top_urls_sliding(spark, folder))


def test_agent_archive_replay_and_empty_batches(spark, tmp_path):
    folder = data_dir("sf0.001")
    lines = read_table(spark, folder, "access_lines")
    handler = SL.AgentCountArchive(str(tmp_path / "json"), str(tmp_path / "counts"))
    handler(lines, 7)
    first = spark_rows(spark.read.parquet(str(tmp_path / "counts")))
    handler(lines, 7)
    assert spark_rows(spark.read.parquet(str(tmp_path / "counts"))) == first
    assert spark.read.json(str(tmp_path / "json" / "batch_id=7")).count() == lines.count()
    handler(lines.limit(0), 8)
    assert os.path.isdir(tmp_path / "json" / "batch_id=8")


def test_latest_request_upsert_replay_changes_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    lines = read_table(spark, folder, "access_lines")
    existing = read_table(spark, folder, "request_latest")
    handler = SL.LatestRequestUpsert(str(tmp_path / "table"), existing, str(tmp_path / "ledger"))
    handler(lines.where(F.col("line_id") % 2 == 0), 0)
    first_rows = handler.last_report[0]
    handler(lines.where(F.col("line_id") % 2 == 1), 1)
    after = spark_rows(handler.current(spark))
    handler(lines.where(F.col("line_id") % 2 == 1), 1)
    assert spark_rows(handler.current(spark)) == after
    assert after == spark_rows(A.latest_request_upsert(spark, folder))
    # Rows without an address are dropped before writing, so the ledger counts the rows written.
    rows, total = handler.last_report
    assert total == first_rows + rows and rows <= lines.where(F.col("line_id") % 2 == 1).count()


def test_capped_archive_keeps_the_crossing_batch_whole(spark, tmp_path):
    handler = SP.CappedTextArchive(str(tmp_path / "text"), str(tmp_path / "ledger"), cap=1000)
    sizes = [600, 400, 5, 7]
    for batch_id, n in enumerate(sizes):
        batch = spark.range(n).select(F.concat(F.lit("post "), F.col("id").cast("string")).alias("text"))
        handler(batch, batch_id)
    kept = spark.read.text(str(tmp_path / "text"))
    assert kept.count() == 1005
    assert sorted(r.batch_id for r in kept.select("batch_id").distinct().collect()) == [0, 1, 2]
    assert handler.done


def test_session_stream_emits_every_session_of_the_table(spark, tmp_path):
    folder = data_dir("sf0.001")
    parts = _land(spark, folder, "access_lines", str(tmp_path / "staged"))
    landing = str(tmp_path / "landing")
    for p in parts:
        _move_in(p, landing)
    parsed = A.access.request_columns(A.access.parse_access_log(stream_table(spark, landing, "access_lines", 1), event_time=False))
    changes = SS.sessions_stream(A.session_records(parsed))
    SL.start(changes, str(tmp_path / "checkpoint"), "update", "available-now", sink="memory", name="sess").awaitTermination()
    emitted = spark.table("sess")
    last = emitted.groupBy("ip", "session_start").agg(F.max_by(F.struct(*[c for c in emitted.columns if c not in ("ip", "session_start", "is_open")]), "session_length").alias("s"))
    got = last.select("ip", "session_start", "s.session_end", "s.session_length", "s.click_stream", "s.successes", "s.redirects", "s.errors")
    assert spark_rows(got) == spark_rows(A.session_windows(spark, folder))


def test_kmeans_trainer_matches_the_update_rule(spark, tmp_path):
    seeds = spark.createDataFrame([(0, [0.0, 0.0], 0.0), (1, [1.0, 1.0], 0.0), (2, [-5.0, -5.0], 0.0)], SLn.KMEANS_VERSION)
    trainer = SLn.KMeansTrainer(str(tmp_path / "model"), seeds)
    batch = spark.createDataFrame([([10.0, 10.0],), ([20.0, 20.0],), ([0.0, 0.2],)], "features array<double>")
    trainer(batch, 0)
    model = {r.centre_id: r for r in spark.read.parquet(str(tmp_path / "model" / "group=0" / "batch_id=0")).collect()}
    expected = learning.KMeansState([0, 1, 2], [[0, 0], [1, 1], [-5, -5]], [0, 0, 0])
    learning.kmeans_update(expected, np.array([[10, 10], [20, 20], [0, 0.2]], dtype=float))
    for i in range(3):
        assert model[i].weight == expected.weights[i]
        assert np.allclose(model[i].features, expected.centres[i], rtol=0, atol=1e-15)


def test_tailed_source_reads_only_new_complete_lines(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    f = logs / "web-000.log"
    f.write_bytes(b"first\nsecond\nhalf")
    spark.dataSource.register(TailedLinesSource)
    stream = spark.readStream.format("tailed_lines").option("path", str(logs)).load()
    checkpoint, out = str(tmp_path / "checkpoint"), str(tmp_path / "out")
    SL.start(stream, checkpoint, trigger="available-now", sink="parquet", options={"path": out}).awaitTermination()
    assert [r.value for r in spark.read.parquet(out).orderBy("offset").collect()] == ["first", "second"]
    with open(f, "ab") as tail:
        tail.write(b" line\n\xffbad\n")
    stream = spark.readStream.format("tailed_lines").option("path", str(logs)).load()
    SL.start(stream, checkpoint, trigger="available-now", sink="parquet", options={"path": out}).awaitTermination()
    assert [r.value for r in spark.read.parquet(out).orderBy("offset").collect()] == ["first", "second", "half line", "\ufffdbad"]


def test_running_length_stream(spark, tmp_path):
    folder = data_dir("sf0.001")
    parts = _land(spark, folder, "post_feed", str(tmp_path / "staged"))
    landing = str(tmp_path / "landing")
    for p in parts:
        _move_in(p, landing)
    stats = SP.running_length_stats(SP.post_stream(spark, landing, max_files_per_trigger=1))
    SL.start(stats, str(tmp_path / "checkpoint"), "complete", "available-now", sink="memory", name="lens").awaitTermination()
    got = spark.table("lens").collect()[0]
    # After the whole feed, the stream's figures equal the table job's last running row.
    last = P.running_post_length_stats(spark, folder).orderBy(F.col("batch_id").desc()).first()
    assert (got.total_posts, got.total_chars, got.min_length, got.max_length, got.avg_length) == (
        last.total_posts, last.total_chars, last.min_length, last.max_length, last.avg_length
    )


def test_alarm_stream_gives_the_table_verdicts(spark, tmp_path):
    folder = data_dir("sf0.001")
    lines = A.outcome_lines(spark, folder)
    ranked = lines.withColumn("__part", F.ntile(3).over(Window.orderBy("arrival_ts")))
    handler = SL.OutcomeAlarms(str(tmp_path / "alarms"))
    for i in (1, 2, 3):
        handler(ranked.where(F.col("__part") == i).drop("__part"), i - 1)
    # A heartbeat (no outcome) after the last line closes the remaining windows.
    last = lines.agg(F.max("arrival_ts")).first()[0]
    beat = spark.createDataFrame([(last, None)], "arrival_ts timestamp, outcome string")
    beat = beat.select(F.timestamp_seconds(F.unix_seconds("arrival_ts") + 10).alias("arrival_ts"), "outcome")
    handler(beat, 3)
    table = A.error_ratio_alarms(spark, folder)
    end = table.agg(F.max("window_end")).first()[0]
    emitted = spark.read.parquet(str(tmp_path / "alarms" / "verdicts")).drop("group", "batch_id").where(F.col("window_end") <= end)
    assert spark_rows(emitted) == spark_rows(table)


def test_capped_archive_job_stops_itself(spark, tmp_path):
    from eventlens.streaming import jobs

    folder = data_dir("sf0.001")
    parts = _land(spark, folder, "post_feed", str(tmp_path / "staged"), parts=4)
    landing = str(tmp_path / "landing")
    for p in parts:
        _move_in(p, landing)
    total = read_table(spark, folder, "post_feed").count()
    cap = total // 3
    query = jobs.capped_post_archive(
        spark, landing, str(tmp_path / "text"), str(tmp_path / "ledger"), str(tmp_path / "checkpoint"), cap=cap,
        trigger="1 second", escape_newlines=True, max_files_per_trigger=1,
    )
    query.awaitTermination(180)
    assert not query.isActive
    # One line per post: line breaks inside posts are escaped.
    kept = spark.read.text(str(tmp_path / "text")).count()
    assert cap < kept < total


def test_session_job_snapshot_lists_the_live_sessions(spark, tmp_path):
    from eventlens.streaming import jobs

    folder = data_dir("sf0.001")
    parts = _land(spark, folder, "access_lines", str(tmp_path / "staged"))
    landing = str(tmp_path / "landing")
    for p in parts:
        _move_in(p, landing)
    table = str(tmp_path / "sessions")
    lines = stream_table(spark, landing, "access_lines", max_files_per_trigger=1)
    jobs.ip_sessions(lines, table, str(tmp_path / "checkpoint"), trigger="available-now").awaitTermination()
    snapshot = SS.SessionSnapshot(table).live(spark).drop("is_open")
    assert spark_rows(snapshot) == spark_rows(A.ip_sessions(spark, folder))


def test_session_snapshot_forgets_an_idle_session(spark, tmp_path):
    from eventlens.streaming.sessions import SessionSnapshot

    def change(ip: str, minute: int):
        at = f"timestamp '2024-01-01 10:{minute:02}:00'"
        return spark.sql(f"select '{ip}' ip, {at} session_start, {at} session_end, 1L session_length, array('/') click_stream, 1L successes, 0L redirects, 0L errors, true is_open")

    handler = SessionSnapshot(str(tmp_path))
    live = []
    for batch_id, (ip, minute) in enumerate([("a", 0), ("b", 30), ("c", 31)]):
        handler(change(ip, minute), batch_id)
        live.append(sorted(r.ip for r in spark.table("session_data").collect()))
    assert live == [["a"], ["a", "b"], ["b", "c"]]


def test_prediction_streams_carry_on_with_the_newest_model(spark, tmp_path):
    from eventlens.streaming import jobs, learning, sinks

    points, seeds = str(tmp_path / "points"), spark.sql("select 0 centre_id, array(0D) features, 1D weight union all select 1, array(10D), 1D")
    columns = "line_id bigint, label double, x double, y double, features array<double>"

    def run(line_id: int, x: float) -> None:
        spark.createDataFrame([(line_id, 1.0, x, 2.0, [x])], columns).write.mode("append").parquet(points)
        rows = spark.readStream.schema(columns).parquet(points)
        jobs.kmeans_predict(rows, str(tmp_path / "centres"), seeds, str(tmp_path / "k"), str(tmp_path / "ck"), "available-now").awaitTermination()
        jobs.regression_predict(rows, str(tmp_path / "line"), str(tmp_path / "r"), str(tmp_path / "cr"), "available-now").awaitTermination()

    run(1, 4.0)
    sinks.write_version(spark.sql("select 0 centre_id, array(-9D) features, 1D weight union all select 1, array(5D), 1D"), str(tmp_path / "centres"), 2000)
    sinks.write_version(spark.createDataFrame([(3.0, 1.0, 1)], learning.REGRESSION_VERSION), str(tmp_path / "line"), 2000)
    run(2, 4.0)
    got = lambda name: [tuple(r) for r in spark.read.parquet(str(tmp_path / name)).drop("group", "batch_id").orderBy("line_id").collect()]
    assert got("k") == [(1, 1, 0), (2, 1, 1)]
    assert got("r") == [(1, 2.0, 0.0), (2, 2.0, 13.0)]


def test_text_file_stream_reads_each_line_once_across_a_restart(spark, tmp_path):
    logs_dir = tmp_path / "logs"
    logs_dir.mkdir()
    # Made-up log lines for the test.
    (logs_dir / "access-1.log").write_text("one\n\ntwo\n")
    checkpoint, out = str(tmp_path / "checkpoint"), str(tmp_path / "out")
    SL.start(SL.text_file_lines(spark, str(logs_dir)), checkpoint, trigger="available-now", sink="parquet", options={"path": out}).awaitTermination()
    (logs_dir / "access-2.log").write_text("three\n")
    SL.start(SL.text_file_lines(spark, str(logs_dir)), checkpoint, trigger="available-now", sink="parquet", options={"path": out}).awaitTermination()
    got = sorted(r.value for r in spark.read.parquet(out).collect())
    assert got == ["", "one", "three", "two"]
    backfill = sorted(r.value for r in SL.text_file_backfill(spark, str(logs_dir)).collect())
    assert backfill == got


def test_sql_over_batch_handler_is_replay_safe(spark, tmp_path):
    from eventlens.streaming.sinks import SqlOverBatch

    batch = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    handler = SqlOverBatch("SELECT k, sum(v) AS total FROM batch GROUP BY k", str(tmp_path / "out"))
    handler(batch, 4)
    handler(batch, 4)
    got = sorted((r.k, r.total) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == [("a", 3), ("b", 3)]


def test_rotated_file_that_grew_is_read_from_its_start(spark, tmp_path):
    log = tmp_path / "logs" / "a.log"
    log.parent.mkdir()
    spark.dataSource.register(TailedLinesSource)

    def tail():
        lines = spark.readStream.format("tailed_lines").load(str(log.parent))
        out = lines.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c")).option("path", str(tmp_path / "out"))
        out.trigger(availableNow=True).start().awaitTermination()
        return sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect())

    log.write_text("one\ntwo\n")
    assert tail() == ["one", "two"]
    log.write_text("new one\nnew two\nnew three\n")
    assert tail() == ["new one", "new three", "new two", "one", "two"]


def test_each_closed_window_is_printed_once(spark, tmp_path, capsys):
    # Made-up requests: the batches span several slides, and one follows a silence.
    seconds = [[0, 0, 1, 4], [4, 7], [30], [31]]
    handler = SL.SlidingTopK(str(tmp_path / "state"), "url", size=5, slide=1, k=2, show=True)
    for i, batch in enumerate(seconds):
        rows = spark.createDataFrame([(s, f"/{s % 3}") for s in batch], "s int, url string")
        handler(rows.select(F.timestamp_seconds("s").alias("arrival_ts"), "url"), i)
    ends = [line for line in capsys.readouterr().out.splitlines() if line.startswith("1970")]
    # Windows that hold a request and have ended by second 31.
    want = [e for e in range(1, 32) if any(e - 5 <= s < e for b in seconds for s in b)]
    assert ends == [f"1970-01-01 00:00:{e:02}" for e in want]


def test_alarm_messages_across_batches_and_replays(spark, tmp_path):
    # Made-up outcomes: failures for a while, silence, failures again.
    seconds = [*range(0, 40), *range(100, 130)]
    lines = spark.createDataFrame([(s, "Failure") for s in seconds for _ in range(2)] + [(200, None)], "s int, outcome string")
    lines = lines.select(F.timestamp_seconds("s").alias("arrival_ts"), "outcome").persist()
    told = []
    alarms = SL.OutcomeAlarms(str(tmp_path / "a"), min_volume=1)
    handler = SL.AlarmMessages(alarms, str(tmp_path / "m"), told.extend, pause=30)
    for i, (low, high) in enumerate([(0, 25), (25, 39), (39, 110), (110, 300)]):
        part = lines.where(F.unix_seconds("arrival_ts").between(low, high - 1))
        handler(part, i)
        handler(part, i)
    verdicts = spark.read.parquet(str(tmp_path / "a" / "verdicts")).select("window_end", "successes", "failures", "verdict")
    want = spark_rows(alerts.alarm_notifications(verdicts, pause=30))
    assert spark_rows(handler.sent(spark)) == want and len(want) > 4
    assert sorted((r.sent_at, r.kind) for r in told) == sorted((r.sent_at, r.kind) for r in handler.sent(spark).collect())


def test_unified_log_stream_takes_each_delivery_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    names = ("access_lines", "log_messages", "relay_events", "shard_records")

    def run():
        streams = [spark.readStream.schema(spark.read.parquet(f"{folder}/{n}.parquet").schema).parquet(str(tmp_path / n)) for n in names]
        jobs.unified_access_log(*streams, str(tmp_path / "table"), str(tmp_path / "c"), "30 days", "available-now").awaitTermination()

    for n in names:
        spark.read.parquet(f"{folder}/{n}.parquet").write.parquet(str(tmp_path / n))
    run()
    # The second run gets all positioned deliveries once more.
    for n in ("log_messages", "shard_records"):
        spark.read.parquet(f"{folder}/{n}.parquet").write.mode("append").parquet(str(tmp_path / n))
    run()
    handler = SL.UnifiedLog(str(tmp_path / "table"))
    assert spark_rows(handler.lines(spark)) == spark_rows(T.unified_access_log(spark, folder))
    bad = T.merged_log(spark, folder).where("NOT is_valid").select("source", "arrival_ts", "value")
    assert spark_rows(handler.quarantine(spark)) == spark_rows(bad)


def test_archive_has_a_folder_for_batches_without_lines(spark, tmp_path):
    handler = SL.AgentCountArchive(str(tmp_path / "json"), str(tmp_path / "counts"))
    handler(spark.createDataFrame([(None, True)], "value string, beat boolean"), 0)
    assert os.path.isdir(tmp_path / "json" / "batch_id=0")
    assert spark.read.schema("url string").json(str(tmp_path / "json")).count() == 0


def test_changed_table_reads_one_base_and_few_versions(spark, tmp_path):
    latest = lambda rows: rows.groupBy("k").agg(F.max_by("v", "batch_id").alias("v"))
    table = sinks.ChangedTable(str(tmp_path), "k int, v int", latest, every=3)
    want = {}
    for i in range(8):
        changed = {i % 4: i, 9: -i}
        want |= changed
        rows = spark.createDataFrame(list(changed.items()), "k int, v int")
        table.write(rows, i)
        table.write(rows, i)  # a replay
        assert {r.k: r.v for r in table.read(spark).collect()} == want
        assert len(table.versions(spark, i)) <= 4
    assert {r.k: r.v for r in table.read(spark, 1).collect()} == {0: 0, 1: 1, 9: -1}
