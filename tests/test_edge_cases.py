"""Edge cases of each operator on small rows built here.  All lines, posts and numbers
below are made up for the tests."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.functions.text import decode_utf8, post_tokens, utf16_length
from eventlens.operators import access, alerts, batches, posts, sessions, upsert
from eventlens.plans.access import session_records

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 4, 1, tzinfo=UTC)

GOOD = '10.0.0.1 - - [01/Apr/2024:00:00:01 +0000] "GET /a HTTP/1.1" 200 12 "-" "UA"'


def _lines(spark, values):
    rows = [(i, T0 + dt.timedelta(seconds=i), "web-000/access.log", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, arrival_ts timestamp, file_name string, value string")


def _parsed(spark, values):
    return access.request_columns(access.parse_access_log(_lines(spark, values)))


def test_malformed_lines_are_invalid(spark):
    bad = [
        'host.example - - [01/Apr/2024:00:00:01 +0000] "GET / HTTP/1.1" 200 1 "-" "UA"',
        '::1 - - [01/Apr/2024:00:00:01 +0000] "GET / HTTP/1.1" 200 1 "-" "UA"',
        '10.0.0.1 - - [01/Apr/2024:00:00:01 +0000] "GET / HTTP/1.1" 200 1',
        GOOD + " 17",
        "",
        "10.0.0.1\t-\t- [01/Apr/2024:00:00:01 +0000] \"GET / HTTP/1.1\" 200 1 \"-\" \"UA\"",
        "garbled \u0000 line",
    ]
    rows = _parsed(spark, bad).collect()
    assert [r.is_valid for r in rows] == [False] * len(bad)
    assert all(r.ip is None and r.request is None for r in rows)
    assert {r.url_strict for r in rows} == {"[error]"} and {r.url for r in rows} == {"error"}
    assert {r.status_code for r in rows} == {0} and {r.outcome for r in rows} == {"Other"}


def test_missing_address_and_extra_quoted_field(spark):
    rows = _parsed(spark, [' - - [01/Apr/2024:00:00:01 +0000] "GET / HTTP/1.1" 200 1 "-" "UA" "x"']).collect()
    assert rows[0].is_valid and rows[0].ip is None and rows[0].agent == 'UA" "x'


def test_line_with_a_nul_byte_still_parses(spark):
    line = GOOD.replace('"UA"', '"U\u0000A"')
    r = _parsed(spark, [line]).collect()[0]
    assert r.is_valid and r.agent == "U\u0000A" and r.url == "/a"


@pytest.mark.parametrize(
    "date,wall,instant",
    [
        ("[29/Nov/2015:03:50:05 -0800]", dt.datetime(2015, 11, 29, 3, 50, 5), dt.datetime(2015, 11, 29, 11, 50, 5)),
        ("[1/Apr/2024:13:42:03 +0200]", dt.datetime(2024, 4, 1, 13, 42, 3), dt.datetime(2024, 4, 1, 11, 42, 3)),
        ("[01/Apr/2024:13:42:03]", None, None),
        ("[31/Feb/2024:13:42:03 +0000]", None, None),
        ("[01/apr/2024:13:42:03 +0000]", None, None),
    ],
)
def test_log_dates(spark, date, wall, instant):
    line = f'10.0.0.1 - - {date} "GET / HTTP/1.1" 200 1 "-" "UA"'
    r = access.with_event_times(_lines(spark, [line])).collect()[0]
    assert r.is_valid
    assert r.event_ts == wall and r.event_instant == instant


@pytest.mark.parametrize(
    "request_text,strict,lenient",
    [("GET /a HTTP/1.1", "/a", "/a"), ("GET /a", "[error]", "/a"), ("-", "[error]", "[error]"),
     ("", "[error]", "[error]"), ("GET /a b HTTP/1.1", "[error]", "/a"), ("GET /a HTTP/1.1 ", "/a", "/a"),
     ("GET  /a", "", "")],
)
def test_url_rules(spark, request_text, strict, lenient):
    line = f'10.0.0.1 - - [01/Apr/2024:00:00:01 +0000] "{request_text}" 200 1 "-" "UA"'
    r = _parsed(spark, [line]).collect()[0]
    assert (r.url_strict, r.url) == (strict, lenient)


def test_status_outcomes_and_families(spark):
    lines = [GOOD.replace(" 200 ", f" {s} ") for s in ("200", "302", "404", "500", "101", "499")]
    rows = access.status_families(access.parse_access_log(_lines(spark, lines))).orderBy("line_id").collect()
    assert [(r.success, r.redirect, r.error) for r in rows] == [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 1), (0, 0, 0), (0, 0, 1)]
    outcomes = [r.outcome for r in _parsed(spark, lines).orderBy("line_id").collect()]
    assert outcomes == ["Success", "Other", "Other", "Failure", "Other", "Other"]


@pytest.mark.parametrize(
    "text,tokens",
    [("a  b ", ["a", "", "b"]), ("", [""]), ("  ", []), (None, []), ("a\tb\nc d", ["a\tb\nc", "d"]), (" a", ["", "a"])],
)
def test_post_tokens(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(post_tokens(F.col("text")).alias("t")).first().t == tokens


def test_hashtags_and_words(spark):
    feed = spark.createDataFrame([(1, "#Go #go, # a#b ΣΑΣ")], "post_id bigint, text string")
    toks = posts.tokens(feed)
    assert [r.hashtag for r in posts.hashtags(toks).orderBy("position").collect()] == ["#go", "#go,", "#"]
    assert [r.word for r in posts.words(toks).orderBy("position").collect()] == ["a#b", "σας"]


def test_utf16_lengths(spark):
    df = spark.createDataFrame([("a\U0001F600",), ("é",), ("🇫🇷",), (None,)], "text string")
    assert [r.n for r in df.select(utf16_length(F.col("text")).alias("n")).collect()] == [3, 2, 4, None]


def test_running_length_stats_skip_empty_batches(spark):
    rows = [(0, 3), (0, 4), (2, 10), (3, None)]
    df = spark.createDataFrame(rows, "batch_id bigint, length int")
    got = [tuple(r) for r in batches.running_length_stats(df).orderBy("batch_id").collect()]
    assert got == [(0, 2, 7, 3, 4, 3), (2, 3, 17, 3, 10, 5)]


@pytest.mark.parametrize(
    "successes,failures,verdict",
    [(100, 50, "OK"), (100, 51, "ALARM"), (0, 101, "ALARM"), (0, 100, "LOW_VOLUME"), (0, 0, "NO_TRAFFIC")],
)
def test_verdicts(spark, successes, failures, verdict):
    df = spark.createDataFrame([(successes, failures)], "s bigint, f bigint")
    assert df.select(alerts.verdict(F.col("s"), F.col("f"), 0.5).alias("v")).first().v == verdict


def test_silence_gets_a_no_traffic_verdict(spark):
    rows = [(T0, "Success"), (T0 + dt.timedelta(seconds=20), "Other")]
    df = spark.createDataFrame(rows, "arrival_ts timestamp, outcome string")
    got = alerts.error_ratio_alarms(df).orderBy("window_end").collect()
    assert len(got) == 7 and got[0].verdict == "LOW_VOLUME"
    assert {r.verdict for r in got[1:]} == {"NO_TRAFFIC"}


def _records(spark, seconds, urls=None, statuses=None):
    urls = urls or [f"/u{i}" for i in range(len(seconds))]
    statuses = statuses or ["200"] * len(seconds)
    lines = [
        (i, T0 + dt.timedelta(seconds=s), "f", f'10.0.0.9 - - [01/Apr/2024:00:00:01 +0000] "GET {u} HTTP/1.1" {st} 1 "-" "UA"')
        for i, (s, u, st) in enumerate(zip(seconds, urls, statuses))
    ]
    df = spark.createDataFrame(lines, "line_id bigint, arrival_ts timestamp, file_name string, value string")
    return session_records(access.request_columns(access.parse_access_log(df, event_time=False)))


def test_session_keeps_first_ten_urls_and_counts_all(spark):
    rec = _records(spark, list(range(12)), statuses=["200"] * 10 + ["101", "302"])
    s = sessions.sessionize(rec).collect()
    assert len(s) == 1 and s[0].session_length == 12
    assert s[0].click_stream == [f"/u{i}" for i in range(10)]
    assert (s[0].successes, s[0].redirects, s[0].errors) == (10, 1, 0)


def test_session_gap_of_exactly_the_timeout_stays_in(spark):
    rec = _records(spark, [0, 1800, 3601])
    got = sorted(r.session_length for r in sessions.sessionize(rec).collect())
    assert got == [1, 2]


def test_upsert_replay_and_ties(spark):
    existing = spark.createDataFrame([("1.1.1.1", "/old", 200, "UA", T0)], "ip string, url string, status int, agent string, updated_ts timestamp")
    incoming = spark.createDataFrame(
        [(1, T0, "1.1.1.1", "/same-stamp", 200, "UA"), (2, T0, "1.1.1.1", "/higher-id", 200, "UA"), (3, T0, None, "/x", 200, "UA")],
        "line_id bigint, arrival_ts timestamp, ip string, url string, status int, agent string",
    )
    once = upsert.upsert_latest(existing, incoming).collect()
    assert [(r.ip, r.url) for r in once] == [("1.1.1.1", "/higher-id")]
    again = upsert.upsert_latest(upsert.upsert_latest(existing, incoming), incoming).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in once]


def test_utf8_repair(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"),), (bytearray(b"line\r\n"),)], "b binary")
    assert [r.s for r in df.select(decode_utf8(F.col("b")).alias("s")).collect()] == ["a�b", "line\r\n"]


def test_landing_splits_typed_lines_and_quarantine(spark, tmp_path):
    import os

    from eventlens.plans import access as A

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "parsed")
    A.land_parsed_lines(spark, folder, out)
    typed = A.read_typed_lines(spark, out)
    quarantined = A.read_quarantine(spark, out)
    everything = A.parse_access_log(spark, folder)
    assert typed.count() == everything.where(F.col("is_valid")).count()
    want = sorted(tuple(r) for r in A.access_log_quarantine(spark, folder).collect())
    assert sorted(tuple(r) for r in quarantined.collect()) == want


def test_approximate_top_k_keeps_its_error_bound(spark):
    import random
    from collections import Counter

    from eventlens.operators import sliding

    # Made-up high-rate traffic: 2,500 rows per second over 6 seconds, skewed over 3,000 keys.
    rng = random.Random(7)
    rows = []
    for sec in range(6):
        for _ in range(2500):
            key = f"/k{min(int(rng.paretovariate(0.6)), 3000)}"
            rows.append((T0 + dt.timedelta(seconds=sec, microseconds=rng.randrange(10**6)), key))
    df = spark.createDataFrame(rows, "arrival_ts timestamp, url string")
    size, slide, k, eps = 3, 1, 10, 0.001
    got = sliding.approx_sliding_top_k(df, "arrival_ts", "url", size, slide, k, eps).collect()
    per_window = {}
    for ts, key in rows:
        s = int(ts.timestamp())
        for e in range(s + 1, s + size + 1):
            per_window.setdefault(e, Counter())[key] += 1
    listed = {}
    for r in got:
        listed.setdefault(int(r.window_end.timestamp()), {})[r.url] = r["count"]
    assert set(listed) == set(per_window)
    # Each second holds keys at or below eps of its rows, so the pruning is exercised.
    per_second = Counter((int(ts.timestamp()), key) for ts, key in rows)
    assert any(c <= eps * 2500 for c in per_second.values())
    for end, counts in per_window.items():
        n = sum(counts.values())
        e = eps * n
        ranked = sorted(counts.values(), reverse=True)
        t = ranked[k - 1] if len(ranked) >= k else 0
        est = listed[end]
        assert len(est) <= k
        for key, c in est.items():
            assert abs(c - counts[key]) <= e and counts[key] >= t - 2 * e
        for key, c in counts.items():
            if c > t + 2 * e:
                assert key in est


def test_top_k_drops_keys_that_never_rank(spark):
    from eventlens.operators import sliding

    # Keys 0 to 4 come every second, up to nine times; hundreds of others once each.
    often = [(f"k{i}", s, 5 + i) for i in range(5) for s in range(1200)]
    panes = spark.createDataFrame(often + [(f"rare{s}", s, 1) for s in range(1200)], "key string, pane bigint, c bigint")
    got = sliding.top_k_from_panes(panes, "key", 60, 1, 3).where("window_end between timestamp_seconds(60) and timestamp_seconds(1200)")
    assert {(r["rank"], r["key"], r["count"]) for r in got.collect()} == {(1, "k4", 540), (2, "k3", 480), (3, "k2", 420)}
    steps = spark.createDataFrame(
        [("a", 0, 5, 9), ("b", 0, 4, 4), ("c", 0, 0, 4), ("d", 0, 0, 3), ("e", 0, 1, 3), ("d", 1, 0, 3), ("e", 1, 2, 3)],
        "key string, bucket bigint, low bigint, high bigint",
    )
    kept = sliding.contenders(steps, "key", 2).collect()
    assert sorted((r.bucket, r.key) for r in kept) == [(0, "a"), (0, "b"), (0, "c"), (1, "d"), (1, "e")]
