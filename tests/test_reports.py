"""Reports and parsers on odd values, compared with plain Python."""
import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from eventlens.functions.logs import event_wall_clock
from eventlens.functions.numbers import parse_vector
from eventlens.operators.hourly import watermarked_status_counts
from eventlens.plans import access


def test_wall_clock_ignores_any_zone(spark):
    texts = ["[29/Nov/2015:03:50:05 +1900]", "[29/Nov/2015:03:50:05 +0075]", "[29/Nov/2015:03:50:05 -0800]", "[31/Feb/2015:03:50:05 +0000]", "[29/Nov/2015:03:50:05]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(event_wall_clock(F.col("t")).cast("string")).collect()
    assert [r[0] for r in rows] == ["2015-11-29 03:50:05"] * 3 + [None] * 2


def test_oversized_sparse_vectors_are_invalid(spark):
    texts = ["(2,[99999999999],[1.0])", "(2000000000,[0],[1])", "(99999999999,[0],[1])", "(3,[2],[1.5])"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_vector(F.col("t"))).collect()
    assert [r[0] for r in rows] == [None, None, None, [0.0, 0.0, 1.5]]


def test_watermark_drops_lines_of_closed_hours_only(spark):
    at = lambda h, m: dt.datetime(2024, 4, 1, h, m)
    # Arrival second, event time: the third line is late but its hour is open, the fifth one's is closed.
    lines = [(0, at(9, 5)), (1, at(10, 5)), (2, at(9, 30)), (3, at(10, 11)), (4, at(9, 59)), (5, at(11, 20))]
    rows = [(dt.datetime(2024, 4, 2, 0, 0, s), t, "200", True) for s, t in lines]
    df = spark.createDataFrame(rows, "arrival_ts timestamp, event_instant timestamp, status string, is_valid boolean")
    got = {(r.window_start.hour, r["count"]) for r in watermarked_status_counts(df).collect()}
    assert {n for _, n in got} == {2} and len(got) == 2


def test_daily_report_adds_up(spark):
    lines = access.parse_access_log(spark, data_dir("odd")).where("is_valid and event_ts is not null").collect()
    days, seen = defaultdict(lambda: [0, set(), 0, 0]), {}
    for r in lines:
        day = days[r.event_ts.date()]
        day[0] += 1
        day[2] += int(r.bytes) if r.bytes and r.bytes.isascii() and r.bytes.isdigit() and int(r.bytes) < 2**63 else 0
        if r.ip is not None:
            day[1].add(r.ip)
            seen[r.ip] = min(seen.get(r.ip, r.event_ts.date()), r.event_ts.date())
    want = {d: (n, len(ips), sum(seen[i] == d for i in ips), size) for d, (n, ips, size, _) in days.items()}
    got = access.daily_site_report(spark, data_dir("odd")).collect()
    assert {r.day: (r.requests, r.visitors, r.new_visitors, r.bytes_sent) for r in got} == want
    failures = access.status_outcomes(spark, data_dir("odd")).where("outcome = 'Failure'").count()
    assert 0 < sum(r.failures for r in got) <= failures
