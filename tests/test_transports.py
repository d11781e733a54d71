"""The unified log of all transports on made-up deliveries."""
import datetime as dt

from eventlens.operators import access
from eventlens.sources import transports

LINE = '1.2.3.4 - - [01/Apr/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 {} "-" "made-up"'


def test_each_delivery_counts_once(spark):
    t = dt.datetime(2024, 4, 1)
    raw = LINE.format(7).encode()
    files = spark.createDataFrame([(t, LINE.format("007")), (t, LINE.format("007")), (t, LINE.format("-")), (t, LINE.format(10**20)), (t, "bad"), (t, None)], "arrival_ts timestamp, value string")
    messages = spark.createDataFrame([("a", 0, 1, t, raw), ("a", 0, 1, t, raw), ("a", 1, 1, t, raw), ("b", 0, 1, t, None)], "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    events = spark.createDataFrame([(t, raw), (t, raw), (t, b"\xff")], "received_ts timestamp, body binary")
    records = spark.createDataFrame([("s", "1", t, raw), ("s", "1", t, raw), ("r", "1", t, raw)], "stream_name string, sequence_number string, approximate_arrival_ts timestamp, data binary")
    got = access.typed_log(transports.merged_lines(files, messages, events, records)).collect()
    valid = sorted((r.source, -1 if r.bytes is None else r.bytes) for r in got if r.is_valid)
    assert valid == [("broker", 7)] * 2 + [("file", -1)] * 2 + [("file", 7)] * 2 + [("relay", 7)] * 2 + [("shard", 7)] * 2
    assert sorted((r.source, r.value) for r in got if not r.is_valid) == [("file", "bad"), ("relay", "�")]
