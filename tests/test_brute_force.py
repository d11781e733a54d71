"""Jobs without reference SQL, checked against plain-Python versions on whole small tables."""
import math

import pytest

from eventlens.plans import learning as LJ
from eventlens.plans import transports as TJ
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


@pytest.mark.parametrize("folder", FOLDERS)
def test_broker_lines_decode_every_value(spark, folder):
    path = data_dir(folder)
    want = sorted(
        (r["topic"], r["partition"], r["offset"], _decode(r["value"]))
        for r in brute.table(path, "log_messages")
        if r["value"] is not None
    )
    got = sorted((r.topic, r.partition, r.offset, r.line) for r in TJ.broker_lines(spark, path).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_shard_and_relay_lines_keep_every_record(spark, folder):
    path = data_dir(folder)
    shard_want = sorted((r["sequence_number"], _decode(r["data"])) for r in brute.table(path, "shard_records"))
    shard_got = sorted((r.sequence_number, r.line) for r in TJ.shard_lines(spark, path).collect())
    assert shard_got == shard_want
    relay_want = sorted(
        (_decode(r["body"]), tuple(sorted(dict(r["headers"] or []).items()))) for r in brute.table(path, "relay_events")
    )
    relay_got = sorted((r.line, tuple(sorted((r.headers or {}).items()))) for r in TJ.relay_lines(spark, path).collect())
    assert relay_got == relay_want


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,table,body,clock",
    [
        (TJ.broker_top_urls, "log_messages", "value", "timestamp"),
        (TJ.shard_top_urls, "shard_records", "data", "approximate_arrival_ts"),
        (TJ.relay_top_urls, "relay_events", "body", "received_ts"),
    ],
)
def test_transport_top_urls_match_brute_force(spark, folder, job, table, body, clock):
    path = data_dir(folder)
    rows = [
        (brute.epoch_s(r[clock]), brute.strict_url(_decode(r[body])))
        for r in brute.table(path, table)
        if r[body] is not None
    ]
    want = brute.sliding_top(rows)
    got = {
        (int(r.window_end.timestamp()), r.rank): (r.url, r["count"]) for r in job(spark, path).collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_vectors_and_labeled_points(spark, folder):
    path = data_dir(folder)
    train = [r for r in brute.table(path, "cluster_lines") if r["channel"] == "train"]
    want = {r["line_id"]: brute.parse_vector(r["value"]) for r in train}
    got = {r.line_id: (list(r.features) if r.is_valid else None) for r in LJ.parse_vectors(spark, path).collect()}
    assert got == want
    labeled = [("cluster_lines", r) for r in brute.table(path, "cluster_lines") if r["channel"] == "test"]
    labeled += [("speed_lines", r) for r in brute.table(path, "speed_lines")]
    want_l = {(s, r["line_id"]): brute.parse_labeled(r["value"]) for s, r in labeled}
    got_l = {
        (r.source, r.line_id): ((r.label, list(r.features)) if r.is_valid else None)
        for r in LJ.parse_labeled_points(spark, path).collect()
    }
    assert got_l == want_l


def _close(a, b, rel=1e-9):
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def _kmeans_inputs(path):
    lines = brute.table(path, "cluster_lines")
    train, tests = [], []
    for r in lines:
        b = brute.epoch_s(r["arrival_ts"])
        if r["channel"] == "train":
            v = brute.parse_vector(r["value"])
            if v is not None and len(v) == 2:
                train.append((b, v))
        else:
            p = brute.parse_labeled(r["value"])
            if p is not None and len(p[1]) == 2:
                tests.append((r["line_id"], b, p[0], p[1]))
    seeds = [(r["centre_id"], list(r["features"]), r["weight"]) for r in brute.table(path, "kmeans_seeds")]
    return train, tests, seeds


@pytest.mark.parametrize("folder", FOLDERS)
def test_kmeans_history_and_predictions(spark, folder):
    path = data_dir(folder)
    train, tests, seeds = _kmeans_inputs(path)
    history, at_probe = brute.kmeans(train, seeds, {b for _, b, _, _ in tests})
    got = LJ.kmeans_model_history(spark, path).collect()
    assert len(got) == sum(len(v) for v in history.values())
    for r in got:
        cid, centre, weight = history[r.batch_id][r.centre_id]
        assert cid == r.centre_id and _close(weight, r.weight)
        assert all(_close(a, b) for a, b in zip(centre, r.features))
    final = {r.centre_id: r for r in LJ.kmeans_stream_train(spark, path).collect()}
    last = history[max(history)]
    for cid, centre, weight in last:
        assert _close(final[cid].weight, weight) and all(_close(a, b) for a, b in zip(centre, final[cid].features))
    predicted = {r.line_id: (r.label, r.cluster) for r in LJ.kmeans_stream_predict(spark, path).collect()}
    assert len(predicted) == len(tests)
    for line_id, b, label, point in tests:
        model = at_probe[b]
        d = [sum((x - c) ** 2 for x, c in zip(point, centre)) for _, centre, _ in model]
        best = min(d)
        assert predicted[line_id][0] == int(label)
        # Points within 1e-9 relative distance of a tie may go either way.
        assert d[predicted[line_id][1]] <= best * (1 + 1e-9) + 1e-12


def _regression_inputs(path, channel):
    out = []
    for r in brute.table(path, "speed_lines"):
        if r["channel"] != channel:
            continue
        p = brute.parse_labeled(r["value"])
        if p is not None and len(p[1]) == 1:
            out.append((r["line_id"], brute.epoch_s(r["arrival_ts"]), p[1][0], p[0]))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_regression_history_predictions_and_errors(spark, folder):
    path = data_dir(folder)
    train = [(b, x, y) for _, b, x, y in _regression_inputs(path, "train")]
    tests = _regression_inputs(path, "test")
    history, at_probe = brute.regression(train, {b for _, b, _, _ in tests})
    got = {r.batch_id: r for r in LJ.regression_model_history(spark, path).collect()}
    assert set(got) == set(history)
    for b, (w, c, n) in history.items():
        assert _close(got[b].weight, w, 1e-7) and _close(got[b].intercept, c, 1e-7) and got[b].points == n
    final = LJ.regression_stream_train(spark, path).collect()[0]
    w, c, _ = history[max(history)]
    assert _close(final.weight, w, 1e-7) and _close(final.intercept, c, 1e-7) and final.batches == len(history)
    preds = {r.line_id: r for r in LJ.regression_stream_predict(spark, path).collect()}
    assert len(preds) == len(tests)
    sq = []
    for line_id, b, x, y in tests:
        w, c = at_probe[b]
        assert _close(preds[line_id].prediction, w * x + c, 1e-7) and preds[line_id].label == y
        sq.append((w * x + c - y) ** 2)
    summary = LJ.regression_error_summary(spark, path).collect()[0]
    assert summary.test_points == len(tests) and _close(summary.mse, sum(sq) / len(sq), 1e-7)


def test_regression_matches_the_worked_example():
    from eventlens.operators.learning import sgd_fit

    xs, ys = [-1.0, 0.0, 1.0, 2.0], [1.5, 0.4, -0.6, -1.4]
    w, c = sgd_fit(0.0, 4, sum(xs), sum(x * x for x in xs), sum(ys), sum(x * y for x, y in zip(xs, ys)))
    assert _close(w, -0.8722772257, 1e-9) and _close(c, 0.4960179291, 1e-9)


def test_kmeans_split_revives_an_empty_centre():
    import numpy as np

    from eventlens.operators.learning import KMeansState, kmeans_update

    s = KMeansState([0, 1, 2], [[0, 0], [1, 1], [-5, -5]], [0, 0, 0])
    kmeans_update(s, np.array([[10, 10], [20, 20], [0, 0.2]], dtype=float))
    assert s.weights.tolist() == [1.0, 1.0, 1.0]
    assert s.centres[0].tolist() == [0.0, 0.2]
    assert np.allclose(s.centres[1] - 15, 1.5e-13, rtol=0.01) and np.allclose(s.centres[2] - 15, -1.5e-13, rtol=0.01)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_chunked_replay_equals_single_chunk(spark, folder):
    from pyspark.sql import functions as F

    from eventlens.operators import learning
    from eventlens.sources.tables import read_table

    path = data_dir(folder)
    lines = learning.with_arrival_batch(read_table(spark, path, "cluster_lines"))
    train = lines.where(F.col("channel") == "train").select("batch_id", learning.parse_vector(F.col("value")).alias("features"))
    train = train.where(F.size("features") == 2)
    probes = lines.where(F.col("channel") == "test").select("batch_id")
    seeds = read_table(spark, path, "kmeans_seeds")
    whole = learning.kmeans_replay(train, probes, seeds)
    chunked = learning.kmeans_replay(train, probes, seeds, rows_per_chunk=60)
    key = ["batch_id", "kind", "centre_id"]
    a = [(tuple(r[k] for k in key), list(r.features), r.weight) for r in whole.orderBy(*key).collect()]
    b = [(tuple(r[k] for k in key), list(r.features), r.weight) for r in chunked.orderBy(*key).collect()]
    assert len(a) == len(b) and a == b

    speeds = learning.with_arrival_batch(read_table(spark, path, "speed_lines"))
    parsed = speeds.select("batch_id", "channel", learning.parse_labeled_point(F.col("value")).alias("p"))
    points = parsed.where(F.size("p.features") == 1).select(
        "batch_id", "channel", F.col("p.label").alias("y"), F.col("p.features")[0].alias("x")
    )
    reg_train = points.where(F.col("channel") == "train")
    reg_probes = points.where(F.col("channel") == "test")
    key = ["batch_id", "kind"]
    ra = [tuple(r) for r in learning.regression_replay(reg_train, reg_probes).orderBy(*key).collect()]
    rb = [tuple(r) for r in learning.regression_replay(reg_train, reg_probes, rows_per_chunk=40).orderBy(*key).collect()]
    assert ra == rb
