"""Online learning per arrival batch: streaming k-means and streaming linear regression.

Both learners see the input as a sequence of arrival batches and update one
model per batch.  Scoring a test row uses the model as it stands after the
row's own batch, so training emits the model at every batch that holds test
rows ("probes") and scoring is an equi-join on the batch id.

* Regression: a batch's gradient steps need only n, sum x, sum x^2, sum y and
  sum xy, which Spark computes per batch with a partial aggregate; the ordered
  replay then walks one small row per batch.
* K-means: which centre a point joins depends on the model, so points replay in
  order through :func:`eventlens.operators.replay.replay`, chunk by chunk; only
  the model crosses chunk boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.numbers import parse_labeled_point, parse_vector
from eventlens.functions.timecols import batch_index
from eventlens.operators.replay import replay

TRAIN, PROBE = 0, 1

# Streaming k-means constants: a centre lighter than this fraction of the heaviest is
# split off the heaviest, which moves by this relative amount per coordinate.
KMEANS_SPLIT_RATIO = 1e-8
KMEANS_SPLIT_SHIFT = 1e-14

# Streaming regression by gradient descent: steps per batch, step size (divided by the
# square root of the step number), convergence tolerance and the intercept's restart value.
SGD_ITERATIONS = 50
SGD_STEP = 0.1
SGD_TOLERANCE = 0.001
SGD_INTERCEPT_START = 1.0


# ---------------------------------------------------------------------------
# Parsing


def parse_vectors(lines: DataFrame) -> DataFrame:
    """line_id, is_valid, features for vector text lines."""
    feats = parse_vector(F.col("value"))
    return lines.select("line_id", feats.isNotNull().alias("is_valid"), feats.alias("features"))


def parse_labeled_points(lines: DataFrame, source: str | Column) -> DataFrame:
    """source, line_id, is_valid, label, features for labelled point text lines."""
    src = F.lit(source) if isinstance(source, str) else source
    staged = lines.select(src.alias("source"), "line_id", parse_labeled_point(F.col("value")).alias("__p"))
    return staged.select(
        "source",
        "line_id",
        F.col("__p").isNotNull().alias("is_valid"),
        F.col("__p.label").alias("label"),
        F.col("__p.features").alias("features"),
    )


# ---------------------------------------------------------------------------
# Streaming k-means

KMEANS_OUT = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("centre_id", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("weight", T.DoubleType()),
])


class KMeansState:
    """Centres, weights and the last batch applied; small enough to ship to every chunk."""

    def __init__(self, ids, centres, weights, last_batch=None):
        self.ids = np.asarray(ids, dtype=np.int32)
        self.centres = np.asarray(centres, dtype=np.float64)
        self.weights = np.asarray(weights, dtype=np.float64)
        self.last_batch = last_batch

    def copy(self) -> KMeansState:
        return KMeansState(self.ids.copy(), self.centres.copy(), self.weights.copy(), self.last_batch)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre by squared Euclidean distance, ties to the lowest index."""
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1)


def kmeans_update(state: KMeansState, points: np.ndarray) -> None:
    """Fold one batch of points into the model, then split off a dying centre."""
    if len(points):
        idx = nearest_centre(points, state.centres)
        for j in np.unique(idx):
            members = points[idx == j]
            n, m = state.weights[j], float(len(members))
            state.centres[j] = (n * state.centres[j] + members.sum(axis=0)) / (n + m)
            state.weights[j] = n + m
    kmeans_split(state)


def kmeans_split(state: KMeansState) -> bool:
    """Split the heaviest centre if the lightest is below the ratio; True if it split."""
    light = int(np.argmin(state.weights))
    heavy = int(np.argmax(state.weights))
    if not state.weights[light] < KMEANS_SPLIT_RATIO * state.weights[heavy]:
        return False
    mean = (state.weights[light] + state.weights[heavy]) / 2.0
    x = state.centres[heavy].copy()
    p = KMEANS_SPLIT_SHIFT * np.maximum(np.abs(x), 1.0)
    state.centres[heavy] = x + p
    state.centres[light] = x - p
    state.weights[light] = mean
    state.weights[heavy] = mean
    return True


def _kmeans_rows(state: KMeansState, batch_id: int, kind: int) -> list[tuple]:
    return [
        (batch_id, kind, int(cid), [float(v) for v in c], float(w))
        for cid, c, w in zip(state.ids, state.centres, state.weights)
    ]


def _kmeans_chunk(initial: KMeansState, first_batch: int | None, last_batch: int | None):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = initial.copy()

        def catch_up(until: int) -> None:
            # Empty batches between the last applied one and ``until`` may still split.
            if state.last_batch is None:
                return
            gap = min(until, last_batch + 1) - state.last_batch - 1
            for _ in range(max(0, gap)):
                if not kmeans_split(state):
                    break
            state.last_batch = max(state.last_batch, min(until, last_batch + 1) - 1)

        def apply(batch: int, points: np.ndarray, kinds: set[int], out: list) -> None:
            in_range = first_batch is not None and first_batch <= batch <= last_batch
            if in_range:
                catch_up(batch)
                kmeans_update(state, points)
                state.last_batch = batch
            elif first_batch is not None and batch > last_batch:
                catch_up(batch)
            if TRAIN in kinds:
                out.extend(_kmeans_rows(state, batch, TRAIN))
            if PROBE in kinds:
                out.extend(_kmeans_rows(state, batch, PROBE))

        pending_batch, pending_points, pending_kinds = None, [], set()
        for pdf in frames:
            out: list = []
            for b, kind, feats in zip(pdf["batch_id"].to_numpy(), pdf["kind"].to_numpy(), pdf["features"]):
                b = int(b)
                if pending_batch is not None and b != pending_batch:
                    pts = np.array(pending_points, dtype=np.float64).reshape(-1, state.centres.shape[1])
                    apply(pending_batch, pts, pending_kinds, out)
                    pending_points, pending_kinds = [], set()
                pending_batch = b
                pending_kinds.add(int(kind))
                if int(kind) == TRAIN:
                    pending_points.append(np.asarray(feats, dtype=np.float64))
            if out:
                yield pd.DataFrame(out, columns=KMEANS_OUT.fieldNames())
        if pending_batch is not None:
            out = []
            pts = np.array(pending_points, dtype=np.float64).reshape(-1, state.centres.shape[1])
            apply(pending_batch, pts, pending_kinds, out)
            yield pd.DataFrame(out, columns=KMEANS_OUT.fieldNames())

    return run


def kmeans_replay(
    train: DataFrame,
    probes: DataFrame,
    seeds: DataFrame,
    rows_per_chunk: int = 2_000_000,
    batches: DataFrame | None = None,
) -> DataFrame:
    """Model versions of streaming k-means.

    ``train``: batch_id, features (points of equal dimension).  ``probes``: batch_id of
    batches whose model is wanted.  ``seeds``: centre_id, features, weight.  Batches run
    from the first to the last batch_id of ``batches`` (by default of ``train``), empty ones included.  Returns rows of
    KMEANS_OUT: kind 0 after every training batch, kind 1 at every probe batch.
    """
    seed_rows = seeds.orderBy("centre_id").collect()  # the model itself: k rows
    initial = KMeansState(
        [r["centre_id"] for r in seed_rows], [list(r["features"]) for r in seed_rows], [r["weight"] for r in seed_rows]
    )
    span = (train if batches is None else batches).agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
    first_batch, last_batch = span["lo"], span["hi"]
    rows = train.select("batch_id", F.lit(TRAIN).alias("kind"), "features").unionByName(
        probes.select("batch_id").distinct().select(
            "batch_id", F.lit(PROBE).alias("kind"), F.lit(None).cast("array<double>").alias("features")
        )
    )

    def state_after(chunk_out: DataFrame, state: KMeansState) -> KMeansState:
        last = chunk_out.where(F.col("kind") == TRAIN).agg(F.max("batch_id")).first()[0]
        if last is None:
            return state
        model = chunk_out.where((F.col("kind") == TRAIN) & (F.col("batch_id") == last)).orderBy("centre_id").collect()
        return KMeansState(
            [r["centre_id"] for r in model], [list(r["features"]) for r in model], [r["weight"] for r in model], last
        )

    return replay(
        rows,
        "batch_id",
        ["batch_id", "kind"],
        lambda state: _kmeans_chunk(state, first_batch, last_batch),
        KMEANS_OUT,
        initial,
        state_after,
        rows_per_chunk,
    )


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def assign_clusters(points: DataFrame, models: DataFrame) -> DataFrame:
    """Nearest centre for each point under its batch's model (equi-join on batch_id).

    ``models``: batch_id, centre_id, features.  Ties go to the lowest centre_id.
    """
    per_batch = models.groupBy("batch_id").agg(
        F.collect_list(F.struct("centre_id", F.col("features").alias("c"))).alias("model")
    )
    joined = points.join(per_batch, on="batch_id", how="inner")
    best = F.array_min(
        F.transform(
            F.col("model"),
            lambda m: F.struct(squared_distance(m["c"], F.col("features")).alias("d"), m["centre_id"].alias("id")),
        )
    )
    return joined.withColumn("cluster", best["id"]).drop("model")


def final_centres(history: DataFrame, seeds: DataFrame) -> DataFrame:
    """The model after the last batch: each centre's latest version, or its seed."""
    versions = history.select("batch_id", "centre_id", "features", "weight").unionByName(
        seeds.select(F.lit(-(2**62)).cast("bigint").alias("batch_id"), "centre_id", "features", "weight")
    )
    return versions.groupBy("centre_id").agg(
        F.max_by(F.struct("features", "weight"), "batch_id").alias("m")
    ).select("centre_id", "m.features", "m.weight")


# ---------------------------------------------------------------------------
# Streaming linear regression

REGRESSION_OUT = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("points", T.LongType()),
])


def sgd_fit(w: float, n: float, sx: float, sxx: float, sy: float, sxy: float) -> tuple[float, float]:
    """Gradient steps for y ~ w x + c on one batch's sums, from weight ``w``.

    The intercept restarts at SGD_INTERCEPT_START; step t moves (w, c) by
    SGD_STEP / sqrt(t) times the mean gradient of the squared error, and from the
    second step the fit stops once a step is shorter than the tolerance times
    max(norm(w, c), 1).
    """
    c = SGD_INTERCEPT_START
    for t in range(1, SGD_ITERATIONS + 1):
        gw = (w * sxx + c * sx - sxy) / n
        gc = (w * sx + c * n - sy) / n
        step = SGD_STEP / math.sqrt(t)
        nw, nc = w - step * gw, c - step * gc
        moved = math.hypot(nw - w, nc - c)
        w, c = nw, nc
        if t > 1 and moved < SGD_TOLERANCE * max(math.hypot(w, c), 1.0):
            break
    return w, c


def regression_batch_sums(train: DataFrame) -> DataFrame:
    """n, sum x, sum x^2, sum y and sum xy per batch of (batch_id, x, y) points."""
    return train.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )


def _regression_chunk(initial: tuple[float, float | None]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w, c = initial
        for pdf in frames:
            out = []
            for row in pdf.itertuples(index=False):
                if row.kind == TRAIN:
                    w, c = sgd_fit(w, float(row.n), row.sx, row.sxx, row.sy, row.sxy)
                    out.append((int(row.batch_id), TRAIN, w, c, int(row.n)))
                else:
                    out.append((int(row.batch_id), PROBE, w, 0.0 if c is None else c, 0))
            if out:
                yield pd.DataFrame(out, columns=REGRESSION_OUT.fieldNames())

    return run


def regression_replay(train: DataFrame, probes: DataFrame, rows_per_chunk: int = 2_000_000) -> DataFrame:
    """Model versions of streaming regression: kind 0 per training batch, kind 1 per probe batch.

    Before any training batch the model is w = 0, c = 0.
    """
    sums = regression_batch_sums(train).withColumn("kind", F.lit(TRAIN))
    probe_rows = probes.select("batch_id").distinct().select(
        "batch_id",
        F.lit(PROBE).alias("kind"),
        *[F.lit(None).cast(t).alias(c) for c, t in [("n", "bigint"), ("sx", "double"), ("sxx", "double"), ("sy", "double"), ("sxy", "double")]],
    )
    rows = sums.unionByName(probe_rows)

    def state_after(chunk_out: DataFrame, state):
        last = chunk_out.where(F.col("kind") == TRAIN).orderBy(F.col("batch_id").desc()).limit(1).collect()
        return state if not last else (last[0]["weight"], last[0]["intercept"])

    return replay(rows, "batch_id", ["batch_id", "kind"], _regression_chunk, REGRESSION_OUT, (0.0, None), state_after, rows_per_chunk)


def with_arrival_batch(df: DataFrame, interval_seconds: int = 1) -> DataFrame:
    return df.withColumn("batch_id", batch_index(F.col("arrival_ts"), interval_seconds))


def mean_squared_error(predictions: DataFrame, group_cols: list[str]) -> DataFrame:
    err = (F.col("prediction") - F.col("label")) * (F.col("prediction") - F.col("label"))
    return predictions.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("test_points"), F.avg(err).alias("mse")
    )

