"""Online learners as streams: one model version per micro-batch.

Each micro-batch is one learning batch.  The handler reads the newest model
version before the batch, lets executors reduce the batch to model-sized sums
(per-centre counts and sums, or the five regression sums), updates the model on
the driver and writes version ``batch_id``.  A replayed batch recomputes the same
version from the same predecessor, and a restarted query resumes from the last
version written.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import learning
from eventlens.streaming import sinks

KMEANS_VERSION = "centre_id int, features array<double>, weight double"
REGRESSION_VERSION = "weight double, intercept double, points bigint"


def _latest(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame | None:
    return sinks.latest_before(spark, path, batch_id, schema)


class KMeansTrainer:
    """``foreachBatch`` handler updating streaming k-means with each batch of ``features`` rows."""

    def __init__(self, model_path: str, seeds: DataFrame):
        self.model_path, self.seeds = model_path, seeds

    def model(self, spark: SparkSession, batch_id: int) -> learning.KMeansState:
        current = _latest(spark, self.model_path, KMEANS_VERSION, batch_id)
        rows = (current if current is not None else self.seeds).orderBy("centre_id").collect()
        return learning.KMeansState([r.centre_id for r in rows], [list(r.features) for r in rows], [r.weight for r in rows])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = self.model(spark, batch_id)
        model = spark.createDataFrame(
            [(0, int(i), [float(x) for x in c]) for i, c in zip(state.ids, state.centres)], "batch_id long, centre_id int, features array<double>"
        )
        points = batch.select(F.lit(0).cast("long").alias("batch_id"), "features")
        dims = state.centres.shape[1]
        sums = (
            learning.assign_clusters(points, model)
            .groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("m"), *[F.sum(F.col("features")[d]).alias(f"s{d}") for d in range(dims)])
            .collect()
        )
        position = {int(c): j for j, c in enumerate(state.ids)}
        for r in sums:
            j = position[int(r.cluster)]
            n, m = state.weights[j], float(r.m)
            s = np.array([r[f"s{d}"] for d in range(dims)], dtype=np.float64)
            state.centres[j] = (n * state.centres[j] + s) / (n + m)
            state.weights[j] = n + m
        learning.kmeans_split(state)
        version = spark.createDataFrame(
            [(int(i), [float(x) for x in c], float(w)) for i, c, w in zip(state.ids, state.centres, state.weights)], KMEANS_VERSION
        )
        sinks.write_version(version, self.model_path, batch_id)


class RegressionTrainer:
    """``foreachBatch`` handler refitting streaming regression on each non-empty batch of (x, y)."""

    def __init__(self, model_path: str):
        self.model_path = model_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sums = learning.regression_batch_sums(batch.withColumn("batch_id", F.lit(0))).collect()
        if not sums:
            return
        current = _latest(spark, self.model_path, REGRESSION_VERSION, batch_id)
        w = current.first().weight if current is not None else 0.0
        r = sums[0]
        w, c = learning.sgd_fit(w, float(r.n), r.sx, r.sxx, r.sy, r.sxy)
        version = spark.createDataFrame([(w, c, int(r.n))], REGRESSION_VERSION)
        sinks.write_version(version, self.model_path, batch_id)


class Predictions:
    """``foreachBatch`` handler writing a batch's predictions under its batch id and printing the first of them.

    Training runs as a stream of its own, with batch ids of its own, so a batch is scored
    with whatever model is the newest when it runs.
    """

    def __init__(self, score: Callable[[DataFrame], DataFrame], out: str, show: bool = True):
        self.score, self.out, self.show = score, out, show

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sinks.write_version(self.score(batch), self.out, batch_id)
        if self.show:
            batch.sparkSession.read.parquet(sinks.version_folder(self.out, batch_id)).orderBy("line_id").show(truncate=False)


def regression_predictions(batch: DataFrame, model_path: str) -> DataFrame:
    """Score a batch of (line_id, x, y) with the newest model."""
    spark = batch.sparkSession
    current = sinks.newest(spark, model_path, REGRESSION_VERSION)
    w, c = (0.0, 0.0) if current is None else tuple(current.select("weight", "intercept").first())
    return batch.select("line_id", F.col("y").alias("label"), (F.lit(w) * F.col("x") + F.lit(c)).alias("prediction"))


def kmeans_predictions(batch: DataFrame, model_path: str, seeds: DataFrame) -> DataFrame:
    """Nearest centre for a batch of (line_id, label, features) under the newest model (the seeds before any version)."""
    spark = batch.sparkSession
    current = sinks.newest(spark, model_path, KMEANS_VERSION)
    model = (current if current is not None else seeds).select(F.lit(0).cast("long").alias("batch_id"), "centre_id", "features")
    scored = learning.assign_clusters(batch.withColumn("batch_id", F.lit(0).cast("long")), model)
    return scored.select("line_id", F.col("label").cast("int").alias("label"), F.col("cluster").cast("int").alias("cluster"))
