"""Jobs of the online learners over landed numeric lines.

Points arrive on two channels of one table: ``train`` lines update the model,
``test`` lines are scored with the model current at their own arrival batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.numbers import parse_labeled_point, parse_vector
from eventlens.operators import learning
from eventlens.sources.tables import read_table


def _channel(spark: SparkSession, folder: str, table: str, channel: str) -> DataFrame:
    return read_table(spark, folder, table).where(F.col("channel") == channel)


def parse_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Training lines of the clustering table parsed into feature arrays."""
    return learning.parse_vectors(_channel(spark, folder, "cluster_lines", "train"))


def parse_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled test lines of the clustering table and all lines of the regression table."""
    clusters = learning.parse_labeled_points(_channel(spark, folder, "cluster_lines", "test"), "cluster_lines")
    speeds = learning.parse_labeled_points(read_table(spark, folder, "speed_lines"), "speed_lines")
    return clusters.unionByName(speeds)


# --- streaming k-means -------------------------------------------------------


def _kmeans_train_points(spark: SparkSession, folder: str, interval: int) -> DataFrame:
    lines = learning.with_arrival_batch(_channel(spark, folder, "cluster_lines", "train"), interval)
    parsed = lines.select("batch_id", parse_vector(F.col("value")).alias("features"))
    return parsed.where(F.size("features") == 2)


def _kmeans_test_points(spark: SparkSession, folder: str, interval: int) -> DataFrame:
    lines = learning.with_arrival_batch(_channel(spark, folder, "cluster_lines", "test"), interval)
    parsed = lines.select("line_id", "batch_id", parse_labeled_point(F.col("value")).alias("p"))
    return parsed.where(F.size("p.features") == 2).select(
        "line_id", "batch_id", F.col("p.label").alias("label"), F.col("p.features").alias("features")
    )


def _kmeans_versions(spark: SparkSession, folder: str, interval: int) -> DataFrame:
    seeds = read_table(spark, folder, "kmeans_seeds")
    # Lines that hold no point still make a batch.
    lines = learning.with_arrival_batch(_channel(spark, folder, "cluster_lines", "train"), interval)
    return learning.kmeans_replay(
        _kmeans_train_points(spark, folder, interval), _kmeans_test_points(spark, folder, interval), seeds, batches=lines
    )


def kmeans_model_history(spark: SparkSession, folder: str, interval: int = 1) -> DataFrame:
    """Every model version, one per batch holding training points."""
    versions = _kmeans_versions(spark, folder, interval)
    return versions.where(F.col("kind") == learning.TRAIN).select("batch_id", "centre_id", "features", "weight")


def kmeans_stream_train(spark: SparkSession, folder: str, interval: int = 1) -> DataFrame:
    """The model after the last batch."""
    seeds = read_table(spark, folder, "kmeans_seeds")
    return learning.final_centres(kmeans_model_history(spark, folder, interval), seeds)


def kmeans_stream_predict(spark: SparkSession, folder: str, interval: int = 1) -> DataFrame:
    """Nearest current centre of every labelled test point, with the label carried along."""
    versions = _kmeans_versions(spark, folder, interval).where(F.col("kind") == learning.PROBE)
    tests = _kmeans_test_points(spark, folder, interval)
    scored = learning.assign_clusters(tests, versions)
    return scored.select("line_id", F.col("label").cast("int").alias("label"), F.col("cluster").cast("int").alias("cluster"))


def kmeans_label_agreement(spark: SparkSession, folder: str, interval: int = 1) -> DataFrame:
    """Test points per (given label, assigned cluster) pair."""
    return kmeans_stream_predict(spark, folder, interval).groupBy("label", "cluster").agg(
        F.count(F.lit(1)).alias("points")
    )


# --- streaming linear regression ----------------------------------------------


def _regression_points(spark: SparkSession, folder: str, channel: str, interval: int) -> DataFrame:
    lines = learning.with_arrival_batch(_channel(spark, folder, "speed_lines", channel), interval)
    parsed = lines.select("line_id", "batch_id", parse_labeled_point(F.col("value")).alias("p"))
    return parsed.where(F.size("p.features") == 1).select(
        "line_id", "batch_id", F.col("p.label").alias("y"), F.col("p.features")[0].alias("x")
    )


def _regression_versions(spark: SparkSession, folder: str, interval: int) -> DataFrame:
    train = _regression_points(spark, folder, "train", interval)
    tests = _regression_points(spark, folder, "test", interval)
    return learning.regression_replay(train, tests)


def regression_model_history(spark: SparkSession, folder: str, interval: int = 1) -> DataFrame:
    """Weight and intercept after every batch holding training points."""
    versions = _regression_versions(spark, folder, interval).where(F.col("kind") == learning.TRAIN)
    return versions.select("batch_id", "weight", "intercept", "points")


def regression_stream_train(spark: SparkSession, folder: str, interval: int = 1) -> DataFrame:
    """The model after the last batch and the number of batches used."""
    history = regression_model_history(spark, folder, interval)
    return history.agg(
        F.coalesce(F.max_by("weight", "batch_id"), F.lit(0.0)).alias("weight"),
        F.coalesce(F.max_by("intercept", "batch_id"), F.lit(0.0)).alias("intercept"),
        F.count(F.lit(1)).alias("batches"),
    )


def _predictions(spark: SparkSession, folder: str, interval: int) -> DataFrame:
    models = _regression_versions(spark, folder, interval).where(F.col("kind") == learning.PROBE)
    tests = _regression_points(spark, folder, "test", interval)
    joined = tests.join(models.select("batch_id", "weight", "intercept"), on="batch_id", how="inner")
    return joined.select(
        "line_id",
        F.col("y").alias("label"),
        (F.col("weight") * F.col("x") + F.col("intercept")).alias("prediction"),
        "batch_id",
    )


def regression_batch_error(spark: SparkSession, folder: str, interval: int = 1) -> DataFrame:
    return learning.mean_squared_error(_predictions(spark, folder, interval), ["batch_id"]).select(
        "batch_id", "test_points", "mse"
    )


def regression_error_summary(spark: SparkSession, folder: str, interval: int = 1) -> DataFrame:
    return learning.mean_squared_error(_predictions(spark, folder, interval), [])


def regression_stream_predict(spark: SparkSession, folder: str, interval: int = 1) -> DataFrame:
    """Prediction w x + c for every test line under the model after its own batch."""
    return _predictions(spark, folder, interval).drop("batch_id")
