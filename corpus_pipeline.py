"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import co_training, decontaminate, mixing, near_duplicates, private_data
from eventlens.operators.ordered import materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return co_training.classify(docs, labels).where("kept").select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return private_data.redacted(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or cut the documents of each source to its target share."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("quality_classifier", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark_decontamination", clean_documents),
    ("private_data", redacted_documents),
    ("source_mixing", mixed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
