"""Ordered replay of a model that changes batch by batch, in bounded chunks.

Online learners update one model per arrival batch, and each update depends on
the model left by the batch before, so batches must be applied in order.  The
replay keeps that order without funnelling the whole input through one task:

* rows are cut at quantiles of the batch index into chunks of at most
  ``rows_per_chunk`` rows;
* chunk ``i`` runs as one Spark job: its rows, sorted by batch, stream through
  ``mapInPandas`` in a single task that starts from the model left by chunk ``i - 1``;
* each chunk's output (one model version per batch) is written to the session's
  checkpoint folder, and only the last model version comes back to the driver.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ChunkFn = Callable[[Iterator[pd.DataFrame], Any], Iterator[pd.DataFrame]]


def checkpoint_dir(spark) -> str | None:
    """The shared folder the cluster names for checkpoints; a temporary one in a local session without it."""
    try:
        base = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext
        base = None
    base = base or spark.conf.get("spark.checkpoint.dir", None)
    if not base and spark.conf.get("spark.master", "").split("[")[0] == "local":
        # Driver and tasks share one machine, so its own folder serves all of them.
        base = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_folder(spark) -> str:
    """A fresh folder under the session's checkpoint directory (shared by all executors)."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder "
            "before running jobs that keep intermediate results"
        )
    return f"{base.rstrip('/')}/replay-{uuid.uuid4().hex}"


def replay(
    rows: DataFrame,
    order_col: str,
    sort_cols: list[str],
    run_chunk: Callable[[Any], ChunkFn],
    schema: StructType,
    initial_state: Any,
    state_after: Callable[[DataFrame, Any], Any],
    rows_per_chunk: int = 2_000_000,
) -> DataFrame:
    """Apply ``run_chunk(state)`` to the rows in ``order_col`` order, chunk by chunk.

    ``run_chunk(state)`` returns a ``mapInPandas`` function for one chunk.
    ``state_after(chunk_output, state)`` reads the model left by a chunk (a small
    collect of its last version).
    """
    spark = rows.sparkSession
    total = rows.count()
    chunks = max(1, math.ceil(total / rows_per_chunk))
    probs = [i / chunks for i in range(1, chunks)]
    cuts = sorted(set(rows.approxQuantile(order_col, probs, 0.001 / chunks))) if probs else []
    folder = work_folder(spark)
    chunk_id = F.lit(0)
    for c in cuts:
        chunk_id = chunk_id + (F.col(order_col) >= F.lit(c)).cast("int")
    cut = rows.withColumn("__chunk", chunk_id)
    cut.write.partitionBy("__chunk").parquet(f"{folder}/input")
    stored = spark.read.schema(cut.schema).parquet(f"{folder}/input")
    state = initial_state
    for i in range(len(cuts) + 1):
        part = stored.where(F.col("__chunk") == i).drop("__chunk")
        out = part.repartition(1).sortWithinPartitions(*sort_cols).mapInPandas(run_chunk(state), schema)
        out.write.mode("overwrite").parquet(f"{folder}/output/chunk={i}")
        state = state_after(spark.read.schema(schema).parquet(f"{folder}/output/chunk={i}"), state)
    return spark.read.parquet(f"{folder}/output").select(*schema.fieldNames())
