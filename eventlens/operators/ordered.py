"""Order-dependent building blocks that stay distributed.

* :func:`top_k` ranks rows within groups.  A ``row_number() <= k`` filter lets Spark
  plan a partial ``WindowGroupLimit`` before the shuffle, so at most ``k`` rows per
  group leave each map task however hot the group is.
* :func:`running_aggregates` computes running sums, minima and maxima along an
  integer index without a global sort: rows are cut into buckets of the index,
  each bucket's totals are combined over the (small) bucket table, and the carry
  is joined back to a per-bucket running window.
* :func:`consecutive_runs` labels maximal runs of consecutive indexes (gaps and
  islands) through the same two-level prefix count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import floor_div
from eventlens.operators.replay import work_folder

DEFAULT_BUCKET = 1 << 14


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate to the session's checkpoint folder and read it back.

    Later passes over it then read the written table instead of recomputing its input
    (a prefix aggregate reads its input twice).  A cluster session must name its folder.
    """
    spark = df.sparkSession
    # A written table computes the input once (checkpoint() would compute it twice).
    path = work_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1 to k."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def running_aggregates(
    df: DataFrame,
    index_col: str,
    sums: Sequence[str] = (),
    mins: Sequence[str] = (),
    maxs: Sequence[str] = (),
    prefix: str = "running_",
    bucket_width: int = DEFAULT_BUCKET,
    inclusive: bool = True,
    keep_lazy: bool = False,
) -> DataFrame:
    """Add ``running_<c>`` columns: the aggregate over all rows with index <= this row's
    (``inclusive``) or < it.  Without earlier rows an exclusive sum is 0 and a minimum or
    maximum is NULL.

    ``index_col`` must be a unique BIGINT per row (for example a batch id).  The input,
    usually one row per batch, is read twice (bucket totals, then the running window),
    so it is materialized first unless ``keep_lazy``.
    """
    b = "__bucket"
    source = df if keep_lazy else materialize(df)
    staged = source.withColumn(b, floor_div(F.col(index_col), bucket_width))
    within = Window.partitionBy(b).orderBy(index_col).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    whole = Window.partitionBy(b)
    kinds = [(c, F.sum) for c in sums] + [(c, F.min) for c in mins] + [(c, F.max) for c in maxs]
    windowed = staged.select(
        "*",
        *[fn(c).over(within).alias(f"__in_{c}") for c, fn in kinds],
        *[fn(c).over(whole).alias(f"__all_{c}") for c, fn in kinds],
    )
    per_bucket = windowed.groupBy(b).agg(*[F.first(f"__all_{c}").alias(c) for c, _ in kinds])
    # One row per bucket: the table is the input size divided by the bucket width,
    # so ordering it in a single partition is cheap.
    before = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(b, *[fn(c).over(before).alias(f"__carry_{c}") for c, fn in kinds])
    joined = windowed.join(carry, on=b, how="inner")
    out = []
    for c in sums:
        out.append(
            (F.coalesce(F.col(f"__carry_{c}"), F.lit(0)) + F.coalesce(F.col(f"__in_{c}"), F.lit(0))).alias(prefix + c)
        )
    for c in mins:
        out.append(F.least(F.col(f"__carry_{c}"), F.col(f"__in_{c}")).alias(prefix + c))
    for c in maxs:
        out.append(F.greatest(F.col(f"__carry_{c}"), F.col(f"__in_{c}")).alias(prefix + c))
    return joined.select(*df.columns, *out)


def consecutive_runs(df: DataFrame, index_col: str, run_col: str = "run_id", bucket_width: int = DEFAULT_BUCKET) -> DataFrame:
    """Label each row with the id of its maximal run of consecutive ``index_col`` values.

    ``index_col`` must be a unique BIGINT per row; rows of one run share ``run_col``.
    """
    one = "__one"
    counted = running_aggregates(df.withColumn(one, F.lit(1).cast("bigint")), index_col, sums=[one], bucket_width=bucket_width)
    return counted.withColumn(run_col, F.col(index_col) - F.col("running_" + one)).drop(one, "running_" + one)
