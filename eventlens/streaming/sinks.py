"""Restart-safe sinks for ``foreachBatch``.

``foreachBatch`` delivers each micro-batch at least once: after a failure the
last batch is replayed with the same ``batch_id``.  Every sink here therefore
keys what it writes by ``batch_id`` and overwrites that key, so a replayed
batch leaves the output exactly as the first attempt did.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch_json(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one batch as JSON lines in its own folder; an empty batch still gets a folder."""
    df.write.mode("overwrite").json(batch_folder(base, batch_id))


def write_batch_text(df: DataFrame, base: str, batch_id: int, files: int = 1) -> None:
    """Write one batch's single string column as text, in ``files`` files."""
    df.repartition(files).write.mode("overwrite").text(batch_folder(base, batch_id))


def write_bucketed(df: DataFrame, base: str, batch_id: int, bucket_col: str) -> None:
    """Write one batch's rows under ``bucket=<b>/batch_id=<id>`` folders.

    Only this batch's folders are replaced, so a replayed batch rewrites exactly what it
    wrote before; readers list just the buckets they need.
    """
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(bucket_col, "batch_id")
        .parquet(base)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_buckets(spark: SparkSession, base: str, bucket_col: str, buckets: list[int], schema: str) -> DataFrame:
    """Rows of the given buckets only; buckets never written are skipped."""
    paths = [f"{base.rstrip('/')}/{bucket_col}={b}" for b in buckets]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], f"{schema}, {bucket_col} bigint, batch_id bigint")
    return spark.read.schema(f"{schema}, {bucket_col} bigint, batch_id bigint").option("basePath", base).parquet(*paths)



GROUP = 1024


def version_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/group={int(batch_id) // GROUP}/batch_id={int(batch_id)}"


def write_version(df: DataFrame, base: str, batch_id: int) -> None:
    """Write the version of a table made by ``batch_id`` (replaced if the batch is replayed)."""
    df.write.mode("overwrite").parquet(version_folder(base, batch_id))


def version_ids(spark: SparkSession, base: str, group: int) -> list[int]:
    """Batch ids of the versions in one group."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/group={group}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return [int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")]


def last_id(spark: SparkSession, base: str, batch_id: int) -> int | None:
    """Batch id of the newest version before ``batch_id``, or None.

    Versions sit in groups of 1024 batch ids, so the lookup lists the current group and
    walks back only over empty groups, whatever the length of the stream.
    """
    for group in range(int(batch_id) // GROUP, -1, -1):
        earlier = [i for i in version_ids(spark, base, group) if i < batch_id]
        if earlier:
            return max(earlier)
    return None


def latest_before(spark: SparkSession, base: str, batch_id: int, schema: str) -> DataFrame | None:
    """The newest version written by a batch before ``batch_id``, or None."""
    found = last_id(spark, base, batch_id)
    return None if found is None else spark.read.schema(schema).parquet(version_folder(base, found))


def next_id(spark: SparkSession, base: str) -> int:
    """A batch id above those of all versions."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return max([(int(n.split("=", 1)[1]) + 1) * GROUP for n in names if n.startswith("group=")], default=0)


def newest(spark: SparkSession, base: str, schema: str) -> DataFrame | None:
    """The newest version of a table written by any batch, or None."""
    return latest_before(spark, base, next_id(spark, base), schema)


def read_versions(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """Every version with its batch id (empty when nothing has been written yet)."""
    if not path_exists(spark, base):
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    return spark.read.schema(f"{schema}, group int, batch_id bigint").parquet(base).drop("group")


class ChangedTable:
    """A keyed table kept as a base and the changes of each batch since.

    A batch writes its changed rows only.  Once ``every`` batches have gone by, their changes
    are merged into a new base, so reading touches one base and at most ``every`` versions
    however long the stream runs.  ``merge`` gets rows of :attr:`schema` with the ``batch_id``
    they were written by, and returns the rows that stand.  A replayed batch writes what it
    wrote before.
    """

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], every: int = 64):
        root = path.rstrip("/")
        self.base, self.changes = f"{root}/base", f"{root}/changes"
        self.schema, self.merge, self.every = schema, merge, every

    def write(self, changed: DataFrame, batch_id: int) -> None:
        write_version(changed, self.changes, batch_id)
        spark = changed.sparkSession
        merged = last_id(spark, self.base, batch_id)
        if batch_id - (-1 if merged is None else merged) >= self.every:
            write_version(self.read(spark, batch_id), self.base, batch_id)

    def versions(self, spark: SparkSession, batch_id: int) -> list[str]:
        """Folders that hold the table after ``batch_id``: its last base, and the changes since."""
        merged = last_id(spark, self.base, batch_id)
        first = 0 if merged is None else merged + 1
        ids = [i for g in range(first // GROUP, batch_id // GROUP + 1) for i in version_ids(spark, self.changes, g) if first <= i <= batch_id]
        return ([] if merged is None else [version_folder(self.base, merged)]) + [version_folder(self.changes, i) for i in sorted(ids)]

    def read(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """The table after ``batch_id``, or after the last batch."""
        folders = self.versions(spark, next_id(spark, self.changes) if batch_id is None else batch_id)
        if not folders:
            return self.merge(spark.createDataFrame([], f"{self.schema}, batch_id bigint"))
        at = F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=(\d+)/[^/]*$", 1).cast("bigint")
        return self.merge(spark.read.schema(self.schema).parquet(*folders).select("*", at.alias("batch_id")))


LEDGER = "rows bigint, running_total bigint"


def record_batch_count(df: DataFrame, ledger: str, batch_id: int) -> tuple[int, int]:
    """Store this batch's row count and the running total under its batch id.

    The total is the previous entry's total plus this batch's rows, so it survives
    restarts, a replayed batch is counted once, and no lookup reads the whole ledger.
    """
    spark = df.sparkSession
    rows = df.count()
    previous = latest_before(spark, ledger, batch_id, LEDGER)
    before = previous.first().running_total if previous is not None else 0
    total = int(before) + rows
    write_version(spark.createDataFrame([(rows, total)], LEDGER), ledger, batch_id)
    return rows, total


def show_head(df: DataFrame, n: int = 10, order: list[str] | None = None) -> None:
    """Print the first ``n`` rows of a batch (the console preview of each micro-batch)."""
    (df.orderBy(*order) if order else df).show(n, truncate=False)


class SqlOverBatch:
    """``foreachBatch`` handler running user SQL over each micro-batch registered as a view.

    The SQL names the batch by ``view``; results are stored under the batch id, so a
    replayed batch overwrites its own result.
    """

    def __init__(self, sql: str, output_path: str, view: str = "batch"):
        self.sql, self.output_path, self.view = sql, output_path, view

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView(self.view)
        write_version(batch.sparkSession.sql(self.sql), self.output_path, batch_id)
