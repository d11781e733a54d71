"""Run one job over a folder of tables and write its result.

    python -m eventlens access.top_urls_sliding --tables /data/tables --out /data/out/top_urls
    spark-submit eventlens/__main__.py learning.kmeans_stream_train --tables /data/tables --out /data/out/model

The job is ``<module>.<function>`` of :mod:`eventlens.plans`.  The session's own
settings apply (a session started here keeps the web UI off unless ``--ui`` is given);
a checkpoint folder can be given for jobs that replay in chunks.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, such as access.hourly_status_counts")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--checkpoint-dir", help="shared folder for chunked replays, if the session has none")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"eventlens.plans.{module_name}"), function_name)
    builder = SparkSession.builder.appName(f"eventlens {args.job}").config("spark.ui.enabled", str(args.ui).lower())
    spark = builder.getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    job(spark, args.tables).write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
