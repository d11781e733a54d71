"""Sources: what was landed comes back exactly."""
from pyspark.sql import functions as F

from eventlens.functions.text import escape_line_breaks, unescape_line_breaks
from eventlens.plans import posts as P
from eventlens.sources.lines import posts_from_json
from eventlens.sources.tables import read_table
from eventlens.sources.tail import TailedLinesSource
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_posts_from_json_round_trip(spark):
    for folder in ("sf0.01", "odd"):
        feed = read_table(spark, data_dir(folder), "post_feed")
        micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
        lines = feed.select(F.to_json(F.struct(*feed.columns), micros).alias("value"))
        assert spark_rows(posts_from_json(lines)) == spark_rows(P.post_source(spark, data_dir(folder)))


def test_tailed_files_come_back_whole_from_several_tasks(spark, tmp_path):
    # Made-up lines: empty, with line breaks and backslashes, longer than a range, and an unfinished last one.
    lines = ["one", "", "a\nb", "back\\slash\\\nn", "\\n", "\\", "x" * 50, *(f"line {i}" for i in range(40)), "unfinished"]
    escaped = spark.createDataFrame([(x,) for x in lines], "x string").select(escape_line_breaks(F.col("x")).alias("x"))
    (tmp_path / "access.log").write_text("\n".join(r.x for r in escaped.collect()))
    spark.dataSource.register(TailedLinesSource)
    read = spark.read.format("tailed_lines").option("path", str(tmp_path)).option("maxBytesPerPartition", 16).load()
    assert read.rdd.getNumPartitions() > 10
    assert [r.v for r in read.orderBy("offset").select(unescape_line_breaks(F.col("value")).alias("v")).collect()] == lines
