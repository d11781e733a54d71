"""Blocks stay bounded, and what they send grows with the corpus, not with its square."""
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventlens.llm import backoff_lm, blocks


def test_long_neighbours_spread_over_blocks(spark):
    # Made-up documents: 200 long texts with neighbouring ids among short ones, and many without an id.
    rows = spark.range(4000).select(
        F.when(F.col("id") % 5 > 0, F.col("id")).alias("doc_id"),
        F.concat(F.col("id").cast("string"), F.repeat(F.lit(" x"), F.when(F.col("id").between(1000, 1199), 20_000).otherwise(50).cast("int"))).alias("text"),
    )
    cut, n = blocks.cut_blocks(rows, F.col("text"), F.col("doc_id"), 1 << 20)
    sizes = [r[0] for r in cut.groupBy("block").agg(F.sum(F.octet_length("text"))).collect()]
    assert n == 9 and max(sizes) < 2 << 20


def test_messages_grow_with_the_blocks():
    hashes = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 50_000, np.uint64) * np.uint64(2))

    def sent(n):
        """Messages of all rounds, each sender having hashes everywhere."""
        steps, total = blocks.rounds(n, 4), 0
        assert 1 << sum(steps) >= n and max(steps) <= 4
        for width in steps:
            total += n * blocks.messages(0, {0: (hashes, hashes)}, width).num_rows
        return total

    # Twice the blocks now and then need one round more.
    assert sent(2048) <= 2.5 * sent(1024)
    assert sent(1 << 20) <= 1024 * 2.5 * sent(1024)


def test_packed_numbers():
    for values in (np.array([3, 0, 1 << 40]), np.zeros(4, np.int64), np.array([True, False]), np.array([0.5, 1e300]), np.array([[1, 0], [-7, 0]])):
        kind = np.dtype((values.dtype, values.shape[1:]))
        assert np.array_equal(blocks.unpack(pa.array([blocks.pack(values)]), kind)[0], values)
    assert len(blocks.pack(np.arange(200))) < 250


def test_texts_are_read_and_dealt_once(spark, tmp_path):
    # Made-up texts; all passes of the model share one shuffle of them.
    rows = [(i, None if i % 50 == 7 else f"é{i % 9} word{i} " * (i % 30)) for i in range(500)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/docs")
    scores = backoff_lm.score_corpus(spark.read.parquet(f"{tmp_path}/docs"), F.col("doc_id") % 5 == 1, block_bytes=10_000, widest=2)
    got = scores.collect()
    assert {r.id: r.n_tokens for r in got} == {i: len((t or "").split()) + 1 for i, t in rows}
    final = scores._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
