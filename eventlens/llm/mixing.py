"""Mixing sources to target weights with a low-discrepancy schedule.

The documents of each source are shuffled by a hash and laid end to end, and the row of
words is cut into equal blocks.  The mix is a sequence of slots.  Multiples of the golden
ratio, modulo 1, spread evenly over the unit interval at every length of the sequence;
each falls into the share of one source, and the n-th slot of a source takes its n-th
block, starting over when the blocks run out.  Every stretch of the mix then holds the
sources in their target proportions.
"""

from __future__ import annotations

from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.blocks import position
from eventlens.llm.columns import let, words
from eventlens.operators.ordered import materialize

WEIGHTS = (5, 2, 1)
#: Most times that any document is used.
MOST_REPEATS = 3
#: Words in a block: as many as a long training sequence, fewer where the mix would have less than LEAST_SLOTS slots.
BLOCK_WORDS, LEAST_SLOTS = 4096, 100_000
ROWS_PER_STRETCH = 1 << 12
#: A word with the white space after it; the first word also has what stands before it.
SPACED_WORD = r"(?:^[ \t-\r]+)?[^ \t-\r]+[ \t-\r]*"

GOLDEN = (5**0.5 - 1) / 2


def targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Share out the sum of all sizes by weight; what a source cannot take goes to the others."""
    out, free = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > MOST_REPEATS * sizes[i]}
        for i in full or free:
            out[i] = float(MOST_REPEATS * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(out[i] for i in full)
        free -= full
    return out


def running_start(rows: DataFrame, group: str, stretch: Column, order: list[str], size: Column, name: str) -> DataFrame:
    """Add the sum of ``size`` over the earlier rows of the group.

    ``stretch`` cuts the order into pieces, so that a large group is summed by many tasks.
    """
    rows = rows.withColumn("stretch", stretch).withColumn("length", size)
    sums = rows.groupBy(group, "stretch").agg(F.sum("length").alias("sum"))
    before = Window.partitionBy(group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    base = sums.select(group, "stretch", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy(group, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("within", F.coalesce(F.sum("length").over(within), F.lit(0)))
    return placed.join(base, [group, "stretch"]).withColumn(name, F.col("base") + F.col("within")).drop("base", "within", "stretch", "length")


def _sized(doc_id: Column, source: Column, text: Column) -> list[Column]:
    """What the schedule has to know of a document, and ``row``, a number of its own."""
    return [doc_id.alias("id"), source.alias("source"), F.size(words(text)).cast("bigint").alias("size"), F.monotonically_increasing_id().alias("row")]


def plan(sized: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The sources, their documents laid end to end, the documents' parts in each block, and the use of blocks by slot.

    ``sized`` is read several times and has to be a written table.
    """
    # One row per source: the mix is configured source by source.
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy(F.asc_nulls_last("source")).collect()
    goals = targets([r["size"] for r in sources], [w for w, _ in zip(cycle(WEIGHTS), sources)])
    everything = int(sum(r["size"] for r in sources))
    block = min(BLOCK_WORDS, max(1, everything // LEAST_SLOTS))
    slots = -(-everything // block)
    spark = sized.sparkSession
    table = spark.createDataFrame(
        [(i, r["source"], r["size"], goal, -(-r["size"] // block)) for i, (r, goal) in enumerate(zip(sources, goals))],
        "number int, source string, source_size bigint, target double, blocks bigint",
    )
    stretches = max(1, sum(r["n"] for r in sources) // ROWS_PER_STRETCH)
    shuffled = sized.join(table, sized["source"].eqNullSafe(table["source"])).select("number", "id", "size", "row", F.xxhash64("id", "size", F.lit(seed)).alias("key"))
    laid = running_start(shuffled, "number", F.pmod("key", F.lit(stretches)), ["key", "id", "size", "row"], F.col("size"), "start")
    last = F.col("start") + F.col("size") - 1
    pieces = laid.where("size > 0").select(
        "number", "id", "size", "row", "start", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor(last / block))).alias("block")
    )
    begin = F.greatest(F.col("start"), F.col("block") * block)
    pieces = pieces.withColumns({"skipped": begin - F.col("start"), "words": F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block) - begin})
    # Multiples of the ratio in two parts, which keeps the fraction exact for long schedules.
    high, low = F.floor(F.col("slot") / (1 << 20)), F.col("slot") % (1 << 20)
    point = (high * ((1 << 20) * GOLDEN % 1) + low * GOLDEN) % 1
    shares = [x / everything for x in accumulate(goals[:-1])] if everything else []
    schedule = spark.range(slots).select(F.col("id").alias("slot")).withColumn("number", position(point, shares, 0))
    ranked = running_start(schedule, "number", F.floor(F.col("slot") / ROWS_PER_STRETCH), ["slot"], F.lit(1), "rank")
    used = ranked.join(table.select("number", "blocks"), "number").where(F.col("rank") < MOST_REPEATS * F.col("blocks"))
    uses = used.select("number", (F.col("rank") % F.col("blocks")).alias("block"), F.floor(F.col("rank") / F.col("blocks")).cast("int").alias("repeat"), "slot")
    return table, laid, pieces, uses


def mix(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """How the mix uses each document: ``id``, ``size``, ``source_size``, ``target`` and ``taken`` in words,
    and ``first_slot``, where it first appears.

    Sources in the order of their names, null last, have the repeating weights
    :data:`WEIGHTS` and share as many words as there are in all.  No document is taken more
    than :data:`MOST_REPEATS` times.  Texts without words are taken 0 times.  The order
    depends on ids, sizes and ``seed`` alone, so a rerun gives the same mix.
    """
    table, laid, pieces, uses = plan(materialize(docs.select(*_sized(F.col(doc_id), F.col(source), F.col(text)))), seed)
    taken = (
        uses.groupBy("number", "block").agg(F.count("*").alias("times"), F.min("slot").alias("slot"))
        .join(pieces, ["number", "block"], "right")
        .groupBy("number", "id", "size", "start")
        .agg(F.sum(F.col("words") * F.coalesce("times", F.lit(0))).alias("taken"), F.min("slot").alias("first_slot"))
    )
    empty = laid.where("size = 0").select("number", "id", "size", "start", F.lit(0).cast("bigint").alias("taken"), F.lit(None).cast("bigint").alias("first_slot"))
    return taken.unionByName(empty).join(table.drop("source"), "number").select("id", "size", "source_size", "target", "taken", "first_slot")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("id", "doc_id")


def mixed_texts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The texts of the mix: the columns of ``docs``, then ``repeat`` (0 for the first pass over the source)
    and ``slot``, which replace columns of these names.

    Each use of a block gives one row for each document in it, with the document's words in
    that block and the white space around them.  Order by ``slot`` to train.  The rows of a
    document with the same ``repeat``, in the order of their slots, make up its text, as far
    as the mix takes it.
    """
    # Row numbers are the same for every reader only once they are written.
    rows = materialize(docs.select(F.struct(*docs.columns).alias("doc"), *_sized(F.col("doc_id"), F.col("source"), F.col("text"))))
    _, _, pieces, uses = plan(rows.select("id", "source", "size", "row"), seed)
    parts = pieces.join(uses, ["number", "block"]).groupBy("row").agg(F.collect_list(F.struct("repeat", "slot", "skipped", "words")).alias("parts"))
    text = F.col("doc.text")
    cut = lambda spaced, p: F.when(p["words"] == F.col("size"), text).otherwise(F.array_join(F.slice(spaced, (p["skipped"] + 1).cast("int"), p["words"].cast("int")), ""))
    # The parts are cut before rows are made of them, so that no row carries the whole text along.
    texts = let(F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0)), lambda spaced: F.transform("parts", lambda p: F.struct(cut(spaced, p).alias("text"), p["repeat"].alias("repeat"), p["slot"].alias("slot"))))
    others = [c for c in docs.columns if c not in ("text", "repeat", "slot")]
    used = rows.join(parts, "row").select(F.struct(*[F.col(f"doc.{c}") for c in others]).alias("rest"), F.explode(texts).alias("part"))
    return used.select(*[F.col("part.text") if c == "text" else F.col(f"rest.{c}") for c in docs.columns if c not in ("repeat", "slot")], "part.repeat", "part.slot")
