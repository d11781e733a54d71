"""Quality rules whose cutoffs are chosen under a bound on false rejection.

A setting holds a cutoff for each of three measures and rejects texts that exceed any of them.
Settings are ordered from the mildest to the strictest, and each rejects all that the ones
before it do.  In every stratum, labelled good documents tell how many of them a setting would
reject, and an exact binomial test asks whether the true share of good documents lost could
still exceed ``risk``.  Settings are tested in their order up to the first failure, so all tests
of a stratum share one error level (fixed-sequence testing); between strata the level is
divided (Bonferroni).  Each stratum uses its last certified setting and so, with the given
``confidence`` for all strata together, loses at most ``risk`` of its good documents.  A stratum
without one rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.columns import let, total, words
from eventlens.operators.ordered import materialize

WINDOW = 8

MEASURES = ("symbol_share", "repeat_share", "dup_line_share")
#: Cutoffs of the measures in each setting, from the mildest to the strictest.
SETTINGS = [(0.5, 0.3, 0.6), (0.3, 0.3, 0.5), (0.2, 0.25, 0.4), (0.1, 0.2, 0.3), (0.05, 0.15, 0.2), (0.02, 0.1, 0.1)]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a run of ``window`` words (a power of two) found twice or more in the array."""

    def double(hashes: Column, step: int) -> Column:
        if step == window:
            return hashes
        return let(F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + step))), lambda h: double(h, 2 * step))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        again = let(placed, lambda p: F.filter(p, lambda x, i: F.coalesce(F.get(p, i - 1)["hash"] == x["hash"], F.lit(False)) | F.coalesce(F.get(p, i + 1)["hash"] == x["hash"], F.lit(False))))
        starts = F.sort_array(F.transform(again, lambda x: x["at"]))
        # Up to the next repeated run, or the whole run; least() passes over the missing one at the end.
        return let(starts, lambda s: total(F.transform(s, lambda x, i: F.least(F.get(s, i + 1) - x, F.lit(window)).cast("bigint"))))

    whole = lambda h: F.slice(h, 1, F.greatest(F.size(words) - (window - 1), F.lit(0)))
    runs = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: double(h, 1))
    return let(whole(runs), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(covered(h)))


def measures(text: Column) -> Column:
    """Counts of words, their characters, symbols, repeated lines and repeated words, as a struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.struct((F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("again"), F.size(x).alias("all"))).alias("lines"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of probability ``p``, summed term by term."""
    first = F.struct((n * F.log(F.lit(1 - p))).alias("term"), F.exp(n * F.log(F.lit(1 - p))).alias("sum"))

    def add(a: Column, j: Column) -> Column:
        term = a["term"] + F.log((n - j + 1) / j * (p / (1 - p)))
        return F.struct(term.alias("term"), (a["sum"] + F.exp(term)).alias("sum"))

    return F.when(k == 0, first["sum"]).otherwise(F.aggregate(F.sequence(F.lit(1).cast("bigint"), F.greatest(k, F.lit(1))), first, add, lambda a: a["sum"]))


def first_rejecting() -> Column:
    """Number of the mildest setting that rejects a text by its measures, counted from 0; null if none does."""
    exceeds = lambda cuts: F.greatest(*[F.col(name) > cut for name, cut in zip(MEASURES, cuts)])
    return F.coalesce(*[F.when(exceeds(cuts), i) for i, cuts in enumerate(SETTINGS)])


def certified_settings(good: DataFrame, stratum: str, risk: float, confidence: float) -> DataFrame:
    """For each stratum the number of settings that are certified, from the mildest on.

    ``good`` holds one row for each labelled good document, with the column ``rejected_from`` of
    :func:`first_rejecting`.
    """
    lost = good.groupBy(stratum).agg(F.count("*").alias("n"), *[F.count_if(F.col("rejected_from") <= i).alias(f"lost_{i}") for i in range(len(SETTINGS))])
    level = (1 - confidence) / F.greatest(F.lit(1), F.lit(lost.count()))
    # Beyond the tested share itself the tail is about a half or more, so no test passes.
    most = F.floor(F.col("n") * risk)
    fails = lambda k: (k > most) | (binomial_tail(F.col("n"), F.least(k, most), risk) > level)
    first_failure = F.coalesce(*[F.when(fails(F.col(f"lost_{i}")), i) for i in range(len(SETTINGS))], F.lit(len(SETTINGS)))
    return lost.select(stratum, first_failure.alias("certified"))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """Measures and verdict of every document.

    ``labels`` (doc_id, quality) marks good documents with 1.  Texts of fewer than 20 words
    and those with over 30% repeated words always fail; a null text has no words.  A null
    stratum is a stratum of its own, and one without labels is judged by the fixed rules alone.
    """
    counted = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), F.explode(F.array(measures(F.col("text")))).alias("m"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    measured = materialize(
        counted.select("doc_id", "stratum", "m.*").select(
            "doc_id", "stratum", "n_words", "word_chars", "n_symbols", F.col("lines.again").alias("n_dup_lines"), "n_repeat_words",
            share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
            share(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_share"),
            share(F.col("lines.again"), F.col("lines.all")).alias("dup_line_share"),
            ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
        ).withColumn("rejected_from", first_rejecting())
    )
    good = measured.where("not base_failed").join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    certified = materialize(certified_settings(good, "stratum", risk, confidence))
    rejected = F.coalesce(F.col("rejected_from") < F.col("certified"), F.lit(False))
    return measured.join(certified, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~rejected)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by rules certified on the labelled ones, language by language."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return judge(read("documents"), read("labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
