"""Personal data in texts: fixed patterns, and identifiers found by the cues before them.

Addresses, card numbers and phone numbers are found by their form.  Together with long
hexadecimal keys they seed a search for identifiers whose form nobody listed:

* what stands before a seed, a word and a separator as in ``token =``, is a cue;
* cues and the values that follow them form a graph, and confidence passes from values to
  cues and back for a few rounds: a cue is as good as the values it introduces, a value as
  good as the cues that introduce it;
* whatever contains a digit and follows a confident cue is an identifier.

Spans are counted in characters (code points), with the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.columns import fold_case, let, total
from eventlens.operators.ordered import materialize

# A match starts where the one before it ended or where its first run of characters starts.
# Possessive repeats keep the search linear in texts with very long runs.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Long hexadecimal keys: seeds only.
KEY = r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,}+(?![A-Za-z0-9])"
#: What may be an identifier: letters, digits, - and _ with a digit among them.
VALUE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
#: A word and a separator right before a value.
CUE = r"""([^ \t-\r:=#"'(]{1,40}[ \t]*[:=#])[ \t"'(]*$"""

SPAN = "array<struct<start: int, end: int, cue: string, value: string>>"
ROUNDS, LEAST_VALUES, LEAST_CONFIDENCE = 3, 5, 0.8


def found(text: Column, pattern: str) -> Column:
    """All matches from left to right with their place and the cue before them."""
    none = F.array().cast(SPAN)

    def place(parts: Column) -> Column:
        start = lambda a, x: a["end"] + F.length(x["gap"])
        step = lambda a, x: F.struct(
            (start(a, x) + F.length(x["value"])).alias("end"),
            F.concat(
                a["out"],
                F.array(F.struct(
                    start(a, x).alias("start"),
                    (start(a, x) + F.length(x["value"])).alias("end"),
                    F.regexp_replace(fold_case(F.regexp_extract(F.right(x["gap"], F.lit(64)), CUE, 1)), "[ \t]", "").alias("cue"),
                    x["value"].alias("value"),
                )),
            ).alias("out"),
        )
        pairs = F.transform(parts["values"], lambda v, i: F.struct(F.get(parts["gaps"], i).alias("gap"), v.alias("value")))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("end"), none.alias("out")), step, lambda a: a["out"])

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), 0).alias("values"), F.split(text, pattern).alias("gaps"))
    return F.when(text.rlike(pattern), let(parts, place)).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Every second digit from the right counts double, less 9 if that exceeds 9; the sum is a multiple of 10."""
    digit = lambda d, i: F.when(i % 2 == 0, d.cast("bigint")).otherwise(2 * d.cast("bigint") - F.when(d.cast("bigint") > 4, 9).otherwise(0))
    return total(F.transform(F.split(F.reverse(number), ""), digit)) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)(\.|$)){4}$")
    if kind == "card":
        return let(digits(value), lambda d: F.length(d).between(14, 19) & passes_luhn(d))
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def span(s: Column, order: int, kind: str) -> Column:
    """Spans sort by their start and then by their kind's place in the list."""
    return F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["cue"].alias("cue"), s["value"].alias("value"))


def base_spans(text: Column, order: int, kind: str) -> Column:
    return F.transform(F.filter(found(text, KINDS[kind]), lambda s: is_valid(kind, s["value"])), lambda s: span(s, order, kind))


def scan(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``id``, ``key`` (of id and text), ``base`` spans by kind, and ``values`` that may be identifiers."""
    text = F.coalesce(F.col(text), F.lit(""))
    spans = [base_spans(text, i, kind) for i, kind in enumerate(KINDS)]
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("key"), F.array_sort(F.concat(*spans)).alias("base"), found(text, VALUE).alias("values"))
    free = lambda v, base: ~F.exists(base, lambda b: (b["start"] < v["end"]) & (v["start"] < b["end"]))
    return rows.select("id", "key", "base", F.filter("values", lambda v: (v["cue"] != "") & free(v, F.col("base"))).alias("values"))


def confident_cues(scanned: DataFrame) -> DataFrame:
    """The cues that introduce identifiers, by rounds over the graph of cues and values."""
    seeds = scanned.select(F.explode("base").alias("s")).select("s.cue", "s.value", F.lit(1.0).alias("seed"))
    others = scanned.select(F.explode("values").alias("s")).select("s.cue", "s.value", F.col("s.value").rlike(KEY).cast("double").alias("seed"))
    edges = seeds.where("cue != ''").unionByName(others).groupBy("cue", F.xxhash64("value").alias("value")).agg(F.max("seed").alias("seed"))
    edges = materialize(edges)
    scored = edges.withColumn("score", F.col("seed"))
    for i in range(ROUNDS):
        cues = scored.groupBy("cue").agg((F.sum("score") / (F.count("*") + 1)).alias("confidence"), F.count("*").alias("n"))
        if i < ROUNDS - 1:
            # A value is wrong only if all of its cues are.
            doubt = edges.join(cues, "cue").groupBy("value").agg(F.exp(F.sum(F.log(1 - F.col("confidence")))).alias("doubt"))
            scored = edges.join(doubt, "value").withColumn("score", F.greatest("seed", 1 - F.col("doubt")))
    return materialize(cues.where((F.col("confidence") >= LEAST_CONFIDENCE) & (F.col("n") >= LEAST_VALUES)).select("cue"))


def private_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``id``, ``key``, ``base`` and ``spans`` of every document, both in order of their start.

    ``spans`` holds the base spans and the discovered ones, of kind ``id``.  A null text is empty.
    """
    scanned = materialize(scan(docs, text, doc_id))
    values = scanned.where(F.size("values") > 0).select("key", F.explode("values").alias("v")).withColumn("cue", F.col("v.cue"))
    more = values.join(confident_cues(scanned), "cue").groupBy("key").agg(F.collect_set(span(F.col("v"), len(KINDS), "id")).alias("more"))
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return scanned.join(more, "key", "left").select("id", "key", "base", spans.alias("spans"))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets, with all their columns."""
    spans = private_spans(docs).where(F.size("spans") > 0).select("key", "spans").dropDuplicates(["key"])
    text = F.col("text")

    def step(a: Column, s: Column) -> Column:
        apart = s["start"] >= a["end"]
        new = F.array(F.substring(text, a["end"] + 1, s["start"] - a["end"]), F.concat(F.lit("<"), s["kind"], F.lit(">")))
        return F.struct(F.greatest(a["end"], s["end"]).alias("end"), F.when(apart, F.concat(a["out"], new)).otherwise(a["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("out"))
    clean = F.aggregate("spans", start, step, lambda a: F.concat(F.array_join(a["out"], ""), F.substring(text, a["end"] + 1, F.length(text))))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), "text", F.xxhash64("doc_id", F.coalesce(text, F.lit(""))).alias("key"))
    new = F.when(F.col("spans").isNull(), text).otherwise(clean)
    return keyed.join(spans, "key", "left").select(F.col("doc").withField("text", new).alias("doc")).select("doc.*")


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found_ = private_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found_.select(F.col("id").alias("doc_id"), *[count(kind) for kind in KINDS], F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
