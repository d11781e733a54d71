"""Allow and block rules for URLs, looked up by hashes of their parts.

A rule names a host and the start of a path.  Each URL expands into all combinations of
its host's suffixes and its path's folders; these meet the rules in an equi-join on a
short prefix of their digests, and whole digests confirm a match.  The longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.columns import fold_case, let

#: Host and path of each rule, and what it says.
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]

#: Hexadecimal digits of a digest that the join compares.
PREFIX = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z folded) and path of a URL; both empty without ``://`` or for null."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return fold_case(part(1)), part(2)


def expressions(host: Column, path: Column) -> Column:
    """Every host suffix joined with every folder of the path and with the path itself."""
    suffixes = let(F.split(host, r"\."), lambda x: F.transform(x, lambda _, i: F.array_join(F.slice(x, i + 1, F.size(x)), ".")))
    folders = let(F.split(path, "/"), lambda x: F.transform(F.slice(x, 1, F.size(x) - 1), lambda _, i: F.concat(F.array_join(F.slice(x, 1, i + 1), "/"), F.lit("/"))))
    paths = F.array_distinct(F.concat(folders, F.array(path)))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(paths, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """All columns of ``pages`` in the struct ``page``, with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` (rule, verdict) hold a host, a path that ends in ``/`` and what to do; a rule
    whose path does not end so fits that path only.  Of equal rules, one that blocks wins.  URLs that no
    rule fits get ``otherwise``.  Equal URLs are looked up once.
    """
    host, path = host_and_path(F.col(url))
    split = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    asked = split.select("host", "path").distinct().select("host", "path", F.explode(expressions(F.col("host"), F.col("path"))).alias("expression"))
    hashed = lambda df, name: df.withColumn(f"{name}_digest", F.sha2(name, 256)).withColumn("prefix", F.substring(f"{name}_digest", 1, PREFIX))
    met = hashed(asked, "expression").join(hashed(rules.select("rule", "verdict"), "rule"), "prefix").where("expression_digest = rule_digest")
    best = met.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), F.col("verdict"), F.col("rule"))).alias("best"))
    return split.join(best, ["host", "path"], "left").select(
        "page", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by :data:`RULES`."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_urls(pages, rules).select("page.page_id", "host", "path", "rule", "verdict")
