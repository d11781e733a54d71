"""Phrase mining compared with counting all phrases in dictionaries."""
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventlens.llm import collocations
from tests.llm import plain


def mined(rows, least, longest, kept):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", plain.fold(text)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    held[p[i : i + size]] = max(held[p[i : i + size]], a)
        rows = []
        for p, a in often.items():
            if held[p] < a:
                score, _, l, r = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:kept], 1)]
    return sorted(out)


def made_up_texts():
    """Made-up rows (text, lang): common words, fixed phrases, copies and odd texts."""
    pick = random.Random(6)
    vocabulary = ["the", "The", "of", "é", "x y", "#", *[f"w{i}" for i in range(20)]]
    phrases = ["new york city", "New York", "a b c d e f", "the the the the", "of the"]
    rows = []
    for i in range(300):
        parts = [pick.choice(phrases if pick.random() < 0.3 else vocabulary) + pick.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(40)]
        rows.append(("".join(parts), pick.choice(["en", "en", "de", "", None, "und"])))
    return [*rows, *rows[:9], (None, "en"), ("", None), (" \t", "fr"), ("..", "fr"), ("the " * 5000, "en")]


@pytest.mark.parametrize("hot, shard", [(1 / 1000, 1 << 20), (1 / 10, 500), (1, 1 << 20)])
def test_phrases(spark, monkeypatch, hot, shard):
    monkeypatch.setattr(collocations, "HOT", hot)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "text string, lang string").select("*", *[F.lit("x").alias(c) for c in ("phrase", "f", "part", "n")])
    got = sorted(tuple(r) for r in collocations.collocations(docs, least=10, kept=50, shard_bytes=shard).collect())
    assert got == mined(rows, 10, 5, 50)


def test_filled_filter(spark, monkeypatch):
    # With 64 slots the filter lets nearly everything through, and the result stays the same.
    monkeypatch.setattr(collocations, "SLOTS", 64)
    rows = made_up_texts()[:60]
    got = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), least=5).collect()
    assert sorted(tuple(r) for r in got) == mined(rows, 5, 5, 2000)


def test_large_counts(spark):
    # The product of the counts takes more than 64 bits.
    counts = [("en", "a", 10**13), ("en", "b", 10**12), ("en", "a b", 10**12), ("en", None, 10**15)]
    every = spark.createDataFrame(counts, "lang string, phrase string, f bigint")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(collocations, "frequent_phrases", lambda *_: every)
        row = collocations.collocations(spark.createDataFrame([("", "")], "text string, lang string")).first()
    assert row.score == 1000 * 10**12 * 10**15 // 10**25


def test_no_texts(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(spark.createDataFrame([(None, None), ("x", "en")], docs.schema)).count() == 0


def test_phrases_travel_once(spark, monkeypatch):
    # However many tasks meet a phrase, few of them send it as text.
    merge, sent = collocations.merge_stripes, []

    def counted(stripes, *more):
        sent.append(stripes.agg(F.sum(F.size("next"))).first()[0] or 0)
        return merge(stripes, *more)

    monkeypatch.setattr(collocations, "merge_stripes", counted)
    texts = spark.createDataFrame(made_up_texts()[:300], "text string, lang string").fillna("und")
    found = collocations.frequent_phrases(texts, least=10, shard_bytes=500).where("phrase like '% %'").count()
    assert found <= sum(sent) < 3 * found
