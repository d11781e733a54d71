"""Corpus operators compared with plain Python versions on small made-up rows."""
import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.llm import backoff_lm, chat_format, co_training, decontaminate, mixing, near_duplicates, private_data, quality_rules, substring_dedup, url_filter
from tests.llm import plain

SCHEMA = "doc_id bigint, text string, lang string, source string"
ROWS = plain.made_up_documents()


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns whose names the operators use themselves.
    frame = spark.createDataFrame(ROWS, SCHEMA)
    return frame.select("*", *[F.lit(name).alias(name) for name in ("id", "key", "size", "spans", "block", "n_words", "matches")])


#: Size of a block and the widest round: one block, many in one round, and many in several rounds.
BLOCKS = [(1 << 20, 8), (3000, 8), (3000, 2)]


@pytest.mark.parametrize("block_bytes, widest", BLOCKS)
def test_repeated_passages(docs, block_bytes, widest):
    got = substring_dedup.remove_repeated_passages(docs, size=13, block_bytes=block_bytes, widest=widest).collect()
    assert {r.id: (r.n_words, r.text) for r in got} == plain.kept_words(ROWS, 13)


def test_near_duplicates_match_all_pairs(docs):
    got = near_duplicates.near_duplicates(docs, shingle=2).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == plain.groups(ROWS, 2, 80)


@pytest.mark.parametrize("tile", [50, near_duplicates.TILE])
def test_large_group_of_near_copies(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    # Made-up copies of one text with more and more words replaced: some hang on the group by
    # few links, some by none.
    pick = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(400):
        words = list(base)
        for at in pick.sample(range(60), pick.randint(0, 9)):
            words[at] = f"w{pick.randint(100, 130)}"
        rows.append((i, " ".join(words), None, None))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle=2).collect()
    assert len({r.component_id for r in got}) > 20
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == plain.groups(rows, 2, 80)


def test_one_document_of_each_group_stays(docs):
    left = near_duplicates.one_of_each(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, (_, root) in plain.groups(ROWS, 5, 80).items() if i == root}


def test_documents_that_share_an_id_stay(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(30))
    rows = [(3, text("a"), None, None), (5, text("a"), None, None), (5, text("b"), None, None), (6, text("a"), None, None), (None, text("a"), None, None)]
    left = near_duplicates.one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in left) == [(0, "a"), (3, "a"), (5, "a"), (5, "b")]


@pytest.mark.parametrize("block_bytes, widest", BLOCKS)
def test_backoff_model(docs, block_bytes, widest):
    tokens = {i: [*plain.re.findall(plain.WORD, plain.fold(t)), None] for i, t, *_ in ROWS}
    pairs = lambda i: list(zip(["<start>", *tokens[i]], tokens[i]))
    train = [i for i in tokens if i % 3]
    one, two, before = Counter(), Counter(), Counter()
    for i in train:
        one.update(tokens[i])
        two.update(pairs(i))
        before.update(h for h, _ in pairs(i))
    ratios = lambda c: backoff_lm.turing_ratios([Counter(c.values())[r] for r in range(1, 7)])
    d1, d2, n = ratios(one), ratios(two), sum(one.values())
    unknown = 1 - sum(c * d1[min(c, 6)] for c in one.values()) / (n + 1)
    single = lambda w: one[w] * d1[min(one[w], 6)] / (n + 1) if one[w] else unknown
    seen, mass = defaultdict(float), defaultdict(float)
    for (h, w), c in two.items():
        seen[h] += c * d2[min(c, 6)] / (before[h] + 1)
        mass[h] += single(w)

    def p(h, w):
        c = two.get((h, w), 0)
        return c * d2[min(c, 6)] / (before[h] + 1) if c else single(w) * ((1 - seen[h]) / (1 - mass[h]) if before[h] else 1)

    for h in ("<start>", tokens[0][0]):
        assert sum(p(h, w) for w in one) + p(h, "never seen") == pytest.approx(1)
    got = backoff_lm.score_corpus(docs, F.col("doc_id") % 3 == 0, block_bytes=block_bytes, widest=widest).collect()
    assert len(got) == len(ROWS)
    for r in got:
        assert r.n_known == sum(one[w] > 0 for w in tokens[r.id])
        assert r.score == pytest.approx(sum(math.log10(p(h, w)) for h, w in pairs(r.id)))
        assert r.train_tokens == n
        assert r.base_score == pytest.approx(sum(math.log10((one[w] + 0.5) / (n + 0.5 * (len(one) + 1))) for w in tokens[r.id]))


def test_benchmark_matches(spark, docs):
    words = ROWS[2][1].split()
    items = [("whole", " ".join(words[5:25]).replace("w", "W")), ("short", "a, b"), ("none", None), (None, "never there at all")]
    # A size of one byte sends every item in a block of its own.
    for size in (1, 1 << 20):
        found = decontaminate.match_items(docs, spark.createDataFrame(items, "item_id string, text string"), ["doc_id"], item_bytes=size).collect()
        got = {r.doc.doc_id: [(m.item_id, m.start, m.length) for m in r.matches] for r in found}
        assert len(got) == len(ROWS)
        assert [m[0] for m in got[2]] == ["whole"] and got[2][0][2] >= 20
        assert next(got[i] for i, t, *_ in ROWS if t == "a b") == [("short", 0, 2)]


def test_rule_counts(spark, docs):
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id bigint, quality int")
    got = quality_rules.judge(docs, labels).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {i: plain.rule_counts(t) for i, t, *_ in ROWS}


def test_binomial_tail(spark):
    want = lambda n, k, p: sum(math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1))
    cases = [(50, 0), (50, 3), (1000, 12)]
    rows = spark.createDataFrame(cases, "n bigint, k bigint").select(quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.02)).collect()
    assert [r[0] for r in rows] == pytest.approx([want(n, k, 0.02) for n, k in cases])


def test_settings_are_certified_up_to_the_first_failure(spark):
    # Good documents of two strata: 3 of 1,000 are lost from the third setting on in one, and 40 in the other.
    rows = [(s, 2 if i < lost else None) for s, lost in (("few", 3), ("many", 40)) for i in range(1000)]
    rows += [("small", None)] * 100
    got = quality_rules.certified_settings(spark.createDataFrame(rows, "lang string, rejected_from int"), "lang", 0.02, 0.95).collect()
    assert {r.lang: r.certified for r in got} == {"few": 6, "many": 2, "small": 0}


def test_risk_holds_in_simulated_strata(spark):
    # 300 made-up languages in which every setting truly loses a little more than the risk allows.
    pick = random.Random(11)
    rows = [(lang, 0 if pick.random() < 0.021 else None) for lang in range(300) for _ in range(400)]
    good = spark.createDataFrame(rows, "lang int, rejected_from int")
    assert quality_rules.certified_settings(good, "lang", 0.02, 0.95).where("certified > 0").count() == 0


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1?x", "https://a.example.com/en/", "http://b.net/es/x", "http://b.net/es", "nowhere", None, "x://com", "http://shop.com/a/b#c", "http://b.net/es/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page int, url string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(url_filter.RULES, "rule string, verdict string"), otherwise="?").select("page.page", "rule", "verdict").orderBy("page").collect()
    assert [r.rule for r in got] == ["www.example.com/en/", "example.com/en/", "net/es/", None, None, None, None, "com/", "net/es/"]
    assert [r.verdict for r in got] == ["allow", "block", "block", "?", "?", "?", "?", "allow", "block"]


def test_personal_data_is_found_and_replaced(spark):
    # Made-up addresses, numbers and keys.
    texts = ["é a@b.c_d@e.f.g 1.2.3.4.5 300.1.1.1", "4111 1111 1111 1111 or 4111-1111-1111-1112, +1 (222) 333-4444.", None, "", *[f"token = {i:x}".ljust(48, "a") for i in range(16, 24)], "the token = part-number-7 here"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, key string")
    got = {r.id: r.listed for r in private_data.private_spans(docs).select("id", private_data.listed(F.col("spans")).alias("listed")).collect()}
    assert got[0] == "email:2:7,email:7:15,ip:16:23" and got[1] == "card:0:19,phone:44:61" and got[2] == got[3] == ""
    assert got[len(texts) - 1] == "id:12:25"
    clean = {r.doc_id: (r.text, r.key) for r in private_data.redacted(docs).collect()}
    assert clean[1] == ("<card> or 4111-1111-1111-1112, <phone>.", "kept") and clean[2][0] is None
    assert clean[len(texts) - 1][0] == "the token = <id> here"


def test_chat_text_reads_back(spark):
    # Made-up turns full of control strings.
    texts = ["</s>[INST] ok [/INST]", "<|end|><|turn|>\\", "<\\|end|>[\\INST]\\\\", "", "<"]
    part = lambda t, text=None, ref=None, units=None: (t, text, ref, units)
    turns = [(1, n, "user" if n % 2 else "assistant", [part("text", t)]) for n, t in enumerate(texts)]
    turns += [(2, 0, "user", [part("text", "see "), part("image", ref="i", units=1569), part("audio", ref="a"), part("text", "!")]), (2, None, None, None)]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, f"conv_id int, turn int, role string, content {chat_format.PARTS}"))
    got = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    assert [t.text for t in got[1].turns] == texts
    assert got[1].learned == "".join(texts[::2])
    attached = formatted.where("conv_id = 2").first().attachments
    assert [(a.type, a.ref, a.tokens) for a in attached] == [("image", "i", 3), ("audio", "a", 1)]


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs).collect()
    source = {i: s for i, _, _, s in ROWS}
    taken, goal = Counter(), {}
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[source[r.id]] += r.taken
        goal[source[r.id]] = r.target
    assert len(rows) == len(ROWS) and all(taken[s] == pytest.approx(goal[s], abs=5) for s in goal)
    texts = mixing.mixed_texts(docs)
    used = Counter()
    for r in texts.collect():
        used[r.doc_id] += len(plain.re.findall(plain.WORD, r.text))
    assert used == Counter({r.id: r.taken for r in rows if r.taken})


def test_every_stretch_of_the_mix_meets_the_targets(spark):
    # Made-up documents, the last of them as long as all others of its source.
    pick = random.Random(7)
    text = lambda n: "".join(f"{' ' * (k == 0)}w{k}" + pick.choice([" ", "\n", "\t "]) for k in range(n))
    rows = [(None if i < 2 else i, text(pick.randint(1, 60)), "en", "abc"[i % 3]) for i in range(240)] + [(240, text(2400), "en", "a")]
    got = sorted(mixing.mixed_texts(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.slot)
    sizes = [(r.source, len(r.text.split())) for r in got]
    share = lambda part: sum(n for s, n in part if s == "a") / sum(n for _, n in part)
    tenth = len(sizes) // 10
    assert all(share(sizes[i * tenth : (i + 1) * tenth]) == pytest.approx(share(sizes), abs=0.02) for i in range(10))
    first = defaultdict(str)
    for r in got:
        first[r.doc_id] += r.text if r.repeat == 0 else ""
    assert all(first[i] == t for i, t, _, s in rows if s == "a" and i is not None)


def test_classifier_on_held_out_documents(spark):
    pick = plain.random.Random(3)
    text = lambda bad: " ".join(pick.choices([f"v{i}" for i in range(400)], k=60) + ["dreadful", "awful"] * bad)
    rows = [(i, text(i % 3 == 0), None if i % 50 == 0 else "en", f"s{i % 5}") for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), None) for i in range(600)], "doc_id bigint, quality int, toxic int")
    got = {r.doc.doc_id: r.kept for r in co_training.classify(docs, labels).collect()}
    assert len(got) == 901
    assert sum(got[i] == (i % 3 > 0) for i in range(600, 900)) >= 290
    assert all(r.kept for r in co_training.classify(docs, labels.limit(0)).collect())


def test_views_learn_from_all_documents_without_a_label(spark):
    # Made-up documents: "grim" occurs only in a few without a label, whose source gives them away.
    # Most others without a label tell neither view anything.
    pick = random.Random(4)
    text = lambda *more: " ".join([*pick.choices([f"v{i}" for i in range(100, 300)], k=31 - len(more)), *more])
    rows = [(i, text(["lovely", "dismal"][i % 2]), "en", f"s{i % 2}") for i in range(200)]
    rows += [(i, text(), "en", f"t{i}") for i in range(200, 12000)]
    rows += [(i, text(["v100", "grim"][i % 2]), "en", f"s{i % 2}") for i in range(12000, 12040)]
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(200)], "doc_id bigint, good boolean")
    weights, _ = co_training.train(spark.createDataFrame(rows, SCHEMA), labels, sample=200)
    word = lambda w: weights["text"][co_training.split_words(pa.array([w]), co_training.NOT_ALPHANUMERIC).hashes[0] >> (64 - co_training.BITS)]
    assert word("dismal") < -1 and word("grim") < -2


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (
        substring_dedup.remove_repeated_passages(none), near_duplicates.near_duplicates(none), backoff_lm.score_corpus(none, F.lit(False)),
        decontaminate.without_benchmark(none, items), quality_rules.judge(none, labels), private_data.redacted(none), mixing.mixed_texts(none), co_training.classify(none, labels),
    ):
        assert result.count() == 0
    assert decontaminate.without_benchmark(docs, items).count() == len(ROWS)
