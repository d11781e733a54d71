"""Phrases whose words occur together far more often than apart, for each language.

A phrase is frequent only if its first and its last part are.  So words are counted first,
then pairs of frequent words, then phrases of three words made of frequent pairs, and so on.
Most of these are still rare, so phrases are counted by their 64-bit hashes.

What a frequent phrase reads like is then told by one text that holds it, not by every task
that met it: each text has a rank, drawn from its words, and the text of highest rank speaks.
Ranks are drawn so that few texts share the highest, however many hold the phrase.  Phrases
travel as stripes, a prefix with all its next words.

What is frequent reaches the tasks as a filter of fixed size that never misses a member; what
it lets through by mistake is counted like the rest and falls at the threshold.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.blocks import pack, unpack
from eventlens.llm.tokens import WORD_BASE, Words, mix, shards, spans_hash, split_words
from eventlens.operators.ordered import materialize, top_k

LEAST, LONGEST, KEPT = 100, 5, 2000

SPACES = b" \t"
#: No phrase goes across one of these.
BREAKS = b".,;:!?\n\v\f\r"

#: Text counted together.
SHARD_BYTES = 8 << 20
#: Slots of a filter; 8 MB, whatever the corpus.
SLOTS = 1 << 26
#: Words of the corpus for each part of the hash range, and the most parts.
PART_WORDS, MOST_PARTS = 4_000_000, 1 << 12
#: A prefix with more than this share of all words has its stripe cut into parts.
HOT = 1 / 1000

STRIPES = "lang string, prefix string, part int, next array<string>, hashes array<bigint>"
COUNTS = "part int, hashes binary, counts binary, ranks binary"


class Known(NamedTuple):
    """Frequent phrases, as tasks see them."""

    #: One bit for each slot, packed; set for the hash of every frequent phrase.
    bits: bytes
    #: Hashes of the hot phrases, ascending, and the number of parts of their stripes.
    hot: np.ndarray
    parts: np.ndarray

    def part(self, prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The part of its prefix's stripe that each next word belongs to."""
        if not len(self.hot):
            return np.zeros(len(prefix), np.int64)
        at = np.minimum(np.searchsorted(self.hot, prefix), len(self.hot) - 1)
        parts = np.where(self.hot[at] == prefix, self.parts[at], np.uint64(1))
        return (word % parts).astype(np.int64)


def bit_table(bits: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(bits), np.uint64)


def has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    def is_set(slot: np.ndarray) -> np.ndarray:
        slot = slot % np.uint64(64 * len(bits))
        return bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1

    return is_set(hashes) & is_set(hashes >> np.uint64(32))


def word_ids(words: Words, langs: pa.Array) -> np.ndarray:
    """Hashes of the words, different for each language."""
    coded = langs.dictionary_encode()
    salt = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in coded.dictionary.to_pylist()], np.uint64)
    return mix(words.hashes ^ salt[coded.indices.to_numpy()][words.text])


def phrase_hashes(phrases: pa.Array, langs: pa.Array) -> np.ndarray:
    words = split_words(phrases, SPACES)
    return spans_hash(word_ids(words, langs), words.first[:-1], words.first[1:], WORD_BASE)


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each value, equal ones alike, and where to find one of each."""
    numbers = pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
    one = np.zeros(numbers.max(initial=-1) + 1, np.int64)
    one[numbers] = np.arange(len(numbers))
    return numbers, one


class Shard:
    """The words of some texts, and which of them stand next to each other."""

    def __init__(self, batch: pa.RecordBatch):
        self.langs = batch.column("lang")
        self.words = split_words(batch.column("text"), SPACES + BREAKS, fold_case=True)
        self.ids = word_ids(self.words, self.langs)
        broken = np.zeros(256, np.int8)
        broken[list(BREAKS)] = 1
        breaks = np.append(0, np.cumsum(broken[self.words.data], dtype=np.int32))
        starts, ends, text = self.words.starts, self.words.ends, self.words.text
        #: Whether the next word belongs to the same piece of the same text.
        self.linked = np.append((breaks[starts[1:]] == breaks[ends[:-1]]) & (text[1:] == text[:-1]), False)[: len(starts)]

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        return spans_hash(self.ids, at, at + size, WORD_BASE)

    def extended(self, size: int, known: Known) -> np.ndarray:
        """Where phrases of ``size + 1`` words begin whose first and last ``size`` words are ``known``."""
        n = len(self.linked)
        links = np.append(0, np.cumsum(self.linked))
        at = np.arange(max(0, n - size + 1))
        at = at[links[at + size - 1] - links[at] == size - 1]
        often = np.zeros(n + 1, bool)
        often[at] = has(bit_table(known.bits), self.hashes(at, size))
        return np.flatnonzero(often[:n] & often[1:] & self.linked)

    def ranks(self, at: np.ndarray) -> np.ndarray:
        """The rank of the text that each of the words ``at`` belongs to; half of all texts have 0, a quarter 1, and so on."""
        drawn = spans_hash(self.ids, self.words.first[:-1], self.words.first[1:], WORD_BASE)
        return np.bitwise_count(~drawn & (drawn - np.uint64(1)))[self.words.text[at]]

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that begin at the words ``at``, in lower case."""
        word = (at[:, None] + np.arange(size)).ravel()
        last = np.arange(1, len(word) + 1) % size == 0
        # Each word comes with the character after it, which becomes a space, but for the last.
        lengths = self.words.ends[word] - self.words.starts[word] + ~last
        stops = np.cumsum(lengths)
        data = self.words.data[np.arange(stops[-1] if len(stops) else 0) + np.repeat(self.words.starts[word] - stops + lengths, lengths)]
        data = np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)
        data[stops[~last] - 1] = 0x20
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(np.append(0, stops[last]).astype(np.int32)), pa.py_buffer(data))

    def stripes(self, at: np.ndarray, size: int, known: Known) -> pa.RecordBatch:
        """:data:`STRIPES` of the phrases of ``size`` words and one more that begin at ``at``."""
        word, one_word = numbered(self.ids[at + size])
        prefix, one_prefix = numbered(self.hashes(at, size))
        element, one = numbered(prefix * np.int64(len(one_word)) + word)
        hashes = self.hashes(at[one], size + 1).view(np.int64)
        prefix = prefix[one]
        part = known.part(self.hashes(at[one], size), self.ids[at[one] + size])
        order = np.lexsort((part, prefix))
        prefix, part = prefix[order], part[order]
        begins = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1]))[: len(order)])
        offsets = pa.array(np.append(begins, len(order)), pa.int32())
        nexts = self.phrases(at[one_word] + size, 1).take(pa.array(word[one[order]]))
        texts = self.phrases(at[one_prefix], size)
        return pa.RecordBatch.from_arrays(
            [
                self.langs.take(pa.array(self.words.text[at[one_prefix[prefix[begins]]]])), texts.take(pa.array(prefix[begins])), pa.array(part[begins], pa.int32()),
                pa.ListArray.from_arrays(offsets, nexts), pa.ListArray.from_arrays(offsets, pa.array(hashes[order])),
            ],
            names=["lang", "prefix", "part", "next", "hashes"],
        )


def count_words(shard: Shard) -> Iterator[pa.RecordBatch]:
    """Count of each word, and of all words of a language in a row without a word."""
    if len(shard.ids):
        word, one = numbered(shard.ids)
        counts = np.bincount(word)
        langs = shard.langs.take(pa.array(shard.words.text[one]))
        yield pa.RecordBatch.from_arrays([langs, shard.phrases(one, 1), pa.array(counts, pa.int64())], names=["lang", "phrase", "f"])
        every = pa.table({"lang": langs, "f": counts}).group_by("lang").aggregate([("f", "sum")])
        yield from pa.table({"lang": every["lang"], "phrase": pa.nulls(len(every), pa.string()), "f": every["f_sum"]}).to_batches()


def filter_bits(hashes: DataFrame) -> bytes:
    """Two bits for each value of the column ``hash``, as :func:`has` looks them up; packed."""
    slots = [F.col("hash").bitwiseAND(F.lit(SLOTS - 1)), F.shiftrightunsigned("hash", 32).bitwiseAND(F.lit(SLOTS - 1))]
    # At most SLOTS / 64 rows.
    packed = hashes.select(F.explode(F.array(*slots)).alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
    packed = packed.agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(SLOTS // 64, np.int64)
    bits[packed["at"].to_numpy()] = packed["bits"].to_numpy()
    return zlib.compress(bits.tobytes(), 1)


def learn(frequent: DataFrame, words: int) -> Known:
    """What tasks need to know of the frequent phrases; ``words`` is the number of all words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = phrase_hashes(batch.column("phrase"), batch.column("lang"))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("f")], names=["hash", "f"])

    hashed = frequent.select("phrase", "lang", "f").mapInArrow(run, "hash bigint, f bigint")
    # No more than 1 / HOT words, or pairs, can have that share.
    hot = hashed.where(F.col("f") > HOT * words).toArrow()
    hashes = hot["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Known(filter_bits(hashed), hashes[order], np.ceil(hot["f"].to_numpy() / (HOT * words)).astype(np.uint64)[order])


def add_up(hashes: np.ndarray, counts: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct hash, ascending, with the sum of its counts and its highest rank."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    start = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    return hashes[start], np.add.reduceat(counts[order], start), np.maximum.reduceat(ranks[order], start)


def spoken(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Stands for phrases in texts of some rank."""
    return mix(hashes + ranks)


def count_phrases(size: int, known: Known, parts: int) -> Callable[[Shard], Iterator[pa.RecordBatch]]:
    """:data:`COUNTS` of the phrases of ``size + 1`` words that may be frequent, in ``parts`` of the hash range."""

    def count(shard: Shard) -> Iterator[pa.RecordBatch]:
        at = shard.extended(size, known)
        hashes, counts, ranks = add_up(shard.hashes(at, size + 1), np.ones(len(at), np.int64), shard.ranks(at))
        cuts = np.searchsorted(hashes >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64) * np.uint64((1 << 32) // parts + 1))
        rows = [(i, pack(hashes[a:b], ascending=True), pack(counts[a:b]), pack(ranks[a:b])) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        schema = pa.schema([("part", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary()), ("ranks", pa.binary())])
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    return count


def often_enough(counts: DataFrame, least: int) -> DataFrame:
    """``hash`` and count ``f`` of the phrases found ``least`` times in all :data:`COUNTS`, and who has ``spoken`` for them."""

    def run(table: pa.Table) -> pa.Table:
        every = np.concatenate(unpack(table["hashes"], np.uint64, ascending=True))
        hashes, f, ranks = add_up(every, np.concatenate(unpack(table["counts"], np.int64)), np.concatenate(unpack(table["ranks"], np.uint8)))
        often = f >= least
        return pa.table({"hash": hashes[often].view(np.int64), "f": f[often], "spoken": spoken(hashes[often], ranks[often]).view(np.int64)})

    return counts.groupBy("part").applyInArrow(run, "hash bigint, f bigint, spoken bigint")


def name_phrases(size: int, known: Known, speakers: bytes) -> Callable[[Shard], Iterator[pa.RecordBatch]]:
    """:data:`STRIPES` of the phrases of ``size + 1`` words, from those texts that are their ``speakers``."""

    def name(shard: Shard) -> Iterator[pa.RecordBatch]:
        at = shard.extended(size, known)
        yield shard.stripes(at[has(bit_table(speakers), spoken(shard.hashes(at, size + 1), shard.ranks(at)))], size, known)

    return name


def merge_stripes(stripes: DataFrame, often: DataFrame) -> DataFrame:
    """The phrases of all stripes that are found :func:`often_enough`, with their count."""
    met = stripes.repartition("lang", "prefix", "part").select("lang", "prefix", "part", F.inline(F.arrays_zip("next", F.col("hashes").alias("hash"))))
    named = met.groupBy("lang", "prefix", "part", "next").agg(F.first("hash").alias("hash")).join(often, "hash")
    return named.select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), "f")


def frequent_phrases(texts: DataFrame, least: int = LEAST, longest: int = LONGEST, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``lang``, ``phrase`` and its count ``f``, for phrases of up to ``longest`` words found ``least`` times.

    ``texts`` has the columns ``lang`` and ``text``.  The row without a phrase counts all words of a language.
    """

    def over_shards(count: Callable[[Shard], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in shards(batches, "text", shard_bytes):
                yield from count(Shard(batch))

        return texts.mapInArrow(run, schema)

    counted = over_shards(count_words, "lang string, phrase string, f bigint").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    every = found = materialize(counted.where((F.col("f") >= least) | F.col("phrase").isNull()))
    total = every.where("phrase is null").agg(F.sum("f")).first()[0] or 0
    for size in range(1, longest):
        known = learn(found.where("phrase is not null"), total)
        counts = over_shards(count_phrases(size, known, min(MOST_PARTS, 1 + total // PART_WORDS)), COUNTS)
        often = materialize(often_enough(counts, least))
        stripes = over_shards(name_phrases(size, known, filter_bits(often.select(F.col("spoken").alias("hash")))), STRIPES)
        found = materialize(merge_stripes(stripes, often))
        every = every.unionByName(found)
    return every


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST, kept: int = KEPT, same_percent: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """The ``kept`` phrases of each language whose words belong together most.

    Texts are folded to lower case (A-Z) and cut at the signs ``.,;:!?`` and line ends; words
    are what spaces and tabs leave.  A phrase found ``a`` times, whose parts before and after
    a cut are found ``l`` and ``r`` times among ``n`` words, scores ``1000 * a * n / (l * r)``,
    rounded down, at its weakest cut.  A phrase is dropped if a longer one (up to ``longest``
    words) holds it and is found at least ``same_percent`` per cent as often.  A null text is
    empty, a null language is ``und``; equal documents all count.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    every = frequent_phrases(texts, least, longest, shard_bytes)
    totals = every.where("phrase is null").select("lang", F.col("f").alias("n"))
    phrases = every.where("phrase is not null").withColumn("words", F.split("phrase", " "))
    size = F.size("words")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    # One word more is enough: what a still longer phrase holds, this one holds as often.
    longer = phrases.where(size > 2).select("lang", "f", F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    own = phrases.where(size > 1).join(longer, ["lang", "phrase"], "left")
    own = own.where(F.coalesce(100 * F.col("longer") < same_percent * F.col("f"), F.lit(True)))
    cuts = own.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, size).alias("right"))
    count_of = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    counted = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = lambda x: f"cast({x} as decimal(19, 0))"
    scored = counted.withColumn("score", F.expr(f"{exact('1000 * a')} * {exact('n')} div ({exact('l')} * {exact('r')})"))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    best = top_k(weakest, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], kept)
    return best.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two to five words that stand out in each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
