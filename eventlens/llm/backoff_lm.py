"""A Katz backoff bigram model, trained on a corpus and evaluated over it.

The probability of a token after the one before it is

* ``d(r) * r / (c(h) + 1)`` if the pair was seen ``r > 0`` times in training, with the
  Good-Turing ratio ``d(r)`` for small counts and 1 for large ones;
* ``backoff(h) * p(token)`` if not, where ``backoff(h)`` makes the probabilities after
  ``h`` sum to exactly 1.  Single tokens are discounted in the same way, and the mass
  this frees belongs to all unknown words together.

The one added to ``c(h)`` keeps some mass for unseen pairs after every word.

Counting, backoff weights and scoring are three passes over the same blocks of documents
(:mod:`eventlens.llm.blocks`).  A block asks for the counts of its distinct tokens and
pairs, then for the backoff weights it needs, and scores its documents with the answers.
No table of the model has to fit in one task or on the driver.
"""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.blocks import MESSAGE, NODE, WIDEST, Met, Question, cut_blocks, exchange, messages, rounds, unpack, unzipped, zipped
from eventlens.llm.tokens import WORD_BASE, mix, split_words

#: Text in one block; smaller than elsewhere, since a block holds a score of numbers per word.
BLOCK_BYTES = 4 << 20
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Tokens that stand before the first word and after the last one.
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)

TOKEN, PAIR, WEIGHT, TOTALS = 0, 1, 2, 3

SCORES = "id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def turing_ratios(n: list[int]) -> list[float]:
    """Discount ratios ``d(0)`` to ``d(DISCOUNTED + 1)`` from the numbers of types seen 1, 2, ... times.

    Where the counts of counts give no ratio between 0 and 1 (small or odd corpora), every
    discounted count loses one half instead.
    """
    k = DISCOUNTED
    ratios = []
    if all(n[: k + 1]):
        cut = (k + 1) * n[k] / n[0]
        ratios = [((r + 1) * n[r] / n[r - 1] / r - cut) / (1 - cut) if cut != 1 else 0 for r in range(1, k + 1)]
    if not ratios or not all(0 < d < 1 for d in ratios):
        ratios = [(r - 0.5) / r for r in range(1, k + 1)]
    return [0.0, *ratios, 1.0]


class Totals(NamedTuple):
    """What scoring needs to know about the whole training corpus; a few numbers."""

    tokens: int
    types: int
    token_ratios: list[float]
    pair_ratios: list[float]
    unknown: float

    @classmethod
    def of(cls, told: pa.Table) -> Totals:
        """From the rows of kind :data:`TOTALS` among what a block is told."""
        own = told.filter(pc.equal(told["kind"], TOTALS))
        stats = {part: json.loads(counts) for part, counts in zip(own["part"].to_pylist(), own["counts"].to_pylist())}
        types, tokens, *n = stats.get(TOKEN, [0] * (DISCOUNTED + 3))
        token_ratios = turing_ratios(n)
        freed = sum(r * c * (1 - d) for r, (c, d) in enumerate(zip(n, token_ratios[1:-1]), 1))
        return cls(tokens, types, token_ratios, turing_ratios(stats.get(PAIR, [0] * (DISCOUNTED + 3))[2:]), (freed + 1) / (tokens + 1))


def discounted(counts: np.ndarray, ratios: list[float]) -> np.ndarray:
    return counts * np.array(ratios)[np.minimum(counts, DISCOUNTED + 1)]


class Tokens(NamedTuple):
    """The tokens of a block, the token before each, and the hash of both."""

    token: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> Tokens:
        words = split_words(unzipped(block["zipped"], block["size"]), fold_case=True)
        token = np.insert(words.hashes, words.first[1:], END)
        first = words.first + np.arange(len(words.first))
        before = np.append(START, token[:-1])[: len(token)]
        before[first[:-1]] = START
        return cls(token, before, mix(before * WORD_BASE + token), first)


def _first_trains(told: np.ndarray, total: np.ndarray, met: Met) -> np.ndarray:
    """Hand the odd one on to the first sender that trains on the hash, so each pair enters its backoff weight once."""
    running = np.cumsum(met.values)
    before = np.repeat(running[met.start] - met.values[met.start], met.repeats)
    first = (running - before == met.values) & (met.values > 0)
    return (told & ~1) | (told & first)


#: Counts in training are added up; the answer is twice the total, and one more for a single block.
COUNTS = Question(np.int64, np.add, lambda total: 2 * total + 1, _first_trains, np.int64)
#: What a backoff weight is made of, for each history: how many of its seen pairs were counted 1 to
#: :data:`DISCOUNTED` times, how many of their second tokens were, the sum of all counts of these
#: tokens, and how many senders need it.  These whole numbers are added up, and go back to those senders.
FOLLOWERS = np.dtype((np.int64, (2 * DISCOUNTED + 2,)))
WEIGHTS = Question(FOLLOWERS, np.add, lambda sums: sums, lambda told, sums, met: told * (met.values[:, -1:] > 0), FOLLOWERS)


def lost(counts: np.ndarray, ratios: list[float]) -> np.ndarray:
    """What discounting takes away, from the numbers of types counted 1, 2, ... times in each row."""
    r = np.arange(1, DISCOUNTED + 1)
    return counts @ (r * (1 - np.array(ratios)[r]))


def _count_counts(kind: int, total: np.ndarray) -> pa.Table:
    """Types, tokens, and the numbers of types seen 1, 2, ... times, for a part of the model."""
    n = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    stats = [int(n[1:].sum()), int(total.sum()), *n[1 : DISCOUNTED + 2].tolist()]
    return pa.table({"kind": pa.array([kind], pa.int32()), "stats": pa.array([stats], pa.list_(pa.int64()))})


class Scored(NamedTuple):
    """A block's tokens with their counts, and the histories whose backoff weight it sums or needs."""

    tokens: Tokens
    known: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    single: np.ndarray
    histories: np.ndarray
    #: :data:`FOLLOWERS` of the histories.
    followers: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, answers: pa.Table, totals: Totals) -> Scored:
        t = Tokens.of(table)
        counts = {}
        for kind in (TOKEN, PAIR):
            own = answers.filter(pc.equal(answers["kind"], kind)).sort_by("part")
            counts[kind] = np.concatenate([np.zeros(0, np.int64), *unpack(own["counts"], np.int64)])
        tokens, pairs = np.unique(t.token), np.unique(t.pair)
        known = (counts[TOKEN] >> 1)[np.searchsorted(tokens, t.token)]
        # What stands before the first word was seen once for each text, as was the end.
        before = np.append(0, known[:-1])[: len(known)]
        before[t.first[:-1]] = known[t.first[1:] - 1]
        single = np.where(known > 0, discounted(known, totals.token_ratios) / (totals.tokens + 1), totals.unknown)
        place = np.searchsorted(pairs, t.pair)
        pair = (counts[PAIR] >> 1)[place]
        # One occurrence of each pair that this block is the first to train on.
        one = np.zeros(len(pairs), np.int64)
        one[place] = np.arange(len(place))
        own = one[counts[PAIR] & 1 == 1]
        need = np.unique(t.before[(pair == 0) & (before > 0)])
        histories = np.union1d(t.before[own], need)
        at = np.searchsorted(histories, t.before[own])
        n, often = len(histories), DISCOUNTED + 1
        by_count = lambda c: np.bincount(at * (often + 1) + np.minimum(c, often), minlength=n * (often + 1)).reshape(n, often + 1)[:, 1:often]
        total = np.bincount(at, known[own], n).astype(np.int64)
        followers = np.column_stack([by_count(pair[own]), by_count(known[own]), total, np.isin(histories, need)])
        return cls(t, known, before, pair, single, histories, followers)


def score_corpus(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id", block_bytes: int = BLOCK_BYTES, widest: int = WIDEST) -> DataFrame:
    """Train on the documents that are not ``held_out`` and score every document.

    Returns :data:`SCORES`: the tokens of each text (its words, A-Z folded, and one end),
    how many were seen in training, the training tokens in all, ``base_score`` (log10
    under single-token counts with one half added to each) and ``score`` (log10 under the
    backoff model).  A null text is empty; a document without an id is trained on.
    """
    more = {"train": ~F.coalesce(held_out, F.lit(False)), "zipped": zipped(F.col(text)), "size": F.octet_length(text)}
    blocks, n_blocks = cut_blocks(docs, F.col(text), F.col(doc_id), block_bytes, **more)
    blocks = blocks.select("block", "id", *more)
    steps = rounds(n_blocks, widest)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        """The block's distinct tokens and pairs, with their counts in its training documents."""
        t = Tokens.of(table)
        train = np.repeat(table["train"].to_numpy(), np.diff(t.first))
        asked = {}
        for kind, values in ((TOKEN, t.token), (PAIR, t.pair)):
            hashes = np.unique(values)
            seen, n = np.unique(values[train], return_counts=True)
            counts = np.zeros(len(hashes), np.int64)
            counts[np.searchsorted(hashes, seen)] = n
            asked[kind] = (hashes, counts)
        return messages(key[0].as_py(), asked, steps[0])

    answers, met = exchange(blocks.groupBy("block").applyInArrow(ask, MESSAGE), steps, COUNTS)
    stats = met.groupBy(*NODE).applyInArrow(COUNTS.summary(_count_counts), "kind int, stats array<bigint>")
    sums = stats.groupBy("kind").agg(F.array(*[F.sum(F.col("stats")[i]) for i in range(DISCOUNTED + 3)]).alias("sums"))
    # Two rows for each block.
    totals = sums.select(
        F.lit(TOTALS).alias("kind"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), F.col("kind").alias("part"), F.to_json("sums").cast("binary").alias("counts")
    )
    # Dealt out like the blocks themselves, so that both passes below share one shuffle.
    answers = answers.unionByName(totals).repartition(n_blocks, "block")

    def sum_histories(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        s = Scored.of(table, told, Totals.of(told))
        return messages(key[0].as_py(), {WEIGHT: (s.histories, s.followers)}, steps[0])

    def score(table: pa.Table, told: pa.Table) -> pa.Table:
        totals = Totals.of(told)
        s = Scored.of(table, told, totals)
        own = told.filter(pc.equal(told["kind"], WEIGHT)).sort_by("part")
        sums = np.concatenate([np.zeros((0, *FOLLOWERS.shape), np.int64), *unpack(own["counts"], FOLLOWERS)])
        # The mass left after each history, still to be divided by its count and one, over what single tokens give the unseen.
        unseen = totals.tokens + 1 - sums[:, -2] + lost(sums[:, DISCOUNTED:-2], totals.token_ratios)
        weights = (1 + lost(sums[:, :DISCOUNTED], totals.pair_ratios)) * (totals.tokens + 1) / unseen
        weight = np.ones(len(s.pair))
        back = (s.pair == 0) & (s.before > 0)
        weight[back] = weights[np.searchsorted(s.histories, s.tokens.before[back])] / (s.before[back] + 1)
        p = np.where(s.pair > 0, discounted(s.pair, totals.pair_ratios) / (s.before + 1), weight * s.single)
        base = np.log10((s.known + 0.5) / (totals.tokens + 0.5 * (totals.types + 1)))
        first = s.tokens.first
        n = len(first) - 1
        per_text = lambda x: np.add.reduceat(x, first[:-1]) if n else x
        return pa.table({
            "id": table["id"], "held_out": pc.invert(table["train"]), "n_tokens": pa.array(np.diff(first), pa.int64()),
            "n_known": pa.array(per_text((s.known > 0).astype(np.int64)), pa.int64()), "train_tokens": pa.array([totals.tokens] * n, pa.int64()),
            "base_score": pa.array(per_text(base), pa.float64()), "score": pa.array(per_text(np.log10(p)), pa.float64()),
        })

    histories = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(sum_histories, MESSAGE)
    weights, _ = exchange(histories, steps, WEIGHTS)
    return blocks.groupBy("block").cogroup(answers.unionByName(weights.repartition(n_blocks, "block")).groupBy("block")).applyInArrow(score, SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents under a model of four fifths of them, chosen by a checksum of the id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_corpus(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1).withColumnRenamed("id", "doc_id")
