"""Blocks of documents that ask shared tables about their words.

A corpus is cut into blocks of whole documents.  To learn something about its distinct
words or word windows from the whole corpus, a block sends their 64-bit hashes, sorted and
without repeats, to the nodes that hold the parts of the hash range, and gets an answer for
each.  However common a word or passage is, a block asks about it once.

No sender has more than ``2 ** WIDEST`` receivers.  In a larger corpus the hashes travel in
rounds: a node of the first round merges what a group of blocks asks about one part of the
range and asks on as one sender, about smaller parts among larger groups, until one group is
left.  Answers come back the same way.  So messages grow with the blocks, not with their square.

All of it is one lazy plan, in which every later pass reads the shuffle that an earlier one
wrote.  So neither texts nor messages lie on disk twice.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text in one block.  A task holds a few times this much in memory.
BLOCK_BYTES = 8 << 20
#: A sender has up to two to the power of this many receivers.
WIDEST = 8

#: Sorted hashes with a value each, from the group ``sender`` to the node (``group``, ``slice``).
MESSAGE = "kind int, group int, slice int, sender int, hashes binary, counts binary"
#: What the node ``part`` answers to the node (``group``, ``slice``), in the order of the hashes it
#: was asked about.
ANSWER = "kind int, group int, slice int, part int, counts binary"
NODE = ["kind", "group", "slice"]


def cut_blocks(docs: DataFrame, text: Column, doc_id: Column, block_bytes: int = BLOCK_BYTES, **more: Column) -> tuple[DataFrame, int]:
    """``block``, ``id``, ``text`` and ``more`` for each document, and the number of blocks.

    Documents are dealt by a hash of id and text, so long texts with neighbouring ids, or
    many texts without an id, spread over all blocks of about ``block_bytes`` each.
    """
    rows = docs.select(doc_id.cast("bigint").alias("id"), text.alias("text"), *[c.alias(n) for n, c in more.items()])
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    return rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int")).repartition(n, "block"), n


def zipped(text: Column) -> Column:
    """Texts under zstd, for shuffles that hold a whole corpus: a third less than under Spark's default codec."""

    def run(texts: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd", 1)
        return pa.array([codec.compress(x.as_buffer(), asbytes=True) if x.is_valid else None for x in texts], pa.binary())

    return F.arrow_udf(run, "binary")(text)


def unzipped(texts: pa.ChunkedArray, sizes: pa.ChunkedArray) -> pa.Array:
    """Undo :func:`zipped`, given the bytes of each text; null reads as empty."""
    codec, sizes = pa.Codec("zstd"), sizes.fill_null(0).to_numpy()
    data = b"".join(codec.decompress(x.as_buffer(), int(size), asbytes=True) for x, size in zip(texts, sizes) if size)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(np.append(0, np.cumsum(sizes, dtype=np.int64))), pa.py_buffer(data))


def position(value: Column, cuts: list[int], low: int) -> Column:
    """How many of the ascending ``cuts`` are smaller than the value, plus ``low``."""
    if not cuts:
        return F.lit(low)
    mid = len(cuts) // 2
    return F.when(value <= cuts[mid], position(value, cuts[:mid], low)).otherwise(position(value, cuts[mid + 1 :], low + mid + 1))


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Numbers as planes of their first, second, ... bytes, without the planes that are zero everywhere.

    Ascending values are packed as the steps between them.  In front stand the number of
    values and a bit for each plane.
    """
    if ascending:
        values = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    used = planes.any(axis=1)
    return np.int64(len(values)).tobytes() + np.packbits(used).tobytes() + planes[used].tobytes()


def unpack(column, kind, ascending: bool = False) -> list[np.ndarray]:
    """Undo :func:`pack` for each row of a binary column; ``kind`` may be a row of numbers."""
    kind, parts = np.dtype(kind), []
    begin = 8 + -(-kind.itemsize // 8)
    for x in column:
        data = np.frombuffer(x.as_buffer(), np.uint8)
        planes = np.zeros((kind.itemsize, int(data[:8].view(np.int64)[0])), np.uint8)
        planes[np.unpackbits(data[8:begin], count=kind.itemsize) == 1] = data[begin:].reshape(-1, planes.shape[1])
        parts.append(np.ascontiguousarray(planes.T).view(kind.base).reshape(-1, *kind.shape))
    return [np.cumsum(x, dtype=kind) for x in parts] if ascending else parts


def rounds(blocks: int, widest: int = WIDEST) -> list[int]:
    """Bits of the hash by which each round splits the range; there are about as many parts as blocks in the end."""
    bits = max(1, (blocks - 1).bit_length())
    n = math.ceil(bits / widest)
    return [(bits + i) // n for i in range(n)]


def messages(sender: int, asked: dict[int, tuple[np.ndarray, np.ndarray]], width: int, depth: int = 0, part: int = 0) -> pa.Table:
    """:data:`MESSAGE` rows for the sorted hashes and values of each kind, split by ``width`` more bits.

    The sender's hashes all begin with the ``depth`` bits of ``part``.
    """
    first = part << width
    edges = np.array([(first + i) << (64 - depth - width) for i in range(1, 1 << width)], np.uint64)
    rows = []
    for kind, (hashes, values) in asked.items():
        cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
        rows += [
            (kind, sender >> width, first + i, sender, pack(hashes[a:b], ascending=True), pack(values[a:b]))
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b
        ]
    return table_of(rows)


def table_of(rows: list[tuple], schema: str = MESSAGE) -> pa.Table:
    """Rows of :data:`MESSAGE` or :data:`ANSWER`: four numbers, then packed arrays."""
    names = [c.split()[0] for c in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table([pa.array(c, pa.int32() if i < 4 else pa.binary()) for i, c in enumerate(columns)], names=names)


class Met(NamedTuple):
    """All that a node was asked, ordered by hash and then by sender."""

    senders: list[int]
    #: Number of hashes from each sender, and the place of each in the order.
    sizes: list[int]
    order: np.ndarray
    hashes: np.ndarray
    values: np.ndarray
    #: First place of each distinct hash, and how often it comes.
    start: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, kind) -> Met:
        table = table.sort_by("sender")
        asked = unpack(table["hashes"], np.uint64, ascending=True)
        every, values = np.concatenate(asked), np.concatenate(unpack(table["counts"], kind))
        order = np.argsort(every, kind="stable")
        every = every[order]
        start = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        return cls(table["sender"].to_pylist(), [len(x) for x in asked], order, every, values[order], start, np.diff(np.append(start, len(order))))


class Question(NamedTuple):
    """How values of equal hashes are merged and what each sender is told."""

    #: Type of the values (a number or a row of them), and the function that merges them.
    values: np.dtype | type
    merge: np.ufunc
    #: Answers for the merged values of the whole corpus.
    settle: Callable[[np.ndarray], np.ndarray]
    #: Answers for each sender, from what its node was told, the merged values there, and all that was asked.
    tell: Callable[[np.ndarray, np.ndarray, Met], np.ndarray]
    answers: np.dtype | type

    def ask_on(self, depth: int, width: int):
        def run(key: tuple, table: pa.Table) -> pa.Table:
            kind, group, part = (k.as_py() for k in key)
            met = Met.of(table, self.values)
            merged = self.merge.reduceat(met.values, met.start)
            return messages(group, {kind: (met.hashes[met.start], merged)}, width, depth, part)

        return run

    def reply(self, key: tuple, met: Met, merged: np.ndarray, told: np.ndarray, width: int) -> pa.Table:
        kind, _, part = (k.as_py() for k in key)
        answers = np.empty(len(met.order), self.answers)
        answers[met.order] = self.tell(np.repeat(told, met.repeats, axis=0), np.repeat(merged, met.repeats, axis=0), met)
        ends = np.cumsum(met.sizes)
        return table_of([(kind, sender, part >> width, part, pack(answers[end - n : end])) for sender, n, end in zip(met.senders, met.sizes, ends)], ANSWER)

    def answer(self, width: int):
        def run(key: tuple, table: pa.Table) -> pa.Table:
            met = Met.of(table, self.values)
            merged = self.merge.reduceat(met.values, met.start)
            return self.reply(key, met, merged, self.settle(merged), width)

        return run

    def pass_back(self, width: int):
        def run(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
            met = Met.of(table, self.values)
            told = np.concatenate(unpack(answers.sort_by("part")["counts"], self.answers))
            return self.reply(key, met, self.merge.reduceat(met.values, met.start), told, width)

        return run

    def summary(self, of: Callable[[int, np.ndarray], pa.Table]):
        """Pass the kind and the merged values of each part of the range to ``of``."""
        def run(key: tuple, table: pa.Table) -> pa.Table:
            met = Met.of(table, self.values)
            return of(key[0].as_py(), self.merge.reduceat(met.values, met.start))

        return run


def exchange(asked: DataFrame, steps: list[int], question: Question) -> tuple[DataFrame, DataFrame]:
    """Answers to the :data:`MESSAGE` rows of all blocks, and the messages of the last round.

    ``steps`` are those of :func:`rounds`; the blocks have split their hashes by the first.
    An answer's ``group`` is the block; sorted by ``part``, answers follow the order of its hashes.
    In the last round all that is asked about a hash meets in one node (see :meth:`Question.summary`).
    """
    # Dealt out here, so that all that reads a level shares its shuffle.
    levels, depth = [asked.repartition(*NODE)], steps[0]
    for width in steps[1:]:
        levels.append(levels[-1].groupBy(*NODE).applyInArrow(question.ask_on(depth, width), MESSAGE).repartition(*NODE))
        depth += width
    answers = levels[-1].groupBy(*NODE).applyInArrow(question.answer(steps[-1]), ANSWER)
    for level, width in zip(levels[-2::-1], steps[-2::-1]):
        answers = level.groupBy(*NODE).cogroup(answers.groupBy(*NODE)).applyInArrow(question.pass_back(width), ANSWER)
    return answers.select("kind", F.col("group").alias("block"), "part", "counts"), levels[-1]
