"""Removal of passages that repeat across documents, by rolling hashes of word windows.

Every window of ``size`` consecutive words gets a Rabin-Karp hash.  A word is removed if
a window covering it also starts in a document with a smaller id, so the first document
keeps the passage and later ones lose it.  Overlapping repeated windows merge into
maximal intervals.  Windows are judged on the input texts, not on what is left of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.blocks import BLOCK_BYTES, MESSAGE, WIDEST, Question, cut_blocks, exchange, messages, rounds, unpack
from eventlens.llm.tokens import Words, cover, join_words, split_words, window_hashes

WINDOW = 13

RESULT = "id bigint, n_words bigint, removed array<struct<start: bigint, end: bigint>>, text string"


#: Each hash comes with the smallest id that has it in the block; the answer is whether another block has a smaller one.
SEEN_BEFORE = Question(np.int64, np.minimum, lambda least: np.zeros(len(least), bool), lambda told, least, met: told | (least < met.values), np.bool_)


class Windows(NamedTuple):
    """The word windows of a block, its texts in the order of their ids."""

    table: pa.Table
    words: Words
    #: First word of each window, and the id of its text; a missing id is larger than all others.
    at: np.ndarray
    owner: np.ndarray
    #: The distinct hashes, the first window that has each, and the number of each window's hash.
    hashes: np.ndarray
    first: np.ndarray
    number: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, size: int) -> Windows:
        table = table.sort_by([("id", "ascending")])
        words = split_words(table["text"])
        at, hashes = window_hashes(words, size)
        owner = table["id"].fill_null(np.iinfo(np.int64).max).to_numpy()[words.text[at]]
        return cls(table, words, at, owner, *np.unique(hashes, return_index=True, return_inverse=True))


def remove_repeated_passages(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = WINDOW, block_bytes: int = BLOCK_BYTES, widest: int = WIDEST
) -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``removed`` (maximal word intervals, end
    exclusive) and ``text`` (the kept words joined by single spaces).

    A null text has no words.  Documents with equal ids do not remove each other's
    passages; a null id counts as larger than all others.  Other columns are ignored.
    """
    blocks, n = cut_blocks(docs, F.col(text), F.col(doc_id), block_bytes)
    steps = rounds(n, widest)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        own = Windows.of(table, size)
        return messages(key[0].as_py(), {0: (own.hashes, own.owner[own.first])}, steps[0])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, words, at, owner, _, first, number = Windows.of(table, size)
        told = np.concatenate([np.zeros(0, bool), *unpack(answers.sort_by("part")["counts"], np.bool_)])
        repeated = told[number] | (owner > owner[first][number])
        gone = cover(at[repeated], size, len(words.hashes))
        # Maximal intervals within each text.
        text_of = words.text
        edge = np.flatnonzero(gone & np.append(True, ~gone[:-1] | (text_of[1:] != text_of[:-1]))[: len(gone)])
        stop = np.flatnonzero(gone & np.append(~gone[1:] | (text_of[1:] != text_of[:-1]), True)[: len(gone)]) + 1
        base = words.first[text_of[edge]]
        spans = pa.StructArray.from_arrays([pa.array(edge - base, pa.int64()), pa.array(stop - base, pa.int64())], ["start", "end"])
        offsets = np.searchsorted(edge, words.first).astype(np.int32)
        return pa.table({
            "id": table["id"],
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "removed": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
            "text": join_words(words, ~gone),
        })

    answers, _ = exchange(blocks.groupBy("block").applyInArrow(ask, MESSAGE), steps, SEEN_BEFORE)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, RESULT)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 13-word passages from the documents; counts and a digest of what is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_passages(docs).select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"]).alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
        "removed",
    )
