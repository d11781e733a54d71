"""The trie of conversation prefixes, and how much text a cache of prefixes saves.

Conversations that begin with the same turns share the nodes of a trie.  Equal
conversations are counted first.  The distinct ones are dealt by ranges of their turns to
shards, so the conversations below a node are neighbours.  A shard pads the numbers of its
turns to a matrix and sorts the rows; where a column, or one before it, changes from one row
to the next, a node begins, and one ``reduceat`` for each depth sums up its nodes.

Each shard also sees the last row before it and the first row after it.  So it knows which
of its nodes begin here and which have children elsewhere, and the nodes that cross a
border are put together by adding up their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import floor_div
from eventlens.llm.columns import words
from eventlens.operators.ordered import materialize

#: Turns in one shard, about.
SHARD_TURNS = 1 << 20
#: Columns of one matrix; longer conversations go on in the next one.
STRIP = 64
#: Conversation ids that are written down together.
SPAN = 4096

NOTHING = hashlib.sha256().hexdigest()

DISTINCT = "turns array<binary>, words array<int>, n_convs bigint, conv_id bigint, ends string"
NODES = (
    "depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, node binary, parent binary"
)


def turns_in_order(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id and its ``turns`` by turn number, those without one first.

    Null roles and texts become empty; turns with the same number come by role and text.
    Rows without a conversation id are left out.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    lists = rows.where(F.col(conv_id).isNotNull()).groupBy(F.col(conv_id).cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def turn_key(turn: Column) -> Column:
    """A digest of role and text; the length of the role keeps the two apart."""
    return F.unhex(F.md5(F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"])))


def distinct_conversations(conversations: DataFrame) -> DataFrame:
    """:data:`DISTINCT`: each sequence of turns once, with its number of conversations, their
    smallest id, and the digest of all their ids in ascending order.

    The ids of a very common conversation are sorted and joined in spans by many tasks;
    only the digest reads these texts one after the other.
    """
    keyed = conversations.select(
        "conv_id",
        F.transform("turns", turn_key).alias("turns"),
        F.transform("turns", lambda t: F.size(words(t["text"]))).alias("words"),
        floor_div(F.col("conv_id"), SPAN).alias("span"),
    )
    pieces = keyed.groupBy("turns", "span").agg(
        F.first("words").alias("words"),
        F.count(F.lit(1)).alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )

    def write_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in batch.to_pylist())
        found = (total(list_of, parts) for list_of, parts in groupby(rows, key=lambda r: r["turns"]))
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_pylist(some, schema)

    def total(turns: list[bytes], parts: Iterator[dict]) -> dict:
        digest, n, first = hashlib.sha256(), 0, None
        for part in parts:
            digest.update((("," if n else "") + part["ids"]).encode())
            n += part["n_convs"]
            first = part["conv_id"] if first is None else first
        return {"turns": turns, "words": part["words"], "n_convs": n, "conv_id": first, "ends": digest.hexdigest()}

    schema = pa.schema([("turns", pa.list_(pa.binary())), ("words", pa.list_(pa.int32())), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.string())])
    return pieces.repartition("turns").sortWithinPartitions("turns", "span").mapInArrow(write_down, DISTINCT)


def padded(values: np.ndarray, first: np.ndarray, rows: np.ndarray, low: int) -> np.ndarray:
    """Columns ``low`` to ``low + STRIP`` of the given rows; 0 where a row has ended."""
    left = first[rows + 1] - first[rows] - low
    column = np.arange(min(STRIP, left.max(initial=0)))
    inside = column < left[:, None]
    matrix = np.zeros(inside.shape, values.dtype)
    matrix[inside] = values[(first[rows][:, None] + low + column)[inside]]
    return matrix


def sort_rows(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows, and how many first values each row in that order shares with the one before it."""
    lengths = np.diff(first)
    order = np.arange(len(lengths))
    strips = range(0, int(lengths.max(initial=0)), STRIP)
    for low in reversed(strips):
        longer = lengths[order] > low
        rows = order[longer]
        order = np.concatenate((order[~longer], rows[np.lexsort(padded(values, first, rows, low).T[::-1])]))
    shared = np.zeros(len(order), np.int64)
    for low in strips:
        at = np.flatnonzero(lengths[order] > low)
        matrix = padded(values, first, order[at], low)
        changed = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        alike = np.append(0, (~changed).sum(axis=1))[: len(at)]
        goes_on = (np.diff(at, prepend=-2) == 1) & (shared[at] == low)
        shared[at[goes_on]] += alike[goes_on]
    return order, shared


def prefix_keys(turns: list[bytes]) -> list[bytes]:
    """A digest of the first 0, 1, 2, ... turns."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for turn in turns:
        digest.update(turn)
        keys.append(digest.digest())
    return keys


def shard_nodes(table: pa.Table, borders: pa.Table) -> pa.Table:
    """:data:`NODES` of one shard, whose neighbours' rows (``before`` and ``after``) count for nothing.

    A node belongs to the shard in which it begins.  ``node`` and ``parent`` are set for those
    that cross a border; their numbers are parts, to be added up.
    """
    before, after = borders["before"][0].as_py(), borders["after"][0].as_py()
    lists = pa.concat_arrays([*table["turns"].chunks, pa.array([x for x in (before, after) if x is not None], pa.list_(pa.binary()))])
    coded = lists.flatten().dictionary_encode()
    number = np.empty(len(coded.dictionary), np.int32)
    number[pc.array_sort_indices(coded.dictionary).to_numpy()] = np.arange(1, len(number) + 1)
    values = number[coded.indices.to_numpy()]
    first = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    spoken = np.concatenate([chunk.flatten().to_numpy() for chunk in table["words"].chunks])
    words_of = np.zeros(len(number) + 1, np.int64)
    words_of[values[: len(spoken)]] = spoken

    order, shared = sort_rows(values, first)
    shared[0] = -1
    lengths, real = np.diff(first)[order], order < table.num_rows
    extra = len(order) - table.num_rows
    convs = np.append(table["n_convs"].to_numpy(), np.zeros(extra, np.int64))[order]
    smallest = np.append(table["conv_id"].to_numpy(), np.full(extra, np.iinfo(np.int64).max))[order]
    ends = np.append(table["ends"].to_numpy(), np.full(extra, None))[order]
    keys_before, keys_after = prefix_keys(before or []), prefix_keys(after or [])

    leaves, saved = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    found, deeper = [], None
    for depth in range(int(lengths.max()), -1, -1):
        rows = np.flatnonzero(lengths >= depth)
        begins = np.flatnonzero(shared[rows] < depth)
        start, last = rows[begins], rows[np.append(begins[1:], len(rows)) - 1]
        total = lambda x: np.add.reduceat(x[rows], begins, dtype=np.int64)
        own = real[start]
        node = {"depth": np.full(len(start), depth), "n_convs": total(convs), "conv_id": np.minimum.reduceat(smallest[rows], begins)}
        child = np.zeros(len(order), bool)
        if deeper:
            child[deeper["start"]] = True
        node["n_children"] = total(child & real)
        leaves[start] += own & (total(child) == 0)
        if depth:
            saved[start] += words_of[values[first[order[start]] + depth - 1]] * (node["n_convs"] - own)
        node |= {"n_leaves": total(leaves), "saved_tokens": total(saved), "start": start, "rows": total(real)}
        node["ends_sha256"] = np.where(own & (lengths[start] == depth), ends[start], None)
        node["node"] = np.full(len(start), None)
        if before is not None and start[0] == 0:
            node["node"][0] = keys_before[depth]
        if after is not None and last[-1] == len(order) - 1:
            node["node"][-1] = keys_after[depth]
        if deeper:
            above = np.searchsorted(start, deeper["start"], "right") - 1
            found.append(deeper | {"parent_conv_id": node["conv_id"][above], "parent": node["node"][above]})
        deeper = node
    found.append(deeper | {"parent_conv_id": np.full(1, None), "parent": np.full(1, None)})
    kept = [x["rows"] > 0 for x in found]
    kinds = {f: pa.int64() for f in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")}
    kinds |= {"ends_sha256": pa.string(), "node": pa.binary(), "parent": pa.binary()}
    return pa.table({f: pa.chunked_array([pa.array(x[f][k], kind) for x, k in zip(found, kept)], kind) for f, kind in kinds.items()})


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every node of the trie of ``conversations`` (``conv_id``, and ``turns`` with role and text).

    A node is a distinct sequence of first turns; the root is the empty one.  ``conv_id`` is
    its smallest conversation and ``parent_conv_id`` that of the node above (null for the
    root).  ``n_convs`` conversations begin with it, ``n_children`` nodes follow it directly,
    and ``n_leaves`` nodes below or at it have none.  ``saved_tokens`` is what reading each
    turn of its subtree once saves, in words.  ``ends_sha256`` is a digest of the ids of the
    conversations that end here.  No conversations give no nodes.
    """
    distinct = materialize(distinct_conversations(conversations))
    turns = distinct.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    dealt = materialize(distinct.repartitionByRange(turns // shard_turns + 1, "turns").withColumn("shard", F.spark_partition_id()))
    # One row per shard.
    by_shard = Window.orderBy("shard")
    borders = (
        dealt.groupBy("shard").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
        .select("shard", F.lag("high").over(by_shard).alias("before"), F.lead("low").over(by_shard).alias("after"))
    )
    parts = materialize(dealt.groupBy("shard").cogroup(borders.groupBy("shard")).applyInArrow(shard_nodes, NODES))
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    crossing = parts.where(F.col("node").isNotNull()).groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums], F.max("ends_sha256").alias("ends_sha256"), F.first("parent").alias("parent")
    )
    nodes = parts.where(F.col("node").isNull()).unionByName(crossing, allowMissingColumns=True)
    above = crossing.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    known = nodes.where(F.col("parent").isNull())
    looked_up = nodes.where(F.col("parent").isNotNull()).drop("parent_conv_id").join(above, "parent")
    return known.unionByName(looked_up).select(
        "conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")
    )
