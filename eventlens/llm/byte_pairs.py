"""Byte-pair encoding of whole corpora with a published byte-level vocabulary, and back.

The texts of a shard are cut into pieces (words with the space before them, numbers, runs
of other signs), and only its distinct pieces are encoded.  Their bytes stand in one long
array of symbols with links to the next and previous symbol.  An index maps every pair of
neighbouring symbols that the vocabulary merges to all its positions.  Ranks are applied
in ascending order; each merge rewrites all positions of its pair at once and enters the
new neighbours under their own ranks.  A merged symbol only takes part in merges of higher
rank (checked when the vocabulary is read), so one ascending pass is the whole encoding.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tokens import CHUNK_BYTES, shards, text_buffers

#: Text encoded together.  A task holds about ten times this much in memory.
SHARD_BYTES = 8 << 20

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Endings that are cut off after an apostrophe, in order of preference.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Vocabulary(NamedTuple):
    """A byte-level vocabulary as arrays; a few megabytes, whatever the corpus."""

    #: Token of each byte.
    bytes: np.ndarray
    #: By rank: the two tokens of a merge, and the token that it makes.
    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray
    #: Both tokens of every merge in one number, ascending, and the rank of each.
    pairs: np.ndarray
    ranks: np.ndarray
    #: Text of all tokens, one after the other, and where each begins.
    data: np.ndarray
    offsets: np.ndarray
    #: Strings that stand for one token wherever they occur in a text.
    special: dict[bytes, int]
    #: First character of each run of characters of one kind, and the kind.
    runs: np.ndarray
    kinds: np.ndarray

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours, or the number of merges if they don't merge."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], len(self.pairs))


def byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def character_runs() -> tuple[np.ndarray, np.ndarray]:
    """Kinds of all characters, from the Unicode tables of the library that defines the encoding."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    kind = np.full(0x110000, OTHER, np.uint8)
    for value, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        keep = Split(Regex(pattern), "removed", invert=True)
        for low in range(0, len(kind), 0x800):
            if not 0xD800 <= low < 0xE000:
                for _, (start, end) in keep.pre_tokenize_str("".join(map(chr, range(low, low + 0x800)))):
                    kind[low + start : low + end] = value
    first = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
    return first, kind[first]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizer.json`` file of a byte-level BPE model without normalisation."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    model, split = saved["model"], saved["pre_tokenizer"]
    if saved["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or model["type"] != "BPE":
        raise ValueError(f"not a plain byte-level BPE vocabulary: {path}")
    ids, signs = model["vocab"], byte_signs()
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    left, right, merged = (np.array(x, np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in merges)))
    made = np.full(max(ids.values()) + 1, -1)
    made[merged[::-1]] = np.arange(len(merged))[::-1]
    if len(set(merged)) < len(merged) or (np.maximum(made[left], made[right]) >= np.arange(len(merged))).any():
        raise ValueError(f"merges out of order: {path}")
    special = {t["content"].encode(): t["id"] for t in saved["added_tokens"]}
    text = {i: bytes(signs[c] for c in token) for token, i in ids.items()} | {i: t for t, i in special.items()}
    size = max(text) + 1
    pairs = left << 32 | right
    order = np.argsort(pairs)
    return Vocabulary(
        np.array([ids[c] for c, _ in sorted(signs.items(), key=lambda x: x[1])], np.int32),
        left, right, merged, pairs[order], order,
        np.frombuffer(b"".join(text.get(i, b"") for i in range(size)), np.uint8),
        np.concatenate(([0], np.cumsum([len(text.get(i, b"")) for i in range(size)]))),
        special, *character_runs(),
    )


def cut_pieces(data: np.ndarray, edges: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Byte offsets at which the pieces of a UTF-8 buffer begin; no piece crosses one of ``edges``.

    A piece is a contraction after an apostrophe; or letters, digits or other signs with at
    most one space before them; or white space, which leaves its last character to what follows.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    at = np.flatnonzero(data & 0xC0 != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    ascii_kinds = vocabulary.kinds[np.searchsorted(vocabulary.runs, np.arange(0x80), "right") - 1]
    kind = ascii_kinds[np.minimum(points, 0x7F)]
    wide = np.flatnonzero(points > 0x7F)
    kind[wide] = vocabulary.kinds[np.searchsorted(vocabulary.runs, points[wide], "right") - 1]
    edge = np.zeros(len(at) + 1, bool)
    edge[np.searchsorted(at, edges)] = True
    edge[[0, -1]] = True
    start = edge[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before other characters: a space joins them, anything else stands alone.
    turn = np.flatnonzero(start[1:] & ~edge[1:-1] & (kind[:-1] == SPACE))
    start[turn] = True
    joined = turn[points[turn] == 0x20] + 1
    start[joined] = False
    # Contractions begin at an apostrophe that begins a piece.
    quote = np.flatnonzero(start[:-1] & (points[:-1] == 0x27) & (kind[1:] == LETTER) & ~edge[1:-1])
    ending = np.append(points, [0, 0])
    open_quotes = np.ones(len(quote), bool)
    for letters in CONTRACTIONS:
        fits = open_quotes & (ending[quote + 1] == ord(letters[0]))
        if len(letters) == 2:
            fits &= (ending[quote + 2] == ord(letters[1])) & ~edge[np.minimum(quote + 2, len(points))]
        open_quotes &= ~fits
        start[quote[fits] + 1] = False
        after = quote[fits] + 1 + len(letters)
        start[after[after < len(points)]] = True
    return at[start]


def merge_pairs(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each distinct piece, one after the other, and where each piece's tokens begin."""
    n, never = len(data), len(vocabulary.merged)
    symbol = np.append(vocabulary.bytes[data], np.int32(-1))  # what lies past the end merges with nothing
    following, previous = np.arange(1, n + 2), np.arange(-1, n)
    following[offsets[1:] - 1] = n
    previous[offsets[:-1]] = n
    positions = defaultdict(list)

    def enter(at: np.ndarray) -> None:
        rank = vocabulary.rank(symbol[at], symbol[following[at]])
        merges = np.flatnonzero(rank < never)
        rank = rank[merges]
        order = np.argsort(rank, kind="stable")
        at, rank = at[merges[order]], rank[order]
        cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(rank)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a < b:
                positions[int(rank[a])].append(at[a:b])

    enter(np.arange(n))
    for rank in range(never):
        if rank not in positions:
            continue
        lists = positions.pop(rank)
        at = lists[0] if len(lists) == 1 else np.concatenate(lists)
        left, right, new = vocabulary.left[rank], vocabulary.right[rank], vocabulary.merged[rank]
        at = at[(symbol[at] == left) & (symbol[following[at]] == right)]
        if left == right:  # in a run of equal symbols every other pair merges
            at = np.sort(at)
            free, taken = [], -1
            for i, j in zip(at.tolist(), following[at].tolist()):
                if i != taken:
                    free.append(i)
                    taken = j
            at = np.array(free, np.int64)
        gone = following[at]
        after = following[gone]
        symbol[at], symbol[gone] = new, -1
        following[at], previous[after] = after, at
        before = previous[at]
        # A neighbour that has just been merged too is entered once, as one of ``at``.
        enter(np.concatenate((before[(before < n) & (symbol[before] != new)], at)))
    left = symbol[:n] >= 0
    return symbol[:n][left], np.concatenate(([0], np.cumsum(left)))[offsets]


def gather(values: np.ndarray, first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``chosen`` of ``values`` (stretch i begins at ``first[i]``), and where each begins."""
    sizes = np.diff(first)[chosen]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[:-1][chosen] - ends + sizes, sizes)
    return values[at], np.append(0, ends)


def encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Token ids of each text; null has none."""
    data, offsets = text_buffers(texts)
    found = []
    if vocabulary.special:
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        for m in re.finditer(b"|".join(map(re.escape, longest_first)), data):
            # The match has to lie within one text.
            if offsets[np.searchsorted(offsets, m.start(), "right")] >= m.end():
                found.append((m.start(), m.end(), vocabulary.special[m[0]]))
    special = np.array(found, np.int64).reshape(-1, 3)
    edges = np.unique(np.concatenate((offsets, special[:, 0], special[:, 1])))
    # Whole stretches of about CHUNK_BYTES at a time keep the work arrays small.
    cuts = np.unique(np.append(edges[np.searchsorted(edges, np.arange(0, len(data), CHUNK_BYTES))], len(data)))
    starts = np.concatenate([np.zeros(0, np.int64), *(a + cut_pieces(data[a:b], edges[(a <= edges) & (edges <= b)] - a, vocabulary) for a, b in zip(cuts[:-1], cuts[1:]))])
    # Nothing begins within a special string.
    inside = np.searchsorted(special[:, 0], starts, "left") > np.searchsorted(special[:, 1], starts, "right")
    starts = starts[~inside]
    bounds = np.append(starts, len(data))
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
    distinct = pieces.dictionary_encode()
    bytes_of, first = text_buffers(distinct.dictionary)
    tokens, first = merge_pairs(bytes_of, first, vocabulary)
    ids, first = gather(tokens, first, distinct.indices.to_numpy())
    if len(special):
        at = np.searchsorted(starts, special[:, 0])
        keep = np.ones(len(ids), bool)
        sizes = np.diff(first)
        for i, token in zip(at, special[:, 2]):
            ids[first[i]] = token
            keep[first[i] + 1 : first[i + 1]] = False
            sizes[i] = 1
        ids, first = ids[keep], np.append(0, np.cumsum(sizes))
    return pa.ListArray.from_arrays(pa.array(first[np.searchsorted(starts, offsets)], pa.int32()), pa.array(ids, pa.int32()))


def decode(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Text of each list of token ids; bytes that are no UTF-8 become U+FFFD, null becomes empty."""
    lists = ids.fill_null([]) if ids.null_count else ids
    tokens, first = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
    texts, low = [], 0
    while low < len(lists):
        # Whole lists of about CHUNK_BYTES tokens at a time keep the work arrays small.
        high = max(low + 1, int(np.searchsorted(first, first[low] + CHUNK_BYTES, "right")) - 1)
        values, starts = gather(vocabulary.data, vocabulary.offsets, tokens[first[low] : first[high]])
        buffer, cuts = values.tobytes(), starts[first[low : high + 1] - first[low]].tolist()
        texts += [buffer[a:b].decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:])]
        low = high
    return pa.array(texts, pa.string())


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with the token ids of each text in column ``ids``, in place of the text.

    A null or empty text has no tokens.  Each row is encoded by itself, so repeated rows
    don't matter, and no row moves between tasks.  An earlier column ``ids`` is replaced.
    """
    others = docs.drop(text, ids)
    kept = others.columns

    def run(batches):
        for part in shards(batches, text, shard_bytes):
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], encode(part.column(text), vocabulary)], names=[*kept, ids])

    return docs.mapInArrow(run, others.withColumn(ids, F.lit(None).cast("array<int>")).schema)


def decode_ids(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with the text of its token ids in column ``text``; an earlier column of that name is replaced."""
    others = docs.drop(text)
    kept = others.columns

    def run(batches):
        for part in batches:
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], decode(part.column(ids), vocabulary)], names=[*kept, text])

    return docs.mapInArrow(run, others.withColumn(text, F.lit(None).cast("string")).schema)


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the text decoded from them.

    ``vocabulary`` is a ``tokenizer.json`` file; by default ``byte_bpe_50k.json`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    words = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    both = decode_ids(encode_texts(docs, words), words)
    return both.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
