"""Removal of benchmark passages from training text, with suffix arrays.

Documents are read in shards, and each shard sorts all suffixes of its texts by their
first words.  Every suffix of a benchmark item is then found in the shard by binary
search, which gives all places where its next ``window`` words occur verbatim.  Places
that continue each other join into the longest matches.

Benchmark items travel to the documents in blocks of bounded size, one pass each, so the
documents never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tokens import NOT_ALPHANUMERIC, WORD_BASE, Words, shards, spans_hash, split_words

WINDOW = 13
#: Benchmark text in one block.
ITEM_BYTES = 4 << 20

MATCH = "array<struct<item_id: string, item_start: bigint, start: bigint, length: bigint>>"


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` in the order of the (at least) ``depth`` codes that follow them.

    Each round sorts by twice as many codes as the one before, and only positions that
    are still tied take part.
    """
    n = len(codes)
    bits = np.uint64(max(1, n.bit_length()))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    at = np.arange(n, dtype=np.uint64)
    # Two codes and the position fit one integer (see code_bits), so sorting needs no indirection.
    width = np.uint64(code_bits(n))
    order = np.sort((codes << (width + bits)) | (np.append(codes[1:], np.uint64(0))[:n] << bits) | at)
    rank = np.zeros(2 * n + 2 * depth, np.uint64)
    new = np.append(True, (order[1:] >> bits) != (order[:-1] >> bits))[:n]
    order = order & mask
    step = 2
    while True:
        start = np.flatnonzero(new)
        group = start[np.cumsum(new) - 1] if n else start
        rank[order] = group
        tied = np.flatnonzero(~(new & np.append(new[1:], True)[:n]))
        if step >= depth or not len(tied):
            return order.astype(np.int64)
        own, following = group[tied].astype(np.uint64), rank[order[tied] + np.uint64(step)]
        if 3 * int(bits) <= 64:
            ordered = np.sort((own << (bits + bits)) | (following << bits) | order[tied])
            key, order[tied] = ordered >> bits, ordered & mask
            changed = np.append(True, key[1:] != key[:-1])
        else:
            by = np.lexsort((following, own))
            order[tied] = order[tied][by]
            own, following = own[by], following[by]
            changed = np.append(True, (own[1:] != own[:-1]) | (following[1:] != following[:-1]))
        new[tied] |= changed
        step *= 2


def code_bits(n: int) -> int:
    return (64 - max(1, n.bit_length())) // 2


def find(codes: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``wanted``, the range of ``order`` whose suffixes begin with that row."""
    reach = np.arange(wanted.shape[1])
    ends = []
    for after in (False, True):
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order), np.int64)
        while (open_ := np.flatnonzero(low < high)).size:
            mid = (low[open_] + high[open_]) // 2
            here, there = codes[order[mid][:, None] + reach], wanted[open_]
            first = (here != there).argmax(axis=1)
            a, b = here[np.arange(len(mid)), first], there[np.arange(len(mid)), first]
            right = (a < b) | ((a == b) & after)
            low[open_[right]] = mid[right] + 1
            high[open_[~right]] = mid[~right]
        ends.append(low)
    return ends[0], ends[1]


def match_shard(texts: Words, items: Words, window: int) -> tuple[np.ndarray, ...]:
    """All longest matches: text, first word in it, item, first word in it, and length, as arrays.

    Words are numbered within their text or item.  An item of fewer than ``window`` words
    matches as a whole.
    """
    count = len(texts.first) - 1
    n = len(texts.hashes) + count
    shift = np.uint64(64 - code_bits(n))
    code = lambda hashes: np.maximum(hashes >> shift, np.uint64(1))
    # A zero ends each text, so no match runs over it.
    codes = np.insert(code(texts.hashes), texts.first[1:], np.uint64(0))
    order = suffix_array(codes, window)
    codes = np.append(codes, np.zeros(window, np.uint64))
    item_codes = code(items.hashes)
    sizes = np.diff(items.first)
    found = []
    for size in np.unique(np.minimum(sizes[sizes > 0], window)):
        whole = np.flatnonzero(sizes >= window if size == window else sizes == size)
        at = np.concatenate([np.arange(items.first[i], items.first[i + 1] - size + 1) for i in whole])
        low, high = find(codes, order, item_codes[at[:, None] + np.arange(size)])
        hits = high - low
        item_at = np.repeat(at, hits)
        place = order[np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())]
        text = np.searchsorted(texts.first[1:] + np.arange(1, count + 1), place, "right")
        place = place - text
        # Codes are short; whole hashes decide.
        same = spans_hash(texts.hashes, place, place + size, WORD_BASE) == spans_hash(items.hashes, item_at, item_at + size, WORD_BASE)
        found.append(np.stack([text[same], place[same], item_at[same], np.full(same.sum(), size)]))
    text, place, item_at, size = np.concatenate([np.zeros((4, 0), np.int64), *found], axis=1).astype(np.int64)
    item = np.searchsorted(items.first, item_at, "right") - 1
    # Matches one word apart in both continue each other.
    by = np.lexsort((place, place - item_at, item, text))
    text, place, item_at, size, item = text[by], place[by], item_at[by], size[by], item[by]
    goes_on = (text[1:] == text[:-1]) & (item[1:] == item[:-1]) & (place[1:] == place[:-1] + 1) & (item_at[1:] == item_at[:-1] + 1)
    start = np.flatnonzero(np.append(True, ~goes_on)[: len(text)])
    stop = np.append(start[1:], len(text)) - 1 if len(text) else start
    length = place[stop] + size[stop] - place[start]
    return text[start], place[start] - texts.first[text[start]], item[start], item_at[start] - items.first[item[start]], length


def item_blocks(items: DataFrame, text: str, item_id: str, size: int) -> Iterator[tuple[list[str], list[str]]]:
    """Ids and texts of the items, in blocks of about ``size`` bytes of text."""
    ids, texts, held = [], [], 0
    for row in items.select(F.col(item_id).cast("string"), F.coalesce(F.col(text), F.lit(""))).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1].encode())
        if held >= size:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def match_items(docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id", window: int = WINDOW, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``doc`` (a struct of the columns ``keep``), ``n_words`` and ``matches`` for each document.

    ``matches`` holds every longest run of at least ``window`` words (or a whole shorter
    item) that the document shares with an item, A-Z folded.  A null text has no words.
    """
    rows = docs.select(F.struct(*[F.col(c) for c in keep]).alias("doc"), F.col(text).alias("text"), F.lit(0).cast("bigint").alias("n_words"), F.array().cast(MATCH).alias("matches"))
    found = []
    for ids, texts in item_blocks(items, text, item_id, item_bytes):
        found.append(name := f"matches_{len(found)}")
        rows = rows.withColumn(name, F.col("matches"))
        rows = rows.mapInArrow(_match(ids, texts, name, window), rows.schema)
    if not found:
        rows = rows.mapInArrow(_match([], [], "matches", window), rows.schema)
    return rows.select("doc", "n_words", (F.concat(*found) if found else F.col("matches")).alias("matches"))


def _match(ids: list[str], texts: list[str], column: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, fold_case=True)
        names = pa.array(ids, pa.string())
        for batch in shards(batches, "text"):
            words = split_words(batch.column("text"), NOT_ALPHANUMERIC, fold_case=True)
            text, start, item, item_start, length = match_shard(words, items, window)
            values = pa.StructArray.from_arrays(
                [names.take(pa.array(item)), pa.array(item_start), pa.array(start), pa.array(length)], ["item_id", "item_start", "start", "length"]
            )
            offsets = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            new = {"n_words": pa.array(np.diff(words.first), pa.int64()), column: pa.ListArray.from_arrays(offsets, values)}
            yield pa.RecordBatch.from_arrays([new.get(f.name, c) for f, c in zip(batch.schema, batch.columns)], names=batch.schema.names)

    return run


def hit_words(matches: Column) -> Column:
    """Number of words that lie in any match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("low"), (m["start"] + m["length"]).alias("high"))))
    none = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
    add = lambda a, s: F.struct(F.greatest(a["end"], s["high"]).alias("end"), (a["n"] + F.greatest(F.lit(0).cast("bigint"), s["high"] - F.greatest(a["end"], s["low"]))).alias("n"))
    return F.aggregate(spans, none, add, lambda a: a["n"])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words lie in benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that benchmark passages do not contaminate, with all their columns."""
    found = match_items(docs, items, docs.columns)
    return found.where(~is_contaminated(hit_words(F.col("matches")), F.col("n_words"))).select("doc.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items that each document shares with the benchmark, and whether it is contaminated."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = match_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), ["doc_id"])
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc.doc_id",
        "n_words",
        hit_words(F.col("matches")).alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        "matches",
    ).withColumn("contaminated", is_contaminated(F.col("n_hit"), F.col("n_words")))
