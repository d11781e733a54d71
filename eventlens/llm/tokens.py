"""Vectorised word splitting and hashing for Arrow string columns.

A word is a maximal run of bytes outside a set of separator bytes.  All separators are
ASCII, so words of UTF-8 text never split a character.  Every word gets a 64-bit
polynomial hash, and :func:`window_hashes` rolls a second polynomial over the words, so
the hash of any run of words costs two subtractions whatever its length.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a digit nor a lower-case letter (text is folded first).
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A))

BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
CHUNK_BYTES = 1 << 20


class Words(NamedTuple):
    """The words of a column of texts; ``starts`` and ``ends`` are byte offsets into ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: Number of the first word of each text, and the number of words at the end.
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    return _powers(int(base), max(16, int(n).bit_length()))[:n]


def inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each span, the same wherever the span lies."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(inverse(base), len(values) + 1)[starts])


@lru_cache(maxsize=4)
def _tables(separators: bytes, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    code = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    if fold_case:
        code[0x41:0x5B] = code[0x61:0x7B]
    return is_word, code


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE, fold_case: bool = False) -> Words:
    """Split each text into words and hash them; ``fold_case`` hashes A-Z as a-z."""
    is_word, code = _tables(separators, fold_case)
    data, offsets = text_buffers(texts)
    starts, ends, hashes, low = [], [], [], 0
    while low < len(offsets) - 1:
        # Whole texts of about CHUNK_BYTES at a time keep the work arrays small.
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, "right")) - 1)
        base, part = offsets[low], data[offsets[low] : offsets[high]]
        inside = is_word[part]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = offsets[low : high + 1] - base
        if len(part):
            first, last = edges[edges < len(part)], edges[edges > 0] - 1
            begins[first], stops[last] = inside[first], inside[last]
        b, e = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        hashes.append(spans_hash(code[part], b, e, BYTE_BASE))
        starts.append(b + base)
        ends.append(e + base)
        low = high
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts = join(starts, np.int64)
    return Words(data, starts, join(ends, np.int64), join(hashes, np.uint64), np.searchsorted(starts, offsets))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies within one text."""
    n = len(words.hashes)
    last = np.repeat(words.first[1:], np.diff(words.first))
    at = np.flatnonzero(np.arange(n) + size <= last)
    return at, spans_hash(words.hashes, at, at + size, WORD_BASE)


def cover(starts: np.ndarray, size: int | np.ndarray, n: int) -> np.ndarray:
    """True for each of ``n`` words that lies in a run of ``size`` words from one of ``starts``."""
    edge = np.bincount(starts, minlength=n + 1) - np.bincount(starts + size, minlength=n + 1)
    return np.cumsum(edge[:n]) > 0


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    starts, ends = words.starts[keep], words.ends[keep]
    counts = np.add.reduceat(np.append(keep, False), words.first[:-1], dtype=np.int64) if len(words.first) > 1 else np.zeros(0, np.int64)
    counts[np.diff(words.first) == 0] = 0
    last = np.cumsum(counts)
    lengths = ends - starts + 1
    total = np.concatenate(([0], np.cumsum(lengths)))
    size = total[last] - total[last - counts] - (counts > 0)
    edge = np.zeros(len(words.data) + 2, np.int8)
    edge[starts] = 1
    edge[ends] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    data = np.append(words.data, np.uint8(0x20))
    gap = np.ones(len(ends), bool)
    gap[last[counts > 0] - 1] = False
    inside[ends[gap]] = True
    data[ends[gap]] = 0x20
    offsets = np.concatenate(([0], np.cumsum(size)))
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])).cast(pa.string())


def shards(batches, column: str, size: int = CHUNK_BYTES * 4):
    """Cut record batches into pieces of about ``size`` bytes of text, for a bounded working set."""
    for batch in batches:
        _, offsets = text_buffers(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high
