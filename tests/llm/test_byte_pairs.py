"""Byte-pair encoding compared with the library that defines it, and decoded again."""
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import byte_pairs
from tests.llm import plain

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_vocabulary(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def same(texts, vocabulary, library):
    want = [x.ids for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = byte_pairs.encode(pa.array(texts, pa.string()), vocabulary)
    assert got.to_pylist() == want
    assert byte_pairs.decode(got, vocabulary).to_pylist() == [t or "" for t in texts]


def test_made_up_texts(vocabulary, library):
    pick = random.Random(3)
    parts = [*" \n\t'sdlmtrevaAZ01.,!<|>é 　中́ 😀", "<|endoftext|>", "'ll", "'re", "  ", " the", "aaaa"]
    same(["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(5000)], vocabulary, library)


def test_every_character(vocabulary, library):
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    random.Random(4).shuffle(points)
    same([" a".join(points[i : i + 97]) for i in range(0, len(points), 97)], vocabulary, library)


def test_odd_texts(vocabulary, library):
    same([None, "", " ", "'", "a" * 70000, "<|endoftext|>", "<|endof", "text|>", None, "x"], vocabulary, library)
    same([], vocabulary, library)


def test_ids_cut_within_a_character(vocabulary, library):
    ids = library.encode("😀", add_special_tokens=False).ids
    cut = [ids[:1], ids[1:], [], None]
    want = [library.decode(x or [], skip_special_tokens=False) for x in cut]
    assert byte_pairs.decode(pa.array(cut, pa.list_(pa.int32())), vocabulary).to_pylist() == want


@pytest.mark.parametrize("shard_bytes", [1, 1 << 20])
def test_documents(spark, vocabulary, library, shard_bytes):
    rows = plain.made_up_documents()
    # Extra columns whose names the operator uses itself; one row comes twice.
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id bigint, text string, lang string, source string").withColumn("ids", F.lit("x"))
    coded = byte_pairs.encode_texts(docs, vocabulary, shard_bytes=shard_bytes)
    assert coded.columns == ["doc_id", "lang", "source", "ids"]
    got = sorted((r.doc_id, r.ids, r.text) for r in byte_pairs.decode_ids(coded, vocabulary).collect())
    assert got == sorted((i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, *_ in [*rows, rows[0]])
    assert byte_pairs.encode_texts(docs.limit(0), vocabulary).count() == 0
