"""A quality classifier trained on two views of each document that teach each other.

One view sees the text: which words occur, and how repetitive, long and full of symbols it
is.  The other sees the metadata: source, language and length.  Both start from the same
labels.  In each round both views score every document without a label, and documents that
one view is sure of join the other view's training set.  At the end both views are calibrated together on labels that neither
was trained on, and the combination scores every document.

Models are fitted on at most :data:`SAMPLE` labelled documents and as many that the other
view is sure of, chosen by a hash, with hashed features of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tokens import NOT_ALPHANUMERIC, mix, shards, split_words, text_buffers
from eventlens.operators.ordered import materialize

SAMPLE = 20_000
ROUNDS = 3
#: A view teaches the other what it believes with at least this probability.
SURE = 0.98
BITS = 18
SYMBOLS = b"#*$%&|<>"

VIEWS = ("text", "meta")


def _pack(owner: np.ndarray, value: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each row, as a flat list and the end of each row."""
    both = np.unique((owner.astype(np.uint64) << np.uint64(BITS)) | (value >> np.uint64(64 - BITS)))
    ends = np.searchsorted(both >> np.uint64(BITS), np.arange(1, rows + 1, dtype=np.uint64))
    return (both & np.uint64((1 << BITS) - 1)).astype(np.int32), ends


def features(batch: pa.RecordBatch) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Hashed features of both views for a batch with ``text``, ``source`` and ``lang``."""
    rows = batch.num_rows
    words = split_words(batch.column("text"), NOT_ALPHANUMERIC, fold_case=True)
    owner = words.text
    n = np.diff(words.first)
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    marks = np.concatenate(([0], np.cumsum(is_symbol[words.data])))
    offsets = text_buffers(batch.column("text"))[1]
    lengths = np.diff(offsets)
    symbols = marks[offsets[1:]] - marks[offsets[:-1]]
    one = np.unique(words.hashes ^ mix(owner.astype(np.uint64)), return_index=True)[1]
    distinct = np.bincount(owner[one], minlength=rows)
    level = lambda x, steps: np.floor(np.nan_to_num(x) * steps).astype(np.uint64)
    size = np.log2(1 + n)
    shape = [
        # Long texts repeat more words, so the share of distinct words counts by length.
        (1 << 20) + (level(size, 1) << np.uint64(8)) + level(distinct / np.maximum(n, 1), 10),
        (2 << 20) + np.minimum(level(symbols / np.maximum(lengths, 1), 100), np.uint64(20)),
        (3 << 20) + level(size, 1),
    ]
    at = np.arange(rows)
    name = lambda column, kind: np.append(split_words(pc.binary_join_element_wise(kind, pc.fill_null(batch.column(column).cast(pa.string()), ""), "="), b"").hashes, np.uint64(0))[:rows]
    meta = [name("source", "source"), name("lang", "lang"), mix(np.uint64(4 << 20) + level(np.log2(1 + lengths), 1))]
    return {
        "text": _pack(np.concatenate([owner, *[at] * len(shape)]), np.concatenate([words.hashes, *[mix(np.asarray(s, np.uint64)) for s in shape]]), rows),
        "meta": _pack(np.concatenate([at] * len(meta)), np.concatenate(meta), rows),
    }


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[ends] - total[np.concatenate(([0], ends[:-1]))] if len(ends) else np.zeros(0)


def fit(flat: np.ndarray, ends: np.ndarray, good: np.ndarray, steps: int = 60, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression over features scaled by how unevenly the classes use them.

    The last weight is the constant.
    """
    width = 1 << BITS
    owner = np.repeat(np.arange(len(ends)), np.diff(np.concatenate(([0], ends))))
    count = lambda rows: (np.bincount(flat[rows[owner]], minlength=width) + 1) / (rows.sum() + 2)
    scale = np.log(count(good) / count(~good))
    x = scale[flat]
    weights, constant, first, second = np.full(width, 0.1), 0.0, np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(sums(x * weights[flat], ends) + constant, -30, 30)))
        error = (p - good) / len(good)
        slope = np.append(np.bincount(flat, x * error[owner], width) + penalty * weights, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, constant = weights - move[:-1], constant - move[-1]
    return np.append(scale * weights, constant)


def margin(weights: np.ndarray, flat: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return sums(weights[flat], ends) + weights[-1]


def calibrate(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights that turn margins (one column a view) and a constant into log odds, by Newton's method."""
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - good) + 0.01 * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), slope)
    return w


def _featured(docs: DataFrame) -> DataFrame:
    """``row`` (a number of its own), ``doc_id``, ``key`` (a hash to choose by) and the features of each document, written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches, "text"):
            packed = []
            for flat, ends in features(batch).values():
                offsets = np.concatenate(([0], ends * 4)).astype(np.int32)
                packed.append(pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(flat)]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *packed], names=["doc_id", *VIEWS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", "source", "lang").mapInArrow(run, f"doc_id {kind}, text binary, meta binary")
    return materialize(found.select(F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", *VIEWS).alias("key"), "doc_id", *VIEWS))


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffers(column)
    return np.frombuffer(data.tobytes(), np.int32), offsets[1:] // 4


def _believed(featured: DataFrame, weights: dict[str, np.ndarray], odds: dict[str, np.ndarray]) -> DataFrame:
    """``row``, ``key``, ``doc_id`` and, for each view, what the other view teaches it: good, not good, or null if unsure."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taught = []
            for view in VIEWS[::-1]:
                p = 1 / (1 + np.exp(-np.clip(margin(weights[view], *_unpacked(batch.column(view))) * odds[view][0] + odds[view][1], -30, 30)))
                taught.append(pa.array(p >= SURE, mask=(p < SURE) & (p > 1 - SURE)))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("row", "key", "doc_id")], *taught], names=["row", "key", "doc_id", *VIEWS])

    kind = featured.schema["doc_id"].dataType.simpleString()
    return featured.mapInArrow(run, f"row bigint, key bigint, doc_id {kind}, text boolean, meta boolean")


def _lessons(featured: DataFrame, believed: DataFrame, sample: int) -> dict[str, tuple[np.ndarray, list[np.ndarray]]]:
    """Labels and features that each view learns from the other: at most ``sample`` documents, chosen by ``key`` from all it is sure of."""
    sure = believed.agg(*[F.count(v).alias(v) for v in VIEWS]).first()
    chosen = []
    for view in VIEWS:
        rows = believed.where(F.col(view).isNotNull())
        if sure[view] > 2 * sample:
            # Somewhat more than the sample, so that only few rows have to be put in order.
            rows = rows.where(F.col("key") < int((1.2 * sample + 100) / sure[view] * 2**64) - 2**63)
        chosen.append(rows.orderBy("key", "row").limit(sample).select("row", F.lit(view).alias("view"), F.col(view).alias("good")))
    features_of = F.when(F.col("view") == VIEWS[0], F.col(VIEWS[0])).otherwise(F.col(VIEWS[1]))
    table = featured.join(F.broadcast(chosen[0].union(chosen[1])), "row").select("view", "good", features_of.alias("found")).toArrow()
    out = {}
    for view in VIEWS:
        own = table.filter(pc.equal(table["view"], view))
        out[view] = own["good"].to_numpy(), [np.frombuffer(x.as_buffer(), np.int32) for x in own["found"]]
    return out


def _rows(parts: list[np.ndarray], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own = [parts[i] for i in np.flatnonzero(chosen)]
    return np.concatenate([np.zeros(0, np.int32), *own]), np.cumsum([len(x) for x in own], dtype=np.int64)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, rounds: int = ROUNDS) -> tuple[dict[str, np.ndarray], np.ndarray] | None:
    """Weights of both views and of their combination; None if the labels show only one class.

    ``labels`` (doc_id, good) are split: three quarters train, one quarter calibrates.
    """
    labels = labels.where("doc_id is not null and good is not null").dropDuplicates(["doc_id"])
    featured = _featured(docs)
    few = labels.select("doc_id", "good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    table = featured.join(F.broadcast(few), "doc_id").select("good", *VIEWS).toArrow()
    good, known = table["good"].to_numpy(), {v: [np.frombuffer(x.as_buffer(), np.int32) for x in table[v]] for v in VIEWS}
    # The order in which rows arrive may differ between runs; their features decide the split.
    held = np.array([int(mix(np.array([len(x) + int(x.sum(dtype=np.int64))], np.uint64))[0] % np.uint64(4)) == 0 for x in known["text"]], bool)
    if any(len(np.unique(good[part])) < 2 for part in (held, ~held)):
        return None
    lessons = {v: (np.zeros(0, bool), []) for v in VIEWS}
    for turn in range(rounds + 1):
        weights = {}
        for view in VIEWS:
            taught, parts = lessons[view]
            chosen = np.concatenate([~held, np.ones(len(parts), bool)])
            weights[view] = fit(*_rows(known[view] + parts, chosen), np.concatenate([good, taught])[chosen])
        if turn == rounds:
            break
        odds = {v: calibrate(margin(weights[v], *_rows(known[v], held))[:, None], good[held]) for v in VIEWS}
        believed = materialize(_believed(featured, weights, odds).join(labels, "doc_id", "left_anti"))
        lessons = _lessons(featured, believed, sample)
    margins = np.column_stack([margin(weights[v], *_rows(known[v], held)) for v in VIEWS])
    return weights, calibrate(margins, good[held])


def classify(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc`` (a struct of all columns), ``score`` (probability of being good) and ``kept``.

    ``docs`` has doc_id, text, source and lang, any of them null; ``labels`` has doc_id,
    quality and toxic.  A good document has quality 1 and is not toxic.  Without labels of
    both classes every document scores 1 and is kept.
    """
    marked = labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    view = docs.select("doc_id", "text", "source", "lang")
    model = train(view, marked)
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), "text", "source", "lang")
    if model is None:
        return rows.select("doc", F.lit(1.0).alias("score"), F.lit(True).alias("kept"))
    weights, odds = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches, "text"):
            found = features(batch)
            margins = np.column_stack([margin(weights[v], *found[v]) for v in VIEWS])
            score = 1 / (1 + np.exp(-np.clip(margins @ odds[:-1] + odds[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(score)], names=["doc", "score"])

    scored = rows.mapInArrow(run, rows.select("doc", F.lit(0.0).alias("score")).schema)
    return scored.withColumn("kept", F.col("score") >= least)


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document and say whether it is good enough to train on."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return classify(read("documents").select("doc_id", "text", "source", "lang"), read("labels")).select("doc.doc_id", "score", "kept")
