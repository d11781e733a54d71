"""Near-duplicate documents by b-bit MinHash.

Each document is the set of its word shingles.  Of the minima of many hashes over this set,
runs of ``ROWS`` make a band, and documents that agree in a band are candidates.  Only
the low two bits of each minimum are kept for comparing them: packed as bit planes, two
signatures compare by XOR and a bit count, corrected for bits that agree by chance.
Candidates that pass are confirmed on their full shingle sets.

Two documents as similar as the threshold of 0.8 share no band with a probability of
5e-8, and fail the bit count with one of about 1e-9.

Documents with equal sets are one class and enter once.  Within a band each class first
meets one central member.  Which one that is depends on the band, so a class of a large
group meets several and joins the group if it belongs there.  Only classes that stay in
another component than most of their band are then compared with all its members.  A
parity sketch of the full sets, whose differing bits never outnumber the shingles that
two sets don't share, keeps pairs just below the threshold from leaving that comparison.
Large bands are cut into tiles, so that many tasks share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.tokens import WORD_BASE, mix, shards, spans_hash, split_words
from eventlens.operators.ordered import materialize

#: Minima in all, those of them that form bands, minima in a band, and bits kept of each.
HASHES, BANDED, ROWS, LOW_BITS = 256, 128, 4, 2
#: Estimated similarity below which a candidate is dropped without a look at its text.
LEAST_ESTIMATE = 0.62
#: Bits of the parity sketch: each shingle flips one.
PARITY_BITS = 1024
#: Ways to choose the central member of a band, as a mask over the band's value.
CHOICES = 3
#: Members of a band that one task compares with others; larger bands are cut into tiles.
TILE = 1000

SIGNATURE = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, planes array<bigint>, parity array<bigint>"

#: Odd multipliers and offsets of the permutations of 32-bit values.
_FACTOR = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSET = (mix(np.arange(1001, HASHES + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = split_words(texts, fold_case=True)
    for low, high in zip(words.first[:-1], words.first[1:]):
        span = min(size, int(high - low))
        start = np.arange(low, high - span + 1) if span else np.zeros(0, np.int64)
        own = words.hashes[low:high]
        yield np.unique(spans_hash(own, start - low, start - low + span, WORD_BASE) + np.uint64(span))


def minima(shingles: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(values), 1024):
        # An odd factor and an offset permute the 32-bit values.
        x = values[i : i + 1024] * _FACTOR[:, None] + _OFFSET[:, None]
        np.minimum(low, x.min(axis=1), out=low)
    return low


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(BANDED // ROWS, dtype=np.uint64)
        for batch in shards(batches, "text"):
            n, sums, low = [], [], np.zeros((batch.num_rows, HASHES), np.uint32)
            odd = np.zeros((batch.num_rows, PARITY_BITS), np.uint8)
            for i, shingles in enumerate(shingle_sets(batch.column("text"), size)):
                n.append(len(shingles))
                sums.append((shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)))
                low[i] = minima(shingles)
                odd[i] = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
            wide = mix(low[:, :BANDED].astype(np.uint64)).reshape(batch.num_rows, -1, ROWS)
            band = np.tile(places, (batch.num_rows, 1))
            for row in range(ROWS):
                band = mix((band + wide[:, :, row]) * WORD_BASE)
            bits = [np.packbits((mix(low.astype(np.uint64)) >> np.uint64(b)).astype(np.uint8) & 1, axis=1) for b in range(LOW_BITS)]
            planes = np.concatenate(bits, axis=1).view(np.int64)
            rows = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.view(np.int64).ravel()))
            sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), rows(band), rows(planes), rows(np.packbits(odd, axis=1).view(np.int64))],
                names=["id", "n_shingles", "set_a", "set_b", "bands", "planes", "parity"],
            )

    return run


def estimate(a: Column, b: Column) -> Column:
    """Similarity from two packed signatures: the share of equal low bits, less chance agreement."""
    words = HASHES // 64
    differ = lambda i: a[i].bitwiseXOR(b[i])
    count = sum((F.bit_count(differ(w).bitwiseOR(differ(w + words))) for w in range(words)), F.lit(0))
    chance = 2.0**-LOW_BITS
    return ((1 - count / HASHES) - chance) / (1 - chance)


def unshared(a: Column, b: Column) -> Column:
    """At least so many shingles are in one of two sets only, by their parity sketches."""
    return sum((F.bit_count(a[w].bitwiseXOR(b[w])) for w in range(PARITY_BITS // 64)), F.lit(0))


def _confirm(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(shingle_sets(batch.column("text_a"), size), shingle_sets(batch.column("text_b"), size)):
                both = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["part_a", "part_b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets of ``shingle`` words share ``percent`` of a hundred
    of their union; ``component_id`` is the smallest id reachable by links.  A text with
    fewer words is one shingle, and one without words (or null) is linked with nothing.
    Documents without an id get no component.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    signed = materialize(texts.mapInArrow(_sign(shingle), SIGNATURE))
    of_set, signature = ["n_shingles", "set_a", "set_b"], ["bands", "planes", "parity"]
    # Equal sets have equal signatures, so any one of them stands for the class.
    classes = materialize(
        signed.where("n_shingles > 0 and id is not null").groupBy(*of_set).agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in signature])
    )
    members = classes.select("id", F.explode("bands").alias("band"))
    # The member whose id comes first once a mask, which the band chooses, has flipped some of its bits.
    mask = F.xxhash64(F.col("band").bitwiseAND(CHOICES))
    centres = members.groupBy("band").agg(F.min(F.col("id").bitwiseXOR(mask)).alias("first"), F.count("*").alias("n")).where("n > 1")
    grouped = materialize(members.join(centres.select("band", "n", F.col("first").bitwiseXOR(mask).alias("centre")), "band"))

    def signatures(name: str) -> DataFrame:
        return classes.select(F.col("id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("n_shingles", *signature)])

    # Of sets with d unshared shingles, (n_a + n_b - d) / 2 are in both and (n_a + n_b + d) / 2 in either.
    room = (F.col("n_shingles_a") + F.col("n_shingles_b")) * (100 - percent)
    is_close = (unshared(F.col("parity_a"), F.col("parity_b")) * (100 + percent) <= room) & (
        estimate(F.col("planes_a"), F.col("planes_b")) >= LEAST_ESTIMATE
    )

    def confirmed(close: DataFrame) -> DataFrame:
        """Components ``a`` and ``b`` of the pairs that are similar."""
        with_text = close.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(
            texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"
        )
        return with_text.mapInArrow(_confirm(shingle, percent), "part_a bigint, part_b bigint").toDF("a", "b")

    stars = grouped.where("id != centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    close = stars.join(signatures("a"), "a").join(signatures("b"), "b").where(is_close)
    found = connected_components(confirmed(close.select("a", "b", F.col("a").alias("part_a"), F.col("b").alias("part_b"))))

    # Bands whose members are in several components; most of a large band are in its largest one.
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    parts = found.join(sizes, "component").select("id", "component", "size")
    placed = materialize(
        grouped.where("n > 2")
        .join(parts, "id", "left")
        .select("band", "id", "centre", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"), F.coalesce("component", "id").alias("part"), F.coalesce("size", F.lit(1)).alias("size"))
    )
    largest = placed.groupBy("band").agg(F.max(F.struct("size", "part")).alias("top"), F.min("part").alias("low"), F.max("part").alias("high"))
    mixed = placed.join(largest.where("low != high").select("band", F.col("top.part").alias("main")), "band")
    # Each member apart goes to one tile of its band, and meets there all members of the band.
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    apart = mixed.where("part != main").select("band", tile.alias("tile"), F.col("id").alias("a"), F.col("part").alias("part_a"), "centre")
    every_tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other_tile")
    others = mixed.select(F.col("band").alias("other_band"), F.col("id").alias("b"), F.col("part").alias("part_b"), "main", "tiles")
    others = others.join(signatures("b"), "b").select("*", every_tile)
    # Signatures are compared within the join, so only pairs that may be similar leave it, and
    # only from the first band that they share.  Pairs with the central member have met above.
    meet = F.expr("band = other_band and tile = other_tile and part_a != part_b and (part_b = main or a < b) and a != centre and b != centre") & is_close
    meet &= F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("band")
    pairs = apart.join(signatures("a"), "a").join(others, meet)
    merged = connected_components(confirmed(pairs.select("a", "b", "part_a", "part_b")))

    class_of = signed.select("id", *of_set).join(classes.select(*of_set, F.col("id").alias("class")), of_set, "left")
    return (
        class_of.join(found.select(F.col("id").alias("class"), F.col("component").alias("part")), "class", "left")
        .withColumn("part", F.coalesce("part", "class", "id"))
        .join(merged.select(F.col("id").alias("part"), "component"), "part", "left")
        .select("id", "n_shingles", F.coalesce("component", "part").alias("component_id"))
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates of a smaller id, with all their columns.

    Of documents that share an id, all stay; so do those without an id.
    """
    found = near_duplicates(docs).groupBy(F.col("id").alias("doc_id"))
    gone = found.agg(F.count("*").alias("n"), F.min("component_id").alias("first")).where("n = 1 and doc_id != first").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word pairs agree by four fifths."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = near_duplicates(docs, shingle=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
