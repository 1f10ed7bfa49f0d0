"""Near duplicates by b-bit MinHash.

A document is the set of its distinct five-word shingles. Every set gets 256
minima. Groups of four of the first 128 form bands; documents that agree in a
band are candidates. Beyond that, only two bits of a hash of each minimum are
kept, so a signature takes 64 bytes, and the share of equal bit pairs, corrected
for chance agreement, estimates the similarity. Candidates that might reach the
threshold are confirmed on their full shingle sets.

Links at the threshold itself share a band with probability
1 - (1 - 0.75^4)^32 = 0.999995. The estimate drops a pair only when it lies
0.15 below the threshold, more than four and a half standard deviations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from .common import in_turns, stored, table, text_slices
from .components import components

SHINGLE_WORDS = 5
MINIMA = 256
BANDED = 128
BAND_ROWS = 4
BITS = 2
THRESHOLD_PERCENT = 75
ESTIMATE_SLACK = 0.15
#: Texts are joined in so many turns, as all at once would take more disk than the texts.
TURNS = 4
#: A band is compared in blocks of members that hold about so many 64-bit words.
BLOCK_WORDS = 1 << 21
#: Pairs of sets that are compared at once.
PAIRS_AT_ONCE = 1 << 16

_EVEN_BITS = 0x5555555555555555
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z is lower-cased; words are separated by ASCII white space. A text with
    fewer words is one shingle; a text without words or a null has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(hashes))
    if not size:
        return hashes
    last = len(hashes) - size + 1
    rolled = np.full(last, size, np.uint64)
    for i in range(size):
        rolled = rolled * _STEP + hashes[i:i + last]
    return np.unique(_mixed(rolled))


def _coefficients() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(75)
    return (rng.integers(0, 1 << 31, MINIMA, np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 1 << 32, MINIMA, np.uint32))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MINIMA minima for each non-empty set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), MINIMA), np.uint32)
    work = np.empty_like(values)
    for k, (factor, shift) in enumerate(zip(*_coefficients(), strict=True)):
        np.multiply(values, factor, out=work)
        np.add(work, shift, out=work)
        out[:, k] = np.minimum.reduceat(work, starts)
    return out


def band_keys(rows: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of four minima; keys of different bands differ."""
    bands = rows[:, :BANDED].reshape(len(rows), -1, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_ROWS):
        keys = _mixed(keys * _STEP + bands[:, :, i])
    return keys.view(np.int64)


def packed_bits(rows: np.ndarray) -> np.ndarray:
    """Two bits of a hash of every minimum, 32 pairs to a 64-bit word.

    The lowest bits of the minima themselves depend only on those of the
    shingles, so that all minima of two sets would agree by chance together.
    """
    low = (_mixed(rows.astype(np.uint64) * _STEP) & np.uint64(3)).reshape(len(rows), -1, 64 // BITS)
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(low << shifts, axis=2).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        full = [i for i, s in enumerate(sets) if len(s)]
        bands: list = [None] * len(sets)
        bits: list = [None] * len(sets)
        if full:
            rows = minima([sets[i] for i in full])
            for i, keys, words in zip(full, band_keys(rows), packed_bits(rows), strict=True):
                bands[i], bits[i] = keys, words
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.array(bits, pa.list_(pa.int64())),
            pa.array(bands, pa.list_(pa.int64())),
        ], names=["doc_id", "n_shingles", "set_id", "bits", "bands"])


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (digest of the set), bits and bands of every document."""
    return docs.select("doc_id", "text").mapInArrow(
        _sketches, "doc_id long, n_shingles long, set_id binary, bits array<long>, bands array<long>")


def estimate(a: Column, b: Column) -> Column:
    """Similarity from two packed signatures, corrected for chance agreement."""
    differing = F.lit(0)
    for i in range(MINIMA * BITS // 64):
        changed = a[i].bitwiseXOR(b[i])
        either = changed.bitwiseOR(F.shiftrightunsigned(changed, 1)).bitwiseAND(F.lit(_EVEN_BITS))
        differing = differing + F.bit_count(either)
    chance = 1 / 2 ** BITS
    return (1 - differing / MINIMA - chance) / (1 - chance)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets overlap enough. Texts recur among neighbouring rows."""
    known = lru_cache(maxsize=256)(shingles)
    for batch in text_slices(batches, "text_b"):
        keep = []
        for one, other in zip(batch.column("text_a").to_pylist(),
                              batch.column("text_b").to_pylist(), strict=True):
            left, right = known(one), known(other)
            both = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * both >= THRESHOLD_PERCENT * (len(left) + len(right) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _turn(column: str, turn: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(TURNS)) == turn


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents whose ids are given."""
    def part(turn: int) -> DataFrame:
        chosen = _turn("doc_id", turn)
        return docs.select("doc_id", "text").where(chosen).join(ids.where(chosen), "doc_id", "left_semi")

    return in_turns(part, TURNS, "near-texts")


def _links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of doc_ids whose full shingle sets reach the threshold."""
    texts = docs.select("doc_id", "text")
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(_confirmed, "a long, b long"))


def _promising(size_a: str, size_b: str, bits_a: str, bits_b: str) -> Column:
    """Whether two sets can reach the threshold by their sizes and signatures."""
    share = THRESHOLD_PERCENT / 100
    return ((F.least(size_a, size_b) >= share * F.greatest(size_a, size_b))
            & (estimate(F.col(bits_a), F.col(bits_b)) >= share - ESTIMATE_SLACK))


def _probes(members: DataFrame) -> DataFrame:
    """Each member of a band with two members of its own: the smallest id and a random one.

    This takes two rows per member, however large the band.
    """
    return (members.select("doc_id", F.explode(F.array("low", "any")).alias("other")).where("doc_id != other")
            .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
            .distinct())


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        sets = [shingles(t) for t in batch.column("text").to_pylist()]
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owners)), pa.array(np.concatenate(sets).view(np.int64))],
            names=["doc_id", "shingle"])


def _shared_shingles(docs: DataFrame) -> DataFrame:
    """doc_id and ``shared``: its shingles that another of these documents has too.

    All that two documents have in common is among them. A document with too few
    can't reach the threshold with any other, whichever that may be.
    """
    rows = stored(docs.select("doc_id", "text").mapInArrow(_shingle_rows, "doc_id long, shingle long"), "near-shingles")
    repeated = rows.groupBy("shingle").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
    return (rows.join(repeated.where("lo < hi").select("shingle"), "shingle")
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("shingle")).alias("shared")))


def _mixed_bands(members: DataFrame) -> DataFrame:
    """The members of bands that do not lie within one component."""
    mixed = (members.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo < hi").select("key"))
    return members.join(mixed, "key")


def _blocks(members: DataFrame) -> DataFrame:
    """Adds ``one``, ``other`` and ``part``: any two members of a band meet in a block (key, one, other).

    Bands are dealt into parts of bounded size, and each block holds one or two of
    them. So a band of any size spreads over many tasks. Bands within one
    component are left out.
    """
    words = F.col("n_shared") + (MINIMA * BITS // 64 + BANDED // BAND_ROWS + 8)
    parts = (members.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                        F.ceil(F.sum(words) / BLOCK_WORDS).alias("parts"))
             .where("lo < hi").select("key", "parts"))
    return (members.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
            .withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumn("one", F.least("part", "_with")).withColumn("other", F.greatest("part", "_with"))
            .drop("parts", "_with", "n_shared"))


def _alike(block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of a block that sizes and signatures allow to reach the threshold.

    A pair comes from the first band that it shares, and only if its components differ.
    """
    def matrix(name: str) -> np.ndarray:
        return block.column(name).combine_chunks().flatten().to_numpy().reshape(block.num_rows, -1)

    key, one, other = (block.column(c)[0].as_py() for c in ("key", "one", "other"))
    part, component, size = (block.column(c).to_numpy() for c in ("part", "component", "n_shingles"))
    shared = pc.list_value_length(block.column("shared")).to_numpy()
    bits, bands = matrix("bits").view(np.uint64), matrix("bands")
    share, chance = THRESHOLD_PERCENT / 100, 1 / 2 ** BITS
    most = MINIMA * (1 - chance) * (1 - share + ESTIMATE_SLACK)
    left, right = np.flatnonzero(part == one), np.flatnonzero(part == other)
    step = max(1, PAIRS_AT_ONCE // max(1, len(right)))
    for start in range(0, len(left), step):
        rows = left[start:start + step, None]
        sizes = size[rows] + size[right]
        fit = (component[rows] != component[right]) & (
            100 * np.minimum(shared[rows], shared[right]) >= THRESHOLD_PERCENT * (
                sizes - np.minimum(shared[rows], shared[right])))
        if one == other:
            fit &= rows < right
        i, j = np.nonzero(fit)
        i, j = rows[i, 0], right[j]
        changed = bits[i] ^ bits[j]
        differing = np.bitwise_count((changed | changed >> np.uint64(1)) & np.uint64(_EVEN_BITS)).sum(axis=1)
        i, j = i[differing <= most], j[differing <= most]
        same = bands[i] == bands[j]
        first = bands[i, same.argmax(axis=1)] == key
        yield i[first], j[first]


def _block_links(block: pa.Table) -> pa.Table:
    """The pairs of components that a link within the block joins."""
    component, size = (block.column(c).to_numpy() for c in ("component", "n_shingles"))
    shared = block.column("shared").combine_chunks()
    known = lru_cache(maxsize=4096)(lambda row: shared[row].values.to_numpy())
    found = set()
    for left, right in _alike(block):
        for i, j in zip(left.tolist(), right.tolist(), strict=True):
            pair = component[i], component[j]
            if pair not in found:
                both = len(np.intersect1d(known(i), known(j), assume_unique=True))
                if 100 * both >= THRESHOLD_PERCENT * (size[i] + size[j] - both):
                    found.add(pair)
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _remaining(members: DataFrame, found: DataFrame, signatures: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs of components that links between members of a band join.

    Bands that lie within one component need no further look, nor do documents
    that share too few shingles with all others. Members of one component that
    share the same shingles are alike to everyone else, so one of them stands
    for all, as when thousands of copies each have a word of their own. What is
    left is compared in blocks, which only return links.
    """
    placed = (members.select("key", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    rows = stored(_mixed_bands(placed), "near-open-bands")
    shared = _shared_shingles(docs.join(rows.select("doc_id").distinct(), "doc_id", "left_semi"))
    able = stored(shared.join(signatures, "doc_id")
                  .where(100 * F.size("shared") >= THRESHOLD_PERCENT * F.col("n_shingles"))
                  .withColumn("n_shared", F.size("shared")).withColumn("shared_id", F.xxhash64("shared")),
                  "near-open-sets")
    alike = ["key", "component", "n_shingles", "n_shared", "shared_id"]
    chosen = (rows.join(able.select("doc_id", *alike[2:]), "doc_id")
              .groupBy(*alike).agg(F.min("doc_id").alias("doc_id")).select("key", "component", "doc_id", "n_shared"))
    blocks = _blocks(stored(chosen, "near-open-bands"))
    return (blocks.join(able.select("doc_id", "n_shingles", "bits", "bands", "shared"), "doc_id")
            .groupBy("key", "one", "other").applyInArrow(_block_links, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    ``component_id`` is the smallest doc_id that links reach, the document's own
    included; the document that bears it is kept. Texts without words are
    linked with nothing. Rows that share a doc_id count as one document; a row
    without doc_id is linked with nothing and kept.
    """
    every = stored(sketches(docs), "near-sketches")
    named = every.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct = named.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), *[F.any_value(c).alias(c) for c in ("n_shingles", "bits", "bands")])
    bands = distinct.select("doc_id", F.explode("bands").alias("key"))
    # The random member is the smallest id after flipping the bits that the band's key names.
    shared = bands.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"),
        F.min(F.col("doc_id").bitwiseXOR(F.col("key"))).bitwiseXOR(F.col("key")).alias("any"))
    members = stored(bands.join(shared.where("n > 1").drop("n"), "key"), "near-bands")
    ids = stored(members.select("doc_id").distinct(), "near-ids")
    signatures = stored(distinct.select("doc_id", "n_shingles", "bits", "bands")
                        .join(ids, "doc_id", "left_semi"), "near-signatures")

    probes = _probes(members)
    for side in ("a", "b"):
        probes = probes.join(signatures.drop("bands").toDF(side, f"size_{side}", f"bits_{side}"), side)
    pairs = stored(probes.where(_promising("size_a", "size_b", "bits_a", "bits_b")).select("a", "b"), "near-pairs")
    texts = _texts(docs, ids)
    found = components(_links(pairs, texts))
    joined = components(_remaining(members, found, signatures, texts)).toDF("_component", "_joined")

    first = (named.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
             .join(found, F.col("first_id") == F.col("node"), "left")
             .select("set_id", F.coalesce("component", "first_id").alias("_component"))
             .join(joined, "_component", "left")
             .select("set_id", F.coalesce("_joined", "_component").alias("_component")))
    component = F.when(F.col("n_shingles") > 0, F.col("_component"))
    return (every.select("doc_id", "n_shingles", "set_id").join(first, "set_id", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce(component, "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that a smaller doc_id of their component stands for."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components among all documents."""
    return near_duplicates(table(spark, folder, "documents"))
