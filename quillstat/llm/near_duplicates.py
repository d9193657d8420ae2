"""Near-duplicate documents by b-bit MinHash signatures and exact confirmation.

1. Every document's set of distinct word shingles gives ``BANDS * ROWS``
   minima.  Bands of ``ROWS`` minima are hashed for candidate search; of each
   minimum only ``BITS`` low bits are kept, packed into 64-bit words.
2. Documents with equal sets form one class, and one member stands for it.
3. Representatives that share a band are candidates.  Chains of candidates
   form groups, and only the texts of grouped representatives are read again.
4. Inside a group, a document is compared with the ones not yet reached: the
   packed signatures give a similarity estimate by bit counts, corrected for
   chance collisions, and pairs near or above the threshold are confirmed on
   the full sets.  Groups above ``BLOCK_SHINGLES`` are cut into blocks, and
   every pair of blocks is one unit of work, so no task holds a whole group.
5. Confirmed links join into components.

Two documents at the threshold of 0.8 miss each other in all bands with a
probability of about 1e-7; pairs above it still less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.components import connected_components
from quillstat.llm.idfilter import likely_members
from quillstat.llm.textscan import (NON_SPACE, mix, text_slices, word_bounds, word_hashes,
                                    word_shingles)
from quillstat.session import materialize, ship_package
from quillstat.sources.tables import read_table

BANDS, ROWS, BITS = 40, 5, 2
PER_WORD = 64 // BITS
MIN_PERCENT = 80
#: Estimates this far below the threshold are five standard deviations away for 200 minima.
ESTIMATE_MARGIN = 0.18
BLOCK_SHINGLES = 2_000_000

_RANDOM = np.random.Generator(np.random.PCG64(7))
_SCALE = _RANDOM.integers(0, 1 << 32, size=(BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
_SHIFT = _RANDOM.integers(0, 1 << 32, size=(BANDS * ROWS, 1), dtype=np.uint32)
_BAND_FACTORS = _RANDOM.integers(1, 1 << 63, size=ROWS, dtype=np.uint64) | np.uint64(1)
_CHUNK = 4096


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over one shingle set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(short), _CHUNK):
        values = _SCALE * short[i:i + _CHUNK]
        values += _SHIFT
        np.minimum(best, values.min(axis=1), out=best)
    return best


def band_keys(best: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minima."""
    rows = best.reshape(BANDS, ROWS).astype(np.uint64)
    return mix((rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
               + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def packed_bits(best: np.ndarray) -> np.ndarray:
    """The low bits of the (mixed) minima, packed into 64-bit words."""
    low = mix(best.astype(np.uint64)) & np.uint64((1 << BITS) - 1)
    words = -(-len(low) // PER_WORD)
    padded = np.zeros(words * PER_WORD, dtype=np.uint64)
    padded[:len(low)] = low
    places = np.arange(PER_WORD, dtype=np.uint64) * np.uint64(BITS)
    return np.bitwise_or.reduce(padded.reshape(words, PER_WORD) << places, axis=1)


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to many, corrected for chance collisions of low bits."""
    differing = one ^ many
    ones = np.uint64(sum(1 << (BITS * i) for i in range(PER_WORD)))
    any_bit = differing & ones
    for bit in range(1, BITS):
        any_bit = any_bit | ((differing >> np.uint64(bit)) & ones)
    equal = 1 - np.bitwise_count(any_bit).sum(axis=1) / (BANDS * ROWS)
    chance = 0.5 ** BITS
    return (equal - chance) / (1 - chance)


def _sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, in row order."""
    for _, data, bounds in text_slices(column):
        starts, ends, cuts = word_bounds(data, bounds, NON_SPACE)
        words = word_hashes(data, starts, ends)
        for i in range(len(bounds) - 1):
            yield word_shingles(words[cuts[i]:cuts[i + 1]], length)


_SIGNATURE_TYPE = pa.schema([
    ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
    ("bands", pa.list_(pa.int64())), ("bits", pa.binary())])


def _sign(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, keys, bands, bits = [], [], [], []
        for shingles in _sets(batch.column("text"), length):
            counts.append(len(shingles))
            if len(shingles) == 0:
                keys.append(None), bands.append(None), bits.append(None)
                continue
            best = minima(shingles)
            keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            bands.append(band_keys(best))
            bits.append(packed_bits(best).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(v, type=f.type) for v, f in
                                       zip((counts, keys, bands, bits), list(_SIGNATURE_TYPE)[1:]))],
            schema=_SIGNATURE_TYPE)


def links_within(ids: np.ndarray, sets: list[np.ndarray], bits: np.ndarray,
                 min_percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links that connect exactly the documents connected by similar pairs.

    A reached document is compared only with those not reached yet, so a
    group of near copies costs far less than all of its pairs, and at most
    one link per document is returned.
    """
    vocabulary, places = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    here = np.zeros(len(vocabulary), dtype=bool)
    left = np.arange(len(sets))
    links = []
    least = min_percent / 100 - ESTIMATE_MARGIN
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        root = queue[0]
        while queue and len(left):
            i = queue.pop()
            near = (100 * np.minimum(sizes[left], sizes[i])
                    >= min_percent * np.maximum(sizes[left], sizes[i]))
            near &= estimated_similarity(bits[i], bits[left]) >= least
            near = np.flatnonzero(near)
            if not len(near):
                continue
            here[places[offsets[i]:offsets[i + 1]]] = True
            shared = np.array([np.count_nonzero(here[places[offsets[j]:offsets[j + 1]]])
                               for j in left[near]])
            here[places[offsets[i]:offsets[i + 1]]] = False
            linked = 100 * shared >= min_percent * (sizes[left[near]] + sizes[i] - shared)
            found = left[near[linked]]
            links += [(int(ids[root]), int(ids[j])) for j in found]
            queue += found.tolist()
            left = np.delete(left, near[linked])
    return links


_LINK_TYPE = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _confirm(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Links of each unit of work; a partition holds its units one after the other."""
    unit, ids, sets, bits = None, [], [], []

    def links() -> pa.RecordBatch:
        found = links_within(np.array(ids), sets, np.stack(bits)) if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in found], type=pa.int64()) for k in (0, 1)], schema=_LINK_TYPE)

    for batch in batches:
        rows = zip(batch.column("unit").to_pylist(), batch.column("doc_id").to_pylist(),
                   batch.column("bits").to_pylist(), _sets(batch.column("text"), length))
        for key, doc, packed, shingles in rows:
            if key != unit:
                yield links()
                unit, ids, sets, bits = key, [], [], []
            ids.append(doc)
            sets.append(shingles)
            bits.append(np.frombuffer(packed, dtype=np.uint64))
    yield links()


def near_duplicates(docs: DataFrame, length: int = 2) -> DataFrame:
    """Components of documents whose sets of ``length``-word shingles are at least 80 % alike.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` (size of the distinct
    set), ``component_id`` (smallest doc_id reachable over links) and ``kept``
    (true for that document).  Null, empty and blank texts have no shingles and
    stand alone; a text of fewer words has all of them as its only shingle.  Equal
    texts always share a component.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(texts.mapInArrow(
        lambda batches: _sign(batches, length), "doc_id long, n_shingles long, set_key binary, bands array<long>, bits binary"),
        "signatures")
    classes = materialize(
        signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")),
        "classes")
    members = signed.join(classes.select("set_key", "doc_id"), ["set_key", "doc_id"])
    buckets = materialize(
        members.select("doc_id", F.explode("bands").alias("band")), "buckets")
    centres = materialize(
        buckets.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
        .where("centre < last").drop("last"), "centres")
    candidates = connected_components(
        buckets.join(centres, "band")
        .select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = _confirmed_links(texts, members, materialize(candidates, "candidates"), length)
    roots = connected_components(links)
    labels = materialize(
        classes.join(roots, classes.doc_id == roots.node, "left")
        .select("set_key", F.coalesce("root", "doc_id").alias("component_id")), "labels")
    return (signed.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("doc_id") == F.col("component_id")).alias("kept")))


def _confirmed_links(texts: DataFrame, members: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    """Compare the full sets inside every candidate group, block pair by block pair."""
    grouped = materialize(
        members.join(candidates, members.doc_id == candidates.node)
        .select("doc_id", "n_shingles", "bits", "root"), "grouped")
    sizes = materialize(
        grouped.groupBy("root").agg(
            F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks")),
        "groups")
    placed = grouped.join(sizes, "root").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # A block meets itself inside each of its pairs; a group of one block is a single unit.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("block")))
    units = placed.withColumn("other", F.explode(others)).select(
        "doc_id", "bits",
        F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("unit"))
    # Most texts are in no group; they are left out before the join shuffles them.
    spread = units.join(likely_members(texts, grouped, "doc_id"), "doc_id").repartition("unit").sortWithinPartitions("unit")
    return materialize(
        spread.select("unit", "doc_id", "bits", "text").mapInArrow(
            lambda batches: _confirm(batches, length), "a long, b long"),
        "confirmed")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
