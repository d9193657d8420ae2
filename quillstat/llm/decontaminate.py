"""Find benchmark passages in documents with one multi-pattern automaton.

Questions and answers are normalised to lower-case words joined by single
blanks and cut into windows of ``WINDOW`` consecutive words; an item with
fewer words is one window.  Each text is normalised the same way and scanned
once by an Aho-Corasick automaton over all windows.  Word positions lead back
to byte and character positions of the original text.

The automaton grows with the benchmark, not with the documents.  Windows are
loaded in blocks of at most ``MAX_PATTERN_BYTES``; a benchmark above that
bound is matched block by block and the hits are combined per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.textscan import LOWER, text_slices, word_bounds
from quillstat.session import materialize, ship_package
from quillstat.sources.tables import read_table

WINDOW = 10
MAX_PATTERN_BYTES = 32 << 20

#: Digits, letters and every byte of a non-ASCII character make up words.
WORD = np.zeros(256, dtype=bool)
WORD[0x30:0x3A] = WORD[0x41:0x5B] = WORD[0x61:0x7B] = WORD[0x80:] = True


def normalise(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[str, np.ndarray]:
    """Lower-case words with one blank before, between and after them.

    The result has one character per UTF-8 byte; the second value is the
    place of each word in it.
    """
    if not len(starts):
        return " ", np.zeros(0, dtype=np.int64)
    sizes = ends - starts + 1
    places = np.cumsum(sizes) - sizes + 1
    out = np.full(int(sizes.sum()) + 1, 0x20, dtype=np.uint8)
    inside = WORD[data]
    out[np.flatnonzero(_word_places(places, sizes, len(out)))] = LOWER[data[inside]]
    return out.tobytes().decode("latin-1"), places


def _word_places(places: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """True for every place that holds a word's byte, false for blanks."""
    mask = np.ones(length, dtype=bool)
    mask[0] = False
    mask[places + sizes - 1] = False
    return mask


def benchmark_windows(texts: list[str | None]) -> list[list[str]]:
    """The distinct windows of each item, padded with a blank on both sides."""
    result = []
    for text in texts:
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        starts, ends, _ = word_bounds(data, np.array([0, len(data)]), WORD)
        words = normalise(data, starts, ends)[0].split()
        last = max(len(words) - WINDOW, 0)
        windows = {f" {' '.join(words[i:i + WINDOW])} " for i in range(last + 1)} if words else set()
        result.append(sorted(windows))
    return result


@lru_cache(maxsize=2)
def _automaton(patterns: tuple[tuple[str, tuple[int, ...]], ...]) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for pattern, items in patterns:
        machine.add_word(pattern, (len(pattern), items))
    machine.make_automaton()
    return machine


def _scanner(patterns):
    """A function that scans batches of texts with the windows of a broadcast block."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _automaton(patterns.value)
        for batch in batches:
            columns, digests = [[], [], [], []], []
            for _, data, bounds in text_slices(batch.column("text")):
                starts, ends, cuts = word_bounds(data, bounds, WORD)
                for i in range(len(bounds) - 1):
                    digests.append(hashlib.blake2b(data[bounds[i]:bounds[i + 1]].tobytes(), digest_size=16).digest())
                    s, e = starts[cuts[i]:cuts[i + 1]], ends[cuts[i]:cuts[i + 1]]
                    for column, value in zip(columns, _hits(
                            machine, data[bounds[i]:bounds[i + 1]], s - bounds[i], e - bounds[i])):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()),
                 pa.array(columns[1], pa.list_(pa.int32())), pa.array(columns[2], pa.list_(pa.int32())),
                 pa.array(columns[3], pa.list_(pa.int64())), pa.array(digests, pa.binary())],
                names=["doc_id", "n_words", "starts", "ends", "items", "digest"])

    return scan


def _hits(machine, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Word count, hit character ranges and matching items of one text."""
    text, places = normalise(data, starts, ends)
    found = list(machine.iter(text)) if machine else []
    if not found:
        return len(starts), [], [], []
    last = np.array([end for end, _ in found])
    size = np.array([pattern[0] for _, pattern in found])
    # A window starts with a blank, so its first word stands one place later.
    first_word = np.searchsorted(places, last - size + 2)
    after_word = np.searchsorted(places, last)
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(change, first_word, 1)
    np.add.at(change, after_word, -1)
    hit = np.flatnonzero(np.cumsum(change)[:-1] > 0)
    # Characters begin at every byte that is no UTF-8 continuation byte.
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    items = sorted({item for _, pattern in found for item in pattern[1]})
    return len(starts), characters[starts[hit]].tolist(), characters[ends[hit]].tolist(), items


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the words of every document that belong to a benchmark window.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns one row per document row:
    ``doc_id``, ``n_words``, ``starts`` and ``ends`` (character ranges of the
    hit words in the original text, end exclusive) and ``items`` (ids of the
    items with a window in the text).  Null and empty texts have no words and
    no hits; items without words never match; a repeated item counts once.
    Passages of items without an id are hits too, but ``items`` cannot name them.
    Empty tables give no rows or no hits.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shape = "doc_id long, n_words long, starts array<int>, ends array<int>, items array<long>, digest binary"
    parts = [texts.mapInArrow(_scanner(spark.sparkContext.broadcast(block)), shape)
             for block in _pattern_blocks(benchmark)]
    if len(parts) == 1:
        return parts[0].drop("digest")
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    # Rows with the same id and text have the same hits; each of them comes back.
    merged = every.groupBy("doc_id", "digest").agg(
        (F.count("*") / len(parts)).cast("int").alias("copies"),
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("starts", "ends")))))
        .alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return merged.select("doc_id", "n_words", F.col("spans.starts").alias("starts"),
                         F.col("spans.ends").alias("ends"), "items")


def _pattern_blocks(benchmark: DataFrame) -> Iterator[tuple]:
    """Windows with their items, in blocks of at most ``MAX_PATTERN_BYTES`` (one empty block if none)."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = benchmark_windows(batch.column("text").to_pylist())
            pairs = [(i, w) for i, ws in zip(batch.column("item_id").to_pylist(), found) for w in ws]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.string())],
                names=["item_id", "pattern"])

    listed = materialize(
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
        .mapInArrow(windows, "item_id long, pattern string")
        .groupBy("pattern").agg(F.sort_array(F.collect_set("item_id")).alias("items")), "windows")
    size = listed.agg(F.sum(F.octet_length("pattern") + 8 * F.size("items"))).first()[0] or 0
    blocks = max(1, -(-size // (MAX_PATTERN_BYTES // 2)))
    for block in range(blocks):
        rows = listed.where(F.pmod(F.xxhash64("pattern"), F.lit(blocks)) == block).collect()
        yield tuple((r["pattern"], tuple(r["items"])) for r in rows)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document: hit words, matching items and a digest of their ids."""
    found = find_passages(read_table(spark, folder, "documents"),
                          read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        (F.size("starts") > 0).alias("contaminated"))
