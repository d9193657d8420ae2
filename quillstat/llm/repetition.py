"""Find stretches of text that repeat a phrase over and over, and collapse them.

A run is a stretch of consecutive words with a smallest period ``q`` (words
``q`` apart are identical) that no neighbouring word extends.  Runs are read off
the suffixes of a text:

1. Only words inside some repeated phrase of ``least_shared`` words can belong to
   a long run.  They are cut out, and their suffixes are sorted by prefix doubling.
2. Neighbours in suffix order are united by decreasing common prefix, so that a
   class holds the positions that share so many words.  Each class keeps its
   positions in order.
3. Positions that become neighbours in a class, at a distance within the common
   prefix, seed a run whose period is that distance.

All texts of a slice are sorted together; words of different texts never count
as equal.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.textscan import EXACT, NON_SPACE, mix, text_slices, word_bounds, word_hashes
from quillstat.session import ship_package

MIN_EXPONENT, MIN_LENGTH = 4, 6


def least_shared(min_exponent: int = MIN_EXPONENT, min_length: int = MIN_LENGTH) -> int:
    """Fewest words that the suffixes at the first two periods of any run share."""
    return min(max((min_exponent - 1) * q, min_length - q) for q in range(1, min_length + 1))


def _repeated_stretches(words: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Words in or right after a phrase of ``length`` words that its text repeats.

    Returns their places in ``words`` and a code for each: equal codes are equal
    words of one text.  Every stretch ends with a code of its own (at place -1).
    """
    phrases = len(words) - length + 1
    if phrases < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    own = mix(words ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    phrase = own[:phrases].copy()
    for at in range(1, length):
        phrase = phrase * np.uint64(0x2545F4914F6CDD1D) + own[at:at + phrases]
    order = np.argsort(phrase)
    same = phrase[order[1:]] == phrase[order[:-1]]
    repeated = np.zeros(phrases, dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    # A phrase's own words are kept, and the word after it, which may end a shared prefix.
    starts = np.flatnonzero(repeated)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[starts] += 1
    np.subtract.at(change, np.minimum(starts + length + 1, len(words)), 1)
    edges = np.diff(np.concatenate([[0], np.cumsum(change)[:-1] > 0, [0]]).astype(np.int8))
    first = np.flatnonzero(edges == 1)
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sizes = np.flatnonzero(edges == -1) - first
    ends = np.cumsum(sizes + 1)
    places = np.arange(ends[-1]) + np.repeat(first - (ends - sizes - 1), sizes + 1)
    places[ends - 1] = -1
    codes = np.unique(own[places], return_inverse=True)[1].astype(np.int64)
    codes[ends - 1] = codes.max() + 1 + np.arange(len(ends))
    return places, np.unique(codes, return_inverse=True)[1]


def _suffix_neighbours(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order that share at least ``least`` codes, by decreasing number shared."""
    n = len(codes)
    levels, step = [np.append(codes, -1)], 1
    while levels[-1][:n].max() < n - 1:
        rank = levels[-1]
        later = rank[np.minimum(np.arange(n) + step, n)] + 1
        levels.append(np.append(np.unique(rank[:n] * (n + 1) + later, return_inverse=True)[1], -1))
        step *= 2
    order = np.argsort(levels[-1][:n])
    left, right = order[:-1], order[1:]
    shared = np.zeros(n - 1, dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][np.minimum(left + shared, n)] == levels[k][np.minimum(right + shared, n)]
        shared += same.astype(np.int64) << k
    kept = np.flatnonzero(shared >= least)
    kept = kept[np.argsort(-shared[kept], kind="stable")]
    return left[kept], right[kept], shared[kept]


def _seeds(left: np.ndarray, right: np.ndarray, shared: np.ndarray, n: int,
           min_exponent: int) -> list[tuple[int, int, int]]:
    """Unite suffix classes in the given order; return (place, next place, words shared) of seeds."""
    parent = list(range(n))
    members: dict[int, list[int]] = {}
    found = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, j, common in zip(left.tolist(), right.tolist(), shared.tolist()):
        i, j = root(i), root(j)
        large, small = members.pop(i, None) or [i], members.pop(j, None) or [j]
        if len(large) < len(small):
            i, j, large, small = j, i, small, large
        parent[j] = i
        reach = common // (min_exponent - 1)
        places = [bisect_left(large, x) for x in small]
        last = len(small) - 1
        for k, (x, at) in enumerate(zip(small, places)):
            if at and (k == 0 or places[k - 1] != at) and x - large[at - 1] <= reach:
                found.append((large[at - 1], x, common))
            if at < len(large) and (k == last or places[k + 1] != at) and large[at] - x <= reach:
                found.append((x, large[at], common))
        if last == 0:
            large.insert(places[0], small[0])
        else:
            large += small
            large.sort()
        members[i] = large
    return found


def find_runs(words: np.ndarray, owner: np.ndarray, min_exponent: int = MIN_EXPONENT,
              min_length: int = MIN_LENGTH) -> np.ndarray:
    """All runs of ``min_length`` words and ``min_exponent`` periods or more.

    ``words`` are word codes, ``owner`` the text that each word belongs to.
    Returns rows of start (place in ``words``), length and period, in that order.
    """
    least = least_shared(min_exponent, min_length)
    places, codes = _repeated_stretches(words, owner, least)
    if not len(places):
        return np.zeros((0, 3), dtype=np.int64)
    seeds = np.array(_seeds(*_suffix_neighbours(codes, least), len(codes), min_exponent),
                     dtype=np.int64).reshape(-1, 3)
    first, second, shared = seeds.T
    # Where the words before both places agree, the run began earlier and has another seed there.
    opens = (first == 0) | (codes[first - 1] != codes[second - 1])
    period = second - first
    runs = np.stack([places[first], shared + period, period], axis=1)
    runs = runs[opens & (shared + period >= min_length)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, each run cut down to its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, end)
    return b" ".join(kept + words[at:] if runs else words)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def _scan(batches: Iterator[pa.RecordBatch], min_exponent: int, min_length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_runs, texts = [], []
        for _, data, bounds in text_slices(batch.column("text")):
            starts, ends, cuts = word_bounds(data, bounds, NON_SPACE)
            owner = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
            runs = find_runs(word_hashes(data, starts, ends, EXACT), owner, min_exponent, min_length)
            split = np.searchsorted(runs[:, 0], cuts)
            payload = data.tobytes()
            for i in range(len(cuts) - 1):
                own = [(s - int(cuts[i]), n, q) for s, n, q in runs[split[i]:split[i + 1]].tolist()]
                all_runs.append([{"start": s, "length": n, "period": q} for s, n, q in own])
                # Splitting bytes takes exactly the blanks and line ends that part the words above.
                texts.append(collapse(payload[bounds[i]:bounds[i + 1]].split(), own))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(all_runs, _SCHEMA.field("runs").type),
             pa.array(texts, pa.binary()).cast(pa.string())], schema=_SCHEMA)


def repeated_phrases(docs: DataFrame, min_exponent: int = MIN_EXPONENT,
                     min_length: int = MIN_LENGTH) -> DataFrame:
    """Runs of every text, and the text with each run cut down to its first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``runs`` (array of ``start``, ``length`` and
    ``period`` in words, by start and period) and ``collapsed`` (the words left,
    joined by one blank).  Null, empty and blank texts have no runs and collapse to
    an empty text.  Repeated rows come back as often as they are given; an empty
    table gives an empty result.
    """
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _scan(batches, min_exponent, min_length),
        "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its most repetitive run, and digests of both results.

    The most repetitive run has the greatest length in periods, then the smallest
    start and period; its four columns are null where a text has no run.
    """
    found = repeated_phrases(docs)
    top = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"),
        (-r["period"]).alias("shorter"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.before")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.shorter")).alias("period"),
        F.expr("1000 * top.length div -top.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
