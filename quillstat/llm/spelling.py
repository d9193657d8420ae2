"""Group spelling variants: words one letter apart, each led to its most frequent form.

A vocabulary is indexed by bits: for every place and letter there is a bitset of
the words with that letter there.  A word is looked up letter by letter, with
recurrences that work on 64 words at once.  They track the words that agree so
far, and the words that agree but for one error; an inserted or missing letter
shifts the places that are read from then on.

Two words with one error between them share the first or the last half of the
shorter one's length.  Words are grouped by such halves, so that an index holds a
few thousand words, and a half that very many words share is searched in
portions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillstat.llm.textscan import text_slices
from quillstat.session import materialize, ship_package

MIN_LETTERS, MIN_COUNT = 6, 5
#: A form is at least so many times as frequent as its variant.
MIN_RATIO = 5
#: Words in one index, and words that are looked up at once.
INDEX_WORDS, LOOKUPS = 2048, 512
#: Words with the same half that are looked up in one task.
PORTION = 20_000


def _count(batches: Iterator[pa.RecordBatch], min_letters: int) -> Iterator[pa.RecordBatch]:
    """Words of each batch with their counts."""
    # In this encoding every letter up to U+00FF is one byte, and any other character becomes a question mark.
    word = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_letters)
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for _, data, bounds in text_slices(batch.column("text")):
            payload = data.tobytes()
            for i in range(len(bounds) - 1):
                text = payload[bounds[i]:bounds[i + 1]].decode()
                # Lower-casing bytes changes A-Z alone.
                counts.update(word.findall(text.encode("latin-1", "replace").lower()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())],
            names=["word", "n"])


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of letters up to U+00FF with their counts (``word``, ``n``); A-Z count as a-z."""
    ship_package(docs.sparkSession)
    return (docs.select("text").mapInArrow(lambda batches: _count(batches, min_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _letters(words: list[str], width: int) -> np.ndarray:
    """Letter codes of each word, padded with zeros."""
    packed = np.array([w.encode("latin-1") for w in words], dtype=f"S{width}")
    return packed.view(np.uint8).reshape(len(words), width)


def one_error_apart(words: list[str], lookups: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``lookups``, place in ``words``) that differ by exactly one letter.

    All words have ``length`` letters or one more, and at least one word of each
    pair has ``length``; pairs of longer words belong to the next length.
    """
    width = length + 2
    table, sizes = _letters(words, width), np.array([len(w) for w in words])
    alphabet, codes = np.unique(table, return_inverse=True)
    codes = codes.reshape(table.shape)
    blocks = -(-len(words) // 64)

    def bitset(flags: np.ndarray) -> np.ndarray:
        packed = np.packbits(flags, axis=-1, bitorder="little")
        return np.pad(packed, [(0, 0)] * (flags.ndim - 1) + [(0, 8 * blocks - packed.shape[-1])]).view(np.uint64)

    # One more row, always empty, stands for letters that no word has.
    index = np.zeros((width, len(alphabet) + 1, blocks), dtype=np.uint64)
    for place in range(width):
        index[place, :-1] = bitset(codes[:, place] == np.arange(len(alphabet))[:, None])
    same, longer = bitset((sizes == length)[None])[0], bitset((sizes == length + 1)[None])[0]

    letters = _letters(lookups, width)
    at = np.minimum(np.searchsorted(alphabet, letters), len(alphabet) - 1)
    at = np.where(alphabet[at] == letters, at, len(alphabet))
    is_short = np.array([len(w) == length for w in lookups])
    pairs = []
    for short in (True, False):
        chosen = np.flatnonzero(is_short == short)
        for i in range(0, len(chosen), LOOKUPS):
            rows = chosen[i:i + LOOKUPS]
            exact = np.full((len(rows), blocks), ~np.uint64(0))
            replaced, inserted, missing = (np.zeros_like(exact) for _ in range(3))
            for place in range(length if short else length + 1):
                here = index[place, at[rows, place]]
                if short:
                    replaced = (replaced & here) | (exact & ~here)
                    inserted = (inserted | exact) & index[place + 1, at[rows, place]]
                else:
                    missing = exact | (missing & index[place - 1, at[rows, place]] if place else missing)
                exact = exact & here
            near = (replaced & same) | ((inserted | exact) & longer) if short else missing & same
            lookup, block = np.nonzero(near)
            flags = np.unpackbits(near[lookup, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            hit, bit = np.nonzero(flags)
            pairs.append(np.stack([rows[lookup[hit]], 64 * block[hit] + bit]))
    found = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
    return found[0], found[1]


_NEAR_TYPE = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])


def _near_in_group(rows: list[tuple]) -> pa.RecordBatch:
    """For every looked-up word of some groups, its near words there: their number and the most frequent one."""
    indexed, looked_up = [r for r in rows if r[5]], [r for r in rows if r[6]]
    length = rows[0][0]
    found: dict[str, list] = {}
    for i in range(0, len(indexed), INDEX_WORDS):
        part = indexed[i:i + INDEX_WORDS]
        for a, b in zip(*(x.tolist() for x in one_error_apart(
                [r[3] for r in part], [r[3] for r in looked_up], length))):
            _, last, half, word, _, _, _ = looked_up[a]
            _, other_last, other_half, other, n, _, _ = part[b]
            # Groups are indexed together, and a pair that shares both halves counts for the first one.
            if last != other_last or half != other_half or (
                    last and word[:length // 2] == other[:length // 2]):
                continue
            best = found.setdefault(word, [0, 0, ""])
            best[0] += 1
            if (-n, other) < (-best[1], best[2]):
                best[1:] = n, other
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.string()), *(pa.array([v[k] for v in found.values()], type=_NEAR_TYPE.types[k + 1])
                                         for k in range(3))], schema=_NEAR_TYPE)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search the groups of a partition; small groups of one length share an index."""
    waiting: list[tuple] = []
    group = None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:3] != group and waiting and (row[0] != waiting[0][0] or len(waiting) >= INDEX_WORDS // 2):
                yield _near_in_group(waiting)
                waiting = []
            group = row[:3]
            waiting.append(row)
    if waiting:
        yield _near_in_group(waiting)


def near_words(vocabulary: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """For each word with near words, their number ``n_near`` and the most frequent one ``best`` (``best_n``).

    Near words differ by exactly one inserted, missing or replaced letter; ties go
    to the first word in code-point order.  ``vocabulary`` holds distinct words.
    """
    size = F.length("word")
    halves = []
    for length in (size, size - 1):
        half = F.floor(length / 2).cast("int")
        halves += [F.struct(length.alias("length"), F.lit(False).alias("last"), F.substring("word", F.lit(1), half).alias("half")),
                   F.struct(length.alias("length"), F.lit(True).alias("last"), F.substring("word", size - half + 1, half).alias("half"))]
    keys = ["length", "last", "half"]
    rows = vocabulary.select("word", "n", F.explode(F.array(*halves)).alias("group")).select(
        "group.*", "word", "n").where(F.col("length") >= min_letters)
    # Every portion looks up its own words in all words of the group.
    large = rows.groupBy(*keys).agg(F.ceil(F.count("*") / PORTION).cast("int").alias("portions")).where("portions > 1")
    rows = rows.join(large, keys, "left").withColumn("portions", F.coalesce("portions", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("portions")).cast("int")
    spread = (rows.withColumn("own", own).withColumn("portion", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)))
              .select(*keys, "word", "n", F.lit(True).alias("indexed"), (F.col("own") == F.col("portion")).alias("looked_up"),
                      "portion"))
    found = spread.repartition(*keys, "portion").sortWithinPartitions("length", "last", "half", "portion").select(
        "length", "last", F.concat_ws(" ", "half", "portion").alias("half"), "word", "n", "indexed", "looked_up"
    ).mapInArrow(_near, "word string, n_near long, best_n long, best string")
    first = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", F.col("first.best").alias("best"), (-F.col("first.less")).alias("best_n"))


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      min_ratio: int = MIN_RATIO) -> DataFrame:
    """Every frequent word of the texts with its usual spelling.

    ``docs`` needs ``text``; other columns are ignored.  Returns one row per word of
    ``min_letters`` letters and ``min_count`` occurrences or more: ``word``, ``form``
    (its most frequent near word, if that is ``min_ratio`` times as frequent; else
    null), ``root`` (the last word on the way over forms, or the word itself), ``n``,
    ``n_near`` and ``form_n``.  Null and empty texts have no words, repeated rows
    count as often as they are given, and an empty table gives an empty result.
    """
    vocabulary = materialize(word_counts(docs, min_letters, min_count), "vocabulary")
    usual = F.col("best_n") >= min_ratio * F.col("n")
    words = materialize(vocabulary.join(near_words(vocabulary, min_letters), "word", "left").select(
        "word", F.when(usual, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best_n")).alias("form_n")), "forms")
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Counts grow by min_ratio with each form, so the way to the root is short; every step here doubles its length.
    most = vocabulary.agg(F.max("n")).first()[0] or 0
    reach = 1
    while min_count * min_ratio ** (reach + 1) <= most:
        roots = materialize(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        reach *= 2
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
