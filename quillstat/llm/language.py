"""Language identification with interpolated Kneser-Ney character models.

The 4-character sequences of all labelled texts are counted by language.  From
the counts each language gets an interpolated Kneser-Ney model.  Sequences are
64-bit keys in sorted arrays shared by all languages, with one column of
log-probabilities per language, so a text is scored by binary search.  Every
sequence is kept: the arrays are built range by range and lie in files that
tasks map into memory, so they may outgrow the memory of a task.  The
language with the lowest cross-entropy per character wins; a text that even
this language explains far worse than its own documents is rejected.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.session import materialize, ship_package
from quillstat.sources.tables import read_table

ORDER = 4
UNKNOWN = "und"
#: Sequences times languages that are turned into probabilities at once.
RANGE_CELLS = 1 << 22
#: Deviations from the usual cross-entropy of a language that its texts may have.
DEVIATIONS = 8.0
#: A text counts as at most so many characters in its confidence.
EVIDENCE = 40
SLICE_CHARS = 1 << 19

#: A letter, or one of a few number signs.
_LETTER = re.compile(r"[^\W\d_]")
_PAD = "\x00" * (ORDER - 1)
_BITS = np.uint64(16)


def _letters() -> np.ndarray:
    """Lower-case letter of every 16-bit character; anything else is a blank."""
    table = np.full(1 << 16, 0x20, dtype=np.uint64)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    table[0] = 0
    table[_RARE_LETTER] = _RARE_LETTER
    return table


#: Stands for all letters beyond 16 bits; no text has this character.
_RARE_LETTER = 0xE000


def _short(codes: np.ndarray) -> np.ndarray:
    """Characters in 16 bits: rare letters become one code, other rare characters blanks."""
    rare = np.flatnonzero(codes > 0xFFFF)
    if len(rare):
        found, where = np.unique(codes[rare], return_inverse=True)
        codes = codes.copy()
        codes[rare] = np.array([_RARE_LETTER if chr(c).isalpha() else 0x20 for c in found], dtype=codes.dtype)[where]
    return codes


_table: list[np.ndarray] = []


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the character sequences that end at each character, and the text each belongs to.

    Runs of other characters than letters count as one blank.  Letters beyond 16
    bits count as one letter.  No sequence reaches into another text.
    """
    if not _table:
        _table.append(_letters())
    joined = _PAD + _PAD.join(t.replace("\x00", " ") for t in texts) + _PAD
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    chars = _table[0][_short(codes)]
    ends = np.cumsum([len(t) + len(_PAD) for t in texts]) + len(_PAD)
    stays = np.ones(len(chars), dtype=bool)
    stays[1:] = (chars[1:] != 0x20) | (chars[:-1] != 0x20)
    places = np.flatnonzero(stays)
    chars = chars[places]
    keys = chars.copy()
    for back in range(1, ORDER):
        keys[back:] |= chars[:-back] << (_BITS * np.uint64(back))
    own = chars != 0
    return keys[own], np.searchsorted(ends, places[own], side="right")


def text_runs(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``SLICE_CHARS`` characters, each with its first row."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS:
            yield first, texts[first:i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for first, run in text_runs(texts):
            keys, owner = sequences(run)
            row_langs = langs[first:first + len(run)]
            for lang in set(row_langs):
                new, n = np.unique(keys[(row_langs == lang)[owner]], return_counts=True)
                if lang in found:
                    new, where = np.unique(np.concatenate([found[lang][0], new]), return_inverse=True)
                    n = np.bincount(where, np.concatenate([found[lang][1], n])).astype(np.int64)
                found[lang] = new, n
    for lang, (keys, n) in found.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)),
             pa.array(n.astype(np.int64))], names=["lang", "key", "n"])


_folders: list[tempfile.TemporaryDirectory] = []


class Level:
    """Sequences of one length: log-probabilities by language, and the weight left to shorter ones.

    The arrays are mapped from files.  A pickled level holds only their names;
    tasks open the copies that Spark hands to every executor.
    """

    PARTS = {"keys": np.uint64, "log_p": np.float32, "contexts": np.uint64, "log_rest": np.float32}

    def __init__(self, langs: int, ranges: Iterable[tuple[np.ndarray, ...]]):
        """Write ranges of the arrays, which come in key order, and map the whole."""
        if not _folders:
            # Executors fetch the files while the session lasts; the folder goes when this process ends.
            _folders.append(tempfile.TemporaryDirectory(prefix="quillstat-languages-"))
        name = uuid.uuid4().hex
        self.paths = [os.path.join(_folders[0].name, f"{name}-{part}") for part in self.PARTS]
        for arrays in ranges:
            for path, array, kind in zip(self.paths, arrays, self.PARTS.values()):
                with open(path, "ab") as file:
                    array.astype(kind, copy=False).tofile(file)
        self._map(langs)

    def _map(self, langs: int) -> None:
        self.langs = langs
        self.keys, self.log_p, self.contexts, self.log_rest = (
            np.asarray(np.memmap(path, kind, "r")) for path, kind in zip(self.paths, self.PARTS.values()))
        self.log_p, self.log_rest = self.log_p.reshape(-1, langs), self.log_rest.reshape(-1, langs)

    def __getstate__(self):
        return [os.path.basename(path) for path in self.paths], self.langs

    def __setstate__(self, state):
        self.paths = [SparkFiles.get(name) for name in state[0]]
        self._map(state[1])


@dataclass
class LanguageModel:
    langs: list[str]
    levels: list[Level]
    unseen: float
    #: Mean and deviation of the cross-entropy of each language's own texts.
    usual: np.ndarray | None = None

    def log_probabilities(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of each sequence's last character after the others, by language."""
        if order == 0:
            return np.full((len(keys), len(self.langs)), self.unseen, dtype=np.float32)
        level = self.levels[order - 1]
        at = np.minimum(np.searchsorted(level.keys, keys), len(level.keys) - 1)
        out = level.log_p[at]
        missing = np.flatnonzero(level.keys[at] != keys)
        if len(missing):
            keys = keys[missing]
            context = keys >> _BITS
            at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            rest = np.where((level.contexts[at] == context)[:, None], level.log_rest[at], 0)
            shorter = keys & np.uint64((1 << (16 * (order - 1))) - 1)
            out[missing] = rest + self.log_probabilities(shorter, order - 1)
        return out

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and the characters counted."""
        total = np.zeros((len(texts), len(self.langs)))
        size = np.zeros(len(texts))
        for first, run in text_runs(texts):
            keys, owner = sequences(run)
            if len(keys):
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                rows = first + owner[starts]
                total[rows] = -np.add.reduceat(self.log_probabilities(keys), starts, axis=0, dtype=np.float64)
                size[rows] = np.diff(np.append(starts, len(keys)))
        return total / np.maximum(size, 1)[:, None], size

    def decide(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, confidence and rejection of each text."""
        filled = [t or "" for t in texts]
        readable = np.array([any(m[0].isalpha() for m in _LETTER.finditer(t)) for t in filled], dtype=bool)
        if not self.langs:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
        entropy, size = self.cross_entropies(filled)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        weight = np.exp(-np.minimum(size, EVIDENCE)[:, None] * (entropy - lowest[:, None]))
        score = np.where(readable, 1 / weight.sum(axis=1), 0.0)
        rejected = ~readable
        if self.usual is not None:
            # The mean over n characters varies by about 2 nats / sqrt(n) besides the texts' own spread.
            spread = np.sqrt(self.usual[best, 1] ** 2 + 4 / np.maximum(size, 1))
            # Odd documents of a known language stay: they lie well below a guess at every letter.
            halfway = (self.usual[best, 0] - self.unseen) / 2
            rejected |= lowest > np.maximum(halfway, self.usual[best, 0] + DEVIATIONS * spread)
        langs = [self.langs[b] if ok else UNKNOWN for b, ok in zip(best, readable)]
        return langs, score.tolist(), rejected.tolist()


def _add_level(model: LanguageModel, once: np.ndarray, twice: np.ndarray,
               ranges: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
    """Add the next longer sequences to a model.

    ``once`` and ``twice`` are the numbers of sequences with these counts by
    language.  ``ranges`` holds languages, keys and counts in ranges of
    ascending keys, none of which ends inside a context.
    """
    order, size = len(model.levels) + 1, len(model.langs)
    discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5)

    def probabilities() -> Iterator[tuple[np.ndarray, ...]]:
        for lang_no, keys, counts in ranges:
            shared, where = np.unique(keys, return_inverse=True)
            table = np.zeros((len(shared), size))
            np.add.at(table, (where, lang_no), counts)
            contexts, where = np.unique(shared >> _BITS, return_inverse=True)
            total = np.zeros((len(contexts), size))
            kinds = np.zeros_like(total)
            np.add.at(total, where, table)
            np.add.at(kinds, where, table > 0)
            rest = np.where(total > 0, np.maximum(discount * kinds, 1e-9) / np.maximum(total, 1), 1.0)
            shorter = model.log_probabilities(shared & _last(order - 1), order - 1)
            own = np.maximum(table - discount, 0) / np.maximum(total[where], 1)
            yield shared, np.log(own + rest[where] * np.exp(shorter)), contexts, np.log(rest)

    model.levels.append(Level(size, probabilities()))


def _last(order: int) -> np.uint64:
    """The bits of a key that hold its last characters."""
    return np.uint64((1 << (16 * order)) - 1)


def kneser_ney(langs: list[str], lang_no: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Interpolated Kneser-Ney models of all languages from counts that fit into memory."""
    tables = []
    for order in range(ORDER, 0, -1):
        tables.append((lang_no, keys, counts))
        # A shorter sequence counts the different characters seen before it.
        pairs, first = np.unique(np.stack([keys & _last(order - 1), lang_no.astype(np.uint64)]),
                                 axis=1, return_inverse=True)
        keys, lang_no = pairs[0], pairs[1].astype(np.int64)
        counts = np.bincount(first.ravel(), minlength=len(keys))
    model = LanguageModel(langs, [], float(-np.log(len(np.unique(tables[-1][1])) + 1)))
    for table in reversed(tables):
        once, twice = (np.bincount(table[0][table[2] == n], minlength=len(langs)) for n in (1, 2))
        _add_level(model, once, twice, [table])
    return model


def _key_ranges(table: DataFrame, langs: list[str], rows: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Languages, keys and counts of a table of ``rows`` rows, one range of contexts after the other."""
    # Contexts have 48 bits at most, which a double holds exactly.
    context = F.shiftrightunsigned("key", 16)
    parts = -(-rows * len(langs) // RANGE_CELLS)
    cuts = [] if parts < 2 else sorted(set(map(int, table.select(context.cast("double").alias("context")).approxQuantile(
        "context", [i / parts for i in range(1, parts)], 0.2 / parts))))
    for low, high in zip([0, *cuts], [*cuts, 1 << 48]):
        found = table.where((context >= low) & (context < high)).toArrow()
        if len(found):
            yield (pc.index_in(found.column("lang"), pa.array(langs)).to_numpy(),
                   found.column("key").to_numpy().view(np.uint64), found.column("n").to_numpy())


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Models of all languages in ``lang``, counted over every row of ``labelled`` with a language.

    All sequences make up the model, which grows with the table.  All rows calibrate
    the rejection, each language by its own.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    tables = [materialize(
        rows.mapInArrow(_count, "lang string, key long, n long")
        .groupBy("lang", "key").agg(F.sum("n").alias("n")), f"sequences-{ORDER}")]
    for order in range(ORDER - 1, 0, -1):
        # A shorter sequence counts the different characters seen before it.
        tables.append(materialize(
            tables[-1].groupBy("lang", F.col("key").bitwiseAND(F.lit(int(_last(order)))).alias("key"))
            .agg(F.count("*").alias("n")), f"sequences-{order}"))
    langs = sorted(r["lang"] for r in tables[-1].select("lang").distinct().collect())
    if not langs:
        return LanguageModel([], [], 0.0)
    model = LanguageModel(langs, [], float(-np.log(tables[-1].select("key").distinct().count() + 1)))
    for table in reversed(tables):
        sizes = {r["lang"]: r for r in table.groupBy("lang").agg(
            F.count("*").alias("rows"), F.count_if(F.col("n") == 1).alias("once"),
            F.count_if(F.col("n") == 2).alias("twice")).collect()}
        once, twice = (np.array([sizes[x][name] for x in langs]) for name in ("once", "twice"))
        _add_level(model, once, twice, _key_ranges(table, langs, sum(r["rows"] for r in sizes.values())))
        for path in model.levels[-1].paths:
            spark.sparkContext.addFile(path)
    # One row per language comes back, however many texts there are.
    own = rows.mapInArrow(
        _measure(spark.sparkContext.broadcast(model)), "lang string, entropy double").groupBy("lang").agg(
        F.avg("entropy").alias("mean"), F.stddev("entropy").alias("std")).toPandas().set_index("lang")
    # A language without enough long texts takes the means of the others.
    spread = own.reindex(langs).astype(float)
    spread = spread.fillna(spread.mean())
    model.usual = spread.fillna(10.0).to_numpy()
    return model


def _measure(model):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropy, size = model.value.cross_entropies(batch.column("text").to_pylist())
            own = np.array([model.value.langs.index(x) if x in model.value.langs else 0
                            for x in batch.column("lang").to_pylist()], dtype=np.int64)
            long = pa.array(size >= EVIDENCE)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array(entropy[np.arange(len(own)), own])],
                names=["lang", "entropy"]).filter(long)

    return measure


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every document: ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts
    that are null or have no letter are ``und`` with a score of 0 and are
    rejected.  Equal scores go to the first language by name.  Repeated rows get
    equal results, an empty table an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, rejected = shared.value.decide(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())], names=["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double, rejected boolean")


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of each document, from the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the folds other than the held-out one."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
