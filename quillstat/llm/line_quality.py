"""Clean documents line by line, and reject the ones that lose too much text.

Each line is judged by itself: its punctuation, whether it is navigation, and
whether it is boilerplate.  Lines that fail are removed.  A document is rejected
where the removed lines held more than ``MAX_LOST`` of its characters, or where
the whole text is very short or mostly repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.llm.textscan import EXACT, NON_SPACE, mix, text_slices, word_bounds, word_hashes
from quillstat.session import ship_package
from quillstat.sources.tables import read_table

MIN_WORDS = 50
#: Largest percentage of words in phrases of ``WINDOW`` words that the text repeats.
MAX_REPEATED, WINDOW = 50, 3
#: Largest share of a document's characters in lines that fail.
MAX_LOST = 0.3

#: Marks that end a sentence, perhaps before closing quotes and brackets; other scripts' marks included.
_SENTENCE_END = re.compile(r"[.!?:;…。！？؟।][\"'”’»)\]]*$")
#: Words that end in marks of which prose has few.
_LOUD_WORD = re.compile(r"(?:[!?]{2,}|[#*$%&=~^_]+)(?=\s|$)")
#: Signs that part the entries of a menu or a path.
_SEPARATORS = frozenset("| || > >> < » › « ‹ • · / \\ →".split())
_BOILERPLATE = re.compile(
    r"all rights reserved|licen[cs]ed under|terms (?:of|and) (?:use|service|conditions)|privacy policy"
    r"|cookie|copyright (?:©|\(c\)|\d{4})|©|enable javascript|subscribe (?:to|now)|click here|sign (?:in|up)\b"
    r"|log ?in\b|share (?:this|on)|lorem ipsum", re.I)
_ENOUGH = 20


def bad_punctuation(line: str, words: list[str]) -> bool:
    """No end of a sentence in a short line, or more than a third of the words end in loud marks."""
    if len(words) < _ENOUGH and not _SENTENCE_END.search(line):
        return True
    return 3 * len(_LOUD_WORD.findall(line)) > len(words)


def is_navigation(line: str, words: list[str]) -> bool:
    """At least every fifth word is a sign that parts the entries of a menu."""
    return not _SEPARATORS.isdisjoint(words) and 5 * sum(w in _SEPARATORS for w in words) >= len(words)


def is_boilerplate(line: str, words: list[str]) -> bool:
    """A short line with a stock phrase of websites and licences, or one that mostly says a word again."""
    if len(words) < 2 * _ENOUGH and _BOILERPLATE.search(line):
        return True
    return 2 * sum(map(eq, words, words[1:])) > len(words)


RULES = (bad_punctuation, is_navigation, is_boilerplate)


def clean_lines(text: str) -> tuple[str, int]:
    """The text without lines that fail a rule, and the number of characters in those lines; blank lines stay."""
    kept, lost = [], 0
    for line in text.split("\n"):
        words = line.split()
        if words and any(rule(line.strip(), words) for rule in RULES):
            lost += len(line)
        else:
            kept.append(line)
    return "\n".join(kept), lost


def _repeated_words(words: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For each text, its words in phrases of ``WINDOW`` words that it holds more than once."""
    count = np.zeros(len(words) + 1, dtype=np.int64)
    if len(words) > WINDOW:
        owner = np.repeat(np.arange(len(cuts) - 1, dtype=np.uint64), np.diff(cuts))
        own = mix(words ^ mix(owner + np.uint64(1)))
        windows = own[:len(own) - WINDOW + 1].copy()
        for at in range(1, WINDOW):
            windows = windows * np.uint64(0x2545F4914F6CDD1D) + own[at:at + len(windows)]
        order = np.argsort(windows)
        same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
        found = np.unique(np.concatenate([order[same], order[same + 1]]))
        inside = np.zeros(len(words), dtype=bool)
        for at in range(WINDOW):
            inside[found + at] = True
        np.cumsum(inside, out=count[1:])
    return np.diff(count[cuts])


def _repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_chars", pa.int64()), ("lost_chars", pa.int64()),
                     *((name, pa.int64()) for name in COUNTS)])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers, cleaned = [np.zeros((4, 0), np.int64)], []
        for first, data, bounds in text_slices(batch.column("text")):
            starts, ends, cuts = word_bounds(data, bounds, NON_SPACE)
            # A character begins at every byte that doesn't continue one.
            chars = np.concatenate([[0], np.cumsum(((data & 0xC0) != 0x80) & NON_SPACE[data])])
            symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
            numbers.append(np.stack([
                np.diff(cuts), np.diff(chars[bounds]), np.diff(symbols[bounds]),
                _repeated_words(word_hashes(data, starts, ends, EXACT), cuts)]))
            payload = data.tobytes()
            for i in range(len(bounds) - 1):
                text = payload[bounds[i]:bounds[i + 1]].decode()
                cleaned.append((*clean_lines(text), len(text), _repeated_lines(text)))
        n_words, word_chars, n_symbols, n_repeat_words = np.concatenate(numbers, axis=1)
        texts, lost, size, n_dup_lines = zip(*cleaned) if cleaned else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(v, type=f.type) for v, f in zip(
                (texts, size, lost, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), list(_SCHEMA)[1:]))],
            schema=_SCHEMA)


def clean_documents(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """Judge every document by its lines and return what is left of it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``text`` without failing lines, ``lost_chars``,
    the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` of the whole text, ``base_failed`` (too short or repetitive)
    and ``kept``.  Null, empty and blank texts have no words and fail.  Repeated rows
    come back as often as they are given; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    judged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan, ", ".join(["doc_id long", "text string", "n_chars long", "lost_chars long", *(f"{c} long" for c in COUNTS)]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_chars") <= max_lost * F.col("n_chars"))).drop("n_chars")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table."""
    return clean_documents(read_table(spark, folder, "documents")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "lost_chars")
