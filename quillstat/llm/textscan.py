"""Vectorised word scanning of Arrow string columns.

Texts are handled as UTF-8 bytes in slices of about ``SLICE_BYTES``, so the
memory of a task follows the slice (or the longest single text), not the
batch.  Word separators are ASCII, which makes byte positions exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Bytes other than blank, tab, line feed, vertical tab, form feed and carriage return.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Lower-case forms of A-Z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_RANDOM = np.random.Generator(np.random.PCG64(20170816))
#: Values that hash words as they are written, and with A-Z taken as a-z.
EXACT = _RANDOM.integers(1, 1 << 63, size=256, dtype=np.uint64)
FOLDED = EXACT[LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions 0..n-1."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[:] = tables
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts.

    Yields the first row of the run, its bytes, and the byte bounds of its
    texts (one more bound than texts).  Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    payload = column.buffers()[2]
    data = np.frombuffer(payload, dtype=np.uint8) if payload is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray,
                is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the word range of each text.

    Text ``i`` holds words ``cuts[i]`` to ``cuts[i + 1]``; a word never
    reaches over the end of its text.
    """
    inside = is_word[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[bounds] = False
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[bounds] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = FOLDED) -> np.ndarray:
    """A 64-bit hash of each word's bytes; by default A-Z count as a-z."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of one text's runs of ``length`` words; a shorter text counts as one shingle."""
    if len(words) == 1:
        return mix(words + np.uint64(0x5851F42D4C957F2D))
    if len(words) == 0:
        return words
    runs = max(len(words) - length + 1, 1)
    hashes = words[:runs]
    for at in range(1, min(length, len(words))):
        hashes = hashes * np.uint64(0x2545F4914F6CDD1D) + words[at:at + runs]
    return np.unique(mix(hashes))
