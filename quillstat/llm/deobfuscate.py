"""Restore disguised words: digits for letters, blanks between letters, drawn-out letters.

A disguised word is read as the output of a noisy channel.  Every observed
character may stand for one or more letters, separators between single letters
for nothing, and a run of three or more equal letters for one or two.  Of all readings in
this lattice, the Viterbi path under a character model is the restored word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from math import log

#: Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b",
              "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
_SIGNS = re.escape("".join(STANDS_FOR))
_SEPARATORS = r" .\-_*"
#: Letters and signs that count when set apart; the others are too often punctuation.
_APART = r"(?:[^\W\d_]|[013457@$])"

#: Words mixing letters with signs, three equal letters in a row, or four single letters set apart.
#: They begin where a run of letters and signs does, so long runs are read once.
DISGUISED = re.compile(
    rf"(?<![^\W_]){_APART}(?:[{_SEPARATORS}]{_APART}(?![^\W_])){{3,}}"
    rf"|(?<![^\W\d_])(?<![{_SIGNS}])(?:[^\W\d_]*([^\W\d_])\1\1[^\W\d_]*"
    rf"|[{_SIGNS}]*+[^\W\d_]++[{_SIGNS}]++[^\W\d_](?:[^\W\d_]|[{_SIGNS}])*+"
    rf"|[{_SIGNS}]++[^\W\d_]{{2,}}+(?:[^\W\d_]|[{_SIGNS}])*+)")
#: Four or more single letters set apart by blanks.
SPACED = re.compile(rf"(?<!\S){_APART}(?: {_APART}(?!\S)){{3,}}")


class CharacterModel:
    """Letters of known words after the two letters before; ``^`` begins and ``$`` ends a word."""

    def __init__(self, words: Iterable[tuple[str, int]]):
        counts: dict[str, int] = {}
        for word, n in words:
            marked = f"^^{word}$"
            for at in range(2, len(marked)):
                for part in (marked[at - 2:at + 1], marked[at - 2:at] + "_", marked[at - 1:at + 1], marked[at - 1] + "_"):
                    counts[part] = counts.get(part, 0) + n
        self.counts = counts

    @classmethod
    def from_counts(cls, counts: dict[str, int]) -> CharacterModel:
        """A model from the added ``counts`` of others."""
        model = cls(())
        model.counts = counts
        return model

    def step(self, before: str, letter: str) -> float:
        """Log-probability of a letter after two others, eased by that after one."""
        seen = self.counts.get
        after_one = (seen(before[1] + letter, 0) + 0.1) / (seen(before[1] + "_", 0) + 4)
        return log((seen(before + letter, 0) + after_one) / (seen(before + "_", 0) + 1))


def lattice(word: str) -> list[tuple[str, ...]]:
    """The readings of each place of a lower-case disguised word."""
    places: list[tuple[str, ...]] = []
    letters = [c for c in word if c.isalpha() or c in STANDS_FOR]
    at = 0
    while at < len(letters):
        run = at
        while run < len(letters) and letters[run] == letters[at]:
            run += 1
        single = tuple(STANDS_FOR.get(letters[at], letters[at]))
        double = tuple(c + c for c in single)
        places.append(single if run - at == 1 else double if run - at == 2 else single + double)
        at = run
    return places


def restore(word: str, model: CharacterModel, breaks: bool = False) -> str:
    """The most likely reading of a disguised word, however long it is.

    With ``breaks``, a word may end and the next one begin at any place; the
    reading then has blanks between its words.
    """
    # Each path is its score and a chain of readings, the last one first.
    paths: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}
    for readings in lattice(word):
        after: dict[str, tuple[float, tuple]] = {}
        if breaks:
            score, last = max(((score + model.step(last, "$"), last) for last, (score, _) in paths.items()
                               if last != "^^"), default=(0.0, ""))
            if last:
                paths = {**paths, "^^": (score, (paths[last][1], " "))}
        for last, (score, chain) in paths.items():
            for reading in readings:
                new, end = score, last
                for letter in reading:
                    new += model.step(end, letter)
                    end = end[1] + letter
                if end not in after or new > after[end][0]:
                    after[end] = new, (chain, reading)
        paths = after
    chain = max((score + model.step(last, "$"), last, chain) for last, (score, chain) in paths.items())[2]
    parts = []
    while chain:
        chain, reading = chain
        parts.append(reading)
    return "".join(reversed(parts))
