"""Trigrams that a text must contain before a regular expression can match it."""

from __future__ import annotations

import re
from itertools import product

#: Sets of alternative strings above this size are not combined any further.
MAX_STRINGS = 64


def _strings(parsed) -> set[str] | None:
    """All lower-case strings a part can match, or None if they are too many or unbounded."""
    result = {""}
    for name, value in parsed:
        found = _part(str(name), value)
        if found is None or len(result) * len(found) > MAX_STRINGS:
            return None
        result = {a + b for a in result for b in found}
    return result


def _part(name: str, value) -> set[str] | None:
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "SUBPATTERN":
        return _strings(value[-1])
    if name == "BRANCH":
        options = [_strings(option) for option in value[1]]
        return None if None in options else set().union(*options)
    if name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
        return {chr(code).lower() for _, code in value}
    if name == "MAX_REPEAT" and value[0] == value[1] and value[1] <= 8:
        one = _strings(value[2])
        return None if one is None else {"".join(x) for x in product(one, repeat=value[1])
                                         } if len(one) ** value[1] <= MAX_STRINGS else None
    if name == "MAX_REPEAT" and value[:2] == (0, 1):
        one = _strings(value[2])
        return None if one is None else one | {""}
    return None


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, at least one of which must be wholly present in a matching text.

    Each alternative is a set of lower-case trigrams.  An empty list means that
    the expression has no mandatory trigram and every text must be scanned.
    """
    runs: list[set[str]] = []
    current = {""}
    for name, value in re._parser.parse(pattern):
        found = _part(str(name), value)
        optional = found is not None and "" in found
        if found is None or optional or len(current) * len(found) > MAX_STRINGS:
            runs.append(current)
            current = {""} if found is None or optional else found
        else:
            current = {a + b for a in current for b in found}
    runs.append(current)
    clauses = [[frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(run)]
               for run in runs if min(map(len, run)) >= 3]
    return sorted({frozenset().union(*choice) for choice in product(*clauses)}, key=sorted) if clauses else []
