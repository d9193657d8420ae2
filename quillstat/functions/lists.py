"""Bracketed list cells such as ``[x, f]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_list_cell(col: Column, sep: str = ", ") -> Column:
    """``[x, f]`` -> ``['x', 'f']``.

    Brackets are removed anywhere in the text, then the text is split on the
    separator.  Empty text gives an empty list, null gives ``[null]`` (one
    missing element) and one trailing empty element is dropped.
    """
    bare = F.translate(col, "[]", "")
    parts = F.split(bare, _regex_quote(sep))
    n = F.size(parts)
    trimmed = F.when((n > 0) & (F.element_at(parts, -1) == F.lit("")),
                     F.slice(parts, 1, n - 1)).otherwise(parts)
    return (F.when(col.isNull(), F.array(F.lit(None).cast("string")))
            .when(bare == F.lit(""), F.array().cast("array<string>"))
            .otherwise(trimmed))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?{}[]\\|()" else ch for ch in text)
