"""Recoding and display labels built from native expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(col: Column, levels: Sequence, ordinals: Sequence[int] | None = None) -> Column:
    """Ordinal of ``col`` among ``levels`` (1-based); unlisted values give null."""
    ordinals = list(ordinals or range(1, len(levels) + 1))
    expr = None
    for level, o in zip(levels, ordinals):
        cond = col == F.lit(level)
        expr = F.when(cond, F.lit(o)) if expr is None else expr.when(cond, F.lit(o))
    return expr.cast("int")


def label_of(col: Column, mapping: dict) -> Column:
    """Display label for codes in ``mapping``; other values give null."""
    expr = None
    for code, label in mapping.items():
        cond = col == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def cut_bands(col: Column, breaks: Sequence[float]) -> Column:
    """Band number of left-closed intervals [b_i, b_i+1); outside gives null."""
    expr = None
    for i in range(len(breaks) - 1):
        cond = (col >= F.lit(breaks[i])) & (col < F.lit(breaks[i + 1]))
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    return expr.cast("int")


def percent_label(rate: Column) -> Column:
    """Rate rounded half-to-even to one decimal, written like ``12.5%``."""
    return F.format_string("%.1f%%", F.bround(rate, 1))


def count_rate_label(count: Column, rate: Column) -> Column:
    """Count with its rate in parentheses, written like ``8 (12.5%)``."""
    return F.format_string("%d (%.1f%%)", count, F.bround(rate, 1))


def safe_percent(part: Column, whole: Column) -> Column:
    """100 * part / whole; null instead of an error when whole is 0."""
    return F.try_divide(part * F.lit(100.0), whole)
