"""Grouped counts, outcome rates, shares and rankings of categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstat.functions.labels import safe_percent
from quillstat.operators.scalar import attach_row


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per observed key combination; a null key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def outcome_rate(df: DataFrame, keys: Sequence[str], outcome: str) -> DataFrame:
    """Total rows, positives of a 0/1 outcome and their percentage per group."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total"),
                 F.sum(F.col(outcome)).cast("bigint").alias("survived"))
            .withColumn("survival_rate", safe_percent(F.col("survived"), F.col("total"))))


def conditional_counts(df: DataFrame, key: str, cls: str, positive: str,
                       negative: str) -> DataFrame:
    """Rows per group, rows of each of two classes, and the positive percentage."""
    c = F.col(cls)
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("count"),
                 F.count_if(c == F.lit(positive)).alias("poisonous"),
                 F.count_if(c == F.lit(negative)).alias("edible"))
            .withColumn("poisonous_rate",
                        safe_percent(F.col("poisonous"), F.col("count"))))


def share_of_total(counts: DataFrame, count_col: str = "count") -> DataFrame:
    """Each group's percentage of the total of ``count_col``.

    The total is a one-row aggregate over the grouped rows, broadcast to
    every group, so no step gathers the groups into one task.
    """
    total = counts.agg(F.sum(count_col).alias("_total"))
    return (attach_row(counts, total)
            .withColumn("percentage", safe_percent(F.col(count_col), F.col("_total")))
            .drop("_total"))


def top_n_with_ties(counts: DataFrame, key: str, count_col: str, n: int = 10) -> DataFrame:
    """Groups whose count is at least the n-th largest, so ties can add rows.

    ``rank`` is 1 + the number of groups with a larger count; ``order_index``
    orders the kept groups by count ascending, then key, for display.
    """
    ranked = counts.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc(count_col))).cast("int"))
    kept = ranked.filter(F.col("rank") <= n)
    order = Window.orderBy(F.asc(count_col), F.asc(key))
    return kept.withColumn("order_index", F.row_number().over(order).cast("int"))


def head_rows(df: DataFrame, order: str, n: int = 6) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` value, columns unchanged."""
    return df.orderBy(F.asc(order)).limit(n)
