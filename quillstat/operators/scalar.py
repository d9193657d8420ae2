"""Attach a one-row aggregate (a total, a min/max) to every row of a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Join the columns of a frame known to hold exactly one row onto ``df``.

    The one-row side is an aggregate without grouping keys, so its size is
    fixed; it is broadcast and matched by an equality on a constant key.
    """
    key = "_one_row_key"
    left = df.withColumn(key, F.lit(0))
    right = F.broadcast(one_row.withColumn(key, F.lit(0)))
    return left.join(right, key).drop(key)


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Broadcast ``df`` when a row count shows it is small, else leave it to a shuffle join.

    Used for dimension-derived sides (stores, holiday sets) whose size grows
    with the data but is far below the fact table's.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
