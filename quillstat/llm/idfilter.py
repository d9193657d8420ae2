"""Leave out most rows that an id join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash places of the filter, and places in one of its rows; 8 MB in all, whatever the tables hold.
PLACES, ROW_PLACES = 1 << 26, 1 << 15


def likely_members(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` may occur in ``members``; no member is ever missing.

    The ids of ``members`` set bits in a bitmap of fixed size, which is small
    enough to send to every task.  Other rows pass by chance, more of them the
    fuller the bitmap is, so a join must follow.
    """
    place = F.pmod(F.xxhash64(key), F.lit(PLACES))
    bits = members.select(place.alias("_place")).groupBy(
        F.floor(F.col("_place") / ROW_PLACES).alias("_row")).agg(
        F.bitmap_construct_agg(F.col("_place") % ROW_PLACES).alias("_bits"))
    at = F.col("_at") % ROW_PLACES
    byte = F.expr(f"substring(_bits, cast((_at % {ROW_PLACES}) div 8 as int) + 1, 1)")
    found = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (at % 8).cast("int")) == 1
    return (rows.withColumn("_at", place)
            .join(F.broadcast(bits), F.floor(F.col("_at") / ROW_PLACES) == F.col("_row"))
            .where(found).select(*rows.columns))
