"""Sets of traits that many rows share, and how often such rows carry a mark."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.operators.scalar import attach_row

# Stand beside a row's traits; a trait has the form column=value, so neither is one.
MARKED, UNMARKED = "marked", "unmarked"


def trait_list(texts: list[str], lists: dict[str, Column]) -> Column:
    """Distinct ``column=value`` traits of a row; nulls and empty lists give none."""
    def named(name: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.concat(F.lit(f"{name}="), value))

    cells = {c: F.array(F.col(c)) for c in texts} | lists
    return F.filter(F.array_distinct(F.concat(*[named(c, v) for c, v in cells.items()])), lambda t: t.isNotNull())


def marked_patterns(rows: DataFrame, traits: Column, mark: Column, percent: float = 1) -> DataFrame:
    """Every set of traits that ``percent`` of all rows share, with its marked rows.

    Of the rows that share a set, at least half are marked or at least half are not.
    Each row's mark joins its traits, and sets are searched at half the asked share.
    So the set together with one of the marks is found whenever the set is common
    enough, and the other mark's count is the difference.  Null marks count as unmarked.
    """
    items = rows.select(traits.alias("traits"), F.coalesce(mark, F.lit(False)).alias("marked"))
    whole = items.agg(F.count(F.lit(1)).alias("_rows"), F.count_if("marked").alias("_marked"))
    baskets = items.select(F.concat("traits", F.array(
        F.when(F.col("marked"), MARKED).otherwise(UNMARKED))).alias("items"))
    # A little below half, so that rounding never asks for one row more.
    found = FPGrowth(itemsCol="items", minSupport=percent / 200 * (1 - 1e-9)).fit(baskets).freqItemsets
    with_mark, without = F.array_contains("items", MARKED), F.array_contains("items", UNMARKED)
    sets = (found.groupBy(F.array_sort(F.array_except("items", F.array(F.lit(MARKED), F.lit(UNMARKED)))).alias("set"))
            .agg(F.max(F.when(~with_mark & ~without, F.col("freq"))).alias("n"),
                 F.max(F.when(with_mark, F.col("freq"))).alias("_with"),
                 F.max(F.when(without, F.col("freq"))).alias("_without"))
            .filter(F.size("set") > 0))
    n_marked = F.coalesce("_with", F.col("n") - F.col("_without"))
    return (attach_row(sets, whole).filter(100 * F.col("n") >= percent * F.col("_rows"))
            .select("set", "n", n_marked.alias("n_marked"), (100.0 * n_marked / F.col("n")).alias("rate"),
                    (100.0 * F.col("_marked") / F.col("_rows")).alias("whole_rate")))
