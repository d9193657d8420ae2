"""Audits of the raw sales table and of the reference data that a panel fit relies on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstat.operators.sales import SERIES, by_series
from quillstat.operators.timeseries import holiday_scope


def folded(name: Column) -> Column:
    """A name without trailing spaces and in lower case, to find other spellings of it."""
    return F.lower(F.rtrim(name))


def spelling_map(rows: DataFrame, name: str) -> DataFrame:
    """Every stored spelling of ``name`` with its usual spelling and the rows it covers.

    Spellings that fold to the same text belong together; the one with the
    most rows is the usual one, ties go to the first by code point.
    """
    counts = rows.groupBy(F.col(name).alias("spelling")).agg(F.count(F.lit(1)).alias("n_rows"))
    best = F.min(F.struct(-F.col("n_rows"), F.col("spelling").alias("usual"))).over(
        Window.partitionBy(folded(F.col("spelling"))))
    return counts.select("spelling", best["usual"].alias("usual_spelling"), "n_rows")


def quality_audit(sales: DataFrame) -> DataFrame:
    """Repeated rows, late corrections and odd spellings per store and usual family name.

    Rows are dealt out by series once; the counts per distinct row, per sales
    day and per series all reuse that exchange.
    """
    columns = [*SERIES, "date", "id", "sales", "onpromotion"]
    distinct = (by_series(sales.select(*columns)).groupBy(*columns)
                .agg(F.count(F.lit(1)).alias("_copies")))
    days = distinct.groupBy(*SERIES, "date").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    series = days.groupBy(*SERIES).agg(
        F.sum("_rows").alias("_rows"), F.sum("_distinct").alias("_distinct"),
        F.count(F.lit(1)).alias("_days"))
    names = spelling_map(sales, "family").select("spelling", "usual_spelling")
    named = series.join(names, F.col("family").eqNullSafe(F.col("spelling")))
    odd = F.col("family") != F.col("usual_spelling")
    return named.groupBy("store_nbr", F.col("usual_spelling").alias("family")).agg(
        F.sum("_rows").alias("n_rows"),
        F.sum(F.col("_rows") - F.col("_distinct")).alias("n_repeats"),
        F.sum(F.col("_distinct") - F.col("_days")).alias("n_corrections"),
        F.sum("_days").alias("n_clean"),
        F.count_if(odd).alias("n_odd_spellings"),
        F.sum(F.when(odd, F.col("_rows")).otherwise(0)).alias("n_odd_rows"))


def reference_audit(sales: DataFrame, stores: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per store: whether it is listed, its sales days, its holidays and those lost to spelling.

    A holiday is lost if its place name fits the store's only after folding.
    Equal names fold alike, so the lost dates are those that folding adds.
    """
    days = (sales.select(*SERIES, "date").distinct()
            .groupBy("store_nbr").agg(F.count(F.lit(1)).alias("n_sales_days")))
    listed = stores.select("store_nbr", "city", "state", F.lit(True).alias("in_store_info"))
    known = listed.join(days, "store_nbr", "full")

    def holidays_of(places: DataFrame, events: DataFrame, name: str) -> DataFrame:
        return holiday_scope(places, events).groupBy("store_nbr").agg(F.count(F.lit(1)).alias(name))

    exact = holidays_of(known, holidays, "n_holidays")
    eased = holidays_of(
        known.withColumns({"city": folded(F.col("city")), "state": folded(F.col("state"))}),
        holidays.withColumn("locale_name", folded(F.col("locale_name"))), "_eased")
    counts = known.select("store_nbr", "in_store_info", "n_sales_days").distinct()
    n_holidays = F.coalesce("n_holidays", F.lit(0))
    return (counts.join(exact, "store_nbr", "left").join(eased, "store_nbr", "left")
            .select("store_nbr", F.coalesce("in_store_info", F.lit(False)).alias("in_store_info"),
                    F.coalesce("n_sales_days", F.lit(0)).alias("n_sales_days"),
                    n_holidays.alias("n_holidays"),
                    (F.coalesce("_eased", F.lit(0)) - n_holidays).alias("n_holidays_lost")))
