"""Operators on the daily sales panel: cleaning, totals, coverage and slices.

A *sales day* is ``(store_nbr, family, date)``; a *series* is
``(store_nbr, family)``.  Family names are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["store_nbr", "family"]
#: Rows of whole series that one task sorts at a time, about.
TASK_ROWS = 500_000


def series_window(*order):
    """Window over one series ordered by ``order`` (default: date)."""
    return Window.partitionBy(*SERIES).orderBy(*(order or ("date",)))


def by_series(sales: DataFrame) -> DataFrame:
    """Rows of a stored table dealt out by series, about ``TASK_ROWS`` to a task if there are many.

    Left to itself, Spark sizes tasks by compressed bytes.  Sales rows compress so
    well that a task would have to sort many millions of them.  Counting a Parquet
    table reads no column.
    """
    tasks = -(-sales.count() // TASK_ROWS)
    many = tasks > sales.sparkSession.sparkContext.defaultParallelism
    return sales.repartition(tasks, *SERIES) if many else sales.repartition(*SERIES)


def sales_clean(sales: DataFrame, since: str | None = None,
                family: str | None = None) -> DataFrame:
    """One row per sales day: the row with the largest id (the latest correction).

    Exact repeats share their id, so they collapse to one row.  Filters on
    ``date`` and ``family`` are applied first; both are part of the sales-day
    key, so they commute with the dedupe and reach the Parquet scan.

    The dedupe sorts each *series* by (date, id desc) and keeps the first row
    of every date.  Partitioning by the series key rather than the sales-day
    key lets later per-series windows and grouped fits reuse this exchange.
    A series holds at most one row per calendar day plus corrections, so no
    partition group grows with the table.
    """
    if since is not None:
        sales = sales.filter(F.col("date") >= F.lit(since).cast("date"))
    if family is not None:
        sales = sales.filter(F.col("family") == F.lit(family))
    prev = F.lag("date").over(series_window("date", F.desc("id")))
    return (sales.withColumn("_prev_date", prev)
            .filter(F.col("_prev_date").isNull()
                    | (F.col("_prev_date") != F.col("date")))
            .drop("_prev_date"))


def daily_totals(clean: DataFrame) -> DataFrame:
    """Total sales and row count per date (sum skips nulls; null if all null)."""
    return clean.groupBy("date").agg(
        F.sum("sales").alias("total_sales"),
        F.count(F.lit(1)).alias("n_rows"))


def family_totals(clean: DataFrame) -> DataFrame:
    """Total sales and number of stores per family.

    Aggregates per (family, store) first so the distinct store count needs no
    separate distinct pass; both levels aggregate map-side.
    """
    per_series = clean.groupBy("family", "store_nbr").agg(
        F.sum("sales").alias("s"))
    return per_series.groupBy("family").agg(
        F.sum("s").alias("total_sales"),
        F.count(F.lit(1)).alias("n_series"))


def top_k_totals(totals: DataFrame, k: int = 10, key: str = "family",
                 measure: str = "total_sales") -> DataFrame:
    """The ``k`` groups with the largest non-null measure, ties cut by key."""
    top = (totals.filter(F.col(measure).isNotNull())
           .orderBy(F.desc(measure), F.asc(key)).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc(measure), F.asc(key)))
    return top.select(rank.cast("int").alias("rank"), key, measure)


def weekday_daily_totals(daily: DataFrame) -> DataFrame:
    """Daily totals tagged with the English day name, Sunday = 1 ... Saturday = 7."""
    return daily.select(
        "date",
        F.date_format("date", "EEE").alias("weekday_label"),
        F.dayofweek("date").alias("weekday_order"),
        "total_sales")


def date_coverage(clean: DataFrame, event_date: str = "2016-04-17") -> DataFrame:
    """First and last day of every series and whether ``event_date`` lies inside."""
    ev = F.lit(event_date).cast("date")
    return (clean.groupBy(*SERIES)
            .agg(F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"),
                 F.count_distinct("date").alias("n_days"))
            .withColumn("covers_event",
                        (F.col("first_date") <= ev) & (ev <= F.col("last_date"))))


def last_level(clean: DataFrame) -> DataFrame:
    """The final sales value of each series, and the final non-null value."""
    return clean.groupBy(*SERIES).agg(
        F.max("date").alias("last_date"),
        F.max_by("sales", "date").alias("last_sales"),
        F.max_by("sales", F.when(F.col("sales").isNotNull(), F.col("date")))
        .alias("last_nonnull_sales"))


def distinct_stores(sales: DataFrame, family: str,
                    max_stores: int | None = None) -> DataFrame:
    """Stores selling ``family``, in order of their first row id.

    ``max_stores`` keeps only the first few; ``None`` keeps all.
    """
    if max_stores is not None and max_stores <= 0:
        raise ValueError("max_stores must be positive or None")
    firsts = (sales.filter(F.col("family") == F.lit(family))
              .groupBy("store_nbr").agg(F.min("id").alias("first_id")))
    if max_stores is not None:
        firsts = firsts.orderBy("first_id", "store_nbr").limit(max_stores)
    order = Window.orderBy("first_id", "store_nbr")
    return firsts.select(F.row_number().over(order).cast("int").alias("appearance"),
                         "store_nbr", "first_id")


def series_slice(sales: DataFrame, family: str, since: str,
                 store_nbr: int | None = None) -> DataFrame:
    """One cleaned series of raw ``sales`` from ``since`` on, with its 1-based position.

    Without ``store_nbr`` the smallest store of the table is used; it is found
    by a one-row aggregate joined back, so nothing passes through the driver.
    All filters are part of the sales-day key and apply before the dedupe.
    """
    rows = sales.filter((F.col("family") == F.lit(family))
                        & (F.col("date") >= F.lit(since).cast("date")))
    if store_nbr is None:
        smallest = sales.agg(F.min("store_nbr").alias("_store"))
        rows = rows.join(F.broadcast(smallest), F.col("store_nbr") == F.col("_store")).drop("_store")
    else:
        rows = rows.filter(F.col("store_nbr") == F.lit(store_nbr))
    pos = F.row_number().over(series_window("date"))
    return sales_clean(rows).select("date", pos.cast("int").alias("position"), "sales")


def approx_weekday_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of sales per family and weekday (Monday = 0).

    ``percentile_approx`` keeps a bounded sketch per group, so a family that
    holds a large share of rows costs no more memory than a small one.
    """
    rows = clean.filter(F.col("sales").isNotNull()).withColumn(
        "weekday", F.weekday("date"))
    q = F.percentile_approx("sales", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("family", "weekday")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("family", "weekday", "n",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def approx_series_count(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct stores and days per family."""
    return sales.groupBy("family").agg(
        F.approx_count_distinct("store_nbr", rsd).alias("approx_stores"),
        F.approx_count_distinct("date", rsd).alias("approx_days"))
