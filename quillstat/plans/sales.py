"""Exploration of the daily sales table: cleaning, totals, rankings, weekday boxes.

Every job reads ``store_sales`` from the folder, keeps the latest correction
of each sales day and aggregates from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.operators import distribution as dist
from quillstat.operators import sales as ops
from quillstat.session import materialize
from quillstat.sources import read_table

DEFAULT_FAMILY = "GROCERY STAPLES"
DEFAULT_CUT = "2016-01-01"


def clean_sales(spark: SparkSession, folder: str, since: str | None = None,
                family: str | None = None) -> DataFrame:
    return ops.sales_clean(ops.by_series(read_table(spark, folder, "store_sales")), since, family)


def sales_clean(spark: SparkSession, folder: str) -> DataFrame:
    """One row per store, family and day: the latest correction, repeats dropped."""
    return clean_sales(spark, folder).select(
        "id", "date", "store_nbr", "family", "sales", "onpromotion")


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales and row count per day over all stores and families."""
    return ops.daily_totals(clean_sales(spark, folder))


def family_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales and number of stores per family, families as stored."""
    return ops.family_totals(clean_sales(spark, folder))


def top_k_totals(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k families with the largest total sales, ties cut by name."""
    return ops.top_k_totals(family_totals(spark, folder), k)


def weekday_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals tagged with the day name, Sunday first."""
    return ops.weekday_daily_totals(daily_totals(spark, folder))


def weekday_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of daily total sales per weekday."""
    days = materialize(weekday_daily_totals(spark, folder), "days")
    stats = dist.box_stats(days, ["weekday_order", "weekday_label"], "total_sales")
    return stats.select("weekday_label", "weekday_order", "n", "q1", "median", "q3",
                        "lower_whisker", "upper_whisker", "n_outliers")


def weekday_box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose total sales fall outside their weekday's whiskers."""
    days = materialize(weekday_daily_totals(spark, folder), "days")
    stats = dist.box_stats(days, ["weekday_order"], "total_sales")
    return dist.box_outliers(days, stats, ["weekday_order"], "total_sales").select(
        "date", "weekday_label", "total_sales", "side")


def date_coverage(spark: SparkSession, folder: str,
                  event_date: str = "2016-04-17") -> DataFrame:
    """First and last day per series and whether the event date falls inside."""
    return ops.date_coverage(clean_sales(spark, folder), event_date)


def last_level(spark: SparkSession, folder: str) -> DataFrame:
    """Final sales value (and final non-null value) of each series."""
    return ops.last_level(clean_sales(spark, folder))


def distinct_stores(spark: SparkSession, folder: str, family: str = DEFAULT_FAMILY,
                    max_stores: int | None = None) -> DataFrame:
    """Stores selling a family in order of first appearance."""
    return ops.distinct_stores(read_table(spark, folder, "store_sales"), family, max_stores)


def series_slice_since(spark: SparkSession, folder: str, family: str = DEFAULT_FAMILY,
                       since: str = DEFAULT_CUT, store_nbr: int | None = None) -> DataFrame:
    """One store and family series from a start date on, in date order."""
    return ops.series_slice(read_table(spark, folder, "store_sales"), family, since, store_nbr)


def approx_weekday_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate sales quartiles per family and weekday over the whole table."""
    return ops.approx_weekday_quantiles(clean_sales(spark, folder))


def approx_series_count(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct stores and days per family."""
    return ops.approx_series_count(read_table(spark, folder, "store_sales"))


def sales_exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """The exploration study in one long table of (section, key, measure, value).

    Sections: daily totals, top families, weekday box statistics and the
    outlier days, each flattened to key/value rows.
    """
    daily = daily_totals(spark, folder).select(
        F.lit("daily_totals").alias("section"), F.col("date").cast("string").alias("key"),
        F.lit("total_sales").alias("measure"), F.col("total_sales").alias("value"))
    top = top_k_totals(spark, folder).select(
        F.lit("top_families").alias("section"),
        F.format_string("%02d %s", "rank", "family").alias("key"),
        F.lit("total_sales").alias("measure"), F.col("total_sales").alias("value"))
    box = weekday_box_stats(spark, folder)
    measures = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]
    box_long = box.select(
        F.lit("weekday_box").alias("section"), F.col("weekday_label").alias("key"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"),
                                     F.col(m).cast("double").alias("value"))
                            for m in measures])).alias("mv")).select(
        "section", "key", "mv.measure", "mv.value")
    out = weekday_box_outliers(spark, folder).select(
        F.lit("outlier_days").alias("section"), F.col("date").cast("string").alias("key"),
        F.col("side").alias("measure"), F.col("total_sales").alias("value"))
    return daily.unionByName(top).unionByName(box_long).unionByName(out)


CLEAN_SALES_CTE = """
clean AS (
  SELECT id, date, store_nbr, family, sales, onpromotion FROM (
    SELECT *, row_number() OVER (PARTITION BY store_nbr, family, date ORDER BY id DESC) AS rn
    FROM store_sales) WHERE rn = 1)
"""

SALES_CLEAN_SQL = f"WITH {CLEAN_SALES_CTE} SELECT * FROM clean"

DAILY_TOTALS_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT date, sum(sales) AS total_sales, CAST(count(*) AS BIGINT) AS n_rows
FROM clean GROUP BY date"""

FAMILY_TOTALS_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT family, sum(sales) AS total_sales, CAST(count(DISTINCT store_nbr) AS BIGINT) AS n_series
FROM clean GROUP BY family"""

TOP_K_TOTALS_SQL = f"""WITH {CLEAN_SALES_CTE},
t AS (SELECT family, sum(sales) AS total_sales FROM clean GROUP BY family)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, family) AS INTEGER) AS rank,
       family, total_sales
FROM t WHERE total_sales IS NOT NULL
ORDER BY total_sales DESC, family LIMIT 10"""

WEEKDAY_DAILY_TOTALS_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT date, strftime(date, '%a') AS weekday_label,
       CAST(dayofweek(date) + 1 AS INTEGER) AS weekday_order, sum(sales) AS total_sales
FROM clean GROUP BY date"""

DATE_COVERAGE_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT store_nbr, family, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT date) AS BIGINT) AS n_days,
       min(date) <= DATE '2016-04-17' AND DATE '2016-04-17' <= max(date) AS covers_event
FROM clean GROUP BY store_nbr, family"""

LAST_LEVEL_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT store_nbr, family, max(date) AS last_date,
       arg_max_null(sales, date) AS last_sales,
       arg_max(sales, date) FILTER (WHERE sales IS NOT NULL) AS last_nonnull_sales
FROM clean GROUP BY store_nbr, family"""

DISTINCT_STORES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_id, store_nbr) AS INTEGER) AS appearance,
       store_nbr, first_id
FROM (SELECT store_nbr, min(id) AS first_id FROM store_sales
      WHERE family = 'GROCERY STAPLES' GROUP BY store_nbr)"""

SERIES_SLICE_SINCE_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS position, sales
FROM clean
WHERE family = 'GROCERY STAPLES' AND date >= DATE '2016-01-01'
  AND store_nbr = (SELECT min(store_nbr) FROM clean)"""

WEEKDAY_BOX_CTES = f"""{CLEAN_SALES_CTE},
d AS (SELECT date, sum(sales) AS total_sales FROM clean GROUP BY date),
v AS (SELECT strftime(date, '%a') AS weekday_label, CAST(dayofweek(date) + 1 AS INTEGER) AS weekday_order,
             total_sales FROM d WHERE total_sales IS NOT NULL),
q AS (SELECT weekday_label, weekday_order, CAST(count(*) AS BIGINT) AS n,
             quantile_cont(total_sales, 0.25) AS q1, quantile_cont(total_sales, 0.5) AS median,
             quantile_cont(total_sales, 0.75) AS q3
      FROM v GROUP BY weekday_label, weekday_order),
w AS (SELECT q.*, least(q1, (SELECT min(total_sales) FROM v WHERE v.weekday_order = q.weekday_order
                     AND total_sales >= q1 - 1.5 * (q3 - q1))) AS lower_whisker,
                  greatest(q3, (SELECT max(total_sales) FROM v WHERE v.weekday_order = q.weekday_order
                     AND total_sales <= q3 + 1.5 * (q3 - q1))) AS upper_whisker
      FROM q)"""

WEEKDAY_BOX_STATS_SQL = f"""WITH {WEEKDAY_BOX_CTES}
SELECT w.*, (SELECT CAST(count(*) AS BIGINT) FROM v WHERE v.weekday_order = w.weekday_order
             AND (total_sales < lower_whisker OR total_sales > upper_whisker)) AS n_outliers
FROM w"""

WEEKDAY_BOX_OUTLIERS_SQL = f"""WITH {WEEKDAY_BOX_CTES}
SELECT v2.date, strftime(v2.date, '%a') AS weekday_label, v2.total_sales,
       CASE WHEN v2.total_sales < w.lower_whisker THEN 'low' ELSE 'high' END AS side
FROM d AS v2 JOIN w ON CAST(dayofweek(v2.date) + 1 AS INTEGER) = w.weekday_order
WHERE v2.total_sales < w.lower_whisker OR v2.total_sales > w.upper_whisker"""

STREAM_DAILY_TOTALS_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT date, family, sum(sales) AS total_sales,
       CAST(count(DISTINCT store_nbr) AS BIGINT) AS n_stores,
       CAST(count(*) FILTER (WHERE sales IS NULL) AS BIGINT) AS n_missing
FROM clean GROUP BY date, family"""
