"""Checks of the stored tables before a study: spellings, repeats, corrections, reference gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillstat.operators import quality
from quillstat.sources import read_table


def family_spelling_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored family spelling, its usual spelling and the rows it covers."""
    return quality.spelling_map(read_table(spark, folder, "store_sales"), "family").select(
        "spelling", "usual_spelling", "n_rows")


def sales_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What cleaning removes per store and family, and which family names are misspelt."""
    return quality.quality_audit(read_table(spark, folder, "store_sales"))


def store_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's missing reference rows, missing sales and holidays lost to spelling."""
    return quality.reference_audit(*(read_table(spark, folder, name) for name in
                                     ("store_sales", "store_info", "holiday_events")))


FAMILY_SPELLING_MAP_SQL = """
SELECT family AS spelling,
  first_value(family) OVER (PARTITION BY lower(rtrim(family, ' ')) ORDER BY n DESC, family) AS usual_spelling,
  n AS n_rows
FROM (SELECT family, count(*) AS n FROM store_sales GROUP BY family)"""

SALES_QUALITY_AUDIT_SQL = f"""
WITH names AS ({FAMILY_SPELLING_MAP_SQL}),
raw AS (SELECT store_nbr, usual_spelling, family, count(*) AS n
        FROM store_sales JOIN names ON family = spelling GROUP BY ALL),
once AS (SELECT DISTINCT store_nbr, family, date, id, sales, onpromotion FROM store_sales),
days AS (SELECT store_nbr, family, date, count(*) AS n FROM once GROUP BY ALL),
kept AS (SELECT store_nbr, family, sum(n) AS n_once, count(*) AS n_clean FROM days GROUP BY ALL)
SELECT store_nbr, usual_spelling AS family, CAST(sum(n) AS BIGINT) AS n_rows,
  CAST(sum(n - n_once) AS BIGINT) AS n_repeats, CAST(sum(n_once - n_clean) AS BIGINT) AS n_corrections,
  CAST(sum(n_clean) AS BIGINT) AS n_clean,
  count(*) FILTER (WHERE family <> usual_spelling) AS n_odd_spellings,
  CAST(coalesce(sum(n) FILTER (WHERE family <> usual_spelling), 0) AS BIGINT) AS n_odd_rows
FROM raw JOIN kept USING (store_nbr, family) GROUP BY store_nbr, usual_spelling"""

STORE_REFERENCE_AUDIT_SQL = """
WITH stores AS (SELECT store_nbr FROM store_info UNION SELECT store_nbr FROM store_sales),
days AS (SELECT store_nbr, count(*) AS n FROM (SELECT DISTINCT store_nbr, family, date FROM store_sales) GROUP BY 1),
places AS (
  SELECT store_nbr, 'Regional' AS locale, state AS place FROM store_info
  UNION SELECT store_nbr, 'Local', city FROM store_info),
found AS (
  SELECT store_nbr, date, true AS exact FROM stores, holiday_events WHERE locale = 'National' AND NOT transferred
  UNION ALL
  SELECT store_nbr, date, place = locale_name FROM places JOIN holiday_events USING (locale)
  WHERE NOT transferred AND lower(rtrim(place, ' ')) = lower(rtrim(locale_name, ' '))),
dated AS (SELECT store_nbr, date, bool_or(exact) AS exact FROM found GROUP BY 1, 2),
holidays AS (SELECT store_nbr, count(*) FILTER (WHERE exact) AS n, count(*) FILTER (WHERE NOT exact) AS lost
             FROM dated GROUP BY 1)
SELECT store_nbr, store_nbr IN (SELECT store_nbr FROM store_info) AS in_store_info,
  coalesce(days.n, 0) AS n_sales_days, coalesce(holidays.n, 0) AS n_holidays, coalesce(lost, 0) AS n_holidays_lost
FROM stores LEFT JOIN days USING (store_nbr) LEFT JOIN holidays USING (store_nbr)"""
