"""The panel study: features, trend fits, forecasts and smoothers of sales series.

History is the cleaned sales table from a cut date on; the future frame
holds the days to forecast.  A series is (store_nbr, family as stored).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillstat.operators import fit_store, smoothing, timeseries as ts, trend, trend_studies as studies
from quillstat.operators.sales import SERIES, by_series, distinct_stores, sales_clean
from quillstat.operators.scalar import attach_row
from quillstat.session import fresh_path, materialize
from quillstat.sources import read_table

DEFAULT_FAMILY = "GROCERY STAPLES"
DEFAULT_CUT = "2016-01-01"
DEFAULT_LAMBDA = 2000.0
LAG_DAYS = 16
# Trend penalties compared by held-out forecast error.
PENALTIES = (2.0, 20.0, 200.0, 2000.0, 20000.0)


def _history(spark, folder, cut=DEFAULT_CUT, family=None) -> DataFrame:
    return sales_clean(read_table(spark, folder, "store_sales"), cut, family)


def _future(spark, folder, family=None) -> DataFrame:
    fut = read_table(spark, folder, "sales_future")
    if family is not None:
        fut = fut.filter(F.col("family") == F.lit(family))
    return fut


def _dims(spark, folder):
    return read_table(spark, folder, "store_info"), read_table(spark, folder, "holiday_events")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar regressors for every date of the history and the forecast frame."""
    dates = (read_table(spark, folder, "store_sales").select("date")
             .unionByName(read_table(spark, folder, "sales_future").select("date")))
    return ts.calendar_features(dates)


def calendar_densify(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Gap-free daily spine of every series with observed / future flags and filled sales."""
    return ts.densify(_history(spark, folder, cut), _future(spark, folder))


def calendar_lag(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT,
                 lag: int = LAG_DAYS) -> DataFrame:
    """Sales ``lag`` calendar days earlier for each history and future day of each series."""
    hist = _history(spark, folder, cut).select(*SERIES, "date", "sales")
    fut = _future(spark, folder).select(*SERIES, "date")
    return ts.with_lag(hist, fut, lag).select(*SERIES, "date", "is_future", "lag_value")


def holiday_scope_join(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct holiday dates of every store under national, regional and local scope."""
    stores, holidays = _dims(spark, folder)
    return ts.holiday_scope(stores, holidays)


def holiday_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned sales day marked 1 if its date is a holiday for its store."""
    stores, holidays = _dims(spark, folder)
    rows = sales_clean(read_table(spark, folder, "store_sales")).select(*SERIES, "date")
    return ts.with_holiday_flag(rows, stores, holidays).select(*SERIES, "date", "is_holiday")


def enrich_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned sales day with its store's city, state, type and cluster."""
    stores, _ = _dims(spark, folder)
    rows = sales_clean(read_table(spark, folder, "store_sales")).select(
        *SERIES, "date", "sales")
    return ts.enrich_stores(rows, stores).select(
        "store_nbr", "family", "date", "sales", "city", "state", "type", "cluster")


def recency_weights(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Fit weights rising from 0.5 to 1.5 with row position in each series."""
    rows = _history(spark, folder, cut).filter(F.col("sales").isNotNull())
    return ts.recency_weights(rows).select(*SERIES, "date", "weight")


def design(spark: SparkSession, folder: str, family: str | None = DEFAULT_FAMILY,
           cut: str = DEFAULT_CUT, max_stores: int | None = None) -> DataFrame:
    """Design rows of one family's series, or of all with ``family=None``.

    ``max_stores`` keeps the family's first few stores, for a quick trial.
    """
    stores, holidays = _dims(spark, folder)
    history = _history(spark, folder, cut, family)
    if max_stores is not None:
        if family is None:
            raise ValueError("max_stores needs a family")
        first = distinct_stores(read_table(spark, folder, "store_sales"), family, max_stores)
        history = history.join(F.broadcast(first.select("store_nbr")), "store_nbr", "left_semi")
    return ts.design_rows(history, _future(spark, folder, family), stores, holidays, LAG_DAYS)


def trend_design_matrix(spark: SparkSession, folder: str, family: str = DEFAULT_FAMILY,
                        cut: str = DEFAULT_CUT) -> DataFrame:
    """The 14-regressor design rows of one family's series, history and future days."""
    return design(spark, folder, family, cut)


def panel_fit(spark: SparkSession, folder: str, family: str | None = DEFAULT_FAMILY,
              cut: str = DEFAULT_CUT, lam: float = DEFAULT_LAMBDA,
              max_stores: int | None = None) -> DataFrame:
    """Trend fit of every series (one family, or all with ``family=None``)."""
    return trend.fit_panel(design(spark, folder, family, cut, max_stores), lam)


def _decomposition(spark, folder, fit) -> DataFrame:
    stores, _ = _dims(spark, folder)
    rows = trend.fit_rows(fit).select(*SERIES, "date", "sales", "pred_sales",
                                      "trend_component")
    return ts.enrich_stores(rows, stores).select(
        "date", "store_nbr", "sales", "pred_sales", "trend_component", "family",
        "city", "state", "type", "cluster")


def panel_decomposition(spark: SparkSession, folder: str, family: str = DEFAULT_FAMILY,
                        cut: str = DEFAULT_CUT, lam: float = DEFAULT_LAMBDA,
                        max_stores: int | None = None) -> DataFrame:
    """Actual, fitted and trend of every store's series of one family, with geography.

    ``max_stores`` fits the family's first few stores only.
    """
    return _decomposition(spark, folder, panel_fit(spark, folder, family, cut, lam, max_stores))


def panel_decomposition_all(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT,
                            lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """The panel decomposition of every series of every family, fitted independently."""
    return _decomposition(spark, folder, panel_fit(spark, folder, None, cut, lam))


def family_forecast(spark: SparkSession, folder: str, family: str = DEFAULT_FAMILY,
                    cut: str = DEFAULT_CUT, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Forecast of each future day of one family: last trend plus effects, floored at 0."""
    return trend.forecasts(panel_fit(spark, folder, family, cut, lam))


def forecast_frame(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT,
                   lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Forecast sales of every future row with its id and series; 0 where the series has no fit rows."""
    fc = trend.forecasts(trend.fit_panel(design(spark, folder, None, cut), lam, only_future=True))
    fut = read_table(spark, folder, "sales_future").select("id", *SERIES, "date")
    return (fut.join(fc, SERIES + ["date"], "left")
            .select("id", *SERIES, "date", F.coalesce(F.col("forecast"), F.lit(0.0)).alias("sales")))


SUBMISSION_SCHEMA = T.StructType([T.StructField("id", T.LongType()),
                                  T.StructField("sales", T.DoubleType())])


def write_submission(df: DataFrame, path: str) -> None:
    """Write (id, sales) as headed CSV files into the folder ``path``."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def forecast_submission(spark: SparkSession, folder: str, out_path: str | None = None,
                        cut: str = DEFAULT_CUT, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Forecast every future row, write the (id, sales) CSV and return what was written."""
    path = out_path or fresh_path(spark, "submission")
    write_submission(forecast_frame(spark, folder, cut, lam).select("id", "sales"), path)
    return spark.read.option("header", True).schema(SUBMISSION_SCHEMA).csv(path)


def _held_out_design(spark, folder, horizon, cut) -> tuple[DataFrame, DataFrame]:
    """Design rows with the last ``horizon`` history days as the future, and those days' sales."""
    stores, holidays = _dims(spark, folder)
    last = read_table(spark, folder, "store_sales").agg(F.max("date").alias("_last"))
    rows = attach_row(_history(spark, folder, cut), last)
    known = F.col("date") <= F.date_sub("_last", horizon)
    held_out = rows.filter(~known).drop("_last")
    return ts.design_rows(rows.filter(known).drop("_last"), held_out, stores, holidays, LAG_DAYS), held_out


def forecast_backtest(spark: SparkSession, folder: str, horizon: int = LAG_DAYS,
                      cut: str = DEFAULT_CUT, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Mean absolute error per series and family when the last ``horizon`` days are forecast.

    The held-out days reach neither the fit nor the lagged sales.
    """
    design_rows, held_out = _held_out_design(spark, folder, horizon, cut)
    return trend.forecast_errors(trend.forecasts(trend.fit_panel(design_rows, lam, only_future=True)), held_out)


def forecast_ranges(spark: SparkSession, folder: str, runs: int = 4, horizon: int = LAG_DAYS,
                    cut: str = DEFAULT_CUT, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Forecast of each family per store, state and overall, with a low and a high value.

    The panel is refitted ``runs`` times, each time with ``horizon`` more of the latest
    days unseen, and forecasts the next ``horizon`` days.  The errors of these forecasts,
    added up per store, state and overall, give each total's range.
    """
    stores, holidays = _dims(spark, folder)
    last = read_table(spark, folder, "store_sales").agg(F.max("date").alias("_last"))
    asked = _future(spark, folder).select(*SERIES).distinct()
    history = materialize(attach_row(_history(spark, folder, cut), last)
                          .join(asked, SERIES, "left_semi"), "ranges-history")
    errors = []
    for run in range(runs):
        end = F.date_sub("_last", run * horizon)
        known = history.filter(F.col("date") <= F.date_sub(end, horizon))
        unseen = history.filter((F.col("date") > F.date_sub(end, horizon)) & (F.col("date") <= end))
        fit = trend.fit_panel(ts.design_rows(known, unseen, stores, holidays, LAG_DAYS), lam)
        errors.append(unseen.filter(F.col("sales").isNotNull()).join(trend.forecasts(fit), [*SERIES, "date"])
                      .select(*SERIES, "date", (F.col("sales") - F.col("forecast")).alias("error")))
    return studies.ranges_from_errors(
        ts.enrich_stores(forecast_frame(spark, folder, cut, lam), stores),
        ts.enrich_stores(reduce(DataFrame.unionByName, errors), stores))


def trend_penalty_search(spark: SparkSession, folder: str, penalties: Sequence[float] = PENALTIES,
                         horizon: int = LAG_DAYS, cut: str = DEFAULT_CUT) -> DataFrame:
    """Held-out forecast error per family and trend penalty, each family's best one marked."""
    return studies.penalty_errors(*_held_out_design(spark, folder, horizon, cut), penalties)


def sales_drivers(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT,
                  lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Units that promotions, paydays and holidays added to every series."""
    return trend.driver_units(design(spark, folder, None, cut), ts.REGRESSORS, lam)


def panel_refresh(spark: SparkSession, folder: str, late_ids: int = 20, cut: str = DEFAULT_CUT,
                  lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Keep a store of fits over two deliveries: all sales rows but the latest, then those.

    The second delivery holds the rows with the ``late_ids`` largest distinct ids and
    refits only the series that it changes.  One row per fitted series.
    """
    sales = read_table(spark, folder, "store_sales")
    late = [r["id"] for r in sales.select("id").distinct().orderBy(F.desc("id")).limit(late_ids).collect()]
    is_late = F.col("id") >= F.lit(min(late, default=0))
    path, refresh = fresh_path(spark, "fit-store"), ""
    for delivery in (sales.where(~is_late), sales.where(is_late)):
        refresh = fit_store.refresh_fits(delivery, path, _future(spark, folder), *_dims(spark, folder), cut, lam, LAG_DAYS)
    return fit_store.refresh_report(spark, path, refresh)


def sales_anomalies(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT,
                    lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Days on which a series sold far more or less than its fitted model explains."""
    return studies.unusual_days(trend.fit_rows(panel_fit(spark, folder, None, cut, lam)))


def event_trend_shift(spark: SparkSession, folder: str, event_date: str = "2016-04-16", window: int = 28,
                      level: str | None = None, target: str | None = None,
                      family: str = DEFAULT_FAMILY) -> DataFrame:
    """Fitted trend before and after a dated event per store, per state and overall."""
    return studies.event_shift(panel_decomposition(spark, folder, family), event_date, window, level, target)


def hierarchy_totals(spark: SparkSession, folder: str, family: str = DEFAULT_FAMILY,
                     cut: str = DEFAULT_CUT, lam: float = DEFAULT_LAMBDA, level: str | None = None,
                     target: str | None = None) -> DataFrame:
    """Daily actual, fitted and trend totals at store, state and overall level."""
    return trend.hierarchy_totals(panel_decomposition(spark, folder, family, cut, lam), level, target)


def trend_total_variation(spark: SparkSession, folder: str, family: str = DEFAULT_FAMILY,
                          cut: str = DEFAULT_CUT, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Per fitted series: total variation of the trend and its number of segments."""
    rows = trend.fit_rows(panel_fit(spark, folder, family, cut, lam))
    return trend.total_variation(rows)


def fit_diagnostics(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT,
                    lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Per series of the all-family fit: size, objective, violation and convergence."""
    return trend.diagnostics(panel_fit(spark, folder, None, cut, lam))


def _smoother_rows(spark, folder, cut=DEFAULT_CUT) -> DataFrame:
    return sales_clean(by_series(read_table(spark, folder, "store_sales")), cut).filter(F.col("sales").isNotNull())


def fused_first_knot(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Per series, the penalty at which the fused smoother first splits it in two."""
    return smoothing.first_knot(_smoother_rows(spark, folder, cut))


def fused_knot_path(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Per series, every penalty at which its fused-lasso path changes, largest first."""
    return smoothing.knot_paths(_smoother_rows(spark, folder, cut))


def fused_smooth(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT,
                 k: int = 30) -> DataFrame:
    """Piecewise-constant smoothing of every series at the k-th knot of its path."""
    return smoothing.smooth_all(_smoother_rows(spark, folder, cut), k, lasso=False).select(
        *SERIES, "date", "sales", "fused", "used_knot")


def lasso_smooth(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT,
                 k: int = 30) -> DataFrame:
    """Lasso smoothing (identity design with intercept) of every series, k-th grid penalty."""
    return smoothing.lasso_smooth(_smoother_rows(spark, folder, cut), k)


def smoother_comparison(spark: SparkSession, folder: str, family: str = DEFAULT_FAMILY,
                        since: str = DEFAULT_CUT, store_nbr: int | None = None,
                        k: int = 30) -> DataFrame:
    """Original, fused and lasso values of one series since a start date."""
    from quillstat.operators.sales import series_slice
    sales = read_table(spark, folder, "store_sales")
    one = series_slice(sales, family, since, store_nbr).filter(F.col("sales").isNotNull())
    one = one.select(F.lit(0).cast("bigint").alias("store_nbr"),
                     F.lit(family).alias("family"), "date", "sales")
    return smoothing.smooth_all(one, k).select(
        "date", F.col("sales").alias("original"), "fused", "lasso")


CALENDAR_FEATURES_SQL = """
WITH d AS (SELECT date FROM store_sales UNION SELECT date FROM sales_future)
SELECT date, CAST(isodow(date) - 1 AS INTEGER) AS weekday,
  CAST(isodow(date) = 1 AS INTEGER) AS mon, CAST(isodow(date) = 2 AS INTEGER) AS tue,
  CAST(isodow(date) = 3 AS INTEGER) AS wed, CAST(isodow(date) = 4 AS INTEGER) AS thu,
  CAST(isodow(date) = 5 AS INTEGER) AS fri, CAST(isodow(date) = 6 AS INTEGER) AS sat,
  CAST(isodow(date) = 7 AS INTEGER) AS sun,
  CAST(day(date) = 15 OR date = last_day(date) AS INTEGER) AS is_payday,
  sin(2 * pi() * dayofyear(date) / 365.25) AS sin_year,
  cos(2 * pi() * dayofyear(date) / 365.25) AS cos_year,
  CAST(dayofyear(date) = 1 AS INTEGER) AS is_new_year
FROM d"""

_CLEAN = """clean AS (
  SELECT id, date, store_nbr, family, sales, onpromotion FROM (
    SELECT *, row_number() OVER (PARTITION BY store_nbr, family, date ORDER BY id DESC) AS rn
    FROM store_sales) WHERE rn = 1)"""

HOLIDAY_SCOPE_JOIN_SQL = """
SELECT DISTINCT s.store_nbr, h.date
FROM store_info s JOIN holiday_events h
  ON NOT h.transferred AND (h.locale = 'National'
     OR (h.locale = 'Regional' AND h.locale_name = s.state)
     OR (h.locale = 'Local' AND h.locale_name = s.city))"""

HOLIDAY_FLAG_SQL = f"""
WITH {_CLEAN},
nat AS (SELECT DISTINCT date FROM holiday_events WHERE NOT transferred AND locale = 'National'),
sh AS ({HOLIDAY_SCOPE_JOIN_SQL})
SELECT c.store_nbr, c.family, c.date,
  CAST(EXISTS (SELECT 1 FROM sh WHERE sh.store_nbr = c.store_nbr AND sh.date = c.date)
       OR EXISTS (SELECT 1 FROM nat WHERE nat.date = c.date) AS INTEGER) AS is_holiday
FROM clean c"""

ENRICH_STORES_SQL = f"""
WITH {_CLEAN}
SELECT c.store_nbr, c.family, c.date, c.sales, s.city, s.state, s.type, s.cluster
FROM clean c LEFT JOIN store_info s ON c.store_nbr = s.store_nbr"""

RECENCY_WEIGHTS_SQL = f"""
WITH {_CLEAN},
f AS (SELECT store_nbr, family, date,
        row_number() OVER (PARTITION BY store_nbr, family ORDER BY date) AS i,
        count(*) OVER (PARTITION BY store_nbr, family) AS n
      FROM clean WHERE date >= DATE '2016-01-01' AND sales IS NOT NULL)
SELECT store_nbr, family, date,
  CASE WHEN n = 1 THEN 0.5 ELSE 0.5 + (i - 1) / (n - 1) END AS weight
FROM f"""

_SPINE = f"""{_CLEAN},
h AS (SELECT * FROM clean WHERE date >= DATE '2016-01-01'),
b AS (SELECT h.store_nbr, h.family, min(h.date) AS lo,
        greatest(max(h.date), coalesce((SELECT max(f.date) FROM sales_future f
          WHERE f.store_nbr = h.store_nbr AND f.family = h.family), max(h.date))) AS hi
      FROM h GROUP BY h.store_nbr, h.family),
sp AS (SELECT store_nbr, family, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date
       FROM b),
j AS (SELECT sp.store_nbr, sp.family, sp.date, h.date IS NOT NULL AS observed,
        f.date IS NOT NULL AS is_future, h.sales
      FROM sp LEFT JOIN h USING (store_nbr, family, date)
      LEFT JOIN sales_future f USING (store_nbr, family, date)),
spine AS (SELECT store_nbr, family, date, observed, is_future,
  coalesce(last_value(sales IGNORE NULLS) OVER (PARTITION BY store_nbr, family ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS sales_filled FROM j)"""

CALENDAR_DENSIFY_SQL = f"WITH {_SPINE} SELECT * FROM spine"

CALENDAR_LAG_SQL = f"""WITH {_SPINE}
SELECT store_nbr, family, date, is_future,
  coalesce(lag(sales_filled, 16) OVER (PARTITION BY store_nbr, family ORDER BY date), 0.0) AS lag_value
FROM spine QUALIFY observed OR is_future"""

FUSED_FIRST_KNOT_SQL = f"""
WITH {_CLEAN},
r AS (SELECT store_nbr, family, date, sales,
        row_number() OVER w AS j, count(*) OVER p AS n,
        sum(sales) OVER w - row_number() OVER w * avg(sales) OVER p AS c
      FROM clean WHERE date >= DATE '2016-01-01' AND sales IS NOT NULL
      WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             p AS (PARTITION BY store_nbr, family))
SELECT store_nbr, family, CAST(max(n) AS BIGINT) AS n_rows,
  max(abs(c)) FILTER (WHERE j < n) AS first_knot,
  arg_min(date, (-abs(c), date)) FILTER (WHERE j < n) AS split_after
FROM r GROUP BY store_nbr, family"""
