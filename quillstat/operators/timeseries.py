"""Calendar, holiday and lag features for panels of daily series.

A series is ``(store_nbr, family)``.  All per-series steps use windows
partitioned by that key, so they share one exchange with the sales dedupe
and with the grouped fit that follows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillstat.operators.sales import SERIES
from quillstat.operators.scalar import broadcast_if_small

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
# Regressor order of the trend model's design rows.
REGRESSORS = WEEKDAYS + ["onpromotion", "is_payday", "is_holiday", "sin_year", "cos_year",
                         "is_new_year", "lag_value"]


def weekday_index(date: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(date)


def payday_flag(date: Column) -> Column:
    """1 on the 15th and on the last day of the month."""
    return ((F.dayofmonth(date) == 15) | (date == F.last_day(date))).cast("int")


def fourier_terms(date: Column) -> tuple[Column, Column]:
    """sin and cos of 2 pi d / 365.25, d the day of year (1 January = 1)."""
    angle = F.lit(2 * math.pi) * F.dayofyear(date) / F.lit(365.25)
    return F.sin(angle), F.cos(angle)


def new_year_flag(date: Column) -> Column:
    return (F.dayofyear(date) == 1).cast("int")


def calendar_columns(date: Column) -> list[Column]:
    """weekday, seven indicators, payday, sin/cos of the year, new-year flag."""
    wd = weekday_index(date)
    sin_y, cos_y = fourier_terms(date)
    return ([wd.alias("weekday")]
            + [(wd == i).cast("int").alias(n) for i, n in enumerate(WEEKDAYS)]
            + [payday_flag(date).alias("is_payday"), sin_y.alias("sin_year"),
               cos_y.alias("cos_year"), new_year_flag(date).alias("is_new_year")])


def calendar_features(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Calendar regressors for each distinct date of ``dates``."""
    d = dates.select(F.col(date_col).alias("date")).distinct()
    return d.select("date", *calendar_columns(F.col("date")))


def _applicable(holidays: DataFrame) -> DataFrame:
    return holidays.filter(~F.col("transferred"))


def holiday_scope(stores: DataFrame, holidays: DataFrame) -> DataFrame:
    """Distinct (store_nbr, date) holidays of every store.

    An event applies when it is not transferred and is National, or Regional
    with locale_name equal to the store's state, or Local with locale_name
    equal to its city (exact text).  Each store is expanded to its three
    scope keys and matched by an equi-join; event rows are reduced to
    distinct (scope, name, date) first so repeated events cannot multiply.
    """
    events = (_applicable(holidays)
              .select(F.col("locale").alias("scope"),
                      F.when(F.col("locale") == "National", F.lit(""))
                      .otherwise(F.col("locale_name")).alias("name"), "date")
              .filter(F.col("scope").isin("National", "Regional", "Local"))
              .distinct())
    keys = stores.select("store_nbr", F.explode(F.array(
        F.struct(F.lit("National").alias("scope"), F.lit("").alias("name")),
        F.struct(F.lit("Regional").alias("scope"), F.col("state").alias("name")),
        F.struct(F.lit("Local").alias("scope"), F.col("city").alias("name")))).alias("k")
    ).select("store_nbr", "k.scope", "k.name").filter(F.col("name").isNotNull())
    return (keys.join(broadcast_if_small(events), ["scope", "name"])
            .select("store_nbr", "date").distinct())


def with_holiday_flag(rows: DataFrame, stores: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` (0/1) to rows keyed by store_nbr and date.

    National dates are bounded by the calendar and broadcast; regional and
    local sets are matched through the store's state and city.  All three
    sides are distinct, so no row is repeated.  Stores missing from
    ``stores`` get national holidays only.
    """
    ev = _applicable(holidays)
    nat = (ev.filter(F.col("locale") == "National").select("date").distinct()
           .withColumn("_nat", F.lit(1)))
    reg = (ev.filter(F.col("locale") == "Regional")
           .select(F.col("locale_name").alias("_state"), "date").distinct()
           .withColumn("_reg", F.lit(1)))
    loc = (ev.filter(F.col("locale") == "Local")
           .select(F.col("locale_name").alias("_city"), "date").distinct()
           .withColumn("_loc", F.lit(1)))
    geo = stores.select("store_nbr", F.col("city").alias("_city"),
                        F.col("state").alias("_state"))
    out = (rows.join(broadcast_if_small(geo), "store_nbr", "left")
           .join(F.broadcast(nat), "date", "left")
           .join(broadcast_if_small(reg), ["_state", "date"], "left")
           .join(broadcast_if_small(loc), ["_city", "date"], "left"))
    flag = (F.coalesce(F.col("_nat"), F.col("_reg"), F.col("_loc")).isNotNull()).cast("int")
    return out.withColumn("is_holiday", flag).drop("_nat", "_reg", "_loc", "_city", "_state")


def enrich_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Left-join city, state, type and cluster; unknown stores keep null geography."""
    geo = stores.select("store_nbr", "city", "state", "type", "cluster")
    return rows.join(broadcast_if_small(geo), "store_nbr", "left")


def recency_weights(fit_rows: DataFrame) -> DataFrame:
    """Weights rising linearly from 0.5 to 1.5 with row position in each series.

    Positions count rows, not days; a series of one row gets 0.5.
    """
    w = Window.partitionBy(*SERIES).orderBy("date")
    return fit_rows.withColumn("weight", F.lit(0.5) + F.percent_rank().over(w))


def with_lag(history: DataFrame, future: DataFrame, lag: int = 16) -> DataFrame:
    """Design rows (history and future) with ``lag_value``: sales ``lag`` days earlier.

    The value on a day is the latest non-null history sales at or before it,
    0 before the series' first history day, so the lag reads the
    carried-forward daily spine without building it.  One window per series
    ends ``lag`` days before each row and carries the last value forward.

    Future rows of series without history are dropped.

    ``history`` and ``future`` share the columns store_nbr, family, date and
    any payload; ``history`` must also hold ``sales``.
    """
    cols = [c for c in history.columns if c not in SERIES + ["date"]]
    # Hash the (small) future frame by series like the cleaned history, so the
    # union keeps that partitioning and the per-series window needs no second
    # exchange of the history.
    fut = future.repartition(*SERIES)
    for c in cols:
        if c not in fut.columns:
            fut = fut.withColumn(c, F.lit(None).cast(history.schema[c].dataType))
    design = (history.withColumn("is_future", F.lit(False))
              .unionByName(fut.select(*history.columns).withColumn("is_future", F.lit(True))))
    known = F.when(~F.col("is_future"), F.col("sales"))
    until = (Window.partitionBy(*SERIES).orderBy(F.unix_date("date"))
             .rangeBetween(Window.unboundedPreceding, -lag))
    has_history = F.bool_or(~F.col("is_future")).over(Window.partitionBy(*SERIES))
    return (design.withColumn("lag_value", F.coalesce(F.last(known, ignorenulls=True).over(until), F.lit(0.0)))
            .withColumn("_has_history", has_history).filter("_has_history").drop("_has_history"))


def densify(history: DataFrame, future: DataFrame) -> DataFrame:
    """Gap-free daily spine per series with observed / is_future flags and filled sales.

    The spine runs from the first history day to the last future day (the
    last history day when the series has no future rows).  Spine days,
    history rows and future rows are unioned and one window per series
    carries the last non-null sales forward and marks which days were seen.
    """
    hist = history.select(*SERIES, "date", "sales")
    fut = future.select(*SERIES, "date").repartition(*SERIES)
    bounds = (hist.groupBy(*SERIES).agg(F.min("date").alias("lo"), F.max("date").alias("hmax"))
              .join(fut.groupBy(*SERIES).agg(F.max("date").alias("fmax")), SERIES, "left")
              .withColumn("hi", F.greatest("hmax", F.coalesce("fmax", "hmax"))))
    spine = bounds.select(*SERIES, F.explode(F.sequence("lo", "hi")).alias("date"),
                          F.lit(2).alias("_kind"), F.lit(None).cast("double").alias("sales"))
    fut_known = fut.join(bounds.select(*SERIES), SERIES, "left_semi")
    parts = (hist.withColumn("_kind", F.lit(0))
             .unionByName(fut_known.withColumn("_kind", F.lit(1))
                          .withColumn("sales", F.lit(None).cast("double")))
             .unionByName(spine))
    w = (Window.partitionBy(*SERIES).orderBy("date", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last_hist = F.max(F.when(F.col("_kind") == 0, F.col("date"))).over(w)
    last_fut = F.max(F.when(F.col("_kind") == 1, F.col("date"))).over(w)
    filled = F.coalesce(F.last(F.when(F.col("_kind") == 0, F.col("sales")),
                               ignorenulls=True).over(w), F.lit(0.0))
    return (parts.select(*SERIES, "date", "_kind",
                         (last_hist == F.col("date")).alias("observed"),
                         (last_fut == F.col("date")).alias("is_future"),
                         filled.alias("sales_filled"))
            .filter(F.col("_kind") == 2)
            .select(*SERIES, "date",
                    F.coalesce("observed", F.lit(False)).alias("observed"),
                    F.coalesce("is_future", F.lit(False)).alias("is_future"),
                    "sales_filled"))


def spine_lag(spine: DataFrame, lag: int = 16) -> DataFrame:
    """Sales ``lag`` calendar days earlier on a gap-free spine; 0 before its start."""
    w = Window.partitionBy(*SERIES).orderBy("date")
    return (spine.withColumn("lag_value", F.lag("sales_filled", lag, 0.0).over(w))
            .filter(F.col("observed") | F.col("is_future"))
            .select(*SERIES, "date", "is_future", "lag_value"))


def design_rows(history: DataFrame, future: DataFrame, stores: DataFrame,
                holidays: DataFrame, lag: int = 16) -> DataFrame:
    """The 14-regressor design row of every history and future day.

    ``history``: cleaned sales rows (date, store_nbr, family, sales,
    onpromotion) after the date cut; ``future``: the forecast frame.  Output
    columns: store_nbr, family, date, is_future, sales, x (array<double> in
    ``REGRESSORS`` order).  Missing promotions count as 0; no column is scaled.
    """
    hist = history.select(*SERIES, "date", "sales", "onpromotion")
    fut = future.select(*SERIES, "date", "onpromotion")
    rows = with_lag(hist, fut, lag)
    rows = with_holiday_flag(rows, stores, holidays)
    cal = calendar_columns(F.col("date"))
    rows = rows.select("*", *cal).withColumn(
        "onpromotion", F.coalesce(F.col("onpromotion"), F.lit(0)))
    x = F.array(*[F.col(c).cast("double") for c in REGRESSORS])
    return rows.select(*SERIES, "date", "is_future", "sales", x.alias("x"))
