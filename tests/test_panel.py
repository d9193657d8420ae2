"""Panel features and grouped trend fits on small built series."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
from quillstat.operators import timeseries as ts

D0 = dt.date(2016, 3, 1)


def day(i):
    return D0 + dt.timedelta(days=i - 1)


def test_spine_fill_and_calendar_lag(spark):
    hist = spark.createDataFrame(
        [(1, "A", day(1), 10.0), (1, "A", day(2), 20.0), (1, "A", day(4), 40.0)],
        "store_nbr bigint, family string, date date, sales double")
    fut = spark.createDataFrame([(1, "A", day(i)) for i in (5, 6, 7)],
                                "store_nbr bigint, family string, date date")
    spine = ts.densify(hist, fut).orderBy("date").collect()
    assert [r.sales_filled for r in spine] == [10, 20, 20, 40, 40, 40, 40]
    assert [r.observed for r in spine] == [True, True, False, True, False, False, False]
    lag = ts.with_lag(hist, fut, 2).orderBy("date").collect()
    assert [(r.date, r.lag_value) for r in lag] == [
        (day(1), 0.0), (day(2), 0.0), (day(4), 20.0), (day(5), 20.0), (day(6), 40.0),
        (day(7), 40.0)]
    assert [r.lag_value for r in ts.spine_lag(ts.densify(hist, fut), 2)
            .orderBy("date").collect()] == [0.0, 0.0, 20.0, 20.0, 40.0, 40.0]


def test_recency_weights(spark):
    rows = spark.createDataFrame(
        [(1, "A", day(1)), (1, "A", day(3)), (1, "A", day(9)), (2, "A", day(1))],
        "store_nbr bigint, family string, date date")
    got = {(r.store_nbr, r.date): r.weight for r in ts.recency_weights(rows).collect()}
    assert got == {(1, day(1)): 0.5, (1, day(3)): 1.0, (1, day(9)): 1.5, (2, day(1)): 0.5}


def test_weekday_and_payday(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 3),), (dt.date(2016, 2, 15),),
                                (dt.date(2016, 2, 28),), (dt.date(2016, 2, 29),),
                                (dt.date(2017, 1, 1),)], "date date")
    got = df.select("date", ts.weekday_index(F.col("date")).alias("wd"),
                    ts.payday_flag(F.col("date")).alias("pay"),
                    ts.new_year_flag(F.col("date")).alias("ny")).orderBy("date").collect()
    assert got[0].wd == 6
    assert [r.pay for r in got[1:4]] == [1, 0, 1]
    assert got[4].ny == 1 and got[0].ny == 0


def _certificate(y, x, w, lam, trend_vals, fitted):
    r = w * (y - fitted)
    u = np.cumsum(r)
    steps = np.abs(np.diff(trend_vals)) > 1e-7
    parts = [abs(u[-1]), max(np.max(np.abs(u[:-1])) - lam, 0.0),
             np.max(np.abs(x.T @ r))]
    if steps.any():
        parts.append(np.max(np.abs(u[:-1][steps] + lam * np.sign(np.diff(trend_vals)[steps]))))
    return max(parts) / lam
