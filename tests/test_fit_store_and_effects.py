"""Stored fits, sales drivers, separate effects and contradicted labels on rows made up here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from quillstat.operators.logistic import separate_effects
from quillstat.operators.sales import sales_clean

CUT, LAM = "2016-01-01", 50.0
DAYS = [dt.date(2016, 2, 1) + dt.timedelta(days=i) for i in range(60)]


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(3)
    sales = [(1000 * s + i, d, s, "A", float(20 * s + 5 * (i % 4 == 0) + (d.day == 15) * 8 + rng.integers(0, 3)), int(i % 4 == 0))
             for s in (1, 2, 3) for i, d in enumerate(DAYS)]
    future = spark.createDataFrame([(9000 + 10 * s + i, DAYS[-1] + dt.timedelta(days=i + 1), s, "A", 0)
                                    for s in (1, 2) for i in range(3)],
                                   "id bigint, date date, store_nbr bigint, family string, onpromotion int")
    stores = spark.createDataFrame([(s, "c", "s", "t", 1) for s in (1, 2, 3)],
                                   "store_nbr bigint, city string, state string, type string, cluster bigint")
    holidays = spark.createDataFrame([], "date date, type string, locale string, locale_name string, "
                                         "description string, transferred boolean")
    return sales, future, stores, holidays


def test_effects_are_the_optimum(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([np.ones(300), rng.integers(0, 2, 300), rng.normal(size=300) * 30, np.zeros(300)])
    y = (rng.random(300) < 1 / (1 + np.exp(-(x @ [0.5, -2.0, 0.1, 0])))).astype(int)
    rows = spark.createDataFrame([(int(v), *map(float, r)) for v, r in zip(y, x)],
                                 "y int, a double, b double, c double, d double")
    got = separate_effects(rows, "y", {n: F.col(n) for n in "abcd"}).collect()
    beta = np.array([r["coefficient"] for r in got])
    chance = 1 / (1 + np.exp(-x @ beta))
    assert np.abs(x.T @ (y - chance) - beta).max() < 1e-8
    information = (x * (chance * (1 - chance))[:, None]).T @ x + np.eye(4)
    assert np.allclose([r["std_error"] for r in got], np.sqrt(np.diag(np.linalg.inv(information))))
    assert np.allclose([r["odds_ratio"] for r in got], np.exp(beta)) and got[1]["n"] == x[:, 1].sum()
    empty = separate_effects(rows.limit(0), "y", {"a": F.col("a")}).first()
    assert tuple(empty) == ("a", 0.0, 1.0, 1.0, 0)
