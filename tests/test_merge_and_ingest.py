"""Keyed merges, streamed totals, CSV quarantine, frequencies and the forecast backtest on rows made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from quillstat.operators.profile import value_frequencies
from quillstat.plans.panel import forecast_backtest

DAY = dt.date(2016, 1, 2)
OLD = [(1, DAY, 1, "A", 5.0, 0), (2, DAY, 2, "A", 7.0, 0), (3, dt.date(2016, 1, 3), 1, "A", None, 1)]
NEW = [(4, DAY, 1, "A", 6.0, 0), (5, dt.date(2016, 1, 4), 1, "B", 1.0, None)]
LATEST = {OLD[1], OLD[2], *NEW}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_frequencies_of_few_and_many_levels(spark):
    df = spark.range(42).select(
        (F.col("id") % 20).cast("int").alias("few"), (F.col("id") % 21 * 12345678.0).alias("many"),
        F.when(F.col("id") < 2, " ").otherwise("x").alias("text"))
    got = {(r.column_name, r.kind, r["rank"]): (r.value, r.frequency, r.proportion)
           for r in value_frequencies(df).collect()}
    assert len(got) == 20 + 10 + 1
    assert got["few", "freq", 1] == ("0", 3, 3 / 42) and got["text", "freq", 1] == ("x", 40, 1.0)
    assert got["many", "lowest", 2] == ("12345678.0", 2, None)
    assert got["many", "highest", 1] == ("246913560.0", 2, None)
