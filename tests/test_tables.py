"""Operators on small made-up frames, including nulls, repeats and ties."""

import datetime as dt

import numpy as np
import pandas as pd

import pytest
from pyspark.sql import functions as F

from quillstat.functions.labels import count_rate_label, cut_bands, percent_label
from quillstat.functions.lists import parse_list_cell
from quillstat.operators import distribution as dist
from quillstat.operators import profile, sales, summaries

D = dt.date


def sales_rows(spark, rows):
    schema = "id bigint, date date, store_nbr bigint, family string, sales double, onpromotion int"
    return spark.createDataFrame(rows, schema)


def test_sales_clean_keeps_latest_correction(spark):
    rows = [
        (1, D(2016, 1, 1), 1, "A", 5.0, 0),
        (1, D(2016, 1, 1), 1, "A", 5.0, 0),      # exact repeat
        (9, D(2016, 1, 1), 1, "A", 7.0, None),   # late correction wins
        (2, D(2016, 1, 1), 1, "a", 1.0, 0),      # other spelling, own series
        (3, D(2016, 1, 2), 1, "A", None, 1),
        (4, D(2016, 1, 1), 2, "A", 2.0, 0),
    ]
    out = {(r.store_nbr, r.family, r.date): r for r in
           sales.sales_clean(sales_rows(spark, rows)).collect()}
    assert len(out) == 4
    assert out[(1, "A", D(2016, 1, 1))].id == 9
    assert out[(1, "A", D(2016, 1, 1))].sales == 7.0
    assert out[(1, "A", D(2016, 1, 2))].sales is None
    since = sales.sales_clean(sales_rows(spark, rows), since="2016-01-02").count()
    assert since == 1


def test_large_tables_are_dealt_out_by_series_in_bounded_tasks(spark, monkeypatch):
    rows = sales_rows(spark, [(i, D(2016, 1, 1 + i % 9), i % 40, "A", 1.0, 0) for i in range(720)])
    monkeypatch.setattr(sales, "TASK_ROWS", 20)
    dealt = sales.by_series(rows).withColumn("task", F.spark_partition_id())
    assert dealt.rdd.getNumPartitions() == 36
    assert dealt.groupBy("store_nbr").agg(F.count_distinct("task").alias("n")).where("n > 1").count() == 0
    assert dealt.count() == 720


def test_daily_and_family_totals_null_handling(spark):
    rows = [(1, D(2016, 1, 1), 1, "A", None, 0), (2, D(2016, 1, 1), 2, "A", None, 0),
            (3, D(2016, 1, 2), 1, "A", 2.0, 0), (4, D(2016, 1, 2), 1, "B", 3.0, 0)]
    clean = sales.sales_clean(sales_rows(spark, rows))
    daily = {r.date: (r.total_sales, r.n_rows) for r in sales.daily_totals(clean).collect()}
    assert daily[D(2016, 1, 1)] == (None, 2) and daily[D(2016, 1, 2)] == (5.0, 2)
    fam = {r.family: (r.total_sales, r.n_series) for r in sales.family_totals(clean).collect()}
    assert fam == {"A": (2.0, 2), "B": (3.0, 1)}


def test_top_k_and_top_n_with_ties(spark):
    counts = spark.createDataFrame([("w", 5), ("x", 4), ("y", 4), ("z", 1)],
                                   "family string, count bigint")
    top = sales.top_k_totals(counts.withColumnRenamed("count", "total_sales"), k=2)
    assert [r.family for r in top.orderBy("rank").collect()] == ["w", "x"]
    ties = summaries.top_n_with_ties(counts, "family", "count", 2)
    got = {r.family: (r.rank, r.order_index) for r in ties.collect()}
    assert got == {"w": (1, 3), "x": (2, 1), "y": (2, 2)}


def test_box_stats_worked_case(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0), (1, None)],
                               "g int, v double")
    r = dist.box_stats(df, ["g"], "v").collect()[0]
    assert (r.q1, r.median, r.q3) == pytest.approx((1.75, 2.5, 4.75))
    assert (r.lower_whisker, r.upper_whisker, r.n_outliers, r.n) == (1.0, 4.75, 1, 4)
    outliers = dist.box_outliers(df, dist.box_stats(df, ["g"], "v"), ["g"], "v").collect()
    assert [(o.v, o.side) for o in outliers] == [(10.0, "high")]


def test_histogram_worked_case(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)] + [(None,)], "age double")
    h = dist.histogram(df, "age", 3).orderBy("bin").collect()
    assert [(r.lower, r.upper, r.n) for r in h] == [(-1, 1, 2), (1, 3, 2), (3, 5, 1)]
    const = spark.createDataFrame([(7.0,), (7.0,)], "age double")
    assert [r.n for r in dist.histogram(const, "age", 20).collect()] == [2]


def test_bands_and_labels(spark):
    ages = [0.0, 11.9, 12.0, 99.9, 100.0, -1.0, None]
    df = spark.createDataFrame([(a,) for a in ages], "age double")
    bands = [r.b for r in df.select(cut_bands(F.col("age"), [0, 12, 18, 35, 60, 100])
                                    .alias("b")).collect()]
    assert bands == [1, 1, 2, 5, None, None, None]
    lab = spark.createDataFrame([(8, 6.25), (8, 12.5)], "n bigint, r double")
    got = [(x.a, x.b) for x in lab.select(percent_label(F.col("r")).alias("a"),
                                          count_rate_label(F.col("n"), F.col("r")).alias("b"))
           .collect()]
    assert got == [("6.2%", "8 (6.2%)"), ("12.5%", "8 (12.5%)")]


def test_parse_list_cell(spark):
    df = spark.createDataFrame([("[x, f]",), ("[]",), (None,), ("[x, ]",), ("[ X, y z]",)],
                               "c string")
    got = [r.l for r in df.select(parse_list_cell(F.col("c")).alias("l")).collect()]
    assert got == [["x", "f"], [], [None], ["x"], [" X", "y z"]]


def test_describe_and_cardinality(spark):
    df = spark.createDataFrame([(1.0, "a", 1), (2.0, " ", 1), (3.0, None, None),
                                (10.0, "b", 2)], "v double, t string, k int")
    rows = {r.column_name: r for r in profile.column_describe(df).collect()}
    assert rows["v"].gmd == pytest.approx(14 / 3)
    assert rows["v"].quantiles[2] == pytest.approx(1.75)
    assert rows["t"].n_missing == 2 and rows["t"].gmd is None
    info = profile.column_describe(spark.createDataFrame(
        [(1.0,), (1.0,), (2.0,), (3.0,)], "v double")).collect()[0].info
    assert info == pytest.approx(0.9)
    card = {r.column_name: r.n_distinct for r in
            profile.column_cardinality(df, ["k", "t"]).collect()}
    assert card == {"k": 3, "t": 4}


def test_column_summary_quartiles(spark):
    df = spark.createDataFrame([(1, "a"), (2, ""), (3, None), (10, "b")], "x int, s string")
    rows = {r.column_name: r for r in profile.column_summary(df).collect()}
    assert (rows["x"].q1, rows["x"].median, rows["x"].q3) == pytest.approx((1.75, 2.5, 4.75))
    assert rows["s"].kind == "text" and rows["s"].n_missing == 1 and rows["s"].n == 4


def test_required_columns_and_structure(spark):
    df = spark.createDataFrame([(1, "a")], "a bigint, B string")
    req = profile.required_columns(spark, df, ["a", "b"]).orderBy("position").collect()
    assert [(r.present, r.all_present) for r in req] == [(True, False), (False, False)]
    st = profile.table_structure(spark, df).orderBy("position").collect()
    assert [(r.column_name, r.spark_type, r.n_rows, r.n_columns) for r in st] == [
        ("a", "bigint", 1, 2), ("B", "string", 1, 2)]


def test_exact_quantiles_across_buckets(spark):
    rng = np.random.default_rng(11)
    vals = {g: np.round(rng.gamma(2.0, 3.0, size=n), 2) for g, n in (("a", 700), ("b", 31),
                                                                        ("c", 1))}
    rows = [(g, float(v)) for g, arr in vals.items() for v in arr] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    counts = df.filter("v is not null").groupBy("g", "v").count().withColumnRenamed("count", "c")
    ranked = dist.running_counts(counts, ["g"], "v", buckets=8).toPandas()
    for g, arr in vals.items():
        part = ranked[ranked["g"] == g].sort_values("v")
        assert list(part["hi"]) == list(np.cumsum(part["c"]))
        assert (part["n"] == arr.size).all()
    q = {r.g: r for r in dist.exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9],
                                               ["p10", "p50", "p90"]).collect()}
    for g, arr in vals.items():
        assert [q[g].p10, q[g].p50, q[g].p90] == pytest.approx(
            list(np.quantile(arr, [0.1, 0.5, 0.9])))


def test_large_groups_rank_only_values_near_their_quantiles(spark):
    rng = np.random.default_rng(5)
    vals = {"spread": rng.gamma(0.5, 3.0, size=120_000), "tied": np.round(rng.normal(size=90_000), 1),
            "one value": np.full(20_000, 2.5), "small": rng.normal(size=9)}
    df = spark.createDataFrame(pd.DataFrame({"g": np.repeat(list(vals), [v.size for v in vals.values()]),
                                             "v": np.concatenate(list(vals.values()))})).repartition(7)
    probs = [0.0, 0.05, 0.5, 0.999, 1.0]
    got = {r.g: [r.a, r.b, r.c, r.d, r.e] for r in dist.exact_quantiles(df, ["g"], "v", probs, list("abcde")).collect()}
    assert got == {g: pytest.approx(list(np.quantile(v, probs)), abs=1e-12) for g, v in vals.items()}
    ranked = {r.g: r["count"] for r in dist.ranked_around(df, ["g"], "v", [0.5]).groupBy("g").count().collect()}
    assert ranked["small"] == 9 and 50 < ranked["spread"] < 240
    box = {r.g: r for r in dist.box_stats(df, ["g"], "v").collect()}["spread"]
    q1, q3 = np.quantile(vals["spread"], [0.25, 0.75])
    kept = vals["spread"][vals["spread"] <= q3 + 1.5 * (q3 - q1)]
    assert (box.upper_whisker, box.n_outliers) == (kept.max(), 120_000 - kept.size)
