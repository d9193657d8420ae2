"""Trait patterns, forecast ranges and the lasso smoother against plain versions on small built inputs."""

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.operators import patterns
from quillstat.plans import panel

DAY = dt.date(2017, 8, 1)


def found_patterns(spark, rows, percent):
    df = spark.createDataFrame(rows, "shade string, parts array<string>, class string")
    traits = patterns.trait_list(["shade"], {"parts": F.col("parts")})
    return {tuple(r["set"]): (r.n, r.n_marked, r.rate, r.whole_rate)
            for r in patterns.marked_patterns(df, traits, F.col("class") == "p", percent).collect()}


@pytest.mark.parametrize("percent", [4, 10, 35])
def test_patterns_equal_counting_every_subset(spark, percent):
    rng = np.random.default_rng(percent)
    rows = [(str(rng.choice(["a", "b", "c"])), [str(v) for v in rng.choice(list("uvwxyz"), rng.integers(0, 5))],
             str(rng.choice(["p", "e", "e"]))) for _ in range(200)]
    rows += [(None, None, None), (None, [None, "u"], "p"), ("a", [], "p"), ("É", ["é"], None)] * 3
    counts = {}
    for shade, parts, kind in rows:
        traits = {f"parts={v}" for v in parts or [] if v is not None} | ({f"shade={shade}"} if shade else set())
        for size in range(1, len(traits) + 1):
            for chosen in combinations(sorted(traits), size):
                n, marked = counts.get(chosen, (0, 0))
                counts[chosen] = n + 1, marked + (kind == "p")
    share = 100 * sum(kind == "p" for *_, kind in rows) / len(rows)
    want = {s: (n, m, 100 * m / n, share) for s, (n, m) in counts.items() if 100 * n >= percent * len(rows)}
    got = found_patterns(spark, rows, percent)
    assert want and got.keys() == want.keys()
    for chosen, values in want.items():
        assert got[chosen] == pytest.approx(values)


def test_patterns_of_unmarked_and_of_no_rows(spark):
    assert found_patterns(spark, [("a", ["u"], "e")] * 3, 1)[("shade=a",)] == (3, 0, 0.0, 0.0)
    assert found_patterns(spark, [], 1) == {}


def test_range_errors_are_those_of_the_held_out_forecasts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    ranges = panel.forecast_ranges(spark, folder, runs=1).toPandas()
    frame = panel.forecast_frame(spark, folder).toPandas()
    totals = ranges[ranges["level"] == "overall"].set_index(["family", "date"])["forecast"]
    assert totals.to_dict() == pytest.approx(frame.groupby(["family", "date"])["sales"].sum().to_dict())
    scored = {(r.family, str(r.store_nbr)): r.n_scored
              for r in panel.forecast_backtest(spark, folder).collect() if r.level == "series"}
    stores = ranges[ranges["level"] == "store"].drop_duplicates(["family", "target"])
    assert len(stores) and all(scored.get((r.family, r.target), 0) == r.n_errors for r in stores.itertuples())
