"""Whole results of jobs without reference SQL, computed again with pandas on the smallest tables."""

import csv
import glob

import numpy as np
import pandas as pd
import pytest

from quillstat.plans import panel, regression, sales


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def clean(folder):
    rows = pd.read_parquet(f"{folder}/store_sales.parquet").sort_values("id")
    return rows.drop_duplicates(["store_nbr", "family", "date"], keep="last")


@pytest.fixture(scope="module")
def decomposition(spark, folder):
    return panel.panel_decomposition(spark, folder).toPandas()


def test_totals_of_stores_states_and_all(spark, folder, decomposition):
    columns = ["sales", "pred_sales", "trend_component"]
    want = {}
    for level, target in (("store", decomposition["store_nbr"].astype(str)),
                          ("state", decomposition["state"]), ("overall", "ALL")):
        rows = decomposition.assign(target=target)
        for (name, date), r in rows.groupby(["target", "date"], dropna=False)[columns].sum(min_count=1).iterrows():
            want[level, None if pd.isna(name) else name, date] = list(r)
    got = panel.hierarchy_totals(spark, folder).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        assert [r.actual, r.fitted, r.trend] == pytest.approx(want[r.level, r.target, r.date], rel=1e-9, nan_ok=True)


def test_variation_of_every_trend(spark, folder, decomposition):
    got = {r["store_nbr"]: r for r in panel.trend_total_variation(spark, folder).collect()}
    assert set(got) == set(decomposition["store_nbr"])
    for store, rows in decomposition.dropna(subset=["sales"]).groupby("store_nbr"):
        trend = rows.sort_values("date")["trend_component"].to_numpy()
        steps = np.abs(np.diff(trend))
        assert got[store]["n_fit_rows"] == len(trend)
        assert got[store]["total_variation"] == pytest.approx(steps.sum(), abs=1e-9)
        assert got[store]["n_segments"] == 1 + np.sum(steps > 1e-6 * (1 + np.abs(trend).max()))


def test_submission_has_every_future_row(spark, folder, clean, tmp_path):
    future = pd.read_parquet(f"{folder}/sales_future.parquet")
    got = panel.forecast_submission(spark, folder, str(tmp_path / "out")).toPandas().set_index("id")["sales"]
    assert sorted(got.index) == sorted(future["id"]) and (got >= 0).all()
    lines = [line for f in glob.glob(f"{tmp_path}/out/*.csv") for line in csv.reader(open(f))]
    assert sorted(int(i) for i, _ in lines if i != "id") == sorted(future["id"]) and ["id", "sales"] in lines
    one = panel.family_forecast(spark, folder).toPandas().merge(future, on=["store_nbr", "family", "date"])
    assert len(one) and list(got[one["id"]]) == pytest.approx(list(one["forecast"]), rel=1e-6, abs=1e-6)
    fitted = clean[(pd.to_datetime(clean["date"]) >= "2016-01-01") & clean["sales"].notna()]
    known = set(zip(fitted["store_nbr"], fitted["family"]))
    unknown = [i for i, s, f in zip(future["id"], future["store_nbr"], future["family"]) if (s, f) not in known]
    assert (got[unknown] == 0).all()


def test_design_rows(spark, folder, clean):
    rows = panel.trend_design_matrix(spark, folder).toPandas()
    x, dates = np.stack(rows["x"]), pd.to_datetime(rows["date"])
    assert x.shape[1] == 14 and (np.argmax(x[:, :7], axis=1) == dates.dt.weekday).all() and (x[:, :7].sum(1) == 1).all()
    future = pd.read_parquet(f"{folder}/sales_future.parquet")
    past = clean[pd.to_datetime(clean["date"]) >= "2016-01-01"].assign(is_future=False)
    both = pd.concat([past, future.assign(is_future=True, sales=np.nan)])
    both = both[both["family"] == "GROCERY STAPLES"]
    joined = rows.assign(promotion=x[:, 7]).merge(both, on=["store_nbr", "date", "is_future"], suffixes=("", "_given"))
    assert len(joined) == len(rows) == len(both)
    assert (joined["promotion"] == joined["onpromotion"].fillna(0)).all()
    assert joined["sales"].equals(joined["sales_given"])


def test_estimates_beside_known_coefficients(spark, data_root):
    # The smaller tables hold too few observations for 100 coefficients.
    folder = f"{data_root}/sf0.1"
    truth = pd.read_parquet(f"{folder}/regression_truth.parquet").set_index("coef_index")["true_beta"]
    got = regression.coefficient_comparison(spark, folder).toPandas().set_index("coef_index").sort_index()
    assert got["true_beta"].equals(truth.sort_index())
    for kind in ("lasso", "fused"):
        assert np.allclose(got[f"abs_error_{kind}"], np.abs(got[f"{kind}_beta"] - got["true_beta"]))
        assert got[f"abs_error_{kind}"].mean() < 0.5 * truth.abs().mean()


def test_approximate_quartiles_and_counts_keep_their_bounds(spark, folder, clean):
    known = clean.dropna(subset=["sales"])
    groups = {k: np.sort(v) for k, v in known.groupby(
        ["family", pd.to_datetime(known["date"]).dt.weekday])["sales"].apply(np.array).items()}
    got = sales.approx_weekday_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[r["family"], r["weekday"]]
        assert r["n"] == len(values)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            first, last = np.searchsorted(values, r[name], "left") + 1, np.searchsorted(values, r[name], "right")
            rank, slack = np.ceil(p * len(values)), 0.01 * len(values)
            assert first <= last and first - slack <= rank <= last + slack
    exact = pd.read_parquet(f"{folder}/store_sales.parquet").groupby("family")[["store_nbr", "date"]].nunique()
    for r in sales.approx_series_count(spark, folder).collect():
        for found, n in zip((r["approx_stores"], r["approx_days"]), exact.loc[r["family"]]):
            assert abs(found - n) <= max(0.05 * n, 1 if n < 20 else 0)
