"""Numeric kernels checked by optimality certificates and worked cases."""

import numpy as np
import pytest

from quillstat.functions import fused
from quillstat.functions.fused import (_mended_trend, first_knot, fit_trend, knot_path, lasso_identity_fit,
                                       trend_objective, trend_violation, tv_denoise)
from quillstat.functions.penalized import fused_beta, fused_dual_at, fused_path_knots, lasso_cd


def tv_certificate(z, w, lam, t):
    u = np.cumsum(w * (z - t))
    d = np.diff(t)
    steps = np.abs(d) > 1e-9
    parts = [abs(u[-1]), max(np.max(np.abs(u[:-1])) - lam, 0.0)]
    if steps.any():
        parts.append(np.max(np.abs(u[:-1][steps] + lam * np.sign(d[steps]))))
    return max(parts)


def test_tv_worked_case():
    z, w = np.array([0.0, 10.0]), np.array([0.5, 1.5])
    assert np.allclose(tv_denoise(z, w, 1.5), [3, 9])
    assert np.allclose(tv_denoise(z, w, 3.75), [7.5, 7.5])
    assert np.allclose(tv_denoise(z, w, 100), [7.5, 7.5])


@pytest.mark.parametrize("seed", range(6))
def test_tv_certificate_random(seed):
    rng = np.random.default_rng(seed)
    n = 200
    z = np.cumsum(rng.normal(size=n)) * 3
    z[::17] += 20
    w = rng.uniform(0.3, 2.0, n)
    lam = rng.uniform(0.1, 80)
    t = tv_denoise(z, w, lam)
    assert tv_certificate(z, w, lam, t) < 1e-8 * max(lam, 1)


@pytest.mark.parametrize("lam", [20.0, 2000.0])
def test_tv_long_series(lam):
    rng = np.random.default_rng(1)
    z = np.cumsum(rng.normal(size=100_000)) + 20 * rng.normal(size=100_000)
    w = np.ones(z.size)
    assert tv_certificate(z, w, lam, tv_denoise(z, w, lam)) < 1e-5


def test_tv_edge_cases():
    assert tv_denoise(np.array([]), np.array([]), 1.0).size == 0
    assert np.allclose(tv_denoise(np.array([4.0]), np.array([1.0]), 5.0), [4.0])
    flat = np.full(5, 3.0)
    assert np.allclose(tv_denoise(flat, np.ones(5), 2.0), flat)


def test_knot_path_worked_case():
    y = np.array([1.0, 2.0, 10.0, 13.0])
    assert np.allclose(knot_path(y), [10, 3, 1])
    assert np.allclose(tv_denoise(y, np.ones(4), 3.0), [3, 3, 10, 10])
    assert np.allclose(tv_denoise(y, np.ones(4), 10.0), [6.5] * 4)
    knot, j = first_knot(y)
    assert knot == pytest.approx(10.0) and j == 1


def test_knot_path_segment_counts():
    rng = np.random.default_rng(3)
    y = rng.normal(size=60) * 5
    ks = knot_path(y)
    assert ks.size == 59
    assert ks[0] == pytest.approx(first_knot(y)[0])
    for k in (1, 2, 5, 20):
        just_below = tv_denoise(y, np.ones(y.size), ks[k - 1] * (1 - 1e-7))
        assert np.unique(np.round(just_below, 9)).size == k + 1


def test_knot_path_ties_and_short():
    assert knot_path(np.array([5.0])).size == 0
    assert knot_path(np.array([2.0, 2.0, 2.0])).size == 0
    ks = knot_path(np.array([0.0, 1.0, 0.0, 1.0]))
    assert np.all(np.diff(ks) <= 0)


def test_lasso_identity_worked_case():
    assert np.allclose(lasso_identity_fit(np.array([0, 0, 0, 10.0]), 3.0), [1, 1, 1, 7])
    y = np.array([1.0, 5.0, 2.0])
    assert np.allclose(lasso_identity_fit(y, 0.0), y)


def test_lasso_identity_optimality():
    rng = np.random.default_rng(5)
    y = rng.normal(size=40) * 3
    y[7] += 30
    delta = 2.5
    fit = lasso_identity_fit(y, delta)
    c = np.median(fit[np.abs(y - fit) < delta - 1e-9]) if np.any(np.abs(y - fit) < delta - 1e-9) else None
    beta = y - (y - fit)
    resid = y - fit
    assert abs(np.sum(np.clip(resid, -delta, delta))) < 1e-8 or abs(np.sum(resid)) < 1e-8
    assert np.all(np.abs(resid) <= delta + 1e-9)
    assert beta.shape == y.shape and (c is None or np.isfinite(c))


def test_fit_trend_worked_case_and_certificate():
    y = np.array([0.0, 10.0])
    x = np.zeros((2, 0))
    w = np.array([0.5, 1.5])
    _, t, _, v = fit_trend(y, x, w, 1.5)
    assert np.allclose(t, [3, 9]) and v < 1e-9
    rng = np.random.default_rng(7)
    n = 300
    x = np.zeros((n, 14))
    x[np.arange(n), np.arange(n) % 7] = 1
    x[:, 7] = rng.integers(0, 4, n)
    x[:, 11] = np.sin(np.arange(n) / 40)
    x[:, 13] = rng.normal(size=n)
    y = np.where(np.arange(n) < 150, 20.0, 35.0) + x @ rng.normal(size=14) + rng.normal(size=n)
    w = 0.5 + np.arange(n) / (n - 1)
    beta, t, _, v = fit_trend(y, x, w, 25.0)
    assert v < 1e-6
    assert trend_violation(y, x, w, 25.0, beta, t) == pytest.approx(v)


def test_fit_trend_takes_no_steps_from_rounding_errors(monkeypatch):
    # The trend follows every day, so the Hessian of the effects holds nothing but rounding errors.
    rng = np.random.default_rng(0)
    n, tried = 40, []
    x = rng.uniform(0.1, 3, (n, 3))
    y, w = rng.normal(size=n) * 1e4, 0.5 + np.arange(n) / (n - 1)
    monkeypatch.setattr(fused, "trend_objective", lambda *a: tried.append(a) or trend_objective(*a))
    *_, steps, _ = fit_trend(y, x, w, 1e-3, max_iter=5)
    assert len(tried) <= 2 * steps + 1


@pytest.mark.parametrize("seed", range(4))
def test_trend_mended_from_another_equals_a_new_one(seed):
    rng = np.random.default_rng(seed)
    z, w, lam = np.cumsum(rng.normal(size=300)), rng.uniform(0.5, 1.5, 300), 10.0 ** (seed - 1)
    near = tv_denoise(z + rng.normal(size=300), w, lam)
    assert np.allclose(_mended_trend(z, w, lam, near), tv_denoise(z, w, lam), atol=1e-9)


def test_lasso_cd_kkt():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(80, 12))
    y = x[:, 0] * 3 - x[:, 4] * 2 + rng.normal(size=80)
    xc = (x - x.mean(0)) / x.std(0)
    corr = xc.T @ xc / 80
    rhs = xc.T @ (y - y.mean()) / 80
    lam = 0.1
    g = lasso_cd(corr, rhs, lam, np.ones(12, dtype=bool))
    grad = rhs - corr @ g
    nz = g != 0
    assert np.allclose(grad[nz], lam * np.sign(g[nz]), atol=1e-9)
    assert np.all(np.abs(grad[~nz]) <= lam + 1e-9)


def test_fused_identity_worked_case():
    a, b = np.eye(4), np.array([0, 0, 10, 10.0])
    assert np.allclose(fused_beta(a, b, fused_dual_at(a, b, 2.0)), [1, 1, 9, 9])


def test_fused_path_certificate():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 15))
    y = x @ np.repeat([0.0, 2.0, -1.0], 5) + rng.normal(size=60)
    a, b = x.T @ x, x.T @ y
    d = np.diff(np.eye(15), axis=0)
    hits = [(lam, u) for kind, lam, u in fused_path_knots(a, b) if kind == "hit"]
    assert hits and all(h1[0] >= h2[0] for h1, h2 in zip(hits, hits[1:]))
    for lam, u in hits[:8]:
        beta = fused_beta(a, b, u)
        assert np.allclose(a @ beta - b + d.T @ u, 0, atol=1e-8)
        assert np.max(np.abs(u)) <= lam * (1 + 1e-9)


def test_tied_splits_of_the_regression_path_count_separately():
    from quillstat.functions.penalized import fused_path_knots
    events = fused_path_knots(np.eye(4), np.array([10.0, 0.0, 0.0, 10.0]))
    assert [round(lam, 9) for kind, lam, _ in events if kind == "hit"][:2] == [5.0, 5.0]
