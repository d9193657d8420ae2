"""Penalised linear regressions of a response on an array of features.

Rows are reduced to sufficient statistics (count, sums and cross products)
by per-partition partial sums and a keyed aggregate; only the p x p result
reaches the driver, where the small convex problems are solved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.functions.penalized import fused_beta, fused_path_knots, lasso_cd, lasso_solutions
from quillstat.session import ship_package

MOMENTS_SCHEMA = "fold int, j int, k int, value double"


def _partial_moments(p: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {0: np.zeros((p + 2, p + 2))}
        for pdf in batches:
            for fold, rows in pdf.groupby("fold"):
                x = np.stack(rows["x"].to_numpy()).astype(float)
                v = np.column_stack([np.ones(len(rows)), x, rows["y"].to_numpy(dtype=float)])
                sums[fold] = sums.get(fold, 0.0) + v.T @ v
        jj, kk = np.triu_indices(p + 2)
        for fold, g in sums.items():
            yield pd.DataFrame({"fold": np.int32(fold), "j": jj.astype(np.int32), "k": kk.astype(np.int32),
                                "value": g[jj, kk]})
    return run


def _fold_moments(design: DataFrame, fold: Column, p: int) -> DataFrame:
    """Summed cross products of [1, x_1..x_p, y] per fold, upper triangle only."""
    ship_package(design.sparkSession)
    rows = design.filter(F.col("y").isNotNull()).select(fold.cast("int").alias("fold"), "x", "y")
    return (rows.mapInPandas(_partial_moments(p), MOMENTS_SCHEMA)
            .groupBy("fold", "j", "k").agg(F.sum("value").alias("value")))


def design_moments(design: DataFrame, p: int) -> DataFrame:
    """Cross products of [1, x_1..x_p, y] over rows with a response.

    Index 0 is the constant, p + 1 the response: (0, 0) is the row count,
    (j, 0) the sum of v_j and (j, k), j <= k, the sum of v_j v_k.
    """
    # Report sums as (j, 0) rather than (0, j).
    return _fold_moments(design, F.lit(0), p).select(
        F.when(F.col("j") == 0, F.col("k")).otherwise(F.col("j")).cast("int").alias("j"),
        F.when(F.col("j") == 0, F.lit(0)).otherwise(F.col("k")).cast("int").alias("k"),
        "value")


def moments_matrix(moments: DataFrame, p: int) -> np.ndarray:
    """The (p + 2) x (p + 2) symmetric cross-product matrix, collected (p-sized)."""
    g = np.zeros((p + 2, p + 2))
    for r in moments.collect():
        j, k = (r["j"], r["k"]) if r["k"] != 0 else (0, r["j"])
        g[j, k] = g[k, j] = r["value"]
    return g


def lasso_grid(g: np.ndarray, size: int = 100):
    """Penalty grid of the standardised lasso; also returns the centred statistics."""
    p = g.shape[0] - 2
    n = g[0, 0]
    mean = g[0, 1:] / n
    cov = g[1:, 1:] / n - np.outer(mean, mean)
    sx = np.sqrt(np.clip(np.diag(cov)[:p], 0.0, None))
    cxy = cov[:p, p]
    active = sx > 0
    score = np.zeros(p)
    score[active] = np.abs(cxy[active]) / sx[active]
    lam_max = float(score.max()) if p else 0.0
    ratio = 0.01 if n < p else 1e-4
    grid = lam_max * ratio ** (np.arange(size) / (size - 1))
    return grid, cov, sx, active


def _standardised(cov: np.ndarray, sx: np.ndarray, active: np.ndarray):
    """Correlations, right-hand side and scale of the lasso problem on standardised features."""
    p = sx.size
    safe = np.where(active, sx, 1.0)
    corr = cov[:p, :p] / np.outer(safe, safe)
    np.fill_diagonal(corr, 1.0)
    return corr, np.where(active, cov[:p, p] / safe, 0.0), safe


def lasso_at(g: np.ndarray, k: int = 30) -> np.ndarray:
    """Slopes (original scale) of the standardised lasso at the k-th grid penalty.

    Minimises (1/2N) |y - c - X beta|^2 + lam sum s_j |beta_j| with s_j the
    population deviation of feature j; solved on the correlation matrix.
    """
    grid, cov, sx, active = lasso_grid(g)
    corr, rhs, safe = _standardised(cov, sx, active)
    gamma = lasso_cd(corr, rhs, float(grid[k - 1]), active)
    return np.where(active, gamma / safe, 0.0)


def fold_matrices(design: DataFrame, fold: Column, folds: int, p: int) -> np.ndarray:
    """The cross-product matrix of each fold's rows, collected (folds x p x p numbers)."""
    g = np.zeros((folds, p + 2, p + 2))
    for r in _fold_moments(design, fold, p).collect():
        g[r["fold"], r["j"], r["k"]] = g[r["fold"], r["k"], r["j"]] = r["value"]
    return g


def _held_out_errors(rest: np.ndarray, fold: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Mean squared error on ``fold`` of the lasso fitted on ``rest``, per penalty; both are cross products."""
    _, cov, sx, active = lasso_grid(rest)
    corr, rhs, safe = _standardised(cov, sx, active)
    beta = lasso_solutions(corr, rhs, grid, active) / safe
    mean = rest[0, 1:] / rest[0, 0]
    residual = np.column_stack([beta @ mean[:-1] - mean[-1], -beta, np.ones(len(grid))])
    return np.einsum("ki,ij,kj->k", residual, fold, residual, optimize=True) / fold[0, 0]


def cross_validate(matrices: np.ndarray) -> list[tuple]:
    """Per grid penalty: (k, lambda, error, standard error, is best, is within one standard error).

    ``matrices`` holds each fold's cross products; folds without rows are left out.
    """
    total = matrices.sum(axis=0)
    used = matrices[matrices[:, 0, 0] > 0]
    if len(used) < 2:
        raise ValueError("cross-validation needs rows in at least two folds")
    grid, *_ = lasso_grid(total)
    errors = np.array([_held_out_errors(total - fold, fold, grid) for fold in used])
    share = used[:, 0, 0] / total[0, 0]
    error = share @ errors
    spread = np.sqrt(share @ (errors - error) ** 2 / (len(used) - 1))
    best = int(np.argmin(error))
    near = int(np.argmax(error <= error[best] + spread[best]))
    return [(i + 1, float(grid[i]), float(error[i]), float(spread[i]), i == best, i == near)
            for i in range(len(grid))]


def fused_at(g: np.ndarray, k: int = 30, ridge: float = 1e-4):
    """Fused regression at the k-th split knot of its path (the last if fewer).

    Minimises 1/2 |y - X beta|^2 + lam sum |beta_{j+1} - beta_j|, no intercept
    or scaling; with fewer rows than columns 1/2 * ridge * |beta|^2 is added.
    Returns (beta, knot lambda, knot index used).
    """
    p = g.shape[0] - 2
    n = g[0, 0]
    a = g[1:p + 1, 1:p + 1].copy()
    b = g[1:p + 1, p + 1].copy()
    if n < p:
        a += ridge * np.eye(p)
    events = fused_path_knots(a, b, max_knots=k)
    hits = [(lam, u) for kind, lam, u in events if kind == "hit"]
    if not hits:
        return np.linalg.solve(a, b) * 0 + np.mean(np.linalg.solve(a, b)), None, 0
    used = min(k, len(hits))
    lam, u = hits[used - 1]
    return fused_beta(a, b, u), lam, used


def coefficient_table(spark: SparkSession, beta: np.ndarray, name: str = "beta") -> DataFrame:
    rows = [(i + 1, float(v)) for i, v in enumerate(beta)]
    return spark.createDataFrame(rows, f"coef_index int, {name} double")
