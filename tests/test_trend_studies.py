"""Unusual days, event shifts, penalty choice and cross-validation on small built inputs."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillstat.functions.penalized import lasso_cd
from quillstat.operators import regression as reg

EVENT = dt.date(2016, 4, 16)


def day(i):
    return EVENT + dt.timedelta(days=i)


def test_cross_validation_equals_fits_on_the_rows(spark):
    rng = np.random.default_rng(3)
    n, p, folds = 60, 5, 4
    x = rng.normal(size=(n, p)) * [1, 2, 3, 1, 1]
    y = 4 + x @ [1.0, 0, -2, 0, 0] + rng.normal(size=n)
    rows = [(i, float(y[i]), [float(v) for v in x[i]]) for i in range(n)] + [(n, None, [0.0] * p)]
    design = spark.createDataFrame(rows, "obs_id bigint, y double, x array<double>")
    got = reg.cross_validate(reg.fold_matrices(design, F.pmod("obs_id", F.lit(folds)), folds, p))
    errors = np.zeros((folds, len(got)))
    for f in range(folds):
        held = np.arange(n) % folds == f
        xt, yt = x[~held], y[~held]
        mean, scale = xt.mean(axis=0), xt.std(axis=0)
        z = (xt - mean) / scale
        for k, row in enumerate(got):
            beta = lasso_cd(z.T @ z / len(z), z.T @ (yt - yt.mean()) / len(z), row[1], np.ones(p, bool)) / scale
            errors[f, k] = np.mean((y[held] - yt.mean() - (x[held] - mean) @ beta) ** 2)
    want = errors.mean(axis=0)
    assert np.allclose([r[2] for r in got], want)
    assert np.allclose([r[3] for r in got], np.sqrt(((errors - want) ** 2).mean(axis=0) / (folds - 1)))
    assert [r[0] for r in got if r[4]] == [int(np.argmin(want)) + 1]
    assert sum(r[5] for r in got) == 1
