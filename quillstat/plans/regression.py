"""The regression study: lasso and fused-lasso estimates of a planted design."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstat.operators import regression as reg
from quillstat.sources import read_table

N_FEATURES = 100
KNOT = 30


def _design(spark, folder) -> DataFrame:
    return read_table(spark, folder, "regression_design")


def design_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, feature and response sums and cross products of the design."""
    return reg.design_moments(_design(spark, folder), N_FEATURES)


def _gram(spark, folder):
    return reg.moments_matrix(design_moments(spark, folder), N_FEATURES)


def lasso_penalty_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The 100-value penalty grid of the standardised lasso of y on the design."""
    grid, *_ = reg.lasso_grid(_gram(spark, folder))
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(grid)],
                                 "k int, lambda double")


def lasso_regression(spark: SparkSession, folder: str, k: int = KNOT) -> DataFrame:
    """Standardised lasso slopes at the k-th grid penalty, on the original scale."""
    return reg.coefficient_table(spark, reg.lasso_at(_gram(spark, folder), k))


def lasso_cross_validation(spark: SparkSession, folder: str, folds: int = 10) -> DataFrame:
    """Held-out error of every grid penalty; a row's fold is its id modulo ``folds``."""
    matrices = reg.fold_matrices(_design(spark, folder), F.pmod("obs_id", F.lit(folds)), folds, N_FEATURES)
    return spark.createDataFrame(
        reg.cross_validate(matrices),
        "k int, lambda double, cv_error double, cv_se double, is_best boolean, is_one_se boolean")


def fused_regression(spark: SparkSession, folder: str, k: int = KNOT) -> DataFrame:
    """Coefficients penalised for adjacent differences, at the k-th knot of the path."""
    beta, _, _ = reg.fused_at(_gram(spark, folder), k)
    return reg.coefficient_table(spark, beta)


def coefficient_comparison(spark: SparkSession, folder: str, k: int = KNOT) -> DataFrame:
    """Known coefficients against the lasso and fused estimates, per index."""
    g = _gram(spark, folder)
    lasso = reg.coefficient_table(spark, reg.lasso_at(g, k), "lasso_beta")
    fused = reg.coefficient_table(spark, reg.fused_at(g, k)[0], "fused_beta")
    truth = read_table(spark, folder, "regression_truth").select(
        F.col("coef_index").cast("bigint").alias("coef_index"), "true_beta")
    est = lasso.join(fused, "coef_index", "full").withColumn(
        "coef_index", F.col("coef_index").cast("bigint"))
    out = truth.join(est, "coef_index", "left")
    return out.select(
        "coef_index", "true_beta", "lasso_beta", "fused_beta",
        F.abs(F.col("lasso_beta") - F.col("true_beta")).alias("abs_error_lasso"),
        F.abs(F.col("fused_beta") - F.col("true_beta")).alias("abs_error_fused"))


DESIGN_MOMENTS_SQL = """
WITH r AS (SELECT x, y FROM regression_design WHERE y IS NOT NULL),
v AS (SELECT r.y, u.j, u.val FROM r, unnest(r.x || [r.y]) WITH ORDINALITY AS u(val, j)),
idx AS (SELECT DISTINCT j FROM v)
SELECT CAST(a.j AS INTEGER) AS j, CAST(b.j AS INTEGER) AS k, sum(a.val * b.val) AS value
FROM (SELECT *, row_number() OVER () AS rid FROM r) q,
     unnest(q.x || [q.y]) WITH ORDINALITY AS a(val, j),
     unnest(q.x || [q.y]) WITH ORDINALITY AS b(val, j)
WHERE a.j <= b.j GROUP BY a.j, b.j
UNION ALL
SELECT CAST(u.j AS INTEGER), 0, sum(u.val) FROM r, unnest(r.x || [r.y]) WITH ORDINALITY AS u(val, j)
GROUP BY u.j
UNION ALL SELECT 0, 0, CAST(count(*) AS DOUBLE) FROM r"""

LASSO_PENALTY_GRID_SQL = """
WITH r AS (SELECT x, y FROM regression_design WHERE y IS NOT NULL),
n AS (SELECT count(*) AS n FROM r),
v AS (SELECT u.j, u.val AS xv, r.y FROM r, unnest(r.x) WITH ORDINALITY AS u(val, j)),
s AS (SELECT j, abs(covar_pop(xv, y)) / stddev_pop(xv) AS score FROM v GROUP BY j),
m AS (SELECT max(score) AS lam_max FROM s)
SELECT CAST(k AS INTEGER) AS k,
  lam_max * pow(CASE WHEN n < 100 THEN 0.01 ELSE 0.0001 END, (k - 1) / 99.0) AS lambda
FROM m, n, range(1, 101) t(k)"""
