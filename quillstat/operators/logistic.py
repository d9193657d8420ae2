"""Separate effects on a yes/no outcome: logistic regression with a ridge penalty on every coefficient."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillstat.session import materialize

#: Newton's steps end once no coefficient moves further; the objective is strictly concave.
STEP, MAX_STEPS = 1e-12, 100


def _sums(rows: DataFrame, terms: list[str], beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, its gradient and the information matrix at ``beta``, from one aggregate over all rows."""
    score = sum((F.col(t) * float(b) for t, b in zip(terms, beta)), F.lit(0.0))
    rows = rows.withColumn("_score", score).withColumn("_chance", 1 / (1 + F.exp(-F.col("_score"))))
    spread = F.col("_chance") * (1 - F.col("_chance"))
    # log(1 + e^s) without overflow
    fit = F.col("_y") * F.col("_score") - F.greatest("_score", F.lit(0.0)) - F.log1p(F.exp(-F.abs("_score")))
    pairs = [(i, j) for i in range(len(terms)) for j in range(i + 1)]
    found = rows.agg(F.sum(fit), *[F.sum((F.col("_y") - F.col("_chance")) * F.col(t)) for t in terms],
                     *[F.sum(spread * F.col(terms[i]) * F.col(terms[j])) for i, j in pairs]).first()
    values = [v or 0.0 for v in found]
    information = np.zeros((len(terms), len(terms)))
    for (i, j), v in zip(pairs, values[1 + len(terms):]):
        information[i, j] = information[j, i] = v
    return values[0], np.array(values[1:1 + len(terms)]), information


def separate_effects(rows: DataFrame, outcome: str, terms: Mapping[str, Column]) -> DataFrame:
    """Coefficient, odds ratio, standard error and count of every term.

    The log odds of ``outcome`` (0 or 1) are the sum of coefficients times terms.  The
    coefficients maximise the log-likelihood minus half the sum of their squares, so
    there is one finite optimum even for terms that never vary or an empty table.
    Every step sends one row of sums to the driver, whatever the number of rows.
    ``n`` counts the rows whose value for the term isn't 0.
    """
    names = list(terms)
    data = materialize(rows.select(F.col(outcome).cast("double").alias("_y"),
                                   *[c.cast("double").alias(name) for name, c in terms.items()]), "terms")
    beta = np.zeros(len(names))
    value, gradient, information = _sums(data, names, beta)
    for _ in range(MAX_STEPS):
        step = np.linalg.solve(information + np.eye(len(names)), gradient - beta)
        while True:
            moved = beta + step
            at = _sums(data, names, moved)
            if at[0] - moved @ moved / 2 >= value - beta @ beta / 2 - 1e-9 * (1 + abs(value)):
                break
            step = step / 2
        beta, (value, gradient, information) = moved, at
        if np.abs(step).max() < STEP * (1 + np.abs(beta).max()):
            break
    errors = np.sqrt(np.diag(np.linalg.inv(information + np.eye(len(names)))))
    counts = data.agg(*[F.count_if(F.col(name) != 0) for name in names]).first()
    return data.sparkSession.createDataFrame(
        [(name, float(b), float(np.exp(b)), float(e), int(n)) for name, b, e, n in zip(names, beta, errors, counts)],
        "term string, coefficient double, odds_ratio double, std_error double, n bigint")
