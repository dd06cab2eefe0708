import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from baobab.operators.logistic import fit_logistic_sets
from baobab.sources.tables import household_survey


def _log_likelihood(frame, factors, y, rounds=60):
    """Greatest log-likelihood of a logistic model with indicators, by plain Newton steps on whole rows."""
    columns = [np.ones(len(frame))]
    for f in factors:
        columns += [(frame[f] == v).to_numpy(float) for v in sorted(frame[f].unique())[1:]]
    x, b = np.column_stack(columns), np.zeros(len(columns))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ b))
        b = b + np.linalg.lstsq(x.T * (p * (1 - p)) @ x + 1e-12 * np.eye(len(b)), x.T @ (y - p), rcond=None)[0]
    return y @ (x @ b) - np.logaddexp(0, x @ b).sum()


def test_penalised_fits_have_no_slope_left(spark):
    random = np.random.default_rng(3)
    x = np.column_stack([np.ones(400), random.normal(size=(400, 2))])
    y = (random.random(400) < 1 / (1 + np.exp(-x @ [0.3, 1.0, -2.0]))).astype(float)
    df = spark.createDataFrame([tuple(map(float, (*r, v))) for r, v in zip(x, y)], "a double, b double, c double, y double")
    for columns, fit in zip([[0, 1, 2], [0, 2]], fit_logistic_sets(df, [F.col(c) for c in "abc"], F.col("y"), F.lit(1), [[0, 1, 2], [0, 2]], 1.0, 1e-12)):
        slope = x.T @ (y - 1 / (1 + np.exp(-x @ fit.coef))) - fit.coef * [0, 1, 1]
        assert np.abs(slope[columns]).max() < 1e-4 and all(fit.coef[i] == 0 for i in {0, 1, 2} - set(columns))
