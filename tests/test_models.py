"""Models against independent solutions on small inputs built here, plus laws on the study tables."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytolake.operators import models as m


def test_logistic_matches_newton_solution(spark):
    rnd = np.random.default_rng(3)
    n, d = 400, 3
    x = rnd.normal(size=(n, d))
    y = (x @ np.array([1.0, -2.0, 0.5]) + 0.3 + rnd.logistic(size=n) > 0).astype(float)
    cols = [f"f{i}" for i in range(d)]
    df = spark.createDataFrame([(*map(float, row), float(t)) for row, t in zip(x, y)], [*cols, "label"])
    model = m.fit_logistic(df, cols)
    # Newton's method on C * sum(loss) + |w|^2 / 2 with C = 1 and an unpenalised intercept.
    X = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(d + 1)
    reg = np.diag([0.0] + [1.0] * d)
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ w))
        grad = X.T @ (p - y) + reg @ w
        hess = X.T @ (X * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    assert abs(model.intercept - w[0]) < 1e-5
    assert np.allclose(model.coefficients.toArray(), w[1:], atol=1e-5)
