"""Logistic models that are each fitted without one group of rows, all at once.

There is one model per group, fitted on the rows of all other groups. A step
of Newton's method for every model takes a single pass over the rows: tasks
add up the gradients and second derivatives of their rows, and only these
sums, a few dozen numbers per model, come back. So the number of passes does
not grow with the number of groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 100


def _scaling(stats: pd.DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population standard deviation of the features over all groups but each one; 1 for a constant feature."""
    n = stats["n"].to_numpy(float)[:, None]
    means, variances, low, high = (stats[[f"{s}_{c}" for c in features]].to_numpy(float) for s in ("avg", "var", "min", "max"))
    centre, spread = np.zeros_like(means), np.ones_like(means)
    for k in range(len(stats)):
        rest = np.arange(len(stats)) != k
        if rest.any():
            centre[k] = (n * means)[rest].sum(0) / n[rest].sum()
            variance = (n * (variances + (means - centre[k]) ** 2))[rest].sum(0) / n[rest].sum()
            spread[k] = np.where(low[rest].min(0) < high[rest].max(0), np.sqrt(variance), 1.0)
    return centre, spread


def _derivatives(groups: list, centre: np.ndarray, spread: np.ndarray, weights: np.ndarray, which: np.ndarray):
    """Sums over a task's rows for each model of ``which``: log loss, gradient, second derivatives."""
    place = {g: k for k, g in enumerate(groups)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = weights.shape[1]
        sums = np.zeros((len(groups), 1 + width + width * width))
        for batch in batches:
            own, y = batch["group"].map(place).to_numpy(), batch["label"].to_numpy(float)
            x = np.stack(batch["x"].to_numpy()) if len(batch) else np.zeros((0, width - 1))
            for k in which:
                other = own != k
                z = np.column_stack([(x[other] - centre[k]) / spread[k], np.ones(other.sum())])
                margin = z @ weights[k]
                p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                sums[k, 0] += (np.logaddexp(0, margin) - y[other] * margin).sum()
                sums[k, 1 : width + 1] += z.T @ (p - y[other])
                sums[k, width + 1 :] += (z.T @ (z * (p * (1 - p))[:, None])).ravel()
        out = pd.DataFrame(sums[which], columns=[f"s{i}" for i in range(sums.shape[1])])
        out.insert(0, "model", which)
        yield out

    return run


def fit_without_each(rows: DataFrame, group: str, features: Sequence[str], label: str = "label") -> DataFrame:
    """For each group, the logistic model of all other groups' rows: ``group``, intercept and one coefficient per feature.

    ``rows`` has a non-null group, a 0/1 label and non-null features, and is read
    once per step, so it should be stored. Features are standardised by the rows
    of each fit. The summed log loss plus half the squared norm of the weights is
    minimised, the intercept being free; the coefficients returned apply to the
    features as given. Groups whose other rows lack a class have no model.
    """
    stats = rows.groupBy(group).agg(
        F.count("*").alias("n"), F.sum(label).alias("positives"),
        *[f(c).alias(f"{name}_{c}") for name, f in (("avg", F.avg), ("var", F.var_pop), ("min", F.min), ("max", F.max)) for c in features],
    ).toPandas()
    schema = f"{group} string, intercept double, " + ", ".join(f"w_{c} double" for c in features)
    positives, n = stats["positives"].to_numpy(float), stats["n"].to_numpy(float)
    others, other_positives = n.sum() - n, positives.sum() - positives
    which = np.flatnonzero((other_positives > 0) & (other_positives < others))
    if not len(which):
        return rows.sparkSession.createDataFrame([], schema)
    centre, spread = _scaling(stats, features)
    width = len(features) + 1
    penalty = np.append(np.ones(width - 1), 0.0)
    weights, step, loss = np.zeros((len(stats), width)), np.zeros((len(stats), width)), np.full(len(stats), np.inf)
    data = rows.select(F.col(group).alias("group"), F.array(*[F.col(c).cast("double") for c in features]).alias("x"), F.col(label).alias("label"))
    columns = [f"s{i}" for i in range(1 + width + width * width)]
    open_ = which
    for _ in range(MAX_STEPS):
        run = _derivatives(list(stats[group]), centre, spread, weights, open_)
        sums = data.mapInPandas(run, "model int, " + ", ".join(f"{c} double" for c in columns))
        found = sums.groupBy("model").agg(*[F.sum(c).alias(c) for c in columns]).collect()
        for row in found:
            k, values = row["model"], np.array(row[1:])
            now = values[0] + (penalty * weights[k] ** 2).sum() / 2
            if now > loss[k] + 1e-9 * abs(loss[k]):
                # The step went too far: go back half of it.
                step[k] /= 2
                weights[k] -= step[k]
                continue
            loss[k] = now
            gradient = values[1 : width + 1] + penalty * weights[k]
            step[k] = -np.linalg.solve(values[width + 1 :].reshape(width, width) + np.diag(penalty), gradient)
            weights[k] += step[k]
        open_ = open_[np.abs(step[open_]).max(1) > 1e-9]
        if not len(open_):
            break
    else:
        raise RuntimeError(f"{len(open_)} models did not settle in {MAX_STEPS} steps")
    slopes = weights[:, :-1] / spread
    intercepts = weights[:, -1] - (slopes * centre).sum(1)
    return rows.sparkSession.createDataFrame(
        [(stats[group][k], float(intercepts[k]), *map(float, slopes[k])) for k in which], schema
    )
