"""Standardisation and response classifiers on MLlib.

Models are fitted with MLlib, which distributes each fit over the rows;
only coefficients, centres and metrics return to the driver. Scaling
statistics are one aggregation collected as a handful of numbers and applied
as column expressions.
"""

from __future__ import annotations

import itertools
import math
import statistics
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.operators.forests import ForestPlan, forest_scores, grow_forests
from cytolake.operators.metrics import ranking_metrics


def scaling_stats(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each feature (one aggregation, a few numbers)."""
    row = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features]
    ).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in features}


def standard_scale(df: DataFrame, features: Sequence[str], stats: dict[str, tuple[float, float]]) -> DataFrame:
    """z = (x - mean) / population std; a constant feature (std 0) is only centred."""
    cols = {}
    for c in features:
        mean, sd = stats[c]
        centred = F.col(c) - F.lit(mean)
        cols[c] = centred / F.lit(sd) if sd and sd > 0 else centred
    return df.withColumns(cols)


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def fit_logistic(train: DataFrame, features: Sequence[str], label: str = "label", c: float = 1.0, n_train: int | None = None):
    """L2-penalised logistic regression with inverse strength ``c`` on the summed loss, intercept unpenalised.

    MLlib minimises the mean loss plus regParam/2 * |w|^2, so regParam = 1 / (c * n).
    """
    n = n_train if n_train is not None else train.count()
    lr = LogisticRegression(
        featuresCol="features", labelCol=label, regParam=1.0 / (c * n), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12,
    )
    return lr.fit(assemble(train, features).select("features", F.col(label).cast("double").alias(label)))


def logistic_probability(df: DataFrame, model, features: Sequence[str]) -> DataFrame:
    """Fitted probability of class 1 and the 0/1 prediction (probability > 0.5), as column expressions."""
    coef = model.coefficients.toArray()
    margin = F.lit(float(model.intercept))
    for c, w in zip(features, coef):
        margin = margin + F.col(c) * F.lit(float(w))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return df.withColumn("probability", prob).withColumn("predicted", (F.col("probability") > 0.5).cast("int"))


# Hyper-parameter grid of the forest search, in grid order.
FOREST_GRID = {
    "n_trees": (100, 200, 300),
    "max_depth": (3, 4, 5, 6),
    "min_samples_split": (2, 5, 10),
    "min_samples_leaf": (1, 2, 4),
}


def grid_settings(grid: dict = FOREST_GRID) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*[grid[k] for k in keys])]


def min_instances(setting: dict) -> int:
    """MLlib has no minimum split size; a split needs two children of at least ceil(split / 2) rows each."""
    return max(int(setting["min_samples_leaf"]), math.ceil(setting["min_samples_split"] / 2))


def forest(setting: dict, seed: int, features_per_split: str = "2", label: str = "label", weight: str = "weight"):
    return RandomForestClassifier(
        featuresCol="features", labelCol=label, weightCol=weight, numTrees=int(setting["n_trees"]),
        maxDepth=int(setting["max_depth"]), minInstancesPerNode=min_instances(setting),
        featureSubsetStrategy=features_per_split, seed=seed, impurity="gini", cacheNodeIds=True,
    )


@dataclass(frozen=True)
class Split:
    """Folds that a forest trains on and folds that it is scored on; the scores carry ``name``."""

    name: str
    train: tuple[int, ...]
    test: tuple[int, ...]


def evaluate_forests(data: DataFrame, tasks: Sequence[tuple[dict, Split]], seed: int, path: str) -> dict[tuple[tuple, str], tuple[float, float]]:
    """ROC-AUC and average precision of forests, per (``forest_key`` of the setting, name of the split).

    ``data`` holds ``sample``, ``features``, a double ``label`` and ``fold``. Every
    setting's trees are trained on its training folds, with classes weighted
    inversely to their frequency there. A forest's probability is the mean of its
    trees', so settings that differ only in size are built from the same equal
    parts: 300 trees are three forests of 100, each with a seed of its own, and 100
    trees are the first of them. All forests are grown together. Scores are written
    under ``path``, a folder of this run, and ranked in one pass.
    """
    part = math.gcd(*(int(setting["n_trees"]) for setting, _ in tasks))
    sizes: dict[tuple, int] = {}
    for setting, split in tasks:
        n_trees, *shape = forest_key(setting)
        key = (*shape, tuple(sorted(split.train)))
        sizes[key] = max(sizes.get(key, 0), n_trees)
    plans = {}
    for (depth, least, train), n_trees in sorted(sizes.items()):
        setting = {"n_trees": part, "max_depth": depth, "min_samples_leaf": least, "min_samples_split": 2}
        plans[depth, least, train] = [ForestPlan.of(forest(setting, seed + p), train) for p in range(n_trees // part)]
    names = sorted({(forest_key(setting), split) for setting, split in tasks}, key=lambda x: (x[0], x[1].name))
    wanted = [(i, plans[(*key[1:], tuple(sorted(split.train)))][: key[0] // part], split.test) for i, (key, split) in enumerate(names)]
    trees, families = grow_forests(data, [p for of in plans.values() for p in of])
    forest_scores(data, trees, families, wanted).write.parquet(path)
    metrics = ranking_metrics(data.sparkSession.read.parquet(path), "label", "score", ["forest"]).collect()
    return {(names[r["forest"]][0], names[r["forest"]][1].name): (r["auc"], r["average_precision"]) for r in metrics}


def forest_key(setting: dict) -> tuple[int, int, int]:
    """Settings with equal keys describe the same forest: trees, depth and smallest node."""
    return int(setting["n_trees"]), int(setting["max_depth"]), min_instances(setting)


def search_forests(data: DataFrame, settings: list[dict], seed: int, path: str, folds: int = 5) -> list[list[tuple]]:
    """Per setting: (ROC-AUC, average precision) on every fold, by forests trained on all other folds."""
    splits = [Split(str(k), tuple(j for j in range(folds) if j != k), (k,)) for k in range(folds)]
    found = evaluate_forests(data, [(s, split) for s in settings for split in splits], seed, path)
    return [[found[forest_key(s), split.name] for split in splits] for s in settings]


def best_setting(settings: list[dict], scores: list[list[float]]) -> int:
    """Position of the setting with the highest mean score; the first one on ties."""
    means = [statistics.fmean(s) for s in scores]
    return means.index(max(means))


def nested_evaluation(data: DataFrame, settings: list[dict], seed: int, path: str) -> list[tuple[int, dict, float, float]]:
    """Per fold k of five: the setting chosen without it, and that forest's ROC-AUC and average precision on it.

    For fold k the whole search runs over two inner folds made of the other four:
    folds k+1 and k+2 against k+3 and k+4, counted in a ring. Each such pair of
    neighbours is an inner training set of two outer folds, which share its forests.
    """
    inner = []
    for k in range(5):
        one, two = ((k + 1) % 5, (k + 2) % 5), ((k + 3) % 5, (k + 4) % 5)
        inner.append([Split(f"{k}a", one, two), Split(f"{k}b", two, one)])
    found = evaluate_forests(data, [(s, split) for s in settings for pair in inner for split in pair], seed, f"{path}/inner")
    chosen = [settings[best_setting(settings, [[found[forest_key(s), split.name][0] for split in pair] for s in settings])]
              for pair in inner]
    outer = [Split(str(k), tuple(j for j in range(5) if j != k), (k,)) for k in range(5)]
    scores = evaluate_forests(data, list(zip(chosen, outer)), seed, f"{path}/outer")
    return [(k, s, *scores[forest_key(s), str(k)]) for k, s in enumerate(chosen)]


def forest_model(data: DataFrame, features: Sequence[str], setting: dict, seed: int) -> PipelineModel:
    """A forest fitted on all rows, together with the step that collects its features."""
    collect = VectorAssembler(inputCols=list(features), outputCol="features")
    rows = collect.transform(data).select("features", F.col("label").cast("double"), "weight")
    return PipelineModel([collect, forest(setting, seed).fit(rows)])


def logistic_model(data: DataFrame, features: Sequence[str]) -> PipelineModel:
    """The logistic baseline fitted on all rows, together with the scaling of its features."""
    scaled = {c: f"(`{c}` - {mean!r}D) / {(sd or 1.0)!r}D AS `z_{c}`" for c, (mean, sd) in scaling_stats(data, features).items()}
    scale = SQLTransformer(statement=f"SELECT *, {', '.join(scaled.values())} FROM __THIS__")
    names = [f"z_{c}" for c in features]
    return PipelineModel([scale, VectorAssembler(inputCols=names, outputCol="features"), fit_logistic(scale.transform(data), names)])


def positive_probability(model: PipelineModel, data: DataFrame, out: str) -> DataFrame:
    """Add the probability of class 1 as column ``out``."""
    return model.transform(data).select(*data.columns, vector_to_array("probability")[1].alias(out))


def importance_table(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """Impurity importances of a fitted forest, one row per feature, largest first."""
    values = model.stages[-1].featureImportances.toArray()
    rows = [(f, float(v)) for f, v in zip(features, values)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.desc("importance"), "feature")
