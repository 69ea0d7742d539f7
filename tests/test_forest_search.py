"""Forest search, nested evaluation and saved models on made-up rows with a planted signal and a small grid."""

import random

import pytest
from pyspark.sql import functions as F

from cytolake.operators import models as m
from cytolake.session import run_path
from cytolake.sources.derived import stored_model
from cytolake.study import FOREST_FEATURES

GRID = {"n_trees": (3, 6), "max_depth": (1, 4), "min_samples_split": (2, 10), "min_samples_leaf": (1, 4)}
COLUMNS = [*FOREST_FEATURES, "label", "fold", "sample"]


def planted_rows(n: int = 300, seed: int = 1) -> list[tuple]:
    """Response depends on two populations together, which a single split can't see."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rng.uniform(0, 50) for _ in range(5)]
        label = int((x[0] > 25) != (x[1] > 25)) if rng.random() < 0.95 else rng.randint(0, 1)
        rows.append((*x, rng.randint(20, 80), rng.randint(0, 1), label, i % 5, f"s{i:04d}"))
    return rows


def as_folds(spark, rows):
    table = m.assemble(spark.createDataFrame(rows, COLUMNS), FOREST_FEATURES)
    return table.select("sample", "features", F.col("label").cast("double"), "fold").coalesce(1).sortWithinPartitions("sample")


def test_saved_models_score_without_fitting_again(spark, tmp_path):
    (tmp_path / "input").write_text("x")
    rows = spark.createDataFrame(planted_rows(), COLUMNS).withColumn("weight", F.lit(1.0))

    def never():
        raise AssertionError("fitted although a saved model exists")

    inputs = [str(tmp_path / "input")]
    for name, fit in (("a", lambda: m.logistic_model(rows, FOREST_FEATURES)),
                      ("b", lambda: m.forest_model(rows, FOREST_FEATURES, m.grid_settings(GRID)[-1], 1))):
        before = m.positive_probability(stored_model(spark, name, inputs, fit), rows, "p").select("sample", "p").collect()
        after = m.positive_probability(stored_model(spark, name, inputs, never), rows, "p").select("sample", "p").collect()
        assert before == after and all(0 <= r["p"] <= 1 for r in after)
        with pytest.raises(AssertionError):
            stored_model(spark, name, inputs, never, version="2")
    (tmp_path / "input").write_text("changed")
    with pytest.raises(AssertionError):
        stored_model(spark, "a", inputs, never)


def test_saved_logistic_model_scales_like_the_columns(spark):
    rows = spark.createDataFrame(planted_rows(), COLUMNS).withColumn("b_cell", F.lit(3.0))  # a constant feature
    stats = m.scaling_stats(rows, FOREST_FEATURES)
    scaled = m.standard_scale(rows, FOREST_FEATURES, stats)
    plain = m.logistic_probability(scaled, m.fit_logistic(scaled, FOREST_FEATURES), FOREST_FEATURES)
    saved = m.positive_probability(m.logistic_model(rows, FOREST_FEATURES), rows, "p")
    both = plain.select("sample", "probability").join(saved.select("sample", "p"), "sample").collect()
    assert len(both) == 300 and all(r["p"] == pytest.approx(r["probability"], abs=1e-9) for r in both)


def test_forests_grown_together_equal_forests_grown_alone(spark):
    data = as_folds(spark, planted_rows()).checkpoint()
    settings = m.grid_settings({**GRID, "max_depth": (2, 4)})

    def run(some, name):
        spark.sparkContext.setJobGroup(name, name)
        scores = m.search_forests(data, some, 5, run_path(spark, "test"))
        return scores, len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    together, jobs = run(settings, "together")
    for i in (0, len(settings) - 1):
        alone, few_jobs = run([settings[i]], f"alone {i}")
        # With six trees in two parts of three: the same parts as in the search.
        if settings[i]["n_trees"] == 3:
            assert [v for fold in alone[0] for v in fold] == pytest.approx([v for fold in together[i] for v in fold])
    assert jobs <= few_jobs + 5
