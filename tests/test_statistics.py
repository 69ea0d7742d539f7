"""Worked cases, golden values and SQL restatements of the distribution and test operators."""

import math
import statistics

import pytest
from cytolake.plans import distributions as pd_
from tests.compare import assert_same

YES = [3, 5, 5, 7, 8, 9, 10, 12, 14, 20]
NO = [1, 2, 3, 4, 5, 5, 6, 6, 7]


@pytest.fixture(scope="module")
def arms(spark):
    rows = [("p", "yes", float(v)) for v in YES] + [("p", "no", float(v)) for v in NO]
    return spark.createDataFrame(rows, "population string, response string, percentage double")


@pytest.fixture(scope="module")
def yes_only(arms):
    return arms.where("response = 'yes'")


# Golden p-values and q-values of the five populations (one family per test).
GOLDEN = [
    ("b_cell", 0.055702309738266224, 0.13925577434566555, 0.1712126168905498, 0.32108115380440116),
    ("cd4_t_cell", 0.013344218813937617, 0.06672109406968808, 0.00501266596905098, 0.025063329845254896),
    ("cd8_t_cell", 0.6390858847346418, 0.6390858847346418, 0.7684679826701553, 0.7684679826701553),
    ("monocyte", 0.16315013268752876, 0.20393766585941095, 0.4658442984158955, 0.5823053730198693),
    ("nk_cell", 0.12105079820428571, 0.2017513303404762, 0.1926486922826407, 0.32108115380440116),
]


SQL_CASES = [
    (pd_.group_describe, pd_.GROUP_DESCRIBE_SQL),
    (pd_.responder_effect_size, pd_.RESPONDER_EFFECT_SIZE_SQL),
    (pd_.percentage_histogram, pd_.PERCENTAGE_HISTOGRAM_SQL),
    (pd_.percentage_kde, pd_.PERCENTAGE_KDE_SQL),
    (pd_.responder_box_stats, pd_.RESPONDER_BOX_STATS_SQL),
    (pd_.dashboard_cohort_boxes, pd_.DASHBOARD_COHORT_BOXES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, rel=1e-9, abs_=1e-12)


def test_qq_points_law(spark, sf01):
    rows = pd_.qq_normal_points(spark, sf01).toPandas()
    for _, grp in rows.groupby("population"):
        grp = grp.sort_values("rank")
        assert list(grp["rank"]) == list(range(1, len(grp) + 1))
        assert grp["value"].is_monotonic_increasing and grp["theoretical"].is_monotonic_increasing
        n = len(grp)
        assert abs(grp["theoretical"].iloc[-1] - statistics.NormalDist().inv_cdf(0.5 ** (1 / n))) < 1e-9
        slope = grp["slope"].iloc[0]
        x, y = grp["theoretical"], grp["value"]
        expect = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
        assert abs(slope - expect) < 1e-9 * abs(expect)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_quartiles_within_rank_tolerance(spark, request, which):
    from cytolake.operators.frequency import percentage_values
    from cytolake.plans.common import current

    folder = request.getfixturevalue(which)
    keys = ["condition", "treatment", "sample_type", "response", "population"]
    got = pd_.approx_percentile_summary(spark, folder).toPandas()
    values = percentage_values(current(spark, folder), keys=keys[:-1]).toPandas()
    groups = {k: sorted(g["percentage"]) for k, g in values.groupby(keys, dropna=False)}
    assert len(got) == len(groups)
    for _, r in got.iterrows():
        key = tuple(r[k] for k in keys)
        key = tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in key)
        match = [v for k, v in groups.items() if tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in k) == key]
        assert match, key
        vals = match[0]
        n = len(vals)
        assert r["n"] == n and r["p25"] <= r["p50"] <= r["p75"]
        for col, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_one_selection_equals_its_rows_among_all(spark, sf01):
    every = pd_.dashboard_cohort_boxes(spark, sf01).where("condition = 'melanoma' AND treatment = 'miraclib'")
    one = pd_.cohort_box_stats(spark, sf01)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, every.select(one.columns).collect()))
    assert pd_.cohort_box_stats(spark, sf01, "no such condition").count() == 0
