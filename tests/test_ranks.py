"""Ranks must be exact whether a group lies in one value range or in many."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from cytolake.operators import ranks as ranks_module
from cytolake.operators.ranks import exact_quantiles, layout_ranks, row_ranks, spread_ranks, value_layout, value_ranks


def _frame(spark, seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["a", "b", "c", None])
        # Few distinct values so ties are common; some nulls.
        v = None if rnd.random() < 0.02 else float(rnd.randint(0, 60)) / 4.0
        rows.append((g, v, rnd.random() < 0.4, f"id{i:05d}"))
    return spark.createDataFrame(rows, "g string, v double, flag boolean, id string")


def test_value_ranks_exact_with_many_ranges(spark):
    df = _frame(spark)
    pdf = df.toPandas().dropna(subset=["v"])
    for ranges in (1, 60):
        got = value_ranks(df, ["g"], "v", sums={"f": F.col("flag").cast("long")}, ranges=ranges)
        got = got.toPandas()
        for _, r in got.iterrows():
            grp = pdf[pdf["g"].isna()] if r["g"] is None else pdf[pdf["g"] == r["g"]]
            assert r["n"] == (grp["v"] == r["v"]).sum()
            assert r["below"] == (grp["v"] < r["v"]).sum()
            assert r["group_n"] == len(grp)
            assert r["below_f"] == grp[grp["v"] < r["v"]]["flag"].sum()
            assert r["total_f"] == grp["flag"].sum()


def test_row_ranks_are_a_permutation_in_value_order(spark):
    df = _frame(spark, seed=11)
    for ranges in (1, 60):
        got = row_ranks(df, ["g"], "v", tiebreak=["id"], ranges=ranges).toPandas()
        for g, grp in got.groupby(got["g"].fillna("<null>")):
            ordered = grp.sort_values("rank")
            assert list(ordered["rank"]) == list(range(1, len(grp) + 1))
            assert (ordered["n"] == len(grp)).all()
            expect = grp.sort_values(["v", "id"])["id"].tolist()
            assert ordered["id"].tolist() == expect


def test_exact_quantiles_match_pandas(spark):
    df = _frame(spark, seed=3)
    pdf = df.toPandas().dropna(subset=["v"])
    for ranges in (1, 60):
        ranked = value_ranks(df, ["g"], "v", ranges=ranges)
        got = exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.9}, ranked=ranked)
        for r in got.collect():
            grp = pdf[pdf["g"].isna()] if r["g"] is None else pdf[pdf["g"] == r["g"]]
            for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.9)):
                assert abs(r[name] - grp["v"].quantile(p)) < 1e-12


def test_ranks_without_keys(spark):
    df = spark.createDataFrame(pd.DataFrame({"v": [3.0, 1.0, 2.0, 2.0]}))
    got = sorted((r["v"], r["n"], r["below"]) for r in value_ranks(df, [], "v").collect())
    assert got == [(1.0, 1, 0), (2.0, 2, 1), (3.0, 1, 3)]


def test_one_value_held_by_most_rows_is_spread_over_ranges(spark):
    df = spark.range(0, 2000, 1, 4).selectExpr("if(id % 10 = 0, cast(id as double), 5.5) AS v", "id")
    ranked = row_ranks(df, [], "v", ranges=20).toPandas().sort_values("rank")
    assert ranked["rank"].tolist() == list(range(1, 2001))
    assert ranked["v"].is_monotonic_increasing


def test_one_layout_serves_ranks_of_groups_levels_and_chosen_levels(spark):
    df = _frame(spark, seed=9)
    pdf = df.toPandas().dropna(subset=["v"])
    for ranges in (1, 60):
        layout = value_layout(df, ["g"], "v", ["flag"], ranges=ranges)
        for keys, table, rows in (
            (["g"], layout, pdf),
            (["g", "flag"], layout, pdf),
            (["g"], layout.where("flag"), pdf[pdf["flag"]]),
        ):
            got = layout_ranks(table, keys, "v", sums={"f": F.col("flag").cast("long")}).toPandas()
            want = rows.groupby([*keys, "v"], dropna=False)["flag"].agg(["size", "sum"]).reset_index()
            groups = want.groupby(keys, dropna=False)
            want["below"], want["below_f"] = groups["size"].cumsum() - want["size"], groups["sum"].cumsum() - want["sum"]
            columns = [*keys, "v", "n", "below", "f", "below_f"]
            want = want.rename(columns={"size": "n", "sum": "f"})[columns].fillna("none").sort_values([*keys, "v"])
            got = got[columns].fillna("none").sort_values([*keys, "v"])
            assert got.values.tolist() == want.values.tolist()


def test_spread_ranks_number_every_row_across_blocks_of_ties(spark, monkeypatch):
    monkeypatch.setattr(ranks_module, "TIE_BLOCK", 7)
    df = _frame(spark, seed=13)
    got = spread_ranks(value_ranks(df, ["g"], "v"), ["g"], "v").toPandas()
    want = row_ranks(df, ["g"], "v").toPandas()
    order = [("none" if g is None else g, rank, v, n) for g, rank, v, n in got[["g", "rank", "v", "n"]].values.tolist()]
    assert sorted(order) == sorted(
        ("none" if g is None else g, rank, v, n) for g, rank, v, n in want[["g", "rank", "v", "n"]].values.tolist()
    )


def test_more_rows_give_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(ranks_module, "ROWS_PER_RANGE", 100)
    df = spark.range(3_000).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v"))
    sizes = value_layout(df, ["g"], "v").rdd.glom().map(len).collect()
    assert len(sizes) == 30 and sum(sizes) == 3_000 and max(sizes) < 300
    ranked = value_ranks(df, ["g"], "v")
    assert ranked.where("below = v AND group_n = 3000").count() == 3_000
