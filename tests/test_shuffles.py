"""Large tables are shuffled into parts of bounded size, whatever the session's number of shuffle partitions."""

import pytest
from pyspark.sql import functions as F

from cytolake.functions import shuffles
from cytolake.operators.current import current_sheet_rows
from cytolake.operators.ranks import value_layout
from cytolake.sources.sheets import sheets_in


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(shuffles, "ROWS_PER_PART", 50)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def parts(rows):
    return -(-rows.count() // 50)


def test_current_rows_are_sorted_in_parts_that_follow_the_rows(spark, sf001, small_parts):
    sheets = sheets_in(spark, sf001)
    assert "hashpartitioning(sample#" in plan_of(current_sheet_rows(sheets))
    assert f", {parts(sheets)}), REPARTITION_BY_NUM" in plan_of(current_sheet_rows(sheets))


def test_values_are_counted_in_parts_that_follow_the_rows(spark, small_parts, monkeypatch):
    stored = []
    monkeypatch.setattr("cytolake.operators.ranks.reliable_checkpoint", lambda df: stored.append(plan_of(df)) or df)
    rows = spark.range(1000).select(F.lit("g").alias("g"), (F.col("id") % 2).alias("arm"), (F.col("id") % 400).alias("v"))
    counts = value_layout(rows, ["g"], "v", ["arm"])
    assert ", 20), REPARTITION_BY_NUM" in stored[0] and "Aggregate" not in stored[0].split("Exchange")[-1]
    assert counts.agg(F.sum("n"), F.count("*")).first()[:] == (1000, 400)
