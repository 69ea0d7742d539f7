"""Tables stored as parts: a merge writes its own rows, and parts are merged as they grow."""

from pyspark.sql import functions as F

from cytolake.plans.common import sheets
from cytolake.session import run_path
from cytolake.streaming.jobs import latest_sheets
from cytolake.streaming.parts import current_parts, merge_rows, merged_rows

SCHEMA = "key long, version long"


def newest(df):
    return df.groupBy("key").agg(F.max("version").alias("version"))


def content(spark, path):
    return {r["key"]: r["version"] for r in merged_rows(spark, path, SCHEMA, newest).collect()}


def test_small_merges_leave_the_large_part_alone_until_they_add_up(spark):
    path = run_path(spark, "parts")
    assert content(spark, path) == {}
    merge_rows(spark, spark.range(200_000).select(F.col("id").alias("key"), F.lit(1).cast("long").alias("version")), path, newest)
    for version in (5, 3, 7):  # the second one is late
        merge_rows(spark, spark.createDataFrame([(1, version), (-version, 1)], SCHEMA), path, newest)
    assert current_parts(spark, path) == [(0, 0), (1, 3)]
    got = content(spark, path)
    assert len(got) == 200_003 and got[1] == 7 and got[2] == 1 and got[-3] == 1
    merge_rows(spark, spark.range(200_000, 400_000).select(F.col("id").alias("key"), F.lit(1).cast("long").alias("version")), path, newest)
    assert current_parts(spark, path) == [(0, 4)]
    assert len(content(spark, path)) == 400_003


def test_repeated_and_empty_merges_change_nothing(spark):
    path = run_path(spark, "parts")
    rows = spark.createDataFrame([(1, 2), (1, 2), (None, 4)], SCHEMA)
    for batch in (rows, rows.limit(0), rows):
        merge_rows(spark, batch, path, newest)
    assert content(spark, path) == {1: 2, None: 4}


def test_sheets_are_shuffled_before_they_are_grouped(spark, sf001):
    plan = latest_sheets(sheets(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    # Below the exchange, the plan only reads the rows.
    assert plan.count("Exchange ") == 1 and "Aggregate" not in plan.split("Exchange ")[1]
