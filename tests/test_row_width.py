"""Wide rows are shuffled and sorted once, and become long rows only afterwards."""

import os

from pyspark.sql import types as T
from cytolake.operators.current import current_sheet_rows, latest_rows
from cytolake.sources.files import read_csv_checked
from cytolake.sources.sheets import sheets_in


def plan_of(df):
    """The physical plan as text, the last step first."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_rows_need_one_sort_and_no_table_of_whole_rows(spark, sf001):
    plan = plan_of(current_sheet_rows(sheets_in(spark, sf001), with_versions=True))
    assert plan.count("Sort [") == plan.count("Exchange") == 1 and "HashAggregate" not in plan


def test_latest_rows_with_copies_ties_and_nulls(spark):
    rows = [("a", 1, "x", 5), ("a", 2, "x", None), ("a", 2, "x", None), ("b", 1, "x", 5), ("b", 1, "x", None), ("c", None, "y", 1),
            ("c", None, "x", 2), (None, 1, "x", 1)]
    table = spark.createDataFrame(rows, "sample string, exported_at int, sheet_file string, n int")
    assert sorted(map(tuple, latest_rows(table, with_versions=True).collect())) == [("a", 2, "x", None, 2), ("c", None, "y", 1, 2)]


def test_csv_columns_are_looked_up_once_per_file(spark, tmp_path):
    for name, text in (("a", "n,t\n1,x\nERR,y\n"), ("b", "t\nz\n")):
        (tmp_path / f"{name}.csv").write_text(text)
    schema = T.StructType([T.StructField("t", T.StringType()), T.StructField("n", T.IntegerType())])
    rows = read_csv_checked(spark, os.fspath(tmp_path), schema)
    assert "array_position" not in plan_of(rows)
    assert sorted(map(tuple, rows.collect())) == [("x", 1, []), ("y", None, ["n=ERR"]), ("z", None, ["n missing"])]
