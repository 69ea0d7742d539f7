"""Typed readers for the three delivered inputs.

Columns are bound by name and cast to the declared schema, so a file whose
column order or physical types differ still reads the same way. Parquet
scans keep column pruning and filter pushdown: the select below only
names columns, and Catalyst pushes later filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytolake.study import POPULATIONS

COUNT_SHEET_SCHEMA = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("treatment", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("sample", T.StringType()),
        T.StructField("sample_type", T.StringType()),
        T.StructField("time_from_treatment_start", T.IntegerType()),
    ]
    + [T.StructField(p, T.LongType()) for p in POPULATIONS]
    + [
        T.StructField("sheet_file", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

SUBJECT_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("change_kind", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("treatment", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

PANEL_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("sample", T.StringType()),
        T.StructField("population", T.StringType()),
        T.StructField("cell_count", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("measured_at", T.TimestampType()),
    ]
)

# Attribute columns of a subject record, in stored order.
SUBJECT_ATTRIBUTES = ("project", "condition", "age", "sex", "treatment", "response")


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types, in declared order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_typed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a delivered table and bind it to ``schema`` by column name."""
    return bind_by_name(spark.read.format(fmt).load(path), schema)


def read_count_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Wide count rows, one per sample per delivered sheet."""
    return read_typed(spark, path, COUNT_SHEET_SCHEMA)


def read_subject_updates(spark: SparkSession, path: str) -> DataFrame:
    """The change feed of subject records."""
    return read_typed(spark, path, SUBJECT_UPDATE_SCHEMA)


def read_panel_results(spark: SparkSession, path: str) -> DataFrame:
    """Long per-population results of extended panels."""
    return read_typed(spark, path, PANEL_RESULT_SCHEMA)


def input_path(folder: str, table: str) -> str:
    """Location of a delivered table inside a data folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def sheets_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_count_sheets(spark, input_path(folder, "count_sheets"))


def subject_updates_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_subject_updates(spark, input_path(folder, "subject_updates"))


def panel_results_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_panel_results(spark, input_path(folder, "panel_results"))
