"""Cohort selection, category levels and binary encodings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.functions.columns import capitalize_first, equals_exactly
from cytolake.study import MALE, NON_RESPONDER, RESPONDER


def cohort(df: DataFrame, where: dict, labelled_by: str | None = None) -> DataFrame:
    """Rows matching every exact equality in ``where``; optionally only rows with a non-null label."""
    pred = equals_exactly(where)
    if labelled_by:
        pred = pred & F.col(labelled_by).isNotNull()
    return df.where(pred)


def response_label(col: str = "response"):
    """1 for exactly 'yes', 0 for exactly 'no', NULL otherwise."""
    c = F.col(col)
    return F.when(c == F.lit(RESPONDER), F.lit(1)).when(c == F.lit(NON_RESPONDER), F.lit(0))


def is_male(col: str = "sex"):
    """1 if sex is exactly 'M', else 0 (null included)."""
    return F.col(col).eqNullSafe(F.lit(MALE)).cast("int")


def binary_encodings(current: DataFrame) -> DataFrame:
    """Per sample: the 0/1 response label and the is_male flag."""
    return current.select("sample", response_label().alias("label"), is_male().alias("is_male"))


def category_levels(df: DataFrame, columns: Sequence[str] = ("condition", "treatment")) -> DataFrame:
    """Distinct non-null levels of each column with a display label (first character upper case)."""
    parts = [
        df.where(F.col(c).isNotNull()).select(F.lit(c).alias("column_name"), F.col(c).alias("level")).distinct()
        for c in columns
    ]
    levels = parts[0]
    for p in parts[1:]:
        levels = levels.unionByName(p)
    return levels.withColumn("label", capitalize_first(F.col("level"))).orderBy("column_name", "level")
