"""Scalar helpers written as Spark column expressions (JVM-side, code-generated)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double to ``digits`` places, halves to even, on the scaled value (0.125 -> 0.12)."""
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def capitalize_first(col: Column) -> Column:
    """First character upper case, the rest lower case ('PBMC' -> 'Pbmc', ' no' -> ' no')."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(col.substr(F.lit(2), F.length(col))))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division that yields NULL (never NaN or an error) when the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def equals_exactly(values: dict) -> Column:
    """AND of exact, case-sensitive equalities; a null never matches."""
    pred = F.lit(True)
    for name, value in values.items():
        pred = pred & (F.col(name) == F.lit(value))
    return pred


def row_hash(columns: Sequence[str]) -> Column:
    """64-bit hash of a row's values and of where its nulls stand, which the hash of the values passes over."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.xxhash64(*columns, nulls)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null, keeping one copy of each key column."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        joined = joined.select(
            *[F.coalesce(left[k], renamed[f"__r_{k}"]).alias(k) for k in keys],
            *[c for c in joined.columns if c not in keys and not c.startswith("__r_")],
        )
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])
