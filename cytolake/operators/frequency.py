"""Row totals, relative frequencies and the per-sample percentage matrix.

Everything here is a narrow (per-row) transformation of wide rows: totals
and percentages are column arithmetic and ``unpivot`` is a generator, so the
whole step fuses into the scan's code-generated stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytolake.functions.columns import ratio
from cytolake.study import POPULATIONS


def row_total(cols: Sequence[str] = POPULATIONS) -> Column:
    """Sum of the non-null counts among ``cols`` (0 if all are null), as bigint."""
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint"))
    return total


def counted_populations(cols: Sequence[str] = POPULATIONS) -> Column:
    """How many of ``cols`` are non-null."""
    n = F.lit(0)
    for c in cols:
        n = n + F.col(c).isNotNull().cast("int")
    return n


def percentage(count: Column, total: Column) -> Column:
    """``(count / total) * 100`` in that order; NULL when count is NULL or total is 0."""
    return ratio(count, total) * F.lit(100.0)


def with_percentages(wide: DataFrame, cols: Sequence[str] = POPULATIONS, total_col: str = "total_count") -> DataFrame:
    """Replace each count column by its percentage of the row total (the wide percentage matrix)."""
    with_total = wide.withColumn(total_col, row_total(cols))
    return with_total.withColumns({c: percentage(F.col(c), F.col(total_col)) for c in cols})


def unpivot_counts(
    wide: DataFrame,
    ids: Sequence[str],
    cols: Sequence[str] = POPULATIONS,
    name_col: str = "population",
    value_col: str = "cell_count",
) -> DataFrame:
    """Wide counts to long rows; nulls and repeated rows are kept as delivered."""
    return wide.unpivot(list(ids), list(cols), name_col, value_col)


def relative_frequency(
    wide: DataFrame,
    id_col: str = "sample",
    cols: Sequence[str] = POPULATIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Long frequency rows ``(sample, total_count, population, count, percentage, *keep)``."""
    totals = wide.withColumn("total_count", row_total(cols))
    long = totals.unpivot([id_col, "total_count", *keep], list(cols), "population", "count")
    return long.select(
        F.col(id_col),
        "total_count",
        "population",
        F.col("count").cast("bigint").alias("count"),
        percentage(F.col("count"), F.col("total_count")).alias("percentage"),
        *keep,
    )


def percentage_values(
    wide: DataFrame,
    keys: Sequence[str] = (),
    cols: Sequence[str] = POPULATIONS,
    id_col: str = "sample",
) -> DataFrame:
    """Long ``(keys..., sample, population, percentage)`` with null percentages left out."""
    freq = relative_frequency(wide, id_col, cols, keep=list(keys))
    return freq.where(F.col("percentage").isNotNull()).select(*keys, id_col, "population", "percentage")
