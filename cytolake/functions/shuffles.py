"""Shuffles whose number of parts follows the rows.

By default a shuffle has as many parts as the session says, however many rows
there are, and small parts are merged by their compressed size. So a task that
sorts or groups its part needs more memory, and then disk, as a table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_PART = 125_000


def by_key(df: DataFrame, keys: Sequence[str], rows: int | None = None) -> DataFrame:
    """``df`` with equal ``keys`` in one part, and parts of about ``ROWS_PER_PART`` rows if the table is large.

    ``rows`` is the number of rows if the caller knows it; else they are counted,
    so ``df`` should be read from storage.
    """
    parts = -(-(df.count() if rows is None else rows) // ROWS_PER_PART)
    if parts <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(parts, *keys)
