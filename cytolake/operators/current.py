"""Re-delivery resolution: one current sheet row per sample.

Labs re-send sheets (exact repeats) and send corrections (same sample,
changed counts, later export). The current row of a sample is its row with
the latest ``exported_at``, then the greatest ``sheet_file``; exact repeats
count once, and a sample whose latest rows still differ is left out because
no row can be trusted over the other.

Plan: one hash shuffle on ``sample`` and one sort, latest row first, which
all windows share. Rows are compared by a 64-bit hash of all their columns, so
no task holds a table of whole rows. A sample code is a high-cardinality key,
so no task receives a hot group, and the number of tasks follows the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.columns import row_hash
from cytolake.functions.shuffles import by_key

ORDER_COLUMNS = ("exported_at", "sheet_file")


def latest_rows(
    df: DataFrame,
    key: Sequence[str] = ("sample",),
    order: Sequence[str] = ORDER_COLUMNS,
    with_versions: bool = False,
) -> DataFrame:
    """Keep, per non-null ``key``, the distinct row with the greatest ``order`` tuple.

    Keys whose greatest ``order`` tuple is shared by different rows are dropped.
    With ``with_versions`` a ``versions`` column counts the distinct delivered
    rows of the key (all columns compared, nulls equal).
    """
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    hashed = by_key(df.where(present), key, df.count()).withColumn("__hash", row_hash(df.columns))
    first = Window.partitionBy(*key).orderBy(*[F.desc(c) for c in order], "__hash")
    every = first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marks = {
        "__place": F.row_number().over(first),
        # The first row has the smallest hash of the greatest ``order`` tuple; this is the largest.
        "__top": F.max(F.struct(*order, "__hash")).over(every)["__hash"],
    }
    if with_versions:
        marks["versions"] = F.size(F.collect_set("__hash").over(every)).cast("bigint")
    latest = hashed.withColumns(marks).where("__place = 1 AND __top = __hash")
    return latest.drop("__hash", "__place", "__top")


def current_sheet_rows(sheets: DataFrame, with_versions: bool = False) -> DataFrame:
    """The current count-sheet row of every sample (see module docstring)."""
    return latest_rows(sheets, ("sample",), ORDER_COLUMNS, with_versions=with_versions)


def current_subject_rows(sheets: DataFrame) -> DataFrame:
    """Per non-null subject, its sheet row with the latest export, then sheet file, then sample code.

    Ties that remain are between rows equal in all three; their attributes are
    taken from the greatest full row, so the choice is deterministic.
    """
    order = ("exported_at", "sheet_file", "sample")
    others = [c for c in sheets.columns if c not in ("subject", *order)]
    # Shuffled before they are grouped: a subject's few rows seldom meet in one part of the input.
    by_subject = by_key(sheets.where(F.col("subject").isNotNull()), ["subject"], sheets.count()).groupBy("subject")
    latest = by_subject.agg(F.max(F.struct(*order, *others)).alias("w"))
    return latest.select("subject", *[F.col(f"w.{c}").alias(c) for c in sheets.columns if c != "subject"])
