"""Where stored tables lie, and bucketed tables of which a change rewrites only the buckets that it touches."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.sources.files import replace_partitions
from cytolake.session import table_path

BUCKETS = 64


def store_path(spark: SparkSession, folder: str, name: str) -> str:
    """Location of a stored table that belongs to the inputs in ``folder``."""
    tag = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return table_path(spark, "stores", tag, name)


def bucket_of(key: Sequence[str], buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def rewrite_buckets(spark: SparkSession, rows: DataFrame, path: str, touched: list[int]) -> None:
    """Replace the buckets ``touched`` of a published table by ``rows``; other buckets stay as they are.

    Every touched bucket also gets a row with nothing but its number, so that a
    bucket whose rows are all gone is rewritten too; readers leave these rows out.

    ``rows`` may be read from these buckets: the new files are written aside and
    take the place of the old ones at the end. They are as the rows come, so
    rows of a bucket should come together, as they do from its files.
    """
    marks = spark.createDataFrame([(b,) for b in touched], "bucket int").coalesce(1)
    replace_partitions(rows.unionByName(marks, allowMissingColumns=True), path, ["bucket"])
