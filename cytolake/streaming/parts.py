"""Tables kept up by many small merges, stored as parts.

Every merge writes its own rows as a new part and reads nothing else of the
table. When the newest parts together reach half the size of the part before
them, they are merged with it. So a table has few parts, and a row is
rewritten about as often as the table's size has doubled since it came.

A part's folder is named for the merges that it covers (``3-7``); a part
takes the place of all parts within its range. Parts are written aside and
renamed, so readers never see half of one. Replaced parts are left on disk for
readers that still use them. A table has one writer at a time.

The reduce function must be idempotent and must not depend on the order of
rows, so that a batch that is merged again after a stop changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Reduce = Callable[[DataFrame], DataFrame]


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_parts(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """First and last merge of every part that no larger one replaces, oldest first."""
    folder, fs = _file_system(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    ranges = sorted((tuple(map(int, n.split("-"))) for n in names if n[0].isdigit()), key=lambda r: (r[0], -r[1]))
    parts: list[tuple[int, int]] = []
    for first, last in ranges:
        if not parts or first > parts[-1][1]:
            parts.append((first, last))
    return parts


def _read(spark: SparkSession, path: str, parts: list[tuple[int, int]]) -> DataFrame:
    return spark.read.parquet(*[f"{path}/{first}-{last}" for first, last in parts])


def _write(spark: SparkSession, rows: DataFrame, path: str, first: int, last: int) -> None:
    aside = f"{path}/_{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(aside)
    source, fs = _file_system(spark, aside)
    target, _ = _file_system(spark, f"{path}/{first}-{last}")
    if fs.exists(target) or not fs.rename(source, target):
        raise RuntimeError(f"part {first}-{last} of {path} could not be stored; does another job write this table?")


def merge_rows(spark: SparkSession, rows: DataFrame, path: str, reduce: Reduce, first: Reduce | None = None) -> DataFrame:
    """Merge ``rows`` into the table at ``path``, at a cost that follows their own number; returns them as stored.

    ``first`` makes reduced rows of the table from ``rows``, if these come in another form.
    """
    parts = current_parts(spark, path)
    number = parts[-1][1] + 1 if parts else 0
    _write(spark, (first or reduce)(rows), path, number, number)
    parts.append((number, number))
    stored = _read(spark, path, parts[-1:])

    def size(part: tuple[int, int]) -> int:
        folder, fs = _file_system(spark, f"{path}/{part[0]}-{part[1]}")
        return fs.getContentSummary(folder).getLength()

    start, newest = len(parts) - 1, size(parts[-1])
    while start and (before := size(parts[start - 1])) <= 2 * newest:
        start, newest = start - 1, newest + before
    if start < len(parts) - 1:
        _write(spark, reduce(_read(spark, path, parts[start:])), path, parts[start][0], number)
    return stored


def merged_rows(spark: SparkSession, path: str, schema: str, reduce: Reduce) -> DataFrame:
    """The rows that all merges into the table at ``path`` leave; none if there was no merge yet."""
    parts = current_parts(spark, path)
    if not parts:
        return spark.createDataFrame([], schema)
    # A part on its own is reduced already.
    return reduce(_read(spark, path, parts)) if len(parts) > 1 else _read(spark, path, parts)
