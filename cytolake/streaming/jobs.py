"""Structured Streaming merges: sheets, subject changes and panel results read as file streams.

Each stream reads its table, stored as single files or as folders of part
files, with the declared schema, and merges every micro-batch into a stored
table with ``foreachBatch``, at a cost that follows the batch and not the
table. The stream's checkpoint records which files were read, so a stopped
stream resumes where it left off; a micro-batch replayed after a failure is
merged again without effect, because every merge is idempotent.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytolake.functions.columns import row_hash
from cytolake.operators.frequency import relative_frequency
from cytolake.streaming.parts import merge_rows
from cytolake.study import POPULATIONS

SHEET_ORDER = ("exported_at", "sheet_file")


def file_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Files or folders named ``table*.parquet`` in ``folder`` as a stream, bound to the declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(posixpath.join(folder, f"{table}*.parquet"))


def run_to_end(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop (resumable from ``checkpoint``)."""
    query = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_delivery(key: Sequence[str]) -> Callable[..., DataFrame]:
    """Reduce: one row per ``key`` from its latest delivery, marked as ``tied`` if that gives different rows for it.

    ``more`` are further aggregates to return beside it. Rows are shuffled by
    sample before they are grouped: a sample's rows lie side by side in a stored
    table, and stay so, which makes the shuffle a fraction of the size.
    """
    def reduce(rows: DataFrame, *more: Column, names: Sequence[str] = ()) -> DataFrame:
        values = [c for c in rows.columns if c not in (*key, *DELIVERY)]
        top = F.max(F.struct(*DELIVERY, *values)).alias("__top")
        # The same order with the hashes reversed: the latest delivery's smallest hash.
        low = F.max(F.struct(*SHEET_ORDER, F.bitwise_not("row_hash").alias("row_hash"))).alias("__low")
        one = rows.repartition("sample").groupBy(*key).agg(top, low, *[c.alias(n) for c, n in zip(more, names)])
        tied = F.col("__top.tied") | (F.col("__top.row_hash") != F.bitwise_not("__low.row_hash"))
        return one.select(*[tied.alias(c) if c == "tied" else F.col(c if c in key else f"__top.{c}") for c in rows.columns], *names)
    return reduce


# What a stored row of a sheet table carries besides its values: the delivery it is from, and whether that settles the sample.
DELIVERY = (*SHEET_ORDER, "row_hash", "tied")
# All rows of a sample come from one delivery, so each of its populations is reduced alike.
reduce_long = latest_delivery(["sample", "population"])


def latest_sheets(sheets: DataFrame) -> DataFrame:
    """One row per sample from its latest delivery, reduced before it becomes one row per population."""
    rows = sheets.where(F.col("sample").isNotNull()).withColumns({"row_hash": row_hash(sheets.columns), "tied": F.lit(False)})
    return latest_delivery(["sample"])(rows.select("sample", *POPULATIONS, *DELIVERY))


def delivered_counts(sheets: DataFrame) -> DataFrame:
    """Long counts of the latest sheet rows, each with its delivery."""
    return latest_sheets(sheets).unpivot(["sample", *DELIVERY], list(POPULATIONS), "population", "cell_count")


def delivered_frequencies(sheets: DataFrame) -> DataFrame:
    """Long relative frequencies of the latest sheet rows, each with its delivery."""
    return relative_frequency(latest_sheets(sheets), keep=DELIVERY)


def ingest(spark: SparkSession, stream: DataFrame, path: str, rows: Callable[[DataFrame], DataFrame],
           reduce: Callable[[DataFrame], DataFrame], checkpoint: str, reduced: bool = False) -> None:
    """Merge ``rows`` of every micro-batch into the table stored at ``path``; ``reduced`` if they need no reducing first."""
    def merge(batch: DataFrame, _id: int) -> None:
        if reduced:
            merge_rows(spark, batch, path, reduce, first=rows)
        else:
            merge_rows(spark, rows(batch), path, reduce)

    run_to_end(stream, merge, checkpoint)
