"""CSV folders and stored Parquet tables.

Writers replace earlier output (``mode('overwrite')``), so a rerun of a job
gives the same folders. The reader binds CSV columns by header name and casts
them to a declared schema, treating a list of tokens as missing; what it can't
read is reported row by row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytolake.operators.ranks import join_groups
from cytolake.session import reliable_checkpoint

# Field texts read as missing in delivered CSV sheets (compared exactly: 'none' and ' NA' are values).
DEFAULT_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
)


def csv_headers(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, int]:
    """The column names of every CSV file (file, header), and the greatest number of columns."""
    lines = spark.read.option("recursiveFileLookup", True).text(paths).where("trim(value) <> '' AND _metadata.file_block_start = 0")
    first = F.min_by("value", "place").alias("line")
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"))
    lines = reliable_checkpoint(lines.groupBy("file").agg(first))
    width = lines.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
    names = F.from_csv("line", ", ".join(f"c{i} string" for i in range(width)), {"escape": '"'})
    return lines.select("file", F.array(*[names[f"c{i}"] for i in range(width)]).alias("header")), width


def read_csv_checked(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType,
    null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Read headed CSV files, bind each file's columns by its own header, cast them to ``schema`` and tell what can't be read.

    Files may order their columns differently and hold any number of further
    columns. Text is kept character for character, line breaks inside quotes
    included; a field whose whole text is a null token is null. Every row of
    every file is returned, with a last column ``problems`` in ascending order:
    ``COLUMN=TEXT`` for a field that is no value of its type, ``COLUMN missing``
    for a column that the file's header lacks, and ``more fields than columns``.
    Unreadable and missing fields are null.
    """
    headers, width = csv_headers(spark, paths)
    columns = [f"_c{i}" for i in range(width + 1)]
    raw = (
        spark.read.schema(", ".join(f"{c} string" for c in columns))
        .options(multiLine=True, escape='"', header=True, enforceSchema=True, recursiveFileLookup=True)
        .csv(paths)
        .select(F.array(*columns).alias("fields"), F.col("_metadata.file_path").alias("file"))
    )
    # Where each column of the schema stands in a file (0 if nowhere) is found once per file, not once per row.
    places = F.array(*[F.coalesce(F.array_position("header", F.lit(f.name)), F.lit(0)).cast("int") for f in schema.fields])
    headers = headers.select("file", places.alias("places"), F.size(F.array_compact("header")).alias("known"))
    rows = join_groups(raw, headers, ["file"])
    texts = [F.get("fields", F.get("places", F.lit(i)) - 1) for i in range(len(schema.fields))]
    beyond = F.exists(F.slice("fields", F.col("known") + 1, F.lit(width + 1)), lambda x: x.isNotNull())
    # A step of its own, so that every text is looked up once.
    rows = rows.select(*[t.alias(f"t{i}") for i, t in enumerate(texts)], "places", beyond.alias("beyond"))
    rows = rows.select(*[F.when(~F.col(t).isin(list(null_tokens)), F.col(t)).alias(t) for t in rows.columns[:-2]], "places", "beyond")
    out, problems = [], []
    for i, field in enumerate(schema.fields):
        text = F.col(f"t{i}")
        value = text.try_cast(field.dataType)
        out.append(value.alias(field.name))
        problem = F.when(F.get("places", F.lit(i)) == 0, F.lit(f"{field.name} missing"))
        if field.dataType != T.StringType():
            problem = problem.when(text.isNotNull() & value.isNull(), F.concat(F.lit(f"{field.name}="), text))
        problems.append(problem)
    problems.append(F.when(F.col("beyond"), F.lit("more fields than columns")))
    return rows.select(*out, F.array_sort(F.array_compact(F.array(*problems))).alias("problems"))


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] | None = None, small: bool = False) -> None:
    """Write ``df`` as a headed CSV folder, replacing any earlier one.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in name order list the rows in that order. ``small`` marks a
    result bounded by its number of groups (a report table): it is written as
    one sorted file without the sampling pass of a range partitioning.
    """
    if small:
        out = df.repartition(1)
        out = out.sortWithinPartitions(*order_by) if order_by else out
    else:
        out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").option("header", True).csv(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as a Parquet table, replacing the earlier one (or, partitioned, the partitions written)."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions of the table stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
