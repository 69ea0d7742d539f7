"""Exact ranks and quantiles for groups of any size.

A window partitioned only by the group (say, a population) sends the whole
group to one task; with one population holding a third of all rows that task
would sort a third of the data. Here Spark's range partitioning lays all rows
out in order of group and value, so a large group spans as many partitions as
its size asks for. The layout is stored once, with each row's partition
number; ranks are counted inside each (group, partition) range and shifted by
the row counts of the group's earlier ranges, a small table. Every later pass
reads the stored ranges, so ranks neither repeat nor skip.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytolake.functions.columns import join_null_safe
from cytolake.functions.shuffles import by_key
from cytolake.session import reliable_checkpoint

# Group tables up to this many rows are sent to every executor by ``join_groups``.
BROADCAST_GROUPS = 100_000


def join_groups(values: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join values with a table of one row per group, without shuffling the values by group.

    The group table is stored and counted first. With more than
    ``BROADCAST_GROUPS`` groups it is joined by a shuffle instead.
    """
    groups = reliable_checkpoint(groups)
    few = groups.count() <= BROADCAST_GROUPS
    return join_null_safe(values, F.broadcast(groups) if few else groups, keys)


# Beyond ten ranges of this many rows, the number of ranges follows the rows, so that a task's memory doesn't grow with them.
ROWS_PER_RANGE = 125_000


def _in_ranges(df: DataFrame, order: Sequence[str], ranges: int | None, source: DataFrame) -> DataFrame:
    """Rows range-partitioned by ``order`` and stored, with the partition number as ``__b``; ``source`` are the rows that they are made from."""
    if ranges is None and (rows := source.count()) > 10 * ROWS_PER_RANGE:
        ranges = -(-rows // ROWS_PER_RANGE)
    laid_out = df.repartitionByRange(*([ranges] if ranges else []), *order)
    return reliable_checkpoint(laid_out.withColumn("__b", F.spark_partition_id()))


def _offsets(placed: DataFrame, keys: list[str], measures: Mapping[str, Column]) -> DataFrame:
    """Per (group, range): the sum of each measure over earlier ranges (``__off_``) and the group (``__tot_``)."""
    per_range = placed.groupBy(*keys, "__b").agg(*[c.alias(f"__bt_{m}") for m, c in measures.items()])
    whole = Window.partitionBy(*keys)
    lower = whole.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    return per_range.select(
        *keys, "__b",
        *[F.coalesce(F.sum(f"__bt_{m}").over(lower), F.lit(0)).alias(f"__off_{m}") for m in measures],
        *[F.sum(f"__bt_{m}").over(whole).alias(f"__tot_{m}") for m in measures],
    )


def value_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    sums: Mapping[str, Column] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """One row per group and distinct value, with exact running counts.

    Output columns: ``keys``, ``value``, ``n`` (rows with that value),
    ``below`` (rows of the group with a smaller value), ``group_n`` (group size),
    and for each entry ``s`` of ``sums``: ``s`` (sum at that value),
    ``below_s`` (sum over smaller values) and ``total_s`` (group total).
    Null values are ignored. Equal values are combined before the first
    shuffle. ``ranges`` sets the number of value ranges; by default Spark's
    shuffle settings do.
    """
    if not keys:
        return value_ranks(df.withColumn("__g", F.lit(0)), ["__g"], value, sums, ranges).drop("__g")
    keys = list(keys)
    sums = dict(sums or {})
    base = df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("__v"), *[c.alias(f"__s_{k}") for k, c in sums.items()]
    )
    per_value = base.groupBy(*keys, "__v").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f"__s_{k}").alias(k) for k in sums]
    )
    placed = _in_ranges(per_value, [*keys, "__v"], ranges, df)
    return _ranked(placed, _offsets(placed, keys, {m: F.sum(m) for m in ("n", *sums)}), keys, value, list(sums))


def _ranked(placed: DataFrame, offsets: DataFrame, keys: list[str], value: str, sums: list[str]) -> DataFrame:
    """The output of ``value_ranks`` from one row per group and value ``__v``, placed in ranges ``__b``, and the ``_offsets`` of these."""
    measures = ["n", *sums]
    inside = Window.partitionBy(*keys, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
    within = placed.withColumns({f"__in_{m}": F.coalesce(F.sum(m).over(inside), F.lit(0)) for m in measures})
    ranked = join_groups(within, offsets, [*keys, "__b"])
    return ranked.select(
        *keys,
        F.col("__v").alias(value),
        "n",
        (F.col("__off_n") + F.col("__in_n")).alias("below"),
        F.col("__tot_n").alias("group_n"),
        *[F.col(k) for k in sums],
        *[(F.col(f"__off_{k}") + F.col(f"__in_{k}")).alias(f"below_{k}") for k in sums],
        *[F.col(f"__tot_{k}").alias(f"total_{k}") for k in sums],
    )


def value_layout(
    df: DataFrame, keys: Sequence[str], value: str, levels: Sequence[str] = (), ranges: int | None = None
) -> DataFrame:
    """Values counted and stored in order once, for every rank statistic of the groups and of their levels.

    One row per group, distinct non-null value and level (say, the arm of a
    trial), with its number of rows ``n``. All levels of a value lie in one
    range, so ``layout_ranks`` can rank within the groups, within each level,
    or over a selection of the levels without sorting the values again.
    """
    rows = df.where(F.col(value).isNotNull()).select(*keys, *levels, value)
    # Most values differ, so counting them before the shuffle would only fill memory.
    counted = by_key(rows, [*keys, *levels, value], df.count()).groupBy(*keys, *levels, value).agg(F.count(F.lit(1)).alias("n"))
    return _in_ranges(counted, [*keys, value], ranges, df)


def layout_ranks(
    layout: DataFrame, keys: Sequence[str], value: str, sums: Mapping[str, Column] | None = None
) -> DataFrame:
    """What ``value_ranks`` returns, read from a stored ``value_layout`` or from some levels of it.

    ``keys`` are the layout's groups, or the groups and levels. An entry of
    ``sums`` is a number per row, made from the levels.
    """
    keys, sums = list(keys), dict(sums or {})
    offsets = _offsets(layout, keys, {"n": F.sum("n"), **{k: F.sum(c * F.col("n")) for k, c in sums.items()}})
    # Partitioned for the counts of each value and for the running counts over its range at once.
    per_value = layout.repartition(2 * layout.rdd.getNumPartitions(), *keys, "__b").groupBy(*keys, "__b", F.col(value).alias("__v")).agg(
        F.sum("n").alias("n"), *[F.sum(c * F.col("n")).alias(k) for k, c in sums.items()]
    )
    return _ranked(per_value, offsets, keys, value, list(sums))


# Ranks of equal values are written out in blocks of this many, each a row of its own in the shuffle.
TIE_BLOCK = 10_000


def spread_ranks(ranked: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per ranked row, with its ``rank`` and the group size ``n``, from the output of ``value_ranks``."""
    last = F.col("below") + F.col("n")
    blocks = ranked.select(
        *keys, value, F.col("group_n").alias("size"), last.alias("last"),
        F.explode(F.sequence(F.col("below") + 1, last, F.lit(TIE_BLOCK).cast("long"))).alias("first"),
    ).repartition(*keys, value, "first")
    end = F.least(F.col("last"), F.col("first") + (TIE_BLOCK - 1))
    return blocks.select(*keys, value, F.explode(F.sequence("first", end)).alias("rank"), F.col("size").alias("n"))


def row_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tiebreak: Sequence[str] = (),
    rank_col: str = "rank",
    size_col: str = "n",
    ranges: int | None = None,
) -> DataFrame:
    """Every row with its 1-based position ``rank`` in ascending ``value`` order within its group.

    Rows with equal values are ordered by ``tiebreak`` (if given, the order is
    total and the ranks deterministic), then in the order they were read, so
    even one value held by most rows is spread over several ranges.
    ``size_col`` holds the group size. Rows with a null value are dropped.
    """
    if not keys:
        return row_ranks(
            df.withColumn("__g", F.lit(0)), ["__g"], value, tiebreak, rank_col, size_col, ranges
        ).drop("__g")
    keys = list(keys)
    order = ["__v", *tiebreak, "__read"]
    base = df.where(F.col(value).isNotNull()).withColumns(
        {"__v": F.col(value).cast("double"), "__read": F.monotonically_increasing_id()}
    )
    placed = _in_ranges(base, [*keys, *order], ranges, df)
    within = placed.withColumn("__rn", F.row_number().over(Window.partitionBy(*keys, "__b").orderBy(*order)))
    ranked = join_groups(within, _offsets(placed, keys, {"n": F.count(F.lit(1))}), [*keys, "__b"])
    return ranked.select(
        *[F.col(c) for c in df.columns],
        (F.col("__off_n") + F.col("__rn")).cast("bigint").alias(rank_col),
        F.col("__tot_n").cast("bigint").alias(size_col),
    )


def _position(method: str, p: float, n: Column) -> Column:
    if method == "linear":
        return F.lit(1.0) + F.lit(p) * (n - F.lit(1.0))
    if method == "hazen":
        return F.least(n.cast("double"), F.greatest(F.lit(1.0), F.lit(p) * n + F.lit(0.5)))
    raise ValueError(f"unknown quantile method {method!r}")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    method: str = "linear",
    ranked: DataFrame | None = None,
) -> DataFrame:
    """Exact interpolated quantiles per group: one row per group with ``n`` and one column per entry of ``probs``.

    ``linear`` puts quantile p at position 1 + p(n - 1) of the ascending values
    (NumPy's default); ``hazen`` at p*n + 0.5, clamped to [1, n]. Between two
    positions the value is interpolated linearly.
    """
    keys = list(keys)
    r = ranked if ranked is not None else value_ranks(df, keys, value)
    v = F.col(value)
    aggs = [F.first("group_n").alias("n")]

    def covers(k: Column) -> Column:
        return (F.col("below") < k) & (k <= F.col("below") + F.col("n"))

    for name, p in probs.items():
        pos = _position(method, p, F.col("group_n"))
        aggs.append(F.max(F.when(covers(F.floor(pos)), v)).alias(f"__lo_{name}"))
        aggs.append(F.max(F.when(covers(F.ceil(pos)), v)).alias(f"__hi_{name}"))
    per_group = r.groupBy(*keys).agg(*aggs)
    out = [*keys, F.col("n").cast("bigint").alias("n")]
    for name, p in probs.items():
        pos = _position(method, p, F.col("n"))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"__lo_{name}"), F.col(f"__hi_{name}")
        out.append((lo + frac * (hi - lo)).alias(name))
    return per_group.select(*out)
