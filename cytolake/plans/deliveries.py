"""One new delivery of sheets applied to the stored frequency table, with a report of what it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.operators.frequency import percentage
from cytolake.plans.common import FREQUENCY_ROWS_SQL, sheets
from cytolake.plans.streams import FREQUENCY_SCHEMA
from cytolake.session import run_path
from cytolake.streaming.jobs import DELIVERY, reduce_long
from cytolake.streaming.jobs import delivered_frequencies as frequency_view
from cytolake.streaming.parts import merge_rows, merged_rows

# The delivery that the update reports by default holds everything exported from here on.
DELIVERY_START = "2026-07-01T00:00:00Z"


def stored_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """The stored frequency table: sample, total_count, population, count, percentage."""
    return settled(merged_rows(spark, f"{root}/frequencies", FREQUENCY_SCHEMA, reduce_long))


def settled(rows: DataFrame) -> DataFrame:
    """Frequencies of the samples whose latest delivery gives only one row for them."""
    return rows.where("NOT tied").drop(*DELIVERY)


def update_frequencies(spark: SparkSession, delivered: DataFrame, root: str) -> DataFrame:
    """Apply delivered sheet rows to the frequency table under ``root`` and report the rows that differ afterwards.

    Only the delivery's own samples are resolved and computed. They are stored
    beside the older rows, each with its delivery, and the latest one counts.
    Applying a delivery again changes nothing.
    """
    path = f"{root}/frequencies"
    before = merged_rows(spark, path, FREQUENCY_SCHEMA, reduce_long)
    fresh = merge_rows(spark, delivered.where("sample IS NOT NULL"), path, reduce_long, first=frequency_view)
    return frequency_changes(before, fresh)


def frequency_changes(before: DataFrame, fresh: DataFrame) -> DataFrame:
    """Rows of the table ``before`` that merging ``fresh`` adds, removes, or changes in count or total_count.

    Both tables are shuffled once, together. Percentages follow from the counts and are worked out at the end.
    """
    rows = before.withColumn("fresh", F.lit(False)).unionByName(fresh.withColumn("fresh", F.lit(True))).drop("percentage")
    pair = F.struct("count", "total_count")
    merged = reduce_long(rows, F.max(F.when(~F.col("fresh") & ~F.col("tied"), pair)), F.bool_or("fresh"), names=("old", "named"))
    both = merged.where("named").select("sample", "population", "old", F.when(~F.col("tied"), pair).alias("new"))
    same = F.col("old.count").eqNullSafe(F.col("new.count")) & F.col("old.total_count").eqNullSafe(F.col("new.total_count"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    # Neither before nor after: a sample that was tied and still is.
    both = both.where("old IS NOT NULL OR new IS NOT NULL").withColumn("change", change).where("change IS NOT NULL")
    return both.select(
        "sample", "population", "change", F.col("old.count").alias("old_count"), F.col("new.count").alias("new_count"),
        percentage(F.col("old.count"), F.col("old.total_count")).alias("old_percentage"),
        percentage(F.col("new.count"), F.col("new.total_count")).alias("new_percentage"),
    )


def delivery_frequency_update(spark: SparkSession, folder: str, start: str = DELIVERY_START) -> DataFrame:
    """Every frequency that the sheets exported from ``start`` on add, change or remove in the table stored before them."""
    rows, root = sheets(spark, folder), run_path(spark, "frequency_update")
    is_new = F.col("exported_at") >= F.lit(start).cast("timestamp")
    update_frequencies(spark, rows.where(~is_new), root)
    return update_frequencies(spark, rows.where(is_new), root)


DELIVERY_FREQUENCY_UPDATE_SQL = f"""
WITH early_sheets AS (SELECT * FROM count_sheets WHERE exported_at < TIMESTAMPTZ '{DELIVERY_START}'),
old AS (WITH {FREQUENCY_ROWS_SQL.replace("FROM count_sheets", "FROM early_sheets")} SELECT * FROM freq_pct),
new AS (WITH {FREQUENCY_ROWS_SQL} SELECT * FROM freq_pct)
SELECT COALESCE(o.sample, n.sample) AS sample, COALESCE(o.population, n.population) AS population,
       CASE WHEN o.sample IS NULL THEN 'added' WHEN n.sample IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.cnt AS old_count, n.cnt AS new_count, o.percentage AS old_percentage, n.percentage AS new_percentage
FROM old o FULL OUTER JOIN new n ON o.sample = n.sample AND o.population = n.population
WHERE o.sample IS NULL OR n.sample IS NULL OR o.cnt IS DISTINCT FROM n.cnt OR o.total_count IS DISTINCT FROM n.total_count
"""
