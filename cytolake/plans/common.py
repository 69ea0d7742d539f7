"""Inputs shared by the study jobs, and SQL fragments that restate them for cross-checks.

The SQL constants in ``cytolake.plans`` state what a job returns in plain SQL
(DuckDB dialect) over the delivered tables registered as views under their
names. Tests run them beside the Spark jobs and compare the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytolake.operators.cohorts import cohort
from cytolake.operators.current import current_sheet_rows
from cytolake.operators.frequency import relative_frequency
from cytolake.sources.derived import cached_table
from cytolake.sources.sheets import input_path, panel_results_in, sheets_in, subject_updates_in
from cytolake.study import NON_RESPONDER, RESPONDER, TREATED_PBMC


def sheets(spark: SparkSession, folder: str) -> DataFrame:
    return sheets_in(spark, folder)


def subject_updates(spark: SparkSession, folder: str) -> DataFrame:
    return subject_updates_in(spark, folder)


def panel_results(spark: SparkSession, folder: str) -> DataFrame:
    return panel_results_in(spark, folder)


def current_with_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Current sheet rows with their version counts, as a derived table kept while the sheets are unchanged."""
    return cached_table(
        spark, "current_sheet_rows", [input_path(folder, "count_sheets")],
        # Sorted by the cohort columns, so Parquet row-group statistics let cohort filters skip data.
        lambda: current_sheet_rows(sheets_in(spark, folder), with_versions=True).sortWithinPartitions(
            "condition", "treatment", "sample_type", "sample"
        ),
    )


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The current sheet row of every sample."""
    return current_with_versions(spark, folder).drop("versions")


# Sample attributes carried on every row of the shared frequency table.
FREQUENCY_ATTRIBUTES = ("project", "condition", "treatment", "sample_type", "response", "time_from_treatment_start")


def frequency_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The shared frequency table that all analyses read, kept while the sheets are unchanged.

    One row per current sample and population: total_count, count,
    percentage, and the sample's attributes, so that no analysis joins them.
    """
    return cached_table(
        spark, "frequencies", [input_path(folder, "count_sheets")],
        lambda: relative_frequency(current(spark, folder), keep=FREQUENCY_ATTRIBUTES),
    )


def treated_pbmc_values(spark: SparkSession, folder: str, labelled: bool = True, keys=("response",)) -> DataFrame:
    """Non-null percentages of the melanoma, miraclib, PBMC cohort, with ``keys`` carried along.

    They are read from the shared frequency table, whose row groups are
    sorted by cohort, so that the scan skips the other cohorts.
    """
    rows = cohort(frequency_rows(spark, folder), TREATED_PBMC, labelled_by="response" if labelled else None)
    return rows.where("percentage IS NOT NULL").select(*keys, "sample", "population", "percentage")


def responder_arms(values: DataFrame) -> DataFrame:
    """Only values of the two arms: response exactly 'yes' or 'no'."""
    return values.where(values["response"].isin(RESPONDER, NON_RESPONDER))


# Current rows: per sample, the distinct row with the latest export, then the
# greatest sheet file; samples still tied between different rows are left out.
CURRENT_ROWS_SQL = """
current_rows AS (
  SELECT * EXCLUDE (rk, n_top) FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY sample) AS n_top FROM (
      SELECT *, RANK() OVER (PARTITION BY sample ORDER BY exported_at DESC, sheet_file DESC) AS rk
      FROM (SELECT DISTINCT * FROM count_sheets WHERE sample IS NOT NULL)
    ) WHERE rk = 1
  ) WHERE n_top = 1
)"""

# Long frequency rows of the current rows, one per population, nulls kept.
FREQUENCY_ROWS_SQL = CURRENT_ROWS_SQL + """,
pops(population) AS (VALUES ('b_cell'), ('cd8_t_cell'), ('cd4_t_cell'), ('nk_cell'), ('monocyte')),
totals AS (
  SELECT *, COALESCE(b_cell, 0) + COALESCE(cd8_t_cell, 0) + COALESCE(cd4_t_cell, 0)
            + COALESCE(nk_cell, 0) + COALESCE(monocyte, 0) AS total_count
  FROM current_rows
),
freq AS (
  SELECT t.*, p.population,
         CASE p.population WHEN 'b_cell' THEN b_cell WHEN 'cd8_t_cell' THEN cd8_t_cell
              WHEN 'cd4_t_cell' THEN cd4_t_cell WHEN 'nk_cell' THEN nk_cell ELSE monocyte END AS cnt
  FROM totals t CROSS JOIN pops p
),
freq_pct AS (
  SELECT *, CASE WHEN cnt IS NULL OR total_count = 0 THEN NULL
                 ELSE CAST(cnt AS DOUBLE) / CAST(total_count AS DOUBLE) * 100 END AS percentage
  FROM freq
)"""

# Non-null percentages of the labelled melanoma, miraclib, PBMC cohort.
TREATED_PBMC_VALUES_SQL = FREQUENCY_ROWS_SQL + """,
cohort_values AS (
  SELECT sample, population, percentage, response, project FROM freq_pct
  WHERE condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC'
    AND response IS NOT NULL AND percentage IS NOT NULL
)"""
