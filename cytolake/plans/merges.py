"""Batch merges of the subject change feed and of panel results into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.operators import merge as mg
from cytolake.operators.normalize import sample_records
from cytolake.plans.common import CURRENT_ROWS_SQL, current, panel_results, sheets, subject_updates
from cytolake.sources.files import write_table
from cytolake.streaming.parts import merge_rows, merged_rows
from cytolake.streaming.upsert import store_path
from cytolake.study import BASELINE_DAY, MELANOMA, MIRACLIB, PBMC


def merge_subject_changes(spark: SparkSession, sheets_df: DataFrame, updates: DataFrame, state_path: str,
                          out_path: str) -> DataFrame:
    """Merge the feed into the change state, then write and return the current subjects table.

    Changes are keyed by subject; the state keeps each subject's highest
    change, so re-applying the same feed is a no-op.
    """
    merge_rows(spark, mg.change_rows(updates), state_path, mg.reduce_changes)
    state = merged_rows(spark, state_path, mg.CHANGE_STATE_SCHEMA, mg.reduce_changes)
    view = mg.subjects_view(mg.sheet_subjects(sheets_df), state)
    write_table(view, out_path)
    return spark.read.parquet(out_path)


def subject_change_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's current record after applying inserts, updates and consent withdrawals."""
    return merge_subject_changes(
        spark, sheets(spark, folder), subject_updates(spark, folder),
        store_path(spark, folder, "subject_changes"), store_path(spark, folder, "subjects"),
    )


SUBJECT_CHANGE_MERGE_SQL = """
WITH sheet_state AS (
  SELECT subject, project, condition, age, sex, treatment, response FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY subject ORDER BY exported_at DESC, sheet_file DESC, sample DESC NULLS LAST,
                                 project DESC, condition DESC, age DESC, sex DESC, treatment DESC, response DESC) AS rn
    FROM count_sheets WHERE subject IS NOT NULL) WHERE rn = 1
),
known AS (
  SELECT subject FROM count_sheets WHERE subject IS NOT NULL
  UNION SELECT subject FROM subject_updates WHERE change_kind = 'insert'
),
last_change AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY subject ORDER BY change_seq DESC) AS rn
    FROM (SELECT DISTINCT * FROM subject_updates) u WHERE subject IN (SELECT subject FROM known)
  ) WHERE rn = 1
)
SELECT COALESCE(c.subject, s.subject) AS subject_id,
  CASE WHEN c.subject IS NOT NULL THEN c.project ELSE s.project END AS project_id,
  CASE WHEN c.subject IS NOT NULL THEN c.condition ELSE s.condition END AS condition,
  CASE WHEN c.subject IS NOT NULL THEN c.age ELSE s.age END AS age,
  CASE WHEN c.subject IS NOT NULL THEN c.sex ELSE s.sex END AS sex,
  CASE WHEN c.subject IS NOT NULL THEN c.treatment ELSE s.treatment END AS treatment,
  CASE WHEN c.subject IS NOT NULL THEN c.response ELSE s.response END AS response,
  CASE WHEN c.subject IS NOT NULL THEN 'change' ELSE 'sheet' END AS source,
  c.change_seq AS last_change_seq
FROM sheet_state s FULL OUTER JOIN last_change c ON s.subject = c.subject
WHERE c.change_kind IS DISTINCT FROM 'delete'
"""


def merge_panel_results(spark: SparkSession, current_rows: DataFrame, results: DataFrame, state_path: str,
                        out_path: str) -> DataFrame:
    """Merge panel results into the panel state, then write and return the merged cell_counts table."""
    merge_rows(spark, mg.panel_rows(results), state_path, mg.reduce_panel)
    state = merged_rows(spark, state_path, mg.PANEL_STATE_SCHEMA, mg.reduce_panel)
    view = mg.cell_counts_view(current_rows, state)
    write_table(view, out_path)
    return spark.read.parquet(out_path)


def panel_results_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cell_counts with panel results merged in: new populations added, re-measures replacing counts."""
    return merge_panel_results(
        spark, current(spark, folder), panel_results(spark, folder),
        store_path(spark, folder, "panel_results"), store_path(spark, folder, "cell_counts"),
    )


PANEL_RESULTS_MERGE_SQL = "WITH " + CURRENT_ROWS_SQL.strip() + """,
pops(population) AS (VALUES ('b_cell'), ('cd8_t_cell'), ('cd4_t_cell'), ('nk_cell'), ('monocyte')),
sheet AS (
  SELECT c.sample AS sample_id, p.population,
         CASE p.population WHEN 'b_cell' THEN b_cell WHEN 'cd8_t_cell' THEN cd8_t_cell
              WHEN 'cd4_t_cell' THEN cd4_t_cell WHEN 'nk_cell' THEN nk_cell ELSE monocyte END AS cell_count
  FROM current_rows c CROSS JOIN pops p
),
panel AS (
  SELECT sample AS sample_id, population, cell_count FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sample, population ORDER BY measured_at DESC, result_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM panel_results) r WHERE sample IN (SELECT sample FROM current_rows)
  ) WHERE rn = 1
)
SELECT COALESCE(p.sample_id, s.sample_id) AS sample_id, COALESCE(p.population, s.population) AS population,
       CASE WHEN p.sample_id IS NOT NULL THEN p.cell_count ELSE s.cell_count END AS cell_count,
       CASE WHEN p.sample_id IS NOT NULL THEN 'panel' ELSE 'sheet' END AS source
FROM sheet s FULL OUTER JOIN panel p ON s.sample_id = p.sample_id AND s.population = p.population
"""


COHORT_EXTRACT_SQL = """
SELECT c.sample_id, c.population, s.subject_id, u.project_id, u.response, u.sex, c.cell_count
FROM {cell_counts} c JOIN {samples} s ON s.sample_id = c.sample_id JOIN {subjects} u ON u.subject_id = s.subject_id
WHERE u.condition = :condition AND u.treatment = :treatment AND s.sample_type = :sample_type
  AND s.time_from_treatment_start = :day
"""


def stored_cohort_extract(spark: SparkSession, folder: str, condition: str = MELANOMA, treatment: str = MIRACLIB,
                          sample_type: str = PBMC, time_from_treatment_start: int = BASELINE_DAY) -> DataFrame:
    """Stored counts of one cohort, with the current subject record of each sample.

    Brings the stored subjects, samples and cell_counts tables up to date and
    queries them; the cohort's values are passed as parameters of the query.
    """
    samples = store_path(spark, folder, "samples")
    write_table(sample_records(current(spark, folder)), samples)
    return spark.sql(
        COHORT_EXTRACT_SQL,
        args={"condition": condition, "treatment": treatment, "sample_type": sample_type, "day": time_from_treatment_start},
        cell_counts=panel_results_merge(spark, folder), samples=spark.read.parquet(samples),
        subjects=subject_change_merge(spark, folder),
    )
