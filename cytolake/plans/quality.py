"""Data-quality jobs over delivered sheets, change feeds and panel results.

Each check is one scan plus at most one shuffle on its key; reports only
read, and nothing is removed from the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.operators.current import current_sheet_rows
from cytolake.operators.normalize import (
    SAMPLE_ATTRIBUTES,
    SUBJECT_ATTRIBUTES,
    attribute_conflicts,
    count_conflicts,
    repeated_rows,
    split_quarantine,
)
from cytolake.plans.common import CURRENT_ROWS_SQL, current_with_versions, panel_results, sheets, subject_updates
from cytolake.plans.tables import load_clinical_tables
from cytolake.session import reliable_checkpoint
from cytolake.streaming.upsert import store_path
from cytolake.sources.files import write_table
from cytolake.study import POPULATIONS


def current_sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The one current sheet row per sample, with how many different versions arrived."""
    cur = current_with_versions(spark, folder)
    return cur.select("sample", "subject", "sheet_file", "exported_at", "versions", *POPULATIONS)


CURRENT_SAMPLE_ROWS_SQL = """
WITH versions AS (
  SELECT sample, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM count_sheets WHERE sample IS NOT NULL)
  GROUP BY sample
), """ + CURRENT_ROWS_SQL.strip() + """
SELECT c.sample, c.subject, c.sheet_file, c.exported_at, v.versions,
       c.b_cell, c.cd8_t_cell, c.cd4_t_cell, c.nk_cell, c.monocyte
FROM current_rows c JOIN versions v USING (sample)
"""


def repeated_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows delivered more than once with identical content, and how many copies arrived."""
    return repeated_rows(sheets(spark, folder), ["sample", "sheet_file", "exported_at"])


REPEATED_SHEET_ROWS_SQL = """
SELECT sample, sheet_file, exported_at, COUNT(*) AS copies
FROM count_sheets
GROUP BY project, subject, condition, age, sex, treatment, response, sample, sample_type,
         time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte, sheet_file, exported_at
HAVING COUNT(*) > 1
"""


def quarantined_sheet_rows(sheets_df: DataFrame) -> DataFrame:
    """Failing sheet rows with the sorted list of reasons they fail."""
    failing, _ = split_quarantine(sheets_df)
    return failing.select("sample", "subject", "sheet_file", "exported_at", "reasons")


def sheet_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside sheet rows that break the basic rules, and load the others.

    Writes the quarantine table, which it returns, and the subjects, samples
    and cell_counts tables of the clean rows.
    """
    path = store_path(spark, folder, "quarantine/count_sheets")
    failing, clean = split_quarantine(sheets(spark, folder))
    write_table(failing, path)
    load_clinical_tables(spark, reliable_checkpoint(current_sheet_rows(clean)), store_path(spark, folder, "clean"))
    stored = spark.read.parquet(path)
    return stored.select("sample", "subject", "sheet_file", "exported_at", "reasons")


SHEET_ROW_QUARANTINE_SQL = """
WITH r AS (
  SELECT sample, subject, sheet_file, exported_at,
    list_filter([
      CASE WHEN response IS NOT NULL AND response NOT IN ('yes', 'no') THEN 'bad_response' END,
      CASE WHEN sex IS NOT NULL AND sex NOT IN ('M', 'F') THEN 'bad_sex' END,
      CASE WHEN time_from_treatment_start IS NULL OR time_from_treatment_start < 0 THEN 'bad_time' END,
      CASE WHEN sample IS NULL THEN 'missing_sample' END,
      CASE WHEN subject IS NULL THEN 'missing_subject' END,
      CASE WHEN COALESCE(b_cell < 0, false) OR COALESCE(cd8_t_cell < 0, false) OR COALESCE(cd4_t_cell < 0, false)
             OR COALESCE(nk_cell < 0, false) OR COALESCE(monocyte < 0, false) THEN 'negative_count' END,
      CASE WHEN NOT (COALESCE(b_cell > 0, false) OR COALESCE(cd8_t_cell > 0, false) OR COALESCE(cd4_t_cell > 0, false)
             OR COALESCE(nk_cell > 0, false) OR COALESCE(monocyte > 0, false)) THEN 'zero_total' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM count_sheets
)
SELECT * FROM r WHERE len(reasons) > 0
"""


def flag_load(spark: SparkSession, folder: str, check: str, conflicts: DataFrame) -> DataFrame:
    """Store the conflicts of a key check and whether they fail the load; returns the conflicts."""
    conflicts = reliable_checkpoint(conflicts)
    status = conflicts.agg(
        F.lit(check).alias("check"), F.count(F.lit(1)).alias("conflicts"), (F.count(F.lit(1)) > 0).alias("failed")
    )
    write_table(status, store_path(spark, folder, f"load_status/{check}"))
    return conflicts


def subject_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects whose sheet rows disagree on their attributes, and which attributes differ; any fails the load."""
    conflicts = attribute_conflicts(sheets(spark, folder), "subject", SUBJECT_ATTRIBUTES, with_differing=True)
    return flag_load(spark, folder, "subjects", conflicts)


SUBJECT_KEY_CONFLICTS_SQL = """
WITH t AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response
           FROM count_sheets WHERE subject IS NOT NULL),
g AS (
  SELECT subject, COUNT(*) AS versions,
    COUNT(DISTINCT age) + MAX(CASE WHEN age IS NULL THEN 1 ELSE 0 END) AS n_age,
    COUNT(DISTINCT condition) + MAX(CASE WHEN condition IS NULL THEN 1 ELSE 0 END) AS n_condition,
    COUNT(DISTINCT project) + MAX(CASE WHEN project IS NULL THEN 1 ELSE 0 END) AS n_project,
    COUNT(DISTINCT response) + MAX(CASE WHEN response IS NULL THEN 1 ELSE 0 END) AS n_response,
    COUNT(DISTINCT sex) + MAX(CASE WHEN sex IS NULL THEN 1 ELSE 0 END) AS n_sex,
    COUNT(DISTINCT treatment) + MAX(CASE WHEN treatment IS NULL THEN 1 ELSE 0 END) AS n_treatment
  FROM t GROUP BY subject HAVING COUNT(*) > 1
)
SELECT subject, versions, list_filter([
  CASE WHEN n_age > 1 THEN 'age' END, CASE WHEN n_condition > 1 THEN 'condition' END,
  CASE WHEN n_project > 1 THEN 'project' END, CASE WHEN n_response > 1 THEN 'response' END,
  CASE WHEN n_sex > 1 THEN 'sex' END, CASE WHEN n_treatment > 1 THEN 'treatment' END], lambda x: x IS NOT NULL) AS differing
FROM g
"""


def sample_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sample codes whose sheet rows disagree on subject, sample type or time point; any fails the load."""
    out = attribute_conflicts(sheets(spark, folder), "sample", SAMPLE_ATTRIBUTES)
    return flag_load(spark, folder, "samples", out.select("sample", F.col("versions").cast("bigint")))


SAMPLE_KEY_CONFLICTS_SQL = """
SELECT sample, COUNT(*) AS versions FROM (
  SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start FROM count_sheets WHERE sample IS NOT NULL
) GROUP BY sample HAVING COUNT(*) > 1
"""


def count_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """(sample, population) pairs that the delivered sheets give more than one value."""
    return count_conflicts(sheets(spark, folder))


COUNT_KEY_CONFLICTS_SQL = """
WITH pops(population) AS (VALUES ('b_cell'), ('cd8_t_cell'), ('cd4_t_cell'), ('nk_cell'), ('monocyte')),
l AS (
  SELECT s.sample, p.population,
         CASE p.population WHEN 'b_cell' THEN b_cell WHEN 'cd8_t_cell' THEN cd8_t_cell
              WHEN 'cd4_t_cell' THEN cd4_t_cell WHEN 'nk_cell' THEN nk_cell ELSE monocyte END AS cell_count
  FROM count_sheets s CROSS JOIN pops p WHERE s.sample IS NOT NULL
)
SELECT sample, population, COUNT(*) AS rows,
       COUNT(DISTINCT cell_count) + MAX(CASE WHEN cell_count IS NULL THEN 1 ELSE 0 END) AS "values"
FROM l GROUP BY sample, population
HAVING COUNT(DISTINCT cell_count) + MAX(CASE WHEN cell_count IS NULL THEN 1 ELSE 0 END) > 1
"""


def orphan_panel_results(spark: SparkSession, folder: str) -> DataFrame:
    """Panel results (once per result_id) for samples that no delivered sheet contains."""
    known = sheets(spark, folder).where(F.col("sample").isNotNull()).select("sample").distinct()
    results = panel_results(spark, folder).select("result_id", "sample", "population", "measured_at").distinct()
    return results.join(known, "sample", "left_anti").select("result_id", "sample", "population", "measured_at")


ORPHAN_PANEL_RESULTS_SQL = """
SELECT DISTINCT result_id, sample, population, measured_at FROM panel_results p
WHERE NOT EXISTS (SELECT 1 FROM count_sheets s WHERE s.sample = p.sample)
"""


def known_subjects(sheets_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Subjects named by any sheet row or by any 'insert' change."""
    from_sheets = sheets_df.where(F.col("subject").isNotNull()).select("subject")
    from_inserts = updates.where(F.col("change_kind") == "insert").select("subject")
    return from_sheets.unionByName(from_inserts).distinct()


def orphan_subject_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes (once per change_seq) naming subjects that neither the sheets nor any insert know."""
    updates = subject_updates(spark, folder)
    known = known_subjects(sheets(spark, folder), updates)
    changes = updates.select("change_seq", "subject", "change_kind", "changed_at").distinct()
    return changes.join(known, "subject", "left_anti").select("change_seq", "subject", "change_kind", "changed_at")


ORPHAN_SUBJECT_CHANGES_SQL = """
WITH known AS (
  SELECT subject FROM count_sheets WHERE subject IS NOT NULL
  UNION SELECT subject FROM subject_updates WHERE change_kind = 'insert'
)
SELECT DISTINCT change_seq, subject, change_kind, changed_at FROM subject_updates u
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.subject = u.subject)
"""


def count_completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per project: current samples with missing, negative or all-zero counts, and corrected samples."""
    cur = current_with_versions(spark, folder)
    any_null = F.lit(False)
    any_negative = F.lit(False)
    total = F.lit(0).cast("bigint")
    for c in POPULATIONS:
        any_null = any_null | F.col(c).isNull()
        any_negative = any_negative | F.coalesce(F.col(c) < 0, F.lit(False))
        total = total + F.coalesce(F.col(c), F.lit(0).cast("bigint"))
    return cur.groupBy("project").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(any_null).alias("with_null_count"),
        F.count_if(any_negative).alias("with_negative_count"),
        F.count_if(total == 0).alias("with_zero_total"),
        F.count_if(F.col("versions") > 1).alias("corrected"),
    )


COUNT_COMPLETENESS_REPORT_SQL = """
WITH versions AS (
  SELECT sample, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM count_sheets WHERE sample IS NOT NULL)
  GROUP BY sample
), """ + CURRENT_ROWS_SQL.strip() + """
SELECT project, COUNT(*) AS samples,
  COUNT(*) FILTER (WHERE b_cell IS NULL OR cd8_t_cell IS NULL OR cd4_t_cell IS NULL OR nk_cell IS NULL
                   OR monocyte IS NULL) AS with_null_count,
  COUNT(*) FILTER (WHERE COALESCE(b_cell < 0, false) OR COALESCE(cd8_t_cell < 0, false)
                   OR COALESCE(cd4_t_cell < 0, false) OR COALESCE(nk_cell < 0, false)
                   OR COALESCE(monocyte < 0, false)) AS with_negative_count,
  COUNT(*) FILTER (WHERE COALESCE(b_cell, 0) + COALESCE(cd8_t_cell, 0) + COALESCE(cd4_t_cell, 0)
                   + COALESCE(nk_cell, 0) + COALESCE(monocyte, 0) = 0) AS with_zero_total,
  COUNT(*) FILTER (WHERE v.versions > 1) AS corrected
FROM current_rows c JOIN versions v USING (sample) GROUP BY project
"""


def approx_distinct_subjects(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct subjects and samples per project over all delivered rows.

    HLL sketches (``hll_sketch_agg``) aggregate map-side, so only one small
    sketch per project and task is shuffled. With ``lg_k = 14`` the relative
    standard error is about 0.8%; small sets stay in the sketch's exact list
    mode, so counts under a few hundred are exact. The sketches can also be
    stored and merged with ``hll_union_agg`` for incremental refreshes.
    """
    rows = sheets(spark, folder)
    return rows.groupBy("project").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("subject", lg_k)).cast("bigint").alias("subjects"),
        F.hll_sketch_estimate(F.hll_sketch_agg("sample", lg_k)).cast("bigint").alias("samples"),
    )
