"""Data management of the deliveries: value repair, reconciliation with the trial's records, and interim data cuts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytolake.operators import merge as mg
from cytolake.operators.current import current_sheet_rows
from cytolake.plans.common import CURRENT_ROWS_SQL, current, panel_results, sheets, subject_updates
from cytolake.session import stored_copy
from cytolake.sources.derived import cached_table, stored_once
from cytolake.sources.sheets import SUBJECT_ATTRIBUTES, input_path

# The values that the study knows, per category column.
KNOWN_VALUES = {
    "condition": ("melanoma", "carcinoma", "sarcoma", "healthy"),
    "treatment": ("miraclib", "quenoprib", "solvatide", "none"),
    "sex": ("M", "F"),
    "response": ("yes", "no"),
    "sample_type": ("PBMC", "WB", "tumor"),
    "population": ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte", "treg", "dendritic_cell", "neutrophil",
                   "plasmablast"),
}
# Other spellings of known values.
SPELLINGS = {"sex": {"male": "M", "female": "F"}}
# Unicode white space, as the inside of a character class.
WHITE_SPACE = r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
INPUTS = {"count_sheets": sheets, "subject_updates": subject_updates, "panel_results": panel_results}
DATA_CUT = "2026-01-01T00:00:00Z"


def known_value(column: Column, value: Column) -> Column:
    """The known value of the category ``column`` that ``value`` stands for, whatever its case and outer white space; else null."""
    spellings = {
        f"{name}:{text.lower()}": known
        for name, values in KNOWN_VALUES.items()
        for text, known in [*((v, v) for v in values), *SPELLINGS.get(name, {}).items()]
    }
    trimmed = F.regexp_replace(value, f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\\z", "")
    key = F.concat(column, F.lit(":"), F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in spellings.items() for x in pair]), key)


def repair_values(table: DataFrame) -> DataFrame:
    """The table with every slip in a category column replaced by the known value; other values stay."""
    columns = [c for c in table.columns if c in KNOWN_VALUES]
    return table.withColumns({c: F.coalesce(known_value(F.lit(c), F.col(c)), F.col(c)) for c in columns})


def unknown_values(table: DataFrame) -> DataFrame:
    """Every category value that isn't exactly a known one: column_name, value, repaired (null if nobody knows it), rows."""
    columns = [c for c in table.columns if c in KNOWN_VALUES]
    values = table.select(columns).unpivot([], columns, "column_name", "value").where("value IS NOT NULL")
    values = values.withColumn("repaired", known_value(F.col("column_name"), F.col("value")))
    slips = values.where(~F.col("repaired").eqNullSafe(F.col("value")))
    return slips.groupBy("column_name", "value", "repaired").agg(F.count("*").alias("rows"))


def repaired_tables(spark: SparkSession, folder: str) -> str:
    """A folder with the three delivered tables after repair, laid out as ``folder`` is, so that every job can read it."""
    def write(path: str) -> None:
        for name, read in INPUTS.items():
            repair_values(read(spark, folder)).write.parquet(input_path(path, name))

    return stored_once(spark, "repaired", "deliveries", [input_path(folder, name) for name in INPUTS], "1", write)


def sheet_value_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Store the deliveries with repaired category values, and report each repair and each value that nobody knows."""
    repaired_tables(spark, folder)
    report = None
    for name, read in INPUTS.items():
        found = unknown_values(read(spark, folder)).select(F.lit(name).alias("table_name"), "*")
        report = found if report is None else report.unionByName(found)
    return report


_VALUES_SQL = ", ".join(
    f"('{column}', '{text.lower()}', '{known}')"
    for column, values in KNOWN_VALUES.items()
    for text, known in [*((v, v) for v in values), *SPELLINGS.get(column, {}).items()]
)
SHEET_VALUE_REPAIR_SQL = f"""
WITH vals AS (
  SELECT 'count_sheets' AS table_name, UNNEST(['condition', 'treatment', 'sex', 'response', 'sample_type']) AS column_name,
         UNNEST([condition, treatment, sex, response, sample_type]) AS value FROM count_sheets
  UNION ALL SELECT 'subject_updates', UNNEST(['condition', 'treatment', 'sex', 'response']),
         UNNEST([condition, treatment, sex, response]) FROM subject_updates
  UNION ALL SELECT 'panel_results', 'population', population FROM panel_results
),
known(column_name, spelling, repaired) AS (VALUES {_VALUES_SQL})
SELECT v.table_name, v.column_name, v.value, k.repaired, COUNT(*) AS rows
FROM vals v LEFT JOIN known k ON k.column_name = v.column_name
  AND k.spelling = LOWER(REGEXP_REPLACE(v.value, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g'))
WHERE v.value IS NOT NULL AND k.repaired IS DISTINCT FROM v.value
GROUP BY ALL
"""


def last_changes(updates: DataFrame) -> DataFrame:
    """Each subject's record as its change with the greatest number left it: subject, change_kind and the attributes."""
    last = updates.groupBy("subject").agg(F.max(F.struct("change_seq", "change_kind", *SUBJECT_ATTRIBUTES)).alias("last"))
    return last.select("subject", *[f"last.{c}" for c in ("change_kind", *SUBJECT_ATTRIBUTES)])


def record_disagreements(current_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Attributes on which sheet rows and the subject's own record disagree; a null in the sheets is no disagreement."""
    def attributes(rows: DataFrame, value: str) -> DataFrame:
        texts = rows.select("subject", *[F.col(a).cast("string").alias(a) for a in SUBJECT_ATTRIBUTES])
        return texts.unpivot(["subject"], list(SUBJECT_ATTRIBUTES), "attribute", value)

    records = attributes(last_changes(updates).where("change_kind <> 'delete'"), "record_value")
    # Equal values of a subject's samples are counted before they meet its record.
    in_sheets = attributes(current_rows.where("subject IS NOT NULL"), "sheet_value").where("sheet_value IS NOT NULL")
    in_sheets = in_sheets.groupBy("subject", "attribute", "sheet_value").agg(F.count("*").alias("n"))
    apart = in_sheets.join(records, ["subject", "attribute"]).where("NOT (sheet_value <=> record_value)")
    return apart.groupBy("subject", "attribute", "record_value").agg(
        F.sort_array(F.collect_list("sheet_value")).alias("sheet_values"), F.sum("n").alias("samples")
    )


def subject_record_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute on which the labs' sheets and the trial's subject records disagree, for data managers to settle."""
    return record_disagreements(current(spark, folder), subject_updates(spark, folder))


_ATTRIBUTES_SQL = "UNNEST(['project', 'condition', 'age', 'sex', 'treatment', 'response'])"
_TEXTS_SQL = "UNNEST([project, condition, CAST(age AS VARCHAR), sex, treatment, response])"
SUBJECT_RECORD_RECONCILIATION_SQL = f"""
WITH {CURRENT_ROWS_SQL.strip()},
records AS (
  SELECT subject, {_ATTRIBUTES_SQL} AS attribute, {_TEXTS_SQL} AS record_value
  FROM (SELECT DISTINCT * FROM subject_updates) u
  WHERE change_kind <> 'delete' AND change_seq = (SELECT MAX(change_seq) FROM subject_updates m WHERE m.subject = u.subject)
),
in_sheets AS (SELECT subject, {_ATTRIBUTES_SQL} AS attribute, {_TEXTS_SQL} AS sheet_value FROM current_rows)
SELECT s.subject, s.attribute, r.record_value, LIST(DISTINCT s.sheet_value ORDER BY s.sheet_value) AS sheet_values,
       COUNT(*) AS samples
FROM in_sheets s JOIN records r ON r.subject = s.subject AND r.attribute = s.attribute
WHERE s.sheet_value IS NOT NULL AND s.sheet_value IS DISTINCT FROM r.record_value
GROUP BY s.subject, s.attribute, r.record_value
"""


def data_cut(sheet_rows: DataFrame, updates: DataFrame, results: DataFrame, cut_off: str) -> DataFrame:
    """Samples, counts and subject records as they stood at ``cut_off`` (an ISO time), one row per sample and population.

    What was stamped at or after the cut-off doesn't count, with one exception:
    subjects who have withdrawn consent since then are left out as well.
    """
    end = F.lit(cut_off).cast("timestamp")
    # Stored, since samples, counts and subjects are all read from them.
    rows = stored_copy(current_sheet_rows(sheet_rows.where(F.col("exported_at") < end)).where("subject IS NOT NULL"))
    record = F.struct("change_seq", "change_kind", *SUBJECT_ATTRIBUTES)
    changes = updates.groupBy("subject").agg(
        F.max(F.when(F.col("changed_at") < end, record)).alias("then"), F.max(record).alias("now")
    )
    subjects = mg.sheet_subjects(rows).join(changes, "subject", "left")
    subjects = subjects.where("NOT (coalesce(then.change_kind, '') = 'delete' OR coalesce(now.change_kind, '') = 'delete')")
    changed = F.col("then").isNotNull()
    subjects = subjects.select(
        F.col("subject").alias("subject_id"),
        *[F.when(changed, F.col(f"then.{a}")).otherwise(F.col(a)).alias("project_id" if a == "project" else a)
          for a in SUBJECT_ATTRIBUTES],
    )
    panel = mg.reduce_panel(mg.panel_rows(results.where(F.col("measured_at") < end)))
    # Samples meet their subjects before they become one row per population.
    samples = mg.counts_by_sample(rows, panel, ["subject", "sample_type", "time_from_treatment_start"])
    return samples.withColumnRenamed("subject", "subject_id").join(subjects, "subject_id").select("*", F.inline("counts")).select(
        "sample_id", "population", "cell_count", "sample_type", "time_from_treatment_start", "subject_id", "project_id",
        "condition", "age", "sex", "treatment", "response",
    )


def interim_data_cut(spark: SparkSession, folder: str, cut_off: str = DATA_CUT) -> DataFrame:
    """The study frozen at ``cut_off`` for an interim analysis, stored apart from the current tables."""
    return cached_table(
        spark, "data_cut", [input_path(folder, name) for name in INPUTS],
        lambda: data_cut(sheets(spark, folder), subject_updates(spark, folder), panel_results(spark, folder), cut_off), cut_off,
    )


INTERIM_DATA_CUT_SQL = f"""
WITH early_sheets AS (SELECT * FROM count_sheets WHERE exported_at < TIMESTAMPTZ '{DATA_CUT}'),
{CURRENT_ROWS_SQL.strip().replace("FROM count_sheets", "FROM early_sheets")},
changes AS (SELECT DISTINCT * FROM subject_updates),
then_record AS (
  SELECT * FROM changes WHERE changed_at < TIMESTAMPTZ '{DATA_CUT}'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY subject ORDER BY change_seq DESC) = 1
),
now_record AS (SELECT * FROM changes QUALIFY ROW_NUMBER() OVER (PARTITION BY subject ORDER BY change_seq DESC) = 1),
sheet_record AS (
  SELECT * FROM current_rows WHERE subject IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY subject ORDER BY exported_at DESC, sheet_file DESC, sample DESC) = 1
),
records AS (
  SELECT subject, project, condition, age, sex, treatment, response FROM then_record WHERE change_kind <> 'delete'
  UNION ALL SELECT subject, project, condition, age, sex, treatment, response FROM sheet_record
  WHERE subject NOT IN (SELECT subject FROM then_record)
),
sheet_counts AS (
  SELECT sample, UNNEST(['b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte']) AS population,
         UNNEST([b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte]) AS cell_count FROM current_rows
),
panel AS (
  SELECT sample, population, cell_count FROM (SELECT DISTINCT * FROM panel_results)
  WHERE measured_at < TIMESTAMPTZ '{DATA_CUT}' AND sample IN (SELECT sample FROM current_rows)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY sample, population ORDER BY measured_at DESC, result_id DESC) = 1
),
counts AS (
  SELECT * FROM panel
  UNION ALL SELECT s.* FROM sheet_counts s ANTI JOIN panel p ON p.sample = s.sample AND p.population = s.population
)
SELECT c.sample AS sample_id, k.population, k.cell_count, c.sample_type, c.time_from_treatment_start, c.subject AS subject_id,
       r.project AS project_id, r.condition, r.age, r.sex, r.treatment, r.response
FROM current_rows c JOIN records r ON r.subject = c.subject JOIN counts k ON k.sample = c.sample
WHERE c.subject NOT IN (SELECT subject FROM now_record WHERE change_kind = 'delete')
"""
