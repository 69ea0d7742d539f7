"""CSV sheets, stored cohort queries, subject-level values and load flags."""

import datetime as dt

import pytest

from cytolake.plans import merges, quality
from cytolake.streaming.upsert import store_path
from tests.compare import assert_same


EXTRACT_SQL = f"""
WITH subjects AS ({merges.SUBJECT_CHANGE_MERGE_SQL}), counts AS ({merges.PANEL_RESULTS_MERGE_SQL}),
{merges.CURRENT_ROWS_SQL}
SELECT c.sample_id, c.population, s.subject AS subject_id, u.project_id, u.response, u.sex, c.cell_count
FROM counts c JOIN current_rows s ON s.sample = c.sample_id JOIN subjects u ON u.subject_id = s.subject
WHERE u.condition = 'melanoma' AND u.treatment = 'miraclib' AND s.sample_type = 'PBMC' AND s.time_from_treatment_start = 0
"""


def test_stored_cohort_extract(spark, odd):
    assert_same(merges.stored_cohort_extract(spark, odd), odd, EXTRACT_SQL)
    assert merges.stored_cohort_extract(spark, odd, condition="' OR 1 = 1 --").count() == 0


def test_conflicts_flag_the_load(spark, odd):
    found = quality.subject_key_conflicts(spark, odd).count()
    status = spark.read.parquet(store_path(spark, odd, "load_status/subjects")).first()
    assert (status["conflicts"], status["failed"]) == (found, found > 0)
