"""Value repair, record reconciliation and data cuts: against SQL, and their laws on small tables."""

import pytest
from pyspark.sql import functions as F

from cytolake.plans import records as r
from cytolake.plans.common import panel_results, sheets, subject_updates
from tests.compare import assert_same

CASES = [
    (r.sheet_value_repair, r.SHEET_VALUE_REPAIR_SQL),
    (r.subject_record_reconciliation, r.SUBJECT_RECORD_RECONCILIATION_SQL),
    (r.interim_data_cut, r.INTERIM_DATA_CUT_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_slips_are_repaired_once_and_other_values_stay(spark):
    values = [" m ", "FEMALE\n", "F", "", "  ", "m f", None, " Male", "ſ"]
    table = spark.createDataFrame([(v, "Kİ none") for v in values], "sex string, treatment string")
    repaired = r.repair_values(table)
    assert [row["sex"] for row in repaired.collect()] == ["M", "F", "F", "", "  ", "m f", None, "M", "ſ"]
    assert r.repair_values(repaired).collect() == repaired.collect()
    assert {row["value"] for row in r.unknown_values(repaired).collect()} == {"", "  ", "m f", "ſ", "Kİ none"}


def test_repaired_tables_are_a_delivery_of_their_own(spark, sf001):
    folder = r.repaired_tables(spark, sf001)
    assert sheets(spark, folder).count() == sheets(spark, sf001).count()
    assert r.sheet_value_repair(spark, folder).where("repaired IS NOT NULL").isEmpty()


def test_later_rows_change_a_cut_only_by_withdrawals(spark, sf001):
    end = F.lit(r.DATA_CUT).cast("timestamp")
    s, u, p = sheets(spark, sf001), subject_updates(spark, sf001), panel_results(spark, sf001)
    early = r.data_cut(s.where(F.col("exported_at") < end), u.where(F.col("changed_at") < end), p.where(F.col("measured_at") < end), r.DATA_CUT)
    gone = r.last_changes(u).where("change_kind = 'delete'").select(F.col("subject").alias("subject_id"))
    expected = sorted(map(tuple, early.join(gone, "subject_id", "left_anti").select(early.columns).collect()), key=repr)
    assert sorted(map(tuple, r.data_cut(s, u, p, r.DATA_CUT).collect()), key=repr) == expected
