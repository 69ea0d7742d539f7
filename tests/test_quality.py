import pytest

from cytolake.plans import quality as q
from tests.compare import assert_same, duck

CASES = [
    (q.current_sample_rows, q.CURRENT_SAMPLE_ROWS_SQL),
    (q.repeated_sheet_rows, q.REPEATED_SHEET_ROWS_SQL),
    (q.subject_key_conflicts, q.SUBJECT_KEY_CONFLICTS_SQL),
    (q.sample_key_conflicts, q.SAMPLE_KEY_CONFLICTS_SQL),
    (q.count_key_conflicts, q.COUNT_KEY_CONFLICTS_SQL),
    (q.orphan_panel_results, q.ORPHAN_PANEL_RESULTS_SQL),
    (q.orphan_subject_changes, q.ORPHAN_SUBJECT_CHANGES_SQL),
    (q.count_completeness_report, q.COUNT_COMPLETENESS_REPORT_SQL),
    (q.sheet_row_quarantine, q.SHEET_ROW_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quality_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_repeat_law(spark, odd):
    rows = duck(odd, "SELECT COUNT(*) AS n, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM count_sheets)) AS d "
                     "FROM count_sheets")
    extra = q.repeated_sheet_rows(spark, odd).selectExpr("sum(copies - 1) AS e").first()["e"] or 0
    assert extra == rows["n"][0] - rows["d"][0]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_distinct_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = duck(folder, "SELECT project, COUNT(DISTINCT subject) AS s, COUNT(DISTINCT sample) AS m "
                         "FROM count_sheets GROUP BY project")
    got = {r["project"]: r for r in q.approx_distinct_subjects(spark, folder).collect()}
    assert set(got) == set(exact["project"])
    for _, row in exact.iterrows():
        for col, est in (("s", got[row["project"]]["subjects"]), ("m", got[row["project"]]["samples"])):
            true = int(row[col])
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true
