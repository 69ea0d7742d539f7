import pytest

from cytolake.plans import merges as mj
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_subject_change_merge_matches_sql_and_rerun_is_noop(spark, request, which):
    folder = request.getfixturevalue(which)
    first = mj.subject_change_merge(spark, folder)
    assert_same(first, folder, mj.SUBJECT_CHANGE_MERGE_SQL)
    assert_same(mj.subject_change_merge(spark, folder), folder, mj.SUBJECT_CHANGE_MERGE_SQL)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_panel_results_merge_matches_sql_and_rerun_is_noop(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(mj.panel_results_merge(spark, folder), folder, mj.PANEL_RESULTS_MERGE_SQL)
    assert_same(mj.panel_results_merge(spark, folder), folder, mj.PANEL_RESULTS_MERGE_SQL)
