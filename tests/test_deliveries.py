"""A delivery applied to the stored frequency table: the report against SQL, and which samples are computed again."""

import pytest
from pyspark.sql import functions as F

from cytolake.plans import deliveries as dl
from cytolake.plans.common import frequency_rows, sheets
from cytolake.session import run_path
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_changes_equal_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(dl.delivery_frequency_update(spark, folder), folder, dl.DELIVERY_FREQUENCY_UPDATE_SQL)


def test_only_delivered_samples_are_computed_again(spark, sf001, monkeypatch):
    rows, root = sheets(spark, sf001), run_path(spark, "test")
    last = rows.agg(F.max("sheet_file")).first()[0]
    dl.update_frequencies(spark, rows.where(F.col("sheet_file") != last), root)
    computed, view = [], dl.frequency_view

    def watched(latest):
        computed.append({r["sample"] for r in latest.select("sample").distinct().collect()})
        return view(latest)

    monkeypatch.setattr(dl, "frequency_view", watched)
    delivery = rows.where(F.col("sheet_file") == last)
    named = {r["sample"] for r in delivery.where("sample IS NOT NULL").select("sample").collect()}
    changed = dl.update_frequencies(spark, delivery, root)
    assert computed == [named] and {r["sample"] for r in changed.collect()} <= named
    # The table now equals one made from all rows at once, and the same delivery changes nothing more.
    whole = frequency_rows(spark, sf001).select(*dl.stored_frequencies(spark, root).columns)
    assert dl.stored_frequencies(spark, root).exceptAll(whole).isEmpty() and whole.exceptAll(dl.stored_frequencies(spark, root)).isEmpty()
    assert dl.update_frequencies(spark, delivery, root).isEmpty()
    assert dl.update_frequencies(spark, delivery.limit(0), root).isEmpty()


def test_a_small_delivery_leaves_stored_files_alone(spark, sf001):
    rows, root = sheets(spark, sf001).where("sample IS NOT NULL"), run_path(spark, "test")
    dl.update_frequencies(spark, rows, root)
    before = set(dl.stored_frequencies(spark, root).inputFiles())
    one = rows.limit(1).withColumn("exported_at", F.lit("2030-01-01").cast("timestamp")).withColumn("b_cell", F.lit(123456).cast("long"))
    assert dl.update_frequencies(spark, one, root).where("change = 'changed'").count() == 5
    assert before < set(dl.stored_frequencies(spark, root).inputFiles())


def test_stored_rows_are_shuffled_once_and_by_sample(spark, sf001):
    rows, root = sheets(spark, sf001), run_path(spark, "test")
    dl.update_frequencies(spark, rows, root)
    plan = dl.update_frequencies(spark, rows.limit(3), root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(sample#") == plan.count("Exchange ") == 1
