"""Every stage of the corpus pipeline on a few made-up documents with odd columns, and the whole run."""

import pytest

import corpus_pipeline as cp
from cytolake.llm.decontaminate import find_passages

SCHEMA = "doc_id long, text string, lang string, before string, lang_pred string"
ENGLISH, GERMAN = "the house of the old man stands on the hill", "das haus des alten mannes steht auf dem berg"
ITEM = " ".join(f"item{i}" for i in range(12))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "b", "p") for i, t, lang in rows], SCHEMA)


def rows(found):
    return {r["doc_id"]: r["text"] for r in found.collect()}


def test_language_stage_uses_what_it_finds(spark, folder):
    labelled = [(i, f"{text} {i}", lang) for i, (text, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 20)]
    docs = table(spark, [*labelled, (100, GERMAN, None), (101, None, "en"), (102, "12 .", None), (103, "", None)])
    kept = cp.keep_languages(spark, docs, folder)
    assert kept.schema == docs.schema and set(rows(kept)) == {*range(40), 100}
    assert kept.where("doc_id = 100").first()["lang"] == "de"
    assert set(rows(cp.keep_languages(spark, docs, folder, wanted=("en",)))) == set(range(0, 40, 2))
    assert cp.keep_languages(spark, docs.limit(0), folder).count() == 0


def test_copies_go(spark, folder):
    words = [f"w{i}" for i in range(60)]
    near = " ".join([*words[:-1], "other"])
    docs = table(spark, [(1, " ".join(words), None), (2, " ".join(words), None), (3, near, None), (4, "else", None), (5, None, None)])
    exact = cp.drop_copies(spark, docs, folder)
    assert set(rows(exact)) == {2, 3, 4, 5} and exact.columns == docs.columns
    near = cp.drop_near_copies(spark, exact, folder)
    assert set(rows(near)) == {2, 4, 5} and near.columns == docs.columns


@pytest.mark.parametrize("with_count", [True, False])
def test_benchmark_passages_go(spark, folder, with_count):
    docs = table(spark, [(1, f"start {ITEM} end", None), (2, "clean text", None), (3, None, None)])
    docs = docs.selectExpr("*", "length(text) as n_chars") if with_count else docs
    clean = cp.cut_benchmark_passages(spark, docs, folder)
    assert clean.columns == docs.columns and rows(clean) == {1: "start \n end", 2: "clean text", 3: None}
    assert find_passages(clean, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit > 0").count() == 0
    if with_count:
        assert [r["n_chars"] for r in clean.orderBy("doc_id").collect()] == [11, 10, None]


def test_whole_run(spark, odd, sf001):
    for path in (odd, sf001):
        found = cp.run(spark, path)
        assert found.columns == ["doc_id", "ids"] and 0 < found.count() <= spark.read.parquet(f"{path}/documents.parquet").count()


def test_run_without_documents(spark, folder):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    assert cp.run(spark, folder).count() == 0
