"""Ranked search against scores computed for every pair of item and document."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cytolake.llm import ranked_search
from cytolake.llm.jobs import benchmark_rankings

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def by_hand(docs: list, items: list, top: int) -> set:
    counts = [(i, Counter(TERM.findall((t or "").translate(SMALL)))) for i, t in docs]
    total, n_docs = sum(sum(c.values()) for _, c in counts), sum(bool(c) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(TERM.findall((text or "").translate(SMALL)))
    rows = set()
    for item, words in terms.items():
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in words if w in c)
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])}
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, folder):
    found = [tuple(r) for r in benchmark_rankings(spark, f"{data_root}/{folder}").collect()]
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{data_root}/{folder}/benchmark.parquet").select("item_id", "text").collect()
    assert set(found) == by_hand(docs, items, 50)
    assert len(found) == len(set(found))


def test_splits_reach_the_best_documents():
    """One shard searched by splits alone, with many equal scores, against the same shard scored outright."""
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{int(w)}" for w in rng.zipf(1.5, rng.integers(1, 30)) if w < 40) for _ in range(700)]
    texts += texts[:50] * 3
    queries = ranked_search.Queries.of([("a", "w1 w2 w3 w30 w31"), ("b", "w5"), ("c", "w7 w8 w9 w10 w11 w1")])
    batch = pa.RecordBatch.from_arrays([pa.array(rng.permutation(len(texts))), pa.array(texts)], ["doc_id", "text"])
    (row,) = ranked_search._index(iter([batch]), queries)
    parts = [np.frombuffer(row.column(k)[0].as_buffer(), np.int64) for k in range(4)]
    shard = ranked_search.Shard(*parts, (row.column(4)[0].as_py(), row.column(5)[0].as_py()), len(queries.vocabulary))
    weights = np.arange(1, len(queries.vocabulary) + 1) * 100
    for terms in queries.terms:
        found = {}
        for limit in (0, 10**9):
            ranked_search.SMALL_INTERVAL, before = limit, ranked_search.SMALL_INTERVAL
            best = ranked_search.Best(20)
            try:
                shard.search(terms, weights[terms], best)
            finally:
                ranked_search.SMALL_INTERVAL = before
            found[limit] = (best.scores.tolist(), best.ids.tolist())
        assert found[0] == found[10**9] and len(found[0][0]) == 20


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PASS_CHARS", 10)
    docs = [(5, "the cat, the CAT"), (3, "the cat, the CAT"), (9, None), (10, ""), (11, "--- ..."), (12, "Éa éa 7"),
            (13, "cat " * 3000), (14, "dog " + "x" * 300_000)]
    items = [("q1", "Cat!"), ("q1", "Cat!"), ("q1", "dog"), (None, "the"), ("none", "unknown words"), ("empty", ""),
             ("void", None), ("accent", "Éa")]
    found = ranked_search.search(
        spark.createDataFrame([(*r, 1, 2) for r in docs], "doc_id long, text string, rank int, score long"),
        spark.createDataFrame([(*r, 3) for r in items], "item_id string, text string, doc_id long"), top=3)
    assert {tuple(r) for r in found.collect()} == by_hand(docs, items, 3)


@pytest.mark.parametrize("docs, items", [([], []), ([(1, "a")], []), ([], [(1, "a")]), ([(1, None)], [(1, "a")])])
def test_empty_tables(spark, docs, items):
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id int, text string"))
    assert found.count() == 0 and found.schema["item_id"].dataType.simpleString() == "int"
