"""Ranked lexical search: the best documents for every item of a query set.

Documents are indexed in shards. A shard holds, for every term of the queries,
the documents with that term in order, and a sparse table that answers "which
document between these two has the term's greatest impact" at once. The sum of
such answers over a query's terms bounds the score of every document in an
interval. The search always opens the interval with the highest bound, scores
the document with the greatest impact in it, and splits the interval there,
until no bound reaches the documents found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytolake.llm.words import LETTER_OR_DIGIT, find_words, slices
from cytolake.session import run_path

# Characters of query text searched in one pass; a larger query set takes several passes.
PASS_CHARS = 1_000_000
# Occurrences of query terms, and documents, after which a shard is closed.
SHARD_TERMS, SHARD_DOCS = 2_000_000, 500_000
# Intervals opened at a time, and postings below which an interval is scored outright.
OPEN_AT_ONCE, SMALL_INTERVAL = 64, 1024

SHARD = "ids binary, lengths binary, keys binary, counts binary, n_docs long, n_terms long"


@dataclass
class Queries:
    """Distinct terms of each query, as numbers in the sorted vocabulary of term hashes."""

    names: list[str | None]
    terms: list[np.ndarray]
    vocabulary: np.ndarray
    #: Per term: its weight, once the documents are counted.
    weights: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @classmethod
    def of(cls, rows: list[tuple[str | None, str]]) -> Queries:
        words = find_words(pa.array([text for _, text in rows], pa.string()), LETTER_OR_DIGIT)
        vocabulary, number = np.unique(words.hash, return_inverse=True)
        mine: dict[str | None, list] = {}
        for (name, _), i, j in zip(rows, words.first[:-1], words.first[1:]):
            mine.setdefault(name, []).append(number[i:j])
        return cls(list(mine), [np.unique(np.concatenate(t)) for t in mine.values()], vocabulary)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each term, -1 for terms of no query."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)


def _index(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[pa.RecordBatch]:
    """Shards of documents: ids in order, their lengths, and postings (key: term number * documents + place; term count)."""
    ids, lengths, terms, docs = [], [], [], []

    def close() -> pa.RecordBatch:
        every, length = np.concatenate(ids), np.concatenate(lengths)
        order = np.argsort(every, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        keys, counts = np.unique(np.concatenate(terms) * len(order) + place[np.concatenate(docs)], return_counts=True)
        row = [every[order].tobytes(), length[order].tobytes(), keys.tobytes(), counts.tobytes(),
               int((length > 0).sum()), int(length.sum())]
        for held in (ids, lengths, terms, docs):
            held.clear()
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["ids", "lengths", "keys", "counts", "n_docs", "n_terms"])

    for batch in batches:
        for rows, texts in slices(batch, "text"):
            words = find_words(texts, LETTER_OR_DIGIT)
            number = queries.numbers(words.hash)
            known = np.flatnonzero(number >= 0)
            terms.append(number[known])
            docs.append(words.doc[known] + sum(map(len, ids)))
            ids.append(rows.column(0).to_numpy(zero_copy_only=False))
            lengths.append(np.diff(words.first))
            if sum(map(len, terms)) >= SHARD_TERMS or sum(map(len, ids)) >= SHARD_DOCS:
                yield close()
    if ids:
        yield close()


class Shard:
    """Posting lists of one shard with a range-maximum table over their impacts."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, keys: np.ndarray, counts: np.ndarray, total: tuple[int, int],
                 n_lists: int):
        n_docs, n_terms = total
        self.ids, self.keys = ids, keys
        self.first = np.searchsorted(keys, np.arange(n_lists + 1) * len(ids))  # where each term's postings begin
        self.doc = keys % max(len(ids), 1)
        wide = lengths if 50 * int(lengths.max(initial=0)) * n_docs < 2**62 else lengths.astype(object)
        norm = 50 + (50 * wide * n_docs // max(n_terms, 1)).astype(np.int64)
        self.impact = 1_000_000_000 * counts // (1000 * counts + 20 * norm[self.doc])
        # best[k][i]: the posting of greatest impact among the 2^k postings from i on.
        self.best = [np.arange(len(keys))]
        longest = int(np.diff(self.first).max(initial=1))
        while 2 ** len(self.best) <= longest:
            half = self.best[-1]
            a, b = half[: -(2 ** (len(self.best) - 1))], half[2 ** (len(self.best) - 1) :]
            self.best.append(np.where(self.impact[b] > self.impact[a], b, a))
        self.level_start = np.cumsum([0, *map(len, self.best)])
        self.best = np.concatenate(self.best)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The posting of greatest impact in each range of one posting list, and that impact (0 if the range is empty)."""
        size = high - low
        level = np.frexp(np.maximum(size, 1))[1] - 1
        start = self.level_start[level]
        last = len(self.keys) - 1
        a, b = self.best[start + np.minimum(low, last)], self.best[start + np.clip(high - (1 << level), 0, last)]
        at = np.where(self.impact[b] > self.impact[a], b, a)
        return at, np.where(size > 0, self.impact[at], 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add the shard's documents that belong among the best for a query to ``best``."""
        held = self.first[terms + 1] > self.first[terms]
        terms, weights = terms[held], weights[held]
        if not len(terms):
            return
        low, high = self.first[terms][None, :], self.first[terms + 1][None, :]
        at, impact = self.greatest(low, high)
        bound = (impact * weights).sum(axis=1)
        while len(bound):
            next_doc = np.where(high > low, self.doc[np.minimum(low, len(self.doc) - 1)], len(self.ids) - 1).min(axis=1)
            hopeful = best.may_enter(bound, self.ids[next_doc])
            low, high, at, impact, bound = (x[hopeful] for x in (low, high, at, impact, bound))
            small = (high - low).sum(axis=1) <= SMALL_INTERVAL
            if small.any():
                self._score_all(low[small], high[small], weights, best)
                low, high, at, impact, bound = (x[~small] for x in (low, high, at, impact, bound))
                continue
            if not len(bound):
                return
            top = np.argsort(-bound, kind="stable")
            top, rest = top[:OPEN_AT_ONCE], top[OPEN_AT_ONCE:]
            row = np.arange(len(top))
            middle = self.doc[at[top][row, (impact[top] * weights).argmax(axis=1)]]
            cut = np.searchsorted(self.keys, terms * len(self.ids) + middle[:, None])
            here = (cut < high[top]) & (self.doc[np.minimum(cut, len(self.doc) - 1)] == middle[:, None])
            value = np.where(here, self.impact[np.minimum(cut, len(self.doc) - 1)], 0)
            best.add((value * weights).sum(axis=1), self.ids[middle])
            new_low, new_high = np.concatenate([low[top], cut + here]), np.concatenate([cut, high[top]])
            new_at, new_impact = self.greatest(new_low, new_high)
            low, high = np.concatenate([low[rest], new_low]), np.concatenate([high[rest], new_high])
            at, impact = np.concatenate([at[rest], new_at]), np.concatenate([impact[rest], new_impact])
            bound = np.concatenate([bound[rest], (new_impact * weights).sum(axis=1)])

    def _score_all(self, low: np.ndarray, high: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Score every document in some short intervals."""
        size = (high - low).ravel()
        at = np.repeat(low.ravel() - np.cumsum(size) + size, size) + np.arange(size.sum())
        if not len(at):
            return
        value = self.impact[at] * np.repeat(np.broadcast_to(weights, low.shape).ravel(), size)
        order = np.argsort(self.doc[at], kind="stable")
        doc = self.doc[at][order]
        start = np.flatnonzero(np.diff(doc, prepend=-1))
        best.add(np.add.reduceat(value[order], start), self.ids[doc[start]])


class Best:
    """The highest scores above 0 of one query so far, equal ones by ascending id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.empty(0, np.int64), np.empty(0, np.int64)

    def may_enter(self, score: np.ndarray, id_: np.ndarray) -> np.ndarray:
        if len(self.scores) < self.size:
            return score > 0
        return (score > self.scores[-1]) | ((score == self.scores[-1]) & (id_ < self.ids[-1]))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enter = self.may_enter(scores, ids)
        if enter.any():
            scores, ids = np.concatenate([self.scores, scores[enter]]), np.concatenate([self.ids, ids[enter]])
            order = np.lexsort((ids, -scores))[: self.size]
            self.scores, self.ids = scores[order], ids[order]


def _weights(shards: DataFrame, n_lists: int) -> tuple[np.ndarray, tuple[int, int]]:
    """Weight of every query term, and the number of documents with terms and of all their terms."""
    n_docs, n_terms = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(n_lists, np.int64)
        for batch in batches:
            for ids, keys in zip(batch.column(0), batch.column(1)):
                edges = np.arange(n_lists + 1) * (len(ids.as_buffer()) // 8)
                holding += np.diff(np.searchsorted(np.frombuffer(keys.as_buffer(), np.int64), edges))
        term = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(holding[term])], ["term", "df"])

    counts = shards.select("ids", "keys").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df"))
    weights = np.zeros(n_lists, np.int64)
    for term, df in counts.collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    return weights, (n_docs or 0, n_terms or 0)


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """Rank all documents for every item and return each item's ``top`` best.

    ``docs`` has a unique long doc_id and a string text, ``items`` an item_id
    and a text; other columns are ignored. Terms are runs of letters a-z (A-Z
    count as a-z), digits and non-ASCII characters of the whole text. Rows of
    ``items`` with one item_id are one item, a null id included; null and
    empty texts have no terms.

    With N documents that have terms, L terms in them, df documents holding a
    term, tf its occurrences in a document and n all terms there, a term adds
    w * (10^9 tf div (1000 tf + 20 m)), where w = floor(1000 ln((2N+2)/(2df+1)))
    and m = 50 + 50 n N div L. Returns item_id, rank (from 1), doc_id and score:
    only scores above 0, equal ones by ascending doc_id. Items that no document
    shares a term with, and empty tables, give no rows.
    """
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    asked = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    n_parts = size // PASS_CHARS + 1
    path = run_path(spark, "search")
    for part in range(n_parts):
        mine = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n_parts)) == part).distinct()
        queries = Queries.of([tuple(r) for r in mine.collect()])
        shared = spark.sparkContext.broadcast(queries)
        n_lists = len(queries.vocabulary)

        def index(batches, shared=shared):
            return _index(batches, shared.value)

        texts.mapInArrow(index, SHARD).write.parquet(f"{path}/index/{part}")
        shards = spark.read.schema(SHARD).parquet(f"{path}/index/{part}")
        weights, total = _weights(shards, n_lists)

        def best(batches: Iterator[pa.RecordBatch], shared=shared, weights=weights, total=total) -> Iterator[pa.RecordBatch]:
            queries = shared.value
            found = [Best(top) for _ in queries.names]
            for batch in batches:
                for row in zip(*batch.columns):
                    shard = Shard(*(np.frombuffer(v.as_buffer(), np.int64) for v in row), total, len(queries.vocabulary))
                    for terms, mine in zip(queries.terms, found):
                        shard.search(terms, weights[terms], mine)
            names = pa.array(queries.names, pa.string())
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(np.repeat(np.arange(len(found)), [len(b.ids) for b in found]))),
                 pa.array(np.concatenate([np.empty(0, np.int64), *(b.ids for b in found)])),
                 pa.array(np.concatenate([np.empty(0, np.int64), *(b.scores for b in found)]))],
                ["item_id", "doc_id", "score"],
            )

        shards.select("ids", "lengths", "keys", "counts").mapInArrow(
            best, "item_id string, doc_id long, score long"
        ).write.parquet(f"{path}/best/{part}")
        shared.destroy()
    found = spark.read.schema("item_id string, doc_id long, score long").parquet(*(f"{path}/best/{p}" for p in range(n_parts)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("item_id").cast(id_type), "rank", "doc_id", "score")
