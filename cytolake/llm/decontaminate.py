"""Find and cut passages of benchmark items in training documents.

Each shard of documents gets an index over its words. Only stretches of words
that all occur in some benchmark phrase, and that are long enough to hold one,
can contain a phrase, so the index holds exactly those stretches. All phrases
are searched at once, their places are located and merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cytolake.llm.fm_index import FMIndex
from cytolake.llm.words import LETTER_OR_DIGIT, find_words, slices, utf8_buffer
from cytolake.session import reliable_checkpoint

# Characters of benchmark text searched in one pass; a larger benchmark takes several passes.
PASS_CHARS = 16_000_000
# Bytes of documents that share one index.
SHARD_BYTES = 16 << 20

SPANS = "array<struct<first:long,last:long>>"


class Phrases:
    """All windows of ``window`` consecutive words of the items; an item of fewer words, but ``shortest`` at least, is one window."""

    def __init__(self, items: list[tuple[str, str]], window: int, shortest: int = 1):
        words = find_words(pa.array([text for _, text in items], pa.string()), LETTER_OR_DIGIT)
        self.names = np.array([name for name, _ in items], dtype=object)
        self.vocabulary = np.unique(words.hash)
        self.seen = np.zeros(1 << 16, dtype=bool)
        self.seen[self.vocabulary & np.uint64(0xFFFF)] = True
        number = np.searchsorted(self.vocabulary, words.hash) + 1
        by_length: dict[int, tuple[list, list]] = {}
        for item, (i, j) in enumerate(zip(words.first[:-1], words.first[1:])):
            if j - i >= shortest:
                length = min(window, j - i)
                rows, owners = by_length.setdefault(length, ([], []))
                cut = np.lib.stride_tricks.sliding_window_view(number[i:j], length)
                rows.append(cut)
                owners.append(np.full(len(cut), item))
        self.groups = {n: (np.concatenate(r), np.concatenate(o)) for n, (r, o) in by_length.items()}
        self.shortest = min(self.groups, default=0)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word in the phrases' vocabulary; 0 for other words."""
        found = np.zeros(len(hashes), dtype=np.int64)
        maybe = np.flatnonzero(self.seen[hashes & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        hit = self.vocabulary[at] == hashes[maybe]
        found[maybe[hit]] = at[hit] + 1
        return found


def _stretches(words, phrases: Phrases) -> np.ndarray:
    """Indexes of words in runs of phrase words that are long enough for a phrase, and each one's number."""
    number = phrases.numbers(words.hash)
    go = number > 0
    first = np.zeros(len(go), dtype=bool)
    first[words.first[:-1][np.diff(words.first) > 0]] = True
    run = np.cumsum(first | (go != np.concatenate([[False], go[:-1]])))
    long_enough = np.bincount(run, minlength=1)[run] >= phrases.shortest
    keep = np.flatnonzero(go & long_enough)
    return keep, number[keep], run[keep]


class Shard:
    """Documents that are indexed and searched together."""

    def __init__(self, phrases: Phrases):
        self.phrases, self.bytes, self.docs = phrases, 0, 0
        self.parts, self.held, self.counts = [], [], []

    def add(self, rows: pa.RecordBatch, texts: pa.Array) -> None:
        words = find_words(texts, LETTER_OR_DIGIT)
        if len(self.phrases.vocabulary) and len(words.hash):
            keep, number, run = _stretches(words, self.phrases)
            doc = words.doc[keep]
            text_start = words.text_start[doc]
            part = np.stack([number, doc + self.docs, keep - words.first[doc],
                             words.start[keep] - text_start, words.end[keep] - text_start, run])
            # A column of zeros stands between two runs.
            border = np.flatnonzero(np.diff(run)) + 1
            self.parts += [np.insert(part, border, 0, axis=1), np.zeros((6, 1), dtype=np.int64)]
        self.held.append((rows, texts))
        self.counts.append(np.diff(words.first))
        self.docs += len(texts)
        self.bytes += len(words.data)

    def search(self) -> tuple[list, list]:
        """Merged spans (first word, last word, first byte, end byte) and names of the items found, by document."""
        spans, found = [[] for _ in range(self.docs)], [[] for _ in range(self.docs)]
        text = np.concatenate(self.parts, axis=1) if self.parts else np.zeros((6, 0), np.int64)
        if not text[0].any():
            return spans, found
        number, doc, word, start, end, _ = text
        index = FMIndex(number)
        cover = np.zeros(len(number) + 1, dtype=np.int64)
        pairs = []
        for length, (rows, owners) in self.phrases.groups.items():
            unique, which = np.unique(rows, axis=0, return_inverse=True)
            low, high = index.search(unique)
            count = high - low
            at = index.locate(np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()))
            np.add.at(cover, at, 1)
            np.add.at(cover, at + length, -1)
            # Documents of each distinct window, then of every item that has the window.
            window = np.repeat(np.arange(len(unique)), count)
            met = np.unique(np.stack([window, doc[at]]), axis=1)
            begin, stop = np.searchsorted(met[0], which.ravel()), np.searchsorted(met[0], which.ravel(), "right")
            hits = stop - begin
            inside = np.repeat(begin - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
            pairs.append(np.stack([met[1][inside], np.repeat(owners, hits)]))
        for d, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T:
            found[d].append(self.phrases.names[item])
        covered = np.concatenate([[0], (np.cumsum(cover[:-1]) > 0).astype(np.int8), [0]])
        edge = np.diff(covered)
        for i, j in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1):
            spans[doc[i]].append((word[i], word[j], start[i], end[j]))
        return spans, found


def _shards(batches: Iterator[pa.RecordBatch], phrases: Phrases) -> Iterator[Shard]:
    shard = Shard(phrases)
    for batch in batches:
        for rows, texts in slices(batch, "text"):
            shard.add(rows, texts)
            if shard.bytes >= SHARD_BYTES:
                yield shard
                shard = Shard(phrases)
    if shard.docs:
        yield shard


def _passes(benchmark: DataFrame, window: int, shortest: int = 1) -> list:
    """The benchmark's phrases in broadcasts of bounded size."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where(
        "item_id is not null and text is not null"
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = int(size // PASS_CHARS) + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    spark = benchmark.sparkSession
    return [
        spark.sparkContext.broadcast(Phrases([tuple(r) for r in items.where(part == k).collect()], window, shortest))
        for k in range(n)
    ]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    ``docs`` has a unique long doc_id and a string text, ``benchmark`` an
    item_id and a text; other columns are ignored, as are items without an id
    or words. Words are runs of letters a-z (A-Z count as a-z), digits and
    non-ASCII characters; an item of fewer words is one phrase. Returns one
    row per document: doc_id, n_words, n_hit (words inside any phrase), items
    (ids as strings, sorted) and spans (first and last word of each merged
    span). Null and empty texts have no words.
    """

    def run_with(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _shards(batches, shared.value):
                spans, found = shard.search()
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([rows.column(0) for rows, _ in shard.held]),
                     pa.array(np.concatenate(shard.counts), pa.int64()),
                     pa.array(found, pa.list_(pa.string())),
                     pa.array([[{"first": int(s[0]), "last": int(s[1])} for s in x] for x in spans],
                              pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
                    ["doc_id", "n_words", "items", "spans"],
                )

        return run

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = f"doc_id long, n_words long, items array<string>, spans {SPANS}"
    parts = [texts.mapInArrow(run_with(shared), schema) for shared in _passes(benchmark, window)]
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        found = found.groupBy("doc_id").agg(
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("items")).alias("items"),
            F.flatten(F.collect_list("spans")).alias("spans"),
        )
    # Spans of different passes may overlap; each word counts once.
    hit = F.expr(
        "aggregate(array_sort(spans), struct(0L as n, -1L as reach), "
        "(s, x) -> struct(s.n + greatest(0L, x.last - greatest(x.first - 1, s.reach)) as n, "
        "greatest(s.reach, x.last) as reach), s -> s.n)"
    )
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"),
                        F.array_sort("spans").alias("spans"))


def _merged(spans: list) -> list:
    """Spans of one document as if found together: those that overlap or follow each other directly are one."""
    merged = []
    for first, last, start, end in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1], merged[-1][3] = max(merged[-1][1], last), max(merged[-1][3], end)
        else:
            merged.append([first, last, start, end])
    return merged


def _cut(texts: pa.Array, spans: list[list]) -> list[str]:
    """The texts without their spans; a line break takes the place of each."""
    data, offsets = utf8_buffer(texts)
    out = []
    for i, mine in enumerate(spans):
        raw = data[offsets[i] : offsets[i + 1]].tobytes()
        edges = [0, *(e for s in mine for e in (s[2], s[3])), len(raw)]
        out.append(b"\n".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode())
    return out


def _cut_all(phrases: Phrases, texts: list[str]) -> list[str]:
    """Cut texts until no phrase is left: the words around a cut can form a phrase together."""
    left = np.arange(len(texts))
    while len(left):
        shard = Shard(phrases)
        held = pa.array([texts[i] for i in left], pa.large_string())
        shard.add(None, held)
        spans, _ = shard.search()
        for i, text in zip(left, _cut(held, spans)):
            texts[i] = text
        left = left[[bool(s) for s in spans]]
    return texts


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, shortest: int = 5) -> DataFrame:
    """Cut every span that ``find_passages`` would report out of ``text``; all other columns and texts stay as they are.

    A line break takes the place of each span, and a text is cut again where the
    words around a cut form a new match, so that no passage is left. Items of
    fewer than ``shortest`` words are left in: they are common phrases rather
    than passages. No document is dropped.
    """
    passes = _passes(benchmark, window, shortest)
    docs = _remove_once(docs, passes)
    if len(passes) == 1:
        return docs
    # Every pass knows only its own items, so what is left is searched by all again until nothing is cut.
    size, before = None, None
    while size is None or size != before:
        docs, before = reliable_checkpoint(docs), size
        size = docs.agg(F.sum(F.length("text"))).first()[0]
        docs = _remove_once(docs, passes) if size != before else docs
    return docs


def _remove_once(docs: DataFrame, passes: list) -> DataFrame:
    place, width = docs.columns.index("text"), len(docs.columns)

    # Every pass searches the original text. Its spans travel in a last column to the last pass, which cuts.
    def run_with(shared, last):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _shards(batches, shared.value):
                spans, _ = shard.search()
                d = 0
                for rows, texts in shard.held:
                    mine = spans[d : d + len(texts)]
                    d += len(texts)
                    if rows.num_columns > width:
                        earlier = rows.column(width).to_pylist()
                        mine = [_merged([*map(tuple, a), *b]) for a, b in zip(earlier, mine)]
                        rows = rows.select(list(range(width)))
                    if not last:
                        column = pa.array([[[int(x) for x in s] for s in m] for m in mine], pa.list_(pa.list_(pa.int64())))
                        yield pa.RecordBatch.from_arrays([*rows.columns, column], [*rows.schema.names, carried])
                        continue
                    hit = [i for i, x in enumerate(mine) if x]
                    if hit:
                        column = rows.column(place).to_pylist()
                        cut = _cut(texts.take(pa.array(hit)), [mine[i] for i in hit])
                        for i, text in zip(hit, _cut_all(shared.value, cut)):
                            column[i] = text
                        columns = [*rows.columns]
                        columns[place] = pa.array(column, rows.schema.field(place).type)
                        rows = pa.RecordBatch.from_arrays(columns, schema=rows.schema)
                    yield rows

        return run

    carried = "spans " + " ".join(docs.columns)  # a name that no column of docs has
    schema = docs.schema
    with_spans = StructType([*schema.fields, StructField(carried, ArrayType(ArrayType(LongType())))])
    *before, final = passes
    for shared in before:
        docs = docs.mapInArrow(run_with(shared, False), with_spans)
    return docs.mapInArrow(run_with(final, True), schema)
