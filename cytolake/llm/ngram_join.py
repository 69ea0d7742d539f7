"""Similarity join of documents on their word n-grams, by blocks of a sparse matrix product.

Documents are the rows and n-grams the columns of a 0/1 incidence matrix A;
the entries of A times its transpose are the overlap counts. The product is
computed only inside small blocks of rows that could reach the threshold:

1. Documents with equal n-gram sets become one row of the matrix.
2. Rows are grouped by signatures of minimum hashes. Two rows at the
   threshold share none of their signatures with a probability below 1e-10;
   more similar rows miss each other more rarely still. Rows that share one
   are compared by one-bit sketches, which keeps texts that merely share a
   common passage apart (at most 1 linked pair in 1e12 is lost here).
3. Each family of candidates is a block. Rows with fewer shared columns than
   their size demands are discarded, the overlap counts of the others are
   accumulated over chunks of columns, and every count is compared with the
   exact bound that the two sizes give.

Groups larger than a block, in steps 2 and 3, are dealt over random blocks
twice, which joins the many copies of one text at a cost that grows with their
number. Then only rows outside the group's largest component still have to meet
the others, see ``_linked``. Only a spanning set of the links leaves a task,
never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.llm.graph import components, forest
from cytolake.llm.words import NOT_BLANK, find_words, mix, shingle_hashes, slices
from cytolake.session import reliable_checkpoint

# Chance that two documents exactly at the threshold share no signature.
MISS = 1e-10
# Rows of a group that are compared at a time: by sketches, and by the product; columns multiplied at a time.
SKETCH_ROWS = 4096
BLOCK_ROWS = 512
CHUNK_COLUMNS = 2048
SKETCH_BITS = 512


def _bands(percent: int) -> tuple[int, int]:
    """Minimum hashes in a signature, and signatures per document, for a similarity threshold."""
    t = percent / 100
    width = max(1, min(8, round(log(0.4) / log(t)))) if t < 1 else 8
    return width, ceil(log(MISS) / log(1 - t**width)) if t < 1 else 1


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every text in one array, and where each text's begin."""
    hashes, docs = shingle_hashes(find_words(texts, NOT_BLANK), size)
    order = np.argsort(hashes)
    order = order[np.argsort(docs[order], kind="stable")]
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    hashes, docs = hashes[new], docs[new]
    return hashes, np.searchsorted(docs, np.arange(len(texts) + 1))


def _profiles(size: int, percent: int):
    """Set size, set identity, signatures and sketch of every document."""
    width, bands = _bands(percent)
    used = max(width * bands, SKETCH_BITS)
    factors = mix(np.arange(1, used + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                hashes, first = _sets(texts, size)
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                begin = first[:-1][full]
                ids = np.zeros((2, len(texts)), dtype=np.uint64)
                keys = np.zeros((len(texts), bands), dtype=np.uint64)
                bits = np.zeros((len(texts), SKETCH_BITS // 8), dtype=np.uint8)
                if len(full):
                    ids[0, full] = np.add.reduceat(mix(hashes), begin)
                    ids[1, full] = np.add.reduceat(mix(hashes + np.uint64(7)), begin)
                    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
                    least = np.empty((len(full), used), dtype=np.uint32)
                    for j, factor in enumerate(factors):
                        # The multiplied low half picks an order of the n-grams; the other half breaks its linearity.
                        least[:, j] = np.minimum.reduceat((low ^ (high >> np.uint32(j % 23))) * factor, begin)
                    spread = mix(least.astype(np.uint64) + np.arange(used, dtype=np.uint64) * np.uint64(0x1000003D))
                    parts = spread[:, : width * bands].reshape(len(full), bands, width)
                    key = np.zeros((len(full), bands), dtype=np.uint64)
                    for k in range(width):
                        key = mix(key + parts[:, :, k])
                    keys[full] = mix(key + np.arange(bands, dtype=np.uint64))
                    bits[full] = np.packbits((spread[:, :SKETCH_BITS] & np.uint64(1)).astype(np.uint8), axis=1)
                flat = pa.array(keys.view(np.int64).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * bands), flat)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes.astype(np.int64)), pa.array(ids[0].view(np.int64)),
                     pa.array(ids[1].view(np.int64)), lists, pa.array([x.tobytes() for x in bits], pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "keys", "sketch"],
                )

    return run


def _close_rows(percent: int):
    """Rows sorted by block: link those of one block whose sketches agree; yields spanning links."""
    t = percent / 100
    agree = (1 + t) / 2
    # Seven standard deviations below what a pair at the threshold agrees in.
    most = int(SKETCH_BITS * (1 - agree) + 7 * (SKETCH_BITS * agree * (1 - agree)) ** 0.5)

    def links(key, doc, sketch):
        found = []
        at = np.arange(len(key))
        gap = 1
        while True:
            at = at[at + gap < len(key)]
            at = at[key[at] == key[at + gap]]
            if not len(at):
                break
            for part in np.array_split(at, len(at) // 50_000 + 1):
                near = np.bitwise_count(sketch[part] ^ sketch[part + gap]).sum(axis=1) <= most
                found.append((doc[part[near]], doc[part[near] + gap]))
            gap += 1
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return forest(np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                key = batch.column(0).to_numpy()
                doc = batch.column(1).to_numpy()
                sketch = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint64).reshape(len(key), -1)
                if held is not None:
                    key, doc, sketch = (np.concatenate(x) for x in zip(held, (key, doc, sketch)))
                # The last block may go on in the next batch.
                cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
                held = key[cut:], doc[cut:], sketch[cut:]
                key, doc, sketch = key[:cut], doc[:cut], sketch[:cut]
            elif held is not None:
                key, doc, sketch = held
            else:
                return
            node, root = links(key, doc, sketch)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], ["a", "b"])

    return run


def _with_end(batches):
    yield from batches
    yield None


def _product(percent: int):
    """Exact links inside one block of rows."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        doc = rows["doc_id"].to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["grams"]]
        size = np.array([len(x) for x in sets], dtype=np.int64)
        column, index = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), size)
        # A column with one entry adds to no overlap.
        keep = np.bincount(index, minlength=len(column)) > 1
        number = np.cumsum(keep) - 1
        row, index = row[keep[index]], number[index[keep[index]]]
        # An overlap has at least the threshold's share of either set: a row with fewer shared columns links to nothing.
        able = 100 * np.bincount(row, minlength=len(sets)) >= percent * size
        row, index = row[able[row]], index[able[row]]
        order = np.argsort(index, kind="stable")
        row, index = row[order], index[order]
        overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for start in range(0, int(keep.sum()), CHUNK_COLUMNS):
            lo, hi = np.searchsorted(index, [start, start + CHUNK_COLUMNS])
            dense = np.zeros((len(sets), CHUNK_COLUMNS), dtype=np.float32)
            dense[row[lo:hi], index[lo:hi] - start] = 1
            overlap += dense @ dense.T
        both = overlap.astype(np.int64)
        a, b = np.nonzero(np.triu(100 * both >= percent * (size[:, None] + size[None, :] - both), 1))
        node, root = forest(doc[a], doc[b])
        return pd.DataFrame({"a": node, "b": root})

    return run


def _grams(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                hashes, first = _sets(texts, size)
                sets = [hashes[i:j].tobytes() for i, j in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sets, pa.binary())], ["doc_id", "grams"])

    return run


def _linked(rows: DataFrame, room: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of the rows that ``compare`` links, where rows meet only inside their groups.

    ``rows`` has (doc_id, grp, n), n being the size of the group; ``compare``
    takes (doc_id, blocks) and returns the links between rows that share a
    block. A group of up to ``room`` rows is one block. A larger one is
    dealt at random over blocks, twice, so that its similar rows end up in one
    large component. Whatever is left outside it then meets every other row of
    the group; two rows of the large component need not meet again.
    """
    group, turns = F.col("grp"), F.when(F.col("n") > room, 2).otherwise(1)
    parts = F.ceil(F.col("n") / room)
    random = F.transform(
        F.sequence(F.lit(1), turns), lambda turn: F.xxhash64(group, turn, F.pmod(F.xxhash64("doc_id", group, turn), parts))
    )
    found = components(compare(rows.select("doc_id", random.alias("blocks"))))
    large = reliable_checkpoint(
        rows.where(F.col("n") > room)
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("grp", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    sizes = large.groupBy("grp", "component").agg(F.count("*").alias("size"))
    open_groups = (
        sizes.groupBy("grp").agg(F.sum("size").alias("n"), F.max(F.struct("size", "component")).alias("top"))
        .where("top.size < n")
        .select(
            "grp", F.col("top.component").alias("top"),
            F.ceil((F.col("n") - F.col("top.size")) / room).alias("others"),
            F.ceil(F.col("top.size") / room).alias("tops"),
        )
    )
    # Blocks 0 to others - 1 hold the other rows, those after them the largest component.
    in_top = F.col("component") == F.col("top")
    own = F.pmod(F.xxhash64("doc_id"), F.when(in_top, F.col("tops")).otherwise(F.col("others")))
    left = (
        large.join(open_groups, "grp")
        .withColumn("own", F.when(in_top, own + F.col("others")).otherwise(own))
        .withColumn("last", F.col("others") + F.when(in_top, 0).otherwise(F.col("tops")) - 1)
    )
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("last")),
        lambda other: F.xxhash64(group, F.least("own", other), F.greatest("own", other)),
    )
    left = reliable_checkpoint(left.select("doc_id", pairs.alias("blocks")))
    if left.isEmpty():
        return found
    # Few or no links join two components that are still apart; only those call for another search.
    first = found.select(F.col("node").alias("a"), F.col("component").alias("in_a"))
    second = found.select(F.col("node").alias("b"), F.col("component").alias("in_b"))
    new = reliable_checkpoint(
        compare(left).join(first, "a", "left").join(second, "b", "left")
        .where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).select("a", "b")
    )
    if new.isEmpty():
        return found
    return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(new))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by the Jaccard similarity of their word n-grams.

    ``docs`` has a unique long ``doc_id`` and a string ``text``; other columns
    are ignored. Words end at white space, A-Z count as a-z, and a text of
    fewer than ``size`` words is a single n-gram. Two documents link when
    their sets overlap by at least ``percent`` of their union. Returns doc_id,
    n_shingles (set size) and component_id, the smallest doc_id reachable by
    links. A null, empty or blank text has an empty set and its own id; rows
    with a null doc_id are left out; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    profiles = reliable_checkpoint(texts.mapInArrow(
        _profiles(size, percent),
        "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, sketch binary",
    ))
    same = ["n_shingles", "set_a", "set_b"]
    filled = profiles.where("n_shingles > 0")
    # One row stands for all documents with the same set.
    classes = filled.groupBy(same).agg(F.min("doc_id").alias("row_id"))
    rows = profiles.join(classes.select(F.col("row_id").alias("doc_id")), "doc_id")
    keyed = rows.select("doc_id", F.explode("keys").alias("grp"))
    shared = keyed.groupBy("grp").agg(F.count("*").alias("n")).where("n > 1")

    def by_sketch(dealt: DataFrame) -> DataFrame:
        met = dealt.join(rows.select("doc_id", "sketch"), "doc_id")
        met = met.select(F.explode("blocks").alias("block"), "doc_id", "sketch")
        return met.repartition("block").sortWithinPartitions("block").mapInArrow(_close_rows(percent), "a long, b long")

    def by_product(dealt: DataFrame) -> DataFrame:
        met = sets.join(dealt, "doc_id").select(F.explode("blocks").alias("block"), "doc_id", "grams")
        return met.groupBy("block").applyInPandas(_product(percent), "a long, b long")

    families = _linked(reliable_checkpoint(keyed.join(shared, "grp")), SKETCH_ROWS, by_sketch)
    members = families.select(F.col("node").alias("doc_id"), F.col("component").alias("grp")).unionByName(
        families.select(F.col("component").alias("doc_id"), F.col("component").alias("grp")).distinct()
    )
    sets = reliable_checkpoint(
        texts.join(members.select("doc_id"), "doc_id").mapInArrow(_grams(size), "doc_id long, grams binary")
    )
    members = members.join(members.groupBy("grp").agg(F.count("*").alias("n")), "grp")
    joined = _linked(members, BLOCK_ROWS, by_product)
    merged = classes.join(joined, F.col("row_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "row_id").alias("component_id")
    )
    found = filled.select("doc_id", *same).join(merged, same).select("doc_id", "n_shingles", "component_id")
    blank = profiles.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(blank)
