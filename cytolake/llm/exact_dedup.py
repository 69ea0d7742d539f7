"""Exact deduplication of incoming documents against immutable snapshots.

A snapshot's digests are final, so a static binary fuse filter (about 9 bits
a key) describes each bucket of them. Digests of a new batch are grouped among
themselves, screened by the filters, and only those that pass are joined with
the snapshot's exact buckets. Texts that share a digest are then compared byte
by byte.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.llm.words import mix
from cytolake.session import reliable_checkpoint

# Digests that one filter describes, on average.
BUCKET_KEYS = 100_000


def _cells(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three cells of each key, in neighbouring segments, and its 8-bit fingerprint."""
    h = mix(keys + np.uint64(seed))
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64), (mix(h) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> dict:
    """Build a binary fuse filter for distinct 64-bit keys by peeling all cells that hold one key at a time."""
    n = max(len(keys), 2)
    segment = 2 ** max(2, math.floor(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) + 8
    segments = max(1, math.ceil(room / segment) - 2)
    seed = 0
    while True:
        cells, prints = _cells(keys, seed, segment, segments)
        left, layers = np.arange(len(keys)), []
        while len(left):
            own = cells[:, left]
            single = np.bincount(own.ravel(), minlength=(segments + 2) * segment)[own] == 1
            free = single.any(axis=0)
            if not free.any():
                break
            layers.append((left[free], own[single.argmax(axis=0), np.arange(len(left))][free]))
            left = left[~free]
        if not len(left):
            break
        seed += 1
        if seed % 10 == 0:
            segments += 1
    table = np.zeros((segments + 2) * segment, dtype=np.uint8)
    for which, cell in reversed(layers):
        table[cell] = prints[which] ^ np.bitwise_xor.reduce(table[cells[:, which]], axis=0)
    return {"seed": seed, "segment": segment, "segments": segments, "fingerprints": table.tobytes()}


def may_contain(filter_: dict, keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter, and for about 1 in 256 others."""
    cells, prints = _cells(keys, filter_["seed"], filter_["segment"], filter_["segments"])
    table = np.frombuffer(filter_["fingerprints"], dtype=np.uint8)
    return np.bitwise_xor.reduce(table[cells], axis=0) == prints


def digest_table(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 (lower-case hex) of each whole text; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.sha2(text, 256).alias("text_sha256"))


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("text_sha256")
    return groups.withColumn("key", key).withColumn("bucket", F.pmod(key, F.lit(buckets)))


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One filter row per bucket of a snapshot's distinct digests."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = build_filter(np.unique(rows["key"].to_numpy().view(np.uint64)))
        return pd.DataFrame([{"bucket": rows["bucket"].iloc[0], **made}])

    keys = _bucketed(groups, buckets).select("bucket", "key")
    return keys.groupBy("bucket").applyInPandas(
        build, "bucket long, seed long, segment long, segments long, fingerprints binary"
    )


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of a batch that a snapshot may contain."""

    def run(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(found):
            return rows[["text_sha256"]].iloc[:0]
        hit = may_contain(found.iloc[0].to_dict(), rows["key"].to_numpy().view(np.uint64))
        return rows.loc[hit, ["text_sha256"]]

    rows = _bucketed(groups, buckets).select("bucket", "key", "text_sha256")
    return rows.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(run, "text_sha256 string")


def merge_batch(snapshot: DataFrame, batch: DataFrame, buckets: int) -> DataFrame:
    """Groups of equal digests over a snapshot and a batch, both given as (text_sha256, keep_id, group_size).

    Only groups with at least two documents are returned.
    """
    maybe = screen(batch, snapshot_filters(snapshot, buckets), buckets)
    old = snapshot.select("text_sha256", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size"))
    met = reliable_checkpoint(
        batch.join(maybe, "text_sha256").join(old, "text_sha256").select(
            "text_sha256",
            F.greatest("keep_id", "old_id").alias("keep_id"),
            (F.col("group_size") + F.col("old_size")).alias("group_size"),
        )
    )
    apart = snapshot.where("group_size > 1").unionByName(batch.where("group_size > 1"))
    return met.unionByName(apart.join(met, "text_sha256", "left_anti"))


def join_spread(digests: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """Give each document the row of its group; documents outside ``groups`` are left out.

    ``total`` is the number of documents. A group with over a thousandth of them
    would fill one task. There are fewer than a thousand such groups, so these are
    broadcast, and their documents stay where they are.
    """
    large = F.broadcast(groups.where(F.col("group_size") * 1000 > total))
    others = digests.join(large.select("text_sha256"), "text_sha256", "left_anti")
    return digests.join(large, "text_sha256").unionByName(others.join(groups, "text_sha256"))


def compare_bytes(docs: DataFrame, members: DataFrame) -> None:
    """Compare the texts of each group byte by byte; a digest shared by different texts stops the job.

    Smallest and largest text of a group are found before rows meet, so no
    task holds a group.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ends = texts.join(members.select("doc_id", "text_sha256"), "doc_id").groupBy("text_sha256").agg(
        (F.min("text") == F.max("text")).alias("equal")
    )
    apart = ends.where("not equal").first()
    if apart:
        raise ValueError(f"different texts share the digest {apart['text_sha256']}")


def deduplicate(docs: DataFrame) -> DataFrame:
    """Group documents with identical text and keep the one with the largest doc_id.

    ``docs`` has a unique long ``doc_id`` and a string ``text``; other columns
    are ignored. Half of the documents, chosen by a hash of their id, form the
    snapshot; the others arrive as a batch. Returns one row per document:
    doc_id, keep_id, group_size, kept, text_sha256. Null and empty texts are
    equal; an empty table gives no rows.
    """
    digests = reliable_checkpoint(digest_table(docs))
    in_batch = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    total = digests.count()
    buckets = total // (2 * BUCKET_KEYS) + 1
    groups = merge_batch(_groups(digests.where(~in_batch)), _groups(digests.where(in_batch)), buckets)
    members = reliable_checkpoint(join_spread(digests, reliable_checkpoint(groups), total))
    compare_bytes(docs, members)
    return digests.join(members.drop("text_sha256"), "doc_id", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
