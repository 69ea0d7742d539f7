"""Language identification with unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. A
word's probability is the sum over all ways to cut it into pieces, found by a
forward pass over its bytes; a text's is the product over its words. The
probabilities come from expectation maximisation on labelled texts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.llm.words import find_words, mix, power_tables, slices

UNDETERMINED = "und"
# Labelled texts per language that a model learns from, about.
SAMPLE_DOCS = 300
# Words of up to this many bytes are summed over all their segmentations, longer ones in stretches of this size.
STRETCH_BYTES = 40
# Stretches are scored together by width: shorter ones are padded, which doesn't change their own sums.
WIDTHS = np.array([*range(1, 13), 16, 20, 26, 33, STRETCH_BYTES])
# Chances are multiplied by this for every byte of a piece, so that products over a stretch stay in range.
BYTE_SCALE = 2.0**16
ROUNDS = 3
CACHE_SLOTS = 1 << 18

# Bytes of letters: a-z, and every byte of a non-ASCII character.
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


class Pieces:
    """The vocabulary's pieces of small letters and non-ASCII bytes, found by the hash of a stretch of bytes."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as f:
            raw = {base64.b64decode(line.split()[0]).strip().lower() for line in f if line.strip()}
        single = {bytes([b]) for b in np.flatnonzero(LETTER)}
        keep = sorted(single | {p for p in raw if 0 < len(p) <= STRETCH_BYTES and LETTER[list(p)].all()})
        codes = np.array([self._hash(p) for p in keep], dtype=np.uint64)
        order = np.argsort(codes)
        self.codes = codes[order]
        self.count = len(keep)
        size = np.array([len(p) for p in keep])
        self.lengths = np.unique(size)
        self.scale = np.append(BYTE_SCALE ** size[order], 1.0)

    @staticmethod
    def _hash(piece: bytes) -> np.uint64:
        up, _ = power_tables(len(piece) + 1)
        values = np.frombuffer(piece, np.uint8).astype(np.uint64) + np.uint64(1)
        return mix(np.sum(values * up[: len(piece)], dtype=np.uint64)[None])[0]

    def cuts(self, data: np.ndarray, start: np.ndarray, length: int) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        """For the ``length`` bytes from each start: the number of the piece from byte i to byte j, or -1, by rising i."""
        up, down = power_tables(length + 1)
        at = np.minimum(start[:, None] + np.arange(length), len(data) - 1)
        values = data[at].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros((len(start), 1), np.uint64), np.cumsum(values * up[:length], axis=1)], axis=1)
        for i in range(length):
            for j in i + self.lengths[self.lengths <= length - i]:
                code = mix((sums[:, j] - sums[:, i]) * down[i])
                at = np.minimum(np.searchsorted(self.codes, code), self.count - 1)
                at = np.where(self.codes[at] == code, at, -1)
                if (at >= 0).any():
                    yield (i, int(j)), at


def _stretches(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut words into stretches: start and length of each, and the word it belongs to."""
    parts = -(-(end - start) // STRETCH_BYTES)
    word = np.repeat(np.arange(len(start)), parts)
    number = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = start[word] + number * STRETCH_BYTES
    return begin, np.minimum(end[word] - begin, STRETCH_BYTES), word


def word_scores(pieces: Pieces, chance: np.ndarray, data, start, end) -> np.ndarray:
    """Log-probability of every word in every language; ``chance`` has a row per piece and a last row of zeros."""
    begin, length, word = _stretches(start, end)
    scores = np.zeros((len(start), chance.shape[1]))
    scaled = chance * pieces.scale[:, None]
    width = WIDTHS[np.searchsorted(WIDTHS, length)]
    for n in np.unique(width):
        mine = np.flatnonzero(width == n)
        forward = np.zeros((n + 1, len(mine), chance.shape[1]))
        forward[0] = 1
        for (i, j), piece in pieces.cuts(data, begin[mine], int(n)):
            forward[j] += forward[i] * scaled[piece]
        ends = forward[length[mine], np.arange(len(mine))]
        np.add.at(scores, word[mine], np.log(ends) - length[mine, None] * np.log(BYTE_SCALE))
    return scores


def learn_pieces(pieces: Pieces, texts: list[str]) -> np.ndarray:
    """Piece probabilities of one language from its texts, by expectation maximisation over all segmentations."""
    blocks, owned = [], np.zeros(0)
    for _, part in slices(pa.record_batch([pa.array(texts, pa.string())], ["text"]), "text"):
        words = find_words(part, LETTER)
        unique, at, count = np.unique(words.hash, return_index=True, return_counts=True)
        begin, length, word = _stretches(words.start[at], words.end[at])
        for n in np.unique(length):
            mine = length == n
            blocks.append((int(n), dict(pieces.cuts(words.data, begin[mine], int(n))), count[word[mine]]))
    chance = np.full(pieces.count + 1, 1 / pieces.count)
    chance[-1] = 0
    for _ in range(ROUNDS):
        owned = np.full(pieces.count, 0.01)
        scaled = chance * pieces.scale
        for n, cuts, count in blocks:
            forward = [np.ones(len(count))] + [np.zeros(len(count)) for _ in range(n)]
            backward = [np.zeros(len(count)) for _ in range(n)] + [np.ones(len(count))]
            for (i, j), piece in sorted(cuts.items()):
                forward[j] = forward[j] + forward[i] * scaled[piece]
            for (i, j), piece in sorted(cuts.items(), reverse=True):
                backward[i] = backward[i] + backward[j] * scaled[piece]
            for (i, j), piece in cuts.items():
                share = forward[i] * scaled[piece] * backward[j] * count / forward[n]
                owned += np.bincount(piece[piece >= 0], share[piece >= 0], minlength=pieces.count)
        chance[:-1] = owned / owned.sum()
    return chance[:-1]


def _rank_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def learn_languages(labelled: DataFrame, rank_file: str | None = None) -> dict[str, np.ndarray]:
    """Piece probabilities per language from labelled texts (doc_id, text, lang).

    At most about SAMPLE_DOCS texts of each language are used, chosen by a
    hash of doc_id; rows with a null text or lang are ignored.
    """
    path = _rank_file(rank_file)
    rows = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).where(
        "text is not null and lang is not null"
    )
    share = rows.groupBy("lang").agg((F.lit(SAMPLE_DOCS) / F.count("*")).alias("share"))
    chosen = rows.join(F.broadcast(share), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    )

    def learn(texts: pd.DataFrame) -> pd.DataFrame:
        model = learn_pieces(Pieces(path), list(texts["text"]))
        return pd.DataFrame({"lang": [texts["lang"].iloc[0]], "chance": [model.tobytes()]})

    models = chosen.select("lang", "text").groupBy("lang").applyInPandas(learn, "lang string, chance binary")
    return {r["lang"]: np.frombuffer(r["chance"]) for r in models.collect()}


class Scorer:
    """Scores texts in one task and remembers words it has met, one per slot of a fixed table."""

    def __init__(self, pieces: Pieces, chance: np.ndarray):
        self.pieces, self.chance = pieces, chance
        self.keys = np.zeros(CACHE_SLOTS, dtype=np.uint64)
        self.values = np.zeros((CACHE_SLOTS, chance.shape[1]))

    def totals(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each text per language, and whether the text has a letter."""
        words = find_words(texts, LETTER)
        unique, at, which = np.unique(words.hash, return_index=True, return_inverse=True)
        slot = (unique & np.uint64(CACHE_SLOTS - 1)).astype(np.int64)
        scores = self.values[slot]
        new = self.keys[slot] != unique
        if new.any():
            fresh = word_scores(self.pieces, self.chance, words.data, words.start[at[new]], words.end[at[new]])
            scores[new] = fresh
            self.keys[slot[new]], self.values[slot[new]] = unique[new], fresh
        totals = np.stack(
            [np.bincount(words.doc, scores[which, k], minlength=len(texts)) for k in range(scores.shape[1])], axis=1
        )
        ascii_letters = np.concatenate([[0], np.cumsum((words.data >= ord("a")) & (words.data <= ord("z")))])
        lettered = np.diff(ascii_letters[words.text_start]) > 0
        # Every non-ASCII character counts as part of a word, but need not be a letter.
        for i in np.flatnonzero(~lettered & (np.diff(words.first) > 0)):
            lettered[i] = any(c.isalpha() for c in texts[int(i)].as_py())
        return totals, lettered


def identify_languages(docs: DataFrame, models: dict[str, np.ndarray], rank_file: str | None = None) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score.

    The score is the probability of the predicted language among those of
    ``models``, 0 for ``und``. A text that is null or has no letter is ``und``;
    so is every text if ``models`` is empty. Ties go to the first language in
    alphabetical order. Columns other than doc_id and text are not read.
    """
    path = _rank_file(rank_file)
    names = sorted(models)
    table = np.zeros((len(models[names[0]]) + 1, len(names))) if names else np.zeros((1, 0))
    for k, name in enumerate(names):
        table[:-1, k] = models[name]
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(Pieces(path), shared.value) if names else None
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                pred, score = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
                if scorer:
                    totals, full = scorer.totals(texts)
                    best = totals.argmax(axis=1)
                    odds = np.exp(totals - totals.max(axis=1, keepdims=True))
                    pred[full] = np.array(names, dtype=object)[best[full]]
                    score[full] = (1 / odds.sum(axis=1))[full]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(pred, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
