"""Words of Arrow text columns, found and hashed for a whole batch at once.

A batch of UTF-8 texts lies in one buffer of bytes. Word boundaries come from
a table of word bytes, and every word's 64-bit hash from prefix sums of a
polynomial over the buffer, so no Python code runs per word. All bytes of a
multi-byte character are 0x80 or above, which makes byte classes exact for
patterns that treat every non-ASCII character alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; one longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# ASCII capitals become small letters; other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Words that end at white space only: [^\x20\x09-\x0D]+
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

# Words of small letters, digits and non-ASCII characters: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+
LETTER_OR_DIGIT = np.ones(256, dtype=bool)
LETTER_OR_DIGIT[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the SplitMix64 finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a slice of texts, in order.

    ``data`` holds the lower-cased bytes; word i is ``data[start[i]:end[i]]``,
    belongs to text ``doc[i]``, and ``first[d]`` is the index of text d's
    first word (one entry more than texts). ``text_start`` are byte offsets.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    hash: np.ndarray
    text_start: np.ndarray


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array without nulls, and the offsets of its texts in them."""
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text; yields the rows and their text (null: empty)."""
    texts = batch.column(batch.schema.get_field_index(column))
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.empty(0)
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(row, stop - row), texts.slice(row, stop - row)
        row = stop


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Find and hash the lower-cased words of every text; ``word_bytes`` tells which lower-cased bytes form words."""
    raw, text_start = utf8_buffer(texts)
    data = LOWER[raw]
    n = len(data)
    inside = np.zeros(n + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    # A word byte on each side of a border between texts: the border ends one word and starts another.
    border = text_start[1:-1]
    border = np.unique(border[(border > 0) & (border < n)])
    border = border[(inside[border] == 1) & (inside[border + 1] == 1)]
    if len(border):
        start, end = np.sort(np.concatenate([start, border])), np.sort(np.concatenate([end, border]))
    first = np.searchsorted(start, text_start)
    up, down = power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, start, end, doc, first, hashes, text_start)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and each one's text; a shorter text is one run of all its words."""
    h, first = words.hash, words.first
    counts = np.diff(first)
    total = np.zeros(max(len(h) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        total = mix(total + h[k : k + len(total)] + np.uint64(k + 1))
    same = words.doc[: len(total)] == words.doc[size - 1 :][: len(total)]
    hashes, docs = [total[same]], [words.doc[: len(total)][same]]
    for d in np.flatnonzero((counts > 0) & (counts < size)):
        one = np.uint64(0)
        with np.errstate(over="ignore"):
            for k, x in enumerate(h[first[d] : first[d + 1]]):
                one = mix(np.array([one + x + np.uint64(k + 1)], dtype=np.uint64))[0]
        hashes.append(np.array([one], dtype=np.uint64))
        docs.append(np.array([d]))
    return np.concatenate(hashes), np.concatenate(docs)
