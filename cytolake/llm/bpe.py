"""Byte-pair encoding with reuse of content-defined chunks.

A rolling hash over the bytes cuts texts where their content says so, so equal
passages of different documents fall into equal chunks, and every task encodes
a chunk once. A cut may fall inside a word. The join of two chunks is then
repaired: the piece around the cut is encoded anew, from the last place before
to the first place after it where the pre-tokenizer splits in any context. At
these two places the tokens agree exactly with those of the whole text.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.llm.words import power_tables, mix, slices, utf8_buffer

# The split pattern of byte-level BPE tokenizers.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A run of white space is one word, but for its last character if more text follows. Long runs are cut out here, since
# the split pattern overflows on them.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
WINDOW = 16  # bytes under the rolling hash
CHUNK_BYTES = 256  # a chunk's mean length
CACHE_BYTES = 32 << 20  # text of chunks that a task remembers


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ChunkCodec:
    """Encodes and decodes like the tokenizer in a ``tokenizers`` JSON file (byte-level BPE without a normalizer)."""

    def __init__(self, tokenizer_file: str):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        of = _byte_characters()
        ranks = {bytes(of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.special = tuple(special)
        self.decimal = [b"%d" % i for i in range(max([*ranks.values(), *special.values()]) + 1)]
        self.library = tiktoken.Encoding("chunks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.unsplit = functools.cache(
            lambda: tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens=special))
        self.cache: dict[bytes, tuple] = {}
        self.cached = 0

    def encode_piece(self, raw: bytes) -> list[int]:
        text = raw.decode()
        ids, at = [], 0
        for run in LONG_BLANK.finditer(text) if len(text) >= 1000 else ():
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self._encode(text[at : run.start()]) + self.unsplit().encode_ordinary(text[run.start() : end])
            at = end
        return ids + self._encode(text[at:]) if at else self._encode(text)

    def _encode(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self.library.encode(text, allowed_special="all")
        return self.library.encode_ordinary(text)

    def decode_bytes(self, ids: list[int]) -> bytes:
        return self.library.decode_bytes(ids)

    def joined(self, ids: list[int]) -> bytes:
        """The decimal ids with commas between them."""
        decimal = self.decimal
        return b",".join([decimal[i] for i in ids])

    def remembered(self, raw: bytes, make) -> tuple:
        """What ``make`` returns for the chunk's tokens; made once while the chunk stays in the cache."""
        found = self.cache.get(raw)
        if found is None:
            if self.cached > CACHE_BYTES:
                self.cache.clear()
                self.cached = 0
            found = self.cache[raw] = make(self.encode_piece(raw))
            self.cached += len(raw)
        return found

    def pieces(self, texts: pa.Array) -> Iterator[list[tuple[bytes, bool]]]:
        """For each text its pieces in order, and whether each is a chunk (else the repaired join of two)."""
        data, offsets = utf8_buffer(texts)
        n = len(data)
        up, down = power_tables(n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
        rolling = mix((sums[WINDOW:] - sums[:-WINDOW]) * down[: max(n + 1 - WINDOW, 0)])
        cuts = np.flatnonzero(rolling % np.uint64(CHUNK_BYTES) == 0) + WINDOW
        # A space after a visible ASCII character always starts a new word.
        safe = np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)) + 1
        edges = np.concatenate([[0], safe, [n]])
        before = edges[np.searchsorted(edges, cuts, side="right") - 1]
        after = edges[np.searchsorted(edges, cuts, side="left")]
        whole = data.tobytes()
        span = np.searchsorted(cuts, offsets)
        for d in range(len(texts)):
            at, end, out = int(offsets[d]), int(offsets[d + 1]), []
            for i in range(span[d], span[d + 1]):
                a, b = max(int(before[i]), at), min(int(after[i]), end)
                if b > at:
                    if a > at:
                        out.append((whole[at:a], True))
                    if b > a:
                        out.append((whole[a:b], False))
                    at = b
            if end > at:
                out.append((whole[at:end], True))
            yield out


def _codec_per_task(tokenizer_file: str, work, schema_names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChunkCodec(tokenizer_file)
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([rows.column(0), *work(codec, texts)], schema_names)

    return run


def _tokenizer_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token ids of every whole text: doc_id, ids.

    The ids are those of the tokenizer applied to the whole text, without
    added start or end tokens; a special token's string in a text becomes its
    id. A null text counts as empty and has no ids. ``tokenizer_file`` must be
    readable on every executor; it defaults to a file of the folder in
    TOKENIZER_DIR.
    """

    def work(codec, texts):
        ids = [[i for raw, chunk in pieces for i in (codec.remembered(raw, tuple) if chunk else codec.encode_piece(raw))]
               for pieces in codec.pieces(texts)]
        return [pa.array(ids, pa.list_(pa.int32()))]

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_codec_per_task(_tokenizer_file(tokenizer_file), work, ["doc_id", "ids"]),
                           "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Texts of token ids (doc_id, ids): doc_id, text. Bytes that are no UTF-8 become U+FFFD; null ids give an empty text."""
    path = _tokenizer_file(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChunkCodec(path)
        for batch in batches:
            texts = [codec.decode_bytes(x or []).decode(errors="replace") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every text, and return only counts and digests, so that no ids leave the tasks.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256 (of the decoded text in UTF-8), both in
    lower-case hex. A null text counts as empty.
    """

    def work(codec, texts):
        def made(ids):
            return len(ids), codec.joined(ids), codec.decode_bytes(ids)

        counts, ids_sha, text_sha = [], [], []
        for pieces in codec.pieces(texts):
            parts = [codec.remembered(raw, made) if chunk else made(codec.encode_piece(raw)) for raw, chunk in pieces]
            decoded = b"".join(p[2] for p in parts).decode(errors="replace").encode()
            counts.append(sum(p[0] for p in parts))
            ids_sha.append(hashlib.sha256(b",".join(p[1] for p in parts)).hexdigest())
            text_sha.append(hashlib.sha256(decoded).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_codec_per_task(_tokenizer_file(tokenizer_file), work, names),
                           "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
