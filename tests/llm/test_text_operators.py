"""Text operators against brute force, on small rows made up for these tests."""

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest

from cytolake.llm import bpe, decontaminate, exact_dedup, language_id, license_scan, ngram_join

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
STORY = " ".join(f"word{i % 61} thing{i % 47}" for i in range(120))
TEXTS = [
    None, "", " \n\t", "one", "One two", "one two", "!!! ...", "123 456", "€€€", "Ünïcode tëxt hère", "no\x00zero",
    STORY, STORY, STORY + " end", STORY.upper(), "start " + STORY, STORY[:300], STORY * 40, "x" * 50_000,
    "Released under the MIT License. Released under the\n--MIT-- license", "Apache License, Version 2.0", "CC BY-NC 4.0",
    "a b c d e f g h i j k l", "z a b c d e f g h i j k l z", "ends with <|endoftext|> inside",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS)]
    # Extra columns whose names occur inside the operators.
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n_shingles long").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def grams(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    return set(runs) or ({tuple(words)} if words else set())


def linked_groups(sets, percent):
    group, before = list(range(len(sets))), None
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    while group != before:
        before = list(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return group


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, nothing, size, percent):
    sets = [grams(t, size) for t in TEXTS]
    group = linked_groups(sets, percent)
    got = {r[0]: tuple(r[1:]) for r in ngram_join.similar_documents(docs, size, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert ngram_join.similar_documents(nothing, size, percent).count() == 0


@pytest.mark.parametrize("rows", [3, 16])
def test_similar_documents_in_groups_of_many_blocks(spark, monkeypatch, rows):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", rows)
    monkeypatch.setattr(ngram_join, "SKETCH_ROWS", rows)
    pick = random.Random(5)
    story = [f"word{i}" for i in range(150)]
    # Copies with one to nine changed words: some link to most others, some to few or none.
    texts = []
    for n in range(160):
        words = list(story)
        for at in pick.sample(range(150), 1 + n % 9):
            words[at] = f"other{pick.randrange(10**6)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = linked_groups([grams(t, 3) for t in texts], 90)
    assert 10 < len(set(want)) < 150
    assert {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, 3, 90).collect()} == dict(enumerate(want))


def test_exact_dedup(docs, nothing):
    groups = collections.defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.deduplicate(docs).collect()} == want
    assert exact_dedup.deduplicate(nothing).count() == 0


def test_benchmark_passages(spark, docs, nothing):
    items = [(1, "a b c d e f g h i j k"), (2, "One, two"), (3, None), (None, "one"), (4, "!"), (1, "a b c d e f g h i j k")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {("one", "two"): "2", tuple("abcdefghij"): "1", tuple("bcdefghijk"): "1"}

    def brute(text):
        words, hit, found = WORDS.findall((text or "").translate(LOWER)), set(), set()
        for window, item in windows.items():
            for i in range(len(words)):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(item)
        return len(words), len(hit), sorted(found)

    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert got == {i: brute(t) for i, t in enumerate(TEXTS)}
    clean = decontaminate.remove_passages(docs, benchmark, shortest=1)
    assert clean.columns == docs.columns and clean.count() == len(TEXTS)
    assert decontaminate.find_passages(clean, benchmark).where("n_hit > 0").count() == 0
    assert decontaminate.find_passages(nothing, benchmark).count() == 0
    assert decontaminate.find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_benchmark_size_does_not_change_the_cut(spark, monkeypatch):
    # Two items overlap in every document, or one directly follows the other.
    words = [[f"w{d}x{i}" for i in range(40)] for d in range(12)]
    docs = spark.createDataFrame([(d, " ".join(w), "x") for d, w in enumerate(words)], "doc_id long, text string, key string")
    items = [(f"{d}-{k}", " ".join(w[a : a + 12])) for d, w in enumerate(words) for k, a in enumerate((5, 11 + d % 2 * 6))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = {d: " ".join(w[:5]) + " \n " + " ".join(w[23 + d % 2 * 6 :]) for d, w in enumerate(words)}
    for size in (decontaminate.PASS_CHARS, 500):
        monkeypatch.setattr(decontaminate, "PASS_CHARS", size)
        clean = decontaminate.remove_passages(docs, benchmark)
        assert clean.schema == docs.schema and {r.doc_id: r.text for r in clean.collect()} == want


def test_cut_leaves_no_passage_and_keeps_short_items(spark):
    item = " ".join(f"w{i}" for i in range(12))
    # Once the inner passage is gone, the words around it form the next one.
    texts = [f"x w0 w1 w2 w3 w4 {item} w5 w6 w7 w8 w9 y", "yes, it stays: two words", f"a {item} b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "yes"), (3, "two words")], "item_id long, text string")
    clean = decontaminate.remove_passages(docs, benchmark)
    assert [r.text.split() for r in clean.orderBy("doc_id").collect()] == [["x", "y"], texts[1].split(), ["a", "b"]]


@pytest.mark.parametrize("blank", [" " * 2_000_000, "\n" * 2_000_000, "\t \u00a0\r\n\u3000" * 300_000])
def test_bpe_of_endless_white_space(spark, blank):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [blank, f"a{blank}b", f"a.{blank}\n{blank[:5000]}<|endoftext|>{blank[:1500]}1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.ids for r in bpe.encode_documents(docs).collect()}
    assert found == {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_bpe_equals_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    tokens = bpe.encode_documents(docs)
    assert {r.doc_id: r.ids for r in tokens.collect()} == want
    assert {r.doc_id: r.text for r in bpe.decode_documents(tokens).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    digests = {r.doc_id: (r.n_tokens, r.ids_sha256) for r in bpe.round_trip(docs).collect()}
    assert digests == {i: (len(x), hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for i, x in want.items()}


def test_license_base_phrases(docs, nothing):
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert {i: r.n_words for i, r in got.items()} == {i: len(WORDS.findall((t or "").translate(LOWER))) for i, t in enumerate(TEXTS)}
    first = TEXTS.index("Apache License, Version 2.0") - 1
    assert (got[first].n_base, got[first].first_word, got[first].last_word, got[first].base_labels) == (2, 1, 6, "mit")
    assert [got[first + k].base_labels for k in (1, 2, 3)] == ["apache-2", "cc-by-nc", ""]
    assert license_scan.scan_licenses(nothing).count() == 0


def test_every_license_wording(spark):
    texts = {
        "SPDX-License-Identifier: MIT": ("mit", 1.0), "Released under the GPL v3": ("gpl-3", 0.95),
        "distributed under the BSD": ("bsd", 0.95), "available under CC BY-SA 4.0": ("cc-by-sa", 0.95),
        "published under the terms of the EUPL": ("eupl", 0.95), "Provided\nunder Apache 2.0": ("apache-2", 0.95),
        "shared under CC0": ("cc0", 0.95), "the ISC license": ("isc", 0.9), "the ISC licence": ("isc", 0.9),
        "License: zlib": ("zlib", 0.8), "BSD licensed": ("bsd", 0.8), "governed by the MPL 2.0": ("mpl-2", 0.9),
        "Subject to the terms of the MPL 2.0": ("mpl-2", 0.85), "subject to permits, provided under limits": ("", 0.0),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in license_scan.scan_licenses(docs).collect()}
    assert {t: got[i] for i, t in enumerate(texts)} == texts


def test_language_on_held_out_documents(spark, sf01, docs):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    models = language_id.learn_languages(table.where("doc_id % 4 <> 2"))
    found = language_id.identify_languages(table.where("doc_id % 4 = 2"), models).join(table, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.where("lang is not null").count()
    odd = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, models).collect()}
    assert {i for i, lang in odd.items() if lang == "und"} == {
        i for i, t in enumerate(TEXTS) if not any(c.isalpha() for c in t or "")
    }
    assert {r.lang_pred for r in language_id.identify_languages(docs, {}).collect()} == {"und"}


def test_word_scores_sum_over_all_segmentations(tmp_path):
    # A made-up vocabulary with one piece longer than eight bytes; single letters are always pieces.
    vocabulary = ["ab", "abc", "bc", "ca", "abcabcabcabc"]
    path = tmp_path / "pieces.tiktoken"
    path.write_text("".join(f"{base64.b64encode(p.encode()).decode()} {i}\n" for i, p in enumerate(vocabulary)))
    pieces = language_id.Pieces(str(path))
    chance = np.append(np.random.default_rng(3).dirichlet(np.ones(pieces.count)), 0.0)[:, None]
    number = {p: int(np.flatnonzero(pieces.codes == pieces._hash(p.encode()))[0]) for p in [*vocabulary, *"abcx"]}

    def total(word: str) -> float:
        return 1.0 if not word else sum(chance[k, 0] * total(word[len(p):]) for p, k in number.items() if word.startswith(p))

    words = ["a", "abc", "xabcab", "abcabcabcabc", "abcabcabcabcax", "cabcabcabcabcab"]
    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer("".join(words).encode(), np.uint8)
    got = language_id.word_scores(pieces, chance, data, ends - [len(w) for w in words], ends)
    assert np.exp(got[:, 0]) == pytest.approx([total(w) for w in words])
    # Forty rare bytes and many more stay finite.
    long = np.frombuffer(b"\xff" * 5000, np.uint8)
    assert np.isfinite(language_id.word_scores(pieces, np.append(np.full(pieces.count, 1e-12), 0)[:, None], long, np.array([0]), np.array([5000]))).all()


def test_large_groups_of_copies_are_spread_and_checked(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'same' WHEN id < 8 THEN 'few' ELSE string(id) END AS text")
    got = {r["doc_id"]: r for r in exact_dedup.deduplicate(docs).collect()}
    assert len(got) == 3000 and sum(r["kept"] for r in got.values()) == 3000 - 999 - 4
    assert (got[0]["keep_id"], got[0]["group_size"]) == (2997, 1000) and (got[1]["keep_id"], got[1]["group_size"]) == (7, 5)
    members = spark.createDataFrame([(1, "x"), (2, "x")], "doc_id long, text_sha256 string")
    with pytest.raises(ValueError, match="share the digest x"):
        exact_dedup.compare_bytes(docs.where("doc_id < 9").withColumn("text", docs["doc_id"].cast("string")), members)
