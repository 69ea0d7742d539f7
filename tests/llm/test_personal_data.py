"""Personal data: patterns against plain regular expressions, and the random field against exact sums and planted repeats.

All addresses and numbers here are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from cytolake.llm import personal_data as pii
from cytolake.llm.jobs import document_personal_data
from cytolake.llm.skip_chain import Graph, SkipChain

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Known card test number, and the same with one digit changed.
CARD, NO_CARD = "4111 1111 1111 1111", "4111 1111 1111 1112"


def luhn(number: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def plainly(text: str) -> list:
    keep = {
        "email": lambda s: True,
        "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 13 <= len(re.sub("[^0-9]", "", s)) <= 19 and luhn(re.sub("[^0-9]", "", s)),
        "phone": lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15,
    }
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if keep[k](m.group())]


def test_patterns_on_random_text():
    rng = random.Random(8)
    parts = [CARD, NO_CARD, "1.2.3.4", "+1 (152) 555-8590", "a.b@c.de", "@", ".", "-", " ", "+", "é", "1", "25", "256", "a", "(", ")", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert pii.by_pattern(text)[0] == plainly(text), text


@pytest.mark.parametrize("text", ["a" * 10**6, "1" * 10**6, "1." * 10**6, "+" * 10**6, "+1" + " " * 10**6, "a@" * 10**5, "1 " * 10**5])
def test_patterns_take_linear_time(text):
    pii.by_pattern(text)
    pii.add_sites(Graph(), text, [], [])


def test_beliefs_are_exact_without_loops():
    rng = np.random.default_rng(2)
    kinds = np.array([0, 1, 1])
    model = SkipChain(kinds, {"x": 0, "y": 1}, rng.standard_normal((3, 3)), rng.standard_normal((3, 3)), 0.8)
    graph = Graph([["x"], ["y"], ["x", "y"], [], ["y"]], [-1, -1, -1, 1, -1], [(0, 1), (1, 2)], [(2, 3), (1, 4)])
    total = np.zeros((5, 3))
    for labels in itertools.product(range(3), repeat=5):
        if labels[3] == 1:
            score = sum(model.site[model.index[f], y] for fs, y in zip(graph.features[:3], labels) for f in fs)
            score += model.site[1, labels[4]]
            score += sum(model.chain[labels[i], labels[j]] for i, j in graph.chain)
            score += sum(0.8 * (kinds[labels[i]] == kinds[labels[j]]) for i, j in graph.skip)
            total[np.arange(5), labels] += np.exp(score)
    belief = np.exp(model.beliefs(graph).astype(float))
    assert np.allclose(belief / belief.sum(1, keepdims=True), total / total.sum(1, keepdims=True), atol=2e-3)


@pytest.fixture(scope="module")
def field(spark):
    """A field learnt from made-up texts with well-formed data and other numbers."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        ip = ".".join(str(rng.randint(1, 255)) for _ in range(4))
        card = next(c for c in (str(rng.randint(4 * 10**15, 5 * 10**15 - 1)) for _ in itertools.count()) if luhn(c))
        data = rng.choice([phone, ip, card, f"name{i}@mail{i % 9}.example.com"])
        rows.append((i, f"some words and {data} then version {rng.randint(1, 9)}.{rng.randint(0, 9)} in {rng.randint(1990, 2030)}"))
    return pii.learn_field(spark.createDataFrame(rows, "doc_id long, text string"))


def found(spark, field, texts: list) -> list:
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = pii.find_personal_data(table, field).orderBy("doc_id").collect()
    return [[(k, t[int(a) : int(b)]) for k, a, b in (s.split(":") for s in r["spans"].split(",") if s)]
            for t, r in zip(texts, rows)]


def test_field_adds_repeats_and_joined_numbers(spark, field):
    number = CARD.replace(" ", "")
    texts = [
        "Call +1 (152) 555-8590 today. Or write down 152-555-8590 and, at last, (152) 555-8590.",
        "Only 999-555-1111 stands here, from 2019 on, version 4.0.",
        f"é +1 (578) 555-6437 {number} end",
        "Ask jane.doe@mail.example.com; Jane.Doe@mail answers, bob@home doesn't.",
    ]
    assert found(spark, field, texts) == [
        [("phone", "+1 (152) 555-8590"), ("phone", "152-555-8590"), ("phone", "(152) 555-8590")],
        [],
        [("card", number), ("phone", "+1 (578) 555-6437")],
        [("email", "jane.doe@mail.example.com"), ("email", "Jane.Doe@mail")],
    ]


def test_odd_texts(spark, field):
    texts = [None, "", " ", "7", "@", "+1 " * 50_000, "12 " * 20_000 + "me@host.example.com"]
    table = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    rows = pii.find_personal_data(table, field).collect()
    assert len(rows) == len(texts) and sum(r["n_email"] for r in rows) == 1
    assert pii.find_personal_data(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    texts = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc, text in texts:
        base = plainly(text or "")
        counts = [sum(s[0] == k for s in base) for k in PLAIN]
        expected.append((doc, *counts, hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in base).encode()).hexdigest(), base))
    rows = document_personal_data(spark, f"{data_root}/{folder}").collect()
    assert sorted(r[:6] for r in rows) == sorted(e[:6] for e in expected)
    spans = {(r["doc_id"], r["base_sha256"]): set(r["spans"].split(",")) for r in rows}
    assert all({f"{k}:{a}:{b}" for k, a, b in e[6]} <= spans[e[0], e[5]] for e in expected)
