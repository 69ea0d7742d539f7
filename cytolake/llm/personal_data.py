"""Find personal data in texts: patterns first, then what a skip-chain random field adds to them.

The patterns find well-formed mail addresses, IP addresses, card and phone
numbers. The field looks at every word with a digit or an ``@``. It learns from
the patterns' own finds how such data look, and from restated finds that a
number repeated in another notation is the same data. So it adds numbers that
run into each other, where a pattern sees one number that is too long, and
later mentions of a find in a form that no pattern allows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.llm.skip_chain import Graph, SkipChain, learn
from cytolake.llm.words import slices, utf8_buffer

KINDS = ("email", "ip", "card", "phone")
# Labels of the field: nothing, then first and further words of each kind.
FIRST = {kind: 2 * i + 1 for i, kind in enumerate(KINDS)}
LABEL_KINDS = np.array([0, *(i + 1 for i in range(len(KINDS)) for _ in "BI")])

# The field learns from about this many texts that have a digit or an @, and from at most this many different sites.
SAMPLE_DOCS, SAMPLE_SITES = 5000, 20_000

HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
# A number's first digit has none before it: the patterns never start inside one, and long numbers are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SITE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
EDGES = "\"'`.,;:!?<>[]{}*_=|/\\"
NOT_DIGIT = re.compile(r"[^0-9]+")
LETTER = re.compile(r"[^\W\d_]")
BEFORE = re.compile(r"([^\W\d_]{2,20}):?\s?$")

Span = tuple[str, int, int]


def digits(text: str) -> str:
    return NOT_DIGIT.sub("", text)


def passes_luhn(number: str) -> bool:
    doubled = [2 * int(d) for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def valid(kind: str, found: str) -> bool:
    """Whether a pattern's match is data of its kind."""
    if kind == "ip":
        return all(int(part.lstrip("0")[:4] or 0) <= 255 for part in found.split("."))
    if kind == "card":
        number = digits(found)
        return 13 <= len(number) <= 19 and passes_luhn(number)
    return kind != "phone" or 9 <= len(digits(found)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of letters, digits and ._%+- before an @ with a host of two parts or more after it."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        host = HOST.match(text, at) if start < at else None
        if host:
            yield start, host.end()
        # What stands before an @ can't be part of a later address.
        done = host.end() if host else at + 1
        at = text.find("@", done)


def by_pattern(text: str) -> tuple[list[Span], list[Span]]:
    """Valid finds of every kind, by kind and place, and matches that are no data of their kind."""
    good = [("email", *place) for place in _emails(text)]
    bad = []
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        for m in pattern.finditer(text):
            (good if valid(kind, m.group()) else bad).append((kind, m.start(), m.end()))
    return good, bad


def _shape(word: str) -> str:
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", word)) if len(word) <= 40 else "long"


def _features(text: str, start: int, end: int) -> list[str]:
    word, number = text[start:end], digits(text[start:end])
    out = ["any", f"shape {_shape(word)}", f"digits {min(len(number), 20)}"]
    if 13 <= len(number) <= 19 and passes_luhn(number) and not LETTER.search(word):
        out.append("luhn")
    if before := BEFORE.search(text, max(0, start - 24), start):
        out.append(f"after {before.group(1).lower()}")
    return out


def _likeness(word: str) -> str | None:
    """What similar sites share: the name in an address, or the last seven digits of a number."""
    if "@" in word:
        return word.partition("@")[0].lower() + "@"
    number = digits(word)
    return number[-7:] if len(number) >= 7 else None


def add_sites(graph: Graph, text: str, known: list[Span], doubtful: list[Span]) -> list[tuple[int, int]]:
    """Add a text's sites and links to ``graph``; returns their places.

    Sites in ``known`` spans get their label, sites that such spans only touch
    get none; -2 marks sites that touch a doubtful span.
    """
    places, last_end, latest = [], None, {}
    marks = sorted((start, end, kind) for kind, start, end in known)
    doubts = sorted((start, end) for _, start, end in doubtful)
    m = d = 0
    inside = None
    for site in SITE.finditer(text):
        word = site.group()
        start = site.start() + len(word) - len(word.lstrip(EDGES))
        end = site.end() - len(word) + len(word.rstrip(EDGES))
        if end <= start:
            continue
        while m < len(marks) and marks[m][1] <= start:
            m += 1
        while d < len(doubts) and doubts[d][1] <= start:
            d += 1
        label = -1
        if m < len(marks) and marks[m][0] < end:
            whole = marks[m][0] <= start and marks[m][1] >= end
            label = FIRST[marks[m][2]] + (inside == m) if whole else 0
            inside = m if whole else None
        elif d < len(doubts) and doubts[d][0] < end:
            label = -2
        number = len(graph.features)
        graph.features.append(_features(text, start, end))
        graph.known.append(label)
        if last_end is not None and site.start() == last_end + 1:
            graph.chain.append((number - 1, number))
        like = _likeness(text[start:end])
        if like in latest:
            graph.skip.append((latest[like], number))
        if like:
            latest[like] = number
        places.append((start, end))
        last_end = site.end()
    return places


def _restated(kind: str, found: str) -> tuple[str, str]:
    """A find in a notation that no pattern allows, and other data in the same notation."""
    if kind == "email":
        name, _, host = found.partition("@")
        host = host.partition(".")[0]
        return f"{name}@{host}", f"x{name[::-1]}@{host}"
    number = digits(found)
    if kind == "ip":
        same = found.replace(".", "-")
    elif kind == "card":
        same = ".".join(number[i : i + 4] for i in range(0, len(number), 4))
    else:
        same = f"{number[-10:-7]}-{number[-7:-4]}-{number[-4:]}".lstrip("-")
    return same, re.sub("[0-9]", lambda m: str((int(m.group()) + 3) % 10), same)


def _examples(text: str) -> Iterator[tuple]:
    """Learning examples of one text: its own sites, and its finds restated at the end."""
    good, bad = by_pattern(text)
    known = list(good)
    for kind, start, end in good:
        same, other = _restated(kind, text[start:end])
        text += f"\n\n{same}"
        known.append((kind, len(text) - len(same), len(text)))
        text += f"\n\n{other}"
    graph = Graph()
    add_sites(graph, text, known, bad)
    labels = [0 if k == -1 else k for k in graph.known]
    before, after, near = {}, {}, {}
    for i, j in graph.chain:
        before[j], after[i] = i, j
    for i, j in graph.skip:
        near.setdefault(i, []).append(labels[j])
        near.setdefault(j, []).append(labels[i])
    for i, features in enumerate(graph.features):
        around = [labels[x[i]] if i in x else -1 for x in (before, after)]
        if min(labels[i], *near.get(i, [0])) > -2 and -2 not in around:
            yield features, labels[i], *around, sorted(near.get(i, []))


def learn_field(docs: DataFrame) -> SkipChain:
    """Fit the field on a sample of ``docs`` (doc_id, text), labelled by the patterns themselves."""
    texts = docs.select("doc_id", F.col("text").cast("string")).where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, SAMPLE_DOCS / max(texts.count(), 1))
    chosen = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) <= int(share * (1 << 40)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["features", "label", "before", "after", "near"]
        for batch in batches:
            for text in batch.column(0):
                rows = list(zip(*_examples(text.as_py()))) or [[]] * 5
                types = [pa.list_(pa.string()), *[pa.int32()] * 3, pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], names)

    schema = "features array<string>, label int, before int, after int, near array<int>"
    columns = ["features", "label", "before", "after", "near"]
    counts = chosen.select("text").mapInArrow(run, schema).groupBy(*columns).count()
    rows = counts.orderBy(F.desc("count"), F.xxhash64(*columns)).limit(SAMPLE_SITES).collect()
    return learn([tuple(r) for r in rows], LABEL_KINDS)


def _plausible(kind: str, found: str) -> bool:
    """Whether sites that the field put together can be data of one kind."""
    number = digits(found)
    if kind == "email":
        name, _, host = found.partition("@")
        return bool(name) and bool(host)
    if LETTER.search(found):
        return False
    if kind == "ip":
        return len([p for p in re.split("[^0-9]+", found) if p]) == 4
    return 7 <= len(number) <= 15 if kind == "phone" else 13 <= len(number) <= 19 and passes_luhn(number)


def _added(text: str, places: list[tuple[int, int]], known: list[int], labels: np.ndarray, linked: set[int]) -> list[Span]:
    """Spans of open sites that the field labelled; ``linked`` holds the sites that follow their predecessor directly."""
    spans: list[list] = []
    last = None
    for i, (start, end) in enumerate(places):
        kind = int(LABEL_KINDS[labels[i]])
        if known[i] >= 0 or not kind:
            continue
        if spans and last == i - 1 and i in linked and labels[i] % 2 == 0 and spans[-1][0] == KINDS[kind - 1]:
            spans[-1][2] = end
        else:
            spans.append([KINDS[kind - 1], start, end])
        last = i
    return [tuple(s) for s in spans if _plausible(s[0], text[s[1] : s[2]])]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


def find_personal_data(docs: DataFrame, field: SkipChain | None = None) -> DataFrame:
    """Personal data in every whole text: doc_id, counts per kind, base and spans.

    ``docs`` has a doc_id and a string text; other columns are ignored.
    ``base`` lists what the patterns found, ``spans`` that and what the field
    added, which never overlaps it: ``kind:start:end``, joined by commas, in
    order of kind (email, ip, card, phone) and start. Places count code points;
    the end is exclusive. The counts (n_email, n_ip, n_card, n_phone) are those
    of the patterns. Null and empty texts have no data. Without ``field``, one
    is learnt from ``docs``; a table without any find teaches nothing, and
    then nothing is added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field or learn_field(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                data, offsets = utf8_buffer(texts)
                marked = np.concatenate([[0], np.cumsum(((data >= 0x30) & (data <= 0x39)) | (data == 0x40))])
                base: list[list[Span]] = [[] for _ in range(len(texts))]
                more: list[list[Span]] = [[] for _ in range(len(texts))]
                graph, held = Graph(), []
                for i in np.flatnonzero(np.diff(marked[offsets])):
                    text = texts[int(i)].as_py()
                    base[i], _ = by_pattern(text)
                    first = len(graph.features)
                    held.append((i, text, first, add_sites(graph, text, base[i], [])))
                labels = shared.value.label(graph) if held else []
                linked = {j for _, j in graph.chain}
                for i, text, first, places in held:
                    part = slice(first, first + len(places))
                    mine = {j - first for j in range(first, first + len(places)) if j in linked}
                    more[i] = _added(text, places, graph.known[part], labels[part], mine)
                counts = [pa.array([sum(s[0] == kind for s in found) for found in base], pa.int64()) for kind in KINDS]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *counts, pa.array(map(_joined, base), pa.string()),
                     pa.array([_joined(a + b) for a, b in zip(base, more)], pa.string())],
                    ["doc_id", *(f"n_{kind}" for kind in KINDS), "base", "spans"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id long, {', '.join(f'n_{kind} long' for kind in KINDS)}, base string, spans string")
