"""License detection with ordered signature rules, in built-in column functions only.

A rule is a regular expression with a keyword. A text meets only the rules
whose keyword it contains. Detections are intervals of words; one that lies
inside another is suppressed, and of equal intervals the one with the higher
priority stays.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words are runs of ASCII letters and digits and of all non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Phrases that always count, and their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Licenses: label, keyword, and the name as a regular expression over lower-case
# words; a blank stands for anything between two words, " ?" for a gap that may be missing.
LICENSES = [
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("apache-2", "apache", "apache( software)?( license)?( version)? ?v?2( 0)?"),
    ("apache", "apache", "apache( software)?( 1 [01])?"),
    ("gpl-3", "gpl", "(gnu )?gpl( version)? ?v?3( 0)?"),
    ("gpl-3", "general", "(gnu )?general public license( version)? ?v?3( 0)?"),
    ("gpl-2", "gpl", "(gnu )?gpl( version)? ?v?2( 0)?"),
    ("gpl-2", "general", "(gnu )?general public license( version)? ?v?2( 0)?"),
    ("gpl", "gpl", "(gnu )?gpl"),
    ("gpl", "general", "gnu general public"),
    ("lgpl", "lgpl", "(gnu )?lgpl(( version)? ?v?[23]( [01])?)?"),
    ("lgpl", "lesser", "(gnu )?lesser general public( license)?(( version)? ?v?[23]( [01])?)?"),
    ("agpl-3", "agpl", "(gnu )?agpl(( version)? ?v?3( 0)?)?"),
    ("agpl-3", "affero", "(gnu )?affero general public( license)?(( version)? ?v?3( 0)?)?"),
    ("gfdl", "gfdl", "gfdl"),
    ("gfdl", "documentation", "gnu free documentation"),
    ("bsd-2", "bsd", "(2 clause|simplified|freebsd) bsd|bsd 2 clause"),
    ("bsd-3", "bsd", "(3 clause|new|revised|modified) bsd|bsd 3 clause"),
    ("bsd", "bsd", "bsd"),
    ("mpl-2", "mpl", "mpl( version)? ?v?2( 0)?"),
    ("mpl-2", "mozilla", "mozilla public( license)?( version)? ?v?2( 0)?"),
    ("epl", "epl", "epl(( version)? ?v?[12]( 0)?)?"),
    ("epl", "eclipse", "eclipse public( license)?(( version)? ?v?[12]( 0)?)?"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib( libpng)?"),
    ("artistic", "artistic", "artistic( license)?( 2( 0)?)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("boost", "boost", "boost software"),
    ("cddl", "cddl", "cddl"),
    ("ofl", "sil", "sil open font"),
    ("odbl", "database", "open database"),
    ("eupl", "eupl", "eupl"),
    ("python", "python", "python software foundation"),
    ("postgresql", "postgresql", "postgresql"),
    ("cc0", "cc0", "cc0( 1 0)?"),
    *(
        (f"cc-by{label}", keyword, f"{keyword}{commons} (by|attribution){terms}( [1-4] 0)?")
        for keyword, commons in (("cc", ""), ("creative", " commons"))
        for label, terms in (
            ("-nc-nd", " (nc|non ?commercial) (nd|noderivatives|noderivs)"),
            ("-nc-sa", " (nc|non ?commercial) (sa|share ?alike)"),
            ("-nc", " (nc|non ?commercial)"),
            ("-nd", " (nd|noderivatives|noderivs)"),
            ("-sa", " (sa|share ?alike)"),
            ("", ""),
        )
    ),
]

# How a text names its license: a keyword, the wording around NAME, and how sure a match is.
WORDINGS = [
    ("spdx", "spdx license identifier NAME", 1.0),
    ("under", "(licensed|released|distributed|available|published|provided|shared) under (the )?(terms of )?(the )?NAME", 0.95),
    ("license", "(the )?NAME (public )?license", 0.9),
    ("licence", "(the )?NAME (public )?licence", 0.9),
    ("license", "license (is )?(the )?NAME", 0.8),
    ("licensed", "NAME licensed", 0.8),
    ("governed", "governed by (the )?NAME", 0.9),
    ("subject", "subject to (the )?(terms of )?(the )?NAME", 0.85),
]
# Most texts that name a license have this in a word. The others are found by the wordings and base phrases without it.
SIGN = "licen"


def _expression(words: str) -> str:
    """A rule's words as a regular expression that starts and ends at word borders; A-Z match a-z."""
    words = words.replace(" ?", f"{GAP}*").replace(" ", f"{GAP}+")
    return f"(?i)(?<!{WORD})(?:{words})(?!{WORD})"


def signature_rules() -> list[tuple]:
    """All rules as (rule, label, keywords, expression, sure, base), highest priority first: every wording of every license."""
    rules = [(label, phrase.split(), _expression(phrase), 1.0, True) for phrase, label in BASE_PHRASES.items()]
    for keyword, wording, sure in WORDINGS:
        for label, name_keyword, name in LICENSES:
            expression = _expression(wording.replace("NAME", f"({name})"))
            rules.append((label, [keyword, name_keyword], expression, sure, False))
    return [(i, *rule) for i, rule in enumerate(rules)]


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WORD}+")).cast("long")


def _may_match(text: Column) -> Column:
    """Whether any rule can match: no text that one matches is left out."""
    low = F.lower(text)
    gate = F.contains(low, F.lit(SIGN))
    for phrase in (p for p in BASE_PHRASES if SIGN not in p):
        every = F.lit(True)
        for word in sorted(phrase.split()):
            every = every & F.contains(low, F.lit(word))
        gate = gate | every
    # Any license in the wording; its keyword first, as that is quicker to find.
    names = "|".join(name for _, _, name in LICENSES)
    for keyword, wording, _ in WORDINGS:
        if SIGN not in keyword:
            expression = _expression(wording.replace("NAME", f"({names})"))
            gate = gate | (F.contains(low, F.lit(keyword)) & F.rlike(text, F.lit(expression)))
    return gate


def detections(docs: DataFrame) -> DataFrame:
    """Every place where a rule matches: doc_id, rule, label, sure, base, start and stop (words, the last included)."""
    text = docs.select(F.col("doc_id").cast("long"), _text().alias("text")).where(_may_match(F.col("text")))
    # A text meets only the rules with its keywords. Outer explodes, as the filters that Spark derives from
    # inner ones would run every expression on every text.
    names = ("rule", "label", "keywords", "expression", "sure", "base")
    rules = F.from_json(
        F.lit(json.dumps([dict(zip(names, r)) for r in signature_rules()])),
        "array<struct<rule:int,label:string,keywords:array<string>,expression:string,sure:double,base:boolean>>",
    )
    has_keywords = lambda rule: F.forall(rule["keywords"], lambda k: F.contains(F.col("low"), k))
    met = (
        text.withColumn("low", F.lower("text"))
        .select("doc_id", "text", F.explode_outer(F.filter(rules, has_keywords)).alias("met"))
        .select("doc_id", "text", "met.*")
    )
    found = met.where(F.expr("regexp_like(text, expression)")).select(
        "doc_id", "rule", "label", "sure", "base",
        F.transform(F.split("text", F.col("expression")), _word_count).alias("between"),
        F.transform(F.regexp_extract_all("text", F.col("expression"), F.lit(0)), _word_count).alias("inside"),
    )
    steps = found.select(
        "doc_id", "rule", "label", "sure", "base", F.posexplode_outer(F.arrays_zip("between", "inside")).alias("at", "step")
    ).select("*", "step.between", "step.inside")
    so_far = Window.partitionBy("doc_id", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("between") + F.coalesce("inside", F.lit(0))).over(so_far) - 1
    return (
        steps.withColumn("stop", stop).where("inside is not null")
        .select("doc_id", "rule", "label", "sure", "base", (F.col("stop") - F.col("inside") + 1).alias("start"), "stop")
    )


def mark_contained(found: DataFrame) -> DataFrame:
    """Mark each detection that lies inside another one of its document (``inside``); of equal ones the first rule stands."""
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("stop"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("inside", F.coalesce(F.col("stop") <= F.max("stop").over(before), F.lit(False)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses that each document names.

    ``docs`` has a unique long doc_id and a string text; other columns are
    ignored. Returns one row per document: doc_id, n_words, n_base (places of
    base phrases), first_word and last_word (smallest and largest start of
    one, counted from 0), base_labels, labels (with those of the rules), and
    score, the certainty of the surest detection. A null text counts as empty.
    """
    found = mark_contained(detections(docs))
    joined = lambda labels: F.concat_ws(",", F.array_sort(labels))
    base = lambda column: F.when(F.col("base"), F.col(column))
    counted = lambda column: F.when(F.col("base") | ~F.col("inside"), F.col(column))
    by_doc = found.groupBy("doc_id").agg(
        F.count(base("start")).alias("n_base"),
        F.min(base("start")).alias("first_word"),
        F.max(base("start")).alias("last_word"),
        joined(F.collect_set(base("label"))).alias("base_labels"),
        joined(F.collect_set(counted("label"))).alias("labels"),
        F.max(counted("sure")).alias("score"),
    )
    counts = docs.select(F.col("doc_id").cast("long"), _word_count(_text()).alias("n_words"))
    return counts.join(by_doc, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
