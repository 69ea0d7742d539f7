"""URL filter: listed rules first, then token rules mined from labelled or listed URLs.

FP-growth finds combinations of host and path tokens that nearly always come
with one verdict, block or allow. For a URL that no list rule fits, the mined
rules are looked up in an inverted index on the rarest token of each, and the
surest one decides.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (host, path, verdict): a rule fits its host, all subdomains, and paths that start with its own.
LIST_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Share of the judged URLs that a mined combination must occur in, and share of those that must have its verdict.
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.95
VERDICT = "verdict="


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), capitals, capitals.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(rules=LIST_RULES) -> tuple[Column, Column]:
    """The longest list rule that fits the columns host and path, and its verdict; both null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, what in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = F.col("host").isin(host) | F.endswith("host", F.lit("." + host))
        fits = fits & F.startswith("path", F.lit(path))
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return rule, verdict


def url_tokens() -> Column:
    """Distinct tokens of the columns host and path: host labels and path segments."""
    labels = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host="), x))
    segments = F.transform(F.split("path", "/"), lambda x: F.concat(F.lit("path="), x))
    empty = F.array(F.lit("host="), F.lit("path="))
    return F.array_except(F.concat(labels, segments), empty)


def mine_rules(judged: DataFrame, whole_hosts: bool = True, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that mean a verdict: tokens, verdict, confidence, key.

    ``judged`` has an array of tokens and a verdict, block or allow. ``key`` is
    the rule's rarest token. A rule that holds all tokens of another one with its
    verdict is left out. Without ``whole_hosts`` a block needs a token of the path.
    """
    baskets = judged.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(VERDICT))).select(
        F.array_sort("antecedent").alias("tokens"), F.replace(F.col("consequent")[0], F.lit(VERDICT)).alias("verdict"), "confidence"
    )
    if not whole_hosts:
        found = found.where((F.col("verdict") != "block") | F.exists("tokens", lambda x: F.startswith(x, F.lit("path="))))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = (
        found.select("*", F.explode("tokens").alias("token")).join(single, "token")
        .groupBy("tokens", "verdict", "confidence").agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
    )
    # A wider rule has a subset of the tokens, so its key is among this one's tokens.
    wider = rarest.select(F.col("tokens").alias("fewer"), "verdict", F.col("key").alias("own"))
    spare = (
        rarest.select("tokens", "verdict", F.explode("tokens").alias("own")).join(wider, ["own", "verdict"])
        .where((F.size("fewer") < F.size("tokens")) & (F.size(F.array_except("fewer", "tokens")) == 0))
        .select("tokens").distinct()
    )
    return rarest.join(spare, "tokens", "left_anti")


def judge_urls(pages: DataFrame, rules=LIST_RULES, labels: DataFrame | None = None) -> DataFrame:
    """Allow or block every page's URL: page_id, host, path, rule, verdict, mined.

    ``pages`` has a unique page_id and a url; other columns are ignored.
    ``rule`` is the longest list rule that fits, else null; its verdict holds.
    Other URLs get the verdict of the surest mined rule whose tokens they all
    have (``mined``; of equally sure ones, that with more tokens), or are allowed
    if there is none. A null URL is allowed.

    ``labels`` has a url and a verdict (block or allow) for URLs that were
    judged otherwise, such as by hand; rules are then mined from these alone.
    Without labels they are mined from the pages that a list rule fits. A list
    that names parts of a domain says nothing about the rest of it, so there a
    block always needs a token of the path.
    """
    host, path = split_url(F.col("url").cast("string"))
    parts = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(rules)
    judged = parts.select("*", rule.alias("rule"), verdict.alias("verdict"), url_tokens().alias("tokens"))
    known = judged.where("verdict is not null")
    if labels is not None:
        host, path = split_url(F.col("url").cast("string"))
        known = labels.select(host.alias("host"), path.alias("path"), "verdict").where("verdict is not null")
        known = known.select(url_tokens().alias("tokens"), "verdict")
    index = mine_rules(known, whole_hosts=labels is not None).withColumnsRenamed({"tokens": "needed", "verdict": "says"})
    open_urls = judged.where("rule is null").select("page_id", "tokens", F.explode("tokens").alias("key"))
    hits = (
        open_urls.join(index, "key").where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("page_id").agg(F.max(F.struct("confidence", F.size("needed"), "needed", "says")).alias("surest"))
        .select("page_id", F.col("surest.needed").alias("mined"), "surest.says")
    )
    return judged.join(hits, "page_id", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "says", F.lit("allow")).alias("verdict"), "mined"
    )
