"""URL filtering by explicit rules and by association rules mined from labelled URLs.

A URL becomes a set of tokens: its domain suffixes, its leading path segments and its file ending.
FP-growth finds token combinations that go with a verdict; rules under the support and confidence
limits are pruned. URLs that no explicit rule covers are looked up in an inverted index of the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import ascii_lower
from tessera.tables import read_table

VERDICT = "verdict:"


@dataclass(frozen=True)
class UrlRule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


DEFAULT_RULES = (
    UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both are empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (ascii_lower(F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def explicit_rule(host: Column, path: Column, rules=DEFAULT_RULES) -> Column:
    """(rule, verdict) of the longest fitting rule, else null."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.host, r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def url_tokens(host: Column, path: Column) -> Column:
    """Token set of a URL: domain suffixes of up to three labels, two path segments, file ending."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(3))), lambda n: F.concat(
        F.lit("host:"), F.array_join(F.slice(labels, F.size(labels) - n + 1, n), ".")))
    parts = F.split(path, "/")
    segments = F.transform(F.slice(parts, 2, 2), lambda s, i: F.concat(F.lit("path"), i.cast("string"), F.lit(":"), s))
    ending = F.array(F.concat(F.lit("ending:"), F.regexp_extract(path, r"\.(\w{1,5})$", 1)))
    return F.array_distinct(F.filter(F.concat(suffixes, segments, ending), lambda t: ~t.endswith(":")))


def mine_rules(labelled: DataFrame, support: float = 0.01, confidence: float = 0.8) -> DataFrame:
    """Association rules (tokens, verdict, confidence, support) from (tokens, verdict) rows.

    A rule is dropped if one with fewer of its tokens gives the same verdict at least as surely.
    Without labelled rows the result is empty.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    said = F.col("consequent")[0]
    rules = found.where(said.startswith(VERDICT) & ~F.exists("antecedent", lambda t: t.startswith(VERDICT))).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(said, len(VERDICT) + 1, 1000).alias("verdict"),
        "confidence", "support").checkpoint()
    wider = rules.select(F.explode("tokens").alias("key"), F.struct("*").alias("rule"))
    shorter = rules.select(F.col("tokens")[0].alias("key"), F.struct("*").alias("less"))
    doubled = wider.join(shorter, "key").where(
        (F.size("rule.tokens") > F.size("less.tokens")) & (F.col("rule.verdict") == F.col("less.verdict"))
        & (F.col("rule.confidence") <= F.col("less.confidence"))
        & (F.size(F.array_except("less.tokens", "rule.tokens")) == 0)).select("rule.tokens", "rule.verdict").distinct()
    return rules.join(doubled, ["tokens", "verdict"], "left_anti")


def match_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, mined) for each distinct token set that some rule covers.

    The index lists each rule under one of its tokens; a set meets only rules under its own tokens.
    The surest rule wins, then the best supported, then ``block``.
    """
    index = rules.select(F.col("tokens")[0].alias("key"), F.struct("tokens", "verdict", "confidence", "support").alias("rule"))
    hits = (sets.withColumn("key", F.explode("tokens")).join(index, "key")
            .where(F.size(F.array_except("rule.tokens", "tokens")) == 0))
    return hits.groupBy("tokens").agg(F.max(F.struct("rule.confidence", "rule.support", "rule.verdict")).alias("best")).select(
        F.col("tokens").alias("set"), F.col("best.verdict").alias("mined"))


def judge_urls(pages: DataFrame, rules=DEFAULT_RULES, labelled: DataFrame | None = None, default: str = "allow") -> DataFrame:
    """``page_id``, host, path, explicit rule and verdict of every row of ``pages`` (page_id, url).

    ``labelled`` (url, verdict) trains the mined rules; without it, the URLs that explicit rules cover
    are the labels. A URL that neither kind of rule covers gets ``default``. Null and malformed URLs
    have an empty host and path.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "said", explicit_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path")))
    if labelled is None:
        known = parsed.where("said is not null").select("tokens", "said.verdict")
    else:
        known = labelled.where("verdict is not null").select(url_tokens(*url_parts(F.col("url"))).alias("tokens"), "verdict")
    mined = mine_rules(known).checkpoint()
    # Tokens outside the rules can't matter. The support limit bounds how many remain.
    used = F.array(*[F.lit(r.t) for r in mined.select(F.explode("tokens").alias("t")).distinct().orderBy("t").collect()]).cast("array<string>")
    parsed = parsed.withColumn("tokens", F.when(F.col("said").isNull(), F.array_intersect(used, "tokens")))
    sets = parsed.where("size(tokens) > 0").select("tokens").distinct()
    return parsed.join(match_rules(sets, mined), F.col("tokens") == F.col("set"), "left").select(
        "page_id", "host", "path", F.col("said.rule").alias("rule"),
        F.coalesce("said.verdict", "mined", F.lit(default)).alias("verdict"))


def run_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    from tessera.session import workspace
    workspace(spark)
    return judge_urls(read_table(spark, data_dir, "pages"))
