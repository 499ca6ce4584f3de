"""URL filters: listed rules first, then associations mined from labelled URLs.

A listed rule fits a host with all its subdomains and the paths below the rule's
path; the longest fitting rule decides. For all other URLs, FP-growth finds the
combinations of URL tokens that labelled bad pages share. Combinations with enough
support and confidence are kept in an inverted index under one of their tokens,
so a URL is compared only with combinations it shares that token with.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: ``(host, path, verdict)``
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Number of bad labelled URLs that must hold a combination, however many are labelled, and share of its labelled URLs that must be bad.
MIN_URLS, MIN_CONFIDENCE = 50, 0.7
BAD = "bad"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and where there is no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    found = lambda group: F.coalesce(F.regexp_extract(url, parts, group), F.lit(""))
    return F.translate(found(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), found(2)


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``; null if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fits = lambda r: ((host == r[0]) | host.endswith("." + r[0])) & path.startswith(r[1])
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r[0] + r[1]).alias("rule"), F.lit(r[2]).alias("verdict"))) for r in longest_first])


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: host labels, the host without its first label, path words and query names."""
    host, path = host_and_path(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    tokens = lambda kind, parts: F.transform(parts, lambda p: F.concat(F.lit(kind), p))
    words = lambda text, at: F.filter(F.split(text, at), lambda p: p != "")
    return F.array_distinct(
        F.concat(
            tokens("host:", words(host, r"\.")),
            tokens("site:", F.filter(F.array(F.regexp_replace(host, r"^[^.]*\.", "")), lambda p: p != "")),
            tokens("path:", words(path, r"[/._-]")),
            tokens("query:", F.transform(words(query, "&"), lambda p: F.split(p, "=")[0])),
        )
    )


def mine_bad_combinations(
    labelled: DataFrame, min_support: float | None = None, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """``tokens, token, confidence``: combinations that point to bad URLs, each under one of its tokens.

    ``labelled`` has ``url`` and ``bad`` (0 or 1). A combination needs ``MIN_URLS`` bad URLs, or the
    share ``min_support`` of all labelled URLs if given. It is left out when a part of it is
    at least as certain.
    """
    rows = labelled.where("url is not null and bad is not null")
    if min_support is None:
        # Half a URL less, so that rounding never asks for one more; a share over 1 is out of reach.
        min_support = (MIN_URLS - 0.5) / max(rows.count(), 1)
    if min_support > 1:
        rows, min_support = rows.limit(0), 1.0
    items = F.concat(url_tokens(F.col("url")), F.when(F.col("bad") == 1, F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>")))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(rows.select(items.alias("items")))
    rules = model.associationRules.where(F.col("consequent")[0] == BAD).select(F.array_sort("antecedent").alias("tokens"), "confidence")
    part = rules.select(F.col("tokens").alias("_part"), F.col("confidence").alias("_sure"), F.col("tokens")[0].alias("_token"))
    whole = rules.select("*", F.explode("tokens").alias("_token"))
    weaker = whole.join(part, "_token").where(
        (F.size("_part") < F.size("tokens")) & (F.size(F.array_except("_part", "tokens")) == 0) & (F.col("_sure") >= F.col("confidence"))
    )
    return rules.join(weaker.select("tokens").distinct(), "tokens", "left_anti").withColumn("token", F.col("tokens")[0])


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]] = RULES, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` and ``confidence`` of the best mined combination.

    ``verdict`` is the listed rule's; without one, ``block`` if a mined combination fits
    and ``allow`` otherwise. Null URLs have an empty host and path and are allowed.
    """
    host, path = host_and_path(F.col(url_col))
    new = ["host", "path", "rule", "verdict", "confidence"]
    judged = pages.select(*[c for c in pages.columns if c not in new], host.alias("host"), path.alias("path"))
    judged = judged.withColumn("_listed", listed_rule(F.col("host"), F.col("path"), rules))

    urls = pages.select(F.col(url_col).alias("_url")).where("_url is not null").distinct().withColumn("_tokens", url_tokens(F.col("_url")))
    entries = urls.select("_url", "_tokens", F.explode("_tokens").alias("token"))
    fitting = entries.join(mine_bad_combinations(labelled), "token").where(F.size(F.array_except("tokens", "_tokens")) == 0)
    mined = fitting.groupBy("_url").agg(F.max("confidence").alias("confidence"))

    joined = judged.join(mined, F.col(url_col) == F.col("_url"), "left").drop("_url")
    verdict = F.coalesce(F.col("_listed.verdict"), F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
    return joined.withColumns({"rule": F.col("_listed.rule"), "verdict": verdict}).drop("_listed")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, listed rule and verdict; pages labelled toxic or of low quality teach the rest."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality", "toxic")
    bad = F.greatest(F.col("toxic"), 1 - F.col("quality"))
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", bad.alias("bad"))
    return filter_urls(pages, labelled).select("page_id", "host", "path", "rule", "verdict", "confidence")
