"""Allow and block rules for page addresses.

Every address is expanded into its host suffixes and path prefixes. An expression and a rule meet on
a short prefix of their digests, and the full digest then confirms them. The longest rule that fits
wins. The work is on distinct addresses, so a page address that is repeated very often is judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules below this number are broadcast; a longer list is joined by a shuffle.
MAX_BROADCAST_RULES = 200_000
#: Hex digits of the digest prefix that rules and expressions are joined on.
PREFIX_DIGITS = 8
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From the host's end up to ?, # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: str | Column) -> Column:
    return F.split(host, r"\.", -1)


def _expressions(host: Column, path: Column, most_labels: int, most_slashes: int) -> Column:
    """(suffix, prefix) pairs: the host and its parent domains, and the path up to each of its slashes.

    Suffixes and prefixes longer than those of any rule could fit none and are left out, so an address with very many
    dots or slashes gives no more pairs than the rules are deep.
    """
    labels, steps = _labels(host), F.split(path, "/", -1)
    first = F.greatest(F.lit(1), F.size(labels) - most_labels + 1)
    suffixes = F.transform(F.sequence(first, F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    deepest = F.least(F.size(steps) - 1, F.lit(most_slashes))
    prefixes = F.when(deepest > 0, F.transform(F.sequence(F.lit(1), deepest),
                                                     lambda i: F.concat(F.concat_ws("/", F.slice(steps, F.lit(1), i)), F.lit("/"))))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(F.coalesce(prefixes, F.array().cast("array<string>")),
                                                                 lambda p: F.concat(s, F.lit("\n"), p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Distinct addresses with host, path, rule and verdict.

    rules has host, path and verdict; a path begins and ends with a slash, other rules fit nothing. Of
    fitting rules the longest wins, then the longer host, then block. Without one the verdict is the default. A null
    address, or one without ://, has an empty host and path. An empty table of pages gives an empty result.
    """
    digest = lambda c: F.sha2(c, 256)
    known = (rules.where("host is not null and path is not null")
             .select(F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                              "verdict", F.concat("host", "path").alias("rule")).alias("won"),
                     digest(F.concat("host", F.lit("\n"), "path")).alias("full"))
             .withColumn("short", F.substring("full", 1, PREFIX_DIGITS)))
    size = rules.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(_labels("host"))).alias("labels"),
                     F.max(F.length("path") - F.length(F.replace("path", F.lit("/")))).alias("slashes")).first()
    if size["n"] <= MAX_BROADCAST_RULES:
        known = F.broadcast(known)
    urls = (pages.select(F.col(url).alias("url")).distinct()
            .withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url"))))
    seen = (urls.select("url", F.explode(_expressions(F.col("host"), F.col("path"), size["labels"] or 0, size["slashes"] or 0)).alias("expression"))
            .select("url", digest(F.col("expression")).alias("digest"))
            .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)))
    fits = seen.join(known, "short").where("digest = full").groupBy("url").agg(F.max("won").alias("won"))
    return (urls.join(fits, "url", "left")
            .select("url", "host", "path", F.col("won.rule").alias("rule"), F.coalesce("won.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host and path, the rule that decides on it, and whether it may be used."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    judged = judge_urls(pages, rules).withColumnRenamed("url", "address")
    return (pages.join(judged, F.col("url").eqNullSafe(F.col("address")))
            .select("page_id", "host", "path", "rule", "verdict"))
