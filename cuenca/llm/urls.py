"""Allow and block rules for page addresses, matched as a join on digests.

A rule names a host and a path prefix; it holds for the host and its subdomains
when the address's path starts with the rule's. Every address is expanded into
its host suffixes and path prefixes, no deeper than any rule goes. Expressions
meet rules in an equi-join on a short prefix of their SHA-256 digest; the full
digest then confirms the match, and the longest matching rule decides.

Addresses are reduced to distinct (host, path) pairs first, so a page repeated a
million times is expanded once. Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest that the join compares.
PREFIX_DIGITS = 8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of an address; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _digest(text: str) -> Column:
    return F.sha2(F.col(text), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    ``rules`` has host, path (a folder, from ``/`` to a closing ``/``) and
    verdict. The longest rule wins; among equally long ones the longer host, and
    between copies with different verdicts, block. Pages that no rule fits,
    null addresses included, have a null rule and the verdict ``otherwise``.
    """
    host, path = split_url(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.select(
        F.concat("host", "path").alias("rule"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.size(F.split("path", "/")).alias("parts"),
        F.length("host").alias("host_length"),
        F.col("verdict").alias("says"),
    )
    deepest = rules.agg(F.coalesce(F.max("labels"), F.lit(0)), F.coalesce(F.max("parts"), F.lit(0))).first()
    rules = rules.groupBy("rule", "host_length").agg(F.max("says").alias("says")).withColumn("digest", _digest("rule"))
    rules = rules.withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))

    hosts = f"transform(sequence(1, least({deepest[0]}, size(split(host, '[.]')))), n -> substring_index(host, '.', -n))"
    # substring_index(path, '/', n) ends before the n-th slash, so the folder is that and a slash
    folders = f"transform(sequence(1, least({deepest[1]} - 1, size(split(path, '/')) - 1)), n -> concat(substring_index(path, '/', n), '/'))"
    matched = (
        pages.select("host", "path")
        .filter(F.col("path").startswith("/") & F.lit(min(deepest) > 0))
        .distinct()
        .withColumn("suffix", F.explode(F.expr(hosts)))
        .withColumn("expression", F.explode(F.expr(f"transform({folders}, f -> concat(suffix, f))")))
        .withColumn("full", _digest("expression"))
        .withColumn("short", F.substring("full", 1, PREFIX_DIGITS))
        .join(rules, "short")
        .filter(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "host_length", "rule", "says")).alias("best"))
        .select("host", "path", "best.rule", "best.says")
    )
    return pages.join(matched, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("says", F.lit(otherwise)).alias("verdict")
    )
