"""Allowing and blocking URLs by a list of rules of any size, with built-in functions only.

A rule names a host, which covers its subdomains, and the start of a path. No URL is compared
with the rules one by one. It is expanded into the few expressions ``host suffix + path prefix``
that a fitting rule could have, and these meet the rules in an equi-join on four bytes of their
SHA-256. The full digest then confirms a match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join

RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SHORT_HASH_BYTES = 4


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """``pages`` with the ``host`` and ``path`` of each ``url``, its ``rule`` and its ``verdict``.

    ``rules`` has the columns of ``RULE_SCHEMA``, and a verdict is "allow" or "block". The longest
    rule that fits wins; among equally long ones "block" does, then the longer host. A rule
    without a path fits all paths, and one without a host or a verdict is ignored.

    The host is what follows the first "://", with A-Z lower-cased. A URL that is null or has no
    "://" has an empty host and path. Without a rule, ``rule`` is null and the verdict is
    ``default``. Every row is kept, repeated ones too; columns named like the four are replaced.
    """
    rules = _normalize_rules(rules)
    urls = pages.select("url", *_parse_host_and_path("url"))
    expressions = urls.select(
        "url", F.explode(_expression_digests(rules)).alias("digest")
    )
    precedence = F.struct(
        F.length(F.concat("host", "path")),
        F.col("verdict") == "block",
        F.length("host"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    listed = rules.select(
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        precedence.alias("precedence"),
    )
    # Written as an equality, the test of the digests would become part of the join key.
    confirmed = lookup_join(
        expressions.withColumn(
            "short_hash", F.substring("digest", 1, _SHORT_HASH_BYTES)
        ),
        listed.withColumn(
            "short_hash", F.substring("rule_digest", 1, _SHORT_HASH_BYTES)
        ),
        "short_hash",
        "inner",
        where="contains(rule_digest, digest)",
    )
    winners = confirmed.groupBy("url").agg(F.max("precedence").alias("winner"))
    whole = pages.drop("host", "path", "rule", "verdict").select(
        F.struct("*").alias("page"), "url"
    )
    return lookup_join(whole, winners, "url").select(
        "page.*",
        *_parse_host_and_path("page.url"),
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host")).alias("host")
    named = rules.filter("host != '' and verdict is not null")
    return named.select("verdict", host, F.coalesce("path", F.lit("")).alias("path"))


def _parse_host_and_path(url: str) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return _lower_ascii(host).alias("host"), path.alias("path")


def _expression_digests(rules: DataFrame) -> Column:
    """The digests of a URL's expressions, of those shapes only that occur among the rules.

    Just the distinct numbers of labels and lengths of paths are collected, so these lists are no
    longer than the longest rule.
    """
    labels = F.expr("length(host) - length(replace(host, '.')) + 1")
    shapes = rules.select(
        F.collect_set(labels), F.collect_set(F.length("path"))
    ).first()
    depths, lengths = (F.lit(sorted(numbers)).cast("array<int>") for numbers in shapes)
    suffixes = F.transform(
        F.filter(depths, lambda depth: depth <= labels),
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    prefixes = F.transform(
        F.filter(lengths, lambda length: length <= F.length("path")),
        lambda length: F.left("path", length),
    )
    return F.flatten(
        F.transform(
            suffixes,
            lambda host: F.transform(prefixes, lambda path: _digest(host, path)),
        )
    )


def _digest(host: Column, path: Column) -> Column:
    """No host holds a "#", so it marks where the path begins."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
