"""Allow and block URLs by rules that are found through their rarest literal token.

Running every pattern on every URL does not scale with the number of rules. Each rule is filed
under the one of its literal tokens that the fewest URLs hold; a URL's tokens fetch the rules filed
under them, and only those run their regular expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm.corpus import lower_ascii
from flightops.operators.lookups import bounded_broadcast


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host and path, with literal tokens that any match contains.

    Among the rules that match a URL, the largest ``weight`` decides, then the rule's name.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    weight: int
    listed: bool = False


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for ``host/path``: it fits the host and its subdomains, and paths that begin so."""
    host, slash, path = site.partition("/")
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}"
    tokens = tuple(t for t in re.split(r"[^a-z0-9]+", host.lower()) if t)
    return UrlRule(site, verdict, pattern, tokens, 1_000_000 + len(site), True)


def pattern_rule(verdict: str, name: str, pattern: str, *tokens: str) -> UrlRule:
    """A general rule. It gives way to every site rule and never shows as the ``rule`` of a URL."""
    return UrlRule(name, verdict, pattern, tokens, len(pattern))


SITE_RULES = [
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
]
# Pages that hold no prose of their own, whatever the site.
PAGE_RULES = [
    pattern_rule("block", "login page", r"(?i)/(?:wp-)?login(?:\.php)?/?$", "login"),
    pattern_rule("block", "shopping basket", r"(?i)/cart/", "cart"),
    pattern_rule("block", "checkout", r"(?i)/checkout/", "checkout"),
    pattern_rule("block", "adult site", r"(?i)^(?:[^/]*[.-])?porn[.-]", "porn"),
    pattern_rule("block", "casino site", r"(?i)^(?:[^/]*[.-])?casino[.-]", "casino"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(address: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(address), "[^a-z0-9]+"), lambda t: t != ""))


def judge_urls(pages: DataFrame, rules: list[UrlRule] | None = None, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row with a ``url``.

    ``rule`` names the site rule that decided and is null where a page rule or the default did.
    A null url or one without ``://`` has an empty host and path, and gets the default. Every rule
    needs a literal token; one without raises ``ValueError``. Distinct addresses are judged once,
    so repeated urls cost nothing more.
    """
    rules = [*SITE_RULES, *PAGE_RULES] if rules is None else rules
    if bare := [r.name for r in rules if not r.tokens]:
        raise ValueError(f"rules without a literal token: {bare}")
    spark = pages.sparkSession
    own = ("host", "path", "rule", "verdict")
    packed = pages.select(
        F.struct("*").alias("page"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    slim = pages.select(F.concat(url_host(F.col("url")), url_path(F.col("url"))).alias("address"))
    addresses = slim.where("address != ''").distinct()
    tokens = addresses.select("address", F.explode(url_tokens(F.col("address"))).alias("token"))

    schema = "name string, verdict string, pattern string, tokens array<string>, weight int, listed boolean"
    book = spark.createDataFrame([(r.name, r.verdict, r.pattern, [t.lower() for t in r.tokens], r.weight, r.listed) for r in rules], schema)
    literals = book.select("name", "pattern", F.explode("tokens").alias("token"))
    wanted = bounded_broadcast(literals.select("token").distinct())
    seen = tokens.join(wanted, "token").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    # A token that no URL holds is the rarest of all: its rule can't match and drops out here.
    index = (
        literals.join(seen, "token", "left")
        .groupBy("name", "pattern")
        .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))
        .join(book.drop("tokens"), ["name", "pattern"])
    )
    matches = (
        tokens.join(bounded_broadcast(index), "token")
        .where(F.expr("address rlike pattern"))
        .groupBy("address")
        .agg(F.max(F.struct("weight", "name", "verdict", "listed")).alias("best"))
    )
    judged = packed.withColumn("address", F.concat("host", "path")).join(matches, "address", "left")
    return judged.select(
        *(F.col("page").getField(c).alias(c) for c in pages.columns if c not in own),
        "host",
        "path",
        F.when(F.col("best.listed"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
