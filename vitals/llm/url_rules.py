"""URL filtering by pattern rules that are indexed by their rarest literal token.

Every rule is a regular expression with literal tokens that a matching URL must contain.  A rule is filed
under the one of its tokens that fewest URLs have.  The tokens of a URL fetch the rules filed under them,
and only these run their expression.  So the number of rules hardly matters to a URL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
TOKEN = r"[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """A pattern over ``host + path``; of several that match, the highest rank wins, then the first name."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def prefix_rule(verdict: str, prefix: str) -> Rule:
    """A rule for a host with all its subdomains and for paths that start as given, like ``example.org/en/``.

    The longest such rule that fits wins, and any of them wins over word rules.
    """
    host, _, path = prefix.partition("/")
    # The last token of the path may go on in the URL, so only the tokens before it are certain.
    certain = re.findall(TOKEN + r"(?=[^a-z0-9])", path.lower())
    pattern = rf"^(?:[^/]*\.)?{re.escape(host.lower())}{re.escape('/' + path)}"
    return Rule(prefix, verdict, pattern, (*re.findall(TOKEN, host.lower()), *certain), 1000 + len(prefix))


def word_rule(verdict: str, *words: str) -> Rule:
    """A rule for hosts that have these words side by side, like ``ads-track``."""
    pattern = r"^(?:[^/]*[^a-z0-9/])?" + r"[^a-z0-9/]".join(words) + r"(?:[^a-z0-9]|$)"
    return Rule("-".join(words), verdict, pattern, words, len(words))


#: Sites that are allowed or blocked by name.
SITE_RULES = (
    prefix_rule(ALLOW, "org/"),
    prefix_rule(BLOCK, "example.org/es/"),
    prefix_rule(BLOCK, "example.org/en/1"),
    prefix_rule(ALLOW, "com/fr/"),
    prefix_rule(BLOCK, "com/de/"),
)
#: Words in host names of advertising, gambling, pornography, pill shops and link farms.
WORD_RULES = tuple(
    word_rule(BLOCK, *words.split())
    for words in (
        "ads", "adserver", "doubleclick", "tracker", "ads track", "adult", "porn", "xxx", "sex", "escort",
        "casino", "poker", "bets", "betting", "slots", "jackpot", "pills", "viagra", "cialis", "spam", "link farm",
        "payday", "replica",
    )
)


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(address), F.lit(f"({TOKEN})"), F.lit(1)))


def judge(pages: DataFrame, rules: tuple[Rule, ...], url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the winner's name, null if none fits) and ``verdict`` to every row.

    A URL that no rule fits is allowed, and so is one that is null or has no ``://``: its host and path are
    empty.  Repeated rows stay as they are.  Columns of the input that have these names are replaced.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame(
        [(r.name, r.verdict, r.pattern, list(r.tokens), r.rank) for r in rules],
        "name string, verdict string, pattern string, tokens array<string>, rank int",
    )
    url = F.col(url_column).cast("string")
    pages = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    # One row for each address, however many pages have it.
    addresses = pages.groupBy("host", "path").agg(F.count("*").alias("n"))
    words = addresses.select("host", "path", "n", F.explode(_tokens(F.concat("host", "path"))).alias("token"))

    filed = table.select("name", F.explode("tokens").alias("token"))
    counts = (
        words.join(filed.select("token").distinct(), "token")
        .groupBy("token").agg(F.sum("n").alias("n"))
    )
    rarest = (
        filed.join(counts, "token", "left")
        .groupBy("name").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token")).getField("token").alias("token"))
    )
    index = table.drop("tokens").join(rarest, "name")

    matched = (
        words.join(index, "token")
        .where(F.rlike(F.concat("host", "path"), F.col("pattern")))
        .groupBy("host", "path")
        .agg(F.min(F.struct((-F.col("rank")).alias("order"), "name", "verdict")).alias("__winner"))
    )
    return (
        pages.drop("rule", "verdict").join(matched, ["host", "path"], "left")
        .withColumns({"rule": F.col("__winner.name"), "verdict": F.coalesce("__winner.verdict", F.lit(ALLOW))})
        .drop("__winner")
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL; ``rule`` names the site rule that decided, if one did."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    judged = judge(pages, SITE_RULES + WORD_RULES)
    return judged.select(
        "page_id", "host", "path", F.when(F.col("rule").contains("/"), F.col("rule")).alias("rule"), "verdict",
        F.col("rule").alias("pattern"),
    )
