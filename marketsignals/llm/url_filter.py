"""Filtering of urls by pattern rules, indexed by their rarest literal word.

Running every rule on every url is slow. But a rule can only fit a url that holds the words written out in
its pattern. So each rule is filed under the one that fewest urls have. The words of a url fetch its candidate rules, and only
their regular expressions run.

A pattern is searched in host and path together. ``||`` at its start stands for the start of the host or of a parent
domain, ``*`` for any characters, and ``^`` for one that is neither letter nor digit, or for either end. All else is literal.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules that block advertising, gambling, drug and adult pages by the words in their host or path.
BLOCKED = ("^ads^", "^adult^", "^bet^", "^bets^", "^casino^", "^pills^", "^poker^", "^porn^", "^spam^", "^viagra^", "^xxx^",
           "^sponsored^", "^affiliate*/", "^buy-*-online^", "^free-*-download^")
#: Up to so many rules are sent to all tasks, some 20 MB. More are joined like any table.
SENT = 100_000


def listed(spark: SparkSession, rules: list[tuple[str, str, bool]]) -> DataFrame:
    """A short list of (verdict, pattern, any_case) as a table of rules."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules)) if rules else F.array()
    return spark.range(1).select(F.inline(rows.cast("array<struct<verdict: string, pattern: string, any_case: boolean>>")))


def sites(verdict: str, *names: str) -> list[tuple[str, str, bool]]:
    """Rules for hosts and their subdomains, from a path on: ``example.com/en/``."""
    return [(verdict, f"||{name}", False) for name in names]


def default_rules(verdict: str = "block") -> list[tuple[str, str, bool]]:
    return [(verdict, pattern, True) for pattern in BLOCKED]


def as_regex(pattern: Column, any_case: Column) -> Column:
    """The regular expression for a pattern."""
    literal = F.regexp_replace(F.regexp_replace(pattern, r"^\|\|", ""), r"([\\.+?$(){}\[\]|])", r"\\$1")
    literal = F.replace(F.replace(literal, F.lit("*"), F.lit(".*")), F.lit("^"), F.lit(r"(?:^|\z|[^A-Za-z0-9])"))
    start = F.when(F.startswith(pattern, F.lit("||")), r"^(?:[^/]*\.)?").otherwise("")
    return F.concat(F.when(any_case, "(?is)").otherwise("(?s)"), start, literal)


def words_of_pattern(pattern: Column) -> Column:
    """The words that every url has which the pattern fits: those with a literal sign on both sides."""
    return F.regexp_extract_all(F.lower(pattern), F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), F.lit(0))


def host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty if there is none."""
    found = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` (the site rule that decided, without its ``||``, else null) and ``verdict``.

    ``rules`` has the columns verdict, pattern and any_case (whether letters match in either case). Rules for sites outweigh others, then the longest pattern decides, then ``block``. Urls that no rule fits are
    allowed; so are null ones and those without ``://``. Every row of ``pages`` stays, repeated ones too. A pattern without a
    whole word is tried on every url. Null and empty patterns fit nothing.
    """
    target = F.concat(host(F.col(url_col)), path(F.col(url_col)))
    words = F.filter(F.split(F.lower("target"), "[^a-z0-9]+"), lambda word: word != "")
    urls = pages.select(target.alias("target")).distinct().where("target <> ''") \
        .select("target", F.explode(F.array_union(words, F.array(F.lit("")))).alias("token"))
    sent = F.broadcast if rules.limit(SENT + 1).count() <= SENT else lambda df: df
    pattern = F.col("pattern")
    known = rules.where("pattern <> ''").select(
        "verdict", pattern, as_regex(pattern, F.coalesce("any_case", F.lit(False))).alias("regex"), F.startswith(pattern, F.lit("||")).alias("is_site"),
        F.explode(F.when(F.size(words_of_pattern(pattern)) > 0, words_of_pattern(pattern)).otherwise(F.array(F.lit("")))).alias("token"))
    counts = urls.join(sent(known.select("token").distinct()), "token").groupBy("token").count()
    index = known.join(sent(counts), "token", "left").groupBy("verdict", "pattern", "regex", "is_site") \
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    best = F.max(F.struct("is_site", F.length("pattern").alias("length"), F.col("verdict").alias("found"), F.when(F.col("is_site"), F.substring("pattern", 3, 1 << 30)).alias("site")))
    matches = urls.join(sent(index), "token").where(F.rlike("target", F.col("regex"))).groupBy("target").agg(best.alias("_best"))
    return pages.withColumns({"host": host(F.col(url_col)), "path": path(F.col(url_col))}) \
        .join(matches.withColumnRenamed("target", "_target"), F.concat("host", "path") == F.col("_target"), "left") \
        .withColumns({"rule": F.col("_best.site"), "verdict": F.coalesce("_best.found", F.lit("allow"))}).drop("_target", "_best")
