"""Stories behind the news: articles that are reworded copies of each other.

Two articles match when they were published at most 48 hours apart and share at least 0.8 of
their distinct words. A story is a group linked by matches, directly or through others.

Articles with the same words within one span of 48 hours are one *cell*, since they all match: however often
a text is copied, a cell is one row. Cells are compared only if one of twelve MinHash bands agrees. At a
similarity of 0.8 this misses 0.2 % of all matches, and fewer above it; every candidate is checked word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsignals.operators.components import connected_components
from marketsignals.session import settled

SPAN = 48 * 3600 * 1_000_000  # microseconds
BANDS, ROWS = 12, 4
WORD = r"[\p{L}\p{Nd}]+"


def word_hashes(text: Column) -> Column:
    """Sorted 64-bit hashes of the distinct words of ``text``, whatever their case."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0))
    return F.array_sort(F.transform(words, lambda word: F.xxhash64(word)))


def _similar(a: str, b: str) -> Column:
    """Whether two sets share at least 0.8 of all their elements, in whole numbers."""
    shared = F.size(F.array_intersect(a, b))
    return 5 * shared >= 4 * (F.size(a) + F.size(b) - shared)


def _bands(words: str) -> Column:
    """One number per band from the least hashes of a set under :data:`ROWS` orders each."""
    least = lambda order: F.array_min(F.transform(words, lambda word: F.xxhash64(word, F.lit(order))))
    return F.array(*[F.xxhash64(F.lit(band), *[least(band * ROWS + row) for row in range(ROWS)]) for band in range(BANDS)])


def _matching(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` whose words are similar, given the ``words`` of each cell."""
    for side in ("a", "b"):
        pairs = pairs.join(words.select(F.col("cell").alias(side), F.col("words").alias(f"_{side}")), side)
    return pairs.where(_similar("_a", "_b")).select("a", "b")


def stories_of(cells: DataFrame) -> DataFrame:
    """(node, root) for each of ``cells(cell, words, first, last)`` that matches another; times are in microseconds.

    Cells of one band value are first compared with the one before in time, which links most versions of a story without
    making pairs. Then only cells outside the largest group of their band value are compared with all others there: a story with
    thousands of versions is never paired with itself.

    A cell has a row for each band, so these rows go without its words. Most have no other near them in time and are dropped at once.
    """
    in_time = Window.partitionBy("band").orderBy("first", "cell")
    # A cell spans up to SPAN itself: two that match begin at most twice that apart, and so do all between them.
    near = lambda gap: F.coalesce(gap <= 2 * SPAN, F.lit(False))
    banded = settled(cells.select("cell", "first", "last", F.explode(_bands("words")).alias("band"))
                     .withColumns({"before": F.lag(F.struct("cell", "first", "last")).over(in_time), "next": F.lead("first").over(in_time)})
                     .where(near(F.col("first") - F.col("before.first")) | near(F.col("next") - F.col("first"))).drop("next"))
    words = cells.select("cell", "words")
    neighbours = banded.where(F.col("first") - F.col("before.last") <= SPAN).select(F.col("cell").alias("a"), F.col("before.cell").alias("b"))
    chained = settled(_matching(neighbours.distinct(), words))
    roots = connected_components(chained)
    by_band = Window.partitionBy("band")
    grouped = settled(banded.drop("before").join(roots, F.col("cell") == F.col("node"), "left")
                      .withColumn("story", F.coalesce("root", "cell")).withColumn("span", F.floor(F.col("first") / SPAN))
                      .withColumns({"largest": F.mode("story", True).over(by_band), "several": F.min("story").over(by_band) < F.max("story").over(by_band)})
                      .where("several").select("band", "span", "story", "largest", "cell", "first", "last").join(words, "cell"))
    rest = grouped.where("story <> largest").select("band", "span", *[F.col(c).alias(f"_{c}") for c in ("story", "cell", "words", "first", "last")])
    # A match lies in the same span of time or in one beside it.
    others = grouped.withColumn("span", F.explode(F.array(F.col("span") - 1, "span", F.col("span") + 1)))
    apart = F.greatest(F.col("first") - F.col("_last"), F.col("_first") - F.col("last"))
    across = others.join(rest, ["band", "span"]).where((F.col("story") != F.col("_story")) & (apart <= SPAN) & _similar("words", "_words"))
    return connected_components(chained.union(across.select("cell", "_cell")))


def with_story(articles: DataFrame) -> DataFrame:
    """Key, time and score of each distinct article with its ``story``, a name that all articles of a story share.

    An article without words is a story of its own.
    """
    at = F.unix_micros("published_at")
    span = F.floor(at / SPAN)
    words = word_hashes(F.concat_ws(" ", "title", "summary"))
    own = F.concat_ws(":", F.lit("article"), "response_id", "item_index")
    named = F.when(F.size("words") == 0, own).otherwise(F.concat_ws(":", span, F.array_join("words", " ")))
    known = settled(articles.select("response_id", "item_index", "published_at", "overall_sentiment_score", words.alias("words"))
                    .withColumn("cell", F.unhex(F.md5(named.cast("binary")))))
    cells = settled(known.where(F.size("words") > 0).groupBy("cell").agg(
        F.first("words").alias("words"), F.min(at).alias("first"), F.max(at).alias("last")))
    return known.drop("words").join(stories_of(cells), F.col("cell") == F.col("node"), "left").select(
        "response_id", "item_index", "published_at", "overall_sentiment_score", F.hex(F.coalesce("root", "cell")).alias("story"))


def daily_story_sentiment(articles: DataFrame) -> DataFrame:
    """Stories, their articles and mean score per UTC day on which a story began. Each story with a score counts once."""
    stories = articles.groupBy("story").agg(
        F.to_date(F.min("published_at")).alias("date"), F.count(F.lit(1)).alias("n"), F.avg("overall_sentiment_score").alias("score"))
    return stories.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_stories"), F.sum("n").alias("n_articles"), F.avg("score").alias("sent_mean"))
