"""Daily news sentiment, overall and for gold-topic articles, and its features.

Overlapping fetches repeat articles. An article is identified by
``(url, published_at, title)`` with nulls equal; the copy from the latest fetch
survives. De-duplication and the daily aggregates are grouped aggregations with
map-side combining, so a heavily repeated article or a very busy day is reduced
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsignals.functions.columns import flag, full_frame
from marketsignals.operators.joins import Bounds, join_daily

#: Case-insensitive substrings that mark an article as gold-related.
TOPIC_KEYWORDS = ("gold", "xau")

ARTICLE_KEY = ["url", "published_at", "title"]
ARTICLE_COLUMNS = ["response_id", "item_index", "published_at", "title", "summary",
                   "overall_sentiment_score", "source", "url"]
MACRO_COLUMNS = ["macro_sent_mean", "macro_sent_std", "macro_sent_count"]
TOPIC_COLUMNS = ["gold_sent_mean", "gold_sent_std", "gold_sent_count"]
SENTIMENT_COLUMNS = MACRO_COLUMNS + TOPIC_COLUMNS
ROLLING_WINDOW = 5


def dedupe_articles(articles: DataFrame) -> DataFrame:
    """One row per distinct ``(url, published_at, title)``.

    Needs ``fetched_at``. The survivor is the copy with the latest ``fetched_at``,
    then the greatest ``response_id``, then the lowest ``item_index``; all its
    columns are kept, so a re-scored repeat keeps the latest score.
    """
    order = F.struct(F.col("fetched_at"), F.col("response_id"), -F.col("item_index"))
    payload = F.struct(*[F.col(c) for c in ARTICLE_COLUMNS if c not in ARTICLE_KEY])
    survivors = (articles.groupBy(*ARTICLE_KEY)
                 .agg(F.max_by(payload, order).alias("a")))
    return survivors.select(
        *[F.col(f"a.{c}").alias(c) if c not in ARTICLE_KEY else F.col(c) for c in ARTICLE_COLUMNS])


def topic_match(title: Column, summary: Column, keywords=TOPIC_KEYWORDS) -> Column:
    """Substring match on lower-cased ``title + ' ' + summary``, nulls as empty."""
    text = F.lower(F.concat_ws(" ", F.coalesce(title, F.lit("")), F.coalesce(summary, F.lit(""))))
    hit = F.lit(False)
    for k in keywords:
        hit = hit | text.contains(k.lower())
    return hit


def tag_topic(articles: DataFrame, keywords=TOPIC_KEYWORDS) -> DataFrame:
    """Adds ``is_topic`` (1 or 0)."""
    return articles.withColumn("is_topic", flag(topic_match(F.col("title"), F.col("summary"), keywords)))


def _stats(score: Column, prefix: str) -> list[Column]:
    return [F.avg(score).alias(f"{prefix}_mean"),
            F.stddev_samp(score).alias(f"{prefix}_std"),
            F.count(score).alias(f"{prefix}_count")]


def daily_macro_sentiment(articles: DataFrame) -> DataFrame:
    """Mean, sample deviation and count of scores per UTC day over all articles."""
    return (articles.groupBy(F.to_date("published_at").alias("date"))
            .agg(*_stats(F.col("overall_sentiment_score"), "macro_sent")))


def topic_sentiment(articles: DataFrame) -> DataFrame:
    """The same statistics over topic articles only, for days that have one. Needs ``is_topic``."""
    return (articles.where("is_topic = 1").groupBy(F.to_date("published_at").alias("date"))
            .agg(*_stats(F.col("overall_sentiment_score"), "gold_sent")))


def unique_scores(articles: DataFrame, keywords=TOPIC_KEYWORDS) -> DataFrame:
    """``published_at``, score, ``is_topic`` and source of each distinct article.

    The same survivors as :func:`dedupe_articles`, but what is shuffled is a few
    short values and a digest of the title for each copy, not its text.
    """
    order = F.struct("fetched_at", "response_id", -F.col("item_index"))
    scored = tag_topic(articles, keywords).withColumn("_title", F.unhex(F.sha2("title", 256)))
    return (scored.groupBy("url", "published_at", "_title")
            .agg(F.max_by(F.struct("overall_sentiment_score", "is_topic", "source"), order).alias("a"))
            .select("published_at", "a.*"))


def sentiment_table(articles: DataFrame, keywords=TOPIC_KEYWORDS) -> DataFrame:
    """One row per day with any article: overall statistics, then topic statistics
    with null turned into 0 (a day without topic articles has 0, 0, 0).

    Takes articles as landed, with ``fetched_at`` and repeats. A single conditional
    aggregation computes both halves, so there is no join.
    """
    articles = unique_scores(articles, keywords)
    score = F.col("overall_sentiment_score")
    topic_score = F.when(F.col("is_topic") == 1, score)
    daily = (articles.groupBy(F.to_date("published_at").alias("date"))
             .agg(*_stats(score, "macro_sent"), *_stats(topic_score, "_gold")))
    return daily.select(
        "date", *MACRO_COLUMNS,
        F.coalesce(F.col("_gold_mean"), F.lit(0.0)).alias("gold_sent_mean"),
        F.coalesce(F.col("_gold_std"), F.lit(0.0)).alias("gold_sent_std"),
        F.coalesce(F.col("_gold_count"), F.lit(0)).cast("bigint").alias("gold_sent_count"),
    )


def join_sentiment(prices: DataFrame, sentiment: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """The day's six sentiment columns on every price row; 0 where missing.

    Sentiment on days without a price row is not used.
    """
    joined = join_daily(prices, sentiment.select("date", *SENTIMENT_COLUMNS), bounds)
    return joined.withColumns({
        c: F.coalesce(F.col(c), F.lit(0).cast("bigint" if c.endswith("_count") else "double"))
        for c in SENTIMENT_COLUMNS
    })


def news_flags(df: DataFrame) -> DataFrame:
    """``has_macro_news`` / ``has_gold_news``: any article on that trading day."""
    return df.withColumns({
        "has_macro_news": flag(F.col("macro_sent_count") > 0),
        "has_gold_news": flag(F.col("gold_sent_count") > 0),
    })


def rolling_sentiment(df: DataFrame, window: int = ROLLING_WINDOW) -> DataFrame:
    """Unweighted mean of the zero-filled daily means over the last ``window`` rows."""
    return df.withColumns({
        "macro_sent_mean_5d": full_frame(F.avg, "macro_sent_mean", window),
        "gold_sent_mean_5d": full_frame(F.avg, "gold_sent_mean", window),
    })


def sentiment_cube(articles: DataFrame) -> DataFrame:
    """Articles, days and mean score for every choice of source, topic and month, with all totals.

    Takes distinct articles with ``is_topic``. A dimension that is summed over is null and has its ``all_`` flag set, which tells it
    from articles without a source. Articles are first summed up per source, topic and day, on the map side. Only these few
    rows are repeated for the eight groupings, and their days can be counted without looking at articles again.
    """
    score = F.col("overall_sentiment_score")
    daily = articles.groupBy("source", "is_topic", F.to_date("published_at").alias("day")) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"), F.count(score).alias("scored"))
    flags = {"all_sources": "source", "all_topics": "is_topic", "all_months": "month"}
    return (daily.withColumn("month", F.trunc("day", "month")).cube("source", "is_topic", "month")
            .agg(*(F.grouping(column).cast("int").alias(flag_) for flag_, column in flags.items()), F.sum("n").alias("n_articles"),
                 F.count_distinct("day").alias("n_days"), F.try_divide(F.sum("total"), F.sum("scored")).alias("sent_mean")))
