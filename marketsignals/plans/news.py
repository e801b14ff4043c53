"""Jobs over the landed news responses: statuses, articles, de-duplication,
daily sentiment and the sentiment features of each price row."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from marketsignals.operators import episodes, stories
from marketsignals.operators import sentiment as sent
from marketsignals.plans.inputs import Inputs
from marketsignals.sources import news as news_src
from marketsignals.sources.tables import EXACT_CSV_OPTIONS, store_root, table

KEY = ["symbol", "date"]
SENTIMENT_SCHEMA = (
    "date date, macro_sent_mean double, macro_sent_std double, macro_sent_count bigint, "
    "gold_sent_mean double, gold_sent_std double, gold_sent_count bigint")


def land_news_tables(responses: DataFrame, root: str, tag: str = "",
                     keep_fetched_at: bool = False) -> DataFrame:
    """Write the per-response status table and the article table; return the articles.

    Bodies are parsed once: the parsed responses are persisted for the two
    writes (and recomputed from the scan if an executor is lost).
    """
    parsed = news_src.parse_responses(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table(parsed.sparkSession, root, "news_status").write(
            parsed.select("response_id", "status", "n_items"), tag=tag)
        articles = news_src.articles_from_parsed(parsed, keep_fetched_at)
        return table(parsed.sparkSession, root, "news").write(
            articles, tag=tag, schema=None if keep_fetched_at else news_src.ARTICLE_SCHEMA)
    finally:
        parsed.unpersist()


def land_news(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Articles of every ``ok`` response, one row per usable feed item, with the
    status of every response written beside them."""
    root = out_root or store_root(spark, data_dir, "news")
    return land_news_tables(Inputs(spark, data_dir).responses(), root)


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """``response_id, status, n_items`` for every landed response."""
    return news_src.classify_payloads(Inputs(spark, data_dir).responses())


def parse_news_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted publication times of every feed item, in UTC."""
    return news_src.parse_news_time(Inputs(spark, data_dir).responses())


def default_news_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text fields and numeric score of every usable article."""
    return news_src.default_news_fields(Inputs(spark, data_dir).responses())


def tag_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """``is_topic`` of every usable article."""
    articles = Inputs(spark, data_dir).articles(keep_fetched_at=False)
    return sent.tag_topic(articles).select("response_id", "item_index", "is_topic")


def dedupe_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct article, the most recently fetched copy."""
    return Inputs(spark, data_dir).unique_articles()


def daily_macro_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: mean, sample deviation and count of all articles' scores."""
    return sent.daily_macro_sentiment(Inputs(spark, data_dir).unique_scores())


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day with a topic article: the same statistics over topic articles."""
    return sent.topic_sentiment(Inputs(spark, data_dir).unique_scores())


def build_sentiment_table(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The daily sentiment table over every landed response, written as a new
    version and returned read back."""
    root = out_root or store_root(spark, data_dir, "news")
    return table(spark, root, "sentiment").write(Inputs(spark, data_dir).sentiment())


def _with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return sent.join_sentiment(inp.prices(), inp.sentiment(), inp.bounds)


def join_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's sentiment on every price row; zeros where there is none."""
    return _with_sentiment(spark, data_dir).select(*KEY, *sent.SENTIMENT_COLUMNS)


def news_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any article, and any topic article, was published that day."""
    return sent.news_flags(_with_sentiment(spark, data_dir)).select(*KEY, "has_macro_news", "has_gold_news")


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-row rolling mean of the daily overall and topic sentiment."""
    return sent.rolling_sentiment(_with_sentiment(spark, data_dir)).select(
        *KEY, "macro_sent_mean_5d", "gold_sent_mean_5d")


def csv_round_trip(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Exchange the article table as header CSV and read it back with the
    declared schema; the rows read back equal the rows written."""
    root = out_root or store_root(spark, data_dir, "news")
    articles = Inputs(spark, data_dir).articles(keep_fetched_at=False)
    return table(spark, root, "news_csv").write(
        articles, fmt="csv", options=EXACT_CSV_OPTIONS, schema=news_src.ARTICLE_SCHEMA)


def news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of topic news, which daily averages cut at midnight."""
    return episodes.bursts(Inputs(spark, data_dir).unique_scores().where("is_topic = 1"))


def sentiment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and mean score by source, topic and month with every subtotal."""
    return sent.sentiment_cube(Inputs(spark, data_dir).unique_scores())


def story_sentiment(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Daily sentiment in which a story counts once, however many outlets carry reworded copies of it.

    The articles of each story are written to the table ``stories``.
    """
    root = out_root or store_root(spark, data_dir, "news")
    members = table(spark, root, "stories").write(stories.with_story(Inputs(spark, data_dir).unique_articles()))
    return stories.daily_story_sentiment(members)
