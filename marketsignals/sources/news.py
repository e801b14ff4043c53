"""Raw news-sentiment API responses -> a status per response and an article table.

A response body is a JSON object with a ``feed`` array of articles; rate-limit,
error and empty replies also land. Every response gets exactly one status, and
only ``ok`` responses contribute articles, so a bad reply is recorded instead of
wiping the news data.

Bodies are parsed with declared schemas. Each feed element is kept as raw JSON
text first and parsed on its own, so one malformed element cannot void the
rest of its feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("topics", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Top level of a body: the feed as raw JSON text per element.
BODY_SCHEMA = T.StructType([T.StructField("feed", T.ArrayType(T.StringType()))])

# Fields of a feed item that the jobs use; every value is read as text so that a
# score can arrive as a JSON number or as a numeric string.
ITEM_FIELDS = ["time_published", "title", "summary", "overall_sentiment_score", "source", "url"]
ITEM_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ITEM_FIELDS])

ARTICLE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("item_index", T.IntegerType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("overall_sentiment_score", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
])

# Statuses, in the order they are tested; the first that applies wins.
RATE_LIMITED = "rate_limited"   # top-level key "Note" present
ERROR = "error"                 # top-level key "Error Message" present
NO_FEED = "no_feed"             # feed absent or null
NO_USABLE_ITEMS = "no_usable_items"  # no feed element has an accepted time
OK = "ok"

# Accepted publication-time forms. ``\z`` is the very end: ``$`` would allow a line end.
COMPACT_SECONDS = r"^[0-9]{8}T[0-9]{6}\z"          # 20251205T143000
COMPACT_MINUTES = r"^[0-9]{8}T[0-9]{4}\z"          # 20251205T1430
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"

# A score string that is wholly a decimal number, optionally signed, optionally with an exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESPONSES_SCHEMA).parquet(path)


def parse_time(text: Column) -> Column:
    """UTC timestamp of a publication time, or null when the form is not accepted.

    Compact forms are read as UTC; ISO forms honour a ``Z`` or ``+hh:mm`` offset
    and are read as UTC without one (the session zone is UTC). The regular
    expressions gate the parsers, so nothing is trimmed or guessed.
    """
    return (F.when(text.rlike(COMPACT_SECONDS), F.try_to_timestamp(text, F.lit("yyyyMMdd'T'HHmmss")))
            .when(text.rlike(COMPACT_MINUTES), F.try_to_timestamp(text, F.lit("yyyyMMdd'T'HHmm")))
            .when(text.rlike(ISO_DATETIME), F.try_to_timestamp(text)))


def parse_score(text: Column) -> Column:
    """Absent or JSON null -> 0.0; a decimal number -> its value; other text -> null."""
    return (F.when(text.isNull(), F.lit(0.0))
            .when(text.rlike(DECIMAL_NUMBER), text.cast("double"))
            .otherwise(F.lit(None).cast("double")))


def _has_key(body: Column, key: str) -> Column:
    """Top-level key test. The text search skips the second parse for bodies that
    can't hold the key; with a backslash, a key can be spelt in many ways."""
    possible = (F.instr(body, f'"{key}"') > 0) | F.contains(body, F.lit("\\"))
    return F.coalesce(F.when(possible, F.array_contains(F.json_object_keys(body), key)), F.lit(False))


def _only_value(body: Column) -> Column:
    """``body`` if it holds one JSON value and nothing else, otherwise null.

    JSON functions stop reading where the first value ends. Text after it shows once the body is put into an
    array and into an object: no text can end both.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}")))) == 1
    return F.when(in_array & in_object, body)


def parse_responses(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per response: status, item count, the parsed feed items and the columns to ``keep``.

    ``items`` is an array of structs with the item's position, its parsed time
    and its raw text fields. This is a narrow projection: no shuffle.
    """
    responses = responses.select("response_id", "fetched_at", *keep, _only_value(F.col("body")).alias("body"))
    body = F.col("body")
    feed = F.from_json(body, BODY_SCHEMA, {"allowSingleQuotes": "false"}).getField("feed")
    parsed = responses.select(
        "response_id", "fetched_at", *keep,
        _has_key(body, "Note").alias("_note"),
        _has_key(body, "Error Message").alias("_error"),
        feed.alias("_feed"),
        # A feed that is no array is there all the same.
        (_has_key(body, "feed") & F.get_json_object(body, "$.feed").isNotNull()).alias("_other_feed"),
    )
    items = F.transform(
        F.col("_feed"),
        lambda raw, i: F.struct(
            i.alias("item_index"),
            F.from_json(raw, ITEM_SCHEMA).alias("item")))
    items = F.transform(
        items,
        lambda x: F.struct(
            x["item_index"].alias("item_index"),
            parse_time(x["item"]["time_published"]).alias("published_at"),
            x["item"].alias("item")))
    with_items = parsed.select("response_id", "fetched_at", *keep, "_note", "_error", "_feed", "_other_feed",
                               items.alias("items"))
    usable = F.exists(F.col("items"), lambda x: x["published_at"].isNotNull())
    status = (F.when(F.col("_note"), F.lit(RATE_LIMITED))
              .when(F.col("_error"), F.lit(ERROR))
              .when(F.col("_feed").isNull() & ~F.col("_other_feed"), F.lit(NO_FEED))
              .when(~F.coalesce(usable, F.lit(False)), F.lit(NO_USABLE_ITEMS))
              .otherwise(F.lit(OK)))
    return with_items.select(
        "response_id", "fetched_at", *keep,
        status.alias("status"),
        F.when(F.col("_feed").isNotNull(), F.size("_feed")).cast("int").alias("n_items"),
        "items",
    )


def classify_payloads(responses: DataFrame) -> DataFrame:
    """``response_id, status, n_items`` for every response."""
    return parse_responses(responses).select("response_id", "status", "n_items")


def _feed_items(parsed: DataFrame) -> DataFrame:
    """Every feed item of every response whose feed is an array."""
    return parsed.select("response_id", "fetched_at", "status", F.explode("items").alias("it"))


def parse_news_time(responses: DataFrame) -> DataFrame:
    """``response_id, item_index, published_at`` for items with an accepted time."""
    return (_feed_items(parse_responses(responses))
            .where(F.col("it.published_at").isNotNull())
            .select("response_id", F.col("it.item_index").cast("int").alias("item_index"),
                    F.col("it.published_at").alias("published_at")))


def articles_from_parsed(parsed: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """Usable items of ``ok`` responses with their defaulted fields."""
    it = F.col("it.item")
    cols = [
        "response_id",
        F.col("it.item_index").cast("int").alias("item_index"),
        F.col("it.published_at").alias("published_at"),
        F.coalesce(it["title"], F.lit("")).alias("title"),
        F.coalesce(it["summary"], F.lit("")).alias("summary"),
        parse_score(it["overall_sentiment_score"]).alias("overall_sentiment_score"),
        it["source"].alias("source"),
        it["url"].alias("url"),
    ]
    if keep_fetched_at:
        cols.append("fetched_at")
    return (_feed_items(parsed.where(F.col("status") == OK))
            .where(F.col("it.published_at").isNotNull())
            .select(*cols))


def land_news(responses: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """The article table: one row per usable item of every ``ok`` response.

    No de-duplication: a repeated item gives repeated rows.
    """
    return articles_from_parsed(parse_responses(responses), keep_fetched_at)


def default_news_fields(responses: DataFrame) -> DataFrame:
    """Text fields and the numeric score of each usable article."""
    return land_news(responses).select("response_id", "item_index", "title", "summary",
                                       "overall_sentiment_score", "source", "url")
