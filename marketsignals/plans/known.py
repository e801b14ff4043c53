"""What was known when: prices behind logged signals, context quotes by age, features changed by
late data, and feeds that fell silent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.functions.columns import flag, nan_to_null
from marketsignals.operators.asof import asof_join, known_by_day
from marketsignals.operators.joins import join_daily
from marketsignals.plans.features import FEATURE_COLUMNS
from marketsignals.plans.inputs import DEFAULT_RUN_DATE, Inputs
from marketsignals.sources import news as news_src
from marketsignals.sources import quotes as quotes_src

KEY = ["symbol", "date"]
#: Older context quotes say nothing about today.
MAX_AGE = 5
#: Calendar days after which a feed is late. Signals are five trading days old when they are logged.
LATE_AFTER = {"bar": 5, "article": 7, "prediction": 12}
#: A past run whose features are compared with today's.
PAST_RUN_DATE = dt.date(2025, 7, 1)
#: Relative difference, absolute below 1, up to which two values count as equal.
SAME_WITHIN = 1e-9


# -- builders over DataFrames ------------------------------------------------

def prices_known_to(log: DataFrame, bars: DataFrame) -> DataFrame:
    """For each distinct logged prediction, the close that had landed when it was logged, and today's.

    Later corrections of a bar change only ``current_close`` and ``restated``.
    """
    versions = bars.select("symbol", F.to_date("bar_date").alias("date"), "landed_at", "bar_date", nan_to_null("close").alias("close"))
    runs = log.select(*KEY, "run_id", "logged_at").distinct()
    known = asof_join(runs.withColumnRenamed("logged_at", "landed_at"), versions, KEY, "landed_at", ties=("bar_date",))
    latest = versions.groupBy(*KEY).agg(F.max_by("close", F.struct("landed_at", "bar_date")).alias("current_close"))
    return known.join(latest, KEY, "left").select(
        *KEY, "run_id", F.col("landed_at").alias("logged_at"), F.col("known.close").alias("known_close"), F.col("known.landed_at").alias("known_landed_at"),
        "current_close", flag(~F.col("known.close").eqNullSafe(F.col("current_close"))).alias("restated"))


def with_recent_context(prices: DataFrame, quotes: DataFrame, bounds: tuple[dt.date, dt.date], max_age: int = MAX_AGE) -> DataFrame:
    """Each price row with the latest quote of each context series up to its date, and the quote's age in days.

    The quotes known on each calendar day make a small table, which is looked up by date.
    """
    series = list(quotes_src.CONTEXT_SERIES)
    start, end = bounds
    days = prices.sparkSession.range((end - start).days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    known = known_by_day(quotes, days, series, max_age)
    of = lambda name, column: F.max(F.when(F.col("series") == name, F.col(column)))
    wide = known.groupBy("date").agg(*(
        column for name in series for column in (of(name, "value").alias(name), of(name, "age").alias(f"{name.split('_')[0]}_age"))))
    return join_daily(prices.select(*KEY), wide, bounds).select(*KEY, *(c for c in wide.columns if c != "date"))


def late_feeds(bars: DataFrame, prices: DataFrame, parsed: DataFrame, log: DataFrame, as_of: dt.date, late_after: dict[str, int] = LATE_AFTER) -> DataFrame:
    """Instruments whose last bar, article or prediction before ``as_of`` is missing or too old.

    ``parsed`` are parsed news responses with their symbol. Each source sends one row per instrument and task, however long its history.
    """
    none = F.lit(None).cast("date")
    before = lambda day: F.when(day < F.lit(as_of), day)
    published = F.array_max(F.transform("items", lambda item: before(F.to_date(item["published_at"]))))
    usable = F.when(F.col("status") == news_src.OK, published)
    seen = [(bars, none, none, none), (prices, before(F.when(F.col("close").isNotNull(), F.col("date"))), none, none),
            (parsed, none, usable, none), (log, none, none, before(F.col("date")))]
    rows = None
    for df, bar, article, prediction in seen:
        part = df.where("symbol is not null").select("symbol", bar.alias("bar"), article.alias("article"), prediction.alias("prediction"))
        rows = part if rows is None else rows.unionByName(part)
    last = rows.groupBy("symbol").agg(*(F.max(feed).alias(f"last_{feed}") for feed in late_after))
    late = last.withColumns({f"{feed}_late": flag(F.coalesce(F.date_diff(F.lit(as_of), f"last_{feed}") > days, F.lit(True))) for feed, days in late_after.items()})
    return late.where(" + ".join(f"{feed}_late" for feed in late_after) + " > 0")


def restated_values(then: DataFrame, now: DataFrame, columns: list[str]) -> DataFrame:
    """One row per symbol, date and column whose value differs between two feature tables.

    A row that only one table has counts as null throughout in the other. Each table has one row per symbol and date.
    """
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*KEY, F.lit(1).alias(f"in_{name}"), F.array(*[F.col(c).cast("double") for c in columns]).alias(f"values_{name}"))

    both = side(then, "then").join(side(now, "now"), KEY, "full")
    values = F.array(*[F.struct(
        F.lit(column).alias("feature"), F.get("values_then", F.lit(i)).alias("value_then"), F.get("values_now", F.lit(i)).alias("value_now"))
        for i, column in enumerate(columns)])
    a, b = F.col("value_then"), F.col("value_now")
    far = F.abs(a - b) > SAME_WITHIN * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
    present = [F.coalesce(name, F.lit(0)).alias(name) for name in ("in_then", "in_now")]
    return both.select(*KEY, *present, F.inline(values)).where(~a.eqNullSafe(b) & F.coalesce(far, F.lit(True))) \
        .select(*KEY, "feature", "value_then", "value_now", "in_then", "in_now")


# -- jobs ----------------------------------------------------------------------

def prices_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The close known when each prediction was logged beside today's, to audit signals against corrections."""
    inp = Inputs(spark, data_dir)
    return prices_known_to(inp.log(), inp.bars())


def asof_context(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Price rows with the latest context quotes known by their date, weekend quotes included, and none too old."""
    inp = Inputs(spark, data_dir, as_of)
    return with_recent_context(inp.prices(), quotes_src.select_close_long(inp.panel()), inp.bounds)


def stale_instruments(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Instruments with a late feed, to catch broken ones before the report."""
    inp = Inputs(spark, data_dir, as_of)
    return late_feeds(inp.bars(), inp.prices(), news_src.parse_responses(inp.responses(), keep=("symbol",)), inp.log(), as_of)


def feature_restatement(spark: SparkSession, data_dir: str, as_of: dt.date = PAST_RUN_DATE) -> DataFrame:
    """Features of a past run that late or corrected data has changed since."""
    seen = Inputs(spark, data_dir, as_of, landed_before=dt.datetime.combine(as_of, dt.time()))
    return restated_values(seen.features(), Inputs(spark, data_dir, as_of).features(), [c for c in FEATURE_COLUMNS if c != "date"])
