"""Runs of neighbouring rows that belong together: loss periods and bursts of news."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsignals.functions.columns import by_symbol, running

#: Smaller drawdowns are rounding.
UNDER_WATER = -1e-12
#: A burst ends when nothing appears for so many hours.
BURST_GAP_HOURS = 6


def drawdown_episodes(df: DataFrame) -> DataFrame:
    """One row for each unbroken run of a symbol's rows below the running peak of its equity.

    Takes ``equity`` and ``drawdown`` per ``(symbol, date)``. The row before a run holds the peak, and the row after it
    the recovery, which is null while the loss lasts. ``depth`` is the run's least drawdown.
    """
    under = F.coalesce(F.col("drawdown") < UNDER_WATER, F.lit(False))
    rows = df.select("symbol", "date", "equity", "drawdown", under.alias("_under"),
                     F.lag("date").over(by_symbol()).alias("_before"), F.lead("date").over(by_symbol()).alias("_after"),
                     # Rows at the peak counted so far: it stays the same during a run.
                     F.count_if(~under).over(running()).alias("_run"))
    return (rows.where("_under").groupBy("symbol", "_run")
            .agg(F.min_by("_before", "date").alias("peak_date"), F.min_by("date", F.struct("equity", "date")).alias("low_date"),
                 F.max_by("_after", "date").alias("recovery_date"), F.min("drawdown").alias("depth"), F.count(F.lit(1)).alias("n_rows"))
            .drop("_run"))


def bursts(articles: DataFrame, gap_hours: int = BURST_GAP_HOURS) -> DataFrame:
    """Longest chains of articles in which each appears less than ``gap_hours`` after the one before it.

    Takes ``published_at`` and ``overall_sentiment_score``. Articles in one slot as long as the gap always share a burst. So slots
    are summed up first, on the map side, and only one row per slot is put in order: some 1,500 for a year, however many articles
    there are.
    """
    gap = gap_hours * 3_600_000_000
    at = F.unix_micros("published_at")
    slots = articles.groupBy(F.floor(at / gap).alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum("overall_sentiment_score").alias("total"), F.count("overall_sentiment_score").alias("scored"))
    order = Window.orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) >= gap, F.lit(True))
    return (slots.withColumn("_starts", starts).withColumn("_burst", F.count_if("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("_burst").agg(F.timestamp_micros(F.min("first")).alias("burst_start"), F.timestamp_micros(F.max("last")).alias("burst_end"),
                                   F.sum("n").alias("n_articles"), F.try_divide(F.sum("total"), F.sum("scored")).alias("sent_mean"))
            .drop("_burst"))
