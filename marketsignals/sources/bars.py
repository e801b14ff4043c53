"""Vendor daily bars -> the prices table.

Bars land more than once per trading day (identical copies and later
corrections), out of order, with NaN where a price is missing. The prices table
keeps, per ``(symbol, UTC date of bar_date)``, the most recently landed row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketsignals.functions.columns import nan_to_null

BARS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]

PRICES_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

#: Length of the price history a run lands, in calendar days.
HISTORY_DAYS = 3650


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed bars with the declared schema."""
    return spark.read.schema(BARS_SCHEMA).parquet(path)


def window_bounds(as_of: dt.date, days: int = HISTORY_DAYS) -> tuple[dt.date, dt.date]:
    """``[as_of - days, as_of)``: the end is exclusive."""
    return as_of - dt.timedelta(days=days), as_of


def in_window(bars: DataFrame, as_of: dt.date, days: int = HISTORY_DAYS) -> DataFrame:
    """Bars inside the window. The bounds are midnights of the session's zone, UTC,
    whatever zone this process runs in; the filter reaches the Parquet scan."""
    start, end = (F.lit(day.isoformat()).cast("timestamp") for day in window_bounds(as_of, days))
    return bars.where((F.col("bar_date") >= start) & (F.col("bar_date") < end))


def land_prices(bars: DataFrame, as_of: dt.date, days: int = HISTORY_DAYS) -> DataFrame:
    """One row per ``(symbol, date)`` inside the window, the latest landed copy.

    Rows are partitioned by symbol, and copies collapse there: everything that follows
    works on one symbol's history at a time, so price rows are shuffled just once. NaN prices
    become null; nothing else is changed or dropped.
    """
    latest = (in_window(bars, as_of, days).repartition("symbol")
              .groupBy("symbol", F.to_date("bar_date").alias("date"))
              .agg(F.max_by(F.struct(*PRICE_COLUMNS),
                            F.struct("landed_at", "bar_date")).alias("bar")))
    return latest.select(
        "symbol", "date",
        *[nan_to_null(F.col(f"bar.{c}")).alias(c) for c in PRICE_COLUMNS[:4]],
        F.col("bar.volume").alias("volume"),
    )


def load_prices(spark: SparkSession, bars_path: str, as_of: dt.date,
                days: int = HISTORY_DAYS) -> DataFrame:
    """Read bars and land the price window in one plan."""
    return land_prices(read_bars(spark, bars_path), as_of, days)
