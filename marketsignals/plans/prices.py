"""Jobs over the price table: landing, indicators, regimes and inspection.

Each job takes a session and a data folder and returns a DataFrame keyed as its
docstring says. The price table is the landed bars of the ten-year window
before the run date, one row per ``(symbol, date)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.functions.labels import volatility_class
from marketsignals.operators import indicators as ind
from marketsignals.operators import regimes as reg
from marketsignals.operators import selection as sel
from marketsignals.plans.inputs import DEFAULT_RUN_DATE, Inputs
from marketsignals.sources import bars as bars_src
from marketsignals.sources import quotes as quotes_src
from marketsignals.sources.tables import store_root, table

KEY = ["symbol", "date"]


def ingest_vendor_bars(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_RUN_DATE,
                       days: int = bars_src.HISTORY_DAYS, out_root: str | None = None) -> DataFrame:
    """Land the prices table: latest landed copy per ``(symbol, date)`` in
    ``[as_of - days, as_of)``. Fails, writing nothing, when the window is empty;
    otherwise writes a new version of the prices table and returns it read back."""
    inp = Inputs(spark, data_dir, as_of, days)
    prices = inp.landed_prices()
    root = out_root or store_root(spark, data_dir, as_of, days)
    return table(spark, root, "prices").write(prices, tag=as_of.isoformat(),
                                               schema=bars_src.PRICES_SCHEMA)


def _indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.price_indicators(Inputs(spark, data_dir).prices())


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ret_1d``, ``ret_5d``, ``ret_20d`` per price row."""
    return ind.log_returns(Inputs(spark, data_dir).prices()).select(*KEY, "ret_1d", "ret_5d", "ret_20d")


def session_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overnight gap and intraday move per price row."""
    return ind.session_returns(Inputs(spark, data_dir).prices()).select(*KEY, "overnight_ret", "intraday_ret")


def realized_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised 10-, 20- and 60-row volatility per price row."""
    df = ind.realized_vol(ind.log_returns(Inputs(spark, data_dir).prices(), (1,)))
    return df.select(*KEY, "vol_10", "vol_20", "vol_60")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-, 20- and 60-row mean close per price row."""
    return ind.moving_averages(Inputs(spark, data_dir).prices()).select(*KEY, "ma_5", "ma_20", "ma_60")


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-row RSI per price row."""
    return ind.rsi(Inputs(spark, data_dir).prices()).select(*KEY, "rsi_14")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-row Bollinger bands, width and position per price row."""
    return ind.bollinger(Inputs(spark, data_dir).prices()).select(
        *KEY, "bb_upper", "bb_lower", "bb_width", "bb_pct")


def forward_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-row return, 5-row forward return and its up flag per price row."""
    df = ind.forward_targets(ind.log_returns(Inputs(spark, data_dir).prices(), (1,)))
    return df.select(*KEY, "target_ret_1d", "target_ret_5d", "target_up_5d")


def price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """All price-only indicators per price row, in one pass."""
    return _indicators(spark, data_dir).select(*KEY, *ind.PRICE_INDICATOR_COLUMNS)


def latest_vol_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest close, return, 20-day volatility and its class."""
    df = ind.realized_vol(ind.log_returns(Inputs(spark, data_dir).prices(), (1,)), (20,))
    latest = sel.latest_row(df.select(*KEY, "close", "ret_1d", "vol_20"))
    return latest.select("symbol", "date", "close", "ret_1d", "vol_20",
                         volatility_class(F.col("vol_20")).alias("vol_class"))


def coverage(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """First date, last date and rows of every price series and context ticker.

    Fails when there are no prices, or no rows of a requested context series.
    """
    inp = Inputs(spark, data_dir, as_of)
    panel = inp.panel()
    tickers = [f.name for f in panel.schema["close"].dataType.fields]
    quotes_src.check_tickers(panel, quotes_src.REQUESTED_TICKERS)
    bars_cov = sel.coverage(inp.landed_prices(), "symbol").select(
        F.lit("bars").alias("series_type"), F.col("symbol").alias("name"),
        "first_date", "last_date", "n_rows")
    long = panel.select(F.to_date("quote_date").alias("date"), F.inline(F.array(*[
        F.struct(F.lit(t).alias("name"), F.col("close").getField(t).alias("close")) for t in tickers])))
    quote_cov = sel.coverage(long.where(F.col("close").isNotNull()), "name").select(
        F.lit("quotes").alias("series_type"), "name", "first_date", "last_date", "n_rows")
    out = bars_cov.unionByName(quote_cov)
    found = {r["name"] for r in quote_cov.select("name").collect()}
    empty = [t for t in quotes_src.REQUESTED_TICKERS if t not in found]
    if empty:
        raise RuntimeError(f"requested context series without rows: {empty}")
    return out


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five and last five price rows of every symbol."""
    return sel.head_tail(Inputs(spark, data_dir).prices()).select(
        "symbol", "end", F.col("rank").cast("int").alias("rank"), "date",
        "open", "high", "low", "close", "volume")


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent price row of every symbol."""
    return sel.latest_row(Inputs(spark, data_dir).prices()).select(
        "symbol", "date", "open", "high", "low", "close", "volume")


def _vol20(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.realized_vol(ind.log_returns(Inputs(spark, data_dir).prices(), (1,)), (20,))


def regime_high_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-day volatility above the symbol's whole-history median."""
    return reg.regime_high_vol(_vol20(spark, data_dir)).select(*KEY, "regime_high_vol")


def regime_high_vol_expanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-day volatility above the median of the history up to each day."""
    return reg.regime_high_vol_expanding(_vol20(spark, data_dir)).select(*KEY, "regime_high_vol")


def approx_regime_high_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-day volatility above an approximate whole-history median."""
    return reg.approx_regime_high_vol(_vol20(spark, data_dir)).select(*KEY, "regime_high_vol")
