"""The 54-column daily feature table per instrument.

Plan shape: the price rows are de-duplicated once, the per-day sentiment and
context tables are broadcast onto them (both bounded by the price window in
days), and every indicator, alignment, regime, lag, fill and label is a window
over the same ``partitionBy(symbol).orderBy(date)`` specification, so the whole
table needs one shuffle by symbol and one sort. Everything is computed over all
of a symbol's rows before incomplete rows are dropped, so warm-ups and the
volatility median see the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.operators import context as ctx
from marketsignals.operators import indicators as ind
from marketsignals.operators import regimes as reg
from marketsignals.operators import sentiment as sent
from marketsignals.operators.joins import Bounds
from marketsignals.operators.selection import COMPLETE_COLUMNS, complete_rows

FEATURE_COLUMNS = [
    "date", "open", "high", "low", "close", "volume",
    "ret_1d", "ret_5d", "ret_20d", "overnight_ret", "intraday_ret", "vol_10", "vol_20", "vol_60",
    "ma_5", "ma_20", "ma_60", "rsi_14", "bb_upper", "bb_lower", "bb_width", "bb_pct",
    "dxy_close", "tnx_yield", "slv_close", "dxy_ret_5d", "tnx_chg_1d", "slv_gold_ratio",
    "slv_gold_ratio_chg",
    "macro_sent_mean", "macro_sent_std", "macro_sent_count", "gold_sent_mean", "gold_sent_std",
    "gold_sent_count",
    "has_macro_news", "has_gold_news", "macro_sent_mean_5d", "gold_sent_mean_5d",
    "regime_high_vol", "regime_dxy_weak", "regime_fed_easing",
    "dxy_close_lag1", "tnx_yield_lag1", "slv_ratio_lag1", "dxy_close_lag3", "tnx_yield_lag3",
    "slv_ratio_lag3", "dxy_close_lag5", "tnx_yield_lag5", "slv_ratio_lag5",
    "target_ret_1d", "target_ret_5d", "target_up_5d",
]

#: The 42 model inputs, in table order.
MODEL_INPUTS = [c for c in FEATURE_COLUMNS if c not in {
    "date", "open", "high", "low", "close", "volume", "bb_upper", "bb_lower", "slv_close",
    "target_ret_1d", "target_ret_5d", "target_up_5d"}]
LABEL = "target_up_5d"


def all_feature_rows(prices: DataFrame, context: DataFrame, sentiment: DataFrame,
                     bounds: Bounds | None = None, expanding_vol_median: bool = False) -> DataFrame:
    """Every feature column on every price row, before incomplete rows are dropped."""
    df = sent.join_sentiment(prices, sentiment, bounds)
    df = ctx.align_to_calendar(df, context, bounds)
    df = ind.price_indicators(df)
    df = ctx.macro_changes(df)
    df = ctx.cross_asset_ratio(df)
    df = sent.news_flags(df)
    df = sent.rolling_sentiment(df)
    if expanding_vol_median:
        df = reg.regime_high_vol_expanding(df)
    else:
        df = reg.regime_high_vol(df)
    df = reg.regime_dxy_weak(df)
    df = reg.regime_fed_easing(df)
    df = ctx.macro_lags(df)
    df = ctx.forward_fill(df)
    return ind.forward_targets(df)


def feature_table(prices: DataFrame, context: DataFrame, sentiment: DataFrame,
                  bounds: Bounds | None = None, keep_unlabeled: bool = False,
                  expanding_vol_median: bool = False) -> DataFrame:
    """``symbol`` plus the 54 feature columns, complete rows only.

    ``keep_unlabeled`` keeps the most recent rows whose forward labels are not
    known yet (the labels stay null), for scoring today's signal.
    """
    df = all_feature_rows(prices, context, sentiment, bounds, expanding_vol_median)
    required = [c for c in COMPLETE_COLUMNS if not (keep_unlabeled and c.startswith("target_"))]
    if keep_unlabeled:
        df = df.withColumn("target_up_5d", F.when(F.col("target_ret_5d").isNotNull(),
                                                  F.col("target_up_5d")))
    return complete_rows(df, required).select("symbol", *FEATURE_COLUMNS)
