"""Market-wide context series aligned to each instrument's trading days.

Context (dollar proxy, 10-year yield, silver) is one row per calendar day. It is
looked up on each price row's exact date, then carried forward across the
instrument's own rows. A quote on a day without a price row is never used, so a
weekend quote does not fill the next trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.functions.columns import lag_rows, log_ratio, running, safe_div
from marketsignals.operators.joins import Bounds, join_daily

CONTEXT_COLUMNS = ["dxy_close", "tnx_yield", "slv_close"]
MACRO_COLUMNS = ["dxy_close", "tnx_yield", "slv_close", "dxy_ret_5d", "tnx_chg_1d",
                 "slv_gold_ratio", "slv_gold_ratio_chg"]
LAG_STEPS = (1, 3, 5)
LAG_SOURCES = {"dxy_close": "dxy_close", "tnx_yield": "tnx_yield", "slv_ratio": "slv_gold_ratio"}

#: Columns carried forward after regimes and lags, in table order.
FILLED_COLUMNS = [
    "dxy_close", "dxy_ret_5d", "tnx_yield", "tnx_chg_1d", "slv_close", "slv_gold_ratio",
    "slv_gold_ratio_chg",
    "dxy_close_lag1", "tnx_yield_lag1", "slv_ratio_lag1",
    "dxy_close_lag3", "tnx_yield_lag3", "slv_ratio_lag3",
    "dxy_close_lag5", "tnx_yield_lag5", "slv_ratio_lag5",
]


def align_to_calendar(prices: DataFrame, context: DataFrame, bounds: Bounds | None = None,
                      columns=CONTEXT_COLUMNS) -> DataFrame:
    """Exact-date lookup of each context column, then an unlimited forward fill
    over the symbol's rows (leading gaps stay null).

    ``bounds`` is the date range of ``prices``; it bounds the broadcast context.
    """
    joined = join_daily(prices, context.select("date", *columns), bounds)
    w = running()
    return joined.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def macro_changes(df: DataFrame) -> DataFrame:
    """Five-row log change of the dollar proxy and one-row change of the yield."""
    return df.withColumns({
        "dxy_ret_5d": log_ratio(F.col("dxy_close"), lag_rows("dxy_close", 5)),
        "tnx_chg_1d": F.col("tnx_yield") - lag_rows("tnx_yield", 1),
    })


def cross_asset_ratio(df: DataFrame) -> DataFrame:
    """Silver proxy over the instrument's close, and its one-row change."""
    staged = df.withColumn("slv_gold_ratio", safe_div(F.col("slv_close"), F.col("close")))
    return staged.withColumn("slv_gold_ratio_chg",
                             F.col("slv_gold_ratio") - lag_rows("slv_gold_ratio", 1))


def join_macro(prices: DataFrame, context: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """The seven macro columns on every price row, before the final forward fill."""
    return cross_asset_ratio(macro_changes(align_to_calendar(prices, context, bounds)))


def macro_lags(df: DataFrame, steps=LAG_STEPS) -> DataFrame:
    """Dollar proxy, yield and silver ratio ``k`` rows earlier."""
    return df.withColumns({
        f"{name}_lag{k}": lag_rows(src, k) for k in steps for name, src in LAG_SOURCES.items()
    })


def forward_fill(df: DataFrame, columns=FILLED_COLUMNS) -> DataFrame:
    """Replace each null by the last non-null value of the symbol's earlier rows."""
    w = running()
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})
