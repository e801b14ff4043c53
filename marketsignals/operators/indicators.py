"""Price-only indicators per instrument.

All of them are window expressions over ``partitionBy(symbol).orderBy(date)``
with row frames, so one shuffle by symbol and one sort serve every indicator;
offsets count trading rows. A symbol's history is bounded by the length of the
price window (about 2,500 trading days in ten years), which bounds the size of
every window partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.functions.columns import (
    flag, full_frame, lag_rows, lead_rows, log_ratio, safe_div,
)

ANNUALISATION = 252
RETURN_HORIZONS = (1, 5, 20)
VOL_WINDOWS = (10, 20, 60)
MA_WINDOWS = (5, 20, 60)
RSI_WINDOW = 14
BOLLINGER_WINDOW = 20
BOLLINGER_K = 2.0
FORWARD_HORIZON = 5


def log_returns(df: DataFrame, horizons=RETURN_HORIZONS) -> DataFrame:
    """``ret_{k}d = ln(close / close k rows earlier)``."""
    return df.withColumns({
        f"ret_{k}d": log_ratio(F.col("close"), lag_rows("close", k)) for k in horizons
    })


def session_returns(df: DataFrame) -> DataFrame:
    """Overnight gap ``ln(open / previous close)`` and intraday move ``ln(close / open)``."""
    return df.withColumns({
        "overnight_ret": log_ratio(F.col("open"), lag_rows("close", 1)),
        "intraday_ret": log_ratio(F.col("close"), F.col("open")),
    })


def realized_vol(df: DataFrame, windows=VOL_WINDOWS, periods: int = ANNUALISATION) -> DataFrame:
    """Annualised sample deviation of ``ret_1d`` over full trailing frames."""
    root = math.sqrt(periods)
    return df.withColumns({
        f"vol_{n}": full_frame(F.stddev_samp, "ret_1d", n) * F.lit(root) for n in windows
    })


def moving_averages(df: DataFrame, windows=MA_WINDOWS) -> DataFrame:
    """Mean close over full trailing frames, current row included."""
    return df.withColumns({f"ma_{n}": full_frame(F.avg, "close", n) for n in windows})


def rsi(df: DataFrame, window: int = RSI_WINDOW, name: str | None = None) -> DataFrame:
    """Relative strength index from *simple* rolling means of gains and losses.

    ``100 * G / (G + L)``: 100 when only gains, 0 when only losses, null when flat.
    """
    name = name or f"rsi_{window}"
    diff = F.col("close") - lag_rows("close", 1)
    staged = df.withColumns({
        "_gain": F.when(diff > 0, diff).when(diff.isNotNull(), F.lit(0.0)),
        "_loss": F.when(diff < 0, -diff).when(diff.isNotNull(), F.lit(0.0)),
    })
    g = full_frame(F.avg, "_gain", window)
    loss = full_frame(F.avg, "_loss", window)
    return (staged.withColumn(name, safe_div(F.lit(100.0) * g, g + loss))
            .drop("_gain", "_loss"))


def bollinger(df: DataFrame, window: int = BOLLINGER_WINDOW, k: float = BOLLINGER_K) -> DataFrame:
    """Bands at ``k`` sample deviations around the mean close; width and position.

    ``bb_pct`` is not clamped and is null for a zero-width band.
    """
    m = full_frame(F.avg, "close", window)
    s = full_frame(F.stddev_samp, "close", window)
    staged = df.withColumns({"_m": m, "_s": s})
    upper = F.col("_m") + F.lit(k) * F.col("_s")
    lower = F.col("_m") - F.lit(k) * F.col("_s")
    staged = staged.withColumns({"bb_upper": upper, "bb_lower": lower})
    width = F.col("bb_upper") - F.col("bb_lower")
    return (staged.withColumns({
        "bb_width": safe_div(width, F.col("_m")),
        "bb_pct": safe_div(F.col("close") - F.col("bb_lower"), width),
    }).drop("_m", "_s"))


def forward_targets(df: DataFrame, horizon: int = FORWARD_HORIZON) -> DataFrame:
    """Next row's ``ret_1d``, the ``horizon``-row forward log return and its up flag.

    Needs ``ret_1d``. A flat or missing forward return gives a 0 flag.
    """
    fwd = log_ratio(lead_rows("close", horizon), F.col("close"))
    staged = df.withColumns({
        "target_ret_1d": lead_rows("ret_1d", 1),
        f"target_ret_{horizon}d": fwd,
    })
    return staged.withColumn(f"target_up_{horizon}d", flag(F.col(f"target_ret_{horizon}d") > 0))


PRICE_INDICATOR_COLUMNS = [
    "ret_1d", "ret_5d", "ret_20d", "overnight_ret", "intraday_ret",
    "vol_10", "vol_20", "vol_60", "ma_5", "ma_20", "ma_60", "rsi_14",
    "bb_upper", "bb_lower", "bb_width", "bb_pct",
]


def price_indicators(prices: DataFrame) -> DataFrame:
    """Every price-only indicator in one pass over each symbol's rows."""
    out = log_returns(prices)
    out = session_returns(out)
    out = realized_vol(out)
    out = moving_averages(out)
    out = rsi(out)
    return bollinger(out)
