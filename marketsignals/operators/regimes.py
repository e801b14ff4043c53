"""Regime flags per instrument and day: high volatility, weak dollar, easing yields."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketsignals.functions.columns import (
    DATE, SYMBOL, flag, lag_rows, symbol_partition, trailing,
)

DXY_WINDOW = 100
EASING_WINDOW = 20
#: Relative accuracy of the approximate median: 1/APPROX_ACCURACY of the count.
APPROX_ACCURACY = 1000


def regime_high_vol(df: DataFrame, vol: str = "vol_20", name: str = "regime_high_vol") -> DataFrame:
    """``vol`` strictly above the exact median of the symbol's whole history.

    The median looks ahead by design. Each symbol's history is bounded by the
    price window, so the per-symbol median buffer is bounded too.
    """
    med = F.median(vol).over(symbol_partition())
    return df.withColumn(name, flag(F.col(vol) > med))


def regime_high_vol_expanding(df: DataFrame, vol: str = "vol_20",
                              name: str = "regime_high_vol") -> DataFrame:
    """Look-ahead-free variant: the median of the values up to and including the row.

    Spark evaluates a percentile over a running frame anew for every row. pandas
    keeps the values sorted instead, so a symbol of n rows takes n log n steps. One task
    holds one symbol's history, which the price window bounds.
    """
    def flagged(history: pa.Table) -> pa.Table:
        history = history.sort_by(DATE)
        values = history[vol].to_pandas().astype(float)
        above = values > values.expanding(min_periods=1).median()
        return history.append_column(name, pa.array(above.astype("int32")))

    df = df.drop(name)
    return df.groupBy(SYMBOL).applyInArrow(flagged, T.StructType([*df.schema, T.StructField(name, T.IntegerType())]))


def approx_regime_high_vol(df: DataFrame, vol: str = "vol_20", name: str = "regime_high_vol",
                           accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`regime_high_vol` against an approximate median with a bounded
    rank error (count / ``accuracy``), from a fixed-size sketch per symbol."""
    med = F.percentile_approx(vol, 0.5, accuracy).over(symbol_partition())
    return df.withColumn(name, flag(F.col(vol) > med))


def regime_dxy_weak(df: DataFrame, window: int = DXY_WINDOW) -> DataFrame:
    """Dollar proxy strictly below its full ``window``-row mean.

    A frame of equal values counts as not below, so float noise in the mean of a
    constant stretch cannot raise the flag.
    """
    w = trailing(window)
    x = F.col("dxy_close")
    full = F.count(x).over(w) == window
    varied = F.max(x).over(w) > F.min(x).over(w)
    return df.withColumn("regime_dxy_weak", flag(full & varied & (x < F.avg(x).over(w))))


def regime_fed_easing(df: DataFrame, window: int = EASING_WINDOW) -> DataFrame:
    """The ``window``-row mean yield fell since the previous row.

    On a full frame that is exactly ``yield < yield window rows earlier``, which
    is free of summation noise; exact ties give 0.
    """
    x = F.col("tnx_yield")
    full = F.count(x).over(trailing(window + 1)) == window + 1
    return df.withColumn("regime_fed_easing", flag(full & (x < lag_rows("tnx_yield", window))))


def regime_flags(df: DataFrame) -> DataFrame:
    """All three flags; needs ``vol_20``, ``dxy_close`` and ``tnx_yield``."""
    return regime_fed_easing(regime_dxy_weak(regime_high_vol(df)))
