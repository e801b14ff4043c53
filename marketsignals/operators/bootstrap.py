"""How certain a Sharpe ratio is, by resampling blocks of days."""

from __future__ import annotations

import math
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.operators.metrics import TRADING_DAYS

#: Consecutive days stay together in blocks, since returns of neighbouring days depend on each other.
BLOCK = 20
#: Shorter records say too little.
LEAST_DAYS = 100
#: So many resamples put the ends of the interval within some 2 % of its width.
RESAMPLES = 5_000


def sharpe_ends(x: np.ndarray, seed: list[int], block: int = BLOCK, resamples: int = RESAMPLES, level: float = 0.95) -> tuple[float, float] | None:
    """Ends of the central ``level`` of the annualised ratio of mean to population deviation over resamples of ``x``.

    A resample joins blocks of consecutive values from random places, wrapping at the end, and is as long as ``x``. Running sums give
    the sums of each block, so that no resample is written out. Constant resamples have no ratio and don't count.
    """
    n = len(x)
    spread = x.std()
    if not spread > 0:
        return None
    z = (x - x.mean()) / spread  # keeps the sums small
    blocks, rest = divmod(n, block)
    starts = np.random.default_rng(seed).integers(n, size=(resamples, blocks + 1))

    def sums(values: np.ndarray) -> np.ndarray:
        upto = np.r_[0.0, np.cumsum(np.tile(values, 1 + -(-block // n)))]
        whole, part = (upto[np.arange(n) + size] - upto[:n] for size in (block, rest))
        return whole[starts[:, :blocks]].sum(axis=1) + part[starts[:, blocks]]

    mean = sums(z) / n
    var = sums(z * z) / n - mean ** 2
    real = var > 1e-12
    if not real.any():
        return None
    ratio = (mean[real] * spread + x.mean()) / (np.sqrt(var[real]) * spread) * math.sqrt(TRADING_DAYS)
    low, high = np.quantile(ratio, [(1 - level) / 2, (1 + level) / 2])
    return float(low), float(high)


def sharpe_interval(ledger: DataFrame, stats: DataFrame, seed: int = 42, least_days: int = LEAST_DAYS) -> DataFrame:
    """(symbol, n, sharpe, low, high) for each row of ``stats(symbol, sharpe)``: the interval comes from
    the symbol's non-null ``net_pnl`` in date order, n of them; both ends are null below ``least_days``.

    A symbol's random numbers depend on the seed and its name only, so the result is the same however rows are distributed. One
    task holds one symbol's record, a few thousand days at most.
    """
    def ends(rows):
        import pandas as pd
        rows = rows.sort_values("date")
        symbol = rows["symbol"].iloc[0]
        found = sharpe_ends(rows["net_pnl"].to_numpy(float), [seed, zlib.crc32(symbol.encode())]) if len(rows) >= least_days else None
        low, high = found or (None, None)
        return pd.DataFrame({"symbol": [symbol], "n": [len(rows)], "low": [low], "high": [high]})

    usable = ledger.where(F.col("net_pnl").isNotNull()).select("symbol", "date", "net_pnl")
    found = usable.groupBy("symbol").applyInPandas(ends, "symbol string, n long, low double, high double")
    return stats.select("symbol", "sharpe").join(found, "symbol").select("symbol", "n", "sharpe", "low", "high")
