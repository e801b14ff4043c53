"""Position accounting per instrument: turnover, costs, log P&L, equity, drawdown.

Rows of a symbol are taken in date order and treated as consecutive, gaps
included. Running sums and maxima are window frames from the first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.functions.columns import by_symbol, is_finite, running

#: Proportional trading cost per unit of turnover.
COST_RATE = 0.0005

LEDGER_COLUMNS = ["symbol", "date", "prob_up", "position", "position_prev", "turnover",
                  "trading_cost", "gross_pnl", "net_pnl", "equity"]


def turnover_costs(df: DataFrame, rate: float = COST_RATE, position: str = "position") -> DataFrame:
    """``position_prev`` (0.0 on the first row), ``turnover`` and ``trading_cost``.

    A null position gives null turnover on its row and on the next one.
    """
    # The default applies only where no earlier row exists; a null position stays null.
    staged = df.withColumn("position_prev", F.lag(position, 1, 0.0).over(by_symbol()))
    staged = staged.withColumn("turnover", F.abs(F.col(position) - F.col("position_prev")))
    return staged.withColumn("trading_cost", F.lit(rate) * F.col("turnover"))


def daily_pnl(df: DataFrame, position: str = "position", ret: str = "target_ret_1d") -> DataFrame:
    """``gross_pnl = position * next-day return``; ``net_pnl`` after costs."""
    staged = df.withColumn("gross_pnl", F.col(position) * F.col(ret))
    return staged.withColumn("net_pnl", F.col("gross_pnl") - F.col("trading_cost"))


def scrub_non_finite(df: DataFrame, col: str = "net_pnl") -> DataFrame:
    """``kept`` marks a finite value; ``{col}_clean`` is it, else 0.0."""
    x = F.col(col)
    staged = df.withColumn("kept", is_finite(x))
    return staged.withColumn(f"{col}_clean", F.when(F.col("kept"), x).otherwise(F.lit(0.0)))


def equity_curve(df: DataFrame, col: str = "net_pnl") -> DataFrame:
    """``equity = exp(running sum)``; a null or non-finite value adds 0."""
    x = F.col(col)
    clean = F.when(is_finite(x), x).otherwise(F.lit(0.0))
    return df.withColumn("equity", F.exp(F.sum(clean).over(running())))


def drawdown(df: DataFrame, equity: str = "equity") -> DataFrame:
    """Running ``peak`` of equity (not seeded with 1.0) and ``(equity - peak) / peak``."""
    staged = df.withColumn("peak", F.max(equity).over(running()))
    return staged.withColumn("drawdown", F.try_divide(F.col(equity) - F.col("peak"), F.col("peak")))


def account(df: DataFrame, rate: float = COST_RATE) -> DataFrame:
    """Turnover, costs, P&L and equity for rows with ``position`` and ``target_ret_1d``."""
    return equity_curve(daily_pnl(turnover_costs(df, rate)))
