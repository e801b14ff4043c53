"""Ledgers, statistics and reports over logged predictions.

* The *validation ledger* sizes each logged probability with the regime inputs
  of its feature row and accounts the result (a backtest over given
  probabilities).
* The *live ledger* accounts the positions as logged.

Both take a symbol's rows in date order as consecutive days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.operators import indicators as ind
from marketsignals.operators import ledger as led
from marketsignals.operators import metrics as met
from marketsignals.operators import predictions as pred
from marketsignals.operators.selection import latest_row
from marketsignals.plans import signals as sig
from marketsignals.plans.inputs import DEFAULT_RUN_DATE, Inputs
from marketsignals.sources.tables import store_root, table

KEY = ["symbol", "date"]
LIVE_COLUMNS = ["symbol", "date", "prob_up_5d", "vol_20", "position", "target_ret_1d",
                "position_prev", "turnover", "trading_cost", "gross_pnl", "net_pnl", "equity"]


# -- builders over DataFrames ------------------------------------------------

def outcomes(log: DataFrame, features: DataFrame) -> DataFrame:
    """Logged rows with a feature row, and that row's next-day return."""
    return log.join(features.select(*KEY, "target_ret_1d"), KEY, "inner")


def live_ledger_of(log: DataFrame, features: DataFrame, rate: float = led.COST_RATE) -> DataFrame:
    return led.account(outcomes(log, features), rate).select(*LIVE_COLUMNS)


def backtest_inputs(log: DataFrame, features: DataFrame) -> DataFrame:
    """Logged probabilities with what sizing and accounting need from their feature row."""
    return log.select(*KEY, "prob_up_5d").join(
        features.select(*KEY, "target_ret_1d", "vol_20", *sig.REGIME_INPUTS), KEY, "inner")


def backtest_rows(log: DataFrame, features: DataFrame, rate: float = led.COST_RATE) -> DataFrame:
    """The validation ledger together with the regime inputs of each row."""
    sized = sig.sized(backtest_inputs(log, features))
    return led.account(sized, rate).withColumnRenamed("prob_up_5d", "prob_up")


def validation_ledger_of(log: DataFrame, features: DataFrame, rate: float = led.COST_RATE) -> DataFrame:
    return backtest_rows(log, features, rate).select(*led.LEDGER_COLUMNS)


def labelled_log(log: DataFrame, prices: DataFrame) -> DataFrame:
    """Logged probabilities with the realised 5-day direction of their price row."""
    targets = ind.forward_targets(ind.log_returns(prices, (1,)))
    rows = log.where(F.col("prob_up_5d").isNotNull()).join(
        targets.where(F.col("target_ret_5d").isNotNull()).select(*KEY, "target_up_5d", "target_ret_5d"), KEY, "inner")
    return rows.withColumnRenamed("target_up_5d", "label")


def describe_sources(log: DataFrame, live: DataFrame) -> DataFrame:
    """Long ``(symbol, column_name, value)`` over the live ledger and the log."""
    ledger_vals = live.select("symbol", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ("turnover", "trading_cost")])))
    log_vals = log.select("symbol", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in ("prob_up_5d", "vol_20", "position")])))
    return ledger_vals.unionByName(log_vals)


def summary_of(log: DataFrame, ledger: DataFrame, portfolio_value: float = 100.0) -> DataFrame:
    """One report row per symbol with a logged prediction."""
    last = latest_row(log.select(*KEY, "prob_up_5d", "vol_20", "position"))
    report = last.select(*KEY, "prob_up_5d", "vol_20", "position",
                         *sig.report_labels(last, portfolio_value))
    t = F.col("turnover")
    health = met.strategy_health(ledger, extra=(
        F.avg(t).alias("turnover_mean"), F.median(t).alias("turnover_median"), F.max(t).alias("turnover_max")))
    return (report.join(health, "symbol", "left")
            .select(*KEY, "prob_up_5d", "vol_20", "position", "conviction", "vol_class", "action",
                    "ticket_side", "ticket_amount", "turnover_mean", "turnover_median", "turnover_max",
                    "period_return_pct", "max_drawdown", "health"))


# -- jobs ----------------------------------------------------------------------

def _log_and_features(spark: SparkSession, data_dir: str):
    inp = Inputs(spark, data_dir)
    return inp.latest_log(), inp.features()


def join_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged prediction with its feature row's next-day return."""
    log, feats = _log_and_features(spark, data_dir)
    return outcomes(log, feats).select(*KEY, "prob_up_5d", "vol_20", "position", "target_ret_1d")


def live_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised turnover, costs, P&L and equity of the logged positions."""
    return live_ledger_of(*_log_and_features(spark, data_dir))


def turnover_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_ledger(spark, data_dir).select(*KEY, "position", "position_prev", "turnover", "trading_cost")


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_ledger(spark, data_dir).select(*KEY, "gross_pnl", "net_pnl")


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_ledger(spark, data_dir).select(*KEY, "equity")


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak of the live equity and the drawdown from it."""
    return led.drawdown(live_ledger(spark, data_dir)).select(*KEY, "equity", "peak", "drawdown")


def scrub_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which live P&L values are usable, and the zero-filled P&L."""
    return led.scrub_non_finite(live_ledger(spark, data_dir)).select(*KEY, "net_pnl", "kept", "net_pnl_clean")


def validation_ledger(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_RUN_DATE,
                      out_root: str | None = None) -> DataFrame:
    """Backtest ledger over the logged probabilities, written as a new version."""
    inp = Inputs(spark, data_dir, as_of)
    ledger = validation_ledger_of(inp.latest_log(), inp.features())
    root = out_root or store_root(spark, data_dir, as_of)
    return table(spark, root, "validation_ledger").write(ledger, tag=as_of.isoformat())


def _validation_ledger_df(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return validation_ledger_of(inp.latest_log(), inp.features())


def validation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised return, population-deviation Sharpe and maximum drawdown of the backtest."""
    return met.validation_stats(_validation_ledger_df(spark, data_dir))


def pnl_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live days, annualised return, sample-deviation Sharpe and maximum drawdown."""
    return met.pnl_stats(led.scrub_non_finite(live_ledger(spark, data_dir)))


def direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate of logged probabilities against the realised 5-day direction."""
    inp = Inputs(spark, data_dir)
    return met.direction_accuracy(labelled_log(inp.latest_log(), inp.prices()))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of logged probabilities against the realised 5-day direction."""
    inp = Inputs(spark, data_dir)
    return met.roc_auc(labelled_log(inp.latest_log(), inp.prices()))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of ledger and log columns."""
    log, feats = _log_and_features(spark, data_dir)
    return met.describe(describe_sources(log, live_ledger_of(log, feats)))


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_columns, with sketch-based quartiles."""
    log, feats = _log_and_features(spark, data_dir)
    return met.approx_describe(describe_sources(log, live_ledger_of(log, feats)))


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of live net P&L and turnover per symbol."""
    live = live_ledger(spark, data_dir)
    values = live.select("symbol", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ("net_pnl", "turnover")])))
    return met.histogram(values)


def strategy_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period return, maximum drawdown and verdict of the backtest."""
    return met.strategy_health(_validation_ledger_df(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str, portfolio_value: float = 100.0) -> DataFrame:
    """One report row per symbol: latest logged signal and its labels, turnover
    statistics and strategy health of the backtest."""
    inp = Inputs(spark, data_dir)
    log = inp.latest_log()
    return summary_of(log, validation_ledger_of(log, inp.features()), portfolio_value)


def upsert_prediction_log(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Fold the landed log rows into the keyed prediction log (created when
    absent) and return the new complete version."""
    inp = Inputs(spark, data_dir)
    root = out_root or store_root(spark, data_dir, "log")
    log_table = table(spark, root, "prediction_log")
    current = log_table.read(schema=pred.LOG_SCHEMA)
    folded = pred.upsert(current, inp.log().select(*pred.LOG_SCHEMA.fieldNames()))
    written = log_table.write(folded.select(*pred.LOG_SCHEMA.fieldNames()), schema=pred.LOG_SCHEMA)
    return written.select(*pred.LOG_COLUMNS)
