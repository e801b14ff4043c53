"""Jobs that size logged predictions and label them for the report.

The log is reduced to its last write per ``(symbol, date)`` first. Regime
inputs come from the matching price row; a missing row counts as no regime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.functions import labels as lab
from marketsignals.functions import sizing as sz
from marketsignals.plans.inputs import Inputs

KEY = ["symbol", "date"]
REGIME_INPUTS = ["regime_high_vol", "regime_dxy_weak", "regime_fed_easing", "dxy_ret_5d", "tnx_chg_1d"]


def with_regime_inputs(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Left-join the regime inputs of the matching price row."""
    return log.join(rows.select(*KEY, *REGIME_INPUTS), KEY, "left")


def sized(log: DataFrame, rule: sz.SizingRule = sz.DEFAULT_RULE) -> DataFrame:
    """Adds ``signal``, ``scale``, ``tilt`` and ``position`` (needs regime inputs)."""
    staged = log.withColumns({
        "signal": sz.edge_signal("prob_up_5d", rule),
        "scale": sz.vol_target_scale("vol_20", rule),
        "tilt": sz.regime_tilt("prob_up_5d", *REGIME_INPUTS, rule=rule),
    })
    return staged.withColumn("position", sz.position(F.col("signal"), F.col("scale"), F.col("tilt")))


def edge_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge over one half and the dead-zoned, clamped signal of each logged row."""
    log = Inputs(spark, data_dir).latest_log()
    return log.select(*KEY, sz.edge("prob_up_5d").alias("edge"), sz.edge_signal("prob_up_5d").alias("signal"))


def vol_target_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility-target scale of each logged row."""
    log = Inputs(spark, data_dir).latest_log()
    return log.select(*KEY, sz.vol_target_scale("vol_20").alias("scale"))


def regime_tilt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regime multiplier of each logged row."""
    inp = Inputs(spark, data_dir)
    df = with_regime_inputs(inp.latest_log(), inp.all_feature_rows())
    return df.select(*KEY, sz.regime_tilt("prob_up_5d", *REGIME_INPUTS).alias("tilt"))


def size_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal, scale, tilt and target position of each logged row."""
    inp = Inputs(spark, data_dir)
    df = sized(with_regime_inputs(inp.latest_log(), inp.all_feature_rows()))
    return df.select(*KEY, "prob_up_5d", "vol_20", "signal", "scale", "tilt", "position")


def conviction_class(spark: SparkSession, data_dir: str) -> DataFrame:
    log = Inputs(spark, data_dir).latest_log()
    return log.select(*KEY, lab.conviction_class(F.col("prob_up_5d")).alias("conviction"))


def volatility_class(spark: SparkSession, data_dir: str) -> DataFrame:
    log = Inputs(spark, data_dir).latest_log()
    return log.select(*KEY, lab.volatility_class(F.col("vol_20")).alias("vol_class"))


def action_class(spark: SparkSession, data_dir: str) -> DataFrame:
    log = Inputs(spark, data_dir).latest_log()
    return log.select(*KEY, lab.action_class(F.col("position")).alias("action"))


def trade_ticket(spark: SparkSession, data_dir: str, portfolio_value: float = 100.0) -> DataFrame:
    log = Inputs(spark, data_dir).latest_log()
    return log.select(*KEY, lab.ticket_side(F.col("position"), portfolio_value).alias("ticket_side"),
                      lab.ticket_amount(F.col("position"), portfolio_value).alias("ticket_amount"))


def report_labels(log: DataFrame, portfolio_value: float = 100.0) -> list:
    return [
        lab.conviction_class(F.col("prob_up_5d")).alias("conviction"),
        lab.volatility_class(F.col("vol_20")).alias("vol_class"),
        lab.action_class(F.col("position")).alias("action"),
        lab.ticket_side(F.col("position"), portfolio_value).alias("ticket_side"),
        lab.ticket_amount(F.col("position"), portfolio_value).alias("ticket_amount"),
    ]


def signal_report(spark: SparkSession, data_dir: str, portfolio_value: float = 100.0) -> DataFrame:
    """Every report label of each logged row."""
    log = Inputs(spark, data_dir).latest_log()
    return log.select(*KEY, "prob_up_5d", "vol_20", "position", *report_labels(log, portfolio_value))
