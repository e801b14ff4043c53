"""Where the strategy's results come from: by regime, over time, by part of the
position, over the whole book, by conviction, by model input, and by sizing constants."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketsignals.functions import sizing as sz
from marketsignals.functions.columns import flag, is_finite, trailing
from marketsignals.functions.labels import conviction_class
from marketsignals.operators import bootstrap, episodes
from marketsignals.operators import ledger as led
from marketsignals.operators.metrics import TRADING_DAYS, validation_stats
from marketsignals.plans import ledgers as jobs
from marketsignals.plans import signals as sig
from marketsignals.plans.features import MODEL_INPUTS
from marketsignals.plans.inputs import Inputs
from marketsignals.session import checkpoint_dir

KEY = ["symbol", "date"]
REGIMES = ["regime_high_vol", "regime_dxy_weak", "regime_fed_easing"]
TRAILING_ROWS = 63
#: Constants around the production values, to see how much hangs on them.
MIN_EDGES = (0.01, 0.03, 0.05)
TARGET_VOLS = (0.05, 0.10, 0.15)
COST_RATES = (0.0005, 0.001)


# -- builders over DataFrames ------------------------------------------------

def _backtest_stats(rows: DataFrame, group: list[str], *extra: Column) -> DataFrame:
    """Rows, annualised return, Sharpe ratio and maximum drawdown of ``net_pnl`` per group,
    after the ``extra`` aggregates; the last three are null where P&L never varies."""
    so_far = Window.partitionBy(*group).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    x = F.col("net_pnl")
    equity = rows.withColumn("_e", F.exp(F.sum(F.coalesce(x, F.lit(0.0))).over(so_far)))
    peak = F.max("_e").over(so_far)
    stats = equity.withColumn("_dd", (F.col("_e") - peak) / peak).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), *extra, F.sum(x).alias("_s"), F.avg(x).alias("_m"), F.stddev_pop(x).alias("_sd"),
        (F.min(x) != F.max(x)).alias("_varies"), F.min("_dd").alias("_dd"))
    varies = F.col("_varies")
    return stats.withColumns({
        "ann_return": F.when(varies, F.exp(F.col("_s") * TRADING_DAYS / F.col("n")) - 1),
        "sharpe": F.when(varies, F.try_divide("_m", "_sd") * math.sqrt(TRADING_DAYS)),
        "max_drawdown": F.when(varies, F.col("_dd"))}).drop("_s", "_m", "_sd", "_varies", "_dd")


def regime_performance_of(ledger: DataFrame) -> DataFrame:
    """Backtest statistics per symbol, regime and whether it was active; null
    where P&L never varies. Needs the three regime flags beside the ledger."""
    rows = ledger.select(*KEY, "net_pnl", F.inline(F.array(*[
        F.struct(F.lit(r).alias("regime"), F.col(r).cast("int").alias("active")) for r in REGIMES])))
    return _backtest_stats(rows, ["symbol", "regime", "active"])


def sweep_of(rows: DataFrame, min_edges=MIN_EDGES, target_vols=TARGET_VOLS, cost_rates=COST_RATES) -> DataFrame:
    """Backtest statistics per symbol for every combination of three sizing constants.

    ``rows`` are those of :func:`~marketsignals.plans.ledgers.backtest_inputs`. They are shuffled once, by symbol, before
    they are repeated for each setting: every later window and grouping keeps that partitioning.
    """
    rules = [sz.SizingRule(min_edge=edge, target_vol=vol) for edge, vol in itertools.product(min_edges, target_vols)]
    positions = F.array(*[F.struct(
        F.lit(rule.min_edge).alias("min_edge"), F.lit(rule.target_vol).alias("target_vol"),
        sz.position(sz.edge_signal("prob_up_5d", rule), sz.vol_target_scale("vol_20", rule), F.col("_tilt")).alias("position")) for rule in rules])
    sized = rows.repartition("symbol").withColumn("_tilt", sz.regime_tilt("prob_up_5d", *sig.REGIME_INPUTS)) \
        .select(*KEY, "target_ret_1d", F.inline(positions))
    setting = ["symbol", "min_edge", "target_vol"]
    before = F.lag("position", 1, 0.0).over(Window.partitionBy(*setting).orderBy("date"))
    traded = sized.withColumn("turnover", F.abs(F.col("position") - before))
    net = led.daily_pnl(traded.withColumn("cost_rate", F.explode(F.array(*map(F.lit, cost_rates))))
                        .withColumn("trading_cost", F.col("cost_rate") * F.col("turnover")))
    return _backtest_stats(net, [*setting, "cost_rate"], F.avg("turnover").alias("turnover_mean"))


def rolling_sharpe_of(ledger: DataFrame, rows: int = TRAILING_ROWS) -> DataFrame:
    """Sharpe ratio and hit rate of the ``rows`` ledger rows up to each one. A hit
    earns more than its costs; days without a position don't count."""
    frame, x = trailing(rows), F.col("net_pnl")
    full = F.count(F.lit(1)).over(frame) == rows
    varies = F.min(x).over(frame) != F.max(x).over(frame)
    sharpe = F.try_divide(F.avg(x).over(frame), F.stddev_pop(x).over(frame)) * math.sqrt(TRADING_DAYS)
    hit = F.when(x.isNotNull() & (F.col("position") != 0), flag(x > 0))
    return ledger.select(*KEY, F.when(full & varies, sharpe).alias(f"sharpe_{rows}"),
                         F.when(full, F.avg(hit).over(frame)).alias(f"hit_rate_{rows}"))


def attribution_of(log: DataFrame, features: DataFrame) -> DataFrame:
    """Net P&L of each logged position as a sum of five parts."""
    rows = log.join(features.select(*KEY, "target_ret_1d", *sig.REGIME_INPUTS), KEY)
    parts = led.account(rows).withColumns({
        "signal": sz.edge_signal("prob_up_5d"), "scale": sz.vol_target_scale("vol_20"),
        "tilt": sz.regime_tilt("prob_up_5d", *sig.REGIME_INPUTS)})
    signal, scale, tilt, r = map(F.col, ("signal", "scale", "tilt", "target_ret_1d"))
    other = F.col("position") - signal * scale * tilt
    return parts.select(*KEY, (signal * r).alias("signal_pnl"), (signal * (scale - 1) * r).alias("scale_pnl"),
                        (signal * scale * (tilt - 1) * r).alias("tilt_pnl"),
                        (F.when(F.abs(other) < 1e-12, F.lit(0.0)).otherwise(other) * r).alias("other_pnl"),
                        (-F.col("trading_cost")).alias("cost_pnl"), "net_pnl")


def portfolio_of(live: DataFrame) -> DataFrame:
    """One equally weighted book of all instruments, by day. After the first
    grouping there is one row per trading day, so one task can order them."""
    usable = is_finite(F.col("net_pnl"))
    daily = live.groupBy("date").agg(F.count_if(usable).alias("n_instruments"), *[
        F.avg(F.when(usable, F.col(c))).alias(c) for c in ("gross_pnl", "trading_cost", "net_pnl")])
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    book = daily.withColumn("equity", F.exp(F.sum(F.coalesce("net_pnl", F.lit(0.0))).over(so_far)))
    peak = F.max("equity").over(so_far)
    return book.withColumn("drawdown", (F.col("equity") - peak) / peak)


def calibration_of(labelled: DataFrame) -> DataFrame:
    """What happened after the probabilities of each conviction class."""
    return labelled.groupBy(conviction_class(F.col("prob_up_5d")).alias("conviction")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("prob_up_5d").alias("mean_prob"),
        F.avg((F.col("label") == 1).cast("double")).alias("up_rate"), F.avg("target_ret_5d").alias("mean_ret_5d"))


def rank_correlation_of(features: DataFrame, inputs: list[str] = MODEL_INPUTS) -> DataFrame:
    """Spearman correlation of each input with the five-day return, per symbol."""
    long = features.select("symbol", "target_ret_5d", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in inputs])))

    def mean_rank(col: str):
        order = Window.partitionBy("symbol", "feature", F.col("value").isNull()).orderBy(col)
        return (F.rank().over(order) + F.count(F.lit(1)).over(order)) / 2  # first and last of equal values

    ranked = long.withColumns({"_x": mean_rank("value"), "_y": mean_rank("target_ret_5d")})
    known = F.col("value").isNotNull()
    x, y = F.when(known, F.col("_x")), F.when(known, F.col("_y"))
    varies = (F.min(x) != F.max(x)) & (F.min(y) != F.max(y))
    # corr() fails where a side never varies
    corr = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return ranked.groupBy("symbol", "feature").agg(F.count("value").alias("n"), F.when(varies, corr).alias("rank_corr"))


# -- jobs ----------------------------------------------------------------------

def _backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return jobs.backtest_rows(inp.latest_log(), inp.features())


def regime_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest statistics by regime flag, to show where the edge comes from."""
    return regime_performance_of(_backtest(spark, data_dir))


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing Sharpe ratio and hit rate of the backtest, to see it decay."""
    return rolling_sharpe_of(_backtest(spark, data_dir))


def position_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live P&L split into signal, volatility scale, regime tilt, costs and the rest."""
    inp = Inputs(spark, data_dir)
    return attribution_of(inp.latest_log(), inp.features())


def portfolio_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily P&L, equity and drawdown of all live ledgers as one book."""
    return portfolio_of(jobs.live_ledger(spark, data_dir))


def conviction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised up-rate and return per conviction class, over all instruments."""
    inp = Inputs(spark, data_dir)
    return calibration_of(jobs.labelled_log(inp.latest_log(), inp.prices()))


def feature_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model inputs inform about the five-day return, and in which direction."""
    return rank_correlation_of(Inputs(spark, data_dir).features())


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loss period of the live strategy with its peak, low and recovery."""
    return episodes.drawdown_episodes(led.drawdown(jobs.live_ledger(spark, data_dir)))


def sharpe_interval(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Confidence interval of each backtest Sharpe ratio, to tell an edge from luck."""
    inp = Inputs(spark, data_dir)
    checkpoint_dir(spark)
    # Two passes over one small row per logged day; the feature plan beneath runs once.
    ledger = jobs.validation_ledger_of(inp.latest_log(), inp.features()).select(*KEY, "net_pnl").checkpoint()
    return bootstrap.sharpe_interval(ledger, validation_stats(ledger), seed)


def sizing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest under many sizing and cost settings, to see whether its result hangs on the chosen constants."""
    inp = Inputs(spark, data_dir)
    return sweep_of(jobs.backtest_inputs(inp.latest_log(), inp.features()))
