"""Per-instrument statistics: hit rate, ROC AUC, P&L statistics, column
summaries, histograms and the strategy-health verdict.

All are grouped aggregations or per-symbol windows; nothing is collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsignals.functions.columns import running

TRADING_DAYS = 252
QUARTILES = (0.25, 0.5, 0.75)
HISTOGRAM_BINS = 50
#: Relative rank accuracy of approximate quartiles: count / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000
HEALTH_RETURN_PCT = 15.0
#: Compared with a fractional drawdown, so this half of the test always holds;
#: -0.05 would be a 5% floor.
HEALTH_DRAWDOWN_FLOOR = -5.0


def direction_accuracy(scored: DataFrame, prob: str = "prob_up_5d", label: str = "label",
                       threshold: float = 0.5) -> DataFrame:
    """Share of rows where ``prob > threshold`` equals the label (0.5 predicts down)."""
    hit = (F.when(F.col(prob) > threshold, 1).otherwise(0) == F.col(label)).cast("double")
    return scored.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def roc_auc(scored: DataFrame, prob: str = "prob_up_5d", label: str = "label",
            key: str = "symbol") -> DataFrame:
    """Exact area under the ROC curve with ties counting one half.

    Rows are first counted per ``(key, score)``, which also absorbs a score
    shared by many rows; a running sum of negatives below each score then gives
    ``sum(pos * (neg_below + neg / 2)) / (P * N)``. Null when a class is absent.
    """
    per_score = (scored.groupBy(key, F.col(prob).alias("_p"))
                 .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_pos"),
                      F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("_neg")))
    w = Window.partitionBy(key).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    return (ranked.groupBy(key)
            .agg((F.sum(F.col("_pos") + F.col("_neg"))).alias("n"),
                 F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"),
                 F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_area"))
            .select(key, F.col("n").cast("bigint").alias("n"),
                    F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                           F.col("_area") / (F.col("_P") * F.col("_N"))).alias("auc")))


def _max_drawdown_rows(df: DataFrame, pnl: str) -> DataFrame:
    e = F.exp(F.sum(F.col(pnl)).over(running()))
    staged = df.withColumn("_e", e)
    return staged.withColumn("_dd", (F.col("_e") - F.max("_e").over(running())) / F.max("_e").over(running()))


def validation_stats(ledger: DataFrame) -> DataFrame:
    """Backtest statistics over ``net_pnl``: ``n`` counts every row, the sum and
    moments skip nulls, Sharpe uses the population deviation. No row when that
    deviation is 0 or null."""
    x = F.col("net_pnl")
    clean = ledger.withColumn("_x0", F.coalesce(x, F.lit(0.0)))
    dd = _max_drawdown_rows(clean, "_x0")
    stats = dd.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("_s"), F.avg(x).alias("_m"),
        F.stddev_pop(x).alias("_sd"), F.min("_dd").alias("max_drawdown"))
    return (stats.where(F.col("_sd") > 0)
            .select("symbol", "n",
                    (F.exp(F.col("_s") * TRADING_DAYS / F.col("n")) - 1).alias("ann_return"),
                    (F.col("_m") / F.col("_sd") * math.sqrt(TRADING_DAYS)).alias("sharpe"),
                    "max_drawdown"))


def pnl_stats(ledger: DataFrame, col: str = "net_pnl_clean") -> DataFrame:
    """Live statistics over zero-filled P&L with the sample deviation.

    No row when that deviation is 0; a single row gives a null Sharpe.
    """
    x = F.col(col)
    dd = _max_drawdown_rows(ledger, col)
    stats = dd.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum(x).alias("_s"), F.avg(x).alias("_m"),
        F.stddev_samp(x).alias("_sd"), F.min("_dd").alias("max_drawdown"))
    keep = (F.col("n_days") == 1) | (F.col("_sd") != 0)
    return (stats.where((F.col("n_days") > 0) & keep)
            .select("symbol", "n_days",
                    (F.exp(F.col("_s") * TRADING_DAYS / F.col("n_days")) - 1).alias("ann_return"),
                    (F.try_divide(F.col("_m"), F.col("_sd")) * F.lit(math.sqrt(TRADING_DAYS))).alias("sharpe"),
                    "max_drawdown"))


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select("symbol", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns])))


def _summary(values: DataFrame, quartiles) -> DataFrame:
    v = F.col("value")
    return (values.groupBy("symbol", "column_name")
            .agg(F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                 F.min(v).alias("min"), quartiles[0].alias("q25"), quartiles[1].alias("q50"),
                 quartiles[2].alias("q75"), F.max(v).alias("max")))


def describe(values: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per
    ``(symbol, column_name)`` of a long ``value`` table (exact percentiles)."""
    v = F.col("value")
    return _summary(values, [F.percentile(v, F.lit(p)) for p in QUARTILES])


def approx_describe(values: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`describe`, with quartiles from a fixed-size quantile sketch."""
    v = F.col("value")
    return _summary(values, [F.percentile_approx(v, p, accuracy) for p in QUARTILES])


def histogram(values: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins per ``(symbol, column_name)`` over ``[min, max]`` of the
    non-null values (widened by 0.5 each side when constant); the last bin is
    closed. Every bin is returned, empty ones with count 0.

    The range comes from a window over the partitioning that the counts use too,
    so the input is read and shuffled once. Empty bins are added to the counts.
    """
    v, lo, hi = F.col("value"), F.col("_lo"), F.col("_hi")
    group = Window.partitionBy("symbol", "column_name")
    half = F.when(F.min(v).over(group) == F.max(v).over(group), F.lit(0.5)).otherwise(F.lit(0.0))
    ranged = values.where(v.isNotNull()).select(
        "symbol", "column_name", "value",
        (F.min(v).over(group) - half).alias("_lo"), (F.max(v).over(group) + half).alias("_hi"))
    width = (hi - lo) / bins
    bin_of = F.least(F.floor((v - lo) / width).cast("int") + 1, F.lit(bins))
    counts = (ranged.withColumn("bin", bin_of)
              .groupBy("symbol", "column_name", "bin")
              .agg(F.count(F.lit(1)).alias("n"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"))
              .groupBy("symbol", "column_name")
              .agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_counts"),
                   F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi")))
    return (counts.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
            .select("symbol", "column_name", "bin",
                    (lo + (F.col("bin") - 1) * width).alias("lower"), (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.try_element_at("_counts", F.col("bin")), F.lit(0)).cast("bigint").alias("count")))


def strategy_health(ledger: DataFrame, return_pct: float = HEALTH_RETURN_PCT,
                    drawdown_floor: float = HEALTH_DRAWDOWN_FLOOR, extra=()) -> DataFrame:
    """Period return in percent from the last equity, maximum drawdown of the
    equity column and 'robust' or 'mixed'.

    ``extra`` aggregates over the same per-symbol grouping are computed in the
    same pass, so a report that needs more statistics reads the ledger once.
    """
    peak = F.max("equity").over(running())
    dd = ledger.withColumn("_dd", (F.col("equity") - peak) / peak)
    stats = dd.groupBy("symbol").agg(
        ((F.max_by("equity", "date") - 1.0) * 100.0).alias("period_return_pct"),
        F.min("_dd").alias("max_drawdown"), *extra)
    robust = (F.col("period_return_pct") > return_pct) & (F.col("max_drawdown") > drawdown_floor)
    return stats.withColumn("health", F.when(robust, F.lit("robust")).otherwise(F.lit("mixed")))
