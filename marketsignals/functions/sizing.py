"""Position sizing as column expressions.

``position = clip(signal * scale * tilt, -1, 1)`` where

* ``signal`` maps the up-probability to [-1, 1] with a dead zone around 1/2,
* ``scale`` targets an annual volatility, bounded to [0.5, 1.5],
* ``tilt`` is a regime-aware multiplier.

A null probability gives a null position, never a full short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketsignals.functions.columns import clip, is_finite, nan_to_null


@dataclass(frozen=True)
class SizingRule:
    """Constants of the sizing rule; the defaults are the production values."""

    min_edge: float = 0.03          # |p - 0.5| below this takes no risk
    max_edge: float = 0.20          # edge giving full conviction
    target_vol: float = 0.10        # annualised volatility target
    scale_lo: float = 0.5
    scale_hi: float = 1.5
    high_vol_factor: float = 0.7    # any side, in a high-volatility regime
    long_weak_dollar: float = 1.15  # long while the dollar is weak
    long_easing: float = 1.10       # long while yields ease
    long_dollar_up: float = 0.9     # long while the dollar rose over 5 days
    long_yield_up: float = 0.9      # long while the yield rose on the day
    short_dollar_up: float = 1.10   # short while the dollar is strong and rising
    short_yield_up: float = 1.10    # short while the yield rose on the day
    tilt_lo: float = 0.5
    tilt_hi: float = 1.5


DEFAULT_RULE = SizingRule()


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def edge(prob: str | Column) -> Column:
    """Probability minus one half."""
    return nan_to_null(_c(prob)) - F.lit(0.5)


def edge_signal(prob: str | Column, rule: SizingRule = DEFAULT_RULE) -> Column:
    """0 inside the dead zone, else ``edge / max_edge`` clamped to [-1, 1]."""
    e = edge(prob)
    return (F.when(e.isNull(), F.lit(None).cast("double"))
            .when(F.abs(e) < F.lit(rule.min_edge), F.lit(0.0))
            .otherwise(clip(e / F.lit(rule.max_edge), -1.0, 1.0)))


def vol_target_scale(vol: str | Column, rule: SizingRule = DEFAULT_RULE) -> Column:
    """``target / vol`` clamped; 0 when the volatility is missing, non-finite or <= 0."""
    v = _c(vol)
    return (F.when(is_finite(v) & (v > 0),
                   clip(F.lit(rule.target_vol) / v, rule.scale_lo, rule.scale_hi))
            .otherwise(F.lit(0.0)))


def regime_tilt(prob: str | Column, high_vol: str | Column, dxy_weak: str | Column,
                fed_easing: str | Column, dxy_ret_5d: str | Column, tnx_chg_1d: str | Column,
                rule: SizingRule = DEFAULT_RULE) -> Column:
    """Product of regime factors, clamped; absent inputs count as 0."""
    e = edge(prob)
    hv = F.coalesce(_c(high_vol).cast("int"), F.lit(0)) != 0
    weak = F.coalesce(_c(dxy_weak).cast("int"), F.lit(0)) != 0
    easing = F.coalesce(_c(fed_easing).cast("int"), F.lit(0)) != 0
    dxy_up = F.coalesce(nan_to_null(_c(dxy_ret_5d)), F.lit(0.0)) > 0
    tnx_up = F.coalesce(nan_to_null(_c(tnx_chg_1d)), F.lit(0.0)) > 0
    long_side = e > 0
    short_side = e < 0

    def factor(cond: Column, k: float) -> Column:
        return F.when(cond, F.lit(k)).otherwise(F.lit(1.0))

    tilt = (F.lit(1.0)
            * factor(hv, rule.high_vol_factor)
            * factor(long_side & weak, rule.long_weak_dollar)
            * factor(long_side & easing, rule.long_easing)
            * factor(long_side & dxy_up, rule.long_dollar_up)
            * factor(long_side & tnx_up, rule.long_yield_up)
            * factor(short_side & ~weak & dxy_up, rule.short_dollar_up)
            * factor(short_side & tnx_up, rule.short_yield_up))
    return F.when(e.isNotNull(), clip(tilt, rule.tilt_lo, rule.tilt_hi))


def position(signal: Column, scale: Column, tilt: Column) -> Column:
    """Signal times scale times tilt, clamped to [-1, 1]; null stays null."""
    return clip(signal * scale * tilt, -1.0, 1.0)


def size_position(prob: str | Column, vol: str | Column, high_vol: str | Column,
                  dxy_weak: str | Column, fed_easing: str | Column, dxy_ret_5d: str | Column,
                  tnx_chg_1d: str | Column, rule: SizingRule = DEFAULT_RULE) -> Column:
    """The whole rule in one expression."""
    return position(edge_signal(prob, rule), vol_target_scale(vol, rule),
                    regime_tilt(prob, high_vol, dxy_weak, fed_easing, dxy_ret_5d, tnx_chg_1d, rule))
