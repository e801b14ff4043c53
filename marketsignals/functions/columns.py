"""Null-safe column arithmetic and the window frames used across the library.

A daily series is keyed by ``(symbol, date)``; offsets count trading rows, not
calendar days. Rolling statistics need a *full* frame: a value appears only once
the frame holds ``n`` rows with non-null input.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

SYMBOL = "symbol"
DATE = "date"


def by_symbol(symbol: str = SYMBOL, order: str = DATE) -> WindowSpec:
    """Rows of one symbol in date order."""
    return Window.partitionBy(symbol).orderBy(order)


def symbol_partition(symbol: str = SYMBOL) -> WindowSpec:
    """All rows of one symbol, unordered (whole-history statistics)."""
    return Window.partitionBy(symbol)


def trailing(n: int, symbol: str = SYMBOL, order: str = DATE) -> WindowSpec:
    """The ``n`` rows ending at the current one."""
    return by_symbol(symbol, order).rowsBetween(1 - n, 0)


def running(symbol: str = SYMBOL, order: str = DATE) -> WindowSpec:
    """All rows from the first one up to the current one."""
    return by_symbol(symbol, order).rowsBetween(Window.unboundedPreceding, 0)


def full_frame(agg, col: str | Column, n: int, symbol: str = SYMBOL, order: str = DATE) -> Column:
    """``agg`` over the trailing ``n`` rows, null until all ``n`` hold a value."""
    c = F.col(col) if isinstance(col, str) else col
    w = trailing(n, symbol, order)
    return F.when(F.count(c).over(w) == n, agg(c).over(w))


def lag_rows(col: str | Column, k: int, symbol: str = SYMBOL, order: str = DATE) -> Column:
    """Value ``k`` rows earlier in the symbol's history."""
    return F.lag(col, k).over(by_symbol(symbol, order))


def lead_rows(col: str | Column, k: int, symbol: str = SYMBOL, order: str = DATE) -> Column:
    """Value ``k`` rows later in the symbol's history."""
    return F.lead(col, k).over(by_symbol(symbol, order))


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives null for a zero divisor or a null operand."""
    return F.try_divide(num, den)


def log_ratio(num: Column, den: Column) -> Column:
    """``ln(num / den)``; null for a zero divisor, a non-positive ratio or null input."""
    ratio = F.try_divide(num, den)
    return F.when(ratio > 0, F.ln(ratio))


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``, keeping null as null (``least``/``greatest`` would not)."""
    return F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)


def flag(cond: Column) -> Column:
    """1 where the condition is true, else 0 (null counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def nan_to_null(col: str | Column) -> Column:
    """Turn NaN into null so comparisons follow SQL null logic."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def is_finite(x: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
