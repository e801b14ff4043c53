"""Column expressions shared by the operators: null-safe arithmetic, rolling
frames over a symbol's trading rows, sizing rules and report labels."""

from marketsignals.functions.columns import (
    by_symbol, clip, flag, full_frame, is_finite, lag_rows, lead_rows, log_ratio,
    nan_to_null, running, safe_div, symbol_partition, trailing,
)

__all__ = [
    "by_symbol", "clip", "flag", "full_frame", "is_finite", "lag_rows", "lead_rows",
    "log_ratio", "nan_to_null", "running", "safe_div", "symbol_partition", "trailing",
]
