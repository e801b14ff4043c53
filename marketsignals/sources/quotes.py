"""The wide vendor panel of context tickers.

``quote_panel`` has one row per calendar day and one struct per price field
(``open``, ``high``, ``low``, ``close``, ``adj_close``, ``volume``) with a field
per ticker. Jobs request tickers by name; the panel may hold more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]

#: Context series: output name -> (panel ticker, multiplier applied to close).
#: The yield is quoted in percent and scaled to a fraction.
CONTEXT_SERIES = {
    "dxy_close": ("uup", 1.0),
    "tnx_yield": ("tnx", 0.01),
    "slv_close": ("slv", 1.0),
}

REQUESTED_TICKERS = ["uup", "tnx", "slv"]


def read_quote_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _ticker_fields(panel: DataFrame, field: str) -> list[str]:
    dtype = panel.schema[field].dataType
    return [f.name for f in dtype.fields] if isinstance(dtype, T.StructType) else []


def check_tickers(panel: DataFrame, tickers: list[str]) -> None:
    """A requested ticker must have a field in the close struct."""
    known = _ticker_fields(panel, "close")
    missing = [t for t in tickers if t not in known]
    if missing:
        raise ValueError(f"unknown ticker(s) {missing}; the panel quotes {known}")


def _field(panel: DataFrame, field: str, ticker: str, dtype: str) -> Column:
    if ticker in _ticker_fields(panel, field):
        return F.col(field).getField(ticker).cast(dtype)
    return F.lit(None).cast(dtype)


def unpivot_quotes(panel: DataFrame, tickers: list[str] = REQUESTED_TICKERS) -> DataFrame:
    """Long form: one row per panel day and requested ticker with any field quoted.

    The panel is already one row per day, so this is a narrow ``inline`` over a
    per-row array: no shuffle.
    """
    check_tickers(panel, tickers)
    entries = [
        F.struct(F.lit(t).alias("ticker"),
                 *[_field(panel, f, t, "bigint" if f == "volume" else "double").alias(f) for f in FIELDS])
        for t in tickers
    ]
    long = panel.select(F.to_date("quote_date").alias("date"), F.inline(F.array(*entries)))
    quoted = F.lit(False)
    for f in FIELDS:
        quoted = quoted | F.col(f).isNotNull()
    return long.where(quoted).select("ticker", "date", *FIELDS)


def close_value(panel: DataFrame, ticker: str, scale: float) -> Column:
    """The close used as context: the adjusted close when the panel carries that
    field for the ticker (no per-row fallback), else the close times ``scale``."""
    if ticker in _ticker_fields(panel, "adj_close"):
        return F.col("adj_close").getField(ticker) * F.lit(scale)
    return F.col("close").getField(ticker) * F.lit(scale)


def select_close_long(panel: DataFrame, series: dict = CONTEXT_SERIES) -> DataFrame:
    """``(series, date, value)`` for every unpivoted ticker-day."""
    tickers = [t for t, _ in series.values()]
    long = unpivot_quotes(panel, tickers)
    value = None
    for name, (ticker, scale) in series.items():
        if ticker in _ticker_fields(panel, "adj_close"):
            expr = F.col("adj_close") * F.lit(scale)
        else:
            expr = F.col("close") * F.lit(scale)
        cond = F.col("ticker") == F.lit(ticker)
        value = F.when(cond, expr) if value is None else value.when(cond, expr)
    name_of = None
    for name, (ticker, _) in series.items():
        cond = F.col("ticker") == F.lit(ticker)
        name_of = F.when(cond, F.lit(name)) if name_of is None else name_of.when(cond, F.lit(name))
    return long.select(name_of.alias("series"), "date", value.alias("value"))


def context_by_date(panel: DataFrame, series: dict = CONTEXT_SERIES) -> DataFrame:
    """One row per panel day with one column per context series.

    This is the wide form of :func:`select_close_long`, computed straight from the
    panel (a projection, no pivot shuffle). It has at most one row per calendar
    day, which bounds its size by the length of the date range.
    """
    check_tickers(panel, [t for t, _ in series.values()])
    return panel.select(
        F.to_date("quote_date").alias("date"),
        *[close_value(panel, t, s).alias(name) for name, (t, s) in series.items()],
    )
