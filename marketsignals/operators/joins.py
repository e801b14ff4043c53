"""Joins of per-day tables onto per-symbol rows.

Sentiment and context are market-wide: at most one row per calendar day. Once
restricted to the dates of the price window, their row count is bounded by the
window length in days whatever the data volume, so they are broadcast and the
large per-symbol side is never shuffled for the join. Without known bounds, or
beyond the limit, the plain join is left to the planner (adaptive execution
still broadcasts a side that turns out small at run time).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of calendar days a broadcast per-day table may span
#: (about thirty years).
MAX_BROADCAST_DAYS = 11_000

Bounds = tuple[dt.date, dt.date]


def restrict_days(daily: DataFrame, bounds: Bounds | None) -> DataFrame:
    """Keep the days in ``[start, end)``."""
    if bounds is None:
        return daily
    start, end = bounds
    return daily.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))


def join_daily(rows: DataFrame, daily: DataFrame, bounds: Bounds | None = None,
               how: str = "left") -> DataFrame:
    """Join a one-row-per-date table on ``date``, broadcasting it when its size is
    bounded by ``bounds`` (the date range of ``rows``)."""
    daily = restrict_days(daily, bounds)
    if bounds is not None and (bounds[1] - bounds[0]).days <= MAX_BROADCAST_DAYS:
        daily = F.broadcast(daily)
    return rows.join(daily, on="date", how=how)
