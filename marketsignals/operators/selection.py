"""Row selection per instrument: coverage, head and tail, latest row, complete
rows, the trailing training period and the train/validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsignals.functions.columns import symbol_partition

#: Columns a feature row needs before it is kept: key indicators, context and labels.
COMPLETE_COLUMNS = [
    "ret_1d", "ret_5d", "ret_20d", "overnight_ret", "intraday_ret",
    "vol_10", "vol_20", "vol_60", "ma_5", "ma_20", "ma_60", "rsi_14", "bb_width", "bb_pct",
    "dxy_close", "tnx_yield", "slv_gold_ratio",
    "target_ret_1d", "target_ret_5d", "target_up_5d",
]
TRAILING_DAYS = 900
VALID_DAYS = 365


def coverage(df: DataFrame, key: str, date: str = "date") -> DataFrame:
    """First date, last date (both inclusive) and row count per key."""
    return (df.groupBy(key)
            .agg(F.min(date).alias("first_date"), F.max(date).alias("last_date"),
                 F.count(F.lit(1)).alias("n_rows")))


def head_tail(df: DataFrame, n: int = 5, key: str = "symbol", order: str = "date") -> DataFrame:
    """The ``n`` earliest rows (``end='head'``) and ``n`` latest (``end='tail'``) per key.

    ``rank`` counts from that end. A row near both ends appears twice. Both ranks
    come from one partitioning, so the input is read and shuffled once.
    """
    first = F.row_number().over(Window.partitionBy(key).orderBy(order))
    size = F.count(F.lit(1)).over(Window.partitionBy(key))
    ranked = df.withColumns({"_first": first, "_last": size - first + 1})
    ends = F.array(*(F.struct(F.col(rank).cast("int").alias("rank"), F.lit(end).alias("end"))
                     for rank, end in (("_first", "head"), ("_last", "tail"))))
    return ranked.select(*df.columns, F.inline(F.filter(ends, lambda x: x["rank"] <= n)))


def latest_row(df: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """The row with the greatest ``order`` value per key, as a grouped ``max_by``
    (combined on the map side)."""
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def complete_rows(df: DataFrame, columns=COMPLETE_COLUMNS) -> DataFrame:
    """Rows where every listed column is present."""
    return df.dropna(subset=list(columns))


def trailing_period(df: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Rows on or after the symbol's greatest date minus ``days`` calendar days."""
    last = F.max("date").over(symbol_partition())
    return (df.withColumn("_keep", F.col("date") >= F.date_sub(last, days))
            .where(F.col("_keep")).drop("_keep"))


def time_split(df: DataFrame, valid_days: int = VALID_DAYS) -> DataFrame:
    """Adds ``split``: 'valid' on or after the symbol's greatest date minus
    ``valid_days``, else 'train'; all 'train' when either side would be empty."""
    w = symbol_partition()
    cutoff = F.date_sub(F.max("date").over(w), valid_days)
    first = F.min("date").over(w)
    both = first < cutoff   # some row before the cutoff; the last row is always after it
    return df.withColumn("split", F.when(both & (F.col("date") >= cutoff), F.lit("valid"))
                         .otherwise(F.lit("train")))
