"""The keyed prediction log: one row per ``(symbol, date)``, last write wins.

Reruns log the same key again with a later ``logged_at`` and a new ``run_id``;
replayed batches repeat rows exactly. The winner per key is the row with the
latest ``logged_at``, then the greatest ``run_id`` -- a grouped ``max_by`` that
combines repeats on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("prob_up_5d", T.DoubleType()),
    T.StructField("vol_20", T.DoubleType()),
    T.StructField("position", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("run_id", T.LongType()),
])
VALUE_COLUMNS = ["prob_up_5d", "vol_20", "position"]
LOG_COLUMNS = ["symbol", "date"] + VALUE_COLUMNS
WRITE_ORDER = ["logged_at", "run_id"]


def latest_per_key(log: DataFrame, keep_order: bool = False) -> DataFrame:
    """Reduce the log to the last write per ``(symbol, date)``."""
    payload = F.struct(*VALUE_COLUMNS, *WRITE_ORDER)
    picked = (log.groupBy("symbol", "date")
              .agg(F.max_by(payload, F.struct(*WRITE_ORDER)).alias("_w")))
    cols = [F.col(f"_w.{c}").alias(c) for c in VALUE_COLUMNS]
    if keep_order:
        cols += [F.col(f"_w.{c}").alias(c) for c in WRITE_ORDER]
    return picked.select("symbol", "date", *cols)


def upsert(log: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Fold ``new_rows`` into ``log`` (created from them when absent).

    Both sides carry ``logged_at`` and ``run_id``; re-applying a batch or
    receiving rows in another order gives the same result.
    """
    combined = new_rows if log is None else log.unionByName(new_rows)
    return latest_per_key(combined, keep_order=True)
