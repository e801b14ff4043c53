"""Row-by-row comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["bars", "quote_panel", "news_responses", "prediction_log"]


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if hasattr(v, "date") and callable(v.date) and type(v).__name__ in ("datetime", "Timestamp") and v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
        return v.date()
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def diff_rows(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-12,
              limit: int = 5) -> list[str]:
    """Differences between two results as text; empty when they agree."""
    problems = []
    if list(spark_df.columns) != list(duck_df.columns):
        problems.append(f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}")
        return problems
    cols = list(spark_df.columns)
    a = sorted(rows_of(spark_df, cols), key=_key)
    b = sorted(rows_of(duck_df, cols), key=_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
        return problems
    for ra, rb in zip(a, b):
        bad = [c for c, x, y in zip(cols, ra, rb) if not _same(x, y, rel, abs_)]
        if bad:
            problems.append(f"{bad}: {ra} vs {rb}")
            if len(problems) >= limit:
                break
    return problems
