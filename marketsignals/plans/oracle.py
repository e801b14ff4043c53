"""DuckDB SQL stating the expected result of the queries that have one.

Each ``*.sql`` file beside this module is named after the query it checks and
runs over the landed tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
