"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` reads the tables as views named after them and
returns the rows the job of the same name must return, in any order.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def sql_for(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: sql_for(n) for n in names()}
