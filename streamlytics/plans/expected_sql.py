"""SQL statements of what the jobs return, for checking them on another engine.

Each ``sql/<name>.sql`` file states, in plain analytical SQL over the tables
registered under their own names, the result the job ``<name>`` computes.
Shared definitions live in ``sql/_<part>.sql`` files and are pulled in with
``{{part}}``. The tests run these statements on DuckDB and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PART = re.compile(r"\{\{(\w+)\}\}")


def expected_sql(name: str) -> str:
    """The SQL for job ``name`` with its shared parts filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for _ in range(5):
        expanded = _PART.sub(
            lambda m: (SQL_DIR / f"_{m.group(1)}.sql").read_text(encoding="utf-8").strip(), text
        )
        if expanded == text:
            break
        text = expanded
    return text


def expected_sql_names() -> list[str]:
    """Jobs that have an SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
