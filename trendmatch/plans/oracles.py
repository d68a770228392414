"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<job>.sql`` file is one SELECT over the tables as views named
after them.  ``{{other}}`` inside a file stands for the statement of
``other.sql`` as a parenthesised sub-query, so shared steps are written once.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _raw(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def expand(name: str, depth: int = 0) -> str:
    if depth > 10:
        raise ValueError("include depth exceeded")
    text = "\n".join(line for line in _raw(name).splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: "(" + expand(m.group(1), depth + 1) + ")", text).strip()


def oracle_queries() -> dict[str, str]:
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
    return {name: expand(name) for name in names}
