"""DuckDB SQL that states what some queries return, over views named after the raw tables.

Each ``<query>.sql`` file is one statement. A line ``@fragment`` is replaced by the common table
expressions of ``_fragment.sql`` (the shared staging steps), so each staging rule is written once.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def _expand(text: str, seen: tuple[str, ...] = ()) -> str:
    def repl(m: re.Match) -> str:
        name = m.group(1)
        if name in seen:
            return ""
        return _expand((HERE / f"_{name}.sql").read_text().strip(), seen + (name,)) + ","
    return re.sub(r"^@(\w+)\s*$", repl, text, flags=re.M)


def reference_sql(name: str) -> str:
    """The expanded DuckDB statement for query ``name``."""
    return _expand((HERE / f"{name}.sql").read_text()).strip()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
