"""DuckDB SQL that states what each report returns, for checking the Spark plans.

Each report that can be written as plain SQL has a ``<name>.sql`` file
beside the module that implements it. Files may include shared row sets
with ``{{fragment}}`` (for example ``{{cleaned_rows}}``), which expands to
the text of ``fragment.sql``. The SQL reads the raw tables as views named
``purchases``, ``customers``, ``products`` and ``purchase_batches``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = [_ROOT / "operators", _ROOT / "plans", _ROOT / "sources", _ROOT / "streaming"]
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _find(name: str) -> Path:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(f"no SQL for {name!r}")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


@lru_cache(maxsize=None)
def duckdb_sql(name: str) -> str:
    """The expanded SQL text for report ``name``."""
    text = _strip_comments(_find(name).read_text())
    return _INCLUDE.sub(lambda m: duckdb_sql(m.group(1)), text).strip()


def available() -> list[str]:
    """Names of all top-level report SQL files (fragments excluded)."""
    fragments = set()
    for folder in _FOLDERS:
        for path in folder.glob("*.sql"):
            fragments.update(_INCLUDE.findall(path.read_text()))
    names = []
    for folder in _FOLDERS:
        names += [p.stem for p in folder.glob("*.sql") if p.stem not in fragments]
    return sorted(names)
