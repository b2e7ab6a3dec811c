"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL (the DuckDB dialect, over the
landed feeds registered as views under their table names) what one job
returns.  A first line ``-- with: a b`` names shared row sets from
``sql/_a.sql`` and ``sql/_b.sql`` to put in front as common table
expressions; ``{job}`` inside a query stands for another job's query.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_HEADER = "-- with:"
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()


def _parts(name: str) -> tuple[list[str], str]:
    text = _read(name)
    first, _, rest = text.partition("\n")
    if first.startswith(_HEADER):
        return first[len(_HEADER):].split(), rest.strip()
    return [], text


def _body(name: str, needs: list[str]) -> str:
    shared, body = _parts(name)
    for item in shared:
        if item not in needs:
            needs.append(item)

    def inline(match: re.Match) -> str:
        return _body(match.group(1), needs)

    return _PLACEHOLDER.sub(inline, body)


def reference_sql(name: str) -> str:
    """The complete SQL statement stating what job ``name`` returns."""
    needs: list[str] = []
    body = _body(name, needs)
    if not needs:
        return body
    ctes = ",\n".join(_read(f"_{n}") for n in needs)
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
