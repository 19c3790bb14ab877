"""DuckDB SQL that states the result of each fully determined job.

Each job's SQL lives in ``sql/<job>.sql`` beside this module.  A file may
start with ``-- uses: a, b`` naming other files whose queries it reads as
common table expressions; they are prepended in dependency order.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)


@cache
def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _uses(name: str) -> list[str]:
    match = _USES.search(_body(name))
    return [u.strip() for u in match.group(1).split(",") if u.strip()] if match else []


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def composed_sql(name: str) -> str:
    """The job's SQL with every query it uses inlined as a CTE."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\n{_body(name)}"


def oracle_queries() -> dict[str, str]:
    """Job name to standalone DuckDB SQL, for every job that has one."""
    if not SQL_DIR.is_dir():
        return {}
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
    return {n: composed_sql(n) for n in names}
