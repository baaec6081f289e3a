"""Reference SQL (DuckDB dialect) that states what each query returns.

Each ``sql/<query>.sql`` file is one SELECT over the delivered tables
(``rides``, ``weather_obs``, ``lookups``) registered as views. Shared building
blocks live in ``sql/parts/<name>.sql``; a file names the blocks it reads in
a first line ``-- requires: a, b``, and :func:`reference_sql` prepends them
as common table expressions in dependency order. Times are returned as UTC
wall-clock ``TIMESTAMP`` values. The tests compare each query with its SQL.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PARTS_DIR = SQL_DIR / "parts"


@lru_cache(maxsize=None)
def _read(path: Path) -> tuple[tuple[str, ...], str]:
    text = path.read_text()
    first = text.splitlines()[0] if text else ""
    requires: tuple[str, ...] = ()
    if first.startswith("-- requires:"):
        requires = tuple(x.strip() for x in first.split(":", 1)[1].split(",") if x.strip())
    return requires, text.strip().rstrip(";")


def _ordered_parts(requires: tuple[str, ...]) -> list[str]:
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        deps, _ = _read(PARTS_DIR / f"{name}.sql")
        for d in deps:
            visit(d)
        order.append(name)

    for r in requires:
        visit(r)
    return order


def reference_sql(name: str) -> str:
    """The complete SQL text of query ``name``, its building blocks included."""
    requires, body = _read(SQL_DIR / f"{name}.sql")
    parts = _ordered_parts(requires)
    if not parts:
        return body
    ctes = ",\n".join(f"{p} AS (\n{_read(PARTS_DIR / f'{p}.sql')[1]}\n)" for p in parts)
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    statement = "\n".join(lines).strip()
    if statement[:4].upper() == "WITH":
        return f"WITH {ctes},\n{statement[4:].lstrip()}"
    return f"WITH {ctes}\n{statement}"


def reference_sql_catalog() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
