"""Reference SQL for the warehouse queries, written independently for DuckDB.

Each ``sql/<name>.sql`` file states what the query of that name returns, over
views named after the stored tables (``bronze_trades``, ``topic_messages`` and
so on). A file may start with ``-- uses: a, b`` to build on other files; the
loader turns those into common table expressions, so every composed statement
is one self-contained ``SELECT``.

Quotients are rounded with integer arithmetic (DuckDB divides decimals in
floating point): ``round_half_up(a / b) = sign(a) * sign(b) * ((2|a| + |b|) // (2|b|))``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@lru_cache(maxsize=None)
def _body(name: str) -> tuple[str, tuple[str, ...]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    m = _USES.search(text)
    uses = tuple(u.strip() for u in m.group(1).split(",")) if m else ()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";"), uses


def _order(name: str, seen: list[str]) -> None:
    for dep in _body(name)[1]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def oracle_sql(name: str) -> str:
    """The composed DuckDB statement for ``name``."""
    deps: list[str] = []
    _order(name, deps)
    body = _body(name)[0]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[0]}\n)" for d in deps)
    m = re.match(r"(?is)^with(\s+recursive)?\s", body)
    if m:
        head = "WITH RECURSIVE" if m.group(1) else "WITH"
        return f"{head} {ctes},\n{body[m.end():].lstrip()}"
    return f"WITH {ctes}\n{body}"
