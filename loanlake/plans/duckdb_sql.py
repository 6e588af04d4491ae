"""DuckDB statements of what each report returns, used to test the Spark plans.

Each ``sql/<report>.sql`` file is one SELECT over views named after the landed tables
(``loan_applications``, ``call_records``, ``loan_event_messages``, ``dashboard_filters``).
A first line ``-- needs: a, b`` names other statements it reads by name; they are
inlined as common table expressions. Files starting with ``_`` are shared steps only.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _source(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    needs = []
    if first.startswith("-- needs:"):
        needs = [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return needs, text


def _ordered_needs(name: str, seen: list[str]) -> list[str]:
    for dep in _source(name)[0]:
        if dep not in seen:
            _ordered_needs(dep, seen)
            seen.append(dep)
    return seen


def statement(name: str) -> str:
    """The full DuckDB statement of report ``name``, with its steps inlined."""
    deps = _ordered_needs(name, [])
    body = _source(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_source(d)[1]})" for d in deps)
    return f"WITH {ctes}\n{body}"


def statements() -> dict[str, str]:
    """All report statements by report name."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
