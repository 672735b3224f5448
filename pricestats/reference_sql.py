"""Reference statements in DuckDB SQL stating what queries return.

Each ``operators/sql/<name>.sql`` file is one SELECT over the input tables
(registered as views under their table names) and over other statements of the
folder, listed on its ``-- uses:`` line.  :func:`statement` joins a statement
and everything it uses into one self-contained WITH query.  The statements are
independent restatements of the query rules, used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"

# Building blocks shared by several statements; they are not queries themselves.
BUILDING_BLOCKS = {"raw_quote_fields", "geography", "kept_quotes", "previous_published", "reported_cells",
                   "normalised_rows", "enriched_periods", "due_calendar", "value_diff"}


def _read(name: str) -> tuple[str, list[str]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip().rstrip(";")
    return body, uses


def _order(name: str, seen: list[str]) -> None:
    _, uses = _read(name)
    for u in uses:
        if u not in seen:
            _order(u, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """The self-contained DuckDB statement for ``name``."""
    order: list[str] = []
    _order(name, order)
    body, _ = _read(name)
    parts = [f"{dep} AS (\n{_read(dep)[0]}\n)" for dep in order if dep != name]
    if not parts:
        return body
    if body[:5].upper() == "WITH ":
        # The statement's own WITH list continues the chain.
        return "WITH " + ",\n".join(parts) + ",\n" + body[5:]
    return "WITH " + ",\n".join(parts) + "\n" + body


def query_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in BUILDING_BLOCKS)


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in query_names()}
