"""Reference SQL (DuckDB dialect) stating what each query returns.

One file per query, named after it, over the trace tables registered as
views under their usual names.  Tests run both sides on the same tables and
compare the results.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
