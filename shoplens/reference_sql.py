"""Reference SQL of the jobs that plain SQL can state.

Each ``<job>.sql`` file beside the operator code states, in DuckDB SQL over
the warehouse tables registered as views under their table names, what the
job of the same name returns with its default parameters.  The test suite
runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
